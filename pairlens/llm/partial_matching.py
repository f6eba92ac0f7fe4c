"""Code length of texts under prediction by partial matching (PPM) over bytes.

The model is a trie of byte contexts, counted over all training texts. A byte is
predicted from the longest context of up to ORDER bytes that has been seen; a context in which
it never followed gives an escape, estimated by how many different bytes did follow
(method C), and the next shorter context is asked without the bytes just ruled out. The end of
a text is a symbol of its own, so that the chances of all texts add up to at most one.

The trie may be larger than a worker's memory. Documents are dealt into blocks, each block asks only for
the contexts and words it holds, and these are answered range by range: a range holds all
contexts that end in certain two bytes. Only counts of byte pairs, at most PAIRS of them,
go to every task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairlens.llm.labels import remainder
from pairlens.llm.text import mix, slices, utf8, words
from pairlens.session import Materializer

ORDER = 4
END, START = 256, 511
SYMBOLS = 257
PAIRS = 512 * 512
#: Bytes of text per block.
BLOCK_BYTES = 24 << 20
#: No more ranges than this, so that what a block asks of a range stays worth a message.
MOST_RANGES = 1000

END_WORD = np.uint64(2)
ASKED = "part int, block int, kind string, keys binary, counts binary"
ANSWERED = "block int, kind string, part int, answers binary, total long, distinct long"
SCORED = "doc_id long, n_tokens long, n_known long, base_score double, score double"


def grams(data: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each symbol with its context, latest context byte first in the highest bits, and its row.

    A-Z count as a-z. Every text is followed by END; START stands before it.
    """
    sizes = np.diff(begins)
    row = np.repeat(np.arange(len(sizes)), sizes + 1)
    symbols = np.full(len(row), END, dtype=np.uint64)
    lower = np.where((data >= 65) & (data <= 90), data + 32, data)
    symbols[np.arange(len(data)) + np.repeat(np.arange(len(sizes)), sizes)] = lower
    place = np.arange(len(row)) - np.repeat(begins[:-1] + np.arange(len(sizes)), sizes + 1)
    key = symbols.copy()
    for k in range(1, ORDER + 1):
        before = np.full(len(row), START, dtype=np.uint64)
        before[k:] = np.where(place[k:] >= k, symbols[:-k], START)
        key |= before << np.uint64(9 * (ORDER + 1 - k))
    return key, row


def tokens(data: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An even key for each word in lower case and each text's end, and its row."""
    found = words(data, begins, fold=True)
    rows = len(begins) - 1
    return (np.concatenate([found.key | np.uint64(1), np.full(rows, END_WORD | np.uint64(1))]) - np.uint64(1),
            np.concatenate([found.row, np.arange(rows)]))


KINDS = {"word": tokens, "gram": grams}


def part_of(kind: str, keys: np.ndarray, parts: int) -> np.ndarray:
    """The range that answers each key; for grams it depends on the last two context bytes only."""
    return (mix(keys >> np.uint64(9 * (ORDER - 1)) if kind == "gram" else keys) % np.uint64(parts)).astype(np.int64)


def summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, with the sum of their counts."""
    distinct, place = np.unique(keys, return_inverse=True)
    return distinct, np.bincount(place, counts, len(distinct)).astype(np.int64)


def _block_keys(table: pa.Table, kind: str) -> tuple[np.ndarray, np.ndarray]:
    """All keys of a block and how often its training texts hold them."""
    found = []
    for part in slices(table.to_batches(), "text"):
        keys, row = KINDS[kind](*utf8(part.column("text")))
        learned = part.column("learned").to_numpy(zero_copy_only=False).astype(np.uint64)[row]
        # keys leave a bit for whether their text is learned, so that one fast sort does
        ordered = np.sort(keys << np.uint64(1) | learned if kind == "gram" else keys | learned)
        keys = ordered >> np.uint64(1)
        starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        found.append((keys[starts], np.add.reduceat((ordered & np.uint64(1)).astype(np.int64), starts)))
    keys, counts = (np.concatenate([f[k] for f in found]) for k in (0, 1))
    return summed(keys if kind == "gram" else keys << np.uint64(1), counts)


def _ask(parts: int, table: pa.Table) -> pa.Table:
    block, out = table.column("block")[0].as_py(), []
    for kind in KINDS:
        keys, counts = _block_keys(table, kind)
        part = part_of(kind, keys, parts)
        order = np.argsort(part, kind="stable")
        ends = np.searchsorted(part[order], np.arange(parts + 1))
        for p, (a, b) in enumerate(zip(ends, ends[1:], strict=False)):
            if b > a:
                out.append((p, block, kind, keys[order[a:b]].tobytes(), counts[order[a:b]].astype(np.uint32).tobytes()))
        if kind == "gram":
            pair = (keys >> np.uint64(9 * ORDER)) << np.uint64(9) | keys & np.uint64(511)
            pairs, sums = summed(pair, counts)
            out.append((-1, block, "pair", pairs.tobytes(), sums.astype(np.uint32).tobytes()))
    kinds = [pa.int32(), pa.int32(), pa.string(), pa.binary(), pa.binary()]
    return pa.table([pa.array([o[k] for o in out], t) for k, t in enumerate(kinds)], names=["part", "block", "kind", "keys", "counts"])


def code_lengths(keys: np.ndarray, counts: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """log10 of the chance of each gram's symbol in its context.

    ``keys`` hold all grams of the contexts they end in; ``pairs`` counts symbols by the symbol before them.
    """
    symbol = (keys & np.uint64(511)).astype(np.int64)
    result, open_ = np.zeros(len(keys)), np.ones(len(keys), dtype=bool)
    ruled_out, ruled_mass = np.zeros(len(keys)), np.zeros(len(keys))
    levels = []
    for order in range(ORDER, 1, -1):
        context = keys >> np.uint64(9 * (ORDER + 1 - order))
        node, place = np.unique(context << np.uint64(9) | keys & np.uint64(511), return_inverse=True)
        count = np.bincount(place, counts, len(node))
        _, owner = np.unique(node >> np.uint64(9), return_inverse=True)
        levels.append((count[place], owner[place], count, owner, node))
    # dense tables for the two shortest contexts
    last = (keys >> np.uint64(9 * ORDER)).astype(np.int64)
    table = pairs.reshape(512, 512).astype(float)
    shortest = table.sum(axis=0)
    for order in range(ORDER, -1, -1):
        if order > 1:
            here, owner, count, owners, _ = levels[ORDER - order]
            total, kinds = np.bincount(owners, count)[owner], np.bincount(owners, count > 0)[owner]
        elif order == 1:
            here, total, kinds = table[last, symbol], table.sum(axis=1)[last], (table > 0).sum(axis=1)[last]
        else:
            here, total, kinds = shortest[symbol], np.full(len(keys), shortest.sum()), np.full(len(keys), (shortest > 0).sum())
        mass, left = total - ruled_mass, kinds - ruled_out
        seen = open_ & (here > 0)
        result[seen] += np.log10(here[seen] / (mass + left)[seen])
        open_ &= ~seen
        escaped = open_ & (left > 0)
        result[escaped] += np.log10((left / np.maximum(mass + left, 1))[escaped])
        # what follows here is ruled out one context further down
        ruled_out = kinds
        if order > 2:
            _, _, count, owners, node = levels[ORDER - order]
            shorter, lower = levels[ORDER - order + 1][4], levels[ORDER - order + 1][2]
            drop = (node >> np.uint64(18)) << np.uint64(9) | node & np.uint64(511)
            below = lower[np.searchsorted(shorter, drop)]
            ruled_mass = np.bincount(owners, below * (count > 0))[owner]
        elif order == 2:
            _, _, count, owners, node = levels[-1]
            below = table[(node >> np.uint64(18)).astype(np.int64), (node & np.uint64(511)).astype(np.int64)]
            ruled_mass = np.bincount(owners, below * (count > 0))[owner]
        elif order == 1:
            ruled_mass = ((table > 0) @ shortest)[last]
    result[open_] -= np.log10(np.maximum(SYMBOLS - ruled_out[open_], 1))
    return result


def _answer(pairs: np.ndarray, table: pa.Table) -> pa.Table:
    out = []
    for kind in KINDS:
        rows = [r for r in table.to_pylist() if r["kind"] == kind]
        if not rows:
            continue
        asked = [np.frombuffer(r["keys"], dtype=np.uint64) for r in rows]
        keys, counts = summed(np.concatenate(asked), np.concatenate([np.frombuffer(r["counts"], dtype=np.uint32) for r in rows]))
        answers = code_lengths(keys, counts, pairs).astype(np.float32) if kind == "gram" else counts
        total, distinct = (int(counts.sum()), int((counts > 0).sum())) if kind == "word" else (0, 0)
        for k, (row, a) in enumerate(zip(rows, asked, strict=True)):
            first = k == 0
            out.append((row["block"], kind, row["part"], answers[np.searchsorted(keys, a)].tobytes(), total * first, distinct * first))
    kinds = [pa.int32(), pa.string(), pa.int32(), pa.binary(), pa.int64(), pa.int64()]
    return pa.table([pa.array([o[k] for o in out], t) for k, t in enumerate(kinds)],
                    names=["block", "kind", "part", "answers", "total", "distinct"])


def _score(parts: int, total: int, distinct: int, docs: pa.Table, answers: pa.Table) -> pa.Table:
    schema = pa.schema([("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("n_known", pa.int64()), ("base_score", pa.float64()), ("score", pa.float64())])
    if not len(docs):
        return schema.empty_table()
    known = {}
    for kind, dtype in (("word", np.int64), ("gram", np.float32)):
        keys, _ = _block_keys(docs, kind)
        values, part = np.zeros(len(keys), dtype=dtype), part_of(kind, keys, parts)
        order = np.argsort(part, kind="stable")
        rows = sorted((r["part"], r["answers"]) for r in answers.to_pylist() if r["kind"] == kind)
        values[order] = np.frombuffer(b"".join(r[1] for r in rows), dtype=dtype)
        known[kind] = keys, values
    out = []
    for piece in slices(docs.to_batches(), "text"):
        data, rows = utf8(piece.column("text")), len(piece)
        keys, row = tokens(*data)
        count = known["word"][1][np.searchsorted(known["word"][0], keys)]
        base = np.bincount(row, np.log10((count + 1) / (total + distinct + 1)), rows)
        n_known = np.bincount(row, count > 0, rows).astype(np.int64)
        keys, gram_row = grams(*data)
        inside = np.uint64(max(1, rows.bit_length()))
        if 9 * (ORDER + 1) + int(inside) <= 64:
            ordered = np.sort(keys << inside | gram_row.astype(np.uint64))
            keys, gram_row = ordered >> inside, (ordered & ((np.uint64(1) << inside) - np.uint64(1))).astype(np.int64)
        starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        values = known["gram"][1][np.searchsorted(known["gram"][0], keys[starts])].astype(float)
        score = np.bincount(gram_row, np.repeat(values, np.diff(starts, append=len(keys))), rows)
        out.append(pa.RecordBatch.from_arrays(
            [piece.column("doc_id"), pa.array(np.bincount(row, minlength=rows)), pa.array(n_known), pa.array(base), pa.array(score)], schema=schema))
    return pa.Table.from_batches(out, schema)


def score_texts(docs: DataFrame, learned) -> DataFrame:
    """Per document (doc_id, text): token counts, a unigram word score and the trie's score.

    ``learned`` is a column that says which documents the model learns from. Scores are log10 of
    the chance of the whole text, A-Z in lower case; null counts as an empty text, which holds only its end.
    base_score adds log10((c + 1) / (N + V + 1)) over words and the end, with c the token's, N all
    and V the distinct tokens of learned texts, so that the chances of these and of one unknown
    token add up to one. Words are counted by 63-bit hashes.
    """
    keep = Materializer(docs.sparkSession, "partial-matching")
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"), learned.alias("learned"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(size / BLOCK_BYTES))
    parts = min(blocks, MOST_RANGES)
    dealt = docs.withColumn("block", F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).cast("int"))
    asked = keep(dealt.groupBy("block").applyInArrow(lambda block: _ask(parts, block), ASKED))
    pairs = np.zeros(PAIRS, dtype=np.int64)
    found = asked.where("kind = 'pair'").select("keys", "counts").mapInArrow(_unpack, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    for row in found.collect():
        pairs[row.pair] = row.n
    answers = keep(asked.where("kind != 'pair'").groupBy("part").applyInArrow(lambda part: _answer(pairs, part), ANSWERED))
    total, distinct = answers.agg(F.coalesce(F.sum("total"), F.lit(0)), F.coalesce(F.sum("distinct"), F.lit(0))).first()
    scored = dealt.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        lambda block, known: _score(parts, total, distinct, block, known), SCORED)
    return scored.withColumn("train_tokens", F.lit(total).cast("long"))


def _unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for keys, counts in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            yield pa.RecordBatch.from_arrays([pa.array(np.frombuffer(keys, dtype=np.int64)),
                                              pa.array(np.frombuffer(counts, dtype=np.uint32).astype(np.int64))], names=["pair", "n"])


def partial_matching_job(spark: SparkSession, base: str) -> DataFrame:
    """Scores every document; one in seven, chosen by number, is not learned from."""
    docs = spark.read.parquet(f"{base}/documents.parquet")
    return score_texts(docs, remainder(7) != 2).select(
        "doc_id", (remainder(7) == 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
