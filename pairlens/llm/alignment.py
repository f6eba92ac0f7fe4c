"""Where the tokens of two tokenizers end together.

Both tokenizers spell the same bytes, so the ends of their tokens are two ascending lists.
Merging them shows which tokens overlap and where both end, which closes a group. The merge
is cut into pieces of equal work: a binary search along each diagonal of the merge finds how
far either list has come, so a piece needs to know nothing of the others. The pieces' overlaps, put
one after the other, give the groups, also those that reach over the edge of a piece.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairlens.llm.byte_bpe import ByteEncoder
from pairlens.llm.fragments import FragmentEncoder, tokenizer_json
from pairlens.llm.text import slices
from pairlens.session import Materializer

#: Token ends that one piece of a merge handles.
PIECE = 1 << 16
#: Counts of id pairs that every task is sent at once.
BLOCK = 4_000_000
#: An id pair is one number: the first id times PAIR plus the second.
PAIR = 1 << 32

ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, groups string, links binary"


def piece_model(path: str | None = None, name: str = "piece_bpe_32k.model") -> bytes:
    """A piece tokenizer's model file: ``path``, or else ``name`` in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


class PlainByteEncoder(ByteEncoder):
    """A byte-level encoder to which strings of special tokens are ordinary text."""

    def __init__(self, spec: str):
        super().__init__(spec)
        self.tokenizer.encode_special_tokens = True
        self.sizes = np.array([len(t) for t in self.tokens])


class PieceEncoder(FragmentEncoder):
    """A piece tokenizer with byte fallback, fed with texts that already begin with their added space.

    Two characters that stand together in no piece are never merged, so texts are cut between them.
    A fragment whose pieces spell other bytes gets the single id ``misspelt``.
    """

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor
        from sentencepiece.sentencepiece_model_pb2 import ModelProto

        spec = ModelProto.FromString(model)
        spec.normalizer_spec.add_dummy_prefix = False
        self.tokenizer = SentencePieceProcessor(model_proto=spec.SerializeToString())
        self.seen, self.held = {}, 0
        kinds = ModelProto.SentencePiece
        self.tokens = [bytes([int(p.piece[1:-1], 16)]) if p.type == kinds.BYTE else
                       b"" if p.type in (kinds.CONTROL, kinds.UNKNOWN) else p.piece.replace("▁", " ").encode() for p in spec.pieces]
        self.misspelt = len(self.tokens)
        self.sizes = np.array([*map(len, self.tokens), 0])
        together = np.zeros(1 << 16, dtype=bool)
        for token in self.tokens:
            codes = np.frombuffer(token, dtype=np.uint8).astype(np.uint16)
            together[codes[:-1] << 8 | codes[1:]] = True
        right = np.arange(1 << 16) & 255
        self.apart = ~together & ((right < 0x80) | (right >= 0xC0))

    def cuts(self, data: np.ndarray) -> np.ndarray:
        return np.flatnonzero(self.apart[data[:-1].astype(np.uint16) << 8 | data[1:]]) + 1

    def ids_of(self, fragments: list[str]) -> list[list[int]]:
        found = self.tokenizer.encode(fragments, num_threads=1)
        return [ids if b"".join(map(self.tokens.__getitem__, ids)) == text.encode() else [self.misspelt]
                for text, ids in zip(fragments, found, strict=True)]


def cut_merge(a: np.ndarray, b: np.ndarray, work: int) -> tuple[np.ndarray, np.ndarray]:
    """How many of ``a`` and of ``b`` come before each multiple of ``work`` in their merge; of equals, a's come first."""
    diagonal = np.append(np.arange(0, len(a) + len(b), work), len(a) + len(b))
    low, high = np.maximum(diagonal - len(b), 0), np.minimum(diagonal, len(a))
    while (open_ := low < high).any():
        middle = (low + high) // 2
        # a[middle] belongs before the diagonal if it is no greater than the last of b that would be there without it
        before = open_ & (a[np.minimum(middle, len(a) - 1)] <= b[np.clip(diagonal - middle - 1, 0, len(b) - 1)])
        low, high = np.where(before, middle + 1, low), np.where(open_ & ~before, middle, high)
    return low, diagonal - low


def overlaps(a: np.ndarray, b: np.ndarray, work: int = PIECE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All pairs of tokens that share bytes, in order, from the ascending ends of both; the last ends are equal.

    Returns the places in ``a`` and in ``b`` and whether both tokens end where their overlap does.
    """
    if not len(a):
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64), np.zeros(0, dtype=bool)
    parts = []
    at_a, at_b = cut_merge(a, b, work)
    for i, i_stop, j, j_stop in zip(at_a, at_a[1:], at_b, at_b[1:], strict=False):
        mine, other = a[i:i_stop], b[j:j_stop]
        # an end of b that equals one of a, perhaps the last of the piece before, closes no new overlap
        fresh = other != a[np.maximum(i + np.searchsorted(mine, other, side="right") - 1, 0)]
        other = other[fresh]
        ends = np.concatenate([mine, other])
        first = np.concatenate([np.arange(i, i_stop), i + np.searchsorted(mine, other)])
        second = np.concatenate([j + np.searchsorted(b[j:j_stop], mine), np.arange(j, j_stop)[fresh]])
        order = np.argsort(ends, kind="stable")
        parts.append((first[order], second[order]))
    first, second = (np.concatenate(p) for p in zip(*parts, strict=True))
    return first, second, a[first] == b[second]


def _numbers(most: int) -> tuple[np.ndarray, np.ndarray]:
    """The decimal digits of 0 to ``most - 1``, each number followed by a comma, and their lengths with it."""
    written = [b"%d," % k for k in range(most)]
    return np.frombuffer(b"".join(written), dtype=np.uint8), np.array([len(w) for w in written])


class Aligner:
    """Encodes slices of texts with both tokenizers and writes down their groups."""

    def __init__(self, spec: str, model: bytes):
        self.a, self.b = PlainByteEncoder(spec), PieceEncoder(model)
        self.digits, self.widths = _numbers(max(len(self.a.tokens), len(self.b.tokens)))
        self.firsts = np.cumsum(self.widths) - self.widths

    def ids(self, texts: pa.Array) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """The ids of each text after a space; none for a text that either tokenizer does not spell in full."""
        spaced = pa.array([" " + t if t else "" for t in texts.to_pylist()], pa.string())
        a, b = ([np.frombuffer(x, dtype="<u4") for x in e.encode(spaced)] for e in (self.a, self.b))
        none = np.zeros(0, dtype="<u4")
        good = [not (y == self.b.misspelt).any() for y in b]
        return ([x if g else none for x, g in zip(a, good, strict=True)], [y if g else none for y, g in zip(b, good, strict=True)])

    def forget(self) -> None:
        """Frees the fragments that both encoders remember."""
        self.a.forget()
        self.b.forget()

    def written(self, a: np.ndarray, b: np.ndarray, stop_a: np.ndarray, stop_b: np.ndarray) -> tuple[bytes, np.ndarray]:
        """All groups as ``a1,a2|b1;a3|b2;`` and where in that text each group ends."""
        group_a = np.repeat(np.arange(len(stop_a)), np.diff(stop_a, prepend=0))
        group_b = np.repeat(np.arange(len(stop_b)), np.diff(stop_b, prepend=0))
        start_b = np.concatenate([[0], stop_b[:-1]])
        ids = np.empty(len(a) + len(b), dtype=np.int64)
        ids[np.arange(len(a)) + start_b[group_a]] = a
        ids[np.arange(len(b)) + stop_a[group_b]] = b
        widths = self.widths[ids]
        ends = np.cumsum(widths)
        text = self.digits[np.repeat(self.firsts[ids] - (ends - widths), widths) + np.arange(ends[-1])]
        text[ends[stop_a + start_b - 1] - 1] = ord("|")
        closed = ends[stop_a + stop_b - 1]
        text[closed - 1] = ord(";")
        return text.tobytes(), closed

    def rows(self, texts: pa.Array) -> Iterator[tuple[int, int, int, str, bytes]]:
        """Per text: its numbers of tokens and groups, the groups as text, and the id pairs that end together."""
        ids_a, ids_b = self.ids(texts)
        a, b = np.concatenate(ids_a), np.concatenate(ids_b)
        if not len(a):
            yield from ((0, 0, 0, "", b"") for _ in ids_a)
            return
        # texts follow each other in both lists, so one merge serves them all
        first, second, closed = overlaps(np.cumsum(self.a.sizes[a]), np.cumsum(self.b.sizes[b]))
        last_a, last_b = first[closed], second[closed]
        links = a[last_a].astype(np.int64) * PAIR + b[last_b]
        text, ends = self.written(a, b, last_a + 1, last_b + 1)
        groups = np.searchsorted(last_a, np.cumsum([len(x) for x in ids_a]) - 1, side="right")
        begin, written = 0, 0
        for x, y, stop in zip(ids_a, ids_b, groups.tolist(), strict=True):
            if not len(x):
                yield 0, 0, 0, "", b""
                continue
            end = int(ends[stop - 1])
            yield len(x), len(y), stop - begin, text[written : end - 1].decode(), links[begin:stop].tobytes()
            begin, written = stop, end


@lru_cache(maxsize=1)
def _aligner(spec: str, model: bytes) -> Aligner:
    return Aligner(spec, model)


def align_tokens(docs: DataFrame, spec: str, model: bytes) -> DataFrame:
    """Groups of tokens of a byte-level tokenizer (a) and a piece tokenizer (b) that spell the same bytes.

    ``docs`` has ``doc_id`` and ``text``; ``spec`` is a's JSON text and ``model`` b's model file. Texts are encoded after a
    space, as b does by itself, and without special tokens. Returns per row ``doc_id``, ``n_a``, ``n_b``, ``n_groups``,
    ``groups`` (``a1,a2|b1;a3|b2,b3``) and ``links``: for every place where two tokens end together a little-endian 64-bit number, a's id times
    PAIR plus b's. Null and empty texts, and texts that b does not spell byte by byte, have no tokens.
    """
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
        for part in slices(batches, 1):
            columns = zip(*_aligner(spec, model).rows(part.column(1)), strict=True)
            made = [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)]
            yield pa.RecordBatch.from_arrays([part.column(0), *made], names=["doc_id", "n_a", "n_b", "n_groups", "groups", "links"])
        _aligner(spec, model).forget()

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(align, ALIGNED)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """Rows (pair, n, best): how many links hold each id pair, and whether no pair with its b id has more."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for part in slices(batches, 0):
            held.append(np.frombuffer(b"".join(x or b"" for x in part.column(0).to_pylist()), dtype="<i8"))
            size += len(held[-1])
            if size > BLOCK:
                yield _distinct(held)
                held, size = [], 0
        if held:
            yield _distinct(held)

    counts = aligned.select("links").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    second = F.pmod("pair", F.lit(PAIR)).alias("second")
    most = counts.groupBy(second).agg(F.max("n").alias("most"))
    return counts.select("pair", "n", second).join(most, "second").select("pair", "n", (F.col("n") == F.col("most")).alias("best"))


def _distinct(held: list[np.ndarray]) -> pa.RecordBatch:
    pairs, n = np.unique(np.concatenate(held), return_counts=True)
    return pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(n)], names=["pair", "n"])


def _look_up(shared, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds to each row what its links add up to in one block of counts."""
    pairs, counts, best = shared.value
    for part in slices(batches, 0):
        lists = [np.frombuffer(x or b"", dtype="<i8") for x in part.column(0).to_pylist()]
        links = np.concatenate(lists)
        place = np.minimum(np.searchsorted(pairs, links), len(pairs) - 1)
        known = pairs[place] == links
        marks = np.cumsum([0, *map(len, lists)])
        sums = [np.concatenate([[0], np.cumsum(np.where(known, column[place], 0))]) for column in (counts, best)]
        new = [pa.array(part.column(k).to_numpy() + s[marks[1:]] - s[marks[:-1]]) for k, s in enumerate(sums, 1)]
        yield pa.RecordBatch.from_arrays([part.column(0), *new, *part.columns[3:]], names=part.schema.names)


def add_pair_counts(aligned: DataFrame, counts: DataFrame, block: int = BLOCK) -> DataFrame:
    """Adds per row ``count_sum``, the counts of its links added up, and ``n_best``, its links whose pair is a best one.

    ``counts`` comes from ``pair_counts`` and should be stored. Tasks get it in blocks of at most ``block`` pairs, one pass after the other,
    so however many pairs there are, neither the driver nor a task holds more than a block.
    """
    spark = aligned.sparkSession
    keep = Materializer(spark, "pair-counts")
    others = [c for c in aligned.columns if c != "links"]
    rows = aligned.select("links", F.lit(0).cast("long").alias("count_sum"), F.lit(0).cast("long").alias("n_best"), *others)
    blocks = -(-counts.count() // block)
    edges = counts.stat.approxQuantile("pair", [k / blocks for k in range(1, blocks)], 0.1 / blocks) if blocks > 1 else []
    for low, high in zip([None, *edges], [*edges, None], strict=True):
        within = F.lit(True) if low is None else F.col("pair") >= int(low)
        within &= F.lit(True) if high is None else F.col("pair") < int(high)
        table = counts.where(within).orderBy("pair").toArrow()
        if not len(table):
            continue
        columns = (table.column(c).to_numpy() for c in ("pair", "n", "best"))
        shared = spark.sparkContext.broadcast(tuple(columns))
        rows = rows.mapInArrow(partial(_look_up, shared), rows.schema)
        if high is not None:
            # ends this pass before the next one begins, so that no task holds two blocks
            rows = keep(rows)
    return rows


def alignment_job(spark: SparkSession, base: str) -> DataFrame:
    """Aligns the tokens of both tokenizers in all documents and weighs the links by how common their id pairs are."""
    keep = Materializer(spark, "token-alignment")
    aligned = align_tokens(spark.read.parquet(f"{base}/documents.parquet"), tokenizer_json("byte_bpe_50k.json"), piece_model())
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")
    stored = keep(aligned.select("doc_id", "n_a", "n_b", "n_groups", digest, "links"))
    weighed = add_pair_counts(stored, keep(pair_counts(stored)))
    # written here, because links reach the tasks in smaller batches that way
    return keep(weighed.select("doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), "n_best", "count_sum", "groups_sha256"))
