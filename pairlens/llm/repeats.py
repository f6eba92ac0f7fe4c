"""Byte strings that repeat within or across documents, by sorting suffixes.

A string of ``length`` bytes that starts at more than one place is removed everywhere
but at its first place. Sorting every suffix of a corpus would move far more
data than it holds, so suffixes meet by an anchor: of all runs of GRAM bytes in a string the
one with the least hash, the first of equals. Equal strings have equal anchors. Only stretches whose anchor occurs
elsewhere are sent on; the suffixes in stretches with one anchor are sorted, first
by a multikey quicksort on their first bytes and then, where those agree, by blind tries.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pairlens.llm.text import mix, release_memory, slices, utf8
from pairlens.session import Materializer

#: Bytes of an anchor.
GRAM = 16
#: Bytes by which suffixes are sorted before tries take over, and bytes compared at once.
SHALLOW, SYMBOL = 48, 48

#: Finding anchors takes about a hundred times the room of the text, so few texts are read at once.
ANCHORED_BYTES = 1 << 17

#: A stretch's place is its start times PACK plus its number of strings.
PACK = 1 << 16
ANCHORS = "anchor int, doc_id long, place long"
STRETCHES = "anchor int, doc_id long, start long, stretch binary"
SPANS = "doc_id long, start long, stop long"


def _gram_keys(data: np.ndarray) -> np.ndarray:
    """A hash of the GRAM bytes from each place on."""
    count = len(data) - 7
    eight = np.empty(count, dtype=np.uint64)
    raw = data.tobytes()
    for k in range(min(8, count)):
        eight[k::8] = np.frombuffer(raw, dtype="<u8", count=(count - k + 7) // 8, offset=k)
    total = np.zeros(len(data) - GRAM + 1, dtype=np.uint64)
    for k in range(0, GRAM, 8):
        total = (total + eight[k : k + len(total)]) * np.uint64(0x9E3779B97F4A7C15)
        total ^= total >> np.uint64(29)
    return mix(total)


def _least(keys: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbouring keys."""
    full = -len(keys) % width
    blocks = np.append(keys, np.full(full, np.iinfo(np.uint64).max, dtype=np.uint64)).reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    places = len(keys) - width + 1
    return np.minimum(behind[:places], ahead[width - 1 : width - 1 + places])


def anchored_stretches(data: np.ndarray, begins: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring strings of ``length`` bytes that have one anchor in one text.

    Returns the hash of the anchor, the row of the text, the first string's place and the number of strings.
    """
    none = np.zeros(0, dtype=np.int64)
    if len(data) < length:
        return none.astype(np.int32), none, none, none
    keys = _gram_keys(data)
    places = np.arange(len(keys), dtype=np.uint64)
    half = np.uint64(32)
    chosen = (_least(keys >> half << half | places, length - GRAM + 1) & np.uint64(2**32 - 1)).astype(np.int64)
    sizes = np.diff(begins)
    counts = np.maximum(sizes - length + 1, 0)
    row = np.repeat(np.arange(len(sizes)), counts)
    place = np.arange(len(row)) + np.repeat(begins[:-1] - (np.cumsum(counts) - counts), counts)
    anchor = chosen[place]
    new = np.flatnonzero(np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (row[1:] != row[:-1])])) if len(row) else none
    return keys[anchor[new]].astype(np.uint32).view(np.int32), row[new], place[new] - begins[row[new]], np.diff(new, append=len(row))


class BlindTrie:
    """Sorts strings of one length by the bytes at which they part; equal strings share a leaf."""

    def __init__(self):
        self.root = None

    def add(self, text: bytes, value: int) -> None:
        if self.root is None:
            self.root = (text, [value])
            return
        node = self.root
        while isinstance(node, dict):
            node = node["next"].get(text[node["at"]]) or next(iter(node["next"].values()))
        leaf, values = node
        if leaf == text:
            values.append(value)
            return
        low, high = 0, len(text)
        while high - low > 1:
            middle = (low + high) // 2
            low, high = (middle, high) if leaf[:middle] == text[:middle] else (low, middle)
        parent, node = None, self.root
        while isinstance(node, dict) and node["at"] < low:
            parent, node = node, node["next"][text[node["at"]]]
        if isinstance(node, dict) and node["at"] == low:
            node["next"][text[low]] = (text, [value])
            return
        branch = {"at": low, "next": {leaf[low]: node, text[low]: (text, [value])}}
        if parent is None:
            self.root = branch
        else:
            parent["next"][text[parent["at"]]] = branch

    def leaves(self) -> Iterator[list[int]]:
        stack = [self.root] if self.root is not None else []
        while stack:
            node = stack.pop()
            if isinstance(node, dict):
                stack += [node["next"][k] for k in sorted(node["next"], reverse=True)]
            else:
                yield node[1]


def sorted_groups(texts: list[bytes]) -> Iterator[list[int]]:
    """Numbers of equal strings, group by group in the order of the strings, which have one length."""
    stack = [(list(range(len(texts))), 0)]
    while stack:
        members, depth = stack.pop()
        if len(members) == 1:
            yield members
        elif depth >= SHALLOW:
            trie = BlindTrie()
            for m in members:
                trie.add(texts[m], m)
            yield from trie.leaves()
        else:
            symbols = [texts[m][depth : depth + SYMBOL] for m in members]
            pivot = symbols[len(symbols) // 2]
            less = [m for m, s in zip(members, symbols, strict=True) if s < pivot]
            equal = [m for m, s in zip(members, symbols, strict=True) if s == pivot]
            more = [m for m, s in zip(members, symbols, strict=True) if s > pivot]
            stack += [part for part in ((more, depth), (equal, depth + SYMBOL), (less, depth)) if part[0]]


def repeated_spans(length: int, stretches: list[tuple[int, int, bytes]]) -> Iterator[tuple[int, int, int]]:
    """Spans (doc_id, start, stop) of strings that an earlier stretch (doc_id, start, bytes) also holds."""
    first: dict[bytes, tuple[int, int]] = {}
    for doc, start, text in sorted(stretches):
        if text in first:
            yield doc, start, start + len(text)
        else:
            first[text] = (doc, start)
    if len(first) < 2:
        return
    # one stretch alone holds no string twice: its strings have their anchor at different places
    places = [(text, k) for text in first for k in range(len(text) - length + 1)]
    heads = [text[k : k + min(SHALLOW, length)] for text, k in places]
    often = Counter(heads)
    if len(often) == len(heads):
        return
    # a suffix whose first bytes are its own needs no sorting
    places = [place for place, head in zip(places, heads, strict=True) if often[head] > 1]
    suffixes = [text[k : k + length] for text, k in places]
    owners = [(first[text][0], first[text][1] + k) for text, k in places]
    again = sorted(x for group in sorted_groups(suffixes) if len(group) > 1 for x in sorted(owners[m] for m in group)[1:])
    for k, (doc, start) in enumerate(again):
        if k == 0 or again[k - 1] != (doc, start - 1):
            begin = start
        if k + 1 == len(again) or again[k + 1] != (doc, start + 1):
            yield doc, begin, start + length


def _find_anchors(length: int, batches):
    for part in slices(batches, "text", ANCHORED_BYTES):
        anchor, row, start, count = anchored_stretches(*utf8(part.column("text")), length)
        yield pa.RecordBatch.from_arrays(
            [pa.array(anchor), part.column("doc_id").cast(pa.int64()).take(pa.array(row)), pa.array(start * PACK + count)], names=["anchor", "doc_id", "place"])
    part = anchor = row = start = count = None
    release_memory()


def _cut_stretches(length: int, batches):
    for part in slices(batches, "text"):
        out = []
        for doc, text, places in zip(*(part.column(c).to_pylist() for c in ("doc_id", "text", "repeated_places")), strict=True):
            raw = (text or "").encode()
            for p in places:
                start, count = divmod(p["place"], PACK)
                out.append((p["anchor"], doc, start, raw[start : start + count + length - 1]))
        kinds = [pa.int32(), pa.int64(), pa.int64(), pa.binary()]
        yield pa.RecordBatch.from_arrays([pa.array([o[k] for o in out], t) for k, t in enumerate(kinds)],
                                         names=["anchor", "doc_id", "start", "stretch"])
    part = out = None
    release_memory()


def _sort_stretches(length: int, batches):
    """Finds spans in rows that arrive ordered by anchor."""
    current, held = None, []

    def batch(spans):
        return pa.RecordBatch.from_arrays([pa.array([s[k] for s in spans], pa.int64()) for k in range(3)], names=["doc_id", "start", "stop"])

    for part in batches:
        spans = []
        for anchor, *stretch in zip(*(c.to_pylist() for c in part.columns), strict=True):
            if anchor != current:
                spans += repeated_spans(length, held) if len(held) > 1 else ()
                current, held = anchor, []
            held.append(tuple(stretch))
        yield batch(spans)
    yield batch(list(repeated_spans(length, held)))
    part = held = None
    release_memory()


def find_repeats(docs: DataFrame, length: int = 100, columns: Sequence[str] = ("doc_id", "text")) -> DataFrame:
    """The given columns of each document, and last the spans of repeated bytes, which may overlap.

    Places are bytes of the UTF-8 text; strings do not reach across documents. The first
    place of a string is in the smallest doc_id; of rows that share one, in the first by text, so the first of equal rows
    keeps its text. Rows without a doc_id or text have no spans. The spans are found and stored at once; texts are read from ``docs`` at each step.
    """
    known = docs.where("doc_id IS NOT NULL")
    # the caller's columns travel in one, where their names clash with nothing
    row = F.struct(*(c for c in columns if c != "text")).alias("row")
    if known.groupBy("doc_id").count().where("count > 1").isEmpty():
        keyed = known.select(F.col("doc_id").cast("long"), "text", row)
    else:
        # numbers in the order of doc_id and text, stored because they would change if they were given again
        numbered = known.orderBy("doc_id", "text").select(F.monotonically_increasing_id().alias("doc_id"), "text", row)
        keyed = Materializer(docs.sparkSession, "numbered-rows")(numbered)
    found = _find_repeats(keyed, length)
    found = found.select(*(F.col("text") if c == "text" else F.col("row").getField(c).alias(c) for c in columns), "repeated_spans")
    return found.unionByName(docs.where("doc_id IS NULL").select(*columns), allowMissingColumns=True)


def _find_repeats(docs: DataFrame, length: int) -> DataFrame:
    """Adds ``repeated_spans`` to rows of (doc_id, text, row) with a doc_id each of their own.

    Every step is stored without texts, so the texts shuffled for it are gone before the next one shuffles any.
    """
    keep = Materializer(docs.sparkSession, "repeated-strings")
    long = docs.select("doc_id", "text").where(F.octet_length("text") >= length)
    # whole copies need no sorting
    digests = long.select("doc_id", F.octet_length("text").cast("long").alias("stop"), F.md5(F.col("text").cast("binary")).alias("digest"))
    copies = keep(digests.join(digests.groupBy("digest").agg(F.min("doc_id").alias("first")), "digest").where("doc_id != first").select(
        "doc_id", F.lit(0).cast("long").alias("start"), "stop"))
    anchors = long.join(copies, "doc_id", "left_anti").mapInArrow(partial(_find_anchors, length), ANCHORS)
    anchors = anchors.withColumn("n", F.count("*").over(Window.partitionBy("anchor"))).where("n > 1")
    places = keep(anchors.groupBy("doc_id").agg(F.collect_list(F.struct("anchor", "place")).alias("repeated_places")))
    stretches = long.join(places, "doc_id").mapInArrow(partial(_cut_stretches, length), STRETCHES)
    ordered = stretches.repartition("anchor").sortWithinPartitions("anchor")
    spans = ordered.mapInArrow(partial(_sort_stretches, length), SPANS).unionByName(copies)
    spans = keep(spans.groupBy("doc_id").agg(F.collect_list(F.struct("start", "stop")).alias("repeated_spans")))
    keep.drop(places)
    keep.drop(copies)
    return docs.join(spans, "doc_id", "left")


def merged(spans: list[dict] | None) -> list[list[int]]:
    """Spans in order, with those that overlap or touch made one."""
    out: list[list[int]] = []
    for start, stop in sorted((s["start"], s["stop"]) for s in spans or ()):
        if out and start <= out[-1][1]:
            out[-1][1] = max(out[-1][1], stop)
        else:
            out.append([start, stop])
    return out


def kept_bytes(raw: bytes, spans: list[list[int]]) -> bytes:
    ends = [0, *(x for span in spans for x in span), len(raw)]
    return b"".join(raw[a:b] for a, b in zip(ends[::2], ends[1::2], strict=True))


def kept_text(text: str | None, spans: list[dict] | None) -> str | None:
    """The text without its spans; a character that is only partly inside a span stays."""
    if not spans:
        return text
    raw, whole = text.encode(), []
    for start, stop in merged(spans):
        while start < stop and raw[start] & 0xC0 == 0x80:
            start += 1
        while stop > start and stop < len(raw) and raw[stop] & 0xC0 == 0x80:
            stop -= 1
        whole.append([start, stop])
    return kept_bytes(raw, whole).decode()


def cut_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """``docs`` without repeated strings, and without documents that then have no word left.

    Columns stay as they are but for text and, if there is one, n_chars.
    """
    names, at = docs.columns, docs.columns.index("text")

    def cut(batches):
        for part in slices(batches, at):
            texts, spans = part.column(at).to_pylist(), part.column(part.num_columns - 1).to_pylist()
            left = [kept_text(t, s) for t, s in zip(texts, spans, strict=True)]
            columns = part.columns[:-1]
            columns[at] = pa.array(left, columns[at].type)
            whole = pa.array([not s or bool(t.strip()) for t, s in zip(left, spans, strict=True)], pa.bool_())
            yield pa.RecordBatch.from_arrays(columns, names=names).filter(whole)

    result = find_repeats(docs, length, names).mapInArrow(cut, docs.schema)
    return result.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in names else result


def _describe(batches):
    for part in slices(batches, "text"):
        rows = []
        for text, spans in zip(part.column("text").to_pylist(), part.column("repeated_spans").to_pylist(), strict=True):
            raw, spans = (text or "").encode(), merged(spans)
            rows.append((len(raw), sum(b - a for a, b in spans), len(spans), hashlib.sha256(kept_bytes(raw, spans)).hexdigest()))
        kinds = [pa.int64()] * 3 + [pa.string()]
        yield pa.RecordBatch.from_arrays([part.column("doc_id"), *(pa.array([r[k] for r in rows], t) for k, t in enumerate(kinds))],
                                         names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])


def repeats_job(spark: SparkSession, base: str) -> DataFrame:
    """What is left of every document once repeated strings of 100 bytes are removed."""
    found = find_repeats(spark.read.parquet(f"{base}/documents.parquet"))
    return found.mapInArrow(_describe, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")
