"""Passages of a benchmark inside documents, found in spite of some edits.

By the q-gram lemma, a region that differs from an item of m bytes by at most k
edits shares m - q + 1 - k q of its q-grams, and all of them lie on diagonals that are
at most k apart. Shared q-grams are counted in overlapping bands of diagonals; a band
that reaches the bound is checked by aligning the item within it.
"""

from __future__ import annotations

import math
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairlens.llm.text import mix, shingles, slices, utf8, words

#: Bytes of a q-gram, edits allowed per byte of an item, and the shortest item that may have edits.
Q, EDITS, SHORTEST = 12, 0.05, 40
#: Bytes of benchmark text searched for at once.
BLOCK_BYTES = 4 << 20

MATCHES = "doc_id long, item_id long, start long, stop long, edits int"
_TABLE_BITS = 22


def fold(data: np.ndarray) -> np.ndarray:
    """A-Z in lower case, and any white space as a space."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    table[9:14] = 32
    return table[data]


def gram_keys(data: np.ndarray) -> np.ndarray:
    """A hash of the Q bytes from each place on."""
    count = len(data) - Q + 1
    if count <= 0:
        return np.zeros(0, dtype=np.uint64)
    padded = np.append(data, np.zeros(8, dtype=np.uint8)).tobytes()
    eight = np.empty(len(data) + 1, dtype=np.uint64)
    for k in range(8):
        eight[k::8] = np.frombuffer(padded, dtype="<u8", count=(len(eight) - k + 7) // 8, offset=k)
    return mix(eight[:count] * np.uint64(0x9E3779B97F4A7C15) + eight[Q - 8 : Q - 8 + count])


def align(item: np.ndarray, region: np.ndarray, width: int) -> tuple[int, int]:
    """Fewest edits that turn ``item`` into a part of ``region``, and where that part ends.

    The part begins in the first ``width`` + 1 bytes, and the alignment stays within as many diagonals.
    """
    steps = np.arange(width + 1)
    filled = np.append(region.astype(np.int16), np.full(width + len(item) + 1, -1, dtype=np.int16))
    cost = np.where(steps <= len(region), 0, 10**6)
    for i, symbol in enumerate(item):
        here = cost + (filled[i : i + width + 1] != symbol)
        here[:-1] = np.minimum(here[:-1], cost[1:] + 1)
        cost = np.minimum.accumulate(here - steps) + steps
    best = int(np.argmin(cost))
    return int(cost[best]), min(len(item) + best, len(region))


class Items(NamedTuple):
    """Benchmark items with their q-grams in order of hash."""

    ids: list[int]
    texts: list[np.ndarray]
    keys: np.ndarray
    owner: np.ndarray
    place: np.ndarray


def index_items(rows: list[tuple[int, str]]) -> Items:
    texts = [fold(np.frombuffer(text.encode(), dtype=np.uint8)) for _, text in rows]
    keys = [gram_keys(t) for t in texts]
    joined = np.concatenate(keys) if keys else np.zeros(0, dtype=np.uint64)
    order = np.argsort(joined, kind="stable")
    owner = np.repeat(np.arange(len(keys)), [len(k) for k in keys])
    place = np.concatenate([np.arange(len(k)) for k in keys]) if keys else owner
    return Items([i for i, _ in rows], texts, joined[order], owner[order], place[order])


def _candidates(items: Items, table: np.ndarray, edits: np.ndarray, least: np.ndarray, data: np.ndarray, begins: np.ndarray):
    """Rows, items and first diagonals of bands that hold enough shared q-grams."""
    keys = gram_keys(data)
    at = np.flatnonzero(table[(keys >> np.uint64(64 - _TABLE_BITS)).astype(np.int64)])
    low, high = (np.searchsorted(items.keys, keys[at], side=s) for s in ("left", "right"))
    many = high - low
    at = np.repeat(at, many)
    entry = np.arange(len(at)) + np.repeat(low - (np.cumsum(many) - many), many)
    item, row = items.owner[entry], np.searchsorted(begins, at, side="right") - 1
    # bands are twice as wide as their distance, so that each region lies in one of them
    band = (at - items.place[entry]) // (edits[item] + 1)
    found = np.column_stack([np.concatenate([row, row]), np.concatenate([item, item]), np.concatenate([band, band - 1])])
    if not len(found):
        return []
    order = np.lexsort(found.T[::-1])
    found = found[order]
    starts = np.flatnonzero(np.concatenate([[True], (found[1:] != found[:-1]).any(axis=1)]))
    counts = np.diff(starts, append=len(found))
    return found[starts[counts >= least[found[starts, 1]]]].tolist()


def _word_runs(items: Items) -> dict[int, dict[int, list[int]]]:
    """Items too short for a q-gram: by number of words, the hash of their words and which items these are."""
    runs: dict[int, dict[int, list[int]]] = {}
    for item, text in enumerate(items.texts):
        found = words(text, np.array([0, len(text)]))
        if len(text) < Q and len(found.key):
            key = int(shingles(found, 1, len(found.key))[0][0])
            runs.setdefault(len(found.key), {}).setdefault(key, []).append(item)
    return runs


def _whole_words(runs: dict, data: np.ndarray, begins: np.ndarray):
    """Rows, items, first and last bytes where the words of a very short item stand in a text."""
    found = words(data, begins) if runs else None
    for size, keys in runs.items():
        hashes, firsts = shingles(found, len(begins) - 1, size)
        starts = np.concatenate([[0], np.cumsum(np.bincount(found.row, minlength=len(begins) - 1))])
        for at in np.flatnonzero(np.isin(hashes, np.array(list(keys), dtype=np.uint64))):
            row = int(np.searchsorted(firsts, at, side="right")) - 1
            word = int(starts[row] + at - firsts[row])
            # a text with fewer words has them all as its one run
            if word + size <= starts[row + 1]:
                start, last = int(found.start[word]), int(found.start[word + size - 1])
                white = np.flatnonzero(data[last : begins[row + 1]][:Q] == 32)
                stop = last + int(white[0]) if len(white) else int(begins[row + 1])
                yield from ((row, item, start, stop) for item in keys[int(hashes[at])])


def _apart(data: np.ndarray, start: int, stop: int, low: int, high: int) -> bool:
    """Whether no letter or digit touches a passage from outside within its text."""
    return not ((start > low and chr(data[start - 1]).isalnum()) or (stop < high and chr(data[stop]).isalnum()))


def _search(items: Items, batches):
    sizes = np.array([len(t) for t in items.texts])
    edits = np.where(sizes < SHORTEST, 0, np.minimum((sizes * EDITS).astype(np.int64), (sizes - Q) // Q))
    runs = _word_runs(items)
    least = sizes - Q + 1 - edits * Q
    table = np.zeros(1 << _TABLE_BITS, dtype=bool)
    table[(items.keys >> np.uint64(64 - _TABLE_BITS)).astype(np.int64)] = True
    for part in slices(batches, 1):
        data, begins = utf8(part.column(1))
        data, doc_ids, best = fold(data), part.column(0).to_pylist(), {}
        for row, item, band in _candidates(items, table, edits, least, data, begins):
            text, step = items.texts[item], int(edits[item]) + 1
            first = max(int(begins[row]), band * step)
            region = data[first : min(int(begins[row + 1]), band * step + 2 * step + len(text) + step)]
            count, stop = align(text, region, 3 * step)
            if count <= edits[item] and count < best.get((row, item), (len(text),))[0]:
                _, back = align(text[::-1], region[:stop][::-1], 0 if count == 0 else 2 * count)
                begin = first - int(begins[row])
                if sizes[item] >= SHORTEST or _apart(data, first + stop - back, first + stop, int(begins[row]), int(begins[row + 1])):
                    best[row, item] = (count, begin + stop - back, begin + stop)
        for row, item, start, stop in _whole_words(runs, data, begins):
            best.setdefault((row, item), (0, start - int(begins[row]), stop - int(begins[row])))
        out = [(doc_ids[r], items.ids[i], a, b, n) for (r, i), (n, a, b) in best.items()]
        kinds = [pa.int64()] * 4 + [pa.int32()]
        yield pa.RecordBatch.from_arrays([pa.array([o[k] for o in out], t) for k, t in enumerate(kinds)],
                                         names=["doc_id", "item_id", "start", "stop", "edits"])


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document and benchmark item found in it: bytes from start to stop, and edits.

    Documents are (doc_id, text), items (item_id, text). Letter case of A-Z and the kind of white space don't
    matter. The share EDITS of an item's bytes may differ. Items of under SHORTEST bytes must stand in a text without edits and
    not as part of a word, those of under Q bytes as whole words between white space. Null, empty and blank texts and items match nothing.
    A row that occurs twice gives its matches twice. The items are searched for in blocks of bounded size.
    """
    spark = docs.sparkSession
    wanted = benchmark.select(F.col("item_id").cast("long"), "text").where(F.trim("text") != "").distinct()
    size = wanted.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks, found = math.ceil(size / BLOCK_BYTES), spark.createDataFrame([], MATCHES)
    for k in range(blocks):
        rows = wanted.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == k).collect()
        if rows:
            items = index_items([(r.item_id, r.text) for r in sorted(rows, key=str)])
            new = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(partial(_search, items), MATCHES)
            found = new if k == 0 else found.unionByName(new)
    return found


def benchmark_passages_job(spark: SparkSession, base: str) -> DataFrame:
    """All benchmark items found in documents."""
    return find_benchmark_passages(spark.read.parquet(f"{base}/documents.parquet"), spark.read.parquet(f"{base}/benchmark.parquet"))
