"""Text columns as byte arrays, and words and shingles found with NumPy.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return. Every function takes whole texts and treats null as
an empty text.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True

#: Bytes of text handled at once; one longer text is handled alone.
SLICE_BYTES = 1 << 20

_RANDOM = np.random.default_rng(20240229)
_BYTE_KEYS = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64)
_STEP = np.uint64(0x9E3779B97F4A7C15)


class Words(NamedTuple):
    """The words of a slice of texts: row of the text, first byte and hash of each."""

    row: np.ndarray
    start: np.ndarray
    key: np.ndarray


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in one array, and where each text begins (one more entry ends the last)."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    begins = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None or begins[0] == begins[-1]:
        return np.zeros(0, dtype=np.uint8), begins - begins[0]
    return np.frombuffer(data, dtype=np.uint8)[begins[0] : begins[-1]], begins - begins[0]


def slices(batches: Iterator[pa.RecordBatch], text: str | int, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cuts batches into runs of rows whose texts take ``most`` bytes, or one row if its text is longer."""
    for batch in batches:
        sizes = pc.binary_length(batch.column(text)).fill_null(0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        row = 0
        while row < len(ends):
            before = ends[row - 1] if row else 0
            stop = max(row + 1, int(np.searchsorted(ends, before + most, side="right")))
            yield batch.slice(row, stop - row)
            row = stop


def release_memory() -> None:
    """Gives freed memory back; Python workers live on after a task and share their executor's memory."""
    pa.default_memory_pool().release_unused()
    # glibc keeps freed memory until it is asked for it; other C libraries lack the call
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)


def mix(keys: np.ndarray) -> np.ndarray:
    """Spreads 64-bit keys evenly (the finaliser of SplitMix64)."""
    keys = (keys ^ (keys >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    keys = (keys ^ (keys >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return keys ^ (keys >> np.uint64(31))


def words(data: np.ndarray, begins: np.ndarray, fold: bool = False, between: np.ndarray = SPACE) -> Words:
    """All words in order; ``fold`` gives A-Z the keys of a-z; ``between`` marks the bytes that part words."""
    keys = np.where(between, np.uint64(0), _BYTE_KEYS)
    if fold:
        keys[65:91] = keys[97:123]
    space = between[data]
    first = ~space
    first[1:] &= space[:-1]
    heads = begins[:-1][begins[:-1] < begins[1:]]
    first[heads] = ~space[heads]
    start = np.flatnonzero(first)
    if not len(start):
        return Words(start, start, np.zeros(0, dtype=np.uint64))
    place = np.arange(start[0], len(data)) - np.repeat(start, np.diff(start, append=len(data)))
    powers = np.cumprod(np.full(int(place.max()) + 1, _STEP))
    values = keys[data[start[0] :]] * powers[place]
    key = mix(np.add.reduceat(values, start - start[0]))
    return Words(np.searchsorted(begins, start, side="right") - 1, start, key)


def shingles(found: Words, rows: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, and where each text's shingles begin.

    A text with fewer words has its whole word sequence as its one shingle; a text
    without words has none.
    """
    counts = np.bincount(found.row, minlength=rows)
    firsts = np.concatenate([[0], np.cumsum(counts)])
    owned = np.where(counts > 0, np.maximum(counts - size + 1, 1), 0)
    begins = np.concatenate([[0], np.cumsum(owned)])
    at = np.arange(begins[-1]) + np.repeat(firsts[:-1] - begins[:-1], owned)
    last = np.repeat(firsts[1:], owned)
    padded = np.concatenate([found.key, np.zeros(size, dtype=np.uint64)])
    total = np.zeros(len(at), dtype=np.uint64)
    for k in range(size):
        total = total * _STEP + np.where(at + k < last, padded[at + k], np.uint64(0))
    return mix(total), begins


def add_text_columns(df: DataFrame, text: str, compute: Callable, fields: list[T.StructField],
                     most: int = SLICE_BYTES, finish: Callable[[], None] | None = None) -> DataFrame:
    """``df`` with the columns that ``compute`` returns for a slice of its text column.

    ``compute`` takes an Arrow array of texts and returns one sequence for each field. ``finish`` is called when a task ends.
    A new column replaces one of the same name.
    """
    names = [f.name for f in fields]
    kept = [f for f in df.schema.fields if f.name not in names]
    schema = T.StructType([*kept, *fields])
    positions = [i for i, f in enumerate(df.schema.fields) if f.name not in names]
    where = df.columns.index(text)

    def run(batches):
        types = None
        for part in slices(batches, where, most):
            types = types or [_arrow_type(f.dataType) for f in fields]
            made = [pa.array(x, type=kind) for x, kind in zip(compute(part.column(where)), types, strict=True)]
            yield pa.RecordBatch.from_arrays([*(part.column(i) for i in positions), *made], names=schema.names)
        part = made = None
        if finish:
            finish()
        release_memory()

    return df.mapInArrow(run, schema)


def _arrow_type(kind: T.DataType) -> pa.DataType:
    from pyspark.sql.pandas.types import to_arrow_type

    return to_arrow_type(kind)
