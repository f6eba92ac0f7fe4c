"""Token ids in files that give any token without decoding what is around it.

An id is split into bytes, lowest first. The lowest bytes of all ids form the
first level; a bitmap says which ids go on, and their next bytes form the next
level. The place of an id's next byte is the number of set bits before it, which
a rank directory gives in one step and the count of at most 64 bytes. A file holds
whole documents in ascending order of their numbers, with a table of where each begins.
"""

from __future__ import annotations

import json
import struct
import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pairlens.llm.fragments import FragmentEncoder, plain_tokenizer, tokenizer_json
from pairlens.llm.text import SPACE, slices
from pairlens.session import scratch_folder

MAGIC = b"DACTOKS1"
#: Ids per file; a file ends with the document that reaches this number.
FILE_TOKENS = 8 << 20
#: Bytes of a bitmap for each entry of its rank directory.
BLOCK = 64

PARTS = "part int, place int, path string, n_docs long, n_tokens long"
DOCUMENTS = "doc_id long, start long, n_tokens long, ids binary"


class WordEncoder(FragmentEncoder):
    """For vocabularies that ignore letter case and white space.

    Texts are cut before white space and between an ASCII letter and a punctuation
    mark other than an apostrophe, where the tokenizer always splits.
    """

    def __init__(self, spec: str):
        super().__init__(spec)
        left, right = np.divmod(np.arange(1 << 16), 256)
        letter = np.array([bytes([c]).isalpha() for c in range(256)])
        mark = np.array([33 <= c < 127 and not chr(c).isalnum() and c != ord("'") for c in range(256)])
        self.apart = ~SPACE[left] & SPACE[right] | letter[left] & mark[right]
        self.added = [t.content.encode().lower() for t in self.tokenizer.get_added_tokens_decoder().values() if t.content]
        for token in self.tokenizer.get_added_tokens_decoder().values():
            codes = np.frombuffer(token.content.encode(), dtype=np.uint8).astype(np.uint16)
            self.apart[codes[:-1] << 8 | codes[1:]] = False
        bare = json.loads(spec) | {"normalizer": None, "pre_tokenizer": None}
        self.bare = plain_tokenizer(json.dumps(bare))

    def prepare(self, data: bytes) -> bytes:
        lower = data.lower()
        out = bytearray(lower)
        # added tokens stand for themselves in one spelling only
        for token in self.added:
            at = lower.find(token)
            while at >= 0:
                out[at : at + len(token)] = data[at : at + len(token)]
                at = lower.find(token, at + 1)
        return bytes(out)

    def ids_of(self, fragments: list[str]) -> list[list[int]]:
        """Single words of ASCII letters need neither normalising nor splitting."""
        words = [f.strip(" \t\n\v\f\r") for f in fragments]
        plain = [w.isascii() and w.isalpha() for w in words]
        simple = iter(self.bare.encode_batch_fast([w for w, p in zip(words, plain, strict=True) if p]))
        others = iter(super().ids_of([w for w, p in zip(words, plain, strict=True) if not p]))
        return [next(simple).ids if p else next(others) for p in plain]

    def cuts(self, data: np.ndarray) -> np.ndarray:
        return np.flatnonzero(self.apart[data[:-1].astype(np.uint16) << 8 | data[1:]]) + 1


@lru_cache(maxsize=2)
def _encoder(spec: str) -> WordEncoder:
    return WordEncoder(spec)


def pack(doc_ids: list[int | None], counts: np.ndarray, ids: np.ndarray) -> bytes:
    """A file's content: the documents' numbers, their token counts, and all ids in order."""
    arrays = {
        "known": np.array([d is not None for d in doc_ids], dtype=np.uint8),
        "doc_id": np.array([d or 0 for d in doc_ids], dtype="<i8"),
        "begins": np.concatenate([[0], np.cumsum(counts)]).astype("<i8"),
    }
    level = 0
    while len(ids):
        more = ids > 255
        bits = np.packbits(more, bitorder="little")
        ones = np.add.reduceat(np.bitwise_count(bits).astype("<i8"), np.arange(0, len(bits), BLOCK))
        arrays |= {f"bytes{level}": ids.astype(np.uint8), f"bits{level}": bits,
                   f"ranks{level}": np.concatenate([[0], np.cumsum(ones)]).astype("<i8")}
        ids = ids[more] >> 8
        level += 1
    parts, table, at = [], {}, 0
    for name, values in arrays.items():
        table[name] = [values.dtype.str, at, len(values)]
        parts.append(values.tobytes())
        at += len(parts[-1])
    head = json.dumps(table).encode()
    return b"".join([MAGIC, struct.pack("<I", len(head)), head, *parts])


class TokenFile:
    """Reads single tokens, ranges or documents of a file by the bytes they need."""

    def __init__(self, file: pa.NativeFile):
        self.file = file
        magic, length = struct.unpack("<8sI", file.read_at(12, 0))
        if magic != MAGIC:
            raise ValueError("not a token file")
        self.table = json.loads(file.read_at(length, 12))
        self.base = 12 + length

    def read(self, name: str, start: int = 0, stop: int | None = None) -> np.ndarray:
        kind, at, count = self.table[name]
        stop = count if stop is None else min(stop, count)
        width = np.dtype(kind).itemsize
        return np.frombuffer(self.file.read_at((stop - start) * width, self.base + at + start * width), dtype=kind)

    def tokens(self, start: int, stop: int) -> np.ndarray:
        """The ids from one place to another, as unsigned 32-bit integers."""
        out = np.zeros(stop - start, dtype="<u4")
        where, level = np.arange(stop - start), 0
        while stop > start:
            out[where] |= self.read(f"bytes{level}", start, stop).astype("<u4") << np.uint32(8 * level)
            block = start // (8 * BLOCK)
            bits = np.unpackbits(self.read(f"bits{level}", block * BLOCK, -(-stop // 8)), bitorder="little")
            offset = start - block * 8 * BLOCK
            more = bits[offset : offset + stop - start].astype(bool)
            start = int(self.read(f"ranks{level}", block, block + 1)[0]) + int(bits[:offset].sum())
            where, level = where[more], level + 1
            stop = start + len(where)
        return out


def write_token_files(docs: DataFrame, folder: str, spec: str, end_id: int | None = None) -> DataFrame:
    """Encodes ``docs`` (doc_id, text) into token files and returns their list.

    The files follow each other in ascending ``doc_id`` (nulls first). Null and empty texts hold
    only the end id, if one is given. Only files named in the list count: a task
    that is run again writes files of its own.
    """
    end = b"" if end_id is None else struct.pack("<I", end_id)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder if "://" in folder or folder.startswith("file:") else f"file://{folder}")
        part, place = TaskContext.get().partitionId(), 0
        numbers, packed, held = [], [], 0

        def flush():
            path = f"part-{part:06d}-{place:04d}-{uuid.uuid4().hex}.tokens"
            counts = np.array([len(x) // 4 for x in packed], dtype=np.int64)
            with store.open_output_stream(f"{root}/{path}") as out:
                out.write(pack(numbers, counts, np.frombuffer(b"".join(packed), dtype="<u4")))
            values = [part, place, path, len(numbers), int(counts.sum())]
            kinds = [pa.int32(), pa.int32(), pa.string(), pa.int64(), pa.int64()]
            return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(values, kinds, strict=True)],
                                              names=["part", "place", "path", "n_docs", "n_tokens"])

        for rows in slices(batches, 1):
            numbers += rows.column(0).to_pylist()
            new = _encoder(spec).encode(rows.column(1), end)
            packed += new
            held += sum(map(len, new)) // 4
            if held >= FILE_TOKENS:
                yield flush()
                numbers, packed, held, place = [], [], 0, place + 1
        if numbers:
            yield flush()

    spark = docs.sparkSession
    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(write, PARTS).write.parquet(f"{folder}/list")
    return spark.read.parquet(f"{folder}/list")


def read_token_files(files: DataFrame, folder: str) -> DataFrame:
    """All documents in token files: number, place of the first id among all ids, count, and packed ids."""
    parts = files.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    before = parts.select("part", (F.sum("total").over(Window.orderBy("part")) - F.col("total")).alias("before"))
    within = Window.partitionBy("part").orderBy("place")
    placed = files.withColumn("inside", F.sum("n_tokens").over(within) - F.col("n_tokens")).join(before, "part")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder if "://" in folder or folder.startswith("file:") else f"file://{folder}")
        for batch in batches:
            for path, first in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                with store.open_input_file(f"{root}/{path}") as opened:
                    file = TokenFile(opened)
                    begins, numbers, known = file.read("begins"), file.read("doc_id"), file.read("known")
                    for a in range(0, len(numbers), 1000):
                        b = min(a + 1000, len(numbers))
                        ids, at = file.tokens(int(begins[a]), int(begins[b])).tobytes(), (begins[a : b + 1] - begins[a]) * 4
                        yield pa.RecordBatch.from_arrays([
                            pa.array(numbers[a:b], mask=known[a:b] == 0),
                            pa.array(begins[a:b] + first),
                            pa.array(np.diff(begins[a : b + 1])),
                            pa.array([ids[x:y] for x, y in zip(at, at[1:], strict=False)], pa.binary()),
                        ], names=["doc_id", "start", "n_tokens", "ids"])

    listed = placed.select("path", (F.col("before") + F.col("inside")).alias("first"))
    return listed.repartition(max(1, files.count())).mapInArrow(read, DOCUMENTS)


def token_files_job(spark: SparkSession, base: str) -> DataFrame:
    """Writes every document's ids, each ended by id 2, to token files and checks them in as read back."""
    folder = scratch_folder(spark, "token-files")
    docs = spark.read.parquet(f"{base}/documents.parquet")
    files = write_token_files(docs, folder, tokenizer_json("word_bpe_49k.json"), end_id=2)
    return read_token_files(files, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
