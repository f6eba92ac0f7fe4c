"""Training sequences cut from single documents, with lengths that are powers of two.

A document's tokens are cut as its length is written in binary: pieces of the longest
length first, then one piece for every bit of the rest. Each piece is a sequence of its
own, so no sequence holds two documents and none needs padding. Sequences are stored by
length; a batch drawn from one folder is rectangular as it is.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairlens.llm.byte_bpe import ByteEncoder
from pairlens.llm.fragments import tokenizer_json
from pairlens.llm.text import slices
from pairlens.session import scratch_folder

#: ``task`` and ``place`` number the pieces of one length within the task that cut them.
PIECES = "doc_id long, start long, ids binary, doc_tokens long, length int, task int, place long"


def binary_pieces(tokens: int, longest: int) -> list[int]:
    """Powers of two that add up to ``tokens``, in descending order, none above ``longest``."""
    whole, rest = divmod(tokens, longest)
    return [longest] * whole + [1 << b for b in reversed(range(rest.bit_length())) if rest >> b & 1]


@lru_cache(maxsize=1)
def _encoder(spec: str) -> ByteEncoder:
    return ByteEncoder(spec)


def _cut(spec: str, end_id: int, longest: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    task, places = TaskContext.get().partitionId(), Counter()
    end = np.array([end_id], dtype="<u4").tobytes()
    kinds = [pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int32(), pa.int32(), pa.int64()]
    names = ["doc_id", "start", "ids", "doc_tokens", "length", "task", "place"]
    for part in slices(batches, 1):
        rows = []
        for doc, ids in zip(part.column(0).to_pylist(), _encoder(spec).encode(part.column(1), end), strict=True):
            start, tokens = 0, len(ids) // 4
            for length in binary_pieces(tokens, longest):
                rows.append((doc, start, ids[4 * start : 4 * (start + length)], tokens, length, task, places[length]))
                places[length] += 1
                start += length
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names=names)


def write_sequences(docs: DataFrame, folder: str, spec: str, end_id: int, longest: int = 2048) -> None:
    """Writes the token sequences of all documents to ``folder``, one subfolder for each length.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. ``end_id`` follows the tokens of every
    document, so null and empty texts give one sequence of one token. ``spec`` is a tokenizer's JSON text.
    Rows without a doc_id, or with one that others have too, are cut like all others.
    """
    if longest & (longest - 1) or not 1 <= longest < 1 << 31:
        raise ValueError("the longest length must be a power of two below 2 ** 31")
    cut = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(partial(_cut, spec, end_id, longest), PIECES)
    cut.write.partitionBy("length").parquet(folder)


def read_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The sequences that ``write_sequences`` wrote, numbered so that those of one length follow each other.

    Returns ``sequence_id, length, doc_id, start`` (the document's tokens before the sequence), ``doc_tokens``
    and ``ids``, packed as little-endian unsigned 32-bit integers. A number is made of the length's exponent, the task that
    wrote the sequence and its place there, so it needs no count of the others.
    """
    number = "CAST(bit_count(length - 1) AS LONG) << 58 | CAST(task AS LONG) << 34 | place"
    return spark.read.schema(PIECES).parquet(folder).select(
        F.expr(number).alias("sequence_id"), "length", "doc_id", "start", "doc_tokens", "ids")


def packing_job(spark: SparkSession, base: str) -> DataFrame:
    """Packs all documents into sequences of at most 2048 tokens and checks them in as read back.

    Every sequence is one piece of one document, so each piece lies at offset 0.
    """
    folder = scratch_folder(spark, "sequences") + "/sequences"
    write_sequences(spark.read.parquet(f"{base}/documents.parquet"), folder, tokenizer_json("byte_bpe_50k.json"), end_id=1)
    return read_sequences(spark, folder).select(
        "doc_id", "start", F.col("length").cast("long").alias("length"), F.crc32("ids").alias("ids_crc32"), "doc_tokens",
        "sequence_id", F.lit(0).cast("long").alias("offset"))
