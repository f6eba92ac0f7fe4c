"""Text quality judged by which of two compression dictionaries fits a text better.

One zstandard dictionary is built from good texts, one from bad ones. A text is
compressed with each; the difference of the two sizes, divided by the text's
length and by the larger size, goes through a logistic curve fitted on labelled
texts that neither dictionary has seen.
"""

from __future__ import annotations

from functools import lru_cache, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pairlens.llm.labels import fit_logistic, labelled_sample, probability, remainder
from pairlens.llm.text import add_text_columns

#: Labelled documents per class that the model is fitted on, and the longest of them in characters.
SAMPLE, LONGEST = 3000, 20_000
DICTIONARY_BYTES = 112_640


class CompressionModel(NamedTuple):
    good: bytes
    bad: bytes
    weights: list[float]


@lru_cache(maxsize=4)
def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    if not dictionary:
        return zstandard.ZstdCompressor(level=3, write_content_size=False)
    return zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(dictionary), write_content_size=False)


def size_differences(texts: list[bytes], good: bytes, bad: bytes) -> np.ndarray:
    """Per text, how much smaller the good dictionary makes it, by the text's length and by the larger size."""
    sizes = np.array([[len(_compressor(d).compress(t)) for d in (good, bad)] for t in texts], dtype=float).reshape(-1, 2)
    lengths = np.array([max(len(t), 1) for t in texts], dtype=float)
    gain = sizes[:, 1] - sizes[:, 0]
    return np.column_stack([10 * gain / lengths, 10 * gain / sizes.max(axis=1, initial=1)])


def _dictionary(texts: list[bytes]) -> bytes:
    """A trained dictionary; too few texts for the trainer give an empty one."""
    size = min(DICTIONARY_BYTES, sum(map(len, texts)) // 4)
    try:
        return zstandard.train_dictionary(size, texts).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b""


def fit_compression_model(docs: DataFrame, labels: DataFrame, label: str = "quality") -> CompressionModel:
    """Fits on at most SAMPLE documents per class, of up to LONGEST characters each.

    Half of the sample builds the dictionaries and half the calibration, with the
    classes weighted as among all labels. Without labelled texts every score is 0.5.
    """
    short = docs.where(F.length("text").between(1, LONGEST))
    rows = sorted(labelled_sample(short, labels, label, SAMPLE).select("doc_id", "label", "text").collect())
    texts = {k: [r.text.encode() for r in rows if r.label == k] for k in (0, 1)}
    good, bad = (_dictionary(texts[k][::2]) for k in (1, 0))
    held = [(t, k) for k in (0, 1) for t in texts[k][1::2]]
    if not held:
        return CompressionModel(good, bad, [0.0, 0.0, 0.0])
    weights = fit_logistic(size_differences([t for t, _ in held], good, bad), np.array([k for _, k in held], dtype=float))
    shares = labels.groupBy(F.col(label).cast("int").alias("k")).count().where("k in (0, 1)").collect()
    total = {r.k: r["count"] for r in shares}
    drawn = [max(1, len(texts[k][1::2])) for k in (0, 1)]
    weights[-1] += np.log(total.get(1, 1) / drawn[1]) - np.log(total.get(0, 1) / drawn[0])
    return CompressionModel(good, bad, weights.tolist())


def _score(model: CompressionModel, texts: pa.Array):
    raw = texts.cast(pa.binary()).fill_null(b"").to_pylist()
    found = size_differences(raw, model.good, model.bad)
    return [probability(found @ np.array(model.weights[:-1]) + model.weights[-1])]


def score_quality(docs: DataFrame, model: CompressionModel, text: str = "text", score: str = "score") -> DataFrame:
    """Adds the chance, 0 to 1, that a text is good; null counts as an empty text."""
    return add_text_columns(docs, text, partial(_score, model), [T.StructField(score, T.DoubleType())])


def compression_quality_job(spark: SparkSession, base: str) -> DataFrame:
    """Scores every document; a quarter of them, set aside by number, never takes part in fitting."""
    docs = spark.read.parquet(f"{base}/documents.parquet")
    labels = spark.read.parquet(f"{base}/labels.parquet").where(remainder(4) != 2)
    model = fit_compression_model(docs, labels)
    scored = score_quality(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", (remainder(4) == 2).alias("held_out"), "score",
                         (F.col("score") >= 0.7).cast("int").alias("predicted"))
