"""Documents whose statistics are unlike those of their language and source.

Each document gets a vector of four transformed text statistics. For every pair of
language and source, the minimum covariance determinant finds centre and spread of
the most compact three quarters of the vectors, by repeated concentration steps
over all documents; documents too far from the centre, by Mahalanobis distance, are
rejected. A null language or source counts as an empty string.
"""

from __future__ import annotations

import math
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pairlens.llm.text import SPACE, add_text_columns, mix, shingles, utf8, words
from pairlens.session import Materializer

SIZE = 4
#: Share of a group's vectors that centre and spread are taken from.
SHARE = 0.75
#: Least standard deviation of log word length and of the roots of the shares of
#: symbols, repeated lines and repeated words. In a group that has none of these, one repeated line
#: among three is no reason to reject, but each statistic alone can be.
LEAST = (0.05, 0.06, 0.17, 0.14)
#: A group's estimate is drawn to that of all documents as by so many more vectors.
PRIOR = 50
#: A group's rows are dealt over so many splits when they meet what was found for the group,
#: so a group that holds much of the corpus is never handled by one task.
SPLITS = 32
#: Chance that a vector from a group's normal distribution is rejected.
REJECTED = 1e-4

_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_LINE_END = np.arange(256) == 10
_ROW = np.uint64(0xD6E8FEB86659FD93)

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines")
VECTOR = [f"x{i}" for i in range(SIZE)]
PAIRS = list(combinations_with_replacement(range(SIZE), 2))


def text_counts(texts: pa.Array) -> list[np.ndarray]:
    """The COUNTS of each text; lines count if they hold a word."""
    data, begins = utf8(texts)
    rows = len(texts)

    def total(mask: np.ndarray, ends: np.ndarray = begins) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(mask)])[ends])

    found = words(data, begins)
    n_words = np.bincount(found.row, minlength=rows)
    word_chars = total(~SPACE[data] & ((data < 0x80) | (data >= 0xC0)))
    lines = words(data, begins, between=_LINE_END)
    full = total(~SPACE[data], np.append(lines.start, len(data))) > 0 if len(lines.start) else np.zeros(0, dtype=bool)
    line_row = lines.row[full]
    line_keys = mix(lines.key[full] + line_row.astype(np.uint64) * _ROW)
    _, first = np.unique(line_keys, return_index=True)
    n_lines = np.bincount(line_row, minlength=rows)
    n_dup_lines = n_lines - np.bincount(line_row[first], minlength=rows)

    windows, starts = shingles(found, rows, 3)
    owned = np.diff(starts)
    keys = mix(windows + np.repeat(np.arange(rows, dtype=np.uint64) * _ROW, owned))
    ordered = np.sort(keys)
    again = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    covered = np.zeros(len(found.row) + 2, dtype=bool)
    if len(again):
        shift = np.repeat(np.cumsum(n_words) - n_words - starts[:-1], owned)
        hits = (np.arange(len(keys)) + shift)[again[np.minimum(np.searchsorted(again, keys), len(again) - 1)] == keys]
        for k in range(3):
            covered[hits + k] = True
    n_repeat = np.bincount(found.row[covered[: len(found.row)]], minlength=rows)
    return [n_words, word_chars, total(_SYMBOL[data]), n_dup_lines, n_repeat, n_lines]


def add_text_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """Adds the COUNTS of each whole text; a null text has none of anything."""
    return add_text_columns(docs, text, text_counts, [T.StructField(c, T.LongType()) for c in COUNTS])


def base_failed() -> Column:
    """Fewer than 50 words, or more than half of the words in repeated three-word windows."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def _vector() -> list[Column]:
    size = F.greatest("n_words", F.lit(1))
    return [
        F.log(F.greatest("word_chars", F.lit(1)) / size),
        F.sqrt(F.col("n_symbols") / size),
        F.sqrt(F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1))),
        F.sqrt(F.col("n_repeat_words") / size),
    ]


def _even_chi2(x: float) -> list[float]:
    """Distribution functions of chi-square with SIZE and SIZE + 2 degrees of freedom (SIZE is even)."""
    terms = [(x / 2) ** j / math.factorial(j) for j in range(SIZE // 2 + 1)]
    return [1 - math.exp(-x / 2) * sum(terms[:k]) for k in (SIZE // 2, SIZE // 2 + 1)]


def _chi2_quantile(share: float) -> float:
    low, high = 0.0, 1000.0
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (middle, high) if _even_chi2(middle)[0] < share else (low, middle)
    return low


def _sums() -> list[Column]:
    return [F.count("*").alias("n"), *(F.sum(x).alias(f"s{i}") for i, x in enumerate(VECTOR)),
            *(F.sum(F.col(VECTOR[i]) * F.col(VECTOR[j])).alias(f"s{i}{j}") for i, j in PAIRS)]


def _moments(row) -> np.ndarray:
    """Means of 1, x and x x' from a row of sums, as one vector."""
    values = np.array([row["n"], *(row[f"s{i}"] or 0.0 for i in range(SIZE)), *(row[f"s{i}{j}"] or 0.0 for i, j in PAIRS)])
    return values / max(values[0], 1)


def _estimates(sums: DataFrame, pooled: np.ndarray) -> DataFrame:
    """Centre, inverse covariance and log determinant of each group, from its sums."""
    names = [f"m{i}" for i in range(SIZE)] + [f"p{i}{j}" for i, j in PAIRS] + ["logdet"]
    # three quarters of a normal sample spread less than the whole
    scale = SHARE / _even_chi2(_chi2_quantile(SHARE))[1]

    def run(batches):
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                moments = (_moments(row) * row["n"] + PRIOR * pooled) / (row["n"] + PRIOR)
                mean, second = moments[1 : SIZE + 1], np.zeros((SIZE, SIZE))
                for (i, j), v in zip(PAIRS, moments[SIZE + 1 :], strict=True):
                    second[i, j] = second[j, i] = v
                spread = scale * (second - np.outer(mean, mean)) + np.diag(np.square(LEAST))
                inverse = np.linalg.inv(spread)
                out.append([*mean, *(inverse[i, j] * (1 if i == j else 2) for i, j in PAIRS), np.linalg.slogdet(spread)[1]])
            columns = [pa.array(c, pa.float64()) for c in zip(*out, strict=True)] if out else [pa.array([], pa.float64())] * len(names)
            yield pa.RecordBatch.from_arrays([batch.column("grp"), batch.column("n"), *columns], names=["grp", "n", *names])

    return sums.mapInArrow(run, "grp string, n long, " + ", ".join(f"{c} double" for c in names))


def _distance() -> Column:
    off = [F.col(VECTOR[i]) - F.col(f"m{i}") for i in range(SIZE)]
    return sum((F.col(f"p{i}{j}") * off[i] * off[j] for i, j in PAIRS), F.lit(0.0))


def _join_groups(rows: DataFrame, found: DataFrame, how: str = "inner") -> DataFrame:
    """Rows (grp, split, ...) with what was found for their group."""
    copies = found.withColumn("split", F.explode(F.sequence(F.lit(0), F.lit(SPLITS - 1))))
    return rows.join(copies, ["grp", "split"], how)


def group_estimates(vectors: DataFrame, keep) -> DataFrame:
    """The minimum-covariance-determinant estimate of each group (grp, split, x0, x1, ...).

    ``keep`` writes a frame and returns it as read back. Concentration steps go on until
    the mean log determinant no longer falls by a thousandth.
    """
    # start: the vectors nearest to the medians, in units of the quartile distances
    quartiles = vectors.groupBy("grp").agg(*(F.percentile_approx(x, [0.25, 0.5, 0.75], 1000).alias(f"q{i}") for i, x in enumerate(VECTOR)))
    near = sum((F.pow((F.col(x) - F.col(f"q{i}")[1]) / ((F.col(f"q{i}")[2] - F.col(f"q{i}")[0]) / 1.35 + LEAST[i]), 2)
                for i, x in enumerate(VECTOR)), F.lit(0.0))
    measured = _join_groups(vectors, quartiles).select("grp", "split", *VECTOR, near.alias("distance"))
    before, best = math.inf, None
    while True:
        cuts = measured.groupBy("grp").agg(F.percentile_approx("distance", SHARE, 1000).alias("cut"))
        sums = keep(_join_groups(measured, cuts).where("distance <= cut").groupBy("grp").agg(*_sums()))
        pooled = _moments(sums.agg(*(F.sum(c).alias(c) for c in sums.columns[1:])).first())
        found = keep(_estimates(sums, pooled))
        now = found.agg(F.sum(F.col("n") * F.col("logdet")) / F.sum("n")).first()[0]
        if now is None or now > before - 1e-3:
            return found if best is None else best
        before, best = now, found
        measured = _join_groups(vectors, found).select("grp", "split", *VECTOR, _distance().alias("distance"))


def judge_documents(docs: DataFrame) -> DataFrame:
    """Per document (doc_id, text, lang, source) its counts, base_failed, distance and kept.

    Estimates come from documents that pass the base rules; documents that fail them are never
    kept and have no distance.
    """
    keep = Materializer(docs.sparkSession, "outliers")
    group = F.concat_ws("\u0001", F.coalesce("lang", F.lit("")), F.coalesce("source", F.lit(""))).alias("grp")
    split = F.pmod(F.xxhash64("doc_id", F.length("text")), F.lit(SPLITS)).cast("int").alias("split")
    counted = add_text_counts(docs.select("doc_id", group, split, "text")).drop("text")
    counted = keep(counted.select("*", base_failed().alias("base_failed"), *(x.alias(n) for x, n in zip(_vector(), VECTOR, strict=True))))
    estimates = group_estimates(counted.where(~F.col("base_failed")).select("grp", "split", *VECTOR), keep)
    limit = _chi2_quantile(1 - REJECTED)
    distance = F.when(~F.col("base_failed"), _distance())
    return _join_groups(counted, estimates.drop("n"), "left").select(
        "doc_id", *COUNTS[:5], "base_failed", F.coalesce(distance <= limit, F.lit(False)).alias("kept"), distance.alias("distance"))


def outliers_job(spark: SparkSession, base: str) -> DataFrame:
    """Judges every document by the statistics of its language and source."""
    return judge_documents(spark.read.parquet(f"{base}/documents.parquet"))
