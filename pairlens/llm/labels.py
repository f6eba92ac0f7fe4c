"""Bounded samples of labelled documents, and logistic calibration."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def remainder(divisor: int) -> Column:
    """crc32 of the document number as text, modulo ``divisor``; it sets rows aside for testing."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % divisor


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int) -> DataFrame:
    """Columns doc_id, text and label of at most ``per_class`` random documents with each label, 0 and 1."""
    known = labels.select("doc_id", F.col(label).cast("int").alias("label")).where(F.col("doc_id").isNotNull())
    known = known.groupBy("doc_id").agg(F.min("label").alias("label"))
    picked = [known.where(F.col("label") == k).orderBy(F.xxhash64("doc_id", F.lit(7))).limit(per_class) for k in (0, 1)]
    # a broadcast of at most 2 * per_class pairs of numbers
    return docs.select("doc_id", "text").join(F.broadcast(picked[0].unionByName(picked[1])), "doc_id")


def fit_logistic(features: np.ndarray, labels: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Weights of a logistic regression by Newton's method; the last is the intercept."""
    x = np.column_stack([features, np.ones(len(features))])
    penalty = np.diag([ridge] * features.shape[1] + [1e-3])

    def loss(w):
        z = x @ w
        return np.logaddexp(0, z).sum() - labels @ z + w @ penalty @ w / 2

    weights, before = np.zeros(x.shape[1]), np.inf
    while (now := loss(weights)) < before - 1e-9 * max(1.0, abs(now)):
        before = now
        chance = probability(x @ weights)
        hessian = (x * (chance * (1 - chance))[:, None]).T @ x + penalty
        step = np.linalg.solve(hessian, x.T @ (labels - chance) - penalty @ weights)
        size = 1.0
        while size > 1e-9 and loss(weights + size * step) > now:
            size /= 2
        weights = weights + size * step
    return weights


def probability(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))
