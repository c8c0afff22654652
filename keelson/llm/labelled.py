"""Attaching training labels to documents."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BROADCAST_ROWS = 2_000_000  # about 30 MB


def held_out(doc_id: Column) -> Column:
    """A third of all ids, whose labels no model learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def with_label(docs: DataFrame, labels: DataFrame, name: str) -> DataFrame:
    """``docs`` with a column ``label``: ``labels.name`` (0 or 1) of rows to learn
    from, else NULL.  An id labelled twice counts by its smallest label.  The
    labels are sent to the documents while they are few."""
    known = labels.where(F.col(name).isin(0, 1) & ~held_out(F.col("doc_id"))).groupBy("doc_id").agg(
        F.min(name).cast("int").alias("label"))
    few = known.count() <= BROADCAST_ROWS
    return docs.drop("label").join(F.broadcast(known) if few else known, "doc_id", "left")


def logistic_fit(features: np.ndarray, labels: np.ndarray, counts: np.ndarray | None = None,
                 penalty: float = 1.0) -> np.ndarray:
    """Weights of a logistic regression, the last one for the constant (Newton)."""
    x = np.column_stack([features, np.ones(len(features))])
    counts = np.ones(len(x)) if counts is None else counts
    ridge = np.diag([penalty] * (x.shape[1] - 1) + [1e-3])
    weights = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (counts * (labels - p)) - ridge @ weights
        step = np.linalg.solve((x.T * (counts * p * (1 - p))) @ x + ridge, slope)
        weights += step * min(1.0, 3 / max(1e-9, math.sqrt(float(step @ step))))
        if np.abs(step).max() < 1e-8:
            break
    return weights
