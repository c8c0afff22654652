"""Ranking, top-k and share-of-total operators.

Rank filters are written as ``rank() <= k`` / ``row_number() = 1`` so that
Spark's window group limit applies: each map task keeps only its local top
rows per group before the shuffle, which keeps a hot group from flooding one
task.  Grand totals come from a one-row aggregate joined by broadcast (its
size is one row by construction), never from an unpartitioned window over
raw rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OrderSpec = Sequence[Column]


def _window(keys: Sequence[str] | None, order: OrderSpec):
    w = Window.partitionBy(*keys) if keys else Window.partitionBy()
    return w.orderBy(*order)


def rank_filter(df: DataFrame, order: OrderSpec, k: int = 1, keys: Sequence[str] | None = None,
                method: str = "rank", out: str = "rnk") -> DataFrame:
    """Rows ranked ``<= k`` (per group of ``keys`` when given).

    ``method`` is ``rank`` (ties kept, gaps), ``dense_rank`` or
    ``row_number`` (ties cut; put tie-breaks in ``order``).
    """
    fn = {"rank": F.rank, "dense_rank": F.dense_rank, "row_number": F.row_number}[method]
    ranked = df.withColumn(out, fn().over(_window(keys, order)))
    return ranked.where(F.col(out) <= k)


def first_per_group(df: DataFrame, keys: Sequence[str], order: OrderSpec,
                    out: str | None = None) -> DataFrame:
    """Exactly one row per group: the first by ``order`` (include tie-breaks)."""
    name = out or "_rn"
    picked = rank_filter(df, order, 1, keys, "row_number", name)
    return picked if out else picked.drop(name)


def top_k(df: DataFrame, order: OrderSpec, k: int) -> DataFrame:
    """The first ``k`` rows by ``order`` (ties cut): a map-side top-k."""
    return df.orderBy(*order).limit(k)


def with_grand_total(df: DataFrame, value: str, out: str) -> DataFrame:
    """Attach ``sum(value)`` over all rows to every row (one-row broadcast)."""
    total = df.agg(F.sum(value).alias(out))
    return df.crossJoin(F.broadcast(total))


def max_equal(df: DataFrame, value: str, keys: Sequence[str] | None = None) -> DataFrame:
    """Rows whose ``value`` equals the maximum (of their group, or overall).

    Computes the maxima with a partial aggregate and joins them back, so the
    full rows are never sorted.
    """
    if not keys:
        top = df.agg(F.max(value).alias("_max"))
        return (df.crossJoin(F.broadcast(top)).where(F.col(value) == F.col("_max"))
                .drop("_max"))
    top = df.groupBy(*keys).agg(F.max(value).alias("_max"))
    cond = [df[k].eqNullSafe(top[k]) for k in keys] + [df[value] == top["_max"]]
    return df.join(top, cond, "inner").select(df["*"])


def pivot_counts(df: DataFrame, keys: Sequence[str], column: str, values: Sequence) -> DataFrame:
    """One count column per listed value of ``column`` (NULL where a group has
    none).  The values are always passed, so no extra job discovers them and
    a value missing from the data still gets its column."""
    return df.groupBy(*keys).pivot(column, list(values)).count()
