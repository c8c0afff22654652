"""Keyed merges over immutable files.

Plain Parquet has no ``MERGE``, so a merge is a DataFrame transform: reduce
the source to one row per key, keep the target rows whose key is absent from
it, and add the source rows.  Reductions use ``max_by`` over a struct, which
Spark evaluates as a partial aggregate on each map task, so a hot key costs
one row per task before the shuffle rather than all of its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """One row per key: the row that is greatest by ``order`` (last write wins).

    ``order`` should end in columns that make it unique within a key.
    """
    others = [c for c in df.columns if c not in keys]
    order_struct = F.struct(*[F.col(c) if isinstance(c, str) else c for c in order])
    picked = df.groupBy(*keys).agg(
        F.max_by(F.struct(*others), order_struct).alias("_row"))
    return picked.select(*keys, *[F.col(f"_row.`{c}`").alias(c) for c in others]).select(df.columns)


def merge_upsert(target: DataFrame | None, source: DataFrame, keys: Sequence[str],
                 order: Sequence[Column | str] | None = None) -> DataFrame:
    """Replace matched rows, insert the rest, delete nothing.

    The source is first reduced to one row per key (the greatest by
    ``order``).  With no target the source seeds it.
    """
    src = latest_per_key(source, keys, order) if order else source
    if target is None:
        return src
    kept = target.join(src.select(*keys), [target[k].eqNullSafe(src[k]) for k in keys], "left_anti")
    return kept.unionByName(src.select(target.columns))


def update_matched(target: DataFrame, updates: DataFrame, keys: Sequence[str],
                   columns: Sequence[str]) -> DataFrame:
    """Overwrite ``columns`` of target rows that have an update (even with
    NULL); rows without one are unchanged and nothing is inserted.

    ``updates`` must hold at most one row per key.
    """
    u = updates.select(*keys, *[F.col(c).alias(f"_new_{c}") for c in columns],
                       F.lit(True).alias("_matched"))
    joined = target.join(u, list(keys), "left")
    return joined.select(*[
        F.when(F.col("_matched"), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c)
        if c in columns else F.col(c) for c in target.columns])


def extract_since(df: DataFrame, ts: str, mark) -> DataFrame:
    """Rows stamped strictly after the high-water ``mark``."""
    return df.where(F.col(ts) > F.lit(mark).cast("timestamp"))


def next_mark(extracted: DataFrame, ts: str, mark) -> DataFrame:
    """One row ``next_mark``: the greatest extracted time, or the old mark
    when nothing was extracted."""
    return extracted.agg(F.coalesce(F.max(ts), F.lit(mark).cast("timestamp")).alias("next_mark"))


def merge_into_table(source: DataFrame, table: str, keys: Sequence[str],
                     order: Sequence[str] | None = None) -> None:
    """Upsert ``source`` into a catalog table that supports ``MERGE``.

    This is the path for keyed tables too large to rewrite per batch: only
    the files holding matched keys are rewritten by the table format.  The
    source is first reduced to one row per key; with ``order`` (columns that
    are stored in the table too), a row replaces the stored one only when it
    is newer, so replayed or late batches never overwrite newer state.
    Plain Parquet tables do not support ``MERGE``; use
    :class:`keelson.streaming.tables.StateTable` for those.
    """
    src = latest_per_key(source, keys, list(order)) if order else source
    s = src.alias("s")
    t = table.split(".")[-1].strip("`")
    cond = F.expr(" AND ".join(f"`{t}`.`{k}` <=> s.`{k}`" for k in keys))
    merge = s.mergeInto(table, cond)
    if order:
        newer = " OR ".join(
            "(" + " AND ".join([f"s.`{c}` = `{t}`.`{c}`" for c in order[:i]]
                               + [f"s.`{o}` > `{t}`.`{o}`"]) + ")"
            for i, o in enumerate(order))
        merge = merge.whenMatched(F.expr(newer)).updateAll()
    else:
        merge = merge.whenMatched().updateAll()
    merge.whenNotMatched().insertAll().merge()
