"""Keeping chosen rows of a table of documents.

Operators tell documents apart by ``doc_id``.  Where an id is repeated, its rows are
told apart by id and text instead, so that no text is lost with another one's row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.llm.labelled import BROADCAST_ROWS
from keelson.llm.staging import staged

ROW_KEY = "_row_key"


def sent(rows: DataFrame) -> DataFrame:
    """A stored table, to be sent to the texts while it is small: else the join moves
    them all."""
    return F.broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows


def with_row_keys(docs: DataFrame) -> DataFrame:
    """``docs`` with a key for each row: its ``doc_id``, or a hash of id and text if
    others have the same id.  Rows that are equal in both share a key, and rows without
    an id have none."""
    repeated = staged(docs.where(F.col("doc_id").isNotNull()).groupBy("doc_id").agg(
        F.count(F.lit(1)).alias("rows")).where("rows > 1").select("doc_id"), "repeated-ids")
    own = F.col("doc_id").cast("long")
    if repeated.isEmpty():
        return docs.withColumn(ROW_KEY, own)
    several = docs.join(sent(repeated), "doc_id", "left_semi").withColumn(ROW_KEY, F.xxhash64("doc_id", "text"))
    return several.unionByName(docs.join(sent(repeated), "doc_id", "left_anti").withColumn(ROW_KEY, own))


def as_documents(keyed: DataFrame) -> DataFrame:
    """The rows' keys as ``doc_id``, and their texts."""
    return keyed.select(F.col(ROW_KEY).alias("doc_id"), "text")


def keep_rows(keyed: DataFrame, verdicts: DataFrame) -> DataFrame:
    """The rows whose key is ``kept`` in ``verdicts`` (doc_id, kept), one for each,
    without the keys.

    Rows without a key stay, since nothing was decided about them.  Most rows of a
    corpus stay, so the texts are only told which ones go.  Keys listed more than once,
    which a sound corpus lacks, need their rows compared.
    """
    counted = verdicts.groupBy(F.col("doc_id").alias(ROW_KEY)).agg(
        F.max("kept").alias("kept"), F.count(F.lit(1)).alias("rows"))
    marked = staged(counted.where("not kept or rows > 1"), "verdicts")
    left = keyed.join(sent(marked.select(ROW_KEY)), ROW_KEY, "left_anti")
    several = marked.where("kept").select(ROW_KEY)
    if not several.isEmpty():
        left = left.unionByName(keyed.join(sent(several), ROW_KEY, "left_semi").dropDuplicates([ROW_KEY]))
    return left.drop(ROW_KEY)
