"""Groups of rows that belong together because they share keys, over any number of steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.session import new_work_dir


def _stored(df: DataFrame) -> DataFrame:
    """``df`` written to the shared folder and read back, which cuts its plan and lets
    Spark split skewed joins with it."""
    path = f"{new_work_dir(df.sparkSession, 'linking')}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def linked_groups(links: DataFrame, member: str, key: str) -> DataFrame:
    """Each ``member`` of ``links`` (member, key) with its ``group``: the smallest member
    that is reachable over shared keys.

    In each round all members of a key move to one of them.  Which one is drawn anew each
    time, so a chain of links takes rounds by the logarithm of its length.  A key with a
    single member left is done and drops out.  Rows with a NULL key link nothing.
    """
    open_links = _stored(links.select(F.col(member).alias("name"), F.col(key).alias("key")).distinct())
    groups = open_links.select(F.col("name").alias(member), F.col("name").alias("group")).distinct()
    step = 0
    while True:
        drawn = F.struct(F.xxhash64("name", F.lit(step)).alias("draw"), "name")
        hosts = _stored(open_links.where(F.col("key").isNotNull()).groupBy("key")
                        .agg(F.min(drawn).alias("host"), F.count(F.lit(1)).alias("names"))
                        .where("names > 1").select("key", "host"))
        if hosts.isEmpty():
            break
        shared = open_links.join(hosts, "key")
        moves = _stored(shared.groupBy("name").agg(F.min("host").getField("name").alias("to")))
        groups = _stored(groups.join(moves, F.col("group") == F.col("name"), "left")
                         .select(member, F.coalesce("to", "group").alias("group")))
        open_links = _stored(shared.join(moves, "name").select(F.col("to").alias("name"), "key").distinct())
        step += 1
    smallest = groups.groupBy("group").agg(F.min(member).alias("smallest"))
    return groups.join(smallest, "group").select(member, F.col("smallest").alias("group"))
