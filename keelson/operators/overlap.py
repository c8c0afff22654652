"""How many owners two items share, without a task for each owner."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.operators.ranking import rank_filter

TASK_PAIRS = 1_000_000  # that one task brings together or counts


def tasks_for_pairs(owned: DataFrame, owner: str) -> int:
    """How many tasks the pairs of items that an owner has are spread over."""
    counts = owned.groupBy(owner).agg(F.count(F.lit(1)).alias("items"))
    pairs = counts.agg(F.sum(F.col("items") * F.col("items"))).first()[0] or 0
    return max(int(owned.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-pairs // TASK_PAIRS))


def shared_owners(owned: DataFrame, owner: str, item: str, most: int = 500, both_ways: bool = False,
                  tasks: int | None = None) -> DataFrame:
    """``a``, ``b`` (a < b) and how many owners have ``both``, for all pairs that share one.

    ``owned`` has one row for each owner and item; ``owners_a`` and ``owners_b`` count
    those of each item.  An owner of more than ``most`` items is cut into parts: each
    part's items meet all of the owner's items in a task of their own, so a large owner's
    pairs are spread over many.  Tasks grow in number with the pairs, not in size.

    Items are dealt into groups, and the pairs of two groups are a ``cell``, which is one
    partition.  So a popular item's pairs are spread, but each item is in few partitions.
    With ``both_ways`` each pair also comes as (b, a), in the same cell.
    """
    tasks = tasks or tasks_for_pairs(owned, owner)
    groups = math.isqrt(tasks - 1) + 1
    counts = owned.groupBy(owner).agg(F.count(F.lit(1)).alias("items"))
    cuts = counts.select(owner, F.ceil(F.col("items") / most).alias("cuts")).where("cuts > 1")
    sizes = owned.groupBy(item).agg(F.count(F.lit(1)).alias("owners"))
    cut = owned.join(sizes, item).join(cuts, owner, "left").select(
        owner, item, "owners", F.pmod(F.xxhash64(item), F.lit(groups)).cast("int").alias("group"),
        F.coalesce("cuts", F.lit(1)).alias("cuts"))
    left = cut.select(owner, F.col(item).alias("a"), F.col("owners").alias("owners_a"), F.col("group").alias("group_a"),
                      F.pmod(F.xxhash64(item), F.col("cuts")).alias("part"))
    right = cut.select(owner, F.col(item).alias("b"), F.col("owners").alias("owners_b"), F.col("group").alias("group_b"),
                       F.explode(F.sequence(F.lit(0).cast("long"), F.col("cuts") - 1)).alias("part"))
    met = left.repartition(tasks, owner, "part").join(right.repartition(tasks, owner, "part"), [owner, "part"])
    # An item next to its number of owners repeats as a whole, so the many rows compress well.
    pairs = met.where("a < b").select(
        "a", "owners_a", "b", "owners_b", (F.col("group_a") * groups + F.col("group_b")).alias("cell"))
    shared = pairs.repartitionById(groups * groups, "cell").groupBy("cell", "a", "b").agg(
        F.count(F.lit(1)).alias("both"), F.min("owners_a").alias("owners_a"), F.min("owners_b").alias("owners_b"))
    if not both_ways:
        return shared
    return shared.select("cell", "both", F.stack(
        F.lit(2), "a", "b", "owners_a", "owners_b", "b", "a", "owners_b", "owners_a").alias("a", "b", "owners_a", "owners_b"))


def most_alike(owned: DataFrame, owner: str, item: str, k: int) -> DataFrame:
    """For each ``item``, the ``k`` ``other`` items whose owners overlap most with its own.

    ``similarity`` is the share of owners of either that own both (``shared``); equal
    shares go to the smaller item, and ``place`` counts from 1.  Each cell of pairs only
    sends on its own first ``k`` of an item.
    """
    tasks = tasks_for_pairs(owned, owner)
    alike = shared_owners(owned, owner, item, both_ways=True, tasks=tasks).select(
        "cell", F.col("a").alias(item), F.col("b").alias("other"), F.col("both").alias("shared"),
        (F.col("both") / (F.col("owners_a") + F.col("owners_b") - F.col("both"))).alias("similarity"))
    order = [F.desc("similarity"), F.asc("other")]
    first = rank_filter(alike, order, k, ["cell", item], "row_number", "place").drop("cell", "place")
    return rank_filter(first.repartition(tasks, item), order, k, [item], "row_number", "place")
