"""Which captured pages were on a list at the time they were fetched.

Lists change: an entry is added one day and taken off another.  Its dated
changes become intervals in which it was listed, and an as-of join finds, for
every capture, the entries in force at its fetch time.  So a page is judged by
what was known then, and judging again later gives the same answer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ADDRESS = r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)(?::[0-9]*)?(/[^?#]*)?"


def listed_intervals(changes: DataFrame) -> DataFrame:
    """Intervals ``since`` (inclusive) to ``until`` (exclusive, NULL if open) in
    which each entry of each list was in force.

    ``changes`` has ``list``, ``entry``, ``changed_at`` and ``listed``.  Of
    changes at one moment, one that lists wins.  Rows with a NULL are ignored.
    """
    sound = changes.dropna(subset=["list", "entry", "changed_at", "listed"]).groupBy(
        "list", F.lower("entry").alias("entry"), "changed_at").agg(F.max("listed").alias("listed"))
    in_time = Window.partitionBy("list", "entry").orderBy("changed_at")
    return sound.withColumn("until", F.lead("changed_at").over(in_time)).where("listed").select(
        "list", "entry", F.col("changed_at").alias("since"), "until")


def entries_for(url: Column) -> Column:
    """Every entry that would cover a URL: its host and each parent domain, alone
    and with each folder of the path (``example.com/a/b``).  None for text that is
    no URL with a host."""
    host = F.rtrim(F.lower(F.regexp_extract(url, ADDRESS, 1)), F.lit("."))
    labels = F.split(host, r"\.")
    domains = F.transform(labels, lambda _, i: F.array_join(F.slice(labels, i + 1, F.size(labels)), "."))
    folders = F.filter(F.split(F.lower(F.regexp_extract(url, ADDRESS, 2)), "/"), lambda x: x != "")
    paths = F.transform(folders, lambda _, i: F.concat(F.lit("/"), F.array_join(F.slice(folders, F.lit(1), i + 1), "/")))
    entries = F.transform(domains, lambda d: F.transform(F.concat(F.array(F.lit("")), paths), lambda p: F.concat(d, p)))
    return F.when(host != "", F.array_distinct(F.flatten(entries)))


def judge_captures(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """Judge each capture (page_id, url, fetched_at) by the lists of its time.

    Returns ``page_id``, ``url``, ``fetched_at``, ``blocked``, the ``lists`` that
    have it in name order, and ``entry``, the longest entry that covers it, with
    ``listed_since``.  Captures equal in all three columns are one.  Captures
    without a time or a URL with a host match no entry.
    """
    asked = captures.select("page_id", "url", "fetched_at", F.explode_outer(entries_for(F.col("url"))).alias("key"))
    lists = listed_intervals(changes)
    in_force = (asked["key"] == lists["entry"]) & (asked["fetched_at"] >= lists["since"]) & (
        lists["until"].isNull() | (asked["fetched_at"] < lists["until"]))
    best = F.max(F.when(F.col("entry").isNotNull(), F.struct(F.length("entry").alias("n"), "entry", "since")))
    # A page meets an entry once per list, so the sets stay as short as the list of lists.
    return asked.join(lists, in_force, "left").groupBy("page_id", "url", "fetched_at").agg(
        F.array_sort(F.collect_set("list")).alias("lists"), best.alias("best")).select(
        "page_id", "url", "fetched_at", (F.size("lists") > 0).alias("blocked"), "lists",
        F.col("best.entry").alias("entry"), F.col("best.since").alias("listed_since"))
