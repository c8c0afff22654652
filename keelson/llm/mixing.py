"""Mixes sources to target weights by entropy balancing.

Every document gets a rate, the number of times the mix should take it.  Among
all rates that give each source its target number of words, entropy balancing
picks those that stay closest to taking every document once.  They have the form
``exp(multiplier * pull)``: one multiplier per source, found by Newton's method
on the convex dual, and a pull that grows from 1 for short documents to 2 for
long ones, so long documents carry more of a cut or a raise and more of the many
short ones keep their place.  Rates stop at ``MOST_COPIES``.

Each Newton step is one aggregation over the documents' sizes; the multipliers,
one number per source, are all that reaches the driver.  Rates become whole
copies from the largest document to the smallest, carrying each rounding error
on to the next, which leaves a source within about one short document of its
target.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm.rows import sent
from keelson.llm.staging import prepare, staged
from keelson.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
MOST_COPIES = 3
LONG_DOCUMENT = 1000  # words at which the pull is half-way from 1 to 2
GROUP_ROWS = 4_000
TOLERANCE = 1e-7


def share_out(sizes: list[int], weights: list[float], most: float = MOST_COPIES) -> list[float]:
    """Share the sum of ``sizes`` by weight, none above ``most`` times its size.

    What a source cannot take is shared again among the others by weight.
    """
    targets: dict[int, float] = {}
    while True:
        free = [i for i in range(len(sizes)) if i not in targets]
        left = sum(sizes) - sum(targets.values())
        total = sum(weights[i] for i in free)
        full = [i for i in free if left * weights[i] / total > most * sizes[i]]
        if not full:
            return [targets[i] if i in targets else left * weights[i] / total for i in range(len(sizes))]
        targets |= {i: float(most * sizes[i]) for i in full}


def _pull(size):
    return 1 + size / (size + LONG_DOCUMENT)


def solve_multipliers(sizes: DataFrame, totals: list[int], targets: list[float]) -> list[float]:
    """Newton's method on the dual; ``sizes`` has (group, size, docs)."""
    spark = sizes.sparkSession
    ratios = [t / s if s else 1.0 for s, t in zip(totals, targets)]
    logs = [math.log(r) if r > 0 else -50.0 for r in ratios]
    low, high = ([min(x, x / 2) for x in logs], [max(x, x / 2) for x in logs])
    now = [(a + b) / 2 for a, b in zip(low, high)]
    open_groups = [i for i, r in enumerate(ratios) if totals[i] and r < MOST_COPIES]
    for i in set(range(len(ratios))) - set(open_groups):
        now[i] = high[i]
    while open_groups:
        steps = spark.createDataFrame([(i, now[i]) for i in open_groups], "group int, multiplier double")
        pull = _pull(F.col("size"))
        wanted = F.exp(F.col("multiplier") * pull)
        words = F.col("docs") * F.col("size") * F.least(wanted, F.lit(float(MOST_COPIES)))
        slope = F.when(wanted < MOST_COPIES, words * pull).otherwise(0.0)
        rows = sizes.join(steps, "group").groupBy("group").agg(
            F.sum(words).alias("words"), F.sum(slope).alias("slope")).collect()
        for row in rows:
            i, gap = row.group, row.words - targets[row.group]
            low[i], high[i] = (low[i], now[i]) if gap > 0 else (now[i], high[i])
            if abs(gap) <= TOLERANCE * targets[i] or high[i] - low[i] < 1e-12:
                open_groups.remove(i)
                continue
            step = now[i] - gap / row.slope if row.slope else math.inf
            now[i] = step if low[i] < step < high[i] else (low[i] + high[i]) / 2
    return [round(x, 9) for x in now]  # sums of floats differ in their last digits from run to run


def whole_copies(sizes: np.ndarray, rates: np.ndarray, most: int = MOST_COPIES) -> np.ndarray:
    """Whole copies of documents given from the largest to the smallest.

    Each gets the number that brings the words taken so far closest to the sum
    of size times rate; documents without words are taken once.
    """
    copies, owed = np.ones(len(sizes), np.int64), 0.0
    for i, (size, rate) in enumerate(zip(sizes.tolist(), rates.tolist())):
        if size:
            owed += size * rate
            copies[i] = min(most, max(0, round(owed / size)))
            owed -= size * int(copies[i])
    return copies


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """How often the mix takes each document of ``docs`` (doc_id, text, source).

    Sources in order of code points, NULL last, get the weights in turn.
    Returns ``doc_id``, ``size`` (words; 0 for a NULL text), ``source_size``,
    ``target``, ``taken`` (words, repeats counted), ``copies`` and ``rate``.
    Rows that repeat a ``doc_id`` are documents of their own.
    """
    spark = docs.sparkSession
    sized = staged(docs.select("doc_id", "source", F.coalesce(
        F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")), "sizes")
    found = sized.groupBy("source").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("docs")).collect()
    sources = sorted(found, key=lambda r: (r.source is None, r.source or ""))
    totals = [r["size"] for r in sources]
    targets = share_out(totals, [weights[i % len(weights)] for i in range(len(sources))]) if sum(totals) else [
        0.0] * len(sources)
    known = spark.createDataFrame(
        [(i, r.source, r["size"], targets[i], -(-r.docs // GROUP_ROWS)) for i, r in enumerate(sources)],
        "group int, source string, source_size long, target double, parts int")
    grouped = sized.join(known.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name")))
    by_size = staged(grouped.groupBy("group", "size").agg(F.count(F.lit(1)).alias("docs")), "size-counts")
    multipliers = solve_multipliers(by_size, totals, targets)

    def copies(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["size", "order", "doc_id"], ascending=[False, True, True], kind="stable")
        rate = np.minimum(np.exp(np.array(multipliers)[rows["group"]] * _pull(rows["size"])), MOST_COPIES)
        number = whole_copies(rows["size"].to_numpy(), rate.to_numpy())
        return rows.assign(rate=rate, copies=number, taken=number * rows["size"])[
            ["doc_id", "size", "source_size", "target", "taken", "copies", "rate"]]

    # A large source is rounded in parts, each true to its own sum of rates.
    order = F.xxhash64("doc_id")
    return grouped.select(
        "doc_id", "size", "group", "source_size", "target", order.alias("order"),
        F.pmod(order, F.col("parts")).alias("part")).groupBy("group", "part").applyInPandas(
        copies, "doc_id long, size long, source_size long, target double, taken long, copies long, rate double")


def take_mix(docs: DataFrame) -> DataFrame:
    """The mixed corpus: each row of ``docs`` as often as the mix takes it.

    The texts are only told of documents that are not taken once.
    """
    mix = mix_sources(docs).groupBy(F.col("doc_id").alias("_id")).agg(F.max("copies").cast("int").alias("_copies"))
    others = staged(mix.where("_copies != 1"), "copies")
    return (docs.join(sent(others), F.col("doc_id").eqNullSafe(F.col("_id")), "left")
            .withColumn("_copy", F.explode(F.array_repeat(F.lit(1), F.coalesce("_copies", F.lit(1)))))
            .select(docs.columns))


def run_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix all documents with weights 5, 2 and 1 in turn."""
    return mix_sources(read_table(prepare(spark), data_dir, "documents"))
