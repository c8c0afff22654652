"""Quality from a document's own evidence and what its site is known for.

A logistic regression over measures of a text's form gives each document a
first probability of being good.  Grouped sums of these, and of the labels where
there are any, give every site a rate, and every section of a site one.  Each
rate is a posterior mean: a site is pulled towards the global rate and a section
towards its site, by a prior worth as many documents as the spread between sites
supports (empirical Bayes), so a sparse site says little.  The section's rate
then shifts the document's own log-odds.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm.labelled import held_out, logistic_fit, with_label
from keelson.llm.staging import prepare, staged
from keelson.llm.words import hashed_words
from keelson.sources.tables import read_table

TRAINING_ROWS = 20_000
GOOD_FROM = 0.5
FEATURES = ("symbols", "capitals", "digits", "repeated", "commonest", "word_length", "few_words")


def form_features(texts: pa.Array) -> np.ndarray:
    """Per text: shares of symbols, capitals and digits among its characters, of
    repeated words and of the commonest word among its words, the mean length of
    a word, and how few words there are."""
    rows, first = [], 0
    binary = texts.cast(pa.large_binary()).fill_null(b"")
    for words, begins in hashed_words(binary):
        for a, b in zip(begins, begins[1:]):
            chars = np.bincount(np.frombuffer(binary[first].as_buffer(), np.uint8), minlength=256)
            first += 1
            total, count = max(1, chars[33:].sum()), b - a
            capitals, digits = chars[65:91].sum(), chars[48:58].sum()
            symbols = chars[33:128].sum() - capitals - digits - chars[97:123].sum() - chars[[44, 46]].sum()
            times = np.unique(words[a:b], return_counts=True)[1] if count else np.ones(1)
            rows.append([symbols / total, capitals / total, digits / total, 1 - len(times) / max(1, count),
                         times.max() / max(1, count) if count > 20 else 0.0,
                         min(total / max(1, count), 50) / 10, 1 / (1 + count)])
    return np.array(rows).reshape(-1, len(FEATURES))


def _spread(features: np.ndarray) -> np.ndarray:
    return np.concatenate([features, np.sqrt(features), features ** 2], axis=1)


def document_features(text: Column) -> Column:
    """The measures of a text as an array."""
    @F.arrow_udf("array<double>")
    def features(texts: pa.Array) -> pa.Array:
        found = form_features(texts)
        ends = pa.array(np.arange(len(found) + 1) * len(FEATURES), pa.int32())
        return pa.ListArray.from_arrays(ends, pa.array(found.reshape(-1)))

    return features(text)


def document_evidence(features: DataFrame) -> DataFrame:
    """Add ``own``, the probability that a document is good by its form alone.

    ``features`` has ``measures`` and ``label``; the regression learns from at
    most ``TRAINING_ROWS`` labelled rows, chosen by a hash of their id.
    """
    taught = features.where(F.col("label").isNotNull()).orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        TRAINING_ROWS).select("measures", "label").collect()
    if not taught:
        return features.withColumn("own", F.lit(0.5))
    x, labels = _spread(np.array([r.measures for r in taught])), np.array([r.label for r in taught], float)
    weights = [F.lit(float(w)) for w in logistic_fit(x, labels, penalty=0.1)]
    measures = [F.col("measures")[i] for i in range(len(FEATURES))]
    spread = [*measures, *map(F.sqrt, measures), *(m * m for m in measures)]
    total = sum((w * m for w, m in zip(weights, spread)), weights[-1])
    return features.withColumn("own", F.least(F.greatest(1 / (1 + F.exp(-total)), F.lit(0.001)), F.lit(0.999)))


def prior_strength(groups: DataFrame, rate: str, parent: Column, docs: str = "docs") -> float:
    """How many documents the pull towards the parent's rate is worth, from the
    spread of the groups' rates beyond what chance gives (method of moments)."""
    chance = parent * (1 - parent)
    row = groups.agg(F.sum(F.col(docs) * (F.col(rate) - parent) ** 2).alias("spread"), F.sum(chance).alias("chance"),
                     F.sum(F.col(docs) * chance).alias("size")).first()
    if not row["size"]:
        return 1.0
    between = max(0.0, (row.spread - row.chance) / row["size"])  # share of the variance between groups
    return min(1e6, max(1.0, 1 / between - 1)) if between else 1e6


def score_quality(docs: DataFrame, labels: DataFrame, site: str = "source", section: str = "lang") -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` (0 to 1, higher is better), ``predicted``
    (1 if good), ``own``, ``site_rate`` and ``section_rate`` of every row.

    ``site`` and ``section`` name the columns that say where a document is from;
    NULL is a site of its own.  NULL texts count as empty.
    """
    marked = with_label(docs.select("doc_id", "text", F.col(site).alias("site"), F.col(section).alias("section")),
                        labels, "quality")
    measured = staged(marked.select("doc_id", "site", "section", "label", document_features(
        F.col("text")).alias("measures")), "measures")
    known = document_evidence(measured).select("doc_id", "site", "section", "own", F.coalesce(
        F.col("label").cast("double"), "own").alias("good"))

    sums = staged(known.groupBy("site", "section").agg(
        F.sum("good").alias("good"), F.count(F.lit(1)).alias("docs")), "section-sums")
    sites = sums.groupBy("site").agg(F.sum("good").alias("site_good"), F.sum("docs").alias("site_docs"))
    whole = sums.agg(F.sum("good").alias("good"), F.sum("docs").alias("docs")).first()
    if not whole.docs:
        return known.select("doc_id", F.lit(False).alias("held_out"), F.lit(0.5).alias("score"),
                            F.lit(0).alias("predicted"), "own", F.lit(0.5).alias("site_rate"),
                            F.lit(0.5).alias("section_rate"))
    overall = min(0.999, max(0.001, whole.good / whole.docs))
    rated = sites.withColumn("rate", F.col("site_good") / F.col("site_docs"))
    pull = prior_strength(rated, "rate", F.lit(overall), "site_docs")
    site_rate = (F.col("site_good") + pull * overall) / (F.col("site_docs") + pull)
    within = sums.join(sites.withColumnRenamed("site", "s"), F.col("site").eqNullSafe(F.col("s"))).select(
        "site", "section", "good", "docs", site_rate.alias("site_rate"), (F.col("good") / F.col("docs")).alias("rate"))
    narrow = prior_strength(within, "rate", F.col("site_rate"))
    rates = within.select(F.col("site").alias("s"), F.col("section").alias("c"), "site_rate", (
        (F.col("good") + narrow * F.col("site_rate")) / (F.col("docs") + narrow)).alias("section_rate"))

    def log_odds(p: Column) -> Column:
        return F.log(p / (1 - p))

    score = log_odds(F.col("own")) + log_odds(F.col("section_rate")) - log_odds(F.lit(overall))
    return known.join(rates, F.col("site").eqNullSafe(F.col("s")) & F.col("section").eqNullSafe(F.col("c"))).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), (1 / (1 + F.exp(-score))).alias("score"),
        "own", "site_rate", "section_rate").select(
        "doc_id", "held_out", "score", (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"),
        "own", "site_rate", "section_rate")


def run_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document, its source as the site and its language as the section."""
    docs, labels = (read_table(prepare(spark), data_dir, t) for t in ("documents", "labels"))
    return score_quality(docs, labels)
