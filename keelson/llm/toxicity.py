"""Toxicity from class-conditional Kneser-Ney models of words.

Two models, one of toxic and one of ordinary texts, give each word a
likelihood.  As Kneser-Ney smoothing does, a model takes a discount off every
count of its class and spreads what that frees by a backoff that both share: in
how many different documents a word occurs, over the whole corpus.  A word rare
in both classes so falls back on the same estimate and says little.

A document is judged by its words that speak most for toxicity, a fixed share of
its length: the mean of their log-likelihood ratios.  A logistic curve turns
that into a probability; it is fitted on the training documents, each scored as
if it had not been counted itself.

Every word has its own counts and ratios, in a table that grows with the corpus.
The commonest words' ratios travel to the executors, as a join on those would
send most of the text through a shuffle; the other words of a document are
joined to the table.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm.labelled import BROADCAST_ROWS, held_out, logistic_fit, with_label
from keelson.llm.words import byte_classes, hashed_words
from keelson.llm.staging import prepare, staged
from keelson.sources.tables import read_table

SENT_WORDS = 1 << 20
HELD_WORDS = 1 << 20
BATCH_WORDS = 1 << 16
DISCOUNT = 2.0
STRONGEST_SHARE = 0.005
LEAST_WORDS = 2
TOXIC_FROM = 0.7
# Words end at ASCII characters other than letters and digits.
LETTERS = byte_classes(bytes(b for b in range(128) if not chr(b).isalnum()))
RATIOS = ("uncounted", "as_ordinary", "as_toxic")


def _added_up(words: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each word once, in order, with the sums of its columns of ``counts``."""
    order = np.argsort(words, kind="stable")
    words = words[order]
    starts = np.flatnonzero(np.append(True, words[1:] != words[:-1])[:len(words)])
    return words[starts], np.add.reduceat(counts[:, order], starts, axis=1) if len(starts) else counts


def document_counts(docs: DataFrame) -> DataFrame:
    """In how many documents each ``word`` (its hash) occurs: all (``docs``),
    ``toxic`` and ``ordinary`` ones.

    ``docs`` has ``text`` and ``label`` (1 toxic, 0 ordinary, else NULL).
    """
    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for batch in batches:
            label, first = batch.column(1).fill_null(-1).to_numpy(), 0
            for words, begins in hashed_words(batch.column(0), LETTERS):
                row = first + np.repeat(np.arange(len(begins) - 1), np.diff(begins))
                order = np.argsort(words, kind="stable")  # rows stay in order within a word
                words, row = words[order], row[order]
                once = np.append(True, (words[1:] != words[:-1]) | (row[1:] != row[:-1]))[:len(words)]
                kind = label[row[once]]
                yield _added_up(words[once], np.stack([kind > -2, kind == 1, kind == 0]).astype(np.int64))
                first += len(begins) - 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[pa.RecordBatch]:
            for at in range(0, len(words), BATCH_WORDS):
                part = slice(at, at + BATCH_WORDS)
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (words[part].view(np.int64), *counts[:, part])],
                                                 names=["word", "docs", "toxic", "ordinary"])

        words, counts, waiting, size = np.empty(0, np.uint64), np.empty((3, 0), np.int64), [], 0
        for chunk in chunks(batches):
            waiting.append(chunk)
            size += len(chunk[0])
            if size > HELD_WORDS:
                words, counts = _added_up(*(np.concatenate(x, axis=-1) for x in zip((words, counts), *waiting)))
                waiting, size = [], 0
                if len(words) > HELD_WORDS:
                    yield from rows()
                    words, counts = words[:0], counts[:, :0]
        words, counts = _added_up(*(np.concatenate(x, axis=-1) for x in zip((words, counts), *waiting)))
        yield from rows()

    schema = "word long, docs long, toxic long, ordinary long"
    return docs.select("text", "label").mapInArrow(count, schema).groupBy("word").agg(
        *(F.sum(c).alias(c) for c in ("docs", "toxic", "ordinary")))


def log_ratios(counts: DataFrame) -> tuple[DataFrame, float]:
    """Log-likelihood ratios toxic to ordinary of each ``word``: for a text that
    was not counted, a counted ordinary one and a counted toxic one.

    Words that no class has more often than the discount all have the same ratio.
    It is returned beside the table, which leaves them out.
    """
    classes = ("toxic", "ordinary")
    sums = counts.agg(F.sum("docs").alias("docs"), *(F.sum(c).alias(c) for c in classes), *(
        F.sum(F.least(F.col(c), F.lit(DISCOUNT))).alias(f"{c}_freed") for c in classes)).first()
    total = {c: (sums[c] or 0) + 1 for c in classes}
    freed = {c: ((sums[f"{c}_freed"] or 0) + 1) / total[c] for c in classes}

    def log_likelihood(own: str, less: int) -> Column:
        return F.log(F.greatest(F.col(own) - less - DISCOUNT, F.lit(0.0)) / total[own]
                     + F.col("docs") * (freed[own] / (sums.docs or 1)))

    ratios = [log_likelihood("toxic", a) - log_likelihood("ordinary", b) for a, b in ((0, 0), (0, 1), (1, 0))]
    table = counts.where((F.col("toxic") > DISCOUNT) | (F.col("ordinary") > DISCOUNT)).select(
        "word", "docs", *(r.cast("float").alias(name) for r, name in zip(ratios, RATIOS)))
    return table, float(np.log(freed["toxic"] / freed["ordinary"]))


def split_by_use(table: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """The commonest words, at most ``SENT_WORDS``, and the others if there are any."""
    power = F.floor(F.log2("docs"))
    left, least = SENT_WORDS, None
    for row in table.groupBy(power.alias("power")).count().orderBy(F.desc("power")).collect():
        left -= row["count"]
        if left < 0:
            return (table.where(power > row.power), table.where(power <= row.power))
    return table, None


@dataclass
class ToxicityModel:
    """Ratios of common words, as a Spark broadcast of sorted hashes and a row for
    each of ``RATIOS``; a table of the rarer words' ratios, if not all are common;
    the ratio of any other word; and the curve's slope and constant."""

    common: object
    rarer: DataFrame | None
    other: float
    slope: float = 1.0
    constant: float = 0.0

    def _strongest(self, text: Column, counted_as: Column) -> Column:
        """How many words judge a text (``most``), the highest ratios among its
        common words, and its words to be looked up in the table."""
        common, other, look_up = self.common, self.other, self.rarer is not None

        @F.arrow_udf("most int, highest array<float>, words array<long>")
        def strongest(texts: pa.Array, rows: pa.Array) -> pa.Array:
            (hashes, table), row = common.value, rows.to_numpy(zero_copy_only=False)
            most, highest, unknown, first = [], [], [], 0
            for words, begins in hashed_words(texts, LETTERS):
                lengths = np.diff(begins)
                at = np.searchsorted(hashes, words)
                known = hashes[at] == words
                ratios = np.where(known, table[np.repeat(row[first:first + len(lengths)], lengths), at],
                                  np.float32(-np.inf if look_up else other))
                for a, b in zip(begins, begins[1:]):
                    n = min(b - a, max(LEAST_WORDS, int(np.ceil(STRONGEST_SHARE * (b - a)))))
                    most.append(n)
                    highest.append(np.partition(ratios[a:b], -n)[-n:] if n else ratios[:0])
                    unknown.append(words[a:b][~known[a:b]].view(np.int64) if look_up else words[:0].view(np.int64))
                first += len(lengths)
            return pa.StructArray.from_arrays(
                [pa.array(most, pa.int32()), pa.array(highest, pa.list_(pa.float32())),
                 pa.array(unknown, pa.list_(pa.int64()))], names=["most", "highest", "words"])

        return strongest(text, counted_as)

    def evidence(self, docs: DataFrame, counted_as: Column) -> DataFrame:
        """``docs`` with the mean ratio as ``evidence`` in place of ``text``; 0 for a
        text without words.  ``counted_as`` is the place in ``RATIOS`` to use."""
        judged = docs.withColumn("judged", self._strongest(F.col("text"), counted_as)).drop("text")
        ratios = F.col("judged.highest")
        if self.rarer is not None:
            judged = staged(judged.withColumn("row", F.monotonically_increasing_id()), "judged-words")
            ratio = F.array(*RATIOS)[F.col("counted_as")]
            found = judged.select("row", counted_as.alias("counted_as"), F.explode("judged.words").alias("word")).join(
                self.rarer, "word").groupBy("row").agg(F.collect_list(ratio).alias("found"))
            judged = judged.join(found, "row", "left")
            found = F.coalesce("found", F.array().cast("array<float>"))
            ratios = F.slice(F.sort_array(F.concat(ratios, found, F.array_repeat(
                F.lit(self.other).cast("float"), F.size("judged.words") - F.size(found))), asc=False),
                F.lit(1), F.col("judged.most"))
        total = F.aggregate(ratios, F.lit(0.0), lambda a, x: a + x)
        return judged.withColumn("evidence", total / F.greatest("judged.most", F.lit(1))).drop("judged", "row", "found")

    def score(self, docs: DataFrame) -> DataFrame:
        """``docs`` with ``score``, the probability from 0 to 1 that a text is toxic,
        in place of ``text``."""
        return self.evidence(docs, F.lit(0)).withColumn(
            "score", 1 / (1 + F.exp(-(F.col("evidence") * self.slope + self.constant)))).drop("evidence")


def train(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from all texts and the labels that are not held out.

    Without labels of either class every text gets about the same score.
    """
    marked = with_label(docs.select("doc_id", "text"), labels, "toxic")
    table, other = log_ratios(staged(document_counts(marked), "word-counts"))
    common, rarer = split_by_use(table)
    sent = common.select("word", *RATIOS).toArrow()
    hashes = sent["word"].to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    # The last hash there can be ends the list, so that every search hits a place.
    model = ToxicityModel(docs.sparkSession.sparkContext.broadcast((
        np.append(hashes[order], np.uint64(2**64 - 1)),
        np.stack([np.append(sent[c].to_numpy()[order], np.float32(other)) for c in RATIOS]))), rarer, other)
    taught = marked.where(F.col("label").isNotNull()).select("text", "label")
    seen = model.evidence(taught, F.col("label") + 1).select("label", F.round("evidence", 2).alias("x"))
    rows = seen.groupBy("label", "x").count().collect()  # as many as there are hundredths
    if rows:
        x, label, count = np.array([(r.x, r.label, r["count"]) for r in rows], float).T
        model.slope, model.constant = map(float, logistic_fit(x[:, None], label, count, penalty=0.1))
    return model


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` (1 from ``TOXIC_FROM``)
    of every row; NULL texts count as empty."""
    return train(docs, labels).score(docs.select("doc_id", "text")).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that are not predicted to be toxic.

    Equal texts have equal scores, so toxic ones are found again by their hash.
    The hashes are sent to the documents while they are few.
    """
    scored = train(docs, labels).score(docs.select("text", F.xxhash64("text").alias("toxic_text")))
    toxic = staged(scored.where(F.col("score") >= TOXIC_FROM).select("toxic_text").distinct(), "toxic-texts")
    few = toxic.count() <= BROADCAST_ROWS
    return docs.join(F.broadcast(toxic) if few else toxic, F.xxhash64(docs["text"]) == toxic["toxic_text"], "left_anti")


def run_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document."""
    docs, labels = (read_table(prepare(spark), data_dir, t) for t in ("documents", "labels"))
    return score_documents(docs, labels)
