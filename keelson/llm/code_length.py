"""How well a language model learned from a corpus predicts each of its texts.

The model is a context tree over bytes (:mod:`keelson.llm.context_tree`).  Tasks count
every byte of the texts with the bytes before it; the counts are added up by key, and
parts of the tree are weighed side by side.  A model of single words is scored beside
it, for comparison.

A text is its words, lower-cased, with a space between them and an end mark.  Both
models give a probability to exactly that.

What is learned grows with the corpus.  The commonest words and bytes in context travel
to the executors; a text's other ones are joined to the tables.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm.context_tree import byte_keys, log10_of_bytes, mix_trunk, tree_part
from keelson.llm.staging import prepare, staged
from keelson.llm.tallies import Lookup, Tally, as_batch, most_used
from keelson.llm.words import hashed_words
from keelson.sources.tables import read_table

DEPTH = 5
PART_KEYS = 200_000
SENT_WORDS = 1 << 18
SENT_BYTES = 1 << 21
BLOCK_BYTES = 1 << 20
END = b"\n"
WORD, BYTE = 0, 1
SCORES = ("n_tokens", "n_known", "train_tokens", "base_score", "score")
MEASURED = ("struct<n_tokens: bigint, n_known: bigint, base: double, code: double, "
            "words: array<bigint>, bytes: array<bigint>>")


def _parts(texts: pa.Array, depth: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, Iterator]]:
    """Runs of texts: their number, the hashes of their words, where each text's words
    begin, and blocks of (text, key) for every byte."""
    first = 0
    for words, begins in hashed_words(texts):
        count = len(begins) - 1
        yield count, words, begins, _blocks(texts[first:first + count].to_pylist(), depth)
        first += count


def _blocks(texts: list[str | None], depth: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    pad = END * depth
    plain = [b" ".join((t or "").encode().lower().split()) for t in texts]
    ends = np.cumsum([len(t) + depth for t in plain])
    joined = pad + b"".join(t + pad for t in plain)
    for at in range(0, len(joined) - depth, BLOCK_BYTES):
        keys = byte_keys(joined[at:at + BLOCK_BYTES + depth], depth)
        place = np.arange(at, at + len(keys))
        text = np.searchsorted(ends, place, "right")
        real = place <= ends[text] - depth  # a text's end mark counts once
        yield text[real], keys[real]


def count_keys(docs: DataFrame, learn: Column, depth: int = DEPTH) -> DataFrame:
    """How often each word and each byte in context (``kind``, ``key``) occurs in all
    texts (``seen``) and in those to ``learn`` from (``learned``)."""
    names = ["key", "seen", "learned"]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(kind: int, sums: Iterator) -> Iterator[pa.RecordBatch]:
            for keys, counts in sums:
                yield as_batch(keys, counts, names).append_column("kind", pa.array(np.full(len(keys), kind, np.int32)))

        tallies = {WORD: Tally(2), BYTE: Tally(2)}
        for batch in batches:
            taught, first = batch.column(1).to_numpy(zero_copy_only=False).astype(np.int64), 0
            for count, words, begins, blocks in _parts(batch.column(0), depth):
                own = taught[first:first + count]
                yield from rows(WORD, tallies[WORD].add(words, np.ones(len(words)), np.repeat(own, np.diff(begins))))
                for text, keys in blocks:
                    yield from rows(BYTE, tallies[BYTE].add(keys, np.ones(len(keys)), own[text]))
                first += count
        for kind, tally in tallies.items():
            yield from rows(kind, tally.rest())

    counted = docs.select("text", F.coalesce(learn, F.lit(False))).mapInArrow(
        count, "key long, seen long, learned long, kind int")
    return counted.groupBy("kind", "key").agg(F.sum("seen").alias("seen"), F.sum("learned").alias("learned"))


def weigh_tree(counts: DataFrame, depth: int = DEPTH) -> DataFrame:
    """Log10 probability (``value``) of each byte in context, from how often it was
    ``learned``.  Contexts that were never learned have it from shorter ones."""
    parts = max(1, counts.count() // PART_KEYS)
    trunk_of = F.shiftright("key", 8 * (depth - 1))
    groups = counts.select("key", "seen", "learned", F.pmod(F.xxhash64(trunk_of), F.lit(parts)).alias("part")).groupBy("part")

    def near_trunk(rows: pa.Table) -> pa.Table:
        levels, _ = tree_part(rows["key"].to_numpy().view(np.uint64), rows["learned"].to_numpy(), depth)
        top = levels[-1]
        return pa.table([top.keys.view(np.int64), top.zeros, top.ones, top.deeper], ["node", "zeros", "ones", "deeper"])

    sums = groups.applyInArrow(near_trunk, "node long, zeros double, ones double, deeper double").groupBy("node").agg(
        *(F.sum(c).alias(c) for c in ("zeros", "ones", "deeper"))).toArrow()  # 65,536 rows at most
    trunk = mix_trunk(*(sums[c].to_numpy() for c in ("node", "zeros", "ones", "deeper")))

    def log10(rows: pa.Table) -> pa.Table:
        found = log10_of_bytes(rows["key"].to_numpy().view(np.uint64), rows["learned"].to_numpy(), depth, trunk)
        return pa.table([rows["key"], rows["seen"], pa.array(found)], ["key", "seen", "value"])

    return groups.applyInArrow(log10, "key long, seen long, value double")


def _measure(text: Column, sent: object, end_value: float, depth: int) -> Column:
    """What the sent tables tell about a text, and its words and bytes not in them."""
    @F.arrow_udf(MEASURED)
    def measure(texts: pa.Array) -> pa.Array:
        known, columns = sent.value, []
        for count, words, begins, blocks in _parts(texts, depth):
            value, row = known[WORD].find(words), np.repeat(np.arange(count), np.diff(begins))
            found = ~np.isnan(value)
            code, unknown = np.zeros(count), [(np.empty(0, np.int64), np.empty(0, np.uint64))]
            for place, keys in blocks:
                own = known[BYTE].find(keys)
                lost = np.isnan(own)
                code += np.bincount(place, np.where(lost, 0, own), count)
                unknown.append((place[lost], keys[lost]))
            columns.append(pa.StructArray.from_arrays([
                pa.array(np.diff(begins) + 1), pa.array(np.bincount(row[found], minlength=count) + (end_value > 0)),
                pa.array(np.bincount(row[found], value[found], count) + end_value), pa.array(code),
                _lists(row[~found], words[~found], count), _lists(*map(np.concatenate, zip(*unknown)), count)],
                names=["n_tokens", "n_known", "base", "code", "words", "bytes"]))
        return pa.concat_arrays(columns) if columns else pa.array([], pa.struct([
            ("n_tokens", pa.int64()), ("n_known", pa.int64()), ("base", pa.float64()), ("code", pa.float64()),
            ("words", pa.list_(pa.int64())), ("bytes", pa.list_(pa.int64()))]))

    return measure(text)


def _lists(row: np.ndarray, keys: np.ndarray, rows: int) -> pa.Array:
    """The keys of each row, given by rising row."""
    ends = np.searchsorted(row, np.arange(rows + 1))
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(keys.view(np.int64)))


def score_texts(docs: DataFrame, learn: Column, depth: int = DEPTH) -> DataFrame:
    """``docs`` with what two models say about each ``text``, in place of it and of any
    columns that have the new ones' names.

    The models learn from the rows where ``learn`` holds.  ``score`` is the log10
    probability that the context tree gives to the text.  ``base_score`` is that of
    single words, each counted once more than it occurred.  ``n_tokens`` counts the
    words and the end mark, ``n_known`` those that were learned, and ``train_tokens``
    all that were learned from.  NULL and empty texts are an end mark alone.
    """
    counts = staged(count_keys(docs, learn, depth), "key-counts")
    ends = docs.where(learn).count()
    words = counts.where((F.col("kind") == WORD) & (F.col("learned") > 0))
    learned = words.agg(F.coalesce(F.sum("learned"), F.lit(0)).alias("tokens"), F.count(F.lit(1)).alias("distinct")).first()
    tokens, distinct = learned.tokens + ends, learned.distinct + (ends > 0)
    tables = {WORD: words.select("key", "seen", F.log10(F.col("learned") + 1).alias("value")),
              BYTE: staged(weigh_tree(counts.where(F.col("kind") == BYTE), depth), "byte-scores")}
    sent, others = {}, None
    for (kind, table), most in zip(tables.items(), (SENT_WORDS, SENT_BYTES)):
        common, rest = most_used(table, "seen", most)
        rows = common.select("key", "value").toArrow()
        sent[kind] = Lookup(rows["key"].to_numpy().view(np.uint64), rows["value"].to_numpy())
        rest = rest.select(F.lit(kind).alias("kind"), "key", "value")
        others = rest if others is None else others.union(rest)

    measured = _measure(F.col("text"), docs.sparkSession.sparkContext.broadcast(sent), float(np.log10(ends + 1)), depth)
    kept = [c for c in docs.columns if c not in ("text", *SCORES)]
    judged = staged(docs.select(F.struct(*kept).alias("doc"), measured.alias("measured"),
                                F.monotonically_increasing_id().alias("measured_row")), "measured-texts")
    unknown = judged.select("measured_row", F.lit(WORD).alias("kind"), F.explode("measured.words").alias("key")).union(
        judged.select("measured_row", F.lit(BYTE), F.explode("measured.bytes")))
    found = unknown.join(others, ["kind", "key"]).groupBy("measured_row").agg(
        F.count_if(F.col("kind") == WORD).alias("more_known"),
        *(F.sum(F.when(F.col("kind") == kind, F.col("value")).otherwise(0.0)).alias(name)
          for kind, name in ((WORD, "more_base"), (BYTE, "more_code"))))
    zero = F.lit(0)
    return judged.join(found, "measured_row", "left").select(
        *[F.col(f"doc.`{c}`") for c in kept], "measured.n_tokens",
        (F.col("measured.n_known") + F.coalesce("more_known", zero)).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("measured.base") + F.coalesce("more_base", zero)
         - F.col("measured.n_tokens") * float(np.log10(tokens + distinct + 1))).alias("base_score"),
        (F.col("measured.code") + F.coalesce("more_code", zero)).alias("score"))


def held_out(doc_id: Column) -> Column:
    """A seventh of all ids, from whose texts no model learns."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 7 == 2, F.lit(False))


def run_code_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document."""
    docs = read_table(prepare(spark), data_dir, "documents").select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "text")
    return score_texts(docs, ~F.col("held_out"))
