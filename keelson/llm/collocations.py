"""Phrases whose words come together more often than by chance.

A phrase is two to five words that follow each other within a piece of text, between
two punctuation marks or line ends.  Only phrases that occur ``least`` times count, and
such phrases have no word that occurs less often.

The texts are read twice.  First, words are counted.  The frequent ones get numbers,
which travel to the executors; as each occurs ``least`` times, they take a small part of
the corpus's size.  Then every place in the texts sends one row: the frequent words that
follow from there, five at most.  All phrases that begin at a place are beginnings of its
row, so sorted rows give the exact counts of phrases of every length in one pass, and
there are never more rows than words.  Only phrases that turn out frequent are spelled,
once each.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keelson.llm.staging import prepare, staged
from keelson.sources.tables import read_table

BREAKS = r"[.,;:!?\x0A-\x0D]"
BREAK = "."
LONGEST = 5
SUMMARY_KEYS = 1 << 20
COMMON = 64  # the commonest words, too many of whose phrases begin alike for one task
WORDS = [f"word{i}" for i in range(1, LONGEST + 1)]  # of a phrase: their numbers, 0 after its end


class Packing:
    """How the numbers of a phrase's words, ``highest`` at most, share few 64-bit parts.
    Parts sort as the words do."""

    def __init__(self, highest: int):
        sizes = [2, 3] if highest < 1 << 21 else [2, 2, 1]
        self.parts = [f"part{i}" for i in range(1, len(sizes) + 1)]
        self.places = [(part, 63 // size * i, (1 << 63 // size) - 1)
                       for part, size in enumerate(sizes) for i in reversed(range(size))]

    def pack(self, words: list[np.ndarray]) -> list[np.ndarray]:
        parts = [np.zeros(len(words[0]), np.int64) for _ in self.parts]
        for word, (part, shift, _) in zip(words, self.places):
            parts[part] |= word << shift
        return parts

    def unpack(self, parts: list[np.ndarray]) -> list[np.ndarray]:
        return [parts[part] >> shift & mask for part, shift, mask in self.places]

    def columns(self) -> list[F.Column]:
        return [F.shiftright(self.parts[part], shift).bitwiseAND(mask) for part, shift, mask in self.places]


class Vocabulary:
    """The frequent words of each language by number, on every executor.  Common words
    have small numbers; 0 stands for any other word and for the end of a piece."""

    def __init__(self, words: DataFrame):
        table = words.toArrow().sort_by([("f", "descending")]).combine_chunks()
        langs, spelled = table["lang"].to_pylist(), table["phrase"].cast(pa.binary()).to_pylist()
        numbers: dict[str, dict[bytes, int]] = {}
        for number, (lang, word) in enumerate(zip(langs, spelled), 1):
            numbers.setdefault(lang, {})[word] = number
        self.packing = Packing(len(table))
        context = words.sparkSession.sparkContext
        self.numbers, self.words = context.broadcast(numbers), context.broadcast(table.select(["lang", "phrase"]))

    def read(self, batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        """The numbers of all words in texts (text, lang), one language after another."""
        for lang, texts in by_language(batch):
            if lang in self.numbers.value:
                number = self.numbers.value[lang].get
                words = words_of(texts).dictionary_encode()
                own = np.array([number(w, 0) for w in words.dictionary.cast(pa.binary()).to_pylist()], np.int64)
                yield own[words.indices.to_numpy()]

    def spell(self, phrases: DataFrame) -> DataFrame:
        """``lang``, ``phrase`` and ``f`` of phrases given by the numbers of their words."""
        def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            langs, words = (self.words.value[name].combine_chunks() for name in ("lang", "phrase"))
            for batch in batches:
                numbers = [batch.column(word).to_numpy() for word in WORDS]
                spelled = [words.take(pa.array(n - 1, mask=n == 0)) for n in numbers]
                yield pa.RecordBatch.from_arrays(
                    [langs.take(pa.array(numbers[0] - 1)), pc.binary_join_element_wise(*spelled, " ", null_handling="skip"),
                     batch.column("f")], names=["lang", "phrase", "f"])

        return phrases.mapInArrow(spell, "lang string, phrase string, f long")


def by_language(batch: pa.RecordBatch) -> Iterator[tuple[str, pa.Array]]:
    for lang in batch.column("lang").unique():
        yield lang.as_py(), batch.column("text").filter(pc.equal(batch.column("lang"), lang))


def words_of(texts: pa.Array) -> pa.Array:
    """All words of ``texts``, A-Z as a-z, with a ``BREAK`` after each piece."""
    spaced = pc.replace_substring_regex(pc.fill_null(texts, ""), BREAKS, f" {BREAK} ")
    spaced = pc.binary_join_element_wise(spaced, BREAK, " ")  # no phrase reaches into the next text
    words = pc.ascii_split_whitespace(pc.ascii_lower(spaced)).flatten()
    return words.filter(pc.not_equal(words, ""))


def count_in_tasks(texts: DataFrame, found: Callable[[pa.RecordBatch], Iterator[pa.Table]], keys: dict[str, str],
                   in_order: bool = False) -> DataFrame:
    """``keys`` (names and types) ``found`` in ``texts``, with their numbers ``f``.

    Tasks add up what they find, and send it on whenever they hold more than
    ``SUMMARY_KEYS`` different keys; equal keys of several rows are yet to be added up.
    Rows sent ``in_order`` take less room on their way.
    """
    names = list(keys)

    def added_up(tables: list[pa.Table]) -> pa.Table:
        sums = pa.concat_tables(tables).group_by(names, use_threads=False).aggregate([("f", "sum")])
        return sums.select([*names, "f_sum"]).rename_columns([*names, "f"])

    def sent(sums: pa.Table) -> list[pa.RecordBatch]:
        return (sums.sort_by([(name, "ascending") for name in names]) if in_order else sums).to_batches(max_chunksize=1 << 16)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for table in found(batch):
                held.append(table)
                size += len(table)
                if size > SUMMARY_KEYS:
                    held, size = [added_up(held)], 0
                    if len(held[0]) > SUMMARY_KEYS:
                        yield from sent(held.pop())
        if held:
            yield from sent(added_up(held))

    schema = ", ".join(f"{name} {kind}" for name, kind in keys.items())
    return texts.mapInArrow(count, f"{schema}, f long")


def words_found(batch: pa.RecordBatch) -> Iterator[pa.Table]:
    """Words and their numbers; the word "" stands for all words of a language."""
    for lang, texts in by_language(batch):
        words = words_of(texts)
        words = words.filter(pc.not_equal(words, BREAK))
        if len(words):
            each = words.value_counts()
            yield pa.table({"lang": pa.array([lang] * (len(each) + 1), pa.string()),
                            "phrase": pa.concat_arrays([each.field("values"), pa.array([""])]),
                            "f": pa.concat_arrays([each.field("counts"), pa.array([len(words)])])})


def followed(words: np.ndarray) -> list[np.ndarray]:
    """The ``WORDS`` of the longest phrase of frequent words that begins at each place, if
    it has two words at least."""
    at = np.flatnonzero((words[:-1] > 0) & (words[1:] > 0))
    words = np.append(words, np.zeros(LONGEST, np.int64))
    own = [words[at], words[at + 1]]
    for i in range(2, LONGEST):
        own.append(np.where(own[-1] > 0, words[at + i], 0))
    return own


def dealt(phrases: DataFrame, packing: Packing) -> DataFrame:
    """Sort packed ``phrases``, and bring those together that begin alike.

    What counts as the beginning is the first two words or, if all of these are among the
    ``COMMON`` ones, all words up to the first other one.
    """
    words = packing.columns()
    keys, common = words[:2], (words[0] <= COMMON) & (words[1] <= COMMON)
    for word in words[2:]:
        keys.append(F.when(common, word))
        common = common & (word <= COMMON)
    return phrases.repartition(*keys).sortWithinPartitions(*packing.parts)


def count_beginnings(phrases: DataFrame, packing: Packing, least: int) -> DataFrame:
    """``WORDS`` and number ``f`` of all phrases that packed ``phrases`` begin with and that
    occur ``least`` times."""
    common = COMMON

    def read(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        *parts, f = (column.to_numpy() for column in batch.columns)
        return np.stack(packing.unpack(parts)), f

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end = np.zeros((LONGEST, 1), np.int64), np.zeros(1, np.int64)
        before, so_far = end[0], dict.fromkeys(range(2, LONGEST + 1), 0)
        for words, f in chain(map(read, batches), [end]):
            words, f, found = np.hstack([before, words]), np.append(0, f), []
            differ = np.logical_or.accumulate(words[:, 1:] != words[:, :-1], axis=0)
            for size in so_far:
                starts = np.append(0, np.flatnonzero(differ[size - 1]) + 1)
                sums = np.add.reduceat(f, starts)
                sums[0] += so_far[size]
                so_far[size] = sums[-1]  # the last phrase may go on in the next batch
                own = words[:, starts[:-1]]
                own[size:] = 0
                # Phrases of common words only may have more rows in other tasks.
                kept = (own[size - 1] > 0) & ((sums[:-1] >= least) | (own <= common).all(axis=0))
                found.append(np.vstack([own, sums[:-1]])[:, kept])
            before = words[:, -1:]
            yield pa.RecordBatch.from_arrays([pa.array(row) for row in np.hstack(found)], names=[*WORDS, "f"])

    schema = ", ".join(f"{name} long" for name in [*WORDS, "f"])
    return dealt(phrases, packing).mapInArrow(count, schema).groupBy(WORDS).agg(
        F.sum("f").alias("f")).where(F.col("f") >= least)


def count_phrases(texts: DataFrame, least: int) -> DataFrame:
    """``lang``, ``phrase`` and its number ``f`` for all that occur ``least`` times in
    ``texts`` (text, lang).

    The phrase "" stands for all words of a language.
    """
    def phrases_found(batch: pa.RecordBatch) -> Iterator[pa.Table]:
        for words in vocabulary.read(batch):
            parts = packing.pack(followed(words))
            yield pa.table([*parts, np.ones(len(parts[0]), np.int64)], names=[*packing.parts, "f"])

    words = count_in_tasks(texts, words_found, {"lang": "string", "phrase": "string"}).groupBy("lang", "phrase").agg(
        F.sum("f").alias("f")).where((F.col("f") >= least) | (F.col("phrase") == ""))
    words = staged(words, "frequent-words")
    vocabulary = Vocabulary(words.where("phrase != ''"))
    packing = vocabulary.packing
    phrases = count_in_tasks(texts, phrases_found, dict.fromkeys(packing.parts, "long"), in_order=True)
    return words.union(vocabulary.spell(count_beginnings(phrases, packing, least)))


def score_phrases(counts: DataFrame, share: int = 100) -> DataFrame:
    """Score each phrase of ``counts`` by its weakest cut, and leave out phrases that a
    longer one holds at least ``share`` percent as often as they occur.

    Cut in two, a phrase that occurs ``a`` times among ``n`` words has parts that occur
    ``l`` and ``r`` times; the score is how many thousandths ``a * n`` is of ``l * r``.
    Of cuts with equal scores, the first counts.
    """
    size = F.size(F.split("phrase", " "))
    phrases = counts.where(size > 1).select("lang", "phrase", F.col("f").alias("a"), F.split("phrase", " ").alias("words"))
    part = counts.where("phrase != ''")
    total = counts.where("phrase = ''").select("lang", F.col("f").alias("n"))

    def piece(first: F.Column | int, length: F.Column) -> F.Column:
        return F.array_join(F.slice("words", first, length), " ")

    cuts = phrases.select("lang", "phrase", "a", F.size("words").alias("size"), "words", F.explode(
        F.sequence(F.lit(1), F.size("words") - 1)).alias("k")).select(
        "lang", "phrase", "a", "k", piece(1, F.col("k")).alias("left"), piece(F.col("k") + 1, F.col("size") - F.col("k")).alias("right"))
    scored = (cuts.join(part.select("lang", F.col("phrase").alias("left"), F.col("f").alias("l")), ["lang", "left"])
              .join(part.select("lang", F.col("phrase").alias("right"), F.col("f").alias("r")), ["lang", "right"])
              .join(total, "lang").withColumn("score", F.expr(
                  "(1000 * cast(a as decimal(15)) * cast(n as decimal(15))) div (cast(l as decimal(15)) * cast(r as decimal(15)))")))
    weakest = scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    within = phrases.where(F.size("words") > 2).select("lang", "words", "a", F.explode(
        F.sequence(F.lit(2), F.size("words") - 1)).alias("length")).select(
        "lang", "words", "a", "length", F.explode(F.sequence(F.lit(1), F.size("words") - F.col("length") + 1)).alias("first")).select(
        "lang", piece(F.col("first"), F.col("length")).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    return weakest.join(within, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (100 * F.col("longer") < share * F.col("a"))).select(
        "lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def collocations(docs: DataFrame, least: int = 100, most: int = 2000, share: int = 100) -> DataFrame:
    """The ``most`` highest-scored phrases of each language in ``docs`` (text, lang).

    A-Z count as a-z.  Rows without a language are of "und"; NULL and empty texts have
    no words; repeated rows count as often as they are there.
    """
    lang = F.coalesce("lang", F.lit("und"))
    texts = docs.select("text", lang.alias("lang"))
    scored = score_phrases(staged(count_phrases(texts, least), "phrase-counts"), share)
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    return scored.withColumn("rank", place.cast("long")).where(F.col("rank") <= most).select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score")


def run_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collocations of all documents."""
    return collocations(read_table(prepare(spark), data_dir, "documents"))
