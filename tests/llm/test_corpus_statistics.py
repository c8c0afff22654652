"""Repeats, collocations and language-model scores on small rows made up for the
tests, against plain Python."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from keelson.llm import code_length, collocations, context_tree, repeats, tallies

SPACES = re.compile(r"[\x20\x09-\x0D]+")
# Made-up texts: NULL, empty, odd white space, repeats, and one very long word.
TEXTS = [None, "", " \n\t", "a a a a a a", "x " + "b c " * 5 + "B", "one two　three one two　three",
         "\x1c " * 7, "y" * 40_000, "u v w " * 4 + "u v", "a a a a a a", ("p q r s " * 9 + "t ") * 5]


def plain_runs(words: list, least_words: int, least_periods: int) -> list[tuple[int, int, int]]:
    found = []
    for period in range(1, len(words) // least_periods + 1):
        i = 0
        while i + period < len(words):
            start = i
            while i + period < len(words) and words[i] == words[i + period]:
                i += 1
            length = i + period - start
            if length >= max(least_words, least_periods * period):
                part = words[start:start + length]
                if not any(part[q:] == part[:-q] for q in range(1, period)):
                    found.append((start, length, period))
            i += i == start
    return sorted(found, key=lambda run: (run[0], run[2]))


@pytest.mark.parametrize(("least_words", "least_periods"), [(6, 4), (2, 2), (4, 3)])
def test_runs_against_all_periods(least_words, least_periods):
    pick = random.Random(1)
    texts = []
    for _ in range(400):
        words = [b"%d" % pick.randrange(pick.choice([1, 2, 5])) for _ in range(pick.randrange(50))]
        first, period = pick.randrange(50), pick.randrange(1, 9)
        for i in range(first + period, len(words)):
            words[i] = words[i - period]
        texts.append(words)
    found = repeats.runs_of_texts(texts, least_words, least_periods)
    assert found == [plain_runs(words, least_words, least_periods) for words in texts]
    assert any(found)


def test_repeat_report(spark):
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(TEXTS)],
                                 "doc_id long, text string, length int, runs string")
    for row in repeats.repeat_report(docs).collect():
        words = [w for w in SPACES.split(TEXTS[row.doc_id] or "") if w]
        runs = plain_runs(words, 6, 4)
        longest = min(runs, key=lambda run: (-run[1], run[0], run[2]), default=(None,) * 3)
        repeated = {i for start, length, period in runs for i in range(start + period, start + length)}
        kept = " ".join(w for i, w in enumerate(words) if i not in repeated)
        listed = "".join(f"{a},{b},{c}\n" for a, b, c in runs)
        assert tuple(row)[1:] == (len(runs), *longest, longest[1] and 1000 * longest[1] // longest[2],
                                  hashlib.sha256(listed.encode()).hexdigest(), hashlib.sha256(kept.encode()).hexdigest())
    assert repeats.repeat_report(docs.limit(0)).count() == 0


def plain_collocations(rows: list, least: int, most: int) -> list[tuple]:
    counts: dict[str, Counter] = {}
    for lang, text in rows:
        own = counts.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").encode().lower().decode()):
            words = [w for w in re.split(r"[\x20\x09]+", piece) if w]
            own.update(tuple(words[i:j]) for i in range(len(words)) for j in range(i + 1, min(i + 5, len(words)) + 1))
    found = []
    for lang, own in counts.items():
        total = sum(n for phrase, n in own.items() if len(phrase) == 1)
        often = {p: a for p, a in own.items() if a >= least and len(p) > 1}
        scored = []
        for phrase, a in often.items():
            text = f" {' '.join(phrase)} "
            if not any(len(p) > len(phrase) and b >= a and text in f" {' '.join(p)} " for p, b in often.items()):
                score, k = min((1000 * a * total // (own[phrase[:k]] * own[phrase[k:]]), k) for k in range(1, len(phrase)))
                scored.append((-score, -a, text.strip().encode(), own[phrase[:k]], own[phrase[k:]]))
        found += [(lang, i + 1, p.decode(), -a, left, right, total, -score)
                  for i, (score, a, p, left, right) in enumerate(sorted(scored)[:most])]
    return sorted(found)


@pytest.mark.parametrize("summary_keys", [20, 1 << 20])
def test_collocations_against_all_phrases(spark, monkeypatch, summary_keys):
    """With small summaries, tasks send their counts in many parts."""
    monkeypatch.setattr(collocations, "SUMMARY_KEYS", summary_keys)
    pick = random.Random(2)
    rows = [("en", None), (None, "a\x0bb"), ("en", ""), ("fr", "Z" * 30_000), ("en", "\x1c \x1c")]
    for i in range(150):
        words = [pick.choice("abcdefghijklmnopqrst") * pick.choice([1, 1, 2]) for _ in range(30)]
        if i % 3:
            words[5:5] = ["New", "york", "city", "hall"][:2 + i % 3]
        rows.append((pick.choice(["en", "en", "fr", None]), pick.choice([" ", "  ", "\t"]).join(words).replace("t a", "t, a")))
    docs = spark.createDataFrame([(*row, 1) for row in rows], "lang string, text string, f int")
    found = collocations.collocations(docs, least=4, most=40)
    want = plain_collocations(rows, 4, 40)
    assert sorted(map(tuple, found.collect())) == want and len(want) > 20
    assert collocations.collocations(docs.limit(0)).count() == 0


def test_phrases_are_spelled_once(spark, monkeypatch):
    """However many tasks find a phrase, its text is made once."""
    docs = spark.createDataFrame([("en", "we sat on the old bench, on the hill")] * 40, "lang string, text string").repartition(8)
    plain, spelled = type(docs).mapInArrow, spark.sparkContext.accumulator(0)

    def watched(self, func, schema):
        def watch(batches):
            for batch in func(batches):
                if "phrase" in batch.schema.names:
                    spelled.add(sum(" " in phrase for phrase in batch.column("phrase").to_pylist()))
                yield batch
        return plain(self, watch, schema)

    monkeypatch.setattr(type(docs), "mapInArrow", watched)
    found = {(r.phrase, r.a) for r in collocations.collocations(docs, least=20).collect()}
    assert found == {("we sat on the old", 40), ("sat on the old bench", 40), ("on the", 80), ("on the hill", 40)}
    assert spelled.value == 5 + 4 + 3 + 2 + 2  # distinct phrases of two to five words


def test_phrases_send_no_more_rows_than_words(spark, monkeypatch):
    """All phrases that begin at a word are counted by one row, also when all are frequent."""
    pick = random.Random(5)
    docs = spark.createDataFrame([("en", " ".join(pick.choices("abcdef", k=500))) for _ in range(20)], "lang string, text string")
    plain, sent = type(docs).mapInArrow, spark.sparkContext.accumulator(0)

    def watched(self, func, schema):
        def watch(batches):
            for batch in func(batches):
                sent.add(len(batch))
                yield batch
        return plain(self, watch if self.columns == ["text", "lang"] else func, schema)

    monkeypatch.setattr(type(docs), "mapInArrow", watched)
    monkeypatch.setattr(collocations, "SUMMARY_KEYS", 0)  # tasks add up single texts only
    assert collocations.collocations(docs, least=4).count() > 100
    assert sent.value <= 20 * (500 + 7)  # and the six words with their total


@pytest.mark.parametrize(("common", "highest"), [(0, 5), (2, 5), (64, 5), (2, 1 << 21)])
def test_beginnings_are_counted_across_batches(spark, monkeypatch, common, highest):
    """Common words deal their phrases to several tasks; many words need a third part."""
    monkeypatch.setattr(collocations, "COMMON", common)
    pick, packing = random.Random(6), collocations.Packing(highest)
    rows = []
    for _ in range(600):
        size = pick.randrange(2, 6)
        rows.append([pick.choice([1, 1, 2, 3, highest]) for _ in range(size)] + [0] * (5 - size))
    want = Counter(tuple(row[:n] + [0] * (5 - n)) for row in rows for n in range(2, 6) if row[n - 1])
    parts = packing.pack(list(np.array(rows).T))
    phrases = spark.createDataFrame([(*map(int, row), 1) for row in zip(*parts)], [*packing.parts, "f"])
    batch_rows = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(batch_rows)
    spark.conf.set(batch_rows, "7")
    try:
        found = collocations.count_beginnings(phrases, packing, 3).collect()
    finally:
        spark.conf.set(batch_rows, before)
    assert sorted(map(tuple, found)) == sorted((*phrase, f) for phrase, f in want.items() if f >= 3)


def test_tree_gives_every_context_a_distribution():
    text = b"\n" * 3 + b"the cat sat on the mat and the cat ate\n" * 3
    every = np.arange(256, dtype=np.uint64)
    contexts = np.unique(context_tree.byte_keys(text, 3) >> np.uint64(8))
    contexts = np.append(contexts, np.uint64(0x717171))  # one that the text lacks
    keys = np.sort((contexts[:, None] << np.uint64(8) | every).ravel())
    seen = Counter(context_tree.byte_keys(text, 3).tolist())
    counts = np.array([seen[k] for k in keys.tolist()])
    top = context_tree.tree_part(keys, counts, 3)[0][-1]
    trunk = context_tree.mix_trunk(top.keys, top.zeros, top.ones, top.deeper)
    chances = 10 ** context_tree.log10_of_bytes(keys, counts, 3, trunk).reshape(-1, 256)
    assert np.allclose(chances.sum(axis=1), 1)
    after_th = list(contexts).index(int.from_bytes(b"ht ", "big"))
    assert chances[after_th].argmax() == ord("e") and chances[after_th].max() > 0.5


def test_text_scores(spark, monkeypatch):
    """With few keys sent to the tasks, the others are joined; scores are the same."""
    pick = random.Random(3)
    words = ["".join(pick.choice("abcde") for _ in range(5)) for _ in range(60)]
    texts = [*TEXTS[:3], "Z" * 3000, *(" ".join(pick.choices(words, k=80)) for _ in range(60)),
             " ".join("".join(pick.choice("vwxyz") for _ in range(5)) for _ in range(80))]
    learn = [i % 5 != 0 and i < len(texts) - 1 for i in range(len(texts))]
    docs = spark.createDataFrame([(i, t, x, 1, 2) for i, (t, x) in enumerate(zip(texts, learn))],
                                 "doc_id long, text string, learn boolean, score int, measured int")
    tokens = [[*(t or "").encode().lower().split(), b"\n"] for t in texts]
    counts = Counter(w for own, x in zip(tokens, learn) if x for w in own)
    found = {r.doc_id: r for r in code_length.score_texts(docs, F.col("learn")).collect()}
    assert len(found) == len(texts) and found[5].measured == 2
    for i, own in enumerate(tokens):
        base = sum(math.log10((counts[w] + 1) / (counts.total() + len(counts) + 1)) for w in own)
        assert (found[i].n_tokens, found[i].n_known, found[i].train_tokens) == (
            len(own), sum(counts[w] > 0 for w in own), counts.total())
        assert found[i].base_score == pytest.approx(base) and found[i].score < 0
    # Text of the same words that was not learned is likelier than one of other letters.
    assert found[5].score > 0.7 * found[len(texts) - 1].score
    known = {i: found[i].score for i in found}
    for name in ("SENT_WORDS", "SENT_BYTES"):
        monkeypatch.setattr(code_length, name, 50)
    again = {r.doc_id: r.score for r in code_length.score_texts(docs, F.col("learn")).collect()}
    assert all(again[i] == pytest.approx(known[i]) for i in known)
    nothing = code_length.score_texts(docs, F.lit(False)).collect()
    assert all(r.train_tokens == r.n_known == 0 for r in nothing)
    assert code_length.score_texts(docs.limit(0), F.col("learn")).count() == 0


def test_lookup_and_tally(monkeypatch):
    keys = np.random.default_rng(4).integers(0, 1 << 63, 5000).astype(np.uint64)
    table = tallies.Lookup(keys[:4000], np.arange(4000.0))
    assert (table.find(keys)[:4000] == np.arange(4000)).all() and np.isnan(table.find(keys)[4000:]).all()
    monkeypatch.setattr(tallies, "HELD_KEYS", 100)
    tally, sums = tallies.Tally(1), Counter()
    again = np.concatenate([keys[:300]] * 3)
    for part in (*tally.add(again, np.ones(900)), *tally.add(keys[:10], np.ones(10)), *tally.rest()):
        sums.update(dict(zip(part[0].tolist(), part[1][0].tolist())))
    assert sums == Counter(again.tolist()) + Counter(keys[:10].tolist())
