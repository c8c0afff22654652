"""The corpus operators on small rows made up for the tests, against plain Python."""

from __future__ import annotations

import hashlib
import re
import zlib
from datetime import datetime

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from keelson.llm import (
    components, encoding, exact_dedup, mixing, near_duplicates, packing, pii, quality, topk, toxicity, url_lists,
)
from keelson.llm.words import hashed_words, shingles

DOCS = "doc_id long, text string, lang string, source string, kept string, size int, ids int, label int"
SPACES = re.compile(r"[\x20\x09-\x0D]+")
WORDS = [f"w{i}" for i in range(60)]
# Made-up texts: empty, repeated, with odd spaces, and with one very long word.
TEXTS = [None, "", " \n\t", "One two", "one  TWO", "on etwo", "a b　 c\x1c!", " ".join(WORDS),
         " ".join(WORDS[:59] + ["other"]), "é\U0001f600 x", "x" * 50_000, " " * 50_000 + "end", " ".join(WORDS)]


@pytest.fixture(scope="module")
def docs(spark):
    """Columns beyond the first four have names that operators use themselves."""
    rows = [(i, t, "en", None if i % 4 == 0 else f"s{i % 4}", "x", 1, 2, 3) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(i, i % 2, None) for i in range(9)], "doc_id long, toxic int, quality int")


def test_every_operator_takes_an_empty_table(spark, docs, labels, tmp_path):
    none = docs.limit(0)
    assert encoding.round_trip(none, encoding.rank_path()).count() == 0
    assert packing.pack_and_read(none, packing.vocabulary_path(), f"{tmp_path}/none").count() == 0
    assert exact_dedup.exact_duplicates(none, none).count() == 0
    assert near_duplicates.near_duplicates(none).count() == 0
    assert mixing.mix_sources(none).count() == 0
    assert toxicity.score_documents(none, labels).count() == 0
    assert quality.score_quality(none, labels).count() == 0
    assert pii.span_report(none).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert topk.top_k(vectors, 2, 3).count() == 0


def test_byte_bpe(docs):
    path = encoding.rank_path()
    whole = tiktoken.Encoding("t", pat_str=encoding.SPLIT_PATTERN, special_tokens={},
                              mergeable_ranks=encoding._encoding(path)._mergeable_ranks)
    for row in encoding.round_trip(docs, path).collect():
        text = TEXTS[row.doc_id] or ""
        ids = whole.encode_ordinary(text) if len(text) < 1000 or "end" not in text else None
        assert row.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()
        if ids is not None:
            assert row.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()


def test_ids_are_decoded_where_they_were_made(spark, docs, capsys):
    """One Python worker for each task, not two."""
    path = encoding.rank_path()
    encoding.decode(encoding.encode(docs, path), path).explain()
    plan = capsys.readouterr().out
    assert plan.count("EvalPython") == plan.count("token_ids(") == 1 and "InArrow" not in plan
    lists = spark.createDataFrame([(0, None), (1, []), (2, [5, 6])], "a int, ids array<int>")
    found = [bytes(r.decoded) for r in encoding.decode(lists, path).orderBy("a").collect()]
    assert found == [b"", b"", encoding._encoding(path).decode_bytes([5, 6])]


def test_token_file(spark, tmp_path):
    """Ids are those that the tokenizer library gives to whole texts."""
    texts = [*TEXTS, "It's Don't WE'LL x's. 'tis (Word), e\u0301t\u00e9! \u212b. \u0130I; a.b,c a1b2. <|endoftext|> $$$ *** x\u0301,",
             "\u1100\u1161. na\u00efve... \u00df?! 3.14 -- caf\u00e9's", "\ufb01x, \u01c5. \u2126!",
             "\u0130. J\u030c, a.'s b_., (C)x;' \x1c. d\u0301!"]
    library = Tokenizer.from_file(packing.vocabulary_path())
    library.encode_special_tokens = True
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = packing.pack_and_read(docs, packing.vocabulary_path(), f"{tmp_path}/ids").orderBy("doc_id").collect()
    start = 0
    for row, text in zip(found, texts, strict=True):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, packing.END_ID], "<u4")
        assert tuple(row)[1:] == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_a_word_is_encoded_once_whatever_marks_it_has():
    assert packing.pieces("Word, (word) WORD... word!") == ["word", ",", "(", "word", ")", "word", "...", "word", "!"]


@pytest.mark.parametrize("width", [1, 7, 16, 17, 31])
def test_packing_gives_any_slice_back(width):
    ids = np.random.default_rng(1).integers(0, 1 << width, 500).astype(np.uint32)
    assert (packing.unpack(packing.pack(ids, width), width, 123, 77) == ids[123:200]).all()


def test_perfect_hash_is_minimal():
    digests = np.random.default_rng(2).integers(0, 1 << 63, (5000, 4)).astype(np.uint64)
    slots = exact_dedup.find_slots(exact_dedup.build_hash(digests), digests)
    assert sorted(slots) == list(range(5000))


def test_exact_duplicates(docs):
    groups: dict[str, list] = {}
    for i, text in enumerate(TEXTS):
        groups.setdefault(SPACES.sub("", text or ""), []).append((-len(text or ""), i))
    want = {i: (min(g)[1], len(g), i == min(g)[1], hashlib.sha256(k.encode()).hexdigest())
            for k, g in groups.items() for _, i in g}
    found = exact_dedup.exact_duplicates(*exact_dedup.in_two_loads(docs)).collect()
    assert {r.doc_id: tuple(r)[1:] for r in found} == want
    kept = exact_dedup.drop_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == len(groups)


def test_rows_that_repeat_an_id_are_judged_by_their_text(spark):
    long = " ".join(WORDS)
    rows = [(1, "one"), (1, "two"), (2, "one"), (3, long), (3, "three"), (3, "three"), (4, long + " more"), (None, "one")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    texts = sorted(r.text for r in exact_dedup.drop_duplicates(docs.where("doc_id is not null")).collect())
    assert texts == sorted({text for _, text in rows})
    near = sorted(r.text for r in near_duplicates.drop_near_duplicates(docs).where("doc_id is not null").collect())
    assert near in (sorted(["one", "two", "three", x]) for x in (long, long + " more"))
    assert near_duplicates.drop_near_duplicates(docs).where("doc_id is null").count() == 1


@pytest.mark.parametrize("tile", [200, 2_000_000])
@pytest.mark.parametrize(("width", "percent"), [(3, 90), (5, 80)])
def test_near_duplicates_against_all_pairs(spark, monkeypatch, width, percent, tile):
    """Families of edited copies, some just below and some just above the threshold,
    compared whole and in many small tiles."""
    monkeypatch.setattr(near_duplicates, "TILE_SHINGLES", tile)
    random, texts = np.random.default_rng(3), [None, "", "a b", "A  B", "a"]
    for family in range(4):
        base = [f"f{family}x{i}" for i in range(20 + 60 * family)]
        for edits in range(9):
            copy = list(base)
            for at in random.integers(0, len(base), edits // 2):
                copy[at] = f"e{random.integers(1 << 30)}"
            texts.append(" ".join(copy))
    found = near_duplicates.near_duplicates(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), width, percent).collect()
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set())
    root = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b) and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {
        i: (len(s), root[i]) for i, s in enumerate(sets)}


def test_texts_with_some_phrases_in_common_are_not_compared(spark, monkeypatch):
    """Each text shares rare phrases with the next one, but none is a near duplicate."""
    seen = []
    tiles = near_duplicates.tiles
    monkeypatch.setattr(near_duplicates, "tiles", lambda members, percent: seen.append(members) or tiles(members, percent))
    phrases = [[f"p{i}a{j}" for j in range(12)] for i in range(101)]
    texts = [" ".join(phrases[i] + [f"t{i}w{j}" for j in range(100)] + phrases[i + 1]) for i in range(100)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for width, percent in ((3, 90), (5, 80)):
        found = near_duplicates.near_duplicates(docs, width, percent)
        assert found.where("doc_id = component_id").count() == 100
        assert seen.pop().count() < 20  # two may agree in a part with a single shingle


@pytest.mark.parametrize("buckets", [1, 40, 2000])
def test_keys_take_as_little_room_in_many_buckets(buckets):
    random = np.random.default_rng(7)
    ids = random.permutation(np.cumsum(random.integers(1, 20, 2000)))
    keys = [random.integers(0, 1 << 63, 275).astype(np.uint64) * np.uint64(2) for _ in ids]
    rows = near_duplicates.key_blocks(ids, keys, buckets).to_pylist()
    sent = b"".join(r["ids"] + r["ends"] + r["keys"] for r in rows)
    assert len(pa.compress(sent, "lz4", asbytes=True)) < 7 * 275 * len(ids)
    owners = np.concatenate([np.repeat(near_duplicates.unpacked(r["ids"]), np.diff(
        near_duplicates.unpacked(r["ends"]), prepend=0)) for r in rows])
    assert (np.sort(owners) == np.repeat(np.sort(ids), 275)).all()


def test_texts_stay_where_they_are_when_few_rows_go(spark, capsys):
    rows = [(i, f"text {i % 90} " * (1 + i % 7), f"s{i % 3}") for i in range(100)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    for operator in (exact_dedup.drop_duplicates, near_duplicates.drop_near_duplicates, mixing.take_mix):
        operator(docs).explain()
        assert "hashpartitioning" not in capsys.readouterr().out


@pytest.mark.parametrize("percent", [80, 90])
def test_linked_sets_have_a_key_in_common(percent):
    """Also small sets, and those that consist of common shingles for the most part."""
    random, lows = np.random.default_rng(5), near_duplicates.size_bands(percent)
    for size in [*range(2, 40), 100, 300, 1000]:
        for share in (0.0, 0.5, 0.97, 1.0):
            common = random.random(1 << near_duplicates.COUNT_BITS) < share if size % 5 == 0 else np.zeros(
                1 << near_duplicates.COUNT_BITS, bool)
            whole = np.unique(random.integers(1, 1 << 63, size).astype(np.uint64))
            left_out = size * (100 - percent) // 100
            for both in (0, 1):  # a part of the other set, or as large with others instead
                less = np.append(whole[left_out // (1 + both):], random.integers(
                    1, 1 << 63, both * (left_out // 2)).astype(np.uint64))
                shared = len(np.intersect1d(whole, less))
                if len(less) == shared == size or 100 * shared < percent * (size + len(less) - shared):
                    continue
                a, b = (near_duplicates.part_keys(np.sort(x), common, lows, percent) for x in (whole, less))
                assert len(np.intersect1d(a, b))


def test_shingles_of_hashed_words_are_those_of_the_text():
    (words, begins), = hashed_words(pa.array(["A b\nc", None, "a B", "c", "bc"]))
    assert begins.tolist() == [0, 3, 3, 5, 6, 7]
    assert (words[:2] == words[3:5]).all() and words[2] == words[5] != words[6]
    assert len(shingles(words[:0], 3)) == 0 and len(shingles(words[:2], 3)) == 1


def test_components_of_a_long_chain(spark):
    chain = [(i, i + 1) for i in range(40)] + [(100, 101), (7, 7), (200, 200)]
    found = components.components(spark.createDataFrame(chain, "a long, b long")).collect()
    assert {tuple(r) for r in found} == {(i, 0) for i in range(41)} | {(100, 100), (101, 100), (200, 200)}


def test_targets_stop_at_three_times_a_source():
    targets = mixing.share_out([10, 1000, 100], [5, 2, 1])
    assert targets[0] == 30 and abs(sum(targets) - 1110) < 1e-9 and targets[2] == 300


def test_source_mix(spark):
    rows = [(i, "w " * (1 + i % 50), None if i % 3 else "a") for i in range(600)]
    data = spark.createDataFrame(rows, "doc_id long, text string, source string")
    first, again = (mixing.mix_sources(data).toPandas().sort_values("doc_id") for _ in range(2))
    assert first["taken"].tolist() == again["taken"].tolist()
    assert (first["taken"] <= 3 * first["size"]).all() and len(first) == 600
    for _, source in first.groupby("target"):
        assert abs(source["taken"].sum() / source["target"].iloc[0] - 1) < 0.01
    assert mixing.take_mix(data).count() == first["copies"].sum()


def test_top_k_against_all_scores(spark):
    random = np.random.default_rng(4)
    vectors = random.normal(size=(300, 8)).round(1)
    vectors[50:90] = vectors[50]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(300, None), (301, [None] * 8), (302, [float("nan")] * 8), (303, [float("inf")] * 8)]
    found = topk.top_k(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>"), 10, 20).collect()
    whole = np.floor(64 * vectors)
    for query in range(0, 300, 10):
        scores = whole @ whole[query]
        best = [i for i in np.lexsort((np.arange(300), -scores)) if i != query][:20]
        got = sorted((r["rank"], r.vec_id, r.score) for r in found if r.query_id == query)
        assert got == [(n, i, scores[i]) for n, i in enumerate(best, 1)]


def test_toxicity_of_held_out_texts(spark):
    """Made-up texts; a toxic one has two of three made-up bad words."""
    random, rows = np.random.default_rng(5), []
    for i in range(900):
        words, toxic = [f"w{x}" for x in random.integers(0, 400, 60)], i % 5 == 0
        if toxic:
            words[3], words[40] = random.choice(["badone", "badtwo", "badthree"], 2, replace=False)
        rows.append((i, " ".join(words), int(toxic)))
    data = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    scored = toxicity.score_documents(data.drop("toxic"), data.select("doc_id", "toxic"))
    wrong = scored.join(data, "doc_id").where("held_out and predicted != toxic").count()
    assert wrong <= 3
    assert {r.doc_id for r in scored.where("held_out").collect()} == {
        i for i in range(900) if zlib.crc32(str(i).encode()) % 3 == 1}


def test_toxicity_counts_every_word_by_itself(spark, monkeypatch):
    """Made-up texts, whose bad word and one ordinary word have equal last 20 bits
    in their hashes.  Words that are looked up give the same scores as those sent."""
    (hashes, _), = hashed_words(pa.array([" ".join(f"v{i}" for i in range(9000))]), toxicity.LETTERS)
    last: dict[int, int] = {}
    pair = next((last[h], i) for i, h in enumerate(map(int, hashes % np.uint64(1 << 20))) if last.setdefault(h, i) != i)
    random, rows = np.random.default_rng(6), []
    for i in range(900):
        words = [f"w{x}" for x in random.integers(0, 400, 60)]
        if i % 5 < 2:  # toxic ones, and as many ordinary ones without a label
            words[3] = words[40] = f"v{pair[i % 5]}"
        rows.append((i, " ".join(words), int(i % 5 == 0) if i % 5 != 1 else None))
    data = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    docs, labels = data.drop("toxic"), data.select("doc_id", "toxic").dropna()
    scores = {r.doc_id: r.score for r in toxicity.score_documents(docs, labels).collect()}
    assert [i for i, score in scores.items() if (score >= toxicity.TOXIC_FROM) != (i % 5 == 0)] == []
    monkeypatch.setattr(toxicity, "SENT_WORDS", 100)
    assert {r.doc_id: r.score for r in toxicity.score_documents(docs, labels).collect()} == pytest.approx(scores)
    assert {r.doc_id for r in toxicity.drop_toxic(docs, labels).collect()} == {i for i in range(900) if i % 5}


def test_quality_follows_form_and_site(spark, docs, labels):
    rows = [(i, ("good words in a row " if i % 2 else "@@## %% $$ !! ") * 9, "s", "l", i % 2) for i in range(300)]
    data = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, quality int")
    scored = quality.score_quality(data.drop("quality"), data.select("doc_id", "quality"))
    assert scored.join(data, "doc_id").where("predicted != quality").count() == 0
    assert quality.score_quality(docs, labels).where("score between 0 and 1").count() == len(TEXTS)


def test_personal_data(spark):
    # Made-up addresses and numbers; the card numbers are well-known test numbers.
    texts = ["a@b.com_x@d.com", "1.2.3.4.5.6.7.8 999.1.1.1", "4111 1111-1111 1111 x 4111111111111112",
             "+1 (2) 3456-7890 +12", "é\U0001f600 a@b.co.", "a" * 50_000, "1-" * 20_000, None, "a@b" + ".c" * 5000]
    want = ["email:0:7,email:7:15", "ip:0:7,ip:8:15", "card:0:19", "phone:0:16", "email:3:9", "", "", "", "email:0:10003"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    spans = F.transform(pii.base_spans(F.coalesce("text", F.lit(""))), lambda s: F.concat_ws(
        ":", s["kind"], s["start"], s["end"]))
    assert [r[0] for r in rows.orderBy("doc_id").select(F.array_join(spans, ",")).collect()] == want
    report = pii.span_report(rows)
    assert report.count() == len(texts) and report.agg(F.sum("n_email")).first()[0] == 4


def test_personal_data_in_other_forms(spark):
    """Made-up numbers and addresses: the trees see the usual forms only, and are held
    against phone numbers without a plus sign, accented addresses and other numbers."""
    words = "the parcel went out early and came back late because nobody was at home".split()

    def text(i: int, found: str) -> str:
        return f"{' '.join(words[i % 7:i % 7 + 5])} {found} {' '.join(words[i % 5:i % 5 + 4])}"

    usual = [f"+1 ({200 + i}) 555-{3000 + 7 * i}" for i in range(300)] + [f"w{i}@mail.example" for i in range(300)]
    numbers = [f"{4000000000000000 + 97 * i * i}" for i in range(600)]
    hidden = [f"1 ({600 + i}) 555-{6000 + 3 * i}" for i in range(60)] + [f"ren\u00e9@m{i}.example" for i in range(60)]
    others = [f"{7000000000000000 + 89 * i * i}" for i in range(1, 120)]
    found = usual + numbers + hidden + others
    docs = spark.createDataFrame([(i, text(i, f)) for i, f in enumerate(found)], "doc_id long, text string")
    rows = {r.doc_id: (len(r.base), [s.found for s in r.extra]) for r in pii.find_personal_data(docs).collect()}
    first = len(usual) + len(numbers)
    right = sum(rows[first + i] == (0, [f]) for i, f in enumerate(hidden))
    wrong = sum(len(extra) for i, (_, extra) in rows.items() if not first <= i < first + len(hidden))
    assert right >= 0.9 * len(hidden) and wrong <= 0.05 * right
    assert all(rows[i] == (1, []) for i in range(len(usual)))


def test_repeated_spans_leave_room_for_others(spark, monkeypatch):
    """Made-up addresses and numbers, each in 50 copies of a text."""
    monkeypatch.setattr(pii, "TRAINING_SPANS", 50)
    texts = [f"Write to u{i}@site.example today." if i % 2 else f"Order 55501{i:02} has left." for i in range(80)]
    docs = spark.createDataFrame([(t,) for t in texts for _ in range(50)], "text string")
    assert pii.train_chooser(docs) is not None


def test_url_lists_judge_by_the_time_of_the_fetch(spark):
    day = [datetime(2024, 1, d) for d in range(1, 10)]
    changes = spark.createDataFrame([
        ("ads", "bad.example", day[1], True), ("ads", "bad.example", day[3], False), ("ads", "bad.example", day[5], True),
        ("ads", "bad.example", day[5], False), ("paths", "ok.example/x", day[0], True), (None, "ok.example", day[0], True),
    ], "list string, entry string, changed_at timestamp, listed boolean")
    asked = [(0, "http://www.BAD.example/p", day[0], False), (1, "http://www.BAD.example/p", day[1], True),
             (2, "//bad.example", day[3], False), (3, "https://u@bad.example:80/?q", day[6], True),
             (4, "http://ok.example/x/y?z", day[2], True), (5, "http://ok.example/xy", day[2], False),
             (6, None, day[2], False), (7, "no url", None, False), (8, "http://notbad.example", day[2], False),
             (9, "http://www.ok.example/x/y", day[2], True), (10, "http://notok.example/x/y", day[2], False)]
    captures = spark.createDataFrame([a[:3] for a in asked], "page_id long, url string, fetched_at timestamp")
    found = url_lists.judge_captures(captures, changes).collect()
    assert {r.page_id: r.blocked for r in found} == {a[0]: a[3] for a in asked}
