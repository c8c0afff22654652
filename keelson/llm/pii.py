"""Personal data: exact patterns, and look-alikes chosen by boosted trees.

Four patterns with checks (e-mail, IP address, payment card, phone) give the base
spans.  Generous generators then propose every run that could be a contact or a
number; their spans overlap the base ones and each other.  Gradient-boosted trees
judge a proposal by its format and its surroundings.  They learn from proposals
that a base span confirms, those with a plus sign also shown without it, and from ones
that are something else: bare numbers, dates, card numbers with a wrong digit.  What is
neither teaches nothing, as it may well be personal.
A threshold calibrated on proposals kept back picks what is redacted besides the base
spans: a phone number without its plus sign, say, or an address with an accent.

Everything runs in Spark's own functions.  Patterns are written so that their
cost is linear in the text: runs are taken whole and are not tried again from
each of their characters.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm.staging import prepare, staged
from keelson.sources.tables import read_table

LOCAL = "[A-Za-z0-9._%+-]"
DOMAIN = "[A-Za-z0-9-]++"
PATTERNS = {
    # A match may begin where the last one ended, but not inside another run.
    "email": rf"(?:\G|(?<!{LOCAL})){LOCAL}++@{DOMAIN}(?:\.{DOMAIN})++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){12,}+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
GENERATORS = {
    "contact": r"(?<![^\s@])[^\s@]{1,64}@[^\s@]{1,64}",
    "number": r"(?<![0-9A-Za-z])[+(]?[0-9](?:[ ().-]{0,2}[0-9]){6,24}+(?![0-9A-Za-z])",
}
# A text without these cannot match, which a plain search finds out faster.
NEEDED = {"email": "@", "ip": ".", "phone": "+", "contact": "@"}
IP_ADDRESS = r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}"
# What is no personal data unless a base span confirms it: bare or dotted numbers, long
# ones in groups, dates, and an @ without a domain.
SOMETHING_ELSE = (r"^(?:[0-9.]++|[0-9](?:[ -]?[0-9]){12,}+|[0-9]{1,4}([./-])[0-9]{1,2}\1[0-9]{1,4}(?![0-9]).*"
                  r"|[^@]*@[^.]*)$")
CONTEXT = 24
TRAINING_SPANS = 20_000
PRECISION = 0.98
SPAN = "array<struct<kind:string,start:int,end:int,found:string,before:string,after:string>>"


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def matches(text: Column, kind: str, pattern: str) -> Column:
    """All matches of a pattern as spans: places in code points, the text found
    and what stands around it."""
    def place(parts: Column) -> Column:
        return F.aggregate(
            F.arrays_zip(parts["found"].alias("found"), F.slice(parts["gaps"], 1, F.size(parts["found"])).alias("gap"),
                         F.slice(parts["gaps"], 2, F.size(parts["found"])).alias("next")),
            F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("spans")),
            lambda seen, x: let(seen["at"] + F.char_length(x["gap"]), lambda start: F.struct(
                (start + F.char_length(x["found"])).alias("at"),
                F.concat(seen["spans"], F.array(F.struct(
                    F.lit(kind).alias("kind"), start.alias("start"),
                    (start + F.char_length(x["found"])).alias("end"), x["found"].alias("found"),
                    F.right(x["gap"], F.lit(CONTEXT)).alias("before"),
                    F.left(x["next"], F.lit(CONTEXT)).alias("after")))).alias("spans"))))["spans"]

    found = let(F.struct(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"),
                         F.split(text, pattern, -1).alias("gaps")), place)
    needed = F.contains(text, F.lit(NEEDED[kind])) if kind in NEEDED else text.rlike("[0-9]")
    return F.when(needed, found).otherwise(F.array().cast(SPAN))


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


CHECKS: dict[str, Callable[[Column], Column]] = {
    "email": lambda found: F.lit(True),
    "ip": lambda found: found.rlike(IP_ADDRESS),
    "card": lambda found: let(_digits(found), lambda d: F.char_length(d).between(13, 19) & F.call_function("luhn_check", d)),
    "phone": lambda found: F.char_length(_digits(found)).between(9, 15),
}


def base_spans(text: Column) -> Column:
    """Spans of the four patterns that pass their checks, by kind, then place."""
    def checked(kind: str) -> Column:
        return F.filter(matches(text, kind, PATTERNS[kind]), lambda s: CHECKS[kind](s["found"]))

    return F.concat(*map(checked, PATTERNS))


def proposed_spans(text: Column) -> Column:
    """Everything the generators propose."""
    return F.concat(*(matches(text, kind, pattern) for kind, pattern in GENERATORS.items()))


def _overlaps(span: Column, others: Column) -> Column:
    return F.exists(others, lambda o: (o["start"] < span["end"]) & (span["start"] < o["end"]))


def span_features(span: Column) -> Column:
    """Format and surroundings of a proposal as numbers."""
    found, before, after = span["found"], span["before"], span["after"]
    measures = [F.char_length(found), F.regexp_count(found, F.lit("[0-9]")), F.regexp_count(found, F.lit("[A-Za-z]")),
                F.regexp_count(found, F.lit("[ ()-]")), F.regexp_count(found, F.lit(r"\.")),
                F.contains(found, F.lit("@")), F.startswith(found, F.lit("+")),
                F.call_function("luhn_check", _digits(found)),
                F.regexp_count(before, F.lit("[0-9]")), F.regexp_count(after, F.lit("[0-9]")),
                before.rlike(r"[.!?:]\s*$"), before.rlike(r"(?i)(mail|phone|call|tel|card|fax|contact)\W*$"),
                after.rlike(r"^\s*$"), before.rlike(r"^\s*$")]
    return F.array(*(m.cast("double") for m in measures))


def _with_disguises(spans: Column) -> Column:
    """``spans``, and those that begin with a plus sign once more without it."""
    plain = F.transform(F.filter(spans, lambda s: F.startswith(s["found"], F.lit("+"))),
                        lambda s: s.withField("found", F.ltrim(s["found"], F.lit("+"))))
    return F.concat(spans, plain)


def _tree(node, features: Column) -> Column:
    """A fitted tree as nested conditions (leaves have no children)."""
    if node.subtreeDepth() == 0:
        return F.lit(float(node.prediction()))
    split = node.split()
    return F.when(features[split.featureIndex()] <= float(split.threshold()), _tree(node.leftChild(), features)
                  ).otherwise(_tree(node.rightChild(), features))


def train_chooser(docs: DataFrame) -> Callable[[Column], Column] | None:
    """A test for proposals, learned from ``docs``; None if there is nothing to
    learn from.

    A fifth of all proposals, chosen by hash, is kept back, together with their disguises.  The trees see at most
    ``TRAINING_SPANS`` different ones of the others.  All that were kept back then
    give the lowest score from which on ``PRECISION`` of the proposals are confirmed
    by a base span.  Only confirmed proposals and those that are ``SOMETHING_ELSE`` count.
    """
    spans = docs.select(proposed_spans(F.col("text")).alias("proposed"), base_spans(F.col("text")).alias("base"))
    judged = F.transform(_with_disguises(F.col("proposed")), lambda s: F.struct(
        span_features(s).alias("measures"), _overlaps(s, F.col("base")).cast("double").alias("label"),
        s["found"].rlike(SOMETHING_ELSE).alias("something_else"),
        F.xxhash64(F.ltrim(s["found"], F.lit("+")), s["before"], s["after"]).alias("order")))
    marked = staged(spans.where(F.size("proposed") > 0).select(F.explode(judged).alias("s")).select("s.*")
                    .where("label = 1 OR something_else").drop("something_else"), "proposals")
    kept_back = F.pmod(F.col("order"), F.lit(5)) == 0
    sample = staged(marked.where(~kept_back).distinct().orderBy("order", "label").limit(TRAINING_SPANS),
                    "spans").withColumn("features", array_to_vector("measures"))
    if sample.select("label").distinct().count() < 2:
        return None
    model = GBTClassifier(maxIter=8, maxDepth=3, stepSize=0.3, seed=1).fit(sample.coalesce(1))
    trees = [(t._call_java("rootNode"), w) for t, w in zip(model.trees, model.treeWeights)]

    def score(features: Column) -> Column:
        return sum((_tree(root, features) * float(weight) for root, weight in trees), F.lit(0.0))

    rows = marked.where(kept_back).groupBy(F.round(score(F.col("measures")), 4).alias("score")).agg(
        F.sum("label").alias("right"), F.count(F.lit(1)).alias("size")).orderBy(F.desc("score")).collect()
    threshold, right, size = None, 0, 0
    for row in rows:  # as many as the trees have different scores
        right, size = right + row.right, size + row["size"]
        if right >= PRECISION * size:
            threshold = row.score
    if threshold is None:
        return None
    return lambda span: let(span_features(span), score) >= threshold - 5e-5


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``base`` and ``extra`` spans of every row of ``docs``.

    A NULL text counts as empty.  Places are code points, the end exclusive.
    ``extra`` has the chosen proposals that no base span overlaps.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    chosen = train_chooser(texts)
    found = texts.select("doc_id", F.struct(base_spans(F.col("text")).alias("base"), (
        proposed_spans(F.col("text")) if chosen else F.array().cast(SPAN)).alias("proposed")).alias("s"))

    def pick(s: Column) -> Column:
        return F.struct(s["base"].alias("base"), F.filter(
            s["proposed"], lambda x: ~_overlaps(x, s["base"]) & chosen(x)).alias("extra") if chosen else
            s["proposed"].alias("extra"))

    return found.select("doc_id", let(F.col("s"), pick).alias("s")).select("doc_id", "s.*")


def span_report(docs: DataFrame) -> DataFrame:
    """Per document: counts of base spans by kind, their digest and all spans."""
    def listed(spans: Column) -> Column:
        return F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"]))

    def counted(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return find_personal_data(docs).select(
        "doc_id", *map(counted, PATTERNS),
        F.sha2(F.array_join(listed(F.col("base")), ","), 256).alias("base_sha256"),
        F.array_join(listed(F.concat("base", "extra")), ",").alias("spans"))


def run_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find personal data in every document."""
    return span_report(read_table(prepare(spark), data_dir, "documents"))
