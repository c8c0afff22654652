"""Operators and column functions on small rows built here, with the odd
cases that matter: ties, NULL keys, refunds, quoted commas, bad numbers."""

from __future__ import annotations

import datetime as dt
import itertools
import random
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from keelson.functions import (
    csv_field_count, csv_fields, last_four, month_name, ratio_percent_half_up, text_to_date,
    text_to_timestamp, whole_number,
)
from keelson.operators import overlap
from keelson.operators.merge import latest_per_key, merge_upsert, next_mark, update_matched
from keelson.operators.overlap import most_alike, shared_owners
from keelson.operators.quality import (
    between, failed_rows, is_complete, null_profile, route_rows, row_outcomes, rule_outcomes,
)
from keelson.operators.ranking import first_per_group, max_equal, rank_filter, top_k
from keelson.plans import cards, health


def test_csv_functions(spark):
    df = spark.createDataFrame([
        ('P1,40,F,K567,"Kidney Disease, Chronic",2023-08-01',),
        ('a,"say ""hi""",,d',),
        ("only,two",),
        (",,",),
    ], "line string")
    rows = df.select(csv_field_count("line").alias("n"),
                     csv_fields("line", ["a", "b", "c", "d", "e", "f"]).alias("f")).collect()
    assert [r["n"] for r in rows] == [6, 4, 2, 3]
    assert rows[0]["f"]["e"] == "Kidney Disease, Chronic"
    assert rows[1]["f"]["b"] == 'say "hi"'


def test_typed_text(spark):
    df = spark.createDataFrame([("12", "2023-02-28", "2023-01-01 10:00:00"),
                                ("12.0", "2023-02-30", "2023-13-01 10:00:00"),
                                ("-3", "2023-2-1", "2023-01-01T10:00:00"),
                                ("forty", None, None)], "a string, d string, t string")
    r = df.select(whole_number("a").alias("a"), text_to_date("d").alias("d"),
                  text_to_timestamp("t").alias("t")).collect()
    assert [x["a"] for x in r] == [12, None, -3, None]
    assert [x["d"] for x in r] == [dt.date(2023, 2, 28), None, None, None]
    assert r[0]["t"] is not None and all(x["t"] is None for x in r[1:])


def test_date_names_keys_and_prefixes(spark):
    from keelson.functions import day_name, matches_prefix, period_key
    d = spark.createDataFrame([(dt.date(2014, 1, 4), "Failed: x"), (dt.date(2013, 12, 29), "xFailed")],
                              "d date, s string")
    got = d.select(day_name("d"), period_key("d"), matches_prefix("s", "Fail|Pass"),
                   ~matches_prefix("s", "Fail|Pass")).collect()
    assert [tuple(r) for r in got] == [("Saturday", "201401", True, False),
                                       ("Sunday", "201312", False, True)]


def test_last_four_and_month_name(spark):
    df = spark.createDataFrame([("123",), ("98765",), ("0042",), (None,)], "c string")
    assert [r[0] for r in df.select(last_four("c")).collect()] == ["0123", "8765", "0042", None]
    d = spark.createDataFrame([(dt.date(2014, 1, 5),)], "d date")
    assert d.select(month_name("d")).first()[0] == "January"


def test_percent_half_up_is_exact(spark):
    df = spark.createDataFrame([(1, 8), (-1, 8), (1, 3), (2, 3), (5, 0), (None, 4)],
                               "n long, d long")
    got = [r[0] for r in df.select(ratio_percent_half_up("n", "d")).collect()]
    assert got == [Decimal("12.50"), Decimal("-12.50"), Decimal("33.33"), Decimal("66.67"), None,
                   None]
    half = spark.createDataFrame([(1, 80000)], "n long, d long")
    assert half.select(ratio_percent_half_up("n", "d")).first()[0] == Decimal("0.00")
    tie = spark.createDataFrame([(1, 800)], "n long, d long")
    assert tie.select(ratio_percent_half_up("n", "d")).first()[0] == Decimal("0.13")


def test_ranking(spark):
    df = spark.createDataFrame([("a", 5), ("a", 5), ("a", 3), ("b", None), ("b", 1), (None, 2)],
                               "g string, v int")
    top = rank_filter(df, [F.col("v").desc_nulls_last()], 1, ["g"])
    assert sorted((r["g"], r["v"]) for r in top.collect()
                  if r["g"] is not None) == [("a", 5), ("a", 5), ("b", 1)]
    one = first_per_group(df, ["g"], [F.col("v").desc_nulls_last()])
    assert one.count() == 3
    assert {r["v"] for r in max_equal(df, "v").collect()} == {5}
    assert max_equal(df, "v", ["g"]).count() == 4
    assert [r["v"] for r in top_k(df, [F.col("v").desc_nulls_last()], 2).collect()] == [5, 5]


def test_merges(spark):
    target = spark.createDataFrame([(1, "old", 1), (2, "keep", 1), (None, "null key", 1)],
                                   "k int, v string, t int")
    source = spark.createDataFrame([(1, "new", 3), (1, "newer", 4), (3, "insert", 2),
                                    (None, "null key new", 5)], "k int, v string, t int")
    merged = {(r["k"], r["v"]) for r in merge_upsert(target, source, ["k"], ["t"]).collect()}
    assert merged == {(1, "newer"), (2, "keep"), (3, "insert"), (None, "null key new")}
    assert merge_upsert(None, source, ["k"], ["t"]).count() == 3
    latest = latest_per_key(source, ["k"], ["t"])
    assert {r["k"]: r["v"] for r in latest.collect()}[1] == "newer"
    updates = spark.createDataFrame([(2, None), (9, "ignored")], "k int, v string")
    upd = {r["k"]: r["v"] for r in update_matched(target, updates, ["k"], ["v"]).collect()}
    assert upd[2] is None and 9 not in upd and upd[1] == "old"
    ts = spark.createDataFrame([], "ts timestamp")
    assert next_mark(ts, "ts", dt.datetime(1900, 1, 1)).first()[0] == dt.datetime(1900, 1, 1)


def test_quality_rules(spark):
    df = spark.createDataFrame([(8.5,), (9.0,), (10.3,), (None,), (11.0,), (9.0,)], "r double")
    excl = [is_complete("r"), between("r", 8.5, 10.3, inclusive=False)]
    incl = [is_complete("r"), between("r", 8.5, 10.3, inclusive=True)]
    out = {r["rule"]: r["rows_failed"] for r in rule_outcomes(df, excl).collect()}
    assert out == {'IsComplete "r"': 1, 'ColumnValues "r" between 8.5 and 10.3': 4}
    out = {r["rule"]: r["rows_failed"] for r in rule_outcomes(df, incl).collect()}
    assert out['ColumnValues "r" between 8.5 and 10.3'] == 2
    verdicts = [r["DataQualityEvaluationResult"] for r in row_outcomes(df, excl).collect()]
    assert verdicts.count("Passed") == 2
    null_row = [r for r in failed_rows(df, excl).collect() if r["r"] is None][0]
    assert null_row["DataQualityRulesFail"] == ['IsComplete "r"',
                                                'ColumnValues "r" between 8.5 and 10.3']
    routes = route_rows(df, {"high": F.col("r") > 9, "any": F.lit(True)})
    assert routes["high"].count() == 2 and routes["any"].count() == 6
    assert null_profile(df).first()["r_null_count"] == 1


def test_card_reports_on_made_up_rows(spark):
    # Made-up transactions: a refund, a NULL amount, a NULL city and a tie.
    rows = [
        (1, "A", dt.date(2014, 1, 4), "Gold", "Food", "F", 600_000),
        (2, "A", dt.date(2014, 1, 5), "Gold", "Bills", "M", 500_000),
        (3, "A", dt.date(2014, 1, 5), "Gold", "Food", "F", -200_000),
        (4, "A", dt.date(2014, 1, 6), "Gold", "Fuel", "F", 150_000),
        (5, "B", dt.date(2013, 12, 7), "Silver", "Food", None, None),
        (6, None, dt.date(2014, 1, 11), "Silver", "Food", "M", 300_000),
        (7, "B", dt.date(2014, 1, 12), "Silver", "Bills", "F", 300_000),
    ]
    tx = spark.createDataFrame(rows, ", ".join(f"{c} {t}" for c, t in zip(
        cards.TX_COLUMNS, ["bigint", "string", "date", "string", "string", "string", "bigint"])))
    # Running Gold total: 600k, 1.1M, 0.9M, 1.05M -> smallest at or above 1M is 1.05M,
    # whatever the width of the id ranges the running sum is split into.
    for width in (1, 2, 1 << 20):
        crossing = cards.card_threshold_crossing(tx, id_range=width).collect()
        assert [(r["transaction_id"], r["running_total_spends"]) for r in crossing] == \
            [(4, 1_050_000)]
    top = {r["city"]: r["spends"] for r in cards.card_top_cities(tx, k=2).collect()}
    assert top == {"A": 1_050_000, "B": 300_000, None: 300_000}
    nth = cards.card_fastest_to_nth(tx, n=3).collect()
    assert [(r["city"], r["no_of_days"]) for r in nth] == [("A", 1)]
    weekend = cards.card_weekend_ratio(tx).collect()
    assert {r["city"] for r in weekend} == {None, "A"}
    extremes = {(r[0], r[1], r[2]) for r in cards.card_expense_extremes(tx).collect()}
    assert ("B", "Bills", "Bills") in extremes and ("A", "Bills", "Fuel") in extremes


def test_age_bands(spark):
    df = spark.createDataFrame([(a,) for a in [None, 18, 29, 30, 39, 40, 49, 50, 59, 60, 95]],
                               "age int")
    got = [r[0] for r in df.select(health.age_band("age")).collect()]
    assert got == [None, None, None, "30-40", "30-40", "41-50", "41-50", "51-60", "51-60",
                   "61+", "61+"]


def test_pivot_counts(spark):
    from keelson.operators.ranking import pivot_counts
    df = spark.createDataFrame([("x", "F"), ("x", "F"), ("x", "M"), ("y", "M"), ("y", "f")],
                               "k string, g string")
    got = {r["k"]: (r["F"], r["M"], r["U"]) for r in pivot_counts(df, ["k"], "g", ["F", "M", "U"]).collect()}
    assert got == {"x": (2, 1, None), "y": (None, 1, None)}


def test_published_product_messages_round_trip(spark):
    import json

    import numpy as np

    from keelson.plans.products import product_discount, product_publish_messages
    # Made-up products for the test; 12.99 is the float32 rounding case.
    rows = [(1, "Lamp, large", "Category A", 12.99, dt.datetime(2024, 1, 1, 10, 0, 0, 123000)),
            (2, 'Quote "q"', "category a ", 10.99, dt.datetime(2024, 1, 2, 0, 0, 0)),
            (3, "Ünïcode", "CATEGORY A", 1999.99, dt.datetime(2024, 3, 31, 23, 59, 59, 999000))]
    df = spark.createDataFrame(rows, "id bigint, name string, category string, price float, "
                                     "last_updated timestamp")
    for r, src in zip(product_publish_messages(df).orderBy("key").collect(), rows):
        value = json.loads(r["value"])
        assert r["key"] == str(src[0]) and set(value) == {"id", "name", "category", "price",
                                                          "last_updated"}
        assert np.float32(value["price"]) == np.float32(src[3])
        assert dt.datetime.fromisoformat(value["last_updated"]) == src[4]
        assert len(value["last_updated"].split(".")[1]) == 3
    prices = {r["id"]: (r["category"], r["price"]) for r in product_discount(df).collect()}
    assert prices[1] == ("category a", 6.49)
    assert prices[2] == ("category a ", float(np.float32(10.99)))
    assert prices[3] == ("category a", 999.99)


def test_shared_owners_of_a_large_owner(spark):
    """Pairs are counted once, also where an owner's items are cut into parts."""
    owned = spark.createDataFrame([(0, i) for i in range(40)] + [(1, i) for i in range(0, 40, 7)] + [(2, 3)],
                                  "owner int, item int")
    for most in (5, 500):
        pairs = {(r["a"], r["b"]): r["both"] for r in shared_owners(owned, "owner", "item", most).collect()}
        assert pairs == {(a, b): 1 + (a % 7 == b % 7 == 0) for b in range(40) for a in range(b)}


def test_pairs_of_a_popular_item_are_spread(spark):
    """No task counts all pairs of an item that every owner has."""
    owned = spark.range(2000).selectExpr("id div 2 as owner", "if(id % 2 = 0, 0, id) as item")
    shared = shared_owners(owned, "owner", "item")
    held = [r["count"] for r in shared.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(held) == 1000 and max(held) < 700


def test_most_alike_ranks_pairs_from_both_sides(spark):
    """Rows without an owner or item have no pairs, a row that comes twice counts twice."""
    rows = [(o, i) for o in range(30) for i in range(12) if (o * i + o) % 5 < 2] + [(None, 1), (3, None), (None, None), (4, 3)]
    pairs, sizes = Counter(), Counter(i for _, i in rows)
    for (o, a), (p, b) in itertools.product(rows, rows):
        if None not in (o, a, b) and o == p and a != b:
            pairs[a, b] += 1
    found = {}
    for a in range(12):
        alike = sorted((-n / (sizes[a] + sizes[b] - n), b, n) for (x, b), n in pairs.items() if x == a)
        found |= {(a, place): (b, n, -s) for place, (s, b, n) in enumerate(alike[:3], 1)}
    result = most_alike(spark.createDataFrame(rows, "owner int, item int"), "owner", "item", 3).collect()
    assert len(result) == len(found)
    assert {(r["item"], r["place"]): (r["other"], r["shared"], r["similarity"]) for r in result} == found


def test_pairs_of_items_spread_over_more_tasks_as_they_grow(spark, monkeypatch):
    """No task counts or ranks more than a limited share of the pairs."""
    monkeypatch.setattr(overlap, "TASK_PAIRS", 500)
    owned = spark.range(400).selectExpr("id div 20 as owner", "id % 20 + 20 * (id div 100) as item")
    pairs = most_alike(owned, "owner", "item", 100)
    assert pairs.count() == 4 * 20 * 19
    held = [r["count"] for r in pairs.groupBy(F.spark_partition_id()).count().collect()]
    assert len(held) > 8 and max(held) <= 500


@pytest.mark.parametrize("factor", [3, 0, -1])
def test_unusual_transactions_against_sorted_groups(spark, factor):
    """Also with NULL keys, rows that come twice, equal, single, huge and non-positive amounts."""
    pick, groups = random.Random(3), [("Oslo", "Food"), ("Oslo", None), (None, None), ("Oslo ", "Food"), ("Rome", "Fuel")]
    rows = [(*pick.choice(groups), pick.choice([7, 7, 8, 9, 60, 1023, 1024, pick.randrange(1, 4000), 2 ** 55 + 1, 0, -5, None]))
            for _ in range(600)] + [("Bonn", "Food", 5)] + [("Bern", None, 64)] * 3
    amounts, want = {}, []
    for city, kind, amount in rows:
        if amount is not None and amount > 0:
            amounts.setdefault((city, kind), []).append(amount)
    for key, found in amounts.items():
        found.sort()
        q1, q3 = (found[-(-q * len(found) // 4) - 1] for q in (1, 3))
        want += [(*key, a, limit) for a in found if a > (limit := q3 + factor * (q3 - q1))]
    tx = spark.createDataFrame([(i, c, None, "Gold", k, "F", a) for i, (c, k, a) in enumerate(rows)],
                               "transaction_id long, city string, transaction_date date, card_type string, "
                               "exp_type string, gender string, amount long")
    result = cards.card_unusual_transactions(tx, factor)
    assert Counter((r["city"], r["exp_type"], r["amount"], r["upper_limit"]) for r in result.collect()) == Counter(want)
    assert len(want) > 50 and cards.card_unusual_transactions(tx.limit(0)).count() == 0


def test_unusual_transactions_join_rows_once(spark):
    """Rows need one join with what is known of their group."""
    tx = spark.createDataFrame([], "transaction_id long, city string, transaction_date date, card_type string, "
                                   "exp_type string, gender string, amount long")
    plan = cards.card_unusual_transactions(tx)._jdf.queryExecution().analyzed().toString()
    assert plan.count("Join Inner") == 1
