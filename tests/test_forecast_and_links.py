"""Spend forecasts, and groups linked over many steps."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from keelson.operators.linking import linked_groups
from keelson.plans import cards


def _rows(df):
    return {(r.card_type, r.exp_type, r.month): (r.forecast, r.actual) for r in df.collect()}


def test_forecast_beats_repeating_the_previous_month(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    tx = cards.transactions(spark, data_dir)
    got = _rows(cards.card_spend_forecast(tx))
    months = sorted({key[2] for key in got})
    assert len(months) == 7
    spend = {(r.card_type, r.exp_type, r.month): r.spend for r in tx.groupBy(
        "card_type", "exp_type", F.trunc("transaction_date", "month").alias("month")).agg(
            F.sum("amount").alias("spend")).collect()}
    mine = naive = 0
    for (card, kind, month), (forecast, actual) in got.items():
        assert forecast is not None and (actual is None) == (month == months[-1])
        if actual is not None:
            before = (month - dt.timedelta(days=1)).replace(day=1)
            assert actual == (spend.get((card, kind, month)) or 0)
            mine += abs(forecast - actual)
            naive += abs((spend.get((card, kind, before)) or 0) - actual)
    assert mine < naive


def test_forecast_knows_nothing_of_its_own_month(spark, sf01):
    tx = cards.transactions(spark, sf01)
    before = _rows(cards.card_spend_forecast(tx))
    tested = sorted({key[2] for key in before})[3]
    changed = tx.withColumn("amount", F.when(F.col("transaction_date") >= F.lit(tested), F.col("amount") * 9)
                            .otherwise(F.col("amount")))
    after = _rows(cards.card_spend_forecast(changed))
    for key, (forecast, _) in before.items():
        if key[2] <= tested:
            assert after[key][0] == forecast


def test_forecast_of_a_single_month_and_of_nothing(spark):
    schema = "transaction_date date, card_type string, exp_type string, amount bigint"
    one = spark.createDataFrame([(dt.date(2024, 2, 3), None, "Food", None), (None, "Gold", "Food", 5)], schema)
    assert [tuple(r) for r in cards.card_spend_forecast(one).collect()] == [
        (None, "Food", dt.date(2024, 2, 1), 0.0, None)]
    assert cards.card_spend_forecast(one.where("false")).count() == 0


def test_links_carry_on_over_a_long_chain(spark):
    chain = [(i, f"k{i // 2}") for i in range(300)] + [(i, f"m{(i + 1) // 2}") for i in range(300)]
    star = [(1000 + i, "hub") for i in range(200)]
    odd = [(5000, None), (5001, "alone"), (5001, "alone"), (5002, None)]
    links = spark.createDataFrame(chain + star + odd, "id long, contact string")
    got = {r["id"]: r["group"] for r in linked_groups(links, "id", "contact").collect()}
    assert got == ({i: 0 for i in range(300)} | {1000 + i: 1000 for i in range(200)}
                   | {i: i for i in (5000, 5001, 5002)})
    assert linked_groups(links.where("false"), "id", "contact").count() == 0
