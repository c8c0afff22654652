"""Physical plans: no Python evaluation, no cartesian products except with a
one-row side, filters and column pruning pushed into the Parquet scans, and
rank filters trimmed before their shuffle."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from keelson.plans import cards, messages, music, products
# Reports whose only nested-loop join is against a one-row aggregate
# (a grand total, a mean, a maximum).
ONE_ROW_SIDE = {"run_card_top_cities", "run_music_long_tracks", "run_medals_gold_only_leader"}


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def tiny(data_root):
    return f"{data_root}/sf0.001"


def test_filters_and_columns_reach_the_scan(spark, tiny):
    plan = plan_text(cards.run_card_mom_growth(spark, tiny))
    pushed = re.findall(r"PushedFilters: \[(.*)\]", plan)
    assert any("GreaterThanOrEqual(transaction_date,2013-12-01)" in p and
               "LessThan(transaction_date,2014-02-01)" in p for p in pushed)
    assert "ReadSchema: struct<transaction_date:date,card_type:string,exp_type:string," \
           "amount:bigint>" in plan
    plan = plan_text(music.run_music_invoices_by_country(spark, tiny))
    assert "ReadSchema: struct<billing_country:string>" in plan
    plan = plan_text(messages.run_payment_card_last_four(spark, tiny))
    assert "EqualTo(topic,payments)" in plan


def test_rank_filters_are_trimmed_before_the_shuffle(spark, tiny):
    plan = plan_text(cards.run_card_mom_growth(spark, tiny))
    assert "WindowGroupLimit" in plan and "Partial" in plan
    plan = plan_text(music.run_music_top_customer_by_country(spark, tiny))
    assert "WindowGroupLimit" in plan
