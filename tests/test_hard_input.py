"""Long, broken and split input that once gave wrong results."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from keelson.functions.scalars import csv_field_count, ratio_percent_half_up
from keelson.plans.music import music_top_artist_spend
from keelson.sources.messages import is_json_object, json_text_fields


def test_long_quoted_field(spark):
    # Made up for the test: one field of 100,000 characters, with a doubled quote.
    line = 'a,"' + "x," * 50_000 + '""",b'
    assert spark.createDataFrame([(line,)], "line string").select(csv_field_count("line")).first()[0] == 3


def test_percentage_just_under_a_half(spark):
    row = spark.range(1).select(ratio_percent_half_up(
        F.lit(123_350_000_000), F.lit(1_000_000_000_001)), ratio_percent_half_up(F.lit(1), F.lit(0))).first()
    assert tuple(row) == (Decimal("12.33"), None)


def test_text_after_a_json_object(spark):
    values = ['{"order_id": 1} trailing', '{"order_id": 1}', '{"order_id": 1},{}', "[1]", None]
    rows = spark.createDataFrame([(v,) for v in values], "value string").select(
        is_json_object("value"), json_text_fields("value", ["order_id"])["order_id"]).collect()
    assert [tuple(r) for r in rows] == [(False, None), (True, "1"), (False, None), (False, None), (False, None)]


def test_top_artist_with_a_missing_name(spark):
    customers = spark.createDataFrame([(1, "A", "B")], "customer_id long, first_name string, last_name string")
    invoices = spark.createDataFrame([(1, 1)], "invoice_id long, customer_id long")
    lines = spark.createDataFrame([(1, 1, Decimal(2), 1), (1, 2, Decimal(3), 1)],
                                  "invoice_id long, track_id long, unit_price decimal(18,2), quantity int")
    tracks = spark.createDataFrame([(1, 7, "Name"), (2, 7, None)],
                                   "track_id long, artist_id long, artist_name string")
    rows = music_top_artist_spend(customers, invoices, lines, tracks).collect()
    assert [tuple(r) for r in rows] == [(1, "A", "B", "Name", Decimal(5))]
