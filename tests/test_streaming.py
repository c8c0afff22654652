"""Streaming and incremental jobs: several micro-batches and a restart from
the checkpoint must give the same tables as the batch reports over all input,
and re-running must not add anything."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from keelson.plans import loads, tracking
from keelson.plans.products import product_extract_since
from keelson.sources.messages import MESSAGE_SCHEMA
from keelson.streaming import landing_jobs

HEADER = ("order_num,tracking_num,pck_recieved_date,package_deliver_date,status,address,"
          "last_update_timestamp")


def scratch() -> str:
    return tempfile.mkdtemp(prefix="keelson-test-")


def drop(day: int, sender: str, lines: list[str]):
    name = f"tracking/order_tracking_2023_01_{day:02d}_{sender}.csv"
    landed = dt.datetime(2023, 1, day, 22, 0, 0)
    return [(name, i + 1, line, landed) for i, line in enumerate([HEADER, *lines])]


# Made-up tracking drops for the test: a key repeated inside one file, a
# replayed row, a file landing late with older data, a header-only file and
# broken lines (missing field, impossible month).
DROPS = [
    drop(1, "s000", ['1,TRK1,2023-01-01,,In Transit,"1 Main St, Apt 2",2023-01-01 08:00:00',
                     "2,TRK2,2023-01-01,,In Transit,2 Oak Rd,2023-01-01 09:00:00"]),
    drop(2, "s000", ["1,TRK1,2023-01-01,2023-01-03,Delivered,1 Main St,2023-01-02 10:00:00",
                     "1,TRK1,2023-01-01,2023-01-03,Returned,1 Main St,2023-01-02 11:00:00",
                     "3,TRK3,2023-13-01,,In Transit,3 Elm St,2023-01-02 12:00:00",
                     "4,TRK4,2023-01-02,,Delayed,4 Pine St"]),
    drop(3, "s001", []),
    drop(4, "s000", ["2,TRK2,2023-01-01,,Out for Delivery,2 Oak Rd,2023-01-01 07:00:00",
                     "5,TRK5,2023-01-04,,In Transit,5 Ash St,2023-01-04 06:00:00"]),
]


def message_rows():
    # Made-up broker messages for the test: an order re-sent after payment,
    # a payment before its order, a payment for an order that never comes,
    # a malformed payload and an exact repeated row.
    t0 = dt.datetime(2024, 3, 1)
    rows = []

    def add(topic, p, off, sec, value):
        rows.append((topic, p, off, t0 + dt.timedelta(seconds=sec), None, value))

    add("orders", 0, 0, 1, '{"order_id": 10, "customer_id": 1, "item": "Phone", "quantity": 2, '
                           '"price": 10.5, "order_status": "Pending"}')
    add("payments", 0, 0, 2, '{"payment_id": 100, "order_id": 10, "card_last_four": 123}')
    add("orders", 1, 0, 3, '{"order_id": 11, "item": "Tablet", "quantity": 1, "price": 99.0}')
    add("payments", 1, 0, 4, '{"payment_id": 101, "order_id": 12}')
    add("orders", 0, 1, 5, '{"order_id": 12, "item": "Camera"}')
    add("payments", 0, 1, 6, '{"payment_id": 102, "order_id": 11, "card_last_four": "9"}')
    add("orders", 1, 1, 7, '{"order_id": 10, "item": "Phone", "order_status": "Shipped"}')
    add("payments", 1, 1, 8, '{"payment_id": 103, "order_id": 99}')
    add("payments", 0, 2, 9, '{"order_id": 12, "payment_method": "Wallet"}')
    add("payments", 0, 3, 10, '{"payment_id": 105, "order_id": ')
    add("ad_events", 0, 0, 11, '{"ad_id": "ad_1", "timestamp": "2024-03-01T00:00:10", '
                               '"clicks": 1, "views": 10, "cost": 1.5}')
    add("ad_events", 0, 1, 12, '{"ad_id": "ad_1", "timestamp": "2024-03-01T00:00:40.250", '
                               '"clicks": 2, "views": 0, "cost": null}')
    add("ad_events", 0, 2, 13, '{"ad_id": "ad_2", "timestamp": "2024-03-01T00:01:05", '
                               '"clicks": 3, "views": 5, "cost": 2.25}')
    rows.append(rows[-1])
    return rows


def write_message_files(spark, path, rows, parts):
    n = len(rows)
    for i in range(parts):
        chunk = rows[i * n // parts:(i + 1) * n // parts]
        ntz = [(a, b, c, d, e, f) for a, b, c, d, e, f in chunk]
        df = spark.createDataFrame(ntz, MESSAGE_SCHEMA).withColumn(
            "ts", F.col("ts").cast("timestamp_ntz"))
        df.coalesce(1).write.mode("append").parquet(path)


def test_product_feed_keeps_microseconds(spark):
    work = scratch()
    at = dt.datetime(2024, 3, 1, 12, 0, 0, 123456)
    source = spark.createDataFrame([(1, "a", "b", 2.0, at)],
                                   "id long, name string, category string, price float, last_updated timestamp")
    assert loads.product_change_feed(spark, source, work).first()["last_updated"] == at
    assert loads.product_change_feed(spark, source, work).count() == 0


def test_product_feed_runs_once_per_change(spark, sf01):
    work = scratch()
    source = spark.read.parquet(f"{sf01}/products.parquet").withColumn(
        "last_updated", F.col("last_updated").cast("timestamp"))
    first = loads.product_change_feed(spark, source, work)
    assert first.count() == source.count()
    mark = loads.read_mark(spark, work)
    assert mark == source.agg(F.max("last_updated")).first()[0]
    second = loads.product_change_feed(spark, source, work)
    assert second.count() == 0
    assert loads.read_mark(spark, work) == mark
    assert product_extract_since(source, mark).count() == 0
    halves = {r["id"]: r["price"] for r in first.where(F.col("category") == "category a").collect()}
    raw = {r["id"]: r["price"] for r in source.collect()}
    assert all(abs(halves[i] - raw[i] / 2) <= 0.005 + 1e-9 for i in halves)


def test_movie_gate_outputs_partition_the_input(spark, sf01):
    work = scratch()
    raw = spark.read.parquet(f"{sf01}/movies.parquet")
    loaded = loads.movie_quality_gate(spark, raw, work, run_id="r1")
    failed = spark.read.json(f"{work}/quarantine/run=r1")
    assert loaded.count() + failed.count() == raw.count()
    outcomes = {r["rule"]: r["rows_failed"] for r in spark.read.json(f"{work}/rule_outcomes/run=r1").collect()}
    assert set(outcomes) == {'IsComplete "imdb_rating"',
                             'ColumnValues "imdb_rating" between 8.5 and 10.3'}
    assert spark.read.json(f"{work}/_commits/run=r1").count() == 1
    assert dict(loaded.dtypes)["imdb_rating"] == "decimal(10,2)"


@pytest.mark.parametrize("which", ["odd"])
def test_subscription_runs_read_each_file_once(spark, data_root, which):
    work = scratch()
    lines = (spark.read.parquet(f"{data_root}/{which}/landing_files.parquet")
             .where(F.col("file_name").startswith("subscriptions/"))
             .withColumn("landed_at", F.col("landed_at").cast("timestamp")))
    days = sorted({r[0] for r in lines.select(F.to_date("landed_at")).distinct().collect()})
    half = days[len(days) // 2]
    lines.where(F.to_date("landed_at") < F.lit(half)).write.mode("append").parquet(f"{work}/landing")
    log1 = landing_jobs.subscription_load(spark, f"{work}/landing", work)
    lines.where(F.to_date("landed_at") >= F.lit(half)).write.mode("append").parquet(f"{work}/landing")
    log2 = landing_jobs.subscription_load(spark, f"{work}/landing", work)
    log3 = landing_jobs.subscription_load(spark, f"{work}/landing", work)
    assert log3.count() == 0
    read = sum(r["rows_read"] for r in log1.collect()) + sum(r["rows_read"] for r in log2.collect())
    assert read == lines.where("line_number > 1").count()
    loaded = landing_jobs.loaded_subscriptions(spark, work)
    assert loaded.count() == loaded.select("file_name", "line_number").distinct().count()


def test_csv_landing_folder(spark):
    from keelson.sources.landing import read_landing_text
    work = scratch()
    os.makedirs(f"{work}/landing/tracking")
    for d in DROPS:
        name = d[0][0]
        with open(f"{work}/landing/{name}", "w", encoding="utf-8", newline="") as fh:
            fh.write("\n".join(r[2] for r in d) + "\n")
    lines = read_landing_text(spark, f"{work}/landing")
    got = {(r["file_name"], r["line_number"], r["line"]) for r in lines.collect()}
    assert got == {(r[0], r[1], r[2]) for d in DROPS for r in d}
    loaded = landing_jobs.tracking_load(spark, f"{work}/landing/*", work, fmt="csv", max_files=2)
    want = {r["tracking_num"] for r in tracking.tracking_final(lines).collect()}
    assert {r["tracking_num"] for r in loaded.collect()} == want == {"TRK1", "TRK2", "TRK5"}
