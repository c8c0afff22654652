"""Readers and writers: exact round trips through files and the catalog."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

from pyspark.sql import functions as F

from keelson.sources.messages import read_messages, topic_messages
from keelson.sources.tables import (
    read_csv_dir, read_path, read_table, register_table, sql_over_view, utc_timestamps,
    write_json_lines, write_table,
)


def scratch() -> str:
    return tempfile.mkdtemp(prefix="keelson-src-")


def test_csv_folder_with_schema_and_quoted_commas(spark):
    work = scratch()
    # Made-up subscription files for the test, one with a quoted comma and
    # non-ASCII text.
    with open(f"{work}/a.csv", "w", encoding="utf-8") as fh:
        fh.write('CustomerID,Name,Charge\n1,"Doe, Jane",10\n2,Zoë,\n')
    with open(f"{work}/b.csv", "w", encoding="utf-8") as fh:
        fh.write("CustomerID,Name,Charge\n3,Ann,7\n")
    df = read_csv_dir(spark, work, "CustomerID INT, Name STRING, Charge INT")
    assert sorted(map(tuple, df.collect())) == [(1, "Doe, Jane", 10), (2, "Zoë", None),
                                                (3, "Ann", 7)]
    assert dict(read_csv_dir(spark, work).dtypes)["CustomerID"] == "int"


def test_json_lines_round_trip_keeps_nulls_and_iso_times(spark):
    work = scratch()
    df = spark.createDataFrame([(1, "a", dt.datetime(2024, 1, 2, 3, 4, 5, 678000)),
                                (2, None, None)], "id long, s string, t timestamp")
    write_json_lines(df, f"{work}/out")
    write_json_lines(df.where("id = 1"), f"{work}/out")
    lines = [json.loads(line) for f in sorted(os.listdir(f"{work}/out")) if f.endswith(".json")
             for line in open(f"{work}/out/{f}", encoding="utf-8")]
    assert len(lines) == 3
    assert {"id": 2, "s": None, "t": None} in lines
    assert any(rec["t"] == "2024-01-02T03:04:05.678Z" for rec in lines)
    back = spark.read.schema("id long, s string, t timestamp").json(f"{work}/out")
    assert back.count() == 3 and back.where(F.col("t").isNull()).count() == 1


def test_tables_catalog_and_sql(spark):
    work = scratch()
    df = spark.createDataFrame([(1, "x"), (2, "y")], "k int, v string")
    write_table(df, f"{work}/t")
    write_table(df.where("k = 1"), f"{work}/t", mode="ignore")
    assert read_path(spark, f"{work}/t").count() == 2
    write_table(df, f"{work}/p", partition_by=["v"])
    assert {r["v"] for r in read_path(spark, f"{work}/p").collect()} == {"x", "y"}
    spark.sql(f"CREATE DATABASE IF NOT EXISTS srctest LOCATION '{work}/wh'")
    register_table(spark, "srctest", "t", f"{work}/t", df.schema)
    register_table(spark, "srctest", "t", f"{work}/t", df.schema)
    assert spark.table("srctest.t").count() == 2
    assert read_path(spark, "srctest.t").count() == 2
    out = sql_over_view(df, "kv", "SELECT v FROM kv WHERE k = 2")
    assert [r[0] for r in out.collect()] == ["y"]


def test_zone_less_timestamps_read_as_utc(spark, sf01):
    products = read_table(spark, sf01, "products")
    assert dict(products.dtypes)["last_updated"] == "timestamp"
    raw = spark.read.parquet(f"{sf01}/products.parquet")
    assert dict(raw.dtypes)["last_updated"] == "timestamp_ntz"
    a = utc_timestamps(raw).agg(F.min("last_updated")).first()[0]
    b = raw.agg(F.min("last_updated")).first()[0]
    assert a.replace(tzinfo=None) == b


def test_message_dump_reader_and_dedupe(spark, sf01):
    df = read_messages(spark, "parquet", {"path": f"{sf01}/broker_messages.parquet"},
                       stream=False)
    once = topic_messages(df)
    assert once.count() == once.select("topic", "partition", "offset").distinct().count()
    assert once.count() <= df.count()
