"""Landing-zone CSV drops, one row per physical line.

A landing zone is read as lines ``(file_name, line_number, line, landed_at)``
so that every job can tell headers from data, keep line numbers for
tie-breaks and quarantine lines that do not parse.  The three feeds are
daily drops from several senders:

* ``tracking/``       package tracking updates, keyed by ``tracking_num``
* ``health/``         patient diagnoses
* ``subscriptions/``  customer subscriptions

Parsing is a projection over the lines (``from_csv`` plus validity flags), so
it runs in the scan stage with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.functions import (
    csv_field_count, csv_fields, empty_to_null, text_to_date, text_to_timestamp, whole_number,
)

TRACKING_FIELDS = ["order_num", "tracking_num", "pck_recieved_date", "package_deliver_date",
                   "status", "address", "last_update_timestamp"]
HEALTH_FIELDS = ["patient_id", "age", "gender", "diagnosis_code", "diagnosis_description",
                 "diagnosis_date"]
SUBSCRIPTION_FIELDS = ["CustomerID", "FirstName", "LastName", "PlanType", "MonthlyCharge",
                       "SubscriptionDate"]

FEEDS = {
    "tracking/": TRACKING_FIELDS,
    "health/": HEALTH_FIELDS,
    "subscriptions/": SUBSCRIPTION_FIELDS,
}


def text_to_lines(files: DataFrame) -> DataFrame:
    """Whole-file text rows (``value``, read with ``wholetext``) to numbered lines.

    The file name is kept as ``<feed>/<file>`` and the file's modification
    time stands for when it landed.
    """
    per_file = files.select(F.col("_metadata.file_path").alias("path"), "value",
                            F.col("_metadata.file_modification_time").alias("landed_at"))
    exploded = per_file.select(
        F.regexp_extract("path", r"([^/]+/[^/]+)$", 1).alias("file_name"),
        F.posexplode(F.split(F.regexp_replace("value", r"\r?\n$", ""), r"\r?\n")),
        "landed_at")
    return exploded.select("file_name", (F.col("pos") + 1).cast("int").alias("line_number"),
                           F.col("col").alias("line"), "landed_at")


def read_landing_text(spark: SparkSession, path: str) -> DataFrame:
    """Read real CSV files of a landing folder (``<path>/<feed>/<file>``) into
    the line layout.

    Each file is read whole (``wholetext``) so line numbers are exact; drops
    are daily files, so one file per task is the natural unit.
    """
    return text_to_lines(spark.read.option("recursiveFileLookup", True)
                         .text(path, wholetext=True))


def feed_lines(lines: DataFrame, prefix: str) -> DataFrame:
    """Data lines (not headers) of one feed."""
    return lines.where(F.col("file_name").startswith(prefix) & (F.col("line_number") > 1))


def split_feed(lines: DataFrame, fields: list[str]) -> DataFrame:
    """Add the raw text fields (empty as NULL) and the line's field count."""
    parsed = lines.select("*", csv_fields("line", fields).alias("_f"),
                          csv_field_count("line").alias("field_count"))
    return parsed.select(*[c for c in lines.columns], "field_count",
                         *[empty_to_null(F.col(f"_f.`{f}`")).alias(f) for f in fields])


def patient_rows(lines: DataFrame) -> DataFrame:
    """Patient rows: 6-field health lines, age typed when it is a whole number.

    Keeps ``age_raw`` (the text) next to the typed ``age``; gender is kept
    exactly as written.
    """
    rows = split_feed(feed_lines(lines, "health/"), HEALTH_FIELDS).where(F.col("field_count") == 6)
    return rows.select(*lines.columns, "field_count", "patient_id",
                       whole_number("age").alias("age"), F.col("age").alias("age_raw"),
                       "gender", "diagnosis_code", "diagnosis_description", "diagnosis_date")


def tracking_rows(lines: DataFrame) -> DataFrame:
    """Tracking lines split and typed, with a ``valid`` flag.

    Valid lines have 7 fields, a whole-number order_num, a tracking_num, a
    ``yyyy-MM-dd HH:mm:ss`` update time and real dates where dates are given.
    """
    raw = split_feed(feed_lines(lines, "tracking/"), TRACKING_FIELDS)
    valid = ((F.col("field_count") == 7) & whole_number("order_num").isNotNull()
             & F.col("tracking_num").isNotNull()
             & text_to_timestamp("last_update_timestamp").isNotNull()
             & (F.col("pck_recieved_date").isNull()
                | text_to_date("pck_recieved_date").isNotNull())
             & (F.col("package_deliver_date").isNull()
                | text_to_date("package_deliver_date").isNotNull()))
    return raw.select(
        *lines.columns, "field_count",
        whole_number("order_num").alias("order_num"),
        "tracking_num",
        text_to_date("pck_recieved_date").alias("pck_recieved_date"),
        text_to_date("package_deliver_date").alias("package_deliver_date"),
        "status", "address",
        text_to_timestamp("last_update_timestamp").alias("last_update_timestamp"),
        F.coalesce(valid, F.lit(False)).alias("valid"))


def subscription_rows(lines: DataFrame) -> DataFrame:
    """Subscription lines split and typed, with a ``valid`` flag."""
    raw = split_feed(feed_lines(lines, "subscriptions/"), SUBSCRIPTION_FIELDS)
    valid = ((F.col("field_count") == 6)
             & whole_number("CustomerID", "bigint").isNotNull()
             & (F.col("MonthlyCharge").isNull() | whole_number("MonthlyCharge").isNotNull())
             & (F.col("SubscriptionDate").isNull()
                | text_to_date("SubscriptionDate").isNotNull()))
    return raw.select(
        *lines.columns, "field_count",
        whole_number("CustomerID", "bigint").alias("CustomerID"),
        "FirstName", "LastName", "PlanType",
        whole_number("MonthlyCharge").alias("MonthlyCharge"),
        text_to_date("SubscriptionDate").alias("SubscriptionDate"),
        F.coalesce(valid, F.lit(False)).alias("valid"))


def bad_lines(lines: DataFrame) -> DataFrame:
    """Data lines of every feed that fail parsing or typing.

    A line is bad when its field count differs from its own file's header,
    or when a typed field of a known feed does not parse.  Non-numeric ages
    are not bad (they load as NULL).  The header width comes from one join
    against the header lines (one row per file); the feeds are disjoint by
    prefix, so the union needs no de-duplication.
    """
    headers = (lines.where(F.col("line_number") == 1)
               .select("file_name", csv_field_count("line").alias("header_fields")))
    data = (lines.where(F.col("line_number") > 1)
            .select("file_name", "line_number", "line", "landed_at")
            .join(headers, "file_name", "left"))
    width_bad = (F.col("header_fields").isNull()
                 | (F.col("field_count") != F.col("header_fields")))
    out = ["file_name", "line_number", "line"]

    tracking = tracking_rows(data).where(width_bad | ~F.col("valid")).select(out)
    subscriptions = subscription_rows(data).where(width_bad | ~F.col("valid")).select(out)
    health = (split_feed(feed_lines(data, "health/"), HEALTH_FIELDS)
              .where(width_bad | (F.col("diagnosis_date").isNotNull()
                                  & text_to_date("diagnosis_date").isNull()))
              .select(out))
    known = None
    for prefix in FEEDS:
        cond = F.col("file_name").startswith(prefix)
        known = cond if known is None else (known | cond)
    other = (data.where(~known).select("*", csv_field_count("line").alias("field_count"))
             .where(width_bad).select(out))
    return tracking.unionByName(subscriptions).unionByName(health).unionByName(other)
