"""Incremental loaders for the landing zone, run as file streams.

Every loader reads only files it has not seen (its checkpoint is the
bookmark), may archive consumed files, quarantines lines that do not parse,
and writes its outputs so that a retried micro-batch overwrites what its
first attempt wrote instead of adding to it.

* :func:`tracking_load`      stage each drop, merge it into the keyed
                             tracking table, register both tables.
* :func:`patient_reports`    per drop: profile, type check and four reports,
                             each fully replaced for that drop.
* :func:`subscription_load`  load new subscription files and log the schema
                             and row count of every run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keelson.operators.merge import latest_per_key
from keelson.plans.health import DIAGNOSIS, health_age_distribution, health_gender_ratio
from keelson.plans.subscriptions import SUBSCRIPTION_COLUMNS
from keelson.plans.tracking import RUN_ORDER, TARGET_COLUMNS
from keelson.functions import text_to_date
from keelson.session import prepare
from keelson.sources.landing import HEALTH_FIELDS, patient_rows, subscription_rows, tracking_rows
from keelson.streaming.common import batch_date, line_stream, register, run_stream
from keelson.streaming.tables import StateTable, append_batch, read_appended, register_states

RUN_COLUMNS = ["landed_at", "file_name", "line_number"]


def tracking_load(spark: SparkSession, landing: str, work: str, fmt: str = "lines",
                  max_files: int | None = None, archive_dir: str | None = None,
                  db: str = "logistics", trigger: str | None = None) -> DataFrame:
    """Load tracking drops from ``landing`` and return the merged table.

    Per micro-batch: invalid lines go to ``<work>/quarantine``; the valid
    rows replace the stage table ``<work>/stage``; the stage is merged into
    the keyed target on ``tracking_num`` (first batch seeds it), which a run that
    ends registers.  The merge
    keeps, per key, the greatest row by (landing time, file, update time,
    line), which is what applying the drops one by one in landing order
    gives, so the result does not depend on how files were batched.
    """
    prepare(spark)
    stage_path = f"{work}/stage"
    target = StateTable(spark, f"{work}/target", lambda rows: latest_per_key(rows, ["tracking_num"], RUN_ORDER))

    def process(batch: DataFrame, batch_id: int) -> None:
        rows = tracking_rows(batch.where(F.col("file_name").startswith("tracking/"))).persist()
        append_batch(rows.where(~F.col("valid")).select("file_name", "line_number", "line"),
                     f"{work}/quarantine", batch_id)
        rows.where("valid").select(*TARGET_COLUMNS, *RUN_COLUMNS) \
            .write.mode("overwrite").parquet(stage_path)
        rows.unpersist()
        stage = spark.read.parquet(stage_path)
        target.add(stage, batch_id)
        register(spark, db, "tracking_stage", stage_path, f"{work}/warehouse")

    stream = line_stream(spark, landing, fmt, max_files, archive_dir)
    run_stream(stream, process, f"{work}/checkpoint", trigger, "tracking_load")
    if trigger is None:
        register_states(target, db, "tracking_target", f"{work}/warehouse")
    current = target.read()
    if current is None:
        return spark.createDataFrame([], tracking_rows(stream).select(*TARGET_COLUMNS).schema)
    return current.select(*TARGET_COLUMNS)


def _per_drop_reports(p: DataFrame) -> dict[str, DataFrame]:
    """The drop's profile, type check and four reports, keyed by ``drop_date``."""
    k = ["drop_date"]
    null_profile = p.groupBy(*k).agg(*[
        F.count_if(F.col("age_raw" if c == "age" else c).isNull()).alias(f"{c}_null_count")
        for c in HEALTH_FIELDS])
    type_check = p.groupBy(*k).agg(
        F.count_if(F.col("age_raw").isNotNull() & F.col("age").isNull()).alias("age_type_errors"),
        F.count_if(F.col("diagnosis_date").isNotNull()
                   & text_to_date("diagnosis_date").isNull()).alias("diagnosis_date_type_errors"))
    counts = p.groupBy(*k, *DIAGNOSIS).agg(F.count(F.lit(1)).alias("_n"))
    top3 = (counts.withColumn("Rank", F.row_number().over(
        Window.partitionBy(*k).orderBy(F.col("_n").desc(), F.col("diagnosis_code").asc_nulls_last(),
                                       F.col("diagnosis_description").asc_nulls_last())))
            .where(F.col("Rank") <= 3).select(*k, "Rank", *DIAGNOSIS))
    return {
        "null_profile": null_profile,
        "type_check": type_check,
        "top_diagnoses": top3,
        "gender_ratio": health_gender_ratio(p, k),
        "age_distribution": health_age_distribution(p, k),
        "senior_flag": p.select("drop_date", "patient_id", "age",
                                F.when(F.col("age") >= 60, "Y").otherwise("N")
                                .alias("senior_citizen_flag")),
    }


def patient_reports(spark: SparkSession, landing: str, work: str, fmt: str = "lines",
                    max_files: int | None = None, archive_dir: str | None = None,
                    trigger: str | None = None) -> DataFrame:
    """Profile each patient drop and fully refresh its reports.

    A drop is every file carrying the same date in its name, and its files
    may arrive in different micro-batches.  Each batch stores its parsed rows
    under ``<work>/patients/drop_date=<d>/batch=<id>`` (overwritten on retry),
    then recomputes the reports of the drops it touched from all stored rows
    of those drops (only their partitions are read).  Each report is a table
    partitioned by ``drop_date``; a batch overwrites exactly the partitions
    of the drops it touched (dynamic partition overwrite), so each drop is
    reported on its own rows and a replay replaces, never adds.  Returns the
    gender-ratio report of all drops.
    """
    prepare(spark)
    reports = f"{work}/reports"
    stored = f"{work}/patients"

    def process(batch: DataFrame, batch_id: int) -> None:
        rows = (patient_rows(batch).withColumn("drop_date", batch_date())
                .withColumn("batch", F.lit(batch_id)))
        (rows.drop("line").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("drop_date", "batch").parquet(stored))
        touched = [r[0] for r in spark.read.parquet(stored).where(F.col("batch") == batch_id)
                   .select("drop_date").distinct().collect()]
        if not touched:
            return
        p = spark.read.parquet(stored).where(F.col("drop_date").isin(touched)).persist()
        for name, df in _per_drop_reports(p).items():
            (df.write.mode("overwrite")
             .option("partitionOverwriteMode", "dynamic")
             .partitionBy("drop_date").parquet(f"{reports}/{name}"))
        p.unpersist()

    health = line_stream(spark, landing, fmt, max_files, archive_dir).where(
        F.col("file_name").startswith("health/"))
    run_stream(health, process, f"{work}/checkpoint", trigger, "patient_reports")
    out = spark.read.parquet(f"{reports}/gender_ratio")
    return out.select(F.col("drop_date").cast("date").alias("drop_date"), *DIAGNOSIS,
                      "F_Females", "M_Males", "Gender_Ratio")


def subscription_load(spark: SparkSession, landing: str, work: str, fmt: str = "lines",
                      max_files: int | None = None, archive_dir: str | None = None) -> DataFrame:
    """One incremental run: load subscription files not seen before.

    Valid lines are appended to ``<work>/subscriptions``, invalid ones to
    ``<work>/quarantine``; each micro-batch logs its schema and row counts
    to ``<work>/runs``.  A run with no new files reads nothing.  Returns the
    run log rows written by this run.
    """
    prepare(spark)
    seen: list[int] = []

    def process(batch: DataFrame, batch_id: int) -> None:
        rows = subscription_rows(batch.where(F.col("file_name").startswith("subscriptions/")))
        rows = rows.persist()
        loaded = rows.where("valid").select(*SUBSCRIPTION_COLUMNS)
        append_batch(loaded, f"{work}/subscriptions", batch_id)
        append_batch(rows.where(~F.col("valid")).select("file_name", "line_number", "line"),
                     f"{work}/quarantine", batch_id)
        log = rows.agg(
            F.count_distinct("file_name").alias("files_read"),
            F.count(F.lit(1)).alias("rows_read"),
            F.count_if("valid").alias("rows_loaded")).select(
            F.lit(batch_id).cast("long").alias("batch_id"), "files_read", "rows_read",
            "rows_loaded", F.lit(loaded.schema.json()).alias("schema"))
        append_batch(log, f"{work}/runs", batch_id)
        rows.unpersist()
        seen.append(batch_id)

    stream = line_stream(spark, landing, fmt, max_files, archive_dir)
    run_stream(stream, process, f"{work}/checkpoint", None, "subscription_load")
    if not seen:
        return spark.createDataFrame([], "batch_id long, files_read long, rows_read long, "
                                         "rows_loaded long, schema string")
    return read_appended(spark, f"{work}/runs").where(F.col("batch_id").isin(seen))


def loaded_subscriptions(spark: SparkSession, work: str) -> DataFrame:
    """Every subscription row loaded so far by :func:`subscription_load`."""
    return read_appended(spark, f"{work}/subscriptions").select(*SUBSCRIPTION_COLUMNS)
