"""Batch load jobs with several outputs: the movie quality gate and the
product change feed.

Both write every output of a run before they commit the run, so a reader
that only trusts committed runs never sees half a load.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keelson.operators.quality import failed_rows, rule_outcomes
from keelson.plans.movies import loaded_movies, movies_raw, rating_rules
from keelson.plans.products import (
    DEFAULT_MARK, product_discount, product_extract_since, product_publish_messages, products,
)
from keelson.session import new_work_dir, prepare
from keelson.sources.tables import JSON_TIMES, write_json_lines
from keelson.streaming.common import run_stream
from keelson.streaming.tables import append_batch


def _commit(spark: SparkSession, out: str, run_id: str, **fields) -> None:
    row = {"run_id": run_id, "committed_at": dt.datetime.now(dt.timezone.utc).isoformat(), **fields}
    spark.createDataFrame([row]).write.mode("overwrite").json(f"{out}/_commits/run={run_id}")


def movie_quality_gate(spark: SparkSession, raw: DataFrame, out: str,
                       run_id: str | None = None, inclusive: bool = False) -> DataFrame:
    """Check raw movie rows, quarantine failures and load the rest.

    Writes, for one run: one outcome per rule as JSON
    (``rule_outcomes/run=<id>``), the failed rows with their verdict as JSON
    lines (``quarantine/run=<id>``), and the passing rows cast to warehouse
    types (``warehouse/run=<id>``, i.e. appended to the table).  The run is
    committed once, after all three.  ``raw`` is persisted because it feeds
    three outputs.  Returns the loaded rows.
    """
    prepare(spark)
    run_id = run_id or uuid.uuid4().hex[:12]
    rules = rating_rules(inclusive)
    raw = raw.persist()
    rule_outcomes(raw, rules).coalesce(1).write.mode("overwrite").json(
        f"{out}/rule_outcomes/run={run_id}")
    write_json_lines(failed_rows(raw, rules), f"{out}/quarantine/run={run_id}", mode="overwrite")
    loaded_movies(raw, inclusive).write.mode("overwrite").parquet(f"{out}/warehouse/run={run_id}")
    raw.unpersist()
    _commit(spark, out, run_id)
    return spark.read.parquet(f"{out}/warehouse/run={run_id}")


def run_movie_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    return movie_quality_gate(spark, movies_raw(spark, data_dir), new_work_dir(spark, "movies"))


MARK_SCHEMA = "mark TIMESTAMP"
PRODUCT_MESSAGE = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("name", T.StringType()),
    T.StructField("category", T.StringType()), T.StructField("price", T.FloatType()),
    T.StructField("last_updated", T.StringType())])


def read_mark(spark: SparkSession, work: str):
    try:
        row = spark.read.schema(MARK_SCHEMA).json(f"{work}/mark").agg(F.max("mark").alias("mark")).first()
    except AnalysisException as error:  # no mark yet; any other failure stops the run
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        row = None
    return DEFAULT_MARK if row is None or row["mark"] is None else row["mark"]


def product_change_feed(spark: SparkSession, source: DataFrame, work: str,
                        category: str = "category a", factor: float = 0.5) -> DataFrame:
    """One run of the change feed.

    1. extract products changed strictly after the stored mark;
    2. publish them as messages keyed by id (``topic/run=<n>``; a Kafka sink
       in deployment);
    3. a stream consumer reads new messages, lower-cases categories,
       discounts one category and appends JSON lines with ISO timestamps
       (``out/batch=<id>``);
    4. only after that write, advance the mark to the greatest extracted
       time (the old mark stays when nothing was extracted).

    Returns the records appended by this run.
    """
    prepare(spark)
    mark = read_mark(spark, work)
    extracted = product_extract_since(source, mark).persist()
    run = uuid.uuid4().hex[:12]
    product_publish_messages(extracted).write.mode("overwrite").json(f"{work}/topic/run={run}")

    written: list[int] = []

    def consume(batch: DataFrame, batch_id: int) -> None:
        rec = batch.select(F.from_json("value", PRODUCT_MESSAGE).alias("r")).select("r.*")
        rec = rec.withColumn("last_updated", F.try_to_timestamp("last_updated"))
        out = product_discount(rec, category, factor)
        append_batch(out, f"{work}/out", batch_id, fmt="json")
        written.append(batch_id)

    stream = (spark.readStream.schema("key STRING, value STRING")
              .option("recursiveFileLookup", True).json(f"{work}/topic"))
    run_stream(stream, consume, f"{work}/consumer_checkpoint", None, "product_consumer")
    nxt = extracted.agg(F.max("last_updated").alias("m")).first()["m"]
    extracted.unpersist()
    if nxt is not None:
        spark.createDataFrame([(nxt,)], MARK_SCHEMA).write.mode("append").options(**JSON_TIMES).json(
            f"{work}/mark")
    schema = "id BIGINT, name STRING, category STRING, price DOUBLE, last_updated TIMESTAMP"
    if not written:
        return spark.createDataFrame([], schema)
    out = spark.read.schema(schema + ", batch INT").json(f"{work}/out")
    return out.where(F.col("batch").isin(written)).drop("batch")


def run_product_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return product_change_feed(spark, products(spark, data_dir), new_work_dir(spark, "products"))

