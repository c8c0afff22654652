"""Table readers and writers over Spark's built-in sources.

Transport stays at the edges: every reader returns a DataFrame and every
writer takes one, so the operators never know where data lives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keelson.functions import iso_time_text


# JSON writers keep milliseconds only, unless told otherwise.
JSON_TIMES = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
              "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def utc_timestamps(df: DataFrame) -> DataFrame:
    """Turn zone-less timestamps into session-zone (UTC) timestamps.

    Files written without a zone load as ``TIMESTAMP_NTZ``; windows and
    watermarks need ``TIMESTAMP``.  With the session zone at UTC the wall
    clock value is unchanged.
    """
    ntz = {f.name for f in df.schema.fields if isinstance(f.dataType, T.TimestampNTZType)}
    if not ntz:
        return df
    return df.select([F.col(c).cast("timestamp").alias(c) if c in ntz else F.col(c)
                      for c in df.columns])


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored under ``base_dir``."""
    return utc_timestamps(spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet"))


def read_path(spark: SparkSession, name_or_path: str, fmt: str = "parquet") -> DataFrame:
    """Scan a catalog table by name, or a table stored at a path."""
    if "/" not in name_or_path and spark.catalog.tableExists(name_or_path):
        return spark.table(name_or_path)
    return spark.read.format(fmt).load(name_or_path)


def read_csv_dir(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame:
    """Read every headered CSV file in a folder.

    With a schema the read is one pass; without, types are inferred, which
    costs an extra scan and can drift between drops.
    """
    reader = spark.read.option("header", True).option("escape", '"')
    if schema is None:
        return reader.option("inferSchema", True).csv(path)
    return reader.schema(schema).csv(path)


def write_table(df: DataFrame, path: str, mode: str = "overwrite",
                partition_by: list[str] | None = None, fmt: str = "parquet") -> None:
    """Write ``df`` as a table at ``path`` (``mode="ignore"`` creates only)."""
    writer = df.write.mode(mode).format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def register_table(spark: SparkSession, db: str, name: str, path: str,
                   schema: T.StructType | None = None, fmt: str = "parquet") -> None:
    """Idempotently create a namespace and an external table over ``path``."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}`")
    columns = ""
    if schema is not None:
        columns = "(" + ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields) + ")"
    spark.sql(f"CREATE TABLE IF NOT EXISTS `{db}`.`{name}` {columns} USING {fmt} LOCATION '{path}'")


def sql_over_view(df: DataFrame, name: str, sql: str) -> DataFrame:
    """Query a DataFrame by name with Spark SQL."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.sql(sql)


def write_json_lines(df: DataFrame, path: str, mode: str = "append") -> None:
    """Append one JSON object per row, timestamps in ISO-8601, NULLs kept."""
    zones = {"timestamp": "XXX", "timestamp_ntz": ""}
    rows = df.select(*[iso_time_text(c, zones[kind]).alias(c) if kind in zones else F.col(c) for c, kind in df.dtypes])
    (rows.write.mode(mode).options(**JSON_TIMES)
       .option("ignoreNullFields", "false")
       .json(path))


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict,
              predicate: str | None = None, partition_column: str | None = None,
              lower: int | None = None, upper: int | None = None,
              num_partitions: int | None = None) -> DataFrame:
    """Filtered, optionally partitioned extract from a database.

    The ``predicate`` is pushed into the database query; with partition bounds
    the extract runs as ``num_partitions`` parallel range queries.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in properties.items():
        reader = reader.option(key, value)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", lower).option("upperBound", upper)
                  .option("numPartitions", num_partitions or 8))
    df = reader.load()
    return df.where(predicate) if predicate else df


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict, mode: str = "append") -> None:
    """Append rows to a warehouse table over JDBC (at-least-once on retry)."""
    writer = df.write.format("jdbc").mode(mode).option("url", url).option("dbtable", table)
    for key, value in properties.items():
        writer = writer.option(key, value)
    writer.save()
