"""Session settings for corpora, and intermediate tables in the shared folder.

A staged table is computed once, survives the loss of an executor and cuts the
plan of whatever reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keelson import session

BATCH_ROWS = 1000
ROW_GROUP_BYTES = 16 << 20  # a writer holds one in memory, and a machine runs many


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared folder and read it back."""
    path = f"{session.new_work_dir(df.sparkSession, name)}/rows"
    df.write.option("parquet.block.size", ROW_GROUP_BYTES).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def prepare(spark: SparkSession) -> SparkSession:
    """The package's session settings, and smaller batches for Python: texts are
    long, and a worker holds a few batches at once."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))
    return session.prepare(spark)
