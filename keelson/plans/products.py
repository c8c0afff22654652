"""Product change feed: extract since a high-water mark, publish keyed
messages, discount one category.

The mark is exclusive (rows stamped exactly at it were taken last time) and
is advanced from the extracted rows themselves, after they are written, so
a row committed between two queries is never skipped.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.operators.merge import extract_since, next_mark
from keelson.session import prepare
from keelson.sources.messages import publish_messages
from keelson.sources.tables import read_table

DEFAULT_MARK = dt.datetime(1900, 1, 1)
PRODUCT_COLUMNS = ["id", "name", "category", "price", "last_updated"]


def products(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, data_dir, "products")


def product_extract_since(df: DataFrame, mark=DEFAULT_MARK) -> DataFrame:
    return extract_since(df, "last_updated", mark).select(*PRODUCT_COLUMNS)


def product_next_mark(df: DataFrame, mark=DEFAULT_MARK) -> DataFrame:
    return next_mark(product_extract_since(df, mark), "last_updated", mark)


def product_publish_messages(extracted: DataFrame) -> DataFrame:
    """One message per product: key is the id as text, value the JSON record.

    The price keeps its 32-bit value (JSON renders the float's shortest
    form) and the time is ISO-8601 local time with milliseconds.
    """
    return publish_messages(extracted.select(*PRODUCT_COLUMNS), key="id")


def product_discount(df: DataFrame, category: str = "category a", factor: float = 0.5) -> DataFrame:
    """Lower-case every category; multiply the matching rows' price by
    ``factor``, rounded to cents with ties to even.

    The 32-bit price is widened to double first, so 12.99 halves to 6.49
    (its float value is just under 12.99); other prices keep the widened
    value.
    """
    cat = F.lower(F.col("category"))
    price = F.col("price").cast("double")
    return df.select(
        "id", "name", cat.alias("category"),
        F.when(cat == category, F.bround(price * F.lit(factor), 2)).otherwise(price).alias("price"),
        "last_updated")


def run_product_extract_since(spark: SparkSession, data_dir: str) -> DataFrame:
    return product_extract_since(products(spark, data_dir))


def run_product_next_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    return product_next_mark(products(spark, data_dir))


def run_product_discount(spark: SparkSession, data_dir: str) -> DataFrame:
    return product_discount(products(spark, data_dir))


def run_product_publish_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return product_publish_messages(product_extract_since(products(spark, data_dir)))


# DuckDB statements of what each query returns, over a view per table.

EXTRACT_SINCE_SQL = """
SELECT id, name, category, price, last_updated FROM products
WHERE last_updated > TIMESTAMP '1900-01-01 00:00:00'
"""

NEXT_MARK_SQL = """
SELECT COALESCE(MAX(last_updated), TIMESTAMP '1900-01-01 00:00:00') AS next_mark FROM products
WHERE last_updated > TIMESTAMP '1900-01-01 00:00:00'
"""

DISCOUNT_SQL = """
SELECT id, name, lower(category) AS category,
       CASE WHEN lower(category) = 'category a' THEN round_even(CAST(price AS DOUBLE) * 0.5, 2)
            ELSE CAST(price AS DOUBLE) END AS price,
       last_updated
FROM products
"""
