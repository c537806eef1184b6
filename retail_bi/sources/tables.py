"""Typed readers for the feed tables delivered as Parquet.

Each reader applies the fixed schema, so a drifted file fails fast instead of
silently changing types, and Catalyst can prune columns and push filters into
the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from retail_bi.schemas import (
    ERASURE_REQUESTS_SCHEMA,
    FEED_FILES_SCHEMA,
    FEED_ROWS_SCHEMA,
    FEED_TEXT_SCHEMA,
)

_SCHEMAS: dict[str, T.StructType] = {
    "feed_rows": FEED_ROWS_SCHEMA,
    "feed_files": FEED_FILES_SCHEMA,
    "feed_text": FEED_TEXT_SCHEMA,
    "erasure_requests": ERASURE_REQUESTS_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one feed table ``<data_dir>/<name>.parquet`` with its schema."""
    schema = _SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def feed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_rows")


def feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_files")


def feed_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_text")


def erasure_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "erasure_requests")
