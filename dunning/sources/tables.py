"""Explicit schemas and readers for the landed tables.

Every table is read with its schema declared, so no job depends on schema
inference and Parquet scans prune to the columns a plan uses.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

PAGE_SCHEMA = T.StructType([
    T.StructField("account_id", T.LongType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("page_no", T.IntegerType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

ROSTER_PAGE_SCHEMA = T.StructType([
    T.StructField("database_id", T.StringType()),
    T.StructField("sync_id", T.LongType()),
    T.StructField("page_no", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

ROSTER_META_SCHEMA = T.StructType([
    T.StructField("database_id", T.StringType()),
    T.StructField("account_id", T.LongType()),
    T.StructField("meta", T.StringType()),
    T.StructField("sample", T.StringType()),
    T.StructField("override", T.StringType()),
])

WATCH_LIST_SCHEMA = T.StructType([
    T.StructField("watch_group", T.LongType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("path", T.StringType()),
])

OBSERVATION_SCHEMA = T.StructType([
    T.StructField("obs_id", T.LongType()),
    T.StructField("watch_group", T.LongType()),
    T.StructField("scan_id", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("event", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("hash", T.StringType()),
])

LISTING_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("is_dir", T.BooleanType()),
    T.StructField("size_bytes", T.LongType()),
    T.StructField("modified_at", T.TimestampType()),
    T.StructField("readable", T.BooleanType()),
    T.StructField("listed_at", T.TimestampType()),
])

CONTENTS_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modification_time", T.TimestampType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.BinaryType()),
])

REFUND_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("refund_id", T.LongType()),
    T.StructField("account_id", T.LongType()),
    T.StructField("customer_uuid", T.StringType()),
    T.StructField("entry_date", T.DateType()),
    T.StructField("kind", T.StringType()),
    T.StructField("amount", T.StringType()),
])

SCHEMAS = {
    "refunds": REFUND_SCHEMA,
    "receivable_pages": PAGE_SCHEMA,
    "customer_pages": PAGE_SCHEMA,
    "roster_pages": ROSTER_PAGE_SCHEMA,
    "roster_meta": ROSTER_META_SCHEMA,
    "watch_list": WATCH_LIST_SCHEMA,
    "file_observations": OBSERVATION_SCHEMA,
    "file_listing": LISTING_SCHEMA,
    "file_contents": CONTENTS_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    """Location of a landed table: ``<tables_dir>/<name>.parquet``."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one landed table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))
