"""Readers for the service's tables, each with its fixed schema and its copy rule.

The tables arrive with repeated deliveries, and rows that share a table's copy
key are identical.  :func:`read_distinct` therefore keeps the copy key plus the
columns a job needs and drops repeated rows with ``distinct()``.  Spark plans
that as a hash aggregate keyed on those columns, with map-side partial dedup:
a row copied many times costs one row per map task in the shuffle, and no text
is sorted (``dropDuplicates(keys)`` would keep the text in a ``first()``
buffer, which forces a sort-based aggregate).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SHELF_FILES = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("n_bytes", T.LongType()),
        T.StructField("modified_at", T.TimestampType()),
    ]
)

SHELF_LINES = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("byte_offset", T.LongType()),
        T.StructField("text", T.StringType()),
    ]
)

INDEX_PART_LINES = T.StructType(
    [
        T.StructField("part_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("value", T.StringType()),
    ]
)

SEARCH_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("session_id", T.LongType()),
        T.StructField("mode", T.StringType()),
        T.StructField("query", T.StringType()),
        T.StructField("doc_ordinal", T.LongType()),
        T.StructField("submitted_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

FILE_EVENTS = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("action", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("ingest_time", T.TimestampType()),
    ]
)

SCHEMAS = {
    "shelf_files": SHELF_FILES,
    "shelf_lines": SHELF_LINES,
    "index_part_lines": INDEX_PART_LINES,
    "search_requests": SEARCH_REQUESTS,
    "file_events": FILE_EVENTS,
}

# Columns that identify one delivered row; rows equal in them are copies.
COPY_KEYS = {
    "shelf_files": ["file_id"],
    "shelf_lines": ["path", "byte_offset"],
    "index_part_lines": ["part_file", "line_no"],
    "search_requests": ["request_id"],
    "file_events": ["event_id"],
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with the table's declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{folder.rstrip('/')}/{name}.parquet")


def drop_copies(df: DataFrame, name: str, columns: list[str] | None = None) -> DataFrame:
    """Keep one row per copy key of table ``name``, with the key and ``columns``."""
    keys = COPY_KEYS[name]
    wanted = keys + [c for c in (columns or df.columns) if c not in keys]
    return df.select(*wanted).distinct()


def read_distinct(spark: SparkSession, folder: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read a table and keep one row per copy key (all columns unless ``columns`` is given)."""
    return drop_copies(read_table(spark, folder, name), name, columns)
