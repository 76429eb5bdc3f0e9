"""Stored results: postings and other tables written once and read many times, by any process.

A stored postings table is written sorted by term inside each file, so the
Parquet row-group statistics let a lookup of a few terms skip most of every
file (``term IN (...)`` is pushed into the scan).  The sort needs no shuffle:
the table is already partitioned by the aggregation that built it.

A path names a table, not its files: storing a table again at the same path
replaces it for the next reader, and a run that fails leaves the old one in place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from foliodex.session import made_here, mark_made
from foliodex.sources import versions


def save(df: DataFrame, path: str, sort_by: list[str] | None = None) -> str:
    """Make ``df`` the table at ``path`` and return the path."""
    versions.publish(df.sortWithinPartitions(*sort_by) if sort_by else df, path)
    return path


def save_postings(postings: DataFrame, path: str) -> str:
    """Store a postings table, sorted by (term, doc_id) within each file."""
    return save(postings.select("term", "doc_id", "tf"), path, ["term", "doc_id"])


def load(spark: SparkSession, path: str) -> DataFrame:
    """The table that was last stored at ``path``."""
    return versions.read(spark, path)


def save_text(df: DataFrame, path: str, column: str = "line", in_order_of: list | None = None) -> str:
    """Write one string column as text files; ``in_order_of`` sorts globally first.

    A folder is replaced only when this process wrote it.
    """
    out = df.orderBy(*in_order_of) if in_order_of else df
    mode = "overwrite" if made_here(path) else "errorifexists"
    out.select(column).write.mode(mode).text(path)
    mark_made(path)
    return path
