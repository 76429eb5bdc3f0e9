"""Applying the folder's change feed: which files exist now, and with what text.

The listing gives each path's text as last read; for a path listed with
different rows, the latest ``modified_at`` (then the larger ``file_id``) stands.
The feed's events then decide: per path only the event with the latest
``event_time`` (ties to the larger ``event_id``) counts, whatever order the feed
delivered them in.  ``delete`` removes the file; ``create`` and ``modify`` set
its text.  Because the outcome is a maximum per path, applying the same feed
twice, or in another order, gives the same folder.

Both sides are reduced to one row per path by ``max_by`` aggregates (partial
aggregation on the map side), then meet in one full outer join on path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foliodex.functions import text as tx


def listed_state(files: DataFrame) -> DataFrame:
    """``(path, text, changed_at, file_id)``: one row per listed path."""
    best = F.max_by(F.struct("text", "modified_at", "file_id"), F.struct("modified_at", "file_id"))
    return files.groupBy("path").agg(best.alias("f")).select(
        "path",
        F.col("f.text").alias("text"),
        F.col("f.modified_at").alias("changed_at"),
        F.col("f.file_id").alias("file_id"),
    )


def latest_events(events: DataFrame) -> DataFrame:
    """``(path, action, text, event_time, event_id)``: the deciding event of each path."""
    best = F.max_by(F.struct("action", "text", "event_time", "event_id"), F.struct("event_time", "event_id"))
    return events.groupBy("path").agg(best.alias("e")).select(
        "path",
        F.col("e.action").alias("action"),
        F.col("e.text").alias("text"),
        F.col("e.event_time").alias("event_time"),
        F.col("e.event_id").alias("event_id"),
    )


def current_state(files: DataFrame, events: DataFrame) -> DataFrame:
    """``(path, doc_id, text, changed_at)`` for every path that exists after the feed."""
    listed = listed_state(files).alias("l")
    latest = latest_events(events).alias("e")
    joined = listed.join(latest, F.col("l.path") == F.col("e.path"), "full_outer")
    has_event = F.col("e.path").isNotNull()
    path = F.coalesce(F.col("e.path"), F.col("l.path"))
    return joined.where(~has_event | (F.col("e.action") != F.lit("delete"))).select(
        path.alias("path"),
        tx.base_name(path).alias("doc_id"),
        F.when(has_event, F.col("e.text")).otherwise(F.col("l.text")).alias("text"),
        F.when(has_event, F.col("e.event_time")).otherwise(F.col("l.changed_at")).alias("changed_at"),
    )
