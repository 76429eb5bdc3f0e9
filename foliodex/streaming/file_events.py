"""Applying the folder's change feed to the file index as events arrive.

The deciding event of each path is a streaming ``max_by`` over (event_time,
event_id): the state store remembers the newest event per path, deletions
included, so a late event older than one already applied changes nothing and
a repeated event changes nothing either.  Each micro-batch receives the paths
whose deciding event changed; ``foreachBatch`` replaces those paths in the
folder-state table and rebuilds the postings of their documents (every path
sharing a changed path's base name) in the index.  Both tables are
written as changes, so a batch writes what its events touched and not the whole
folder again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foliodex.functions import text as tx
from foliodex.operators import changes
from foliodex.operators import postings as px
from foliodex.sources import tables, versions
from foliodex.streaming.settings import started_with


def initial_state(files: DataFrame) -> DataFrame:
    """The folder as listed, before any event: one row per path."""
    listed = changes.listed_state(files)
    return listed.select(
        "path", tx.base_name("path").alias("doc_id"), "text", "changed_at", F.lit(True).alias("present")
    )


def run(
    spark: SparkSession,
    files: DataFrame,
    source: str,
    checkpoint: str,
    state_root: str,
    index_root: str,
    files_per_batch: int = 1,
    state_partitions: int | None = None,
) -> None:
    """Process every ``file_events`` file now in ``source``, then stop.

    ``files`` is the listing (copies already dropped) that the feed applies to;
    it seeds both tables the first time the stream runs.
    """
    versions.start(initial_state(files), state_root)
    state0 = versions.read(spark, state_root, ["path"], before=0)
    versions.start(px.build(state0.where("present").select("doc_id", "text"), "letters"), index_root)

    events = (
        spark.readStream.schema(tables.FILE_EVENTS)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source)
    )
    deciding = changes.latest_events(events)

    def apply(changed: DataFrame, batch_id: int) -> None:
        now = changed.select(
            "path",
            tx.base_name("path").alias("doc_id"),
            F.when(F.col("action") != "delete", F.col("text")).alias("text"),
            F.col("event_time").alias("changed_at"),
            (F.col("action") != "delete").alias("present"),
        )
        versions.change(now, state_root, batch_id, ["path"])
        touched = now.select("doc_id").distinct().persist()
        state = versions.read(spark, state_root, ["path"]).where("present")
        fresh = px.build(state.join(touched, "doc_id", "left_semi").select("doc_id", "text"), "letters")
        versions.change(fresh, index_root, batch_id, ["doc_id"], touched)
        touched.unpersist()

    writer = (
        deciding.writeStream.outputMode("update")
        .foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
    )
    started_with(spark, state_partitions, writer.start).awaitTermination()


def current_index(spark: SparkSession, index_root: str) -> DataFrame:
    return versions.read(spark, index_root, ["doc_id"]).select("term", "doc_id", "tf")


def current_state(spark: SparkSession, state_root: str) -> DataFrame:
    return versions.read(spark, state_root, ["path"]).where("present").select("path", "doc_id", "text", "changed_at")
