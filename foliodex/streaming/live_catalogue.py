"""Checking requests as they arrive against the folder as it was when they came in.

The request log and the folder's change feed arrive side by side.  A request for a
document by number is checked against the number of documents that existed at its
``received_at``.  An event can reach the stream after requests that came in later
than it did; these requests are then checked again.  So the statuses do not depend
on how the two streams were cut into batches.

Four tables are kept under one root: the listed paths, the events, the moments at which
documents appear and disappear, and the statuses.  A batch writes
only what its requests and events change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foliodex.functions import text as tx
from foliodex.operators import requests as rq
from foliodex.operators.timeline import catalogue_steps, documents_at
from foliodex.sources import tables, versions
from foliodex.streaming.settings import started_with

_STEPS = "doc_id string, at timestamp, step int"
_STATUSES = "request_id bigint, mode string, status string, doc_ordinal bigint, received_at timestamp"


def _arriving(spark: SparkSession, requests: str, events: str, files_per_batch: int) -> DataFrame:
    """Both logs as one stream, with every row once."""

    def read(name: str, folder: str) -> DataFrame:
        return spark.readStream.schema(tables.SCHEMAS[name]).option("maxFilesPerTrigger", files_per_batch).parquet(folder)

    asked = read("search_requests", requests).select(
        F.lit("request").alias("kind"), F.col("request_id").alias("id"), "mode", "query", "doc_ordinal", F.col("received_at").alias("at")
    )
    changed = read("file_events", events).select(
        F.lit("event").alias("kind"), F.col("event_id").alias("id"), "path", "action", "event_time", F.col("ingest_time").alias("at")
    )
    return asked.unionByName(changed, allowMissingColumns=True).dropDuplicates(["kind", "id"])


def run(
    spark: SparkSession,
    listed: DataFrame,
    requests: str,
    events: str,
    checkpoint: str,
    root: str,
    files_per_batch: int = 1,
    state_partitions: int | None = None,
) -> None:
    """Check every request now in the folder ``requests``, following the feed in ``events``, then stop.

    ``listed`` holds the folder's ``path`` column before any event; it is stored when the stream first runs.
    """
    names = listed.select("path", tx.base_name("path").alias("doc_id")).distinct()
    versions.start(names, f"{root}/listed")
    versions.start(spark.createDataFrame([], _STEPS), f"{root}/steps")
    versions.start(spark.createDataFrame([], _STATUSES), f"{root}/statuses")
    names = versions.read(spark, f"{root}/listed")
    n_listed = names.select("doc_id").distinct().count()

    def follow(changed: DataFrame, batch_id: int) -> None:
        """Store new events and work out again when their documents existed."""
        new = changed.select(
            F.col("id").alias("event_id"), "path", tx.base_name("path").alias("doc_id"), "action", "event_time", F.col("at").alias("ingest_time")
        )
        versions.append(new, f"{root}/events", batch_id)
        touched = new.select("doc_id").distinct()
        known = versions.read_all(spark, f"{root}/events").join(touched, "doc_id", "left_semi")
        steps = catalogue_steps(names.join(touched, "doc_id", "left_semi"), known)
        versions.change(steps, f"{root}/steps", batch_id, ["doc_id"], touched)

    def check(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            changed = batch.where(F.col("kind") == "event")
            since = changed.agg(F.min("at")).first()[0]
            if since is not None:
                follow(changed, batch_id)
            new = rq.with_words(batch.where(F.col("kind") == "request").withColumn("request_id", F.col("id"))).select(
                "request_id", "mode", rq.status(F.lit(2**63 - 1)).alias("status"), "doc_ordinal", F.col("at").alias("received_at")
            )
            earlier = versions.read(spark, f"{root}/statuses", ["request_id"], before=batch_id)
            again = earlier.where((F.col("received_at") >= F.lit(since)) & F.col("status").isin("ok", "bad_ordinal"))
            # everything but the ordinal is checked by now, and only ordinals from 0 on depend on the moment
            numbered = (F.col("mode") == "document_percent") & (F.col("doc_ordinal") >= 0) & (F.col("status") != "no_query")
            rows = new.unionByName(again.where(numbered)).persist()
            steps = versions.read(spark, f"{root}/steps", ["doc_id"])
            counted = documents_at(rows.where(numbered).withColumn("at", F.col("received_at")), steps, n_listed)
            status = F.when(F.col("doc_ordinal") < F.col("n_documents"), "ok").otherwise("bad_ordinal")
            settled = rows.where(~F.coalesce(numbered, F.lit(False)))
            checked = settled.unionByName(counted.withColumn("status", status).select(*rows.columns))
            versions.change(checked, f"{root}/statuses", batch_id, ["request_id"])
            rows.unpersist()
        finally:
            batch.unpersist()

    arriving = _arriving(spark, requests, events, files_per_batch)
    writer = arriving.writeStream.foreachBatch(check).option("checkpointLocation", checkpoint).trigger(availableNow=True)
    started_with(spark, state_partitions, writer.start).awaitTermination()


def statuses(spark: SparkSession, root: str) -> DataFrame:
    """``(request_id, mode, status)`` of every request seen so far."""
    return versions.read(spark, f"{root}/statuses", ["request_id"]).select("request_id", "mode", "status")
