"""How many documents a folder held at any moment, from its listing and its change feed.

An event is known from its ``ingest_time`` on.  At a moment, the known event of a
path with the latest ``event_time`` decides whether the path exists; a path without
any exists if it was listed.  A document exists while one of its paths does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def catalogue_steps(listed: DataFrame, events: DataFrame) -> DataFrame:
    """``(doc_id, at, step)``: the moments at which a document came into being (1) or ceased to exist (-1).

    ``listed`` holds the distinct ``(path, doc_id)`` of the listing and ``events`` the distinct
    events with ``doc_id``.  Documents without an event have no row, so a
    part of the documents can be worked out on its own.
    """
    known = Window.partitionBy("path").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    deciding = F.max(F.struct("event_time", "event_id", "action")).over(known)
    found = events.withColumn("at", F.col("ingest_time")).withColumn("exists", deciding["action"] != "delete")
    moments = found.select("path", "doc_id", "at", "exists").distinct()
    marked = moments.join(listed.select("path", F.lit(True).alias("listed")), "path", "left")
    earlier = F.lag("exists").over(Window.partitionBy("path").orderBy("at"))
    before = F.coalesce(earlier, F.col("listed"), F.lit(False))
    paths = marked.withColumn("change", F.col("exists").cast("int") - before.cast("int")).where("change <> 0")

    at_first = listed.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n_listed"))
    changes = paths.groupBy("doc_id", "at").agg(F.sum("change").alias("change")).join(at_first, "doc_id", "left")
    so_far = Window.partitionBy("doc_id").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = changes.withColumn("n", F.coalesce(F.col("n_listed"), F.lit(0)) + F.sum("change").over(so_far))
    step = (F.col("n") > 0).cast("int") - (F.col("n") - F.col("change") > 0).cast("int")
    return counted.select("doc_id", "at", step.alias("step")).where("step <> 0")


def documents_at(asked: DataFrame, steps: DataFrame, n_listed: int) -> DataFrame:
    """Add ``n_documents`` to ``asked``: the number of documents that existed at its time ``at``.

    Steps and questions meet hour by hour, so no task gets the whole timeline.  The
    sums of earlier hours are one row for each hour with a step or a question.
    """
    hour = F.date_trunc("hour", "at").alias("hour")
    rows = steps.select(hour, "at", "step").unionByName(asked.select(hour, "*", F.lit(0).alias("step")), allowMissingColumns=True)
    marked = rows.withColumn("asks", F.col("step") == 0)
    within = Window.partitionBy("hour").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    hours = marked.groupBy("hour").agg(F.sum("step").alias("total"))
    before = F.sum("total").over(Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1))
    sums = hours.select("hour", F.coalesce(before, F.lit(0)).alias("before"))
    counted = marked.withColumn("in_hour", F.sum("step").over(within)).where("asks").join(sums, "hour")
    return counted.select(*asked.columns, (F.col("before") + F.col("in_hour") + n_listed).cast("bigint").alias("n_documents"))
