"""Keeping an index up to date while lines or files arrive on a stream.

The stream drops copies with Spark's state store (a line is keyed by path and
byte offset, a file by its listing id), so a row delivered twice counts once
even across batches and restarts.  The postings are a streaming count by
(term, doc_id) whose state holds the running totals; in update mode each
micro-batch emits only the postings whose counts changed, and ``foreachBatch``
writes just these as a change of the index table.  Progress, dedup state and counts
live in the checkpoint folder, so a stopped query resumes where it left off.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from foliodex.functions import text as tx
from foliodex.operators import postings as px
from foliodex.sources import tables, versions
from foliodex.streaming.settings import started_with

POSTINGS_SCHEMA = "term string, doc_id string, tf bigint"


def _source(spark: SparkSession, folder: str, table: str, files_per_batch: int) -> DataFrame:
    return spark.readStream.schema(tables.SCHEMAS[table]).option("maxFilesPerTrigger", files_per_batch).parquet(folder)


def _run(postings: DataFrame, checkpoint: str, index_root: str, state_partitions: int | None) -> None:
    spark = postings.sparkSession
    versions.start(spark.createDataFrame([], POSTINGS_SCHEMA), index_root)

    def upsert(changed: DataFrame, batch_id: int) -> None:
        versions.change(changed.select("term", "doc_id", "tf"), index_root, batch_id, ["term", "doc_id"])

    writer = (
        postings.writeStream.outputMode("update")
        .foreachBatch(upsert)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
    )
    started_with(spark, state_partitions, writer.start).awaitTermination()


def run_line_index(
    spark: SparkSession,
    source: str,
    checkpoint: str,
    index_root: str,
    files_per_batch: int = 1,
    state_partitions: int | None = None,
) -> None:
    """Process every ``shelf_lines`` file now in ``source`` into the line index, then stop.

    ``state_partitions`` sets the state's partition count on the first run of a
    checkpoint (default: the session's shuffle partitions).
    """
    lines = _source(spark, source, "shelf_lines", files_per_batch).dropDuplicates(tables.COPY_KEYS["shelf_lines"])
    corpus = lines.select(tx.base_name("path").alias("doc_id"), "text")
    _run(px.build(corpus, "ascii"), checkpoint, index_root, state_partitions)


def run_file_index(
    spark: SparkSession,
    source: str,
    checkpoint: str,
    index_root: str,
    files_per_batch: int = 1,
    state_partitions: int | None = None,
) -> None:
    """Process every ``shelf_files`` file now in ``source`` into the file index, then stop."""
    files = _source(spark, source, "shelf_files", files_per_batch).dropDuplicates(tables.COPY_KEYS["shelf_files"])
    corpus = files.select(tx.base_name("path").alias("doc_id"), "text")
    _run(px.build(corpus, "letters"), checkpoint, index_root, state_partitions)


def current_index(spark: SparkSession, index_root: str) -> DataFrame:
    """The newest version of a stream-maintained index."""
    return versions.read(spark, index_root, ["term", "doc_id"]).select("term", "doc_id", "tf")
