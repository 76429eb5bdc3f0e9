"""Tables that outlive the process that writes them, and can be rewritten while others read.

Every write goes to a folder of its own under ``<root>/data``; one row in
``<root>/commits`` then names it.  A process that dies in between leaves a folder
nobody reads, and the table stays as it was.  Nothing is ever removed or overwritten.

A write is either the whole table or a change.  A change holds the new rows of the
groups it touches, so it is as large as what changed, and readers take each group from the
last change that names it.  Once enough changes have gathered, the next write adds
a whole table again, so that readers do not merge ever more of them.

Writes are numbered.  A stream uses its batch numbers: a batch that is replayed after a
restart is written again under its number, and the latest write of a number counts.
"""

from __future__ import annotations

import time
import uuid
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

INITIAL = -1
CHANGES_KEPT = 10
SPREAD = 4  # tasks that merge changes, for each task that reads them

_COMMITS = "number bigint, folder string, whole boolean, written_at bigint"


class Write(NamedTuple):
    folder: str
    whole: bool


def _is_missing(error: AnalysisException) -> bool:
    return error.getCondition() == "PATH_NOT_FOUND"


def writes(spark: SparkSession, root: str) -> dict[int, Write]:
    """The committed writes under ``root`` by their numbers, ascending; empty if there is no table."""
    try:
        rows = spark.read.schema(_COMMITS).parquet(f"{root}/commits").collect()  # one row per write
    except AnalysisException as error:
        if _is_missing(error):
            return {}
        raise
    latest = {r["number"]: Write(r["folder"], r["whole"]) for r in sorted(rows, key=lambda r: r["written_at"])}
    return dict(sorted(latest.items()))


def _write(df: DataFrame, root: str, number: int, whole: bool) -> None:
    folder = f"write-{number}-{uuid.uuid4().hex[:12]}"
    df.write.option("compression", "zstd").parquet(f"{root}/data/{folder}")
    commit = df.sparkSession.createDataFrame([(number, folder, whole, time.time_ns())], _COMMITS)
    commit.coalesce(1).write.mode("append").parquet(f"{root}/commits")


def _refuse_other_files(spark: SparkSession, root: str) -> None:
    """Raise if a folder without a table holds files of another kind."""
    try:
        files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root).select("path")
        if not files.where(~F.col("path").contains("/data/write-")).isEmpty():
            raise FileExistsError(f"{root} holds files that are no table of this library")
    except AnalysisException as error:
        if not _is_missing(error):
            raise


def publish(df: DataFrame, root: str) -> None:
    """Make ``df`` the whole table at ``root``, in place of what any earlier run stored there."""
    known = writes(df.sparkSession, root)
    if not known:
        _refuse_other_files(df.sparkSession, root)
    _write(df, root, max(known, default=INITIAL) + 1, whole=True)


def start(df: DataFrame, root: str) -> None:
    """Make ``df`` the table that changes apply to, unless there is one."""
    if not writes(df.sparkSession, root):
        _write(df, root, INITIAL, whole=True)


def change(rows: DataFrame, root: str, number: int, group: list[str], touched: DataFrame | None = None) -> None:
    """Replace the rows of every ``group`` in ``rows``, and of those in ``touched``, by ``rows``.

    A group of ``touched`` without rows is gone afterwards.
    """
    spark = rows.sparkSession
    marked = rows.withColumn("_gone", F.lit(False))
    if touched is not None:
        marked = marked.unionByName(touched.select(*group).distinct().withColumn("_gone", F.lit(True)), allowMissingColumns=True)
    _write(marked.withColumn("_number", F.lit(number).cast("bigint")), root, number, whole=False)
    known = writes(spark, root)
    last_whole = max((n for n, w in known.items() if w.whole), default=INITIAL)
    if sum(n > last_whole for n in known) >= CHANGES_KEPT:
        _write(read(spark, root, group), root, max(known), whole=True)


def read(spark: SparkSession, root: str, group: list[str] | None = None, before: int | None = None) -> DataFrame:
    """The table as it stands, or as it stood before write ``before``; ``group`` as given to :func:`change`."""
    known = {n: w for n, w in writes(spark, root).items() if before is None or n < before}
    whole = max((n for n, w in known.items() if w.whole), default=None)
    if whole is None:
        raise FileNotFoundError(f"no table under {root}")
    table = spark.read.parquet(f"{root}/data/{known[whole].folder}")
    changes = [f"{root}/data/{w.folder}" for n, w in known.items() if n > whole]
    if not changes:
        return table
    first = table.withColumn("_number", F.lit(whole).cast("bigint")).withColumn("_gone", F.lit(False))
    rows = _spread(first.unionByName(spark.read.parquet(*changes)), group)
    latest = rows.withColumn("_latest", F.max("_number").over(Window.partitionBy(*group)))
    return latest.where((F.col("_number") == F.col("_latest")) & ~F.col("_gone")).select(*table.columns)


def _spread(rows: DataFrame, group: list[str]) -> DataFrame:
    """Deal the stored ``rows`` over more tasks than the session would, if they are many.

    A stream keeps the few partitions it started with, however large its table grows.
    """
    tasks = SPREAD * rows.rdd.getNumPartitions()
    return rows.repartition(tasks, *group) if tasks > int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")) else rows


def append(df: DataFrame, root: str, number: int) -> None:
    """Add ``df`` to a table that only grows."""
    _write(df, root, number, whole=False)


def read_all(spark: SparkSession, root: str) -> DataFrame:
    """The rows of all writes, for tables that only grow."""
    return spark.read.parquet(*(f"{root}/data/{w.folder}" for w in writes(spark, root).values()))
