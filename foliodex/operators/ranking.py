"""Exact 1-based ranks within groups, without sorting any group in a single task.

``row_number()`` over a window sends each whole group to one task, and a
global order (no group) sends everything to one task.  A search for a word
most documents hold makes exactly such a group.  Here the rows are instead
range-partitioned on (group, order), numbered inside each range partition, and
shifted by the number of rows the same group has in earlier partitions.

Only a group that crosses a partition boundary needs a shift, and each
partition starts with at most one such group, so the table of shifts has fewer
rows than there are partitions; that bound is what makes broadcasting it safe.
The numbered rows are checkpointed so that the shifts and the rows they are
applied to come from one and the same partitioning, even if tasks are retried.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foliodex.session import scratch_root


def rank_within(
    df: DataFrame,
    group_cols: list[str],
    order: list[Column],
    rank_col: str = "rank",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``rank_col`` (bigint): 1 + rows of the same group that sort before the row.

    ``order`` must make the order total within a group (end it with a unique
    column such as ``doc_id``), otherwise tied rows get an arbitrary order.
    """
    spark = df.sparkSession
    scratch_root(spark)  # makes sure a checkpoint directory is set
    if not group_cols:
        return _rank_all(df, order, rank_col, num_partitions)
    groups = [F.col(c) for c in group_cols]
    ranged = _ranges(df, [*groups, *order], num_partitions).withColumn("_pid", F.spark_partition_id())
    local = Window.partitionBy("_pid", *group_cols).orderBy(*order)
    numbered = ranged.withColumn("_local", F.row_number().over(local).cast("bigint")).checkpoint(eager=True)

    sizes = numbered.groupBy("_pid", *group_cols).agg(F.count(F.lit(1)).alias("_n"))
    earlier = (Window.partitionBy(*group_cols) if group_cols else Window).orderBy("_pid")
    shifts = (
        sizes.withColumn("_off", F.sum("_n").over(earlier) - F.col("_n"))
        .where(F.col("_off") > 0)
        .select(F.col("_pid").alias("_spid"), *[F.col(c).alias(f"_s_{c}") for c in group_cols], "_off")
    )
    cond = reduce(
        lambda a, b: a & b,
        [numbered["_pid"] == shifts["_spid"]] + [numbered[c].eqNullSafe(shifts[f"_s_{c}"]) for c in group_cols],
    )
    joined = numbered.join(F.broadcast(shifts), cond, "left")
    return joined.withColumn(rank_col, F.col("_local") + F.coalesce(F.col("_off"), F.lit(0)).cast("bigint")).drop(
        "_pid", "_local", "_off", "_spid", *[f"_s_{c}" for c in group_cols]
    )


def _ranges(df: DataFrame, keys: list[Column], num_partitions: int | None) -> DataFrame:
    """Range-partition on ``keys``.

    Without an explicit count, adaptive execution may merge neighbouring
    ranges of a small result; merged partitions are still contiguous ranges,
    which is all the numbering needs.
    """
    if num_partitions is None:
        return df.repartitionByRange(*keys)
    return df.repartitionByRange(num_partitions, *keys)


def _rank_all(df: DataFrame, order: list[Column], rank_col: str, num_partitions: int | None) -> DataFrame:
    """Ranks over the whole DataFrame (one group), with no shuffle beyond the range partitioning.

    After a sort within each range partition, ``monotonically_increasing_id``
    is the partition's index in its upper bits and the row's position in the
    lower ones, so a row's rank is its position plus the sizes of all earlier
    partitions.  The table of sizes has one row per partition.
    """
    ranged = _ranges(df, order, num_partitions).sortWithinPartitions(*order)
    numbered = ranged.withColumn("_pid", F.spark_partition_id()).withColumn(
        "_mid", F.monotonically_increasing_id()
    ).checkpoint(eager=True)
    sizes = numbered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    starts = sizes.select(
        "_pid", "_first", (F.sum("_n").over(Window.orderBy("_pid")) - F.col("_n")).alias("_off")
    )
    joined = numbered.join(F.broadcast(starts), "_pid")
    rank = F.col("_mid") - F.col("_first") + F.col("_off") + F.lit(1)
    return joined.withColumn(rank_col, rank.cast("bigint")).drop("_pid", "_mid", "_first", "_off")
