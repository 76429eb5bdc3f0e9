"""Settings a streaming query fixes when it first starts.

A streaming query copies the session's settings when it starts, and its
stateful operators keep the shuffle partition count of their first run in the
checkpoint; adaptive execution does not change it later.  ``started_with``
applies a partition count for the start of one query only, leaving the
caller's session as it was.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

_PARTITIONS = "spark.sql.shuffle.partitions"


def started_with(spark: SparkSession, state_partitions: int | None, start: Callable[[], StreamingQuery]) -> StreamingQuery:
    """Run ``start()`` with ``state_partitions`` shuffle partitions, if given."""
    if state_partitions is None:
        return start()
    before = spark.conf.get(_PARTITIONS)
    spark.conf.set(_PARTITIONS, str(state_partitions))
    try:
        return start()
    finally:
        spark.conf.set(_PARTITIONS, before)
