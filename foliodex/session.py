"""Spark session settings and the shared scratch area that jobs write to.

Every stored table, checkpoint and staged folder a job makes lives under one
scratch root.  On a cluster that root is the shared folder named by
``spark.checkpoint.dir``; a local session without that setting gets a fresh
folder of its own, which is also registered as the checkpoint directory so
that ``DataFrame.checkpoint()`` works.
"""

from __future__ import annotations

import os
import tempfile
import threading
import uuid

from pyspark.sql import SparkSession

_lock = threading.Lock()
_roots: dict[str, str] = {}
_made: set[str] = set()


def build_session(master: str | None = None, app_name: str = "foliodex", **conf: str) -> SparkSession:
    """A session with the settings the jobs are tuned for.

    ``master`` is left to ``spark-submit`` when not given.  Adaptive execution
    stays on so that shuffle partitions are coalesced and skewed join
    partitions are split at run time; the UI stays off.
    """
    builder = SparkSession.builder if master is None else SparkSession.builder.master(master)
    builder = (
        builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    return builder.getOrCreate()


def scratch_root(spark: SparkSession) -> str:
    """The shared folder this application writes its tables and checkpoints under."""
    sc = spark.sparkContext
    key = sc.applicationId
    with _lock:
        if key in _roots:
            return _roots[key]
        base = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
        if base:
            root = f"{base.rstrip('/')}/foliodex-{key}-{uuid.uuid4().hex[:8]}"
        elif sc.master.startswith("local"):
            root = tempfile.mkdtemp(prefix="foliodex-")
        else:
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder all executors share; "
                "foliodex keeps its stored tables and checkpoints there"
            )
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(f"{root}/checkpoints")
        _roots[key] = root
        return root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the scratch root, for one table or folder of this run."""
    path = f"{scratch_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
    mark_made(path)
    return path


def mark_made(path: str) -> None:
    """Record that this process created ``path``, so it may later replace it."""
    with _lock:
        _made.add(os.path.normpath(path))


def made_here(path: str) -> bool:
    """Whether ``path`` was created by this process (and so may be replaced)."""
    with _lock:
        return os.path.normpath(path) in _made

