"""The change feed applied to a listing, in batch and as a restartable stream."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from foliodex.operators import changes
from foliodex.operators import postings as px
from foliodex.sources import tables
from foliodex.streaming import file_events, indexes


def ts(day: int, sec: int = 0) -> dt.datetime:
    return dt.datetime(2026, 3, day, 0, 0, sec)


# Made-up listing and feed: a late older event, a tie on event_time, a delete
# of a missing path, a create of a new path, and a repeated delivery.
FILES = [
    (1, "/s1/a.txt", "one two", 7, ts(1)),
    (2, "/s2/a.txt", "two", 3, ts(1)),
    (3, "/s1/b.txt", "bee", 3, ts(2)),
    (4, "/s1/c.txt", "sea", 3, ts(2)),
]
EVENTS = [
    (10, "/s1/b.txt", "modify", "new bee", ts(5), ts(5)),
    (11, "/s1/b.txt", "modify", "old bee", ts(4), ts(9)),
    (12, "/s1/c.txt", "delete", None, ts(6), ts(6)),
    (13, "/s1/c.txt", "modify", "tie low", ts(6), ts(6)),
    (14, "/s9/gone.txt", "delete", None, ts(6), ts(6)),
    (15, "/s3/a.txt", "create", "three", ts(7), ts(7)),
    (15, "/s3/a.txt", "create", "three", ts(7), ts(7)),
]


def _inputs(spark):
    files = spark.createDataFrame(FILES, tables.SHELF_FILES)
    events = spark.createDataFrame(EVENTS, tables.FILE_EVENTS)
    return files, events


def test_current_state(spark):
    files, events = _inputs(spark)
    state = {r["path"]: (r["text"], r["changed_at"]) for r in changes.current_state(files, events).collect()}
    assert state == {
        "/s1/a.txt": ("one two", ts(1)),
        "/s2/a.txt": ("two", ts(1)),
        "/s1/b.txt": ("new bee", ts(5)),
        "/s1/c.txt": ("tie low", ts(6)),
        "/s3/a.txt": ("three", ts(7)),
    }


def test_reapplying_the_feed_changes_nothing(spark):
    files, events = _inputs(spark)
    once = changes.current_state(files, events)
    twice = changes.current_state(files, events.unionByName(events))
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def test_stream_of_events_equals_batch(spark, tmp_path):
    files, events = _inputs(spark)
    root = str(tmp_path)
    source = os.path.join(root, "source")
    # deliver the feed in two runs, in feed order, with the late event last
    events.where("event_id IN (10, 12, 14)").coalesce(1).write.parquet(source)
    run = lambda: file_events.run(
        spark, files, source, f"{root}/ckpt", f"{root}/state", f"{root}/index"
    )
    run()
    events.where("event_id IN (11, 13, 15)").coalesce(1).write.mode("append").parquet(source)
    run()
    run()
    expected = px.build(changes.current_state(files, events).select("doc_id", "text"), "letters")
    got = file_events.current_index(spark, f"{root}/index")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))


def test_line_stream_counts_each_line_once_across_restarts(spark, tmp_path):
    root = str(tmp_path)
    source = os.path.join(root, "source")
    lines = spark.createDataFrame(
        [("/x/a.txt", 0, "the cat"), ("/x/a.txt", 8, "the"), ("/y/a.txt", 0, "dog"), ("/y/b.txt", 0, "")],
        tables.SHELF_LINES,
    )
    lines.limit(2).coalesce(1).write.parquet(source)
    run = lambda: indexes.run_line_index(spark, source, f"{root}/ckpt", f"{root}/index")
    run()
    lines.coalesce(1).write.mode("append").parquet(source)
    run()
    got = sorted(map(tuple, indexes.current_index(spark, f"{root}/index").collect()))
    assert got == [("cat", "a.txt", 1), ("dog", "a.txt", 1), ("the", "a.txt", 2)]
    assert indexes.current_index(spark, f"{root}/index").agg(F.sum("tf")).first()[0] == 4
