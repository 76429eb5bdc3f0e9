"""Differences between indexes, the daily report and the compacted text index, worked out by hand."""

from __future__ import annotations

from datetime import datetime

from foliodex.operators import postings as px
from foliodex.plans import index_jobs
from foliodex.sources import tables
from tests.conftest import rows

POSTINGS = "term string, doc_id string, tf bigint"


def test_difference_turns_one_index_into_the_other(spark):
    old = spark.createDataFrame([("a", "x", 1), ("a", "y", 2), ("", "x", 3), ("gone", "x", 1)], POSTINGS)
    new = spark.createDataFrame([("a", "x", 1), ("a", "y", 5), ("", "x", 3), ("A", "x", 1)], POSTINGS)
    changes = px.difference(old, new)
    assert rows(changes) == [("A", "x", 0, 1, "added"), ("a", "y", 2, 5, "changed"), ("gone", "x", 1, 0, "removed")]
    assert rows(px.apply_difference(old, changes)) == rows(new)
    assert rows(px.difference(old, old)) == []


def test_feed_applied_to_a_stored_index(spark, data_dir):
    folder = f"{data_dir}/odd"
    index = index_jobs.scratch_path(spark, "listed")
    index_jobs.build_file_index(spark, folder, index)
    assert rows(index_jobs.apply_file_events(spark, folder, index=index)) == rows(index_jobs.apply_file_events(spark, folder))


def test_compacted_index(spark, tmp_path):
    lines = ["b\tx 1 y 2 ", "b\ty 5 ", "a\tx 1", "a\tx 2 ", "bad\tx ", "\tx 7 ", "a\tbro\rken 4 ", "none\t"]
    value = [("p2" if i % 2 else "p1", i, v) for i, v in enumerate(lines)]
    spark.createDataFrame([*value, value[0]], tables.INDEX_PART_LINES).write.parquet(str(tmp_path / "index_part_lines.parquet"))
    out = str(tmp_path / "compact")
    found = rows(index_jobs.compact_text_index(spark, str(tmp_path), out))
    assert found == [("", "\tx 7 "), ("a", "a\tx 3 "), ("b", "b\ty 7 x 1 ")]
    files = sorted(f for f in (tmp_path / "compact").iterdir() if f.name.startswith("part"))
    assert "".join(f.read_text() for f in files) == "\tx 7 \na\tx 3 \nb\ty 7 x 1 \n"
    assert rows(index_jobs.store.load(spark, f"{out}-quarantine")) == [("p1", 4, "bad\tx ", "odd_pieces")]
    assert rows(index_jobs.store.load(spark, f"{out}-rejected")) == [("a", "bro\rken", 4)]
