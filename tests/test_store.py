"""Stored tables can be stored again by any process, and never touch files of another kind."""

from __future__ import annotations

import os
import subprocess
import sys

import pytest

from foliodex.sources import store, versions

ROWS = "term string, doc_id string, tf bigint"


def test_folder_with_other_files_is_refused(spark, tmp_path):
    target = os.path.join(str(tmp_path), "someone-elses-table")
    spark.range(3).write.parquet(target)
    with pytest.raises(FileExistsError):
        store.save(spark.range(5), target)
    assert spark.read.parquet(target).count() == 3


def test_storing_again_replaces_the_table(spark, tmp_path):
    target = str(tmp_path / "table")
    store.save(spark.range(3), target)
    before = store.load(spark, target)
    store.save(spark.range(5), target)
    assert store.load(spark, target).count() == 5
    assert before.count() == 3  # a reader that had opened the old table keeps it


def test_a_failed_run_leaves_the_old_table(spark, tmp_path):
    target = str(tmp_path / "table")
    store.save(spark.range(3), target)
    with pytest.raises(Exception, match="made to fail"):
        store.save(spark.range(5).selectExpr("if(id > 3, raise_error('made to fail'), id) as id"), target)
    assert store.load(spark, target).count() == 3


def test_a_first_run_that_failed_can_be_repeated(spark, tmp_path):
    target = str(tmp_path / "table")
    spark.range(3).write.parquet(f"{target}/data/write-0-half")  # what is left when a process dies before it commits
    with pytest.raises(FileNotFoundError):
        store.load(spark, target)
    store.save(spark.range(5), target)
    assert store.load(spark, target).count() == 5


def test_postings_are_sorted_by_term_within_files(spark, tmp_path):
    rows = [(t, f"d{i}", 1) for i, t in enumerate(["zeta", "alpha", "mid", "beta"])]
    target = store.save_postings(spark.createDataFrame(rows, ROWS).coalesce(1), str(tmp_path / "sorted"))
    assert [r["term"] for r in store.load(spark, target).collect()] == ["alpha", "beta", "mid", "zeta"]


def test_changes_replace_whole_groups_and_are_merged_in_time(spark, tmp_path):
    root = str(tmp_path / "changing")

    def rows(*values):
        return spark.createDataFrame(list(values), ROWS)

    def now(before=None):
        return {tuple(r) for r in versions.read(spark, root, ["doc_id"], before).collect()}

    versions.start(rows(("a", "x", 1), ("b", "x", 2), ("a", "y", 3)), root)
    versions.start(rows(("z", "z", 9)), root)  # there is a table already
    versions.change(rows(("c", "x", 4)), root, 0, ["doc_id"], rows(("", "x", 0), ("", "y", 0)))
    assert now() == {("c", "x", 4)}
    for number in range(1, 2 * versions.CHANGES_KEPT):
        versions.change(rows(("n", "y", number), ("n", f"d{number}", 1)), root, number, ["doc_id"])
    expected = {("c", "x", 4), ("n", "y", number)} | {("n", f"d{k}", 1) for k in range(1, number + 1)}
    assert now() == expected
    assert sum(w.whole for w in versions.writes(spark, root).values()) > 1
    versions.change(rows(("n", "y", number), ("n", f"d{number}", 1)), root, number, ["doc_id"])  # replayed
    assert now() == expected
    assert now(before=1) == {("c", "x", 4)}


RUN = """
import sys
from foliodex.session import build_session
from foliodex.plans import stored_jobs
spark = build_session("local[2]", **{"spark.sql.shuffle.partitions": "2"})
command, target, argument = sys.argv[1:]
if command == "index":
    stored_jobs.index_text_folder(spark, argument, target)
else:
    for row in stored_jobs.search_index(spark, target, argument).orderBy("rank").collect():
        print("FOUND", *row)
    for row in stored_jobs.missing_from_index(spark, target, argument).collect():
        print("MISSING", *row)
"""


def test_one_process_indexes_another_rebuilds_and_a_third_searches(tmp_path):
    def run(*arguments):
        done = subprocess.run([sys.executable, "-c", RUN, *map(str, arguments)], capture_output=True, text=True, timeout=300)
        assert done.returncode == 0, done.stderr[-2000:]
        return [line for line in done.stdout.splitlines() if line.startswith(("FOUND", "MISSING"))]

    folder, target = tmp_path / "texts", tmp_path / "index"
    folder.mkdir()
    (folder / "a.txt").write_text("the cat and the dog\n")
    run("index", target, folder)
    assert run("search", target, "the dog bird") == ["FOUND 1 a.txt 3", "MISSING bird 1"]
    (folder / "b.txt").write_text("the bird the bird\n")
    (folder / "a.txt").write_text("the cat\n")
    run("index", target, folder)
    assert run("search", target, "the dog bird") == ["FOUND 1 b.txt 4", "FOUND 2 a.txt 1", "MISSING dog 1"]


def test_changes_are_merged_in_one_shuffle_over_more_tasks_than_a_stream_has(spark, tmp_path, capsys):
    def rows(start: int):
        return spark.range(start, start + 5, 1, 3).selectExpr("concat('d', id) AS doc_id", "id AS tf")

    versions.start(rows(0), f"{tmp_path}/t")
    versions.change(rows(3), f"{tmp_path}/t", 0, ["doc_id"])
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    try:
        table = versions.read(spark, f"{tmp_path}/t", ["doc_id"])
        capsys.readouterr()
        table.explain()
        plan = capsys.readouterr().out
        assert table.count() == 8
        assert table.rdd.getNumPartitions() > 1
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert plan.count("Exchange") == 1 and "Join" not in plan
