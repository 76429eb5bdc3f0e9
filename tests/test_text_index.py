"""Reading the stored text format: good lines, split runs, term-only lines and quarantine."""

from __future__ import annotations

from foliodex.operators import postings as px

LINES = [
    ("p0", 0, "\ta.txt 2 "),
    ("p0", 1, "dog\ta.txt 2 b.txt 1 a.txt 1 "),
    ("p0", 2, "cat\ta.txt 1 "),
    ("p1", 0, "cat\tb.txt 3 "),
    ("p1", 1, "dog"),
    ("p1", 2, "dog\t"),
    ("p1", 3, "dog\ta.txt"),
    ("p1", 4, "dog\tmy book.txt 2 "),
    ("p1", 5, "dog\ta.txt 99999999999 "),
    ("p1", 6, "dog\ta.txt x "),
    ("p1", 7, "eel\ta.txt +4 b.txt -2"),
    ("p1", 8, "\t"),
    ("p1", 9, ""),
    ("p1", 10, "fox\t.txt 2147483647 "),
]


def test_unwritable_doc_ids_are_rejected(spark):
    p = spark.createDataFrame(
        [("dog", "my book.txt", 2), ("dog", "a.txt", 1), ("cat", "line\nbreak", 1)],
        "term string, doc_id string, tf bigint",
    )
    assert sorted(r["line"] for r in px.text_lines(p).collect()) == ["dog\ta.txt 1 "]
    assert sorted(r["doc_id"] for r in px.rejected_doc_ids(p).collect()) == ["line\nbreak", "my book.txt"]
