"""Search, statistics and the text format on a three-document corpus with known answers."""

from __future__ import annotations

import os

import pytest
from foliodex.operators import postings as px
from foliodex.operators import search as sx

DOCS = [
    ("a.txt", "The cat saw the dog."),
    ("b.txt", "Dog eat dog, dog!"),
    ("c.txt", "A cat; a bird"),
]


@pytest.fixture(scope="module", params=["ascii", "letters"])
def postings(request, spark):
    corpus = spark.createDataFrame(DOCS, "doc_id string, text string")
    return px.build(corpus, request.param).cache()


def ranked(df):
    return [(r["rank"], r["doc_id"], r["score"]) for r in df.orderBy("rank").collect()]


def test_keyword_most_frequent_first(postings):
    assert ranked(sx.keyword_search(postings, "dog")) == [(1, "b.txt", 3), (2, "a.txt", 1)]


@pytest.mark.parametrize("q", ["cat dog", "dog cat", ["cat", "dog"]])
def test_bag_of_words_order_does_not_matter(postings, q):
    assert ranked(sx.search(postings, q)) == [(1, "b.txt", 3), (2, "a.txt", 2), (3, "c.txt", 1)]


def test_repeated_word_counts_per_repeat_and_ties_by_doc_id(postings):
    assert ranked(sx.search(postings, "cat cat dog")) == [(1, "a.txt", 3), (2, "b.txt", 3), (3, "c.txt", 2)]


def test_query_words_are_exact_unless_normalized(postings):
    assert ranked(sx.search(postings, "Dog")) == []
    assert ranked(sx.search(postings, "Dog!", normalize=True)) == [(1, "b.txt", 3), (2, "a.txt", 1)]


def test_missing_and_empty_queries(postings):
    assert ranked(sx.search(postings, "dog fish")) == [(1, "b.txt", 3), (2, "a.txt", 1)]
    assert [tuple(r) for r in sx.missing_terms(postings, "dog fish fish").collect()] == [("fish", 2)]
    assert ranked(sx.search(postings, "")) == []
    assert ranked(sx.search(postings, " \t ")) == []


def test_match_terms_keeps_repeats(postings):
    hits = sorted(tuple(r) for r in sx.match_terms(postings, "dog dog").collect())
    assert hits == [(0, "dog", "a.txt", 1), (0, "dog", "b.txt", 3), (1, "dog", "a.txt", 1), (1, "dog", "b.txt", 3)]


def test_top_k(postings):
    assert ranked(sx.top_k(postings, "cat dog", 2)) == [(1, "b.txt", 3), (2, "a.txt", 2)]
    assert ranked(sx.top_k(postings, "cat dog", 0)) == []


def test_report_lines(postings):
    lines = [r["line"] for r in sx.report_lines(sx.search(postings, "cat dog")).orderBy("rank").collect()]
    assert lines == ["b.txt -> 3", "a.txt -> 2", "c.txt -> 1"]


def test_dump_has_every_posting_once(postings):
    assert postings.count() == 9
    assert postings.select("term", "doc_id").distinct().count() == 9


def test_text_export_lines(postings):
    lines = sorted(r["line"] for r in px.text_lines(postings).collect())
    assert lines == [
        "a\tc.txt 2 ",
        "bird\tc.txt 1 ",
        "cat\ta.txt 1 c.txt 1 ",
        "dog\tb.txt 3 a.txt 1 ",
        "eat\tb.txt 1 ",
        "saw\ta.txt 1 ",
        "the\ta.txt 2 ",
    ]
