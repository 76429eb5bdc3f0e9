"""Laws the indexes and statistics obey, on generated corpora."""

from __future__ import annotations

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from foliodex.operators import postings as px
from foliodex.operators import search as sx

WORDS = ["the", "The", "cat", "dog", "der", "été", "42", "a-b", "", "x\ny", "don't"]
SEPARATORS = [" ", "  ", "\t", "\n", "\r\n", "\f", "\u000b"]

text = st.lists(st.tuples(st.sampled_from(WORDS), st.sampled_from(SEPARATORS)), max_size=12).map(
    lambda parts: "".join(w + s for w, s in parts)
)
corpus = st.lists(st.tuples(st.sampled_from(["a", "b", "c", "d"]), text), min_size=1, max_size=8)

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))


def _df(spark, docs):
    return spark.createDataFrame(docs, "doc_id string, text string")


@SETTINGS
@given(docs=corpus)
def test_indexing_halves_and_merging_equals_whole(spark, docs):
    half = len(docs) // 2
    whole = px.build(_df(spark, docs), "ascii")
    merged = px.merge(px.build(_df(spark, docs[:half]), "ascii"), px.build(_df(spark, docs[half:]), "ascii"))
    assert sorted(map(tuple, merged.collect())) == sorted(map(tuple, whole.collect()))


@SETTINGS
@given(docs=corpus)
def test_query_score_is_sum_of_parts(spark, docs):
    p = px.build(_df(spark, docs), "ascii").cache()
    both = {r["doc_id"]: r["score"] for r in sx.scores(p, "the cat").collect()}
    the = {r["doc_id"]: r["score"] for r in sx.scores(p, "the").collect()}
    cat = {r["doc_id"]: r["score"] for r in sx.scores(p, "cat").collect()}
    assert both == {d: the.get(d, 0) + cat.get(d, 0) for d in set(the) | set(cat)}


def test_results_do_not_depend_on_partitioning(spark):
    docs = [(f"d{i % 7}", f"the cat {i} the dog\nder la") for i in range(200)]
    df = _df(spark, docs)
    one = px.build(df.repartition(1), "ascii")
    many = px.build(df.repartition(13), "ascii")
    assert sorted(map(tuple, one.collect())) == sorted(map(tuple, many.collect()))


# names the format can hold: no-break space, vertical tab and form feed are fine; space, tab, CR and LF are not
NAME_CHARS = st.sampled_from(list("abcXYZ09._-+%é日") + ["\u00a0", "\u000b", "\f", "\U0001d400"])
names = st.text(NAME_CHARS, min_size=1, max_size=6)
postings_rows = st.lists(
    st.tuples(st.sampled_from(["", "the", "cat", "zz"]), names, st.integers(min_value=1, max_value=2**31 - 1)),
    min_size=1,
    max_size=25,
    unique_by=lambda r: (r[0], r[1]),
)


@SETTINGS
@given(
    rows=st.lists(
        st.tuples(st.integers(0, 3), st.text("abc", min_size=1, max_size=3), st.integers(0, 4)),
        max_size=60,
        unique_by=lambda r: (r[0], r[1]),
    ),
    parts=st.integers(1, 6),
)
def test_ranks_match_brute_force(spark, rows, parts):
    from foliodex.operators.ranking import rank_within

    df = spark.createDataFrame(rows, "g int, doc_id string, score bigint")
    got = {(r["g"], r["doc_id"]): r["rank"] for r in rank_within(
        df, ["g"], [F.desc("score"), F.asc("doc_id")], "rank", num_partitions=parts
    ).collect()}
    expected = {}
    for g in {r[0] for r in rows}:
        members = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[2], r[1]))
        expected.update({(g, r[1]): i for i, r in enumerate(members, start=1)})
    assert got == expected
