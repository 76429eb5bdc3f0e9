from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from foliodex.llm import exact_search

SCHEMA = "vec_id long, vector array<long>"
vectors = st.lists(st.lists(st.integers(-3, 3), min_size=3, max_size=3), min_size=1, max_size=25)


def brute(rows, every, k):
    found = set()
    for q, v in rows:
        if q % every == 0:
            scores = sorted((-sum(a * b for a, b in zip(v, w, strict=True)), i) for i, w in rows if i != q)
            found |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1)}
    return found


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(vectors)
def test_against_brute_force_over_many_blocks(spark, many):
    rows = list(enumerate(many))
    before = exact_search.QUERY_BLOCK, exact_search.CANDIDATE_BLOCK
    exact_search.QUERY_BLOCK, exact_search.CANDIDATE_BLOCK = 3, 7
    try:
        table = spark.createDataFrame(rows, SCHEMA)
        found = exact_search.top_k(table.where(F.col("vec_id") % 4 == 0), table, 3).collect()
    finally:
        exact_search.QUERY_BLOCK, exact_search.CANDIDATE_BLOCK = before
    assert {tuple(r) for r in found} == brute(rows, 4, 3)


def test_whole_numbers_refuse_nulls_and_infinities(spark):
    nan, inf = float("nan"), float("inf")
    rows = [([0.5, -0.001],), ([1.0, None],), ([nan],), ([inf, 0.0],), (None,), ([],)]
    found = spark.createDataFrame(rows, "v array<float>").select(exact_search.whole_numbers(F.col("v")).alias("v")).collect()
    assert [r.v for r in found] == [[128, -1], None, None, None, None, []]


def test_repeated_rows_count_once(spark):
    rows = [(i, [i % 5, 7 - i]) for i in range(9)]
    table = spark.createDataFrame(rows + rows[:1] + rows[2:5] * 2, SCHEMA)
    found = exact_search.top_k(table.where(F.col("vec_id") % 4 == 0), table, 5).collect()
    assert sorted(map(tuple, found)) == sorted(brute(rows, 4, 5))


def test_no_vectors(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    assert exact_search.top_k(nothing, nothing, 5).collect() == []
