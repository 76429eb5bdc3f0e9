"""Approximate statistics against exact answers, within their stated error."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from foliodex.operators import sketches
from foliodex.plans import corpora as cx
from foliodex.plans import sketch_jobs


def _check_frequent(found: dict, exact: dict, n: int, phi: float, eps: float) -> None:
    for term, total in exact.items():
        if total >= phi * n:
            assert term in found, term
        if term in found:
            assert total - eps * n <= found[term] <= total
            assert total >= (phi - eps) * n


def test_frequent_terms_on_a_skewed_stream(spark):
    rnd = random.Random(5)
    terms = [f"t{int(rnd.paretovariate(1.1))}" for _ in range(60_000)]
    df = spark.createDataFrame([(t,) for t in terms], "term string").repartition(6)
    phi, eps = 0.01, 0.002
    found = {r["term"]: r["est_total"] for r in sketches.frequent_terms(df, phi, eps).collect()}
    exact: dict = {}
    for t in terms:
        exact[t] = exact.get(t, 0) + 1
    _check_frequent(found, exact, len(terms), phi, eps)


def test_frequent_terms_weighted_rows(spark):
    df = spark.createDataFrame([("a", 50), ("b", 30), ("c", 1), ("a", 20)], "term string, w bigint")
    found = {r["term"]: r["est_total"] for r in sketches.frequent_terms(df, 0.2, 0.05).collect()}
    assert found == {"a": 70, "b": 30}


@pytest.fixture(scope="module")
def sf001(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_frequent_terms_job(spark, sf001):
    found = {r["term"]: r["est_total"] for r in sketch_jobs.frequent_terms_approx(spark, sf001).collect()}
    p = cx.line_postings(spark, sf001)
    exact = {r["term"]: r["total"] for r in p.groupBy("term").agg(F.sum("tf").alias("total")).collect()}
    _check_frequent(found, exact, sum(exact.values()), 0.001, 0.0001)


def test_vocabulary_size_within_five_percent(spark, sf001):
    est = sketch_jobs.vocabulary_size_approx(spark, sf001).first()["n_terms_est"]
    exact = cx.line_postings(spark, sf001).select("term").distinct().count()
    assert abs(est - exact) <= 0.05 * exact
