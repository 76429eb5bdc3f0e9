"""Approximate statistics jobs, each a single bounded-memory pass.

Their results are estimates, so no SQL states them exactly; the tests check
them against exact counts within the stated error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foliodex.operators import sketches, stats, tokenize
from foliodex.plans import corpora as cx


def vocabulary_size_approx(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimated number of distinct terms of the line index (within a few percent)."""
    return sketches.distinct_terms_estimate(tokenize.tokens(cx.line_corpus(spark, sf_dir), "ascii"))


def document_length_quantiles_approx(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Approximate 50th, 90th and 99th percentiles of document length in the file corpus."""
    return sketches.length_quantiles(stats.document_lengths(cx.file_postings(spark, sf_dir)))


def frequent_terms_approx(
    spark: SparkSession, sf_dir: str, phi: float = 0.001, eps: float = 0.0001
) -> DataFrame:
    """Terms holding at least about ``phi`` of the line corpus's tokens, with estimated totals.

    Each document's terms are counted first, so the summary takes one row per posting and not per token.
    """
    counted = cx.line_postings(spark, sf_dir).select("term", F.col("tf").alias("w"))
    return sketches.frequent_terms(counted, phi, eps)
