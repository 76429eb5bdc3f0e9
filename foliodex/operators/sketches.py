"""Approximate statistics in bounded memory.

* Vocabulary size: HyperLogLog++ (``approx_count_distinct``).
* Document-length quantiles: Greenwald-Khanna (``percentile_approx``).
* Frequent terms: Misra-Gries summaries.  Each task folds its token stream,
  one Arrow batch at a time, into at most ``k = ceil(1/eps)`` counters; the
  per-task summaries are then added up by term and cut back to ``k`` counters
  once more.  Every cut subtracts the (k+1)-th largest counter from all of
  them, which removes at least (k+1) times that amount of total weight, so no
  estimate falls more than ``N/(k+1) <= eps * N`` below the true count and
  none is above it (Misra and Gries 1982; Agarwal et al., "Mergeable
  summaries", 2012).
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foliodex.session import scratch_root


def distinct_terms_estimate(postings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """``(n_terms_est)``: estimated number of distinct terms (relative std. dev. ``rsd``)."""
    return postings.agg(F.approx_count_distinct("term", rsd).cast("double").alias("n_terms_est"))


def length_quantiles(lengths: DataFrame, probs=(0.5, 0.9, 0.99), accuracy: int = 10_000) -> DataFrame:
    """``(p, n_tokens)``: approximate quantiles of ``n_tokens``; rank error at most n/accuracy."""
    ps = [float(p) for p in probs]
    q = lengths.agg(F.percentile_approx("n_tokens", ps, accuracy).alias("q"))
    return q.select(F.explode(F.arrays_zip(F.array(*[F.lit(p) for p in ps]).alias("p"), F.col("q"))).alias("z")).select(
        F.col("z.p").alias("p"), F.col("z.q").cast("bigint").alias("n_tokens")
    )


def _summarize(k: int):
    # everything the task needs is defined in here, so executors need only pandas
    def cut(counts: pd.Series) -> pd.Series:
        """Subtract the (k+1)-th largest counter from all and keep the positive ones."""
        if len(counts) <= k:
            return counts
        floor = counts.nlargest(k + 1).iloc[-1]
        counts = counts - floor
        return counts[counts > 0]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = pd.Series(dtype="int64")
        seen = 0
        for batch in batches:
            if batch.empty:
                continue
            seen += int(batch["w"].sum())
            counts = batch.groupby("term", sort=False)["w"].sum()
            summary = cut(summary.add(counts, fill_value=0).astype("int64"))
        out = pd.DataFrame({"term": summary.index.astype(object), "count": summary.values.astype("int64")})
        # one extra row carries the task's total weight, so N needs no second pass
        total = pd.DataFrame({"term": [None], "count": [seen]})
        yield pd.concat([out, total], ignore_index=True)

    return run


def frequent_terms(tokens: DataFrame, phi: float = 0.001, eps: float = 0.0001) -> DataFrame:
    """``(term, est_total)`` for the terms whose share of all tokens is at least about ``phi``.

    Every term with count >= phi*N is reported, none with count < (phi-eps)*N,
    and ``count - eps*N <= est_total <= count``.  ``tokens`` holds one row per
    token with a ``term`` column, or a ``w`` weight column for pre-counted rows.
    """
    if not 0 < eps < phi <= 1:
        raise ValueError("need 0 < eps < phi <= 1")
    k = math.ceil(1 / eps)
    weighted = tokens.select(
        "term", (F.col("w") if "w" in tokens.columns else F.lit(1)).cast("bigint").alias("w")
    )
    partial = weighted.mapInPandas(_summarize(k), "term string, count bigint")
    # the small merged summary is read three times below, so it is kept and the tokens are read once
    scratch_root(tokens.sparkSession)
    merged = partial.groupBy("term").agg(F.sum("count").alias("count")).checkpoint()
    n_total = merged.where(F.col("term").isNull()).select("count").scalar()
    counters = merged.where(F.col("term").isNotNull())
    # the (k+1)-th largest merged counter: the amount the final cut subtracts
    floor = (
        counters.orderBy(F.desc("count"), F.asc("term"))
        .limit(k + 1)
        .agg(F.when(F.count(F.lit(1)) > k, F.min("count")).otherwise(F.lit(0)).alias("f"))
        .scalar()
    )
    est = counters.select("term", (F.col("count") - floor).alias("est_total"))
    return est.where(
        (F.col("est_total") > 0) & (F.col("est_total") >= F.lit(phi - eps) * n_total)
    ).select("term", F.col("est_total").cast("bigint").alias("est_total"))
