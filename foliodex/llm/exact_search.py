"""Exact top-k search by inner product, one term at a time.

A vector's components are its terms.  Queries and candidates are dealt into
blocks; for each pair of blocks, every component of a query adds its weight
times the candidates' postings of that component to a dense array of scores.
The best of each array are found by partition selection, and the best of all
blocks are merged per query.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

QUERY_BLOCK = 512
CANDIDATE_BLOCK = 8_192


def postings(vectors: pa.ChunkedArray) -> list[tuple]:
    """For each component the candidates that hold a value other than 0, and these values."""
    flat = vectors.combine_chunks()
    lengths = np.diff(flat.offsets.to_numpy())
    values = flat.flatten().to_numpy(zero_copy_only=False)
    width = int(lengths.max(initial=0))
    starts = np.cumsum(lengths) - lengths
    lists = []
    for term in range(width):
        rows = np.flatnonzero(lengths > term)
        own = values[starts[rows] + term]
        filled = own != 0
        lists.append((slice(None), own) if len(rows) == len(lengths) and filled.all() else (rows[filled], own[filled]))
    return lists


def best(scores: np.ndarray, ids: np.ndarray, allowed: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest allowed scores, ties to the smaller id."""
    places = np.flatnonzero(allowed)
    if len(places) > k:
        own = scores[places]
        places = places[own >= np.partition(own, len(own) - k)[len(own) - k]]
    return places[np.lexsort((ids[places], -scores[places]))[:k]]


def top_k(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """``(query_id, rank, vec_id, score)`` of the ``k`` best candidates for each query.

    Both tables hold ``vec_id`` and ``vector``, an array of whole numbers
    without nulls; a shorter vector counts as filled up with zeros.  Rows with a
    query's own ``vec_id`` are no candidates for it.  Rows with the same
    ``vec_id`` must be copies; they count once, as a query and as a candidate.
    """
    n_queries, n_candidates = queries.count(), candidates.count()
    query_blocks, candidate_blocks = ceil(n_queries / QUERY_BLOCK) or 1, ceil(n_candidates / CANDIDATE_BLOCK) or 1

    def dealt(df: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int) -> DataFrame:
        block = F.pmod(F.xxhash64("vec_id", "vector"), F.lit(own_blocks)).cast("int")
        every = F.explode(F.sequence(F.lit(0), F.lit(other_blocks - 1)))
        return df.select("vec_id", "vector").distinct().select("vec_id", "vector", block.alias(own), every.alias(other))

    def score(left: pa.Table, right: pa.Table) -> pa.Table:
        ids = right["vec_id"].to_numpy()
        lists = postings(right["vector"]) if len(ids) else []
        found = []
        for query, vector in zip(left["vec_id"].to_pylist(), left["vector"].to_pylist(), strict=True):
            scores = np.zeros(len(ids), np.int64)
            for weight, (rows, values) in zip(vector, lists):
                if weight:
                    scores[rows] += weight * values
            chosen = best(scores, ids, ids != query, k)
            found.append((np.full(len(chosen), query), ids[chosen], scores[chosen]))
        columns = [np.concatenate(c) for c in zip(*found, strict=True)] if found else [np.array([], np.int64)] * 3
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns, strict=True)))

    pairs = (
        dealt(queries, "query_block", query_blocks, "block", candidate_blocks)
        .groupBy("query_block", "block")
        .cogroup(dealt(candidates, "block", candidate_blocks, "query_block", query_blocks).groupBy("query_block", "block"))
        .applyInArrow(score, "query_id long, vec_id long, score long")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def whole_numbers(vector: Column) -> Column:
    """Each component times 256, rounded down; null if the vector or a component is null or not finite."""
    values = F.transform(vector, lambda x: F.floor(x.cast("double") * 256))
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, values)


def nearest_vectors(spark: SparkSession, folder: str, every: int = 50, k: int = 5) -> DataFrame:
    """For each vector whose id ``every`` divides, the ``k`` others with the highest inner product."""
    table = spark.read.parquet(f"{folder.rstrip('/')}/embeddings.parquet")
    rows = table.select("vec_id", whole_numbers(F.col("embedding")).alias("vector"))
    rows = rows.where(F.col("vec_id").isNotNull() & F.col("vector").isNotNull())
    return top_k(rows.where(F.col("vec_id") % every == 0), rows, k)
