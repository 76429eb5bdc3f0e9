"""Keyword and bag-of-words search over a postings table.

A query is a bag of words: order and adjacency do not matter, and a word given
twice counts twice.  A document's score is the sum, over the query's words, of
its count of that word; there is no rarity or length weighting.  Words are
matched exactly and case-sensitively unless the caller normalizes them first.

The query is small (it is typed by a person), so its words travel inside the
plan as literals: the postings scan gets ``term IN (...)`` pushed down, and the
per-word multiplicity is looked up in a literal map rather than joined.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from foliodex.operators.ranking import rank_within

# Word separators of a typed query: space, tab, LF, VT, FF, CR.
_QUERY_WORD = re.compile(r"[^ \t\n\x0b\f\r]+")
_NOT_ASCII_LETTER = re.compile(r"[^a-z]")

RANKED_SCHEMA = "rank bigint, doc_id string, score bigint"


def split_query(query: str | Sequence[str] | None) -> list[str]:
    """Words of a typed query (runs of non-white-space); a list is taken verbatim."""
    if query is None:
        return []
    if isinstance(query, str):
        return _QUERY_WORD.findall(query)
    return [str(w) for w in query]


def normalize_words(words: Sequence[str]) -> list[str]:
    """Lowercase and keep only a-z, like the ``ascii`` profile; drop words left empty."""
    out = (_NOT_ASCII_LETTER.sub("", w.lower()) for w in words)
    return [w for w in out if w]


def _empty(postings: DataFrame, schema: str) -> DataFrame:
    return postings.sparkSession.createDataFrame([], schema)


def match_terms(postings: DataFrame, query: str | Sequence[str]) -> DataFrame:
    """``(position, term, doc_id, tf)``: the postings of each query word, repeats included."""
    words = split_query(query)
    if not words:
        return _empty(postings, "position bigint, term string, doc_id string, tf bigint")
    spark = postings.sparkSession
    positions = spark.createDataFrame(list(enumerate(words)), "position bigint, term string")
    hits = postings.where(F.col("term").isin(sorted(set(words))))
    return hits.join(F.broadcast(positions), "term").select("position", "term", "doc_id", "tf")


def scores(postings: DataFrame, query: str | Sequence[str]) -> DataFrame:
    """``(doc_id, score)`` for every document holding at least one query word."""
    weights = Counter(split_query(query))
    if not weights:
        return _empty(postings, "doc_id string, score bigint")
    weight = F.create_map(*[F.lit(x) for pair in sorted(weights.items()) for x in pair])
    hits = postings.where(F.col("term").isin(sorted(weights)))
    return hits.groupBy("doc_id").agg(
        F.sum(F.col("tf") * F.element_at(weight, F.col("term"))).cast("bigint").alias("score")
    )


def nonzero_scores(postings: DataFrame, query: str | Sequence[str]) -> DataFrame:
    """:func:`scores` without documents whose sum is zero (a stored index may hold counts of 0 or below)."""
    return scores(postings, query).where(F.col("score") != 0)


def union_hits(postings: DataFrame, words: Sequence[str]) -> DataFrame:
    """``(term, doc_id, tf)``: each word's postings one after another, duplicates kept.

    One scan with ``term IN (...)`` and a join to the word list yields the
    same rows as a union of one filter per word.
    """
    return match_terms(postings, list(words)).select("term", "doc_id", "tf")


def rank_scores(scored: DataFrame) -> DataFrame:
    """Add ``rank``: score descending, then doc_id ascending in code-point order."""
    return rank_within(scored, [], [F.desc("score"), F.asc("doc_id")], "rank").select("rank", "doc_id", "score")


def search(postings: DataFrame, query: str | Sequence[str], normalize: bool = False) -> DataFrame:
    """Ranked ``(rank, doc_id, score)`` for a bag-of-words query."""
    words = split_query(query)
    if normalize:
        words = normalize_words(words)
    return rank_scores(scores(postings, words))


def keyword_search(postings: DataFrame, word: str) -> DataFrame:
    """Ranked ``(rank, doc_id, score)`` of the documents holding ``word``; score = its tf."""
    hits = postings.where(F.col("term") == F.lit(word)).select("doc_id", F.col("tf").cast("bigint").alias("score"))
    return rank_scores(hits)


def top_k(postings: DataFrame, query: str | Sequence[str], k: int = 10) -> DataFrame:
    """The ``k`` best rows of :func:`search`; the limit keeps only k rows per task before merging."""
    if k < 1:
        return _empty(postings, RANKED_SCHEMA)
    best = scores(postings, query).orderBy(F.desc("score"), F.asc("doc_id")).limit(k)
    numbered = best.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("score"), F.asc("doc_id"))))
    return numbered.select(F.col("rank").cast("bigint").alias("rank"), "doc_id", "score")


def missing_terms(postings: DataFrame, query: str | Sequence[str]) -> DataFrame:
    """``(term, n)``: each distinct query word the index lacks, with its count in the query."""
    counts = Counter(split_query(query))
    if not counts:
        return _empty(postings, "term string, n bigint")
    spark = postings.sparkSession
    asked = spark.createDataFrame(sorted(counts.items()), "term string, n bigint")
    present = postings.where(F.col("term").isin(sorted(counts))).select("term").distinct()
    return asked.join(present, "term", "left_anti")


def report_lines(ranked: DataFrame) -> DataFrame:
    """``(rank, line)`` with line = ``doc_id -> score``."""
    return ranked.select("rank", F.concat(F.col("doc_id"), F.lit(" -> "), F.col("score").cast("string")).alias("line"))
