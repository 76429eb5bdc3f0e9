"""The postings table and what is derived from it.

``postings(term STRING, doc_id, tf BIGINT)`` is the canonical index: one row per
term and document, unique on ``(term, doc_id)``.  Search and statistics work on
this flat table; only :func:`inverted_index` and the text export build posting
lists, because one list of a very common term holds most documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foliodex.functions import text as tx
from foliodex.operators import tokenize
from foliodex.operators.ranking import rank_within


def from_tokens(tokens: DataFrame) -> DataFrame:
    """Count ``(doc_id, term)`` token rows into postings.

    Planned as a partial count on each map task and a final count after the
    shuffle, so a (term, document) pair that occurs millions of times still
    sends one row per map task.
    """
    return tokens.groupBy("term", "doc_id").agg(F.count(F.lit(1)).alias("tf"))


def build(corpus: DataFrame, profile: str = "ascii", keep_empty: bool = True) -> DataFrame:
    """Postings of a ``(doc_id, text)`` corpus under a tokenizer profile."""
    return from_tokens(tokenize.tokens(corpus, profile, keep_empty))


def merge(*indexes: DataFrame) -> DataFrame:
    """Add postings tables together: one row per (term, doc_id) in any input, tf summed."""
    if not indexes:
        raise ValueError("merge needs at least one postings table")
    cols = ["term", "doc_id", "tf"]
    out = indexes[0].select(*cols)
    for other in indexes[1:]:
        out = out.unionByName(other.select(*cols))
    return out.groupBy("term", "doc_id").agg(F.sum("tf").cast("bigint").alias("tf"))


def difference(before: DataFrame, after: DataFrame) -> DataFrame:
    """``(term, doc_id, tf_before, tf_after, change)`` for every posting that two indexes do not share.

    A posting that one of them lacks counts as 0 there and is ``added`` or ``removed``; others are ``changed``.
    """
    old = before.select("term", "doc_id", F.col("tf").alias("tf_before"), F.lit(None).cast("bigint").alias("tf_after"))
    new = after.select("term", "doc_id", F.lit(None).cast("bigint").alias("tf_before"), F.col("tf").alias("tf_after"))
    both = old.unionByName(new).groupBy("term", "doc_id").agg(F.max("tf_before").alias("b"), F.max("tf_after").alias("a"))
    change = F.when(F.col("b").isNull(), "added").when(F.col("a").isNull(), "removed").otherwise("changed")
    return both.where(~F.col("b").eqNullSafe(F.col("a"))).select(
        "term",
        "doc_id",
        F.coalesce("b", F.lit(0)).cast("bigint").alias("tf_before"),
        F.coalesce("a", F.lit(0)).cast("bigint").alias("tf_after"),
        change.alias("change"),
    )


def apply_difference(postings: DataFrame, changes: DataFrame) -> DataFrame:
    """The later index, from the earlier one and their :func:`difference`."""
    kept = postings.select("term", "doc_id", "tf").join(changes.select("term", "doc_id"), ["term", "doc_id"], "left_anti")
    new = changes.where(F.col("change") != "removed").select("term", "doc_id", F.col("tf_after").alias("tf"))
    return kept.unionByName(new)


def _ordered_postings(postings: DataFrame) -> Column:
    """The group's postings as ``array<struct<doc_id, tf>>``, highest tf first, then doc_id."""
    keyed = F.sort_array(F.collect_list(F.struct((-F.col("tf")).alias("k"), "doc_id", "tf")))
    return F.transform(keyed, lambda x: F.struct(x["doc_id"].alias("doc_id"), x["tf"].alias("tf")))


def inverted_index(postings: DataFrame) -> DataFrame:
    """One row per term with its whole posting list, most frequent document first.

    A list is one value, so the longest list must fit in one task's memory; for
    large corpora prefer :func:`posting_chunks`, which bounds every row.
    """
    return postings.groupBy("term").agg(_ordered_postings(postings).alias("postings"))


def posting_positions(postings: DataFrame, pos_col: str = "pos") -> DataFrame:
    """Add each posting's 1-based place in its term's list (tf descending, doc_id ascending).

    Uses the distributed ranking, so a term held by most documents is spread
    over many tasks instead of sorted in one.
    """
    return rank_within(postings, ["term"], [F.desc("tf"), F.asc("doc_id")], pos_col)


def posting_chunks(postings: DataFrame, max_postings: int = 1000) -> DataFrame:
    """Cut each term's ordered list into consecutive chunks of at most ``max_postings``.

    Returns ``(term, chunk, postings)`` with 0-based chunk numbers; every chunk
    but a term's last holds exactly ``max_postings`` entries.
    """
    if max_postings < 1:
        raise ValueError("max_postings must be at least 1")
    placed = posting_positions(postings).withColumn(
        "chunk", F.floor((F.col("pos") - 1) / F.lit(max_postings)).cast("bigint")
    )
    return placed.groupBy("term", "chunk").agg(_ordered_postings(placed).alias("postings"))


def text_line(term: Column | str, plist: Column | str) -> Column:
    """The stored text form of one list: term, TAB, then ``doc_id SPACE tf SPACE`` per posting."""
    term_c = F.col(term) if isinstance(term, str) else term
    list_c = F.col(plist) if isinstance(plist, str) else plist
    body = F.array_join(
        F.transform(list_c, lambda x: F.concat(x["doc_id"], F.lit(" "), x["tf"].cast("string"), F.lit(" "))),
        "",
    )
    return F.concat(term_c, F.lit("\t"), body)


def writable(postings: DataFrame) -> DataFrame:
    """Postings whose doc_id the text format can hold (no space, tab, CR or LF)."""
    return postings.where(~tx.unwritable_doc_id("doc_id"))


def rejected_doc_ids(postings: DataFrame) -> DataFrame:
    """Distinct doc_ids the text format cannot hold."""
    return postings.where(tx.unwritable_doc_id("doc_id")).select("doc_id").distinct()


def text_lines(postings: DataFrame) -> DataFrame:
    """``(term, line)``: one stored-format line per term, over writable documents only."""
    return inverted_index(writable(postings)).select("term", text_line("term", "postings").alias("line"))


def text_lines_chunked(postings: DataFrame, max_postings: int = 1000) -> DataFrame:
    """``(term, chunk, line)``: the stored format with lists cut into bounded chunks."""
    return posting_chunks(writable(postings), max_postings).select(
        "term", "chunk", text_line("term", "postings").alias("line")
    )


def vocabulary(postings: DataFrame) -> DataFrame:
    """Distinct terms with ``pos`` = 1 + number of terms before it in byte order."""
    terms = postings.select("term").distinct()
    return rank_within(terms, [], [F.asc("term")], "pos")


def list_lengths(postings: DataFrame) -> DataFrame:
    """Per term: ``n_docs`` holding it and ``total`` occurrences."""
    return postings.groupBy("term").agg(
        F.count(F.lit(1)).alias("n_docs"), F.sum("tf").cast("bigint").alias("total")
    )
