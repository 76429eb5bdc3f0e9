"""Corpus to pieces, pieces to terms.

A corpus is any DataFrame with ``doc_id`` and ``text``; it may hold one row per
file or one row per line.  These functions explode it into one row per piece
and attach the profile's term.  Nothing leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foliodex.functions import text as tx


def pieces(corpus: DataFrame, profile: str = "ascii") -> DataFrame:
    """One row ``(doc_id, piece)`` per raw piece of each text, verbatim.

    ``ascii`` and ``mixed`` split at runs of white space; ``letters`` at single
    spaces.  Null texts give no rows.
    """
    return corpus.select("doc_id", F.explode(tx.pieces_for(profile, "text")).alias("piece"))


def normalize(piece_rows: DataFrame, profile: str = "ascii") -> DataFrame:
    """Add ``term``: the piece lowercased and stripped to the profile's letters."""
    return piece_rows.withColumn("term", tx.term_for(profile, "piece"))


def tokens(corpus: DataFrame, profile: str = "ascii", keep_empty: bool = True) -> DataFrame:
    """One row ``(doc_id, term)`` per token; ``keep_empty=False`` drops the empty term."""
    out = corpus.select("doc_id", F.explode(tx.pieces_for(profile, "text")).alias("piece")).select(
        "doc_id", tx.term_for(profile, "piece").alias("term")
    )
    return out if keep_empty else out.where(F.col("term") != "")
