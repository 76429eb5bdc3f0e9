"""Jobs on an index that an earlier run stored, opened by its path alone.

``index_text_folder`` stores the index of a folder of text files.  Any later process can
search it or ask for word statistics without the texts, while another
run stores it again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from foliodex.functions import text as tx
from foliodex.operators import postings as px
from foliodex.operators import search as sx
from foliodex.operators import stats
from foliodex.plans import index_jobs
from foliodex.plans.corpora import FILE_POSTINGS_CTE, with_ctes
from foliodex.plans.search_jobs import DEFAULT_QUERY, RANKED_SEARCH_ASCII_SQL
from foliodex.session import scratch_path
from foliodex.sources import folders, store


def index_text_folder(spark: SparkSession, folder: str, index: str) -> DataFrame:
    """Store the ascii index of every file under ``folder`` at ``index``, in place of an earlier one.

    A document is a file name; files of one name in different subfolders are one document.
    """
    store.save_postings(px.build(folders.read_lines(spark, folder), "ascii"), index)
    return store.load(spark, index)


def search_index(spark: SparkSession, index: str, q: str | Sequence[str]) -> DataFrame:
    """Ranked ``(rank, doc_id, score)`` for a query, read from the index stored at ``index``."""
    return sx.search(store.load(spark, index), q)


def missing_from_index(spark: SparkSession, index: str, q: str | Sequence[str]) -> DataFrame:
    """``(term, n)``: the words of a query that the stored index lacks."""
    return sx.missing_terms(store.load(spark, index), q)


def word_statistics(spark: SparkSession, index: str, words: str | Sequence[str]) -> DataFrame:
    """``(term, doc_id, tf, document_pct, total, corpus_pct)`` of some words in a stored index."""
    return stats.word_statistics(store.load(spark, index), tx.word_list(words))


def search_stored_index(
    spark: SparkSession, sf_dir: str, q: str | Sequence[str] = DEFAULT_QUERY, index: str | None = None
) -> DataFrame:
    """Rank documents for a query from the stored line index at ``index``.

    Without ``index`` the line folder is indexed and stored first.
    """
    if index is None:
        index = scratch_path(spark, "line_index")
        index_jobs.build_line_index(spark, sf_dir, index)
    return search_index(spark, index, q)


SEARCH_STORED_INDEX_SQL = RANKED_SEARCH_ASCII_SQL


def stored_index_statistics(
    spark: SparkSession, sf_dir: str, words: str | tuple[str, ...] = ("the", "der"), index: str | None = None
) -> DataFrame:
    """Counts and percentages of some words from the stored file index at ``index``.

    Without ``index`` the whole-file folder is indexed and stored first.
    """
    if index is None:
        index = scratch_path(spark, "file_index")
        index_jobs.build_file_index(spark, sf_dir, index)
    return word_statistics(spark, index, words)


STORED_INDEX_STATISTICS_SQL = with_ctes(
    FILE_POSTINGS_CTE,
    body="""SELECT term, doc_id, tf, tf::DOUBLE / (sum(tf) OVER (PARTITION BY doc_id))::DOUBLE * 100 AS document_pct,
       (sum(tf) OVER (PARTITION BY term))::BIGINT AS total,
       (sum(tf) OVER (PARTITION BY term))::DOUBLE / (SELECT sum(tf) FROM fp)::DOUBLE * 100 AS corpus_pct
FROM fp QUALIFY term IN ('the', 'der')""",
)
