"""Search jobs: keyword lookups and bag-of-words ranking over the three indexes.

``ranked_search_ascii`` (line index, ascii profile) is the flagship query.
The ``*_SQL`` constants state each job's result in DuckDB SQL for the default
parameters; the tests compare the two.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from foliodex.functions import text as tx
from foliodex.operators import search as sx
from foliodex.plans import corpora as cx
from foliodex.plans.corpora import FILE_POSTINGS_CTE, LINE_POSTINGS_CTE, STORED_INDEX_CTE, with_ctes
from foliodex.session import scratch_path
from foliodex.sources import store

DEFAULT_QUERY = "the der la the zzzmissing"

_QUERY_CTE = "q(term) AS (VALUES ('the'), ('der'), ('la'), ('the'), ('zzzmissing'))"


def _ranked_sql(postings: str) -> str:
    return f"""SELECT (row_number() OVER (ORDER BY score DESC, doc_id))::BIGINT AS rank, doc_id, score
FROM (SELECT doc_id, sum(tf)::BIGINT AS score FROM {postings} JOIN q USING (term) GROUP BY doc_id)"""


def _keyword_sql(postings: str, word: str = "the") -> str:
    return f"""SELECT (row_number() OVER (ORDER BY tf DESC, doc_id))::BIGINT AS rank, doc_id, tf::BIGINT AS score
FROM {postings} WHERE term = '{word}'"""


def ranked_search_ascii(spark: SparkSession, sf_dir: str, q: str | Sequence[str] = DEFAULT_QUERY) -> DataFrame:
    """Rank documents of the line index by summed counts of the query's words."""
    return sx.search(cx.line_postings(spark, sf_dir, words=q), q)


RANKED_SEARCH_ASCII_SQL = with_ctes(LINE_POSTINGS_CTE, _QUERY_CTE, body=_ranked_sql("lp"))


def ranked_search_letters(spark: SparkSession, sf_dir: str, q: str | Sequence[str] = DEFAULT_QUERY) -> DataFrame:
    """Rank documents of the file index (letters profile) by summed counts."""
    return sx.search(cx.file_postings(spark, sf_dir, words=q), q)


RANKED_SEARCH_LETTERS_SQL = with_ctes(FILE_POSTINGS_CTE, _QUERY_CTE, body=_ranked_sql("fp"))


def ranked_search_by_path(
    spark: SparkSession, sf_dir: str, q: str | Sequence[str] = DEFAULT_QUERY
) -> DataFrame:
    """Rank the line corpus's files, each named by its full path, by summed counts.

    Same-named files on different shelves rank separately here, unlike in the
    base-name index.
    """
    return sx.search(cx.line_postings(spark, sf_dir, id_by="path", words=q), q)


RANKED_SEARCH_BY_PATH_SQL = with_ctes(
    LINE_POSTINGS_CTE.replace("regexp_replace(path, '^.*/', '') AS doc_id", "path AS doc_id"),
    _QUERY_CTE,
    body=_ranked_sql("lp"),
)


def score_documents(spark: SparkSession, sf_dir: str, q: str | Sequence[str] = DEFAULT_QUERY) -> DataFrame:
    """Unranked ``(doc_id, score)``: summed counts of the query's words per document of the line index."""
    return sx.scores(cx.line_postings(spark, sf_dir, words=q), q)


SCORE_DOCUMENTS_SQL = with_ctes(
    LINE_POSTINGS_CTE,
    _QUERY_CTE,
    body="SELECT doc_id, sum(tf)::BIGINT AS score FROM lp JOIN q USING (term) GROUP BY doc_id",
)


def filter_nonzero_score(spark: SparkSession, sf_dir: str, q: str | Sequence[str] = "der") -> DataFrame:
    """Per document of the file index, the summed counts of the query's words, zero sums left out."""
    return sx.nonzero_scores(cx.file_postings(spark, sf_dir, words=q), q)


FILTER_NONZERO_SCORE_SQL = with_ctes(
    FILE_POSTINGS_CTE,
    body="""SELECT doc_id, sum(CASE WHEN term = 'der' THEN tf ELSE 0 END)::BIGINT AS score
FROM fp GROUP BY doc_id HAVING sum(CASE WHEN term = 'der' THEN tf ELSE 0 END) <> 0""",
)


def union_hits(spark: SparkSession, sf_dir: str, words: str | tuple[str, ...] = ("the", "of")) -> DataFrame:
    """The file index's postings of each word in turn, duplicates kept, as a search adds them up."""
    return sx.union_hits(cx.file_postings(spark, sf_dir, words=words), tx.word_list(words))


UNION_HITS_SQL = with_ctes(
    FILE_POSTINGS_CTE,
    body="SELECT term, doc_id, tf FROM fp WHERE term = 'the' UNION ALL SELECT term, doc_id, tf FROM fp WHERE term = 'of'",
)


def phrase_search(spark: SparkSession, sf_dir: str, q: str | Sequence[str] = DEFAULT_QUERY) -> DataFrame:
    """Rank documents of the stored text index for a bag of words."""
    return sx.search(cx.stored_index(spark, sf_dir), q)


PHRASE_SEARCH_SQL = with_ctes(STORED_INDEX_CTE, _QUERY_CTE, body=_ranked_sql("sp"))


def keyword_search(spark: SparkSession, sf_dir: str, w: str = "the") -> DataFrame:
    """Documents of the line index holding ``w``, most frequent first."""
    return sx.keyword_search(cx.line_postings(spark, sf_dir, words=[w]), w)


KEYWORD_SEARCH_SQL = with_ctes(LINE_POSTINGS_CTE, body=_keyword_sql("lp"))


def keyword_lookup(spark: SparkSession, sf_dir: str, w: str = "the") -> DataFrame:
    """Documents of the stored text index holding the first word of ``w``, most frequent first."""
    words = sx.split_query(w)
    postings = cx.stored_index(spark, sf_dir)
    if not words:
        return spark.createDataFrame([], sx.RANKED_SCHEMA)
    return sx.keyword_search(postings, words[0])


KEYWORD_LOOKUP_SQL = with_ctes(STORED_INDEX_CTE, body=_keyword_sql("sp"))


def search_normalized(spark: SparkSession, sf_dir: str, q: str = "The DER, la the zzzmissing") -> DataFrame:
    """Ranked line-index search with the query normalized like the text (ascii)."""
    return sx.search(cx.line_postings(spark, sf_dir, words=sx.normalize_words(sx.split_query(q))), q, normalize=True)


SEARCH_NORMALIZED_SQL = RANKED_SEARCH_ASCII_SQL


def search_top_k(
    spark: SparkSession, sf_dir: str, q: str | Sequence[str] = DEFAULT_QUERY, k: int = 10
) -> DataFrame:
    """The ``k`` best documents of a ranked line-index search."""
    return sx.top_k(cx.line_postings(spark, sf_dir, words=q), q, k)


SEARCH_TOP_K_SQL = with_ctes(
    LINE_POSTINGS_CTE, _QUERY_CTE, body=f"SELECT * FROM ({_ranked_sql('lp')}) WHERE rank <= 10"
)


def missing_query_terms(
    spark: SparkSession, sf_dir: str, q: str | Sequence[str] = "the der la the zzzmissing Dog"
) -> DataFrame:
    """Query words the stored text index does not hold, with their counts in the query."""
    return sx.missing_terms(cx.stored_index(spark, sf_dir), q)


MISSING_QUERY_TERMS_SQL = with_ctes(
    STORED_INDEX_CTE,
    "q(term) AS (VALUES ('the'), ('der'), ('la'), ('the'), ('zzzmissing'), ('Dog'))",
    body="SELECT term, count(*)::BIGINT AS n FROM q WHERE term NOT IN (SELECT term FROM sp) GROUP BY term",
)


def match_query_terms(spark: SparkSession, sf_dir: str, q: str | Sequence[str] = DEFAULT_QUERY) -> DataFrame:
    """The postings of every query word of the line index, repeats included, by word position."""
    return sx.match_terms(cx.line_postings(spark, sf_dir, words=q), q)


MATCH_QUERY_TERMS_SQL = with_ctes(
    LINE_POSTINGS_CTE,
    "q(position, term) AS (VALUES (0, 'the'), (1, 'der'), (2, 'la'), (3, 'the'), (4, 'zzzmissing'))",
    body="SELECT position::BIGINT AS position, term, doc_id, tf FROM lp JOIN q USING (term)",
)


def results_report(
    spark: SparkSession, sf_dir: str, q: str | Sequence[str] = DEFAULT_QUERY, out: str | None = None
) -> DataFrame:
    """Ranked line-index results as ``doc -> score`` lines, written as text in rank order."""
    lines = sx.report_lines(sx.search(cx.line_postings(spark, sf_dir, words=q), q))
    folder = out or scratch_path(spark, "report")
    table = store.load(spark, store.save(lines, f"{folder}-table"))
    store.save_text(table, folder, in_order_of=["rank"])
    return table


RESULTS_REPORT_SQL = with_ctes(
    LINE_POSTINGS_CTE,
    _QUERY_CTE,
    body=f"SELECT rank, concat(doc_id, ' -> ', score) AS line FROM ({_ranked_sql('lp')})",
)
