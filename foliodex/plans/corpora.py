"""The service's corpora and indexes, as every job derives them from the tables.

* Line corpus: ``shelf_lines`` with copies dropped; a document is the base name
  of the file path, so same-named files on different shelves are one document.
* File corpus: ``shelf_files`` with copies dropped, one row per listed file.
* Line postings: ``ascii`` profile over the line corpus.
* File postings: ``letters`` profile over the file corpus.
* Stored text index: postings imported from ``index_part_lines``.
* Catalogue: distinct base names of every ``shelf_files`` row, numbered.

Dropping copies shuffles the text once by its copy key, which also spreads one
huge file's lines over many tasks before they are tokenized.  Searches know their
words, so they drop copies of hits instead and shuffle no text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foliodex.functions import text as tx
from foliodex.operators import catalog as cat
from foliodex.operators import postings as px
from foliodex.operators.search import split_query
from foliodex.sources import tables
from foliodex.sources import text_index


def line_corpus(spark: SparkSession, sf_dir: str, id_by: str = "name") -> DataFrame:
    lines = tables.read_distinct(spark, sf_dir, "shelf_lines", ["text"])
    doc = tx.base_name("path") if id_by == "name" else F.col("path")
    return lines.select(doc.alias("doc_id"), "text")


def file_corpus(spark: SparkSession, sf_dir: str) -> DataFrame:
    files = tables.read_distinct(spark, sf_dir, "shelf_files", ["path", "text"])
    return files.select(tx.base_name("path").alias("doc_id"), "text")


def line_postings(
    spark: SparkSession, sf_dir: str, id_by: str = "name", words: str | Sequence[str] | None = None
) -> DataFrame:
    """Postings of the line corpus, of all terms or only of some ``words``."""
    if words is None:
        return px.build(line_corpus(spark, sf_dir, id_by), "ascii")
    doc = tx.base_name("path") if id_by == "name" else F.col("path")
    return _postings_of(tables.read_table(spark, sf_dir, "shelf_lines"), ["path", "byte_offset"], doc, "ascii", words)


def file_postings(
    spark: SparkSession, sf_dir: str, profile: str = "letters", words: str | Sequence[str] | None = None
) -> DataFrame:
    """Postings of the file corpus, of all terms or only of some ``words``."""
    if words is None:
        return px.build(file_corpus(spark, sf_dir), profile)
    files = tables.read_table(spark, sf_dir, "shelf_files")
    return _postings_of(files, ["path", "file_id"], tx.base_name("path"), profile, words)


def _postings_of(rows: DataFrame, key: list[str], doc: Column, profile: str, words: str | Sequence[str]) -> DataFrame:
    """Postings of some words, with copies dropped after the words are found.

    Copies of a row have their words at the same places.  So only the places
    of hits are shuffled, never a text.
    """
    pieces = rows.select(*key, F.posexplode(tx.pieces_for(profile, "text")).alias("place", "piece"))
    found = pieces.select(*key, "place", tx.term_for(profile, "piece").alias("term"))
    wanted = sorted(set(split_query(words)))
    return px.from_tokens(found.where(F.col("term").isin(wanted)).distinct().select(doc.alias("doc_id"), "term"))


def index_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    return tables.read_distinct(spark, sf_dir, "index_part_lines")


def stored_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Postings of the stored text index, over all of its part files."""
    return text_index.import_postings(index_lines(spark, sf_dir))


def file_catalog(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Catalogue of every listed file's base name, whatever its text."""
    names = tables.read_table(spark, sf_dir, "shelf_files").select(tx.base_name("path").alias("doc_id"))
    return cat.catalog(names)


def requests(spark: SparkSession, sf_dir: str) -> DataFrame:
    return tables.read_distinct(spark, sf_dir, "search_requests")


# DuckDB building blocks for the SQL that states each job's result, over the tables as views.
LINE_POSTINGS_CTE = r"""
lines AS (SELECT DISTINCT path, byte_offset, text FROM shelf_lines),
line_pieces AS (
  SELECT regexp_replace(path, '^.*/', '') AS doc_id,
         unnest(regexp_extract_all(text, '[^ \t\n\r\f]+')) AS piece
  FROM lines),
lp AS (
  SELECT regexp_replace(lower(piece), '[^a-z]', '', 'g') AS term, doc_id, count(*)::BIGINT AS tf
  FROM line_pieces GROUP BY ALL)"""

FILE_POSTINGS_CTE = r"""
files AS (SELECT DISTINCT file_id, path, text FROM shelf_files),
file_pieces AS (
  SELECT regexp_replace(path, '^.*/', '') AS doc_id,
         unnest(CASE WHEN text = '' THEN [''] WHEN rtrim(text, ' ') = '' THEN []::VARCHAR[]
                     ELSE string_split(rtrim(text, ' '), ' ') END) AS piece
  FROM files WHERE text IS NOT NULL),
fp AS (
  SELECT regexp_replace(lower(piece), '[^\p{L}]|[\x{10000}-\x{10FFFF}]', '', 'g') AS term, doc_id,
         count(*)::BIGINT AS tf
  FROM file_pieces GROUP BY ALL)"""

CATALOG_CTE = r"""
catalog AS (
  SELECT (row_number() OVER (ORDER BY doc_id) - 1)::BIGINT AS ordinal, doc_id
  FROM (SELECT DISTINCT regexp_replace(path, '^.*/', '') AS doc_id FROM shelf_files))"""

STORED_INDEX_CTE = r"""
ipl AS (SELECT DISTINCT part_file, line_no, value FROM index_part_lines),
ipl_f AS (SELECT part_file, line_no, value,
                 string_split(rtrim(replace(value, chr(9), ' '), ' '), ' ') AS f FROM ipl),
ipl_p AS (
  SELECT part_file, line_no, value, f[1] AS term, len(f) - 1 AS n_rest,
         list_transform(range(0, (len(f) - 1) // 2), lambda k: {'doc_id': f[2 * k + 2], 'cnt': f[2 * k + 3]}) AS pairs
  FROM ipl_f),
ipl_r AS (
  SELECT *, CASE WHEN n_rest % 2 = 1 THEN 'odd_pieces'
                 WHEN NOT list_bool_and(list_transform(pairs, lambda p: regexp_full_match(p.cnt, '[+-]?[0-9]+')
                          AND TRY_CAST(p.cnt AS BIGINT) BETWEEN -2147483648 AND 2147483647)) THEN 'bad_count'
            END AS reason
  FROM ipl_p),
sp AS (
  SELECT term, pr.doc_id AS doc_id, sum(TRY_CAST(pr.cnt AS BIGINT))::BIGINT AS tf
  FROM (SELECT term, unnest(pairs) AS pr FROM ipl_r WHERE reason IS NULL AND n_rest >= 2)
  GROUP BY ALL)"""

REQUESTS_CTE = r"""
req AS (SELECT DISTINCT * FROM search_requests),
reqw AS (SELECT *, regexp_extract_all(coalesce(query, ''), '[^ \t\n\x0B\f\r]+') AS words FROM req)"""


def with_ctes(*ctes: str, body: str) -> str:
    return "WITH " + ",".join(ctes) + "\n" + body
