"""Jobs that build, store, convert and describe the indexes.

Each job is a function of ``(spark, sf_dir)`` plus keyword parameters, reads
the service's tables from ``sf_dir`` and returns a DataFrame.  Jobs that store
something write under the application's scratch root (or a path the caller
names) and return what they wrote, read back, so the caller sees the stored
copy and nothing is computed twice.  The ``*_SQL`` constants state each job's
result in DuckDB SQL over the same tables; the tests compare the two.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foliodex.functions import text as tx
from foliodex.operators import catalog as cat
from foliodex.operators import changes
from foliodex.operators import postings as px
from foliodex.operators import stats
from foliodex.operators import tokenize
from foliodex.plans import corpora as cx
from foliodex.plans.corpora import (
    CATALOG_CTE,
    FILE_POSTINGS_CTE,
    LINE_POSTINGS_CTE,
    STORED_INDEX_CTE,
    with_ctes,
)
from foliodex.session import scratch_path
from foliodex.sources import store, tables, versions
from foliodex.sources import text_index as tix


# Tasks that count the words of texts, for each task that reads them.
TEXT_TASKS = 8


def _out(spark: SparkSession, out: str | None, name: str) -> str:
    return out or scratch_path(spark, name)


# --- building and storing -------------------------------------------------------------


def build_line_index(spark: SparkSession, sf_dir: str, out: str | None = None) -> DataFrame:
    """Index the line folder (ascii profile) and store the postings table."""
    path = store.save_postings(cx.line_postings(spark, sf_dir), _out(spark, out, "line_index"))
    return store.load(spark, path)


BUILD_LINE_INDEX_SQL = with_ctes(LINE_POSTINGS_CTE, body="SELECT term, doc_id, tf FROM lp")


def build_line_index_by_path(spark: SparkSession, sf_dir: str, out: str | None = None) -> DataFrame:
    """Index the line folder with each file's full path as its document."""
    postings = cx.line_postings(spark, sf_dir, id_by="path")
    path = store.save_postings(postings, _out(spark, out, "line_index_by_path"))
    return store.load(spark, path)


BUILD_LINE_INDEX_BY_PATH_SQL = with_ctes(
    LINE_POSTINGS_CTE.replace("regexp_replace(path, '^.*/', '') AS doc_id", "path AS doc_id"),
    body="SELECT term, doc_id, tf FROM lp",
)


def build_file_index(spark: SparkSession, sf_dir: str, out: str | None = None) -> DataFrame:
    """Index the whole-file folder (letters profile) and store the postings table."""
    path = store.save_postings(cx.file_postings(spark, sf_dir), _out(spark, out, "file_index"))
    return store.load(spark, path)


BUILD_FILE_INDEX_SQL = with_ctes(FILE_POSTINGS_CTE, body="SELECT term, doc_id, tf FROM fp")


def persist_file_index(
    spark: SparkSession, sf_dir: str, terms: str | tuple[str, ...] = ("the", "der"), out: str | None = None
) -> DataFrame:
    """Look terms up in the file index stored at ``out``; only the first run there builds it."""
    path = _out(spark, out, "file_index")
    if not versions.writes(spark, path):
        store.save_postings(cx.file_postings(spark, sf_dir), path)
    return store.load(spark, path).where(F.col("term").isin(tx.word_list(terms)))


PERSIST_FILE_INDEX_SQL = with_ctes(FILE_POSTINGS_CTE, body="SELECT term, doc_id, tf FROM fp WHERE term IN ('the', 'der')")


def merge_indexes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge the line index and the file index, adding counts of shared keys."""
    return px.merge(cx.line_postings(spark, sf_dir), cx.file_postings(spark, sf_dir))


MERGE_INDEXES_SQL = with_ctes(
    LINE_POSTINGS_CTE,
    FILE_POSTINGS_CTE,
    body="SELECT term, doc_id, sum(tf)::BIGINT AS tf FROM (SELECT * FROM lp UNION ALL SELECT * FROM fp) GROUP BY ALL",
)


# --- the text format ------------------------------------------------------------------


def export_text_index(spark: SparkSession, sf_dir: str, out: str | None = None) -> DataFrame:
    """Write the line index in the stored text format; unwritable doc_ids go to a side folder.

    Returns ``(term, line)`` read back from the written folder.
    """
    postings = cx.line_postings(spark, sf_dir).persist()
    try:
        folder = _out(spark, out, "text_index")
        store.save_text(px.text_lines(postings), folder)
        store.save(px.rejected_doc_ids(postings), f"{folder}-rejected")
    finally:
        postings.unpersist()
    return spark.read.text(folder).select(F.substring_index("value", "\t", 1).alias("term"), F.col("value").alias("line"))


EXPORT_TEXT_INDEX_SQL = with_ctes(
    LINE_POSTINGS_CTE,
    body="""SELECT term, concat(term, chr(9), string_agg(concat(doc_id, ' ', tf, ' '), '' ORDER BY tf DESC, doc_id)) AS line
FROM lp WHERE NOT regexp_matches(doc_id, '[ \\t\\r\\n]') GROUP BY term""",
)


def export_text_index_chunked(
    spark: SparkSession, sf_dir: str, max_postings: int = 1000, out: str | None = None
) -> DataFrame:
    """Write the stored text format with each posting list cut into chunks of ``max_postings``.

    Unwritable doc_ids go to a side folder.
    """
    folder = _out(spark, out, "text_index_chunked")
    postings = cx.line_postings(spark, sf_dir).persist()
    try:
        table = store.save(px.text_lines_chunked(postings, max_postings), f"{folder}-table")
        store.save(px.rejected_doc_ids(postings), f"{folder}-rejected")
    finally:
        postings.unpersist()
    lines = store.load(spark, table)
    store.save_text(lines, folder)
    return lines


EXPORT_TEXT_INDEX_CHUNKED_SQL = with_ctes(
    LINE_POSTINGS_CTE,
    body="""SELECT term, chunk, concat(term, chr(9), string_agg(concat(doc_id, ' ', tf, ' '), '' ORDER BY tf DESC, doc_id)) AS line
FROM (SELECT *, ((row_number() OVER (PARTITION BY term ORDER BY tf DESC, doc_id) - 1) // 1000)::BIGINT AS chunk
      FROM lp WHERE NOT regexp_matches(doc_id, '[ \\t\\r\\n]'))
GROUP BY term, chunk""",
)


def text_index_round_trip(
    spark: SparkSession, sf_dir: str, max_postings: int = 1000, out: str | None = None
) -> DataFrame:
    """Write the line index as chunked text files, read the folder back and import it.

    The result equals the line postings of every writable document; any
    difference points at a writer or reader fault.
    """
    folder = _out(spark, out, "text_index_round_trip")
    store.save_text(px.text_lines_chunked(cx.line_postings(spark, sf_dir), max_postings), folder)
    return tix.import_postings(tix.read_folder(spark, folder))


TEXT_INDEX_ROUND_TRIP_SQL = with_ctes(
    LINE_POSTINGS_CTE, body="SELECT term, doc_id, tf FROM lp WHERE NOT regexp_matches(doc_id, '[ \\t\\r\\n]')"
)


def import_text_index(spark: SparkSession, sf_dir: str, out: str | None = None) -> DataFrame:
    """Load the stored text index from all part files; quarantine malformed lines; store the postings."""
    lines = cx.index_lines(spark, sf_dir)
    folder = _out(spark, out, "imported_index")
    store.save(tix.quarantine(lines), f"{folder}-quarantine")
    path = store.save_postings(tix.import_postings(lines), folder)
    return store.load(spark, path)


IMPORT_TEXT_INDEX_SQL = with_ctes(STORED_INDEX_CTE, body="SELECT term, doc_id, tf FROM sp")


def compact_text_index(spark: SparkSession, sf_dir: str, out: str | None = None) -> DataFrame:
    """Rewrite the stored text index as one line per term, in byte order of the terms.

    Malformed lines go to the table ``<out>-quarantine``.  Postings whose term or
    document holds a line break cannot be written and go to ``<out>-rejected``.
    """
    lines = cx.index_lines(spark, sf_dir)
    folder = _out(spark, out, "compact_index")
    store.save(tix.quarantine(lines), f"{folder}-quarantine")
    postings = store.load(spark, store.save_postings(tix.import_postings(lines), f"{folder}-postings"))
    broken = F.col("term").rlike(r"[\r\n]") | tx.unwritable_doc_id("doc_id")
    store.save(postings.where(broken), f"{folder}-rejected")
    table = store.load(spark, store.save(px.text_lines(postings.where(~broken)), f"{folder}-table"))
    store.save_text(table, folder, in_order_of=["term"])
    return table


COMPACT_TEXT_INDEX_SQL = with_ctes(
    STORED_INDEX_CTE,
    body="""SELECT term, concat(term, chr(9), string_agg(concat(doc_id, ' ', tf, ' '), '' ORDER BY tf DESC, doc_id)) AS line
FROM sp WHERE NOT regexp_matches(concat(term, doc_id), '[\\r\\n]') GROUP BY term""",
)


def index_line_quarantine(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The malformed lines of the stored text index, with the reason each is rejected."""
    return tix.quarantine(cx.index_lines(spark, sf_dir))


INDEX_LINE_QUARANTINE_SQL = with_ctes(
    STORED_INDEX_CTE, body="SELECT part_file, line_no, value, reason FROM ipl_r WHERE reason IS NOT NULL"
)


def postings_dump(spark: SparkSession, sf_dir: str, out: str | None = None) -> DataFrame:
    """Every (term, document, count) of the file index, with a printable line, written as text."""
    rows = cx.file_postings(spark, sf_dir).select(
        "term",
        "doc_id",
        "tf",
        F.concat(F.col("term"), F.lit(" -> "), F.col("doc_id"), F.lit(": "), F.col("tf").cast("string")).alias("line"),
    )
    folder = _out(spark, out, "postings_dump")
    table = store.load(spark, store.save(rows, f"{folder}-table"))
    store.save_text(table, folder)
    return table


POSTINGS_DUMP_SQL = with_ctes(
    FILE_POSTINGS_CTE, body="SELECT term, doc_id, tf, concat(term, ' -> ', doc_id, ': ', tf) AS line FROM fp"
)


# --- change feed ----------------------------------------------------------------------


def _state(spark: SparkSession, sf_dir: str) -> DataFrame:
    return changes.current_state(
        tables.read_distinct(spark, sf_dir, "shelf_files"), tables.read_distinct(spark, sf_dir, "file_events")
    )


def current_shelf_state(spark: SparkSession, sf_dir: str, out: str | None = None) -> DataFrame:
    """The folder as it stands after the change feed, stored as a table."""
    path = store.save(_state(spark, sf_dir), _out(spark, out, "shelf_state"))
    return store.load(spark, path)


_STATE_CTE = r"""
lf AS (SELECT path, arg_max({'text': text, 'at': modified_at}, (modified_at, file_id)) AS f
       FROM (SELECT DISTINCT * FROM shelf_files) GROUP BY path),
le AS (SELECT path, arg_max({'action': action, 'text': text, 'at': event_time}, (event_time, event_id)) AS e
       FROM (SELECT DISTINCT * FROM file_events) GROUP BY path),
st AS (
  SELECT coalesce(le.path, lf.path) AS path,
         regexp_replace(coalesce(le.path, lf.path), '^.*/', '') AS doc_id,
         CASE WHEN le.path IS NOT NULL THEN le.e.text ELSE lf.f.text END AS text,
         CASE WHEN le.path IS NOT NULL THEN le.e.at ELSE lf.f.at END AS changed_at
  FROM lf FULL OUTER JOIN le ON lf.path = le.path
  WHERE le.path IS NULL OR le.e.action <> 'delete')"""

CURRENT_SHELF_STATE_SQL = with_ctes(_STATE_CTE, body="SELECT path, doc_id, text, changed_at FROM st")


def apply_file_events(spark: SparkSession, sf_dir: str, out: str | None = None, index: str | None = None) -> DataFrame:
    """The file index of the folder after the change feed, stored as a table.

    With the path of a stored ``index`` of the listing, only documents that the
    feed touches are read again.
    """
    if index is None:
        postings = px.build(_state(spark, sf_dir).select("doc_id", "text"), "letters")
    else:
        postings = px.apply_difference(store.load(spark, index), diff_index_versions(spark, sf_dir))
    path = store.save_postings(postings, _out(spark, out, "file_index_applied"))
    return store.load(spark, path)


APPLY_FILE_EVENTS_SQL = with_ctes(
    _STATE_CTE,
    FILE_POSTINGS_CTE.replace(
        "files AS (SELECT DISTINCT file_id, path, text FROM shelf_files)", "files AS (SELECT path, text FROM st)"
    ),
    body="SELECT term, doc_id, tf FROM fp",
)


def diff_index_versions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every posting of the file index that the change feed adds, removes or counts anew.

    Only documents that the feed names are read, and those of a path that the
    listing has more than once, of which the state after the feed keeps one.
    Texts are dealt by path over as many tasks as their size asks for, since a task
    holds all words of its texts at once.
    """
    files = tables.read_distinct(spark, sf_dir, "shelf_files")
    events = tables.read_distinct(spark, sf_dir, "file_events")
    tasks = TEXT_TASKS * sum(tables.read_table(spark, sf_dir, name).rdd.getNumPartitions() for name in ("shelf_files", "file_events"))
    relisted = files.groupBy("path").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    touched = events.select("path").union(relisted.select("path")).select(tx.base_name("path").alias("doc_id")).distinct()

    def of_touched(df: DataFrame) -> DataFrame:
        return df.withColumn("doc_id", tx.base_name("path")).join(touched, "doc_id", "left_semi").repartition(tasks, "path")

    before, feed = of_touched(files), of_touched(events).drop("doc_id")
    after = changes.current_state(before.drop("doc_id"), feed)
    return px.difference(*(px.build(df.select("doc_id", "text"), "letters") for df in (before, after)))


DIFF_INDEX_VERSIONS_SQL = with_ctes(
    FILE_POSTINGS_CTE,
    _STATE_CTE,
    re.sub(
        r"\b(files|file_pieces|fp)\b",
        r"new_\1",
        FILE_POSTINGS_CTE.replace(
            "files AS (SELECT DISTINCT file_id, path, text FROM shelf_files)", "files AS (SELECT path, text FROM st)"
        ),
    ),
    body="""SELECT term, doc_id, coalesce(o.tf, 0)::BIGINT AS tf_before, coalesce(n.tf, 0)::BIGINT AS tf_after,
       CASE WHEN o.tf IS NULL THEN 'added' WHEN n.tf IS NULL THEN 'removed' ELSE 'changed' END AS change
FROM fp o FULL OUTER JOIN new_fp n USING (term, doc_id) WHERE o.tf IS DISTINCT FROM n.tf""",
)


# --- describing the indexes -----------------------------------------------------------


def inverted_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each term of the line index with its whole posting list, most frequent first."""
    return px.inverted_index(cx.line_postings(spark, sf_dir))


INVERTED_INDEX_SQL = with_ctes(
    LINE_POSTINGS_CTE,
    body="SELECT term, list({'doc_id': doc_id, 'tf': tf} ORDER BY tf DESC, doc_id) AS postings FROM lp GROUP BY term",
)


def sort_posting_lists(spark: SparkSession, sf_dir: str, terms: str | tuple[str, ...] = ("the", "der")) -> DataFrame:
    """Each posting of the given terms with its 1-based place in its term's list (tf descending, doc_id)."""
    postings = cx.line_postings(spark, sf_dir).where(F.col("term").isin(tx.word_list(terms)))
    return px.posting_positions(postings).select("term", "doc_id", "tf", "pos")


SORT_POSTING_LISTS_SQL = with_ctes(
    LINE_POSTINGS_CTE,
    body="""SELECT term, doc_id, tf, (row_number() OVER (PARTITION BY term ORDER BY tf DESC, doc_id))::BIGINT AS pos
FROM lp WHERE term IN ('the', 'der')""",
)


def sort_vocabulary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The line index's terms in byte order with 1-based positions."""
    return px.vocabulary(cx.line_postings(spark, sf_dir)).select("term", "pos")


SORT_VOCABULARY_SQL = with_ctes(
    LINE_POSTINGS_CTE,
    body="SELECT term, (row_number() OVER (ORDER BY term))::BIGINT AS pos FROM (SELECT DISTINCT term FROM lp)",
)


def posting_list_lengths(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per term of the line index: documents holding it and total occurrences."""
    return px.list_lengths(cx.line_postings(spark, sf_dir))


POSTING_LIST_LENGTHS_SQL = with_ctes(
    LINE_POSTINGS_CTE, body="SELECT term, count(*)::BIGINT AS n_docs, sum(tf)::BIGINT AS total FROM lp GROUP BY term"
)


def shared_base_names(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Document names used by two or more distinct paths, with those paths sorted."""
    paths = tables.read_table(spark, sf_dir, "shelf_files").select(tx.base_name("path").alias("doc_id"), "path").distinct()
    grouped = paths.groupBy("doc_id").agg(
        F.count(F.lit(1)).alias("n_paths"), F.sort_array(F.collect_list("path")).alias("paths")
    )
    return grouped.where(F.col("n_paths") >= 2)


SHARED_BASE_NAMES_SQL = """SELECT doc_id, count(*)::BIGINT AS n_paths, list_sort(list(path)) AS paths
FROM (SELECT DISTINCT regexp_replace(path, '^.*/', '') AS doc_id, path FROM shelf_files)
GROUP BY doc_id HAVING count(*) >= 2"""


def profile_term_diff(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Terms whose corpus totals differ between the ascii and letters profiles of the file corpus.

    Each file's terms under both profiles are exploded from the same row,
    tagged by profile and counted in one aggregation: the corpus is read and
    deduplicated once and no join is needed.
    """
    files = cx.file_corpus(spark, sf_dir)

    def tagged(profile: str, a: int):
        return F.transform(
            tx.pieces_for(profile, "text"),
            lambda p: F.struct(tx.term_for(profile, p).alias("term"), F.lit(a).alias("a"), F.lit(1 - a).alias("l")),
        )

    both = files.select(F.explode(F.concat(tagged("ascii", 1), tagged("letters", 0))).alias("t")).select("t.*")
    totals = both.groupBy("term").agg(
        F.sum("a").cast("bigint").alias("total_ascii"), F.sum("l").cast("bigint").alias("total_letters")
    )
    return totals.where(F.col("total_ascii") != F.col("total_letters"))


_ASCII_FILE_CTE = r"""
ascii_pieces AS (
  SELECT regexp_replace(path, '^.*/', '') AS doc_id, unnest(regexp_extract_all(text, '[^ \t\n\r\f]+')) AS piece
  FROM files WHERE text IS NOT NULL),
ap AS (
  SELECT regexp_replace(lower(piece), '[^a-z]', '', 'g') AS term, doc_id, count(*)::BIGINT AS tf
  FROM ascii_pieces GROUP BY ALL)"""

PROFILE_TERM_DIFF_SQL = with_ctes(
    FILE_POSTINGS_CTE,
    _ASCII_FILE_CTE,
    body="""SELECT term, coalesce(a.total, 0)::BIGINT AS total_ascii, coalesce(l.total, 0)::BIGINT AS total_letters
FROM (SELECT term, sum(tf) AS total FROM ap GROUP BY term) a
FULL OUTER JOIN (SELECT term, sum(tf) AS total FROM fp GROUP BY term) l USING (term)
WHERE coalesce(a.total, 0) <> coalesce(l.total, 0)""",
)


def document_vocabulary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document of the file index: tokens, distinct terms and its most frequent term."""
    return stats.document_profiles(cx.file_postings(spark, sf_dir))


DOCUMENT_VOCABULARY_SQL = with_ctes(
    FILE_POSTINGS_CTE,
    body="""SELECT doc_id, sum(tf)::BIGINT AS n_tokens, count(*)::BIGINT AS n_terms,
       arg_min(term, (-tf, term)) AS top_term, max(tf)::BIGINT AS top_tf
FROM fp GROUP BY doc_id""",
)


# --- tokenizer stages -----------------------------------------------------------------


def tokenize_whitespace(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Raw pieces of the line corpus, split at runs of white space."""
    return tokenize.pieces(cx.line_corpus(spark, sf_dir), "ascii")


TOKENIZE_WHITESPACE_SQL = with_ctes(LINE_POSTINGS_CTE, body="SELECT doc_id, piece FROM line_pieces")


def tokenize_space(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Raw pieces of the file corpus, split at single spaces."""
    return tokenize.pieces(cx.file_corpus(spark, sf_dir), "letters")


TOKENIZE_SPACE_SQL = with_ctes(FILE_POSTINGS_CTE, body="SELECT doc_id, piece FROM file_pieces")


def normalize_ascii(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pieces of the line corpus with their ascii terms."""
    return tokenize.normalize(tokenize.pieces(cx.line_corpus(spark, sf_dir), "ascii"), "ascii")


NORMALIZE_ASCII_SQL = with_ctes(
    LINE_POSTINGS_CTE,
    body="SELECT doc_id, piece, regexp_replace(lower(piece), '[^a-z]', '', 'g') AS term FROM line_pieces",
)


def normalize_letters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pieces of the file corpus with their letters terms."""
    return tokenize.normalize(tokenize.pieces(cx.file_corpus(spark, sf_dir), "letters"), "letters")


NORMALIZE_LETTERS_SQL = with_ctes(
    FILE_POSTINGS_CTE,
    body="""SELECT doc_id, piece, regexp_replace(lower(piece), '[^\\p{L}]|[\\x{10000}-\\x{10FFFF}]', '', 'g') AS term
FROM file_pieces""",
)


def doc_id_from_path(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each distinct listed path with its document name."""
    paths = tables.read_table(spark, sf_dir, "shelf_files").select("path").distinct()
    return paths.select("path", tx.base_name("path").alias("doc_id"))


DOC_ID_FROM_PATH_SQL = "SELECT DISTINCT path, regexp_replace(path, '^.*/', '') AS doc_id FROM shelf_files"


def term_frequency_ascii(spark: SparkSession, sf_dir: str) -> DataFrame:
    """ascii-profile postings of the whole-file corpus."""
    return cx.file_postings(spark, sf_dir, profile="ascii")


TERM_FREQUENCY_ASCII_SQL = with_ctes(FILE_POSTINGS_CTE, _ASCII_FILE_CTE, body="SELECT term, doc_id, tf FROM ap")


def term_frequency_mixed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Postings of the whole-file corpus split at white space, keeping Unicode letters."""
    return cx.file_postings(spark, sf_dir, profile="mixed")


TERM_FREQUENCY_MIXED_SQL = with_ctes(
    FILE_POSTINGS_CTE,
    _ASCII_FILE_CTE,
    body="""SELECT regexp_replace(lower(piece), '[^\\p{L}]|[\\x{10000}-\\x{10FFFF}]', '', 'g') AS term, doc_id,
       count(*)::BIGINT AS tf
FROM ascii_pieces GROUP BY ALL""",
)


# --- catalogue ------------------------------------------------------------------------


def document_catalog(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Dense 0-based numbers for the listed documents, in code-point order of their names."""
    return cx.file_catalog(spark, sf_dir)


DOCUMENT_CATALOG_SQL = with_ctes(CATALOG_CTE, body="SELECT ordinal, doc_id FROM catalog")


def document_by_ordinal(spark: SparkSession, sf_dir: str, n: int = 3) -> DataFrame:
    """The postings of the document with catalogue number ``n``."""
    return cat.postings_of(cx.file_postings(spark, sf_dir), cx.file_catalog(spark, sf_dir), n)


DOCUMENT_BY_ORDINAL_SQL = with_ctes(
    FILE_POSTINGS_CTE,
    CATALOG_CTE,
    body="SELECT ordinal, term, doc_id, tf FROM fp JOIN catalog USING (doc_id) WHERE ordinal = 3",
)


def filter_document(spark: SparkSession, sf_dir: str, d: str | None = None) -> DataFrame:
    """All postings of document ``d`` (default: catalogue number 1)."""
    postings = cx.file_postings(spark, sf_dir)
    if d is not None:
        return postings.where(F.col("doc_id") == F.lit(d))
    return cat.restrict_to(postings, cx.file_catalog(spark, sf_dir), 1).select("term", "doc_id", "tf")


FILTER_DOCUMENT_SQL = with_ctes(
    FILE_POSTINGS_CTE,
    CATALOG_CTE,
    body="SELECT term, doc_id, tf FROM fp WHERE doc_id = (SELECT doc_id FROM catalog WHERE ordinal = 1)",
)
