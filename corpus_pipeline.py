"""From raw documents to packed training sequences.

Every stage is a function of ``(spark, docs, folder)``.  ``run`` writes what a
stage returns and hands it to the next one.  All stages but the last keep the
columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foliodex.llm import jaccard_join, language, line_dedup, packing, repetition
from foliodex.llm.common import DOCUMENTS, read_documents, store

COLUMNS = DOCUMENTS.names
# Documents are nearly the same when so many percent of their runs of five words are.
NEAR_WORDS, NEAR_PERCENT = 5, 80


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose language cannot be told; without any labelled document to learn from, all stay."""
    dictionaries = language.learn(docs.where(~language.held_out()))
    if not dictionaries:
        return docs.select(*COLUMNS)
    return language.predict(docs, dictionaries, COLUMNS).where(~F.col("rejected")).select(*COLUMNS)


def keep_prose(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are too short or repeat themselves too much."""
    return repetition.judge(docs, COLUMNS).where("kept").select(*COLUMNS)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove lines seen before, and documents of which no word is left.

    Rows are told apart by a number of their own, so a repeated row keeps only what its first one lacks.
    """
    rows = _numbered(docs)
    found = line_dedup.repeated_lines(rows.select(F.col("row").alias("doc_id"), "text"))
    both = rows.join(found.where("n_dropped > 0").select(F.col("doc_id").alias("row"), "dropped"), "row", "left")
    left = F.filter(F.split("text", "\n"), lambda line, i: ~F.array_contains("dropped", i))
    text = F.when(F.col("dropped").isNull(), F.col("text")).otherwise(F.array_join(left, "\n"))
    cleaned = both.withColumn("text", text).where(F.col("dropped").isNull() | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


def _numbered(docs: DataFrame) -> DataFrame:
    """The documents in a stored table, each row with a number ``row`` of its own."""
    return store(docs.select(*COLUMNS).withColumn("row", F.monotonically_increasing_id()), "numbered")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of documents that are nearly the same, keep the one with the smallest id; those without an id come last.

    Rows are told apart by a number of their own, so ids may be missing or repeated.
    """
    rows = _numbered(docs)
    numbered = rows.select(F.col("row").alias("doc_id"), "text")
    groups = jaccard_join.near_duplicates(numbered, NEAR_WORDS, NEAR_PERCENT).select(F.col("doc_id").alias("row"), "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "row"))["row"]
    firsts = rows.select("row", "doc_id").join(groups, "row").groupBy("component_id").agg(first.alias("row"))
    return rows.join(firsts, "row", "left_semi").select(*COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Lay the documents' tokens out in sequences of equal length, each piece with its ids."""
    return packing.pack_texts(docs, with_ids=True)


STAGES = [
    ("language", keep_known_languages),
    ("quality", keep_prose),
    ("lines", drop_repeated_lines),
    ("near duplicates", keep_one_of_each_group),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents table in ``folder``."""
    docs = read_documents(spark, folder)
    for name, stage in STAGES[:-1]:
        docs = store(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
