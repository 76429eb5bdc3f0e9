"""Reading a folder of text files, by line or whole.

Spark's text reader lists the folder on the driver and reads the files on the
executors.  Files and subfolders whose name starts with ``_`` or ``.`` are hidden
and skipped at any depth; empty files yield no rows.  Names in ``_metadata`` are
percent-encoded, so they are decoded back to the literal file name.

The line reader drops a byte-order mark at the start of a file.  Where it matters,
read the files whole.
"""

from __future__ import annotations

from urllib.parse import urlparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foliodex.functions import text as tx


def _read(spark: SparkSession, folder: str, **options: bool) -> DataFrame:
    raw = spark.read.option("recursiveFileLookup", "true").text(folder, **options)
    return raw.where(~_hidden(folder))


def _hidden(folder: str) -> Column:
    """Whether a file, or a folder between it and ``folder``, has a hidden name.

    Spark's listing skips most of them, but not ``_metadata`` or names with ``=``.
    """
    root = F.lit(urlparse(folder).path.rstrip("/"))
    path = tx.decoded_file_name(F.col("_metadata.file_path"))
    return F.substring(path, F.instr(path, root) + F.length(root), F.length(path)).rlike("/[_.]")


def read_lines(spark: SparkSession, folder: str, id_by: str = "name") -> DataFrame:
    """``(doc_id, text)``, one row per line of every file under ``folder``.

    Lines end at LF, CRLF or a lone CR, which are not part of the text.  With
    ``id_by="path"`` the document is the file's full path instead of its name.
    """
    raw = _read(spark, folder)
    return raw.select(_doc_id(id_by).alias("doc_id"), F.col("value").alias("text"))


def read_whole_files(spark: SparkSession, folder: str, id_by: str = "name") -> DataFrame:
    """``(doc_id, text)``, one row per file under ``folder`` with its whole content."""
    raw = _read(spark, folder, wholetext=True)
    return raw.select(_doc_id(id_by).alias("doc_id"), F.col("value").alias("text"))


def _doc_id(id_by: str):
    if id_by == "name":
        return tx.decoded_file_name(F.col("_metadata.file_name"))
    if id_by == "path":
        return tx.decoded_file_name(F.col("_metadata.file_path"))
    raise ValueError("id_by must be 'name' or 'path'")
