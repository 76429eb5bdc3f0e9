"""Helpers that several corpus operators share."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from foliodex.session import scratch_path

# Rows of one Arrow batch are worked on in runs of about this many characters,
# so that what a task holds does not depend on how long its texts are.
RUN_CHARS = 4_000_000

# Remainders that tell which rows a join can need; as a broadcast table they take about 16 MB at most.
REMAINDERS = 1 << 20

DOCUMENTS = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("n_chars", T.LongType()),
    ]
)


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(DOCUMENTS).parquet(f"{folder.rstrip('/')}/documents.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, or in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def store(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table to the shared scratch folder and read it back.

    Later steps then neither repeat the work behind it nor depend on the
    executors that did it.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def runs(batch: pa.RecordBatch, texts: list) -> Iterator[tuple[pa.RecordBatch, list]]:
    """Cut a batch and its texts into runs of about ``RUN_CHARS`` characters; a longer text is a run of its own."""
    start = held = 0
    for i, text in enumerate(texts):
        if held and held + len(text) > RUN_CHARS:
            yield batch.slice(start, i - start), texts[start:i]
            start, held = i, 0
        held += len(text)
    if start < len(texts):
        yield batch.slice(start), texts[start:]


def map_texts(
    df: DataFrame,
    keep: list[str],
    prepare: Callable[[], Callable[[list], dict[str, Iterable]]],
    schema: str,
    as_bytes: bool = False,
) -> DataFrame:
    """One output row per input row: the columns ``keep`` and what a function returns for the texts.

    ``prepare`` runs once per task and returns a function from a list of texts
    (null texts as empty ones) to a dict of columns, described by ``schema``.
    """
    added = T.StructType.fromDDL(schema)
    out = T.StructType([*(df.schema[k] for k in keep), *added.fields])
    types = _arrow_types(added)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = prepare()
        for batch in batches:
            column = batch.column("text")
            texts = (column.cast(pa.large_binary()) if as_bytes else column).to_pylist()
            blank = b"" if as_bytes else ""
            for part, own in runs(batch, [blank if t is None else t for t in texts]):
                columns = function(own)
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(k) for k in keep), *(pa.array(columns[n], type=t) for n, t in types.items())],
                    names=[*keep, *types],
                )

    return df.select(*(k for k in keep if k != "text"), "text").mapInArrow(work, out)


def _arrow_types(schema: T.StructType) -> dict[str, pa.DataType]:
    from pyspark.sql.pandas.types import to_arrow_type

    return {f.name: to_arrow_type(f.dataType) for f in schema.fields}


def text_bucket(column: str, n: int) -> Column:
    """Remainder of the CRC-32 of a column's decimal text; nulls count as an empty text."""
    return F.pmod(F.crc32(F.coalesce(F.col(column).cast("string"), F.lit(""))), F.lit(n))


def only(rows: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """The rows whose ``key`` is in the stored table ``wanted``, without shuffling all of ``rows``.

    Most other rows go before the join: their hashed key leaves a remainder
    that no wanted key has.  There are at most ``REMAINDERS`` of these, so they
    are broadcast.
    """
    remainders = wanted.select(F.pmod(F.xxhash64(key), F.lit(REMAINDERS)).alias("_r")).distinct()
    near = rows.withColumn("_r", F.pmod(F.xxhash64(key), F.lit(REMAINDERS))).join(F.broadcast(remainders), "_r", "left_semi")
    return near.drop("_r").join(wanted.select(key), key, "left_semi")


def number_within(rows: DataFrame, group: str, order: list[str], name: str, buckets: int) -> DataFrame:
    """Number the rows of each group from 0 without a gap, with no group in a single task.

    A group's rows are dealt over ``buckets`` by a hash of the columns
    ``order``, numbered there, and shifted by the sizes of earlier buckets.
    The table of shifts has at most (groups x buckets) rows, so it is broadcast;
    callers give groups whose number is bounded.
    """
    dealt = rows.withColumn("_bucket", F.pmod(F.xxhash64(*order), F.lit(buckets)).cast("int"))
    before = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    shifts = (
        dealt.groupBy(group, "_bucket")
        .agg(F.count(F.lit(1)).alias("_n"))
        .select(group, "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_shift"))
    )
    place = F.row_number().over(Window.partitionBy(group, "_bucket").orderBy(*order)) - 1
    return (
        dealt.withColumn("_place", place)
        .join(F.broadcast(shifts), [group, "_bucket"])
        .withColumn(name, (F.col("_place") + F.col("_shift")).cast("long"))
        .drop("_bucket", "_place", "_shift")
    )
