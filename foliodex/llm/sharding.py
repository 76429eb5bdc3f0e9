"""Sharding by rendezvous hashing.

Every shard draws a number for every record from a hash of the record's key
and the shard's number, stretched by the shard's weight; the highest number
wins.  A record's draws for the old shards stay as they are when a shard is
added, so the new shard takes rows only into itself, about its weight's share.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foliodex.llm.common import number_within, read_documents

SHARDS = 40
SLOT_BUCKETS = 256


def shard_of(key: Column, weights: list[float]) -> Column:
    """Number of the shard that wins ``key``; the chance of each follows its weight (0: never).

    A null key is a key like any other.  Equal draws go to the higher shard.
    """
    if not any(w > 0 for w in weights):
        raise ValueError("at least one shard needs a weight above 0")
    name = F.coalesce(key.cast("string"), F.lit(""))

    def draw(shard: int, weight: float) -> Column:
        # 52 bits of the hash as a number strictly between 0 and 1
        unit = (F.shiftrightunsigned(F.xxhash64(name, F.lit(shard)), 12).cast("double") + 0.5) / float(2**52)
        return F.struct((F.lit(float(weight)) / -F.log(unit)).alias("draw"), F.lit(shard).alias("shard"))

    draws = [draw(i, w) for i, w in enumerate(weights) if w > 0]
    return (F.greatest(*draws) if len(draws) > 1 else draws[0])["shard"]


def assign(docs: DataFrame, weights: list[float]) -> DataFrame:
    """``(doc_id, size, text_crc32, shard, slot, grown_shard)``, one row per document.

    ``size`` is the text's UTF-8 length plus 16 (a null text has length 0),
    ``slot`` numbers each shard's rows from 0, and ``grown_shard`` is the shard
    once one more shard of mean weight exists.  Rows with the same ``doc_id``
    share a shard and get a slot each.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    mean = reduce(float.__add__, map(float, weights)) / len(weights)
    rows = docs.select(
        "doc_id",
        (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        shard_of(F.col("doc_id"), weights).alias("shard"),
        shard_of(F.col("doc_id"), [*weights, mean]).alias("grown_shard"),
    )
    placed = number_within(rows, "shard", ["doc_id", "text_crc32", "size"], "slot", SLOT_BUCKETS)
    return placed.select("doc_id", "size", "text_crc32", "shard", "slot", "grown_shard")


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents dealt over 40 equal shards by key."""
    rows = assign(read_documents(spark, folder), [1.0] * SHARDS)
    return rows.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")
