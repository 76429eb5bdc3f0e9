"""A Merkle manifest of a table: one root digest for all rows, and a proof for each.

Every row is a leaf, and every group of rows (a language, say) a tree of its own.
A row's place in its tree is its rank among the group's ids.  No group is sorted
for it: the ids of a group are kept as bitmaps, one 64-bit word for 64
neighbouring ids and none where no id is, with a directory of how many rows lie
before each word.  A row's rank is the directory's entry plus the bits
set below its own.

A tree is then reduced a block at a time.  The rows of a block are put into an
array by their slot, and runs of eight digests become one until the block has a
single digest.  On the way back each block hands its members their siblings.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from foliodex.llm.common import read_documents, store, text_bucket
from foliodex.operators.ranking import rank_within

RUN = 8
LEVELS = 3
BLOCK = RUN**LEVELS

# A word covers 64 ids; the directory adds up words in groups of so many neighbours, then groups of groups.
WORD_BITS = 6
DIRECTORY_BITS = (10, 16, 16)
NO_ID = -(1 << 58)


def digest(*columns: Column) -> Column:
    """Lowercase hex SHA-256 of the columns, each with its length in bytes in front; a null is a dash."""

    def part(c: Column) -> Column:
        text = c.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(part, columns)), 256)


def number_ids(rows: DataFrame) -> DataFrame:
    """Add ``slot``: the row's place from 0 among the rows of its ``tree``, by ``doc_id``.

    Rows without an id come first.  Rows that share an id follow each other by
    their ``leaf``; ``row`` is unique and decides between equal ones.
    """
    placed = rows.withColumn("_word", F.coalesce(F.shiftright("doc_id", WORD_BITS), F.lit(NO_ID))).withColumn(
        "_at", F.coalesce(F.col("doc_id").bitwiseAND(F.lit(63)).cast("int"), F.lit(0))
    )
    bits = F.bit_or(F.expr("shiftleft(1L, _at)")).alias("_bits")
    words = placed.groupBy("tree", "_word").agg(bits, F.count(F.lit(1)).alias("_n"))
    found = placed.join(directory(store(words, "id-words")), ["tree", "_word"])
    # where every id of a word is there once, the bits below a row's own count the rows before it
    once = found.where(F.bit_count("_bits") == F.col("_n"))
    below = F.bit_count(F.expr("_bits & ~shiftleft(-1L, _at)"))
    shared = found.where(F.bit_count("_bits") < F.col("_n"))
    again = rank_within(shared, ["tree", "_word"], [F.col("doc_id"), F.col("leaf"), F.col("row")], "_rank")
    slots = once.withColumn("slot", F.col("_before") + below).select(*rows.columns, "slot")
    return slots.unionByName(again.withColumn("slot", F.col("_before") + F.col("_rank") - 1).select(*rows.columns, "slot"))


def directory(words: DataFrame) -> DataFrame:
    """Add to each word of ids ``_before``, the number of rows of its tree in earlier words.

    Sums run over groups of neighbouring words, then over groups of those, so
    that no window holds more than 65,536 rows however many words there are.
    """
    levels, shift = [words.withColumn("_g0", F.col("_word"))], 0
    for k, bits in enumerate(DIRECTORY_BITS, 1):
        shift += bits
        below = levels[-1].withColumn(f"_g{k}", F.shiftright("_word", shift))
        levels[-1] = below
        first = F.min("_word").alias("_word")
        levels.append(below.groupBy("tree", f"_g{k}").agg(F.sum("_n").alias("_n"), first))

    def starts(level: DataFrame, *group: str) -> DataFrame:
        earlier = Window.partitionBy("tree", *group).orderBy("_word").rowsBetween(Window.unboundedPreceding, -1)
        return level.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))

    k = len(DIRECTORY_BITS)
    above = starts(levels[k])
    for k in range(k - 1, -1, -1):
        over = above.select("tree", f"_g{k + 1}", F.col("_before").alias("_over"))
        own = starts(levels[k], f"_g{k + 1}").join(over, ["tree", f"_g{k + 1}"])
        above = own.withColumn("_before", F.col("_before") + F.col("_over")).drop("_over")
    return above.select("tree", "_word", "_bits", "_n", "_before")


def joined(digests: list[str]) -> str:
    return hashlib.sha256("".join(digests).encode()).hexdigest()


def reduce_block(digests: list[str], whole: bool) -> list[list[str]]:
    """The levels of a block from its members up to one digest; ``whole``: the block is all of its tree."""
    levels = [digests]
    while len(levels[-1]) > 1 if whole else len(levels) <= LEVELS:
        last = levels[-1]
        levels.append([joined(last[i : i + RUN]) for i in range(0, len(last), RUN)])
    return levels


def siblings(levels: list[list[str]], slot: int) -> tuple[list[str], list[str]]:
    """What stands before and after a member's digest in its run, level by level."""
    before, after = [], []
    for level in levels[:-1]:
        start = slot - slot % RUN
        before.append("".join(level[start:slot]))
        after.append("".join(level[slot + 1 : start + RUN]))
        slot //= RUN
    return before, after


def _by_slot(members: list[dict]) -> list[dict]:
    keyed = [None] * len(members)
    for m in members:
        keyed[m["slot"] % BLOCK] = m
    return keyed


def climb(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Reduce the trees ``(tree, slot, leaf, ...)`` to ``(tree, leaf)`` with one digest each.

    Also returns the stored blocks of every pass, the lowest first.  A pass
    makes the trees ``BLOCK`` times smaller.
    """
    passes = []

    def up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(batch.column("members").to_pylist(), batch.column("whole").to_pylist(), strict=True)
            tops = [reduce_block([m["leaf"] for m in _by_slot(members)], whole)[-1][0] for members, whole in rows]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("tree", "slot")), pa.array(tops, pa.string())], names=["tree", "slot", "leaf"])

    while True:
        kept = F.struct(*(c for c in nodes.columns if c != "tree")).alias("_m")
        blocks = nodes.select("tree", F.floor(F.col("slot") / BLOCK).alias("block"), kept).groupBy("tree", "block")
        blocks = store(blocks.agg(F.collect_list("_m").alias("members")), "blocks")
        sizes = blocks.groupBy("tree").agg((F.max("block") == 0).alias("whole"))
        passes.append(blocks.join(sizes, "tree"))
        tops = passes[-1].select("tree", F.col("block").alias("slot"), "members", "whole")
        nodes = store(tops.mapInArrow(up, "tree string, slot long, leaf string"), "nodes")
        if sizes.where(~F.col("whole")).isEmpty():
            return passes, nodes.select("tree", "leaf")


def descend(passes: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The members of the lowest blocks with their proofs, ``before`` and ``after``.

    ``tops`` has one row per tree with the proof of its top, and columns that all members inherit.
    """
    inherited = [c for c in tops.columns if c not in ("before", "after")]
    above = tops.withColumn("block", F.lit(0).cast("long"))
    for blocks in reversed(passes):
        member = blocks.schema["members"].dataType.elementType
        texts = T.ArrayType(T.StringType())
        found = T.StructType([*(above.schema[c] for c in inherited), *member.fields, T.StructField("before", texts), T.StructField("after", texts)])
        rows = blocks.join(above, ["tree", "block"]).mapInArrow(_hand_down(inherited, found), found)
        above = rows.withColumn("block", F.col("slot"))
    return rows


def _hand_down(inherited: list[str], schema: T.StructType):
    from pyspark.sql.pandas.types import to_arrow_schema

    target = to_arrow_schema(schema)

    def down(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):  # a block at a time
                row = batch.slice(i, 1).to_pylist()[0]
                members = _by_slot(row["members"])
                levels = reduce_block([m["leaf"] for m in members], row["whole"])
                out = []
                for k, m in enumerate(members):
                    before, after = siblings(levels, k)
                    own = {"before": before + row["before"], "after": after + row["after"]}
                    out.append({c: row[c] for c in inherited} | m | own)
                yield pa.RecordBatch.from_pylist(out, target)

    return down


def build(leaves: DataFrame) -> DataFrame:
    """A manifest of ``leaves``: their columns with ``subroot``, ``root`` and the proof ``before`` and ``after``.

    ``leaves`` holds ``tree`` (the group's name), ``doc_id``, ``leaf`` and ``row``, a
    number of its own for each row; further columns are kept.  An empty table
    has no root and gives no rows.
    """
    passes, subroots = climb(number_ids(leaves))
    subroots = subroots.select(F.col("tree").alias("name"), "leaf")
    ordered = rank_within(subroots, [], [F.col("name")], "_rank")
    upper, root = climb(ordered.select(F.lit("").alias("tree"), (F.col("_rank") - 1).alias("slot"), "leaf", "name"))
    empty = F.array().cast("array<string>")
    top = root.select("tree", F.col("leaf").alias("root"), empty.alias("before"), empty.alias("after"))
    trees = descend(upper, top).select(F.col("name").alias("tree"), F.col("leaf").alias("subroot"), "root", "before", "after")
    return descend(passes, store(trees, "subroots"))


def folded(leaf: Column, before: str = "before", after: str = "after") -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(F.arrays_zip(before, after), leaf, lambda held, s: F.sha2(F.concat(s[before], held, s[after]), 256))


def proof_digest(before: str = "before", after: str = "after") -> Column:
    """Digest of all siblings of a proof, from the leaf up and from left to right."""
    return F.sha2(F.array_join(F.zip_with(before, after, lambda b, a: F.concat(b, a)), ""), 256)


FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def audit(docs: DataFrame) -> DataFrame:
    """A manifest of documents by language, each checked with the text in its column ``found``.

    Returns ``(doc_id, leaf, subroot, root, proof_sha256, folded_root, verified)``, one row per document:
    ``folded_root`` is what the found text and the manifest's siblings
    lead to, and ``verified`` whether that is the root.  Rows without a language form
    a tree of their own, ahead of the others.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col("lang")), F.lit(""))
    now = [F.col("found") if c == "text" else F.col(c) for c in FIELDS]
    leaves = docs.select(
        tree.alias("tree"), "doc_id", digest(*map(F.col, FIELDS)).alias("leaf"), digest(*now).alias("now"), F.monotonically_increasing_id().alias("row")
    )
    sealed = build(store(leaves, "leaves"))
    checked = sealed.withColumn("proof_sha256", proof_digest()).withColumn("folded_root", folded(F.col("now")))
    return checked.select(
        "doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", (F.col("folded_root") == F.col("root")).alias("verified")
    )


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """The manifest of all documents, checked against a copy in which a third of the texts lost their capitals."""
    docs = read_documents(spark, folder)
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    small = F.translate("text", capitals, capitals.lower())
    return audit(docs.withColumn("found", F.when(text_bucket("doc_id", 3) == 0, small).otherwise(F.col("text"))))
