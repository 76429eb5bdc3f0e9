"""Removal of lines that repeat an earlier line, exactly or but for a few edits.

Near copies are found by a partition join.  A line is split into one segment
more than the edits allowed, so at least one segment survives them unchanged.
The segments go into an index by length, place and content.  Every line then
looks up its own substrings that could be such a segment of a line as long as
itself or a little shorter.  Lines that meet there and hold nearly the same
letters are compared with a banded bit-parallel edit distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foliodex.llm.common import map_texts, only, read_documents, store

EDITS = 2
# By default, shorter lines only count as repeated when they are equal, since few edits can change all they say.
MIN_CHARS = 30
# Codes of the counts 0 to 7; each differs from the next, and the last from the first, in one bit.
CYCLE = np.array([0b0000, 0b0001, 0b0011, 0b0111, 0b1111, 0b1110, 0b1100, 0b1000], np.uint64)
# Documents without an id come after all others, told apart by a hash of their text in this range.
_LAST, _UNNAMED = 2**63 - 1, 2**48


def within(x: str, y: str, edits: int) -> bool:
    """Whether at most so many insertions, deletions and substitutions turn ``x`` into ``y``.

    Only the cells of the distance matrix near its diagonal are kept, as bits of
    two numbers that say where a cell is one more or one less than the one above.
    """
    start, ends = 0, (len(x), len(y))
    shorter = min(ends)
    while start < shorter and x[start] == y[start]:
        start += 1
    end = 0
    while end < shorter - start and x[-1 - end] == y[-1 - end]:
        end += 1
    x, y = x[start : len(x) - end], y[start : len(y) - end]
    if len(x) > len(y):
        x, y = y, x
    if len(y) - len(x) > edits:
        return False
    if not x:
        return True
    width = 2 * edits + 1
    full, bottom = (1 << width) - 1, 1 << (width - 1)
    more, less = full & ~((1 << edits) - 1), 0
    distance = min(edits, len(x))
    for j, char in enumerate(y):
        equal = 0
        for bit in range(width):
            row = j - edits + bit
            if 0 <= row < len(x) and x[row] == char:
                equal |= 1 << bit
        diagonal = (((equal & more) + more) ^ more) | equal | less
        right_more = less | ~(diagonal | more)
        right_less = diagonal & more
        if j + edits < len(x):
            distance += not diagonal & bottom
        else:  # the band has reached the last row, which is followed to the right
            last = 1 << (len(x) - 1 - j + edits) if len(x) - 1 - j + edits >= 0 else 0
            distance += bool(right_more & last) - bool(right_less & last)
        more = (right_less | ~((diagonal >> 1) | right_more)) & full
        less = (diagonal >> 1) & right_more & full
    return distance <= edits


def _segment(length: Column, i: int, edits: int) -> tuple[Column, Column]:
    """Start and size of segment ``i`` of a line; the later ones take what is left over."""
    size = F.floor(length / (edits + 1)).cast("int")
    longer = length - size * (edits + 1)
    extra = F.greatest(longer - (edits + 1 - i), F.lit(0))
    return size * i + extra, size + F.when(longer >= edits + 1 - i, 1).otherwise(0)


def _key(i: int, length: Column, part: Column) -> Column:
    return F.xxhash64(F.lit(i), length, part)


def segments(edits: int) -> Column:
    """Keys of the segments under which ``line`` is found."""
    length = F.length("line")
    parts = [_segment(length, i, edits) for i in range(edits + 1)]
    return F.array(*(_key(i, length, F.substring("line", start + 1, size)) for i, (start, size) in enumerate(parts)))


def probes(edits: int) -> Column:
    """Keys of the substrings of ``line`` that can be a segment of a line not longer than it."""
    keys = []
    for shorter in range(edits + 1):
        length = F.length("line") - shorter
        for i in range(edits + 1):
            start, size = _segment(length, i, edits)
            # Edits before the segment move it by at most i, those after it by what is left of them.
            first = max(-i, shorter - (edits - i))
            last = min(i, shorter + (edits - i))
            keys += [_key(i, length, F.substring("line", start + move + 1, size)) for move in range(first, last + 1)]
    return F.array(*keys)


def letter_marks(lines: list[bytes]) -> dict[str, np.ndarray]:
    """Which characters each UTF-8 line holds how often, in two numbers.

    Characters fall into 32 classes by their last byte.  Each class has four
    bits for its count modulo eight, in a cyclic code in which neighbouring
    counts differ in one bit.  So an edit, which changes at most two counts by
    one, changes at most two bits.
    """
    data = np.frombuffer(b"".join(lines), np.uint8)
    classes = np.repeat(np.arange(0, 32 * len(lines), 32, dtype=np.int32), [len(line) for line in lines]) + (data & 31)
    ends = np.append((data[1:] & 0xC0) != 0x80, True)[: len(data)]
    counts = np.bincount(classes[ends], minlength=32 * len(lines))
    codes = CYCLE[counts % 8].reshape(-1, 2, 16) << np.arange(0, 64, 4, dtype=np.uint64)
    marks = np.bitwise_or.reduce(codes, axis=2).view(np.int64)
    return {"marks1": marks[:, 0], "marks2": marks[:, 1]}


def with_marks(lines: DataFrame) -> DataFrame:
    """Add ``letters``, the two numbers of ``letter_marks``, to ``(line_id, line, first)``."""
    marked = map_texts(
        lines.withColumnRenamed("line", "text"),
        ["line_id", "text", "first"],
        lambda: letter_marks,
        "marks1 long, marks2 long",
        as_bytes=True,
    )
    return marked.select("line_id", F.col("text").alias("line"), "first", F.struct("marks1", "marks2").alias("letters"))


def _letters_apart(x: str, y: str) -> Column:
    """By how many bits the marks of two lines differ."""
    return reduce(Column.__add__, (F.bit_count(F.col(f"{x}.{m}").bitwiseXOR(F.col(f"{y}.{m}"))) for m in ("marks1", "marks2")))


def _near(x: str, y: str, edits: int) -> Column:
    """Whether two rows are of different lines whose letters do not rule out so few edits."""
    return (F.col(f"{x}.line_id") != F.col(f"{y}.line_id")) & (_letters_apart(f"{x}.letters", f"{y}.letters") <= 2 * edits)


def _later_of(pairs: DataFrame, lines: DataFrame, edits: int) -> DataFrame:
    """``line_id`` of the later line of each pair ``(x, y)`` that is at most ``edits`` apart."""
    ordered = F.col("x.line_id") < F.col("y.line_id")
    ends = [F.when(ordered, F.col(f"{p}.{c}")).otherwise(F.col(f"{q}.{c}")) for p, q in ("xy", "yx") for c in ("line_id", "first")]
    names = ("a", "a_first", "b", "b_first")
    pairs = store(pairs.select(*(e.alias(n) for e, n in zip(ends, names, strict=True))).distinct(), "line-pairs")
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("line_id")).distinct()
    texts = store(only(lines.select("line_id", "line"), wanted, "line_id"), "line-texts")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            both = zip(batch.column("x").to_pylist(), batch.column("y").to_pylist(), strict=True)
            yield batch.select(["later"]).filter(pa.array([within(x, y, edits) for x, y in both], pa.bool_()))

    a_stays = F.struct("a_first", "x") < F.struct("b_first", "y")
    return (
        pairs.join(texts.select(F.col("line_id").alias("a"), F.col("line").alias("x")), "a")
        .join(texts.select(F.col("line_id").alias("b"), F.col("line").alias("y")), "b")
        .select(F.when(a_stays, F.col("b")).otherwise(F.col("a")).alias("later"), "x", "y")
        .mapInArrow(compare, "later long")
        .select(F.col("later").alias("line_id"))
        .distinct()
    )


def near_copies(lines: DataFrame, edits: int = EDITS, least: int = MIN_CHARS) -> DataFrame:
    """``line_id`` of the lines of ``least`` characters that have an earlier line at most ``edits`` away.

    ``lines`` is a stored table of ``(line_id, line, first, letters)``.  In a
    large group of near copies the pairs would grow with the square of its
    size.  So the lines that meet under a key are first compared with the
    earliest one there.  After that only pairs are compared whose later line
    has not been found to be a copy yet.
    """
    long = lines.where(F.length("line") >= least)
    row = F.struct("first", "line_id", "letters", F.length("line").alias("length"))
    earliest = long.select(row.alias("row"), F.explode(segments(edits)).alias("key")).groupBy("key").agg(F.min("row").alias("x"))
    # most substrings meet no other line, so only their keys travel
    asked = long.select("line_id", F.explode(probes(edits)).alias("key"))
    found = store(asked.join(earliest, "key").where("x.line_id <> line_id"), "line-keys")
    others = only(long.select("line_id", row.alias("y")), found.select("line_id").distinct(), "line_id")
    met = store(found.join(others, "line_id").select("key", "x", "y"), "line-meetings")
    copies = store(_later_of(met.where(_near("x", "y", edits)), lines, edits), "line-copies")

    # A line stands in the index under a key when it is as long as the earliest one there.
    known = copies.select(F.col("line_id").alias("copy"))
    rest = met.join(known, F.col("y.line_id") == F.col("copy"), "left").select(
        "key", "y", F.col("copy").isNull().alias("open"), (F.col("x.length") == F.col("y.length")).alias("indexed")
    )
    index = rest.where("indexed").select("key", F.col("y").alias("x"), F.col("open").alias("x_open"))
    undecided = (F.col("open") & F.expr("y.first >= x.first")) | (F.col("x_open") & F.expr("x.first >= y.first"))
    others = rest.join(index, "key").where(undecided & _near("x", "y", edits))
    return copies.union(_later_of(others, lines, edits)).distinct()


def repeated_lines(docs: DataFrame, edits: int = EDITS, least: int = MIN_CHARS) -> DataFrame:
    """``(doc_id, n_lines, n_dropped, dropped)``, one row per document; ``dropped`` holds line numbers from 0.

    A line is dropped when an equal line stands in a document with a smaller
    ``doc_id`` or earlier in its own, or when a line at most ``edits`` away
    does first appear before it (in the same document: the one that sorts first
    stays).  Lines of fewer than ``least`` characters are dropped only for an
    equal line; 0 compares them all.  Lines without a word always stay.  A null text
    has no lines.  Rows with the same ``doc_id`` must be copies; documents without one
    come last, and count as copies when their texts are equal.
    """
    unnamed = F.lit(_LAST) - F.pmod(F.xxhash64("text"), F.lit(_UNNAMED))
    place = F.coalesce("doc_id", unnamed).alias("place")
    every = docs.select(place, F.posexplode(F.split("text", "\n")).alias("number", "line")).where(F.col("line").rlike(r"[^\x20\x09-\x0D]"))
    distinct = every.groupBy("line").agg(F.min("place").alias("first"))
    distinct = store(with_marks(distinct.select(F.monotonically_increasing_id().alias("line_id"), "line", "first")), "lines")
    later = near_copies(distinct, edits, least)

    name = [F.xxhash64("line").alias("h1"), F.xxhash64(F.lit(1), "line").alias("h2")]
    verdicts = distinct.join(later.withColumn("near", F.lit(True)), "line_id", "left").select(*name, "first", "near")
    places = every.select("place", "number", *name).groupBy("place", "h1", "h2").agg(F.collect_set("number").alias("numbers"))
    gone = F.col("near").isNotNull() | (F.col("place") > F.col("first"))
    kept_first = F.filter("numbers", lambda n: n > F.array_min("numbers"))
    dropped = (
        places.join(verdicts, ["h1", "h2"])
        .select("place", F.when(gone, F.col("numbers")).otherwise(kept_first).alias("numbers"))
        .where(F.size("numbers") > 0)
        .groupBy("place")
        .agg(F.sort_array(F.flatten(F.collect_list("numbers"))).alias("dropped"))
    )
    n_lines = F.when(F.col("text").isNull(), 0).otherwise(F.size(F.split("text", "\n")))
    return (
        docs.select("doc_id", place, n_lines.alias("n_lines"))
        .join(dropped, "place", "left")
        .withColumn("dropped", F.coalesce("dropped", F.array().cast("array<int>")))
        .select("doc_id", "n_lines", F.size("dropped").alias("n_dropped"), "dropped")
    )


def document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The repeated lines of every document."""
    return repeated_lines(read_documents(spark, folder))
