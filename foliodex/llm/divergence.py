"""How far the word use of a language's sources lies apart.

Each source gets a probability for every term that its language keeps.  Two sources are
compared over all of these terms, also those that one or both never use.  What a
term adds to the comparison depends only on its two counts, so terms need not
be gone through one by one: each source keeps, for every count, the set of terms
with that count as bits.  The bits two sets share are the terms of one cell of
the table of joint counts; their number times the cell's value is what they
add.  Terms that a source lacks are the complement of all its sets.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from foliodex.llm.common import read_documents, runs, store

LEAST_DOCUMENTS = 3
SCALE = 1_000_000_000
TOP_TERMS = 200

# Counts a task holds before it passes them on, (source, term) rows in one block of terms, and cells compared at a time.
HELD = 500_000
BLOCK_ROWS = 10_000
CELLS = 4_000_000

# Terms are runs of letters A to Z and characters beyond ASCII; everything else parts them.
_TERM_BYTES = bytes(b if b >= 0x80 or chr(b).isalpha() else 0x20 for b in range(256)).lower()


def term_counts(docs: DataFrame) -> DataFrame:
    """``(lang, source, term, n, docs)``: occurrences, and documents that hold the term, in parts to be added up.

    Nulls count as empty strings, and each row is a document.
    """

    def rows(counts: dict[tuple, Counter], held: dict[tuple, Counter]) -> Iterator[pa.RecordBatch]:
        for (lang, source), own in counts.items():
            in_docs = held[lang, source]
            columns = [pa.array([x] * len(own), pa.string()) for x in (lang, source)]
            columns += [pa.array(own.keys(), pa.string()), pa.array(own.values(), pa.int64())]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(map(in_docs.__getitem__, own), pa.int64())], names=["lang", "source", "term", "n", "docs"]
            )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, held = defaultdict(Counter), defaultdict(Counter)
        for batch in batches:
            texts = [t or b"" for t in batch.column("text").cast(pa.large_binary()).to_pylist()]
            for part, own in runs(batch, texts):
                groups = zip(part.column("lang").to_pylist(), part.column("source").to_pylist(), strict=True)
                for group, text in zip(groups, own, strict=True):
                    terms = text.translate(_TERM_BYTES).split()
                    counts[group].update(terms)
                    held[group].update(set(terms))
                if sum(map(len, counts.values())) > HELD:
                    yield from rows(counts, held)
                    counts.clear(), held.clear()
        yield from rows(counts, held)

    plain = docs.select(*(F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source")), "text")
    return plain.mapInArrow(count, "lang string, source string, term string, n long, docs long")


def kept_terms(docs: DataFrame) -> DataFrame:
    """``(lang, source, term, n, lang_n, first)`` of the terms in enough documents of their language.

    ``lang_n`` is the term's count in the whole language, and ``first`` is true in one row of each term.
    """
    parts = term_counts(docs).repartition("lang", "term")
    counts = parts.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    term = Window.partitionBy("lang", "term")
    found = counts.select(
        "*",
        F.sum("n").over(term).alias("lang_n"),
        F.sum("docs").over(term).alias("lang_docs"),
        (F.min("source").over(term) == F.col("source")).alias("first"),
    )
    return found.where(F.col("lang_docs") >= LEAST_DOCUMENTS).drop("docs", "lang_docs")


def groups_of(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """``(lang, source, total, lang_total, n_terms, n_rows)`` of every group that occurs, with terms or without."""
    names = docs.select(*(F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source"))).distinct()
    own = terms.groupBy("lang", "source").agg(F.sum("n").alias("total"), F.sum(F.col("first").cast("long")).alias("new"), F.count("*").alias("rows"))
    whole = own.groupBy("lang").agg(F.sum("total").alias("lang_total"), F.sum("new").alias("n_terms"), F.sum("rows").alias("n_rows"))
    joined = names.join(own.select("lang", "source", "total"), ["lang", "source"], "left").join(whole, "lang", "left")
    return joined.na.fill(0, ["total", "lang_total", "n_terms", "n_rows"])


def probability(count: Column, total: Column, n_terms: Column) -> Column:
    """Billionths of the smoothed probability of a term, at least one; 1 where no term is kept."""
    raised = (count + F.lit(1)).cast("decimal(20,0)") * F.lit(SCALE).cast("decimal(10,0)")
    whole = F.greatest(total + n_terms, F.lit(1)).cast("decimal(20,0)")
    return F.lit(1) + F.call_function("div", raised, whole)


def source_terms(terms: DataFrame, groups: DataFrame, top: int = TOP_TERMS) -> DataFrame:
    """``(lang, source, item, value, rank)``: the terms that a source uses more than its language does."""
    p = probability(F.col("n"), F.col("total"), F.col("n_terms"))
    q = probability(F.col("lang_n"), F.col("lang_total"), F.col("n_terms"))
    found = terms.join(groups, ["lang", "source"]).select("lang", "source", F.col("term").alias("item"), p.alias("p"), q.alias("q"))
    value = F.expr("(p - q) * (p - q) div q").alias("value")
    return ranked(found.where("p > q").select("lang", "source", "item", value)).where(F.col("rank") <= top)


def ranked(rows: DataFrame) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return rows.withColumn("rank", F.row_number().over(order))


def compare_block(group: np.ndarray, term: np.ndarray, p: np.ndarray, zero: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Value of every pair of groups over a block of terms, as two sums: of its multiples of 2^32 and of the rest.

    The first three arrays describe the terms that groups hold: the group's number, the
    term's number and the group's probability for it.  ``zero`` has each group's
    probability for a term that it lacks.
    """
    n = len(zero)
    high, low = np.zeros((n, n), np.int64), np.zeros((n, n), np.int64)
    n_terms = int(term.max()) + 1 if len(term) else 0
    order = np.lexsort((p, group, term >> 6))
    group, term, p = group[order], term[order], p[order]
    for word in range(-(-n_terms // 64)):
        at = slice(*np.searchsorted(term >> 6, [word, word + 1]))
        g, q, bit = group[at], p[at], np.uint64(1) << (term[at] & 63).astype(np.uint64)
        starts = np.flatnonzero(np.r_[True, (g[1:] != g[:-1]) | (q[1:] != q[:-1])])
        levels = np.bitwise_or.reduceat(bit, starts)
        held = np.zeros(n, np.uint64)
        np.bitwise_or.at(held, g[starts], levels)
        every = np.uint64(2 ** min(64, n_terms - 64 * word) - 1)
        g, q, sets = np.r_[g[starts], np.arange(n)], np.r_[q[starts], zero], np.r_[levels, ~held & every]
        step = max(1, CELLS // len(g))
        for start in range(0, len(g), step):
            shared = sets[start : start + step, None] & sets
            i, j = np.nonzero(shared)
            terms = np.bitwise_count(shared[i, j]).astype(np.int64)
            i += start
            value = (q[i] - q[j]) ** 2 // q[j]
            np.add.at(high, (g[i], g[j]), terms * (value >> 32))
            np.add.at(low, (g[i], g[j]), terms * (value & 0xFFFFFFFF))
    return high, low


def source_pairs(terms: DataFrame, groups: DataFrame) -> DataFrame:
    """``(lang, source, item, value, rank)``: how far each other source of the language lies from a source."""
    n_blocks = F.greatest(F.ceil(F.col("n_rows") / BLOCK_ROWS), F.lit(1))
    none = probability(F.lit(0), F.col("total"), F.col("n_terms")).alias("zero")
    everywhere = groups.select("lang", "source", none, F.explode(F.sequence(F.lit(0), n_blocks - 1)).alias("block"))
    own = probability(F.col("n"), F.col("total"), F.col("n_terms")).alias("p")
    placed = terms.join(groups, ["lang", "source"]).select("lang", F.pmod(F.xxhash64("term"), n_blocks).alias("block"), "source", "term", "lang_n", own)

    def compare(key: tuple, held: pa.Table, sources: pa.Table) -> pa.Table:
        names = sources["source"].to_pylist()
        number = {s: i for i, s in enumerate(names)}
        group = np.array([number[s] for s in held["source"].to_pylist()], np.int64)
        # terms about as frequent are neighbours, so that their counts are often the same
        order = held.select(["lang_n", "term"]).group_by(["lang_n", "term"]).aggregate([]).sort_by("lang_n")
        ids = {t: i for i, t in enumerate(order["term"].to_pylist())}
        term = np.array([ids[t] for t in held["term"].to_pylist()], np.int64)
        high, low = compare_block(group, term, held["p"].to_numpy(), sources["zero"].to_numpy())
        i, j = np.nonzero(~np.eye(len(names), dtype=bool))
        own = pa.array(names, pa.string())
        lang = pa.array([key[0].as_py()] * len(i), pa.string())
        return pa.table({"lang": lang, "source": own.take(i), "item": own.take(j), "high": high[i, j], "low": low[i, j]})

    parts = placed.groupBy("lang", "block").cogroup(everywhere.groupBy("lang", "block"))
    found = parts.applyInArrow(compare, "lang string, source string, item string, high long, low long")
    value = F.sum("high").cast("decimal(20,0)") * F.lit(2**32).cast("decimal(10,0)") + F.sum("low")
    return ranked(found.groupBy("lang", "source", "item").agg(value.cast("long").alias("value")))


def audit_sources(docs: DataFrame) -> DataFrame:
    """``(lang, source, part, item, value, rank)`` for every group of a language and a source.

    Part ``pair`` ranks the other sources of the language by their distance, part
    ``term`` the terms that set the source apart from its language.  Null texts,
    languages and sources count as empty strings; repeated rows count each.
    """
    terms = store(kept_terms(docs), "kept-terms")
    groups = store(groups_of(docs, terms), "groups")
    parts = [df.withColumn("part", F.lit(name)) for name, df in (("pair", source_pairs(terms, groups)), ("term", source_terms(terms, groups)))]
    return parts[0].unionByName(parts[1]).select("lang", "source", "part", "item", "value", "rank")


def document_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The comparison of all sources of the documents table."""
    return audit_sources(read_documents(spark, folder))
