"""Near-duplicate documents by the Jaccard similarity of their word n-grams.

Two sets can only be similar enough if they share a token among the first few
of each, whatever order all tokens are put in.  Here every order starts with
the tokens that the fewest documents hold, so passages that are quoted
everywhere and what whole families of texts have in common do not make
candidates.  Most of these first tokens are held by one document only.  They are
left out before documents meet, so that little is shuffled.

Candidates meet under one order, at places where similar sets can meet, and then
their whole sets are compared.  Where documents meet many others, most of these
are not similar.  Such candidates must first share enough first tokens under the
other orders, which are worked out for these documents alone.

Documents with equal sets are handled once.  In a large group of near copies
the pairs would grow with the square of its size, so links are first sought
between each document and one pivot per token.  After that only documents that
share a token but are not connected yet are compared with each other.  Every
pair that could join two components is compared, so the components are exact.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from foliodex.llm.common import map_texts, only, read_documents, runs, store
from foliodex.llm.components import components

WORDS = 4
PERCENT = 85

# Hashed words a task remembers.
REMEMBERED = 200_000

# Documents are counted per token in a table of this many slots, dealt over blocks.  It takes 32 MB at every
# corpus size.  Tokens that share a slot look more frequent than they are, which alters the order, not the result.
BLOCKS, BLOCK_SLOTS = 1 << 10, 1 << 15

# First tokens held by several documents set a bit in a table of BLOCKS times so many, 16 MB at every corpus size.
# Tokens that share a bit with one of them are looked at in vain, which costs time but alters no result.
BLOCK_BITS = 1 << 17

# Above so many pairs for each document in them, the further orders are asked before whole texts are sent.
CROWDED = 4

# Multipliers that give the different orders; all are odd, so no two tokens become equal.
ORDERS = (1, 0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
FURTHER = ("second", "third")


class Shingles:
    """Turns texts into sorted arrays of 64-bit tokens, one per distinct n-gram of words."""

    def __init__(self, words: int = WORDS):
        self.words = words
        self.known: dict[bytes, int] = {}

    def __call__(self, text: bytes) -> np.ndarray:
        """Words are runs without ASCII white space, with A to Z in lower case; fewer than n words are one n-gram."""
        own = text.lower().split()
        if not own:
            return np.array([], np.uint64)
        known = self.known
        if len(known) > REMEMBERED:
            known.clear()
        for word in set(own).difference(known):
            known[word] = xxhash.xxh3_64_intdigest(word)
        numbers = np.fromiter(map(known.__getitem__, own), np.uint64, len(own))
        n = min(self.words, len(own))
        tokens = np.full(len(own) - n + 1, n, np.uint64)
        for k in range(n):
            tokens = tokens * np.uint64(ORDERS[1]) + numbers[k : k + len(tokens)]
            tokens ^= tokens >> np.uint64(32)
        tokens *= np.uint64(0xD6E8FEB86659FD93)
        return np.unique(tokens ^ (tokens >> np.uint64(32)))


def ordered(tokens: np.ndarray, levels: np.ndarray, order: int = 0) -> np.ndarray:
    """A set's tokens as sorted keys: how frequent a token is, in powers of two, then its place in one of the orders."""
    places = (tokens * np.uint64(ORDERS[order])) >> np.uint64(8)
    keys = (levels[tokens >> np.uint64(39)].astype(np.uint64) << np.uint64(56)) | places
    keys.sort()
    return keys


def prefix(keys: np.ndarray, percent: int) -> np.ndarray:
    """The first of a set's sorted keys, so many that similar sets must share one."""
    return keys[: len(keys) - -(-percent * len(keys) // 100) + 1]


def gaps(numbers: np.ndarray) -> bytes:
    """Ascending unsigned numbers as the gaps between them, all low bytes before all higher ones."""
    between = np.diff(numbers, prepend=numbers.dtype.type(0))
    return between.astype(between.dtype.newbyteorder("<")).view(np.uint8).reshape(-1, numbers.itemsize).T.tobytes()


def from_gaps(packed: bytes, size: int = 2) -> np.ndarray:
    """The numbers behind ``gaps``, which had ``size`` bytes each."""
    columns = np.frombuffer(packed, np.uint8).reshape(size, -1).astype(np.int64)
    return np.cumsum(sum(column << (8 * i) for i, column in enumerate(columns)))


def token_levels(docs: DataFrame, words: int) -> np.ndarray:
    """For each slot of the table, the number of documents that hold its tokens, as a power of two.

    Tasks send the slots of their tokens block by block, as gaps between one and
    the next.  Gaps are small, so their high bytes stand together and store well.
    """

    def slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles = Shingles(words)
        for batch in batches:
            texts = [t or b"" for t in batch.column("text").cast(pa.large_binary()).to_pylist()]
            for _, own in runs(batch, texts):
                found = (np.concatenate([shingles(t) for t in own]) >> np.uint64(39)).astype(np.uint32)
                found.sort()
                ends = np.searchsorted(found, np.arange(1, BLOCKS + 1) * BLOCK_SLOTS)
                parts = np.split((found % BLOCK_SLOTS).astype(np.uint16), ends[:-1])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(range(BLOCKS), pa.int32()), pa.array([gaps(x) for x in parts], pa.binary())],
                    names=["block", "slots"],
                )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, found in zip(batch.column("block").to_pylist(), batch.column("slots"), strict=True):
                own = counts.setdefault(block, np.zeros(BLOCK_SLOTS, np.int64))
                own += np.bincount(from_gaps(found.as_py()), minlength=BLOCK_SLOTS)
        for block, own in counts.items():
            levels = np.log2(np.maximum(own, 1)).astype(np.uint8)
            yield pa.RecordBatch.from_arrays([pa.array([block], pa.int32()), pa.array([levels.tobytes()])], names=["block", "levels"])

    sent = docs.select("text").mapInArrow(slots, "block int, slots binary").where(F.length("slots") > 0)
    rows = sent.repartition("block").mapInArrow(count, "block int, levels binary").toArrow()
    levels = np.zeros((BLOCKS, BLOCK_SLOTS), np.uint8)
    for block, own in zip(rows["block"].to_pylist(), rows["levels"].to_pylist(), strict=True):
        levels[block] = np.frombuffer(own, np.uint8)
    return levels.ravel()


def describe(docs: DataFrame, levels, words: int, percent: int) -> DataFrame:
    """``(doc_id, n_shingles, digest, first)``: set size, a digest of the set, its first tokens in the first order."""

    def prepare():
        shingles = Shingles(words)

        def all_texts(texts: list[bytes]) -> dict[str, list]:
            sets = [shingles(t) for t in texts]
            return {
                "n_shingles": [len(s) for s in sets],
                "digest": [hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets],
                "first": [prefix(ordered(s, levels.value), percent).view(np.int64) for s in sets],
            }

        return all_texts

    return map_texts(docs, ["doc_id"], prepare, "n_shingles long, digest binary, first array<long>", as_bytes=True)


def shared_bits(described: DataFrame) -> np.ndarray:
    """A table of bits in which every first token that several documents hold has set its own.

    Tasks send 40 bits of each token, block by block, as gaps between one and the next.
    """

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = (_keys(batch.column("first")) << np.uint64(8)) >> np.uint64(24)
            found.sort()
            found = found[np.append([True, True], found[2:] != found[:-2])[: len(found)]]  # two of a kind tell enough
            ends = np.searchsorted(found, np.arange(1, BLOCKS, dtype=np.uint64) << np.uint64(30))
            parts = np.split((found & np.uint64((1 << 30) - 1)).astype(np.uint32), ends)
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(BLOCKS), pa.int32()), pa.array([gaps(x) for x in parts], pa.binary())], names=["block", "tokens"]
            )

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list[np.ndarray]] = {}
        for batch in batches:
            for block, tokens in zip(batch.column("block").to_pylist(), batch.column("tokens"), strict=True):
                held.setdefault(block, []).append(from_gaps(tokens.as_py(), 4).astype(np.uint32))
        for block, parts in held.items():
            tokens = np.sort(np.concatenate(parts))
            bits = np.zeros(BLOCK_BITS, np.uint8)
            bits[tokens[1:][tokens[1:] == tokens[:-1]] >> 13] = 1
            yield pa.RecordBatch.from_arrays([pa.array([block], pa.int32()), pa.array([np.packbits(bits).tobytes()])], names=["block", "bits"])

    sent = described.select("first").mapInArrow(send, "block int, tokens binary").where(F.length("tokens") > 0)
    rows = sent.repartition("block").mapInArrow(mark, "block int, bits binary").toArrow()
    table = np.zeros((BLOCKS, BLOCK_BITS // 8), np.uint8)
    for block, own in zip(rows["block"], rows["bits"], strict=True):
        table[block.as_py()] = np.frombuffer(own.as_py(), np.uint8)
    return table.ravel()


def _keys(lists: pa.ListArray) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False).view(np.uint64)


def held_by_several(described: DataFrame, bits) -> DataFrame:
    """``(row, n, held)``: of each set's first tokens those whose bit is set, each with its place among all of them."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = _keys(batch.column("first"))
            bit = (keys << np.uint64(8)) >> np.uint64(37)
            stays = (bits.value[bit >> np.uint64(3)] << (bit & np.uint64(7)).astype(np.uint8)) & 128 > 0
            ends = np.append(0, np.cumsum(batch.column("first").value_lengths().to_numpy(zero_copy_only=False)))
            places = np.arange(len(keys)) - np.repeat(ends[:-1], np.diff(ends))
            tokens = pa.StructArray.from_arrays(
                [pa.array(places[stays], pa.int32()), pa.array(keys[stays].view(np.int64))], names=["place", "token"]
            )
            held = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(stays))[ends], pa.int32()), tokens)
            yield pa.RecordBatch.from_arrays([batch.column("row"), batch.column("n_shingles"), held], names=["row", "n", "held"])

    kept = described.select("row", "n_shingles", "first").mapInArrow(keep, "row long, n long, held array<struct<place: int, token: long>>")
    return kept.where(F.size("held") > 0)


def further_tokens(docs: DataFrame, levels, words: int, percent: int) -> DataFrame:
    """``(doc_id, n, second, third)``: set size and first tokens in the further orders; copies of a row count once."""

    def prepare():
        shingles = Shingles(words)

        def all_texts(texts: list[bytes]) -> dict[str, list]:
            sets = [shingles(t) for t in texts]
            firsts = {
                name: [prefix(ordered(s, levels.value, order), percent).view(np.int64) for s in sets]
                for order, name in enumerate(FURTHER, 1)
            }
            return {"n": [len(s) for s in sets], **firsts}

        return all_texts

    added = "n long, " + ", ".join(f"{name} array<long>" for name in FURTHER)
    return map_texts(docs, ["doc_id"], prepare, added, as_bytes=True).dropDuplicates(["doc_id"])


def _texts_of(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """The documents that stand in the stored table ``pairs``."""
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    return only(docs.select("doc_id", "text"), wanted, "doc_id")


def verify(pairs: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` whose sets are similar enough; repeated rows of a document repeat its pairs.

    Packed texts are sent, as they take less room than their sets.
    """

    def prepare():
        return lambda own: {"packed": [zlib.compress(t) for t in own]}

    texts = store(map_texts(_texts_of(pairs, docs), ["doc_id"], prepare, "packed binary", as_bytes=True), "texts")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles = Shingles(words)
        for batch in batches:
            both = zip(batch.column("left"), batch.column("right"), strict=True)
            similar = [alike(*(shingles(zlib.decompress(t.as_py())) for t in pair), percent) for pair in both]
            yield batch.select(["a", "b"]).filter(pa.array(similar, pa.bool_()))

    return (
        pairs.join(texts.select(F.col("doc_id").alias("a"), F.col("packed").alias("left")), "a")
        .join(texts.select(F.col("doc_id").alias("b"), F.col("packed").alias("right")), "b")
        .select("a", "b", "left", "right")
        .mapInArrow(compare, pairs.schema)
    )


def alike(x: np.ndarray, y: np.ndarray, percent: int) -> bool:
    """Whether two sets share enough of their tokens."""
    both = np.concatenate([x, y])
    both.sort()
    shared = int(np.count_nonzero(both[1:] == both[:-1]))
    return 100 * shared >= percent * (len(x) + len(y) - shared)


def _enough(shared: Column, x: str, y: str, percent: int) -> Column:
    """Whether sets of sizes ``x`` and ``y`` are similar enough when they share so many tokens."""
    return (100 + percent) * shared >= percent * (F.col(x) + F.col(y))


def promising(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs that share so many first tokens under every further order that their sets can be similar enough.

    What two sets share beyond the first tokens of one lies in the rest of that
    set, whose size is known.
    """
    for side in ("a", "b"):
        own = [F.col(name).alias(f"{side}_{name}") for name in ("n", *FURTHER)]
        pairs = pairs.join(sets.select(F.col("doc_id").alias(side), *own), side)
    rest = F.ceil(percent * F.greatest("a_n", "b_n") / 100) - 1
    for name in FURTHER:
        first = F.size(F.array_intersect(f"a_{name}", f"b_{name}"))
        pairs = pairs.where((first > 0) & _enough(first + rest, "a_n", "b_n", percent))
    return pairs.select("a", "b")


def near_duplicates(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` of every document.

    Two documents are linked when their sets of shingles, of so many ``words``
    each, have a Jaccard similarity of at least ``percent``; the component is
    the smallest ``doc_id`` reachable over links.  A text without words, null texts
    included, is linked with nothing.  Rows with the same ``doc_id`` must be
    copies.  A row without one joins the component of an equal set, or has a
    null component.
    """
    levels = docs.sparkSession.sparkContext.broadcast(token_levels(docs, words))
    described = store(describe(docs, levels, words, percent).withColumn("row", F.monotonically_increasing_id()), "described")
    filled = described.where("n_shingles > 0")
    ids = filled.groupBy("digest").agg(F.min("doc_id").alias("set_id"), F.min("row").alias("row"))
    ids = store(ids, "set-ids")
    bits = docs.sparkSession.sparkContext.broadcast(shared_bits(described))
    sets = held_by_several(described, bits).join(ids.where("set_id is not null").select("set_id", "row"), "row")
    firsts = sets.select("set_id", "n", F.inline("held"))
    # The pivot of a token is the document that has the fewest rarer tokens, so it lies in the middle of a family of
    # edited copies.  Ties go to the smallest id after flipping the bits that a hash of the token names.
    flipped = F.col("set_id").bitwiseXOR(F.xxhash64("token"))
    same = Window.partitionBy("token")
    pivot = F.min(F.struct("place", flipped.alias("flipped"), "set_id", "n")).over(same)
    # tokens are counted where they meet, so each is shuffled once
    holders = firsts.withColumns({"holders": F.count(F.lit(1)).over(same), "pivot": pivot})
    shared = store(holders.where("holders > 1").withColumn("pivot", F.col("pivot").dropFields("flipped")), "shared")

    def similar(pairs: DataFrame, name: str) -> DataFrame:
        met = store(pairs, f"{name}-met")
        if met.count() > CROWDED * met.select(F.explode(F.array("a", "b"))).distinct().count():
            further = store(further_tokens(_texts_of(met, docs), levels, words, percent), f"{name}-further")
            met = store(promising(met, further, percent), f"{name}-candidates")
        return verify(met, docs, words, percent)

    centred = shared.select(F.struct("set_id", "n", "place").alias("x"), F.col("pivot").alias("y"))
    links = store(similar(_pairs(centred, percent), "pivot"), "links")

    # What is left: documents that share a token but lie in different components so far.  The first token that a pair
    # shares decides, so where one of the two is its pivot, they have been compared.
    others = shared.where("holders > 2 and set_id <> pivot.set_id").drop("holders", "pivot")
    placed = _with_component(others, components(links))
    ends = placed.withColumns({"lowest": F.min("component").over(same), "highest": F.max("component").over(same)})
    mixed = store(ends.where("lowest <> highest").drop("lowest", "highest"), "mixed")
    per_token = mixed.groupBy("token", "component").count().groupBy("token")
    open_rows = mixed.join(per_token.agg(F.max(F.struct("count", "component"))["component"].alias("main")), "token")
    rest = open_rows.alias("x").join(open_rows.where("component <> main").alias("y"), F.col("x.token") == F.col("y.token"))
    links = links.unionByName(similar(_pairs(rest.where("x.component <> y.component"), percent), "open"))

    joined = _with_component(ids, components(links)).select("digest", "component")
    return described.join(joined, "digest", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id")).alias("component_id")
    )


def _pairs(met: DataFrame, percent: int) -> DataFrame:
    """Distinct pairs ``(a, b)`` of the sets ``x`` and ``y`` that meet under a token and can be similar enough.

    The first token that two sets share in an order is followed by all others
    they share, so its places bound their number.
    """
    left = F.least(F.col("x.n") - F.col("x.place"), F.col("y.n") - F.col("y.place"))
    met = met.where((F.col("x.set_id") != F.col("y.set_id")) & _enough(left, "x.n", "y.n", percent))
    return met.select(F.least("x.set_id", "y.set_id").alias("a"), F.greatest("x.set_id", "y.set_id").alias("b")).distinct()


def _with_component(rows: DataFrame, found: DataFrame) -> DataFrame:
    joined = rows.join(found.withColumnRenamed("node", "set_id"), "set_id", "left")
    return joined.withColumn("component", F.coalesce("component", "set_id"))


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates(read_documents(spark, folder))
