"""Best-fit packing of documents into fixed-length token sequences.

Pieces are taken from the longest to the shortest, and each goes to the open
sequence with the least room that still holds it.  That room is found with a
segment tree over the possible remaining capacities, in logarithmic time.

Pieces of equal length are interchangeable, so the plan needs only how many
there are of each length.  One step places a whole run of them: sequences with
the same room take the same number of pieces.  The plan's size therefore
depends on the sequence length, not on the number of documents.  Spark then
numbers the pieces of each length and looks their places up in the plan.
"""

from __future__ import annotations

import os
import re
import struct
import zlib
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from foliodex.llm.common import number_within, read_documents, runs, store, tokenizer_file

SEQUENCE = 4096
END_ID = 1
PIECE_BUCKETS = 64
REMEMBERED = 400_000

# A word of unaccented and Western European letters, with punctuation after it.
PLAIN_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-/:-@\[-`{-~]*)")


class OpenRoom:
    """The remaining capacities that open sequences have, as a segment tree over 0 to ``largest``."""

    def __init__(self, largest: int):
        self.leaves = 1 << largest.bit_length()
        self.tree = [False] * (2 * self.leaves)

    def set(self, room: int, is_open: bool) -> None:
        i = room + self.leaves
        self.tree[i] = is_open
        while i > 1:
            i //= 2
            self.tree[i] = self.tree[2 * i] or self.tree[2 * i + 1]

    def tightest(self, length: int) -> int | None:
        """The smallest open capacity of at least ``length``."""
        i = length + self.leaves
        if self.tree[i]:
            return length
        while i > 1:
            if i % 2 == 0 and self.tree[i + 1]:
                i += 1
                while i < self.leaves:
                    i = 2 * i if self.tree[2 * i] else 2 * i + 1
                return i - self.leaves
            i //= 2
        return None


def plan(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Best-fit decreasing over ``counts`` pieces of each length.

    Each step ``(length, first, count, sequence, each, used)`` says: pieces
    ``first`` to ``first + count - 1`` of this length go to the sequences from
    ``sequence`` on, ``each`` to a sequence, after ``used`` tokens.
    """
    room = OpenRoom(capacity)
    groups: dict[int, list[tuple[int, int]]] = defaultdict(list)  # by room: (first sequence, how many)
    steps, opened = [], 0
    for length in sorted(counts, reverse=True):
        placed, total = 0, counts[length]
        while placed < total:
            left = total - placed
            at = room.tightest(length)
            if at is None:
                at, first, n = capacity, opened, -(-left // (capacity // length))
                opened += n
            else:
                first, n = groups[at].pop()
            each = min(at // length, left)
            use = min(n, left // each)
            if use < n:
                groups[at].append((first + use, n - use))
            room.set(at, bool(groups[at]))
            steps.append((length, placed, use * each, first, each, capacity - at))
            placed += use * each
            rest = at - each * length
            if rest:
                groups[rest].append((first, use))
                room.set(rest, True)
    return steps


@lru_cache(maxsize=1)
def word_encoder(tokenizer_json: str) -> Callable[[list[str]], Iterator[bytes]]:
    """A function from texts to their ids as little-endian 32-bit integers.

    The tokenizer drops white space and merges nothing across it, so each
    distinct space-separated word is encoded once while it is remembered.  Words
    that no text has used for a while are forgotten; frequent ones stay.  The
    tokenizer also ignores case and parts a word from the punctuation after it,
    so plain words are put together from these two.  A worker keeps the
    function, and the words it knows, from task to task.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on every core
    tokenizer = Tokenizer.from_str(tokenizer_json)
    known: dict[str, bytes] = {"": b""}
    older: dict[str, bytes] = {}

    def encode(texts: list[str]) -> Iterator[bytes]:
        nonlocal known, older
        if len(known) > REMEMBERED:
            known, older = {"": b""}, known
        words = [t.replace("\n", " ").split(" ") for t in texts]
        composed, needed = [], set()
        for word in set().union(*words).difference(known):
            if word in older:
                known[word] = older[word]
            elif plain := PLAIN_WORD.fullmatch(word):
                stem, end = plain[1].lower(), plain[2]
                composed.append((word, stem, end))
                needed.update((stem, end))
            else:
                needed.add(word)
        new = []
        for word in needed.difference(known):
            if word in older:
                known[word] = older[word]
            else:
                new.append(word)
        for start in range(0, len(new), 10_000):
            some = new[start : start + 10_000]
            for word, code in zip(some, tokenizer.encode_batch_fast(some, add_special_tokens=False), strict=True):
                ids = code.ids
                known[word] = struct.pack(f"<{len(ids)}I", *ids)
        for word, stem, end in composed:
            known[word] = known[stem] + known[end]
        for own in words:
            yield b"".join(map(known.__getitem__, own))

    return encode


def cut_pieces(
    docs: DataFrame, tokenizer_path: str, capacity: int = SEQUENCE, end_id: int = END_ID, with_ids: bool = False
) -> DataFrame:
    """``(doc_id, piece, start, length, ids_crc32)``: every document's ids and ``end_id``, cut where they are too long.

    ``with_ids`` adds the column ``ids``, the ids themselves.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())
    end = np.array([end_id], "<u4").tobytes()

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_encoder(shared.value)
        for batch in batches:
            texts = [t or "" for t in batch.column("text").to_pylist()]
            for part, own in runs(batch, texts):
                rows = []
                for doc_id, ids in zip(part.column("doc_id").to_pylist(), encode(own), strict=True):
                    ids += end
                    for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                        some = ids[at : at + 4 * capacity]
                        ids_too = (np.frombuffer(some, "<i4"),) if with_ids else ()
                        rows.append((doc_id, piece, at // 4, len(some) // 4, zlib.crc32(some), *ids_too))
                kinds = (batch.schema.field("doc_id").type, pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32()))
                kinds = kinds if with_ids else kinds[:-1]
                names = ("doc_id", "piece", "start", "length", "ids_crc32", "ids")[: len(kinds)]
                columns = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], names=names)

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids
    return docs.select("doc_id", "text").mapInArrow(work, schema)


def pack(pieces: DataFrame, capacity: int = SEQUENCE) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of 1 to ``capacity`` tokens.

    ``pieces`` must be a stored table, since it is read twice.  Sequences have
    no gaps; a table without pieces gives none.
    """
    spark = pieces.sparkSession
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # at most one row per length
    steps = plan(counts, capacity)
    schema = "length long, first long, n long, sequence long, each long, used long"
    by_length = (
        spark.createDataFrame(steps, schema)
        .groupBy("length")
        .agg(F.sort_array(F.collect_list(F.struct("first", "n", "sequence", "each", "used"))).alias("steps"))
    )
    numbered = number_within(pieces, "length", ["doc_id", "piece", "start", "ids_crc32"], "_number", PIECE_BUCKETS)
    step = F.element_at(F.filter("steps", lambda s: s["first"] <= F.col("_number")), -1)
    after = F.col("_number") - F.col("_step.first")
    return (
        numbered.join(F.broadcast(by_length), "length")
        .withColumn("_step", step)
        .withColumn("sequence_id", (F.col("_step.sequence") + F.floor(after / F.col("_step.each"))).cast("long"))
        .withColumn("offset", (F.col("_step.used") + after % F.col("_step.each") * F.col("length")).cast("long"))
        .select(*pieces.columns, "sequence_id", "offset")
    )


def pack_texts(docs: DataFrame, tokenizers: str | None = None, with_ids: bool = False) -> DataFrame:
    """Documents as pieces with their place in sequences of 4,096 tokens; a null text is only its end id."""
    path = tokenizer_file("word_bpe_49k.json", tokenizers)
    return pack(store(cut_pieces(docs, path, with_ids=with_ids), "pieces"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents table packed into sequences."""
    return pack_texts(read_documents(spark, folder))
