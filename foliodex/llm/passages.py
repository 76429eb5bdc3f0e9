"""Removing passages that stand in the corpus more than once.

A passage is a number of words in a row, and every occurrence of a repeated
one goes, the first included.  Repeats are found in three steps, each over all texts:

1. Every passage names one short phrase in it, chosen by a hash of the phrase's
   words, so equal passages name equal phrases.  Phrases named at one place only
   cannot lie in a repeated passage.
2. The texts are dealt over shards.  The confirmed phrases of a shard become one
   Aho-Corasick automaton, and the shard's texts stream through it.  It finds every place
   of every phrase.  The passages around these places are fingerprinted and counted.
3. The texts of each shard are read against the fingerprints that recur, and
   the words these passages cover are dropped.

A shard only ever gets the phrases and fingerprints of its own texts, so what a task holds
does not grow with the corpus.  A passage that very many texts share counts once per shard
before it is sent.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import compress

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from foliodex.llm.common import read_documents, runs

WORDS = 35
PHRASE = 8

# Bytes of text in a shard on average, and as many for each bucket of fingerprints.
SHARD_BYTES = 2_000_000

_ODD = np.random.default_rng(35).integers(0, 2**64, 258, np.uint64) | np.uint64(1)
_BYTE_VALUES = _ODD[:256]
# Factors of the polynomial hashes; with 3 as their remainder by 4 they lose only one bit.
_FACTOR = (int(_ODD[256]) & ~3) | 3
_IN_WORD = np.array([b not in b" \t\n\v\f\r" for b in range(256)])


class Spans:
    """Hashes of parts of a sequence of 64-bit numbers, each a polynomial over its members."""

    def __init__(self):
        self.powers = self.inverses = np.ones(1, np.uint64)

    def _grow(self, n: int) -> None:
        if n > len(self.powers):
            size = max(n, 2 * len(self.powers))
            for name, factor in (("powers", _FACTOR), ("inverses", pow(_FACTOR, -1, 2**64))):
                steps = np.full(size, factor, np.uint64)
                steps[0] = 1
                setattr(self, name, np.multiply.accumulate(steps))

    def __call__(self, values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        self._grow(len(values) + 1)
        sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * self.powers[: len(values)], out=sums[1:])
        found = (sums[ends] - sums[starts]) * self.inverses[starts]
        found ^= found >> np.uint64(32)
        found *= np.uint64(0xD6E8FEB86659FD93)
        return found ^ (found >> np.uint64(32))


class Reader:
    """Turns a run of texts into numbers: a hash for every word, and the text it stands in."""

    def __init__(self, size: int, phrase: int):
        self.size, self.phrase, self.spans = size, phrase, Spans()

    def words(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all words in order, and each text's first word with the end as last entry."""
        raw = np.frombuffer(b"\n".join([*texts, b""]), np.uint8)
        inside = _IN_WORD[raw]
        edges = np.flatnonzero(np.diff(inside, prepend=False))
        starts = edges[::2]
        hashes = self.spans(_BYTE_VALUES[raw], starts, edges[1::2])
        ends = np.cumsum([len(t) + 1 for t in texts])
        return hashes, np.r_[0, np.searchsorted(starts, ends)]

    def whole(self, firsts: np.ndarray) -> np.ndarray:
        """The places where a passage can start and stay inside its text."""
        room = np.maximum(np.diff(firsts) - self.size + 1, 0)
        return np.arange(room.sum()) + np.repeat(firsts[:-1] - np.r_[0, np.cumsum(room)[:-1]], room)

    def passages(self, words: np.ndarray, starts: np.ndarray) -> np.ndarray:
        return self.spans(words, starts, starts + self.size)

    def codes(self, words: np.ndarray) -> np.ndarray:
        """One byte for each word, the letters that the automata read."""
        return (words >> np.uint64(56)).astype(np.uint8)

    def phrases(self, words: np.ndarray) -> np.ndarray:
        """The phrase that starts at each word, its words' codes as the bytes of one number, the upper first."""
        n = max(len(words) - self.phrase + 1, 0)
        codes, found = self.codes(words).astype(np.uint64), np.zeros(n, np.uint64)
        for k in range(self.phrase):
            found |= codes[k : k + n] << np.uint64(56 - 8 * k)
        return found

    def named(self, words: np.ndarray, firsts: np.ndarray) -> np.ndarray:
        """Places of the phrases that some passage names: of its phrases the one with the least hash, the first if equal."""
        starts = self.whole(firsts)
        if not len(starts):
            return starts
        least = self.phrases(words) * np.uint64(0x9E3779B97F4A7C15)
        least ^= least >> np.uint64(29)
        least *= np.uint64(0xC2B2AE3D27D4EB4F)
        least = (least & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(least), dtype=np.uint64)
        span, reach = self.size - self.phrase + 1, 1
        while reach < span:  # least[i] covers the phrases from i on, twice as many after each step
            step = min(reach, span - reach)
            least = np.minimum(least[: len(least) - step], least[step:])
            reach += step
        places = np.zeros(len(words), bool)
        places[(least[starts] & np.uint64(0xFFFFFFFF)).astype(np.int64)] = True
        return np.flatnonzero(places)


def twice_at_most(keys: np.ndarray) -> np.ndarray:
    """Sorted keys, those that repeat kept two times."""
    keys = np.sort(keys)
    return keys[np.r_[True, True, keys[2:] != keys[:-2]][: len(keys)]]


def _texts(batch: pa.RecordBatch) -> list[bytes]:
    return [t or b"" for t in batch.column("text").cast(pa.large_binary()).to_pylist()]


def named_phrases(docs: DataFrame, size: int, phrase: int) -> DataFrame:
    """``(key, shard)`` for every place whose phrase a passage names."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = Reader(size, phrase)
        for batch in batches:
            for part, texts in runs(batch, _texts(batch)):
                words, firsts = reader.words(texts)
                at = reader.named(words, firsts)
                shards = part.column("shard").to_numpy()[np.searchsorted(firsts, at, "right") - 1]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(reader.phrases(words)[at].view(np.int64)), pa.array(shards)], names=["key", "shard"]
                )

    return docs.select("shard", "text").mapInArrow(work, "key long, shard long")


def confirmed(named: DataFrame) -> DataFrame:
    """``(shard, keys)``: the keys with two places or more, for each shard that has them."""
    counts = named.groupBy("key", "shard").agg(F.count(F.lit(1)).alias("n"))
    everywhere = F.sum("n").over(Window.partitionBy("key"))
    again = counts.withColumn("places", everywhere).where(F.col("places") > 1)
    return again.select("shard", F.expr("unhex(lpad(hex(key), 16, '0'))").alias("keys"))


def stream_shards(docs: DataFrame, keys: DataFrame, start: Callable, schema: T.StructType | str) -> DataFrame:
    """Run each shard's texts, in batches, through what ``start`` makes of the shard's ``keys``.

    Keys and texts of a shard meet in one task, the keys first, so the texts need not be held.
    """
    columns = [c for c in docs.columns if c != "shard"]
    rows = docs.withColumn("keys", F.lit(None).cast("binary")).unionByName(keys.select("shard", "keys"), allowMissingColumns=True)
    dealt = rows.repartition("shard").sortWithinPartitions("shard", F.col("keys").isNull())

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        begin = start()
        shard, held, function = None, [], None
        for batch in batches:
            shards = batch.column("shard").to_numpy()
            texts = batch.column("keys").is_null().to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero((shards[1:] != shards[:-1]) | (texts[1:] != texts[:-1])) + 1
            for a, b in zip([0, *cuts], [*cuts, len(shards)], strict=True):
                if shards[a] != shard:
                    shard, held, function = shards[a], [], None
                part = batch.slice(a, b - a)
                if not texts[a]:
                    held += part.column("keys").to_pylist()
                    continue
                if function is None:
                    function = begin(np.unique(np.frombuffer(b"".join(held), np.uint64)))
                    held = []
                for own, own_texts in runs(part, _texts(part)):
                    yield from function(own.select(["shard", *columns]), own_texts)

    return dealt.mapInArrow(work, schema)


def located(docs: DataFrame, phrases: DataFrame, size: int, phrase: int, n_buckets: int) -> DataFrame:
    """``(bucket, shard, keys)``: fingerprints of all passages around a confirmed phrase, by their buckets."""

    def start():
        reader = Reader(size, phrase)

        def begin(keys: np.ndarray):
            automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
            letters = keys.tobytes().decode("latin-1")
            for i in range(0, len(letters), 8):
                automaton.add_word(letters[i : i + phrase])
            automaton.make_automaton()

            def stream(part: pa.RecordBatch, texts: list[bytes]) -> Iterator[pa.RecordBatch]:
                words, firsts = reader.words(texts)
                if not len(keys) or len(words) < size:
                    return
                ends = np.fromiter((end for end, _ in automaton.iter(reader.codes(words).tobytes().decode("latin-1"))), np.int64)
                # passages that hold the phrase start between its end less their length, and its own start
                change = np.zeros(len(words) + 1, np.int64)
                np.add.at(change, np.maximum(ends - size + 1, 0), 1)
                np.add.at(change, ends - phrase + 2, -1)
                starts = reader.whole(firsts)
                near = starts[np.cumsum(change)[starts] > 0]
                found = twice_at_most(reader.passages(words, near))
                # sorted keys of one bucket are neighbours, as the bucket is their upper part
                buckets = (found >> np.uint64(32)) * np.uint64(n_buckets) >> np.uint64(32)
                own, at = np.unique(buckets, return_index=True)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(own.astype(np.int64)),
                        pa.array(np.full(len(own), part.column("shard")[0].as_py(), np.int64)),
                        pa.array([k.tobytes() for k in np.split(found, at[1:])] if len(own) else [], pa.binary()),
                    ],
                    names=["bucket", "shard", "keys"],
                )

            return stream

        return begin

    return stream_shards(docs.select("shard", "text"), phrases, start, "bucket long, shard long, keys binary")


def recurring(found: DataFrame) -> DataFrame:
    """``(shard, keys)``: the fingerprints with two places or more, for each shard that has them."""

    def count(table: pa.Table) -> pa.Table:
        parts = [np.frombuffer(k, np.uint64) for k in table["keys"].to_pylist()]
        every = np.sort(np.concatenate(parts))
        again = np.unique(every[1:][every[1:] == every[:-1]])
        kept = [np.unique(p[_among(p, again)]).tobytes() for p in parts]
        return pa.table({"shard": table["shard"], "keys": pa.array(kept, pa.binary())})

    return found.groupBy("bucket").applyInArrow(count, "shard long, keys binary").where(F.length("keys") > 0)


def _among(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    if not len(wanted):
        return np.zeros(len(keys), bool)
    return wanted[np.minimum(np.searchsorted(wanted, keys), len(wanted) - 1)] == keys


def drop_passages(docs: DataFrame, keep: list[str], size: int = WORDS, phrase: int = PHRASE) -> DataFrame:
    """The columns ``keep`` of every document with ``n_words``, ``n_removed`` and ``kept``, its other words.

    A word goes when it lies in ``size`` words in a row that also start at
    another place, in the same document or any other.  Words are runs without ASCII
    white space and compared as they are; the kept ones are joined by single spaces.
    A null text has no words.  Repeated rows are documents of their own, so all of
    their passages recur.
    """
    text = F.coalesce(F.sum(F.octet_length("text")), F.lit(0))
    n = int(docs.agg(text).first()[0]) // SHARD_BYTES + 1
    docs = docs.select(*keep, "text", F.pmod(F.xxhash64("text", *keep), F.lit(n)).alias("shard"))
    phrases = confirmed(named_phrases(docs, size, phrase))
    again = recurring(located(docs, phrases, size, phrase, n))
    out = T.StructType([*(docs.schema[c] for c in keep), *T.StructType.fromDDL("n_words long, n_removed long, kept string").fields])

    def start():
        reader = Reader(size, phrase)

        def begin(keys: np.ndarray):
            def stream(part: pa.RecordBatch, texts: list[bytes]) -> Iterator[pa.RecordBatch]:
                words, firsts = reader.words(texts)
                starts = reader.whole(firsts)
                starts = starts[_among(reader.passages(words, starts), keys)]
                change = np.zeros(len(words) + size + 1, np.int64)
                change[starts] += 1
                change[starts + size] -= 1
                kept = np.cumsum(change)[: len(words)] == 0
                left = [b" ".join(compress(t.split(), kept[a:b])) for t, a, b in zip(texts, firsts, firsts[1:], strict=False)]
                n_words, n_left = np.diff(firsts), np.diff(np.r_[0, np.cumsum(kept)][firsts])
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in keep), pa.array(n_words), pa.array(n_words - n_left), pa.array(left, pa.string())],
                    names=out.names,
                )

            return stream

        return begin

    return stream_shards(docs, again, start, out)


def document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages of 35 words that recur, its kept words as a digest."""
    left = drop_passages(read_documents(spark, folder), ["doc_id"])
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
