"""Byte-level BPE encoding and decoding of texts in overlapping chunks.

A text is cut into overlapping chunks, and every chunk is split into
pre-tokens on its own.  A chunk may start inside a pre-token, so its first
boundaries can be wrong.  The split looks only forward from a boundary, so from
the first boundary it shares with the chunk before, both agree.  The chunks are
stitched there, and the pieces between these places are encoded on their own.
Where two chunks share no boundary in their overlap, their pieces stay one.
The chunks of a very long text are first dealt over tasks in parts, which are cut and
stitched in the same way.  Decoding joins the raw bytes of the ids.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foliodex.llm.common import map_texts, read_documents, tokenizer_file

PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
CHUNK = 4_096
OVERLAP = 256
PART_CHUNKS = 16
# The library's own splitter runs out of stack on white space of several hundred thousand characters.
LONG_SPACE = regex.compile(r"\s{10000}")


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ids of a rank file: one base64 token and its id per line."""
    with open(path, "rb") as file:
        pairs = (line.split() for line in file if line.strip())
        return {base64.b64decode(token): int(rank) for token, rank in pairs}


class Codec:
    """Encodes text to ids and ids back to bytes."""

    def __init__(self, ranks: dict[bytes, int], chunk: int = CHUNK, overlap: int = OVERLAP):
        self.chunk, self.overlap = chunk, overlap
        self.encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.tokens = {i: t for t, i in ranks.items()}

    def encode(self, text: str) -> list[int]:
        """The ids of a text, encoded between the places where its chunks can be stitched."""
        size, over = self.chunk, self.overlap
        chunks = [boundaries(text[at : at + size + over], at, size, over) for at in range(0, len(text), size)]
        cuts = stitch(chunks, len(text))
        return [i for a, b in zip(cuts, cuts[1:]) for i in self.encode_piece(text[a:b])]

    def encode_piece(self, text: str) -> list[int]:
        if LONG_SPACE.search(text):
            pieces = map(self.encoding._encode_single_piece, regex.findall(PATTERN, text))
            return [i for piece in pieces for i in piece]
        return self.encoding.encode_ordinary(text)

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))

    def both(self, text: str) -> tuple[int, bytes, bytes]:
        """Number of ids, the ids as little-endian 32-bit integers, and the bytes they decode to."""
        ids = self.encode(text)
        return len(ids), np.array(ids, "<u4").tobytes(), self.decode(ids)


def boundaries(text: str, at: int, size: int, overlap: int, split: Callable = regex.compile(PATTERN).finditer) -> dict:
    """Pre-token boundaries of one chunk near its two ends, as places in the whole text.

    ``text`` is the chunk with its overlap, ``at`` its place and ``size`` the
    length without the overlap.  The last boundary is left out, since the
    pre-token before it may go on, and so is any in front of white space that
    follows white space: such a run is split by what comes after it.
    """
    head, tail = [0], []
    for m in split(text):
        end = m.end()
        if (end <= overlap or end >= size) and end < len(text) and not text[end - 1].isspace():
            if end <= overlap:
                head.append(end)
            if end >= size:
                tail.append(end)
    return {"head": [at + b for b in head], "tail": [at + b for b in tail]}


def stitch(chunks: list[dict], length: int) -> list[int]:
    """Places where a text of ``length`` can be cut, from the boundaries of its chunks in order."""
    cuts = [0]
    for before, after in zip(chunks, chunks[1:]):
        shared = set(before["tail"]).intersection(after["head"])
        if shared:
            cuts.append(min(shared))
    return [*cuts, length]


def encode_documents(docs: DataFrame, ranks_path: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """``(doc_id, n_tokens, ids_sha256, decoded_sha256)`` of every text; a null text counts as empty.

    Each distinct text of more than ``PART_CHUNKS`` chunks is encoded once, by several tasks.
    """
    part = PART_CHUNKS * chunk
    shared = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = docs.select("doc_id", text.alias("text"))

    def prepare():
        codec = Codec(shared.value, chunk, overlap)

        def digest(texts: list[str]) -> dict[str, tuple]:
            rows = [(n, hashlib.sha256(i).hexdigest(), hashlib.sha256(d).hexdigest()) for n, i, d in map(codec.both, texts)]
            return dict(zip(("n_tokens", "ids_sha256", "decoded_sha256"), zip(*rows, strict=True), strict=True))

        return digest

    short = docs.where(F.length("text") <= part)
    encoded = map_texts(short, ["doc_id"], prepare, "n_tokens long, ids_sha256 string, decoded_sha256 string")
    long = docs.where(F.length("text") > part).withColumn("key", F.sha2("text", 256))
    results = _encode_long(long.select("key", "text").dropDuplicates(["key"]), shared, chunk, overlap)
    return encoded.unionByName(long.select("doc_id", "key").join(results, "key").drop("key"))


def _encode_long(texts: DataFrame, shared, chunk: int, overlap: int) -> DataFrame:
    """One row of digests per ``key``, from pieces that are encoded in parallel."""
    part = PART_CHUNKS * chunk
    starts = F.expr(f"sequence(0, length(text) - 1, {part})")
    chunks = texts.select("key", F.length("text").alias("length"), "text", F.explode(starts).alias("at")).select(
        "key", "length", "at", F.substring("text", F.col("at") + 1, F.lit(part + overlap)).alias("text")
    )

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [
                boundaries(t, at, part, overlap)
                for t, at in zip(batch.column("text").to_pylist(), batch.column("at").to_pylist(), strict=True)
            ]
            ends = [pa.array([f[k] for f in found], pa.list_(pa.int32())) for k in ("head", "tail")]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(k) for k in ("key", "length", "at")), *ends], names=["key", "length", "at", "head", "tail"]
            )

    ends = chunks.repartition("key", "at").mapInArrow(
        split, "key string, length int, at int, head array<int>, tail array<int>"
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.to_pylist()
            cuts = [stitch(r["chunks"], r["length"]) for r in rows]
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), pa.array(cuts, pa.list_(pa.int32()))], names=["key", "cuts"]
            )

    per_text = ends.groupBy("key", "length").agg(F.sort_array(F.collect_list(F.struct("at", "head", "tail"))).alias("chunks"))
    cuts = per_text.mapInArrow(cut, "key string, cuts array<int>")
    places = F.expr("transform(sequence(1, size(cuts) - 1), i -> struct(cuts[i - 1] as start, cuts[i] as stop))")
    pieces = texts.join(cuts, "key").select("key", "text", F.explode(places).alias("p"))
    pieces = pieces.select(
        "key", F.col("p.start").alias("start"), F.substring("text", F.col("p.start") + 1, F.expr("p.stop - p.start")).alias("text")
    )

    def prepare():
        codec = Codec(shared.value, chunk, overlap)
        return lambda own: dict(zip(("n", "ids", "raw"), zip(*map(codec.both, own), strict=True), strict=True))

    coded = map_texts(pieces.repartition("key", "start"), ["key", "start"], prepare, "n long, ids binary, raw binary")
    whole = coded.groupBy("key").agg(
        F.sum("n").alias("n_tokens"), F.sort_array(F.collect_list(F.struct("start", "ids", "raw"))).alias("pieces")
    )

    def digest(name: str):
        return F.sha2(F.aggregate(f"pieces.{name}", F.lit(b""), lambda a, b: F.concat(a, b)), 256)

    return whole.select("key", "n_tokens", digest("ids").alias("ids_sha256"), digest("raw").alias("decoded_sha256"))


def document_codes(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Ids and decoded bytes of every document, as digests."""
    return encode_documents(read_documents(spark, folder), tokenizer_file("byte_bpe_50k.tiktoken", tokenizers))
