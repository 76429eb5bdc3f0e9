"""Language-model scores of whole texts, learned from the corpus.

The words of the training texts are counted once.  These counts give the plain
score.  For the context-mixing model, a text is a sequence of common words, one
end, and gaps where rarer words stand.  What fills a gap is a word that training
has counted, found by a join, so these counts grow with the corpus; or a new
word, which a second model spells byte by byte.

What is sent to the tasks is bounded: the common words and the counters of both
models, whose number follows the corpus up to ``MOST_SLOTS`` a context.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foliodex.llm import context_mixing as cm
from foliodex.llm.common import map_texts, read_documents, store, text_bucket

END = b"\n"
# Symbols of the text model before the common words.
GAP_SYMBOL, END_SYMBOL = 0, 1
# At most so many words are common; each occurs so often and has at most so many bytes.
COMMON_WORDS, COMMON_TIMES, COMMON_BYTES = 150_000, 3, 64
# Distinct words that a task counts before it hands them on.
HELD_WORDS = 400_000
# Counters of one context: one for so many symbols learned from, within these bounds. Bytes follow each other in fewer ways than words.
TEXT_SHARE, SPELLING_SHARE = 1, 8
FEWEST_SLOTS, MOST_SLOTS = 1 << 12, 1 << 23
# Symbols behind one partial table, and the pairs of numbers in a block of it.
TABLE_SYMBOLS = 5_000_000
BLOCK = 1 << 18
# One in so many training sequences is not counted but teaches the model what to start with.
TEACHERS = 64
# Bytes of the texts, or of the words, that are worked on together.
RUN_BYTES = 300_000
# How many symbols before the next one the contexts reach: words of a text, bytes of a word.
TEXT_ORDERS, SPELLING_ORDERS = (1, 2), (2, 4)

Sequences = tuple[np.ndarray, np.ndarray]


def count_words(docs: DataFrame) -> DataFrame:
    """``(word, n)``: how often the texts hold each word, and one end per text as the word of a line feed.

    Words are runs without ASCII white space, as bytes, with A to Z in lower case.
    """

    def rows(counts: Counter) -> pa.RecordBatch:
        columns = [pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())]
        return pa.RecordBatch.from_arrays(columns, names=["word", "n"])

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            counts[END] += batch.num_rows
            for text in batch.column("text").cast(pa.large_binary()):
                counts.update((text.as_py() or b"").lower().split())
                if len(counts) > HELD_WORDS:
                    yield rows(counts)
                    counts = Counter()
        if counts:
            yield rows(counts)

    return docs.select("text").mapInArrow(work, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def common_from(words: DataFrame) -> int:
    """The count from which on words are common, so that there are at most ``COMMON_WORDS`` of them."""
    # Counts are grouped by their size, eight groups to a doubling.
    group = F.floor(F.log2("n") * 8)
    groups = words.where(F.col("n") >= COMMON_TIMES).groupBy(group.alias("size")).agg(F.min("n").alias("least"), F.count("*").alias("words"))
    least, held = None, 0
    for row in sorted(groups.collect(), key=lambda r: -r["size"]):
        held += row["words"]
        if held > COMMON_WORDS:
            break
        least = row["least"]
    return least if least is not None else 1 << 62


def cut(items: Iterable[bytes], size: int) -> Iterator[list[bytes]]:
    """Items in runs of about ``size`` bytes; a longer one is not cut."""
    run: list[bytes] = []
    held = 0
    for item in items:
        run.append(item)
        held += len(item)
        if held > size:
            yield run
            run, held = [], 0
    if run:
        yield run


def read_texts(ids: dict[bytes, int], texts: list[bytes]) -> Sequences:
    """The common words and gaps of each text, and its end."""
    symbols, sizes = [], []
    for text in texts:
        own = [ids.get(w, GAP_SYMBOL) for w in text.lower().split()]
        own.append(END_SYMBOL)
        symbols.append(np.array(own, np.int64))
        sizes.append(len(own))
    return np.concatenate(symbols), np.array(sizes)


def spell(words: list[bytes]) -> Sequences:
    """The bytes of each word and a space."""
    return np.frombuffer(b" ".join(words) + b" ", np.uint8).astype(np.int64), np.array([len(w) + 1 for w in words])


def train(rows: DataFrame, read: Callable[[list[bytes]], Sequences], counts: np.ndarray, orders: tuple[int, int], share: int) -> tuple[Broadcast, cm.Start]:
    """A model of the sequences that ``read`` makes of the one column of ``rows``, and what new sequences start with.

    ``counts`` tells about how often each symbol occurs in them; each context has
    a counter for every ``share`` of these.
    """
    n_symbols = int(counts.sum())
    slots = min(max(1 << (n_symbols // share).bit_length(), FEWEST_SLOTS), MOST_SLOTS)
    layout = cm.Layout(cm.Tree(counts), orders, slots)
    spark, name = rows.sparkSession, rows.columns[0]
    shared = spark.sparkContext.broadcast((layout, read))
    teaches = F.pmod(F.xxhash64(name), F.lit(TEACHERS)) == 0

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequences]:
        read = shared.value[1]
        items = (item.as_py() or b"" for batch in batches for item in batch.column(0).cast(pa.large_binary()))
        return map(read, cut(items, RUN_BYTES))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        layout = shared.value[0]
        table = np.zeros(2 * layout.cells, np.int32)
        for symbols, sizes in runs(batches):
            layout.count(table, symbols, sizes)
        for block, start in enumerate(range(0, len(table), 2 * BLOCK)):
            part = table[start : start + 2 * BLOCK]
            if part.any():
                packed = pa.compress(part.tobytes(), codec="zstd", asbytes=True)
                yield pa.RecordBatch.from_pydict({"block": pa.array([block], pa.int32()), "counts": pa.array([packed], pa.binary())})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells, sums = shared.value[0].cells, {}
        for batch in batches:
            for block, counts in zip(*batch.columns, strict=True):
                size = 2 * min(BLOCK, cells - block.as_py() * BLOCK)
                part = np.frombuffer(pa.decompress(counts.as_py(), 4 * size, codec="zstd"), np.int32)
                sums[block.as_py()] = sums.get(block.as_py(), 0) + part.astype(np.int64)
        for block, total in sums.items():
            yield pa.RecordBatch.from_pydict({"block": pa.array([block], pa.int32()), "odds": pa.array([cm.odds(total).tobytes()], pa.binary())})

    parts = rows.where(~teaches).coalesce(max(1, round(n_symbols / TABLE_SYMBOLS))).mapInArrow(count, "block int, counts binary")
    table = np.zeros(layout.cells, np.int8)
    for row in parts.repartition(32, "block").mapInArrow(add, "block int, odds binary").toLocalIterator():  # as many rows as blocks
        part = np.frombuffer(row["odds"], np.int8)
        table[row["block"] * BLOCK :][: len(part)] = part
    known = spark.sparkContext.broadcast(cm.Model(layout, table))

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start = cm.PLAIN
        for symbols, sizes in runs(batches):
            start = known.value.learn(symbols, sizes, start)
        yield pa.RecordBatch.from_pydict({f: pa.array([v.tobytes()], pa.binary()) for f, v in start._asdict().items()})

    learned = rows.where(teaches).mapInArrow(learn, ", ".join(f"{f} binary" for f in cm.Start._fields)).collect()  # one small row per task
    shared.destroy()  # all that needs it has been collected
    return known, cm.merged([cm.Start(*(np.frombuffer(v).reshape(p.shape) for v, p in zip(r, cm.PLAIN, strict=True))) for r in learned])


def byte_counts(words: DataFrame) -> np.ndarray:
    """How often each byte value occurs in the words, with a space after each."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(256, np.int64)
        for batch in batches:
            if batch.num_rows:
                total += np.bincount(spell(batch.column("word").to_pylist())[0], minlength=256)
        yield pa.RecordBatch.from_pydict({"byte": pa.array(range(256), pa.int32()), "n": pa.array(total)})

    counts = np.zeros(256, np.int64)
    for row in words.select("word").mapInArrow(work, "byte int, n long").groupBy("byte").agg(F.sum("n").alias("n")).collect():
        counts[row["byte"]] = row["n"]
    return counts


def score(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Scores of every text, and what they rest on.

    ``(doc_id, n_tokens, n_known, train_tokens, base_score, score, bits_per_byte)``.
    Tokens are the words of a text, in lower case, and one end; a null text has
    only the end.  ``base_score`` adds up the log10 of each token's smoothed
    frequency in ``training``; ``score`` is the model's log10 probability of
    the whole sequence of tokens, whatever white space stands between them.
    ``bits_per_byte`` spreads it over the bytes of the tokens, each with one
    byte after it.
    """
    spark = docs.sparkSession
    words = store(count_words(training), "words")
    often = (F.col("n") >= common_from(words)) & (F.octet_length("word") <= COMMON_BYTES) | (F.col("word") == F.lit(END))
    n, rare = F.col("n"), ~often
    totals = words.agg(
        F.sum("n"), F.count("*"), F.sum(F.when(rare, n)), F.count_if(rare), F.count_if(rare & (n == 1)), F.count_if(rare & (n == 2))
    ).first()
    n_tokens, n_words, in_gaps, n_rare, once, twice = (x or 0 for x in totals)
    below = float(np.log10(n_tokens + n_words + 1))
    common = {bytes(r["word"]): r["n"] for r in words.where(often).toLocalIterator()}
    ends = common.pop(END, 0)
    ids = {w: i for i, w in enumerate(common, END_SYMBOL + 1)}
    counts = np.array([in_gaps, ends, *common.values()], np.int64)
    text_model, text_start = train(training.select("text"), partial(read_texts, ids), counts, TEXT_ORDERS, TEXT_SHARE)
    rest = words.where(rare)
    spelling, spelling_start = train(rest.select("word"), spell, byte_counts(rest), SPELLING_ORDERS, SPELLING_SHARE)
    costs = np.log10(np.array([0, ends, *common.values()]) + 1) - below
    shared = spark.sparkContext.broadcast((ids, costs))

    def prepare():
        ids, costs = shared.value
        model = text_model.value

        def all_texts(texts: list[bytes]) -> dict[str, list]:
            n = len(texts)
            n_tokens, n_gaps, n_bytes = np.zeros(n, np.int64), np.zeros(n, np.int64), np.zeros(n, np.int64)
            base, bits, rare = np.zeros(n), np.zeros(n), [None] * n
            # Texts of like length go together, so that few steps serve many of them.
            order = sorted(range(n), key=lambda i: len(texts[i]))
            begin = 0
            for run in cut((texts[i] for i in order), RUN_BYTES):
                at = order[begin : begin + len(run)]
                begin += len(run)
                symbols, sizes = read_texts(ids, run)
                owner = np.repeat(np.arange(len(run)), sizes)
                n_tokens[at], bits[at] = sizes, model.bits(symbols, sizes, text_start)
                n_gaps[at] = np.bincount(owner, symbols == GAP_SYMBOL, len(run))
                base[at] = np.bincount(owner, np.where(symbols == GAP_SYMBOL, 0, costs[symbols]), len(run))
                for i, text in zip(at, run, strict=True):
                    own = text.lower().split()
                    n_bytes[i] = sum(map(len, own)) + len(own) + 1
                    new = Counter(w for w in own if w not in ids)
                    rare[i] = [{"word": w, "times": t} for w, t in new.items()]
            scores = -bits * np.log10(2)
            return {"n_tokens": n_tokens, "n_gaps": n_gaps, "n_bytes": n_bytes, "base": base, "own": scores, "rare": rare}

        return all_texts

    # A word in a gap was counted in training, with a part of each count left for new words; those are spelled.
    taken = once / (once + 2 * twice) if once and twice else 0.5
    left = float(np.log10(taken * n_rare / in_gaps)) if n_rare else 0.0

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.column("n").to_numpy(zero_copy_only=False)
            times = batch.column("times").to_numpy()
            own = np.log10(np.maximum(n - taken, 1e-9) / max(in_gaps, 1))
            new = np.flatnonzero(n == 0)
            begin = 0
            for run in cut(batch.column("word").take(pa.array(new)).to_pylist(), RUN_BYTES):
                own[new[begin : begin + len(run)]] = left - spelling.value.bits(*spell(run), spelling_start) * np.log10(2)
                begin += len(run)
            columns = [batch.column("row"), pa.array(times * (n > 0)), pa.array(times * (np.log10(n + 1) - below)), pa.array(times * own)]
            yield pa.RecordBatch.from_arrays(columns, names=["row", "known", "base", "own"])

    schema = "n_tokens long, n_gaps long, n_bytes long, base double, own double, rare array<struct<word: binary, times: long>>"
    scored = map_texts(docs, ["doc_id"], prepare, schema, as_bytes=True)
    scored = store(scored.withColumn("row", F.monotonically_increasing_id()), "scored")
    gaps = scored.select("row", F.inline("rare")).join(rest, "word", "left")
    # Only new words are spelled, so only these are handed on.
    gaps = gaps.select("row", "times", F.coalesce("n", F.lit(0)).alias("n"), F.when(n.isNull(), F.col("word")).alias("word"))
    filled = gaps.mapInArrow(fill, "row long, known long, base double, own double").groupBy("row")
    sums = filled.agg(*(F.sum(c).alias(f"gap_{c}") for c in ("known", "base", "own")))
    whole = F.col("own") + F.coalesce("gap_own", F.lit(0.0))
    return scored.join(sums, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_tokens") - F.col("n_gaps") + F.coalesce("gap_known", F.lit(0)) - F.lit(int(not ends))).alias("n_known"),
        F.lit(n_tokens).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("gap_base", F.lit(0.0))).alias("base_score"),
        whole.alias("score"),
        (-whole / F.lit(float(np.log10(2))) / F.col("n_bytes")).alias("bits_per_byte"),
    )


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all documents by a model of six sevenths of them."""
    docs = read_documents(spark, folder)
    held_out = text_bucket("doc_id", 7) == 2
    scores = score(docs, docs.where(~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])
