"""Token counts with a shortcut for pre-tokens that are one token by themselves.

Before the job starts, every string of the vocabulary is encoded once.  Those
that come back as a single token are proven to cost one wherever they stand as
a pre-token, because a byte-level BPE merges only inside pre-tokens.  The tasks
split texts into pre-tokens, count the proven ones directly and merge only the
others, each once while it is remembered.
"""

from __future__ import annotations

from collections.abc import Callable

import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from foliodex.llm.common import map_texts, read_documents, tokenizer_file

PRE_TOKEN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

# Merged pre-tokens that a task remembers before it starts afresh.
REMEMBERED = 300_000


def whole_tokens(tokenizer: Tokenizer) -> list[str]:
    """Vocabulary strings that are one pre-token and encode alone as one token."""
    special = {t.content for t in tokenizer.get_added_tokens_decoder().values()}
    ids = range(tokenizer.get_vocab_size())
    strings = {s for s in tokenizer.decode_batch([[i] for i in ids], skip_special_tokens=False)}
    strings = sorted(s for s in strings if s and "�" not in s and s not in special)
    split = regex.compile(PRE_TOKEN)
    codes = tokenizer.encode_batch(strings, add_special_tokens=False)
    return [s for s, code in zip(strings, codes, strict=True) if len(code.ids) == 1 and split.fullmatch(s)]


def counter(tokenizer_json: str, proven: list[str]) -> Callable[[list[str]], list[int]]:
    """A function that counts the tokens of each text as the tokenizer would.

    The names of special tokens inside a text count as one token each, as the
    library does by default.
    """
    tokenizer = Tokenizer.from_str(tokenizer_json)
    find = regex.compile(PRE_TOKEN).findall
    special = [regex.escape(t.content) for t in tokenizer.get_added_tokens_decoder().values()]
    cut = regex.compile("|".join(special)) if special else None
    proven_costs = dict.fromkeys(proven, 1)
    costs = dict(proven_costs)

    def count(texts: list[str]) -> list[int]:
        nonlocal costs
        pieces, extra = [], []
        for text in texts:
            parts = cut.split(text) if cut else [text]
            extra.append(len(parts) - 1)
            pieces.append(find(text) if len(parts) == 1 else [p for part in parts for p in find(part)])
        unknown = list(set().union(*pieces).difference(costs))
        if len(costs) + len(unknown) > len(proven_costs) + REMEMBERED:
            costs = dict(proven_costs)
            unknown = list(set().union(*pieces).difference(costs))
        for start in range(0, len(unknown), 10_000):
            some = unknown[start : start + 10_000]
            costs.update(zip(some, (len(c.ids) for c in tokenizer.encode_batch_fast(some, add_special_tokens=False)), strict=True))
        return [sum(map(costs.__getitem__, own)) + n for own, n in zip(pieces, extra, strict=True)]

    return count


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """``(doc_id, n_bytes, n_tokens)`` of every text; a null text has 0 of both."""
    spark = docs.sparkSession
    with open(tokenizer_path, encoding="utf-8") as file:
        source = file.read()
    shared = spark.sparkContext.broadcast((source, whole_tokens(Tokenizer.from_str(source))))

    def prepare():
        count = counter(*shared.value)
        return lambda texts: {"n_tokens": count(texts)}

    sized = docs.select("doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    return map_texts(sized, ["doc_id", "n_bytes"], prepare, "n_tokens long")


def document_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None, limit: int = 1024) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more than ``limit`` tokens."""
    counts = count_tokens(read_documents(spark, folder), tokenizer_file("byte_bpe_50k.json", tokenizers))
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
