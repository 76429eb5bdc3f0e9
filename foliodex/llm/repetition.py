"""Quality rules by repetition coverage.

Each text's words become numbers, and rolling hashes of several n-gram lengths
are compared inside the text.  The share of characters that lie in repeated
n-grams or repeated lines tells boilerplate and looping text from prose.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from foliodex.llm.common import map_texts, read_documents

# A text fails when more than this share of its word characters lies in n-grams
# of that many words that occur at least twice.
MAX_COVERAGE = {5: 0.50, 8: 0.35, 10: 0.30}
# The same for repeated lines, whose first occurrence does not count.
MAX_LINE_COVERAGE = 0.30
MIN_WORDS = 20
WINDOW = 8
MAX_REPEATED_PERCENT = 30

SYMBOLS = b"#*$%&|<>"
_NOT_SYMBOLS = bytes(sorted(set(range(256)) - set(SYMBOLS)))
_CONTINUATION = bytes(range(0x80, 0xC0))
_BASE = np.uint64(0x9E3779B97F4A7C15)


def repeated_words(numbers: np.ndarray, n: int) -> np.ndarray:
    """Marks the words that lie in an ``n``-word window found at least twice.

    ``numbers`` holds one 64-bit number per word, equal for equal words.
    """
    size = len(numbers) - n + 1
    marks = np.zeros(len(numbers), bool)
    if size < 2:
        return marks
    hashes = np.zeros(size, np.uint64)
    for k in range(n):
        hashes = hashes * _BASE + numbers[k : k + size]
    order = np.argsort(hashes)
    ordered = hashes[order]
    same = ordered[1:] == ordered[:-1]
    if not same.any():
        return marks
    found = np.zeros(size + 1, np.int64)
    found[order[1:][same]] = 1
    found[order[:-1][same]] = 1
    steps = np.zeros(len(numbers) + 1, np.int64)
    steps[:size] += found[:size]
    steps[n : n + size] -= found[:size]
    return np.cumsum(steps[:-1]) > 0


def _scramble(x: np.ndarray) -> np.ndarray:
    x = (x + np.uint64(1)) * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(31)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(29))


def _characters(data: bytes) -> int:
    return len(data.translate(None, _CONTINUATION))


def measure(text: bytes) -> tuple:
    """Counts and the verdict for one UTF-8 text, in the order of ``COLUMNS``."""
    words = text.split()  # bytes split at ASCII white space only
    n_words = len(words)
    word_chars = _characters(b"".join(words))
    seen: set[bytes] = set()
    n_dup_lines = dup_chars = 0
    for line in text.split(b"\n"):
        if line in seen:
            n_dup_lines += 1
            dup_chars += _characters(b"".join(line.split()))
        elif line and not line.isspace():
            seen.add(line)
    ids: dict[bytes, int] = {}
    numbers = _scramble(np.fromiter((ids.setdefault(w, len(ids)) for w in words), np.uint64, n_words))
    marks = repeated_words(numbers, WINDOW)
    n_repeated = int(np.count_nonzero(marks))
    base_failed = n_words < MIN_WORDS or 100 * n_repeated > MAX_REPEATED_PERCENT * n_words
    coverage = {}
    lengths = None
    for n in MAX_COVERAGE:
        own = marks if n == WINDOW else repeated_words(numbers, n)
        if own.any():
            if lengths is None:
                lengths = np.fromiter(map(_characters, words), np.int64, n_words)
            coverage[n] = int(lengths[own].sum()) / word_chars
        else:
            coverage[n] = 0.0
    line_coverage = dup_chars / word_chars if word_chars else 0.0
    kept = (
        not base_failed
        and line_coverage <= MAX_LINE_COVERAGE
        and all(coverage[n] <= most for n, most in MAX_COVERAGE.items())
    )
    n_symbols = len(text.translate(None, _NOT_SYMBOLS))
    return n_words, word_chars, n_symbols, n_dup_lines, n_repeated, base_failed, kept, line_coverage, coverage[5], coverage[10]


COLUMNS = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, dup_line_coverage double, coverage_5 double, coverage_10 double"
)


def _measure_all(texts: Iterable[bytes]) -> dict[str, tuple]:
    names = [c.split()[0] for c in COLUMNS.split(", ")]
    return dict(zip(names, zip(*map(measure, texts), strict=True), strict=True))


def judge(docs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The columns ``keep`` (``doc_id``), the counts and the verdict ``kept`` of every text.

    Words are runs without ASCII white space.  A text without words, null
    texts included, fails for having too few.
    """
    return map_texts(docs, keep or ["doc_id"], lambda: _measure_all, COLUMNS, as_bytes=True)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Repetition counts and verdict of every document."""
    return judge(read_documents(spark, folder))
