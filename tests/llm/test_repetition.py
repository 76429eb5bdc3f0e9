import re
from collections import Counter

from hypothesis import given
from hypothesis import strategies as st

from foliodex.llm import repetition
from tests.llm.odd_texts import TEXTS, no_documents, odd_documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def counted(text: str) -> tuple:
    """The counts by plain comparison of words, windows and lines."""
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    times = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(8)}
    lines = text.split("\n")
    dup = sum(1 for i, line in enumerate(lines) if WORD.search(line) and line in lines[:i])
    symbols = sum(text.count(c) for c in "#*$%&|<>")
    failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
    return len(words), sum(map(len, words)), symbols, dup, len(repeated), failed


@given(st.lists(st.sampled_from(["a", "b", "é#", "a\n", "\n", "\t", "<b>"]), max_size=60).map(" ".join))
def test_counts_against_plain_comparison(text):
    assert repetition.measure(text.encode())[:6] == counted(text)


def test_odd_documents(spark):
    rows = repetition.judge(odd_documents(spark)).collect()
    assert len(rows) == len(TEXTS) + 5
    for r in rows:
        if r.doc_id is not None:
            assert tuple(r)[1:7] == counted(TEXTS[r.doc_id] or "")
    assert repetition.judge(no_documents(spark)).collect() == []


def test_prose_stays_and_loops_go():
    prose = " ".join(f"word{i * 7919 % 101}" for i in range(90))
    assert repetition.measure(prose.encode())[6]
    assert not repetition.measure("\n".join(["Read more about our cookies and your choices here today"] * 9).encode())[6]
    half = "\n".join([prose, "a short menu line"] + ["Home News Sport Weather Contact"] * 20)
    assert not repetition.measure(half.encode())[6]
