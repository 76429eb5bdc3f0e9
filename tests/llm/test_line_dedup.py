import random

from hypothesis import given
from hypothesis import strategies as st

from foliodex.llm import line_dedup
from tests.llm.odd_texts import TEXTS, no_documents, odd_documents

short = st.text("abc", max_size=12)


def distance(x: str, y: str) -> int:
    row = list(range(len(y) + 1))
    for i, a in enumerate(x, 1):
        before, row = row, [i]
        for j, b in enumerate(y, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (a != b)))
    return row[-1]


@given(short, short, st.integers(0, 4))
def test_within_against_the_whole_matrix(x, y, edits):
    assert line_dedup.within(x, y, edits) == (distance(x, y) <= edits)


def changed(line: str, edits: int, rng: random.Random) -> str:
    for _ in range(edits):
        at = rng.randrange(len(line))
        line = line[:at] + rng.choice(["", "x", "yz"[: rng.randrange(3)]]) + line[at + rng.randrange(2) :]
    return line


@given(st.text("abcdeéßяж語 "), st.text("abcdeéßяж語 "))
def test_an_edit_changes_at_most_two_bits(x, y):
    marks = line_dedup.letter_marks([x.encode(), b"between", y.encode()])
    assert sum(bin(int(m[0] ^ m[2]) % 2**64).count("1") for m in marks.values()) <= 2 * distance(x, y)


def test_near_copies_against_all_pairs(spark):
    rng = random.Random(5)
    lines = []
    for _ in range(25):
        line = "".join(rng.choices("ab é", k=rng.choice([29, 31, 40, 90])))
        lines += [changed(line, rng.randrange(4), rng) for _ in range(12)]
    lines = [(i, line, rng.randrange(60)) for i, line in enumerate(sorted(set(lines)))]
    table = spark.createDataFrame(lines, "line_id long, line string, first long")
    found = line_dedup.near_copies(line_dedup.with_marks(table), 2).collect()
    long = [(first, line, i) for i, line, first in lines if len(line) >= line_dedup.MIN_CHARS]
    expected = {y[2] for x in long for y in long if x < y and distance(x[1], y[1]) <= 2}
    assert len(expected) < len(long) and sorted(r.line_id for r in found) == sorted(expected)


def test_later_lines_go(spark):
    notice = "All rights reserved by the authors, 2019 edition"
    rows = [
        (1, f"first\n{notice}\nfirst\n\n"),
        (2, f"second\n{notice}\n\n"),
        (3, f"{notice.replace('2019', '2024')}\nthird\nfirs"),
        (4, None),
    ]
    found = line_dedup.repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_lines, r.dropped) for r in found} == {1: (5, [2]), 2: (4, [1]), 3: (3, [0]), 4: (0, [])}


def test_documents_without_an_id(spark):
    texts = ["alone one\nshared by both", "alone two\nanother\nshared by both", "alone one\nand named"]
    rows = [(None, texts[0]), (None, texts[1]), (3, texts[2])]
    found = line_dedup.repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    dropped = {r.n_lines: [] for r in found if r.doc_id is None} | {r.n_lines: r.dropped for r in found if r.doc_id is None}
    assert [r.dropped for r in found if r.doc_id == 3] == [[]]
    assert dropped in ({2: [0, 1], 3: []}, {2: [0], 3: [2]})


def test_short_lines_on_request(spark):
    docs = spark.createDataFrame([(1, "in 2019"), (2, "in 2020"), (3, "a"), (4, "on")], "doc_id long, text string")
    found = {r.doc_id: r.dropped for r in line_dedup.repeated_lines(docs, least=0).collect()}
    assert found == {1: [], 2: [0], 3: [], 4: [0]}
    assert not any(r.n_dropped for r in line_dedup.repeated_lines(docs).collect())


def test_odd_documents(spark):
    rows = line_dedup.repeated_lines(odd_documents(spark)).collect()
    assert len(rows) == len(TEXTS) + 5
    assert [r.dropped for r in rows if r.doc_id == 6] == [[1]] * 3
    assert all(not r.dropped for r in rows if r.doc_id != 6)
    assert line_dedup.repeated_lines(no_documents(spark)).collect() == []
