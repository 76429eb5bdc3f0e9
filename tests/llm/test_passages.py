import random
import re
from collections import Counter

import numpy as np
import pytest

from foliodex.llm import passages
from tests.llm.odd_texts import no_documents, odd_documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def expected(docs, size):
    """Every passage of every text, counted as a tuple of words."""
    words = [(doc_id, WORD.findall(text or "")) for doc_id, text in docs]
    places = Counter(tuple(ws[i : i + size]) for _, ws in words for i in range(len(ws) - size + 1))
    out = Counter()
    for doc_id, ws in words:
        gone = {i + k for i in range(len(ws) - size + 1) if places[tuple(ws[i : i + size])] > 1 for k in range(size)}
        out[doc_id, len(ws), len(gone), " ".join(w for i, w in enumerate(ws) if i not in gone)] += 1
    return out


def cleaned(docs, size=passages.WORDS, phrase=passages.PHRASE):
    return Counter(tuple(r) for r in passages.drop_passages(docs, ["doc_id"], size, phrase).collect())


def test_odd_documents(spark):
    docs = odd_documents(spark)
    assert cleaned(docs) == expected([(r.doc_id, r.text) for r in docs.collect()], 35)


@pytest.mark.parametrize(("size", "phrase"), [(35, 8), (9, 8), (5, 2)])
def test_passages_that_texts_share_in_part(spark, monkeypatch, size, phrase):
    monkeypatch.setattr(passages, "SHARD_BYTES", 2_000)
    draw = random.Random(size)
    words = [f"w{i}" for i in range(9)] + ["é中", " ", "X", "x"]
    common = [draw.choices(words, k=120) for _ in range(4)]
    rows = []
    for i in range(120):
        text = draw.choices(words + [str(i)] * 9, k=draw.randrange(60))
        for _ in range(draw.randrange(3)):
            start = draw.randrange(90)
            text += draw.choice(common)[start : start + draw.choice([size - 1, size, size + 1, 60])] + [f"own{draw.random()}"] * draw.randrange(3)
        rows.append((i, draw.choice([" ", "\n", "\t \x0b"]).join(text)))
    rows += [(500, " ".join(["same"] * (size + 1))), (501, " ".join(["once"] * size)), (502, " ".join(common[0])), (502, " ".join(common[0]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    assert cleaned(docs, size, phrase) == expected(rows, size)


def test_no_documents(spark):
    assert cleaned(no_documents(spark)) == Counter()


def test_every_passage_names_a_phrase_of_its_own():
    reader = passages.Reader(9, 4)
    words, firsts = reader.words([b"a b c a b c a b c a b c", b"", b"x a b c a b c a b c a b c y"])
    assert list(firsts) == [0, 12, 12, 26]
    named = set(reader.named(words, firsts))
    assert all(named.intersection(range(i, i + 6)) for i in reader.whole(firsts))
    same = reader.passages(words, np.array([0, 3, 13]))
    assert len(set(same.tolist())) == 1
