"""Tokenizer edge cases for both profiles, one document per case."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from foliodex.operators import tokenize

# (text, ascii terms, letters terms); U+0301 combining accent, U+1D400 bold A,
# U+00A0 no-break space and U+000B vertical tab appear below.
CASES = [
    ("one\ntwo three", ["one", "two", "three"], ["onetwo", "three"]),
    ("a\tb", ["a", "b"], ["ab"]),
    ("a  b", ["a", "b"], ["a", "", "b"]),
    (" a b  ", ["a", "b"], ["", "a", "b"]),
    ("don't re-use", ["dont", "reuse"], ["dont", "reuse"]),
    ("42 -- x1", ["", "", "x"], ["", "", "x"]),
    ("Été Straße", ["t", "strae"], ["été", "straße"]),
    ("", [], [""]),
    ("   ", [], []),
    ("日本 語", ["", ""], ["日本", "語"]),
    ("é", ["e"], ["e"]),
    ("a\U0001d400b", ["ab"], ["ab"]),
    ("end \n", ["end"], ["end", ""]),
    ("a b", ["ab"], ["ab"]),
    ("a\u000bb", ["ab"], ["ab"]),
    ("ΟΔΟΣ", [""], ["οδος"]),
    (None, [], []),
    ("x\r\ny", ["x", "y"], ["xy"]),
    ("\f", [], [""]),
]


@pytest.fixture(scope="module")
def corpus(spark):
    return spark.createDataFrame([(i, t) for i, (t, _, _) in enumerate(CASES)], "doc_id int, text string")


def _terms_by_doc(df):
    out: dict[int, list[str]] = {}
    for r in df.collect():
        out.setdefault(r["doc_id"], []).append(r["term"])
    return out


@pytest.mark.parametrize("profile,idx", [("ascii", 1), ("letters", 2)])
def test_profiles_match_cases(spark, corpus, profile, idx):
    # explode keeps the order of pieces within one row, so lists compare in order
    got = _terms_by_doc(tokenize.tokens(corpus.repartition(1), profile))
    for i, case in enumerate(CASES):
        assert got.get(i, []) == case[idx], (profile, case[0])


def test_mixed_splits_on_white_space_and_keeps_letters(spark):
    df = spark.createDataFrame([(1, "Été\nStraße don't 42")], "doc_id int, text string")
    assert [r["term"] for r in tokenize.tokens(df, "mixed").collect()] == ["été", "straße", "dont", ""]


def test_keep_empty_false_drops_empty_term(spark):
    df = spark.createDataFrame([(1, "42 -- x1")], "doc_id int, text string")
    assert [r["term"] for r in tokenize.tokens(df, "ascii", keep_empty=False).collect()] == ["x"]


def test_pieces_are_verbatim(spark):
    df = spark.createDataFrame([(1, "The  Cat,\tsat")], "doc_id int, text string")
    assert [r["piece"] for r in tokenize.pieces(df, "ascii").collect()] == ["The", "Cat,", "sat"]
    assert [r["piece"] for r in tokenize.pieces(df, "letters").collect()] == ["The", "", "Cat,\tsat"]
    normalized = tokenize.normalize(tokenize.pieces(df, "ascii"), "ascii")
    assert normalized.where(F.col("piece") == "Cat,").first()["term"] == "cat"


def test_unknown_profile_rejected(spark, corpus):
    with pytest.raises(ValueError):
        tokenize.tokens(corpus, "stemmed")
