"""Awkward documents, made up for the tests."""

DOCS = "doc_id long, text string, kept string, n_tokens double, _bucket int"

TEXTS = [
    None,
    "",
    " ",
    "\n\n \t\r\n",
    "a",
    "Ein Wort",
    "the cat sat on the mat\nthe cat sat on the mat\nit's 10,000 o'clock!!  We'll see   x",
    "café café 中文字 \U0001f600\U0001f600 ΣΑΣ İstanbul",
    "tabs\tand\x0bvertical\x0cfeeds\x1cunits\x85next wide",
    "say <|endoftext|> or <|startoftext|><|endoftext|>now <|endoftext",
    "word " * 9_000,
    "x" * 5_000,
    "   leading and trailing   ",
    "can't won't I'm you're they'd 's 't",
]


def odd_documents(spark):
    """Every text, some rows repeated, null keys, and extra columns named like results."""
    rows = [(i, t, "mine", 0.5, 7) for i, t in enumerate(TEXTS)]
    rows += [rows[6], rows[6], rows[10], (None, "no key at all", None, None, None), (None, None, None, None, None)]
    return spark.createDataFrame(rows, DOCS).repartition(3)


def no_documents(spark):
    return spark.createDataFrame([], DOCS)
