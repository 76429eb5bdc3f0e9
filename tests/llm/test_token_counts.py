from tokenizers import Tokenizer

from foliodex.llm import token_counts
from foliodex.llm.common import tokenizer_file
from tests.llm.odd_texts import TEXTS, no_documents, odd_documents


def test_counts_equal_the_library(spark):
    path = tokenizer_file("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    rows = token_counts.count_tokens(odd_documents(spark), path).collect()
    assert len(rows) == len(TEXTS) + 5
    for r in rows:
        if r.doc_id is not None:
            text = TEXTS[r.doc_id] or ""
            assert (r.n_bytes, r.n_tokens) == (len(text.encode()), len(library.encode(text, add_special_tokens=False).ids))
    assert token_counts.count_tokens(no_documents(spark), path).collect() == []


def test_every_character_between_letters():
    path = tokenizer_file("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as file:
        source = file.read()
    count = token_counts.counter(source, token_counts.whole_tokens(library))
    texts = [f"a {chr(c)}{chr(c)} b{chr(c)}c" for c in range(0x3000) if not 0xD800 <= c < 0xE000]
    assert count(texts) == [len(e.ids) for e in library.encode_batch(texts, add_special_tokens=False)]


def test_forgetting_changes_nothing(monkeypatch):
    path = tokenizer_file("byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        source = file.read()
    texts = [t or "" for t in TEXTS]
    expected = token_counts.counter(source, [])(texts)
    monkeypatch.setattr(token_counts, "REMEMBERED", 1)
    count = token_counts.counter(source, [])
    assert [n for t in texts for n in count([t])] == expected
