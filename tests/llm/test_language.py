import random

from foliodex.llm import language
from tests.llm.odd_texts import TEXTS, no_documents, odd_documents

WORDS = {
    "en": "the of and to in that was with for his are this have from they which would there".split(),
    "de": "der die und nicht von sie ist des sich mit dem dass er es ein ich auf so eine auch".split(),
}


def written(lang: str, n: int, seed: int) -> str:
    """Made-up prose of common words."""
    return " ".join(random.Random(seed).choices(WORDS[lang], k=n))


def test_held_out_texts_get_their_language(spark):
    rows = [(i, written(lang, 60, i), lang) for i in range(120) for lang in WORDS]
    rows += [(i, None, "en") for i in range(5)] + [(i, "text without a label", None) for i in range(5)]
    learned = language.learn(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert set(learned) == set(WORDS)
    new = [(1_000 + i, written(lang, 12, 1_000 + i), lang) for i in range(50) for lang in WORDS]
    new.append((5_000, written("de", 30_000, 1), "de"))
    found = language.predict(spark.createDataFrame(new, "doc_id long, text string, lang string"), learned, ["doc_id", "lang"])
    right = [r.lang == r.lang_pred for r in found.collect()]
    assert sum(right) >= 0.97 * len(right)


def test_odd_documents(spark):
    learned = {lang: language._letters(written(lang, 500, 0)) for lang in WORDS}
    rows = language.predict(odd_documents(spark), learned).collect()
    assert len(rows) == len(TEXTS) + 5
    for r in rows:
        assert 0 <= r.score <= 1
        if r.doc_id is not None:
            has_letter = any(c.isalpha() for c in TEXTS[r.doc_id] or "")
            assert (r.lang_pred == "und") == (not has_letter)
            assert has_letter or r.rejected
    assert language.predict(no_documents(spark), learned).collect() == []


def test_without_labels_nothing_is_known(spark):
    assert language.learn(spark.createDataFrame([], "doc_id long, text string, lang string")) == {}
    assert {r.lang_pred for r in language.predict(odd_documents(spark), {}).collect()} == {"und"}
