import random

import corpus_pipeline
from foliodex.llm.common import DOCUMENTS

WORDS = "the of and to in that was with for his are this have from they which would there".split()


def test_each_stage_takes_effect(spark, tmp_path):
    rng = random.Random(1)

    def prose(n: int) -> str:
        """Made-up lines of common words."""
        return "\n".join(" ".join(rng.choices(WORDS, k=15)) + f" {rng.random()}" for _ in range(n))

    texts = {i: prose(6) for i in range(30)}
    texts |= {40: None, 41: "12345 !!", 42: "too short", 43: "\n".join(["again and again the same words stand here"] * 9)}
    texts |= {50: texts[3], 51: texts[4] + "\nand one more line of the other kind that was not there before, with many words in it to keep"}
    rows = [(i, t, "en" if i % 2 else None, "made up", 0) for i, t in texts.items()]
    spark.createDataFrame(rows, DOCUMENTS).write.parquet(f"{tmp_path}/documents.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in packed} == {*range(30), 51}
    assert all(len(r.ids) == r.length and r.ids[-1] == 1 for r in packed)
    assert len({r.sequence_id for r in packed}) == -(-sum(r.length for r in packed) // 4096)


def test_a_copy_with_a_fifth_more_words_goes(spark):
    words = [f"w{i}" for i in range(1_200)]
    texts = {1: words[:1_000], 2: words, 3: words[:1_000] + [f"x{i}" for i in range(260)]}
    docs = spark.createDataFrame([(i, " ".join(t), "en", "made up", 0) for i, t in texts.items()], DOCUMENTS)
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    assert {r.doc_id for r in kept.collect()} == {1, 3}


def test_missing_and_repeated_ids(spark):
    one, two, three = (" ".join(f"{c}{i}" for i in range(50)) for c in "abc")
    rows = [(None, one), (None, two), (None, two), (5, three), (5, three), (None, three), (4, three)]
    docs = spark.createDataFrame([(i, t, "en", "made up", 0) for i, t in rows], DOCUMENTS)
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()
    assert sorted((r.text, r.doc_id) for r in kept) == [(one, None), (two, None), (three, 4)]


def test_unlabelled_documents_stay(spark):
    rows = [(i, text, None, "made up", 0) for i, text in enumerate(["one text", None, "another"])]
    kept = corpus_pipeline.keep_known_languages(spark, spark.createDataFrame(rows, DOCUMENTS), "")
    assert {r.doc_id for r in kept.collect()} == {0, 1, 2}


def test_lines_of_documents_without_an_id(spark):
    line = "a line that two documents without an id have in common"
    rows = [(None, f"{line}\nown words of the first"), (None, f"own words of the second\n{line}"), (7, line)]
    docs = spark.createDataFrame([(i, t, "en", "made up", 0) for i, t in rows], DOCUMENTS).coalesce(1)
    kept = corpus_pipeline.drop_repeated_lines(spark, docs, "").collect()
    assert {r.text for r in kept} == {rows[0][1], "own words of the second"}


def test_no_documents(spark, tmp_path):
    spark.createDataFrame([], DOCUMENTS).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
