"""The distributed ranking against a brute-force numbering, including a group spanning many partitions."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from foliodex.operators.ranking import rank_within


def _brute(rows, group_key):
    out = {}
    by_group: dict = {}
    for r in rows:
        by_group.setdefault(group_key(r), []).append(r)
    for members in by_group.values():
        for i, r in enumerate(sorted(members, key=lambda r: (-r[2], r[1])), start=1):
            out[(r[0], r[1])] = i
    return out


def test_matches_brute_force_with_a_hot_group(spark):
    rnd = random.Random(3)
    rows = []
    for g in range(40):
        size = 3000 if g == 7 else rnd.randint(1, 30)
        for d in range(size):
            rows.append((None if g == 11 else g, f"d{d:05d}", rnd.randint(1, 5)))
    df = spark.createDataFrame(rows, "g int, doc_id string, score bigint")
    ranked = rank_within(df, ["g"], [F.desc("score"), F.asc("doc_id")], "rank", num_partitions=9)
    got = {(r["g"], r["doc_id"]): r["rank"] for r in ranked.collect()}
    assert got == _brute(rows, lambda r: r[0])


def test_global_rank_spans_partitions(spark):
    rows = [(0, f"x{i:04d}", i % 13) for i in range(2000)]
    df = spark.createDataFrame(rows, "g int, doc_id string, score bigint").drop("g")
    ranked = rank_within(df, [], [F.desc("score"), F.asc("doc_id")], "rank", num_partitions=7)
    got = {(0, r["doc_id"]): r["rank"] for r in ranked.collect()}
    assert got == _brute(rows, lambda r: 0)
    assert sorted(got.values()) == list(range(1, 2001))


def test_empty_input(spark):
    df = spark.createDataFrame([], "doc_id string, score bigint")
    assert rank_within(df, [], [F.desc("score"), F.asc("doc_id")]).count() == 0


def test_default_partitioning_matches_brute_force(spark):
    # adaptive execution may merge neighbouring ranges here; ranks must not change
    rnd = random.Random(11)
    rows = [(g % 5, f"d{i:05d}", rnd.randint(1, 3)) for g in range(5) for i in range(rnd.randint(1, 900))]
    rows = list({(r[0], r[1]): r for r in rows}.values())
    df = spark.createDataFrame(rows, "g int, doc_id string, score bigint")
    grouped = rank_within(df, ["g"], [F.desc("score"), F.asc("doc_id")], "rank")
    assert {(r["g"], r["doc_id"]): r["rank"] for r in grouped.collect()} == _brute(rows, lambda r: r[0])
    whole = rank_within(df.drop("g"), [], [F.desc("score"), F.asc("doc_id")], "rank")
    ranks = sorted(r["rank"] for r in whole.collect())
    assert ranks == list(range(1, len(rows) + 1))
