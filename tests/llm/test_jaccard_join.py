import random
import re
import zlib

import numpy as np
import pytest

from foliodex.llm import jaccard_join
from foliodex.llm.components import components
from tests.llm.odd_texts import TEXTS, no_documents, odd_documents

FLAT = np.zeros(jaccard_join.BLOCKS * jaccard_join.BLOCK_SLOTS, np.uint8)
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text: str | None) -> set:
    words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return {tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))} if words else set()


def smallest_reachable(nodes, linked) -> dict:
    component = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(component[a], component[b])
            if (component[a], component[b]) != (low, low):
                component[a] = component[b] = low
                changed = True
    return component


def brute(texts: dict) -> dict:
    """Set size and component of each text, by comparing all pairs."""
    sets = {i: shingles(t) for i, t in texts.items()}
    linked = [
        (a, b)
        for a, x in sets.items()
        for b, y in sets.items()
        if a < b and x and y and 100 * len(x & y) >= 85 * len(x | y)
    ]
    component = smallest_reachable(sets, linked)
    return {i: (len(s), component[i]) for i, s in sets.items()}


def edited(words: list[str], times: int, rng: random.Random) -> str:
    words = list(words)
    for _ in range(times):
        words[rng.randrange(len(words))] = f"edit{rng.random()}"
    return " ".join(words)


@pytest.mark.parametrize("seed", [1, 2])
def test_components_against_all_pairs(spark, seed):
    rng = random.Random(seed)
    texts = {}
    passage = " ".join(f"shared{i}" for i in range(30))
    for group in range(12):
        words = [f"w{rng.randrange(60)}" for _ in range(rng.choice([6, 40, 150]))]
        for _ in range(rng.choice([1, 2, 25])):
            texts[len(texts)] = edited(words, rng.randrange(4), rng) + (f" {passage}" if rng.random() < 0.3 else "")
    texts |= {900: passage, 901: passage.upper(), 902: None, 903: "", 904: None}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(3)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.near_duplicates(docs).collect()}
    assert found == brute(texts)


def test_odd_documents(spark):
    rows = jaccard_join.near_duplicates(odd_documents(spark)).collect()
    assert len(rows) == len(TEXTS) + 5
    expected = brute(dict(enumerate(TEXTS)))
    for r in rows:
        if r.doc_id is None:
            assert r.component_id is None
        else:
            assert (r.n_shingles, r.component_id) == expected[r.doc_id]
    assert jaccard_join.near_duplicates(no_documents(spark)).collect() == []


def test_similar_sets_share_first_tokens_in_every_order():
    rng = np.random.default_rng(3)
    for _ in range(300):
        n = int(rng.integers(1, 60))
        x = np.unique(rng.integers(0, 2**63, n, np.uint64))
        y = np.unique(np.r_[x[rng.random(len(x)) < 0.95], rng.integers(0, 2**63, 2, np.uint64)])
        levels = rng.integers(0, 4, jaccard_join.BLOCKS * jaccard_join.BLOCK_SLOTS, np.uint8) if n % 9 == 0 else FLAT
        shared = len(np.intersect1d(x, y))
        similar = 100 * shared >= 85 * (len(x) + len(y) - shared)
        assert jaccard_join.alike(x, y, 85) == similar
        for order in range(len(jaccard_join.ORDERS) if similar else 0):
            first = [jaccard_join.prefix(jaccard_join.ordered(s, levels, order), 85) for s in (x, y)]
            assert np.intersect1d(*first).size


def test_gaps_give_back_their_numbers_and_store_well():
    rng = np.random.default_rng(5)
    for n in (0, 1, 5_000):
        numbers = np.sort(rng.integers(0, jaccard_join.BLOCK_SLOTS, n).astype(np.uint16))
        packed = jaccard_join.gaps(numbers)
        assert jaccard_join.from_gaps(packed).tolist() == numbers.tolist()
    assert len(zlib.compress(packed)) < 0.6 * len(zlib.compress(numbers.tobytes()))


def test_only_one_order_is_stored_for_every_document(spark):
    docs = spark.createDataFrame([(1, "a b c d e f"), (2, None)], "doc_id long, text string")
    levels = spark.sparkContext.broadcast(FLAT)
    assert jaccard_join.describe(docs, levels, 4, 85).columns == ["doc_id", "n_shingles", "digest", "first"]
    twice = jaccard_join.further_tokens(docs.union(docs), levels, 4, 85).collect()
    assert sorted((r.doc_id, r.n, len(r.second), len(r.third)) for r in twice) == [(1, 3, 1, 1), (2, 0, 0, 0)]


def test_gaps_of_wider_numbers():
    numbers = np.array([0, 0, 7, 1 << 20, (1 << 30) - 1], np.uint32)
    assert jaccard_join.from_gaps(jaccard_join.gaps(numbers), 4).tolist() == numbers.tolist()


def test_tokens_of_one_document_are_not_sent(spark):
    both = [f"w{i}" for i in range(60)]
    texts = [" ".join(both), " ".join([*both, "more"]), " ".join(f"own{i}" for i in range(60)), None]
    docs = spark.createDataFrame(list(enumerate(texts)), "row long, text string").repartition(3)
    levels = spark.sparkContext.broadcast(FLAT)
    described = jaccard_join.describe(docs.withColumnRenamed("row", "doc_id"), levels, 4, 85).withColumnRenamed("doc_id", "row")
    first = {r.row: r.first for r in described.collect()}
    bits = spark.sparkContext.broadcast(jaccard_join.shared_bits(described))
    held = {r.row: [(t.place, t.token) for t in r.held] for r in jaccard_join.held_by_several(described, bits).collect()}
    shared = set(first[0]) & set(first[1])
    assert shared and held == {i: [(place, t) for place, t in enumerate(first[i]) if t in shared] for i in (0, 1)}


def test_crowded_documents_are_asked_for_further_orders(spark, monkeypatch):
    rng = random.Random(4)
    families = [[f"w{rng.randrange(80)}" for _ in range(60)] for _ in range(4)]
    texts = dict(enumerate(edited(rng.choice(families), rng.randrange(5), rng) for _ in range(60)))
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(3)
    asked = []
    promising = jaccard_join.promising
    monkeypatch.setattr(jaccard_join, "promising", lambda *given: asked.append(1) or promising(*given))
    for crowded in (0, 1_000):
        monkeypatch.setattr(jaccard_join, "CROWDED", crowded)
        found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.near_duplicates(docs).collect()}
        assert found == brute(texts)
        assert bool(asked) == (crowded == 0)
        asked.clear()


def test_levels_tell_how_many_documents_hold_a_token(spark):
    texts = [f"a passage that all quote own{i} more{i} words{i} here{i}" for i in range(40)]
    docs = spark.createDataFrame([(t,) for t in [*texts, None, ""]], "text string").repartition(3)
    levels = jaccard_join.token_levels(docs, 4)
    quoted, own = (jaccard_join.Shingles()(t)[0] >> np.uint64(39) for t in (b"a passage that all", b"own7 more7 words7 here7"))
    assert (levels[quoted], levels[own]) == (5, 0)
    assert np.count_nonzero(levels) == 2


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(500, 400), (7, 7)]
    found = {r.node: r.component for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == smallest_reachable({n for e in edges for n in e}, edges)
