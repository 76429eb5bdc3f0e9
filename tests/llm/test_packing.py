import zlib
from bisect import bisect_left, insort
from collections import Counter, defaultdict

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from foliodex.llm import packing
from foliodex.llm.common import store, tokenizer_file
from tests.llm.odd_texts import TEXTS, no_documents, odd_documents


def best_fit(lengths: list[int], capacity: int) -> Counter:
    """Room left in each sequence, by placing one piece after the other."""
    rooms: list[int] = []
    for length in sorted(lengths, reverse=True):
        i = bisect_left(rooms, length)
        insort(rooms, (rooms.pop(i) if i < len(rooms) else capacity) - length)
    return Counter(rooms)


@given(st.lists(st.integers(1, 20), max_size=80), st.integers(20, 33))
def test_plan_equals_one_by_one_best_fit(lengths, capacity):
    used = defaultdict(int)
    counts = Counter(lengths)
    seen = Counter()
    for length, first, n, sequence, each, offset in packing.plan(counts, capacity):
        assert first == seen[length] and n % each == 0
        seen[length] += n
        for i in range(n):
            s = sequence + i // each
            assert used[s] == offset + i % each * length
            used[s] += length
    assert seen == counts
    assert Counter(capacity - u for u in used.values()) == best_fit(lengths, capacity)


def test_tightest_room():
    room = packing.OpenRoom(10)
    assert room.tightest(1) is None
    for r in (3, 7, 10):
        room.set(r, True)
    assert [room.tightest(n) for n in (1, 3, 4, 8, 10)] == [3, 3, 7, 10, 10]
    room.set(7, False)
    assert room.tightest(4) == 10


def test_odd_documents(spark):
    path = tokenizer_file("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    rows = packing.pack_texts(odd_documents(spark)).collect()
    places = defaultdict(list)
    for r in rows:
        places[r.sequence_id].append((r.offset, r.length))
        if r.doc_id is not None:
            ids = np.array([*library.encode(TEXTS[r.doc_id] or "", add_special_tokens=False).ids, 1], "<u4")
            own = ids[r.start : r.start + r.length]
            assert r.start == r.piece * 4096 and len(own) == r.length and zlib.crc32(own.tobytes()) == r.ids_crc32
            assert r.length == 4096 or r.start + r.length == len(ids)
    for own in places.values():
        at = 0
        for offset, length in sorted(own):
            assert offset == at
            at += length
        assert at <= 4096
    assert Counter(r.doc_id for r in rows if r.piece == 0)[6] == 3
    assert packing.pack_texts(no_documents(spark)).collect() == []


def test_one_length_many_times(spark):
    pieces = spark.range(5_000).selectExpr("id as doc_id", "0 as piece", "0L as start", "1000L as length", "id as ids_crc32")
    rows = packing.pack(store(pieces, "pieces")).collect()
    assert Counter(Counter(r.sequence_id for r in rows).values()) == {4: 1250}
