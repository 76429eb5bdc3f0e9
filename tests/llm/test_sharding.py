import zlib
from collections import Counter, defaultdict

from foliodex.llm import sharding
from tests.llm.odd_texts import no_documents, odd_documents


def test_shards_hold_every_row_in_gapless_slots(spark):
    docs = odd_documents(spark)
    rows = sharding.assign(docs, [1.0] * 5).collect()
    texts = Counter((d.doc_id, len((d.text or "").encode()) + 16, zlib.crc32((d.text or "").encode())) for d in docs.collect())
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in rows) == texts
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
        assert r.grown_shard in (r.shard, 5)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_weights_decide_the_shares_and_growth_moves_few_rows(spark):
    docs = spark.range(20_000).selectExpr("id as doc_id", "cast(id as string) as text")
    rows = sharding.assign(docs, [1.0, 2.0, 0.0, 1.0]).collect()
    n = Counter(r.shard for r in rows)
    assert n[2] == 0 and abs(n[1] - 10_000) < 400 and abs(n[0] - 5_000) < 400
    moved = [r for r in rows if r.grown_shard != r.shard]
    assert all(r.grown_shard == 4 for r in moved) and abs(len(moved) - 4_000) < 400


def test_no_documents(spark):
    assert sharding.assign(no_documents(spark), [1.0, 1.0]).collect() == []
