import re
from collections import Counter, defaultdict

from foliodex.llm import divergence

ROW = "doc_id long, lang string, source string, text string, n int, item int"
TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def expected(rows):
    """Every pair and term, one term after the other."""
    words = [(lang or "", source or "", [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in TERM.findall(text or "")]) for lang, source, text in rows]
    out = set()
    for lang in {w[0] for w in words}:
        own = [(s, ws) for name, s, ws in words if name == lang]
        docs = Counter(t for _, ws in own for t in set(ws))
        kept = sorted(t for t in docs if docs[t] >= 3)
        counts = defaultdict(Counter)
        for source, ws in own:
            counts[source].update(w for w in ws if docs[w] >= 3)
            counts[None].update(w for w in ws if docs[w] >= 3)
        p = {s: {t: 1 + 10**9 * (c[t] + 1) // (c.total() + len(kept)) for t in kept} for s, c in counts.items()}
        for s in counts.keys() - {None}:
            pairs = [(-sum((p[s][t] - p[o][t]) ** 2 // p[o][t] for t in kept), o.encode()) for o in counts.keys() - {None, s}]
            terms = [(-((p[s][t] - p[None][t]) ** 2 // p[None][t]), t.encode()) for t in kept if counts[s][t] and p[s][t] > p[None][t]]
            for part, found in (("pair", pairs), ("term", terms)):
                top = sorted(found)[: None if part == "pair" else 200]
                out.update((lang, s, part, item.decode(), -v, rank) for rank, (v, item) in enumerate(top, 1))
    return out


def audited(spark, rows):
    table = spark.createDataFrame([(i, *r, 1, 2) for i, r in enumerate(rows)], ROW).repartition(3)
    found = [tuple(r) for r in divergence.audit_sources(table).collect()]
    assert len(found) == len(set(found))
    return set(found)


def test_odd_rows(spark):
    rows = [
        ("en", "web", "The cat, the CAT and the Dog_dog 42"),
        ("en", "web", "The cat, the CAT and the Dog_dog 42"),
        ("en", "news", "the dog ÉTÉ été don't"),
        ("en", None, "cat dog Ünder the été"),
        ("en", "", "the été"),
        ("en", "silent", None),
        ("en", "silent", " 1 2 3 "),
        (None, "web", "uno dos"),
        ("", "news", "uno dos uno"),
        (None, None, "uno"),
        ("de", "web", "einmal"),
        ("de", "news", None),
        ("fr", "web", None),
    ]
    assert audited(spark, rows) == expected(rows)


def test_several_blocks_of_terms(spark, monkeypatch):
    monkeypatch.setattr(divergence, "BLOCK_ROWS", 300)
    monkeypatch.setattr(divergence, "CELLS", 1_000)

    def word(i):
        return "".join(chr(97 + int(d)) for d in str(i))

    rows = [("en", f"s{i % 7}", " ".join(word(k) for k in range(0, 900, 1 + i % 5) for _ in range(1 + k * i % 3))) for i in range(21)]
    assert audited(spark, rows) == expected(rows)


def test_no_documents(spark):
    assert audited(spark, []) == set()
