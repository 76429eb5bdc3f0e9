import hashlib
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from foliodex.llm import manifest

ROW = "doc_id long, source string, lang string, n_chars long, text string, slot int, leaf int, found string"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_of(row):
    values = [None if v is None else str(v) for v in row]
    return sha("".join("-" if v is None else f"{len(v.encode())}:{v}" for v in values))


def levels_of(digests):
    levels = [digests]
    while len(levels[-1]) > 1:
        levels.append([sha("".join(levels[-1][i : i + 8])) for i in range(0, len(levels[-1]), 8)])
    return levels


def expected(rows):
    """Every row's result, worked out with plain lists."""
    trees = defaultdict(list)
    for *sealed, found in rows:
        trees[sealed[2]].append((sealed[0], leaf_of(sealed), leaf_of([*sealed[:4], found])))
    names = sorted(trees, key=lambda n: (n is not None, (n or "").encode()))
    for name in names:
        trees[name].sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1]))
    levels = {n: levels_of([r[1] for r in trees[n]]) for n in names}
    top = levels_of([levels[n][-1][0] for n in names])
    out = []
    for k, name in enumerate(names):
        for i, (doc_id, leaf, held) in enumerate(trees[name]):
            proof = ""
            for tree, place in ((levels[name], i), (top, k)):
                for level in tree[:-1]:
                    run = level[place - place % 8 :][:8]
                    before, after = "".join(run[: place % 8]), "".join(run[place % 8 + 1 :])
                    proof, held, place = proof + before + after, sha(before + held + after), place // 8
            out.append((doc_id, leaf, levels[name][-1][0], top[-1][0], sha(proof), held, held == top[-1][0]))
    return Counter(out)


def audited(spark, rows):
    # columns named like results must not get in the way
    table = spark.createDataFrame([(*r[:5], 1, 2, r[5]) for r in rows], ROW).repartition(3)
    return Counter(tuple(r) for r in manifest.audit(table).collect())


def test_ids_far_apart_negative_repeated_and_missing(spark):
    ids = [0, 1, 63, 64, 65, -1, -64, 2**62, -(2**63), 2**63 - 1, 70_000, 70_001, 5_000_000_000, None, None]
    rows = [(i, "s", "en", 3, "Abc", "Abc") for i in ids]
    rows += [(64, "other", "en", 3, "abc", "ABC"), (64, "s", "en", 3, "Abc", "Abc")]
    rows += [(9, None, None, None, None, None), (8, "", "", 0, "", ""), (7, "é", "ß", 2, "Éé", "éé"), (1, "x", "=", 1, "Y", "Z")]
    assert audited(spark, rows) == expected(rows)


def test_trees_of_several_blocks(spark):
    n = manifest.BLOCK * 8 + 5  # the second pass leaves a run of one
    rows = [(3 * i, "s", "en", i, f"t{i}", f"t{i if i % 3 else 0}") for i in range(n)]
    rows += [(i, "s", "de", i, "x", "x") for i in range(manifest.BLOCK + 1)]
    assert audited(spark, rows) == expected(rows)


def test_many_groups(spark):
    rows = [(i, "s", f"l{i % 600}", i, "x", "x") for i in range(700)]
    assert audited(spark, rows) == expected(rows)


def test_no_documents(spark):
    assert audited(spark, []) == Counter()


def test_a_proof_leads_to_the_root_only_from_its_own_leaf(spark):
    leaves = spark.range(100).select(
        F.lit("t").alias("tree"), F.col("id").alias("doc_id"), manifest.digest(F.col("id")).alias("leaf"), F.col("id").alias("row")
    )
    sealed = manifest.build(leaves)
    assert sealed.where(manifest.folded(F.col("leaf")) == F.col("root")).count() == 100
    assert sealed.where(manifest.folded(manifest.digest(F.lit("x"))) == F.col("root")).count() == 0
