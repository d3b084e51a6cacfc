"""Merkle manifests and proofs against a plain tree built level by level. All rows are made up for the tests."""

from hashlib import sha256

from pyspark.sql import functions as F

from ridelens.llm import merkle_manifest as mm


def h(*texts):
    return sha256("".join(texts).encode()).hexdigest()


def plain_leaf(*values):
    return h(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def plain_tree(nodes):
    """The root, and each leaf's siblings from leaf to root."""
    proofs, places = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for own, p in zip(proofs, places):
            own += nodes[p ^ 1:(p ^ 1) + 1]
        nodes = [h(*nodes[i:i + 2]) for i in range(0, len(nodes), 2)]
        places = [p >> 1 for p in places]
    return nodes[0], proofs


def plain_manifest(rows):
    """id, lang and leaf of each row: subroot, root and siblings by id."""
    langs = sorted({r[1] for r in rows}, key=lambda x: (x is not None, (x or "").encode()))
    own = {x: sorted((r for r in rows if r[1] == x), key=lambda r: (r[0] is not None, r[0] or 0, r[2])) for x in langs}
    trees = {x: plain_tree([r[2] for r in own[x]]) for x in langs}
    root, above = plain_tree([trees[x][0] for x in langs])
    return sorted((str(r[0]), r[2], trees[x][0], root, "".join(p + above[k]))
                  for k, x in enumerate(langs) for r, p in zip(own[x], trees[x][1]))


def test_proofs_equal_a_plain_tree(spark):
    langs = ["en"] * 70 + ["é"] * 17 + [None] * 5 + ["", "z", "zz", "zz", "fr", "fr", "fr"]
    rows = [(i * 37 % 1000, lang, plain_leaf(i, lang, None)) for i, lang in enumerate(langs)]
    rows += [rows[3], rows[3], (None, "en", plain_leaf("null")), (5000, "en", plain_leaf("x"))]
    leaves = spark.createDataFrame(rows, "doc_id long, lang string, leaf string").withColumn("level", F.lit("clash"))
    manifest = mm.build(leaves, block_levels=2)
    got = mm.prove(manifest).withColumn("folded", mm.folded(F.col("leaf"), F.col("proof"))).withColumn(
        "siblings", mm.siblings(F.col("proof"))).collect()
    assert all(r["folded"] == manifest.root and r["level"] == "clash" for r in got)
    assert sorted((str(r["doc_id"]), r["leaf"], r["subroot"], manifest.root, r["siblings"]) for r in got) == plain_manifest(rows)


def test_proofs_of_a_few_leaves_fetch_what_they_lack(spark):
    rows = [(i, "en" if i % 5 else "de", h(str(i))) for i in range(103)]
    manifest = mm.build(spark.createDataFrame(rows, "doc_id long, lang string, leaf string"), block_levels=2)
    want = {r[0]: r[4] for r in plain_manifest(rows)}
    asked = manifest.leaves.where("doc_id IN (0, 1, 2, 50, 51, 102)")
    got = mm.prove(manifest, asked).withColumn("siblings", mm.siblings(F.col("proof"))).collect()
    assert {r["doc_id"]: r["siblings"] for r in got} == {k: want[str(k)] for k in (0, 1, 2, 50, 51, 102)}
    assert list(mm.missing({0, 1, 3}, 4, 10)) == [(0, 2)]
    changed = mm.prove(manifest, asked).select(mm.folded(F.sha2(F.lit("changed"), 256), F.col("proof"))).distinct().collect()
    assert manifest.root not in {r[0] for r in changed}


def test_leaf_digests_tell_nulls_and_lengths_apart(spark):
    long = "é" * 300_000
    rows = [(1, None), (None, "1"), (None, "-"), (None, None), (11, ""), (1, "1"), (2, long)]
    frame = spark.createDataFrame(rows, "a long, b string")
    got = [r[0] for r in frame.select(mm.leaf_digest(F.col("a"), F.col("b"))).collect()]
    assert got == [plain_leaf(*r) for r in rows] and len(set(got)) == len(rows)


def test_one_leaf_and_none(spark):
    one = mm.build(spark.createDataFrame([(1, "en", "ab")], "doc_id long, lang string, leaf string"))
    row = mm.prove(one).first()
    assert (one.root, row["subroot"], row["proof"]) == ("ab", "ab", [])
    none = mm.build(spark.createDataFrame([], "doc_id long, lang string, leaf string"))
    assert none.root is None and mm.prove(none).count() == 0
