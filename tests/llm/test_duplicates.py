"""Near-duplicate texts and vectors against brute force over all pairs. All rows are made up for the tests."""

import random
import re

import numpy as np
import xxhash

from ridelens.llm import embedding_dedup, groups, simhash_dedup


def smallest_reachable(ids, linked):
    """The smallest id that each row reaches by links."""
    low = dict(zip(range(len(ids)), ids))
    changed = True
    while changed:
        changed = False
        for i, j in linked:
            least = min(low[i], low[j])
            changed |= low[i] != least or low[j] != least
            low[i] = low[j] = least
    return [low[i] for i in range(len(ids))]


def plain_fingerprint(text, n):
    text = "".join(c.lower() if c.isascii() else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    shingles = [" ".join(words[i:i + n]) for i in range(max(1, len(words) - n + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprint_groups_equal_brute_force(spark):
    random.seed(5)
    words = [f"w{i}" for i in range(300)] + ["É", "\xa0x", "A\x0bB"]
    texts = []
    for _ in range(30):
        base = random.choices(words, k=random.randint(0, 120))
        for _ in range(8):
            copy = list(base)
            for _ in range(random.randint(0, 3)):
                if copy:
                    copy[random.randrange(len(copy))] = random.choice(words)
            texts.append(" ".join(copy))
    texts += [None, "", " \n", "one", "one", "ONE", "long " * 20_000]
    rows = [(i * 3 % 1000, t, "clash", 1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string, component_id int")
    got = {r["doc_id"]: (int(r["fingerprint"], 16), r["component_id"])
           for r in simhash_dedup.near_duplicates(docs).collect()}
    prints = [plain_fingerprint(t, 4) for t in texts]
    linked = [(i, j) for i in range(len(prints)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 4]
    ids = [r[0] for r in rows]
    assert got == dict(zip(ids, zip(prints, smallest_reachable(ids, linked))))


def test_keys_find_every_pair_for_any_number_of_fingerprints():
    rng = random.Random(1)
    for max_bits in (0, 1, 3, 4, 6):
        for n in (10, 10**7, 10**9):
            keys = simhash_dedup.ring_keys(max_bits, n)
            for _ in range(300):
                x = sum(1 << b for b in rng.sample(range(64), max_bits))
                assert any(x & (mask % 2**64) == 0 and all(
                    (x & (c % 2**64)).bit_count() <= k for k, c in enumerate(chain)) for mask, chain in keys)


def test_only_keys_that_can_link_are_kept_after_one_shuffle(spark):
    groups_of_bits = [(0, 1), (0, 0b11111), (0, 0b11111, 0b1111100000), (0,)]
    centres = [0x0123456789ABCC00, 0x7A5C3E1F0D2B4800, 0x35F01BD62EE97000, 0x5E92C7A4F3168C00]
    near, far, three, alone = [tuple(c + b for b in bits) for c, bits in zip(centres, groups_of_bits)]
    prints = spark.createDataFrame([(p,) for p in (*near, *far, *three, *alone)], "print long")
    folder = simhash_dedup.new_run_dir(spark, "test")
    links = simhash_dedup.fingerprint_links(prints, 4, folder)
    assert {tuple(r) for r in links.collect()} == {near}
    keyed = spark.read.parquet(f"{folder}/keyed")
    assert {r["print"] for r in keyed.select("print").distinct().collect()} == {*near, *three}
    masks = [mask for mask, _ in simhash_dedup.ring_keys(4, 8)]
    plan = simhash_dedup.shared_keys(prints, masks, 4)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1


def test_repeated_rows_and_rows_without_an_id_or_text(spark):
    rows = [(5, "a b c d e"), (5, "a b c d e"), (None, "A b c d e"), (None, "x y z"), (3, None), (4, ""), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(simhash_dedup.near_duplicates(docs).collect(), key=str)
    want = [(i, f"{plain_fingerprint(t, 4):016x}", g) for (i, t), g in zip(rows, [5, 5, 5, None, 3, 3, 3])]
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)


def test_large_groups_are_linked_by_tiles(spark, monkeypatch):
    monkeypatch.setattr(simhash_dedup, "JOINED_ROWS", 4)
    monkeypatch.setattr(simhash_dedup, "TILE_ROWS", 16)
    rng = np.random.default_rng(2)
    centres = rng.integers(-2**62, 2**62, 3)
    prints = {int(c) ^ sum(1 << int(b) for b in rng.choice(62, rng.integers(0, 5), False)) for c in centres for _ in range(80)}
    prints = sorted(prints)
    links = simhash_dedup.fingerprint_links(
        spark.createDataFrame([(p,) for p in prints], "print long"), 4, simhash_dedup.new_run_dir(spark, "test"))
    got = {r["node"]: r["component"] for r in groups.components(links).collect()}
    near = [(i, j) for i in range(len(prints)) for j in range(i) if ((prints[i] ^ prints[j]) % 2**64).bit_count() <= 4]
    want = smallest_reachable(prints, near)
    assert [got.get(p, p) for p in prints] == want


def test_components_of_chains_stars_and_nothing(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, k) for k in range(101, 140)] + [(7, 7)]
    got = {r["node"]: r["component"] for r in groups.components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 140)}}
    assert groups.components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_vector_groups_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "TILE_ROWS", 40)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 16))
    vectors = [centres[i % 12] + rng.normal(size=16) * 0.1 * (i % 5) for i in range(300)]
    rows = [(i, [float(x) for x in v], i % 2) for i, v in enumerate(vectors)]
    rows += [(300, rows[0][1], 0), (301, None, 0), (302, [0.0] * 16, 0), (303, [float("nan")] * 16, 0), (304, rows[0][1], None),
             (305, [None, 1.0], 0), (306, [1.0, 2.0], 0), (307, [], 1), (308, [2.0, 4.0], 0)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").selectExpr("*", "1 AS kept", "2 AS tile")
    got = {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"])
           for r in embedding_dedup.near_duplicate_vectors(frame).collect()}

    def linked(a, b):
        if a[2] is None or a[2] != b[2] or not a[1] or not b[1] or len(a[1]) != len(b[1]) or None in a[1] + b[1]:
            return False
        x, y = np.array(a[1]), np.array(b[1])
        size = np.linalg.norm(x) * np.linalg.norm(y)
        return bool(size > 0 and x @ y / size >= 0.93)

    pairs = [(i, j) for i in range(len(rows)) for j in range(i) if linked(rows[i], rows[j])]
    low = smallest_reachable([r[0] for r in rows], pairs)
    counts = np.bincount(np.array(pairs).ravel(), minlength=len(rows))
    assert got == {r[0]: (counts[i], low[i], low[i] == r[0]) for i, r in enumerate(rows)}


def test_empty_tables(spark):
    assert simhash_dedup.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert embedding_dedup.near_duplicate_vectors(empty).count() == 0
