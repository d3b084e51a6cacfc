"""A Merkle manifest of a corpus, and proofs that a document belongs to it.

Each language's leaves form a tree, ordered by id; the trees' roots form one more
tree, whose root stands for the whole corpus. Trees are cut into blocks of 1,024
neighbouring nodes, so a task holds one block at a time, however large a tree is.

Proofs are octopus proofs: the leaves asked for in a block share their paths. Only
the nodes that can't be derived from those leaves are looked up, each once; the
nodes in between are derived in place, and every leaf gets its own proof from them.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelens.llm.groups import stored
from ridelens.session import new_run_dir

#: Levels of a block: it holds as many leaves as two to this power.
BLOCK_LEVELS = 10
#: Stands for the node proved so far in a step of a proof.
NODE = "*"

NODE_SCHEMA = "tree long, level int, place long, size long, digest string"
COORDINATES = "tree long, level int, place long"


@dataclass
class Manifest:
    """A corpus' trees.

    ``leaves`` holds the documents' rows with their ``tree``, ``place`` and the
    tree's ``size``; ``nodes`` every node of the blocks of leaves; ``stems`` the steps
    from each such block's top to ``root``; ``trees`` each language's ``subroot``.
    """
    leaves: DataFrame
    nodes: DataFrame
    stems: DataFrame
    trees: DataFrame
    root: str | None
    block_levels: int = BLOCK_LEVELS


def leaf_digest(*columns: Column) -> Column:
    """SHA-256 of the values, each preceded by its length in bytes, so that no two rows read alike; null is ``-``."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def joined(*digests: str) -> str:
    return sha256("".join(digests).encode()).hexdigest()


def placed(rows: DataFrame, group: list[str], order: list[str], folder: str, name: str) -> DataFrame:
    """Number the rows of each group from 0 (``place``), and count them (``size``).

    Rows are dealt out by ranges of the whole order, so a group of any size is
    numbered by many tasks; only the number of rows in each range is added up.
    """
    ordered = rows.repartitionByRange(*group, *order).sortWithinPartitions(*group, *order)
    ordered = stored(ordered.withColumn("_row", F.monotonically_increasing_id()), folder, name)
    ordered = ordered.withColumn("_range", F.shiftright("_row", 33))
    runs = ordered.groupBy(*group, "_range").agg(F.min("_row").alias("first"), F.count("*").alias("n"))
    own = Window.partitionBy(*group)
    earlier = own.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select(*group, "_range", F.sum("n").over(own).alias("size"),
                       (F.col("first") - F.coalesce(F.sum("n").over(earlier), F.lit(0))).alias("_shift"))
    return (ordered.join(runs, [*group, "_range"]).withColumn("place", F.col("_row") - F.col("_shift"))
            .drop("_row", "_range", "_shift"))


def floors(known: dict[int, str], size: int, high: int, fetched: dict[tuple[int, int], str]) -> list[dict[int, str]]:
    """The block's nodes by place, level by level: those known, fetched and derived.

    A block rises ``high`` levels, or fewer to the root of a small tree.
    """
    found, derived = [], known
    for level in range(min(high, (size - 1).bit_length())):
        own = derived | {place: digest for (at, place), digest in fetched.items() if at == level}
        found.append(own)
        derived = {p: joined(own[2 * p], own.get(2 * p + 1, "")) for p in {q >> 1 for q in derived}}
    return [*found, derived]


def missing(places: set[int], size: int, high: int) -> Iterator[tuple[int, int]]:
    """The fewest nodes (level, place) that must be fetched to climb from ``places`` to the block's top."""
    for level in range(min(high, (size - 1).bit_length())):
        yield from sorted((level, p ^ 1) for p in places if p ^ 1 not in places and p ^ 1 < size)
        places, size = {p >> 1 for p in places}, (size + 1) >> 1


def paths(found: list[dict[int, str]], stem: str) -> dict[int, str]:
    """The steps from each node of the lowest level to the root; ``stem`` holds those above the block."""
    below = dict.fromkeys(found[-1], stem)
    for own in reversed(found[:-1]):
        above, below = below, {}
        for p in own:
            if p >> 1 in above:
                other = own.get(p ^ 1, "")
                step = other + NODE if p & 1 else NODE + other
                below[p] = f"{step},{above[p >> 1]}"
    return below


def _block(high: int) -> Column:
    return F.shiftright("place", high).alias("block")


def _known(table: pa.Table) -> dict[int, str]:
    return dict(zip(table["place"].to_pylist(), table["digest"].to_pylist()))


def _rise(high: int, table: pa.Table) -> pa.Table:
    tree, size = table["tree"][0].as_py(), table["size"][0].as_py()
    rows = [(tree, level, place, (size + (1 << level) - 1) >> level, digest)
            for level, own in enumerate(floors(_known(table), size, high, {})) for place, digest in own.items()]
    return pa.table([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.string()))],
                    ["tree", "level", "place", "size", "digest"])


def _absent(high: int, table: pa.Table) -> pa.Table:
    rows = list(missing(set(table["place"].to_pylist()), table["size"][0].as_py(), high))
    return pa.table([pa.array([table["tree"][0].as_py()] * len(rows), pa.int64()), pa.array([r[0] for r in rows], pa.int32()),
                     pa.array([r[1] for r in rows], pa.int64())], ["tree", "level", "place"])


def _expand(high: int, asked: pa.Table, fetched: pa.Table) -> pa.Table:
    """Each row asked for with its ``path``. A fetched row without a level is the block's stem."""
    if not asked.num_rows:
        return asked.append_column("path", pa.array([], pa.string()))
    rows = list(zip(*(fetched[c].to_pylist() for c in ("level", "place", "digest"))))
    stem = next(digest for level, _, digest in rows if level is None)
    nodes = {(level, place): digest for level, place, digest in rows if level is not None}
    found = paths(floors(_known(asked), asked["size"][0].as_py(), high, nodes), stem)
    return asked.append_column("path", pa.array([found[p] for p in asked["place"].to_pylist()], pa.string()))


def _with_paths(asked: DataFrame, stems: DataFrame, high: int, fetched: DataFrame | None = None) -> DataFrame:
    """``asked`` (tree, place, size, digest and more) with the steps to the root; ``stems`` are those above each block."""
    parts = stems.selectExpr("tree", "block", "CAST(NULL AS INT) AS level", "CAST(NULL AS LONG) AS place", "path AS digest")
    if fetched is not None:
        up = F.expr(f"shiftright(place, {high} - level)").alias("block")
        parts = parts.union(fetched.select("tree", up, "level", "place", "digest"))
    schema = asked.withColumn("path", F.lit("")).schema
    return asked.groupBy("tree", _block(high)).cogroup(parts.groupBy("tree", "block")).applyInArrow(lambda a, b: _expand(high, a, b), schema)


def _grown(base: DataFrame, high: int, folder: str, name: str) -> list[tuple[DataFrame, DataFrame]]:
    """The storeys of all trees over ``base``, each with the nodes it stands on."""
    largest, storeys = base.agg(F.max("size")).first()[0] or 0, []
    while True:
        nodes = base.groupBy("tree", _block(high)).applyInArrow(lambda t: _rise(high, t), NODE_SCHEMA)
        nodes = stored(nodes, folder, f"{name}-{len(storeys)}")
        storeys.append((base, nodes))
        if largest <= 1 << high:
            return storeys
        largest = -(-largest >> high)
        base = nodes.where(f"level = {high} AND size > 1").drop("level")


def _stems(storeys: list[tuple[DataFrame, DataFrame]], tops: DataFrame, high: int, folder: str,
           name: str) -> DataFrame:
    """The steps above each block of the lowest storey; ``tops`` has those above each tree's root."""
    stems = None
    for k, (base, nodes) in reversed(list(enumerate(storeys))):
        own = nodes.where("size = 1").select("tree").join(tops, "tree").selectExpr("tree", "0L AS block", "path")
        stems = stored(own if stems is None else own.union(stems), folder, f"{name}-stems-{k}")
        if k:
            stems = _with_paths(base, stems, high).selectExpr("tree", "place AS block", "path")
    return stems


def _subroots(storeys: list[tuple[DataFrame, DataFrame]]) -> DataFrame:
    tops = [nodes.where("size = 1").select("tree", F.col("digest").alias("subroot")) for _, nodes in storeys]
    for more in tops[1:]:
        tops[0] = tops[0].union(more)
    return tops[0]


def build(docs: DataFrame, id_col: str = "doc_id", group_col: str = "lang", leaf_col: str = "leaf",
          block_levels: int = BLOCK_LEVELS) -> Manifest:
    """The manifest of rows that carry their digest in ``leaf_col``.

    Leaves are ordered by id, nulls first, and by digest where ids repeat; each row is
    a leaf of its own. Null is a group like any other and comes first. Two neighbours
    become one node; a last one without a neighbour is hashed alone. A table without
    rows has no root. Other columns stay in ``leaves``; they can't be named ``tree``,
    ``place``, ``size``, ``digest`` or ``path``.
    """
    folder = new_run_dir(docs.sparkSession, "manifest")
    docs = stored(docs, folder, "documents")
    groups = placed(docs.select(F.col(group_col).alias("_group")).distinct(), [], ["_group"], folder, "groups")
    groups = stored(groups.select("_group", F.col("place").alias("tree"), F.col("size").alias("_trees")), folder, "trees")
    leaves = docs.join(groups, docs[group_col].eqNullSafe(groups["_group"])).drop("_group", "_trees")
    leaves = stored(placed(leaves, ["tree"], [id_col, leaf_col], folder, "ordered"), folder, "leaves")
    storeys = _grown(leaves.select("tree", "place", "size", F.col(leaf_col).alias("digest")), block_levels, folder, "nodes")
    trees = stored(_subroots(storeys), folder, "subroots")
    base = trees.join(groups, "tree").selectExpr("0L AS tree", "tree AS place", "_trees AS size", "subroot AS digest")
    top = _grown(base, block_levels, folder, "top")
    ends = docs.sparkSession.range(1).selectExpr("id AS tree", "'' AS path")
    above = _with_paths(base, _stems(top, ends, block_levels, folder, "top"), block_levels).selectExpr("place AS tree", "path")
    root = _subroots(top).first()
    stems = _stems(storeys, stored(above, folder, "above"), block_levels, folder, "nodes")
    return Manifest(leaves, storeys[0][1], stems, trees, root and root["subroot"], block_levels)


def prove(manifest: Manifest, asked: DataFrame | None = None, leaf_col: str = "leaf") -> DataFrame:
    """Proofs of the given rows of the manifest's ``leaves``, or of all of them.

    Adds ``subroot`` and ``proof``, the steps to the root: each is the text whose hash
    is the next node, with ``*`` for the node before it. Rows asked for twice are
    answered twice.
    """
    high = manifest.block_levels
    asked = (manifest.leaves if asked is None else asked).withColumn("digest", F.col(leaf_col))
    absent = asked.select("tree", "place", "size").groupBy("tree", _block(high)).applyInArrow(lambda t: _absent(high, t), COORDINATES)
    absent = stored(absent, new_run_dir(asked.sparkSession, "proofs"), "absent")
    rows = _with_paths(asked, manifest.stems, high, manifest.nodes.join(absent, ["tree", "level", "place"]))
    steps = F.filter(F.split("path", ","), lambda step: step != "")
    return (rows.withColumn("proof", steps).join(manifest.trees, "tree")
            .drop("tree", "place", "size", "digest", "path"))


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf's digest leads to by a proof."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.replace(step, F.lit(NODE), node), 256))


def siblings(proof: Column) -> Column:
    """All siblings' digests of a proof, joined from leaf to root."""
    return F.replace(F.array_join(proof, ""), F.lit(NODE), F.lit(""))
