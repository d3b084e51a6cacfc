"""Near-duplicate vectors by cosine, screened with int8 products whose error is bounded."""

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.llm.groups import components, spanning_links, stored, tile_pairs
from ridelens.session import new_run_dir

TILE_ROWS = 2048
#: Pairs recomputed in double precision at a time.
EXACT_PAIRS = 65_536
#: More than the rounding of the few float operations outside the exact integer product.
ROUNDING = 1e-6


class Codes(NamedTuple):
    """Unit vectors as int8 codes times a scale each, with the length of what the codes miss."""

    codes: np.ndarray
    scale: np.ndarray
    length: np.ndarray
    error: np.ndarray


def quantise(vectors: np.ndarray) -> Codes:
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    scale = np.abs(units).max(axis=1) / 127
    codes = np.rint(units / scale[:, None]).astype(np.int8)
    rebuilt = codes * scale[:, None]
    return Codes(codes, scale, np.linalg.norm(rebuilt, axis=1), np.linalg.norm(units - rebuilt, axis=1))


def linked_pairs(left: np.ndarray, right: np.ndarray, threshold: float) -> np.ndarray:
    """Which rows of ``left`` and ``right`` have a cosine of at least ``threshold``.

    With unit vectors u = u' + e and v = v' + f, where u' and v' are what the
    codes stand for, u.v and u'.v' differ by at most |u'||f| + |e||v|. Only pairs
    that this bound leaves open are computed from the full vectors.
    """
    a, b = quantise(left), quantise(right)
    # Products of up to 1,000 int8 components are whole numbers that float32 holds exactly.
    kind = np.float32 if left.shape[1] <= 1000 else np.float64
    product = (a.codes.astype(kind) @ b.codes.astype(kind).T) * (a.scale[:, None] * b.scale[None, :])
    bound = a.length[:, None] * b.error[None, :] + a.error[:, None] + ROUNDING
    linked = product - bound >= threshold
    rows, columns = np.nonzero(~linked & (product + bound >= threshold))
    sizes = np.linalg.norm(left, axis=1), np.linalg.norm(right, axis=1)
    for k in range(0, len(rows), EXACT_PAIRS):
        i, j = rows[k:k + EXACT_PAIRS], columns[k:k + EXACT_PAIRS]
        cosine = np.einsum("ij,ij->i", left[i], right[j]) / (sizes[0][i] * sizes[1][j])
        linked[i, j] = cosine >= threshold
    return linked


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.93, id_col: str = "vec_id",
                           vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """Link vectors of one label whose cosine is at least ``threshold``.

    Returns for every row ``id_col``, ``n_links`` (other rows linked directly),
    ``component_id`` (the smallest id reachable by links, itself included) and
    ``kept`` (whether it is that row). Vectors that are null, empty or zero or hold
    null or non-finite components link with nothing, nor do rows with a null label
    or id; vectors of different lengths don't link. Equal vectors count as
    separate rows; of rows that repeat an id, all carry the same component. An
    empty table gives an empty result. Other columns are ignored.

    Equal vectors are compared once. The rest of a label is compared tile by tile,
    and each pair of tiles gives counts and a few spanning links, not its pairs.
    """
    folder = new_run_dir(vectors.sparkSession, "vectors")
    rows = vectors.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"),
                          F.col(vector_col).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col("id").isNotNull() & F.col("label").isNotNull() & finite & F.exists("vector", lambda x: x != 0)
    usable = F.coalesce(usable, F.lit(False))
    good = rows.where(usable)
    equal = stored(good.groupBy("label", "vector").agg(F.min("id").alias("first"), F.count("*").alias("copies")),
                   folder, "equal")
    sizes = equal.groupBy("label", F.size("vector").alias("width")).agg(F.count("*").alias("n"))

    def compare(tile: pd.DataFrame) -> pd.DataFrame:
        left, right = tile[tile.tile == tile.left_tile], tile[tile.tile == tile.right_tile]
        same = tile.left_tile.iat[0] == tile.right_tile.iat[0]
        linked = linked_pairs(np.stack(left.vector), np.stack(right.vector), threshold) if len(left) and len(right) \
            else np.zeros((len(left), len(right)), bool)
        a, b = left["first"].to_numpy(), right["first"].to_numpy()
        if same:
            np.fill_diagonal(linked, False)
        found = [pd.DataFrame({"a": a, "links": linked @ right.copies.to_numpy()})]
        if not same:
            found.append(pd.DataFrame({"a": b, "links": left.copies.to_numpy() @ linked}))
        spans = list(spanning_links(linked))
        found.append(pd.DataFrame({"a": a[[i for i, _ in spans]], "b": b[[j for _, j in spans]], "links": 0}))
        out = pd.concat(found).reindex(columns=["a", "b", "links"])
        return out[(out.links > 0) | out.b.notna()].astype({"b": "Int64"})

    dealt = tile_pairs(equal.withColumn("width", F.size("vector")).join(sizes, ["label", "width"]),
                       F.col("n"), "first", TILE_ROWS)
    found = stored(dealt.groupBy("label", "width", "left_tile", "right_tile")
                   .applyInPandas(compare, "a long, b long, links long"), folder, "found")
    links = found.groupBy("a").agg(F.sum("links").alias("links"))
    nodes = components(found.where("b is not null").select("a", "b"))
    classes = (equal.join(links, F.col("first") == links["a"], "left").drop("a")
               .join(nodes, F.col("first") == nodes["node"], "left")
               .select("label", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                       F.coalesce("component", "first").alias("component_id")))
    done = good.join(classes, ["label", "vector"]).select("id", "n_links", "component_id")
    alone = rows.where(~usable).select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    return done.union(alone).select(
        F.col("id").alias(id_col), "n_links", "component_id",
        F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)).alias("kept"))


def near_duplicate_embeddings(spark, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings within their labels, from a cosine of 0.93."""
    return near_duplicate_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
