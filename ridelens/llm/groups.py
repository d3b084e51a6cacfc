"""Linked groups: tiles of large groups, links that span them, and their components."""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from ridelens.session import new_run_dir


def stored(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write an intermediate table to the shared folder and read it back.

    What follows depends on those files alone, so a lost executor costs no
    earlier step.
    """
    df.write.parquet(f"{folder}/{name}")
    return df.sparkSession.read.schema(df.schema).parquet(f"{folder}/{name}")


def tile_pairs(rows: DataFrame, size: Column, item: str, tile_rows: int) -> DataFrame:
    """Deal each group out to tasks that each compare two tiles of bounded size.

    A group of ``size`` rows is cut into tiles by a hash of ``item``. Every row
    is sent to each pair of tiles that holds its own, so any two rows of a group
    meet in exactly one task (``left_tile``, ``right_tile``), however large the
    group is.
    """
    tiles = F.greatest(F.lit(1), F.ceil(size / tile_rows)).cast("int")
    return (rows.withColumn("_tiles", tiles)
            .withColumn("tile", F.pmod(F.xxhash64(item), F.col("_tiles")).cast("int"))
            .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_tiles") - 1)))
            .withColumn("left_tile", F.least("tile", "_other"))
            .withColumn("right_tile", F.greatest("tile", "_other"))
            .drop("_tiles", "_other"))


def spanning_links(linked: np.ndarray) -> Iterator[tuple[int, int]]:
    """A few (row, column) links that connect all that ``linked`` connects.

    ``linked`` says which rows link with which columns. At most one link for
    each row and column is given, where a dense block has their product.
    """
    rows_left, columns_left = linked.any(axis=1), linked.any(axis=0)
    for start in np.flatnonzero(rows_left):
        if not rows_left[start]:
            continue
        rows_left[start] = False
        rows = np.array([start])
        while len(rows):
            columns = np.flatnonzero(columns_left)
            block = linked[np.ix_(rows, columns)]
            hit = block.any(axis=0)
            columns, via = columns[hit], rows[block[:, hit].argmax(axis=0)]
            columns_left[columns] = False
            yield from zip(via.tolist(), columns.tolist())
            if not len(columns):
                break
            rows = np.flatnonzero(rows_left)
            block = linked[np.ix_(rows, columns)]
            hit = block.any(axis=1)
            rows, via = rows[hit], columns[block[hit].argmax(axis=1)]
            rows_left[rows] = False
            yield from zip(rows.tolist(), via.tolist())


def components(links: DataFrame) -> DataFrame:
    """The connected components of ``links`` (columns ``a`` and ``b``).

    Returns ``node`` and ``component``, the smallest node reachable, for every
    node that has a link. Each step hangs all neighbours of a node on the
    smallest of them, first the larger neighbours, then the smaller ones, until
    every node hangs on its component's smallest one. Only a count and a
    checksum reach the driver.
    """
    folder = new_run_dir(links.sparkSession, "components")
    larger_first = [F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")]
    edges, before, step = links.where("a <> b").select(*larger_first).distinct(), None, 0
    while True:
        seen = Observation()
        edges = stored(edges.observe(seen, F.count("*").alias("n"),
                                     F.coalesce(F.bit_xor(F.xxhash64("a", "b")), F.lit(0)).alias("sum")),
                       folder, f"step-{step}")
        state = (seen.get["n"], seen.get["sum"])
        if state == before or not state[0]:
            break
        before, step = state, step + 1
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        hung = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        hung = hung.where("a <> b").distinct()
        least = hung.groupBy("a").agg(F.min("b").alias("low"))
        edges = (hung.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
                 .where("a <> b").distinct())
    return (edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .union(edges.select("b", "b").distinct()))
