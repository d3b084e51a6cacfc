"""Near-duplicate documents by SimHash, with candidates pruned along a ring of bit segments."""

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelens.llm.groups import components, spanning_links, stored, tile_pairs
from ridelens.session import new_run_dir

SEED = 42
BITS = 64
#: Fingerprints that share a key are compared by a join up to this number, and in tiles beyond it.
JOINED_ROWS = 128
TILE_ROWS = 2048


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The SimHash of a text's word shingles as an unsigned 64-bit number.

    ASCII letters are lower-cased and ASCII white space separates words. A text
    with fewer words than a shingle counts as one shingle; one without words
    gives zero.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    width = min(shingle_words, len(words))
    hash64 = xxhash.xxh64_intdigest
    pairs = zip(starts[:len(words) - width + 1].tolist(), ends[width - 1:].tolist())
    hashes = np.fromiter((hash64(line[a:b], SEED) for a, b in pairs), np.dtype("<u8"), len(words) - width + 1)
    bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, BITS)
    whole = len(bits) // 255 * 255  # sums of up to 255 bits fit into bytes
    counts = (bits[:whole].reshape(-1, 255, BITS).sum(axis=1, dtype=np.uint8).sum(axis=0, dtype=np.int64)
              + bits[whole:].sum(axis=0, dtype=np.int64))
    return int(np.packbits(counts * 2 > len(bits), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle_words: int) -> DataFrame:
    """``id_col`` and ``fingerprint``, as a signed long, of every row."""
    def run(batches):
        for batch in batches:
            prints = np.array([fingerprint(t, shingle_words) for t in batch.column(1).to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))],
                                             [id_col, "fingerprint"])

    rows = docs.select(id_col, F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(run, f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, fingerprint long")


def _ones(start: int, length: int) -> int:
    """A signed 64-bit mask of ``length`` bits from ``start``, going round at the end."""
    mask = sum(1 << ((start + k) % BITS) for k in range(length))
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def ring_keys(max_bits: int, n_prints: int) -> list[tuple[int, list[int]]]:
    """The keys that find every pair within ``max_bits``: (mask of the key's bits, masks of its chain).

    The bits form a ring of ``max_bits`` + 1 segments. Two fingerprints within
    ``max_bits`` have a segment from which every chain of ``l`` consecutive
    segments differs in at most ``l * max_bits / (max_bits + 1)`` bits, which is
    ``l - 1`` in whole bits. So the first segment is equal and the second differs
    in one bit at most: with the second cut into pieces, all pieces but one are
    equal. A key holds the first segment and all pieces but one; more pieces make
    longer keys, so that chance partners stay few for any number of fingerprints.
    """
    segments = max_bits + 1
    edges = [round(k * BITS / segments) for k in range(segments + 1)]
    if max_bits == 0:
        return [(-1, [-1])]
    width, pieces = BITS / segments, 2
    while pieces < int(width) and n_prints > 2 ** (1 + width * (2 - 1 / pieces)):
        pieces += 1
    keys = []
    for s in range(segments):
        lengths = [edges[(s + k) % segments + 1] - edges[(s + k) % segments] for k in range(segments)]
        chain = [_ones(edges[s], sum(lengths[:k])) for k in range(1, segments + 1)]
        cuts = [lengths[0] + round(k * lengths[1] / pieces) for k in range(pieces + 1)]
        for a, b in zip(cuts, cuts[1:]):
            keys.append((chain[1] & ~_ones(edges[s] + a, b - a), chain))
    return keys


def _differing(mask: Column) -> Column:
    return F.bit_count(F.col("x.print").bitwiseXOR(F.col("y.print")).bitwiseAND(mask))


def shared_keys(prints: DataFrame, masks: list[int], max_bits: int) -> DataFrame:
    """``key``, ``value`` and ``print`` of fingerprints that share a key, and by how many (``n``) it is shared.

    A key is the number of a mask, its value the fingerprint's bits under that mask.
    Two fingerprints alone with each other and further apart than ``max_bits`` are left out.
    """
    keyed = prints.select("print", F.explode(F.sequence(F.lit(0), F.lit(len(masks) - 1))).alias("key"))
    # The value follows from the other two columns, so rows are sent without it.
    value = F.col("print").bitwiseAND(F.get(F.array(*map(F.lit, masks)), F.col("key")))
    keyed = keyed.repartition("key", value).select("key", value.alias("value"), "print")
    group = Window.partitionBy("key", "value")
    keyed = keyed.select("*", F.count("*").over(group).alias("n"),
                         F.min("print").over(group).alias("low"), F.max("print").over(group).alias("high"))
    near = F.bit_count(F.col("low").bitwiseXOR(F.col("high"))) <= max_bits
    return keyed.where((F.col("n") > 2) | (F.col("n") == 2) & near).drop("low", "high")


def fingerprint_links(prints: DataFrame, max_bits: int, folder: str) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints within ``max_bits`` of each other.

    ``prints`` holds distinct fingerprints in the column ``print``. Keys shared by
    few fingerprints are joined: the chain budgets drop most chance partners
    before the full distance is taken. A key shared by very many, such as that of
    a large group of near copies, is compared tile by tile, and only links that
    span each tile are kept, never all pairs.
    """
    keys = ring_keys(max_bits, prints.count())
    keyed = stored(shared_keys(prints, [mask for mask, _ in keys], max_bits), folder, "keyed")

    few = keyed.where(F.col("n") <= JOINED_ROWS).drop("n")
    near = (F.col("x.key") == F.col("y.key")) & (F.col("x.value") == F.col("y.value"))
    near &= F.col("x.print") < F.col("y.print")
    for length in range(3, max_bits + 2):  # two segments hold by the key; the last chain is the full distance
        chain = F.element_at(F.array(*[F.lit(c[length - 1]) for _, c in keys]), F.col("x.key") + 1)
        near &= _differing(chain) <= length - 1
    near &= _differing(F.lit(-1)) <= max_bits
    links = few.alias("x").join(few.alias("y"), near).select(F.col("x.print").alias("a"), F.col("y.print").alias("b"))

    def compare(tile: pd.DataFrame) -> pd.DataFrame:
        left = tile.loc[tile.tile == tile.left_tile, "print"].to_numpy()
        right = tile.loc[tile.tile == tile.right_tile, "print"].to_numpy()
        linked = np.bitwise_count(left[:, None] ^ right[None, :]) <= max_bits
        return pd.DataFrame([(left[i], right[j]) for i, j in spanning_links(linked) if left[i] != right[j]],
                            columns=["a", "b"], dtype="int64")

    many = tile_pairs(keyed.where(F.col("n") > JOINED_ROWS), F.col("n"), "print", TILE_ROWS)
    spans = many.groupBy("key", "value", "left_tile", "right_tile").applyInPandas(compare, "a long, b long")
    return links.union(spans)


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``max_bits`` bits.

    Returns ``id_col``, ``fingerprint`` (16 hexadecimal digits) and
    ``component_id``, the smallest id of the group, for every row. Null and empty
    texts have the fingerprint zero and link like any other; repeated rows stay,
    in one group; rows without an id stay and take their group's smallest id,
    which is null if no row of it has one. An empty table gives an empty result.
    Other columns are ignored.
    """
    folder = new_run_dir(docs.sparkSession, "simhash")
    prints = stored(fingerprints(docs, id_col, text_col, shingle_words), folder, "prints")
    firsts = prints.groupBy(F.col("fingerprint").alias("print")).agg(F.min(id_col).alias("first_id"))
    firsts = stored(firsts, folder, "firsts")
    nodes = components(fingerprint_links(firsts.select("print"), max_bits, folder))
    placed = firsts.join(nodes, firsts["print"] == nodes["node"], "left").select(
        "print", "first_id", F.coalesce("component", "print").alias("component"))
    lowest = placed.groupBy("component").agg(F.min("first_id").alias("component_id"))
    placed = placed.join(lowest, "component").select(F.col("print").alias("fingerprint"), "component_id")
    return prints.join(placed, "fingerprint").select(
        id_col, F.lower(F.lpad(F.hex("fingerprint"), BITS // 4, "0")).alias("fingerprint"), "component_id")


def near_duplicate_documents(spark, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: 4-word shingles, at most 4 differing bits."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
