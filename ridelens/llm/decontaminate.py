"""Benchmark passages in training texts: rare n-gram seeds, then Smith-Waterman alignment."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelens.llm.groups import stored
from ridelens.llm.words import PLAIN, gram_hashes, word_hashes
from ridelens.session import new_run_dir

GRAM = 3
#: The screen has 2^FILTER_BITS bits, so its size doesn't depend on the benchmark's.
FILTER_BITS = 23
BLOCK_CHARS = 1 << 20
#: What a replaced, added or missing word costs an alignment; an equal one adds 1.
COST = 1
#: So many words in a row copied from an item are a copy, however long the item is.
STRETCH = 13


def _words(text: str | None) -> list[str]:
    return [(text or "").lower()]


def benchmark_grams(items: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``item``, its words' hashes (``words``), those of its runs of three words (``grams``), and a ``key`` for both."""
    def run(batches):
        for batch in batches:
            for k, text in enumerate(batch.column(1).to_pylist()):
                words, _ = word_hashes(_words(text), PLAIN)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(k, 1), pa.array([words.view(np.int64)], pa.list_(pa.int64())),
                     pa.array([gram_hashes(words, GRAM).view(np.int64)], pa.list_(pa.int64()))],
                    ["item", "words", "grams"])

    rows = items.select(F.col(id_col).alias("item"), F.col(text_col).cast("string").alias("text")).distinct()
    found = rows.mapInArrow(
        run, f"item {items.schema[id_col].dataType.simpleString()}, words array<bigint>, grams array<bigint>")
    return found.withColumn("key", F.xxhash64("item", "words"))


class Screen(NamedTuple):
    """What a text is searched for at first: enough known n-grams close together."""

    bits: np.ndarray
    least: int
    span: int

    def known(self, grams: np.ndarray) -> np.ndarray:
        places = (grams >> np.uint64(64 - FILTER_BITS)).astype(np.int64)
        return (self.bits[places >> 3] >> (places & 7).astype(np.uint8)) & 1 == 1

    def windows(self, hits: np.ndarray, n_words: int) -> list[tuple[int, int]]:
        """Word ranges around runs of at least ``least`` hits within ``span`` words."""
        last = hits[self.least - 1:]
        dense = np.flatnonzero(last - hits[:len(last)] <= self.span)
        if not len(dense):
            return []
        starts, ends = hits[dense] - self.span, hits[dense + self.least - 1] + self.span
        cuts = np.flatnonzero(starts[1:] > ends[:-1]) + 1
        return [(max(int(starts[a]), 0), min(int(ends[b - 1]), n_words))
                for a, b in zip([0, *cuts], [*cuts, len(dense)])]


def make_screen(grams: DataFrame, edited: float) -> Screen | None:
    """The screen for a benchmark, or None if no item has three words.

    An item of w words has w - 2 runs of three words, and each edited word spoils
    at most three. So a copy with a share of at most ``edited`` keeps at least
    w - 2 - 3 * edited * w of them, whatever was edited. A copied stretch keeps all
    its own.
    """
    n_words = F.size("words")
    bounds = grams.where(n_words >= GRAM).agg(
        F.min(F.least(n_words - GRAM + 1 - GRAM * F.floor(n_words * edited), F.lit(STRETCH - GRAM + 1))).alias("least"), F.max(n_words).alias("most")).head()
    if bounds["most"] is None:
        return None
    place = F.shiftrightunsigned(F.col("gram"), 64 - FILTER_BITS) + 1  # bitmaps count from 1
    parts = (grams.select(F.explode("grams").alias("gram")).select(place.alias("place"))
             .groupBy(F.bitmap_bucket_number("place").alias("part"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits")).collect())
    width = len(parts[0]["bits"])
    bits = np.zeros((1 << FILTER_BITS) // 8, np.uint8)
    for part in parts:
        at = (part["part"] - 1) * width
        bits[at:at + width] = np.frombuffer(part["bits"], np.uint8)
    return Screen(bits, max(1, int(bounds["least"])), int(bounds["most"] * (1 + edited)) + 1)


def align(item: np.ndarray, passage: np.ndarray) -> tuple[int, int]:
    """The best Smith-Waterman score of an item's words in a passage, and the word after it there.

    A row of the score table is filled at once: the best score that ends in a gap
    along the passage is a running maximum, as each skipped word costs the same.
    """
    slope = np.arange(len(passage) + 1) * COST
    row, best, end = np.zeros(len(passage) + 1, np.int64), 0, 0
    for word in item:
        step = np.maximum(row - COST, 0)
        step[1:] = np.maximum(step[1:], row[:-1] + np.where(passage == word, 1, -COST))
        row = np.maximum.accumulate(step + slope) - slope
        top = int(row.argmax())
        if row[top] > best:
            best, end = int(row[top]), top
    return best, end


def least_edits(item: np.ndarray, passage: np.ndarray) -> int:
    """How many words of the whole item must be replaced, added or left out to find it in a passage."""
    slope = np.arange(len(passage) + 1)
    row = np.zeros(len(passage) + 1, np.int64)
    for word in item:
        step = row + 1
        step[1:] = np.minimum(step[1:], row[:-1] + (passage != word))
        row = np.minimum.accumulate(step - slope) + slope
    return int(row.min())


def longest_run(item: np.ndarray, passage: np.ndarray) -> tuple[int, int]:
    """The most words in a row that an item and a passage share, and the word after them in the passage."""
    row, best, end = np.zeros(len(passage) + 1, np.int64), 0, 0
    for word in item:
        row[1:] = np.where(passage == word, row[:-1] + 1, 0)
        top = int(row.argmax())
        if row[top] > best:
            best, end = int(row[top]), top
    return best, end


def find_copies(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                item_id_col: str = "item_id", item_text_col: str = "text", edited: float = 0.2) -> DataFrame:
    """Find benchmark items in texts, verbatim or with up to a share ``edited`` of their words changed, or in part.

    A part counts from ``STRETCH`` words in a row.

    Returns one row per row id and item found: ``doc_id`` (the id), ``item_id``,
    ``score`` (the best alignment's score by the item's number of words; 1 for a
    verbatim copy) and ``ends_at`` (how many words of the text there are up to its
    end). Case, punctuation and white space don't count. Null and empty texts hold
    nothing, and items of fewer than three words aren't searched for. Repeated rows
    give one result; rows and items without an id are found under the id null.
    Other columns are ignored.

    One pass over the texts counts the benchmark's n-grams and keeps passages with
    enough of them. The rarest n-grams of each item are its seeds: as many as
    edits can spoil, and one more, so a copy always holds one. The rarest of each
    stretch are seeds too.
    """
    spark, folder = docs.sparkSession, new_run_dir(docs.sparkSession, "decontamination")
    key = docs.schema[id_col].dataType.simpleString()
    grams = stored(benchmark_grams(items, item_id_col, item_text_col), folder, "benchmark")
    screen = make_screen(grams, edited)
    if screen is None:
        item_type = items.schema[item_id_col].dataType.simpleString()
        return spark.createDataFrame([], f"doc_id {key}, item_id {item_type}, score double, ends_at bigint")
    shared = spark.sparkContext.broadcast(screen)

    def scan(batches):
        """Rows (id, start, words, grams) of passages, and rows (gram, count) of all known n-grams."""
        counts: dict[int, int] = {}
        for batch in batches:
            kind = batch.column(0).type
            texts = [(t or "").lower() for t in batch.column(1).to_pylist()]
            blocks = np.cumsum([len(t) for t in texts]) // BLOCK_CHARS
            for rows in np.split(np.arange(len(texts)), np.flatnonzero(np.diff(blocks)) + 1):
                if not len(rows):
                    continue
                words, bounds = word_hashes([texts[i] for i in rows], PLAIN)
                all_grams = gram_hashes(words, GRAM)
                hits = np.flatnonzero(shared.value.known(all_grams))
                text_of = np.searchsorted(bounds, hits, side="right") - 1
                hits = hits[hits + GRAM <= bounds[text_of + 1]]  # within one text
                for gram, n in zip(*np.unique(all_grams[hits].view(np.int64), return_counts=True)):
                    counts[int(gram)] = counts.get(int(gram), 0) + int(n)
                cuts = np.searchsorted(hits, bounds)
                ids, starts, passages, seeds = [], [], [], []
                for k in np.flatnonzero(np.diff(cuts) >= shared.value.least):
                    own = hits[cuts[k]:cuts[k + 1]] - bounds[k]
                    for a, b in shared.value.windows(own, int(bounds[k + 1] - bounds[k])):
                        ids.append(int(rows[k]))
                        starts.append(a)
                        passages.append(words[bounds[k] + a:bounds[k] + b].view(np.int64))
                        inside = own[(own >= a) & (own < b)]
                        seeds.append(np.unique(all_grams[inside + bounds[k]].view(np.int64)))
                if ids:
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(pa.array(ids)), pa.array(starts, pa.int64()),
                         pa.array(passages, pa.list_(pa.int64())), pa.array(seeds, pa.list_(pa.int64())),
                         pa.nulls(len(ids), pa.int64())], ["id", "start", "words", "grams", "n"])
        if counts:
            yield pa.RecordBatch.from_arrays(
                [pa.nulls(len(counts), kind), pa.nulls(len(counts), pa.int64()),
                 pa.nulls(len(counts), pa.list_(pa.int64())), pa.array([[g] for g in counts], pa.list_(pa.int64())),
                 pa.array(list(counts.values()), pa.int64())], ["id", "start", "words", "grams", "n"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    seen = stored(rows.mapInArrow(
        scan, f"id {key}, start bigint, words array<bigint>, grams array<bigint>, n bigint"), folder, "seen")

    counts = seen.where("n is not null").select(F.col("grams")[0].alias("gram"), "n")
    counts = counts.groupBy("gram").agg(F.sum("n").alias("n"))
    # An item's n-grams that no text holds are its rarest: they take up places among the seeds and find nothing.
    ranked = (grams.select("key", F.size("words").alias("n_words"), F.posexplode("grams").alias("at", "gram"))
              .join(counts, "gram", "left").groupBy("key", "n_words").agg(F.array_sort(F.collect_set(
                  F.struct("at", F.struct(F.coalesce("n", F.lit(0)).alias("n"), "gram").alias("seed")))).alias("places"))
              .select("key", "n_words", F.col("places.seed").alias("seeds")))
    n_seeds = (GRAM * F.floor(F.col("n_words") * edited) + 1).cast("int")
    width = STRETCH - GRAM + 1
    of_stretches = F.when(F.size("seeds") >= width, F.transform(
        F.sequence(F.lit(1), F.greatest(F.size("seeds") - width + 1, F.lit(1))),
        lambda k: F.array_min(F.slice("seeds", k, width)))).otherwise(F.slice("seeds", 1, 0))
    rarest = F.slice(F.array_sort(F.array_distinct("seeds")), F.lit(1), n_seeds)
    seeds = (ranked.select("key", F.explode(F.array_union(rarest, of_stretches)).alias("seed"))
             .select("key", F.col("seed.gram").alias("gram")))

    passages = seen.where("n is null").select("id", "start", "words", F.xxhash64("id", "start", "words").alias("passage"))
    pairs = (seen.where("n is null")
             .select(F.xxhash64("id", "start", "words").alias("passage"), F.explode("grams").alias("gram"))
             .join(seeds, "gram").select("passage", "key").distinct())

    # A replaced word costs the 1 it would have added and COST besides. A high score isn't
    # enough: three words that a question shares with any text are most of a short one.
    enough = 1 - (1 + COST) * edited - 1e-9

    def score(batches):
        for batch in batches:
            starts, passages_, items_ = (batch.column(k) for k in (1, 2, 4))
            rows, scores, ends = [], [], []
            for k in range(batch.num_rows):
                item, passage = np.asarray(items_[k].values), np.asarray(passages_[k].values)
                best, end = align(item, passage)
                if best < enough * len(item) or least_edits(item, passage) > edited * len(item) + 1e-9:
                    best, end = longest_run(item, passage) if best >= STRETCH else (0, 0)
                    if best < STRETCH:
                        continue
                rows.append(k)
                scores.append(best / len(item))
                ends.append(starts[k].as_py() + end)
            at = pa.array(rows, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(at), batch.column(3).take(at), pa.array(scores, pa.float64()), pa.array(ends, pa.int64())],
                ["doc_id", "item_id", "score", "ends_at"])

    item_type = grams.schema["item"].dataType.simpleString()
    aligned = (pairs.join(passages, "passage").join(grams.select("key", "item", F.col("words").alias("item_words")), "key")
               .select("id", "start", "words", "item", "item_words")
               .mapInArrow(score, f"doc_id {key}, item_id {item_type}, score double, ends_at bigint"))
    return (aligned
            .groupBy("doc_id", "item_id").agg(F.max(F.struct("score", "ends_at")).alias("best"))
            .select("doc_id", "item_id", "best.score", "best.ends_at"))


def benchmark_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents that hold a benchmark item, with up to a fifth of its words changed."""
    return find_copies(spark.read.parquet(f"{data_dir}/documents.parquet"),
                       spark.read.parquet(f"{data_dir}/benchmark.parquet"))
