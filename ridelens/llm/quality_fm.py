"""Document quality by a factorisation machine over hashed words, text structure and metadata."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelens.llm.words import SPACED, word_hashes

WORD_BITS = 16
#: At most so many labelled rows are used to fit, the first by a hash of their id.
FIT_ROWS = 6000
#: Characters of text turned into features at a time.
BLOCK_CHARS = 1 << 20

_KINDS = np.full(256, 5, np.uint8)  # anything not named below: other signs and control characters
_KINDS[0x80:] = _KINDS[ord("a"):ord("z") + 1] = 0
_KINDS[ord("A"):ord("Z") + 1] = 1
_KINDS[ord("0"):ord("9") + 1] = 2
_KINDS[[ord(c) for c in " \t\r"]] = 3
_KINDS[[ord(c) for c in ".,;:?'\"()-"]] = 4
_KINDS[ord("\n")] = 6
N_KINDS = 7


class Features(NamedTuple):
    """Features of several texts: those of text ``i`` are entries ``bounds[i]`` up to ``bounds[i + 1]``."""

    columns: np.ndarray
    values: np.ndarray
    bounds: np.ndarray


class Machine(NamedTuple):
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def margins(self, x: Features) -> np.ndarray:
        """Log odds of each text.

        The interactions of all pairs of features cost one pass over the features,
        as sum_{i<j} <v_i, v_j> x_i x_j = (|sum_i v_i x_i|^2 - sum_i |v_i|^2 x_i^2) / 2.
        """
        scaled = self.factors[x.columns] * x.values[:, None]
        sums = np.add.reduceat(scaled, x.bounds[:-1], axis=0)
        squares = np.add.reduceat((scaled * scaled).sum(axis=1), x.bounds[:-1])
        linear = np.add.reduceat(self.weights[x.columns] * x.values, x.bounds[:-1])
        return self.bias + linear + ((sums * sums).sum(axis=1) - squares) / 2


def features(texts: list[str], metadata: np.ndarray) -> Features:
    """Hashed words (square roots of counts, of length 1 together), structure and metadata of texts.

    Structure: a constant, the number of words and characters, word length, the
    share of different words, of words that repeat the one before, and of each kind
    of character. Metadata
    are numbers given with the rows; missing ones count as zero.
    """
    hashes, starts = word_hashes(texts, SPACED)
    texts_of = np.repeat(np.arange(len(texts)), np.diff(starts))
    keys, counts = np.unique(texts_of << WORD_BITS | (hashes >> np.uint64(64 - WORD_BITS)).astype(np.int64),
                             return_counts=True)
    rows, columns = keys >> WORD_BITS, keys & ((1 << WORD_BITS) - 1)
    n_words, n_different = np.diff(starts), np.bincount(rows, minlength=len(texts))
    again = (hashes[1:] == hashes[:-1]) & (texts_of[1:] == texts_of[:-1])
    n_again = np.bincount(texts_of[1:][again], minlength=len(texts))
    values = np.sqrt(counts) / np.sqrt(np.maximum(n_words, 1))[rows]

    raw = [t.encode("utf-8", "replace") for t in texts]
    sizes = np.array([len(r) for r in raw], np.int64)
    kinds = np.bincount(np.repeat(np.arange(len(texts)) * N_KINDS, sizes)
                        + _KINDS[np.frombuffer(b"".join(raw), np.uint8)], minlength=len(texts) * N_KINDS)
    shares = np.sqrt(kinds.reshape(-1, N_KINDS) / np.maximum(sizes, 1)[:, None])
    dense = np.column_stack([
        np.ones(len(texts)), np.log1p(n_words) / 8, np.log1p(sizes) / 10, sizes / np.maximum(n_words, 1) / 20,
        n_different / np.maximum(n_words, 1), n_again / np.maximum(n_words, 1), shares,
        np.log1p(np.maximum(np.nan_to_num(metadata, posinf=0, neginf=0), 0)) / 10])
    dense = np.minimum(dense, 3)
    width = dense.shape[1]
    rows = np.concatenate([rows, np.repeat(np.arange(len(texts)), width)])
    columns = np.concatenate([columns, np.tile(np.arange(width) + (1 << WORD_BITS), len(texts))])
    order = np.argsort(rows, kind="stable")
    bounds = np.searchsorted(rows[order], np.arange(len(texts) + 1))
    return Features(columns[order].astype(np.int32),
                    np.concatenate([values, dense.ravel()])[order].astype(np.float32), bounds)


def _blocks(batches, n_metadata: int) -> Iterator[tuple[pa.RecordBatch, Features]]:
    """Arrow batches of (key, text, metadata...) in blocks of bounded length, with their features."""
    for batch in batches:
        texts = [t or "" for t in batch.column(1).to_pylist()]
        ends = np.cumsum([len(t) for t in texts])
        for rows in np.split(np.arange(len(texts)), np.flatnonzero(np.diff(ends // BLOCK_CHARS)) + 1):
            if len(rows):
                part = batch.slice(int(rows[0]), len(rows))
                metadata = [part.column(2 + k).to_numpy(zero_copy_only=False).astype(float) for k in range(n_metadata)]
                yield part, features([texts[i] for i in rows],
                                     np.column_stack(metadata) if metadata else np.zeros((len(rows), 0)))


def fit(labelled: DataFrame, label_col: str, text_col: str, metadata_cols: list[str], rank: int = 8,
        epochs: int = 12, rate: float = 0.03, decay: float = 1e-5) -> Machine:
    """Fit a machine to a bounded table of texts with labels 0 and 1 by AdaGrad steps on log loss.

    Features are made where the texts are; the driver gets those alone. Rows with
    another label or none are left out. Without any rows every score is 0.5.
    """
    def run(batches):
        for part, x in _blocks(batches, len(metadata_cols)):
            for k in range(part.num_rows):
                a, b = x.bounds[k], x.bounds[k + 1]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).slice(k, 1), pa.array([x.columns[a:b].tobytes()]), pa.array([x.values[a:b].tobytes()])],
                    ["label", "columns", "values"])

    columns = [F.col(label_col).cast("int").alias("label"), F.col(text_col).cast("string").alias("text"),
               *[F.col(c).cast("double").alias(f"m{k}") for k, c in enumerate(metadata_cols)]]
    rows = (labelled.select(*columns).where("label in (0, 1)")
            .mapInArrow(run, "label int, columns binary, values binary").toPandas())
    rows = rows.sort_values(["label", "values", "columns"]).sample(frac=1, random_state=1)
    width = (1 << WORD_BITS) + 6 + N_KINDS + len(metadata_cols)
    if rows.empty:
        return Machine(0.0, np.zeros(width, np.float32), np.zeros((width, rank), np.float32))
    rng = np.random.default_rng(1)
    machine = Machine(0.0, np.zeros(width, np.float32), rng.normal(0, 0.05, (width, rank)).astype(np.float32))
    examples = [(np.frombuffer(c, np.int32), np.frombuffer(v, np.float32), y)
                for c, v, y in zip(rows["columns"], rows["values"], rows["label"])]
    past_w, past_v = np.full(width, 1e-2, np.float32), np.full((width, rank), 1e-2, np.float32)
    for _ in range(epochs):
        for c, v, y in examples:
            own = machine.factors[c]
            sums = v @ own
            margin = machine.weights[c] @ v + (sums @ sums - ((own * v[:, None]) ** 2).sum()) / 2
            slope = 1 / (1 + np.exp(-np.clip(margin, -30, 30))) - y
            by_w = slope * v + decay * machine.weights[c]
            by_v = slope * v[:, None] * (sums - own * v[:, None]) + decay * own
            past_w[c] += by_w ** 2
            past_v[c] += by_v ** 2
            machine.weights[c] -= rate * by_w / np.sqrt(past_w[c])
            machine.factors[c] -= rate * by_v / np.sqrt(past_v[c])
    return machine


def score(docs: DataFrame, machine: Machine, id_col: str = "doc_id", text_col: str = "text",
          metadata_cols: tuple[str, ...] = ("n_chars",)) -> DataFrame:
    """``id_col`` and ``score``, the probability that a text is good, for every row.

    Null texts count as empty, and empty texts are scored by their structure.
    Repeated rows and rows without an id are scored like any other. Other columns
    are ignored.
    """
    model = docs.sparkSession.sparkContext.broadcast(machine)

    def run(batches):
        for part, x in _blocks(batches, len(metadata_cols)):
            margins = np.clip(model.value.margins(x).astype(float), -30, 30)
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(1 / (1 + np.exp(-margins)))], [id_col, "score"])

    columns = [F.col(id_col), F.col(text_col).cast("string").alias("text"),
               *[F.col(c).cast("double").alias(f"m{k}") for k, c in enumerate(metadata_cols)]]
    return docs.select(*columns).mapInArrow(
        run, f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, score double")


def _held_out(id_col: str = "doc_id"):
    return F.crc32(F.col(id_col).cast("string")) % 5 == 0


def fit_to_labels(docs: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS) -> Machine:
    """Fit to ``labels.quality``, leaving out the fifth of the ids that is held out.

    At most ``fit_rows`` labels are used, so that sample may be broadcast.
    """
    sample = (labels.where(~_held_out() & F.col("quality").isin(0, 1)).select("doc_id", "quality")
              .orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(fit_rows))
    texts = docs.select("doc_id", "text", "n_chars").join(F.broadcast(sample), "doc_id")
    return fit(texts, "quality", "text", ["n_chars"])


def score_documents(spark: SparkSession, data_dir: str, threshold: float = 0.3) -> DataFrame:
    """Quality scores of all documents, and whether each is predicted to be good."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    machine = fit_to_labels(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return score(docs, machine).select("doc_id", _held_out().alias("held_out"), "score",
                                       (F.col("score") >= threshold).cast("int").alias("predicted"))
