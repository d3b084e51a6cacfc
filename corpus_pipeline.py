"""Turn crawled documents into token sequences: filter, deduplicate, decontaminate, mask, encode.

Each stage takes (spark, docs, data_dir) and reads all that the one before it kept.
All but the last return the columns of ``docs``.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelens.llm import bpe, decontaminate, quality_fm, secret_scan, simhash_dedup
from ridelens.session import new_run_dir


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects; it is fitted to the labelled ones.

    Repeated rows and rows without an id are judged like any other.
    """
    machine = quality_fm.fit_to_labels(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    whole = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), "text", "n_chars")
    return quality_fm.score(whole, machine, "doc").where("score >= 0.3").select("doc.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates.

    Of rows that repeat that id, one stays. Rows without an id can't be named by a
    group; they stay, but for exact repeats.
    """
    others = simhash_dedup.near_duplicates(docs).where("doc_id <> component_id").select("doc_id").distinct()
    named = docs.where("doc_id is not null").join(others, "doc_id", "left_anti").dropDuplicates(["doc_id"])
    return named.select(docs.columns).union(docs.where("doc_id is null").dropDuplicates())


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that hold a benchmark item, verbatim or slightly edited.

    A document is told by its id and text, so rows that share an id or have none
    are judged one by one.
    """
    keyed = docs.select(F.struct("doc_id", F.xxhash64("text").alias("version")).alias("key"), "text")
    copies = decontaminate.find_copies(keyed, spark.read.parquet(f"{data_dir}/benchmark.parquet"), "key")
    found = copies.select("doc_id.*").distinct().alias("x")
    same = docs["doc_id"].eqNullSafe(F.col("x.doc_id")) & (F.xxhash64(docs["text"]) == F.col("x.version"))
    return docs.join(found, same, "left_anti")


def mask_live_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace credentials that look live; widely copied examples and all other text stay."""
    masked = secret_scan.mask_secrets(docs, secret_scan.find_secrets(docs))
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def encode_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode each text, and check by decoding that the ids stand for all of it.

    Returns ``doc_id``, ``ids`` (packed as little-endian unsigned 32-bit numbers),
    ``n_tokens`` and ``n_bytes`` of the decoded text.
    """
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    return bpe.encode(docs, ranks, decoded=True).select(
        "doc_id", "ids", (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.length("decoded").cast("long").alias("n_bytes"))


STAGES = [
    ("quality", keep_good),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark copies", drop_benchmark_copies),
    ("secrets", mask_live_secrets),
    ("tokens", encode_texts),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents; each stage's result is stored before the next one starts."""
    folder = new_run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
