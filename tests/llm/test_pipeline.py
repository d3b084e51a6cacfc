"""The corpus pipeline's decisions, on small tables made up for the test."""

import random
import tempfile

import corpus_pipeline
from tests.conftest import data_dir


def test_stages_keep_clean_documents_and_act_on_the_others(spark):
    random.seed(6)
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    words = [a + b + c for a in "bdfgk" for b in "aeiou" for c in "lmnrst"]
    clean = [" ".join(random.choices(words, k=80)) for _ in range(20)]
    item = " ".join(random.choices(words, k=20))
    texts = [*clean, clean[0], clean[1] + " " + item, clean[2][::-1] + ' token = "aB3dE5gH7jK9mN1pQ3sT5"', None, ""]
    rows = [(i, t, "en", f"s{i}", None, 1) for i, t in enumerate(texts)]
    rows += [(None, clean[3][::-1], "en", None, 5, 1), (None, clean[4][::-1], None, None, 5, 1), rows[5]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, score int")
    spark.createDataFrame([(i, 1) for i in range(20)], "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    counts = []
    for name, stage in corpus_pipeline.STAGES:
        done = stage(spark, docs, folder)
        done.write.parquet(f"{folder}/{len(counts)}")
        assert stage is corpus_pipeline.encode_texts or done.columns == docs.columns
        docs = spark.read.parquet(f"{folder}/{len(counts)}")
        counts.append(docs.count())
    # One copy, one repeated row and one of the two empty texts go; then the one with the benchmark item.
    assert counts == [28, 25, 24, 24, 24]
    masked = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{folder}/3").collect()}
    assert masked[22] == clean[2][::-1] + ' token = "[secret]"' and masked[7] == clean[7]


def test_run_applies_all_stages(spark):
    result = corpus_pipeline.run(spark, data_dir("sf0.001"))
    assert 0 < result.count() < 200 and result.where("n_tokens = 0 and n_bytes > 0").count() == 0
