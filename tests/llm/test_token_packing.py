"""Packed sequences hold every token once, within all limits. All rows are made up for the tests."""

import os
import random
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from ridelens.llm import token_packing as tp

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def whole(sequence):
    """The sequence's segments lie side by side from 0."""
    sequence = sorted(sequence, key=lambda r: r["offset"])
    at = 0
    for r in sequence:
        assert r["offset"] == at and r["length"] > 0
        at += r["length"]
    return at


def checked(rows, examples, limits):
    sequences, parts = defaultdict(list), defaultdict(list)
    for r in rows:
        sequences[r["sequence_id"]].append(r)
        parts[r["k"]].append(r)
    for own in sequences.values():
        tokens = whole(own)
        assert tokens == limits.tokens or tokens & (tokens - 1) == 0
        assert tokens <= limits.tokens and len(own) <= limits.segments and sum(r["loss_tokens"] for r in own) <= limits.loss_tokens
    for k, ids, loss in examples:
        own = sorted(parts[k], key=lambda r: r["start"])
        assert b"".join(bytes(r["ids"]) for r in own) == ids
        for r in own:
            mask = loss[r["start"]:r["start"] + r["length"]] if loss is not None else b"\1" * r["length"]
            assert (r["example_tokens"], r["loss_tokens"]) == (len(ids) // 4, sum(mask))
    return sequences


def test_every_token_lies_in_one_sequence_within_all_limits(spark):
    rng = np.random.default_rng(4)
    examples = []
    for k, n in enumerate([0, 1, 1, 1, 64, 65, 5000, *rng.integers(1, 90, 300)]):
        loss = None if k % 3 == 0 else bytes((rng.random(n) < rng.random()).astype(np.uint8))
        examples.append((k, rng.integers(0, 2**32, n, dtype=np.uint64).astype("<u4").tobytes(), loss))
    frame = spark.createDataFrame(examples, "k long, ids binary, loss binary").repartition(3)
    for limits in (tp.Limits(64, 5, 40), tp.Limits(64, 1, 64), tp.Limits(100, 9, 1)):
        checked(tp.pack(frame, limits, "k", "loss").collect(), examples, limits)


def test_few_sequences_are_short_and_few_examples_cut(spark):
    rng = random.Random(2)
    examples = [(k, bytes(4 * rng.randint(1, 60)), None) for k in range(2000)]
    frame = spark.createDataFrame(examples, "k long, ids binary, loss binary").coalesce(1)
    rows = tp.pack(frame, tp.Limits(256, 64, 256), "k").collect()
    sequences = checked(rows, examples, tp.Limits(256, 64, 256))
    assert sum(whole(s) < 256 for s in sequences.values()) <= 8
    assert len(rows) < 1.05 * len(examples)


def test_tokens_equal_those_of_whole_texts(spark):
    texts = [None, "", " \n", "Don't  STOP now ÉCOLE é ́x ΑΣ ΑΣΑ İ ß", "a\x1cb \x1f c", "<|endoftext|> x<|endoftext|>",
             "x" * 50_000, "long text, " * 30_000, "日本語 text​with﻿ 1234 😀😀 \x85 \x0b", "same", "same"]
    letters = "aB1.,'é́ \t\n 　\x1dß\U0001F600"
    rng = random.Random(7)
    texts += ["".join(rng.choices(letters, k=rng.randint(0, 60))) for _ in range(300)]
    frame = spark.createDataFrame([(k, t, "clash") for k, t in enumerate(texts)], "doc_id long, text string, ids string")
    with open(FILE, encoding="utf-8") as file:
        got = {r["doc_id"]: np.frombuffer(r["ids"], "<u4").tolist() for r in tp.tokenize(frame, file.read()).collect()}
    plain = Tokenizer.from_file(FILE)
    plain.encode_special_tokens = True
    assert got == {k: [*plain.encode(t or "", add_special_tokens=False).ids, 1] for k, t in enumerate(texts)}


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id string, ids binary")
    assert tp.pack(empty).count() == 0
