"""Scores, tokens, pages and benchmark copies. All texts are made up for the tests."""

import os
import random

import numpy as np
import tiktoken

from ridelens.llm import bpe, decontaminate, html_text, quality_fm
from tests.conftest import data_dir

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def test_tokens_equal_the_reference_encoder_and_decode_to_the_text(spark):
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    random.seed(1)
    signs = "'''  \n\t　\x1f\x85strevldmSaE1é½漢!.́😀"
    texts = ["".join(random.choices(signs, k=random.randint(0, 40))) for _ in range(3000)]
    texts += [None, "", "a" * 30_000, " " * 5000, "'ll 'LL 's's", "word " * 50_000, "same", "same"]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, ids int")
    encoder = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=bpe.Vocabulary(ranks).ranks, special_tokens={})
    encoded = bpe.encode(docs, ranks)
    for r in encoded.collect():
        text, ids = texts[r["doc_id"]] or "", np.frombuffer(r["ids"], "<u4").tolist()
        assert ids == encoder.encode_ordinary(text)
        assert np.frombuffer(r["offsets"], "<i8")[-1] == len(text.encode())
    for back in (bpe.decode(encoded, ranks), bpe.encode(docs, ranks, decoded=True)):
        assert all(r["decoded"].decode() == (texts[r["doc_id"]] or "") for r in back.select("doc_id", "decoded").collect())
    assert bpe.encode(docs.limit(0), ranks).count() == 0


def test_interactions_in_linear_time_equal_the_sum_over_pairs():
    rng = np.random.default_rng(0)
    machine = quality_fm.Machine(0.3, rng.normal(size=20), rng.normal(size=(20, 4)))
    columns, values = rng.permutation(20)[:9], rng.normal(size=9)
    pairs = sum(machine.factors[columns[i]] @ machine.factors[columns[j]] * values[i] * values[j]
                for i in range(9) for j in range(i))
    got = machine.margins(quality_fm.Features(columns, values, np.array([0, 9])))
    assert np.isclose(got[0], 0.3 + machine.weights[columns] @ values + pairs)


def test_held_out_accuracy(spark):
    folder = data_dir("sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet").selectExpr("doc_id", "quality")
    rows = quality_fm.score_documents(spark, folder).where("held_out").join(labels, "doc_id").toPandas()
    assert (rows.predicted == rows.quality).mean() > 0.98
    assert rows.predicted[rows.quality == 1].mean() > 0.99


def test_scores_of_odd_texts_and_without_labels(spark):
    texts = [None, "", "x", "word " * 100_000, "\x00\t\n", "x"]
    docs = spark.createDataFrame([(i if i else None, t, None) for i, t in enumerate(texts)], "doc_id long, text string, n_chars long")
    labels = spark.createDataFrame([(1, None), (2, 5)], "doc_id long, quality int")
    scores = [r["score"] for r in quality_fm.score(docs, quality_fm.fit_to_labels(docs, labels)).collect()]
    assert scores == [0.5] * len(texts)


def test_edited_benchmark_items_are_found(spark):
    random.seed(3)
    words = [f"{a}{b}{c}" for a in "bdfgk" for b in "aeiou" for c in "lmnrst"] + ["the"] * 40
    items = [(i, " ".join(random.choices(words, k=random.randint(8, 50)))) for i in range(60)] + [(None, None), (99, "two words")]
    docs, want = [], set()
    for i, text in items[:60]:
        copy = text.split()
        for _ in range(int(len(copy) * 0.2)):
            at = random.randrange(len(copy))
            match random.choice("ria"):
                case "r":
                    copy[at] = random.choice(words)
                case "i":
                    copy.insert(at, random.choice(words))
                case "a":
                    del copy[at]
        around = random.choices(words, k=200)
        docs.append((i, " ".join(around[:100]).upper() + "! " + ", ".join(copy) + ".\n" + " ".join(around[100:]), 1))
        docs.append((1000 + i, " ".join(random.choices(words, k=300)), 1))
        want.add((i, i))
    docs += [(5000, None, 1), (5001, "", 1), (None, items[0][1], 1), docs[0]]
    frame = spark.createDataFrame(docs, "doc_id long, text string, item_id int")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = [(r["doc_id"], r["item_id"]) for r in decontaminate.find_copies(frame, benchmark).collect()]
    assert len(got) == len(set(got)) and set(got) == want | {(None, 0)}
    assert decontaminate.find_copies(frame, benchmark.limit(0)).count() == 0
    assert decontaminate.find_copies(frame.limit(0), benchmark).count() == 0


def test_phrases_that_questions_share_with_any_text_are_no_copies(spark):
    items = ["What is the boiling point?", "Which of these animals can live both in water and on land?"]
    texts = ["I do not know what is the matter with him today.", "She asked: what is the boiling point of it?",
             "Some of these animals can live both here and there for years.", "Which of those animals can live both in water and land?"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = decontaminate.find_copies(docs, spark.createDataFrame(list(enumerate(items)), "item_id long, text string"))
    assert sorted((r["doc_id"], r["item_id"]) for r in found.collect()) == [(1, 0), (3, 1)]


def test_least_edits_equal_the_full_table():
    rng = np.random.default_rng(5)
    for _ in range(50):
        a, b = rng.integers(0, 4, rng.integers(1, 12)), rng.integers(0, 4, rng.integers(0, 20))
        table = np.zeros((len(a) + 1, len(b) + 1), int)
        table[:, 0] = np.arange(len(a) + 1)
        for i in range(1, len(a) + 1):
            for j in range(1, len(b) + 1):
                table[i, j] = min(table[i - 1, j - 1] + (a[i - 1] != b[j - 1]), table[i - 1, j] + 1, table[i, j - 1] + 1)
        assert decontaminate.least_edits(a, b) == table[-1].min()


def test_parts_of_benchmark_items_are_found(spark):
    item = [f"w{i}" for i in range(60)]
    parts = [item[k:k + 13] for k in range(48)] + [item[:12], item[5:35]]
    docs = [(i, " ".join(["x"] * 30 + part + ["y"] * 30)) for i, part in enumerate(parts)]
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    found = decontaminate.find_copies(frame, spark.createDataFrame([(1, " ".join(item))], "item_id long, text string"))
    assert {r["doc_id"]: r["ends_at"] for r in found.collect()} == {i: 30 + len(part) for i, part in enumerate(parts) if i != 48}


def test_alignment_equals_the_full_table():
    rng = np.random.default_rng(4)
    for _ in range(50):
        a, b = rng.integers(0, 4, rng.integers(1, 12)), rng.integers(0, 4, rng.integers(1, 20))
        table = np.zeros((len(a) + 1, len(b) + 1), int)
        for i in range(1, len(a) + 1):
            for j in range(1, len(b) + 1):
                table[i, j] = max(0, table[i - 1, j - 1] + (1 if a[i - 1] == b[j - 1] else -1), table[i - 1, j] - 1, table[i, j - 1] - 1)
        assert decontaminate.align(a, b)[0] == table.max()


PAGE = """<html><head><title>T</title><style>p{}</style></head><body><header class="site-header"><h1>Site</h1></header>
<div id="cookie-notice">We use cookies.</div><ul class="menu"><li><a href="x">Home</a><li>About</ul><div class="wrap">
<div%s><h2>Head &lt;line&gt;</h2><p>First <b>paragraph</b>, with some words.<p>Second   one &amp;\nmore.<ul><li>item a<li>item b</ul>
</div><aside>Related</aside></div><section id=comments><p>Nice post, thanks a lot for that, really.</section>
<form>Name <input></form><script>if (a < b) { "</p>" }</script><footer>&copy; 2020</footer></body>"""


def test_main_text_of_pages(spark):
    text = "Head <line>\nFirst paragraph, with some words.\nSecond one & more.\nitem a\nitem b"
    pages = [PAGE % ' class="story"', PAGE % "", None, "", "plain a < b", "<p>" + "x " * 100_000, "<nav>only a menu</nav>", "<a title='"]
    want = [text, text, "", "", "plain a < b", ("x " * 100_000).strip(), "", "<a title='"]
    frame = spark.createDataFrame([(i, p, 1) for i, p in enumerate(pages)], "page_id long, html string, text int")
    got = {r["page_id"]: r["text"] for r in html_text.extract_text(frame).collect()}
    assert got == dict(enumerate(want))


def test_wrappers_and_attributes_hide_nothing():
    text = "A sentence, with words. " * 9
    for start, end in (('<div style="overflow:hidden">', "</div>"), ('<div aria-hidden="false">', "</div>"),
                       ('<div class="content-sidebar-wrap"><main>', "</main></div>"), ('<div class="post comments-open">', "</div>"),
                       ('<div class="has-sidebar"><article>', "</article></div>"), ('<div class="sidebar"><main>', "</main></div>")):
        page = f'<body>{start}<p title="Hidden costs">{text}</p><p>{text}</p>{end}<p hidden>no</p><p class=x hidden="">no</p>' \
               '<div style="color:red; display: none"><p>no</p></div><div id="comments"><article><p>Nice, really.</p></article></div></body>'
        assert html_text.main_text(page).split("\n") == [text.strip()] * 2
    deep = "<div>" * 30_000
    assert html_text.main_text(f"{deep}<p>{text}</p>{'</div>' * 30_000}") == text.strip()


def test_lists_tables_and_quotes_stay_in_unnamed_articles():
    long = "A sentence, with words. " * 17
    parts = [f"<ul>{'<li>Short item' * 8}</ul>", f"<table>{'<tr><td>cell<td><p>12</p>' * 8}</table>", "<blockquote><p>Quote</p></blockquote>",
             "<ol><li><ul><li>inner</ul></ol>"]
    menu = f"<ul>{'<li><a href=x>Home</a>' * 8}</ul>"
    for start, end in (("<p>", "</p>"), ("", "<br>")):
        for part in parts:
            page = f"<body>{menu}<div>{start}{long}{end}{part}{start}{long}{end}</div></body>"
            words = html_text.main_text(page).split()
            inner = [w for b in html_text.blocks(part) for w in b.text.split()]
            assert words == [*long.split(), *inner, *long.split()]
    layout = f"<table><tr><td class=a><p>{long}</p><td class=b>{'<p>Imprint</p>' * 8}</table>"
    assert html_text.main_text(layout) == long.strip()
