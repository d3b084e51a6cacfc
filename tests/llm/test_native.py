"""Credentials, licences, pseudonyms and quotations. All texts and credentials are made up for the tests."""

import random
import re

from pyspark.sql import functions as F

from ridelens.llm import chat_threads, licence_scan, pseudonyms, secret_scan

ASSIGNED = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
LIVE = "aB3dE5gH7jK9mN1pQ3sT5vW7yZ"


def plain_spans(text):
    text = text or ""
    spans = [("assign", m.start(), m.end()) for m in ASSIGNED.finditer(text) if len(m[2]) >= 6]
    spans += [("access", m.start(), m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    return spans + [("hex", m.start(), m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]


def test_base_credentials_equal_plain_search(spark):
    random.seed(2)
    parts = ["token", "Secret", "api_key", "PASSWORD", "=", ":", " ", '"', "'", "token=token: abcdefgh1", "AKIA", "ABCD1234EFGH5678",
             "0123456789abcdef", "é", "😀", "\n", "x", LIVE, "ſecret=abcdefg"]
    texts = ["".join(random.choices(parts, k=random.randint(0, 30))) for _ in range(1500)] + [None, "", "x" * 10**6 + " token=abcdefg"]
    rows = [(i, t, f"s{i % 7}", 1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows + rows[:50], "doc_id long, text string, source string, live int")
    found = secret_scan.find_secrets(docs).where("rank < 3").collect()
    got = sorted((r["id"], r["kind"], r["start"], r["end"]) for r in found)
    assert got == sorted((i, *s) for i, t in enumerate(texts) for s in plain_spans(t))


def test_only_live_credentials_are_masked(spark):
    copied = "copied1example2value3"
    texts = [f'é😀 token = "{LIVE}" and {LIVE[::-1]} end'] + [f"password={copied} {i}" for i in range(5)] + [None, "clean"]
    docs = spark.createDataFrame([(i if i < 7 else None, t, f"owner{i}", i) for i, t in enumerate(texts)],
                                 "doc_id long, text string, source string, cuts int")
    masked = secret_scan.mask_secrets(docs, secret_scan.find_secrets(docs))
    assert masked.columns == docs.columns
    assert {r["cuts"]: r["text"] for r in masked.collect()} == dict(
        enumerate(['é😀 token = "[secret]" and [secret] end', *texts[1:]]))
    assert secret_scan.find_secrets(docs.limit(0)).count() == 0


def test_licences_by_canonical_text(spark):
    known = spark.createDataFrame(licence_scan.KNOWN_TEXTS, "licence string, text string")
    mit = licence_scan.KNOWN_TEXTS[0][1]
    texts = ["Copyright (c) 2020 Someone\n\n" + mit.upper().replace("LICENSE", "LICENCE").replace("\n", "  \n"),
             "Prose.\nReleased under the MIT licence! More prose.", mit[:-30], None, "", "Licensed under CC BY-NC 4.0."]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, licence int")
    got = {(r["doc_id"], r["licence"], r["whole_text"]) for r in licence_scan.find_licences(docs, known).collect()}
    assert got == {(0, "MIT", True), (1, "MIT", False), (5, "CC-BY-NC-4.0", True)}
    assert licence_scan.find_licences(docs, known.limit(0)).count() == 0


def test_full_licences_and_headers_within_texts(spark):
    mit, isc = licence_scan.KNOWN_TEXTS[0][1], licence_scan.KNOWN_TEXTS[1][1]
    files = {f.stem: f.read_text() for f in licence_scan.LICENCE_FILES.glob("*.txt")}
    bsd = dict(licence_scan.KNOWN_TEXTS)["BSD-3-Clause"].replace("the copyright holder nor", "Some Body, Inc. nor")
    header = """# Copyright 2020 Someone
# Licensed under the Apache License, Version 2.0 (the "License");
# you may not use this file except in compliance with the License.
import this"""
    texts = {"MIT": (f"MIT License\n\nCopyright (c) 2020 Someone\n\n{' '.join(mit.split())}", True), "ISC": (f"Prose.\n\n{isc}\n\nMore.", False),
             "Apache-2.0": (header, False), "BSD-3-Clause": (f"Copyright 2020 Some Body\nAll rights reserved.\n\n{bsd}", True)}
    rows = [(licence, *case) for licence, case in texts.items()] + [(name, text, True) for name, text in files.items()]
    docs = spark.createDataFrame([(i, text) for i, (_, text, _) in enumerate(rows)], "doc_id long, text string")
    got = {tuple(r) for r in licence_scan.find_licences(docs, licence_scan.known_licences(spark)).collect()}
    assert got == {(i, licence, whole, 1) for i, (licence, _, whole) in enumerate(rows)}


def test_owner_names_of_any_length(spark):
    known = licence_scan.known_licences(spark)
    bsd = dict(licence_scan.KNOWN_TEXTS)["BSD-3-Clause"]
    owner = "The Regents of the University of Somewhere " * 9 + "and Some Body, Inc."
    named = bsd.replace("THE COPYRIGHT HOLDERS AND CONTRIBUTORS", owner).replace("the copyright holder nor", f"{owner} nor")
    texts = [named, "The software is provided by us. Released under the MIT License. It comes as is.",
             "This software is provided by " + "many people " * 100000 + ". Released under the MIT License."]
    assert owner in named and len(owner) > 400
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {tuple(r)[:3] for r in licence_scan.find_licences(docs, known).collect()} == {
        (0, "BSD-3-Clause", True), (1, "MIT", False), (2, "MIT", False)}
    # What every known text has one of can't be lost within a name.
    forms = known.select("licence", licence_scan.respelled(F.col("text")).alias("form"))
    assert forms.where("NOT form RLIKE 'licens|permission|redistribut'").count() == 0


def test_pseudonyms_keep_formats_and_links(spark):
    text = ("+1 (988) 555-2485 988-555-2485 or 4111 1111 1111 1111 4111111111111111 4111111111111112 1980-02-29 02/29/1980 "
            "29/02/1980 31/02/1980 70.123.182.155 300.1.1.1 123-45-6789 1.2.3 a.b@example.com")
    docs = spark.createDataFrame([(1, text, 1), (2, None, 1), (None, "", 1), (4, "x 4111-1111-1111-1111", 1)],
                                 "doc_id long, text string, n_replaced int")
    got = {r["doc_id"]: r["text"] for r in pseudonyms.pseudonymise(docs, "key").collect()}
    assert got[2] is None and got[None] == ""
    new, old = re.sub(r"\b(\d{4}) (?=\d{4}\b)", r"\1", got[1]).split(), re.sub(r"\b(\d{4}) (?=\d{4}\b)", r"\1", text).split()
    same = {o for o, n in zip(old, new) if o == n}
    assert same == {"+1", "or", "4111111111111112", "31/02/1980", "300.1.1.1", "1.2.3"}
    assert [re.sub(r"\d", "9", o) for o in old[:7]] == [re.sub(r"\d", "9", n) for n in new[:7]]
    assert re.sub(r"\D", "", new[1] + new[2]) == re.sub(r"\D", "", new[3])
    assert new[5] == new[6] == re.sub(r"\D", "", got[4])
    digits = [int(d) for d in reversed(new[5])]
    assert sum(d if k % 2 == 0 else sum(divmod(2 * d, 10)) for k, d in enumerate(digits)) % 10 == 0


def test_phone_numbers_and_dates_of_other_countries(spark):
    texts = ["+33 1 23 45 67 89", "01 23 45 67 89", "+49 30 12345678", "+49 (0)30 12345678", "030/12345678", "912 34 56 78", "+19885552485",
             "988-555-2485", "25/12/1980", "0.123456789", "0123456789012"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    new = [r["text"] for r in pseudonyms.pseudonymise(docs, "key").orderBy("doc_id").collect()]
    assert [o == n for o, n in zip(texts, new)] == [False] * 9 + [True] * 2
    assert [re.sub(r"\d", "9", t) for t in texts] == [re.sub(r"\d", "9", t) for t in new]
    plain = [re.sub(r"\D", "", t) for t in new]
    assert plain[0][2:] == plain[1][1:] and plain[2][2:] == plain[3][3:] == plain[4][1:] and plain[6][1:] == plain[7]
    days = spark.sql("SELECT id AS doc_id, date_format(date_add(date'1700-01-01', cast(id * 97 AS int)), 'dd/MM/yyyy') AS text FROM range(1506)")
    late = pseudonyms.pseudonymise(days.where("left(text, 2) > '12'"), "key")
    assert late.where("left(text, 2) <= '12' OR n_replaced <> 1").count() == 0
    assert late.select("text").distinct().count() == late.count()


def test_one_date_has_one_pseudonym_in_all_layouts(spark):
    layouts = ["yyyy-MM-dd", "yyyy/MM/dd", "dd.MM.yyyy", "MM/dd/yyyy", "dd/MM/yyyy"]
    days = spark.sql("SELECT date_add(date'1700-01-01', cast(id * 61 AS int)) AS day FROM range(2395)")
    rows = days.select("day", F.explode(F.array(*[F.struct(F.lit(x).alias("layout"), F.date_format("day", x).alias("text")) for x in layouts])).alias("r"))
    # With a day up to the 12th, the last layout reads as month first.
    rows = rows.select(F.struct("day", "r.layout").alias("doc_id"), "r.text").where("doc_id.layout <> 'dd/MM/yyyy' OR dayofmonth(doc_id.day) > 12")
    new = pseudonyms.pseudonymise(rows, "key")
    back = None
    for x in layouts:
        own = new.where(F.col("doc_id.layout") == x).select("doc_id.day", F.to_date("text", x).alias("new"))
        back = own if back is None else back.union(own)
    found = back.distinct().toPandas()
    assert len(found) == 2395 == found.new.nunique() and (found.day != found.new).mean() > 0.99
    texts = ["1980-12-25T10:00:00Z", "1980-12-25", "1980-12-25Txt"]
    got = [r["text"] for r in pseudonyms.pseudonymise(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "key").orderBy("doc_id").collect()]
    assert got[0] == f"{got[1]}T10:00:00Z" and got[1] != texts[1] and got[2] == texts[2]


def test_each_match_gets_its_pseudonym_once(spark):
    # Made-up numbers and names.
    texts = ["4111 1111 1111 1111, 70.1.2.3 and 123-45-6789", "70.1.2.3 a.b@example.com 300.1.1.1", "no@one, 1.2.3", "", None]
    docs = spark.createDataFrame([(i if i < 3 else None, t) for i, t in enumerate(texts)] * 2, "doc_id long, text string")
    new = pseudonyms.pseudonymise(docs, "key")
    rows = new.collect()
    assert [r["n_replaced"] for r in rows] == [3, 2, 0, 0, 0] * 2 and rows[:5] == rows[5:]
    assert [r["text"] for r in rows[2:5]] == texts[2:]
    plan = new._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_extract_all(") == 1
    # New digits are put in one by one; what they are isn't worked out anew for each.
    refilled = docs.select(pseudonyms._refilled(F.col("text"), F.sha2("text", 256)).alias("new"))
    plan = refilled._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("sha2(") < plan.index("lambdafunction(")


def test_permutation_is_one_to_one(spark):
    pairs = spark.range(35).select(pseudonyms.permuted(
        F.floor(F.col("id") / 7), F.col("id") % 7, (F.lit(5), F.lit(7)), F.lit("key"), "test").alias("p")).distinct()
    assert pairs.where("p.a between 0 and 4 and p.b between 0 and 6").count() == 35


def test_copies_of_one_text_hold_a_credential_once(spark):
    rows = [(i, f"key {LIVE} end", f"owner{i}") for i in range(5)] + [(9, f"other {LIVE} text", "owner9")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    assert {(r["id"], r["n_owners"], r["live"]) for r in secret_scan.find_secrets(docs).collect()} == {
        (i, 2, True) for i in (0, 1, 2, 3, 4, 9)}


def test_quotations_link_to_what_they_quote(spark):
    rows = [(1, 0, "user", "How are you,\nmy friend?"), (1, 1, "assistant", "> How are you, my\n> friend?\nFine.\n\nAnd you?"),
            (1, 2, "user", "> > how are you my friend\n> Fine.\nGood."), (1, 3, "user", "> never said\nOdd."),
            (2, 0, "user", "> Fine.\nOther chat."), (2, 1, None, None), (2, None, "user", "No turn."), (1, 9000, "user", "Late."),
            (None, 0, "user", "No chat.")]
    frame = spark.createDataFrame(rows + rows[:2], "conv_id long, turn int, role string, text string").withColumn("level", F.lit(1))
    got = {(r["chat"], r["turn"]): (r["text"], r["reply_to"]) for r in chat_threads.link_quotations(frame).collect()}
    assert got == {(1, 0): ("How are you,\nmy friend?", None), (1, 1): ("Fine.\n\nAnd you?", 0), (1, 2): ("Good.", 1),
                   (1, 3): ("> never said\nOdd.", None), (2, 0): ("> Fine.\nOther chat.", None), (2, 1): ("", None),
                   (2, None): ("No turn.", None), (1, 9000): ("Late.", None), (None, 0): ("No chat.", None)}
    places = {(r["conv_id"], r["turn"]): (r["thread"], r["place"]) for r in chat_threads.reply_ordered_chats(frame).collect()}
    assert places == {(1, 0): (0, 0), (1, 1): (0, 1), (1, 2): (0, 2), (1, 3): (0, 3), (1, 9000): (0, 4), (2, 0): (0, 0),
                      (2, 1): (0, 1), (2, None): (None, None), (None, 0): (None, None)}
    assert chat_threads.reply_ordered_chats(frame.limit(0)).count() == 0


def test_threads_that_run_side_by_side_come_apart(spark):
    # Made-up chat: two questions, each answered by quoting a part of it.
    texts = ["The tap drips. It does so at night. What now?", "My bike squeaks\nwhen I brake.", "> It does so at night.\nNew washer.",
             "> when I brake.\nClean the rim.", "> New washer.\nWhich size?", "> Clean the rim.\nThanks.", "> New washer.\nOr a new tap."]
    frame = spark.createDataFrame([(1, i, "user", t) for i, t in enumerate(texts)], "conv_id long, turn int, role string, text string")
    rows = chat_threads.reply_ordered_chats(frame).orderBy("thread", "place").collect()
    assert [(r["thread"], r["turn"], r["reply_to"]) for r in rows] == [
        (0, 0, None), (0, 2, 0), (0, 4, 2), (1, 1, None), (1, 3, 1), (1, 5, 3), (6, 6, 2)]
    assert [r["text"] for r in rows][1:3] == ["New washer.", "Which size?"]


def plain_threads(chat):
    """Who answers whom, and the threads, of (turn, own words, quoted passage or None) in order of turns."""
    def key(text):
        return " ".join(re.findall(r"[a-z0-9]+", text.lower()))

    said, replies, follower = {}, {}, {}
    for turn, own, quoted in chat:
        for ways in ([quoted], quoted.split("\n"), re.split(r"(?<=[.!?])\s+", quoted)) if quoted else ():
            if all(key(part) in said for part in ways):
                replies[turn] = max(said[key(part)] for part in ways)
                break
        for part in [own, *own.split("\n"), *re.split(r"(?<=[.!?])\s+", own)]:
            said.setdefault(key(part), turn)
    turns = [turn for turn, _, _ in chat]
    up = {t: replies.get(t, before) for before, t in zip([None, *turns], turns)}
    for turn in sorted(turns, key=lambda t: (t not in replies, t)):
        follower.setdefault(up[turn], turn)
    places = {}
    for turn in turns:
        thread, place = places.get(up[turn], (turn, -1)) if follower[up[turn]] == turn else (turn, -1)
        places[turn] = (thread, place + 1)
    return {t: (replies.get(t), *places[t]) for t in turns}


def test_replies_and_threads_equal_a_plain_search(spark, monkeypatch):
    random.seed(5)
    monkeypatch.setattr(chat_threads, "STRETCH", 8)
    expected, rows = {}, []
    for chat_id in range(40):
        chat, turn = [], 0
        for _ in range(random.randint(1, 40)):
            # Made-up sentences; few different words, so that some are said twice.
            lines = [" ".join(f"W{random.randint(0, 40)} x{random.choice('.!')}" for _ in range(random.randint(1, 3)))
                     for _ in range(random.randint(1, 3))]
            quoted = None
            if chat and random.random() < 0.6:
                parts = random.choice(chat)[1].split(random.choice(["\n", " W"]))
                start = random.randrange(len(parts))
                quoted = "\n".join(parts[start:start + random.randint(1, 3)])
            chat.append((turn, "\n".join(lines), quoted))
            marked = "".join(f"> {line}\n" for line in quoted.split("\n")) if quoted else ""
            rows.append((chat_id, turn, "user", marked + chat[-1][1]))
            turn += random.choice([1, 1, 1, 7])
        expected |= {(chat_id, t): v for t, v in plain_threads(chat).items()}
    frame = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    got = {(r["conv_id"], r["turn"]): (r["reply_to"], r["thread"], r["place"]) for r in chat_threads.reply_ordered_chats(frame).collect()}
    assert got == expected
    assert len({v[:2] for v in got.values()}) > 100 and sum(v[0] is not None for v in got.values()) > 200
