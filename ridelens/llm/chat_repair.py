"""Repair the structure of conversations at the least cost.

A sound conversation has turns of a user and an assistant, after at most one message
of the system. Messages can be kept (K), given the role of user or assistant (R) or
deleted (D), and empty ones inserted (I). Of the cheapest ways, the one whose letters
come first in ASCII is taken.

Messages lie in one order over the whole table and are cut into stretches of bounded
length. Within a stretch, a table of least costs tells the cheapest steps from each
message and state. These form paths, which are ranked by prefix doubling: ranks of
their first 1, 2, 4, 8... messages follow from ranks half as long, along pointers
that reach twice as far each time. A conversation that spans several stretches is
linked by their costs and ranks alone.
"""

from collections.abc import Iterator
from hashlib import sha256
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from ridelens.llm.groups import stored
from ridelens.session import new_run_dir

STRETCH = 4096
BLANKS = " \t\n\x0b\x0c\r"
COST = {"K": 0, "R": 2, "D": 3, "I": 2}

#: What the last message was: none so far, the system's, a user's or an assistant's.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
INITIALS = " sua"
SOUND_PAIRS = {"su", "ua", "au"}
#: A message's kind is its role's place in INITIALS, and what is wrong with it: 4 means delete, 8 truncated.
MUST_GO, TRUNCATED, END = 4, 8, 16
FAR = 1 << 40


def _follower(state: int) -> int:
    return ASSISTANT if state == USER else USER


def _ways(kind: int) -> Iterator[tuple[int, int, int, str, str]]:
    """All steps over a message that can be the cheapest: state before and after, cost, letters and resulting roles."""
    for before in range(4):
        if kind == END:
            inserts = (0, 2, 1, 0)[before]
            yield before, NOTHING, 2 * inserts, "I" * inserts, "ua"[2 - inserts:]
            continue
        state, letters, roles, cost = before, "", "", 0
        for _ in range(3):
            yield before, state, cost + COST["D"], letters + "D", roles
            if not kind & MUST_GO:
                own, late = kind & 3, kind // TRUNCATED
                if own == _follower(state) or own == SYSTEM and state == NOTHING:
                    yield before, own, cost + late, letters + "K", roles + "k"
                new = _follower(state)
                yield before, new, cost + COST["R"] + late, letters + "R", roles + INITIALS[new].upper()
            state = _follower(state)
            letters, roles, cost = letters + "I", roles + INITIALS[state], cost + COST["I"]


#: The cheapest way for each kind and pair of states, the first in ASCII where several cost the same.
BEST = {(kind, way[0], way[1]): way[2:] for kind in range(END + 1)
        for way in sorted(_ways(kind), key=lambda way: (way[2], way[3]), reverse=True)}
LETTERS = sorted({letters for _, letters, _ in BEST.values()})
COSTS = np.full((END + 1, 4, 4), FAR)
ORDER = np.zeros((END + 1, 4, 4), np.int64)
for _at, (_cost, _letters, _) in BEST.items():
    COSTS[_at], ORDER[_at] = _cost, LETTERS.index(_letters)


class Paths:
    """The best paths over a run of messages, from each state before it to each state after it."""

    def __init__(self, kinds: np.ndarray):
        n = len(kinds)
        ahead = np.full((n + 1, 4, 4), FAR)
        ahead[n][np.diag_indices(4)] = 0
        costs = COSTS[kinds]
        for k in range(n - 1, -1, -1):
            ahead[k] = (costs[k][:, :, None] + ahead[k + 1]).min(axis=1)
        self.costs = ahead[0]
        ways = (costs[..., None] + ahead[1:, None]) * len(LETTERS) + ORDER[kinds][..., None]
        after = ways.argmin(axis=2)
        self.states, self.n = after, n
        own = np.arange(n)[:, None, None], np.arange(4)[None, :, None], after
        ends = np.arange(4)[None, None, :]
        step = np.concatenate([((own[0] + 1) * 16 + after * 4 + ends).ravel(), n * 16 + np.arange(16)])
        rank = np.concatenate([ORDER[kinds][own].ravel(), np.zeros(16, np.int64)])
        self.steps = [step]
        while 1 << len(self.steps) - 1 < n:
            rank = np.unique(rank * (16 * n + 16 + len(LETTERS)) + rank[step], return_inverse=True)[1]
            step = step[step]
            self.steps.append(step)
        self.ranks = rank[:16].reshape(4, 4)

    def along(self, before: int, after: int) -> list[int]:
        """The states on the best path, found by doubled pointers: far ones first, then those between."""
        nodes = np.zeros(self.n + 1, np.int64)
        nodes[0] = before * 4 + after
        for k in range(len(self.steps) - 1, -1, -1):
            known = np.arange(0, self.n + 1 - (1 << k), 2 << k)
            nodes[known + (1 << k)] = self.steps[k][nodes[known]]
        return (nodes // 4 % 4).tolist()


def _summary(table: pa.Table) -> pa.Table:
    """The costs and ranks of one stretch of a long conversation."""
    table = table.sort_by("row")
    kinds = table["kind"].to_numpy()
    paths = Paths(np.append(kinds, END) if table["last"][0].as_py() else kinds)
    return pa.table({"conv": table["conv"][:1], "stretch": table["stretch"][:1],
                     "costs": pa.array([paths.costs.ravel().tolist()]), "ranks": pa.array([paths.ranks.ravel().tolist()])})


def _linked(table: pa.Table) -> pa.Table:
    """The states of a conversation before and after each of its stretches."""
    table = table.sort_by("stretch")
    costs, ranks = (np.array(table[c].to_pylist()).reshape(-1, 4, 4) for c in ("costs", "ranks"))
    ahead = [np.array([0, FAR, FAR, FAR])]
    for own in costs[:0:-1]:
        ahead.append((own + ahead[-1]).min(axis=1))
    states = [NOTHING]
    for own, order, rest in zip(costs, ranks, reversed(ahead)):
        total = own[states[-1]] + rest
        states.append(int(np.lexsort((order[states[-1]], total))[0]))
    return pa.table({"stretch": table["stretch"], "conv": table["conv"], "before": pa.array(states[:-1]), "after": pa.array(states[1:])})


def _edits(table: pa.Table, linked: pa.Table) -> pa.Table:
    """The steps taken at each message of a stretch; conversations within it are solved together."""
    table = table.sort_by("row")
    kinds, last = table["kind"].to_pylist(), table["last"].to_pylist()
    states = dict(zip(linked["conv"].to_pylist(), zip(linked["before"].to_pylist(), linked["after"].to_pylist())))
    whole, split = [], []
    for conv, own in groupby(enumerate(table["conv"].to_pylist()), key=lambda x: x[1]):
        rows = [k for k, _ in own]
        if conv in states:
            split.append((rows + [None] * last[rows[0]], *states[conv]))
        else:
            whole += [*rows, None]
    letters, roles = [""] * len(kinds), [""] * len(kinds)
    for rows, before, after in [(whole, NOTHING, NOTHING)] * bool(whole) + split:
        own = [END if k is None else kinds[k] for k in rows]
        along = Paths(np.array(own)).along(before, after)
        for i, k in enumerate(rows):
            _, more, new = BEST[own[i], along[i], along[i + 1]]
            k = rows[i - 1] if k is None else k  # what is added at the end follows the last message
            letters[k], roles[k] = letters[k] + more, roles[k] + new
    return pa.table({"row": table["row"], "edits": pa.array(letters, pa.string()), "new_roles": pa.array(roles, pa.string())})


def repair(messages: DataFrame, conv_col: str = "conv_id", stretch: int = STRETCH) -> DataFrame:
    """Each message (``turn``, ``role``, ``text``) with the ``edits`` made at it and the roles that result.

    ``new_roles`` has a letter for each message that stands in its place afterwards: ``k``
    for itself, ``U`` and ``A`` for its text under the role of user or assistant, ``u`` and
    ``a`` for inserted ones. ``fault`` is ``blank``, ``duplicate`` (role and text occurred earlier in the
    conversation), ``truncated`` (no full stop, exclamation or question mark ends it) or
    null. Blank and duplicate messages go; a truncated one that stays costs 1.

    Messages are taken by turn, nulls first, then by role and text; ``row`` is their
    order. Null roles and texts count as one space; messages without a conversation id
    form one conversation. Other columns are ignored.
    """
    folder = new_run_dir(messages.sparkSession, "chats")
    rows = messages.select(F.col(conv_col).alias("conv"), "turn", F.coalesce("role", F.lit(" ")).alias("role"),
                           F.coalesce("text", F.lit(" ")).alias("text")).withColumn("digest", F.sha2("text", 256))
    order = ["conv", "turn", "role", "digest"]
    rows = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("row", F.monotonically_increasing_id())
    rows = stored(rows, folder, "messages")
    first = rows.groupBy("conv", "role", "digest").agg(F.min("row").alias("row")).select("row", F.lit(True).alias("first"))
    end = F.right(F.rtrim("text", F.lit(BLANKS)), F.lit(1))
    fault = (F.when(end == "", "blank").when(F.col("first").isNull(), "duplicate")
             .when(~end.isin(".", "!", "?"), "truncated"))
    role = F.greatest(F.instr(F.lit(INITIALS), F.substring("role", 1, 1)) - 1, F.lit(0))
    wrong = F.when(F.col("fault").isin("blank", "duplicate"), MUST_GO).when(F.col("fault") == "truncated", TRUNCATED).otherwise(0)
    kinds = stored(rows.join(first, "row", "left").withColumn("fault", fault).select(
        "row", "conv", "fault", (role + wrong).cast("long").alias("kind"), F.expr(f"row DIV {stretch}").alias("stretch")),
        folder, "kinds")
    spans = kinds.groupBy("conv").agg(F.min("stretch").alias("from"), F.max("stretch").alias("to")).where("from < to")
    spans = stored(spans.withColumnRenamed("conv", "long"), folder, "long")
    conv = rows.schema["conv"].dataType.simpleString()
    kinds = kinds.join(spans, kinds["conv"].eqNullSafe(spans["long"]), "left").withColumn(
        "last", F.coalesce(F.col("stretch") == F.col("to"), F.lit(False)))
    parts = kinds.where("to IS NOT NULL").select("row", "conv", "kind", "stretch", "last")
    parts = parts.groupBy("conv", "stretch").applyInArrow(
        lambda t: _summary(t), f"conv {conv}, stretch long, costs array<long>, ranks array<long>")
    links = parts.groupBy("conv").applyInArrow(lambda t: _linked(t), f"stretch long, conv {conv}, before long, after long")
    links = stored(links, folder, "links")
    edits = kinds.select("row", "conv", "kind", "stretch", "last").groupBy("stretch").cogroup(
        links.groupBy("stretch")).applyInArrow(lambda a, b: _edits(a, b), "row long, edits string, new_roles string")
    return (rows.drop("digest").join(edits, "row").join(kinds.select("row", "fault"), "row")
            .withColumnRenamed("conv", conv_col))


def repaired_messages(edited: DataFrame, conv_col: str = "conv_id") -> DataFrame:
    """The repaired conversations: each message's ``role`` and ``text``, in the order of ``row`` and ``part``."""
    parts = edited.where("new_roles <> ''").withColumn("part", F.explode(F.sequence(F.lit(1), F.length("new_roles"))))
    letter = F.substring("new_roles", F.col("part"), F.lit(1))
    role = F.when(letter == "k", F.col("role")).when(F.lower(letter) == "u", "user").otherwise("assistant")
    return parts.select(conv_col, "row", "part", role.alias("role"),
                        F.when(letter.isin("k", "U", "A"), F.col("text")).otherwise("").alias("text"))


class Audit:
    """Sums up one conversation, message by message."""

    def __init__(self):
        self.faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
        self.turns, self.first, self.last = 0, None, None
        self.initial, self.illegal, self.cost = None, 0, 0
        self.edits, self.lines, self.hash = [], 0, sha256()

    def add(self, turn: int | None, role: str, text: str, edits: str, new_roles: str, fault: str | None) -> None:
        if turn is not None and turn != self.last:
            self.first, self.last, self.turns = turn if self.first is None else self.first, turn, self.turns + 1
        if self.initial is not None and self.initial + role[:1] not in SOUND_PAIRS:
            self.illegal += 1
        self.initial = role[:1]
        if fault:
            self.faults[fault] += 1
        self.cost += sum(COST[e] for e in edits) + (fault == "truncated" and "D" not in edits)
        self.edits.append(edits)
        for letter in new_roles:
            name = role if letter == "k" else "user" if letter in "uU" else "assistant"
            self.hash.update(f"{chr(10) * bool(self.lines)}{name}:{'' if letter in 'ua' else text}".encode("utf-8", "replace"))
            self.lines += 1

    def row(self) -> tuple:
        gaps = self.last - self.first + 1 - self.turns if self.turns else 0
        return gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.edits), self.hash.hexdigest()


def audits(edited: DataFrame, conv_col: str = "conv_id") -> DataFrame:
    """A row for each conversation of ``repair``'s result.

    ``gaps`` counts the turns missing between the first and last one; ``blank``,
    ``duplicate`` and ``truncated`` the messages with that fault; ``illegal`` neighbours
    whose roles can't follow each other; ``cost`` is that of the edits, whose letters make
    up ``audit``. ``repaired_sha256`` is the digest of the repaired lines ``role:text``. A
    digest takes a conversation's text in order, so one task reads it, message by message.
    """
    names = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, audit = None, None
        for batch in batches:
            found = []
            for own, *message in zip(*(c.to_pylist() for c in batch.columns)):
                if audit is None or own != conv:
                    if audit:
                        found.append((conv, *audit.row()))
                    conv, audit = own, Audit()
                audit.add(*message)
            if found:
                yield table(found)
        if audit:
            yield table([(conv, *audit.row())])

    def table(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], [conv_col, *names])

    kind = edited.schema[conv_col].dataType
    types = [to_arrow_type(kind), *[pa.int64()] * 6, pa.string(), pa.string()]
    rows = edited.repartition(F.col(conv_col)).sortWithinPartitions(conv_col, "row")
    return rows.select(conv_col, "turn", "role", "text", "edits", "new_roles", "fault").mapInArrow(
        run, f"`{conv_col}` {kind.simpleString()}, " + ", ".join(f"{n} long" for n in names[:6]) + ", audit string, repaired_sha256 string")
