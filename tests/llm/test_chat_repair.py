"""Repairs against a search over all edits. All chat turns are made up for the tests, and many are damaged on purpose."""

import random
import re
from collections import defaultdict
from hashlib import sha256
from heapq import heappop, heappush

import numpy as np
import pytest
from pyspark.sql import functions as F

from ridelens.llm import chat_repair as cr

SOUND = re.compile(r"(s?(ua)+)?")
NAMES = {"u": "user", "a": "assistant"}


def plain_faults(rows):
    seen, faults = set(), []
    for role, text in rows:
        solid = re.findall(r"[^\x20\x09-\x0D]", text)
        faults.append("blank" if not solid else "duplicate" if (role, text) in seen else
                      "truncated" if solid[-1] not in ".!?" else None)
        seen.add((role, text))
    return faults


def plain_repair(rows):
    """The cheapest edits, first in ASCII, by a search ordered by cost and letters."""
    faults = plain_faults(rows)
    queue, done = [(0, "", 0, "", ())], set()
    while queue:
        cost, letters, k, last, lines = heappop(queue)
        if k == len(rows) and last in ("", "a"):
            return cost, letters, "\n".join(lines)
        if (k, last) in done:
            continue
        done.add((k, last))
        new = "a" if last == "u" else "u"
        heappush(queue, (cost + 2, letters + "I", k, new, (*lines, NAMES[new] + ":")))
        if k < len(rows):
            (role, text), late = rows[k], faults[k] == "truncated"
            heappush(queue, (cost + 3, letters + "D", k + 1, last, lines))
            if faults[k] not in ("blank", "duplicate"):
                heappush(queue, (cost + 2 + late, letters + "R", k + 1, new, (*lines, f"{NAMES[new]}:{text}")))
                if role[:1] == new or role[:1] == "s" and not last:
                    heappush(queue, (cost + late, letters + "K", k + 1, role[:1], (*lines, f"{role}:{text}")))


def plain_audit(rows):
    rows = sorted(((t, *[" " if v is None else v for v in rest]) for t, *rest in rows),
                  key=lambda r: (r[0] is not None, r[0] or 0, r[1], sha256(r[2].encode()).hexdigest()))
    turns = {r[0] for r in rows} - {None}
    faults = plain_faults([r[1:] for r in rows])
    cost, letters, text = plain_repair([r[1:] for r in rows])
    pairs = [a[1][:1] + b[1][:1] for a, b in zip(rows, rows[1:])]
    return (max(turns) - min(turns) + 1 - len(turns) if turns else 0, *[faults.count(f) for f in ("blank", "duplicate", "truncated")],
            sum(p not in ("su", "ua", "au") for p in pairs), cost, letters, sha256(text.encode()).hexdigest())


def made_up(rng, n):
    roles = ["user", "assistant", "user", "assistant", "system", "tool", None, ""]
    return [(rng.choice([None, *range(n + 3)]) if rng.random() < 0.2 else k, rng.choice(roles[:2] if rng.random() < 0.6 else roles),
             rng.choice([f"Text {k}.", f"Cut {k}", "Again!", " \n\x0b", "", None, "é? \t"])) for k in range(n)]


@pytest.mark.parametrize("stretch", [4, cr.STRETCH])
def test_repairs_equal_a_full_search(spark, stretch):
    rng = random.Random(stretch)
    chats = {c: made_up(rng, rng.choice([1, 2, 3, 5, 8, 13, 40])) for c in range(150)}
    chats[None], chats[900] = made_up(rng, 9), [(0, "user", "long " * 200_000), (1, "assistant", "Fine.")]
    rows = [(c, *m, "clash") for c, own in chats.items() for m in own]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, row string").repartition(5)
    edited = cr.repair(frame, stretch=stretch)
    got = {r[0]: tuple(r[1:]) for r in cr.audits(edited).collect()}
    assert got == {c: plain_audit(own) for c, own in chats.items()}

    repaired = defaultdict(list)
    for r in cr.repaired_messages(edited).orderBy("row", "part").collect():
        repaired[r["conv_id"]].append(f"{r['role']}:{r['text']}")
    for c in chats:
        assert sha256("\n".join(repaired[c]).encode()).hexdigest() == got[c][-1]
        assert SOUND.fullmatch("".join(line[0] for line in repaired[c]))


def test_ranks_tell_which_path_comes_first():
    rng = np.random.default_rng(1)
    for n in (1, 2, 7, 33):
        kinds = rng.integers(0, 12, n)
        paths = cr.Paths(kinds)
        for before in range(4):
            found = {}
            for after in range(4):
                if paths.costs[before, after] < cr.FAR:
                    states = paths.along(before, after)
                    ways = [cr.BEST[k, a, b] for k, a, b in zip(kinds, states, states[1:])]
                    assert (states[0], states[-1]) == (before, after) and sum(w[0] for w in ways) == paths.costs[before, after]
                    found[after] = "".join(w[1] for w in ways)
            assert sorted(found, key=found.get) == sorted(found, key=lambda after: paths.ranks[before, after])


def test_empty_table(spark):
    none = spark.createDataFrame([], "conv_id string, turn int, role string, text string")
    assert cr.audits(cr.repair(none)).count() == 0
    assert cr.repaired_messages(cr.repair(none)).select(F.col("conv_id")).count() == 0
