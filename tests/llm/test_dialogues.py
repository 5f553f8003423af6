"""Conversation repair against a plain search over all edits; all chat turns are made up for the tests."""

import hashlib
import heapq
import random
import re
from collections import defaultdict

import pytest

from tastemeter.llm import dialogues

SCHEMA = "conv_id long, turn long, role string, text string, chunk string, copies int"
SPACE = " \t\n\x0b\x0c\r"


def _search(faults, roles):
    """The cheapest and then alphabetically least edits, by trying them all in order of cost."""
    queue, done = [(0, "", 0, "", ())], set()
    while queue:
        cost, audit, i, said, messages = heapq.heappop(queue)
        if i == len(roles) and re.fullmatch("(s?(ua)+)?", said):
            return cost, audit, messages
        if (i, said[-1:], len(said) == 0) in done:
            continue
        done.add((i, said[-1:], len(said) == 0))
        steps = [(3, "I", 0, r, "") for r in "ua"]
        if i < len(roles):
            extra = 3 * (faults[i] == "truncated")
            steps.append((4, "D", 1, "", None))
            if faults[i] not in ("blank", "duplicate"):
                steps.append((extra, "K", 1, roles[i][:1] or "?", i))
                steps.extend((3 + extra, "R", 1, r, i) for r in "ua")
        for price, letter, step, role, said_by in steps:
            if re.fullmatch("s?(ua)*u?", said + role):
                heapq.heappush(queue, (cost + price, audit + letter, i + step, said + role,
                                       messages + ((letter, role, said_by),) if letter != "D" else messages))


def _plain(rows):
    """What the module says, for one conversation."""
    rows = sorted(((t is not None, t or 0, r if r is not None else " ", x if x is not None else " ") for t, r, x in rows))
    seen, faults = set(), []
    for *_, role, text in rows:
        bare = text.strip(SPACE)
        faults.append("blank" if not bare else "duplicate" if (role, text) in seen else
                      "truncated" if bare[-1] not in ".!?" else "")
        seen.add((role, text))
    roles = [r[2] for r in rows]
    cost, audit, messages = _search(faults, roles)
    name = {"u": "user", "a": "assistant"}
    said = [f"{roles[i] if letter == 'K' else name[role]}:{rows[i][3] if letter != 'I' else ''}"
            for letter, role, i in messages]
    turns = [t for timed, t, *_ in rows if timed]
    return (max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0, *map(faults.count, ("blank", "duplicate", "truncated")),
            sum(a[:1] + b[:1] not in ("su", "ua", "au") for a, b in zip(roles, roles[1:])), cost, audit,
            hashlib.sha256("\n".join(said).encode()).hexdigest())


def _rows():
    draw = random.Random(4)
    rows = []
    for name in range(60):
        for turn in range(draw.randrange(1, 9)):
            role = draw.choice(["system", "user", "assistant", "user", "assistant", "tool", "", None])
            text = draw.choice([f"Made up {draw.randrange(5)}.", f"Cut {draw.randrange(99)}", "Why? \n", "", " \t", None, "é!"])
            rows += [(name, draw.choice([turn, turn, None]), role, text, "x", 7)] * draw.choice([1, 1, 1, 3])
    rows += [(None, 1, "user", "Hello.", "x", 7), (99, 5, "assistant", "z" * 200_000, "x", 7)]
    rows += [(100, t, draw.choice(["user", "assistant"]), draw.choice([f"Turn {t}.", "Yes.", f"Turn {t}"]), "x", 7)
             for t in range(300)]
    return rows


@pytest.mark.parametrize("partitions", [1, 40])
def test_repairs_match_a_plain_search(spark, partitions):
    rows, want = _rows(), defaultdict(list)
    for name, turn, role, text, *_ in rows:
        want[name].append((turn, role, text))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        repaired = dialogues.repair_conversations(spark.createDataFrame(rows, SCHEMA))
        got = {r[0]: tuple(r)[1:] for r in dialogues.summaries(repaired).collect()}
        parts = repaired.filter("not whole").count()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert got == {name: _plain(messages) for name, messages in want.items()}
    assert (parts > 5) == (partitions > 1)


def test_a_table_without_messages(spark):
    empty = dialogues.repair_conversations(spark.createDataFrame([], SCHEMA))
    assert dialogues.summaries(empty).count() == 0
