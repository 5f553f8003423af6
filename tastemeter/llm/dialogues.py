"""Repair conversations with the fewest edits, by Viterbi search over chunks in parallel.

A sound conversation is empty, or an optional system message followed by pairs of a
user's and an assistant's message.  Messages are sorted over the whole table and each
partition is a chunk, so a conversation of any length is spread over tasks.  The
cheapest way to finish is computed backwards.  A chunk doesn't know what follows it,
so it starts from a guess: that its last conversation ends there.  Where the next chunk
shows other costs, and these differ from the guess by more than one constant, the chunk
is run again; this ends when no vector changes its shape.  With the costs in place, each
chunk traces its edits forwards and takes the alphabetically least of the cheapest.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tastemeter.llm.shared import checkpointed

#: Costs of the edits, and of leaving a truncated message in.
DELETE, INSERT, REROLE, TRUNCATED = 4, 3, 3, 3
#: The state after each role, from: nothing yet, system, user, assistant.
_AFTER = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
#: The state after the only message that can be inserted, and what it says.
_INSERTED = (2, 2, 3, 2)
_ROLE = {2: "user", 3: "assistant"}
#: White space, which doesn't count as text.
SPACE = " \t\n\x0b\x0c\r"
#: Characters of messages that a worker hands on at once.
BATCH = 4 << 20
#: What it costs to finish in each state when no message follows.
_END = (0, 2 * INSERT, INSERT, 0)


def _shape(costs: Iterable[int]) -> tuple[int, ...]:
    """Costs up to a constant: what decides which edits are cheapest."""
    costs = tuple(costs)
    return tuple(c - min(costs) for c in costs)


@lru_cache(maxsize=100_000)
def _before(after: tuple[int, ...], role: str, truncated: bool) -> tuple[int, ...]:
    """What it costs to finish from each state before a message that may stay, given the costs after it."""
    extra = TRUNCATED * truncated
    costs = [min(DELETE + after[s], REROLE + extra + after[_INSERTED[s]],
                 *(extra + after[s2] for r, s2 in _AFTER[s].items() if r == role)) for s in range(4)]
    for _ in costs:
        costs = [min(c, INSERT + costs[_INSERTED[s]]) for s, c in enumerate(costs)]
    return tuple(costs)


@lru_cache(maxsize=100_000)
def _edits(after: tuple[int, ...], role: str, truncated: bool, state: int) -> tuple[str, int, tuple[str, ...]]:
    """The least of the cheapest edits up to and including a message, the state after them, and the roles inserted."""
    costs, extra = _before(after, role, truncated), TRUNCATED * truncated
    inserted = []
    while costs[state] != DELETE + after[state] and costs[state] == INSERT + costs[_INSERTED[state]]:
        state = _INSERTED[state]
        inserted.append(_ROLE[state])
    letters = "I" * len(inserted)
    if costs[state] == DELETE + after[state]:
        return letters + "D", state, tuple(inserted)
    if role in _AFTER[state] and costs[state] == extra + after[_AFTER[state][role]]:
        return letters + "K", _AFTER[state][role], tuple(inserted)
    return letters + "R", _INSERTED[state], tuple(inserted)


def _costs_after(messages: list[tuple[str, bool]], end: tuple[int, ...]) -> list[tuple[int, ...]]:
    """Costs before the first message, then after each, all up to constants; messages are (role, truncated)."""
    out = [end]
    for role, truncated in reversed(messages):
        out.append(_shape(_before(out[-1], role, truncated)))
    return out[::-1]


def _passed(letters: str, end: tuple[int, ...]) -> tuple[tuple[int, ...], list[int]]:
    """Costs before a stretch of messages, and the state that it leads to from each state.

    Each message is its role's initial, in upper case where it is truncated.
    """
    messages = [(x.lower(), x.isupper()) for x in letters]
    head, *after = _costs_after(messages, end)
    exits = [0, 1, 2, 3]
    for (role, truncated), costs in zip(messages, after):
        exits = [_edits(costs, role, truncated, s)[1] for s in exits]
    return head, exits


def _occurrences(messages: DataFrame) -> DataFrame:
    """Sorted messages in chunks: each text once, at its first turn, and every occurrence without it.

    Equal rows are counted before the shuffle, and the sort can split everything else, so
    neither a long conversation nor a frequent message meets in one task.
    """
    last = F.substring(F.rtrim("text", F.lit(SPACE)), -1, 1)
    initial = F.substring("role", 1, 1)
    rows = messages.select(
        "conv_id", F.col("turn").isNotNull().alias("timed"), F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
    rows = rows.withColumns({
        "start": F.substring("text", 1, 64),
        "name": F.unhex(F.md5(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text"))),
        "initial": F.when(initial.isin("s", "u", "a"), initial).otherwise("x"),
        "blank": last == "", "truncated": ~last.isin("", ".", "!", "?")})
    place = ["conv_id", "timed", "turn", "role", "start", "name"]
    every = rows.groupBy(*place, "initial", "blank", "truncated").agg(F.count("*").alias("copies"))
    first = (rows.filter(~F.col("blank")).groupBy("conv_id", "role", "start", "name")
             .agg(F.min(F.struct("timed", "turn")).alias("at"), F.min("text").alias("text"))
             .select("conv_id", "at.*", "role", "start", "name", "text"))
    placed = first.unionByName(every, allowMissingColumns=True).repartitionByRange(*place)
    return checkpointed(placed.sortWithinPartitions(*place, F.col("text").asc_nulls_last()).select(
        F.spark_partition_id().alias("chunk"), "conv_id", "turn", "role", "initial", "blank", "truncated", "copies", "text"))


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, Any, list[tuple]]]:
    """(chunk, conv_id, messages) for each conversation of a chunk.

    A message is (turn, role, initial, blank, truncated, copies, text), without a text unless it is new.
    """
    name, chunk, found, text = None, None, [], None
    for batch in batches:
        for part, conversation, *message, copies, said in zip(*[c.to_pylist() for c in batch.columns]):
            if found and conversation != name:
                yield chunk, name, found
                found = []
            name, chunk = conversation, part
            if copies is not None:
                found.append((*message, copies, text))
            text = said
    if found:
        yield chunk, name, found


def _letters(messages: list[tuple]) -> str:
    """The messages that may stay, as ``_passed`` reads them; the others go, which changes no shape."""
    return "".join(m[2].upper() if m[4] else m[2] for m in messages if m[6] is not None)


def _neighbours(chunks: DataFrame) -> dict[int, dict]:
    """What a chunk has to know of the chunks beside it, where a conversation runs on.

    The driver holds a few numbers for each chunk; messages stay on the executors.
    """
    schema = "chunk int, first string, last string, turn long, role string, opening string, closing string"
    layout = to_arrow_schema(StructType.fromDDL(schema))

    def edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = last = None
        for last in _conversations(batches):
            first = first or last
        if first:
            (chunk, name, opening), (_, other, closing) = first, last
            yield pa.RecordBatch.from_pylist([{
                "chunk": chunk, "first": repr(name), "last": repr(other), "turn": closing[-1][0], "role": closing[-1][2],
                "opening": _letters(opening), "closing": None if first is last else _letters(closing)}], layout)

    stored = checkpointed(chunks.mapInArrow(edges, schema))
    order = stored.drop("opening", "closing").orderBy("chunk").collect()
    follows = {a["chunk"]: b["chunk"] for a, b in zip(order, order[1:]) if a["last"] == b["first"]}

    def run(ends: dict[int, tuple[int, ...]]) -> dict[int, tuple[tuple[int, ...], list[int]]]:
        def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in batch.to_pylist():
                    if row["chunk"] not in ends:
                        continue
                    if row["closing"] is None:
                        head, exits = _passed(row["opening"], ends[row["chunk"]])
                    else:
                        head, exits = _passed(row["opening"], _END)[0], _passed(row["closing"], ends[row["chunk"]])[1]
                    yield pa.record_batch({"chunk": pa.array([row["chunk"]], pa.int32()),
                                           "head": pa.array([head], pa.list_(pa.int32())),
                                           "exits": pa.array([exits], pa.list_(pa.int32()))})

        found = stored.select("chunk", "opening", "closing").mapInArrow(
            solve, "chunk int, head array<int>, exits array<int>").collect()
        return {r["chunk"]: (tuple(r["head"]), r["exits"]) for r in found}

    ends = {row["chunk"]: _END for row in order}
    solved = run(ends) if follows else {}
    while changed := {a: solved[b][0] for a, b in follows.items() if solved[b][0] != ends[a]}:
        ends |= changed
        solved |= run(changed)

    known, state, before = {}, 0, None
    for row in order:
        chunk, runs_on = row["chunk"], row["chunk"] in follows
        continued = before is not None and follows.get(before["chunk"]) == chunk
        start = state if continued else 0
        if continued or runs_on:
            known[chunk] = {"start": start, "end": ends[chunk], "runs_on": runs_on, "last": row["last"],
                            "before": (before["turn"], before["role"]) if continued else None}
        if runs_on:
            state = solved[chunk][1][start if row["first"] == row["last"] else 0]
        before = row
    return known


def _repaired(messages: list[tuple], start: int, end: tuple[int, ...], before: tuple, runs_on: bool) -> dict:
    """Faults, edits and remaining messages of a conversation, or of its part in one chunk."""
    _, *after = _costs_after([(m[2], m[4]) for m in messages if m[6] is not None], end)
    after.reverse()
    out = dict.fromkeys(("blank", "duplicate", "truncated", "illegal", "turns", "cost"), 0)
    state, audit, said, (last_turn, last_role) = start, [], [], before
    for turn, role, initial, blank, truncated, copies, text in messages:
        out["illegal"] += copies - 1 + (last_role is not None and last_role + initial not in ("su", "ua", "au"))
        out["turns"] += turn is not None and turn != last_turn
        last_turn, last_role = turn, initial
        if text is not None:
            letters, state, inserted = _edits(after.pop(), initial, truncated, state)
            said.extend((r, "") for r in inserted)
            if letters[-1] != "D":
                said.append((role if letters[-1] == "K" else _ROLE[state], text))
                out["cost"] += TRUNCATED * truncated
            out["truncated"] += truncated
            audit.append(letters)
            copies -= 1
        out["blank" if blank else "duplicate"] += copies
        audit.append("D" * copies)
    while not runs_on and state not in (0, 3):
        state = _INSERTED[state]
        said.append((_ROLE[state], ""))
        audit.append("I")
    audit = "".join(audit)
    turns = [m[0] for m in messages if m[0] is not None]
    out["cost"] += DELETE * audit.count("D") + INSERT * audit.count("I") + REROLE * audit.count("R")
    return out | {"audit": audit, "messages": [{"role": r, "text": t} for r, t in said],
                  "first_turn": turns[0] if turns else None, "last_turn": turns[-1] if turns else None}


def repair_conversations(messages: DataFrame) -> DataFrame:
    """Faults of each conversation, its cheapest repair and the messages that this leaves.

    ``messages`` has ``conv_id``, ``turn``, ``role`` and ``text``; null roles and texts
    read as one space.  Messages go by turn, null turns first, and within a turn by role
    and text.  A message's first fault counts: blank, duplicate (its role and text came
    earlier) or truncated (it doesn't end in ``.``, ``!`` or ``?``).  Blank messages and
    duplicates must go.  Edits are K (keep), R (give the role that fits, user or assistant),
    D (delete) and I (insert an empty message of a user or an assistant).

    Returns ``conv_id``, ``part``, ``whole``, ``blank``, ``duplicate``, ``truncated``,
    ``illegal`` (neighbours whose roles can't follow each other), ``turns`` (different
    ones), ``first_turn``, ``last_turn``, ``cost``, ``audit`` (the edits' letters) and
    ``messages`` (role and text).  A conversation is one row, unless the sorted table is cut
    within it: then ``whole`` is false, its rows go by ``part`` and their numbers add up.
    """
    chunks = _occurrences(messages)
    known = _neighbours(chunks)
    kind = chunks.schema["conv_id"].dataType.simpleString()
    schema = (f"conv_id {kind}, part int, whole boolean, blank long, duplicate long, truncated long, illegal long, "
              "turns long, first_turn long, last_turn long, cost long, audit string, "
              "messages array<struct<role string, text string>>")
    layout = to_arrow_schema(StructType.fromDDL(schema))

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, held, opening = [], 0, True
        for chunk, name, found in _conversations(batches):
            beside = known.get(chunk, {})
            continued = opening and beside.get("before") is not None
            runs_on = beside.get("runs_on", False) and repr(name) == beside["last"]
            rows.append(_repaired(found, beside["start"] if continued else 0, beside["end"] if runs_on else _END,
                                  beside["before"] if continued else (None, None), runs_on)
                        | {"conv_id": name, "part": chunk, "whole": not (continued or runs_on)})
            held, opening = held + 100 + sum(len(m[6] or "") for m in found), False
            if held > BATCH:
                yield pa.RecordBatch.from_pylist(rows, layout)
                rows, held = [], 0
        yield pa.RecordBatch.from_pylist(rows, layout)

    return chunks.mapInArrow(repair, schema)


def summaries(repaired: DataFrame) -> DataFrame:
    """One row for each repaired conversation, with a digest in place of its messages.

    Returns ``conv_id``, ``gaps`` (turns missing between the first and the last), the other
    numbers, ``audit`` and ``repaired_sha256`` (of ``role:text``, joined by line breaks).  Only
    conversations in several parts have their texts moved, and they are hashed as they stream by.
    """
    text = F.array_join(F.transform("messages", lambda m: F.concat(m["role"], F.lit(":"), m["text"])), "\n")
    counts = ["blank", "duplicate", "truncated", "illegal", "cost"]
    kind = repaired.schema["conv_id"].dataType.simpleString()
    schema = (f"conv_id {kind}, gaps long, {', '.join(f'{c} long' for c in counts)}, audit string, "
              "repaired_sha256 string")
    whole = repaired.filter("whole").select(
        "conv_id", F.coalesce(F.expr("last_turn - first_turn + 1 - turns"), F.lit(0)).alias("gaps"), *counts, "audit",
        F.sha2(text, 256).alias("repaired_sha256"))
    layout = to_arrow_schema(StructType.fromDDL(schema))

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def finished() -> pa.RecordBatch:
            gaps = max(turns) - min(turns) + 1 - total["turns"] if turns else 0
            return pa.RecordBatch.from_pylist([total | {
                "gaps": gaps, "audit": "".join(audit), "repaired_sha256": digest.hexdigest()}], layout)

        total = None
        for batch in batches:
            for row in batch.to_pylist():
                if total is None or total["conv_id"] != row["conv_id"]:
                    if total is not None:
                        yield finished()
                    total = {"conv_id": row["conv_id"]} | dict.fromkeys((*counts, "turns"), 0)
                    digest, audit, turns, begun = hashlib.sha256(), [], [], False
                for c in (*counts, "turns"):
                    total[c] += row[c]
                turns += [t for t in (row["first_turn"], row["last_turn"]) if t is not None]
                audit.append(row["audit"])
                if row["text"]:
                    digest.update((b"\n" if begun else b"") + row["text"].encode())
                    begun = True
        if total is not None:
            yield finished()

    parts = repaired.filter("not whole").select(
        "conv_id", "part", "turns", "first_turn", "last_turn", *counts, "audit", text.alias("text"))
    return whole.unionByName(parts.repartition("conv_id").sortWithinPartitions("conv_id", "part")
                             .mapInArrow(joined, schema))
