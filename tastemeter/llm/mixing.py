"""Mix sources to target weights with balanced (cube-method) sampling.

Every document gets an expected number of copies: its source's target words
divided by its source's words.  Whole copies are certain; the rest is an
inclusion probability.  The flight phase moves the probabilities of three
documents at a time along the direction that keeps both the expected words and
the expected number of documents, until one of them is 0 or 1.  It runs in
blocks of each source; what stays undecided in the blocks meets in fewer blocks,
until each source has one block left.  There the landing phase decides the
last documents, from long to short, so that few words are off at the end.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemeter.llm.shared import WORD, checkpointed

#: Documents that one flight takes at most, on average.
BLOCK = 10_000


def source_targets(sizes: dict[str | None, int], weights: tuple[float, ...] = (5, 2, 1),
                   share: float = 1.5, most: float = 2.0) -> dict[str | None, float]:
    """Target words of each source.

    Sources in code-point order, null last, take the weights in turn and share
    ``share`` times all words.  A target stops at ``most`` times its source's
    words; the excess goes to the others by weight until none is above.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    left, free, target = share * sum(sizes.values()), list(order), {}
    while free:
        unit = left / sum(weight[s] for s in free)
        full = [s for s in free if weight[s] * unit > most * sizes[s]]
        if not full:
            return target | {s: weight[s] * unit for s in free}
        for s in full:
            target[s] = most * sizes[s]
            left -= target[s]
        free = [s for s in free if s not in target]
    return target


def _moved(chance: list[float], way: list[float], luck: float) -> list[float]:
    """Move chances along ``way`` or against it until one is 0 or 1, keeping each one's mean."""
    ahead = min((((1 - p) if d > 0 else p) / abs(d), i) for i, (p, d) in enumerate(zip(chance, way)) if d)
    back = min(((p if d > 0 else (1 - p)) / abs(d), i) for i, (p, d) in enumerate(zip(chance, way)) if d)
    forward = luck * (ahead[0] + back[0]) < back[0]
    step, hit = ahead if forward else (-back[0], back[1])
    out = [min(1.0, max(0.0, p + step * d)) for p, d in zip(chance, way)]
    out[hit] = float(round(out[hit]))
    return [float(round(p)) if min(p, 1 - p) < 1e-9 else p for p in out]


def _flown(chance: np.ndarray, size: np.ndarray, luck: np.ndarray, land: bool) -> np.ndarray:
    """Fly the units in order; with ``land``, leave none undecided.

    Three units and two totals (documents and words) leave one direction in
    which neither total changes: the cross product of the two constraints.
    """
    chance, size = chance.tolist(), size.tolist()
    held: list[int] = []

    def move(way: list[float], by: float) -> None:
        for i, p in zip(held, _moved([chance[i] for i in held], way, by)):
            chance[i] = p
        held[:] = [i for i in held if 0 < chance[i] < 1]

    for unit, by in enumerate(luck.tolist()):
        if 0 < chance[unit] < 1:
            held.append(unit)
        if len(held) == 3:
            a, b, c = (size[i] for i in held)
            move([c - b, a - c, b - a] if not a == b == c else [1.0, -1.0, 0.0], by)
    while land and held:
        by = luck[held[-1]] * 7919 % 1
        if len(held) == 2:  # the number of documents gives way before the words
            a, b = (size[i] for i in held)
            move([b, -a] if a and b else [1.0, -1.0], by)
        else:
            move([1.0], by)
    return np.array(chance)


def _fitted(chosen: np.ndarray, size: np.ndarray, wanted: float) -> np.ndarray:
    """Swap a chosen document for another one, or for none, as long as that brings the words nearer to ``wanted``."""
    chosen = chosen.copy()
    while True:
        short = wanted - float(size[chosen].sum())
        # The last entry on each side stands for no document.
        inside, outside = (np.r_[np.flatnonzero(side), -1] for side in (chosen, ~chosen))
        gone, come = (np.where(side < 0, 0.0, size[side]) for side in (inside, outside))
        order = np.argsort(come, kind="stable")
        after = np.clip(np.searchsorted(come[order], gone + short), 1, len(order) - 1) if len(order) > 1 else np.zeros(len(gone), int)
        pairs = np.concatenate([np.column_stack([np.arange(len(gone)), order[np.maximum(after - back, 0)]]) for back in (0, 1)])
        left = np.abs(short - come[pairs[:, 1]] + gone[pairs[:, 0]])
        best = int(left.argmin())
        if left[best] > abs(short) - 1e-6:
            return chosen
        out, new = inside[pairs[best, 0]], outside[pairs[best, 1]]
        if out >= 0:
            chosen[out] = False
        if new >= 0:
            chosen[new] = True


def _flight(group: pd.DataFrame) -> pd.DataFrame:
    """Fly a block; a source's last block also lands, and then makes up the words that the landing missed."""
    last = bool((group["blocks"] == 1).all())
    # Long documents come first, so that what stays undecided is short.
    group = group.sort_values(["size", "turn"], ascending=[False, True], kind="stable")
    chance, size = group["chance"].to_numpy(float), group["size"].to_numpy(float)
    luck = (group["luck"].to_numpy() % 1_000_003 + 0.5) / 1_000_003
    flown = _flown(chance, size, luck, last)
    open_ = (chance > 0) & (chance < 1)
    if last and open_.any():
        flown[open_] = _fitted(flown[open_] > 0.5, size[open_], float((chance * size)[open_].sum()))
    group["chance"] = flown
    return group


def mix_sources(documents: DataFrame, keys: tuple[str, ...] = ("doc_id",), seed: int = 17,
                weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5,
                most: float = 2.0) -> DataFrame:
    """Copies of each document in a mix that meets its sources' target words.

    Reads ``doc_id``, ``text`` and ``source``; returns one row per document with
    ``keys``, ``source``, ``size`` (words), ``source_size``, ``target``, ``copies``
    and ``taken`` (``size`` times ``copies``).  Draws follow from a seeded hash of
    ``doc_id`` and text, so reruns agree and null or repeated ids spread over the
    blocks; rows equal in both are interchangeable and share a block.
    Null texts have no words, null sources form one source, an empty table gives
    no rows, and a source without words is taken by its chance of 0.  One row per
    source reaches the driver.
    """
    spark = documents.sparkSession
    sized = documents.select(
        *keys, F.col("source").cast("string").alias("source"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64(F.lit(seed), "doc_id", "text").alias("turn"),
        F.xxhash64(F.lit(seed + 1), "doc_id", "text").alias("luck"))
    sized = checkpointed(sized)
    totals = {r["source"]: (r["words"], r["n"]) for r in
              sized.groupBy("source").agg(F.sum("size").alias("words"), F.count("*").alias("n")).collect()}
    targets = source_targets({s: w for s, (w, _) in totals.items()}, weights, share, most)
    plan = [(s, i, w, targets[s], targets[s] / w if w else 0.0, -(-n // BLOCK))
            for i, (s, (w, n)) in enumerate(totals.items())]
    plan = spark.createDataFrame(
        plan, "name string, source_no int, source_size long, target double, ratio double, blocks long")
    state = sized.join(F.broadcast(plan), F.col("source").eqNullSafe(F.col("name"))).select(
        *keys, "source", "size", "turn", "luck", "source_no", "source_size", "target", "blocks",
        F.floor("ratio").alias("whole"), (F.col("ratio") - F.floor("ratio")).alias("chance"))
    done, rest, blocks = [], state, max([-(-n // BLOCK) for _, n in totals.values()], default=0)
    while True:
        flown = (rest.withColumn("block", F.pmod(F.shiftright("turn", 7), F.col("blocks")))
                 .groupBy("source_no", "block").applyInPandas(
                     _flight, rest.withColumn("block", F.lit(0).cast("long")).schema)
                 .drop("block"))
        if blocks <= 1:
            done.append(flown)
            break
        flown = checkpointed(flown)
        undecided = (F.col("chance") > 0) & (F.col("chance") < 1)
        done.append(flown.filter(~undecided))
        rest = flown.filter(undecided).withColumn("blocks", F.ceil(F.col("blocks") * 2 / BLOCK))
        blocks = -(-blocks * 2 // BLOCK)
    mixed = done[0]
    for part in done[1:]:
        mixed = mixed.unionByName(part)
    copies = (F.col("whole") + F.round("chance")).cast("long")
    return mixed.select(*keys, "source", "size", "source_size", "target", copies.alias("copies"),
                        (F.col("size") * copies).alias("taken"))
