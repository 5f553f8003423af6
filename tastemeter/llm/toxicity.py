"""Predict how severe a text's toxicity is, with cumulative-link ordinal regression.

Grades are ordered.  One weight per word, shared by all grades, gives a text its
score; ordered thresholds cut the scores into grades.  Words can only add to the
score, so harmless words do not hide an insult, and a penalty keeps only those that
matter, so long texts do not add up noise.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Words are hashed to so many weights.
WEIGHTS = 1 << 20
#: ASCII letters and digits stay, in lower case; other ASCII characters separate words.
_PLAIN = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256))


#: Bytes of a word's beginnings that count besides the word, so that its inflected and
#: compound forms share weights.
BEGINNINGS = (5, 6, 7, 8)


def features(text: str | None) -> np.ndarray:
    """Sorted distinct hashes of a text's words and their beginnings."""
    words = set(text.lower().encode("utf-8", "replace").translate(_PLAIN).split()) if isinstance(text, str) else set()
    parts = {w[:n] for n in BEGINNINGS for w in words if len(w) > n}
    parts = [*map(zlib.crc32, words), *(zlib.crc32(p, 1) for p in parts)]
    return np.unique(np.array(parts, np.int64) % WEIGHTS)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def above(scores: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """Probability of a grade above each threshold, one column per threshold."""
    return _sigmoid(scores[:, None] - cuts)


def fit(texts: list[np.ndarray], grades: np.ndarray, penalty: float = 2.0, rounds: int = 400,
        rate: float = 0.5, rare: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Weights and thresholds that best explain ``grades`` (0, 1, ...).

    Words in fewer than ``rare`` texts get no weight.  Each round takes a gradient
    step, scaled by the past gradients, and shrinks the weights by ``penalty``.  Halfway,
    the words without weight are dropped and the others are freed of most of the
    penalty, which had to be high to choose them but holds their weights down.
    """
    lengths = np.array([len(t) for t in texts], np.int64)
    row = np.repeat(np.arange(len(texts), dtype=np.int32), lengths)
    column = np.concatenate([*texts, np.empty(0, np.int32)])
    common = np.flatnonzero(np.bincount(column, minlength=WEIGHTS) >= rare)
    place = np.full(WEIGHTS, -1)
    place[common] = np.arange(len(common))
    row, column = row[place[column] >= 0], place[column[place[column] >= 0]]
    count = int(grades.max(initial=0)) + 1
    share = np.array([(grades > k).mean() for k in range(count - 1)]).clip(1e-3, 1 - 1e-3)
    cuts = np.log((1 - share) / share)
    w, seen_w, seen_c = np.zeros(len(common)), np.full(len(common), 1e-6), np.full(count - 1, 1e-6)
    each = np.arange(len(texts))
    chosen = np.ones(len(common), bool)
    for turn in range(rounds if count > 1 else 0):
        if 2 * turn == rounds:
            chosen, penalty = w != 0, penalty / 10
        reach = above(np.bincount(row, w[column], len(texts)), cuts)
        edge = np.column_stack([np.ones(len(texts)), reach, np.zeros(len(texts))])
        high, low = edge[each, grades], edge[each, grades + 1]
        chance = np.maximum(high - low, 1e-12)
        slant = np.bincount(column, (high + low - 1)[row], len(common))
        slope = edge * (1 - edge) / chance[:, None]
        down = np.zeros(count + 1)
        np.add.at(down, grades, -slope[each, grades])
        np.add.at(down, grades + 1, slope[each, grades + 1])
        seen_w += slant ** 2
        seen_c += down[1:-1] ** 2
        step = rate / np.sqrt(seen_w)
        w = w - step * slant
        w = np.maximum(w - step * penalty, 0) * chosen
        cuts = np.maximum.accumulate(cuts + rate * down[1:-1] / np.sqrt(seen_c))
    weights = np.zeros(WEIGHTS)
    weights[common] = w
    return weights, cuts


def learn(documents: DataFrame, graded: DataFrame, rows: int = 8_000) -> tuple[np.ndarray, np.ndarray]:
    """Fit on at most ``rows`` graded documents, those whose ids hash lowest.

    ``graded`` holds ``doc_id`` and ``grade`` (0 is harmless); null ids and grades are
    left out, and of repeated ids the highest grade counts.
    """
    sample = (graded.filter("doc_id is not null and grade is not null").groupBy("doc_id").agg(
        F.max("grade").cast("int").alias("grade")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "grade": batch["grade"],
                                "words": [features(t).tolist() for t in batch["text"]]})

    found = (documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
             .mapInPandas(read, "doc_id long, grade int, words array<int>").toPandas()
             .sort_values("doc_id", kind="stable"))
    return fit([np.array(x, np.int32) for x in found["words"]], found["grade"].to_numpy(np.int64))


def predict_severity(documents: DataFrame, model: tuple[np.ndarray, np.ndarray],
                     keys: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Expected severity of each whole text.

    Returns ``keys``, ``severity`` (the expected grade), ``p_toxic`` (the probability
    of any grade above 0) and ``toxic`` (at least one half).  Texts without words,
    null ones too, get 0.
    """
    weights, cuts = model
    kept = np.flatnonzero(weights)
    broadcast = documents.sparkSession.sparkContext.broadcast((kept, weights[kept], cuts))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept, values, cuts = broadcast.value
        weights = np.zeros(WEIGHTS)
        weights[kept] = values
        for batch in batches:
            words = [features(t) for t in batch["text"]]
            some = np.array([len(x) > 0 for x in words], bool)
            reach = above(np.array([weights[x].sum() for x in words]), cuts) * some[:, None]
            out = batch[list(keys)].copy()
            out["severity"] = reach.sum(axis=1)
            out["p_toxic"] = reach[:, 0] if len(cuts) else 0.0
            out["toxic"] = out["p_toxic"] >= 0.5
            yield out

    schema = ", ".join([*(f"`{k}` {documents.schema[k].dataType.simpleString()}" for k in keys),
                        "severity double, p_toxic double, toxic boolean"])
    return documents.select(*keys, "text").mapInPandas(score, schema)
