"""Tell a text's language by cross-parsing it with labelled text.

Each language keeps the suffix automaton of a sample of its labelled text: it
accepts exactly the sample's substrings.  A text is cut, from left to right, into
the longest phrases that the automaton accepts.  The fewer phrases a language
needs for its letters, the smaller the text's cross-entropy to it, and the
language with the fewest wins.

A worker parses many passages at once: the automata are transition tables, and
one array operation moves every passage of a batch one character ahead.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
#: Characters of a passage.  A phrase never crosses from one passage to the next.
PASSAGE = 1_000
#: Passages parsed at once, which bounds a worker's memory.
AT_ONCE = 8_192


def normalised(text: str) -> str:
    """Lower-case letters with one space for each run of anything else."""
    return " ".join("".join(c if c.isalpha() else " " for c in text.lower()).split())


def suffix_automaton(sample: str, alphabet: dict[str, int]) -> np.ndarray:
    """Transition table of the automaton of all substrings; 0 is no state, 1 the start."""
    link, length, step = [0, 0], [-1, 0], [{}, {}]
    last = 1
    for c in map(alphabet.__getitem__, sample):
        new = len(step)
        step.append({})
        length.append(length[last] + 1)
        link.append(1)
        at = last
        while at and c not in step[at]:
            step[at][c] = new
            at = link[at]
        if at:
            to = step[at][c]
            if length[to] == length[at] + 1:
                link[new] = to
            else:
                twin = len(step)
                step.append(dict(step[to]))
                length.append(length[at] + 1)
                link.append(link[to])
                link[to] = link[new] = twin
                while at and step[at].get(c) == to:
                    step[at][c] = twin
                    at = link[at]
        last = new
    table = np.zeros((len(step), len(alphabet) + 1), np.int32)
    for state, out in enumerate(step):
        for c, to in out.items():
            table[state, c] = to
    return table


def phrases(tables: list[np.ndarray], codes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Phrases that each table needs for each passage (rows of ``codes``, longest first)."""
    counts = np.zeros((len(tables), len(lengths)), np.int32)
    width = np.searchsorted(-lengths, -np.arange(1, codes.shape[1] + 1), side="right")
    columns = np.ascontiguousarray(codes.T)
    for k, table in enumerate(tables):
        flat, across = table.ravel(), table.shape[1]
        first = flat[across:2 * across]
        state = np.ones(len(lengths), np.int64)
        for at, n in enumerate(width.tolist()):
            if not n:
                break
            c = columns[at, :n]
            to = flat[state[:n] * across + c]
            new = to == 0  # the phrase ends before this character, which starts the next
            counts[k, :n] += new
            state[:n] = np.where(new, np.maximum(first[c], 1), to)
        counts[k] += lengths > 0
    return counts


def learn(labelled: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id",
          passages: int = 150, passage: int = 400) -> dict[str, str]:
    """A sample of each language: ``passages`` passages of up to ``passage`` characters.

    They come from the ``passages`` documents of a language whose ids hash lowest,
    each from a hashed place in its text.  All languages get equally long samples,
    as a longer one would need fewer phrases.  Rows without text or label are left
    out; no labelled rows give no languages.
    """
    from pyspark.sql import Window

    turn = F.xxhash64(F.lit(29), key, F.length(text))
    rows = (labelled.filter(F.col(text).isNotNull() & F.col(lang).isNotNull())
            .select(F.col(lang).alias("lang"), turn.alias("turn"), F.substring(
                F.col(text), 1 + F.pmod(turn, F.greatest(F.length(text) - passage, F.lit(1))), F.lit(passage)
            ).alias("passage"))
            .withColumn("n", F.row_number().over(Window.partitionBy("lang").orderBy("turn", "passage")))
            .filter(F.col("n") <= passages).orderBy("lang", "n").collect())
    samples: dict[str, str] = {}
    for row in rows:
        samples[row["lang"]] = f"{samples.get(row['lang'], '')} {normalised(row['passage'])}".strip()
    samples = {k: v for k, v in samples.items() if v}
    shortest = min(map(len, samples.values()), default=0)
    return {k: v[:max(shortest, 2_000)] for k, v in samples.items()}


def identify_language(documents: DataFrame, samples: dict[str, str], keys: tuple[str, ...] = ("doc_id",),
                      text: str = "text") -> DataFrame:
    """The language of each whole text: ``keys``, ``lang_pred`` and ``score``.

    ``score`` is the share of the runner-up's phrases that the winner saves, scaled
    to run from 0 (a tie, which the first language by name wins) to 1.  Null texts,
    texts without letters, and every text when nothing was learned, get ``und`` and 0.
    """
    names = sorted(samples)
    alphabet = {c: i + 1 for i, c in enumerate(sorted(set("".join(samples.values()))))}
    tables = [suffix_automaton(samples[name], alphabet) for name in names]
    broadcast = documents.sparkSession.sparkContext.broadcast((names, alphabet, tables))
    schema = ", ".join([*(f"`{k}` {documents.schema[k].dataType.simpleString()}" for k in keys),
                        "lang_pred string", "score double"])

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, alphabet, tables = broadcast.value
        codes_of = np.zeros(0x110000, np.int16)
        for c, i in alphabet.items():
            codes_of[ord(c)] = i
        for batch in batches:
            plain = [normalised(t or "") for t in batch.column(text).to_pylist()]
            parts = [(i, t[a:a + PASSAGE]) for i, t in enumerate(plain) for a in range(0, len(t), PASSAGE)]
            parts.sort(key=lambda part: -len(part[1]))
            total = np.zeros((max(len(names), 2), len(plain)))
            for a in range(0, len(parts) if names else 0, AT_ONCE):
                some = parts[a:a + AT_ONCE]
                lengths = np.array([len(t) for _, t in some])
                codes = np.zeros((len(some), lengths[0]), np.int16)
                points = codes_of[np.frombuffer("".join(t for _, t in some).encode("utf-32-le"), np.uint32)]
                codes[np.arange(lengths[0]) < lengths[:, None]] = points
                counts = phrases(tables, codes, lengths)
                for k in range(len(names)):
                    total[k] += np.bincount([i for i, _ in some], counts[k], len(plain))
            best = total[:len(names)].argmin(axis=0) if names else np.zeros(len(plain), int)
            low = np.sort(total, axis=0)
            known = np.array([bool(t) and bool(names) for t in plain])
            score = np.where(known & (low[1] > 0), 1 - low[0] / np.maximum(low[1], 1), 0.0)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(k) for k in keys),
                 pa.array([names[b] if ok else UNKNOWN for b, ok in zip(best, known)], pa.string()), pa.array(score)],
                names=[*keys, "lang_pred", "score"])

    return documents.select(*dict.fromkeys([*keys, text])).mapInArrow(parse, schema)


def held_out(key: str | Column = "doc_id") -> Column:
    """Whether a document is kept out of learning: a third of all ids, by CRC-32."""
    key = F.col(key) if isinstance(key, str) else key
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % 3 == 1, F.lit(False))
