"""Remove byte strings that occur earlier in the corpus, by sorting suffixes in blocks.

The suffixes to compare start within ``REACH`` bytes of a mark of the cover (see
``repeats``): a sample of positions that equal strings hold at the same place.  A
block has all marks with some hashes.  First the text behind its marks is sorted
once, which gives each mark a rank at any depth.  Then the suffixes are taken one
bucket at a time, a bucket being those that start equally far before their mark:
two of them are equal if the few bytes before the marks are, and the marks' ranks
settle the long rest.  So memory is bounded by a block's marks, not its suffixes.

The cover is chosen by content, not by position modulo a number: it then needs 3 %
of the positions instead of 12 %, and any two equal strings share the distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemeter.llm.repeats import (byte_units, chosen, chunks, covered, marks, numbered, repeated_marks, shares_ids,
                                    span_hashes)
from tastemeter.llm.shared import joined, runs, sorted_groups

#: Marks sorted together, unless one hash has more.
BLOCK = 50_000


def _classes(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort rows of bytes: their order, and how many bytes each shares with the one before."""
    width = text.shape[1]
    order = np.argsort(np.ascontiguousarray(text).view(f"S{width}").ravel(), kind="stable")
    differ = text[order[1:]] != text[order[:-1]]
    shared = np.where(differ.any(axis=1), differ.argmax(axis=1), width)
    return order, np.r_[0, shared]


def _names(order: np.ndarray, shared: np.ndarray, depth: int) -> np.ndarray:
    """A number for each row; rows have the same one if their first ``depth`` bytes agree."""
    new = shared < depth
    new[0] = False
    out = np.empty(len(order), np.int64)
    out[order] = np.cumsum(new)
    return out


def repeated_windows(text: list[bytes], before: np.ndarray, width: int, reach: int) -> np.ndarray:
    """Which windows equal one of an earlier row.

    Each text spans all windows of one mark, which lies ``before`` bytes behind its
    start.  Rows come in corpus order.  Column d of the result is the window that
    starts d bytes before the mark.
    """
    n, sizes = len(text), np.array([len(t) for t in text])
    data = np.frombuffer(b"".join(text), np.uint8)
    start = np.r_[0, np.cumsum(sizes)[:-1]]
    mark = start + before

    def side(step: int, length: int, room: np.ndarray) -> np.ndarray:
        out = np.zeros((n, length), np.uint8)
        for k in range(length):
            far = room > k
            out[far, k] = data[mark[far] + step * k - (step < 0)]
        return out

    behind = _classes(side(1, width, sizes - before))
    ahead = _classes(side(-1, reach, before)) if reach else None
    nearest = before - (sizes - width)
    out = np.zeros((n, reach + 1), bool)
    for distance in range(reach + 1):
        rows = np.flatnonzero((nearest <= distance) & (distance <= before))
        if len(rows) < 2:
            continue
        rank = _names(*behind, width - distance)[rows]
        if distance:
            rank = rank * n + _names(*ahead, distance)[rows]
        order = np.argsort(rank, kind="stable")
        again = np.r_[False, rank[order[1:]] == rank[order[:-1]]]
        out[rows[order[again]], distance] = True
    return out


def repeated_spans(documents: DataFrame, width: int = 100) -> DataFrame:
    """Byte spans of strings of ``width`` bytes that also start earlier in the corpus.

    ``documents`` has ``number`` and ``text``; earlier means a smaller number, or the same
    and an earlier start.  Returns ``number`` and ``spans``, which may overlap.  Of the
    equal surroundings of marks in one chunk, only the first is sent on.
    """
    reach = width * 3 // 5

    def surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers = batch.column("number").to_numpy(zero_copy_only=False)
            for first, last, data, offsets in chunks(batch):
                units, rows = byte_units(data, offsets)
                found, sums = marks(units, rows, width, reach)
                some = np.flatnonzero(chosen(found, rows, batch.column("places").slice(first, last - first)))
                if not len(some):
                    continue
                begin, end = found.first[some], found.last[some] + width
                row = np.searchsorted(rows, begin, side="right") - 1
                number, start, before = numbers[first:last][row], begin - rows[row], found.at[some] - begin
                whole = joined(span_hashes(sums, begin, end), ((end - begin) * 1000 + before).astype(np.uint64))
                order = np.lexsort((start, number, whole))
                again = np.zeros(len(some), bool)
                again[order[1:]] = whole[order[1:]] == whole[order[:-1]]
                raw = data.tobytes()
                key = found.hash[some].view(np.int64) ^ np.where(again, number, 0)
                yield pa.record_batch({
                    "mark": pa.array(key), "number": pa.array(number),
                    "start": pa.array(start.astype(np.int32)), "stop": pa.array((start + end - begin).astype(np.int32)),
                    "before": pa.array(before.astype(np.int32)),
                    "around": pa.array([None if late else raw[a:b] for a, b, late in
                                        zip(begin.tolist(), end.tolist(), again.tolist())], pa.binary())})

    def compare(table: pa.Table) -> pa.RecordBatch:
        known = table["around"].is_null().to_numpy()
        number, start, stop, before = (table[c].to_numpy().astype(np.int64)
                                       for c in ("number", "start", "stop", "before"))
        spans = [(number[known], start[known], stop[known])]
        rest = np.flatnonzero(~known)
        if len(rest):
            rest = rest[np.lexsort((start[rest] + before[rest], number[rest]))]
            again = repeated_windows(table["around"].take(pa.array(rest)).to_pylist(), before[rest], width, reach)
            # Windows of a mark from the farthest to the nearest; neighbours join into one span.
            row, turn = np.nonzero(again[:, ::-1])
            begin, end = runs(row * (2 * width) + turn - np.arange(len(row)))
            mark = start[rest] + before[rest]
            spans.append((number[rest][row[begin]], mark[row[begin]] - (reach - turn[begin]),
                          mark[row[begin]] - (reach - turn[end - 1]) + width))
        number, start, stop = (np.concatenate(x) for x in zip(*spans))
        return pa.record_batch({"number": pa.array(number), "start": pa.array(start.astype(np.int32)),
                                "stop": pa.array(stop.astype(np.int32))})

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.Table] = []
        for table in sorted_groups(batches, "mark"):
            held.append(table)
            if sum(t.num_rows for t in held) >= BLOCK:
                yield compare(pa.concat_tables(held).combine_chunks())
                held = []
        if held:
            yield compare(pa.concat_tables(held).combine_chunks())

    places = repeated_marks(documents, byte_units, width, reach, across=False).drop("crowded")
    return (documents.join(places, "number")
            .mapInArrow(surroundings, "mark long, number long, start int, stop int, before int, around binary")
            .repartition("mark").sortWithinPartitions("mark")
            .mapInArrow(blocks, "number long, start int, stop int")
            .groupBy("number").agg(F.collect_list(F.struct("start", "stop")).alias("spans")))


def drop_repeated_bytes(documents: DataFrame, width: int = 100) -> DataFrame:
    """Each document without the bytes of strings that occur earlier in the corpus.

    Texts are UTF-8; a byte goes if any string of ``width`` bytes over it also starts in a
    document with a smaller ``doc_id``, or earlier in its own.  Returns ``doc_id``,
    ``n_bytes``, ``n_removed``, ``n_spans`` (runs of removed bytes) and ``kept`` (binary, as a
    cut may split a character).  Null and short texts lose nothing.  Rows that share an id
    are ordered by a hash of their texts; equal rows are one document and get equal results.
    """
    # Both joins below take the same columns and rows, so that Spark shuffles the texts once.
    shared = shares_ids(documents)
    documents = numbered(documents, shared).select("number", "doc_id", "text").filter("number is not null")
    # A row doesn't repeat the rows that are equal to it, so of these only one is compared.
    spans = repeated_spans(documents.dropDuplicates(["number"]) if shared else documents, width)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            gone = batch.column("spans").to_pylist()
            for first, last, data, offsets in chunks(batch):
                rows = []
                for row in range(last - first):
                    text, found = data[offsets[row]:offsets[row + 1]], gone[first + row]
                    if found:
                        out = covered(np.array([(s["start"], s["stop"]) for s in found]), len(text))
                        edges = int(out[0]) + int((out[1:] & ~out[:-1]).sum())
                        rows.append((len(text), int(out.sum()), edges, text[~out].tobytes()))
                    else:
                        rows.append((len(text), 0, 0, text.tobytes()))
                size, removed, count, kept = zip(*rows)
                yield pa.record_batch({
                    "doc_id": batch.column("doc_id").slice(first, last - first), "n_bytes": pa.array(size, pa.int64()),
                    "n_removed": pa.array(removed, pa.int64()), "n_spans": pa.array(count, pa.int64()),
                    "kept": pa.array(kept, pa.binary())})

    kind = documents.schema["doc_id"].dataType.simpleString()
    return (documents.join(spans, "number", "left")
            .mapInArrow(cut, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept binary"))
