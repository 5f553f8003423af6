"""Remove passages that an earlier document already has, by doubling their length.

Runs of half a window's words are looked up first, at marked places only.  Those
that other documents share are extended to whole windows, which are compared in
turn.  What repeats at one length alone goes no further.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemeter.llm.repeats import (chosen, chunks, covered, marks, numbered, repeated_marks, span_hashes,
                                    word_spans, word_units)
from tastemeter.llm.shared import joined, runs, sorted_groups


def _ranges(number: np.ndarray, start: np.ndarray, width: int) -> pa.RecordBatch:
    """Join the windows that start one after another into spans."""
    order = np.lexsort((start, number))
    number, start = number[order], start[order]
    first, last = runs(np.stack([number, start - np.arange(len(start))], 1).view("i8,i8").ravel()) \
        if len(start) else (start, start)
    return pa.record_batch({"number": pa.array(number[first], pa.int64()),
                            "start": pa.array(start[first].astype(np.int32), pa.int32()),
                            "stop": pa.array((start[last - 1] + width).astype(np.int32), pa.int32())})


def shared_spans(documents: DataFrame, width: int = 50) -> DataFrame:
    """Word spans of windows that also start in a document with a smaller ``number``.

    ``documents`` has ``number`` and ``text``.  Returns ``number`` and ``spans``, which may
    overlap.  Of windows that several documents of one chunk share, only the first
    document's is sent on, so a passage in very many documents stays a small group.
    Windows around one mark are compared together; where very many different ones
    share a mark, as around a common line, each window is compared by itself.
    """
    reach = width - width // 2

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers = batch.column("number").to_numpy(zero_copy_only=False)
            for first, last, data, offsets in chunks(batch):
                units, rows = word_units(data, offsets)
                found, sums = marks(units, rows, width, reach)
                some = np.flatnonzero(chosen(found, rows, batch.column("places").slice(first, last - first)))
                if not len(some):
                    continue
                crowded = chosen(found, rows, batch.column("crowded").slice(first, last - first))[some]
                sizes = found.last[some] - found.first[some] + 1
                begin = np.r_[0, np.cumsum(sizes)[:-1]]
                start = np.repeat(found.first[some] - begin, sizes) + np.arange(sizes.sum())
                hashes = span_hashes(sums, start, start + width)
                alone = np.repeat(crowded, sizes)
                heads = alone.copy()
                heads[begin] = True
                group = np.flatnonzero(heads)  # where each group of windows starts
                mark = np.where(alone, hashes, np.repeat(found.hash[some], sizes))[group]
                edge = np.r_[group, len(start)]
                sizes = np.diff(edge)
                row = np.searchsorted(rows, start[group], side="right") - 1
                number, at = numbers[first:last][row], start[group] - rows[row]
                whole = joined(hashes[edge[:-1]], hashes[edge[1:] - 1])
                # One row for each document and group of windows, with all the places where it has them.
                order = np.lexsort((at, number, whole))
                begin, end = runs(whole[order])
                least = np.repeat(number[order][begin], end - begin)
                head = np.zeros(len(order), bool)
                head[begin] = True
                head[1:] |= number[order][1:] != number[order][:-1]
                head = np.flatnonzero(head)
                group = order[head]
                send = number[group] == least[head]  # else an earlier document of this chunk has them
                held = np.where(send, sizes[group], 0)
                stop = np.cumsum(held)
                parts = hashes[np.repeat(edge[group] - stop + held, held) + np.arange(held.sum())]
                yield pa.record_batch({
                    "mark": pa.array(np.where(send, mark[group], mark[group] ^ number[group].astype(np.uint64)).view(np.int64)),
                    "number": pa.array(number[group]), "size": pa.array(sizes[group].astype(np.int32)),
                    "starts": pa.ListArray.from_arrays(pa.array(np.r_[head, len(order)].astype(np.int32)),
                                                       pa.array(at[order].astype(np.int32))),
                    "hashes": pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(group), [
                        pa.array(send).buffers()[1], pa.py_buffer((np.r_[0, stop] * 8).astype(np.int64).tobytes()),
                        pa.py_buffer(parts.tobytes())]).cast(pa.binary())})

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in sorted_groups(batches, "mark"):
            known = table["hashes"].is_null().to_numpy()
            number, size = (table[c].to_numpy().astype(np.int64) for c in ("number", "size"))
            starts = np.concatenate([x.flatten().to_numpy() for x in table["starts"].chunks]).astype(np.int64)
            edge = np.r_[0, np.cumsum(np.concatenate([x.value_lengths().to_numpy() for x in table["starts"].chunks]))]

            def places_of(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
                """All starts of some rows, each with the position of its row among them."""
                count = edge[rows + 1] - edge[rows]
                before = np.cumsum(count) - count
                return (np.repeat(np.arange(len(rows)), count),
                        starts[np.repeat(edge[rows] - before, count) + np.arange(count.sum())])

            rows = np.flatnonzero(known)
            which, start = places_of(rows)
            yield pa.record_batch({"number": pa.array(number[rows][which]),
                                   "start": pa.array(start.astype(np.int32)),
                                   "stop": pa.array((start + size[rows][which] + width - 1).astype(np.int32))})
            rows = np.flatnonzero(~known)
            if not len(rows):
                continue
            hashes = np.frombuffer(b"".join(x for x in table["hashes"].to_pylist() if x is not None), np.uint64)
            sizes = size[rows]
            owner = np.repeat(rows, sizes)
            offset = np.arange(len(hashes)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            order = np.argsort(hashes, kind="stable")
            begin, end = runs(hashes[order])
            least = np.repeat(np.minimum.reduceat(number[owner][order], begin), end - begin)
            late = order[number[owner][order] > least]
            which, start = places_of(owner[late])
            yield _ranges(number[owner[late]][which], start + offset[late][which], width)

    places = repeated_marks(documents, word_units, width, reach, across=True)
    return (documents.join(places, "number")
            .mapInArrow(windows, "mark long, number long, size int, starts array<int>, hashes binary")
            .repartition("mark").sortWithinPartitions("mark")
            .mapInArrow(compare, "number long, start int, stop int")
            .groupBy("number").agg(F.collect_list(F.struct("start", "stop")).alias("spans")))


def drop_shared_passages(documents: DataFrame, width: int = 50) -> DataFrame:
    """Each document without the words of passages that an earlier document has.

    A window is ``width`` words in a row; a word goes if any window over it also starts
    in a document with a smaller ``doc_id``.  Returns ``doc_id``, ``n_words``,
    ``n_removed`` and ``kept`` (the other words, joined by one space).  Null and short
    texts lose nothing.  Rows that share an id are ordered by a hash of their texts;
    equal rows are one document and get equal results.
    """
    # Both joins below take the same columns and rows, so that Spark shuffles the texts once.
    documents = numbered(documents).select("number", "doc_id", "text").filter("number is not null")
    spans = shared_spans(documents, width)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = batch.column("spans").to_pylist()
            for first, last, data, offsets in chunks(batch):
                start, stop, rows = word_spans(data, offsets)
                raw, total, removed, kept = data.tobytes(), np.diff(rows), [], []
                for row in range(last - first):
                    a, b = rows[row], rows[row + 1]
                    gone = covered(np.array([(s["start"], s["stop"]) for s in spans[first + row]]), b - a) \
                        if spans[first + row] else np.zeros(b - a, bool)
                    removed.append(int(gone.sum()))
                    if removed[-1]:
                        left = np.flatnonzero(~gone) + a
                        kept.append(b" ".join([raw[x:y] for x, y in zip(start[left].tolist(), stop[left].tolist())]))
                    else:
                        kept.append(b" ".join(raw[offsets[row]:offsets[row + 1]].split()))
                yield pa.record_batch({"doc_id": batch.column("doc_id").slice(first, last - first),
                                       "n_words": pa.array(total.astype(np.int64)),
                                       "n_removed": pa.array(removed, pa.int64()),
                                       "kept": pa.array(kept, pa.binary()).cast(pa.string())})

    kind = documents.schema["doc_id"].dataType.simpleString()
    return (documents.join(spans, "number", "left")
            .mapInArrow(cut, f"doc_id {kind}, n_words long, n_removed long, kept string"))
