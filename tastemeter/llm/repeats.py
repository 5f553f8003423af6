"""Find stretches that occur more than once in a corpus, without moving every position.

Any window of ``width`` units (bytes or words) holds a marked position: the start
of the ``width - reach`` units whose hash is lowest among the ``reach + 1`` such
runs in the window.  Equal windows have their mark at the same place, so windows
can only repeat around marks that repeat.  Marks are a few per cent of all
positions.  They travel as packed arrays, one row for each task and bucket.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tastemeter.llm.shared import checkpointed, joined, mixed, runs, sorted_groups

#: Bytes of text that a worker hashes at once.
CHUNK = 2 << 20
#: Marks that one bucket holds on average.
BUCKET = 100_000
#: Occurrences from which a mark counts as crowded.
CROWD = 5_000

_BASE = 0x9E3779B97F4A7C15
_BYTE = mixed(np.arange(1, 257, dtype=np.uint64))
_MARK = np.dtype([("hash", "<u4"), ("at", "<u4"), ("number", "<i8")])


def shares_ids(documents: DataFrame) -> bool:
    """Whether some rows share a ``doc_id`` or lack one."""
    return bool(documents.groupBy("doc_id").count().filter("count > 1 or doc_id is null").limit(1).count())


def numbered(documents: DataFrame, shared: bool | None = None) -> DataFrame:
    """Add ``number``: unique for each distinct (``doc_id``, ``text``), in the order of ``doc_id``.

    It is ``doc_id`` itself where ids are unique, the usual case.  Otherwise the
    distinct pairs are sorted and counted, null ids last, without moving texts.  ``shared``
    tells which case it is, where the caller knows it from ``shares_ids``.
    """
    if not (shares_ids(documents) if shared is None else shared):
        return documents.withColumn("number", F.col("doc_id").cast("long"))
    body = F.xxhash64("text")
    pairs = (documents.select("doc_id", body.alias("body")).distinct()
             .withColumn("late", F.col("doc_id").isNull())
             .repartitionByRange("late", "doc_id", "body")
             .sortWithinPartitions("late", "doc_id", "body")
             .withColumn("part", F.spark_partition_id()))
    pairs = checkpointed(pairs.withColumn("row", F.monotonically_increasing_id() % F.lit(1 << 33)))
    sizes = pairs.groupBy("part").count()
    before = sizes.withColumn("before", F.sum("count").over(
        Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)))
    ranked = pairs.join(F.broadcast(before), "part").select(
        F.col("doc_id").alias("id_"), F.col("body").alias("body_"),
        (F.coalesce("before", F.lit(0)) + F.col("row")).alias("number"))
    return documents.join(ranked, F.col("doc_id").eqNullSafe(F.col("id_")) & (body == F.col("body_"))) \
                    .drop("id_", "body_")


def chunks(batch: pa.RecordBatch, text: str = "text") -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a batch into (first row, last row, bytes, row offsets) of about ``CHUNK`` bytes."""
    column = batch.column(text).cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + CHUNK, side="right")) - 1)
        yield row, stop, data[offsets[row]:offsets[stop]], offsets[row:stop + 1] - offsets[row]
        row = stop


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    if n:
        out[0] = 1
    return np.multiply.accumulate(out)


def prefix_sums(units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What ``span_hashes`` needs: sums of the units' hashes times powers, and inverse powers."""
    sums = np.zeros(len(units) + 1, np.uint64)
    np.cumsum(units * _powers(_BASE, len(units)), out=sums[1:])
    return sums, _powers(pow(_BASE, -1, 1 << 64), len(units) + 1)


def span_hashes(sums: tuple[np.ndarray, np.ndarray], start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """A hash of the units in each span; equal spans have equal hashes wherever they lie."""
    total, inverse = sums
    return mixed((total[stop] - total[start]) * inverse[start])


def byte_units(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes as units."""
    return _BYTE[data], offsets


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and stop of each word, and each row's first word (with the total at the end)."""
    inside = np.ones(len(data) + 2, bool)
    inside[0] = inside[-1] = False
    inside[1:-1] = ~((data == 32) | ((data >= 9) & (data <= 13)))
    edge = inside[1:-1] & ~inside[:-2]
    inner = offsets[1:-1][offsets[1:-1] < len(data)]
    edge[inner] |= inside[1:-1][inner]
    start = np.flatnonzero(edge)
    last = inside[1:-1] & ~inside[2:]
    inner = inner[inner > 0]
    last[inner - 1] |= inside[1:-1][inner - 1]
    return start, np.flatnonzero(last) + 1, np.searchsorted(start, offsets)


def word_units(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of words as units."""
    start, stop, rows = word_spans(data, offsets)
    return joined(span_hashes(prefix_sums(_BYTE[data]), start, stop), (stop - start).astype(np.uint64)), rows


@dataclass(frozen=True)
class Marks:
    """Marks of some rows: place, hash, and the first and last window that each one marks."""

    at: np.ndarray
    hash: np.ndarray
    first: np.ndarray
    last: np.ndarray


def marks(units: np.ndarray, rows: np.ndarray, width: int, reach: int) -> tuple[Marks, tuple]:
    """Marks of all windows of ``width`` units that lie within one row."""
    sums = prefix_sums(units)
    length = width - reach
    n = len(units) - length + 1
    sizes = np.diff(rows)
    usable = sizes >= width
    if n <= reach or not usable.any():
        none = np.empty(0, np.int64)
        return Marks(none, none.astype(np.uint64), none, none), sums
    at = np.arange(n)
    hashes = span_hashes(sums, at, at + length)
    bits = np.uint64(max(1, n.bit_length()))
    low = (hashes >> bits << bits) | at.astype(np.uint64)  # the first of equal hashes is lowest
    span = 1
    while 2 * span <= reach + 1:
        low = np.minimum(low[:-span], low[span:])
        span *= 2
    rest = reach + 1 - span
    if rest:
        low = np.minimum(low[:-rest], low[rest:])
    inside = np.zeros(len(units) + 1, np.int64)
    np.add.at(inside, rows[:-1][usable], 1)
    np.add.at(inside, rows[1:][usable] - width + 1, -1)
    window = np.flatnonzero(np.cumsum(inside)[:len(low)] > 0)
    mark = (low[window] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    start, stop = runs(mark)
    return Marks(mark[start], hashes[mark[start]], window[start], window[stop - 1]), sums


Units = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


def repeated_marks(documents: DataFrame, units: Units, width: int, reach: int, across: bool) -> DataFrame:
    """Marks that occur at least twice, as ``number`` and ``places`` within the document.

    ``across``: only count marks that occur in two different documents.  ``crowded``
    lists the places whose mark occurs ``CROWD`` times or more.
    """
    crowd = CROWD
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(16, size // reach // BUCKET)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, count = [], 0

        def packed() -> pa.RecordBatch:
            found = np.concatenate([x for x, _ in held])
            bucket = np.concatenate([b for _, b in held])
            order = np.argsort(bucket, kind="stable")
            start, stop = runs(bucket[order])
            data = found[order].tobytes()
            offsets = np.r_[start, stop[-1:]].astype(np.int64) * _MARK.itemsize
            rows = pa.LargeBinaryArray.from_buffers(
                pa.large_binary(), len(start), [None, pa.py_buffer(offsets.tobytes()), pa.py_buffer(data)])
            return pa.record_batch({"bucket": pa.array(bucket[order][start], pa.int64()),
                                    "marks": rows.cast(pa.binary())})

        for batch in batches:
            numbers = batch.column("number").to_numpy(zero_copy_only=False)
            for first, last, data, offsets in chunks(batch):
                codes, rows = units(data, offsets)
                found, _ = marks(codes, rows, width, reach)
                row = np.searchsorted(rows, found.at, side="right") - 1
                out = np.empty(len(found.at), _MARK)
                out["hash"] = found.hash & np.uint64(0xFFFFFFFF)
                out["at"] = found.at - rows[row]
                out["number"] = numbers[first:last][row]
                held.append((out, ((found.hash >> np.uint64(32)) % np.uint64(buckets)).astype(np.int64)))
                count += len(out)
                if count > 2_000_000:
                    yield packed()
                    held, count = [], 0
        if count:
            yield packed()

    def repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in sorted_groups(batches, "bucket"):
            parts = table["marks"].to_pylist()
            found = np.frombuffer(b"".join(parts), _MARK)
            bucket = np.repeat(table["bucket"].to_numpy(), [len(x) // _MARK.itemsize for x in parts])
            key = (bucket.astype(np.uint64) << np.uint64(32)) | found["hash"]
            order = np.argsort(key, kind="stable")
            start, stop = runs(key[order])
            number = found["number"][order]
            several = stop - start > 1
            if across:
                several = np.minimum.reduceat(number, start) < np.maximum.reduceat(number, start)
            some = np.repeat(several, stop - start)
            yield pa.record_batch({"number": pa.array(number[some], pa.int64()),
                                   "at": pa.array(found["at"][order][some].astype(np.int32), pa.int32()),
                                   "crowd": pa.array(np.repeat(stop - start >= crowd, stop - start)[some])})

    return (documents.select("number", "text").mapInArrow(pack, "bucket long, marks binary")
            .repartition("bucket").sortWithinPartitions("bucket")
            .mapInArrow(repeated, "number long, at int, crowd boolean")
            .groupBy("number").agg(F.collect_set("at").alias("places"),
                                   F.collect_set(F.when(F.col("crowd"), F.col("at"))).alias("crowded")))


def chosen(found: Marks, rows: np.ndarray, places: pa.Array) -> np.ndarray:
    """Which of the marks of some rows are among the rows' ``places``."""
    values = places.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    sizes = np.diff(np.asarray(places.offsets))
    wanted = np.sort(np.repeat(rows[:-1], sizes) + values)
    if not len(wanted):
        return np.zeros(len(found.at), bool)
    return wanted[np.minimum(np.searchsorted(wanted, found.at), len(wanted) - 1)] == found.at


def covered(spans: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` units lie in any of the spans (rows of start and stop)."""
    steps = np.zeros(size + 1, np.int64)
    np.add.at(steps, spans[:, 0], 1)
    np.add.at(steps, spans[:, 1], -1)
    return np.cumsum(steps[:-1]) > 0
