"""Join documents whose five-word shingles have a Jaccard similarity of 0.8 or more.

Sets are split along chosen paths: at each step a set follows those of its shingles
that a hash selects, about ``BRANCHES`` of them, the same for all sets.  Similar sets
share shingles, so they stay together on some path; after ``DEPTH`` steps others
rarely do.  One run keeps a pair with the probability of ``kept_by_one_run``, so runs
are repeated until the wanted share of pairs has met.  Sets that share a path are
compared exactly, in blocks of bounded size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemeter.llm.repeats import chunks, numbered, prefix_sums, span_hashes, word_units
from tastemeter.llm.shared import checkpointed, joined, mixed, runs, sorted_groups

SHINGLE = 5
BRANCHES = 1.5
DEPTH = 2
#: Sets of one block; a path with more is compared block by block.
BLOCK = 1_000


def kept_by_one_run(least: float) -> float:
    """Probability that two sets of Jaccard similarity ``least`` share a path."""
    kept = 1.0
    for _ in range(DEPTH):
        kept = 1 - math.exp(-BRANCHES * least * kept)
    return kept


def shingle_sets(units: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each row as 44-bit hashes, and each row's first one.

    A row under five words has one shingle, all of it; a row without words has none.
    """
    sizes = np.diff(rows)
    count = np.where(sizes >= SHINGLE, sizes - SHINGLE + 1, np.minimum(sizes, 1))
    row = np.repeat(np.arange(len(sizes)), count)
    start = np.repeat(rows[:-1] - np.r_[0, np.cumsum(count)[:-1]], count) + np.arange(count.sum())
    hashes = span_hashes(prefix_sums(units), start, np.minimum(start + SHINGLE, rows[row + 1]))
    key = np.unique((row.astype(np.uint64) << np.uint64(44)) | (hashes >> np.uint64(20)))
    return key & np.uint64((1 << 44) - 1), np.searchsorted(key >> np.uint64(44), np.arange(len(sizes) + 1))


def chosen_paths(tokens: np.ndarray, rows: np.ndarray, repeats: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of every path that the sets follow, over all runs."""
    sizes = np.diff(rows)
    limit = np.minimum(BRANCHES / np.maximum(sizes, 1), 1.0) * 2.0 ** 64
    owners, paths = [], []
    for run in range(repeats):
        owner = np.flatnonzero(sizes)
        path = np.full(len(owner), mixed(np.array([run + 1], np.uint64))[0])
        for _ in range(DEPTH):
            n = sizes[owner]
            at = np.repeat(rows[owner] - np.r_[0, np.cumsum(n)[:-1]], n) + np.arange(n.sum())
            step = joined(np.repeat(path, n), tokens[at])
            owner = np.repeat(owner, n)
            follow = mixed(step) <= limit[owner]
            owner, path = owner[follow], step[follow]
        owners.append(owner)
        paths.append(path)
    return np.concatenate(owners), np.concatenate(paths)


def common(sets: list[np.ndarray]) -> np.ndarray:
    """Number of members that each two sets share."""
    values, place = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    shared = np.bincount(place, minlength=len(values)) > 1
    column = np.cumsum(shared) - 1
    owner, place = owner[shared[place]], column[place[shared[place]]]
    out = np.zeros((len(sets), len(sets)), np.float32)
    order = np.argsort(place, kind="stable")
    owner, place = owner[order], place[order]
    for first in range(0, int(shared.sum()), 4096):
        a, b = np.searchsorted(place, (first, first + 4096))
        part = np.zeros((len(sets), min(4096, int(shared.sum()) - first)), np.float32)
        part[owner[a:b], place[a:b] - first] = 1
        out += part @ part.T
    return out


def linked(sets: list[np.ndarray], side: np.ndarray, earlier: list[np.ndarray], least: float) -> np.ndarray:
    """Which two sets of a block are similar and are not compared on an earlier path.

    ``side`` is 0 or 1 where only pairs between two parts belong to the block, else 2.
    """
    shared = common(sets)
    sizes = np.array([len(s) for s in sets], np.float32)
    similar = shared >= least * (sizes[:, None] + sizes - shared) - 1e-3
    np.fill_diagonal(similar, False)
    similar &= (side[:, None] != side) | (side[:, None] == 2)
    if similar.any() and any(map(len, earlier)):
        similar &= common(earlier) == 0
    return similar


def components(edges: DataFrame) -> DataFrame:
    """Smallest member (``root``) of the component of each ``a`` in edges (``a``, ``b``).

    Every round, all neighbours of a node and the node itself are tied to the least of
    them, once for larger and once for smaller neighbours, until nothing changes.
    """
    edges = checkpointed(edges.filter("a != b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
        large = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        least = large.groupBy("a").agg(F.min("b").alias("root"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b")) \
                     .union(least.select("a", "root")).filter("a != b").distinct()
        new = checkpointed(small)
        # Settled: every node hangs on one root, and no root hangs on another.
        if not new.join(new.select(F.col("a").alias("b")), "b", "left_semi").limit(1).count() \
                and not new.groupBy("a").count().filter("count > 1").limit(1).count():
            return new.select("a", F.col("b").alias("root"))
        edges = new


def similar_documents(documents: DataFrame, least: float = 0.8, recall: float = 0.995) -> DataFrame:
    """Similarity classes: ``number``, ``doc_id``, ``class_number`` and ``links`` of each document.

    ``links`` counts the other documents of similarity ``least`` or more, exact copies
    included; a class joins all that links connect, under its smallest ``number`` (see
    ``repeats.numbered``).  Copies are compared once.  Texts without words, null ones
    too, are alone, and an empty table gives no rows.
    """
    documents = numbered(documents)
    repeats = math.ceil(math.log(1 - recall) / math.log(1 - kept_by_one_run(least)))

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in chunks(batch):
                tokens, rows = shingle_sets(*word_units(data, offsets))
                owner, path = chosen_paths(tokens, rows, repeats)
                order = np.argsort(owner, kind="stable")
                ends = np.searchsorted(owner[order], np.arange(last - first + 1))
                sums = np.r_[np.uint64(0), np.cumsum(mixed(tokens))]
                yield pa.record_batch({
                    "number": batch.column("number").slice(first, last - first),
                    "doc_id": batch.column("doc_id").slice(first, last - first),
                    "content": pa.array((sums[rows[1:]] - sums[rows[:-1]]).view(np.int64)),
                    "size": pa.array(np.diff(rows).astype(np.int32)),
                    "paths": pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)),
                                                      pa.array(path[order].view(np.int64)))})

    kind = documents.schema["doc_id"].dataType.simpleString()
    sets = checkpointed(documents.select("number", "doc_id", "text").mapInArrow(
        split, f"number long, doc_id {kind}, content long, size int, paths array<long>"))
    groups = checkpointed(sets.filter("size > 0").groupBy("content", "size").agg(
        F.min_by("paths", "number").alias("paths"), F.min("number").alias("first"),
        F.countDistinct("number").alias("copies")))
    steps = groups.select("first", "copies", F.explode(F.array_distinct("paths")).alias("path"))
    # Paths with the same members compare the same pairs, so one of them is enough.
    who = F.sum(F.xxhash64("first").cast("decimal(20,0)")).alias("who")
    met = (steps.groupBy("path").agg(F.count("*").alias("n"), who)
           .filter("n > 1").groupBy("n", "who").agg(F.min("path").alias("path"))
           .select("path", F.ceil(F.col("n") / BLOCK).cast("int").alias("parts")))
    members = steps.join(checkpointed(met), "path")
    own = F.pmod(F.xxhash64("first"), F.col("parts")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda other: F.struct(
        F.xxhash64("path", F.least(own, other), F.greatest(own, other)).alias("block"),
        F.col("path").alias("path"),
        F.when(own == other, 2).when(own < other, 0).otherwise(1).cast("int").alias("side")))
    tasks = members.groupBy("first").agg(F.first("copies").alias("copies"),
                                         F.flatten(F.collect_list(pairs)).alias("blocks"))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blocks = batch.column("blocks").to_pylist()
            numbers, copies = batch.column("number").to_pylist(), batch.column("copies").to_pylist()
            for first, last, data, offsets in chunks(batch):
                tokens, rows = shingle_sets(*word_units(data, offsets))
                tokens = tokens.astype(np.uint32)
                out = []
                for row in range(first, last):
                    members = tokens[rows[row - first]:rows[row - first + 1]].tobytes()
                    paths = sorted({b["path"] for b in blocks[row]})
                    for b in blocks[row]:
                        earlier = [p for p in paths if p < b["path"]]
                        out.append((b["block"], numbers[row], copies[row], b["side"], members,
                                    np.array(earlier, np.int64).tobytes()))
                        if len(out) == 5_000:
                            yield pa.record_batch([pa.array(c) for c in zip(*out)], schema=_SENT)
                            out = []
                if out:
                    yield pa.record_batch([pa.array(c) for c in zip(*out)], schema=_SENT)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in sorted_groups(batches, "block"):
            number, copies, side = (table[c].to_numpy() for c in ("number", "copies", "side"))
            members, earlier = table["members"].combine_chunks(), table["earlier"].combine_chunks()
            found = []
            for a, b in zip(*(x.tolist() for x in runs(table["block"].to_numpy()))):
                rows = a + np.unique(number[a:b], return_index=True)[1]  # equal rows count once
                similar = linked([np.frombuffer(members[i].as_py(), np.uint32) for i in rows], side[rows],
                                 [np.frombuffer(earlier[i].as_py(), np.int64) for i in rows], least)
                some = np.flatnonzero(similar.any(axis=1))
                if not len(some):
                    continue
                similar, names = similar[np.ix_(some, some)], number[rows][some]
                root, old = names, None
                while old is None or (root != old).any():
                    old = root
                    root = np.minimum(root, np.where(similar, root, np.iinfo(np.int64).max).min(axis=1))
                found.append((names, root, similar @ copies[rows][some]))
            if found:
                yield pa.record_batch([pa.array(np.concatenate(c).astype(np.int64)) for c in zip(*found)],
                                      names=["a", "b", "links"])

    links = checkpointed(
        documents.select("number", "text").join(tasks.withColumnRenamed("first", "number"), "number")
        .mapInArrow(send, "block long, number long, copies long, side int, members binary, earlier binary")
        .repartition("block").sortWithinPartitions("block")
        .mapInArrow(compare, "a long, b long, links long"))
    roots = components(links.select("a", "b"))
    near = (links.groupBy(F.col("a").alias("first")).agg(F.sum("links").alias("links"))
            .join(roots.withColumnRenamed("a", "first"), "first", "left"))
    classes = checkpointed(groups.drop("paths").join(near, "first", "left").select(
        "content", "size", F.coalesce("root", "first").alias("class_number"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links")))
    return sets.drop("paths").join(classes, ["content", "size"], "left").select(
        "number", "doc_id", F.coalesce("class_number", "number").alias("class_number"),
        F.coalesce("links", F.lit(0)).alias("links"))


_SENT = pa.schema([("block", pa.int64()), ("number", pa.int64()), ("copies", pa.int64()), ("side", pa.int32()),
                   ("members", pa.binary()), ("earlier", pa.binary())])
