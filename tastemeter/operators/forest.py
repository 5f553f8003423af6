"""A random forest on word counts whose trees all executors grow together, level by level.

Reviews use a few of thousands of words, so rows stay lists of word numbers.  A split
asks whether a word occurs at least so many times.  To grow the trees by one level,
each task sends its rows down all trees at once and counts the words that the nodes
reached may split on; other tasks add up these counts, each for a range of nodes, and
pick the best split of each node.  Only the splits reach the driver.  Every few levels
the rows are stored with the nodes that they have reached, so no level starts at the roots.

Each tree sees a bootstrap sample: every row is drawn a Poisson number of times that
follows from its id, so a rerun grows the same forest.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.ml import Transformer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import DenseVector, Vectors
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasOutputCol
from pyspark.ml.util import DefaultParamsReader, DefaultParamsWriter, MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from tastemeter.session import materialize

#: Rows that are sent down the trees at once; their word counts stand in a table.
ROWS = 250

#: Words that a task collects before it adds them up, and sums that it keeps before it hands them on.
HITS, SUMS = 1_000_000, 4_000_000

#: Levels after which the nodes that rows have reached are stored.
STRIDE = 8

#: Occurrences of a word in one row that are told apart.
MOST = (1 << 16) - 1

#: Open nodes whose counts are added up together.
RANGE = 2000

#: Nodes in one file of a saved forest.
FILE = 1_000_000

#: ``child`` of a node that may still be split, and of a leaf.
OPEN, LEAF = 0, -1

#: Times that a row is drawn, by 16 bits of its hash: Poisson with mean 1.
DRAWS = np.searchsorted(np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)]),
                        (np.arange(1 << 16) + 0.5) / (1 << 16)).astype(np.uint8)


@dataclass
class Nodes:
    """The nodes of all trees; the first ones are the roots.

    A row with at least ``least`` times the word ``term`` goes to ``child`` + 1, others to ``child``.
    """

    child: np.ndarray
    term: np.ndarray
    least: np.ndarray

    def arrays(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return self.child, self.term, self.least

    def since(self, start: int) -> Nodes:
        """The nodes from ``start`` on, counted from there."""
        child = self.child[start:]
        return Nodes(np.where(child > 0, child - start, child).astype(np.int32), self.term[start:], self.least[start:])

    def step(self, node: np.ndarray, first: np.ndarray, rows: np.ndarray, counts: np.ndarray) -> np.ndarray:
        found = np.take(counts, rows * counts.shape[1] + np.take(self.term, node))
        return first + (found >= np.take(self.least, node))

    def leaves(self, trees: int, size: int, counts: np.ndarray) -> np.ndarray:
        """The leaf that each of ``size`` rows reaches in each tree, one line for each tree."""
        leaf, at = np.repeat(np.arange(trees), size), np.arange(trees * size)
        node, row = leaf, at % max(size, 1)
        while len(at):
            first = np.take(self.child, node)
            inner = np.flatnonzero(first > 0)
            if len(inner) < len(at):
                leaf[at] = node
                at, row, node, first = (np.take(x, inner) for x in (at, row, node, first))
            node = self.step(node, first, row, counts)
        return leaf.reshape(trees, size)


def _hashed(values: np.ndarray, salt: int | np.ndarray) -> np.ndarray:
    """A well mixed 64-bit hash of each value."""
    x = values.astype(np.uint64) + (np.atleast_1d(salt).astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x ^= x >> np.uint64(shift)
        x *= np.uint64(factor)
    x ^= x >> np.uint64(31)
    return x


def _drawn(keys: np.ndarray, trees: int) -> np.ndarray:
    """Times that each tree, one line for each, draws each row."""
    return np.take(DRAWS, (_hashed(keys, np.arange(trees)[:, None]) >> np.uint64(48)).view(np.int64))


def _starts(values: np.ndarray) -> np.ndarray:
    """Where each run of equal neighbours starts."""
    new = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=new[1:])
    return np.flatnonzero(new)


def _sparse_hits(found: np.ndarray) -> np.ndarray:
    """Places of the few true entries of a table whose lines are a multiple of eight long."""
    eights = found.reshape(-1).view(np.uint64)
    some = np.flatnonzero(eights != 0)
    hit = np.flatnonzero(np.take(eights, some).view(bool))
    return np.take(some, hit >> 3) * 8 + (hit & 7)


class _Counts:
    """Word counts of one slice of rows after another, in one table that is used again."""

    def __init__(self, words: int):
        self.words, self.table = words, np.zeros((ROWS, words), np.uint16)
        self.used = np.zeros(0, np.int64)

    def fill(self, lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The row of each word, the word, and how many times the row had it before."""
        flat, table = lists.flatten().to_numpy(), self.table.reshape(-1)
        lengths = pc.fill_null(pc.list_value_length(lists), 0).to_numpy()
        row = np.repeat(np.arange(len(lengths)), lengths)
        place = np.sort((row * self.words + flat)[flat >= 0])
        start = _starts(place)
        size = np.diff(start, append=len(place))
        table[self.used] = 0
        self.used = place[start]
        table[self.used] = np.minimum(size, MOST)
        before = np.arange(len(place)) - np.repeat(start, size)
        if len(size) and size.max() > MOST:
            place, before = place[before < MOST], before[before < MOST]
        row = place // self.words
        return row, place - row * self.words, before


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS):
            yield batch.slice(start, ROWS)


def word_numbers(terms: str | Column, vocabulary: list[str]) -> Column:
    """Each term's place in the vocabulary, -1 for others."""
    def numbers(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = pa.array(vocabulary, pa.string())
        for lists in batches:
            found = pc.fill_null(pc.index_in(lists.values.cast(pa.string()), value_set=known), -1)
            yield pa.ListArray.from_arrays(lists.offsets, found, mask=lists.is_null())

    numbers.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return arrow_udf(numbers, "array<int>")(terms)


def _root_sizes(rows: DataFrame, trees: int) -> np.ndarray:
    """Rows and positive rows that each tree draws, one line for each tree."""
    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            drawn = _drawn(batch["key"].to_numpy(), trees)
            yield pa.RecordBatch.from_pydict({
                "tree": np.arange(trees), "n": drawn.sum(axis=1, dtype=np.int64),
                "p": drawn[:, batch["positive"].to_numpy() > 0].sum(axis=1, dtype=np.int64)})

    got = rows.mapInArrow(draw, "tree long, n long, p long").groupBy("tree").agg(F.sum("n"), F.sum("p")).collect()
    sizes = np.zeros((trees, 2), np.int64)
    for tree, *size in got:
        sizes[tree] = size
    return sizes


def _reached(batch: pa.RecordBatch, drawn: np.ndarray, nodes: Nodes, levels: int,
             table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The open nodes that rows reach, and their places in ``drawn``, tree by tree."""
    trees, size = drawn.shape
    if "node" in batch.schema.names:
        start = batch["node"].flatten().to_numpy().reshape(size, trees).T.reshape(-1)
        at = np.flatnonzero(start >= 0)
        node = np.take(start, at)
    else:
        at = np.flatnonzero(drawn > 0)
        node = at // size
    row = at - at // size * size
    for _ in range(levels):
        first = np.take(nodes.child, node)
        inner = first > 0
        if not inner.all():
            at, row, node, first = at[inner], row[inner], node[inner], first[inner]
        node = nodes.step(node, first, row, table)
    is_open = np.take(nodes.child, node) == OPEN
    return at[is_open], node[is_open]


def _added_up(place: np.ndarray, n: np.ndarray, p: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The sums of ``n`` and ``p`` for each place; equal places are neighbours."""
    start = _starts(place)
    return place[start], np.add.reduceat(n, start), np.add.reduceat(p, start)


def _merged(parts: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    place, n, p = (np.concatenate(x) for x in zip(*parts))
    order = np.argsort(place, kind="stable")
    return _added_up(place[order], n[order], p[order])


class _Sums:
    """Adds up words by place: a node and a split.  A word is its place, times 32, plus twice
    the times that its row was drawn, plus 1 if the row is positive."""

    def __init__(self):
        self.words, self.size, self.sums = [], 0, []

    def add(self, words: np.ndarray) -> None:
        self.words.append(words)
        self.size += len(words)
        if self.size > HITS:
            self.close()

    def close(self) -> None:
        if self.size:
            words = np.sort(np.concatenate(self.words))
            n = words >> 1 & 15
            self.sums.append(_added_up(words >> 5, n, n * (words & 1)))
            while len(self.sums) > 1 and len(self.sums[-2][0]) < 2 * len(self.sums[-1][0]):
                self.sums[-2:] = [_merged(self.sums[-2:])]
            self.words, self.size = [], 0

    def take(self, width: int) -> Iterator[pa.RecordBatch]:
        """All sums so far, as one row for each range of nodes."""
        if self.sums:
            place, n, p = _merged(self.sums)
            part = place // (width * RANGE)
            start = _starts(part)
            ends = pa.array(np.append(start, len(part)), pa.int32())
            yield pa.RecordBatch.from_pydict({"part": part[start]} | {
                name: pa.ListArray.from_arrays(ends, pa.array(x)) for name, x in (("place", place), ("n", n), ("p", p))})
        self.sums = []


def _best_splits(rows: DataFrame, nodes: Nodes, levels: int, sizes: np.ndarray, first_open: int, level: int,
                 trees: int, words: int, seed: int) -> dict[str, np.ndarray]:
    """The split of each open node that lowers the Gini impurity most; nodes without such a split are left out.

    On each level of a tree, the words are dealt into random groups, each as large as the
    square root of their number; a node may split on one group.  ``n`` and ``p`` are the rows and
    positive rows that go to the node's second child.
    """
    groups, width, lanes = max(1, words // math.ceil(math.sqrt(words))), words * MOST, -(-trees // 8) * 8
    deal = np.random.default_rng([seed, level]).permuted(np.tile(np.arange(words) % groups + 1, (trees, 1)), axis=1)
    kind = np.min_scalar_type(groups)
    dealt = np.ones((words, lanes), kind)
    dealt[:, :trees] = deal.T
    context = rows.sparkSession.sparkContext
    sent = context.broadcast((nodes.arrays(), dealt))
    totals = context.broadcast(sizes)
    newest = len(nodes.child) - len(sizes)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (arrays, dealt), counts, sums = sent.value, _Counts(words), _Sums()
        nodes = Nodes(*arrays)
        ids = np.arange(len(nodes.child) - newest) + first_open
        group = (_hashed(ids, seed) % np.uint64(groups) + np.uint64(1)).astype(kind)
        for batch in _slices(batches):
            drawn = _drawn(batch["key"].to_numpy(), trees)
            owner, term, before = counts.fill(batch["terms"])
            at, node = _reached(batch, drawn, nodes, levels, counts.table)
            node -= newest
            may, reached = np.zeros((lanes, batch.num_rows), kind), np.zeros(drawn.size, np.int64)
            may.reshape(-1)[at], reached[at] = np.take(group, node), node
            hit = _sparse_hits(np.take(np.ascontiguousarray(may.T), owner, axis=0) == np.take(dealt, term, axis=0))
            word = hit // lanes
            row = np.take(owner, word)
            cell = (hit - word * lanes) * batch.num_rows + row
            split = np.take(reached, cell) * width + np.take(before * words + term, word)
            sums.add(split * 32 + 2 * np.take(drawn, cell) + np.take(batch["positive"].to_numpy(), row))
            if sum(len(place) for place, *_ in sums.sums) > SUMS:
                yield from sums.take(width)
        sums.close()
        yield from sums.take(width)

    def impurity(n: np.ndarray, p: np.ndarray) -> np.ndarray:
        return 2 * p * (n - p) / n

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [tuple(batch[name].flatten().to_numpy() for name in ("place", "n", "p")) for batch in batches]
        if not parts:
            return
        place, n, p = _merged(parts)
        all_n, all_p = totals.value[place // width].T
        useful = n < all_n
        place, n, p, all_n, all_p = (x[useful] for x in (place, n, p, all_n, all_p))
        gain = impurity(all_n, all_p) - impurity(n, p) - impurity(all_n - n, all_p - p)
        useful = gain > 1e-9
        place, n, p, gain = (x[useful] for x in (place, n, p, gain))
        order = np.lexsort((place, -gain, place // width))
        first = order[_starts(place[order] // width)]
        yield pa.RecordBatch.from_pydict({"node": place[first] // width, "split": place[first] % width,
                                          "n": n[first], "p": p[first], "gain": gain[first]})

    counted = rows.mapInArrow(count, "part long, place array<long>, n array<long>, p array<long>")
    table = counted.repartition(len(sizes) // RANGE + 1, "part").mapInArrow(
        best, "node long, split long, n long, p long, gain double").toArrow().sort_by("node")
    sent.destroy()
    totals.destroy()
    return {name: table[name].to_numpy() for name in table.column_names}


def _with_nodes(rows: DataFrame, nodes: Nodes, levels: int, newest: int, trees: int, words: int) -> DataFrame:
    """Store the rows with the open node that each reaches in each tree, counted from the newest level; -1 for none."""
    sent = rows.sparkSession.sparkContext.broadcast(nodes.arrays())

    def move(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, nodes = _Counts(words), Nodes(*sent.value)
        for batch in _slices(batches):
            drawn = _drawn(batch["key"].to_numpy(), trees)
            counts.fill(batch["terms"])
            at, node = _reached(batch, drawn, nodes, levels, counts.table)
            reached = np.full(drawn.shape, -1, np.int32)
            reached.reshape(-1)[at] = node - newest
            ends = pa.array(np.arange(batch.num_rows + 1) * trees, pa.int32())
            yield pa.RecordBatch.from_pydict({name: batch[name] for name in ("key", "positive", "terms")} | {
                "node": pa.ListArray.from_arrays(ends, pa.array(reached.T.reshape(-1)))})

    moved = materialize(rows.mapInArrow(move, "key long, positive long, terms array<int>, node array<int>"))
    sent.destroy()
    return moved


def grow_forest(rows: DataFrame, vocabulary: list[str], trees: int, max_depth: int, seed: int) -> ForestModel:
    """Grow Gini trees from ``key`` (a hash of the row's id), ``positive`` (0 or 1) and ``terms`` (word numbers)."""
    words = len(vocabulary)
    sizes = _root_sizes(rows, trees)
    child = np.where((sizes[:, 1] > 0) & (sizes[:, 1] < sizes[:, 0]), OPEN, LEAF).astype(np.int32)
    nodes = Nodes(child, np.zeros(trees, np.int32), np.ones(trees, np.int32))
    share, tree = [sizes[:, 1] / np.maximum(sizes[:, 0], 1)], np.arange(trees)
    gains, newest = np.zeros((trees, words)), tree
    stored, start = 0, 0
    for level in range(max_depth):
        first = len(nodes.child) - len(sizes)
        if not words or not (nodes.child[first:] == OPEN).any():
            break
        if level - stored == STRIDE:
            rows = _with_nodes(rows, nodes.since(start), STRIDE, first - start, trees, words)
            stored, start = level, first
        best = _best_splits(rows, nodes.since(start), level - stored, sizes, first, level, trees, words, seed)
        split, at = best["split"], best["node"] + first
        nodes.child[first:] = LEAF
        nodes.child[at] = len(nodes.child) + 2 * np.arange(len(at))
        nodes.term[at], nodes.least[at] = split % words, split // words + 1
        np.add.at(gains, (newest[at - first], split % words), best["gain"])
        second = np.column_stack([best["n"], best["p"]])
        sizes, newest = (np.stack([sizes[at - first] - second, second], axis=1).reshape(-1, 2),
                         np.repeat(newest[at - first], 2))
        share.append(sizes[:, 1] / sizes[:, 0])
        mixed = (sizes[:, 1] > 0) & (sizes[:, 1] < sizes[:, 0])
        nodes = Nodes(np.concatenate([nodes.child, np.where(mixed, OPEN, LEAF).astype(np.int32)]),
                      np.concatenate([nodes.term, np.zeros(len(sizes), np.int32)]),
                      np.concatenate([nodes.least, np.ones(len(sizes), np.int32)]))
    by_tree = gains / np.maximum(gains.sum(axis=1, keepdims=True), 1e-300)
    importances = by_tree.sum(axis=0) / max(by_tree.sum(), 1e-300)
    return ForestModel(vocabulary, trees, importances.tolist(), nodes, np.concatenate(share))


class ForestModel(Transformer, HasInputCol, HasOutputCol, MLWritable, MLReadable):
    """Adds both classes' probabilities: the mean, over all trees, of the shares in the leaf that a row reaches."""

    vocabulary = Param(Params._dummy(), "vocabulary", "words by number", typeConverter=TypeConverters.toListString)
    trees = Param(Params._dummy(), "trees", "number of trees", typeConverter=TypeConverters.toInt)
    importances = Param(Params._dummy(), "importances", "impurity importance of each word",
                        typeConverter=TypeConverters.toListFloat)

    def __init__(self, vocabulary=(), trees: int = 0, importances=(), nodes: Nodes | None = None,
                 share: np.ndarray | None = None):
        super().__init__()
        self._set(vocabulary=list(vocabulary), trees=trees, importances=list(importances))
        self.nodes, self.share, self._sent = nodes, share, None

    @property
    def featureImportances(self) -> DenseVector:
        return Vectors.dense(self.getOrDefault(self.importances))

    def sent(self, spark: SparkSession) -> Broadcast:
        """The nodes and their shares, as all executors get them."""
        if self._sent is None:
            self._sent = spark.sparkContext.broadcast((self.nodes.arrays(), self.share))
        return self._sent

    def _transform(self, dataset: DataFrame) -> DataFrame:
        sent, trees, vocabulary = self.sent(dataset.sparkSession), self.getOrDefault(self.trees), self.getOrDefault(self.vocabulary)

        def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            (arrays, share), counts = sent.value, _Counts(len(vocabulary))
            nodes = Nodes(*arrays)
            for lists in batches:
                scores = [np.zeros(0)]
                for start in range(0, len(lists), ROWS):
                    part = lists.slice(start, ROWS)
                    counts.fill(part)
                    scores.append(np.take(share, nodes.leaves(trees, len(part), counts.table)).sum(axis=0) / trees)
                yield pa.array(np.concatenate(scores))

        score.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
        positive = arrow_udf(score, "double")(word_numbers(self.getInputCol(), vocabulary))
        return dataset.withColumn("__share", positive).withColumn(
            self.getOutputCol(), array_to_vector(F.array(1 - F.col("__share"), F.col("__share")))).drop("__share")

    def write(self) -> MLWriter:
        return _ForestWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _ForestReader()


class _ForestWriter(MLWriter):
    """Saves the parameters, and the nodes as a Parquet table, which executors write."""

    def __init__(self, model: ForestModel):
        super().__init__()
        self.model = model

    def saveImpl(self, path: str) -> None:
        DefaultParamsWriter.saveMetadata(self.model, path, self.sparkSession)
        sent, size = self.model.sent(self.sparkSession), len(self.model.nodes.child)

        def lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            (child, term, least), share = sent.value
            for batch in batches:
                node = batch["id"].to_numpy()
                yield pa.RecordBatch.from_pydict({"node": node, "child": child[node], "term": term[node],
                                                  "least": least[node], "share": share[node]})

        numbers = self.sparkSession.range(0, size, 1, size // FILE + 1)
        numbers.mapInArrow(lines, "node long, child int, term int, least int, share double").write.parquet(f"{path}/nodes")


class _ForestReader(MLReader):
    def load(self, path: str) -> ForestModel:
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        table = self.sparkSession.read.parquet(f"{path}/nodes").toArrow().sort_by("node")
        nodes = Nodes(*(table[name].to_numpy() for name in ("child", "term", "least")))
        model = ForestModel(nodes=nodes, share=table["share"].to_numpy())
        model._resetUid(metadata["uid"])
        DefaultParamsReader.getAndSetParams(model, metadata)
        return model


# Executors then need only PySpark, PyArrow and NumPy, not this package.
cloudpickle.register_pickle_by_value(__import__(__name__, fromlist=["_"]))
