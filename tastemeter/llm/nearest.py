"""Nearest vectors by inner product, with multiprobe p-stable hashing.

A hash table cuts space into cells: each of a few random projections, shifted and
divided by a width, gives one coordinate of a vector's cell.  A query visits its
own cell and then the others in the order of their estimated success, that is by
the distance from the query's projections to the cell, until it has seen a share
of the table's rows.  The candidates of all tables are ranked by the exact product.

The largest inner product is the smallest distance once every vector gets one more
component that lifts it to the greatest norm (queries get 0 there).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Vectors, and queries, that one task compares at most, on average.
VECTORS, QUERIES = 8_192, 4_096


class Tables:
    """Hash tables with seeded random projections."""

    def __init__(self, size: int, norm: float, tables: int, projections: int, width: float, seed: int) -> None:
        draw = np.random.default_rng(seed)
        self.norm, self.width = norm, width * norm
        self.ways = draw.normal(size=(tables, size + 1, projections))
        self.shifts = draw.uniform(0, self.width, (tables, 1, projections))

    def places(self, vectors: np.ndarray, query: bool) -> np.ndarray:
        """Shifted projections by table, vector and projection."""
        lift = np.zeros(len(vectors)) if query else \
            np.sqrt(np.maximum(self.norm ** 2 - (vectors ** 2).sum(axis=1), 0))
        return np.column_stack([vectors, lift]) @ self.ways + self.shifts

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """Cell coordinates by table, vector and projection."""
        return np.floor(self.places(vectors, False) / self.width).astype(np.int16)

    def visits(self, queries: np.ndarray, table: int, cells: np.ndarray, rows: np.ndarray, seen: float) -> np.ndarray:
        """Which of the table's cells each query visits to see ``seen`` rows."""
        at = self.places(queries, True)[table][:, None]
        low = cells * self.width
        away = (np.maximum(low - at, 0) + np.maximum(at - low - self.width, 0)) ** 2
        order = np.argsort(away.sum(axis=2), axis=1, kind="stable")
        before = np.cumsum(rows[order], axis=1) - rows[order]
        out = np.zeros(order.shape, bool)
        np.put_along_axis(out, order, before < seen, axis=1)
        return out


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 20, share: float = 0.4,
                    tables: int = 5, projections: int = 4, width: float = 2.0, seed: int = 11) -> DataFrame:
    """The ``k`` nearest vectors found for each query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``vectors`` has ``vec_id`` and ``embedding``; queries are the rows where ``is_query``, and
    every row but the query's own is a candidate.  A query sees ``share`` of the rows in
    each table, however many there are, and at least ``k``.  Ties go to the smaller id.  Vectors that are null, zero, of an uncommon length, or hold null or
    non-finite components take no part, nor do rows without an id.  Of equal vectors
    only the ``k + 1`` smallest ids can be among the nearest, so others are set aside
    before anything is compared, however many there are.
    """
    spark = vectors.sparkSession
    usable = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").alias("vector"),
                            F.coalesce(is_query, F.lit(False)).alias("asks")).filter(
        F.col("vec_id").isNotNull() & F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
        & F.exists("vector", lambda x: x != 0))
    sizes = (usable.groupBy(F.size("vector").alias("size")).agg(
        F.count("*").alias("n"), F.count_if("asks").alias("asking"),
        F.sqrt(F.max(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x))).alias("norm"))
        .orderBy(F.desc("n"), "size").limit(1).collect())
    schema = "query_id long, vec_id long, score double"
    if not sizes or not sizes[0]["asking"]:
        return spark.createDataFrame([], schema).select("query_id", F.lit(1).alias("rank"), "vec_id", "score")
    size, n, asking, norm = sizes[0]
    usable = usable.filter(F.size("vector") == size)
    hashing = (size, norm, tables, projections, width, seed)
    same = Window.partitionBy("vector").orderBy("vec_id")
    stored = usable.withColumn("copy", F.row_number().over(same)).filter(F.col("copy") <= k + 1)

    def place(batches):
        index = Tables(*hashing)
        for batch in batches:
            cells = index.cells(_matrix(batch.column("vector")))
            for table in range(tables):
                found, count = np.unique(cells[table], axis=0, return_counts=True)
                yield pa.record_batch({"table": pa.array(np.full(len(found), table, np.int32)),
                                       "cell": pa.array(found.tolist(), pa.list_(pa.int16())),
                                       "rows": pa.array(count, pa.int64())})

    # A few hundred cells for each table: their number depends on the projections, not on the rows.
    counted = (stored.select("vector").mapInArrow(place, "table int, cell array<smallint>, rows long")
               .groupBy("table", "cell").agg(F.sum("rows").alias("rows")).orderBy("table", "cell").collect())
    cells = [np.array([r["cell"] for r in counted if r["table"] == t], np.int16) for t in range(tables)]
    rows = [np.array([r["rows"] for r in counted if r["table"] == t], np.int64) for t in range(tables)]
    seen = max(k + 1, share * sum(rows[0].tolist()))
    shared = spark.sparkContext.broadcast((cells, rows))

    def search(both: pa.Table) -> pa.Table:
        asks = both["asks"].to_numpy()
        ids, matrix = both["vec_id"].to_numpy(), _matrix(both["vector"])
        query, known, q, x = ids[asks], ids[~asks], matrix[asks], matrix[~asks]
        none = pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()),
                         "score": pa.array([], pa.float64())})
        if not len(query) or not len(known):
            return none
        index, score = Tables(*hashing), np.full((len(q), len(x)), -np.inf)
        for table, (cells, rows) in enumerate(zip(*shared.value)):
            visits = index.visits(q, table, cells, rows, seen)
            name = {c.tobytes(): i for i, c in enumerate(cells)}
            mine = np.array([name[c.tobytes()] for c in index.cells(x)[table]])
            for cell in np.unique(mine):
                here, who = np.flatnonzero(mine == cell), np.flatnonzero(visits[:, cell])
                if len(who):
                    score[np.ix_(who, here)] = q[who] @ x[here].T
        score[query[:, None] == known] = -np.inf
        bound = np.partition(score, -k, axis=1)[:, -k] if len(x) > k else np.full(len(q), -np.inf)
        # A product of matrices rounds by position; equal vectors must tie, so the last word is a plain sum.
        a, b = np.nonzero((score >= bound[:, None] - 1e-9 * norm ** 2) & (score > -np.inf))
        exact = np.concatenate([(q[a[i:i + 65_536]] * x[b[i:i + 65_536]]).sum(axis=1)
                                for i in range(0, len(a), 65_536)] or [np.empty(0)])
        order = np.lexsort((known[b], -exact, a))
        a, b, exact = a[order], b[order], exact[order]
        first = np.searchsorted(a, a)
        best = np.arange(len(a)) - first < k
        return pa.table({"query_id": pa.array(query[a[best]]), "vec_id": pa.array(known[b[best]]),
                         "score": pa.array(exact[best])})

    shelves, groups = -(-n // VECTORS), -(-asking // QUERIES)
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    turn = F.xxhash64("vec_id")
    tasks = stored.select("vec_id", "vector", F.lit(False).alias("asks"), F.pmod(turn, F.lit(shelves)).cast("int")
                          .alias("shelf"), every(groups).alias("part")).unionByName(
        usable.filter("asks").select("vec_id", "vector", "asks", every(shelves).alias("shelf"),
                                     F.pmod(turn, F.lit(groups)).cast("int").alias("part")))
    found = tasks.groupBy("shelf", "part").applyInArrow(search, schema).distinct()
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k) \
                .select("query_id", "rank", "vec_id", "score")
