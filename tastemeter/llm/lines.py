"""Drop lines that many documents share, with an index of line hashes in sorted runs.

Documents come in batches.  Each batch counts its own lines and writes them as a new
run: a table in buckets of the line's hash, sorted within.  Lines that the older runs
already settle are left out by joining bucket with bucket, which moves only the batch.
When a level holds enough runs, they become one run of the next level, so a line is
looked up in few places however many batches have come.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemeter.llm.repeats import numbered
from tastemeter.llm.shared import checkpointed, shared_folder

#: Lines that a worker hands on at once.
BATCH = 100_000


class LineRuns:
    """Runs of line hashes in ``folder``, each also a table of the session's catalog, so that its buckets are known.

    A run holds, for each ``line`` (a hash), in how many ``documents`` it was found and
    the ``last`` of them by id.  From ``least`` documents on a line is common.
    """

    def __init__(self, spark: SparkSession, folder: str, least: int = 5, fanout: int = 4) -> None:
        self.spark, self.folder, self.least, self.fanout = spark, folder, least, fanout
        self.name = f"lines_{uuid.uuid4().hex}"
        self.levels: list[list[str]] = []
        self.written = 0

    def _write(self, run: DataFrame, level: int) -> None:
        table = f"{self.name}_{self.written}"
        buckets = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        run.write.bucketBy(buckets, "line").sortBy("line").option("path", f"{self.folder}/{table}").saveAsTable(table)
        self.written += 1
        while len(self.levels) <= level:
            self.levels.append([])
        self.levels[level].append(table)

    def _merged(self, tables: list[str]) -> DataFrame:
        # Read as plain files: Spark 4.1 groups a union of bucketed tables file by file and leaves equal keys apart.
        runs = self.spark.read.schema(self.spark.table(tables[0]).schema).parquet(*[f"{self.folder}/{t}" for t in tables])
        return runs.groupBy("line").agg(F.sum("documents").alias("documents"), F.max("last").alias("last"))

    def _forget(self, tables: list[str]) -> None:
        for table in tables:
            self.spark.sql(f"DROP TABLE {table}")

    def add(self, lines: DataFrame) -> None:
        """Add a batch: ``line`` and ``doc_id`` of documents that no earlier batch held.

        A line is counted once for each id.  Nothing is written for lines that a run knows to
        be common, with a last document that the batch doesn't surpass.
        """
        own = (lines.groupBy("line", "doc_id").agg(F.lit(1).alias("one")).groupBy("line")
               .agg(F.count("*").alias("documents"), F.max("doc_id").alias("last")))
        for table in (t for level in self.levels for t in level):
            known = self.spark.table(table).filter(F.col("documents") >= self.least).select(
                F.col("line").alias("known"), F.col("last").alias("known_last"))
            own = own.join(known, F.expr("line = known and (last <= known_last or last is null)"), "left_anti")
        self._write(own, 0)
        for level, tables in enumerate(self.levels):
            if len(tables) >= self.fanout:
                self._write(self._merged(tables), level + 1)
                self.levels[level] = []
                self._forget(tables)

    def common(self) -> DataFrame:
        """``line`` and ``last`` of all common lines."""
        tables = [t for level in self.levels for t in level]
        return self._merged(tables).filter(F.col("documents") >= self.least).select("line", "last")

    def close(self) -> None:
        """Take the runs out of the catalog; their files stay in the folder."""
        for tables in self.levels:
            self._forget(tables)


def line_hashes(documents: DataFrame, shortest: int = 40) -> DataFrame:
    """``number``, ``doc_id``, ``at`` (from 0) and ``line``, a hash of 128 bits, for each line that is long enough.

    Lines are equal if they differ only in ASCII case and in white space at their ends;
    ``shortest`` counts the characters between the ends.
    """
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> pa.RecordBatch:
            which = pa.array(owner, pa.int64())
            return pa.record_batch({"number": batch.column("number").take(which), "doc_id": batch.column("doc_id").take(which),
                                    "at": pa.array(at, pa.int32()), "line": pa.array(found, pa.binary())})

        for batch in batches:
            owner, at, found = [], [], []
            for row, text in enumerate(batch.column("text").cast(pa.large_binary())):
                for place, line in enumerate((text.as_py() or b"").split(b"\n")):
                    key = line.strip(b" \t\r\v\f").lower()
                    if len(key) >= shortest and (key.isascii() or len(key.decode()) >= shortest):
                        owner.append(row)
                        at.append(place)
                        found.append(hashlib.blake2b(key, digest_size=16).digest())
                if len(found) >= BATCH:
                    yield rows()
                    owner, at, found = [], [], []
            yield rows()

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("number", "doc_id", "text").mapInArrow(
        hashed, f"number long, doc_id {kind}, at int, line binary")


def drop_common_lines(documents: DataFrame, least: int = 5, shortest: int = 40, batches: int = 5) -> DataFrame:
    """Documents without the lines that ``least`` or more of them share; the last document keeps its own.

    ``documents`` has ``doc_id`` and ``text``; null and empty texts are one empty line.  Lines
    are compared as ``line_hashes`` says, and shorter ones stay.  Of the documents that hold a
    line, the one with the largest id keeps it, as often as it has it; rows that share an id
    count as one document and are treated alike.  A null id comes before all others.  The
    documents are indexed in ``batches`` steps.

    Returns ``doc_id``, ``n_lines``, ``n_dropped`` and ``kept`` (the other lines, joined by line breaks).
    """
    documents = numbered(documents.select("doc_id", "text"))
    lines = checkpointed(line_hashes(documents, shortest))
    runs = LineRuns(documents.sparkSession, shared_folder(documents.sparkSession), least)
    for step in range(batches):
        runs.add(lines.filter(F.pmod(F.xxhash64("doc_id"), F.lit(batches)) == step))
    common = checkpointed(runs.common())
    runs.close()
    places = (lines.join(common, "line").filter("doc_id < last or doc_id is null and last is not null")
              .groupBy("number").agg(F.collect_set("at").alias("drops")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total, dropped, kept = [], [], []
            for text, drops in zip(batch.column("text").cast(pa.large_binary()).to_pylist(), batch.column("drops").to_pylist()):
                text = text or b""
                total.append(text.count(b"\n") + 1)
                dropped.append(len(drops or ()))
                if drops:
                    gone = set(drops)
                    text = b"\n".join([x for i, x in enumerate(text.split(b"\n")) if i not in gone])
                kept.append(text)
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "n_lines": pa.array(total, pa.int64()),
                                   "n_dropped": pa.array(dropped, pa.int64()),
                                   "kept": pa.array(kept, pa.binary()).cast(pa.string())})

    kind = documents.schema["doc_id"].dataType.simpleString()
    return (documents.join(places, "number", "left").select("doc_id", "text", "drops")
            .mapInArrow(cut, f"doc_id {kind}, n_lines long, n_dropped long, kept string"))
