"""Prepare a corpus of documents for training, one written stage after another.

Texts whose language cannot be told go; of similar documents one stays; documents
with benchmark items go; secrets are cut out of the texts; and the sources that
remain are mixed to their target weights.  Each stage reads what the one before
has written.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tastemeter.llm import benchmarks, language, mixing, secrets, similar
from tastemeter.llm.repeats import numbered
from tastemeter.llm.shared import WORD, checkpointed, shared_folder

_CORE = ("doc_id", "text", "source")


def _packed(documents: DataFrame) -> DataFrame:
    """Keep columns that the operators do not read in one struct, safe from their names."""
    rest = [F.col(f"`{c}`") for c in documents.columns if c not in _CORE]
    return documents.select(*_CORE, F.struct(*rest, F.lit(0).alias("_")).alias("rest"))


def _unpacked(packed: DataFrame, documents: DataFrame) -> DataFrame:
    return packed.select(*[F.col(c) if c in _CORE else F.col(f"rest.`{c}`").alias(c) for c in documents.columns])


def known_language(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Documents in one of the languages that the labelled ones show; texts without letters go.

    Where no document is labelled, there is nothing to tell languages by, and all texts with letters stay.
    """
    samples = language.learn(documents)
    if not samples:
        return documents.filter(F.col("text").rlike(r"\p{L}"))
    found = language.identify_language(_packed(documents), samples, keys=(*_CORE, "rest"))
    return _unpacked(found.filter(F.col("lang_pred") != language.UNKNOWN), documents)


def one_of_similar(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each similarity class; equal rows become one."""
    packed = _packed(documents)
    first = similar.similar_documents(packed).filter("number = class_number").select("number").distinct()
    again = F.row_number().over(Window.partitionBy("number").orderBy("number"))
    kept = numbered(packed).join(first, "number").withColumn("again", again).filter("again = 1")
    return _unpacked(kept, documents)


def without_benchmarks(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no item of the ``benchmark`` table; items under five words occur by chance and don't count."""
    found = benchmarks.find_items(_packed(documents), spark.read.parquet(f"{folder}/benchmark.parquet"),
                                  shortest=benchmarks.SHINGLE)
    return _unpacked(found.filter(F.size("matches") == 0), documents)


def without_secrets(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """All documents, with secrets cut out of their texts; ``n_chars`` follows where it is kept."""
    packed = _packed(documents)
    ledger = checkpointed(secrets.scan_unseen(packed))
    found = secrets.findings(packed, ledger, keys=(*_CORE, "rest"))
    clean = _unpacked(found.withColumn("text", secrets.redacted(F.col("text"), F.col("secrets"))), documents)
    if "n_chars" in documents.columns:
        clean = clean.withColumn("n_chars", F.length("text").cast(documents.schema["n_chars"].dataType))
    return clean


def mixed_sources(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Documents that the mix takes, with ``copies``: how often each is to be read."""
    packed = numbered(_packed(documents))
    taken = mixing.mix_sources(packed, keys=("number",)).groupBy("number").agg(F.max("copies").alias("copies_"))
    mix = packed.join(taken.filter("copies_ > 0"), "number")
    kept = [c for c in documents.columns if c != "copies"]
    return mix.select(*[F.col(c) if c in _CORE else F.col(f"rest.`{c}`").alias(c) for c in kept],
                      F.col("copies_").alias("copies"))


STAGES = [
    ("language", known_language),
    ("similar documents", one_of_similar),
    ("benchmark leaks", without_benchmarks),
    ("secrets", without_secrets),
    ("source mix", mixed_sources),
]


def _results(spark: SparkSession, folder: str) -> Iterator[DataFrame]:
    """The ``documents`` of a folder, then what each stage leaves of them.

    All but the last are read from Parquet files, which go to a new folder under the
    session's checkpoint folder.
    """
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    written = f"{shared_folder(spark)}/corpus-{uuid.uuid4()}"
    yield documents
    for number, (_, stage) in enumerate(STAGES[:-1]):
        stage(spark, documents, folder).write.parquet(f"{written}/{number}")
        documents = spark.read.parquet(f"{written}/{number}")
        yield documents
    yield STAGES[-1][1](spark, documents, folder)


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder."""
    return list(_results(spark, folder))[-1]


def report(spark: SparkSession, folder: str) -> DataFrame:
    """Documents and words that go into each stage and come out of it, by source and labelled language.

    Columns: ``step`` (from 1), ``stage``, ``source``, ``lang``, ``documents_in``, ``documents_out``,
    ``words_in`` and ``words_out``.  Words that the mix repeats count each time.
    """
    counts = []
    for step, documents in enumerate(_results(spark, folder)):
        copies = F.col("copies") if step == len(STAGES) else F.lit(1)
        words = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long") * copies
        counts.append(documents.groupBy("source", "lang").agg(
            F.lit(step).alias("step"), F.count("*").alias("documents"), F.sum(words).alias("words")))
    # What one stage leaves is what the next one gets.
    none = F.lit(0).cast("long")
    names = ("documents_in", "documents_out", "words_in", "words_out")

    def side(step, *values):
        return F.struct(step.alias("step"), *[value.alias(name) for name, value in zip(names, values)])

    n, words = F.col("documents"), F.col("words")
    both = reduce(DataFrame.unionByName, counts).select("source", "lang", F.explode(F.array(
        side(F.col("step") + 1, n, none, words, none), side(F.col("step"), none, n, none, words))).alias("side"))
    stages = F.array(*[F.lit(name) for name, _ in STAGES])
    return (both.select("source", "lang", "side.*").filter(F.col("step").between(1, len(STAGES)))
            .groupBy("step", F.element_at(stages, F.col("step")).alias("stage"), "source", "lang")
            .agg(*[F.sum(name).alias(name) for name in names]))
