"""Corpus operators applied to a folder of tables.

Each function takes a session and the folder that holds ``documents`` and, where
named, ``labels``, ``benchmark`` or ``embeddings``, and reads them whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemeter.llm import (benchmarks, language, licenses, lines, mixing, nearest, passages, secrets, similar,
                            substrings, toxicity, whitening)
from tastemeter.llm.shared import checkpointed


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix takes whose sources weigh 5, 2, 1 in turn."""
    return mixing.mix_sources(_table(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of each document: counts by kind, their places, and a digest of the base kinds."""
    documents = _table(spark, folder, "documents")
    found = secrets.findings(documents, checkpointed(secrets.scan_unseen(documents)))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")

    def count(kind):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("secrets", lambda s: s["kind"].isin(*secrets.BASE_KINDS))
    return found.select("doc_id", *map(count, secrets.BASE_KINDS),
                        F.sha2(listed(base), 256).alias("base_sha256"),
                        listed(F.col("secrets")).alias("spans"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that each document names or grants, with the sentences that show it."""
    return licenses.find_licenses(_table(spark, folder, "documents"))


def document_language(spark: SparkSession, folder: str) -> DataFrame:
    """Language of each document, learned from the two thirds that are not held out."""
    documents = _table(spark, folder, "documents")
    samples = language.learn(documents.filter(~language.held_out()))
    return language.identify_language(documents, samples).select(
        "doc_id", language.held_out().alias("held_out"), "lang_pred", "score")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Expected severity of each document, on the labels' grades: 0 harmless, 1 toxic."""
    documents, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    graded = labels.select("doc_id", F.col("toxic").alias("grade"))
    return toxicity.predict_severity(documents, toxicity.learn(documents, graded))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in documents: one row for each document and item."""
    found = benchmarks.find_items(_table(spark, folder, "documents").select("doc_id", "text"),
                                  _table(spark, folder, "benchmark"))
    return found.select("doc_id", F.explode("matches").alias("match")).select("doc_id", "match.*")


def documents_without_shared_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words each document loses to passages of 50 words that earlier documents have."""
    return passages.drop_shared_passages(_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def documents_without_repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes each document loses to strings of 100 bytes that occur earlier in the corpus."""
    return substrings.drop_repeated_bytes(_table(spark, folder, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def similarity_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Class and number of links of each document, at a shingle similarity of 0.8 or more."""
    found = similar.similar_documents(_table(spark, folder, "documents"))
    names = found.filter("number = class_number").select(
        "class_number", F.col("doc_id").alias("class_id")).distinct()
    return found.join(names, "class_number").select("doc_id", "class_id", "links")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector, by inner product."""
    return nearest.nearest_vectors(_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def documents_without_common_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines each document loses because five or more documents share them and a later one keeps them."""
    return lines.drop_common_lines(_table(spark, folder, "documents")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The eight leading components of every vector, each with variance one."""
    return whitening.whiten(_table(spark, folder, "embeddings"))
