"""Term vocabularies and weights for the text classifiers.

The vocabulary is built from the data with one grouped count: each row's terms
are sorted once so that a term's first occurrence in a row can be flagged
without a second shuffle, giving both total occurrences and document frequency.
Only the capped vocabulary (at most ``max_features`` terms) reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tastemeter.functions import text as T


def term_stats(df: DataFrame, text_col: str = "cleaned_review", min_length: int = 2) -> DataFrame:
    """Per term: total occurrences (``count``) and rows containing it (``doc_freq``).

    Each row's terms are sorted once and zipped with the same list shifted by
    one; a term is a row's first occurrence when it differs from its
    predecessor.  That is O(k log k) per row and needs a single grouped count.
    A row without terms zips its empty list with the one-entry predecessor
    list; the padded entry has a null term and is dropped.
    """
    terms = F.array_sort(T.words(text_col, min_length))
    before = F.concat(F.array(F.lit(None).cast("string")),
                      F.slice(terms, 1, F.greatest(F.size(terms) - 1, F.lit(0))))
    pairs = (df.select(F.inline(F.arrays_zip(terms, before))).toDF("term", "prev")
             .filter(F.col("term").isNotNull()))
    first = F.col("prev").isNull() | (F.col("prev") != F.col("term"))
    return pairs.groupBy("term").agg(F.count("*").alias("count"),
                                     F.count_if(first).alias("doc_freq"))


def vocabulary(df: DataFrame, max_features: int = 9000, text_col: str = "cleaned_review",
               min_length: int = 2) -> DataFrame:
    """The ``max_features`` most frequent terms (ties by term), indexed alphabetically."""
    stats = term_stats(df, text_col, min_length)
    kept = stats.orderBy(F.desc("count"), F.asc("term")).limit(max_features)
    return kept.select("term", (F.row_number().over(Window.orderBy("term")) - 1)
                       .cast("int").alias("index"), "count", "doc_freq")


def idf_weights(df: DataFrame, max_features: int = 5000, text_col: str = "cleaned_review") -> DataFrame:
    """Smoothed inverse document frequency ln((1 + n) / (1 + df)) + 1 of each vocabulary term."""
    n = df.agg(F.count("*")).scalar()
    vocab = vocabulary(df, max_features, text_col)
    return vocab.select("term", "index", "doc_freq",
                        (F.log((1 + n) / (1 + F.col("doc_freq"))) + 1).alias("idf"))


def collect_terms(vocab: DataFrame) -> list[str]:
    """Vocabulary terms in index order (bounded by the vocabulary cap)."""
    return [r[0] for r in vocab.orderBy("index").select("term").collect()]
