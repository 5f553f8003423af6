"""Find labels that a model learned from all other rows contradicts.

Sentiment labels follow from stars, and some reviewers click the wrong ones.  A
classifier that has seen a row repeats its label, so each row is judged by the
Naive Bayes model of the remaining rows.  No model is fitted per row: the row's
own terms are subtracted from the totals of its class.  The vocabulary is small, so each
text is judged where it lies, and no table of terms is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemeter.functions import text as T
from tastemeter.session import materialize

LABELS = ("Negative", "Positive")


def content_key(columns: list[str]) -> Column:
    """One digest for rows that are equal in all ``columns``; null equals null alone."""
    return F.unhex(F.sha2(F.to_json(F.struct(*columns)), 256))


def _with_log_sums(texts: DataFrame, vocabulary: pa.Table, alpha: float) -> DataFrame:
    """Adds ``length``, the known words of each text, and for each label the sum of their log counts without the text."""
    terms = vocabulary["term"].combine_chunks()
    counts = {label: vocabulary[label].to_numpy() for label in LABELS}

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists, copies, size = batch["words"], batch["copies"].to_numpy(), max(len(terms), 1)
            found = pc.fill_null(pc.index_in(lists.flatten().cast(terms.type), value_set=terms), -1).to_numpy()
            row = np.repeat(np.arange(len(lists)), pc.fill_null(pc.list_value_length(lists), 0).to_numpy())
            place = np.sort((row * size + found)[found >= 0])
            start = np.flatnonzero(np.diff(place, prepend=-1))
            times = np.diff(start, append=len(place))
            row, term = np.divmod(place[start], size)
            sums = {"length": np.bincount(row, times, len(lists)).astype(np.int64)}
            for label in LABELS:
                own = pc.fill_null(pc.equal(batch["label"], label), False).to_numpy(zero_copy_only=False)[row]
                left = counts[label][term] - own * copies[row] * times
                sums[label] = np.bincount(row, times * np.log(left + alpha), len(lists)).astype(float)
            yield pa.RecordBatch.from_pydict({c: batch[c] for c in ("copy", "label", "copies")} | sums)

    columns = f"copy {texts.schema['copy'].dataType.simpleString()}, label string, copies long, length long, "
    return texts.select("copy", "label", "copies", T.words("cleaned", 2).alias("words")).mapInArrow(
        add, columns + ", ".join(f"{c} double" for c in LABELS))


def audit_labels(prepared: DataFrame, copy_col: str, max_features: int = 9000, alpha: float = 1.0) -> DataFrame:
    """The label of each row as all rows but itself and its copies predict it.

    ``prepared`` holds ``id, Rating, cleaned_review, sentiment`` and ``copy_col``, which
    is equal for copies of one row.  Returns ``id, Rating, sentiment, predicted, p_positive,
    conflict``.  Ties go to Negative.  If the other rows all have one label, it is certain;
    if there are no other rows, the last three columns are null.

    Copies are merged before their text is split, so a review that was exported a million
    times costs as much as any other.  The vocabulary, at most ``max_features`` terms, is broadcast.
    """
    texts = materialize(prepared.groupBy(F.col(copy_col).alias("copy")).agg(
        F.first("sentiment").alias("label"), F.first("cleaned_review").alias("cleaned"), F.count("*").alias("copies")))
    def of_class(label: str, amount: Column) -> Column:
        return F.when(F.col("label") == label, amount).otherwise(0)

    vocabulary = materialize(
        texts.select("label", "copies", F.explode(T.words("cleaned", 2)).alias("term"))
        .groupBy("term").agg(*[F.sum(of_class(c, F.col("copies"))).alias(c) for c in LABELS])
        .orderBy(F.desc(F.col(LABELS[0]) + F.col(LABELS[1])), "term").limit(max_features))
    size, *words = vocabulary.agg(F.count("*"), *[F.coalesce(F.sum(c), F.lit(0)) for c in LABELS]).first()
    rows = texts.agg(*[F.coalesce(F.sum(of_class(c, F.col("copies"))), F.lit(0)) for c in LABELS]).first()

    length = F.col("length")
    others = [F.lit(n) - of_class(c, F.col("copies")) for c, n in zip(LABELS, rows)]
    negative, positive = [
        F.log(left) + F.when(length > 0, F.col(c) - length * F.log(
            F.lit(n) - of_class(c, F.col("copies") * length) + alpha * size)).otherwise(0.0)
        for c, n, left in zip(LABELS, words, others)]
    judged = _with_log_sums(texts, vocabulary.toArrow(), alpha).select(
        "copy",
        F.when((others[0] == 0) & (others[1] == 0), None).when(others[0] == 0, LABELS[1]).when(others[1] == 0, LABELS[0])
        .when(positive > negative, LABELS[1]).otherwise(LABELS[0]).alias("predicted"),
        F.when((others[0] == 0) & (others[1] == 0), None).when(others[0] == 0, 1.0).when(others[1] == 0, 0.0)
        .otherwise(1 / (1 + F.exp(negative - positive))).alias("p_positive"))
    return (prepared.select("id", "Rating", "sentiment", F.col(copy_col).alias("copy")).join(judged, "copy")
            .select("id", "Rating", "sentiment", "predicted", "p_positive",
                    (F.col("predicted") != F.col("sentiment")).alias("conflict")))
