"""Several rows about one thing, made one: repeated imports, repeated scoring runs, spellings of a venue."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tastemeter.functions.text import WHITESPACE

LABELS = ("Positive", "Negative")


def distinct_reviews(stored: DataFrame, id_col: str = "id") -> DataFrame:
    """One row per distinct review, the one with the smallest id, and how many ``copies`` there were.

    Reviews are the same when all other columns are equal: null equals null and NaN
    equals NaN, but neither equals the other or an empty text.
    """
    review = [c for c in stored.columns if c != id_col]
    kept = stored.groupBy(*review).agg(F.min(id_col).alias(id_col), F.count("*").alias("copies"))
    return kept.select(*stored.columns, "copies")


def resolve_sentiments(reviews: DataFrame, predictions: DataFrame) -> DataFrame:
    """One final sentiment for every review: its human label, or else the majority of its predictions.

    Only the exact words ``Positive`` and ``Negative`` count, as labels and as votes; repeated
    predictions vote each time.  ``source`` is ``human``, ``model``, ``conflict`` (as many votes
    for either, no final sentiment) or ``none``.  Votes are counted before they are joined.
    """
    votes = predictions.groupBy("id").agg(
        *[F.count_if(F.col("prediction") == label).alias(f"{label.lower()}_votes") for label in LABELS])
    joined = reviews.select("id", "sentiment").join(votes, "id", "left").fillna(0, ["positive_votes", "negative_votes"])
    human = F.coalesce(F.col("sentiment").isin(*LABELS), F.lit(False))
    lead = F.col("positive_votes") - F.col("negative_votes")
    return joined.select(
        "id",
        F.when(human, F.col("sentiment")).when(lead > 0, "Positive").when(lead < 0, "Negative").alias("final_sentiment"),
        F.when(human, "human").when(lead != 0, "model").when(F.col("positive_votes") > 0, "conflict")
        .otherwise("none").alias("source"),
        "positive_votes", "negative_votes")


def unify_names(df: DataFrame, name_col: str = "Restaurant", collation: str = "UNICODE_CI_AI") -> DataFrame:
    """Every spelling of a venue with the name that all of them should get, and the lines that use them.

    Spellings belong together when they differ only in case, accents and white space; blank ones
    do too.  The most frequent spelling names the venue, without white space at its ends; ties go
    to the first in code-point order.  Lines are counted before spellings are compared.
    """
    counts = df.filter(F.col(name_col).isNotNull()).groupBy(F.col(name_col).alias("Restaurant")).agg(
        F.count("*").alias("line_count"))
    trimmed = F.regexp_replace("Restaurant", rf"\A{WHITESPACE}+|{WHITESPACE}+\z", "")
    same = Window.partitionBy(F.collate(F.regexp_replace(trimmed, f"{WHITESPACE}+", " "), collation))
    best = same.orderBy(F.desc("line_count"), "Restaurant")
    return counts.select("Restaurant", F.first(trimmed).over(best).alias("venue"), "line_count",
                         F.sum("line_count").over(same).alias("venue_lines"))
