"""Column naming, rating parsing, text filtering and labelling of review rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemeter.functions import ratings as R
from tastemeter.functions import text as T

# Stored column name -> analysis column name.
ANALYSIS_NAMES = {"review_text": "Review", "rating": "Rating", "restaurant_name": "Restaurant"}

# Venue used when an input has no venue column at all.
UNKNOWN_RESTAURANT = "Unknown Restaurant"

REQUIRED_ANALYSIS_COLUMNS = ("Review", "Rating")


def _rename_exact(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Rename by exact, case-sensitive name, leaving a column alone when its target exists.

    Spark resolves names case-insensitively, so ``Rating`` and ``rating`` in one
    frame would be ambiguous; renaming goes by position instead.
    """
    names = list(df.columns)
    out = []
    for name in names:
        target = mapping.get(name)
        out.append(target if target is not None and target not in names else name)
    return df.toDF(*out)


def require_columns(df: DataFrame, required=REQUIRED_ANALYSIS_COLUMNS) -> None:
    """Fail with a ValueError naming every required column the frame lacks."""
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValueError(f"missing required columns: {', '.join(missing)}")


def normalize_columns(df: DataFrame) -> DataFrame:
    """Stored names to analysis names; add the default venue when no venue column exists."""
    out = _rename_exact(df, ANALYSIS_NAMES)
    require_columns(out)
    if "Restaurant" not in out.columns:
        out = out.withColumn("Restaurant", F.lit(UNKNOWN_RESTAURANT))
    return out


def to_storage_columns(df: DataFrame, keep=("row_no",)) -> DataFrame:
    """Analysis names to stored names, keep the stored columns, drop null text or rating."""
    require_columns(df)
    reverse = {v: k for k, v in ANALYSIS_NAMES.items()}
    out = _rename_exact(df, reverse)
    if "restaurant_name" not in out.columns:
        out = out.withColumn("restaurant_name", F.lit(UNKNOWN_RESTAURANT))
    cols = [c for c in keep if c in out.columns] + ["review_text", "rating", "restaurant_name"]
    return out.select(*cols).dropna(subset=["review_text", "rating"])


def clean_ratings(df: DataFrame, rating_col: str = "Rating", out_col: str = "rating",
                  lo: float = 1.0, hi: float = 5.0) -> DataFrame:
    """Lenient parse: drop null and anomaly ratings, keep the leading number if in [lo, hi].

    Column names resolve case-insensitively, so an ``out_col`` that differs
    from ``rating_col`` only in case replaces the raw column.
    """
    parsed = df.withColumn("__rating", R.lenient_rating(rating_col, lo, hi))
    return (parsed.filter(F.col("__rating").isNotNull())
            .withColumn(out_col, F.col("__rating")).drop("__rating"))


def coerce_ratings(df: DataFrame, rating_col: str = "Rating", out_col: str = "rating",
                   lo: float = 1.0, hi: float = 5.0) -> DataFrame:
    """Strict parse: the whole value must be a number in [lo, hi] (see ``clean_ratings``)."""
    dtype = df.schema[rating_col].dataType
    parsed = df.withColumn("__rating", R.strict_rating(rating_col, dtype, lo, hi))
    return (parsed.filter(F.col("__rating").isNotNull())
            .withColumn(out_col, F.col("__rating")).drop("__rating"))


def clean_text(df: DataFrame, text_col: str = "Review", min_length: int = 11) -> DataFrame:
    """Drop null, blank and short text (under ``min_length`` code points, untrimmed)."""
    return df.filter(T.usable_text(text_col, min_length))


def sentiment_of(rating) -> F.Column:
    """'Positive' above 3, 'Negative' below 3, null at exactly 3."""
    r = F.col(rating) if isinstance(rating, str) else rating
    return F.when(r > 3, F.lit("Positive")).when(r < 3, F.lit("Negative"))


def label_sentiment(df: DataFrame, rating_col: str = "rating", out_col: str = "sentiment",
                    neutral: float = 3.0) -> DataFrame:
    """Drop neutral ratings and label the rest Positive (above) or Negative (below)."""
    r = F.col(rating_col)
    return (df.filter(r != neutral)
            .withColumn(out_col, F.when(r > neutral, "Positive").otherwise("Negative")))


def pending_reviews(df: DataFrame, id_col: str = "id", text_col: str = "review_text",
                    label_col: str = "sentiment") -> DataFrame:
    """Rows still awaiting a label (null sentiment), as ``id, Review``."""
    return (df.filter(F.col(label_col).isNull())
            .select(F.col(id_col).alias("id"), F.col(text_col).alias("Review")))
