"""Profiles of review inputs: validity, column nulls, distributions and length shapes.

Every profile is one aggregation with partial (map-side) combining, so each
task sends a handful of rows to the final stage whatever the input size.
Totals, minima and maxima that a result needs come from its small grouped counts,
so the input is read once.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tastemeter.functions import ratings as R
from tastemeter.functions import text as T
from tastemeter.operators.cleaning import require_columns


def percent(count, total) -> F.Column:
    """100 * count / total rounded to 1 decimal, half away from zero.

    Computed as floor((2000 c + t) / 2t) / 10 on integers, so no binary
    fraction can tip a value that sits exactly on a half.
    """
    c = F.col(count) if isinstance(count, str) else count
    return F.floor((c * 2000 + total) / (total * 2)) / 10.0


def validate_reviews(df: DataFrame, rating_col: str = "Rating", lo: float = 1.0,
                     hi: float = 5.0) -> DataFrame:
    """Count numeric, non-numeric and out-of-range ratings; valid when no faults."""
    require_columns(df)
    value = R.strict_number(rating_col, df.schema[rating_col].dataType)
    numeric = value.isNotNull()
    out = df.agg(
        F.count_if(numeric).alias("numeric_count"),
        F.count_if(~numeric).alias("non_numeric_count"),
        F.count_if(numeric & ((value < lo) | (value > hi))).alias("out_of_range_count"))
    return out.withColumn(
        "is_valid", (F.col("non_numeric_count") == 0) & (F.col("out_of_range_count") == 0))


def distinct_ratings(df: DataFrame, rating_col: str = "Rating") -> DataFrame:
    """Distinct raw rating values, compared exactly; null once if present."""
    return df.select(rating_col).distinct()


# Rules of the cleaning funnel, in the order a line is tested against them.
FUNNEL_RULES = ("null_rating", "like", "review", "nan", "no_number", "out_of_range",
                "bad_text", "neutral")


def first_failed_rule(rating_col: str = "Rating", text_col: str = "Review",
                      lo: float = 1.0, hi: float = 5.0, neutral: float = 3.0) -> F.Column:
    """Step (1..8) of the first cleaning rule a line fails, or 0 when it passes all."""
    raw = F.col(rating_col)
    low = F.lower(raw)
    num = R.leading_number(raw)
    return (F.when(raw.isNull(), 1)
            .when(low.contains("like"), 2)
            .when(low.contains("review"), 3)
            .when(low.contains("nan"), 4)
            .when(num.isNull(), 5)
            .when(~num.between(lo, hi), 6)
            .when(~T.usable_text(text_col), 7)
            .when(num == neutral, 8)
            .otherwise(0))


def funnel_from_step(df: DataFrame, step_col: str = "step") -> DataFrame:
    """Turn a column of first-failed steps into the eight-row funnel."""
    counts = df.agg(F.count("*").alias("total"),
                    *[F.count_if(F.col(step_col) == i).alias(f"s{i}")
                      for i in range(1, len(FUNNEL_RULES) + 1)])
    return funnel_from_counts(counts)


def funnel_from_counts(counts: DataFrame) -> DataFrame:
    """Eight funnel rows from a one-row frame of ``total`` and ``s1``..``s8``."""
    n = len(FUNNEL_RULES)
    removed_so_far = [" + ".join(f"s{j}" for j in range(1, i + 1)) for i in range(1, n + 1)]
    stack = ", ".join(f"{i}, '{rule}', s{i}, total - ({removed_so_far[i - 1]})"
                      for i, rule in enumerate(FUNNEL_RULES, start=1))
    return counts.selectExpr(f"stack({n}, {stack}) AS (step, rule, removed, remaining)").select(
        F.col("step").cast("int"), "rule", F.col("removed").cast("bigint"),
        F.col("remaining").cast("bigint"))


def cleaning_funnel(df: DataFrame, rating_col: str = "Rating", text_col: str = "Review") -> DataFrame:
    """Rows lost at each cleaning rule, in order, with the rows remaining after it."""
    return funnel_from_step(df.select(first_failed_rule(rating_col, text_col).alias("step")))


def describe_numeric(df: DataFrame, columns=("Rating", "Pictures")) -> DataFrame:
    """Count, mean, sample deviation, extremes and interpolated quartiles per column.

    Quartiles use Spark's exact ``percentile``, which keeps a count per distinct
    value; ratings and picture counts have few distinct values.
    """
    stats = []
    for c in columns:
        v = F.col(c).cast("double")
        q = F.percentile(v, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
        stats.append(F.struct(
            F.lit(c).alias("column"), F.count(v).alias("count"), F.avg(v).alias("mean"),
            F.stddev_samp(v).alias("std"), F.min(v).alias("min"), q[0].alias("p25"),
            q[1].alias("p50"), q[2].alias("p75"), F.max(v).alias("max")))
    return df.agg(F.array(*stats).alias("stats")).select(F.inline("stats"))


def column_profile(df: DataFrame, missing_only: bool = False) -> DataFrame:
    """Type, non-null and null count of every column, from one aggregation."""
    aggs = [F.count("*").alias("__rows")] + [
        F.count(F.col(f"`{c}`")).alias(f"__nn{i}") for i, c in enumerate(df.columns)]
    counts = df.agg(*aggs)
    entries = ", ".join(
        f"struct('{f.name}' AS column, '{f.dataType.simpleString()}' AS dtype, "
        f"__nn{i} AS non_null, __rows - __nn{i} AS nulls)"
        for i, f in enumerate(df.schema.fields))
    out = counts.selectExpr(f"inline(array({entries}))")
    if missing_only:
        return out.filter(F.col("nulls") > 0).select("column", "nulls")
    return out


def rating_distribution(df: DataFrame, rating_col: str = "rating") -> DataFrame:
    """Rows per rating value with its share of all rows (1 decimal)."""
    counts = df.groupBy(F.col(rating_col).alias("rating")).agg(F.count("*").alias("count"))
    total = F.sum("count").over(Window.partitionBy())
    return counts.select("rating", "count", percent("count", total).alias("percentage"))


def stored_rating_distribution(df: DataFrame, rating_col: str = "rating") -> DataFrame:
    """Rating distribution of a stored table, NaN treated as null."""
    r = F.col(rating_col).cast("double")
    return rating_distribution(df.select(F.when(~F.isnan(r), r).alias("rating")))


def class_balance(df: DataFrame, label_col: str = "sentiment") -> DataFrame:
    """Rows per label, both labels always present."""
    counts = df.agg(F.count_if(F.col(label_col) == "Positive").alias("p"),
                    F.count_if(F.col(label_col) == "Negative").alias("n"))
    return counts.selectExpr("stack(2, 'Positive', p, 'Negative', n) AS (sentiment, count)")


def length_histogram(lengths: DataFrame, length_col: str = "review_length",
                     bins: int = 50) -> DataFrame:
    """Equal-width histogram from min to max; last bin closed; empty bins kept.

    Bin numbers come from exact integer arithmetic on the lengths, so no value
    lands in the wrong bin through rounding.  When min equals max the range is
    widened by 0.5 each way, which puts every value in the middle bin.
    """
    by_length = (lengths.groupBy(F.col(length_col).cast("bigint").alias("len"))
                 .agg(F.count("*").alias("cnt")).filter("len IS NOT NULL"))
    everything = Window.partitionBy()
    ranged = by_length.select("len", "cnt", F.min("len").over(everything).alias("mn"),
                              F.max("len").over(everything).alias("mx"))
    span = F.col("mx") - F.col("mn")
    bin_no = F.when(span == 0, F.lit(bins // 2 + 1)).otherwise(
        F.least(F.floor((F.col("len") - F.col("mn")) * bins / span) + 1, F.lit(bins)))
    counts = ranged.agg(F.min("mn").alias("mn"), F.max("mx").alias("mx"), *[
        F.coalesce(F.sum(F.when(bin_no == i, F.col("cnt"))), F.lit(0)).alias(f"b{i}")
        for i in range(1, bins + 1)])
    lo = F.when(span == 0, F.col("mn") - 0.5).otherwise(F.col("mn").cast("double"))
    width = F.when(span == 0, F.lit(1.0)).otherwise(span.cast("double")) / bins
    return (counts.select(lo.alias("lo"), width.alias("width"), F.posexplode(
                F.array(*[f"b{i}" for i in range(1, bins + 1)])).alias("i", "count"))
            .select((F.col("i") + 1).alias("bin"), (F.col("lo") + F.col("i") * F.col("width")).alias("lo"),
                    (F.col("lo") + (F.col("i") + 1) * F.col("width")).alias("hi"), "count"))


def length_density(lengths: DataFrame, length_col: str = "review_length", points: int = 200,
                   bins: int = 50) -> DataFrame:
    """Gaussian kernel density of lengths on an even grid, scaled to histogram counts.

    Bandwidth h = s * n^(-1/5) (Scott's rule).  Lengths are first reduced to
    (length, multiplicity) pairs; each distinct length then contributes to all
    grid points through a generator, and a grouped sum adds the contributions.
    The work grows with distinct lengths times grid points, not with rows.
    """
    by_length = (lengths.groupBy(F.col(length_col).cast("double").alias("len"))
                 .agg(F.count("*").alias("mult")).filter("len IS NOT NULL"))
    everything = Window.partitionBy()
    total = F.sum("mult").over(everything)
    measured = by_length.select(
        "len", "mult", total.alias("n"), F.min("len").over(everything).alias("mn"),
        F.max("len").over(everything).alias("mx"),
        (F.sum(F.col("mult") * F.col("len")).over(everything) / total).alias("mean"))
    squares = F.sum(F.col("mult") * F.pow(F.col("len") - F.col("mean"), 2)).over(everything)
    # One row, or equal lengths, have no deviation and so no density.
    spread = measured.withColumn("s", F.sqrt(squares / F.nullif(F.col("n") - 1, F.lit(0)))).filter("s > 0")
    grid = spread.withColumn("j", F.explode(F.sequence(F.lit(0), F.lit(points - 1))))
    h = F.col("s") * F.pow("n", F.lit(-0.2))
    x = F.col("mn") + F.col("j") * (F.col("mx") - F.col("mn")) / (points - 1)
    kernel = F.col("mult") * F.exp(-F.pow(x - F.col("len"), 2) / (2 * h * h))
    density = F.sum(kernel / (F.col("n") * h * math.sqrt(2 * math.pi)))
    return grid.groupBy(x.alias("x")).agg(
        density.alias("density"),
        (density * F.first(F.col("n") * (F.col("mx") - F.col("mn")) / bins)).alias("scaled_count"))


# Quantile levels reported for review lengths.
LENGTH_QUANTILES = (0.1, 0.2, 0.25, 0.3, 0.4, 0.5, 0.6, 0.7, 0.75, 0.8, 0.9)


def approx_quantiles(df: DataFrame, col: str, levels=LENGTH_QUANTILES,
                     accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles from mergeable sketches: rank error at most n / accuracy."""
    qs = F.array(*[F.lit(q) for q in levels])
    est = df.agg(F.percentile_approx(F.col(col), qs, accuracy).alias("v"))
    return est.select(F.inline(F.arrays_zip(qs.alias("q"), F.col("v").alias("length")))).select(
        "q", F.col("length").cast("bigint"))


def approx_distinct_per_group(df: DataFrame, group_col: str, value_col: str,
                              rsd: float = 0.01, out_col: str = "distinct_values") -> DataFrame:
    """HyperLogLog++ estimate of distinct non-null values per group."""
    return df.groupBy(group_col).agg(
        F.approx_count_distinct(value_col, rsd).cast("bigint").alias(out_col))


def table_row_counts(spark, tables) -> DataFrame:
    """Row count of each named table that exists; absent tables give no row.

    ``tables`` maps a table name to a catalog table name or a Parquet path.
    """
    from tastemeter.sources.tables import read_if_exists

    parts = []
    for name, location in tables.items():
        df = read_if_exists(spark, location)
        if df is not None:
            parts.append(df.agg(F.lit(name).alias("table_name"), F.count("*").alias("row_count")))
    if not parts:
        return spark.createDataFrame([], "table_name string, row_count bigint")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
