"""First rows, top-k rankings, exact sampling and the stratified train/test split.

Top-k results use ``orderBy().limit()``, which Spark runs as a per-task top-k
followed by a small merge (TakeOrderedAndProject), never a full sort.  Row
selection that must repeat for a seed orders rows by a salted 64-bit hash of
their id, which is stable under any partitioning.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tastemeter.functions import ratings as R
from tastemeter.functions import text as T
from tastemeter.session import materialize


def preview(df: DataFrame, n: int = 5, id_col: str = "id") -> DataFrame:
    """The ``n`` rows with the smallest id."""
    return df.orderBy(id_col).limit(n)


def invalid_rating_samples(df: DataFrame, n: int = 5, id_col: str = "row_no",
                           rating_col: str = "Rating", lo: float = 1.0,
                           hi: float = 5.0) -> DataFrame:
    """First ``n`` non-numeric and first ``n`` out-of-range ratings, by id."""
    value = R.strict_number(rating_col, df.schema[rating_col].dataType)
    base = df.select(F.col(id_col).alias(id_col), F.col(rating_col).cast("string").alias("value"),
                     value.alias("__v"))
    bad = (base.filter(F.col("__v").isNull()).orderBy(id_col).limit(n)
           .select(F.lit("non_numeric").alias("kind"), id_col, "value"))
    out_of_range = (base.filter((F.col("__v") < lo) | (F.col("__v") > hi)).orderBy(id_col).limit(n)
                    .select(F.lit("out_of_range").alias("kind"), id_col, "value"))
    return bad.unionByName(out_of_range)


def top_restaurants(df: DataFrame, k: int = 10, name_col: str = "Restaurant",
                    keep_null: bool = False, width: int = 25) -> DataFrame:
    """The ``k`` venues with most rows, ties by name in code-point order, with display names."""
    counts = df.groupBy(F.col(name_col).alias("restaurant_name")).agg(
        F.count("*").alias("review_count"))
    if not keep_null:
        counts = counts.filter(F.col("restaurant_name").isNotNull())
    top = counts.orderBy(F.desc("review_count"), F.asc_nulls_last("restaurant_name")).limit(k)
    w = Window.orderBy(F.desc("review_count"), F.asc_nulls_last("restaurant_name"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "restaurant_name",
                      T.shorten("restaurant_name", width, width - 3).alias("short_name"),
                      "review_count")


def top_restaurants_ignoring_case(df: DataFrame, k: int = 10,
                                  name_col: str = "restaurant_name",
                                  collation: str = "UNICODE_CI_AI_RTRIM") -> DataFrame:
    """The ``k`` largest venue groups, names equal ignoring case, accents and trailing spaces.

    Grouping uses a Unicode collation, so the comparison follows the Unicode
    collation algorithm rather than ad-hoc folding.  Null is one group.  Rows are
    first counted per exact spelling, so that only the spellings are collated.
    """
    spellings = df.groupBy(F.col(name_col).alias("name")).agg(F.count("*").alias("rows"))
    groups = spellings.groupBy(F.collate("name", collation).alias("__k")).agg(
        F.min("name").alias("restaurant_name"), F.sum("rows").alias("review_count"))
    order = [F.desc("review_count"), F.asc_nulls_last(F.lower("restaurant_name")),
             F.asc_nulls_last("restaurant_name")]
    top = groups.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "restaurant_name", "review_count")


def seeded_hash(seed: int, id_col: str = "id", salt: str = "") -> F.Column:
    """A 64-bit hash of the id, salted by the seed (and an optional purpose tag)."""
    return F.xxhash64(F.lit(f"{salt}{seed}"), F.col(id_col))


def sample_reviews(df: DataFrame, n: int = 5000, seed: int = 42, id_col: str = "id") -> DataFrame:
    """At most ``n`` rows, chosen without replacement, repeatably for a seed.

    Rows are ranked by a seeded hash of their id and the ``n`` lowest kept;
    when there are at most ``n`` rows all are kept.  Exactly ``n`` rows result,
    unlike ``DataFrame.sample``.
    """
    h = seeded_hash(seed, id_col, "sample:")
    return df.withColumn("__h", h).orderBy("__h", id_col).limit(n).drop("__h")


def _largest_remainder(counts: dict[str, int], total: int) -> dict[str, int]:
    """Shares of ``total`` in proportion to ``counts``, rounded by largest remainder."""
    n = sum(counts.values())
    exact = {k: total * c / n for k, c in counts.items()}
    quota = {k: math.floor(v) for k, v in exact.items()}
    left = total - sum(quota.values())
    by_remainder = sorted(counts, key=lambda k: (-(exact[k] - quota[k]), k))
    for k in by_remainder[:left]:
        quota[k] += 1
    return quota


def _nth_lowest(hashes: DataFrame, n: int, bits: int = 12, few: int = 10_000) -> int:
    """The ``n``-th lowest of the 63-bit hashes in column ``h``.

    One pass counts the rows of up to 2**bits equal ranges; the next looks only inside the
    range where the n-th lies, until a range is small enough to sort.
    """
    shift = 63
    while True:
        shift = max(shift - bits, 0)
        key = F.shiftright("h", shift)
        for value, size in hashes.groupBy(key.alias("range")).count().orderBy("range").collect():
            if n <= size:
                break
            n -= size
        if shift == 0:
            return value
        hashes = hashes.filter(key == value)
        if size <= few:
            return hashes.orderBy("h").limit(n).agg(F.max("h")).first()[0]


def stratified_split(df: DataFrame, test_size: float = 0.2, seed: int = 42,
                     label_col: str = "sentiment", id_col: str = "id") -> DataFrame:
    """Add ``split`` ('train' or 'test'): exactly ceil(test_size * n) test rows.

    Test rows are shared between labels by largest remainder.  When a label has
    a single row, or a side would get fewer rows than there are labels, labels
    are ignored.  Within a label the rows with the lowest seeded hashes are the
    test rows.  Ids are unique; rows that do share one stay on one side.

    Only labels and hashes are read to find the highest hash of each label's test
    rows.  The rows themselves are then marked by a comparison, without a shuffle.
    """
    h = F.shiftrightunsigned(seeded_hash(seed, id_col, "split:"), 1)
    hashes = materialize(df.select(F.col(label_col).alias("label"), h.alias("h")))
    counts = {r[0]: r[1] for r in hashes.groupBy("label").count().collect()}
    n = sum(counts.values())
    if n == 0:
        return df.withColumn("split", F.lit("test"))
    n_test = math.ceil(test_size * n)
    n_train = n - n_test
    if min(counts.values()) >= 2 and n_test >= len(counts) and n_train >= len(counts):
        is_test = F.lit(False)
        for label, quota in _largest_remainder(counts, n_test).items():
            if quota:
                cut = _nth_lowest(hashes.filter(F.col("label").eqNullSafe(F.lit(label))), quota)
                is_test |= F.col(label_col).eqNullSafe(F.lit(label)) & (h <= cut)
    else:
        is_test = h <= _nth_lowest(hashes, n_test)
    return df.withColumn("split", F.when(is_test, "test").otherwise("train"))
