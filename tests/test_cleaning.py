"""Rating parses, text filters and labels on hand-made rows (including odd ones)."""

import pytest
from pyspark.sql import functions as F

from tastemeter.operators import cleaning as C
from tastemeter.operators.consolidation import unify_names
from tastemeter.operators.insights import least_squares
from tastemeter.plans import jobs as J

# raw rating -> (lenient, strict), None when the line is dropped
RATINGS = {
    "5": (5.0, 5.0), "3.5": (3.5, 3.5), "3": (3.0, 3.0), "2.5": (2.5, 2.5),
    "4 stars": (4.0, None), "4/5": (4.0, None), "4,5": (4.0, None), "3,5": (3.0, None),
    "4d": (4.0, None), "-2": (2.0, None), ".5": (5.0, None), " 4 ": (4.0, 4.0),
    "4.0": (4.0, 4.0), "0": (None, None), "10": (None, None), "Like": (None, None),
    "Dislike": (None, None), "5 reviews": (None, None), "4 bananas": (None, None),
    "five": (None, None), "NaN": (None, None), "": (None, None), None: (None, None),
    "　4\t": (4.0, 4.0),
}


def _ratings_df(spark):
    rows = [(i, raw) for i, raw in enumerate(RATINGS)]
    return spark.createDataFrame(rows, "id bigint, Rating string")


def test_lenient_ratings(spark):
    got = {r.Rating: r.parsed for r in C.clean_ratings(_ratings_df(spark), "Rating", "parsed")
           .collect()}
    want = {raw: v[0] for raw, v in RATINGS.items() if v[0] is not None}
    assert got == want


def test_strict_ratings(spark):
    got = {r.Rating: r.parsed for r in C.coerce_ratings(_ratings_df(spark), "Rating", "parsed")
           .collect()}
    want = {raw: v[1] for raw, v in RATINGS.items() if v[1] is not None}
    assert got == want


def test_strict_ratings_on_numbers(spark):
    df = spark.createDataFrame([(1, 4.0), (2, float("nan")), (3, 0.0), (4, 10.0), (5, None),
                                (6, 1.0), (7, 5.0)], "id bigint, Rating double")
    assert sorted(r.id for r in C.coerce_ratings(df, "Rating", "r").collect()) == [1, 6, 7]


TEXTS = {
    None: False, "ten chars.": False, "ok         ": True, "      \t\t\t\t\t\t": False,
    "12345 !!! 678": True, "　　　　　　　　　　　　": False,
    "\n\n\n\n\n\n\nabc\n": True, "  short text here": True, "": False,
}


def test_clean_text(spark):
    rows = [(i, t) for i, t in enumerate(TEXTS)]
    df = spark.createDataFrame(rows, "id bigint, Review string")
    kept = {r.Review for r in C.clean_text(df).collect()}
    assert kept == {t for t, ok in TEXTS.items() if ok}


def test_clean_text_keeps_text_unchanged(spark):
    df = spark.createDataFrame([(1, "  padded review text  ")], "id bigint, Review string")
    assert C.clean_text(df).first().Review == "  padded review text  "


def test_label_sentiment(spark):
    df = spark.createDataFrame([(1, 5.0), (2, 3.5), (3, 3.0), (4, 2.5), (5, 1.0)],
                               "id bigint, rating double")
    got = {r.id: r.sentiment for r in C.label_sentiment(df).collect()}
    assert got == {1: "Positive", 2: "Positive", 4: "Negative", 5: "Negative"}


def test_normalize_columns_renames_and_defaults(spark):
    df = spark.createDataFrame([(1, "text", 4.0)], "id bigint, review_text string, rating double")
    out = C.normalize_columns(df)
    assert out.columns == ["id", "Review", "Rating", "Restaurant"]
    assert out.first().Restaurant == C.UNKNOWN_RESTAURANT


def test_normalize_columns_keeps_existing_target(spark):
    df = spark.createDataFrame([(1, "a", "b", 4.0, "v")],
                               "id bigint, Review string, review_text string, rating double, "
                               "restaurant_name string")
    out = C.normalize_columns(df)
    assert out.columns == ["id", "Review", "review_text", "Rating", "Restaurant"]


def test_missing_required_columns_are_named(spark):
    df = spark.createDataFrame([(1, "x")], "id bigint, other string")
    with pytest.raises(ValueError, match="Review, Rating"):
        C.normalize_columns(df)


def test_to_storage_columns_default_venue(spark):
    df = spark.createDataFrame([(1, "text here", "4"), (2, None, "4"), (3, "t", None)],
                               "row_no bigint, Review string, Rating string")
    out = C.to_storage_columns(df)
    assert out.columns == ["row_no", "review_text", "rating", "restaurant_name"]
    assert [r.row_no for r in out.collect()] == [1]
    assert out.first().restaurant_name == C.UNKNOWN_RESTAURANT


def test_pending_reviews(spark):
    df = spark.createDataFrame([(1, "a", None), (2, "b", ""), (3, None, None), (4, "d", "Neutral")],
                               "id bigint, review_text string, sentiment string")
    assert sorted(r.id for r in C.pending_reviews(df).collect()) == [1, 3]


def test_cleaning_is_idempotent(spark):
    df = _ratings_df(spark).withColumn("Review", F.lit("long enough review text"))
    once = J.usable_feed(df.withColumn("row_no", F.col("id")))
    twice = J.usable_feed(once.drop("Rating").withColumn("Rating", F.col("rating_value").cast("string"))
                          .drop("rating_value"))
    assert once.count() == twice.count()


def test_least_squares_leaves_open_what_the_rows_do_not_settle():
    # The second mark never shows and the last two always show together.
    rows = [((0, 0, 0, 0), 4, 20.0), ((1, 0, 0, 0), 2, 6.0), ((0, 0, 1, 1), 1, 1.0)]
    assert least_squares(rows) == [-2.0, None, None, None]
    assert least_squares([]) == []


def test_venue_spellings_with_white_space_and_accents(spark):
    names = ["Caf\u00e9  Uno", "cafe uno ", "cafe uno ", "\u3000CAFE\tUNO", "", " \t", "Cafe Due", None]
    rows = spark.createDataFrame([(n,) for n in names], "Restaurant string")
    got = {r.Restaurant: (r.venue, r.venue_lines) for r in unify_names(rows).collect()}
    assert got == {"Caf\u00e9  Uno": ("cafe uno", 4), "cafe uno ": ("cafe uno", 4), "\u3000CAFE\tUNO": ("cafe uno", 4),
                   "": ("", 2), " \t": ("", 2), "Cafe Due": ("Cafe Due", 1)}
