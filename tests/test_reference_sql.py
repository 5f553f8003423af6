"""Spark queries against independent DuckDB SQL over the same tables."""

import os

import pytest

from tastemeter.plans import queries as Q
from tastemeter.plans import reference_sql as R
from tests.conftest import assert_same_rows, data_root, duck

CASES = [
    (Q.clean_ratings, R.CLEAN_RATINGS),
    (Q.coerce_ratings, R.COERCE_RATINGS),
    (Q.clean_text, R.CLEAN_TEXT),
    (Q.label_sentiment, R.LABEL_SENTIMENT),
    (Q.class_balance, R.CLASS_BALANCE),
    (Q.cleaning_funnel, R.CLEANING_FUNNEL),
    (Q.validate_reviews, R.VALIDATE_REVIEWS),
    (Q.distinct_ratings, R.DISTINCT_RATINGS),
    (Q.describe_numeric, R.DESCRIBE_NUMERIC),
    (Q.column_profile, R.COLUMN_PROFILE),
    (Q.missing_value_profile, R.MISSING_VALUE_PROFILE),
    (Q.rating_distribution, R.RATING_DISTRIBUTION),
    (Q.stored_rating_distribution, R.STORED_RATING_DISTRIBUTION),
    (Q.review_length, R.REVIEW_LENGTH),
    (Q.length_histogram, R.LENGTH_HISTOGRAM),
    (Q.length_density, R.LENGTH_DENSITY),
    (Q.shorten_names, R.SHORTEN_NAMES),
    (Q.top_restaurants, R.TOP_RESTAURANTS),
    (Q.top_restaurants_stored, R.TOP_RESTAURANTS_STORED),
    (Q.preview_reviews, R.PREVIEW_REVIEWS),
    (Q.invalid_rating_samples, R.INVALID_RATING_SAMPLES),
    (Q.normalize_columns, R.NORMALIZE_COLUMNS),
    (Q.to_storage_columns, R.TO_STORAGE_COLUMNS),
    (Q.pending_reviews, R.PENDING_REVIEWS),
    (Q.read_reviews_query, R.READ_REVIEWS_QUERY),
    (Q.restaurant_sentiment_summary, R.RESTAURANT_SENTIMENT_SUMMARY),
    (Q.table_row_counts, R.TABLE_ROW_COUNTS),
    (Q.tokenize_reviews, R.TOKENIZE_REVIEWS),
    (Q.remove_stopwords, R.REMOVE_STOPWORDS),
    (Q.resolve_review_sentiment, R.RESOLVE_REVIEW_SENTIMENT),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_sql(spark, sf001, query, sql):
    assert_same_rows(query(spark, sf001), duck(sf001), sql)


@pytest.fixture(scope="module")
def odd():
    """The odd tables (nulls, repeated rows and keys), beside or inside the scale folders."""
    for folder in (os.path.join(os.path.dirname(data_root().rstrip("/")), "odd"),
                   os.path.join(data_root(), "odd")):
        if os.path.isdir(folder):
            return folder
    pytest.skip("no odd tables next to the scale folders")


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_tables_match_sql(spark, odd, query, sql):
    assert_same_rows(query(spark, odd), duck(odd), sql)
