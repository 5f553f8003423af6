"""Named review queries over a folder of Parquet tables.

Each function takes a Spark session and the folder holding the review tables
(``review_feed``, ``restaurant_reviews``, ``new_reviews``,
``review_predictions``, ``model_metrics``) and returns a lazy DataFrame; the
caller decides when to collect or write it.  Queries whose contract includes a
write take the output location as an extra argument.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemeter.functions import text as T
from tastemeter.operators import cleaning as C
from tastemeter.operators import consolidation as D
from tastemeter.operators import evaluation as E
from tastemeter.operators import features as FT
from tastemeter.operators import insights as I
from tastemeter.operators import models as M
from tastemeter.operators import profile as P
from tastemeter.operators import ranking as K
from tastemeter.operators import text as X
from tastemeter.plans import jobs as J
from tastemeter.session import materialize
from tastemeter.sources import tables as S

STORED_TABLES = ("restaurant_reviews", "new_reviews", "review_predictions", "model_metrics")


def _feed(spark: SparkSession, folder: str) -> DataFrame:
    return S.load_table(spark, folder, "review_feed")


def _usable(spark: SparkSession, folder: str) -> DataFrame:
    return J.usable_feed(_feed(spark, folder))


def _prepared(spark: SparkSession, folder: str) -> DataFrame:
    return J.prepare_reviews(_feed(spark, folder))


# ---------------------------------------------------------------- cleaning

def clean_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Feed lines with a leniently parsed rating from 1 to 5."""
    feed = _feed(spark, folder).select("row_no", F.col("Rating").alias("raw_rating"))
    return C.clean_ratings(feed, "raw_rating", "rating")


def coerce_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Feed lines whose whole rating is a number from 1 to 5."""
    feed = _feed(spark, folder).select("row_no", F.col("Rating").alias("raw_rating"))
    return C.coerce_ratings(feed, "raw_rating", "rating")


def clean_text(spark: SparkSession, folder: str) -> DataFrame:
    """Feed lines with usable text, text unchanged."""
    return C.clean_text(_feed(spark, folder).select("row_no", "Review"))


def label_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Usable feed lines labelled by rating, neutral ones dropped."""
    usable = _usable(spark, folder).select("row_no", F.col("rating_value").alias("rating"))
    return C.label_sentiment(usable, "rating")


def normalize_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Stored reviews under the analysis column names."""
    return C.normalize_columns(S.load_table(spark, folder, "restaurant_reviews")).select(
        "id", "Review", "Rating", "Restaurant")


def to_storage_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Feed lines under the stored column names, null text or rating dropped."""
    return C.to_storage_columns(_feed(spark, folder))


def pending_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """New reviews still awaiting a sentiment."""
    return C.pending_reviews(S.load_table(spark, folder, "new_reviews"))


def read_reviews_query(spark: SparkSession, folder: str) -> DataFrame:
    """Stored reviews loaded through a SQL query, renamed and strictly cleaned."""
    S.load_table(spark, folder, "restaurant_reviews").createOrReplaceTempView("restaurant_reviews")
    return S.read_reviews_query(spark, "SELECT * FROM restaurant_reviews").select(
        "id", "Review", "Rating", "Restaurant")


# ---------------------------------------------------------------- profiles

def validate_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Numeric, non-numeric and out-of-range rating counts of the feed."""
    return P.validate_reviews(_feed(spark, folder))


def distinct_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct raw ratings of the feed."""
    return P.distinct_ratings(_feed(spark, folder))


def cleaning_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Rows removed by each cleaning rule, in order."""
    return P.cleaning_funnel(_feed(spark, folder))


def describe_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """Summary statistics of the parsed rating and the picture count of usable lines."""
    usable = _usable(spark, folder).select(F.col("rating_value").alias("Rating"), "Pictures")
    return P.describe_numeric(usable, ("Rating", "Pictures"))


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Type and null counts of every feed column."""
    return P.column_profile(_feed(spark, folder))


def missing_value_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Feed columns with nulls and their null counts."""
    return P.column_profile(_feed(spark, folder), missing_only=True)


def rating_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Usable lines per parsed rating, with percentages."""
    return P.rating_distribution(_usable(spark, folder), "rating_value")


def stored_rating_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Stored reviews per rating, with percentages."""
    return P.stored_rating_distribution(S.load_table(spark, folder, "restaurant_reviews"))


def review_length(spark: SparkSession, folder: str) -> DataFrame:
    """Raw text length of every feed line."""
    return X.review_length(_feed(spark, folder).select("row_no", "Review")).select(
        "row_no", "review_length")


def length_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Fifty-bin histogram of usable review lengths."""
    return P.length_histogram(X.review_length(_usable(spark, folder)))


def length_density(spark: SparkSession, folder: str) -> DataFrame:
    """Kernel density of usable review lengths."""
    return P.length_density(X.review_length(_usable(spark, folder)))


def approx_length_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quartiles and deciles of usable review lengths."""
    return P.approx_quantiles(X.review_length(_usable(spark, folder)), "review_length")


def approx_distinct_restaurants(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct venue names per export file."""
    return P.approx_distinct_per_group(_feed(spark, folder), "source_file", "Restaurant",
                                       out_col="distinct_venues")


def class_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Prepared reviews per label."""
    usable = _usable(spark, folder).filter(F.col("rating_value") != 3)
    return P.class_balance(usable.select(C.sentiment_of("rating_value").alias("sentiment")))


def table_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts of the stored review tables present in the folder."""
    return P.table_row_counts(spark, {t: S.table_path(folder, t) for t in STORED_TABLES})


# ---------------------------------------------------------------- rankings

def preview_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """First five stored reviews by id."""
    return K.preview(S.load_table(spark, folder, "restaurant_reviews"), 5, "id")


def invalid_rating_samples(spark: SparkSession, folder: str) -> DataFrame:
    """First five non-numeric and out-of-range feed ratings."""
    return K.invalid_rating_samples(_feed(spark, folder))


def shorten_names(spark: SparkSession, folder: str) -> DataFrame:
    """Display names of the distinct venues of the feed."""
    names = _feed(spark, folder).select("Restaurant").filter("Restaurant IS NOT NULL").distinct()
    return X.shorten_names(names)


def top_restaurants(spark: SparkSession, folder: str) -> DataFrame:
    """The ten venues with most usable reviews."""
    return K.top_restaurants(_usable(spark, folder))


def top_restaurants_stored(spark: SparkSession, folder: str) -> DataFrame:
    """The ten largest stored venue groups, names compared ignoring case and accents."""
    return K.top_restaurants_ignoring_case(S.load_table(spark, folder, "restaurant_reviews"))


def restaurant_sentiment_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per venue: usable reviews, mean rating and positive share."""
    return I.restaurant_sentiment_summary(_usable(spark, folder), "Restaurant", "rating_value")


# ---------------------------------------------------------------- text

def tokenize_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Word tokens of every feed line."""
    return X.tokenize(_feed(spark, folder).select("row_no", "Review")).select("row_no", "tokens")


def remove_stopwords(spark: SparkSession, folder: str) -> DataFrame:
    """Content tokens of every feed line."""
    return _feed(spark, folder).select(
        "row_no", T.content_tokens(T.tokens("Review")).alias("tokens"))


def stem_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Porter stems of every feed line's content tokens."""
    rows = _feed(spark, folder).select("row_no", T.content_tokens(T.tokens("Review")).alias("tokens"))
    return X.stem_tokens(rows).select("row_no", "stems")


def word_stems(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct content word of the feed with its stem and occurrences."""
    return X.word_stems(_feed(spark, folder))


def preprocess_text(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned text of every feed line."""
    return X.preprocess_text(_feed(spark, folder).select("row_no", "Review")).select(
        "row_no", "cleaned_review")


def prepare_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled, cleaned review rows of the feed."""
    return _prepared(spark, folder)


def sample_reviews(spark: SparkSession, folder: str, n: int = 5000, seed: int = 42) -> DataFrame:
    """At most ``n`` prepared rows, sampled repeatably."""
    return J.prepare_reviews(_feed(spark, folder), max_rows=n, seed=seed)


def stratified_split(spark: SparkSession, folder: str) -> DataFrame:
    """80/20 split of prepared rows keeping label shares."""
    prepared = _usable(spark, folder).filter(F.col("rating_value") != 3).select(
        F.col("row_no").alias("id"), C.sentiment_of("rating_value").alias("sentiment"))
    return K.stratified_split(prepared).select("id", "sentiment", "split")


# ---------------------------------------------------------------- mining


def aspect_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Reviews per aspect and sentiment (substring matching)."""
    return I.aspect_mentions(_prepared(spark, folder))


def aspect_mentions_stem(spark: SparkSession, folder: str) -> DataFrame:
    """Reviews per aspect and sentiment (whole stemmed words)."""
    return I.aspect_mentions(_prepared(spark, folder), match="stem")


def aspect_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Mean rating, positive share and mentions per aspect."""
    return I.aspect_impact(_prepared(spark, folder))


def top_words(spark: SparkSession, folder: str) -> DataFrame:
    """Twenty most frequent stems per sentiment."""
    return I.top_words(_prepared(spark, folder))


# ---------------------------------------------------------------- features and models

def count_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """The 9,000-term count vocabulary of the prepared reviews."""
    return FT.vocabulary(_prepared(spark, folder), 9000)


def tfidf_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Inverse document frequencies of the 5,000-term TF-IDF vocabulary."""
    return FT.idf_weights(materialize(_prepared(spark, folder)), 5000)


def naive_bayes_parameters(spark: SparkSession, folder: str,
                           model_dir: str | None = None) -> DataFrame:
    """Naive Bayes log probabilities and priors fitted on all prepared reviews.

    With ``model_dir`` the fitted scoring model is saved there.
    """
    model = _nb_model(spark, folder)
    if model_dir:
        M.save_model(model, model_dir)
    return M.naive_bayes_table(spark, model)


def _split(spark: SparkSession, folder: str) -> DataFrame:
    return K.stratified_split(materialize(
        _prepared(spark, folder).select("id", "cleaned_review", "sentiment")))


def random_forest_test_scores(spark: SparkSession, folder: str, model_dir: str | None = None,
                              trees: int = 100, max_depth: int = 30) -> DataFrame:
    """Forest fitted on the training split, scored on the test split."""
    split = _split(spark, folder)
    model = M.fit_random_forest(split.filter("split = 'train'"), trees=trees, max_depth=max_depth)
    if model_dir:
        M.save_model(model, model_dir)
    return M.score_prepared(split.filter("split = 'test'"), model).select(
        "id", "prediction", "p_positive")


def linear_svm_margins(spark: SparkSession, folder: str) -> DataFrame:
    """Uncalibrated linear SVM fitted on the training split; test margins."""
    split = _split(spark, folder)
    model = M.fit_linear_svm(split.filter("split = 'train'"), folds=0)
    return M.score_prepared(split.filter("split = 'test'"), model).select(
        "id", "prediction", "margin")


def calibrated_svm_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Platt-calibrated linear SVM: test margins and probabilities."""
    split = _split(spark, folder)
    model = M.fit_linear_svm(split.filter("split = 'train'"), folds=5)
    return M.score_prepared(split.filter("split = 'test'"), model).select(
        "id", "margin", "p_positive")


def feature_importance(spark: SparkSession, folder: str, trees: int = 100,
                       max_depth: int = 30) -> DataFrame:
    """Top twenty terms by the forest's impurity importance."""
    split = _split(spark, folder)
    model = M.fit_random_forest(split.filter("split = 'train'"), trees=trees, max_depth=max_depth)
    return spark.createDataFrame(M.feature_importance(model, 20),
                                 "rank int, feature string, importance double")


def _nb_model(spark: SparkSession, folder: str):
    return M.fit_naive_bayes(materialize(_prepared(spark, folder).select("cleaned_review", "sentiment")))


def predict_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Every new review scored by Naive Bayes trained on the prepared feed."""
    new = S.load_table(spark, folder, "new_reviews").select(
        "id", F.col("review_text").alias("Review"))
    return M.predict_sentiment(new, _nb_model(spark, folder)).select(
        "id", "cleaned_review", "prediction", "p_negative", "p_positive")


def _nb_scored(spark: SparkSession, folder: str) -> DataFrame:
    new = S.load_table(spark, folder, "new_reviews").select(
        "id", F.col("review_text").alias("Review"), "sentiment")
    labelled = new.filter(F.col("sentiment").isin("Positive", "Negative"))
    scored = M.predict_sentiment(labelled, _nb_model(spark, folder))
    return materialize(E.scored_rows(scored))


def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Naive Bayes confusion matrix on labelled new reviews."""
    return E.confusion_matrix(_nb_scored(spark, folder))


def binary_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Naive Bayes accuracy, precision, recall and F1 on labelled new reviews."""
    return E.binary_metrics(_nb_scored(spark, folder))


def classification_report(spark: SparkSession, folder: str) -> DataFrame:
    """Naive Bayes per-class report on labelled new reviews."""
    return E.classification_report(_nb_scored(spark, folder))


def roc_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Naive Bayes ROC curve on labelled new reviews."""
    return E.roc_curve(_nb_scored(spark, folder))


def roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Naive Bayes ROC AUC on labelled new reviews."""
    return E.roc_auc(_nb_scored(spark, folder))


def prediction_table(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled new reviews with Naive Bayes predictions."""
    return E.prediction_table(_nb_scored(spark, folder))


def prediction_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled new reviews Naive Bayes got wrong."""
    return E.prediction_errors(_nb_scored(spark, folder))


def _comparison(spark: SparkSession, folder: str, **train_options):
    comparison, trained = J.model_comparison(materialize(_prepared(spark, folder)),
                                             **train_options)
    return materialize(comparison), trained


def classification_report_by_model(spark: SparkSession, folder: str,
                                   **train_options) -> DataFrame:
    """Per-class report of each compared model on the shared held-out split."""
    return J.reports_by_model(_comparison(spark, folder, **train_options)[1])


def best_model_predictions(spark: SparkSession, folder: str, **train_options) -> DataFrame:
    """Held-out predictions of the most accurate compared model."""
    return J.best_model_predictions(*_comparison(spark, folder, **train_options))


def best_model_errors(spark: SparkSession, folder: str, **train_options) -> DataFrame:
    """Held-out rows the most accurate compared model got wrong."""
    return J.best_model_errors(*_comparison(spark, folder, **train_options))


def feature_importance_if_best(spark: SparkSession, folder: str, **train_options) -> DataFrame:
    """The forest's top twenty terms when it wins the comparison; no rows otherwise."""
    return J.importance_if_forest_best(*_comparison(spark, folder, **train_options))


def analyze_reviews(spark: SparkSession, folder: str, **train_options) -> DataFrame:
    """The whole analysis of the feed: every named result, a row of it as JSON in each row."""
    return J.all_results(J.analyze_reviews(_feed(spark, folder), **train_options))


# ---------------------------------------------------------------- following up

def venue_issue_report(spark: SparkSession, folder: str) -> DataFrame:
    """Complaint types of each venue in the stored reviews, beside their share over all venues."""
    return J.venue_issue_report(spark, S.table_path(folder, "restaurant_reviews"))


def monthly_service_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Ratings and complaint types of usable feed lines, month by month."""
    return I.monthly_trend(_usable(spark, folder))


def resolve_review_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """One final sentiment for each new review, from its label or its stored predictions."""
    return D.resolve_sentiments(S.load_table(spark, folder, "new_reviews"),
                                S.load_table(spark, folder, "review_predictions"))


def audit_star_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Prepared feed lines with the sentiment that all other reviews predict for their text."""
    return J.audit_star_labels(_feed(spark, folder))


def issue_rating_cost(spark: SparkSession, folder: str) -> DataFrame:
    """What each complaint type costs in stars, over all usable feed lines."""
    return I.issue_rating_cost(_usable(spark, folder))


def unexplained_complaints(spark: SparkSession, folder: str) -> DataFrame:
    """Phrases of negative reviews that no complaint type covers, to extend the keywords by."""
    return I.unexplained_complaints(_prepared(spark, folder))


def unify_venue_names(spark: SparkSession, folder: str) -> DataFrame:
    """Every spelling of a venue in the feed, with one common name."""
    return D.unify_names(_feed(spark, folder))
