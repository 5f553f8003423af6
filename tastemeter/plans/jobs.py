"""End-to-end review jobs: import, prepare, analyse and score.

Each job is a composition of the operators.  Work that several later steps
reuse (the prepared reviews, the feature matrices) is materialised once;
everything else stays lazy so Catalyst plans each result as a whole.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemeter.functions.ratings import lenient_rating, strict_number
from tastemeter.operators import audit as A
from tastemeter.operators import cleaning as C
from tastemeter.operators import consolidation as D
from tastemeter.operators import evaluation as E
from tastemeter.operators import insights as I
from tastemeter.operators import models as M
from tastemeter.operators import profile as P
from tastemeter.operators import ranking as K
from tastemeter.operators import text as X
from tastemeter.operators.features import collect_terms, vocabulary
from tastemeter.session import materialize
from tastemeter.sources import tables as S
from tastemeter.sources.csv import read_reviews_csv
from tastemeter.sources.export import export_results


def usable_feed(feed: DataFrame) -> DataFrame:
    """Feed lines whose rating passes the lenient parse and whose text is usable.

    Adds ``rating`` (the parsed number) and keeps the raw ``Rating`` text.
    """
    parsed = feed.withColumn("__rating", lenient_rating("Rating"))
    return (C.clean_text(parsed.filter(F.col("__rating").isNotNull()), "Review")
            .withColumnRenamed("__rating", "rating_value"))


def with_line_numbers(feed: DataFrame, id_col: str = "row_no") -> DataFrame:
    """Number the lines of a plain export, once, so that every later step sees the same ids."""
    if id_col in feed.columns:
        return feed
    return materialize(feed.withColumn(id_col, F.monotonically_increasing_id() + 1))


def prepare_reviews(feed: DataFrame, max_rows: int | None = None, seed: int = 42,
                    id_col: str = "row_no", keep=()) -> DataFrame:
    """Labelled, cleaned rows: ``id, Review, Rating, cleaned_review, sentiment`` (plus ``keep``).

    Lenient rating parse, usable text, neutral (3) ratings dropped, then the
    optional seeded cap of ``max_rows``, then text cleaning.  Cheap filters
    and the cap run before the stemmer.  A plain export has no ``id_col`` and gets
    line numbers first.
    """
    feed = with_line_numbers(feed, id_col)
    kept = usable_feed(feed).filter(F.col("rating_value") != 3)
    rows = kept.select(F.col(id_col).alias("id"), "Review",
                       F.col("rating_value").alias("Rating"),
                       C.sentiment_of("rating_value").alias("sentiment"), *keep)
    if max_rows is not None:
        rows = K.sample_reviews(rows, max_rows, seed)
    return X.preprocess_text(rows).select("id", "Review", "Rating", "cleaned_review", "sentiment", *keep)


def audit_star_labels(feed: DataFrame, origin=("row_no", "source_file")) -> DataFrame:
    """Prepared reviews whose text is judged by all other reviews, to find stars that contradict it.

    Lines that are equal in every column but ``origin`` are exports of one review, so
    they don't vouch for each other.
    """
    review = [c for c in feed.columns if c not in origin]
    lines = with_line_numbers(feed).withColumn("__copy", A.content_key(review))
    return A.audit_labels(prepare_reviews(lines, keep=("__copy",)), "__copy")


def import_rows(feed: DataFrame, keep=()) -> DataFrame:
    """Rows an import keeps: ``row_no, review_text, rating, restaurant_name`` (plus ``keep``)."""
    kept = usable_feed(feed)
    venue = (F.col("Restaurant") if "Restaurant" in feed.columns
             else F.lit(C.UNKNOWN_RESTAURANT))
    row_no = F.col("row_no") if "row_no" in feed.columns else F.monotonically_increasing_id() + 1
    return kept.select(row_no.alias("row_no"), F.col("Review").alias("review_text"),
                       F.col("rating_value").alias("rating"), venue.alias("restaurant_name"),
                       *keep)


def import_reviews(spark: SparkSession, feed: DataFrame | str, target: str) -> DataFrame:
    """Append the usable lines of a feed to the stored review table.

    ``feed`` is a DataFrame or the path of a CSV export.  Stored ids continue
    after the table's largest id (row numbers are offset by it), so they stay
    unique and rise with insert order.  Nothing is deduplicated: running the
    same import twice stores every row twice.  The append is one
    read-filter-write pass with no shuffle.  Returns the imported rows (a lazy
    frame over the same input).
    """
    if isinstance(feed, str):
        feed = read_reviews_csv(spark, feed, number_col="row_no")
    if feed.isEmpty():
        raise ValueError("the import input has no rows")
    rows = import_rows(feed)
    existing = S.read_if_exists(spark, target)
    base = 0
    if existing is not None:
        base = existing.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]
    stored = rows.select((F.col("row_no") + F.lit(base)).alias("id"), "review_text", "rating",
                         "restaurant_name")
    S.append_table(stored, target)
    return rows


def remove_repeated_reviews(spark: SparkSession, target: str) -> DataFrame:
    """Repair the stored review table after an import ran twice: each review stays once.

    Returns the rows that stay, with their number of ``copies`` before.  The table changes
    in one last step, once all of them are written, so a failed run leaves it as it was.
    """
    kept = materialize(D.distinct_reviews(S.read_location(spark, target)))
    S.replace_table(kept.drop("copies"), target)
    return kept


def venue_issue_report(spark: SparkSession, reviews: str, parts: int = 8, **jdbc_options) -> DataFrame:
    """Complaint types of each venue in the stored reviews, read from a database in several parts at once."""
    stored = C.normalize_columns(S.read_location(spark, reviews, parts=parts, **jdbc_options))
    return I.venue_issues(C.clean_text(C.coerce_ratings(stored, "Rating", "Rating"), "Review"))


@dataclass
class TrainedModels:
    """Fitted models and their scored test rows."""

    models: dict[str, PipelineModel] = field(default_factory=dict)
    scored: dict[str, DataFrame] = field(default_factory=dict)


def train_and_compare(split: DataFrame, trees: int = 100, max_depth: int = 30,
                      folds: int = 5, svm_max_iter: int = 100, seed: int = 42) -> TrainedModels:
    """Fit the forest, Naive Bayes and the calibrated SVM on 'train'; score 'test'.

    The forest and Naive Bayes share one count vocabulary, built once.  The
    three fits are independent Spark jobs and run concurrently.
    """
    train = split.filter(F.col("split") == "train")
    test = split.filter(F.col("split") == "test")
    out = TrainedModels()
    terms = collect_terms(vocabulary(train, max_features=9000))
    fits = {
        "RandomForest": lambda: M.fit_random_forest(train, trees=trees, max_depth=max_depth,
                                                    seed=seed, terms=terms),
        "NaiveBayes": lambda: M.fit_naive_bayes(train, terms=terms),
        "SVM": lambda: M.fit_linear_svm(train, folds=folds, seed=seed, max_iter=svm_max_iter),
    }
    with ThreadPoolExecutor(max_workers=len(fits)) as pool:
        futures = {name: pool.submit(inheritable_thread_target(fit)) for name, fit in fits.items()}
        for name in fits:
            out.models[name] = futures[name].result()
    for name, model in out.models.items():
        out.scored[name] = E.scored_rows(M.score_prepared(test, model))
    return out


def model_comparison(prepared: DataFrame, **train_options) -> tuple[DataFrame, TrainedModels]:
    """Stratified split of prepared rows, three models, one metrics row per model.

    The rows are read several times; hand in rows that are already computed.
    """
    split = K.stratified_split(prepared)
    trained = train_and_compare(split, **train_options)
    scored = {name: materialize(df) for name, df in trained.scored.items()}
    trained.scored = scored
    return E.compare_models(scored), trained


def best_of(comparison: DataFrame, trained: TrainedModels) -> tuple[str, PipelineModel]:
    """Name and model of the most accurate model (ties by the fixed model order)."""
    name = E.best_model(comparison).first()["Model"]
    return name, trained.models[name]


def reports_by_model(trained: TrainedModels) -> DataFrame:
    """Per-class report of every compared model, one block of rows per model.

    Columns: ``Model, label, precision, recall, f1_score, support``; models
    come in the fixed comparison order.
    """
    parts = [E.classification_report(trained.scored[name]).select(F.lit(name).alias("Model"), "*")
             for name in E.MODEL_ORDER if name in trained.scored]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def best_model_predictions(comparison: DataFrame, trained: TrainedModels) -> DataFrame:
    """The best model's held-out predictions, in the prediction-table layout, with ``Model``."""
    name, _ = best_of(comparison, trained)
    return E.prediction_table(trained.scored[name]).select(F.lit(name).alias("Model"), "*")


def best_model_errors(comparison: DataFrame, trained: TrainedModels) -> DataFrame:
    """The held-out rows the best model got wrong."""
    return best_model_predictions(comparison, trained).filter(~F.col("Correct"))


IMPORTANCE_SCHEMA = "rank int, feature string, importance double"


def importance_if_forest_best(comparison: DataFrame, trained: TrainedModels,
                              k: int = 20) -> DataFrame:
    """The forest's top ``k`` terms when the forest wins the comparison, else no rows.

    Only the forest has impurity importances; the list comes from its
    distributed fit and is at most ``k`` rows.
    """
    spark = comparison.sparkSession
    name, model = best_of(comparison, trained)
    top = M.feature_importance(model, k) if name == "RandomForest" else []
    return spark.createDataFrame(top, IMPORTANCE_SCHEMA)


def metrics_rows(comparison: DataFrame) -> DataFrame:
    """Comparison rows in the metrics-history layout, ROC_AUC as text or 'N/A'."""
    return comparison.select(
        "Model", "Accuracy", "Precision", "Recall", "F1_Score",
        F.coalesce(F.col("ROC_AUC").cast("string"), F.lit("N/A")).alias("ROC_AUC"))


def log_model_metrics(comparison: DataFrame, target: str) -> DataFrame:
    """Append one row per model to the metrics history; returns the appended rows."""
    rows = materialize(metrics_rows(comparison))
    S.append_table(rows, target)
    return rows


def score_pending(new_reviews: DataFrame, model: PipelineModel, target: str | None = None,
                  skip_scored: DataFrame | None = None) -> DataFrame:
    """Score every review whose sentiment is null; append ``id, prediction`` to ``target``.

    Null, blank and short text are scored too (as empty text).  With
    ``skip_scored`` (the stored predictions), ids already scored are left out
    by an anti join, so reruns append nothing twice.  When no row qualifies
    nothing is written.
    """
    pending = C.pending_reviews(new_reviews)
    if skip_scored is not None:
        pending = pending.join(skip_scored.select("id").distinct(), "id", "left_anti")
    if pending.isEmpty():
        return new_reviews.sparkSession.createDataFrame([], "id bigint, prediction string")
    scored = materialize(M.predict_sentiment(pending, model).select("id", "prediction"))
    if target is not None:
        S.append_table(scored, target)
    return scored


@dataclass
class Analysis:
    """Named results of a review analysis, each a DataFrame."""

    results: dict[str, DataFrame]
    best_model_name: str
    models: dict[str, PipelineModel]

    @property
    def best_model(self) -> PipelineModel:
        return self.models[self.best_model_name]


def profile_results(feed: DataFrame) -> dict[str, DataFrame]:
    """Validation and profiles of the raw input and of its lines.

    An input whose ratings are all valid is profiled as it is, bad texts included;
    any other is cleaned first.
    """
    validation = materialize(P.validate_reviews(feed))
    if validation.first()["is_valid"]:
        usable = feed.withColumn("rating_value", strict_number("Rating", feed.schema["Rating"].dataType))
    else:
        usable = usable_feed(feed)
    lengths = X.review_length(usable)
    return {
        "validation": validation,
        "distinct_ratings": P.distinct_ratings(feed),
        "column_profile": P.column_profile(feed),
        "missing_values": P.column_profile(feed, missing_only=True),
        "cleaning_funnel": P.cleaning_funnel(feed),
        "describe_numeric": P.describe_numeric(
            usable.drop("Rating").withColumnRenamed("rating_value", "Rating"),
            [c for c in ("Rating", "Pictures") if c == "Rating" or c in feed.columns]),
        "rating_distribution": P.rating_distribution(usable, "rating_value"),
        "length_histogram": P.length_histogram(lengths),
        "length_density": P.length_density(lengths),
        "top_restaurants": K.top_restaurants(usable),
    }


def mining_results(prepared: DataFrame) -> dict[str, DataFrame]:
    """Words, aspects and complaints behind the ratings."""
    words = I.top_words(prepared)
    return {
        "class_balance": P.class_balance(prepared),
        "word_frequency_positive": words.filter(F.col("sentiment") == "Positive"),
        "word_frequency_negative": words.filter(F.col("sentiment") == "Negative"),
        "aspect_mentions": I.aspect_mentions(prepared),
        "business_insights_aspects": I.aspect_impact(prepared),
        "key_issues": I.key_issues(prepared),
    }


def analyze_prepared(prepared: DataFrame, max_rows: int | None = None, **train_options) -> Analysis:
    """Split, train, evaluate, explain and mine an already prepared review set.

    ``max_rows`` bounds the labelled rows that the models are fitted and compared
    on; words, aspects and complaints are always counted over all rows.
    """
    if prepared.isEmpty():
        raise ValueError("no usable labelled reviews to analyse")
    prepared = materialize(prepared)
    labelled = prepared if max_rows is None else materialize(K.sample_reviews(prepared, max_rows))
    comparison, trained = model_comparison(labelled, **train_options)
    comparison = materialize(comparison)
    name, _ = best_of(comparison, trained)
    best_scored = trained.scored[name]
    results = {
        "models_comparison": comparison,
        f"classification_report_{name}": E.classification_report(best_scored),
        f"model_predictions_{name}": E.prediction_table(best_scored),
        f"prediction_errors_{name}": E.prediction_errors(best_scored),
    }
    for other, scored in trained.scored.items():
        results[f"classification_report_{other}"] = E.classification_report(scored)
    if name == "RandomForest":
        results["feature_importance_RandomForest"] = importance_if_forest_best(comparison,
                                                                               trained)
    results.update(mining_results(prepared))
    return Analysis(results, name, trained.models)


def analyze_reviews(feed: DataFrame, max_rows: int | None = None, **train_options) -> Analysis:
    """The whole analysis of a review export: profile, prepare, split, train, evaluate, mine."""
    if feed.isEmpty():
        raise ValueError("the review input has no rows")
    C.require_columns(feed)
    feed = with_line_numbers(feed)
    profile = profile_results(feed)
    analysis = analyze_prepared(prepare_reviews(feed), max_rows, **train_options)
    analysis.results = {**profile, **analysis.results}
    return analysis


# Each finding: the analysis result it comes from, what it is about, and its numbers.
FINDINGS = {
    "rating_distribution": ("rating_distribution", "rating", ("count", "percentage")),
    "length_histogram": ("length_histogram", "bin", ("lo", "hi", "count")),
    "top_restaurants": ("top_restaurants", "restaurant_name", ("review_count",)),
    "class_balance": ("class_balance", "sentiment", ("count",)),
    "top_words": ("top_words", "Word", ("Frequency",)),
    "aspect_mentions": ("aspect_mentions", "aspect", ("count",)),
    "aspect_impact": ("business_insights_aspects", "aspect", ("avg_rating", "pos_percentage", "mention_count")),
    "key_issues": ("key_issues", "issue", ("count", "percentage")),
    "compare_models": ("models_comparison", "Model", ("Accuracy", "Precision", "Recall", "F1_Score", "ROC_AUC")),
}


def findings(results: dict[str, DataFrame]) -> DataFrame:
    """The main results of an analysis as one typed table, a row for each number.

    Columns: ``result``, ``sentiment`` ('All' unless the result is split by it), ``item``,
    ``measure``, ``value`` and, in place of it for measures of a model, ``model_score``.
    """
    words = results["word_frequency_positive"].unionByName(results["word_frequency_negative"])
    tables = []
    for name, (source, item, measures) in FINDINGS.items():
        df = words if source == "top_words" else results[source]
        split = F.col("sentiment") if name in ("top_words", "aspect_mentions") else F.lit("All")
        numbers = F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("number"))
                                      for m in measures])).alias("n")
        score = F.lit(name == "compare_models")
        tables.append(df.select(split.alias("sentiment"), F.col(item).cast("string").alias("item"), numbers).select(
            F.lit(name).alias("result"), "sentiment", "item", "n.measure",
            F.when(~score, F.col("n.number")).alias("value"), F.when(score, F.col("n.number")).alias("model_score")))
    return reduce(DataFrame.unionByName, tables)


def analyze_csv_export(spark: SparkSession, path: str, output: str, **train_options) -> DataFrame:
    """Analyse a plain CSV export from file to findings, and store all that comes of it.

    Lines are told apart by their place in the files, so each run samples and splits them
    alike.  Under ``output`` go ``results`` (every result as CSV, a report for each model, the best
    model's predictions and errors among them, and ``findings``) and ``models`` (each with its
    vectorizer).  Returns the findings.  An input without rows, or without any that can be
    labelled, is an error.
    """
    feed = materialize(read_reviews_csv(spark, path, number_col="row_no"))
    analysis = analyze_reviews(feed, **train_options)
    errors = f"prediction_errors_{analysis.best_model_name}"
    results = {name: materialize(df) for name, df in analysis.results.items()}
    found = materialize(findings(results))
    if results[errors].isEmpty():
        del results[errors]
    export_results(results | {"findings": found}, f"{output}/results")
    for name, model in analysis.models.items():
        M.save_model(model, f"{output}/models/{name}")
    return found


def all_results(analysis: Analysis) -> DataFrame:
    """Every named result in one table: ``result`` and ``row``, the row's columns as JSON."""
    tables = [df.select(F.lit(name).alias("result"), F.to_json(F.struct("*")).alias("row"))
              for name, df in sorted(analysis.results.items())]
    return reduce(DataFrame.unionByName, tables)


def stored_as_feed(stored: DataFrame) -> DataFrame:
    """Stored reviews in the feed layout, strictly cleaned (valid numbers, usable text)."""
    df = C.normalize_columns(stored)
    df = C.clean_text(C.coerce_ratings(df, "Rating", "Rating"), "Review")
    return df.select(F.col("id").alias("row_no"), "Review",
                     F.col("Rating").cast("string").alias("Rating"), "Restaurant")


def analyze_reviews_from_database(spark: SparkSession, reviews: str, new_reviews: str,
                                  metrics: str, predictions: str, **train_options) -> DataFrame:
    """Analyse stored reviews, log the model metrics, then score pending reviews.

    Returns the appended metrics rows.  Predictions of the best model are
    appended for every pending review.
    """
    stored = stored_as_feed(S.read_location(spark, reviews))
    analysis = analyze_prepared(prepare_reviews(stored), **train_options)
    logged = log_model_metrics(analysis.results["models_comparison"], metrics)
    score_pending(S.read_location(spark, new_reviews), analysis.best_model, predictions)
    return logged
