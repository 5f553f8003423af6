"""Sentiment classifiers as persistable MLlib pipelines.

Each fitted model is a ``PipelineModel`` that goes from raw review text to a
label and a positive-class probability:

    ReviewCleaner -> term split -> CountVectorizerModel [-> TF-IDF]
        -> classifier -> SentimentDecision

The vocabulary is built from the data by ``tastemeter.operators.features``
(only the capped term list reaches the driver) and handed to
``CountVectorizerModel.from_vocabulary``, so ties at the cap are broken by term
and do not depend on partitioning.  Scoring is a per-row map: no shuffle.

Three classifiers are offered:

* multinomial Naive Bayes with Laplace smoothing and unsmoothed class priors
  (MLlib smooths priors too; the decision stage shifts the log joint back);
* a random forest of Gini trees on bootstrap samples with square-root feature
  subsets;
* a linear SVM (hinge loss, squared-norm penalty C = 1) on L2-normalised
  TF-IDF, with Platt scaling fitted on cross-validated margins.
"""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import LinearSVC, LogisticRegression, NaiveBayes
from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct, Normalizer, SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemeter.operators.features import collect_terms, idf_weights, vocabulary
from tastemeter.operators.forest import grow_forest, word_numbers
from tastemeter.operators.text import cleaned_text
from tastemeter.session import materialize

LABELS = ("Negative", "Positive")  # index 0 and 1 of every model's outputs

TERMS_COL = "review_terms"
COUNTS_COL = "term_counts"


class ReviewCleaner(Transformer, HasInputCol, HasOutputCol, DefaultParamsReadable,
                    DefaultParamsWritable):
    """Adds the cleaned review text (tokens, stop words out, Porter stems)."""

    def __init__(self, inputCol: str = "Review", outputCol: str = "cleaned_review"):
        super().__init__()
        self._set(inputCol=inputCol, outputCol=outputCol)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn(self.getOutputCol(), cleaned_text(self.getInputCol()))


class SentimentDecision(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Turns a classifier's raw output into ``prediction``, ``p_positive``, ``p_negative``.

    ``kind`` says what ``sourceCol`` holds:

    * ``log_joint``: the two classes' log joint likelihoods, shifted by
      ``shift`` (the prior correction); ties go to Negative;
    * ``probability``: class probabilities; Positive when p > 0.5;
    * ``margin``: an SVM's raw output, whose second entry is the margin; the
      label follows the margin's sign and, when ``sigmoid`` (A, B) is set,
      p_positive = 1 / (1 + exp(A * margin + B)).
    """

    kind = Param(Params._dummy(), "kind", "log_joint, probability or margin",
                 typeConverter=TypeConverters.toString)
    sourceCol = Param(Params._dummy(), "sourceCol", "classifier output column",
                      typeConverter=TypeConverters.toString)
    shift = Param(Params._dummy(), "shift", "per-class additive log shift",
                  typeConverter=TypeConverters.toListFloat)
    sigmoid = Param(Params._dummy(), "sigmoid", "Platt parameters A and B",
                    typeConverter=TypeConverters.toListFloat)
    dropCols = Param(Params._dummy(), "dropCols", "intermediate columns to drop",
                     typeConverter=TypeConverters.toListString)

    def __init__(self, kind: str = "probability", sourceCol: str = "probability",
                 shift=None, sigmoid=None, dropCols=None):
        super().__init__()
        self._setDefault(shift=[0.0, 0.0], sigmoid=[], dropCols=[])
        self._set(kind=kind, sourceCol=sourceCol)
        if shift is not None:
            self._set(shift=shift)
        if sigmoid is not None:
            self._set(sigmoid=sigmoid)
        if dropCols is not None:
            self._set(dropCols=dropCols)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        kind = self.getOrDefault(self.kind)
        arr = vector_to_array(F.col(self.getOrDefault(self.sourceCol)))
        extra = {}
        if kind == "log_joint":
            shift = self.getOrDefault(self.shift)
            neg = arr[0] + F.lit(shift[0])
            pos = arr[1] + F.lit(shift[1])
            p_pos = 1.0 / (1.0 + F.exp(neg - pos))
            label = F.when(pos > neg, LABELS[1]).otherwise(LABELS[0])
        elif kind == "probability":
            p_pos = arr[1]
            label = F.when(p_pos > 0.5, LABELS[1]).otherwise(LABELS[0])
        elif kind == "margin":
            margin = arr[1]
            ab = self.getOrDefault(self.sigmoid)
            p_pos = (1.0 / (1.0 + F.exp(F.lit(ab[0]) * margin + F.lit(ab[1])))
                     if ab else F.lit(None).cast("double"))
            label = F.when(margin > 0, LABELS[1]).otherwise(LABELS[0])
            extra["margin"] = margin
        else:
            raise ValueError(f"unknown decision kind {kind!r}")
        out = dataset.withColumns({"prediction": label, "p_positive": p_pos,
                                   "p_negative": 1.0 - p_pos, **extra})
        return out.drop(*self.getOrDefault(self.dropCols))


def label_column(sentiment_col: str = "sentiment") -> F.Column:
    """1.0 for Positive, 0.0 otherwise."""
    return F.when(F.col(sentiment_col) == LABELS[1], 1.0).otherwise(0.0)


def _front_stages(text_col: str, terms: list[str]):
    """Cleaner, term split and counts over a fixed vocabulary."""
    cleaner = ReviewCleaner(inputCol=text_col, outputCol="cleaned_review")
    splitter = SQLTransformer(statement=(
        f"SELECT *, filter(split(cleaned_review, ' '), w -> length(w) >= 2) AS {TERMS_COL} "
        "FROM __THIS__"))
    counts = CountVectorizerModel.from_vocabulary(terms, inputCol=TERMS_COL, outputCol=COUNTS_COL)
    return cleaner, splitter, counts


def _featurize(prepared: DataFrame, stages) -> DataFrame:
    out = prepared
    for stage in stages:
        out = stage.transform(out)
    return out


def class_counts(prepared: DataFrame, label_col: str = "sentiment") -> dict[str, int]:
    """Rows per label (a bounded, two-entry result)."""
    got = {r[0]: r[1] for r in prepared.groupBy(label_col).count().collect()}
    return {lab: got.get(lab, 0) for lab in LABELS}


def fit_naive_bayes(prepared: DataFrame, max_features: int = 9000, alpha: float = 1.0,
                    text_col: str = "Review", label_col: str = "sentiment",
                    terms: list[str] | None = None) -> PipelineModel:
    """Multinomial Naive Bayes on term counts, Laplace smoothing, unsmoothed priors.

    ``prepared`` holds ``cleaned_review`` and ``sentiment``; the returned model
    scores raw text from ``text_col``.  ``terms`` is the count vocabulary when
    the caller has already built it from ``prepared``.
    """
    if terms is None:
        terms = collect_terms(vocabulary(prepared, max_features))
    counts = class_counts(prepared, label_col)
    n = sum(counts.values())
    if min(counts.values()) == 0:
        raise ValueError("Naive Bayes needs both Positive and Negative training rows")
    cleaner, splitter, cv = _front_stages(text_col, terms)
    train = _featurize(prepared.withColumn("label", label_column(label_col)), [splitter, cv])
    nb = NaiveBayes(featuresCol=COUNTS_COL, labelCol="label", smoothing=alpha,
                    modelType="multinomial", rawPredictionCol="__nb_raw",
                    probabilityCol="__nb_prob", predictionCol="__nb_pred").fit(train)
    # MLlib's prior is ln((n_c + alpha) / (n + 2 alpha)); shift it back to ln(n_c / n).
    shift = [math.log(counts[lab] / n) - math.log((counts[lab] + alpha) / (n + 2 * alpha))
             for lab in LABELS]
    decision = SentimentDecision(kind="log_joint", sourceCol="__nb_raw", shift=shift,
                                 dropCols=["__nb_raw", "__nb_prob", "__nb_pred", TERMS_COL,
                                           COUNTS_COL])
    return PipelineModel([cleaner, splitter, cv, nb, decision])


def naive_bayes_table(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """The parameters of a fitted Naive Bayes pipeline, one row per vocabulary term.

    ln((N_tc + alpha) / (N_c + alpha V)) per class, and the unsmoothed log priors.
    """
    terms, bayes, decision = model.stages[2].vocabulary, model.stages[3], model.stages[4]
    priors = [float(p) + s for p, s in zip(bayes.pi, decision.getOrDefault(decision.shift))]
    rows = [(term, float(negative), float(positive), *priors)
            for term, negative, positive in zip(terms, *bayes.theta.toArray())]
    return spark.createDataFrame(
        rows, "term string, log_prob_negative double, log_prob_positive double, "
              "log_prior_negative double, log_prior_positive double")


def fit_random_forest(train: DataFrame, max_features: int = 9000, trees: int = 100,
                      max_depth: int = 30, seed: int = 42, text_col: str = "Review",
                      label_col: str = "sentiment", id_col: str = "id",
                      terms: list[str] | None = None) -> PipelineModel:
    """Random forest on term counts: Gini, bootstrap, sqrt feature subsets.

    Trees are at most ``max_depth`` splits deep.  ``terms`` is the count
    vocabulary when the caller has already built it from ``train``.
    """
    if terms is None:
        terms = collect_terms(vocabulary(train, max_features))
    cleaner, splitter, cv = _front_stages(text_col, terms)
    rows = splitter.transform(train).select(
        F.xxhash64(F.lit(f"forest:{seed}"), F.col(id_col)).alias("key"),
        label_column(label_col).cast("long").alias("positive"), word_numbers(TERMS_COL, terms).alias("terms"))
    tasks = 3 * train.sparkSession.sparkContext.defaultParallelism
    forest = grow_forest(materialize(rows.repartition(tasks)), terms, trees, max_depth, seed)
    forest._set(inputCol=TERMS_COL, outputCol="__rf_prob")
    decision = SentimentDecision(kind="probability", sourceCol="__rf_prob",
                                 dropCols=["__rf_prob", TERMS_COL, COUNTS_COL])
    return PipelineModel([cleaner, splitter, cv, forest, decision])


def _svm(n_rows: int, c: float, max_iter: int) -> LinearSVC:
    # The SVM objective C * sum(hinge) + |w|^2 / 2 equals MLlib's
    # mean(hinge) + regParam / 2 * |w|^2 with regParam = 1 / (C n).
    return LinearSVC(featuresCol="tfidf", labelCol="label", regParam=1.0 / (c * max(n_rows, 1)),
                     standardization=False, fitIntercept=True, maxIter=max_iter, tol=1e-6,
                     rawPredictionCol="__svm_raw", predictionCol="__svm_pred")


def _tfidf_stages(train: DataFrame, max_features: int, text_col: str):
    weights = idf_weights(train, max_features).orderBy("index").select("term", "idf").collect()
    terms = [r[0] for r in weights]
    cleaner, splitter, cv = _front_stages(text_col, terms)
    scale = ElementwiseProduct(scalingVec=Vectors.dense([r[1] for r in weights]),
                               inputCol=COUNTS_COL, outputCol="__tf_idf")
    norm = Normalizer(p=2.0, inputCol="__tf_idf", outputCol="tfidf")
    return cleaner, splitter, cv, scale, norm


def platt_sigmoid(margins: DataFrame, margin_col: str = "margin",
                  label_col: str = "label") -> tuple[float, float]:
    """Fit p = 1 / (1 + exp(A m + B)) to margins with Platt's (1999) targets.

    Each row enters twice, as label 1 with weight t and label 0 with weight
    1 - t, where t = (N+ + 1) / (N+ + 2) for positives and 1 / (N- + 2) for
    negatives; an unregularised logistic regression on the margin then gives
    -A and -B.
    """
    n_pos = margins.filter(F.col(label_col) == 1.0).count()
    n_neg = margins.filter(F.col(label_col) != 1.0).count()
    t = F.when(F.col(label_col) == 1.0, (n_pos + 1.0) / (n_pos + 2.0)).otherwise(1.0 / (n_neg + 2.0))
    doubled = margins.select(F.col(margin_col).alias("m"), F.inline(F.array(
        F.struct(F.lit(1.0).alias("y"), t.alias("w")),
        F.struct(F.lit(0.0).alias("y"), (1.0 - t).alias("w")))))
    vec = VectorAssembler(inputCols=["m"], outputCol="mv").transform(doubled)
    lr = LogisticRegression(featuresCol="mv", labelCol="y", weightCol="w", regParam=0.0,
                            standardization=False, fitIntercept=True, maxIter=100,
                            tol=1e-10).fit(vec)
    return -float(lr.coefficients[0]), -float(lr.intercept)


def fit_linear_svm(train: DataFrame, max_features: int = 5000, c: float = 1.0,
                   folds: int = 5, seed: int = 42, max_iter: int = 100,
                   text_col: str = "Review", label_col: str = "sentiment",
                   id_col: str = "id") -> PipelineModel:
    """Linear SVM on TF-IDF, calibrated by Platt scaling on cross-validated margins.

    With ``folds`` of 0 the model is not calibrated and gives no probability.
    """
    cleaner, splitter, cv, scale, norm = _tfidf_stages(train, max_features, text_col)
    fold = F.pmod(F.xxhash64(F.lit(f"fold:{seed}"), F.col(id_col)), F.lit(max(folds, 1)))
    data = materialize(_featurize(
        train.withColumn("label", label_column(label_col)).withColumn("__fold", fold),
        [splitter, cv, scale, norm]).select(id_col, "tfidf", "label", "__fold"))
    n = data.count()
    sigmoid = []
    if folds:
        sizes = {r[0]: r[1] for r in data.groupBy("__fold").count().collect()}

        def out_of_fold(k: int) -> DataFrame:
            fit_rows = data.filter(F.col("__fold") != k)
            model = _svm(n - sizes.get(k, 0), c, max_iter).fit(fit_rows)
            return model.transform(data.filter(F.col("__fold") == k)).select(
                vector_to_array("__svm_raw")[1].alias("margin"), "label")

        # The fold fits are independent jobs; run them concurrently, as
        # CrossValidator's parallelism does, plus the final fit.
        with ThreadPoolExecutor(max_workers=folds + 1) as pool:
            final_job = pool.submit(inheritable_thread_target(
                lambda: _svm(n, c, max_iter).fit(data)))
            parts = list(pool.map(inheritable_thread_target(out_of_fold), range(folds)))
            final = final_job.result()
        oof = parts[0]
        for p in parts[1:]:
            oof = oof.unionByName(p)
        sigmoid = list(platt_sigmoid(oof))
    else:
        final = _svm(n, c, max_iter).fit(data)
    decision = SentimentDecision(kind="margin", sourceCol="__svm_raw", sigmoid=sigmoid,
                                 dropCols=["__svm_raw", "__svm_pred", "__tf_idf", "tfidf",
                                           TERMS_COL, COUNTS_COL])
    return PipelineModel([cleaner, splitter, cv, scale, norm, final, decision])


def predict_sentiment(df: DataFrame, model: PipelineModel) -> DataFrame:
    """Score raw text: adds cleaned_review, prediction, p_negative and p_positive."""
    return model.transform(df)


def score_prepared(df: DataFrame, model: PipelineModel) -> DataFrame:
    """Score rows that already hold ``cleaned_review`` (skips the cleaning stage)."""
    out = df
    for stage in model.stages[1:]:
        out = stage.transform(out)
    return out


def feature_importance(model: PipelineModel, k: int = 20) -> list[tuple[int, str, float]]:
    """Top ``k`` terms by the forest's impurity importance (sums to 1 over the vocabulary)."""
    terms = model.stages[2].vocabulary
    forest = model.stages[3]
    imp = forest.featureImportances.toArray()
    order = sorted(range(len(terms)), key=lambda i: (-imp[i], terms[i]))[:k]
    return [(rank, terms[i], float(imp[i])) for rank, i in enumerate(order, start=1)]


def save_model(model: PipelineModel, path: str) -> None:
    """Save cleaner, vectorizer, classifier and decision stage together."""
    model.write().overwrite().save(path)


def load_model(path: str) -> PipelineModel:
    """Load a model saved by ``save_model``."""
    return PipelineModel.load(path)
