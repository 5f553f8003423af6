"""Vocabulary, TF-IDF, Naive Bayes and the fitted pipelines on tiny hand-made corpora."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tastemeter.operators import features as FT
from tastemeter.operators import models as M

# Made-up, already cleaned training reviews.
TRAIN = [(1, "good food good", "good food good", "Positive"),
         (2, "good staff", "good staff", "Positive"),
         (3, "bad food", "bad food", "Negative")]
SCHEMA = "id bigint, Review string, cleaned_review string, sentiment string"


@pytest.fixture
def train(spark):
    return spark.createDataFrame(TRAIN, SCHEMA)


def test_vocabulary_alphabetical(train):
    vocab = [(r.term, r["index"], r["count"], r.doc_freq) for r in
             FT.vocabulary(train).orderBy("index").collect()]
    assert vocab == [("bad", 0, 1, 1), ("food", 1, 2, 2), ("good", 2, 3, 2), ("staff", 3, 1, 1)]


def test_vocabulary_ignores_reviews_without_terms(spark, train):
    extra = spark.createDataFrame([(4, "x", "", "Negative"), (5, "x", "a b", "Negative"),
                                   (6, "x", None, "Positive")], SCHEMA)
    vocab = [(r.term, r["index"], r["count"], r.doc_freq) for r in
             FT.vocabulary(train.unionByName(extra)).orderBy("index").collect()]
    assert vocab == [("bad", 0, 1, 1), ("food", 1, 2, 2), ("good", 2, 3, 2), ("staff", 3, 1, 1)]


def test_vocabulary_cap_breaks_ties_by_term(train):
    assert [r.term for r in FT.vocabulary(train, 2).orderBy("index").collect()] == ["food", "good"]


def test_idf_weights(train):
    got = {r.term: round(r.idf, 6) for r in FT.idf_weights(train).collect()}
    assert got == {"bad": 1.693147, "food": 1.287682, "good": 1.287682, "staff": 1.693147}


def test_tfidf_rows_are_unit_length(spark, train):
    model = M.fit_linear_svm(train, folds=0, max_iter=5)
    first = [s for s in model.stages if s.__class__.__name__ == "Normalizer"]
    assert first
    feats = train
    for stage in model.stages[1:5]:
        feats = stage.transform(feats)
    row = feats.filter("id = 1").first().tfidf.toArray()
    assert [round(x, 6) for x in row] == [0.0, 0.447214, 0.894427, 0.0]


def test_naive_bayes_probabilities(spark, train):
    model = M.fit_naive_bayes(train)
    new = spark.createDataFrame([(10, "good food"), (11, ""), (12, None), (13, "zzz unknown")],
                                "id bigint, Review string")
    got = {r.id: r for r in M.predict_sentiment(new, model).collect()}
    assert got[10].p_positive == pytest.approx(32 / 41)
    assert got[10].prediction == "Positive"
    for i in (11, 12, 13):
        assert got[i].p_positive == pytest.approx(2 / 3)
    assert got[11].cleaned_review == "" and got[12].cleaned_review == ""
    assert got[10].p_negative == pytest.approx(1 - 32 / 41)


def test_naive_bayes_table_matches_closed_form(spark, train):
    got = {r.term: r for r in M.naive_bayes_table(spark, M.fit_naive_bayes(train)).collect()}
    v = 4
    assert got["good"].log_prob_positive == pytest.approx(math.log((3 + 1) / (5 + v)))
    assert got["bad"].log_prob_negative == pytest.approx(math.log((1 + 1) / (2 + v)))
    assert got["staff"].log_prior_positive == pytest.approx(math.log(2 / 3))


def test_naive_bayes_table_equals_counts_of_every_term(spark, train):
    words = {c: " ".join(r[2] for r in TRAIN if r[3] == c).split() for c in M.LABELS}
    vocabulary = sorted(set(words["Negative"] + words["Positive"]))
    got = {r.term: r for r in M.naive_bayes_table(spark, M.fit_naive_bayes(train)).collect()}
    assert sorted(got) == vocabulary
    for term, row in got.items():
        for label, value in (("Negative", row.log_prob_negative), ("Positive", row.log_prob_positive)):
            share = (words[label].count(term) + 1) / (len(words[label]) + len(vocabulary))
            assert value == pytest.approx(math.log(share))
        assert row.log_prior_negative == pytest.approx(math.log(1 / 3))


def test_saved_model_scores_the_same(spark, train, scratch):
    model = M.fit_naive_bayes(train)
    M.save_model(model, f"{scratch}/nb")
    again = M.load_model(f"{scratch}/nb")
    new = spark.createDataFrame([(1, "Good food, bad staff!"), (2, None)], "id bigint, Review string")
    a = {r.id: (r.prediction, r.p_positive) for r in M.predict_sentiment(new, model).collect()}
    b = {r.id: (r.prediction, r.p_positive) for r in M.predict_sentiment(new, again).collect()}
    assert a == b


def _short_corpus(spark, n=240):
    # Made-up short reviews: positive and negative phrases with a shared filler.
    good = ["great tasty food", "friendly staff lovely", "excellent dinner loved"]
    bad = ["awful cold food", "rude staff slow", "dirty table never"]
    rows = []
    for i in range(n):
        pos = i % 3 != 0
        phrase = (good if pos else bad)[i % 3]
        rows.append((i, phrase + " evening", "Positive" if pos else "Negative"))
    df = spark.createDataFrame(rows, "id bigint, Review string, sentiment string")
    return df.withColumn("cleaned_review", F.lower("Review"))


def test_forest_and_svm_beat_majority(spark):
    from tastemeter.operators import ranking as K

    split = K.stratified_split(_short_corpus(spark))
    train = split.filter("split = 'train'")
    test = split.filter("split = 'test'")
    majority = test.filter("sentiment = 'Positive'").count() / test.count()
    for model in (M.fit_random_forest(train, trees=100, max_depth=30),
                  M.fit_linear_svm(train, folds=5)):
        scored = M.score_prepared(test, model).collect()
        acc = sum(r.prediction == r.sentiment for r in scored) / len(scored)
        assert acc > majority
        assert all(0.0 <= r.p_positive <= 1.0 for r in scored)


def test_forest_importances_sum_to_one(spark):
    model = M.fit_random_forest(_short_corpus(spark, 120), trees=20)
    imp = model.stages[3].featureImportances.toArray()
    assert sum(imp) == pytest.approx(1.0)
    top = M.feature_importance(model, 5)
    assert [r[0] for r in top] == [1, 2, 3, 4, 5]
    assert all(t in model.stages[2].vocabulary and w >= 0 for _, t, w in top)


def test_platt_sigmoid_is_monotone(spark):
    rows = [(float(m), 1.0 if m > 0 else 0.0) for m in range(-5, 6)] + [(0.5, 0.0), (-0.5, 1.0)]
    a, b = M.platt_sigmoid(spark.createDataFrame(rows, "margin double, label double"))
    assert a < 0


def test_platt_sigmoid_equals_newton_on_the_targets(spark):
    rng = np.random.default_rng(3)
    y = (rng.random(200) < 0.6).astype(float)
    m = rng.normal(size=200) + 1.2 * (2 * y - 1)
    pos, neg = y.sum(), (1 - y).sum()
    target = np.where(y == 1, (pos + 1) / (pos + 2), 1 / (neg + 2))
    x, w = np.column_stack([m, np.ones(200)]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ w))
        w += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x, x.T @ (target - p))
    rows = spark.createDataFrame([(float(a), float(b)) for a, b in zip(m, y)], "margin double, label double")
    assert M.platt_sigmoid(rows) == pytest.approx(tuple(-w), abs=1e-4)


def test_svm_reaches_the_lowest_objective(spark):
    """The fitted weights are compared with a plain subgradient descent on the same features."""
    # Made-up reviews whose words lean towards one class or the other.
    rng = np.random.default_rng(1)
    words = np.array([f"w{chr(97 + i)}{chr(97 + j)}" for i in range(8) for j in range(10)])
    rows = []
    for i in range(400):
        lean = (2, 1.6) if rng.random() < 0.65 else (1.6, 2)
        text = " ".join(words[(rng.beta(*lean, rng.integers(4, 20)) * 80).astype(int)])
        rows.append((i, text, text, "Positive" if lean[0] == 2 else "Negative"))
    train = spark.createDataFrame(rows, SCHEMA)
    model = M.fit_linear_svm(train, folds=0)
    featured = train
    for stage in model.stages[1:5]:
        featured = stage.transform(featured)
    rows = featured.select("tfidf", "sentiment").collect()
    x = np.array([r.tfidf.toArray() for r in rows])
    y = np.array([1.0 if r.sentiment == "Positive" else -1.0 for r in rows])

    def objective(w, b):
        return np.maximum(0, 1 - y * (x @ w + b)).sum() + w @ w / 2

    w, b, best = np.zeros(x.shape[1]), 0.0, np.inf
    for step in range(1, 60_001):
        wrong = (y * (x @ w + b) < 1) * y
        rate = 1 / (step + 50)
        w, b = w - rate * (w - wrong @ x), b + rate * wrong.sum()
        best = min(best, objective(w, b))
    svm = model.stages[5]
    assert objective(svm.coefficients.toArray(), svm.intercept) <= best * 1.001
