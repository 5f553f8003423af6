"""Metrics, report, ROC curve and AUC on a hand-worked scored table."""

import random

import pytest

from tastemeter.operators import evaluation as E
from tastemeter.plans import jobs as J

# id, actual, predicted, p_positive
SCORED = [(1, "Positive", "Positive", 0.9), (2, "Positive", "Positive", 0.8),
          (3, "Negative", "Positive", 0.8), (4, "Positive", "Positive", 0.7),
          (5, "Positive", "Positive", 0.6), (6, "Negative", "Positive", 0.55),
          (7, "Positive", "Negative", 0.3), (8, "Negative", "Negative", 0.1)]
SCHEMA = "id bigint, actual string, predicted string, p_positive double"


@pytest.fixture
def scored(spark):
    return spark.createDataFrame(SCORED, SCHEMA)


def test_confusion_matrix(scored):
    got = {(r.actual, r.predicted): r["count"] for r in E.confusion_matrix(scored).collect()}
    assert got == {("Negative", "Negative"): 1, ("Negative", "Positive"): 2,
                   ("Positive", "Negative"): 1, ("Positive", "Positive"): 4}


def test_binary_metrics(scored):
    r = E.binary_metrics(scored).first()
    assert (round(r.accuracy, 6), round(r.precision, 6), round(r.recall, 6), round(r.f1, 6)) == \
        (0.625, 0.666667, 0.8, 0.727273)


def test_zero_denominators_give_zero(spark):
    df = spark.createDataFrame([(1, "Negative", "Negative", 0.2)], SCHEMA)
    r = E.binary_metrics(df).first()
    assert (r.accuracy, r.precision, r.recall, r.f1) == (1.0, 0.0, 0.0, 0.0)


def test_classification_report(scored):
    rows = {r.label: r for r in E.classification_report(scored).collect()}
    neg = rows["Negative"]
    assert (round(neg.precision, 6), round(neg.recall, 6), round(neg.f1_score, 6), neg.support) \
        == (0.5, 0.333333, 0.4, 3)
    assert rows["accuracy"].support == 8 and rows["accuracy"].precision == 0.625
    assert rows["macro avg"].support == 8
    pos = rows["Positive"]
    assert rows["weighted avg"].recall == pytest.approx((neg.recall * 3 + pos.recall * 5) / 8)


def test_roc_curve(scored):
    got = [(r.threshold, round(r.fpr, 6), round(r.tpr, 6)) for r in E.roc_curve(scored).collect()]
    got.sort(key=lambda t: (t[0] is not None, -(t[0] or 0)))
    assert got == [(None, 0.0, 0.0), (0.9, 0.0, 0.2), (0.8, 0.333333, 0.4),
                   (0.6, 0.333333, 0.8), (0.55, 0.666667, 0.8), (0.3, 0.666667, 1.0),
                   (0.1, 1.0, 1.0)]


def test_roc_auc(scored):
    assert E.roc_auc(scored).first().roc_auc == pytest.approx(0.7)


def test_one_class_gives_null_auc_and_no_curve(spark):
    df = spark.createDataFrame([(1, "Positive", "Positive", 0.9), (2, "Positive", "Negative", 0.2)],
                               SCHEMA)
    assert E.roc_auc(df).first().roc_auc is None
    assert E.roc_curve(df).count() == 0


def _brute_auc(rows):
    pos = [p for _, a, _, p in rows if a == "Positive"]
    neg = [p for _, a, _, p in rows if a == "Negative"]
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def _brute_curve(rows):
    scores = sorted({p for *_, p in rows}, reverse=True)
    P = sum(a == "Positive" for _, a, _, _ in rows)
    N = len(rows) - P
    pts = []
    for s in scores:
        tp = sum(a == "Positive" and p >= s for _, a, _, p in rows)
        fp = sum(a == "Negative" and p >= s for _, a, _, p in rows)
        pts.append((s, fp, tp))
    keep = [pts[0]]
    for i in range(1, len(pts) - 1):
        d1 = (pts[i][1] - pts[i - 1][1], pts[i][2] - pts[i - 1][2])
        d2 = (pts[i + 1][1] - pts[i][1], pts[i + 1][2] - pts[i][2])
        if d1 != d2:
            keep.append(pts[i])
    if len(pts) > 1:
        keep.append(pts[-1])
    return [(None, 0.0, 0.0)] + [(s, round(fp / N, 9), round(tp / P, 9)) for s, fp, tp in keep]


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_auc_and_curve_match_brute_force_across_score_ranges(spark, seed):
    rnd = random.Random(seed)
    rows = [(i, rnd.choice(["Positive", "Negative"]), "Positive", round(rnd.random(), 2))
            for i in range(400)]
    df = spark.createDataFrame(rows, SCHEMA).repartition(7)
    assert E.roc_auc(df, range_size=7).first().roc_auc == pytest.approx(_brute_auc(rows))
    got = [(r.threshold, round(r.fpr, 9), round(r.tpr, 9))
           for r in E.roc_curve(df, range_size=7).collect()]
    got.sort(key=lambda t: (t[0] is not None, -(t[0] or 0)))
    assert got == _brute_curve(rows)


def test_best_model_ties_follow_model_order(spark):
    cmp = spark.createDataFrame([("SVM", 0.9), ("NaiveBayes", 0.9), ("RandomForest", 0.8)],
                                "Model string, Accuracy double")
    assert E.best_model(cmp).first().Model == "NaiveBayes"


def test_no_scores_give_no_curve_and_no_area(spark):
    none = spark.createDataFrame([("Positive", None), ("Negative", None)], "actual string, p_positive double")
    assert E.roc_curve(none).count() == 0
    assert E.roc_auc(none).first()[0] is None


def test_score_ranges_stay_small_as_scores_grow(spark):
    for n in (500, 5_000, 50_000):
        steps = spark.range(n).selectExpr("pow(id / 50000, 3) AS score", "1 AS tp_step", "1 AS fp_step")
        assert E.score_ranges(steps, 1000).groupBy("__r").count().agg({"count": "max"}).first()[0] <= 1200


def test_metrics_history_has_text_where_a_model_has_no_area(spark, scratch):
    compared = spark.createDataFrame([("SVM", 0.9, 0.8, 0.7, 0.6, None), ("NaiveBayes", 0.9, 0.8, 0.7, 0.6, 0.5)],
                                     "Model string, Accuracy double, Precision double, Recall double, F1_Score double, "
                                     "ROC_AUC double")
    for _ in range(2):
        appended = J.log_model_metrics(compared, f"{scratch}/metrics.parquet")
        assert {(r.Model, r.ROC_AUC) for r in appended.collect()} == {("SVM", "N/A"), ("NaiveBayes", "0.5")}
    assert spark.read.parquet(f"{scratch}/metrics.parquet").count() == 4
