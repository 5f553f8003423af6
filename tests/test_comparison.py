"""Results derived from one model comparison agree with the comparison itself."""

import pytest
from pyspark.sql import functions as F

from tastemeter.plans import jobs as J

# Made-up, already cleaned reviews: clear positive and negative words, some
# shared words, repeated texts and empty texts.
POS_WORDS = ["great", "tasti", "friendli", "love", "fresh"]
NEG_WORDS = ["cold", "rude", "slow", "bland", "dirti"]


def _rows():
    rows = []
    for i in range(1, 121):
        positive = i % 3 != 0
        words = POS_WORDS if positive else NEG_WORDS
        text = " ".join([words[i % 5], words[(i + 2) % 5], "food", "place"])
        if i % 17 == 0:
            text = ""
        if i % 11 == 0:
            text = "food place"
        rows.append((i, f"review {i}", 5.0 if positive else 1.0, text,
                     "Positive" if positive else "Negative"))
    return rows


@pytest.fixture(scope="module")
def compared(spark):
    prepared = spark.createDataFrame(
        _rows(), "id bigint, Review string, Rating double, cleaned_review string, "
                 "sentiment string")
    comparison, trained = J.model_comparison(prepared, trees=5, max_depth=5, folds=2,
                                             svm_max_iter=20)
    return comparison, trained


def test_reports_match_comparison(compared):
    comparison, trained = compared
    metrics = {r.Model: r for r in comparison.collect()}
    reports = J.reports_by_model(trained).collect()
    assert [r.Model for r in reports] == [m for m in ("RandomForest", "NaiveBayes", "SVM")
                                          for _ in range(5)]
    for name, m in metrics.items():
        rows = {r.label: r for r in reports if r.Model == name}
        assert set(rows) == {"Negative", "Positive", "accuracy", "macro avg", "weighted avg"}
        assert rows["accuracy"].precision == pytest.approx(m.Accuracy)
        assert rows["Positive"].precision == pytest.approx(m.Precision)
        assert rows["Positive"].recall == pytest.approx(m.Recall)
        assert rows["Positive"].f1_score == pytest.approx(m.F1_Score)
        assert rows["Negative"].support + rows["Positive"].support == rows["accuracy"].support
        assert rows["accuracy"].support == 24


def test_best_predictions_and_errors(compared):
    comparison, trained = compared
    best = max(comparison.collect(), key=lambda r: r.Accuracy)
    preds = J.best_model_predictions(comparison, trained)
    rows = preds.collect()
    assert {r.Model for r in rows} <= {"RandomForest", "NaiveBayes", "SVM"}
    name = rows[0].Model
    assert {r.Model for r in rows} == {name}
    assert [m.Accuracy for m in comparison.collect() if m.Model == name][0] == best.Accuracy
    test_ids = sorted(r.id for r in trained.scored[name].collect())
    assert sorted(r.id for r in rows) == test_ids
    assert sum(r.Correct for r in rows) / len(rows) == pytest.approx(best.Accuracy)
    errors = J.best_model_errors(comparison, trained).collect()
    assert sorted(r.id for r in errors) == sorted(r.id for r in rows if not r.Correct)
    assert all(r.Actual_Sentiment != r.Predicted_Sentiment for r in errors)


def _forced(spark, winner):
    # A made-up comparison in which ``winner`` is the most accurate model.
    return spark.createDataFrame(
        [(m, 0.9 if m == winner else 0.5) for m in ("RandomForest", "NaiveBayes", "SVM")],
        "Model string, Accuracy double")


def test_importance_only_when_forest_wins(spark, compared):
    _, trained = compared
    top = J.importance_if_forest_best(_forced(spark, "RandomForest"), trained).collect()
    assert 0 < len(top) <= 20
    assert [r["rank"] for r in top] == list(range(1, len(top) + 1))
    imps = [r.importance for r in top]
    assert imps == sorted(imps, reverse=True) and sum(imps) <= 1 + 1e-9
    vocab = set(trained.models["RandomForest"].stages[2].vocabulary)
    assert {r.feature for r in top} <= vocab
    for other in ("NaiveBayes", "SVM"):
        none = J.importance_if_forest_best(_forced(spark, other), trained)
        assert none.count() == 0
        assert none.columns == ["rank", "feature", "importance"]


def test_ties_go_to_model_order(spark, compared):
    _, trained = compared
    tied = spark.createDataFrame([("SVM", 0.8), ("NaiveBayes", 0.8), ("RandomForest", 0.7)],
                                 "Model string, Accuracy double")
    preds = J.best_model_predictions(tied, trained)
    assert preds.select(F.collect_set("Model")).first()[0] == ["NaiveBayes"]


def test_forest_and_naive_bayes_share_the_vocabulary(compared):
    _, trained = compared
    forest = trained.models["RandomForest"].stages[2].vocabulary
    bayes = trained.models["NaiveBayes"].stages[2].vocabulary
    assert forest == bayes == sorted(forest)
    assert "great" in forest and "" not in forest
