"""Evaluation of scored rows: confusion matrix, metrics, report, ROC curve and AUC.

Scored rows carry ``actual`` and ``predicted`` labels ('Positive' or
'Negative') and a positive-class score.  Counts come from one conditional
aggregation.  The ROC curve and AUC need running totals in score order; these
are exact but never put all scores in one task: distinct scores are cut into
ranges at approximate quantiles, each range is totalled, the small table of
range totals gives every range its offset, and the running sum inside a range
is a window partitioned by range.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tastemeter.session import materialize

POS, NEG = "Positive", "Negative"

#: Different scores whose running totals one task computes.
RANGE_SIZE = 1_000_000


def scored_rows(df: DataFrame, label_col: str = "sentiment") -> DataFrame:
    """Rows whose human label is exactly Positive or Negative, as id, actual, predicted, p."""
    extra = ["cleaned_review"] if "cleaned_review" in df.columns else []
    return (df.filter(F.col(label_col).isin(POS, NEG))
            .select("id", F.col(label_col).alias("actual"), F.col("prediction").alias("predicted"),
                    F.col("p_positive"), *extra))


def _cells(scored: DataFrame) -> DataFrame:
    a, p = F.col("actual"), F.col("predicted")
    return scored.agg(F.count_if((a == NEG) & (p == NEG)).alias("tn"),
                      F.count_if((a == NEG) & (p == POS)).alias("fp"),
                      F.count_if((a == POS) & (p == NEG)).alias("fn"),
                      F.count_if((a == POS) & (p == POS)).alias("tp"))


def confusion_matrix(scored: DataFrame) -> DataFrame:
    """All four cells, actual by predicted, zeros included."""
    return _cells(scored).selectExpr(
        "stack(4, 'Negative', 'Negative', tn, 'Negative', 'Positive', fp, "
        "'Positive', 'Negative', fn, 'Positive', 'Positive', tp) AS (actual, predicted, count)")


def _ratio(num, den) -> F.Column:
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def _f1(p, r) -> F.Column:
    return F.coalesce(F.try_divide(2 * p * r, p + r), F.lit(0.0))


def binary_metrics(scored: DataFrame) -> DataFrame:
    """Accuracy, and precision, recall and F1 of the Positive class; 0 on a zero denominator."""
    tn, fp, fn, tp = (F.col(c) for c in ("tn", "fp", "fn", "tp"))
    precision = _ratio(tp, tp + fp)
    recall = _ratio(tp, tp + fn)
    return _cells(scored).select(_ratio(tp + tn, tp + tn + fp + fn).alias("accuracy"),
                                 precision.alias("precision"), recall.alias("recall"),
                                 _f1(precision, recall).alias("f1"))


def classification_report(scored: DataFrame) -> DataFrame:
    """Per-class precision, recall, F1 and support, then accuracy, macro and weighted averages."""
    tn, fp, fn, tp = (F.col(c) for c in ("tn", "fp", "fn", "tp"))
    n = tn + fp + fn + tp
    p_pos, r_pos = _ratio(tp, tp + fp), _ratio(tp, tp + fn)
    p_neg, r_neg = _ratio(tn, tn + fn), _ratio(tn, tn + fp)
    f_pos, f_neg = _f1(p_pos, r_pos), _f1(p_neg, r_neg)
    s_pos, s_neg = tp + fn, tn + fp
    acc = _ratio(tp + tn, n)

    def row(label, p, r, f, s):
        return F.struct(F.lit(label).alias("label"), p.alias("precision"), r.alias("recall"),
                        f.alias("f1_score"), s.cast("bigint").alias("support"))

    def weighted(a, b):
        return _ratio(a * s_neg + b * s_pos, n)

    return _cells(scored).select(F.inline(F.array(
        row("Negative", p_neg, r_neg, f_neg, s_neg),
        row("Positive", p_pos, r_pos, f_pos, s_pos),
        row("accuracy", acc, acc, acc, n),
        row("macro avg", (p_neg + p_pos) / 2, (r_neg + r_pos) / 2, (f_neg + f_pos) / 2, n),
        row("weighted avg", weighted(p_neg, p_pos), weighted(r_neg, r_pos),
            weighted(f_neg, f_pos), n))))


def score_steps(scored: DataFrame, score_col: str = "p_positive") -> DataFrame:
    """Per distinct score: positives (tp_step) and negatives (fp_step) at that score, computed once."""
    a = F.col("actual")
    return materialize(scored.filter(F.col(score_col).isNotNull()).groupBy(F.col(score_col).alias("score")).agg(
        F.count_if(a == POS).alias("tp_step"), F.count_if(a == NEG).alias("fp_step")))


def score_ranges(steps: DataFrame, range_size: int) -> DataFrame:
    """Add ``__r``, which numbers ranges of falling scores; there are as many as the scores need.

    A range holds about ``range_size`` different scores, and at most a fifth more.
    """
    ranges = max(2, -(-steps.count() // range_size))
    levels = [i / ranges for i in range(1, ranges)]
    cuts = steps.agg(F.percentile_approx("score", levels, 10 * ranges)).first()[0] or []
    cuts = cuts or [0.0]  # no scores: the ranges stay empty, but two of them are needed
    splits = [float("-inf")] + sorted(set(float(c) for c in cuts)) + [float("inf")]
    bucketed = Bucketizer(splits=splits, inputCol="score", outputCol="__r",
                          handleInvalid="keep").transform(steps)
    return bucketed.withColumn("__r", (-F.col("__r")).cast("int"))


def running_totals(steps: DataFrame, range_size: int = RANGE_SIZE) -> DataFrame:
    """Exact running totals of tp_step and fp_step in descending score order.

    Adds cum_tp, cum_fp (inclusive), idx (1-based position), points (count)
    and next_tp_step, next_fp_step (steps of the following, lower score; null
    at the end).  Work per task is bounded by the size of one score range,
    however many scores there are.
    """
    bucketed = score_ranges(steps, range_size)
    totals = bucketed.groupBy("__r").agg(
        F.sum("tp_step").alias("__tp"), F.sum("fp_step").alias("__fp"),
        F.count("*").alias("__n"), F.max_by(F.struct("tp_step", "fp_step"), "score").alias("__first"))
    whole = Window.orderBy("__r").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "__r",
        F.coalesce(F.sum("__tp").over(whole), F.lit(0)).alias("__tp_off"),
        F.coalesce(F.sum("__fp").over(whole), F.lit(0)).alias("__fp_off"),
        F.coalesce(F.sum("__n").over(whole), F.lit(0)).alias("__n_off"),
        F.lead("__first").over(Window.orderBy("__r")).alias("__next_first"),
        F.sum("__n").over(Window.partitionBy()).alias("points"))
    w = Window.partitionBy("__r").orderBy(F.desc("score"))
    run = Window.partitionBy("__r").orderBy(F.desc("score")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    joined = bucketed.join(F.broadcast(offsets), "__r")
    return joined.select(
        "score", "tp_step", "fp_step",
        (F.col("__tp_off") + F.sum("tp_step").over(run)).alias("cum_tp"),
        (F.col("__fp_off") + F.sum("fp_step").over(run)).alias("cum_fp"),
        (F.col("__n_off") + F.row_number().over(w)).alias("idx"),
        "points",
        F.coalesce(F.lead("tp_step").over(w), F.col("__next_first.tp_step")).alias("next_tp_step"),
        F.coalesce(F.lead("fp_step").over(w), F.col("__next_first.fp_step")).alias("next_fp_step"))


def roc_curve(scored: DataFrame, score_col: str = "p_positive", drop_intermediate: bool = True,
              range_size: int = RANGE_SIZE) -> DataFrame:
    """ROC points (threshold, fpr, tpr) in descending threshold order, (0, 0) first.

    A point is dropped when neither count changes its step size there
    (collinear with both neighbours).  No rows unless both classes occur.
    """
    steps = score_steps(scored, score_col)
    totals = steps.agg(F.sum("tp_step").alias("P"), F.sum("fp_step").alias("N"))
    p_tot = totals.select("P").scalar()
    n_tot = totals.select("N").scalar()
    pts = running_totals(steps, range_size)
    keep = ((F.col("idx") == 1) | (F.col("idx") == F.col("points"))
            | (F.col("next_tp_step") != F.col("tp_step"))
            | (F.col("next_fp_step") != F.col("fp_step")))
    if drop_intermediate:
        pts = pts.filter(keep)
    both = (p_tot > 0) & (n_tot > 0)
    curve = pts.filter(both).select(F.col("score").alias("threshold"),
                                    (F.col("cum_fp") / n_tot).alias("fpr"),
                                    (F.col("cum_tp") / p_tot).alias("tpr"))
    origin = totals.filter((F.col("P") > 0) & (F.col("N") > 0)).select(
        F.lit(None).cast("double").alias("threshold"), F.lit(0.0).alias("fpr"),
        F.lit(0.0).alias("tpr"))
    return origin.unionByName(curve)


def roc_auc(scored: DataFrame, score_col: str = "p_positive", range_size: int = RANGE_SIZE) -> DataFrame:
    """Exact ROC AUC: trapezoids under the full curve (ties count half); null for one class."""
    steps = score_steps(scored, score_col)
    pts = running_totals(steps, range_size)
    area = pts.agg(
        F.sum(F.col("fp_step") * (F.col("cum_tp") - F.col("tp_step") / 2.0)).alias("a"),
        F.sum("tp_step").alias("P"), F.sum("fp_step").alias("N"))
    return area.select(
        F.when((F.col("P") > 0) & (F.col("N") > 0),
               F.col("a") / (F.col("P") * F.col("N"))).cast("double").alias("roc_auc"))


def compare_models(scored_by_name: dict[str, DataFrame]) -> DataFrame:
    """One row per model: Accuracy, Precision, Recall, F1_Score and ROC_AUC on its scored rows."""
    parts = []
    for name, scored in scored_by_name.items():
        m = binary_metrics(scored)
        auc = roc_auc(scored)
        parts.append(m.select(
            F.lit(name).alias("Model"), F.col("accuracy").alias("Accuracy"),
            F.col("precision").alias("Precision"), F.col("recall").alias("Recall"),
            F.col("f1").alias("F1_Score"), auc.select("roc_auc").scalar().alias("ROC_AUC")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Model order that breaks accuracy ties when picking the best model.
MODEL_ORDER = ("RandomForest", "NaiveBayes", "SVM")


def best_model(comparison: DataFrame, order=MODEL_ORDER) -> DataFrame:
    """The row with the highest Accuracy; ties go to the earliest model in ``order``."""
    position = F.array_position(F.array(*[F.lit(m) for m in order]), F.col("Model"))
    return (comparison.orderBy(F.desc("Accuracy"), position, "Model").limit(1)
            .select("Model", "Accuracy"))


def prediction_table(scored: DataFrame) -> DataFrame:
    """Each scored row with its cleaned text, labels, probability and correctness."""
    return scored.select("id", F.col("cleaned_review").alias("Review"),
                         F.col("actual").alias("Actual_Sentiment"),
                         F.col("predicted").alias("Predicted_Sentiment"),
                         F.col("p_positive").alias("Probability_Positive"),
                         (F.col("actual") == F.col("predicted")).alias("Correct"))


def prediction_errors(scored: DataFrame) -> DataFrame:
    """The rows of ``prediction_table`` that are wrong."""
    return prediction_table(scored).filter(~F.col("Correct"))
