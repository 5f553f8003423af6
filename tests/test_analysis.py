"""The whole analysis of a plain export: all results, from lines without numbers."""

import os

import pytest

from tastemeter.plans import jobs as J


def test_analysis_of_an_export_without_line_numbers(spark):
    # Made-up export lines.
    good, bad = "Lovely food and friendly staff, great service", "Cold food, rude waiter, terrible service"
    rows = [(f"Cafe {i % 3}", f"{good if i % 2 else bad} {i}", "5" if i % 2 else "1") for i in range(60)]
    export = spark.createDataFrame(rows, "Restaurant string, Review string, Rating string")
    analysis = J.analyze_reviews(export, max_rows=40, trees=3, max_depth=3, folds=2, svm_max_iter=5)
    found = {r.result: r["count(row)"] for r in J.all_results(analysis).groupBy("result").agg({"row": "count"}).collect()}
    assert found["models_comparison"] == 3 and found["top_restaurants"] == 3 and found["aspect_mentions"] > 0
    balance = analysis.results["class_balance"].collect()
    assert sum(r["count"] for r in balance) == 60  # mining sees all rows, whatever bounds the training
    with pytest.raises(ValueError):
        J.analyze_reviews(export.limit(0))
