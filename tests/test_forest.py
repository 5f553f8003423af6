"""The random forest: its splits, its independence from how rows are spread, and saving."""

import numpy as np
import pytest

from tastemeter.operators import forest
from tastemeter.operators import models as M


@pytest.fixture(scope="module")
def reviews(spark):
    # Made-up reviews: how often "good" occurs tells the label, other words do not.
    rng = np.random.default_rng(5)
    rows = []
    for i in range(200):
        good = int(rng.integers(0, 4))
        words = ["good"] * good + [f"dish{chr(97 + k)}" for k in rng.integers(0, 4, 5)]
        rows.append((i, " ".join(words), "Positive" if good >= 2 else "Negative"))
    return spark.createDataFrame(rows, "id bigint, cleaned_review string, sentiment string")


def _scores(model, reviews):
    return {r.id: r.p_positive for r in M.score_prepared(reviews, model).select("id", "p_positive").collect()}


def test_forest_does_not_depend_on_how_rows_are_spread(reviews):
    one, many = (M.fit_random_forest(reviews.repartition(n), trees=10, max_depth=6) for n in (1, 7))
    assert _scores(one, reviews) == _scores(many, reviews)


def test_forest_does_not_depend_on_where_levels_start(reviews, monkeypatch):
    """Rows that go on from stored nodes, and sums handed on in small parts, give the forest grown in one go."""
    whole = _scores(M.fit_random_forest(reviews, trees=10, max_depth=9), reviews)
    for name, value in {"STRIDE": 2, "ROWS": 7, "HITS": 50, "SUMS": 20, "RANGE": 3}.items():
        monkeypatch.setattr(forest, name, value)
    assert _scores(M.fit_random_forest(reviews, trees=10, max_depth=9), reviews) == whole


def test_forest_splits_on_how_often_a_word_occurs(reviews):
    model = M.fit_random_forest(reviews, trees=30, max_depth=10)
    scores = _scores(model, reviews)
    labels = {r.id: r.sentiment == "Positive" for r in reviews.collect()}
    assert np.mean([(scores[i] > 0.5) == labels[i] for i in labels]) > 0.95
    assert M.feature_importance(model, 1)[0][1] == "good"


def test_saved_forest_scores_the_same(reviews, scratch):
    model = M.fit_random_forest(reviews, trees=5, max_depth=5)
    M.save_model(model, f"{scratch}/forest")
    assert _scores(M.load_model(f"{scratch}/forest"), reviews) == _scores(model, reviews)


def test_large_forest_is_saved_in_several_files(spark, reviews, scratch, monkeypatch):
    model = M.fit_random_forest(reviews, trees=5, max_depth=5)
    monkeypatch.setattr(forest, "FILE", 4)
    model.stages[3].save(f"{scratch}/parts")
    saved = spark.read.parquet(f"{scratch}/parts/nodes")
    assert len(saved.inputFiles()) == len(model.stages[3].nodes.child) // 4 + 1 > 1
    loaded = forest.ForestModel.load(f"{scratch}/parts")
    for old, new in zip(model.stages[3].nodes.arrays(), loaded.nodes.arrays()):
        assert old.tolist() == new.tolist()
    assert model.stages[3].share.tolist() == loaded.share.tolist()


def test_leaves_are_those_of_a_walk_down_each_tree():
    # Two trees: a root with a leaf and an inner node, and a root that is a leaf.
    nodes = forest.Nodes(*(np.array(x, np.int32) for x in ([2, -1, -1, 4, -1, -1], [1, 0, 0, 0, 0, 0], [1, 1, 1, 2, 1, 1])))
    counts = np.array([[0, 0], [1, 1], [2, 3], [5, 0]], np.uint16)
    assert nodes.leaves(2, 4, counts).tolist() == [[2, 4, 5, 2], [1, 1, 1, 1]]
    assert nodes.leaves(2, 0, counts).shape == (2, 0)


@pytest.mark.parametrize("size", [0, 8, 64, 4000])
def test_sparse_hits_are_all_true_entries(size):
    found = np.random.default_rng(size).random((size, 16)) < 0.01
    assert forest._sparse_hits(found).tolist() == np.flatnonzero(found).tolist()
