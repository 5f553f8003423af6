"""Sampling and the stratified split: sizes, label shares, repeatability."""

import math


from tastemeter.operators import ranking as K


def _labelled(spark, n_pos, n_neg):
    rows = [(i, "Positive") for i in range(n_pos)] + [(n_pos + i, "Negative") for i in range(n_neg)]
    return spark.createDataFrame(rows, "id bigint, sentiment string")


def test_split_sizes_and_shares(spark):
    df = _labelled(spark, 737, 263)
    out = K.stratified_split(df)
    test = out.filter("split = 'test'")
    assert out.count() == 1000
    assert test.count() == math.ceil(0.2 * 1000)
    per = {r.sentiment: r["count"] for r in test.groupBy("sentiment").count().collect()}
    assert abs(per["Positive"] - 0.2 * 737) < 1 and abs(per["Negative"] - 0.2 * 263) < 1


def test_split_repeats_under_any_partitioning(spark):
    df = _labelled(spark, 300, 120)
    a = {r.id for r in K.stratified_split(df).filter("split = 'test'").collect()}
    b = {r.id for r in K.stratified_split(df.repartition(5)).filter("split = 'test'").collect()}
    assert a == b


def test_lowest_hashes_are_found_in_narrowing_ranges(spark):
    # Few bits a pass and small ranges, so that several passes are needed; some values repeat.
    values = sorted([(i * 7919 * 2**40) % 2**63 for i in range(500)] + [5] * 40)
    hashes = spark.createDataFrame([(v,) for v in values], "h bigint")
    for n in (1, 30, 41, 250, 540):
        assert K._nth_lowest(hashes, n, bits=4, few=3) == values[n - 1]


def test_split_does_not_shuffle_the_rows(spark):
    plan = K.stratified_split(_labelled(spark, 300, 120))._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan


def test_split_ignores_labels_with_a_single_row(spark):
    df = _labelled(spark, 9, 1)
    out = K.stratified_split(df)
    assert out.filter("split = 'test'").count() == 2
    assert out.count() == 10


def test_sample_is_exact_and_repeatable(spark):
    df = _labelled(spark, 500, 200)
    s1 = K.sample_reviews(df, 100, seed=42)
    s2 = K.sample_reviews(df.repartition(3), 100, seed=42)
    ids1 = [r.id for r in s1.collect()]
    assert len(ids1) == 100 == len(set(ids1))
    assert set(ids1) == {r.id for r in s2.collect()}
    assert K.sample_reviews(df, 1000).count() == 700


def test_top_restaurants_ties_by_name(spark):
    df = spark.createDataFrame([("b",), ("a",), ("b",), ("a",), ("c",), (None,), (None,), (None,)],
                               "Restaurant string")
    got = [(r["rank"], r.restaurant_name, r.review_count) for r in K.top_restaurants(df, 2).collect()]
    assert got == [(1, "a", 2), (2, "b", 2)]


def test_stored_top_groups_case_accents_trailing_spaces(spark):
    df = spark.createDataFrame([("Café",), ("cafe ",), ("CAFE",), (" cafe",), (None,), (None,)],
                               "restaurant_name string")
    got = {r.restaurant_name: r.review_count
           for r in K.top_restaurants_ignoring_case(df).collect()}
    assert got["CAFE"] == 3 and got[None] == 2 and got[" cafe"] == 1


def test_invalid_rating_samples(spark):
    rows = [(i, v) for i, v in enumerate(["x", "10", None, "3", "0", "-1", "Like", "", "7", "a",
                                          "b", "c", "99", "6", "5.5"])]
    df = spark.createDataFrame(rows, "row_no bigint, Rating string")
    got = [(r.kind, r.row_no) for r in K.invalid_rating_samples(df).collect()]
    assert [i for k, i in got if k == "non_numeric"] == [0, 2, 6, 7, 9]
    assert [i for k, i in got if k == "out_of_range"] == [1, 4, 5, 8, 12]
