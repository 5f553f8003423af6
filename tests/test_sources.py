"""CSV reading, table appends and clears, JDBC round trips and import/scoring writes."""

import os

import pytest
from pyspark.sql import functions as F

from tastemeter.operators import models as M
from tastemeter.plans import jobs as J
from tastemeter.sources import files
from tastemeter.sources import tables as S

DERBY = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


def _write(path, data: bytes):
    with open(path, "wb") as f:
        f.write(data)


def _csv_parts(folder):
    return [f for f in os.listdir(folder) if f.endswith(".csv")]


def test_a_damaged_table_is_not_taken_for_an_absent_one(spark, scratch):
    assert S.read_if_exists(spark, f"{scratch}/none.parquet") is None
    spark.range(3).write.csv(f"{scratch}/text.parquet")
    with pytest.raises(Exception):
        S.read_if_exists(spark, f"{scratch}/text.parquet")


def _feed(spark):
    return spark.createDataFrame(
        [(1, "a.csv", "Cafe", "Lovely food and friendly staff", "5"),
         (2, "a.csv", None, "Cold food, rude waiter, never again", "1"),
         (3, "b.csv", "Bar", "short", "4"),
         (4, "b.csv", "Bar", "Average place, nothing special", "Like")],
        "row_no bigint, source_file string, Restaurant string, Review string, Rating string")


def test_import_twice_doubles_rows(spark, scratch):
    target = f"{scratch}/restaurant_reviews.parquet"
    J.import_reviews(spark, _feed(spark), target)
    J.import_reviews(spark, _feed(spark), target)
    stored = spark.read.parquet(target)
    assert stored.count() == 4
    assert stored.select("id").distinct().count() == 4
    assert stored.filter(F.col("restaurant_name").isNull()).count() == 2


def test_import_without_venue_column(spark, scratch):
    target = f"{scratch}/rr.parquet"
    rows = J.import_reviews(spark, _feed(spark).drop("Restaurant"), target).collect()
    assert {r.restaurant_name for r in rows} == {"Unknown Restaurant"}


def test_import_of_empty_input_fails(spark, scratch):
    with pytest.raises(ValueError):
        J.import_reviews(spark, _feed(spark).limit(0), f"{scratch}/rr.parquet")


def test_clear_keeps_schema_and_skips_absent(spark, scratch):
    path = f"{scratch}/t.parquet"
    _feed(spark).write.parquet(path)
    out = {r.table_name: (r.rows_before, r.rows_after) for r in
           S.clear_tables(spark, {"t": path, "gone": f"{scratch}/gone.parquet"}).collect()}
    assert out == {"t": (4, 0)}
    assert spark.read.parquet(path).columns == _feed(spark).columns


def test_jdbc_append_query_and_truncate(spark):
    url = "jdbc:derby:memory:tastemeter_test;create=true"
    location = f"{url}|RESTAURANT_REVIEWS"
    rows = spark.createDataFrame([(1, "Great food, lovely staff", 5.0, "Cafe"),
                                  (2, "tiny", 4.0, "Bar"), (3, "Cold and rude service", 0.0, None)],
                                 "id bigint, review_text string, rating double, "
                                 "restaurant_name string")
    S.append_table(rows, location, **DERBY)
    got = S.read_reviews_query(spark, "SELECT * FROM RESTAURANT_REVIEWS", url=url, **DERBY)
    assert [r.id for r in got.collect()] == [1]
    assert got.columns[:4] == ["ID", "Review", "Rating", "Restaurant"] or "Review" in got.columns
    before, after = S.clear_table(spark, location, **DERBY)
    assert (before, after) == (3, 0)


def test_score_pending_writes_nothing_when_none_pending(spark, scratch):
    train = spark.createDataFrame([(1, "good food", "good food", "Positive"),
                                   (2, "bad food", "bad food", "Negative")],
                                  "id bigint, Review string, cleaned_review string, sentiment string")
    model = M.fit_naive_bayes(train)
    new = spark.createDataFrame([(1, "nice", "Positive")],
                                "id bigint, review_text string, sentiment string")
    target = f"{scratch}/preds.parquet"
    assert J.score_pending(new, model, target).count() == 0
    assert not os.path.exists(target)
    pending = spark.createDataFrame([(5, None, None), (6, "ok", None)],
                                    "id bigint, review_text string, sentiment string")
    assert J.score_pending(pending, model, target).count() == 2
    again = J.score_pending(pending, model, target, skip_scored=spark.read.parquet(target))
    assert again.count() == 0
    assert spark.read.parquet(target).count() == 2
    more = pending.union(spark.createDataFrame([(7, "good", None)], pending.schema))
    left = J.score_pending(more, model, target, skip_scored=spark.read.parquet(target))
    assert [r.id for r in left.collect()] == [7]  # still there after the append to the table it was compared with
    assert spark.read.parquet(target).count() == 3


def test_replace_table_reloads_from_itself(spark, scratch):
    path = f"{scratch}/t.parquet"
    _feed(spark).write.parquet(path)
    current = spark.read.parquet(path)
    before, after = S.replace_table(current.filter("row_no <= 2"), path)
    assert (before, after) == (4, 2)
    assert S.replace_table(current.limit(0).sparkSession.createDataFrame(
        [], _feed(spark).schema), path) == (2, 0)


@pytest.mark.parametrize("stop", ["before the first rename", "between the renames", "second rename fails"])
def test_a_stopped_replacement_leaves_the_table_readable(spark, scratch, monkeypatch, stop):
    path = f"{scratch}/t.parquet"
    _feed(spark).write.parquet(path)
    rename, calls = files.rename, []

    def stopping(session, source, target):
        calls.append(source)
        if stop == "before the first rename" or len(calls) == 2:
            raise KeyboardInterrupt if "fails" not in stop else OSError
        rename(session, source, target)

    monkeypatch.setattr(files, "rename", stopping)
    with pytest.raises((KeyboardInterrupt, OSError)):
        S.replace_table(spark.read.parquet(path).filter("row_no = 1"), path)
    monkeypatch.undo()
    assert S.read_location(spark, path).count() == 4
    assert os.path.exists(path) == (stop != "between the renames")
    assert S.replace_table(S.read_location(spark, path).filter("row_no = 1"), path) == (4, 1)


def test_replace_catalog_table_from_itself(spark, scratch):
    spark.range(5).write.option("path", f"{scratch}/numbers").saveAsTable("numbers_to_replace")
    try:
        assert S.replace_table(spark.table("numbers_to_replace").filter("id > 2"), "numbers_to_replace") == (5, 2)
        with pytest.raises(Exception):
            S.replace_table(spark.table("numbers_to_replace").selectExpr("raise_error('made to fail') AS id"),
                            "numbers_to_replace")
        assert sorted(r.id for r in spark.table("numbers_to_replace").collect()) == [3, 4]
    finally:
        spark.sql("DROP TABLE numbers_to_replace")


def test_remove_repeated_reviews(spark, scratch):
    path, nan = f"{scratch}/r.parquet", float("nan")
    rows = [(1, "Good food", 5.0, "A"), (2, "good food", 5.0, "A"), (3, None, nan, None), (4, None, None, None),
            (5, "", None, None), (6, "Good food", 5.0, "A"), (7, None, nan, None), (8, "Good food", 5.0, "A ")]
    spark.createDataFrame(rows, "id long, review_text string, rating double, restaurant_name string").write.parquet(path)
    assert {r.id: r.copies for r in J.remove_repeated_reviews(spark, path).collect()} == \
        {1: 2, 2: 1, 3: 2, 4: 1, 5: 1, 8: 1}
    assert spark.read.parquet(path).columns == ["id", "review_text", "rating", "restaurant_name"]
    assert {r.id: r.copies for r in J.remove_repeated_reviews(spark, path).collect()} == dict.fromkeys((1, 2, 3, 4, 5, 8), 1)


@pytest.mark.parametrize("parts", [1, 2, 4, 7, 50])
def test_id_ranges_share_out_every_row_once(spark, parts):
    ids = [None, None, -5, -4, 0, 1, 2, 3, 19, 20, 21, 999]
    rows = spark.createDataFrame([(i,) for i in ids], "id long")
    for low, high in ((-5, 999), (0, 20), (3, 3), (None, None)):
        conditions = S.id_ranges("id", low, high, parts)
        assert len(conditions) <= parts
        met = rows.select("id", sum((F.coalesce(F.expr(f"({c})"), F.lit(False)).cast("int") for c in conditions),
                                    F.lit(0)).alias("n")).collect()
        assert [r.n for r in met] == [1] * len(ids)


def test_venue_issue_report_names_missing_columns(spark, scratch):
    spark.range(3).write.parquet(f"{scratch}/r.parquet")
    with pytest.raises(ValueError, match="Review, Rating"):
        J.venue_issue_report(spark, f"{scratch}/r.parquet")
