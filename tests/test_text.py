"""Tokens, stop words and cleaned text on hand-worked reviews."""

import pytest

from tastemeter.operators import insights as I
from tastemeter.operators import text as X

# Made-up review texts for the test, with the tokens and cleaned text they give.
CASES = [
    (None, [], ""),
    ("ten chars.", ["ten", "chars"], "ten char"),
    ("ok         ", ["ok"], ""),
    ("      \t\t\t\t\t\t", [], ""),
    ("12345 !!! 678", [], ""),
    ("The dishes were NOT tasty!", ["the", "dishes", "were", "not", "tasty"], "dish tasti"),
    ("good,bad café", ["goodbad", "caf"], "goodbad caf"),
    ("Don't wait 20 minutes", ["dont", "wait", "minutes"], "dont wait minut"),
    ("cold food\ncold", ["cold", "food", "cold"], "cold food cold"),
    ("Приятное место 🍕 great　food", ["great", "food"], "great food"),
]


def _df(spark):
    return spark.createDataFrame([(i, t) for i, (t, _, _) in enumerate(CASES)],
                                 "id bigint, Review string")


def test_tokens(spark):
    got = {r.id: r.tokens for r in X.tokenize(_df(spark)).collect()}
    assert got == {i: toks for i, (_, toks, _) in enumerate(CASES)}


def test_cleaned_review(spark):
    got = {r.id: r.cleaned_review for r in X.preprocess_text(_df(spark)).collect()}
    assert got == {i: c for i, (_, _, c) in enumerate(CASES)}


def test_cleaned_review_alphabet(spark):
    for r in X.preprocess_text(_df(spark)).collect():
        assert all(ch == " " or "a" <= ch <= "z" for ch in r.cleaned_review)
        assert "  " not in r.cleaned_review and r.cleaned_review == r.cleaned_review.strip()


def test_stems_keep_nulls_empties_order_and_repeats(spark):
    df = spark.createDataFrame(
        [(1, None), (2, []), (3, ["running", None, "caresses", "running"]), (4, ["ponies"])],
        "id int, t array<string>")
    got = {r.id: r.s for r in df.select("id", X.porter_stems("t").alias("s")).collect()}
    assert got == {1: None, 2: [], 3: ["run", None, "caress", "run"], 4: ["poni"]}


def test_stems_of_a_sliced_batch(spark):
    # Many rows in one partition, so Arrow batches start at non-zero offsets.
    rows = [(i, ["ponies", "running"][: i % 3]) for i in range(25_000)]
    df = spark.createDataFrame(rows, "id int, t array<string>").coalesce(1)
    got = {r.id: r.s for r in df.select("id", X.porter_stems("t").alias("s")).collect()}
    want = {i: ["poni", "run"][: i % 3] for i in range(25_000)}
    assert got == want


def test_remove_stopwords_keeps_order_and_repeats(spark):
    df = spark.createDataFrame([(1, ["the", "food", "was", "not", "good", "food", "ok", "dont"])],
                               "id bigint, tokens array<string>")
    assert X.remove_stopwords(df).first().tokens == ["food", "good", "food", "dont"]


def test_word_stems_counts_occurrences(spark):
    df = spark.createDataFrame([(1, "Tasty tasty food"), (2, "tasty dishes")],
                               "id bigint, Review string")
    got = {r.word: (r.stem, r.occurrences) for r in X.word_stems(df).collect()}
    assert got == {"tasty": ("tasti", 3), "food": ("food", 1), "dishes": ("dish", 2 - 1)}


def test_shorten_names(spark):
    df = spark.createDataFrame([("A" * 25,), ("B" * 26,), ("Ünïcödé Bistro and Lounge Bar",)],
                               "Restaurant string")
    got = {r.Restaurant: r.short_name for r in X.shorten_names(df).collect()}
    assert got["A" * 25] == "A" * 25
    assert got["B" * 26] == "B" * 22 + "..."
    assert got["Ünïcödé Bistro and Lounge Bar"] == "Ünïcödé Bistro and Lou..."


ISSUES = [
    ("Rather small plate of prawns.", {"slow_service", "poor_food", "dirty"}, set()),
    ("Overpriced and not worth it.", set(), {"expensive"}),
    ("Filthy tables everywhere.", set(), {"dirty"}),
    ("Cold, bland and overcooked food.", {"poor_food"}, {"poor_food"}),
]


def test_clean_keyword():
    assert I.clean_keyword("not worth") == "worth"
    assert I.clean_keyword("value for money") == "valu money"
    assert I.clean_keyword("service") == "servic"
    assert I.clean_keyword("bug") == "bug"


@pytest.mark.parametrize("character", "y-a 7é\n")
def test_a_million_equal_characters(spark, character):
    """Made-up texts of one repeated character pass through every text step."""
    text = character * 1_000_000
    rows = spark.createDataFrame([(f"good {text} food", text)], "Review string, other string")
    assert X.preprocess_text(rows).first().cleaned_review.startswith("good")
    assert X.preprocess_text(rows, "other").count() == 1
    assert X.word_stems(rows).filter("word = 'good'").first().occurrences == 1
