"""Porter stems worked out by hand from the 1980 paper and the toolkit variant's rules."""

import pytest

from tastemeter.functions.porter import measure, stem

CASES = {
    "caresses": "caress", "ponies": "poni", "hopping": "hop", "relational": "relat",
    "service": "servic", "delicious": "delici", "friendly": "friendli", "overpriced": "overpr",
    "waiter": "waiter", "price": "price", "minutes": "minut", "dishes": "dish",
    "tasty": "tasti", "chars": "char", "dont": "dont", "wait": "wait", "cold": "cold",
    "food": "food",
    # departures of the toolkit variant from the paper
    "ties": "tie", "died": "die", "dying": "die", "skies": "sky", "news": "news",
    "delay": "delay", "pricey": "pricey", "innings": "inning", "proceed": "proceed",
    # classic examples from the paper
    "caress": "caress", "cats": "cat", "feed": "feed", "agreed": "agre", "plastered": "plaster",
    "motoring": "motor", "sing": "sing", "conflated": "conflat", "troubled": "troubl",
    "sized": "size", "hopeful": "hope", "goodness": "good", "triplicate": "triplic",
    "formality": "formal", "sensitivity": "sensit", "rational": "ration", "controll": "control",
    "roll": "roll", "generalization": "gener", "oscillators": "oscil",
}


@pytest.mark.parametrize("word,expected", sorted(CASES.items()))
def test_stem(word, expected):
    assert stem(word) == expected


def test_short_words_unchanged():
    assert stem("ok") == "ok"
    assert stem("a") == "a"


@pytest.mark.parametrize("word,m", [("tr", 0), ("ee", 0), ("tree", 0), ("y", 0), ("by", 0),
                                    ("trouble", 1), ("oats", 1), ("trees", 1), ("ivy", 1),
                                    ("troubles", 2), ("private", 2), ("oaten", 2),
                                    ("orrery", 2)])
def test_measure(word, m):
    assert measure(word) == m


def test_stems_are_lower_case_letters():
    for w in CASES:
        assert stem(w).isalpha() and stem(w).islower()


def test_runs_of_y():
    assert stem("he" + "y" * 1500).startswith("hey")
    # Each y that follows a consonant is a vowel, so every second one of a run is.
    assert [measure("h" + "y" * n) for n in range(6)] == [0, 0, 1, 1, 2, 2]
