"""Stem-dependent queries against plain-Python versions of their rules.

They run on the smallest tables and on the odd tables (nulls, repeated rows and
keys, texts that clean to nothing).

The Python versions restate each rule directly over rows read with PyArrow;
only the Porter stemmer (tested on its own) is shared.
"""

import math
import os
import re
import unicodedata
from collections import Counter
from datetime import datetime

import numpy as np
import pyarrow.parquet as pq
import pytest
from tastemeter.functions.porter import stem
from tastemeter.functions.text import STOP_WORDS
from tastemeter.operators.audit import audit_labels
from tastemeter.plans import queries as Q
from tests.conftest import data_root

# Every character Python counts as whitespace (29 of them).
_WS = "".join(chr(c) for c in range(0x110000) if chr(c).isspace())


def _lenient(raw):
    if raw is None or any(w in raw.lower() for w in ("like", "review", "nan")):
        return None
    m = re.search(r"[0-9]+\.?[0-9]*", raw)
    if not m:
        return None
    v = float(m.group(0))
    return v if 1 <= v <= 5 else None


def _usable(text):
    return text is not None and any(ch not in _WS for ch in text) and len(text) > 10


def _clean(text):
    if text is None:
        return ""
    kept = "".join(ch for ch in text.lower() if ("a" <= ch <= "z") or ch in _WS)
    toks = [t for t in re.split("[" + re.escape(_WS) + "]+", kept) if t]
    toks = [t for t in toks if len(t) >= 3 and t not in set(STOP_WORDS)]
    return " ".join(stem(t) for t in toks)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return os.path.join(data_root(), request.param)


@pytest.fixture(scope="module")
def prepared_rows(folder):
    feed = pq.read_table(os.path.join(folder, "review_feed.parquet")).to_pylist()
    rows = []
    for r in feed:
        v = _lenient(r["Rating"])
        if v is None or not _usable(r["Review"]) or v == 3:
            continue
        rows.append({"id": r["row_no"], "Review": r["Review"], "Rating": v,
                     "cleaned_review": _clean(r["Review"]),
                     "sentiment": "Positive" if v > 3 else "Negative"})
    return rows


def test_prepare_reviews(spark, folder, prepared_rows):
    got = {r.id: (r.Rating, r.cleaned_review, r.sentiment)
           for r in Q.prepare_reviews(spark, folder).collect()}
    want = {r["id"]: (r["Rating"], r["cleaned_review"], r["sentiment"]) for r in prepared_rows}
    assert got == want


def _stem_hit(text, keywords):
    padded = f" {text} "
    for k in keywords:
        c = _clean(k)
        if c and f" {c} " in padded:
            return True
    return False


def test_top_words(spark, folder, prepared_rows):
    got = [(r.sentiment, r["rank"], r.Word, r.Frequency) for r in Q.top_words(spark, folder).collect()]
    want = []
    for s in ("Negative", "Positive"):
        c = Counter(w for r in prepared_rows if r["sentiment"] == s
                    for w in r["cleaned_review"].split(" ") if len(w) >= 3)
        ranked = sorted(c.items(), key=lambda kv: (-kv[1], kv[0]))[:20]
        want += [(s, i, w, n) for i, (w, n) in enumerate(ranked, start=1)]
    assert sorted(got) == sorted(want)


def test_count_vocabulary_and_idf(spark, folder, prepared_rows):
    count, docs = Counter(), Counter()
    for r in prepared_rows:
        terms = [w for w in r["cleaned_review"].split(" ") if len(w) >= 2]
        count.update(terms)
        docs.update(set(terms))
    kept = sorted(sorted(count, key=lambda t: (-count[t], t))[:9000])
    got = [(r.term, r["index"], r["count"], r.doc_freq)
           for r in Q.count_vocabulary(spark, folder).orderBy("index").collect()]
    assert got == [(t, i, count[t], docs[t]) for i, t in enumerate(kept)]
    n = len(prepared_rows)
    idf = {r.term: r.idf for r in Q.tfidf_weights(spark, folder).collect()}
    for t in list(idf)[:50]:
        assert idf[t] == pytest.approx(math.log((1 + n) / (1 + docs[t])) + 1)


def test_word_stems(spark, folder):
    feed = pq.read_table(os.path.join(folder, "review_feed.parquet")).to_pylist()
    c = Counter()
    for r in feed:
        text = r["Review"] or ""
        kept = "".join(ch for ch in text.lower() if ("a" <= ch <= "z") or ch in _WS)
        toks = [t for t in re.split("[" + re.escape(_WS) + "]+", kept) if t]
        c.update(t for t in toks if len(t) >= 3 and t not in set(STOP_WORDS))
    got = {r.word: (r.stem, r.occurrences) for r in Q.word_stems(spark, folder).collect()}
    assert got == {w: (stem(w), n) for w, n in c.items()}


def test_stratified_split_properties(spark, folder, prepared_rows):
    rows = Q.stratified_split(spark, folder).collect()
    assert sorted(r.id for r in rows) == sorted(r["id"] for r in prepared_rows)
    n = len(rows)
    test = [r for r in rows if r.split == "test"]
    assert len(test) == math.ceil(0.2 * n)
    for s in ("Positive", "Negative"):
        total = sum(r.sentiment == s for r in rows)
        assert abs(sum(r.sentiment == s for r in test) - 0.2 * total) < 1


def _month(raw):
    for pattern, order in ((r"(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})", (2, 0, 1, 3, 4)),
                           (r"(\d{4})-(\d{1,2})-(\d{1,2}) (\d{1,2}):(\d{2}):(\d{2})", range(6))):
        if m := re.fullmatch(pattern, raw or "", re.ASCII):
            try:
                return datetime(*(int(m.groups()[i]) for i in order)).strftime("%Y-%m")
            except ValueError:
                return None


def test_unify_venue_names(spark, folder):
    lines = Counter(r["Restaurant"] for r in pq.read_table(os.path.join(folder, "review_feed.parquet")).to_pylist())
    del lines[None]
    venues = {}
    for name in lines:
        bare = "".join(c for c in unicodedata.normalize("NFD", name.casefold()) if not unicodedata.combining(c))
        venues.setdefault(" ".join(bare.split()), []).append(name)
    want = {name: (min(names, key=lambda n: (-lines[n], n)).strip(), lines[name], sum(lines[n] for n in names))
            for names in venues.values() for name in names}
    got = {r.Restaurant: (r.venue, r.line_count, r.venue_lines) for r in Q.unify_venue_names(spark, folder).collect()}
    assert got == want and len(venues) < len(lines)


def _judged_by_others(rows, copies):
    """Naive Bayes of all rows that are not copies of the judged one."""
    words = [Counter(w for w in r["cleaned_review"].split(" ") if len(w) >= 2) for r in rows]
    totals = sum(words, Counter())
    terms = set(sorted(totals, key=lambda t: (-totals[t], t))[:9000])
    seen, lines = {}, Counter()  # both by label, for all rows and for the copies of each
    for r, mine, own in zip(rows, words, copies):
        for key in ((r["sentiment"], "all"), (r["sentiment"], own)):
            seen.setdefault(key, Counter()).update({t: k for t, k in mine.items() if t in terms})
            lines[key] += 1
    sizes = {key: sum(counts.values()) for key, counts in seen.items()}
    out = {}
    for r, mine, own in zip(rows, words, copies):
        joint = {}
        for label in ("Negative", "Positive"):
            every, same = (label, "all"), (label, own)
            others = lines[every] - lines[same]
            if others:
                size = sizes[every] - sizes.get(same, 0) + len(terms)
                joint[label] = math.log(others) + sum(
                    k * math.log((seen[every][t] - seen.get(same, {}).get(t, 0) + 1) / size)
                    for t, k in mine.items() if t in terms)
        if len(joint) < 2:
            out[r["id"]] = (*joint, float("Positive" in joint)) if joint else (None, None)
        else:
            gap = joint["Positive"] - joint["Negative"]
            out[r["id"]] = ("Positive" if gap > 0 else "Negative", math.exp(min(gap, 0)) / (1 + math.exp(-abs(gap))))
    return out


def test_audit_star_labels(spark, folder, prepared_rows):
    feed = pq.read_table(os.path.join(folder, "review_feed.parquet")).to_pylist()
    lines = {r["row_no"]: tuple(v for k, v in r.items() if k not in ("row_no", "source_file")) for r in feed}
    want = _judged_by_others(prepared_rows, [lines[r["id"]] for r in prepared_rows])
    got = {r.id: r for r in Q.audit_star_labels(spark, folder).collect()}
    assert got.keys() == want.keys()
    for r in prepared_rows:
        row, (predicted, p) = got[r["id"]], want[r["id"]]
        assert (row.Rating, row.sentiment, row.predicted) == (r["Rating"], r["sentiment"], predicted)
        assert math.isclose(row.p_positive, p, rel_tol=1e-9, abs_tol=1e-12)
        assert row.conflict == (predicted != r["sentiment"])


@pytest.mark.parametrize("rows", [
    [],
    [("good food", "Positive", "a")],
    [("good food", "Positive", "a"), ("good food", "Positive", "a")],
    [("good food", "Positive", "a"), ("", "Positive", "b")],
    [("good food", "Positive", "a"), ("bad food", "Negative", "b"), ("bad bad", "Negative", "b")],
    [("", "Positive", "a"), ("", "Negative", "b"), ("", "Negative", "c")],
    [("nice", "Positive", "a"), ("nice", "Negative", "b"), ("nice", "Negative", "c"), ("rude", "Positive", "d")],
])
def test_audit_of_few_rows(spark, rows):
    """Too few other rows, copies, texts without terms."""
    made = [{"id": i, "Rating": 5.0, "cleaned_review": t, "sentiment": s} for i, (t, s, _) in enumerate(rows)]
    df = spark.createDataFrame([(*m.values(), r[2]) for m, r in zip(made, rows)],
                               "id long, Rating double, cleaned_review string, sentiment string, copy string")
    want = _judged_by_others(made, [r[2] for r in rows])
    got = {r.id: (r.predicted, r.p_positive) for r in audit_labels(df, "copy").collect()}
    assert {i: (a, p if p is None else round(p, 9)) for i, (a, p) in got.items()} == \
        {i: (a, p if p is None else round(p, 9)) for i, (a, p) in want.items()}


def test_audit_shuffles_no_terms(spark, capsys):
    # Made-up reviews.
    df = spark.createDataFrame([(1, 5.0, "good food", "Positive", "a"), (2, 1.0, "bad food", "Negative", "b")],
                               "id bigint, Rating double, cleaned_review string, sentiment string, copy string")
    audit_labels(df, "copy").explain()
    plan = capsys.readouterr().out
    assert "Physical Plan" in plan
    assert not [line for line in plan.splitlines() if "hashpartitioning" in line and "term#" in line]
