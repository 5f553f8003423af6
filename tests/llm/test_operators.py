"""Corpus operators against brute force on small rows; all texts are made up for the tests."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tastemeter.llm import (benchmarks, language, licenses, mixing, nearest, passages, repeats, secrets,
                            similar, substrings, toxicity)

SCHEMA = "doc_id long, text string, lang string, source string, number string, score double"


def _words(draw, n, size=400):
    return " ".join(f"w{draw.randrange(size)}" for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Copies, near copies, shared passages, repeats within a text, nulls, blanks and a long text."""
    draw = random.Random(5)
    base = [_words(draw, draw.randrange(40, 200)) for _ in range(30)]
    shared = _words(draw, 70)
    near = base[1].split(" ")
    near[7] = "changed"
    texts = [*base, base[0], base[0], " ".join(near), f"a b {shared} c", f"{_words(draw, 9)}\t{shared}\nz é ü",
             shared[3:], None, "", "  \n ", "one", "one", "q" * 700, _words(draw, 6000), shared + " " + shared,
             "same line again " * 90, "x " + "same line again " * 70]
    return [(100 - i, t, "en", None if i % 7 == 0 else f"s{i % 3}", "x", 0.5) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_repeated_bytes_match_brute_force(rows, documents, empty):
    seen, want = set(), {}
    for i, text, *_ in sorted(rows, key=lambda r: r[0]):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for a in range(len(data) - 99):
            if data[a:a + 100] in seen:
                gone[a:a + 100] = b"\1" * 100
            seen.add(data[a:a + 100])
        want[i] = (len(data), sum(gone), len(re.findall(b"\1+", bytes(gone))),
                   bytes(c for c, g in zip(data, gone) if not g))
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept))
           for r in substrings.drop_repeated_bytes(documents).collect()}
    assert got == want and sum(w[1] for w in want.values()) > 1000
    assert substrings.drop_repeated_bytes(empty).count() == 0


@pytest.mark.parametrize("crowd", [repeats.CROWD, 3])
def test_shared_passages_match_brute_force(rows, documents, empty, monkeypatch, crowd):
    monkeypatch.setattr(repeats, "CROWD", crowd)
    first, want = {}, {}
    for i, text, *_ in sorted(rows, key=lambda r: r[0]):
        words = (text or "").encode().split()
        gone = [False] * len(words)
        for a in range(len(words) - 49):
            if first.setdefault(tuple(words[a:a + 50]), i) < i:
                gone[a:a + 50] = [True] * 50
        want[i] = (len(words), sum(gone), b" ".join(w for w, g in zip(words, gone) if not g).decode())
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in passages.drop_shared_passages(documents).collect()}
    assert got == want
    assert passages.drop_shared_passages(empty).count() == 0


def test_rows_that_share_an_id_are_kept_apart(spark):
    text = " ".join(f"x{i}" for i in range(60))
    frame = spark.createDataFrame([(1, text), (1, text), (1, text + " y"), (None, text), (2, "a")],
                                  "doc_id long, text string")
    got = passages.drop_shared_passages(frame).collect()
    assert len(got) == 5
    assert sorted(r.n_removed for r in got if r.doc_id == 1) in ([0, 0, 60], [0, 60, 60])
    assert [r.n_removed for r in got if r.doc_id is None] == [60]


def test_similar_documents_match_all_pairs(rows, documents, empty):
    sets = {}
    for i, text, *_ in rows:
        w = (text or "").encode().split()
        sets[i] = {tuple(w[a:a + 5]) for a in range(max(1, len(w) - 4))} if w else set()
    links = {i: sum(j != i and bool(s) and len(s & t) >= 0.8 * len(s | t) for j, t in sets.items())
             for i, s in sets.items()}
    got = similar.similar_documents(documents).collect()
    assert {r.doc_id: r.links for r in got} == links and sum(links.values()) >= 6
    classes = {r.doc_id: r.class_number for r in got}
    assert classes[100] == classes[70] == classes[69] == 69 and classes[99] == classes[68] == 68
    assert similar.similar_documents(empty).count() == 0


def test_large_paths_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(similar, "BLOCK", 8)
    words = [f"t{i}" for i in range(300)]
    texts = [" ".join([*words[:i], f"new{i}", *words[i + 1:]]) for i in range(0, 60, 2)]
    got = similar.similar_documents(spark.createDataFrame(enumerate(texts), "doc_id long, text string")).collect()
    assert {r.links for r in got} == {29} and {r.class_number for r in got} == {0}


def test_secrets_match_plain_patterns(spark, rows):
    made_up = ['é token = "abcdefgh1" and Password:short api_key: token: abcdefghij', "AKIA" + "B7" * 8 + " AKIA12",
               "0123456789abcdef" * 3 + "g", "passwd='x=1234567'", None, ""]
    frame = spark.createDataFrame(enumerate([*made_up, made_up[0]]), "doc_id long, text string")
    patterns = [("assign", r"""(?a:(?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 8),
                ("access", r"AKIA[A-Z0-9]+", 0, 16), ("hex", r"[0-9a-f]+", 0, 32)]
    ledger = secrets.scan_unseen(frame)
    for row in secrets.findings(frame, ledger, keys=("doc_id", "text")).collect():
        want = sorted((m.start(), rank, m.end(), kind) for rank, (kind, p, group, least) in enumerate(patterns)
                      for m in re.finditer(p, row.text or "") if len(m[group]) >= least)
        assert [tuple(s) for s in row.secrets] == want


def test_ledger_scans_only_what_is_new(spark):
    old = spark.createDataFrame([(1, "token = 'aaaaaaaa1'")], "doc_id long, text string")
    ledger = secrets.scan_unseen(old).withColumn("found", F.map_from_arrays(
        F.map_keys("found"), F.transform(F.map_values("found"), lambda v: F.array().cast(secrets.SPANS))))
    both = old.unionByName(spark.createDataFrame([(2, "token = 'bbbbbbbb2'")], old.schema))
    new = secrets.scan_unseen(both, ledger)
    found = {r.doc_id: len(r.secrets) for r in secrets.findings(both, new).collect()}
    assert found == {1: 0, 2: 1}  # the emptied entry of the first text was taken as it stood
    newer = (secrets.Rule("assign", secrets.RULES[0].pattern, 2, 8, version=2),)
    again = secrets.findings(both, secrets.scan_unseen(both, new, rules=newer), rules=newer)
    assert {r.doc_id: len(r.secrets) for r in again.collect()} == {1: 1, 2: 1}


def test_redaction_cuts_overlapping_spans_once(spark):
    frame = spark.createDataFrame([(1, "a token = " + "0123456789abcdef" * 2 + " z")], "doc_id long, text string")
    found = secrets.findings(frame, secrets.scan_unseen(frame), keys=("text",))
    assert found.select(secrets.redacted(F.col("text"), F.col("secrets"))).first()[0] == "a [secret] z"


def test_licenses_need_their_sentences_in_order(spark):
    grant, kept = (licenses.SENTENCES[s].capitalize() for s in ("mit-grant", "mit-notice-kept"))
    wrapped = f"Some Title\n\n{grant[:50]}\n{grant[51:]}:\n\n{kept}."
    texts = [wrapped, f"{kept}.\n\n{grant}.", "Text.\nReleased under the MIT License.\nMore", None, "", "license?"]
    got = licenses.find_licenses(spark.createDataFrame(enumerate(texts), "doc_id long, text string"))
    assert [r.licenses for r in got.orderBy("doc_id").collect()] == [["MIT"], [], ["MIT"], [], [], []]


GNU = ("This program is free software; you can redistribute it and/or modify\n# it under the terms of the GNU {} as "
       "published by\n# the Free Software Foundation; either version {} of the License, or\n# (at your option) any later version.")
BSD = ("Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the "
       "following conditions are met:\n\n1. Redistributions of source code must retain the above copyright notice.\n"
       "2. Redistributions in binary form must reproduce the above copyright notice.\n")
ENDORSE = "3. Neither the name of the holder nor the names of its\n contributors may be used to endorse or promote products"
VERBATIM = "Everyone is permitted to copy and distribute verbatim copies\n of this license document"


@pytest.mark.parametrize("text, want", [
    ("// SPDX-License-Identifier: MIT", ["MIT"]),
    ("/* SPDX-License-Identifier: (GPL-2.0+ WITH Classpath-exception-2.0) OR EPL-2.0 */", ["EPL-2.0", "GPL-2.0-or-later"]),
    ("The SPDX-License-Identifier: tag is short.", []),
    (' * Licensed under the Apache License, Version 2.0 (the "License");\n * you may not use this file', ["Apache-2.0"]),
    ("This project is licensed under the MIT License.", ["MIT"]),
    ("This project is not licensed under the MIT License.", []),
    ("It was made available to the MIT team.", []),
    ("Licensed under either of\n * Apache License, Version 2.0 (LICENSE-APACHE or http://www.apache.org/licenses/LICENSE-2.0)"
     "\n * MIT license (LICENSE-MIT)\nat your option.", ["Apache-2.0", "MIT"]),
    (GNU.format("General Public License", 2), ["GPL-2.0-or-later"]),
    (GNU.format("Lesser General\n# Public License", 2.1), ["LGPL-2.1-or-later"]),
    (GNU.format("Affero General Public License", 3), ["AGPL-3.0-or-later"]),
    (f"GNU GENERAL PUBLIC LICENSE\n  Version 2, June 1991\n\n {VERBATIM}\n\nHow to Apply These Terms to Your New Programs\n\n"
     f"{GNU.format('General Public License', 2)}", ["GPL-2.0-only"]),
    ("This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0.", ["MPL-2.0"]),
    ("Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted, "
     "provided that the above\ncopyright notice and this permission notice appear in all copies.", ["ISC"]),
    (BSD, ["BSD-2-Clause"]),
    (BSD + ENDORSE, ["BSD-3-Clause"]),
    ("Use of this source code is governed by a BSD-style license.", ["BSD"]),
    ("This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.", ["CC-BY-SA-4.0"]),
    ("Licensed under CC BY-NC 4.0.", ["CC-BY-NC-4.0"]),
    ("This work is licensed under the GNU General Public License, version 3.", ["GPL-3.0-only"]),
])
def test_licenses_of_standard_headers_and_texts(spark, text, want):
    frame = spark.createDataFrame([(1, text)], "doc_id long, text string")
    assert licenses.find_licenses(frame).first().licenses == want


def test_automaton_accepts_exactly_the_substrings():
    sample = "abcabxabcd"
    letters = {c: i + 1 for i, c in enumerate("abcdx")}
    table = language.suffix_automaton(sample, letters)
    for text in {sample[a:b] for a in range(10) for b in range(a + 1, 11)} | {"cc", "xb", "bcab", "dx", "abcx"}:
        state = 1
        for c in text:
            state = table[state, letters[c]] if state else 0
        assert bool(state) == (text in sample)


def test_language_of_odd_texts(spark, empty):
    samples = {"aa": "the house and the garden " * 20, "bb": "das haus und der garten " * 20}
    texts = ["The garden and the house", "DER GARTEN und das Haus! " * 500, None, "", "123 !?", "日本"]
    got = language.identify_language(spark.createDataFrame(enumerate(texts), "doc_id long, text string"), samples)
    assert [r.lang_pred for r in got.orderBy("doc_id").collect()] == ["aa", "bb", "und", "und", "und", "aa"]
    assert language.learn(empty) == {} and language.identify_language(empty, {}).count() == 0


def test_mix_meets_targets_and_reruns_agree(documents, empty):
    draw = random.Random(3)
    sizes = {"b": 100, "a": 400, None: 500}
    assert mixing.source_targets(sizes) == pytest.approx({"a": 800, "b": 200, None: 500})
    spark = documents.sparkSession
    frame = spark.createDataFrame([(i, "w " * draw.randrange(1, 300), f"s{i % 3}") for i in range(900)],
                                  "doc_id long, text string, source string")
    got = mixing.mix_sources(frame).toPandas()
    for _, source in got.groupby("source"):
        assert abs(source["taken"].sum() - source["target"].iloc[0]) < 30
    assert (got["taken"] <= 2 * got["size"]).all()
    again = mixing.mix_sources(frame.repartition(5)).toPandas()
    assert dict(zip(got["doc_id"], got["taken"])) == dict(zip(again["doc_id"], again["taken"]))
    assert mixing.mix_sources(documents).count() == documents.count() and mixing.mix_sources(empty).count() == 0


def test_flight_in_blocks_keeps_totals(spark, monkeypatch):
    monkeypatch.setattr(mixing, "BLOCK", 50)
    frame = spark.range(2000).select(F.col("id").alias("doc_id"), F.lit("s").alias("source"),
                                     F.repeat(F.lit("w "), (1 + F.col("id") % 90).cast("int")).alias("text"))
    got = mixing.mix_sources(frame, share=0.3).agg(F.sum("taken"), F.first("target"), F.count("*")).first()
    assert abs(got[0] - got[1]) < 100 and got[2] == 2000


def test_documents_without_ids_spread_over_the_blocks(spark, monkeypatch):
    flight = mixing._flight

    def small(group):
        assert len(group) < 200, f"{len(group)} documents in one block"
        return flight(group)

    monkeypatch.setattr(mixing, "BLOCK", 50)
    monkeypatch.setattr(mixing, "_flight", small)
    frame = spark.range(2000).select(F.lit(None).cast("long").alias("doc_id"), F.lit("s").alias("source"),
                                     F.concat(F.lit("w "), F.col("id").cast("string")).alias("text"))
    assert mixing.mix_sources(frame, share=0.3).count() == 2000


def test_nearest_vectors_match_brute_force(spark):
    draw = np.random.default_rng(1)
    vectors = draw.normal(size=(300, 8)).round(2)
    vectors[100:160] = vectors[5]  # many equal vectors: ties go to the smaller ids
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1001, [0.0] * 8), (1002, [float("nan")] * 8), (1003, [None] * 8), (1004, [1.0])]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = {}
    for r in nearest.nearest_vectors(frame, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    assert len(got) == 15
    for q, found in got.items():
        scores = (vectors * vectors[q]).sum(axis=1)
        assert found == sorted((i for i in range(300) if i != q), key=lambda i: (-scores[i], i))[:20]
    assert nearest.nearest_vectors(frame.limit(0), F.lit(True)).count() == 0


def test_hashing_finds_most_neighbours_in_a_larger_table(spark):
    draw = np.random.default_rng(2)
    vectors = draw.normal(size=(6000, 16)) + 1.5 * draw.normal(size=(12, 16))[np.arange(6000) % 12]
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    got = nearest.nearest_vectors(frame, F.col("vec_id") % 100 == 0).toPandas()
    hits = 0
    for q, found in got.groupby("query_id"):
        scores = vectors @ vectors[q]
        scores[q] = -np.inf
        hits += len(set(found["vec_id"]) & set(np.argsort(-scores)[:20]))
    assert hits >= 0.9 * 60 * 20


def test_ordinal_regression_orders_held_out_grades():
    draw = random.Random(4)
    texts, grades = [], []
    for _ in range(1500):
        grade = draw.randrange(4)
        texts.append(_words(draw, 60) + " insult" * (grade > 0) + " threat" * (grade > 1) + " slur" * (grade > 2))
        grades.append(grade)
    found = [toxicity.features(t) for t in texts]
    weights, cuts = toxicity.fit(found[:1000], np.array(grades[:1000]))
    severity = toxicity.above(np.array([weights[x].sum() for x in found[1000:]]), cuts).sum(axis=1)
    assert (np.diff(cuts) >= 0).all()
    assert np.abs(severity - grades[1000:]).mean() < 0.4


def test_severity_of_odd_texts(documents, empty):
    model = toxicity.learn(documents, documents.select("doc_id", (F.col("doc_id") % 2).alias("grade")))
    got = {r.doc_id: r for r in toxicity.predict_severity(documents, model).collect()}
    assert len(got) == documents.count() and got[64].severity == 0
    assert toxicity.predict_severity(empty, toxicity.learn(empty, empty.selectExpr("doc_id", "1 as grade"))).count() == 0


def test_benchmark_items_are_found_with_edits(spark, empty):
    draw = random.Random(8)
    item = _words(draw, 80).split()
    edited = [*item[:40], "edit", *item[41:]]
    texts = [f"{_words(draw, 50)} {' '.join(item).upper()}, {_words(draw, 40)}", " ".join(edited), _words(draw, 300),
             " ".join(item[:40]), None, "", " ".join(item * 3)]
    frame = spark.createDataFrame(enumerate(texts), "doc_id long, text string")
    bench = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "too short"), (7, " ".join(item))],
                                  "item_id long, text string")
    for part in (20_000_000, 100):
        got = benchmarks.find_items(frame, bench, part=part).orderBy("doc_id").collect()
        assert [[m.item_id for m in r.matches] for r in got] == [[7], [7], [], [], [], [], [7]]
    assert got[0].matches[0].word == 50 and got[0].matches[0].similarity == 1
    assert benchmarks.find_items(empty, bench.limit(0)).count() == 0


@pytest.mark.parametrize("size", [100, 200, 400])
def test_long_benchmark_items_with_a_replaced_run_match_brute_force(size):
    draw = random.Random(size)
    items = [_words(draw, size, 3000).split() for _ in range(40)]
    index = benchmarks.ItemIndex([(i, " ".join(item)) for i, item in enumerate(items)])

    def shingles(words):
        return Counter(tuple(words[a:a + 5]) for a in range(len(words) - 4))

    hits = 0
    for i, item in enumerate(items):
        run = round(size * (0.085 + 0.03 * (i % 2))) - 4  # similarities of about 0.84 and 0.79
        at = draw.randrange(10, size - run - 10)
        text = [*(f"before{k}" for k in range(9)), *item[:at], *(f"new{k}" for k in range(run)), *item[at + run:], "after"]
        best = max(benchmarks.similarity(shingles(text[a:a + size]), shingles(item)) for a in range(len(text) - size + 1))
        assert set(index.matches(" ".join(text), 0.8)) == ({i} if best >= 0.8 else set())
        hits += best >= 0.8
    assert hits == 20


def test_content_address_is_sha256(spark):
    assert spark.range(1).select(secrets.content_id(F.lit("é"))).first()[0] == hashlib.sha256("é".encode()).hexdigest()


def test_equal_rows_do_not_repeat_each_other(spark):
    """Made-up texts; a row loses what an earlier document or its own text repeats, not what its copies hold."""
    text = " ".join(f"word{i}" for i in range(60))
    rows = spark.createDataFrame([(1, text), (1, text), (2, f"{text} more"), (None, "x" * 300)], "doc_id long, text string")
    got = sorted((r.doc_id or 9, r.n_removed) for r in substrings.drop_repeated_bytes(rows).collect())
    assert got == [(1, 0), (1, 0), (2, len(text)), (9, 299)]


def test_items_under_five_words_are_found_whole(spark):
    rows = spark.createDataFrame([(1, "It was Forty-Two, he said."), (2, "forty and two"), (3, "Two"), (4, None)],
                                 "doc_id long, text string")
    items = spark.createDataFrame([(7, "forty two"), (8, "Two"), (9, "!")], "item_id long, text string")
    found = {r.doc_id: [(m.item_id, m.word) for m in r.matches] for r in benchmarks.find_items(rows, items).collect()}
    assert found == {1: [(7, 2), (8, 3)], 2: [(8, 2)], 3: [(8, 0)], 4: []}
    assert not any(r.matches for r in benchmarks.find_items(rows, items, shortest=5).collect())


@pytest.mark.parametrize("character", "-+ a7é")
def test_licenses_beside_a_million_equal_characters(spark, character):
    """Made-up texts with a licence and a very long run of one character."""
    rows = spark.createDataFrame([(1, f"Released under the MIT License.\n{character * 1_000_000}")], "doc_id long, text string")
    assert licenses.find_licenses(rows).first().licenses == ["MIT"]


def test_small_sources_meet_their_targets(spark):
    """Few documents of very different sizes, as made up here, can still add up to the target."""
    draw = random.Random(12)
    frame = spark.createDataFrame([(i, "w " * int(draw.paretovariate(0.7) * 9 % 9000), f"s{i % 12}") for i in range(600)],
                                  "doc_id long, text string, source string")
    for r in mixing.mix_sources(frame).groupBy("source").agg(F.sum("taken").alias("taken"), F.first("target").alias("target")).collect():
        assert abs(r.taken - r.target) <= 0.005 * r.target + 2
