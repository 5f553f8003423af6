"""The stored ledger of the secret scan, and texts with very many secrets.  All secrets are made up."""

import re

from pyspark.sql import functions as F

from tastemeter.llm import secrets


def _found(versions, ledger, **rules):
    return {r.doc_id: [(s.kind, s.start, s.stop) for s in r.secrets]
            for r in secrets.findings(versions, ledger, **rules).collect()}


def test_stored_ledger_gains_only_what_it_lacks(spark, scratch):
    first = spark.createDataFrame([(1, "token = 'aaaaaaaa1'"), (2, "plain"), (3, "plain"), (4, None)],
                                  "doc_id long, text string")
    place = f"{scratch}/ledger"
    assert secrets.update_ledger(first, place).count() == 3
    assert secrets.update_ledger(first, place).count() == 3  # nothing new
    both = first.unionByName(spark.createDataFrame([(5, "token = 'aaaaaaaa1'"), (6, "token = 'bbbbbbbb2' " + "0f" * 16)],
                                                   first.schema))
    ledger = secrets.update_ledger(both, place)
    assert ledger.count() == 4
    want = {1: [("assign", 0, 18)], 2: [], 3: [], 4: [], 5: [("assign", 0, 18)], 6: [("assign", 0, 18), ("hex", 20, 52)]}
    assert _found(both, ledger) == want
    newer = (secrets.Rule("assign", secrets.RULES[0].pattern, 2, 8, version=2), *secrets.RULES[1:])
    added = secrets.new_entries(both, ledger, rules=newer)
    assert {tuple(r.found) for r in added.collect()} == {("assign@2",)}  # texts are read by the changed rule alone
    assert _found(both, secrets.update_ledger(both, place, rules=newer), rules=newer) == want
    assert _found(both, ledger.unionByName(ledger)) == want  # entries that were added twice


def test_many_unread_contents_are_joined_without_a_broadcast(spark, monkeypatch):
    rows = spark.range(40).select(F.col("id").alias("doc_id"), F.concat(F.lit("secret: numbered"), "id").alias("text"))
    ledger = secrets.scan_unseen(rows.filter("doc_id < 10"))
    want = _found(rows, secrets.scan_unseen(rows, ledger))
    monkeypatch.setattr(secrets, "FEW", 3)
    assert _found(rows, secrets.scan_unseen(rows, ledger)) == want
    assert all(len(v) == 1 for v in want.values())


def test_a_line_of_very_many_secrets(spark):
    text = " ".join(f"{i:032x}" if i % 3 else f"é token={i:09d}" for i in range(20_000))
    rows = spark.createDataFrame([(1, text)], "doc_id long, text string")
    got = _found(rows, secrets.scan_unseen(rows))[1]
    assert [g[1:] for g in got] == [m.span() for m in re.finditer(r"[0-9a-f]{32}|token=[0-9]+", text)]
