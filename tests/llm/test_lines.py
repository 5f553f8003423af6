"""Common lines against a plain count; all texts are made up for the tests."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tastemeter.llm import lines

SCHEMA = "doc_id long, text string, line string, last int"
SPACE = " \t\n\x0b\x0c\r"


def _lower(text):
    return "".join(c.lower() if c.isascii() else c for c in text)


def _plain(rows, least):
    found = defaultdict(set)
    for i, text, *_ in rows:
        for line in (text or "").split("\n"):
            found[_lower(line.strip(SPACE))].add(i)
    out = []
    for i, text, *_ in rows:
        all_lines = (text or "").split("\n")
        kept = [x for x in all_lines for key in [_lower(x.strip(SPACE))]
                if len(key) < 40 or len(found[key]) < least or i == max(found[key])]
        out.append((i, len(all_lines), len(all_lines) - len(kept), "\n".join(kept)))
    return sorted(out)


def _rows():
    draw = random.Random(8)
    pool = [f"Line {i} " + "é" * (i % 3) + "x" * draw.randrange(28, 50) for i in range(40)]
    texts = ["\n".join(draw.choice([str.upper, str, str.lower])(draw.choice(pool)) + draw.choice(["", " \t", "\r", " "])
                       for _ in range(draw.randrange(1, 12))) for _ in range(90)]
    texts += [None, "", "\n\n", "y" * 1_000_000, "\n".join([pool[3]] * 5000), "short\n" * 20, *["Common " * 9] * 30]
    rows = [(i * 7 % 1009, t, "a", 1) for i, t in enumerate(texts)]
    return rows + rows[:5]


@pytest.mark.parametrize("least, batches", [(5, 5), (2, 1), (9, 3)])
def test_common_lines_match_a_plain_count(spark, least, batches):
    rows = _rows()
    found = lines.drop_common_lines(spark.createDataFrame(rows, SCHEMA).repartition(4), least=least, batches=batches)
    got = sorted(tuple(r) for r in found.collect())
    assert got == _plain(rows, least) and sum(r[2] for r in got) > 50


def test_rows_without_an_id_and_no_rows(spark):
    text = "This line is long enough to count as a common one."
    rows = [(None, text, "", 0), (1, text, "", 0), (2, text, "", 0)]
    found = lines.drop_common_lines(spark.createDataFrame(rows, SCHEMA), least=3).collect()
    assert {(r.doc_id, r.kept) for r in found} == {(None, ""), (1, ""), (2, text)}
    assert lines.drop_common_lines(spark.createDataFrame([], SCHEMA)).count() == 0


def test_runs_are_merged_and_leave_out_settled_lines(spark, scratch):
    runs = lines.LineRuns(spark, scratch, least=3, fanout=2)
    batches = [[(b"a", 9), (b"a", 8), (b"a", 7), (b"b", 9)], [(b"a", 6), (b"b", 5)], [(b"a", 10), (b"b", 4), (b"c", 1)]]
    sizes = []
    for batch in batches:
        runs.add(spark.createDataFrame(batch, "line binary, doc_id long"))
        sizes.append([spark.table(t).count() for level in runs.levels for t in level])
    assert [len(level) for level in runs.levels] == [1, 1] and sizes == [[2], [2], [3, 2]]
    assert {(bytes(r.line), r.last) for r in runs.common().collect()} == {(b"a", 10), (b"b", 9)}
    runs.close()
    assert not [t for t in spark.catalog.listTables() if t.name.startswith(runs.name)]
