"""Each pipeline stage on odd rows: columns stay, clean documents stay, decisions take effect."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline


@pytest.fixture
def folder(spark, scratch):
    """A small corpus made up for the test, with columns named like the operators' own."""
    draw = random.Random(6)
    text = [" ".join(draw.choice("the and of house garden river stone".split()) + str(draw.randrange(99)).translate(
        str.maketrans("0123456789", "abcdefghij")) for _ in range(120)) for _ in range(12)]
    item = " ".join(text[0].split()[:60])
    texts = [*text, text[3], None, "123", f"{text[4]} token = 'abcdefgh12'", ""]
    spark.createDataFrame([(i, t, "en", "s", len(t or ""), i, "n") for i, t in enumerate(texts)],
                          "doc_id long, text string, lang string, source string, n_chars long, number int, matches string"
                          ).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    return scratch


def test_stages(spark, folder):
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    kept = []
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, documents, folder)
        assert out.columns[:7] == documents.columns[:7]
        assert stage(spark, documents.limit(0), folder).count() == 0
        out.write.parquet(f"{folder}/{name}")
        documents = spark.read.parquet(f"{folder}/{name}")
        kept.append({r.doc_id for r in documents.collect()})
    language = set(range(13)) | {15}
    assert kept[0] == language
    assert kept[1] == language - {12, 15}  # a copy, and a text that adds two words to another
    assert kept[2] == kept[3] == set(range(1, 12))
    assert documents.filter("copies < 1").count() == 0


def test_texts_with_letters_stay_where_none_is_labelled(spark, folder):
    documents = spark.read.parquet(f"{folder}/documents.parquet").withColumn("lang", F.lit(None).cast("string"))
    kept = corpus_pipeline.known_language(spark, documents, folder)
    assert kept.columns == documents.columns
    assert {r.doc_id for r in kept.collect()} == set(range(13)) | {15}


def test_run_gives_the_last_stage(spark, folder):
    assert {"doc_id", "text", "copies"} <= set(corpus_pipeline.run(spark, folder).columns)


def test_report_follows_the_stages(spark, folder):
    found = corpus_pipeline.report(spark, folder).orderBy("step").collect()
    assert [r.stage for r in found] == [name for name, _ in corpus_pipeline.STAGES]
    assert [r.documents_in for r in found] == [17, 14, 12, 11, 11]
    assert all(a.documents_out == b.documents_in and a.words_out == b.words_in for a, b in zip(found, found[1:]))
    assert {(r.source, r.lang) for r in found} == {("s", "en")}
