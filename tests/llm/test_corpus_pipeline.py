"""Stages of the corpus pipeline on rows made up for the tests."""

from pyspark.sql import functions as F

import corpus_pipeline

WORDS = "river stone cloud table green horse paper light music bread glass north quiet seven maple orbit".split()


def text(n):
    return " ".join(WORDS[(n * k + k * k) % 16] + str(n) for k in range(1, 40))


def test_one_document_of_each_group_stays_whatever_its_id(spark):
    rows = [(None, text(1)), (None, text(2)), (7, text(3)), (7, text(4)), (None, text(5)), (9, text(5)), (8, text(5)),
            (None, text(6)), (None, text(6)), (3, text(7)), (3, text(7))]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = corpus_pipeline.without_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    want = [(None, text(1)), (None, text(2)), (7, text(3)), (7, text(4)), (8, text(5)), (None, text(6)), (3, text(7))]
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(want, key=str)


def test_language_stage_keeps_columns_and_needs_labels(spark):
    rows = [(n, text(n), "en" if n % 2 else None, f"kept {n}") for n in range(8)] + [(8, None, "en", ""), (9, "12 34", None, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, found string")
    kept = corpus_pipeline.known_language(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect())) == [(n, text(n), "en", f"kept {n}") for n in range(8)]
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    assert corpus_pipeline.known_language(spark, unlabelled, "").count() == len(rows)
