"""Prepare a corpus for training: from raw ``documents`` to packed sequences.

Each stage takes ``(spark, docs, folder)`` and returns the documents it keeps,
or for the last stage the packed pieces.  ``run`` writes every stage's result to
the session's shared checkpoint folder and hands the written table on, so a lost
executor never sets the work back by more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm import language_id, line_quality, packing, pseudonyms, simhash
from marketlens.llm.jobs import pseudonym_key, tokenizer_path
from marketlens.session import materialize, run_folder


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the line model, trained on all labels, finds more likely good than bad."""
    model = line_quality.fit(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return docs.where(line_quality.scored(model, F.col("text")) >= 0.5)


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in a language that the labelled ones teach; ``lang`` is filled in where it is missing.

    Without any labelled document nothing can be told apart, and all stay.
    """
    model = language_id.fit(docs)
    if not model.languages:
        return docs
    found = docs.select(F.struct(*docs.columns).alias("doc"), language_id.detect(model, F.col("text")).alias("found"))
    return (found.where(F.col("found.lang_pred") != language_id.UNKNOWN)
            .select(F.col("doc").withField("lang", F.coalesce("doc.lang", "found.lang_pred")).alias("doc")).select("doc.*"))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each near-duplicate group: the one with the smallest id, or any where none has an id.

    Rows are told apart by a number of their own, as ids may be missing or
    repeated.  The numbered rows are written first, so that a number stays with its row.
    """
    rows = materialize(docs.select(F.monotonically_increasing_id().alias("row"), F.struct(*docs.columns).alias("doc")),
                       run_folder(spark, "numbered"))
    groups = simhash.near_duplicates(rows, words=4, distance=4, text="doc.text", key="row")
    order = F.struct(F.col("doc.doc_id").isNull(), "doc.doc_id", "row")
    kept = (groups.select(F.col("doc_id").alias("row"), "component_id").join(rows.select("row", order.alias("order")), "row")
            .groupBy("component_id").agg(F.min("order")["row"].alias("row")))
    return rows.join(kept, "row", "left_semi").select("doc.*")


def without_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with pseudonyms in place of personal data, and their length brought up to date."""
    return (docs.withColumn("text", pseudonyms.pseudonymized(F.col("text"), pseudonym_key())["text"])
            .withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns))


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token sequences of up to 2048 ids, as pieces of documents."""
    return packing.pack(docs, tokenizer_path("byte_bpe_50k.json"), end_id=1, size=2048)


STAGES = [("quality", good_quality), ("language", known_language), ("near_duplicates", without_near_duplicates),
          ("personal_data", without_personal_data), ("packing", packed)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``."""
    place = run_folder(spark, "corpus")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), f"{place}/{name}")
    return docs
