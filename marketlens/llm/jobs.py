"""Jobs over whole tables of training data: ``(spark, folder) -> DataFrame``.

A folder holds ``documents``, ``pages``, ``embeddings`` and ``labels`` as
Parquet.  Tokenizer files come from the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm import (embedding_dedup, language_id, line_quality, nearest, packing, pieces, prefix_bpe,
                            pseudonyms, simhash, token_store, url_filter, whitening)
from marketlens.session import run_folder

# (host, path, verdict): the crawl rules, of which the longest fitting one wins.
CRAWL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"),
               ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def _fold(key: str, folds: int) -> Column:
    """A fixed fold number from a document's id; rows without id are never used to learn."""
    return F.pmod(F.crc32(F.col(key).cast("string").cast("binary")), F.lit(folds))


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pseudonym_key() -> str:
    """The secret of all pseudonyms; the fallback is for trials, as anyone can trace its pseudonyms back."""
    return os.environ.get("PSEUDONYM_KEY", "trial")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from four of five labelled documents, the fifth held out."""
    documents = _read(spark, folder, "documents")
    held_out = F.coalesce(_fold("doc_id", 5) == 0, F.lit(True))
    model = language_id.fit(documents.where(~held_out).select("text", "lang"))
    found = documents.select("doc_id", held_out.alias("held_out"),
                             language_id.detect(model, F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", "found.lang_pred", "found.score")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether every crawled page may be used, by the crawl rules for hosts and paths."""
    rules = spark.createDataFrame(CRAWL_RULES, "host string, path string, verdict string")
    pages = _read(spark, folder, "pages").select("page_id", "url")
    return url_filter.match_rules(pages, rules).select("page_id", "host", "path", "rule", "verdict")


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece ids of every document, and whether decoding them gives its text back."""
    model = tokenizer_path("piece_bpe_32k.model")
    found = pieces.verified(F.col("text"), model).alias("found")
    return (_read(spark, folder, "documents").select("doc_id", found)
            .select("doc_id", F.size("found.ids").alias("n_tokens"), "found.ids", "found.lossless"))


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of embeddings with the same label, one representative kept."""
    return embedding_dedup.near_duplicates(_read(spark, folder, "embeddings"), threshold=0.93)


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one, among all others."""
    vectors = _read(spark, folder, "embeddings")
    return nearest.search(vectors, vectors.where(F.col("vec_id") % 50 == 0), neighbours=5)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from two of three labelled documents, the third held out."""
    documents = _read(spark, folder, "documents")
    held_out = F.coalesce(_fold("doc_id", 3) == 1, F.lit(True))
    model = line_quality.fit(documents.where(~held_out), _read(spark, folder, "labels"))
    return (documents.select("doc_id", held_out.alias("held_out"),
                             line_quality.scored(model, F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def pseudonymous_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its personal data replaced by pseudonyms under the key in ``PSEUDONYM_KEY``."""
    found = pseudonyms.pseudonymized(F.col("text"), pseudonym_key())
    return (_read(spark, folder, "documents").select("doc_id", found.alias("found"))
            .select("doc_id", "found.text", F.coalesce("found.n_replaced", F.lit(0)).alias("n_replaced")))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(_read(spark, folder, "documents"), words=4, distance=4)


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Encode all documents, write them as a token store and read it back: position, size and checksum of each."""
    place = run_folder(spark, "token-store")
    tokens = token_store.tokenize(_read(spark, folder, "documents"), tokenizer_path("byte_bpe_50k.json"), 0,
                                  f"{place}/ids")
    token_store.write_store(tokens, f"{place}/store")
    return (token_store.read_store(spark, f"{place}/store")
            .select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences of up to 2048 tokens."""
    return packing.pack(_read(spark, folder, "documents"), tokenizer_path("byte_bpe_50k.json"), end_id=1, size=2048)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding on the eight widest directions of all, each scaled to variance one."""
    vectors = _read(spark, folder, "embeddings").select(
        "vec_id", whitening.on_grid(F.col("embedding"), steps=1024, offset=100_000).alias("embedding"))
    return whitening.whitened(vectors, components=8)


def document_token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Checksums of every document's token ids and of the text that decoding them gives."""
    found = prefix_bpe.round_trip(F.col("text"), tokenizer_path("byte_bpe_50k.json")).alias("found")
    return _read(spark, folder, "documents").select("doc_id", found).select(
        "doc_id", F.size("found.ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("found.ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("found.text", 256).alias("decoded_sha256"))
