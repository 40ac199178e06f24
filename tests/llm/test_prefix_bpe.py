"""Prefix BPE against the tokenizers library; all texts are made up for the tests."""

import hashlib
import os
import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from marketlens.llm import jobs, prefix_bpe

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
TEXTS = [None, "", " ", "a", "a <|endoftext|> b", "<|endoftext|>", "x<|endoftext|>y  ", "  two  spaces ", "line\n\n next\r\n",
         "aaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaa", "It's DON'T we'll 123abc", "日本語 テキスト 🙂 ١٢٣ ½", "ÀÉ ñandú, ça", "word " * 9000,
         "x" * 30_000, "same text", "same text"]


@pytest.fixture(scope="module")
def library():
    from tokenizers import Tokenizer
    return Tokenizer.from_file(PATH)


def library_ids(library, text):
    return library.encode(text or "", add_special_tokens=False).ids


def test_ids_and_texts_equal_the_library(spark, library):
    rows = [(n, text, "x", [1]) for n, text in enumerate(TEXTS)] + [(None, "no id", None, None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, found string, ids array<int>").repartition(3)
    found = documents.select("text", prefix_bpe.round_trip(F.col("text"), PATH).alias("new"),
                             prefix_bpe.encoded(F.col("text"), PATH).alias("again"))
    for row in found.withColumn("back", prefix_bpe.decoded(F.col("again"), PATH)).collect():
        assert row["new"]["ids"] == row["again"] == library_ids(library, row["text"])
        assert row["new"]["text"] == row["back"] == (row["text"] or "")
    assert documents.limit(0).select(prefix_bpe.encoded(F.col("text"), PATH)).collect() == []


def test_random_texts_and_ids_equal_the_library(library):
    draw, bpe = random.Random(5), prefix_bpe.PrefixBpe(PATH)
    tokens = [library.decode([n]) for n in range(len(bpe.surface) - 1)]
    texts = ["".join(draw.choices(tokens, k=8)) for _ in range(2000)]
    texts += ["".join(draw.choices("abn '1.\t\nÉш界", k=40)) for _ in range(2000)]
    flat, counts = bpe.encode(pa.array(texts))
    start = 0
    for text, count in zip(texts, counts.tolist()):
        assert flat[start:start + count].tolist() == library_ids(library, text), text
        start += count
    ids = [draw.choices(range(len(bpe.surface)), k=6) for _ in range(2000)] + [[]]
    decoded = bpe.decode(pa.array([*ids, None], pa.list_(pa.int32()))).to_pylist()
    assert decoded == [*[library.decode(i, skip_special_tokens=False) for i in ids], None]


def test_results_do_not_depend_on_what_is_remembered(library, monkeypatch):
    monkeypatch.setattr(prefix_bpe, "KNOWN_WORDS", 3)
    monkeypatch.setattr(prefix_bpe, "KNOWN_PAIRS", 3)
    monkeypatch.setattr(prefix_bpe, "SLICE_BYTES", 10)
    texts = ["one two three one", "two words, one, more", "more words one"]
    flat, _ = prefix_bpe.PrefixBpe(PATH).encode(pa.array(texts))
    assert flat.tolist() == [i for text in texts for i in library_ids(library, text)]


def test_digests_of_a_table(spark, library, tmp_path):
    rows = [(n, text) for n, text in enumerate(TEXTS)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = {row["doc_id"]: row for row in jobs.document_token_digests(spark, str(tmp_path)).collect()}
    assert len(found) == len(rows)
    for n, text in rows:
        ids = library_ids(library, text)
        assert found[n]["n_tokens"] == len(ids)
        assert found[n]["ids_sha256"] == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert found[n]["decoded_sha256"] == hashlib.sha256(
            library.decode(ids, skip_special_tokens=False).encode()).hexdigest()
