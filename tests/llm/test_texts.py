"""Operators on texts against plain versions of the same rules; all texts are made up for the tests."""

import os
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from marketlens.llm import (language_id, line_quality, packing, pieces, pseudonyms, simhash, token_store,
                            url_filter)
from marketlens.session import run_folder

SCHEMA = "doc_id long, text string, lang string, score string, ids string, part int, id int, found string"
ENGLISH = "the cat sat on the mat and then the dog ran over the hill to the old house by the river"
SPANISH = "el gato duerme en la casa y luego el perro corre por la calle hasta el viejo puente del rio"
TEXTS = [None, "", " ", "a", "one two  three", "  x\n\ny ", "ÀÉ ñandú, ça va? don't!", "日本語 テキスト 🙂",
         ENGLISH, ENGLISH, SPANISH, "word " * 9000, "x" * 30_000, "Café ▁ mark", "tab\tand space end "]


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(n, text, None, "x", None, 1, None, "y") for n, text in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, (None, ENGLISH, "en", "", "", None, 2, None), rows[3]], SCHEMA).repartition(3)


def plain_ids(text, end):
    from tokenizers import Tokenizer
    encoder = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    return [*encoder.encode(text or "", add_special_tokens=False).ids, end]


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


@pytest.mark.parametrize("rows", ["all", "none"])
def test_token_store_gives_every_id_back_in_order(spark, documents, rows):
    documents = documents if rows == "all" else documents.limit(0)
    place = run_folder(spark, "test-store")
    tokens = token_store.tokenize(documents, tokenizer("byte_bpe_50k.json"), 0, f"{place}/ids")
    token_store.write_store(tokens, f"{place}/store")
    found = sorted(token_store.read_store(spark, f"{place}/store").collect(), key=lambda r: r["start"])
    want = sorted(((r["doc_id"], plain_ids(r["text"], 0)) for r in documents.collect()), key=lambda x: (x[0] is not None, x[0] or 0))
    start = 0
    assert len(found) == len(want)
    for row, (doc_id, ids) in zip(found, want):
        assert (row["doc_id"], row["start"], row["n_tokens"]) == (doc_id, start, len(ids))
        assert np.frombuffer(row["ids"], "<u4").tolist() == ids
        start += len(ids)


@pytest.mark.parametrize("limit", [5, 8, 20])
def test_code_lengths_are_a_full_prefix_code_within_the_limit(limit):
    counts = np.array([2 ** min(n, 40) for n in range(30)])
    lengths = token_store.code_lengths(counts, limit)
    assert lengths.max() <= limit and sum(2.0 ** -lengths) == 1
    assert (np.diff(lengths) <= 0).all()


def test_packing_covers_every_id_once_without_padding(documents):
    rows = packing.pack(documents, tokenizer("byte_bpe_50k.json"), end_id=1, size=256, windows=3).collect()
    want = [(r["doc_id"], plain_ids(r["text"], 1)) for r in documents.collect()]
    assert sum(r["length"] for r in rows) == sum(len(ids) for _, ids in want)
    texts = dict(want)
    assert all(r["ids_crc32"] == crc(texts[r["doc_id"]][r["start"]:r["start"] + r["length"]]) for r in rows)
    assert all(r["doc_tokens"] == len(texts[r["doc_id"]]) for r in rows)
    sequences = {}
    for row in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert row["offset"] == sequences.get(row["sequence_id"], 0)
        sequences[row["sequence_id"]] = row["offset"] + row["length"]
    assert all(n <= 256 and n & (n - 1) == 0 for n in sequences.values())
    assert packing.pack(documents.limit(0), tokenizer("byte_bpe_50k.json"), end_id=1).count() == 0


def test_piece_ids_equal_those_of_the_library_and_decode_to_the_text(documents):
    import sentencepiece
    path = tokenizer("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    found = documents.select("text", pieces.encoded(F.col("text"), path).alias("ids")).select(
        "text", "ids", pieces.decoded(F.col("ids"), path).alias("back"),
        pieces.verified(F.col("text"), path).alias("verified")).collect()
    for row in found:
        assert row["ids"] == library.encode(row["text"] or "")
        assert row["back"] == (row["text"] or "").replace("▁", " ")
        assert row["verified"].asDict() == {"ids": row["ids"], "lossless": row["back"] == (row["text"] or "")}


def test_unigram_models_take_the_best_scored_path(tmp_path):
    import sentencepiece
    from sentencepiece import sentencepiece_model_pb2 as pb
    model = pb.ModelProto()
    model.trainer_spec.model_type, model.trainer_spec.byte_fallback = pieces.UNIGRAM, True
    model.normalizer_spec.add_dummy_prefix, model.normalizer_spec.remove_extra_whitespaces = True, False
    kind = pb.ModelProto.SentencePiece
    for piece, score, type_ in [("<unk>", 0, kind.UNKNOWN), *((f"<0x{b:02X}>", 0, kind.BYTE) for b in range(256)),
                                ("▁", -3, kind.NORMAL), ("a", -2, kind.NORMAL), ("b", -2.5, kind.NORMAL),
                                ("ab", -3.1, kind.NORMAL), ("▁a", -4, kind.NORMAL), ("bab", -4.2, kind.NORMAL)]:
        model.pieces.add(piece=piece, score=score, type=type_)
    path = tmp_path / "small.model"
    path.write_bytes(model.SerializeToString())
    texts = ["ab", "abab bab", "ba c ab", "aabbab"]
    flat, counts = pieces.PieceModel(str(path)).encode(pa.array(texts))
    library = sentencepiece.SentencePieceProcessor(model_file=str(path))
    assert [x.tolist() for x in np.split(flat, np.cumsum(counts)[:-1])] == library.encode(texts)


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[n:n + 4]) for n in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_and_their_groups(documents):
    rows = simhash.near_duplicates(documents).collect()
    texts = {r["doc_id"]: r["text"] for r in documents.collect()}
    assert len(rows) == documents.count()
    assert all(int(r["fingerprint"], 16) == plain_fingerprint(texts[r["doc_id"]]) for r in rows)
    groups = {r["doc_id"]: r["component_id"] for r in rows}
    assert groups[0] == groups[1] == groups[2] == 0 and groups[9] == groups[8] == groups[None] == 8
    assert simhash.near_duplicates(documents.limit(0)).count() == 0


@pytest.mark.parametrize("block_rows", [7, 2048])
def test_close_fingerprints_connect_like_all_pairs(spark, block_rows):
    random = np.random.default_rng(3)
    centres = random.integers(0, 2 ** 63, 40, dtype=np.uint64)
    prints = {int(c) ^ sum(1 << int(b) for b in random.choice(64, k, replace=False))
              for c in centres for k in (0, 1, 2, 3, 4, 5, 6)}
    prints = np.array(sorted(prints), np.uint64)
    classes = spark.createDataFrame(list(enumerate(prints.view(np.int64).tolist())), "id long, print long")
    from marketlens.llm.components import connected_components, link_forest
    left, right = np.nonzero(np.bitwise_count(prints[:, None] ^ prints) <= 4)
    want = link_forest(len(prints), left, right, np.arange(len(prints)))
    found = connected_components(simhash.close_fingerprints(classes, 4, block_rows)).collect()
    assert {r["node"]: r["component"] for r in found} == {
        n: c for n, c in enumerate(want.tolist()) if (want == c).sum() > 1}


def test_languages_of_unseen_texts(spark, documents):
    learned = spark.createDataFrame([(ENGLISH, "en"), (SPANISH, "es"), (None, "fr"), ("x", None)], "text string, lang string")
    model = language_id.fit(learned)
    assert model.languages == ["en", "es"]
    assert model.predict(["the old dog and the cat", "el viejo perro y la casa"])[0] == ["en", "es"]
    rows = documents.select("doc_id", language_id.detect(model, F.col("text")).alias("found")).collect()
    names = {r["doc_id"]: r["found"]["lang_pred"] for r in rows}
    assert [names[n] for n in (0, 1, 2, 8, 10)] == ["und", "und", "und", "en", "es"]
    assert all(0 <= r["found"]["score"] <= 1 for r in rows)
    nothing = language_id.fit(learned.limit(0))
    assert documents.select(language_id.detect(nothing, F.col("text"))["lang_pred"]).distinct().collect()[0][0] == "und"


def test_copies_and_long_texts_leave_no_language_out(spark):
    few = spark.range(200).select(F.concat(F.lit(f"{ENGLISH} "), F.col("id")).alias("text"), F.lit("en").alias("lang"))
    copies = spark.range(200_000).select(F.lit(ENGLISH).alias("text"), F.lit("en").alias("lang"))
    long = spark.createDataFrame([(f"{SPANISH} " * 400, "es")], "text string, lang string")
    model = language_id.fit(few.unionByName(copies).unionByName(long))
    assert model.languages == ["en", "es"]
    assert model.predict(["the old dog and the cat", "el viejo perro y la casa"])[0] == ["en", "es"]


def test_languages_of_all_scripts():
    model = language_id.LanguageModel({
        "en": ENGLISH, "es": SPANISH, "xx": "123 !",
        "ru": "кошка сидела на коврике, а потом собака побежала через холм к старому дому у реки",
        "el": "η γάτα κάθισε στο χαλί και μετά ο σκύλος έτρεξε πάνω από τον λόφο στο παλιό σπίτι",
        "zh": "猫坐在垫子上，然后狗跑过山丘，来到河边的老房子。今天天气很好，我们去公园散步。",
        "ja": "猫はマットの上に座り、それから犬は丘を越えて川のそばの古い家まで走りました。今日は天気がいいです。",
        "ko": "고양이가 매트 위에 앉았고 개는 언덕을 넘어 강가의 오래된 집으로 달려갔습니다. 오늘은 날씨가 좋습니다."})
    assert "xx" not in model.languages
    texts = {"the old dog": "en", "el viejo perro": "es", "старая собака": "ru", "ο σκύλος στο σπίτι": "el",
             "我们去河边的老房子": "zh", "犬は川のそばに座りました": "ja", "개는 강가의 집으로 달려갔습니다": "ko",
             "🙂🎉 👍": "und", "１２３！？（４）": "und", "。、": "und"}
    assert dict(zip(texts, model.predict(list(texts))[0])) == texts
    spelled = [tuple(x) for x in language_id.spellings(20_000)]
    assert len(set(spelled)) == 20_000 and max(map(max, spelled)) < 64
    assert not {x[:n] for x in spelled for n in range(1, len(x))} & set(spelled)


def test_automaton_accepts_exactly_the_substrings():
    codes = np.array([2, 3, 3, 2, 3, 2, 2, 4, 3])
    table = language_id.suffix_automaton(codes, 6)
    inside = {tuple(codes[a:b]) for a in range(len(codes)) for b in range(a + 1, len(codes) + 1)}
    for length in range(1, 5):
        for word in np.ndindex(*[6] * length):
            state = 0
            for c in word:
                state = table[state][c] if state >= 0 else -1
            assert (state >= 0) == (word in inside)


def test_line_quality_tells_noise_from_prose(spark, documents):
    good = [(n, f"{ENGLISH}.\nThen {SPANISH} {n}.") for n in range(40)]
    bad = [(n + 100, f"BUY!! NOW!! {n} $$$\n### %%% WIN WIN WIN WIN") for n in range(40)]
    texts = spark.createDataFrame([*good, *bad, (None, "x")], "doc_id long, text string")
    labels = texts.select("doc_id", (F.col("doc_id") < 100).cast("int").alias("quality"))
    model = line_quality.fit(texts, labels)
    assert model.score([f"{SPANISH}.", "WIN!! WIN!! $$$ ###"]).round().tolist() == [1, 0]
    scores = [r[0] for r in documents.select(line_quality.scored(model, F.col("text"))).collect()]
    assert len(scores) == documents.count() and all(0 <= s <= 1 for s in scores)
    untrained = line_quality.fit(texts.limit(0), labels)
    assert untrained.score(["a"]).tolist() == [0.5]


def test_marginals_equal_a_sum_over_all_labellings():
    random = np.random.default_rng(1)
    score, moves, counts = random.normal(size=7), random.normal(size=(2, 2)), np.array([3, 4])
    found, _ = line_quality.marginals(score, counts, moves)
    want = []
    for own in (score[:3], score[3:]):
        weights = {s: np.exp(sum(own[i] * s[i] for i in range(len(own)))
                             + sum(moves[a, b] for a, b in zip(s, s[1:]))) for s in np.ndindex(*[2] * len(own))}
        total = sum(weights.values())
        want += [sum(w for s, w in weights.items() if s[i]) / total for i in range(len(own))]
    assert np.allclose(found, want)


def test_pseudonyms_keep_format_and_links(documents):
    key = b"k" * 32
    assert sorted(pseudonyms.permute(n, 1000, key, "x") for n in range(1000)) == list(range(1000))
    # All personal data below is invented.
    text = ("Ana.b@mail.example.org +1 (555) 010-9999, 4111 1111 1111 1111 10.20.30.40 born 2001-02-28, "
            "GB82 WEST 1234 5698 7654 32, 123-45-6789")
    new, count = pseudonyms.pseudonymize(text, key)
    assert count == 7 and re.match(r"[A-Z][a-z]{2}\.[a-z]@[a-z]{4}\.[a-z]{7}\.org \+1 \(\d{3}\) \d{3}-\d{4}, ", new)
    assert not any(part in new for part in ("Ana.b", "010-9999", "4111", "10.20.30.40", "2001-02-28", "WEST", "123-45"))
    card = re.search(r"(?:\d{4} ){3}\d{4}(?= )", new)[0]
    assert pseudonyms.luhn(card.replace(" ", "")) == 0
    assert pseudonyms.pseudonymize("4111111111111111", key)[0] == card.replace(" ", "")
    secret = "Zq8vXw2LmN4pRt6Y"
    for form in ("password={}", "PASSWORD = {}", "Password: '{}'", '{{"password": "{}"}}', 'token = "{}"', 'TOKEN = "{}"',
                 "token={}", "Token: '{}'"):
        new, count = pseudonyms.pseudonymize(form.format(secret), key)
        assert count == 1 and new == form.format(pseudonyms.permute_characters(secret, key, "secret"))
        assert re.search(pseudonyms.HINT, form.format(secret))
    assert pseudonyms.pseudonymize("PASSWORD=ana.b@mail.example.org", key)[0][9:] == \
        pseudonyms.pseudonymize("ana.b@mail.example.org", key)[0]
    plain = "Version 2.0. of 1,000,000 copies; order 4111111111111112; 99.99.9999"
    assert pseudonyms.pseudonymize(plain, key) == (plain, 0)
    rows = documents.select("text", pseudonyms.pseudonymized(F.col("text"), "k").alias("new")).collect()
    assert all(r["new"]["text"] == r["text"] for r in rows)


def test_longest_url_rule_wins(spark):
    rules = spark.createDataFrame([("net", "/", "block"), ("example.net", "/en/", "allow"), ("a.net", "/", "block"),
                                   ("a.net", "/", "allow"), (None, "/", "block")], "host string, path string, verdict string")
    cases = [("http://x.NET/a?b", "net/", "block"), ("https://m.example.net/en/1#t", "example.net/en/", "allow"),
             ("https://example.net/english", "net/", "block"), ("http://planet/", None, "allow"), (None, None, "allow"),
             ("x.net/", None, "allow"), ("http://x.net", None, "allow"), ("http://a.net/q", "a.net/", "allow"),
             ("http://x.NET/a?b", "net/", "block"), ("http://h?u=http://x.net/", None, "allow"), ("", None, "allow")]
    urls = spark.createDataFrame([(n, url, "x", "y", 1) for n, (url, _, _) in enumerate(cases)],
                                 "page_id int, url string, rule string, won string, block int")
    found = {r["page_id"]: r for r in url_filter.match_rules(urls, rules).collect()}
    assert [(found[n]["rule"], found[n]["verdict"], found[n]["won"]) for n in range(len(cases))] == [
        (rule, verdict, "y") for _, rule, verdict in cases]
    assert url_filter.match_rules(urls, rules.limit(0)).where("rule is not null").count() == 0
    assert url_filter.match_rules(urls.limit(0), rules).count() == 0


def test_a_host_of_very_many_labels_is_matched_by_its_last_ones(spark):
    urls = spark.createDataFrame([(1, f"http://{'a.' * 40_000}net/x"), (2, "http://a.org/x")], "page_id long, url string")
    rules = spark.createDataFrame([("net", "/", "block")], "host string, path string, verdict string")
    assert dict(url_filter.match_rules(urls, rules).select("page_id", "verdict").collect()) == {1: "block", 2: "allow"}


def test_rows_without_id_link_fingerprints_of_others(spark, monkeypatch):
    monkeypatch.setattr(simhash, "fingerprints", lambda text, words: text.cast("long"))
    # Fingerprints 0, 15 and 255: only the middle one, held by a row without id, is near both others.
    rows = spark.createDataFrame([(7, "0"), (None, "15"), (9, "255"), (None, "-1")], "doc_id long, text string")
    found = [(r["doc_id"], r["component_id"]) for r in simhash.near_duplicates(rows).collect()]
    assert sorted(found, key=str) == [(7, 7), (9, 7), (None, 7), (None, None)]


def test_long_documents_teach_quality_too(spark):
    noise = "BUY!! NOW!! $$$\n### %%% WIN WIN WIN WIN\n"
    texts = spark.createDataFrame([*((n, f"{ENGLISH}.\nThen {SPANISH} {n}.") for n in range(20)),
                                   *((n + 100, noise * 1000) for n in range(5))], "doc_id long, text string")
    model = line_quality.fit(texts, texts.select("doc_id", (F.col("doc_id") < 100).cast("int").alias("quality")))
    assert model.score([f"{SPANISH}.", noise]).round().tolist() == [1, 0]
