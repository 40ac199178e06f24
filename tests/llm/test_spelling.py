"""Spelling variants against comparing every pair of words; all texts are made up for the tests."""

import random
from collections import Counter

import pytest

from marketlens.llm import spelling


def is_near(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:n] + b[n + 1:] == a for n in range(len(b)))


def plain_variants(words, shortest, least, ratio):
    counts = {w: n for w, n in Counter(words).items() if w is not None and len(w) >= shortest and n >= least}
    forms, near = {}, {}
    for word, n in counts.items():
        others = [o for o in counts if is_near(word, o)]
        near[word] = len(others)
        best = min(others, key=lambda o: (-counts[o], o), default=None)
        forms[word] = best if best is not None and counts[best] >= ratio * n else None

    def root(word):
        return word if forms[word] is None else root(forms[word])

    return sorted((w, forms[w], root(w), n, near[w], counts.get(forms[w])) for w, n in counts.items())


@pytest.mark.parametrize("block", [1_000_000, 5])
def test_equals_comparing_all_pairs(spark, block):
    draw = random.Random(4)
    common = ["".join(draw.choices("abcé", k=draw.randint(1, 9))) for _ in range(150)]
    words = [w for w in common for _ in range(draw.randint(1, 40))] + [None, "", "x" * 3000, "x" * 3000, "x" * 2999, "x" * 2999]
    rows = spark.createDataFrame([(w, "form") for w in words], "word string, form string").repartition(5)
    found = sorted(tuple(r) for r in spelling.variants(rows, shortest=1, least=2, ratio=2, block=block).collect())
    assert found == plain_variants(words, 1, 2, 2)


def test_words_of_documents(spark):
    rows = [(1, "The CAT, the Éclair; naïve\nthe-end ÑU x9y", 1), (2, None, 2), (3, "", 3), (None, "日本 ok", 4)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, word int")
    found = [tuple(r) for r in spelling.word_rows(documents).collect()]
    assert found == [*[(1, w) for w in ("the", "cat", "the", "Éclair", "naïve", "the", "end", "Ñu", "x", "y")], (None, "ok")]


def test_no_words_give_no_rows(spark):
    assert spelling.variants(spark.createDataFrame([(None,)], "word string")).collect() == []
    with pytest.raises(ValueError):
        spelling.variants(spark.createDataFrame([("a",)], "word string"), ratio=1)
