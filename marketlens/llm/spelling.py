"""Spelling variants: words one character apart, each led to the common form it is a variant of.

Two words that differ by one inserted, deleted or replaced character agree either
in the first half of one of them or in all of its rest.  Words therefore meet by
their halves, and every task searches its words in an FM-index of the delimited
vocabulary it holds: the half is matched exactly, then the search goes on across the
other half and may leave the word once.  One index reads words from their end,
one from their beginning, so either half can come first.  A search follows ranges of
suffix ranks and so costs about the same however many words share a half.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.token_ids import ranges
from marketlens.session import checkpointed

LETTERS = r"[A-Za-zÀ-ÿ]+"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
TASK_ROWS = 200_000
HALF_WORDS = 200_000
QUERY_WORDS = 20_000


def _code_points(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """All characters of ``words`` as numbers, and the length of each word."""
    return (np.frombuffer("".join(words).encode("utf-32-le"), "<u4").astype(np.int64),
            np.array([len(word) for word in words], np.int64))


class WordIndex:
    """FM-index of distinct words in order, which ``near`` searches from their last character on.

    The words stand in one cyclic text, each behind a delimiter.  ``keys`` holds every
    symbol with its place in the Burrows-Wheeler transform, so that the suffix rank
    of a longer match is found by binary search.
    """

    def __init__(self, words: list[str]):
        points, lengths = _code_points(words)
        self.count, self.letters = len(words), np.unique(points)
        self.size, self.symbols = len(points) + len(words), len(self.letters) + 1
        starts = np.cumsum(lengths + 1) - lengths
        text = np.zeros(self.size, np.int64)
        text[ranges(starts, lengths)] = np.searchsorted(self.letters, points) + 1
        self.last = text[self._suffixes(text, starts - 1) - 1]
        places = np.argsort(self.last, kind="stable")
        self.keys = self.last[places] * self.size + places

    def _suffixes(self, text: np.ndarray, delimiters: np.ndarray) -> np.ndarray:
        """All suffixes in order; delimiters rank by the word behind them, so no comparison passes one."""
        rank = text + self.count
        rank[delimiters] = np.arange(self.count)
        ahead, at = 1, np.arange(self.size)
        while True:
            key = rank << 32 | rank[(at + ahead) % self.size]
            order = np.argsort(key, kind="stable")
            key = key[order]
            rank = np.empty(self.size, np.int64)
            rank[order] = np.concatenate([[0], np.cumsum(key[1:] != key[:-1])])
            if rank[order[-1]] == self.size - 1:
                return order
            ahead *= 2

    def step(self, symbols: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ranges of suffix ranks after matching one more symbol in front."""
        return (np.searchsorted(self.keys, symbols * self.size + low),
                np.searchsorted(self.keys, symbols * self.size + high))

    def symbols_in(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which letters may stand in front of each range: its number, and the letter."""
        small = high - low <= self.symbols
        few, many = np.flatnonzero(small), np.flatnonzero(~small)
        sizes = (high - low)[few]
        found = np.repeat(few, sizes) * self.symbols + self.last[ranges(low[few], sizes)]
        every = np.repeat(many, self.symbols) * self.symbols + np.tile(np.arange(self.symbols), len(many))
        found = np.unique(np.concatenate([found, every]))
        found = found[found % self.symbols > 0]
        return found // self.symbols, found % self.symbols

    def near(self, words: list[str], exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a word of ``words`` and an indexed one that is one edit away and shares its last ``exact`` characters."""
        points, lengths = _code_points(words)
        known = np.searchsorted(self.letters, points)
        text = np.where(self.letters[np.minimum(known, self.symbols - 2)] == points, known + 1, self.symbols)
        ends = np.cumsum(lengths)
        starts = ends - lengths
        at, read = np.arange(len(words)), np.zeros(len(words), np.int64)
        low, high = read, np.full(len(words), self.count)
        # Searches that have left their word once: its number, characters read, range of ranks.
        strays = np.zeros((4, 0), np.int64)
        found = [np.zeros((2, 0), np.int64)]
        while len(at) or strays.shape[1]:
            # They must fit the rest of the word, then a delimiter, whose rank is the number of the word found.
            who, seen, a, b = strays
            place = ends[who] - 1 - seen
            over = place < starts[who]
            a, b = self.step(np.where(over, 0, text[place]), a, b)
            found.append(np.stack([who, a])[:, over & (a < b)])
            strays = np.stack([who, seen + 1, a, b])[:, ~over & (a < b)]
            place = ends[at] - 1 - read
            over = place < starts[at]
            free = np.flatnonzero(read >= exact[at])
            owner, symbol = self.symbols_in(low[free], high[free])
            owner = free[owner]
            inserted = np.stack([at[owner], read[owner], *self.step(symbol, low[owner], high[owner])])
            replaced = (inserted + [[0], [1], [0], [0]])[:, ~over[owner] & (symbol != text[place[owner]])]
            free = free[~over[free]]
            left_out = np.stack([at[free], read[free] + 1, low[free], high[free]])
            new = np.concatenate([inserted, replaced, left_out], axis=1)
            strays = np.concatenate([strays, new[:, new[2] < new[3]]], axis=1)
            at, read, low, high, place = (x[~over] for x in (at, read, low, high, place))
            low, high = self.step(text[place], low, high)
            alive = low < high
            at, read, low, high = at[alive], read[alive] + 1, low[alive], high[alive]
        pairs = np.concatenate(found, axis=1)
        pairs = np.unique(pairs[0] * self.count + pairs[1])
        return pairs // self.count, pairs % self.count


def near_forms(rows: pd.DataFrame, from_start: bool) -> pd.DataFrame:
    """Of every searched word in ``rows``: how many indexed ones are near by this half, and the most frequent.

    Words that agree in the first half and in the rest too are only found from the start.
    """
    turn = slice(None, None, -1 if from_start else 1)
    indexed = rows[rows["indexed"]].drop_duplicates("word")
    indexed = indexed.assign(key=[word[turn] for word in indexed["word"]]).sort_values("key")
    words, n = indexed["word"].to_numpy(object), indexed["n"].to_numpy()
    searched = rows["word"][rows["searched"]].to_numpy(object)
    results = []
    if len(words):
        index, order = WordIndex(indexed["key"].tolist()), np.argsort(np.argsort(words))
        for start in range(0, len(searched), QUERY_WORDS):
            part = searched[start:start + QUERY_WORDS]
            halves = np.array([len(word) // 2 for word in part])
            exact = halves if from_start else np.array([len(word) for word in part]) - halves
            one, other = index.near([word[turn] for word in part], exact)
            if not from_start:
                new = np.array([b[:h] != a[:h] for a, b, h in zip(part[one], words[other], halves[one])], bool)
                one, other = one[new], other[new]
            best = np.lexsort([order[other], -n[other], one])
            first = np.flatnonzero(np.diff(one, prepend=-1))  # pairs come in order of their word
            chosen = other[best[first]]
            results += zip(part[one[first]], np.diff(first, append=len(one)), n[chosen], words[chosen])
    return pd.DataFrame(results, columns=["word", "n_near", "form_n", "form"], dtype=object)


def words_of(text: Column) -> Column:
    """All words of a text: runs of Latin letters, with A to Z in lower case; null for a null text."""
    return F.regexp_extract_all(text, F.lit(LETTERS), F.lit(0))


def lower_ascii(word: Column) -> Column:
    """``word`` with only A to Z in lower case."""
    return F.when(F.octet_length(word) == F.length(word), F.lower(word)).otherwise(
        F.translate(word, UPPER, UPPER.lower()))


def word_rows(documents: DataFrame, text: str = "text") -> DataFrame:
    """One row for every word of every whole text, with the document's other columns; null texts have none."""
    others = [c for c in documents.columns if c not in (text, "word")]
    return documents.select(*others, F.explode(words_of(F.col(text))).alias("word")).withColumn(
        "word", lower_ascii(F.col("word")))


def _by_half(words: DataFrame) -> DataFrame:
    """Words under each half by which a near word may look for them; ``searched`` under their own.

    Near words differ in length by one at most, so up to two halves of each side count.
    """
    size = F.length("word")

    def sides(side: int, cut: Callable[[Column], Column], own: Column) -> Column:
        lengths = F.array_distinct(F.array(*[F.floor((size + more) / 2).cast("int") for more in (
            (-1, 0, 1) if side == 0 else (0, 1, 2))]))
        return F.transform(lengths, lambda n: F.struct(F.lit(side).alias("side"), cut(n).alias("half"),
                                                       (n == own).alias("searched")))

    half = F.floor(size / 2).cast("int")
    return words.select("word", "n", F.inline(F.concat(
        sides(0, lambda n: F.substring("word", F.lit(1), n), half),
        sides(1, lambda n: F.substring("word", size - n + 1, n), size - half))))


def _dealt(halves: DataFrame, tasks: int, block: int) -> DataFrame:
    """Halves dealt to tasks; one with more than ``block`` words gets a task for each pair of its blocks."""
    full = (halves.groupBy("side", "half").count().where(F.col("count") > block)
            .select("side", "half", F.ceil(F.col("count") / block).cast("int").alias("blocks")))
    dealt = halves.join(full, ["side", "half"], "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    every, own = F.sequence(F.lit(0), F.col("blocks") - 1), F.pmod(F.xxhash64("word"), F.col("blocks")).cast("int")

    def role(index_block: Column, search_block: Column, indexed: Column, searched: Column) -> Column:
        return F.struct(index_block.alias("index_block"), search_block.alias("search_block"),
                        indexed.alias("indexed"), searched.alias("searched"))

    roles = F.concat(
        F.transform(every, lambda b: role(own, b, F.lit(True), F.col("searched") & (b == own))),
        F.transform(F.filter(every, lambda b: F.col("searched") & (b != own)),
                    lambda b: role(b, own, F.lit(False), F.lit(True))))
    task = F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("half"), F.lit(tasks)).cast("string")).otherwise(
        F.concat_ws("/", "half", "index_block", "search_block"))
    return (dealt.select("side", "half", "blocks", "word", "n", F.inline(roles))
            .select("side", task.alias("task"), "word", "n", "indexed", "searched"))


def variants(words: DataFrame, shortest: int = 5, least: int = 3, ratio: float = 2,
             block: int = HALF_WORDS) -> DataFrame:
    """Group the spellings among the occurrences in ``word``: one row for each frequent word.

    Counts words of at least ``shortest`` characters that occur at least ``least`` times as ``n``.  ``form``
    is the most frequent word one edit away (of equal ones the first in code-point order), if it
    occurs at least ``ratio`` (over 1) times as often; ``form_n`` is its count and ``n_near`` the number of all
    words one edit away.  ``root`` is where following forms ends, the word itself if it has none.
    Null words don't count; no words give no rows.
    """
    if ratio <= 1:
        raise ValueError("forms must be more frequent than their variants")
    counted = checkpointed(words.where(F.length("word") >= shortest).groupBy("word").agg(F.count("*").alias("n"))
                           .where(F.col("n") >= least))
    tasks = max(1, math.ceil(4 * counted.count() / TASK_ROWS))

    def search(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        return near_forms(rows, from_start=key[0] == 0)

    near = (_dealt(_by_half(counted), tasks, block).groupBy("side", "task")
            .applyInPandas(search, "word string, n_near long, form_n long, form string")
            .groupBy("word").agg(F.sum("n_near").alias("n_near"),
                                 F.min(F.struct((-F.col("form_n")).alias("rank"), "form")).alias("best")))
    leads = -F.col("best.rank") >= ratio * F.col("n")
    found = checkpointed(counted.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(leads, F.col("best.form")).alias("form"),
        F.when(leads, -F.col("best.rank")).alias("form_n")))
    roots = _roots(found.where("form is not null").select("word", F.col("form").alias("root")))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _roots(forms: DataFrame) -> DataFrame:
    """Where following ``root`` from word to word ends; every round doubles the steps taken."""
    while True:
        ahead = forms.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if forms.join(ahead, "root", "left_semi").isEmpty():
            return forms
        forms = checkpointed(forms.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root")))
