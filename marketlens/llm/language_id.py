"""Language identification by cross-parsing entropy.

One suffix automaton per language recognises every substring of a reference
text in that language.  A text is parsed greedily into the longest phrases
found in the reference; text of the same language needs few, long phrases.
The language with the fewest phrases, normalised for the size of its reference,
wins.

References are built from a bounded sample of labelled documents.  Parsing runs
inside Arrow UDFs, for many pieces of text and all languages in lock step, so
the cost per character does not depend on the length of a document.
"""

from __future__ import annotations

import sys
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.token_ids import text_slices

REFERENCE_CHARS = 40_000
SAMPLE_DOCUMENTS = 64
SAMPLE_LONGEST = 20_000
PIECE = 256
UNKNOWN = "und"
NEW_PHRASE = 1 << 30
LETTER_CODES = 62
LEADING_CODES = 14
SPELLED = 255


class LanguageModel:
    """Suffix automata of all languages as one transition table.

    ``steps[state + code]`` holds the next state; where the reference has no
    such continuation, it holds the state after restarting with that character,
    marked with ``NEW_PHRASE``.

    Every letter of the references has codes of its own: one code where all
    letters fit, else the rarer ones are spelled with several, so that the table
    stays narrow also for scripts with thousands of characters.
    """

    def __init__(self, references: dict[str, str]):
        self.languages = sorted(x for x in references if any(map(str.isalpha, references[x])))
        letters: dict[str, int] = {}
        for text in references.values():
            for c in text.lower():
                if c.isalpha():
                    letters[c] = letters.get(c, 0) + 1
        alphabet = sorted(letters, key=lambda c: (-letters[c], c))
        self.width = min(len(alphabet), LETTER_CODES) + 2
        # Code 0: anything between words; 1: letters seen in no reference.
        self.codes = np.array([chr(i).isalpha() for i in range(sys.maxunicode + 1)], np.uint8)
        spelled = {}
        for c, spelling in zip(alphabet, spellings(len(alphabet))):
            self.codes[ord(c)] = spelling[0] if len(spelling) == 1 else SPELLED
            if len(spelling) > 1:
                spelled[ord(c)] = spelling
        self.spelled = np.array(sorted(spelled), np.uint32)
        self.spelled_sizes = np.array([len(spelled[i]) for i in sorted(spelled)], np.int64)
        longest = max(map(len, spelled.values()), default=0)
        self.spellings = np.array([spelled[i] + [0] * (longest - len(spelled[i])) for i in sorted(spelled)], np.uint8)
        tables, self.roots, size = [], [], 0
        for language in self.languages:
            table = suffix_automaton(self.encode(references[language])[0][:REFERENCE_CHARS], self.width)
            root = table[0].copy()
            # A character that never occurs in the reference is a phrase of its own.
            restart = np.where(root < 0, 0, root)
            table = np.where(table < 0, restart | NEW_PHRASE, table)
            tables.append(np.where(table & NEW_PHRASE, (table & ~NEW_PHRASE) * self.width + size | NEW_PHRASE,
                                   table * self.width + size).ravel())
            self.roots.append(size)
            size += table.size
        self.steps = np.concatenate(tables).astype(np.int32) if tables else np.zeros(0, np.int32)
        sizes = [max(2, len(self.encode(references[x])[0][:REFERENCE_CHARS])) for x in self.languages]
        self.weights = np.log(sizes) if sizes else np.zeros(0)

    def encode(self, *texts: str) -> tuple[np.ndarray, np.ndarray]:
        """Codes of all texts in a row, runs between words as one, and the length of each text."""
        joined = "\x00".join(texts).lower() + "\x00"
        points = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
        codes = self.codes[points]
        ends = np.flatnonzero(points == 0)
        if len(ends) != len(texts):
            return self.encode(*(t.replace("\x00", " ") for t in texts))
        keep = np.ones(len(codes), bool)
        keep[1:] = (codes[1:] > 0) | (codes[:-1] > 0)
        keep[ends] = False
        totals = np.cumsum(keep)
        codes, lengths = codes[keep], np.diff(totals[ends], prepend=0)
        at = np.flatnonzero(codes == SPELLED)
        return self.spell(codes, lengths, at, points[keep][at]) if len(at) else (codes, lengths)

    def spell(self, codes: np.ndarray, lengths: np.ndarray, at: np.ndarray,
              points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``codes`` and ``lengths`` with the letters ``points`` at the places ``at`` spelled out."""
        letter = np.searchsorted(self.spelled, points)
        size = np.ones(len(codes), np.int64)
        size[at] = self.spelled_sizes[letter]
        ends = np.concatenate([[0], np.cumsum(size)])
        out = np.repeat(codes, size)
        for n in range(self.spellings.shape[1]):
            more = self.spelled_sizes[letter] > n
            out[ends[at[more]] + n] = self.spellings[letter[more], n]
        return out, np.diff(ends[np.cumsum(lengths)], prepend=0)

    def phrases(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Phrases that each text (rows) needs in each language (columns), and letters of each text."""
        codes, lengths = self.encode(*texts)
        starts = np.cumsum(lengths) - lengths
        pieces = -(-lengths // PIECE)
        owner = np.repeat(np.arange(len(texts)), pieces)
        first = np.repeat(np.cumsum(pieces) - pieces, pieces)
        begin = starts[owner] + (np.arange(len(owner)) - first) * PIECE
        size = np.minimum(begin + PIECE, (starts + lengths)[owner]) - begin
        order = np.argsort(-size, kind="stable")
        begin, size, owner = begin[order], size[order], owner[order]
        state = np.repeat(np.array(self.roots, np.int32)[:, None], len(begin), axis=1)
        count = np.ones(state.shape, np.int32)
        for step in range(int(size[0]) if len(size) else 0):
            live = int(np.searchsorted(-size, -step, side="left"))
            after = self.steps[state[:, :live] + codes[begin[:live] + step]]
            count[:, :live] += after >> 30
            state[:, :live] = after & (NEW_PHRASE - 1)
        found = np.stack([np.bincount(owner, weights=row, minlength=len(texts)) for row in count]) \
            if len(self.languages) else np.zeros((0, len(texts)))
        is_letter = np.concatenate([[0], np.cumsum(codes > 0)])
        return found.T, is_letter[starts + lengths] - is_letter[starts]

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """Language and confidence (0 to 1) of each text."""
        phrases, letters = self.phrases(texts)
        if not self.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        cost = phrases * self.weights / self.weights.max()
        best = cost.argmin(axis=1)
        score = 1 / np.exp(np.clip(cost.min(axis=1, keepdims=True) - cost, -700, 0)).sum(axis=1)
        known = letters > 0
        return [self.languages[b] if k else UNKNOWN for b, k in zip(best, known)], np.where(known, score, 0.0)


def spellings(count: int) -> list[list[int]]:
    """Codes (from 2 on) of ``count`` letters, the first ones shortest; none begins another.

    If there are more letters than codes, some codes only lead and the others
    only end a spelling.
    """
    if count <= LETTER_CODES:
        return [[n + 2] for n in range(count)]
    ending, found = LETTER_CODES - LEADING_CODES, []
    for n in range(count):
        n, last = divmod(n, ending)
        spelling = [last + 2]
        while n:
            n, lead = divmod(n - 1, LEADING_CODES)
            spelling.insert(0, lead + ending + 2)
        found.append(spelling)
    return found


def suffix_automaton(codes: np.ndarray, width: int) -> np.ndarray:
    """Transitions (state x code, -1 where there is none) of the automaton of all substrings of ``codes``."""
    moves, link, longest, last = [[-1] * width], [-1], [0], 0
    for c in codes.tolist():
        new = len(moves)
        moves.append([-1] * width)
        link.append(0)
        longest.append(longest[last] + 1)
        at = last
        while at >= 0 and moves[at][c] < 0:
            moves[at][c] = new
            at = link[at]
        if at >= 0:
            target = moves[at][c]
            if longest[target] == longest[at] + 1:
                link[new] = target
            else:
                # Split the target: its short suffixes now also end here.
                twin = len(moves)
                moves.append(moves[target].copy())
                link.append(link[target])
                longest.append(longest[at] + 1)
                while at >= 0 and moves[at][c] == target:
                    moves[at][c] = twin
                    at = link[at]
                link[target] = link[new] = twin
        last = new
    return np.array(moves, np.int64)


def fit(labelled: DataFrame, text: str = "text", language: str = "lang") -> LanguageModel:
    """Learn the languages of ``labelled`` from a bounded sample of its texts.

    About ``SAMPLE_DOCUMENTS`` distinct texts per language, cut to
    ``SAMPLE_LONGEST`` characters, are drawn by their hash, so copies of a text
    take no other's place; ``REFERENCE_CHARS`` of them make the reference.  Rows
    without text or label teach nothing.
    """
    usable = labelled.select(F.substring(text, 1, SAMPLE_LONGEST).alias("text"), F.col(language).alias("lang")).where(
        F.col("lang").isNotNull() & (F.length("text") > 0))
    counts = {r["lang"]: r["n"] for r in usable.groupBy("lang").agg(F.approx_count_distinct("text").alias("n")).collect()}
    if not counts:
        return LanguageModel({})
    share = F.lit(0.0)
    for name, n in counts.items():
        share = F.when(F.col("lang") == name, F.lit(SAMPLE_DOCUMENTS / n)).otherwise(share)
    drawn = usable.where(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) <= share * float(1 << 30)).distinct().collect()
    references: dict[str, list[str]] = {}
    for row in sorted(drawn, key=lambda r: (r["lang"], hash_order(r["text"]))):
        references.setdefault(row["lang"], []).append(row["text"])
    return LanguageModel({name: " ".join(texts) for name, texts in references.items()})


def hash_order(text: str) -> int:
    """An order of texts that does not follow their first letters."""
    return zlib.crc32(text.encode("utf-8", "surrogatepass"))


def detect(model: LanguageModel, text: Column) -> Column:
    """Struct ``lang_pred``, ``score`` for a text column, over whole texts.

    Null texts and texts without a letter are ``und`` with score 0.  Ties go to
    the language that comes first in alphabetical order.
    """
    shared = SparkSession.getActiveSession().sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang_pred: string, score: double>")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            names, scores = [], [np.zeros(0)]
            for part in text_slices(batch.cast(pa.string()), 4 << 20):
                found, score = shared.value.predict(pc.fill_null(part, "").to_pylist())
                names += found
                scores.append(score)
            yield pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(np.concatenate(scores))],
                                             ["lang_pred", "score"])

    # Spark would otherwise run it once for a filter on the result and again for the result itself.
    return run.asNondeterministic()(text)
