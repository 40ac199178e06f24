"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad.  Its own features and those of the lines before and
after it speak for either, and so does the state of its neighbours.  The
probability that a line is good, given the whole document, comes from the
forward-backward algorithm; a document's quality is the mean over its lines,
weighted by their length.

The field is trained on a bounded sample of labelled documents, each line
bearing the label of its document.
"""

from __future__ import annotations

import operator
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.token_ids import text_slices

SAMPLE_DOCUMENTS = 4000
SAMPLE_LONGEST = 20_000
STEPS = 300
RATE = 0.05
PENALTY = 1e-3
FEATURES = 10

# Classes of bytes: lower case, upper case, digits, sentence marks, other marks; bytes of other scripts have none.
_CLASS = np.zeros(256, np.uint8)
_CLASS[97:123], _CLASS[65:91], _CLASS[48:58] = 1, 2, 3
_CLASS[[ord(c) for c in ".,;:'\"?-()"]] = 4
_CLASS[[c for c in range(33, 127) if not chr(c).isalnum() and chr(c) not in ".,;:'\"?-()"]] = 5


def line_features(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of every line of all texts, the length of each line, and the number of lines of each text."""
    lines = [text.split("\n") for text in texts]
    counts = np.array([len(x) for x in lines], np.int64)
    flat = [line for own in lines for line in own]
    raw = np.frombuffer("\n".join(flat).encode("utf-8", "surrogatepass") + b"\n", np.uint8)
    ends = np.flatnonzero(raw == 10)
    classes = _CLASS[raw]
    length = np.diff(ends, prepend=-1) - 1.0
    sums = [np.diff(np.cumsum(classes == k, dtype=np.int64)[ends], prepend=0) for k in range(1, 6)]
    words = np.empty((len(flat), 3))
    for n, line in enumerate(flat):
        own = line.split()
        words[n] = len(own), len(set(own)), sum(map(operator.eq, own, own[1:]))
    size = np.maximum(length, 1)
    features = np.stack([np.ones(len(flat)), np.log1p(length) / 5, sums[1] / size, sums[2] / size, sums[3] / size,
                         np.minimum(sums[4] / size * 5, 2), words[:, 1] / np.maximum(words[:, 0], 1),
                         np.minimum(length / np.maximum(words[:, 0], 1), 30) / 10,
                         raw[np.maximum(ends - 1, 0)] == ord("."), words[:, 2] / np.maximum(words[:, 0], 1)], axis=1)
    return features, length, counts


def with_neighbours(features: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Each line's features followed by those of the line before and after it, zero at the ends of a text."""
    first = np.cumsum(counts) - counts
    before, after = np.roll(features, 1, axis=0), np.roll(features, -1, axis=0)
    before[first], after[first + counts - 1] = 0, 0
    return np.concatenate([features, before, after], axis=1)


def marginals(score: np.ndarray, counts: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of every line being good, and expected moves between states, by forward-backward.

    ``score`` is the log odds of each line alone, ``moves`` the 2 x 2 scores of
    neighbouring states.  All texts advance together, the longest first.
    """
    order = np.argsort(-counts, kind="stable")
    size, first = counts[order], (np.cumsum(counts) - counts)[order]
    own = np.stack([np.ones(len(score)), np.exp(np.clip(score, -30, 30))], axis=1)
    step = np.exp(moves)
    forward, backward = own / own.sum(axis=1, keepdims=True), np.ones_like(own)
    live = [int(np.searchsorted(-size, -t, side="left")) for t in range(int(size[0]) if len(size) else 0)]
    for t in range(1, len(live)):
        at = first[:live[t]] + t
        value = forward[at - 1] @ step * own[at]
        forward[at] = value / value.sum(axis=1, keepdims=True)
    expected = np.zeros((2, 2))
    for t in range(len(live) - 1, 0, -1):
        at = first[:live[t]] + t
        coming = own[at] * backward[at]
        pair = forward[at - 1][:, :, None] * step * coming[:, None, :]
        expected += (pair / pair.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
        value = coming @ step.T
        backward[at - 1] = value / value.sum(axis=1, keepdims=True)
    both = forward * backward
    return both[:, 1] / both.sum(axis=1), expected


class LineField:
    """Weights of a trained field."""

    def __init__(self) -> None:
        self.weights, self.moves = np.zeros(3 * FEATURES), np.zeros((2, 2))

    def fit(self, texts: list[str], labels: np.ndarray) -> LineField:
        """Maximise the penalised likelihood of the labels by Adam steps over all texts at once."""
        features, length, counts = line_features(texts)
        x, y = with_neighbours(features, counts), np.repeat(labels, counts).astype(np.float64)
        # Every text weighs the same, however many lines it has.
        weight = np.repeat(1 / (counts * len(counts)), counts)
        own_moves = np.zeros((2, 2))
        inner = counts - 1
        own_moves[0, 0], own_moves[1, 1] = inner[labels == 0].sum(), inner[labels > 0].sum()
        values = np.zeros(len(self.weights) + 4)
        mean, square = np.zeros_like(values), np.zeros_like(values)
        for n in range(1, STEPS + 1):
            good, expected = marginals(x @ values[:-4], counts, values[-4:].reshape(2, 2))
            slope = np.concatenate([x.T @ (weight * (y - good)),
                                    ((own_moves - expected) / max(1, inner.sum())).ravel()]) - PENALTY * values
            mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
            values = values + RATE * (mean / (1 - 0.9 ** n)) / (np.sqrt(square / (1 - 0.99 ** n)) + 1e-8)
        self.weights, self.moves = values[:-4], values[-4:].reshape(2, 2)
        return self

    def score(self, texts: list[str]) -> np.ndarray:
        """Quality of each text from 0 to 1."""
        features, length, counts = line_features(texts)
        good, _ = marginals(with_neighbours(features, counts) @ self.weights, counts, self.moves)
        owner = np.repeat(np.arange(len(texts)), counts)
        weight = length + 1
        return np.bincount(owner, good * weight, len(texts)) / np.bincount(owner, weight, len(texts))


def fit(documents: DataFrame, labels: DataFrame) -> LineField:
    """Train on about ``SAMPLE_DOCUMENTS`` labelled documents, drawn by the hash of their id.

    ``documents`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and
    ``quality`` (0 or 1).  Long texts teach by their first ``SAMPLE_LONGEST``
    characters, and of rows that share an id one counts.  Rows with a null teach
    nothing; without any labelled document every text scores 0.5.
    """
    labels = labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(
        F.min("quality").alias("quality"))
    share = min(1.0, SAMPLE_DOCUMENTS / max(1, labels.count()))
    drawn = labels.where(F.pmod(F.xxhash64("doc_id", F.lit("quality")), F.lit(1 << 30)) <= int(share * (1 << 30)))
    rows = (documents.select("doc_id", F.substring("text", 1, SAMPLE_LONGEST).alias("text")).where("text is not null")
            .join(drawn, "doc_id").groupBy("doc_id", "quality").agg(F.min("text").alias("text"))
            .orderBy("doc_id").select("text", "quality").collect())
    if not rows:
        return LineField()
    return LineField().fit([r["text"] for r in rows], np.array([r["quality"] for r in rows]))


def scored(model: LineField, text: Column) -> Column:
    """Quality (0 to 1) of each whole text of a column; null texts count as empty."""
    shared = SparkSession.getActiveSession().sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            parts = [shared.value.score(pc.fill_null(part, "").to_pylist())
                     for part in text_slices(batch.cast(pa.string()), 8 << 20)]
            yield pa.array(np.concatenate([np.zeros(0), *parts]))

    return run(text)
