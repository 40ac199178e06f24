"""SentencePiece encoding and decoding with a shared-prefix forward pass.

Texts are cut into marked words (each begins with the space mark), which never
share a piece.  The distinct ones are sorted, which lays them out as a trie in
depth-first order: each word takes over the forward scores of the prefix that it
shares with the word before it, and only scores its own remaining characters.

The best path maximises the sum of piece scores (Viterbi).  Models of the BPE
type additionally admit a piece after another only if merging the two by rank
gives back just these two; that leaves one path for every prefix, the one that
merging the whole word gives.
"""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from marketlens.llm.token_ids import WordTable, text_slices

MARK = "▁"
UNIGRAM, BPE = 1, 2
KNOWN_PAIRS = 300_000
KNOWN_WORDS = 400_000
UNKNOWN_PENALTY = 10.0


class PieceModel:
    """Pieces and scores of a SentencePiece model file without text normalisation."""

    def __init__(self, path: str):
        from sentencepiece import sentencepiece_model_pb2

        proto = sentencepiece_model_pb2.ModelProto()
        with open(path, "rb") as file:
            proto.ParseFromString(file.read())
        kinds = sentencepiece_model_pb2.ModelProto.SentencePiece
        spec = proto.normalizer_spec
        if (spec.precompiled_charsmap or not spec.add_dummy_prefix or spec.remove_extra_whitespaces
                or proto.trainer_spec.model_type not in (UNIGRAM, BPE)):
            raise ValueError(f"{path} normalises text or is neither a unigram nor a BPE model")
        self.merges = proto.trainer_spec.model_type == BPE
        self.pieces = {p.piece: (n, p.score) for n, p in enumerate(proto.pieces) if p.type == kinds.NORMAL}
        self.bytes = {int(p.piece[1:-1], 16): n for n, p in enumerate(proto.pieces) if p.type == kinds.BYTE}
        if len(self.bytes) != 256:
            raise ValueError(f"{path} has no piece for every byte")
        # Every ending of a piece, with the score of those that are pieces themselves.
        self.endings: dict[str, float | None] = {piece[n:]: None for piece in self.pieces for n in range(len(piece))}
        self.endings.update((piece, score) for piece, (_, score) in self.pieces.items())
        self.lowest = min(score for _, score in self.pieces.values()) - UNKNOWN_PENALTY
        self.surface = [bytes([int(p.piece[1:-1], 16)]) if p.type == kinds.BYTE
                        else p.piece.replace(MARK, " ").encode() if p.type == kinds.NORMAL
                        else b"" for p in proto.pieces]
        self.pairs: dict[tuple[str, str], bool] = {}
        self.table = WordTable(self.encode_words, KNOWN_WORDS)

    def merged(self, text: str) -> list[str]:
        """The pieces left when the best-ranked neighbours are merged, leftmost first, until none can be."""
        parts = list(text)
        while True:
            ranked = [(-self.pieces[a + b][1], n) for n, (a, b) in enumerate(zip(parts, parts[1:]))
                      if a + b in self.pieces]
            if not ranked:
                return parts
            at = min(ranked)[1]
            parts[at:at + 2] = [parts[at] + parts[at + 1]]

    def follows(self, before: str, piece: str) -> bool:
        """Whether merging leaves ``piece`` whole and apart from ``before``."""
        known = self.pairs.get((before, piece))
        if known is None:
            if len(self.pairs) >= KNOWN_PAIRS:
                self.pairs.clear()
            known = self.merged(before + piece) == ([before, piece] if before else [piece])
            self.pairs[before, piece] = known
        return known

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Flat ids and their number for distinct words, given without their first mark."""
        order = sorted(range(len(words)), key=words.__getitem__)
        found: list[list[int]] = [[]] * len(words)
        # Forward state of every prefix: score, last piece, and where that piece begins.
        forward: list[tuple[float, str, int]] = [(0.0, "", -1)]
        previous = ""
        for place in order:
            word = MARK + words[place].replace(" ", MARK)
            shared = len(os.path.commonprefix((previous, word)))
            del forward[shared + 1:]
            for end in range(shared + 1, len(word) + 1):
                forward.append(self.step(word, end, forward))
            found[place] = self.path(forward, len(word))
            previous = word
        counts = np.array([len(ids) for ids in found], np.int64)
        return np.array([i for ids in found for i in ids], np.uint32), counts

    def step(self, word: str, end: int, forward: list[tuple[float, str, int]]) -> tuple[float, str, int]:
        """The best way to end a piece at ``end``; a character without a piece stands alone."""
        endings, start = self.endings, end - 1
        piece = word[start:end]
        if piece not in endings:
            return forward[start][0] + self.lowest, piece, start
        found = []
        while piece in endings:
            score = endings[piece]
            if score is not None:
                found.append((start, piece, score))
            elif start == end - 1:
                found.append((start, piece, self.lowest))
            if not start:
                break
            start -= 1
            piece = word[start:end]
        best = (-np.inf, "", end - 1)  # stays where merging never leaves a piece that ends here
        for start, piece, score in reversed(found):
            total, before, _ = forward[start]
            if total + score > best[0]:
                if not self.merges or endings[piece] is None:
                    best = total + score, piece, start
                elif self.pairs.get((before, piece)) or self.follows(before, piece):
                    return total + score, piece, start  # no other piece can end here
        return best

    def path(self, forward: list[tuple[float, str, int]], end: int) -> list[int]:
        ids: list[int] = []
        while end:
            _, piece, end = forward[end]
            ids += [self.pieces[piece][0]] if piece in self.pieces else [self.bytes[b] for b in piece.encode()[::-1]]
        return ids[::-1]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Flat ids of all ``texts`` in order and the number of ids of each; null counts as empty."""
        texts = pc.replace_substring(pc.fill_null(texts.cast(pa.string()), ""), MARK, " ")
        ids, counts = [np.zeros(0, np.uint32)], [np.zeros(0, np.int64)]
        for part in text_slices(texts):
            loose = pc.match_substring_regex(part, r"^ |  | \z|\A\z")
            plain = pc.split_pattern(pc.if_else(loose, "", part), " ")
            if pc.any(loose).as_py():
                # Runs of spaces go with the word after them; empty texts have no word at all.
                odd = {n: re.findall(r" ( *[^ ]*)", " " + part[n].as_py()) if part[n].as_py() else []
                       for n in np.flatnonzero(loose.to_numpy(zero_copy_only=False)).tolist()}
                plain = pa.array([odd[n] if n in odd else words for n, words in enumerate(plain.to_pylist())],
                                 pa.list_(pa.string()))
            offsets = plain.offsets.to_numpy().astype(np.int64)
            flat, lengths = self.table.ids_of(plain.flatten())
            ends = np.concatenate([[0], np.cumsum(lengths)])
            ids.append(flat)
            counts.append(np.diff(ends[offsets - offsets[0]]))
        # Workers live on after a task; what Arrow's pool holds ready would count against the executor.
        pa.default_memory_pool().release_unused()
        return np.concatenate(ids), np.concatenate(counts)

    def decode(self, ids: np.ndarray) -> str:
        text = b"".join(map(self.surface.__getitem__, ids.tolist())).decode("utf-8", "replace")
        return text[1:] if text.startswith(" ") else text


@functools.lru_cache(maxsize=2)
def piece_model(path: str) -> PieceModel:
    """The model at ``path``, kept with its table of words for later tasks of the same Python worker."""
    return PieceModel(path)


def _id_lists(flat: np.ndarray, counts: np.ndarray) -> pa.ListArray:
    ends = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(flat.view(np.int32)))


def encoded(text: Column, model: str) -> Column:
    """Piece ids of each whole text as an array; null texts count as empty and have none."""
    @F.arrow_udf("array<int>")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = piece_model(model)
        for batch in batches:
            yield _id_lists(*encoder.encode(batch))

    return run(text)


def verified(text: Column, model: str) -> Column:
    """Piece ids as of ``encoded``, and whether decoding them gives the text back: ``ids``, ``lossless``."""
    @F.arrow_udf("ids array<int>, lossless boolean")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = piece_model(model)
        for batch in batches:
            flat, counts = encoder.encode(batch)
            ends = np.cumsum(counts)
            same = [encoder.decode(flat[end - count:end]) == (text.as_py() or "")
                    for text, count, end in zip(batch, counts.tolist(), ends.tolist())]
            yield pa.StructArray.from_arrays([_id_lists(flat, counts), pa.array(same, pa.bool_())], ["ids", "lossless"])

    return run(text)


def decoded(ids: Column, model: str) -> Column:
    """The text that each array of piece ids stands for; a null array gives null."""
    @F.arrow_udf("string")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = piece_model(model)
        for batch in batches:
            yield pa.array([None if not x.is_valid else encoder.decode(x.values.to_numpy())
                            for x in batch], pa.string())

    return run(ids)
