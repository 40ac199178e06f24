"""Byte-level BPE by dynamic programming over prefixes instead of merging.

The encoding of every prefix of a word ends in exactly one token, whatever comes
before it.  A suffix automaton of the vocabulary gives the tokens that end at a
byte, longest first; the one that merging leaves apart from the last token of
the prefix before it is kept.  Following these last tokens back from the end of
the word yields the ids that merging gives, in time that grows with the length
of the word only.
"""

from __future__ import annotations

import functools
import json
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from marketlens.llm.token_ids import BYTE_CHARS, LAST_LATIN, ranges, text_slices

KNOWN_PAIRS = 500_000
KNOWN_WORDS = 800_000
SLICE_BYTES = 8 << 20
MERGED = 256  # pieces below are single bytes, the others are numbered in the order of their merges

# How byte-level BPE of this family cuts a text before merging.
UNITS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# A space that belongs to what precedes it, so that the text can't be cut before it.
LOOSE_SPACE = (r" (?:[\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}"
               r"\x{202f}\x{205f}\x{3000}]|\z)")


class SuffixAutomaton:
    """All factors of some byte strings; a state stands for factors that end at the same places.

    ``step`` maps ``state * 256 + byte`` to the next state, ``link`` leads to the longest
    suffix in another state, and ``span`` is the length of a state's longest factor.
    """

    def __init__(self, words: list[bytes]):
        steps: list[dict[int, int]] = [{}]
        self.link, self.span = array("i", [-1]), array("i", [0])
        self.ends = [self._add(steps, word) for word in words]
        self.step = {state << 8 | byte: to for state, out in enumerate(steps) for byte, to in out.items()}

    def _state(self, steps: list[dict[int, int]], out: dict[int, int], span: int, link: int) -> int:
        steps.append(out)
        self.span.append(span)
        self.link.append(link)
        return len(steps) - 1

    def _add(self, steps: list[dict[int, int]], word: bytes) -> int:
        last, link, span = 0, self.link, self.span
        for byte in word:
            known = steps[last].get(byte)
            if known is not None and span[known] == span[last] + 1:
                last = known
                continue
            new = None if known is not None else self._state(steps, {}, span[last] + 1, 0)
            at = last
            while new is not None and at >= 0 and byte not in steps[at]:
                steps[at][byte] = new
                at = link[at]
            if at >= 0:
                old = steps[at][byte]
                if span[old] != span[at] + 1:
                    copy = self._state(steps, dict(steps[old]), span[at] + 1, link[old])
                    link[old] = copy
                    while at >= 0 and steps[at].get(byte) == old:
                        steps[at][byte] = copy
                        at = link[at]
                    old = copy
                if new is None:
                    new = old
                else:
                    link[new] = old
            last = new
        return last


class PrefixBpe:
    """Encodes and decodes as the byte-level BPE tokenizer in ``path``, its added tokens included."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model, cut = spec["model"], spec["pre_tokenizer"] or {}
        added = spec["added_tokens"]
        if (model["type"] != "BPE" or cut.get("type") != "ByteLevel" or cut["add_prefix_space"] or not cut["use_regex"]
                or spec["normalizer"] or model.get("ignore_merges") or model.get("dropout")
                or any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in added)):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        self.cutter = Tokenizer.from_file(path).pre_tokenizer
        self.byte_of = {BYTE_CHARS.get(b, chr(b)): b for b in range(256)}
        vocabulary = model["vocab"]
        self.added = {t["content"]: t["id"] for t in added}
        self.added_pattern = regex.compile("|".join(map(regex.escape, sorted(self.added, key=len, reverse=True))) or r"(?!)")
        self._number_pieces(vocabulary, [m.split(" ") if isinstance(m, str) else m for m in model["merges"]])
        self.surface = [b""] * (1 + max([*vocabulary.values(), *self.added.values()]))
        for token, n in vocabulary.items():
            self.surface[n] = self.to_bytes(token)
        for token, n in self.added.items():
            self.surface[n] = token.encode()
        self._index_pieces()
        self.packed = [i.to_bytes(4, "little") for i in self.ids]
        # For every piece, which others merging leaves apart when they follow it.
        self.pairs: list[dict[int, bool]] = [{} for _ in self.halves]
        self.known_pairs = 0
        self.words: dict[str, bytes] = {}

    def to_bytes(self, token: str) -> bytes:
        """The bytes that the visible characters of a token stand for."""
        known = self.byte_of
        return bytes([known[c] for c in token]) if all(c in known for c in token) else token.encode()

    def _number_pieces(self, vocabulary: dict[str, int], merges: list[list[str]]) -> None:
        numbers = dict(self.byte_of)
        self.halves: list[tuple[int, int]] = [(-1, -1)] * MERGED
        self.merged: dict[tuple[int, int], int] = {}
        for left, right in merges:
            pair = numbers[left], numbers[right]
            if left + right in numbers:
                raise ValueError(f"two merges give {left + right!r}")
            numbers[left + right] = self.merged[pair] = len(self.halves)
            self.halves.append(pair)
        self.pieces = [self.to_bytes(token) for token in numbers]
        self.ids = [vocabulary[token] for token in numbers]
        order = sorted(range(len(self.pieces)), key=list(numbers.values()).__getitem__)
        self.pieces, self.ids = [self.pieces[n] for n in order], [self.ids[n] for n in order]

    def _index_pieces(self) -> None:
        """Automaton of all pieces that merging their own bytes gives, and the pieces that end in each state."""
        whole = [True] * MERGED
        for piece, (left, right) in enumerate(self.halves[MERGED:], MERGED):
            whole.append(whole[left] and whole[right] and self.stay_apart(left, right, piece))
        kept = [n for n, is_whole in enumerate(whole) if is_whole]
        index = SuffixAutomaton([self.pieces[n] for n in kept])
        self.step, self.link, self.span = index.step, index.link, index.span
        self.piece_at = array("i", [-1]) * len(index.span)
        for piece, state in zip(kept, index.ends):
            self.piece_at[state] = piece
        # The longest shorter suffix that is a piece; links lead to shorter factors only.
        self.shorter = array("i", [0]) * len(index.span)
        for state in sorted(range(1, len(index.span)), key=index.span.__getitem__):
            above = index.link[state]
            self.shorter[state] = above if self.piece_at[above] >= 0 else self.shorter[above]

    def stay_apart(self, left: int, right: int, until: int) -> bool:
        """Whether no merge before number ``until`` joins anything across the border of two pieces.

        The pieces are taken apart again, the later merge first, which shows what stood on
        both sides of the border at every time.  Of equal merges the left one comes first.
        """
        while True:
            if self.merged.get((left, right), until) < until:
                return False
            if left > right:
                until, left = left, self.halves[left][1]
            elif right >= MERGED:
                until, right = right + 1, self.halves[right][0]
            else:
                return True

    def encode_units(self, units: set[bytes]) -> dict[bytes, bytes]:
        """Ids, as unsigned 32-bit integers, of byte strings that are each merged as a whole.

        Sorted, they lie as in a trie: each one takes over what is known of the prefixes
        that it shares with the one before it.
        """
        step, link, span, piece_at, shorter = self.step, self.link, self.span, self.piece_at, self.shorter
        pairs, packed, known_pairs = self.pairs, self.packed, 0
        found: dict[bytes, bytes] = {}
        # Of every prefix: its last piece, where that begins, what may follow it, and the automaton's state.
        last, starts, follow, states, previous = [-1], [0], [{}], [(0, 0)], b""
        for unit in sorted(units):
            shared = 0
            for a, b in zip(previous, unit):
                if a != b:
                    break
                shared += 1
            del last[shared + 1:], starts[shared + 1:], follow[shared + 1:], states[shared + 1:]
            (state, length), end = states[shared], shared
            for byte in unit[shared:]:
                end += 1
                to = step.get(state << 8 | byte)
                while to is None:
                    state = link[state]
                    length = span[state]
                    to = step.get(state << 8 | byte)
                state, length = to, length + 1
                at = state if length == span[state] and piece_at[state] >= 0 else shorter[state]
                while True:
                    piece, start = piece_at[at], end - span[at]
                    if not start:
                        break
                    apart = follow[start].get(piece)
                    if apart is None:
                        apart = follow[start][piece] = self.stay_apart(last[start], piece, len(self.halves))
                        known_pairs += 1
                    if apart:
                        break
                    at = shorter[at]
                last.append(piece)
                starts.append(start)
                follow.append(pairs[piece])
                states.append((state, length))
            tokens = []
            while end:
                tokens.append(packed[last[end]])
                end = starts[end]
            found[unit] = tokens[0] if len(tokens) == 1 else b"".join(tokens[::-1])
            previous = unit
        self.known_pairs += known_pairs
        if self.known_pairs > KNOWN_PAIRS:
            self.pairs, self.known_pairs = [{} for _ in self.halves], 0
        return found

    def cut(self, text: str) -> list[bytes]:
        """The units of a text without added tokens, which are merged apart from each other."""
        if text.isascii() or max(text) <= LAST_LATIN:
            return [unit.encode() for unit in UNITS.findall(text)]
        # Leaves it to the tokenizer's own tables which rarer characters are letters.
        return [self.to_bytes(unit) for unit, _ in self.cutter.pre_tokenize_str(text)]

    def encode_cut(self, texts: list[list[bytes]]) -> list[bytes]:
        """Ids of texts that are cut into units."""
        known = self.encode_units({unit for units in texts for unit in units})
        return [known[units[0]] if len(units) == 1 else b"".join([known[unit] for unit in units]) for units in texts]

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Ids of distinct words, each as it follows a space; results don't depend on what is remembered."""
        known = self.words
        new = [word for word in words if word not in known]
        if len(known) + len(new) > KNOWN_WORDS:
            self.words = known = {word: known[word] for word in words if word in known}
        known.update(zip(new, self.encode_cut([
            [b" " + word.encode()] if word.isalpha() and max(word) <= LAST_LATIN else self.cut(" " + word)
            for word in new])))
        return [known[word] for word in words]

    def encode_whole(self, text: str) -> bytes:
        """Ids of a text that may hold added tokens."""
        found, start = [], 0
        for match in self.added_pattern.finditer(text):
            found += self.encode_cut([self.cut(text[start:match.start()])])
            found.append(self.added[match[0]].to_bytes(4, "little"))
            start = match.end()
        return b"".join(found + self.encode_cut([self.cut(text[start:])]))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Flat ids of all ``texts`` in order and the number of ids of each; null counts as empty."""
        texts = pc.fill_null(texts.cast(pa.string()), "")
        ids, counts = [np.zeros(0, "<u4")], [np.zeros(0, np.int64)]
        for part in text_slices(texts, SLICE_BYTES):
            odd = pc.or_(pc.match_substring_regex(part, LOOSE_SPACE), pc.equal(pc.binary_length(part), 0))
            for token in self.added:
                odd = pc.or_(odd, pc.match_substring(part, token))
            words = pc.split_pattern(pc.if_else(odd, "", part), " ")
            first = words.offsets.to_numpy().astype(np.int64)[:-1]
            first -= first[0]
            words = words.flatten()
            heads = self.encode_cut([self.cut(head) for head in words.take(pa.array(first)).to_pylist()])
            for n in np.flatnonzero(odd.to_numpy(zero_copy_only=False)).tolist():
                heads[n] = self.encode_whole(part[n].as_py())
            coded = words.dictionary_encode()
            # Every distinct word's ids lie in one array, then those of the heads.
            found = self.encode_words(coded.dictionary.to_pylist()) + heads
            at = coded.indices.to_numpy().astype(np.int64)
            at[first] = np.arange(len(found) - len(heads), len(found))
            sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
            lengths, starts = sizes[at], (np.cumsum(sizes) - sizes)[at]
            ids.append(np.frombuffer(b"".join(found), "<u4")[ranges(starts, lengths)])
            counts.append(np.add.reduceat(lengths, first))
        # Workers live on after a task; what Arrow's pool holds ready would count against the executor.
        pa.default_memory_pool().release_unused()
        return np.concatenate(ids), np.concatenate(counts)

    @functools.cached_property
    def surfaces(self) -> pa.Array:
        return pa.array(self.surface, pa.binary())

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Texts of arrays of ids, special tokens included; bytes that are no text become U+FFFD."""
        flat = self.surfaces.take(ids.flatten())
        offsets = pc.list_value_length(ids).fill_null(0).to_numpy(zero_copy_only=False).cumsum()
        parts = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], offsets]), pa.int32()), flat)
        joined = pc.if_else(ids.is_valid(), pc.binary_join(parts, b""), pa.scalar(None, pa.binary()))
        try:
            return joined.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array([x and x.decode("utf-8", "replace") for x in joined.to_pylist()], pa.string())


@functools.lru_cache(maxsize=1)
def prefix_bpe(path: str) -> PrefixBpe:
    """The tokenizer at ``path``, kept with its table of words for later tasks of the same Python worker."""
    return PrefixBpe(path)


def _id_lists(flat: np.ndarray, counts: np.ndarray) -> pa.ListArray:
    ends = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(flat.view(np.int32)))


def encoded(text: Column, tokenizer: str) -> Column:
    """Token ids of each whole text as an array; null texts count as empty and have none."""
    @F.arrow_udf("array<int>")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = prefix_bpe(tokenizer)
        for batch in batches:
            yield _id_lists(*bpe.encode(batch))

    return run(text)


def decoded(ids: Column, tokenizer: str) -> Column:
    """The text that each array of token ids stands for; a null array gives null."""
    @F.arrow_udf("string")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = prefix_bpe(tokenizer)
        for batch in batches:
            yield bpe.decode(batch)

    return run(ids)


def round_trip(text: Column, tokenizer: str) -> Column:
    """Token ids as of ``encoded`` and the text that they decode to: ``ids``, ``text``."""
    @F.arrow_udf("ids array<int>, text string")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = prefix_bpe(tokenizer)
        for batch in batches:
            ids = _id_lists(*bpe.encode(batch))
            yield pa.StructArray.from_arrays([ids, bpe.decode(ids)], ["ids", "text"])

    return run(text)
