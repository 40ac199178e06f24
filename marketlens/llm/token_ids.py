"""Exact token ids of whole texts, encoding each distinct word once.

A byte-level BPE tokenizer of the GPT-2 family never joins a non-space
character with the space after it, so a text may be cut before every space that
a visible character follows and the parts encoded apart.  Natural text repeats
its words, so a batch of texts is cut into words, the distinct ones are looked
up in a table of words seen before, and only new ones go to the tokenizer.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BATCH_BYTES = 4 << 20
TABLE_WORDS = 500_000

MARKS = ".,!?;:%$&*#"
LAST_LATIN = "\u024f"
# Byte-level BPE writes every byte as a visible character; bytes without one take those from U+0100 on.
_HIDDEN = [b for b in range(256) if b <= 32 or 127 <= b <= 160 or b == 173]
BYTE_CHARS = {b: chr(256 + n) for n, b in enumerate(_HIDDEN)}

# A space that must stay with what precedes it: one before white space or at the end.
_LOOSE_SPACE = (r" (?:[\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}"
                r"\x{202f}\x{205f}\x{3000}]|\z)")


def text_slices(texts: pa.Array, size: int = BATCH_BYTES) -> Iterator[pa.Array]:
    """Consecutive slices of ``texts`` of about ``size`` bytes, at least one text each."""
    if not len(texts):
        return
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(texts):
        base = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, base + size, side="right")))
        yield texts.slice(start, stop - start)
        start = stop


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The concatenation of ``arange(s, s + n)`` over all pairs of ``starts`` and ``lengths``."""
    ends = np.cumsum(lengths)
    out = np.arange(int(ends[-1]) if len(ends) else 0)
    out += np.repeat(starts - (ends - lengths), lengths)
    return out


class WordTable:
    """Ids of words, kept between batches of one task.

    ``encode_words`` maps a list of distinct words to their flat ids and the
    number of ids of each.  Beyond ``capacity`` words the table starts anew
    from the words of the current batch; results do not depend on it.
    """

    def __init__(self, encode_words: Callable[[list[str]], tuple[np.ndarray, np.ndarray]],
                 capacity: int = TABLE_WORDS):
        self.encode_words, self.capacity = encode_words, capacity
        self.words = pa.array([], pa.string())
        self.starts = self.lengths = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def look_up(self, words: pa.Array) -> np.ndarray:
        """Positions of distinct ``words`` in the table, new ones added."""
        at = pc.index_in(words, value_set=self.words)
        new = words.filter(pc.is_null(at))
        if len(new) and len(self.words) + len(new) > self.capacity and len(self.words):
            old = pc.drop_null(at).to_numpy().astype(np.int64)
            self.words = pc.drop_null(self.words.take(pa.array(old)))
            self.ids = self.ids[ranges(self.starts[old], self.lengths[old])]
            self.lengths = self.lengths[old]
            self.starts = np.cumsum(self.lengths) - self.lengths
            at = pc.index_in(words, value_set=self.words)
        found = pc.fill_null(at, -1).to_numpy(zero_copy_only=False).astype(np.int64)
        if len(new):
            ids, lengths = self.encode_words(new.to_pylist())
            found[found < 0] = np.arange(len(self.words), len(self.words) + len(new))
            self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(lengths) - lengths])
            self.lengths = np.concatenate([self.lengths, lengths])
            self.ids = np.concatenate([self.ids, ids.astype(np.uint32)])
            self.words = pa.concat_arrays([self.words, new])
        return found

    def ids_of(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Flat ids of ``words`` in order, and the number of ids of each word."""
        coded = words.dictionary_encode()
        at = self.look_up(coded.dictionary)[coded.indices.to_numpy()]
        lengths = self.lengths[at]
        return self.ids[ranges(self.starts[at], lengths)], lengths


class ByteBpe:
    """Encodes batches of texts exactly as the tokenizer in ``path`` does, adding no special tokens to them."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.marks: dict[str, list[int]] = {}
        self.table = WordTable(self._encode_words)

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words as they follow a space.

        The tokenizer's own pattern takes a run of letters with the space before it
        as one unit, and a run of marks after it as another; such words go straight to its
        merge model.  All others are encoded in full.
        """
        tokenize, flat, lengths, other, places = self.tokenizer.model.tokenize, [], [], [], []
        stems: dict[str, list[int]] = {}
        for place, word in enumerate(words):
            stem = word.rstrip(MARKS)
            if not stem.isalpha() or max(stem) > LAST_LATIN:
                other.append(word)
                places.append(place)
                lengths.append(0)
                continue
            found = stems.get(stem)
            if found is None:
                text = stem if stem.isascii() else stem.encode().decode("latin-1").translate(BYTE_CHARS)
                found = stems[stem] = [t.id for t in tokenize("\u0120" + text)]
            flat += found
            if len(stem) < len(word):
                mark = word[len(stem):]
                if mark not in self.marks:
                    self.marks[mark] = self.tokenizer.encode(mark, add_special_tokens=False).ids
                flat += self.marks[mark]
                lengths.append(len(found) + len(self.marks[mark]))
            else:
                lengths.append(len(found))
        if not other:
            return np.array(flat, np.uint32), np.array(lengths, np.int64)
        self.marks = self.marks if len(self.marks) < 10_000 else {}
        rest, rest_lengths = self._whole([" " + word for word in other])
        easy, places = np.array(lengths, np.int64), np.array(places)
        both = easy.copy()
        both[places] = rest_lengths
        ids, starts = np.empty(int(both.sum()), np.uint32), np.cumsum(both) - both
        ids[ranges(starts, easy)] = np.array(flat, np.uint32)
        ids[ranges(starts[places], rest_lengths)] = rest
        return ids, both

    def _whole(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch(texts, add_special_tokens=False)]
        return np.concatenate([np.zeros(0, np.uint32), *found]), np.array([len(x) for x in found], np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Flat ids of all ``texts`` in order and the number of ids of each; null counts as empty."""
        texts = pc.fill_null(texts.cast(pa.string()), "")
        ids, counts = [np.zeros(0, np.uint32)], [np.zeros(0, np.int64)]
        for part in text_slices(texts):
            loose = pc.or_(pc.match_substring_regex(part, _LOOSE_SPACE), pc.equal(pc.binary_length(part), 0))
            for token in self.added:
                loose = pc.or_(loose, pc.match_substring(part, token))
            loose = loose.to_numpy(zero_copy_only=False)
            flat, lengths = self._by_words(part.filter(pa.array(~loose)))
            if loose.any():
                # Texts with runs of white space or added tokens are encoded whole, then put back in their places.
                other, other_lengths = self._whole(part.filter(pa.array(loose)).to_pylist())
                both = np.concatenate([lengths, other_lengths])
                order = np.argsort(np.concatenate([np.flatnonzero(~loose), np.flatnonzero(loose)]))
                starts = np.cumsum(both) - both
                flat, lengths = np.concatenate([flat, other])[ranges(starts[order], both[order])], both[order]
            ids.append(flat)
            counts.append(lengths)
        # Workers live on after a task; what Arrow's pool holds ready would count against the executor.
        pa.default_memory_pool().release_unused()
        return np.concatenate(ids), np.concatenate(counts)

    def _by_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if not len(texts):
            return np.zeros(0, np.uint32), np.zeros(0, np.int64)
        parts = pc.split_pattern(texts, " ")
        offsets = parts.offsets.to_numpy().astype(np.int64)
        offsets -= offsets[0]
        words = parts.flatten()
        first, rest = offsets[:-1], np.ones(len(words), bool)
        rest[first] = False
        heads, head_lengths = self._whole(words.take(pa.array(first)).to_pylist())
        flat, lengths = self.table.ids_of(words.filter(pa.array(rest)))
        per_word = np.zeros(len(words), np.int64)
        per_word[first], per_word[rest] = head_lengths, lengths
        out = np.empty(int(per_word.sum()), np.uint32)
        starts = np.cumsum(per_word) - per_word
        out[ranges(starts[first], head_lengths)] = heads
        out[ranges(starts[rest], lengths)] = flat
        return out, np.add.reduceat(per_word, first)


@functools.lru_cache(maxsize=2)
def byte_bpe(path: str) -> ByteBpe:
    """The encoder of ``path``, kept with its table of words for later tasks of the same Python worker."""
    return ByteBpe(path)
