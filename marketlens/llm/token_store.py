"""A compact store of token ids: canonical length-limited Huffman codes from global counts.

A store is a folder with two Parquet tables.  ``codebook`` holds the code length
of every id that occurs, from which the canonical codes follow.  ``documents``
holds one row per document in ascending id order: its codes as big-endian 32-bit
words, and the bit at which each run of ``RUN`` ids begins, so that every run is
decoded on its own and many runs at once.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.llm.token_ids import byte_bpe, ranges, text_slices
from marketlens.session import materialize

RUN = 512
LONGEST_CODE = 18
SLICE_BYTES = 4 << 20


def binary_slices(flat: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Binary array whose values are consecutive pieces of ``flat`` with ``counts`` elements each."""
    ends = np.concatenate([[0], np.cumsum(counts)]) * flat.itemsize
    return pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(counts), [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(flat)]
    ).cast(pa.binary())


def flat_values(values: pa.Array, dtype: str) -> tuple[np.ndarray, np.ndarray]:
    """All elements of a binary array in a row, and the number in each value."""
    offsets = np.frombuffer(values.buffers()[1], np.int32)[values.offset:values.offset + len(values) + 1]
    size = np.dtype(dtype).itemsize
    data = values.buffers()[2]
    flat = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data else np.zeros(0, np.uint8)
    return np.frombuffer(flat.tobytes(), dtype), np.diff(offsets).astype(np.int64) // size


def encoded(text: Column, tokenizer: str, end_id: int) -> Column:
    """Ids of each whole text, ``end_id`` appended, as little-endian unsigned 32-bit integers."""
    @F.arrow_udf("binary")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = byte_bpe(tokenizer)
        for batch in batches:
            parts = []
            for part in text_slices(batch):
                flat, counts = encoder.encode(part)
                out = np.full(len(flat) + len(counts), end_id, "<u4")
                out[ranges(np.cumsum(counts + 1) - counts - 1, counts)] = flat
                parts.append(binary_slices(out, counts + 1))
            yield pa.concat_arrays([pa.array([], pa.binary()), *parts])

    return run(text)


def code_lengths(counts: np.ndarray, longest: int) -> np.ndarray:
    """Optimal code lengths of at most ``longest`` bits for symbols with these counts (package-merge)."""
    n = len(counts)
    if n <= 2:
        return np.ones(n, np.int64)
    order = np.argsort(counts, kind="stable")
    leaves = counts[order].astype(np.float64)
    packages, is_leaf = np.zeros(0), []
    for _ in range(longest):
        merged = np.concatenate([leaves, packages])
        rank = np.argsort(merged, kind="stable")
        is_leaf.append(rank < n)
        merged = merged[rank]
        packages = merged[0:len(merged) // 2 * 2:2] + merged[1::2]
    lengths, take = np.zeros(n, np.int64), 2 * n - 2
    for level in reversed(is_leaf):
        chosen = int(level[:take].sum())
        lengths[:chosen] += 1
        take = 2 * (take - chosen)
    out = np.empty(n, np.int64)
    out[order] = lengths
    return out


class Codec:
    """Encoder and table-driven decoder of one codebook."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray):
        order = np.lexsort((ids, lengths))
        self.longest = int(lengths.max()) if len(ids) else 1
        # Canonical codes: in order of length and id, each is the next free code of its length.
        room = 1 << (self.longest - lengths[order])
        firsts = np.cumsum(room) - room
        size = int(ids.max()) + 1 if len(ids) else 1
        self.codes, self.lengths = np.zeros(size, np.uint64), np.zeros(size, np.uint64)
        self.codes[ids[order]] = firsts >> (self.longest - lengths[order])
        self.lengths[ids] = lengths
        self.table = np.zeros(1 << self.longest, np.int64)
        self.table[:int(room.sum())] = np.repeat(ids[order] << 6 | lengths[order], room)

    def encode(self, flat: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Code words and run offsets of all documents, each with the number per document."""
        bits = self.lengths[flat].astype(np.int64)
        ends = np.concatenate([[0], np.cumsum(bits)])
        starts = np.cumsum(counts) - counts
        words = (ends[starts + counts] - ends[starts] + 31) // 32
        first_word = np.cumsum(words) - words
        at = ends[:-1] + np.repeat(first_word * 32 - ends[starts], counts)
        shifted = self.codes[flat] << (64 - (at & 31) - bits).astype(np.uint64)
        total = int(words.sum())
        # Codes do not overlap, so adding up what falls into a word sets its bits.
        out = np.bincount(at >> 5, weights=(shifted >> np.uint64(32)).astype(np.float64), minlength=total + 1)
        out += np.bincount((at >> 5) + 1, weights=(shifted & np.uint64(0xffffffff)).astype(np.float64),
                           minlength=total + 1)[:len(out)]
        runs = -(-counts // RUN)
        run_first = np.repeat(starts, runs) + ranges(np.zeros(len(runs), np.int64), runs) * RUN
        offsets = at[run_first] - np.repeat(first_word * 32, runs)
        return out[:total].astype(">u4"), words, offsets.astype("<u4"), runs

    def decode(self, words: np.ndarray, word_counts: np.ndarray, offsets: np.ndarray,
               counts: np.ndarray) -> np.ndarray:
        """Flat ids of documents with ``counts`` ids each; all runs advance together, one id a step."""
        words = np.concatenate([words.astype(np.uint64), np.zeros(2, np.uint64)])
        runs = -(-counts // RUN)
        first_word = np.cumsum(word_counts) - word_counts
        within = ranges(np.zeros(len(runs), np.int64), runs) * RUN
        target = np.repeat(np.cumsum(counts) - counts, runs) + within
        size = np.minimum(RUN, np.repeat(counts, runs) - within)
        at = offsets.astype(np.int64) + np.repeat(first_word * 32, runs)
        order = np.argsort(-size, kind="stable")
        at, size, target = at[order], size[order], target[order]
        out, mask = np.empty(int(counts.sum()), "<u4"), np.uint64((1 << self.longest) - 1)
        for step in range(int(size[0]) if len(size) else 0):
            live = int(np.searchsorted(-size, -step, side="left"))
            here = at[:live]
            word = here >> 5
            window = words[word] << np.uint64(32) | words[word + 1]
            found = self.table[window >> (64 - self.longest - (here & 31)).astype(np.uint64) & mask]
            out[target[:live] + step] = found >> 6
            at[:live] = here + (found & 63)
        return out


def id_counts(tokens: DataFrame) -> DataFrame:
    """``id`` and ``n``: occurrences of every id over all documents."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for part in text_slices(batch["ids"], SLICE_BYTES):
                found = np.bincount(flat_values(part, "<u4")[0], minlength=len(total))
                found[:len(total)] += total
                total = found
        ids = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(total[ids])], ["id", "n"])

    return tokens.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))


def write_store(tokens: DataFrame, path: str) -> None:
    """Write ``doc_id`` and ``ids`` (as ``encoded`` gives them) as a store at the new folder ``path``.

    ``tokens`` is read twice and should be a written table.  Rows with equal ids
    stay, in the order of their tokens; null ids come first.
    """
    spark = tokens.sparkSession
    # The codebook is bounded by the vocabulary, whatever the number of documents.
    counted = np.array([(r["id"], r["n"]) for r in id_counts(tokens).orderBy("id").collect()], np.int64).reshape(-1, 2)
    limit = max(LONGEST_CODE, int(max(1, len(counted)) - 1).bit_length())
    lengths = code_lengths(counted[:, 1], limit)
    rows = list(zip(counted[:, 0].tolist(), lengths.tolist()))
    spark.createDataFrame(rows, "id long, length long").coalesce(1).write.parquet(f"{path}/codebook")
    codec = spark.sparkContext.broadcast(Codec(counted[:, 0], lengths))

    @F.arrow_udf("struct<codes: binary, runs: binary, n_tokens: bigint>")
    def pack(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            parts = [pa.array([], pa.struct([("codes", pa.binary()), ("runs", pa.binary()), ("n_tokens", pa.int64())]))]
            for part in text_slices(batch, SLICE_BYTES):
                flat, counts = flat_values(part, "<u4")
                words, word_counts, offsets, runs = codec.value.encode(flat, counts)
                parts.append(pa.StructArray.from_arrays(
                    [binary_slices(words, word_counts), binary_slices(offsets, runs), pa.array(counts)],
                    ["codes", "runs", "n_tokens"]))
            yield pa.concat_arrays(parts)

    @F.arrow_udf("bigint")
    def before(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        total = 0
        for batch in batches:
            counts = batch.to_numpy()
            yield pa.array(total + np.cumsum(counts) - counts)
            total += int(counts.sum())

    packed = tokens.select("doc_id", pack("ids").alias("packed")).select("doc_id", "packed.*")
    (packed.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "codes")
     .withColumns({"part": F.spark_partition_id(), "before": before("n_tokens")})
     .write.option("compression", "none").parquet(f"{path}/documents"))


def read_store(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids`` of a store."""
    book = np.array([(r["id"], r["length"]) for r in spark.read.parquet(f"{path}/codebook").collect()],
                    np.int64).reshape(-1, 2)
    codec = spark.sparkContext.broadcast(Codec(book[:, 0], book[:, 1]))
    stored = spark.read.parquet(f"{path}/documents")
    # One row per written partition: small enough to add up in order and to broadcast.
    parts = (stored.groupBy("part").agg(F.sum("n_tokens").alias("n"))
             .select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("base")))

    @F.arrow_udf("binary")
    def unpack(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for codes, runs, n_tokens in batches:
            done, parts = 0, []
            for part in text_slices(codes, SLICE_BYTES):
                words, word_counts = flat_values(part, ">u4")
                counts = n_tokens.slice(done, len(part)).to_numpy()
                offsets, _ = flat_values(runs.slice(done, len(part)), "<u4")
                parts.append(binary_slices(codec.value.decode(words, word_counts, offsets, counts), counts))
                done += len(part)
            yield pa.concat_arrays([pa.array([], pa.binary()), *parts])

    return (stored.join(F.broadcast(parts), "part")
            .select("doc_id", (F.col("base") + F.col("before")).alias("start"), "n_tokens",
                    unpack("codes", "runs", "n_tokens").alias("ids")))


def tokenize(documents: DataFrame, tokenizer: str, end_id: int, path: str) -> DataFrame:
    """Ids of all documents as a written table with ``doc_id`` and ``ids``; null texts count as empty."""
    return materialize(documents.select("doc_id", encoded(F.col("text"), tokenizer, end_id).alias("ids")), path)
