"""Pack documents into training sequences with a bounded number of open windows.

Every partition keeps a fixed number of open windows and places each piece where
it fits best.  When it fits nowhere, the fullest window is filled up with its
head and emitted.  What is still open at the end of a partition is merged in a
few tasks.  Sequences come out full, but for one remainder per merging task,
which is cut at powers of two.
"""

from __future__ import annotations

import bisect
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.token_ids import byte_bpe, text_slices
from marketlens.session import materialize, run_folder

WINDOWS = 64
MERGED_TOKENS = 16 << 20
BATCH_ROWS = 4096
SCHEMA = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
          "sequence_id long, offset long, ids binary")


class Packer:
    """Windows of one task; pieces are ``(doc_id, start, ids, doc_tokens)``."""

    def __init__(self, size: int, windows: int, first_sequence: int):
        self.size, self.windows, self.sequence = size, windows, first_sequence
        self.open: list[tuple[int, int]] = []  # (room, number), the fullest first
        self.pieces: dict[int, list] = {}
        self.numbers = 0
        self.done: list[tuple] = []

    def emit(self, pieces: list, keep_ids: bool = False) -> None:
        offset = 0
        for doc_id, start, ids, doc_tokens in pieces:
            self.done.append((doc_id, start, len(ids), zlib.crc32(ids), doc_tokens, self.sequence, offset,
                              ids.tobytes() if keep_ids else None))
            offset += len(ids)
        self.sequence += 1

    def add(self, doc_id: int | None, start: int, ids: np.ndarray, doc_tokens: int) -> None:
        while len(ids) >= self.size:
            self.emit([(doc_id, start, ids[:self.size], doc_tokens)])
            start, ids = start + self.size, ids[self.size:]
        while len(ids):
            at = bisect.bisect_left(self.open, (len(ids), -1))
            if at < len(self.open):
                room, number = self.open.pop(at)
            elif len(self.open) < self.windows:
                room, number = self.size, self.numbers
                self.pieces[number] = []
                self.numbers += 1
            else:
                room, number = self.open.pop(0)
            head, ids = ids[:room], ids[room:]
            self.pieces[number].append((doc_id, start, head, doc_tokens))
            start += len(head)
            if len(head) == room:
                self.emit(self.pieces.pop(number))
            else:
                bisect.insort(self.open, (room - len(head), number))

    def close(self) -> None:
        """Give out the open windows with their ids, to be merged with those of other tasks."""
        for _, number in self.open:
            self.emit(self.pieces.pop(number), keep_ids=True)

    def fill(self, pieces: Iterator[tuple]) -> None:
        """Fill windows one after the other; the last ids go into sequences as long as powers of two."""
        held, room = [], self.size
        for doc_id, start, ids, doc_tokens in pieces:
            while len(ids):
                head, ids = ids[:room], ids[room:]
                held.append((doc_id, start, head, doc_tokens))
                start, room = start + len(head), room - len(head)
                if not room:
                    self.emit(held)
                    held, room = [], self.size
        rest = self.size - room
        if rest:
            last = Packer(1 << (rest.bit_length() - 1), 0, self.sequence)
            last.fill(iter(held))
            self.done += last.done
            self.sequence = last.sequence

    def taken(self) -> pa.RecordBatch:
        rows, self.done = self.done, []
        names = [field.split()[0] for field in SCHEMA.split(", ")]
        types = [pa.int64()] * 7 + [pa.binary()]
        columns = list(zip(*rows)) or [()] * len(names)
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)


def pack(documents: DataFrame, tokenizer: str, end_id: int, size: int = 2048, windows: int = WINDOWS,
         key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per piece of a document: where it lies in the document and in which sequence.

    Columns: ``doc_id``, ``start``, ``length``, ``ids_crc32``, ``doc_tokens``,
    ``sequence_id``, ``offset``.  Each text is encoded whole and ends with
    ``end_id``, so null and empty texts are one id long.  Repeated rows are
    packed once each.  ``size`` is a power of two.
    """
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer = byte_bpe(tokenizer), Packer(size, windows, TaskContext.get().partitionId() << 32)
        for batch in batches:
            doc_ids, done = batch["doc_id"].to_pylist(), 0
            for part in text_slices(batch["text"].cast(pa.string())):
                flat, counts = encoder.encode(part)
                flat, at = flat.astype("<u4"), 0
                for n, count in enumerate(counts.tolist()):
                    ids = np.append(flat[at:at + count], np.array(end_id, "<u4"))
                    packer.add(doc_ids[done + n], 0, ids, count + 1)
                    at += count
                done += len(part)
                yield packer.taken()
        packer.close()
        yield packer.taken()

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The top bit keeps these sequences apart from those that were full at once.
        packer = Packer(size, windows, 1 << 62 | TaskContext.get().partitionId() << 32)
        packer.fill((row["doc_id"], row["start"], np.frombuffer(row["ids"], "<u4"), row["doc_tokens"])
                    for batch in batches for row in batch.to_pylist())
        yield packer.taken()

    rows = documents.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"))
    spark = documents.sparkSession
    placed = materialize(rows.mapInArrow(place, SCHEMA), run_folder(spark, "packing"))
    left = placed.where(F.col("ids").isNotNull())
    tokens = left.agg(F.sum("length")).first()[0] or 0
    merged = (left.repartition(max(1, tokens // MERGED_TOKENS), "sequence_id")
              .sortWithinPartitions("sequence_id", "offset").mapInArrow(merge, SCHEMA))
    return placed.where(F.col("ids").isNull()).unionByName(merged).drop("ids")
