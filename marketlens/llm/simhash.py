"""SimHash near-duplicates found by the generalised pigeonhole principle.

A document's fingerprint has a bit set where more than half of its shingle
hashes have it.  To find all fingerprints within a distance, the 64 bits are
dealt into parts, and each part gets its own threshold: if the thresholds plus
one sum up to the distance plus one, two close fingerprints agree in some part
up to that part's threshold.  Bits that vary together share a part, and dynamic
programming picks the thresholds with the lowest estimated work.

Equal fingerprints are one class.  Classes that share a bucket are compared in
blocks of bounded size, which return a spanning forest of the links, so that a
large group of near copies is neither held by one task nor written as pairs.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.components import connected_components, link_forest
from marketlens.session import checkpointed

BITS = 64
SEED = 42
BLOCK_ROWS = 2048
GROUP_ROWS = 32_768
SAMPLE = 8192


def fingerprint(text: str | None, words: int = 4) -> int:
    """SimHash of one text: A-Z lower-cased, shingles of ``words`` words, repeats included.

    Words are runs of anything but ASCII white space.  A text with fewer words
    is one shingle; without words, the fingerprint is zero.
    """
    parts = (text or "").encode().lower().split()
    if not parts:
        return 0
    joined, ends = b" ".join(parts), list(itertools.accumulate(len(p) + 1 for p in parts))
    starts = [0, *ends[:max(0, len(parts) - words)]]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b - 1], SEED) for a, b in zip(starts, ends[min(words, len(parts)) - 1:])],
                      np.uint64)
    counts = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        counts += np.unpackbits(hashes[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1,
                                bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(text: Column, words: int = 4) -> Column:
    """Fingerprint of a text column as a long that holds the 64 bits."""
    @F.arrow_udf("bigint")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(np.array([fingerprint(t.as_py(), words) for t in batch], np.uint64).view(np.int64))

    return run(text)


@dataclass
class Parts:
    """Bit numbers of each part and its threshold; a part with threshold -1 is not searched."""
    bits: list[list[int]]
    thresholds: list[int]

    def probes(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For every probe the part it searches, the part's bits as a mask, and the bits to flip."""
        found = [(n, sum(1 << b for b in bits), sum(1 << b for b in flipped))
                 for n, (bits, most) in enumerate(zip(self.bits, self.thresholds))
                 for k in range(most + 1) for flipped in itertools.combinations(bits, k)]
        part, mask, flip = zip(*found)
        return np.array(part, np.int64), np.array(mask, np.uint64), np.array(flip, np.uint64)


def allot(sample: np.ndarray, total: int, distance: int) -> Parts:
    """Parts and thresholds with the least estimated work for ``total`` fingerprints like ``sample``.

    For each number of parts, correlated bits are gathered in the same part.  The
    work of a part at a threshold is its probes plus the candidate pairs that the
    sample predicts; thresholds are chosen by dynamic programming over the parts.
    """
    bits = np.unpackbits(sample.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(np.float64)
    centred = bits - bits.mean(axis=0) if len(bits) else np.zeros((1, BITS))
    scale = np.maximum(np.sqrt((centred ** 2).sum(axis=0)), 1e-9)
    related = np.abs((centred / scale).T @ (centred / scale))
    best, chosen = math.inf, None
    for count in range(1, distance + 2):
        groups = gather_correlated(related, count)
        work = [[0.0] + [part_work(sample, group, t, total) for t in range(distance + 1)] for group in groups]
        # least[s]: least work with the thresholds plus one of the parts so far summing to s.
        least: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
        for costs in work:
            after: dict[int, tuple[float, list[int]]] = {}
            for spent, (cost, taken) in least.items():
                for more, extra in enumerate(costs[:distance + 2 - spent]):
                    if cost + extra < after.get(spent + more, (math.inf,))[0]:
                        after[spent + more] = (cost + extra, [*taken, more - 1])
            least = after
        if distance + 1 in least and least[distance + 1][0] < best:
            best, chosen = least[distance + 1][0], Parts(groups, least[distance + 1][1])
    return chosen


def gather_correlated(related: np.ndarray, count: int) -> list[list[int]]:
    """Deal the bits into ``count`` parts of nearly equal size, each grown by the bit most related to it."""
    free, groups = set(range(BITS)), []
    for n in range(count):
        size = (len(free) + count - n - 1) // (count - n)
        group = [min(free, key=lambda b: (-related[b, sorted(free)].sum(), b))]
        free.discard(group[0])
        while len(group) < size:
            group.append(min(free, key=lambda b: (-related[b, group].sum(), b)))
            free.discard(group[-1])
        groups.append(sorted(group))
    return groups


def part_work(sample: np.ndarray, bits: list[int], threshold: int, total: int) -> float:
    """Estimated cost of searching one part: rows sent for probing, and pairs that meet in its buckets."""
    probes = sum(math.comb(len(bits), k) for k in range(threshold + 1))
    if probes > 4096:
        return math.inf
    values = np.sort(sample & np.uint64(sum(1 << b for b in bits)))
    _, sizes = np.unique(values, return_counts=True)
    n = max(2, len(sample))
    meeting = (sizes * (sizes - 1.0)).sum() / (n * (n - 1.0)) + 2.0 ** -len(bits)
    return 20.0 * total * probes + 0.5 * float(total) ** 2 * meeting * probes ** 2


def close_fingerprints(classes: DataFrame, distance: int, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Links ``a``-``b`` between the ids of distinct fingerprints that differ in up to ``distance`` bits.

    ``classes`` has ``id`` and ``print``.  The links connect exactly the classes
    that all close pairs connect.
    """
    total = classes.count()
    share = min(1.0, SAMPLE / max(1, total))
    drawn = classes.where(F.pmod(F.xxhash64("print"), F.lit(1 << 30)) <= int(share * (1 << 30))).select("print")
    parts = allot(np.array([r["print"] for r in drawn.collect()], np.int64).view(np.uint64), total, distance)
    part, mask, flip = parts.probes()

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = batch["print"].to_numpy().view(np.uint64)
            values = (prints[:, None] & mask) ^ flip
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(batch["id"].to_numpy(), len(part))),
                 pa.array(np.repeat(prints, len(part)).view(np.int64)),
                 pa.array(np.tile(part, len(prints)).astype(np.int32)), pa.array(values.ravel().view(np.int64))],
                ["id", "print", "part", "value"])

    probed = classes.select("id", "print").mapInArrow(probe, "id long, print long, part int, value long")
    # Buckets beyond the block size are cut into blocks, and every pair of blocks is compared on its own.
    full = (probed.groupBy("part", "value").agg(F.count("*").alias("size")).where(F.col("size") > 1)
            .select("part", "value", F.ceil(F.col("size") / block_rows).cast("int").alias("blocks")))
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    groups = max(1, math.ceil(total * len(part) / GROUP_ROWS))
    dealt = (probed.join(full, ["part", "value"]).withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .withColumn("bucket", F.xxhash64("part", "value", F.least("own", "other"), F.greatest("own", "other")))
             .select("id", "print", "bucket", F.pmod("bucket", F.lit(groups)).alias("task")))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        ids, prints, bucket = (rows[c].to_numpy() for c in ("id", "print", "bucket"))
        order = np.argsort(bucket, kind="stable")
        ids, prints, bucket = ids[order], prints[order].view(np.uint64), bucket[order]
        left, right, apart = [], [], 0
        at = np.arange(len(ids))
        while len(at):
            # Rows of a bucket stand together: compare each with the one that follows it at a growing distance.
            apart += 1
            at = at[at + apart < len(ids)]
            at = at[bucket[at] == bucket[at + apart]]
            near = at[np.bitwise_count(prints[at] ^ prints[at + apart]) <= distance]
            left.append(near)
            right.append(near + apart)
        left, right = (np.concatenate([np.zeros(0, np.int64), *x]) for x in (left, right))
        names, place = np.unique(ids, return_inverse=True)
        root = link_forest(len(names), place[left], place[right], names)
        return pd.DataFrame({"a": names, "b": names[root]})[names != names[root]]

    return dealt.groupBy("task").applyInPandas(compare, "a long, b long")


def near_duplicates(documents: DataFrame, words: int = 4, distance: int = 4, text: str = "text",
                    key: str = "doc_id") -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of every row.

    ``component_id`` is the smallest id reachable over links between documents
    whose fingerprints differ in at most ``distance`` bits.  Null texts count as
    empty; empty texts have fingerprint zero, which links like any other.  Rows
    that repeat stay; rows with a null id link like all others, but never name a
    component, so a group of such rows alone has a null one.
    """
    prints = checkpointed(documents.select(F.col(key).cast("long").alias("doc_id"),
                                           fingerprints(F.col(text), words).alias("print")))
    classes = checkpointed(prints.groupBy("print").agg(F.min("doc_id").alias("first")))
    # A fingerprint is its class's number, so classes without any id link too.
    groups = checkpointed(connected_components(close_fingerprints(
        classes.select(F.col("print").alias("id"), "print"), distance)).withColumnRenamed("node", "print"))
    smallest = classes.join(groups, "print").groupBy("component").agg(F.min("first").alias("smallest"))
    named = (classes.join(groups.join(smallest, "component"), "print", "left")
             .select("print", F.when(F.col("component").isNull(), F.col("first")).otherwise(F.col("smallest"))
                     .alias("component_id")))
    return (prints.join(named, "print")
            .select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id"))
