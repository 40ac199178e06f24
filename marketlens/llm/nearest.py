"""Nearest neighbours by multi-index hashing.

Vectors are turned by a learned rotation and cut to one bit per dimension.  The
code is split into substrings, each with an index of its values.  Two codes
within a Hamming radius agree in some substring up to the radius divided by the
number of substrings (the pigeonhole principle), so probing the near values of
every substring finds all codes within the radius.  These are ranked by the
cosine of the original vectors.

The index is dealt into shards of bounded size, each with the substring indexes of
its own vectors.  Queries go to every shard in blocks; a cosine is computed only for
what the shard's indexes return within the radius.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.vectors import common_size, sample_vectors, unit_vectors
from marketlens.session import checkpointed

SAMPLE = 8192
SAMPLE_QUERIES = 512
ROTATIONS = 30
SUBSTRING = 8
INDEX_ROWS = 8192
QUERY_ROWS = 16384
# Queries probed at a time, which bounds the table of hits in memory.
PROBED_ROWS = 1024
_DISTANCE = np.bitwise_count(np.arange(256, dtype=np.uint8)[:, None] ^ np.arange(256, dtype=np.uint8))


class BinaryCode:
    """A rotation that keeps near vectors near as codes, and the radius that holds most true neighbours."""

    def __init__(self, sample: np.ndarray, neighbours: int, recall: float):
        dimensions = sample.shape[1]
        self.mean = sample.mean(axis=0)
        centred = sample - self.mean
        rotation, _ = np.linalg.qr(np.random.default_rng(0).normal(size=(dimensions, dimensions)))
        for _ in range(ROTATIONS):
            # Alternate between the nearest corners of the cube and the best rotation towards them.
            corners = np.where(centred @ rotation > 0, 1.0, -1.0)
            left, _, right = np.linalg.svd(corners.T @ centred)
            rotation = (left @ right).T
        self.rotation = rotation
        codes = self.encode(sample)
        queries = np.arange(min(SAMPLE_QUERIES, len(sample)))
        near = sample[queries] @ sample.T
        near[queries, queries] = -np.inf
        best = np.argsort(-near, axis=1)[:, :max(1, min(neighbours, len(sample) - 1))]
        apart = np.bitwise_count(codes[queries][:, None] ^ codes[best]).sum(axis=2, dtype=np.int64)
        # A sample is sparser than the whole, so neighbours in it are farther and the radius errs on the safe side.
        self.radius = int(np.quantile(apart, recall, method="higher"))

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        """Codes as rows of bytes, each byte one substring."""
        return np.packbits((vectors - self.mean) @ self.rotation > 0, axis=1)


class SubstringIndex:
    """The codes of one shard, listed under each value of each of their substrings."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.order = np.argsort(codes, axis=0, kind="stable")
        self.starts = [np.searchsorted(codes[order, part], np.arange(257)) for part, order in enumerate(self.order.T)]

    def within(self, queries: np.ndarray, radius: int) -> Iterator[np.ndarray]:
        """For each query in turn, the places of all codes that differ from it in at most ``radius`` bits."""
        parts = self.codes.shape[1]
        # Were every part beyond its threshold, the codes would differ in more bits than the radius allows.
        each, more = divmod(radius + 1, parts)
        hits = np.zeros((len(queries), len(self.codes)), bool)
        for part, (order, starts) in enumerate(zip(self.order.T, self.starts)):
            probed = _DISTANCE[queries[:, part]] < each + (part < more)
            for value in np.flatnonzero(np.diff(starts)):
                hits[np.ix_(np.flatnonzero(probed[:, value]), order[starts[value]:starts[value + 1]])] = True
        for query, hit in zip(queries, hits):
            at = np.flatnonzero(hit)
            yield at[np.bitwise_count(self.codes[at] ^ query).sum(axis=1, dtype=np.int64) <= radius]


def search(vectors: DataFrame, queries: DataFrame, neighbours: int = 5, recall: float = 0.98) -> DataFrame:
    """The ``neighbours`` nearest vectors of each query by cosine, itself excluded.

    Both tables have ``vec_id`` and ``embedding``.  Returns ``query_id``,
    ``rank`` (from 1), ``vec_id`` and ``score``; ties go to the smaller id.
    Null and zero vectors and those with null or non-finite components take no
    part, nor do rows without id and vectors or queries with another number of
    components than most vectors have; of equal ids one row counts.  ``recall`` is the
    share of true neighbours that the radius should hold.  Queries with too few
    vectors within the radius are searched again without one.
    """
    spark = vectors.sparkSession
    size = common_size(vectors, "embedding")

    def usable(rows: DataFrame) -> DataFrame:
        single = rows.where(F.col("vec_id").isNotNull()).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
        return unit_vectors(single.where(F.size("embedding") == F.lit(size)), "embedding", any_size=True).select(
            "vec_id", "unit")

    indexed = checkpointed(usable(vectors))
    asked = checkpointed(usable(queries))
    count, asking = indexed.count(), asked.count()
    sample = sample_vectors(indexed, "vec_id", count, SAMPLE)
    if len(sample) < 2 or not asking:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    code = spark.sparkContext.broadcast(BinaryCode(sample, neighbours, recall))
    index_blocks = math.ceil(count / INDEX_ROWS)
    indexed = indexed.withColumn("index_block", F.pmod(F.xxhash64("vec_id"), F.lit(index_blocks)))

    def near(block: pd.DataFrame, radius: int | None) -> pd.DataFrame:
        unit, ids = np.stack(block["unit"].to_numpy()), block["vec_id"].to_numpy()
        query, stored = (np.flatnonzero(block["is_query"] == flag) for flag in (True, False))
        empty = pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        if not len(query) or not len(stored):
            return empty
        stored = stored[np.argsort(ids[stored])]
        known, names = unit[stored], ids[stored]
        index = None if radius is None else SubstringIndex(code.value.encode(known))
        everything, out = np.arange(len(stored)), []
        for start in range(0, len(query), PROBED_ROWS):
            asked = query[start:start + PROBED_ROWS]
            hits = repeat(everything) if index is None else index.within(code.value.encode(unit[asked]), radius)
            for own, at in zip(asked, hits):
                at = at[names[at] != ids[own]]
                cosine = known[at] @ unit[own]
                if len(at) > neighbours:
                    at = at[cosine >= np.partition(cosine, -neighbours)[-neighbours] - 1e-12]
                # The same sum in the same order for every candidate keeps equal vectors equal.
                exact = (known[at] * unit[own]).sum(axis=1)
                best = np.lexsort((names[at], -exact))[:neighbours]
                out.append((np.full(len(best), ids[own]), names[at[best]], exact[best]))
        return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*out)))))

    def searched(asked: DataFrame, asking: int, radius: int | None) -> DataFrame:
        query_blocks = math.ceil(asking / QUERY_ROWS)
        every_query_block = F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1)))
        every_index_block = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(index_blocks - 1).cast("long")))
        both = (indexed.withColumns({"query_block": every_query_block, "is_query": F.lit(False)})
                .select("vec_id", "unit", "index_block", "query_block", "is_query")
                .unionByName(asked.withColumns({
                    "query_block": F.pmod(F.xxhash64("vec_id"), F.lit(query_blocks)).cast("int"),
                    "index_block": every_index_block, "is_query": F.lit(True)})))
        found = both.groupBy("query_block", "index_block").applyInPandas(
            lambda block: near(block, radius), "query_id long, vec_id long, score double")
        order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= neighbours)
                .select("query_id", "rank", "vec_id", "score"))

    found = checkpointed(searched(asked, asking, code.value.radius))
    enough = found.groupBy("query_id").count().where(F.col("count") >= min(neighbours, count - 1))
    short = checkpointed(asked.join(enough.select(F.col("query_id").alias("vec_id")), "vec_id", "left_anti"))
    missing = short.count()
    if not missing:
        return found
    again = searched(short, missing, None)
    return found.join(short.select(F.col("vec_id").alias("query_id")), "query_id", "left_anti").unionByName(again)
