"""Connected components of links that no single machine can hold."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.session import checkpointed


def link_forest(size: int, left: np.ndarray, right: np.ndarray, rank: np.ndarray) -> np.ndarray:
    """For each of ``size`` members the linked member with the smallest ``rank``, directly or through others."""
    order = np.argsort(rank, kind="stable")
    place = np.empty(size, np.int64)
    place[order] = np.arange(size)
    low = place.copy()
    while True:
        before = low.copy()
        np.minimum.at(low, left, low[right])
        np.minimum.at(low, right, low[left])
        low = np.minimum(low, low[order[low]])
        if np.array_equal(low, before):
            return order[low]


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (smallest node reachable) for every node of the links ``a``-``b``.

    Alternates two star operations until nothing changes: first every node ties
    its larger neighbours to its smallest one, then its smaller neighbours.  Each
    is one aggregation and one join, so a node with very many links is split
    like any other skewed key, and rounds grow with the logarithm of the longest
    chain.  Every round is checkpointed.
    """
    edges = checkpointed(links.where(F.col("a") != F.col("b")).select(
        F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        smallest = both.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
        large = (both.where(F.col("v") > F.col("u")).join(smallest, "u")
                 .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        smallest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (large.join(smallest, "u")
                 .select(F.explode(F.array(F.struct("u", F.col("m").alias("v")),
                                           F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e"))
                 .select("e.u", "e.v").where(F.col("u") != F.col("v")).distinct())
        edges = checkpointed(small)
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v") % (1 << 40))).first()
        if now == state:
            break
        state = now
    return (edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
            .unionByName(edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()))
