"""Near-duplicate embeddings: spherical k-means cells, blocked cosine products, one vector kept per group.

Vectors are assigned to the nearest of a bounded number of unit centroids.
Every pair meets in exactly one place: a vector goes to its own cell, and as a
guest to those later cells in which a near vector of its may lie.  How many cells
there are is weighed on a sample: more of them save products but copy vectors more often.  Cells are cut
into blocks, so that no task holds more than two blocks however full a cell is,
and a block returns counts and a spanning forest of its links, never all pairs.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.components import connected_components, link_forest
from marketlens.llm.vectors import common_size, sample_vectors, unit_vectors
from marketlens.session import checkpointed

CELL_ROWS = 1000
MAX_CELLS = 1024
SAMPLE_PER_CELL = 32
BLOCK_ROWS = 2048
COPY_COST = 400  # products that take as long as handing a vector to one more cell


def spherical_kmeans(vectors: np.ndarray, cells: int, rounds: int = 8) -> np.ndarray:
    """Unit centroids of unit ``vectors``; an emptied cell keeps its centroid."""
    order = np.random.default_rng(0).permutation(len(vectors))
    centroids = vectors[order[:cells]]
    for _ in range(rounds):
        nearest = (vectors @ centroids.T).argmax(axis=1)
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, vectors)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = np.where(norms > 1e-9, sums / np.maximum(norms, 1e-9), centroids)
    return centroids


def cells_to_visit(units: np.ndarray, centers: np.ndarray, slack: float) -> tuple[np.ndarray, np.ndarray]:
    """The nearest cell of each vector, and in which cells it must be compared: this one and later ones in reach."""
    apart = np.sqrt(np.maximum(0, 2 - 2 * centers @ centers.T))
    near, rows = units @ centers.T, np.arange(len(units))
    home = near.argmax(axis=1)
    visits = (near[rows, home][:, None] - near <= slack * apart[home]) & (np.arange(len(centers)) > home[:, None])
    visits[rows, home] = True
    return home, visits


def cheapest_cells(sample: np.ndarray, most: int, rivals: float, slack: float) -> np.ndarray:
    """Centroids of as many cells, up to ``most``, as make the work least.

    ``rivals`` is the mean number of vectors with a vector's label.
    """
    choices, count = [], 1
    while count <= min(most, len(sample)):
        centers = spherical_kmeans(sample, count)
        visits = cells_to_visit(sample, centers, slack)[1].sum(axis=1).mean()
        choices.append((visits * (COPY_COST + rivals * visits / count), count, centers))
        count *= 4
    return min(choices, key=lambda choice: choice[:2])[2]


def near_duplicates(vectors: DataFrame, threshold: float = 0.93, reach: float = 1.0,
                    block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Link vectors of equal label whose cosine is at least ``threshold``.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``.  Returns one row per
    vector with a non-null id: ``vec_id``, ``n_links`` (other vectors linked
    directly), ``component_id`` (smallest id reachable) and ``kept``.  Vectors
    without label, null, zero, or with a null or non-finite component link with nothing;
    others only link with vectors of as many components.  Of rows with the same id, the one
    with the smallest label and embedding counts.

    ``reach`` is the part of the largest possible distance between two linked
    vectors for which neighbouring cells are searched.  At 1 no link can be
    missed, whatever the data; less is cheaper and can miss links across cells.
    """
    spark = vectors.sparkSession
    rows = vectors.where(F.col("vec_id").isNotNull()).groupBy("vec_id").agg(
        F.min(F.struct("label", "embedding")).alias("row")).select("vec_id", "row.label", "row.embedding")
    known, size = rows.where(F.col("label").isNotNull()), common_size(rows, "embedding")
    every = unit_vectors(known, "embedding", any_size=True).select("vec_id", "label", "unit")
    usable = every.where(F.size("unit") == F.lit(size))
    n, rivals = usable.groupBy("label").count().agg(
        F.coalesce(F.sum("count"), F.lit(0)), F.sum(F.col("count") * F.col("count").cast("double")) / F.sum("count")).first()
    cells = max(1, min(MAX_CELLS, math.ceil(n / CELL_ROWS)))
    sample = sample_vectors(usable, "vec_id", n, cells * SAMPLE_PER_CELL + 256)
    slack = reach * math.sqrt(max(0.0, 2 - 2 * threshold))
    centroids = spark.sparkContext.broadcast(
        cheapest_cells(sample, cells, rivals, slack) if len(sample) else np.zeros((0, 1)))

    def assign(batches):
        for batch in batches:
            if len(batch):
                home, visits = cells_to_visit(np.stack(batch["unit"].to_numpy()), centroids.value, slack)
                row, cell = np.nonzero(visits)
                yield batch.iloc[row].reset_index(drop=True).assign(cell=cell, guest=cell != home[row])

    schema = "vec_id long, label long, unit array<double>, cell int, guest boolean"
    # Vectors of rarer sizes meet in a cell for each size.
    rare = every.where(F.size("unit") != F.lit(size)).select("*", (-F.size("unit")).alias("cell"), F.lit(False).alias("guest"))
    members = checkpointed((usable.mapInPandas(assign, schema) if len(centroids.value) > 1 else usable.select(
        "*", F.lit(0).alias("cell"), F.lit(False).alias("guest"))).unionByName(rare))
    full = (members.groupBy("label", "cell").agg(F.count("*").alias("size"))
            .select("label", "cell", F.ceil(F.col("size") / block_rows).cast("int").alias("blocks")))
    # A cell of b blocks is b(b+1)/2 pairs of blocks; each row goes to the b pairs of its own block.
    own = F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int")
    paired = (members.join(full, ["label", "cell"]).withColumn("own", own)
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")})
              .drop("blocks", "other"))

    def compare(block: pd.DataFrame) -> pd.DataFrame:
        unit = np.stack(block["unit"].to_numpy())
        ids, guest, own = (block[c].to_numpy() for c in ("vec_id", "guest", "own"))
        close = unit @ unit.T >= threshold
        close &= ~(guest[:, None] & guest)
        np.fill_diagonal(close, False)
        if block["low"].iat[0] != block["high"].iat[0]:
            close &= own[:, None] != own
        left, right = np.nonzero(close)
        root = link_forest(len(ids), left, right, ids)
        links = close.sum(axis=1)
        return pd.DataFrame({"vec_id": ids, "root": ids[root], "links": links})[links > 0]

    linked = checkpointed(paired.groupBy("label", "cell", "low", "high").applyInPandas(
        compare, "vec_id long, root long, links long"))
    counts = linked.groupBy("vec_id").agg(F.sum("links").alias("n_links"))
    groups = connected_components(linked.select(F.col("vec_id").alias("a"), F.col("root").alias("b")))
    return (rows.select("vec_id").join(counts, "vec_id", "left")
            .join(groups.withColumnRenamed("node", "vec_id"), "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))
