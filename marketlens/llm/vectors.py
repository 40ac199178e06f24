"""Usable vectors of a table, as unit vectors, and bounded samples of them."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def unit_vectors(rows: DataFrame, column: str, any_size: bool = False) -> DataFrame:
    """Rows whose vector can be compared, with it scaled to length 1 in double precision as ``unit``.

    Null and zero vectors, those with null, NaN or infinite components and, but for ``any_size``, those
    with another number of components than most rows have are left out.
    """
    vector = F.col(column).cast("array<double>")
    length = F.aggregate(vector, F.lit(0.0), lambda sum_, x: sum_ + x * x, F.sqrt)
    fits = F.lit(True) if any_size else F.size(column) == F.lit(common_size(rows, column))
    return (rows.withColumn("length", length)
            .where(F.col("length").isNotNull() & ~F.isnan("length") & (F.col("length") > 0)
                   & (F.col("length") < float("inf")) & fits)
            .withColumn("unit", F.transform(vector, lambda x: x / F.col("length"))).drop("length"))


def common_size(rows: DataFrame, column: str) -> int | None:
    """How many components most vectors have."""
    return rows.where(F.size(column) > 0).agg(F.mode(F.size(column), True)).first()[0]


def sample_vectors(rows: DataFrame, key: str, count: int, size: int) -> np.ndarray:
    """About ``size`` of the ``count`` unit vectors, drawn by the hash of their key."""
    share = min(1.0, size / max(1, count))
    drawn = rows.where(F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(1 << 30)) < int(share * (1 << 30)) + 1)
    found = [r["unit"] for r in drawn.select(key, "unit").orderBy(key).collect()]
    return np.array(found, np.float64)
