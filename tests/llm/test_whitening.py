"""Whitening against plain linear algebra on small vectors that the tests draw."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlens.llm import jobs, whitening

SCHEMA = "vec_id long, embedding array<float>, component string, n string"


def test_rotated_factor_gives_eigenvalues_and_eigenvectors():
    draw = np.random.default_rng(2)
    for size, rank in ((1, 1), (2, 2), (7, 7), (12, 12), (12, 5), (6, 0)):
        half = draw.normal(size=(size, rank)) * 10.0 ** draw.integers(-4, 4, rank)
        scatter = half @ half.T
        columns = whitening.orthogonal_columns(whitening.pivoted_cholesky(scatter))
        values = (columns ** 2).sum(axis=0)
        exact = np.linalg.svd(half, compute_uv=False) ** 2
        assert len(values) <= size
        strong = exact > exact.max(initial=1e-300) * 1e-10
        assert np.allclose(values[:strong.sum()], exact[strong], rtol=1e-4)
        assert np.allclose(columns @ columns.T, scatter, atol=1e-12 * max(1e-300, np.abs(scatter).max(initial=0)))
        unit = columns / np.sqrt(np.maximum(values, 1e-300))
        assert np.allclose(unit.T @ unit, np.eye(len(values)), atol=1e-9)


@pytest.fixture
def table(spark, tmp_path):
    """Vectors of four dimensions, with odd rows that have no place in the fit, and one repeated row."""
    draw = np.random.default_rng(1)
    vectors = (draw.normal(size=(300, 4)) * [1, .5, .2, .01] + 5).astype("f4").tolist()
    odd = [None, [], [1.0, None, 2.0, 3.0], [1.0, float("nan"), 2.0, 3.0], [float("inf"), 0.0, 0.0, 0.0], [1.0, 2.0]]
    rows = [(n, v, "x", None) for n, v in enumerate([*vectors, vectors[0], *odd])] + [(None, vectors[1], None, "y")]
    spark.createDataFrame(rows, SCHEMA).repartition(4).write.parquet(f"{tmp_path}/embeddings.parquet")
    return str(tmp_path), [*enumerate([*vectors, vectors[0]]), (None, vectors[1])]


def test_values_equal_plain_linear_algebra(spark, table):
    folder, kept = table
    found = jobs.whitened_embeddings(spark, folder).collect()
    x = np.floor(1024 * np.array([v for _, v in kept], np.float64)).astype(np.int64) + 100_000
    n, total = len(x), x.sum(axis=0)
    centred = x - total / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    values, vectors = values[::-1], vectors[:, ::-1]
    expected = centred @ vectors / np.sqrt(values)
    place = {key: at for at, (key, _) in enumerate(kept)}
    assert sorted((r["vec_id"] is None, r["vec_id"] or 0, r["component"]) for r in found) == sorted(
        (key is None, key or 0, c) for key in place for c in range(1, 5))
    signs = {}
    for row in found:
        at, c = place[row["vec_id"]], row["component"] - 1
        signs.setdefault(c, np.sign(row["whitened"] * expected[at, c]))
        assert row["whitened"] == pytest.approx(signs[c] * expected[at, c], abs=1e-8)
        assert (row["n"], row["deviation"]) == (n, sum((n * int(a) - int(s)) ** 2 for a, s in zip(x[at], total)))
        assert row["explained"] == pytest.approx(values[c] / values.sum())
        assert row["identity_error"] < 1e-9


@pytest.mark.parametrize("vectors", [[], [None], [[1, 2, 3]], [[1, 2, 3]] * 4, [[]]])
def test_without_variance_there_is_no_component(spark, vectors):
    rows = spark.createDataFrame([(n, v) for n, v in enumerate(vectors)], "vec_id long, embedding array<long>")
    assert whitening.whitened(rows).collect() == []


def test_deviation_beyond_a_long_is_null(spark):
    rows = spark.createDataFrame([(1, [0, 1 << 39]), (2, [1, 0]), (3, [5, 1 << 39])], "vec_id long, embedding array<long>")
    found = whitening.whitened(rows, components=1)
    assert found.count() == 3 and found.where(F.col("deviation").isNull()).count() == 3
