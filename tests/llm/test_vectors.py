"""Embedding operators against brute force over small random vectors."""

import numpy as np
import pytest

from marketlens.llm import embedding_dedup, nearest
from marketlens.llm.components import link_forest

SCHEMA = "vec_id long, embedding array<float>, label int, unit string, cell int, rank int"
ODD = [None, [], [0.0] * 8, [1.0] * 7 + [None], [1.0] * 7 + [float("nan")], [1.0] * 7 + [float("inf")], [1.0] * 5]


@pytest.fixture(scope="module")
def cloud():
    random = np.random.default_rng(5)
    centres = random.normal(size=(60, 8))
    points = np.concatenate([centres, centres[:30] + random.normal(size=(30, 8)) * 0.1, centres[:1].repeat(40, axis=0)
                             + random.normal(size=(40, 8)) * 0.2, centres[:3]]).astype(np.float32)
    return points, random.integers(0, 2, len(points))


@pytest.fixture(scope="module")
def table(spark, cloud):
    points, labels = cloud
    rows = [(n, p.tolist(), int(label), "x", 1, 2) for n, (p, label) in enumerate(zip(points, labels))]
    odd = [(1000 + n * 50, v, 0, None, None, None) for n, v in enumerate(ODD)]
    return spark.createDataFrame([*rows, *odd, (2000, points[0].tolist(), None, "", 0, 0), rows[5],
                                  (None, points[0].tolist(), 0, "", 0, 0)], SCHEMA)


def cosines(points):
    unit = points.astype(np.float64)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    return unit @ unit.T


@pytest.mark.parametrize("block_rows", [9, 2048])
def test_near_duplicate_vectors_equal_brute_force(table, cloud, monkeypatch, block_rows):
    monkeypatch.setattr(embedding_dedup, "CELL_ROWS", 20)
    monkeypatch.setattr(embedding_dedup, "COPY_COST", 0)  # else so few vectors stay in one cell
    points, labels = cloud
    close = (cosines(points) >= 0.93) & (labels[:, None] == labels)
    np.fill_diagonal(close, False)
    root = link_forest(len(points), *np.nonzero(close), np.arange(len(points)))
    found = {r["vec_id"]: r for r in embedding_dedup.near_duplicates(table, reach=1.0, block_rows=block_rows).collect()}
    assert len(found) == len(points) + len(ODD) + 1
    for n in range(len(points)):
        assert (found[n]["n_links"], found[n]["component_id"], found[n]["kept"]) == (close[n].sum(), root[n], root[n] == n)
    assert all(found[i]["n_links"] == 0 and found[i]["kept"] for i in found if i >= 1000)
    assert embedding_dedup.near_duplicates(table.limit(0)).count() == 0


def test_links_across_cells_are_found_in_few_dimensions(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "CELL_ROWS", 20)
    monkeypatch.setattr(embedding_dedup, "COPY_COST", 0)  # else so few vectors stay in one cell
    points = np.random.default_rng(3).normal(size=(400, 3))
    want = (cosines(points) >= 0.93).sum(axis=1) - 1
    rows = spark.createDataFrame([(n, p.tolist(), 0) for n, p in enumerate(points)],
                                 "vec_id long, embedding array<double>, label int")
    found = {r["vec_id"]: r["n_links"] for r in embedding_dedup.near_duplicates(rows).collect()}
    assert [found[n] for n in range(len(points))] == want.tolist()


def test_nearest_vectors_equal_brute_force(table, cloud):
    points, _ = cloud
    near = cosines(np.concatenate([points, points[:1]]))
    ids = np.array([*range(len(points)), 2000])
    np.fill_diagonal(near, -9)
    queries = table.where("vec_id % 50 = 0")
    rows = nearest.search(table, queries, neighbours=5, recall=1.0).collect()
    found = {(r["query_id"], r["rank"]): (r["vec_id"], r["score"]) for r in rows}
    asked = [0, 50, 100, 2000]
    assert len(found) == 5 * len(asked)
    hits = 0
    for query in asked:
        at = int(np.flatnonzero(ids == query)[0])
        best = ids[np.lexsort((ids, -near[at].round(12)))[:5]]
        hits += len(set(best) & {found[query, k][0] for k in range(1, 6)})
        assert all(found[query, k][1] >= found[query, k + 1][1] for k in range(1, 5))
    assert hits >= 0.9 * 5 * len(asked)
    few = table.where("vec_id in (1, 2, 3)")
    assert nearest.search(few, few, neighbours=5).count() == 6
    assert nearest.search(table.limit(0), queries).count() == 0


def test_vectors_of_rarer_sizes_link_with_their_own_size_only(spark):
    rows = [(n, [1.0, 0.0, 0.5], 1) for n in range(5)] + [(n, [1.0, 0.0], 1) for n in (7, 8)] + [(9, [1.0], 1)]
    found = embedding_dedup.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"))
    assert {(r["vec_id"], r["n_links"], r["component_id"]) for r in found.collect()} == {
        *((n, 4, 0) for n in range(5)), (7, 1, 7), (8, 1, 7), (9, 0, 9)}


def test_substring_index_returns_exactly_the_codes_within_the_radius():
    codes = np.random.default_rng(2).integers(0, 256, (500, 4)).astype(np.uint8)
    apart = np.bitwise_count(codes[:20, None] ^ codes).sum(axis=2)
    for radius in (0, 3, 8, 13, 32):
        for query, found in enumerate(nearest.SubstringIndex(codes).within(codes[:20], radius)):
            assert found.tolist() == np.flatnonzero(apart[query] <= radius).tolist()


def test_queries_of_another_size_find_nothing(spark):
    rows = spark.createDataFrame([(n, [1.0, float(n), 0.5]) for n in range(6)] + [(9, [1.0, 2.0])],
                                 "vec_id long, embedding array<double>")
    assert nearest.search(rows, rows.where("vec_id = 9")).count() == 0
    assert nearest.search(rows, rows.where("vec_id in (0, 9)"), neighbours=5).count() == 5
