"""Published snapshots: change files, id marks, folding, and the feed of changed rows."""

import os
from threading import Barrier

import pytest
from pyspark.sql import functions as F
from marketlens.plans import changes
from marketlens.session import run_folder
from marketlens.sources import snapshots
from marketlens.sources.snapshots import (fold, highest_ids, open_snapshot, publish, published_tables, row_changes)
from tests.conftest import snapshot
from tests.whole_log import comparable_rows


def local(path):
    return path.removeprefix("file:")


def test_change_files_are_written_side_by_side(spark, tiny, monkeypatch):
    t, folder, both = open_snapshot(spark, tiny), run_folder(spark, "test-side"), Barrier(2, timeout=60)
    write = snapshots._written

    def meet(rows, path):
        if "/changes/" in path:
            both.wait()  # breaks unless the other table is being written too
        return write(rows, path)

    monkeypatch.setattr(snapshots, "_written", meet)
    publish(t, folder, highest_ids(t), {name: row_changes(t[name], t[name].limit(0), "id") for name in ("users", "reviews")})
    after = published_tables(spark, folder)
    assert after.users.isEmpty() and after.reviews.isEmpty() and not after.services.isEmpty()


def test_row_changes_compare_values_not_representations(spark):
    schema = "id long, name string, rate double"
    old = spark.createDataFrame([(1, "a", 0.3), (2, None, 1.0), (3, "c", None), (4, "gone", 1.0), (5, "x", 1.0), (5, "x", 1.0)], schema)
    new = spark.createDataFrame([(1, "a", 0.1 + 0.2), (2, "", 1.0), (3, "c", 0.0), (5, "x", 1.0), (5, "y", 2.0), (6, "new", None)], schema)
    found = {(r["id"], r["name"], r["_change"], tuple(r["_changed_columns"])) for r in row_changes(old, new, "id").collect()}
    assert found == {(2, "", "changed", ("name",)), (3, "c", "changed", ("rate",)), (4, None, "removed", ()),
                     (5, "x", "changed", ("name", "rate")), (5, "y", "changed", ("name", "rate")), (6, "new", "added", ())}


def register(t):
    """Made-up sign-up that every snapshot accepts."""
    row = t.requests.where("kind = 'register'").limit(1)
    return row.withColumns({"seq": F.lit(1).cast("long"), "email": F.lit("new.person@example.org"), "name": F.lit("New"),
                            "phone": F.lit("1")})


def test_change_files_are_folded_without_changing_a_row(spark, tiny, monkeypatch):
    monkeypatch.setattr("marketlens.sources.snapshots.MAX_CHANGES", 2)
    t, key = open_snapshot(spark, tiny), F.col("id")
    layers = []
    for n in range(1, 5):
        users = t.users.where(key <= 5)
        new = users.where(key != n).withColumn("name", F.when(key > 3, F.lit(f"name {n}")).otherwise(F.col("name")))
        folder = run_folder(spark, "test-layers")
        publish(t, folder, highest_ids(t), {"users": row_changes(users, new, "id")})
        t = published_tables(spark, folder)
        layers.append(len(t.origin("users")) - 2)
    assert layers == [1, 2, 0, 1]
    assert {r.id: r.name for r in t.users.where(key <= 5).collect()} == {5: "name 4"}
    folder = run_folder(spark, "test-folded")
    fold(t, folder)
    folded = published_tables(spark, folder)
    assert len(folded.origin("users")) == 2 and comparable_rows(folded.users) == comparable_rows(t.users)
