"""Snapshots that jobs publish: stored tables with change files beside them.

A job writes only the rows it adds, changes or removes.  A manifest, written last,
names for every table the place that holds it and the change files that apply to it, oldest
first; reading lays them over each other.  After ``MAX_CHANGES`` files a table is
written anew.  The highest id that each table ever gave out is kept with the
snapshot, so that no job gives out the id of a deleted row again.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.session import matching_paths
from marketlens.sources.schemas import TABLES
from marketlens.sources.tables import Tables, load_tables, read_location

SNAPSHOT_TABLES = (*[name for name in TABLES if name != "requests"], "pro_locations")
NUMBERED_TABLES = tuple(name for name in SNAPSHOT_TABLES if name not in ("catalog", "messages", "pro_locations"))
MANIFEST = "_PUBLISHED"
MANIFEST_SCHEMA = "table_name string, location string, format string, changes array<string>"
MAX_CHANGES = 8
WRITERS = 4


def _same(column: str, is_double: bool) -> str:
    """Whether the old and the new rows of a key hold the same values; doubles within a relative 1e-9."""
    old, new = f"_old.`{column}`", f"_new.`{column}`"
    if not is_double:
        return f"{old} <=> {new}"
    near = "a <=> b or coalesce(abs(a - b) <= greatest(abs(a), abs(b)) * 1e-9D, false)"
    return f"size({old}) = size({new}) and forall(zip_with({old}, {new}, (a, b) -> {near}), same -> same)"


def row_changes(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """What turns the rows ``old`` into ``new``: the new rows of every key that differs.

    ``_change`` is ``added``, ``changed`` or ``removed`` (then all but the key is NULL), and
    ``_changed_columns`` names the columns whose values differ.  Rows that share a key change together.
    """
    def by_key(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy(key).agg(F.sort_array(F.collect_list(F.struct(*new.columns))).alias(name))

    # One parsed expression: a table has many columns, and building each comparison by calls takes longer than the work.
    differing = F.expr("array_compact(array({}))".format(", ".join(
        f"if(not ({_same(name, kind == 'double')}), '{name}', null)" for name, kind in sorted(new.dtypes))))
    change = (F.when(F.col("_old").isNull(), "added").when(F.col("_new").isNull(), "removed")
              .when(F.size("_differing") > 0, "changed"))
    return (by_key(old, "_old").join(by_key(new, "_new"), key, "full_outer")
            .withColumn("_differing", F.when(F.col("_old").isNotNull() & F.col("_new").isNotNull(), differing)
                        .otherwise(F.array().cast("array<string>")))
            .select(F.col(key).alias("_key"), change.alias("_change"), F.col("_differing").alias("_changed_columns"),
                    F.inline_outer("_new"))
            .where(F.col("_change").isNotNull()).withColumn(key, F.col("_key")).drop("_key"))


def highest_ids(t: Tables, *names: str) -> DataFrame:
    """Per table the highest id ever given out: the mark kept with the snapshot, or the highest id stored."""
    marks = t["highest_ids"].select("table_name", "id") if "highest_ids" in t.names() else None
    if marks is not None and t.path is None and not names:
        return marks  # every job that publishes a snapshot keeps them complete
    found = [t[name].agg(F.max("id").alias("id")).select(F.lit(name).alias("table_name"), "id")
             for name in names or NUMBERED_TABLES]
    return highest_of(*found, *([] if marks is None else [marks]))


def highest_of(*marks: DataFrame) -> DataFrame:
    """The highest id of each table among several lists of marks."""
    return reduce(DataFrame.unionByName, marks).groupBy("table_name").agg(F.coalesce(F.max("id"), F.lit(0)).alias("id"))


def with_optional_tables(t: Tables) -> Tables:
    """``t`` with the working positions and id marks that its folder may hold."""
    missing = [name for name in ("pro_locations", "highest_ids") if name not in t.names()]
    locations = {name: t.origin(name) for name in missing if t.origin(name)}
    return t.stored(**{name: at for name, at in locations.items() if matching_paths(t.spark, at[0])})


def publish(t: Tables, folder: str, marks: DataFrame, changes: dict[str, DataFrame] | None = None) -> None:
    """Write ``changes``, see ``row_changes``, and the manifest of the next snapshot into ``folder``.

    Stored tables stay where they are; those replaced in memory are written whole.  ``marks`` are
    the highest ids ever given out, see ``highest_ids``.
    """
    spark, places = t.spark, {}
    for name in SNAPSHOT_TABLES:
        at = t.origin(name)
        if at is None and name in t.names():
            at = _written(t[name], f"{folder}/snapshot/{name}")
        if at is not None and (name in TABLES or name in t.names()):
            places[name] = at
    changes = changes or {}
    # Small tables leave most cores idle when written one after the other.
    with ThreadPoolExecutor(WRITERS) as pool:
        write = inheritable_thread_target(spark)(lambda name: _written(changes[name], f"{folder}/changes/{name}"))
        written = list(pool.map(write, changes))
    for name, (path, _) in zip(changes, written):
        if name in places:
            places[name] = (*places[name], path)
            if len(places[name]) - 2 > MAX_CHANGES:
                places[name] = _written(read_location(spark, name, *places[name]), f"{folder}/folded/{name}")
        else:  # the first rows of a table that the snapshot lacked
            places[name] = _written(spark.read.parquet(path).drop("_change", "_changed_columns"), f"{folder}/snapshot/{name}")
    places["highest_ids"] = _written(marks.select("table_name", "id").coalesce(1), f"{folder}/snapshot/highest_ids")
    rows = [(name, location, kind, list(layers)) for name, (location, kind, *layers) in places.items()]
    spark.createDataFrame(rows, MANIFEST_SCHEMA).coalesce(1).write.json(f"{folder}/{MANIFEST}")


def _written(rows: DataFrame, path: str) -> tuple[str, str]:
    rows.write.parquet(path)
    return path, "parquet"


def fold(t: Tables, folder: str) -> None:
    """Write every table that has change files anew and publish the snapshot in ``folder``."""
    changed = [name for name in SNAPSHOT_TABLES if len(t.origin(name) or ()) > 2]
    publish(t.replace(**{name: t[name] for name in changed}), folder, highest_ids(t))


def published_tables(spark: SparkSession, folder: str) -> Tables:
    """The snapshot that a job published in ``folder``, read through its manifest."""
    entries = spark.read.schema(MANIFEST_SCHEMA).json(f"{folder}/{MANIFEST}").collect()
    return Tables(spark, None).stored(**{e["table_name"]: (e["location"], e["format"], *(e["changes"] or ()))
                                         for e in entries})


def open_snapshot(spark: SparkSession, path: str) -> Tables:
    """The snapshot at ``path``: published by a job, or a plain folder with one export for each table."""
    if matching_paths(spark, f"{path.rstrip('/')}/{MANIFEST}/_SUCCESS"):
        return published_tables(spark, path.rstrip("/"))
    return with_optional_tables(load_tables(spark, path))
