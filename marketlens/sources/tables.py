"""Typed scans of a marketplace snapshot.

A snapshot is a folder holding one export per table (``users.parquet``,
``users.csv`` or ``users.json``). ``load_tables`` returns a lazy bundle: a
table is only scanned when an operator touches it, and each scan uses the
explicit schema from :mod:`marketlens.sources.schemas`, so Catalyst can push
filters and column pruning down into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.sources.schemas import EXTRA_TABLES, TABLES

_EMPTY = "\x00"
_EXTENSIONS = {"parquet": "parquet", "csv": "csv", "json": "json"}


def typed_rows(texts: DataFrame, schema: T.StructType, *others: str) -> DataFrame:
    """Text columns converted to ``schema``, and ``unread``: the columns whose text does not fit their type.

    Flags may be written as 0 and 1, lists as JSON.  A value that does not
    convert is NULL.  Columns in ``others`` are passed on.
    """
    typed = {f.name: F.from_json(f.name, f.dataType) if isinstance(f.dataType, T.ArrayType)
             else F.col(f.name).try_cast(f.dataType) for f in schema}
    unread = [F.when(F.col(name).isNotNull() & value.isNull(), F.lit(name)) for name, value in typed.items()]
    return texts.select(*[value.alias(name) for name, value in typed.items()],
                        F.array_compact(F.array(*unread)).alias("unread"), *others)


def _schema_of(name: str) -> T.StructType:
    return TABLES.get(name) or EXTRA_TABLES[name]


def key_of(name: str) -> str:
    """The column that tells the rows of a table apart."""
    return {"pro_locations": "professional_id", "highest_ids": "table_name"}.get(name, "id")


def read_location(spark: SparkSession, name: str, location: str, fmt: str, *changes: str) -> DataFrame:
    """Read one stored table; text formats get its declared schema and ``unread``, see ``typed_rows``.

    ``changes`` are change files to lay over it, the oldest first: rows that replace those with the same key.
    """
    if changes:
        table, key = read_location(spark, name, location, fmt), key_of(name)
        for path in changes:
            newer = spark.read.schema(T.StructType([
                *_schema_of(name), T.StructField("_change", T.StringType())])).parquet(path)
            rows = newer.where(F.col("_change") != "removed").drop("_change")
            table = table.select(*rows.columns).join(newer.select(key), key, "left_anti").select(*rows.columns).unionByName(rows)
        return table
    schema = _schema_of(name)
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(location)
    if fmt not in _EXTENSIONS:
        raise ValueError(f"unsupported format {fmt!r}")
    reader = spark.read.schema(T.StructType([T.StructField(f.name, T.StringType()) for f in schema]))
    if fmt == "json":
        return typed_rows(reader.json(location), schema)
    # Text may hold line breaks; "" is empty text, while nothing between two commas is NULL.
    texts = reader.csv(location, header=True, multiLine=True, emptyValue=_EMPTY)
    return typed_rows(texts.replace(_EMPTY, ""), schema)


def read_table(spark: SparkSession, path: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Scan one table of a snapshot folder with its declared schema."""
    location = f"{path.rstrip('/')}/{name}.{_EXTENSIONS[fmt]}"
    if fmt == "parquet":
        return spark.read.schema(_schema_of(name)).parquet(location)
    return read_location(spark, name, location, fmt)


class Tables:
    """Lazy bundle of snapshot tables, addressed as attributes (``t.users``).

    Tables can be overridden with ``replace`` to feed an operator the output of
    an earlier change job without re-reading the snapshot.
    """

    def __init__(self, spark: SparkSession, path: str | None = None, fmt: str = "parquet",
                 frames: dict[str, DataFrame] | None = None,
                 origins: dict[str, tuple[str, ...]] | None = None):
        self.spark = spark
        self.path = path
        self.fmt = fmt
        self._frames: dict[str, DataFrame] = dict(frames or {})
        # Where stored tables live: name -> (location, format, change files).
        self._origins: dict[str, tuple[str, ...]] = dict(origins or {})
        self._replaced: set[str] = set()

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name in ("spark", "path", "fmt", "origin"):
            raise AttributeError(name)
        return self[name]

    def __getitem__(self, name: str) -> DataFrame:
        frame = self._frames.get(name)
        if frame is None:
            if self.path is None:
                raise KeyError(name)
            frame = read_table(self.spark, self.path, name, self.fmt).drop("unread")
            self._frames[name] = frame
        return frame

    def origin(self, name: str) -> tuple[str, ...] | None:
        """(location, format, change files) of a table that is stored as is, or None if it was replaced in memory."""
        if name in self._origins:
            return self._origins[name]
        if self.path is not None and name not in self._replaced:
            return f"{self.path.rstrip('/')}/{name}.{_EXTENSIONS[self.fmt]}", self.fmt
        return None

    def names(self) -> set[str]:
        """Tables held in memory (loaded or replaced so far)."""
        return set(self._frames)

    def replace(self, **frames: DataFrame) -> "Tables":
        """A bundle with some tables swapped for in-memory DataFrames."""
        merged = dict(self._frames)
        merged.update(frames)
        origins = {k: v for k, v in self._origins.items() if k not in frames}
        out = Tables(self.spark, self.path, self.fmt, merged, origins)
        out._replaced = self._replaced | set(frames)
        return out

    def stored(self, **locations: tuple[str, ...]) -> "Tables":
        """A bundle where some tables are read from stored locations: name=(location, format, change files)."""
        frames = {name: read_location(self.spark, name, *at).drop("unread") for name, at in locations.items()}
        out = self.replace(**frames)
        out._origins = {**out._origins, **locations}
        return out


def load_tables(spark: SparkSession, path: str, fmt: str = "parquet") -> Tables:
    """Typed, lazy bundle over the snapshot folder ``path``."""
    return Tables(spark, path, fmt)
