"""Shared pieces of the bulk change jobs.

A change job takes a snapshot and a batch of requests and returns the next
snapshot plus the rejected requests. The result must equal applying the
requests one at a time in ``seq`` order. Each job therefore works in two steps:

1. *Decide*: give every request a ``reason`` (NULL when accepted) with joins and
   per-key aggregations. Where a request's fate depends on earlier requests,
   the dependency is resolved set-wise (first valid per key, last valid per key,
   or an iteration to a fixed point), never by a driver-side loop over rows.
2. *Apply*: derive the changed tables from the accepted requests.

The decided requests feed both the new tables and the rejects, so a job runner
can ``pin`` them (write once, read twice) through the ``pin`` callback.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.operators.requests import blocked_user_ids, requests_of
from marketlens.sources.tables import Tables

Pin = Callable[[DataFrame, str], DataFrame]

REJECT_COLUMNS = ["seq", "kind", "actor_id", "reason"]


def keep(df: DataFrame, name: str) -> DataFrame:
    """The default pin: leave the plan lazy."""
    return df


@dataclass
class Change:
    """Outcome of a change job."""

    decided: DataFrame
    outputs: dict[str, DataFrame] = field(default_factory=dict)

    @property
    def accepted(self) -> DataFrame:
        return self.decided.where(F.col("reason").isNull())

    @property
    def rejects(self) -> DataFrame:
        return self.decided.where(F.col("reason").isNotNull()).select(*REJECT_COLUMNS)


def first_reason(*checks: tuple[Column, str]) -> Column:
    """The first failing check's reason, NULL when all pass. NULL conditions pass."""
    out = F.lit(None).cast("string")
    for cond, reason in reversed(checks):
        out = F.when(F.coalesce(cond, F.lit(False)), F.lit(reason)).otherwise(out)
    return out


def guarded_requests(t: Tables, kind: str, requests: DataFrame | None = None) -> DataFrame:
    """De-duplicated requests of ``kind`` with a ``_blocked`` flag for blocked callers."""
    r = requests if requests is not None else requests_of(t, kind)
    b = blocked_user_ids(t.users).select(F.col("_blocked_id"), F.lit(True).alias("_blocked"))
    return (r.join(b, r.actor_id == b._blocked_id, "left").drop("_blocked_id")
            .withColumn("_blocked", F.coalesce("_blocked", F.lit(False))))


def unguarded_requests(t: Tables, kind: str, requests: DataFrame | None = None) -> DataFrame:
    r = requests if requests is not None else requests_of(t, kind)
    return r.withColumn("_blocked", F.lit(False))


def is_blocked() -> tuple[Column, str]:
    return (F.col("_blocked"), "blocked")


def high_water(t: Tables, table: str) -> Column:
    """Highest id that ``table`` ever gave out (0 if none), as a scalar subquery.

    New ids are ``high_water + seq``: ``seq`` is unique and positive, so these
    ids are unique, increasing in request order and above every existing id.
    Snapshots that jobs publish keep the mark, so ids of deleted rows count too.
    """
    ids = t[table].select("id")
    if "highest_ids" in t.names():
        ids = ids.unionByName(t["highest_ids"].where(F.col("table_name") == table).select("id"))
    return ids.agg(F.coalesce(F.max("id"), F.lit(0).cast("long")).alias("_high_water")).scalar()


def new_ids(base: Column) -> Column:
    return base + F.col("seq")


def append_rows(table: DataFrame, rows: DataFrame, mark: Column, defaults: dict[str, Column] | None = None) -> DataFrame:
    """Insert sink: append accepted ``rows`` (with a ``seq`` column) to ``table``.

    New ids are ``mark``, see ``high_water``, plus ``seq``. ``defaults`` fill a column when
    the row leaves it NULL or lacks it (the schema's DEFAULT clauses); every
    other missing column is NULL.
    """
    defaults = defaults or {}
    filled = rows.withColumn("id", new_ids(mark))
    out = []
    for field in table.schema.fields:
        name = field.name
        value = F.col(name) if name in filled.columns else F.lit(None)
        if name in defaults:
            value = F.coalesce(value, defaults[name])
        out.append(value.cast(field.dataType).alias(name))
    return table.unionByName(filled.select(*out))


def exists_in(df: DataFrame, key: Column, parent: DataFrame, parent_key: str, flag: str) -> DataFrame:
    """Add boolean ``flag``: does ``key`` match a row of ``parent``?"""
    keys = parent.select(F.col(parent_key).alias(f"_{flag}_k")).distinct().withColumn(flag, F.lit(True))
    return (df.join(keys, key == keys[f"_{flag}_k"], "left").drop(f"_{flag}_k")
            .withColumn(flag, F.coalesce(flag, F.lit(False))))


def latest_by_seq(df: DataFrame, key: str | list[str], cols: list[str], alias: str = "_last") -> DataFrame:
    """Per key: the values of ``cols`` from the row with the highest seq (NULLs can win)."""
    keys = [key] if isinstance(key, str) else key
    return df.groupBy(*keys).agg(F.max_by(F.struct(*cols, "seq"), "seq").alias(alias))


def earliest_by_seq(df: DataFrame, key: str | list[str], cols: list[str], alias: str = "_first") -> DataFrame:
    keys = [key] if isinstance(key, str) else key
    return df.groupBy(*keys).agg(F.min_by(F.struct(*cols, "seq"), "seq").alias(alias))
