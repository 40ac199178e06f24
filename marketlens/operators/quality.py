"""Data-quality checks: declared schema rules and dangling references.

The marketplace schema declares NOT NULL, CHECK and UNIQUE constraints and foreign keys,
but never enables foreign-key enforcement, so exports carry both kinds of
breakage. Each check here is a filter or an anti join over whole tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.sources.schemas import PAYMENT_METHODS, STATUSES
from marketlens.sources.tables import Tables

# NOT NULL columns declared by the schema (besides the id keys).
NOT_NULL = {
    "users": ("name", "phone", "email"),
    "professionals": ("user_id",),
    "catalog": ("name",),
    "pro_skills": ("professional_id", "catalog_id"),
    "pro_payment_methods": ("professional_id", "method"),
    "live_locations": ("user_id", "lat", "lon"),
    "addresses": ("user_id", "title", "address", "lat", "lon"),
    "services": ("client_id", "professional_id", "service_date", "service_time", "status"),
    "reviews": ("professional_id", "user_id", "rating"),
    "favorites": ("user_id", "professional_id"),
    "messages": ("service_id", "sender_id", "receiver_id", "body"),
}

# Declared unique column sets.
UNIQUE = {
    "users": ("email",),
    "professionals": ("user_id",),
    "pro_skills": ("professional_id", "kind", "catalog_id"),
    "favorites": ("user_id", "professional_id"),
}

# Declared references: (table, column, parent table, parent column).
REFERENCES = (
    ("users", "professional_id", "professionals", "id"),
    ("professionals", "user_id", "users", "id"),
    ("live_locations", "user_id", "users", "id"),
    ("addresses", "user_id", "users", "id"),
    ("services", "client_id", "users", "id"),
    ("reviews", "user_id", "users", "id"),
    ("favorites", "user_id", "users", "id"),
    ("messages", "sender_id", "users", "id"),
    ("messages", "receiver_id", "users", "id"),
    ("pro_skills", "professional_id", "professionals", "id"),
    ("pro_payment_methods", "professional_id", "professionals", "id"),
    ("services", "professional_id", "professionals", "id"),
    ("reviews", "professional_id", "professionals", "id"),
    ("favorites", "professional_id", "professionals", "id"),
    ("services", "address_id", "addresses", "id"),
    ("reviews", "service_id", "services", "id"),
    ("messages", "service_id", "services", "id"),
)


def row_rules(table: str) -> list[tuple[str, Column]]:
    """(rule, broken-condition) pairs checked row by row."""
    rules = [(f"not_null:{c}", F.col(c).isNull()) for c in NOT_NULL.get(table, ())]
    if table == "services":
        rules.append(("enum:status", ~F.col("status").isin(*STATUSES)))
    if table == "pro_payment_methods":
        rules.append(("enum:method", ~F.col("method").isin(*PAYMENT_METHODS)))
    if table in ("services", "reviews"):
        rules.append(("range:rating", (F.col("rating") < 1) | (F.col("rating") > 5)))
    return rules


def unique_rule(cols: tuple[str, ...]) -> str:
    return "unique:" + ",".join(cols)


def duplicate_key_rows(df: DataFrame, cols: tuple[str, ...]) -> DataFrame:
    """Rows whose non-NULL key is shared with another row (aggregate, then semi join)."""
    keyed = df.where(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols]))
    dups = keyed.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).drop("_n")
    return keyed.join(dups, list(cols), "left_semi")


def table_violations(t: Tables, table: str) -> DataFrame:
    df = t[table]
    rules = row_rules(table)
    flagged = df.select(F.lit(table).alias("table_name"), "id", F.explode(F.array_compact(F.array(*[
        F.when(F.coalesce(cond, F.lit(False)), F.lit(rule)) for rule, cond in rules]))).alias("rule"))
    parts = [flagged]
    if table in UNIQUE:
        cols = UNIQUE[table]
        parts.append(duplicate_key_rows(df, cols).select(
            F.lit(table).alias("table_name"), "id", F.lit(unique_rule(cols)).alias("rule")))
    return reduce(DataFrame.unionByName, parts)


def constraint_violations(t: Tables) -> DataFrame:
    """One (table_name, id, rule) row per broken NOT NULL, enum, range or unique rule."""
    parts = [table_violations(t, name) for name in NOT_NULL]
    return reduce(DataFrame.unionByName, parts).distinct()


def orphan_keys(t: Tables) -> DataFrame:
    """Every non-NULL reference whose parent row does not exist.

    Each child table is scanned once and gives one row per reference; all of them
    meet the keys of all parents in a single anti join.
    """
    references = {}
    for table, column, parent, _ in REFERENCES:
        references.setdefault(table, []).append((column, F.lit(parent)))
    # Catalog ids are only unique within their kind, so the kind is part of the parent's name.
    catalog = F.concat(F.lit("catalog "), F.col("kind"))
    references["pro_skills"].append(("catalog_id", catalog))
    children = reduce(DataFrame.unionByName, [
        t[table].select(F.lit(table).alias("table_name"), "id", F.inline(F.array(*[
            F.struct(F.lit(column).alias("column_name"), parent.alias("_parent"), F.col(column).alias("missing_id"))
            for column, parent in own])))
        for table, own in references.items()]).where(F.col("missing_id").isNotNull())
    parents = reduce(DataFrame.unionByName, [
        t[parent].select(F.lit(parent).alias("_parent"), F.col(key).alias("missing_id"))
        for parent, key in sorted({(parent, key) for _, _, parent, key in REFERENCES})
    ] + [t.catalog.select(catalog.alias("_parent"), F.col("id").alias("missing_id"))])
    return (children.join(parents, ["_parent", "missing_id"], "left_anti")
            .select("table_name", "column_name", "id", "missing_id"))


def _violation_sql() -> str:
    parts = []
    for table, cols in NOT_NULL.items():
        for c in cols:
            parts.append(f"SELECT '{table}' AS table_name, id, 'not_null:{c}' AS rule FROM {table} "
                         f"WHERE {c} IS NULL")
    statuses = ", ".join(f"'{s}'" for s in STATUSES)
    methods = ", ".join(f"'{m}'" for m in PAYMENT_METHODS)
    parts.append(f"SELECT 'services', id, 'enum:status' FROM services WHERE status NOT IN ({statuses})")
    parts.append(f"SELECT 'pro_payment_methods', id, 'enum:method' FROM pro_payment_methods "
                 f"WHERE method NOT IN ({methods})")
    for table in ("services", "reviews"):
        parts.append(f"SELECT '{table}', id, 'range:rating' FROM {table} "
                     f"WHERE rating < 1 OR rating > 5")
    for table, cols in UNIQUE.items():
        key = ", ".join(cols)
        nn = " AND ".join(f"{c} IS NOT NULL" for c in cols)
        parts.append(f"SELECT '{table}', id, '{unique_rule(cols)}' FROM {table} "
                     f"WHERE {nn} AND ({key}) IN (SELECT ({key}) FROM {table} WHERE {nn} "
                     f"GROUP BY {key} HAVING count(*) > 1)")
    return "SELECT DISTINCT * FROM (\n" + "\nUNION ALL\n".join(parts) + "\n)"


def _orphan_sql() -> str:
    parts = []
    for table, col, parent, pcol in REFERENCES:
        parts.append(f"SELECT '{table}' AS table_name, '{col}' AS column_name, id, {col} AS missing_id "
                     f"FROM {table} WHERE {col} IS NOT NULL AND {col} NOT IN "
                     f"(SELECT {pcol} FROM {parent} WHERE {pcol} IS NOT NULL)")
    parts.append("SELECT 'pro_skills', 'catalog_id', s.id, s.catalog_id FROM pro_skills s "
                 "WHERE s.catalog_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM catalog c "
                 "WHERE c.kind = s.kind AND c.id = s.catalog_id)")
    return "\nUNION ALL\n".join(parts)


CONSTRAINT_VIOLATIONS_SQL = _violation_sql()
ORPHAN_KEYS_SQL = _orphan_sql()
