"""Ingest an exported snapshot: typed read, rule checks, clean tables and a quarantine.

Each table is read with its explicit schema. Exact repeats of a row count once.
A row is bad when a column that must be present is NULL, a status or payment
method is outside its value list, a rating is out of range, or its key is
shared with a different row (then every version of that key is bad, since
none can be trusted). Each table is written once, split into clean rows (the
snapshot) and bad rows with their broken rules (the quarantine); the snapshot
is published by writing ``<out>/_PUBLISHED`` only after every table is written.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.sources.schemas import KEYS, PAYMENT_METHODS, STATUSES, TABLES
from marketlens.sources.tables import read_table

# Columns that must be present in every row of each table.
REQUIRED = {
    "catalog": ("id", "kind", "name"),
    "users": ("id", "name", "phone", "email"),
    "professionals": ("id", "user_id"),
    "pro_skills": ("id", "professional_id", "kind", "catalog_id"),
    "pro_payment_methods": ("id", "professional_id", "method"),
    "live_locations": ("id", "user_id", "lat", "lon"),
    "addresses": ("id", "user_id", "title", "address", "lat", "lon"),
    "services": ("id", "client_id", "professional_id", "service_date", "service_time", "status"),
    "reviews": ("id", "professional_id", "user_id", "rating"),
    "favorites": ("id", "user_id", "professional_id"),
    "messages": ("id", "service_id", "sender_id", "receiver_id", "body"),
    "requests": ("seq", "ts", "kind"),
}


def row_rules(table: str) -> list[tuple[str, Column]]:
    rules = [(f"not_null:{c}", F.col(c).isNull()) for c in REQUIRED[table]]
    if table == "services":
        rules.append(("enum:status", ~F.col("status").isin(*STATUSES)))
        rules.append(("range:rating", (F.col("rating") < 1) | (F.col("rating") > 5)))
    if table == "pro_payment_methods":
        rules.append(("enum:method", ~F.col("method").isin(*PAYMENT_METHODS)))
    if table == "reviews":
        rules.append(("range:rating", (F.col("rating") < 1) | (F.col("rating") > 5)))
    return rules


def check_table(df: DataFrame, table: str) -> DataFrame:
    """Distinct rows with ``_copies`` (input repeats) and ``rules`` (broken rules, [] when clean)."""
    cols = df.columns
    distinct = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    keys = list(KEYS[table])
    variants = (distinct.groupBy(*keys).agg(F.count(F.lit(1)).alias("_variants"))
                .where(F.col("_variants") > 1))
    cond = reduce(lambda a, b: a & b, [distinct[k].eqNullSafe(variants[k]) for k in keys])
    j = distinct.join(variants, cond, "left").select(distinct["*"], variants["_variants"])
    flags = [F.when(F.coalesce(c, F.lit(False)), F.lit(rule)) for rule, c in row_rules(table)]
    flags.append(F.when(F.col("_variants").isNotNull(), F.lit("key_conflict")))
    rules = F.array_compact(F.array(*flags))
    if "unread" in cols:
        rules = F.concat(rules, F.transform("unread", lambda name: F.concat(F.lit("unreadable:"), name)))
    return j.withColumn("rules", rules).drop("_variants", "unread")


def ingest_snapshot(spark: SparkSession, path: str, out: str, fmt: str = "parquet") -> DataFrame:
    """Check and publish every table of an exported snapshot, see ``publish_checked``."""
    return publish_checked(spark, {table: read_table(spark, path, table, fmt) for table in TABLES}, out)


def publish_checked(spark: SparkSession, tables: dict[str, DataFrame], out: str) -> DataFrame:
    """Check and publish ``tables``; returns per-table counts read back from storage.

    Each table is checked and written once, split by a ``status`` partition
    column: ``<out>/tables/<table>/status=clean`` is the snapshot and
    ``status=bad`` the quarantine (with the broken rules and the copy count).
    """
    stats = []
    for table, rows in tables.items():
        checked = check_table(rows, table)
        status = F.when(F.size("rules") == 0, F.lit("clean")).otherwise(F.lit("bad"))
        (checked.withColumns({"status": status, "table_name": F.lit(table)}).write.partitionBy("status")
         .parquet(f"{out}/tables/{table}"))
        written = spark.read.parquet(f"{out}/tables/{table}")
        stats.append(written.agg(
            F.lit(table).alias("table_name"),
            F.coalesce(F.sum("_copies"), F.lit(0)).cast("long").alias("rows_in"),
            F.count(F.when(F.col("status") == "clean", F.lit(1))).alias("rows_clean"),
            F.coalesce(F.sum(F.when(F.col("status") == "bad", F.col("_copies"))), F.lit(0)).cast("long")
            .alias("rows_bad")))
    reduce(DataFrame.unionByName, stats).coalesce(1).write.parquet(f"{out}/stats")
    published = spark.createDataFrame([(t, f"{out}/tables/{t}/status=clean") for t in tables],
                                      "table_name string, location string")
    published.coalesce(1).write.json(f"{out}/_PUBLISHED")
    return spark.read.parquet(f"{out}/stats")


def clean_table(spark: SparkSession, out: str, table: str) -> DataFrame:
    """One table of a published ingest, without the check columns."""
    return spark.read.parquet(f"{out}/tables/{table}/status=clean").drop("_copies", "rules", "table_name")


def _ingest_sql() -> str:
    parts = []
    for table in TABLES:
        keys = ", ".join(KEYS[table])
        rules = [f"{c} IS NULL" for c in REQUIRED[table]]
        if table == "services":
            rules.append("status NOT IN (" + ", ".join(f"'{s}'" for s in STATUSES) + ")")
            rules.append("rating < 1 OR rating > 5")
        if table == "pro_payment_methods":
            rules.append("method NOT IN (" + ", ".join(f"'{m}'" for m in PAYMENT_METHODS) + ")")
        if table == "reviews":
            rules.append("rating < 1 OR rating > 5")
        bad = " OR ".join(f"coalesce({r}, false)" for r in rules)
        parts.append(f"""SELECT '{table}' AS table_name, CAST(sum(copies) AS BIGINT) AS rows_in,
       count(*) FILTER (WHERE NOT bad) AS rows_clean,
       CAST(coalesce(sum(copies) FILTER (WHERE bad), 0) AS BIGINT) AS rows_bad
FROM (SELECT d.*, ({bad}) OR coalesce(v.n, 1) > 1 AS bad
      FROM (SELECT *, count(*) AS copies FROM {table} GROUP BY ALL) d
      LEFT JOIN (SELECT {keys}, count(*) AS n FROM (SELECT DISTINCT * FROM {table})
                 GROUP BY {keys}) v USING ({keys}))""")
    return "\nUNION ALL\n".join(parts)


INGEST_SNAPSHOT_SQL = _ingest_sql()
