"""Deletion orders: what the schema's delete rules remove and clear, and which orders must wait.

An administrator orders users, professionals, bookings and addresses away. All
orders apply together, so the outcome does not depend on their sequence. An
order is refused when it would delete a profile that a surviving user's account
still links to. A refused user survives and may in turn hold another profile in
place, so refusals are followed along these links until no new one appears.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.operators.changes import Pin, keep
from marketlens.session import checkpointed
from marketlens.sources.tables import Tables

# Per table: references whose target's deletion deletes the row.
DELETED_WITH: dict[str, tuple[tuple[str, str], ...]] = {
    "users": (("id", "users"),),
    "professionals": (("id", "professionals"),),
    "pro_skills": (("professional_id", "professionals"),),
    "pro_payment_methods": (("professional_id", "professionals"),),
    "live_locations": (("user_id", "users"),),
    "addresses": (("id", "addresses"),),
    "services": (("id", "services"),),
    "reviews": (("user_id", "users"), ("professional_id", "professionals")),
    "favorites": (("user_id", "users"), ("professional_id", "professionals")),
    "messages": (("sender_id", "users"), ("receiver_id", "users"), ("service_id", "services")),
}
# Per table: the reference that is set to NULL when its target is deleted.
CLEARED_WITH = {"services": ("address_id", "addresses"), "reviews": ("service_id", "services")}


def _ids(df: DataFrame, column: str) -> DataFrame:
    return df.select(F.col(column).alias("id")).where(F.col("id").isNotNull()).distinct()


def _refers(df: DataFrame, references: tuple[tuple[str, str], ...],
            gone: dict[str, DataFrame], label: str) -> tuple[DataFrame, Column]:
    """``df`` joined with the deleted targets of ``references``, and whether any of them is hit."""
    hit = F.lit(False)
    for n, (column, target) in enumerate(references):
        mark = f"_{label}{n}"
        df = df.join(gone[target].select(F.col("id").alias(mark)), F.col(column) == F.col(mark), "left")
        hit = hit | F.col(mark).isNotNull()
    return df, hit


def users_to_keep(t: Tables, ordered: DataFrame) -> DataFrame:
    """Users in ``ordered`` (``id``) whose deletion would take a profile that a surviving user links to.

    The reach of a link doubles with every pass, so a chain of n users needs about log2(n) passes.
    """
    owners = t.professionals.select(F.col("id").alias("professional_id"), F.col("user_id").alias("owner"))
    links = (t.users.select(F.col("id").alias("user_id"), "professional_id").join(owners, "professional_id")
             .join(ordered.select(F.col("id").alias("owner")), "owner", "left_semi")
             .where(~F.col("user_id").eqNullSafe(F.col("owner"))).select("user_id", "owner").distinct())
    leaving = ordered.select(F.col("id").alias("user_id"))
    kept = checkpointed(_ids(links.join(leaving, "user_id", "left_anti"), "owner"))
    hops = checkpointed(links.join(leaving, "user_id", "left_semi"))
    size = kept.count()
    while size:
        reached = kept.withColumnRenamed("id", "user_id").join(hops, "user_id").select(F.col("owner").alias("id"))
        kept = checkpointed(kept.union(reached).distinct())
        before, size = size, kept.count()
        if size == before:
            break
        onward = hops.select(F.col("user_id").alias("owner"), F.col("owner").alias("_next"))
        hops = checkpointed(hops.join(onward, "owner").select("user_id", F.col("_next").alias("owner")).distinct())
    return kept


def deletion_effects(t: Tables, orders: DataFrame, pin: Pin = keep) -> tuple[DataFrame, DataFrame]:
    """Rows that ``orders`` delete or clear (``table_name``, ``id``, ``effect``), and the refused orders.

    Repeated orders and orders for rows that do not exist change nothing. A
    deleted row is never listed as cleared.
    """
    ordered = pin(_ids(orders, "user_id").join(t.users.select("id"), "id", "left_semi"), "ordered_users")
    kept_users = users_to_keep(t, ordered)
    users = pin(ordered.join(kept_users, "id", "left_anti"), "users_gone")
    linked = _ids(t.users.join(users, "id", "left_anti"), "professional_id")
    asked = _ids(orders, "professional_id").join(t.professionals.select("id"), "id", "left_semi")
    kept_professionals = asked.join(linked, "id", "left_semi")
    owned = t.professionals.join(users.select(F.col("id").alias("user_id")), "user_id", "left_semi").select("id")
    gone = {"users": users,
            "professionals": pin(asked.join(linked, "id", "left_anti").union(owned).distinct(), "professionals_gone"),
            "ordered_services": _ids(orders, "service_id"), "ordered_addresses": _ids(orders, "address_id")}
    for table, references in (
            ("services", (("client_id", "users"), ("professional_id", "professionals"), ("id", "ordered_services"))),
            ("addresses", (("user_id", "users"), ("id", "ordered_addresses")))):
        rows, hit = _refers(t[table], references, gone, "gone")
        gone[table] = pin(_ids(rows.where(hit), "id"), f"{table}_gone")

    effects = None
    for table, references in DELETED_WITH.items():
        rows, deleted = _refers(t[table], references, gone, "deleted")
        effect = F.when(deleted, F.lit("deleted"))
        if table in CLEARED_WITH:
            rows, cleared = _refers(rows, (CLEARED_WITH[table],), gone, "cleared")
            effect = effect.when(cleared, F.lit("cleared"))
        found = (rows.select(F.lit(table).alias("table_name"), "id", effect.alias("effect"))
                 .where(F.col("effect").isNotNull()).distinct())
        effects = found if effects is None else effects.unionByName(found)

    refused = [orders.join(kept.select(F.col("id").alias(column)), column, "left_semi")
               .select("id", "ordered_at", F.lit(column).alias("target"), F.col(column).alias("target_id"),
                       F.lit("profile_still_linked").alias("reason"))
               for column, kept in (("user_id", kept_users), ("professional_id", kept_professionals))]
    return effects, refused[0].unionByName(refused[1])


def without_deleted(table: str, rows: DataFrame, effects: DataFrame) -> DataFrame:
    """The next version of ``table``: deleted rows left out, references to deleted rows set to NULL."""
    marks = effects.where(F.col("table_name") == table).select(F.col("id").alias("_id"), F.col("effect").alias("_effect"))
    joined = (rows.join(marks, rows["id"] == marks["_id"], "left")
              .where(F.coalesce("_effect", F.lit("kept")) != "deleted"))
    if table in CLEARED_WITH:
        column = CLEARED_WITH[table][0]
        joined = joined.withColumn(column, F.when(F.col("_effect").isNull(), F.col(column)))
    return joined.select(*rows.columns)


APPLY_DELETIONS_SQL = """
WITH RECURSIVE ordered AS (
    SELECT DISTINCT id FROM users WHERE id IN (SELECT user_id FROM delete_orders)
), links AS (
    SELECT u.id AS user_id, p.user_id AS owner
    FROM users u JOIN professionals p ON p.id = u.professional_id
    WHERE p.user_id IN (SELECT id FROM ordered)
), kept AS (
    SELECT owner AS id FROM links WHERE user_id NOT IN (SELECT id FROM ordered)
    UNION
    SELECT l.owner FROM kept k JOIN links l ON l.user_id = k.id
), u AS (
    SELECT id FROM ordered WHERE id NOT IN (SELECT id FROM kept)
), p AS (
    SELECT id FROM professionals
    WHERE user_id IN (SELECT id FROM u)
       OR id IN (SELECT professional_id FROM delete_orders) AND id NOT IN (
            SELECT professional_id FROM users
            WHERE professional_id IS NOT NULL AND id NOT IN (SELECT id FROM u))
), s AS (
    SELECT id FROM services
    WHERE client_id IN (SELECT id FROM u) OR professional_id IN (SELECT id FROM p)
       OR id IN (SELECT service_id FROM delete_orders)
), a AS (
    SELECT id FROM addresses
    WHERE user_id IN (SELECT id FROM u) OR id IN (SELECT address_id FROM delete_orders)
), r AS (
    SELECT id FROM reviews WHERE user_id IN (SELECT id FROM u) OR professional_id IN (SELECT id FROM p)
)
SELECT DISTINCT * FROM (
    SELECT 'users' AS table_name, id, 'deleted' AS effect FROM u
    UNION ALL SELECT 'professionals', id, 'deleted' FROM p
    UNION ALL SELECT 'services', id, 'deleted' FROM s
    UNION ALL SELECT 'addresses', id, 'deleted' FROM a
    UNION ALL SELECT 'reviews', id, 'deleted' FROM r
    UNION ALL SELECT 'pro_skills', id, 'deleted' FROM pro_skills WHERE professional_id IN (SELECT id FROM p)
    UNION ALL SELECT 'pro_payment_methods', id, 'deleted' FROM pro_payment_methods
              WHERE professional_id IN (SELECT id FROM p)
    UNION ALL SELECT 'live_locations', id, 'deleted' FROM live_locations WHERE user_id IN (SELECT id FROM u)
    UNION ALL SELECT 'favorites', id, 'deleted' FROM favorites
              WHERE user_id IN (SELECT id FROM u) OR professional_id IN (SELECT id FROM p)
    UNION ALL SELECT 'messages', id, 'deleted' FROM messages
              WHERE sender_id IN (SELECT id FROM u) OR receiver_id IN (SELECT id FROM u)
                 OR service_id IN (SELECT id FROM s)
    UNION ALL SELECT 'services', id, 'cleared' FROM services
              WHERE address_id IN (SELECT id FROM a) AND id NOT IN (SELECT id FROM s)
    UNION ALL SELECT 'reviews', id, 'cleared' FROM reviews
              WHERE service_id IN (SELECT id FROM s) AND id NOT IN (SELECT id FROM r)
)
"""
