"""Address-book and favorites reads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.ranking import position_within
from marketlens.operators.directory import trade_lists
from marketlens.sources.tables import Tables


def list_addresses(t: Tables) -> DataFrame:
    """Each user's addresses: primary first, then newest, with the creation time as text."""
    order = [F.coalesce("is_primary", F.lit(False)).desc(), F.col("created_at").desc_nulls_last(), F.col("id").desc()]
    ranked = position_within(t.addresses.select("user_id", "id", "is_primary", "created_at"), ["user_id"], order)
    # Texts join the positions by id, so that they are neither sorted nor checkpointed.
    return t.addresses.join(ranked.select("id", "position"), "id").select(
        "user_id", F.col("id").alias("address_id"), "position", "title", "address", "lat", "lon", "country",
        F.coalesce("is_primary", F.lit(False)).alias("is_primary"),
        F.date_format("created_at", "yyyy-MM-dd HH:mm:ss").alias("created_text"))


def multiple_primary_addresses(t: Tables) -> DataFrame:
    """Users holding more than one primary address."""
    return (t.addresses.where(F.col("is_primary"))
            .groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("primaries"), F.array_sort(F.collect_list("id")).alias("address_ids"))
            .where(F.col("primaries") >= 2))


def list_favorites(t: Tables) -> DataFrame:
    """Each user's favorite professionals, newest first, with profile and trades."""
    f = t.favorites.select(F.col("id").alias("favorite_id"), "user_id", "professional_id", "added_at")
    p = t.professionals.select(F.col("id").alias("professional_id"), F.col("user_id").alias("_pu"),
                               "description", "hourly_rate", "rating_avg")
    u = t.users.select(F.col("id").alias("_pu"), "name", "photo")
    known = p.join(u.select("_pu"), "_pu", "left_semi").select("professional_id")
    ranked = position_within(f.join(known, "professional_id", "left_semi"), ["user_id"],
                             [F.col("added_at").desc_nulls_last(), F.col("favorite_id").desc()])
    profiles = p.join(u, "_pu").join(trade_lists(t), "professional_id", "left")
    return ranked.join(profiles, "professional_id").select("user_id", "professional_id", "favorite_id", "position", "added_at", "name",
                         "photo", "description", "hourly_rate", "rating_avg",
                         F.coalesce("trades", F.array().cast("array<string>")).alias("trades"),
                         F.lit(True).alias("is_favorite"))


LIST_ADDRESSES_SQL = """
SELECT user_id, id AS address_id,
       CAST(row_number() OVER (PARTITION BY user_id ORDER BY coalesce(is_primary, false) DESC,
            created_at DESC NULLS LAST, id DESC) AS INTEGER) AS position,
       title, address, lat, lon, country, coalesce(is_primary, false) AS is_primary,
       strftime(created_at, '%Y-%m-%d %H:%M:%S') AS created_text
FROM addresses
"""

MULTIPLE_PRIMARY_ADDRESSES_SQL = """
SELECT user_id, count(*) AS primaries, list_sort(list(id)) AS address_ids
FROM addresses WHERE is_primary GROUP BY user_id HAVING count(*) >= 2
"""

LIST_FAVORITES_SQL = """
WITH tl AS (
  SELECT sk.professional_id, list_sort(list(DISTINCT c.name)) AS trades
  FROM pro_skills sk JOIN catalog c
    ON c.kind = 'trade' AND sk.kind = 'trade' AND c.id = sk.catalog_id
  GROUP BY sk.professional_id)
SELECT f.user_id, f.professional_id, f.id AS favorite_id,
       CAST(row_number() OVER (PARTITION BY f.user_id ORDER BY f.added_at DESC NULLS LAST, f.id DESC)
            AS INTEGER) AS position,
       f.added_at, u.name, u.photo, p.description, p.hourly_rate, p.rating_avg,
       coalesce(tl.trades, []::VARCHAR[]) AS trades, true AS is_favorite
FROM favorites f JOIN professionals p ON p.id = f.professional_id
JOIN users u ON u.id = p.user_id
LEFT JOIN tl ON tl.professional_id = p.id
"""
