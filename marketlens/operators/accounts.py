"""Account reads: profile cards, admin lists, identity status and email hygiene."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.text import comparable_email
from marketlens.sources.tables import Tables


def user_profiles(t: Tables) -> DataFrame:
    """Public card of every user, exactly as stored."""
    return t.users.select("id", "name", "phone", "email", "photo", "is_professional")


def list_clients(t: Tables) -> DataFrame:
    """Users whose professional flag is false (NULL does not match)."""
    return t.users.where(F.col("is_professional") == F.lit(False))


def list_professional_accounts(t: Tables) -> DataFrame:
    """Flagged users joined to the profile that points back at them (professionals.user_id)."""
    u = t.users.where(F.col("is_professional")).select(
        F.col("id").alias("user_id"), "name", "email", "phone", "is_active", "is_blocked",
        "is_verified")
    p = t.professionals.select(F.col("id").alias("professional_id"), F.col("user_id").alias("_uid"),
                               "description", "hourly_rate")
    return u.join(p, u.user_id == p._uid).drop("_uid")


def kyc_status(t: Tables) -> DataFrame:
    """Per user: has a profile, is it verified, when, and which identity images exist."""
    p = t.professionals.select(F.col("user_id").alias("_uid"), F.col("is_verified").alias("_v"),
                               "verified_at", "id_photo", "selfie_photo",
                               F.lit(True).alias("_has"))
    u = t.users.select(F.col("id").alias("user_id"))
    j = u.join(p, u.user_id == p._uid, "left")

    def present(c: str):
        return F.coalesce((F.col(c).isNotNull()) & (F.col(c) != F.lit("")), F.lit(False))

    return j.select(
        "user_id",
        F.coalesce(F.col("_has"), F.lit(False)).alias("is_professional"),
        F.coalesce(F.col("_v"), F.lit(False)).alias("is_verified"),
        "verified_at",
        present("id_photo").alias("has_id_photo"),
        present("selfie_photo").alias("has_selfie"),
    )


def email_case_collisions(t: Tables) -> DataFrame:
    """Emails equal once surrounding white space and case are ignored, held by 2+ accounts."""
    return (t.users.where(F.col("email").isNotNull())
            .groupBy(comparable_email(F.col("email")).alias("email_key"))
            .agg(F.count(F.lit(1)).alias("accounts"), F.array_sort(F.collect_list("id")).alias("user_ids"))
            .where(F.col("accounts") >= 2))


USER_PROFILES_SQL = "SELECT id, name, phone, email, photo, is_professional FROM users"

LIST_CLIENTS_SQL = "SELECT * FROM users WHERE is_professional = false"

LIST_PROFESSIONAL_ACCOUNTS_SQL = """
SELECT u.id AS user_id, u.name, u.email, u.phone, u.is_active, u.is_blocked, u.is_verified,
       p.id AS professional_id, p.description, p.hourly_rate
FROM users u JOIN professionals p ON p.user_id = u.id
WHERE u.is_professional
"""

KYC_STATUS_SQL = """
SELECT u.id AS user_id, p.user_id IS NOT NULL AS is_professional,
       coalesce(p.is_verified, false) AS is_verified, p.verified_at,
       coalesce(p.id_photo IS NOT NULL AND p.id_photo <> '', false) AS has_id_photo,
       coalesce(p.selfie_photo IS NOT NULL AND p.selfie_photo <> '', false) AS has_selfie
FROM users u LEFT JOIN professionals p ON p.user_id = u.id
"""

EMAIL_CASE_COLLISIONS_SQL = """
SELECT lower(regexp_replace(email, '^\\s+|\\s+$', '', 'g')) AS email_key, count(*) AS accounts,
       list_sort(list(id)) AS user_ids
FROM users WHERE email IS NOT NULL
GROUP BY 1 HAVING count(*) >= 2
"""
