"""Merge accounts that belong to one person: emails that differ only in case or surrounding spaces."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.text import comparable_email
from marketlens.operators.changes import Pin, keep
from marketlens.sources.snapshots import row_changes
from marketlens.sources.tables import Tables

# Columns that name a user, by table.
USER_REFERENCES = {"professionals": ("user_id",), "live_locations": ("user_id",), "addresses": ("user_id",),
                   "services": ("client_id",), "reviews": ("user_id",), "favorites": ("user_id",),
                   "messages": ("sender_id", "receiver_id")}


def duplicate_accounts(t: Tables, pin: Pin = keep) -> tuple[DataFrame, DataFrame]:
    """Members of every group of equal emails (``member``, ``kept``, the group's ``profile``), and refused groups.

    The lowest id of a group is kept.  A group that owns several professional profiles is refused.
    """
    emails = t.users.select("id", comparable_email(F.col("email")).alias("email")).where("email <> ''")
    groups = emails.groupBy("email").agg(F.min("id").alias("kept"), F.count("*").alias("accounts")).where("accounts > 1")
    members = pin(emails.join(groups, "email").select(F.col("id").alias("member"), "kept", "accounts"), "members")
    owned = (t.professionals.join(members, F.col("user_id") == F.col("member")).groupBy("kept")
             .agg(F.count("*").alias("profiles"), F.min("id").alias("profile")))
    found = pin(members.join(owned, "kept", "left"), "owners")
    refused = (found.where("profiles > 1").select("kept", "accounts", "profiles").distinct()
               .withColumn("reason", F.lit("several_profiles")))
    return found.where("profiles is null or profiles = 1").select("member", "kept", "profile"), refused


def merge_accounts(t: Tables, members: DataFrame) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Moves that merge ``members`` into the accounts kept, and the changed rows of every table.

    A move has ``table_name``, ``id``, ``column_name`` and ``new_id``: the new value of a reference, or with
    column ``id`` the row that stays in place of one that goes.
    """
    moved = members.where("member <> kept")
    moves, changes = [], {}

    def move(rows: DataFrame, table: str, column: str, value: str) -> None:
        moves.append(rows.select(F.lit(table).alias("table_name"), "id", F.lit(column).alias("column_name"),
                                 F.col(value).alias("new_id")))

    users = t.users.join(members, t.users["id"] == F.col("member")).drop("member")
    move(users.where("id <> kept"), "users", "id", "kept")
    move(users.where("id = kept and profile is not null and not (professional_id <=> profile)"),
         "users", "professional_id", "profile")
    blocked = users.groupBy("kept").agg(F.max("is_blocked").alias("any_blocked"))
    merged = users.where("id = kept").join(blocked, "kept").withColumns({
        "is_professional": F.when(F.col("profile").isNotNull(), F.lit(True)).otherwise(F.col("is_professional")),
        "professional_id": F.coalesce("profile", "professional_id"),
        "is_blocked": F.when(F.col("any_blocked"), F.lit(True)).otherwise(F.col("is_blocked"))})
    changes["users"] = row_changes(users.select(*t.users.columns), merged.select(*t.users.columns), "id")

    for table, columns in USER_REFERENCES.items():
        # Favorites and addresses of the kept account change too; of other tables only rows that name another member.
        whole = table in ("favorites", "addresses")
        rows, touched = t[table], F.lit(False)
        for column in columns:
            to = (members if whole else moved).select(F.col("member").alias(f"_old_{column}"), F.col("kept").alias(f"_new_{column}"))
            rows = rows.join(to, rows[column] == to[f"_old_{column}"], "left")
            touched |= F.col(f"_new_{column}").isNotNull()
        rows = rows.where(touched)
        old = rows.select(*t[table].columns)
        if table == "favorites":
            stays = rows.groupBy("_new_user_id", "professional_id").agg(F.min("id").alias("stays"))
            rows = rows.join(stays, ["_new_user_id", "professional_id"])
            move(rows.where("id <> stays"), table, "id", "stays")
            rows = rows.where("id = stays")
        if table == "addresses":
            first = rows.where("is_primary").groupBy("_new_user_id").agg(F.min("id").alias("first"))
            rows = rows.join(first, "_new_user_id", "left").withColumn(
                "is_primary", F.when(F.col("is_primary"), F.col("id") == F.col("first")).otherwise(F.col("is_primary")))
        for column in columns:
            move(rows.where(F.col(column) != F.col(f"_new_{column}")), table, column, f"_new_{column}")
        new = rows.withColumns({column: F.coalesce(f"_new_{column}", column) for column in columns})
        changes[table] = row_changes(old, new.select(*t[table].columns), "id")
    return reduce(DataFrame.unionByName, moves), changes


MERGE_DUPLICATE_ACCOUNTS_SQL = """
WITH emails AS (
    SELECT id, lower(regexp_replace(email, '^\\s+|\\s+$', '', 'g')) AS email FROM users
), grouped AS (
    SELECT id AS member, min(id) OVER (PARTITION BY email) AS kept, count(*) OVER (PARTITION BY email) AS accounts
    FROM emails WHERE email <> ''
), owned AS (
    SELECT kept, count(*) AS profiles, min(p.id) AS profile
    FROM professionals p JOIN grouped ON user_id = member WHERE accounts > 1 GROUP BY kept
), members AS (
    SELECT member, kept, profile FROM grouped LEFT JOIN owned USING (kept)
    WHERE accounts > 1 AND coalesce(profiles, 1) = 1
), f AS (
    SELECT id, user_id, kept, min(id) OVER (PARTITION BY kept, professional_id) AS stays
    FROM favorites JOIN members ON user_id = member
), refs AS (
    SELECT 'professionals' AS table_name, id, 'user_id' AS column_name, user_id AS old FROM professionals
    UNION ALL SELECT 'live_locations', id, 'user_id', user_id FROM live_locations
    UNION ALL SELECT 'addresses', id, 'user_id', user_id FROM addresses
    UNION ALL SELECT 'services', id, 'client_id', client_id FROM services
    UNION ALL SELECT 'reviews', id, 'user_id', user_id FROM reviews
    UNION ALL SELECT 'favorites', id, 'user_id', user_id FROM f WHERE id = stays
    UNION ALL SELECT 'messages', id, 'sender_id', sender_id FROM messages
    UNION ALL SELECT 'messages', id, 'receiver_id', receiver_id FROM messages
)
SELECT table_name, id, column_name, kept AS new_id FROM refs JOIN members ON old = member WHERE member <> kept
UNION ALL SELECT 'users', member, 'id', kept FROM members WHERE member <> kept
UNION ALL SELECT 'favorites', id, 'id', stays FROM f WHERE id <> stays
UNION ALL SELECT 'users', u.id, 'professional_id', profile FROM users u JOIN members ON u.id = member
          WHERE member = kept AND profile IS NOT NULL AND professional_id IS DISTINCT FROM profile
"""
