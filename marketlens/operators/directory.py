"""The professional directory and its filtered views.

The marketplace application builds the directory with one SQL statement that joins users,
profiles, skills, catalog, payment methods and positions and then de-duplicates
the fan-out. Here each bridge table is aggregated to one row per professional
first (a partial, map-side aggregation), so the wide join never multiplies rows:
trades x specialties x methods never materialise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.sources.tables import Tables


def empty_names() -> Column:
    return F.array().cast("array<string>")


DIRECTORY_COLUMNS = [
    "user_id", "professional_id", "name", "email", "phone", "photo", "description", "experience",
    "education", "certifications", "hourly_rate", "service_radius", "availability", "rating_avg",
    "rating_count", "is_verified", "location_id", "lat", "lon", "accuracy", "trades",
    "specialties", "payment_methods",
]


def catalog_entries(t: Tables) -> DataFrame:
    """Catalog rows, one per (kind, id). The catalog is a fixed list of a few dozen rows."""
    return t.catalog.select("kind", "id", "name").dropDuplicates(["kind", "id"])


def skill_names(t: Tables, kind: str | None = None) -> DataFrame:
    """pro_skills rows joined to the catalog entry of the same kind (dangling ids drop out)."""
    skills = t.pro_skills.select("professional_id", "kind", "catalog_id")
    if kind is not None:
        skills = skills.where(F.col("kind") == kind)
    cat = catalog_entries(t)
    return (skills.join(cat, (skills.kind == cat.kind) & (skills.catalog_id == cat.id))
            .select(skills.professional_id, skills.kind, cat.name))


def sorted_set(c: Column) -> Column:
    return F.array_sort(F.collect_set(c))


def skill_lists(t: Tables) -> DataFrame:
    """Per professional: distinct trade and specialty names, sorted by code point."""
    named = skill_names(t)
    return named.groupBy("professional_id").agg(
        sorted_set(F.when(F.col("kind") == "trade", F.col("name"))).alias("trades"),
        sorted_set(F.when(F.col("kind") == "specialty", F.col("name"))).alias("specialties"),
    )


def trade_lists(t: Tables) -> DataFrame:
    """Per professional: distinct trade names, sorted."""
    return (skill_names(t, "trade").groupBy("professional_id")
            .agg(sorted_set(F.col("name")).alias("trades")))


def method_lists(t: Tables) -> DataFrame:
    """Per professional: distinct payment methods, sorted."""
    return (t.pro_payment_methods.groupBy("professional_id")
            .agg(sorted_set(F.col("method")).alias("payment_methods")))


def professionals_with_trade(t: Tables, trade: str) -> DataFrame:
    """Ids of professionals listing a trade whose catalog name equals ``trade`` exactly."""
    return (skill_names(t, "trade").where(F.col("name") == F.lit(trade))
            .select("professional_id").distinct())


def _attach_lists(rows: DataFrame, t: Tables) -> DataFrame:
    lists = skill_lists(t)
    methods = method_lists(t)
    out = rows.join(lists, "professional_id", "left").join(methods, "professional_id", "left")
    return out.withColumns({
        "trades": F.coalesce("trades", empty_names()),
        "specialties": F.coalesce("specialties", empty_names()),
        "payment_methods": F.coalesce("payment_methods", empty_names()),
    })


def _profile_rows(users: DataFrame, t: Tables) -> DataFrame:
    """users joined to their profile through users.professional_id."""
    u = users.select(F.col("id").alias("user_id"), "name", "email", "phone", "photo",
                     F.col("professional_id").alias("_pid"))
    p = t.professionals.select(
        F.col("id").alias("professional_id"), "description", "experience", "education",
        "certifications", "hourly_rate", "service_radius", "availability", "rating_avg",
        "rating_count", "is_verified")
    return u.join(p, u._pid == p.professional_id).drop("_pid")


def _locations(t: Tables) -> DataFrame:
    return t.live_locations.select(F.col("user_id").alias("_loc_user"),
                                   F.col("id").alias("location_id"), "lat", "lon", "accuracy")


def directory_rows(t: Tables, professional_filter: DataFrame | None = None) -> DataFrame:
    """Directory rows without the list columns: flagged users, their profile and positions."""
    users = t.users.where(F.col("is_professional"))
    rows = _profile_rows(users, t)
    if professional_filter is not None:
        rows = rows.join(professional_filter, "professional_id", "left_semi")
    locs = _locations(t)
    return rows.join(locs, rows.user_id == locs._loc_user, "left").drop("_loc_user")


def professional_directory(t: Tables) -> DataFrame:
    """One row per flagged user, linked professional and live-location row.

    Location columns are NULL when the user has no position. trades,
    specialties and payment_methods are distinct sorted lists, [] when none.
    """
    return _attach_lists(directory_rows(t), t).select(*DIRECTORY_COLUMNS)


def directory_by_trade(t: Tables, trade: str = "Electricidad", full_lists: bool = False) -> DataFrame:
    """Directory rows of professionals with that exact trade name.

    As the marketplace application does, the trade list is narrowed to the matched name unless
    ``full_lists`` is set.
    """
    matched = professionals_with_trade(t, trade)
    out = _attach_lists(directory_rows(t, matched), t)
    if not full_lists:
        out = out.withColumn("trades", F.array(F.lit(trade)))
    return out.select(*DIRECTORY_COLUMNS)


def directory_by_payment(t: Tables, method: str = "PayPal", full_lists: bool = False) -> DataFrame:
    """Directory rows of professionals accepting ``method`` (lower-cased first)."""
    wanted = method.lower()
    matched = (t.pro_payment_methods.where(F.col("method") == F.lit(wanted))
               .select("professional_id").distinct())
    out = _attach_lists(directory_rows(t, matched), t)
    if not full_lists:
        out = out.withColumn("payment_methods", F.array(F.lit(wanted)))
    return out.select(*DIRECTORY_COLUMNS)


def professionals_by_user(t: Tables, user_ids: DataFrame | None = None) -> DataFrame:
    """Directory row per user linked to a profile, whatever the professional flag.

    At most one row per user: the position is the user's live-location row with
    the smallest id. ``user_ids`` (a one-column ``user_id`` frame) narrows the
    lookup; the single-user endpoint is that with one row.
    """
    users = t.users
    if user_ids is not None:
        users = users.join(user_ids.select(F.col("user_id").alias("id")), "id", "left_semi")
    rows = _profile_rows(users, t)
    first_loc = (t.live_locations.groupBy(F.col("user_id").alias("_loc_user"))
                 .agg(F.min_by(F.struct(F.col("id").alias("location_id"), "lat", "lon", "accuracy"),
                               F.col("id")).alias("_loc")))
    rows = (rows.join(first_loc, rows.user_id == first_loc._loc_user, "left")
            .select("*", "_loc.*").drop("_loc", "_loc_user"))
    return _attach_lists(rows, t).select(*DIRECTORY_COLUMNS)


PROFILE_COLUMNS = [
    "professional_id", "user_id", "description", "experience", "education", "certifications",
    "hourly_rate", "service_radius", "availability", "rating_avg", "rating_count", "is_verified",
    "verified_at", "name", "email", "phone", "photo", "user_is_verified", "trades",
    "specialties", "payment_methods",
]


def professional_profiles(t: Tables) -> DataFrame:
    """The owner's view: each profile joined through its own user link, no location."""
    p = t.professionals.select(
        F.col("id").alias("professional_id"), "user_id", "description", "experience", "education",
        "certifications", "hourly_rate", "service_radius", "availability", "rating_avg",
        F.coalesce("rating_count", F.lit(0).cast("long")).alias("rating_count"), "is_verified",
        "verified_at")
    u = t.users.select(F.col("id").alias("_uid"), "name", "email", "phone", "photo",
                       F.col("is_verified").alias("user_is_verified"))
    rows = p.join(u, p.user_id == u._uid).drop("_uid")
    return _attach_lists(rows, t).select(*PROFILE_COLUMNS)


# Reference SQL (DuckDB) for the directory views, used by the tests.
_LISTS_SQL = """
lists AS (
  SELECT s.professional_id,
         list_sort(list(DISTINCT c.name) FILTER (WHERE s.kind = 'trade')) AS trades,
         list_sort(list(DISTINCT c.name) FILTER (WHERE s.kind = 'specialty')) AS specialties
  FROM pro_skills s JOIN (SELECT DISTINCT kind, id, name FROM catalog) c
    ON c.kind = s.kind AND c.id = s.catalog_id
  GROUP BY s.professional_id),
methods AS (
  SELECT professional_id, list_sort(list(DISTINCT method)) AS payment_methods
  FROM pro_payment_methods GROUP BY professional_id)
"""

_DIRECTORY_SELECT = """
SELECT u.id AS user_id, p.id AS professional_id, u.name, u.email, u.phone, u.photo,
       p.description, p.experience, p.education, p.certifications, p.hourly_rate,
       p.service_radius, p.availability, p.rating_avg, p.rating_count, p.is_verified,
       l.id AS location_id, l.lat, l.lon, l.accuracy,
       coalesce(lists.trades, []::VARCHAR[]) AS trades,
       coalesce(lists.specialties, []::VARCHAR[]) AS specialties,
       coalesce(methods.payment_methods, []::VARCHAR[]) AS payment_methods
FROM users u JOIN professionals p ON u.professional_id = p.id
LEFT JOIN live_locations l ON l.user_id = u.id
LEFT JOIN lists ON lists.professional_id = p.id
LEFT JOIN methods ON methods.professional_id = p.id
WHERE u.is_professional
"""

PROFESSIONAL_DIRECTORY_SQL = "WITH " + _LISTS_SQL + _DIRECTORY_SELECT

DIRECTORY_BY_TRADE_SQL = "WITH " + _LISTS_SQL + """,
d AS (""" + _DIRECTORY_SELECT + """)
SELECT * REPLACE (['Electricidad'] AS trades) FROM d
WHERE professional_id IN (
  SELECT s.professional_id FROM pro_skills s JOIN catalog c
    ON c.kind = 'trade' AND s.kind = 'trade' AND c.id = s.catalog_id
  WHERE c.name = 'Electricidad')
"""

DIRECTORY_BY_PAYMENT_SQL = "WITH " + _LISTS_SQL + """,
d AS (""" + _DIRECTORY_SELECT + """)
SELECT * REPLACE (['paypal'] AS payment_methods) FROM d
WHERE professional_id IN (SELECT professional_id FROM pro_payment_methods WHERE method = 'paypal')
"""

PROFESSIONALS_BY_USER_SQL = "WITH " + _LISTS_SQL + """,
firstloc AS (
  SELECT id, user_id, lat, lon, accuracy FROM live_locations
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY id) = 1)
SELECT u.id AS user_id, p.id AS professional_id, u.name, u.email, u.phone, u.photo,
       p.description, p.experience, p.education, p.certifications, p.hourly_rate,
       p.service_radius, p.availability, p.rating_avg, p.rating_count, p.is_verified,
       l.id AS location_id, l.lat, l.lon, l.accuracy,
       coalesce(lists.trades, []::VARCHAR[]) AS trades,
       coalesce(lists.specialties, []::VARCHAR[]) AS specialties,
       coalesce(methods.payment_methods, []::VARCHAR[]) AS payment_methods
FROM users u JOIN professionals p ON u.professional_id = p.id
LEFT JOIN firstloc l ON l.user_id = u.id
LEFT JOIN lists ON lists.professional_id = p.id
LEFT JOIN methods ON methods.professional_id = p.id
"""

PROFESSIONAL_PROFILES_SQL = "WITH " + _LISTS_SQL + """
SELECT p.id AS professional_id, p.user_id, p.description, p.experience, p.education,
       p.certifications, p.hourly_rate, p.service_radius, p.availability, p.rating_avg,
       coalesce(p.rating_count, 0) AS rating_count, p.is_verified, p.verified_at,
       u.name, u.email, u.phone, u.photo, u.is_verified AS user_is_verified,
       coalesce(lists.trades, []::VARCHAR[]) AS trades,
       coalesce(lists.specialties, []::VARCHAR[]) AS specialties,
       coalesce(methods.payment_methods, []::VARCHAR[]) AS payment_methods
FROM professionals p JOIN users u ON u.id = p.user_id
LEFT JOIN lists ON lists.professional_id = p.id
LEFT JOIN methods ON methods.professional_id = p.id
"""
