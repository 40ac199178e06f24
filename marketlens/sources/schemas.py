"""Explicit schemas of the marketplace snapshot tables and the request log.

Every table is read with one of these schemas, never by inference, so that a
CSV or JSON export and a Parquet export produce the same typed DataFrame.
"""

from __future__ import annotations

from pyspark.sql import types as T

L = T.LongType()
S = T.StringType()
D = T.DoubleType()
B = T.BooleanType()
TS = T.TimestampNTZType()
DT = T.DateType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


CATALOG = _schema(
    ("id", L), ("kind", S), ("name", S), ("description", S), ("icon", S), ("is_active", B)
)

USERS = _schema(
    ("id", L), ("name", S), ("phone", S), ("email", S), ("birth_date", DT), ("photo", S),
    ("registered_at", TS), ("last_login_at", TS), ("is_active", B), ("is_professional", B),
    ("professional_id", L), ("is_verified", B), ("email_verified", B), ("is_blocked", B),
)

PROFESSIONALS = _schema(
    ("id", L), ("user_id", L), ("description", S), ("experience", S), ("education", S),
    ("certifications", S), ("hourly_rate", D), ("service_radius", L), ("availability", S),
    ("rating_avg", D), ("rating_count", L), ("is_verified", B), ("verified_at", TS),
    ("id_photo", S), ("selfie_photo", S),
)

PRO_SKILLS = _schema(
    ("id", L), ("professional_id", L), ("kind", S), ("catalog_id", L), ("years_experience", L)
)

PRO_PAYMENT_METHODS = _schema(("id", L), ("professional_id", L), ("method", S), ("details", S))

LIVE_LOCATIONS = _schema(("id", L), ("user_id", L), ("lat", D), ("lon", D), ("accuracy", D))

ADDRESSES = _schema(
    ("id", L), ("user_id", L), ("title", S), ("address", S), ("lat", D), ("lon", D),
    ("country", S), ("is_primary", B), ("created_at", TS),
)

SERVICES = _schema(
    ("id", L), ("client_id", L), ("professional_id", L), ("created_at", TS), ("service_date", DT),
    ("service_time", S), ("address_id", L), ("notes", S), ("status", S), ("active", B),
    ("cancel_reason", S), ("total_price", D), ("rating", D), ("rating_comment", S),
    ("finished_at", TS),
)

REVIEWS = _schema(
    ("id", L), ("professional_id", L), ("user_id", L), ("service_id", L), ("rating", D),
    ("comment", S), ("response", S), ("created_at", TS), ("responded_at", TS),
)

FAVORITES = _schema(("id", L), ("user_id", L), ("professional_id", L), ("added_at", TS))

MESSAGES = _schema(
    ("id", L), ("service_id", L), ("sender_id", L), ("receiver_id", L), ("body", S),
    ("sent_at", TS), ("is_read", B),
)

PRO_LOCATIONS = _schema(
    ("professional_id", L), ("lat", D), ("lon", D), ("is_active", B), ("updated_at", TS)
)

ARR = T.ArrayType(S, True)

REQUESTS = _schema(
    ("seq", L), ("ts", TS), ("actor_id", L), ("kind", S), ("user_id", L), ("name", S),
    ("phone", S), ("email", S), ("new_email", S), ("birth_date", DT), ("photo", S), ("block", B),
    ("description", S), ("experience", S), ("education", S), ("certifications", S),
    ("hourly_rate", D), ("service_radius", L), ("availability", S), ("payment_methods", ARR),
    ("trades", ARR), ("specialties", ARR), ("id_photo", S), ("selfie_photo", S), ("lat", D),
    ("lon", D), ("accuracy", D), ("is_active", B), ("title", S), ("address", S), ("country", S),
    ("is_primary", B), ("address_id", L), ("professional_id", L), ("provider_user_id", L),
    ("service_date", DT), ("service_time", S), ("notes", S), ("service_id", L), ("status", S),
    ("reason", S), ("price", D), ("rating", D), ("service_rating", D),
    ("professional_rating", D), ("comment", S), ("review_id", L), ("response", S),
    ("score", D), ("path", S), ("upload_kind", S), ("mime_type", S), ("size_bytes", L),
)

# Snapshot tables in load order, with their schemas.
TABLES: dict[str, T.StructType] = {
    "catalog": CATALOG,
    "users": USERS,
    "professionals": PROFESSIONALS,
    "pro_skills": PRO_SKILLS,
    "pro_payment_methods": PRO_PAYMENT_METHODS,
    "live_locations": LIVE_LOCATIONS,
    "addresses": ADDRESSES,
    "services": SERVICES,
    "reviews": REVIEWS,
    "favorites": FAVORITES,
    "messages": MESSAGES,
    "requests": REQUESTS,
}

# Tables that may lie beside a snapshot without being part of every export.
DELETE_ORDERS = _schema(("id", L), ("ordered_at", TS), ("user_id", L), ("professional_id", L),
                        ("service_id", L), ("address_id", L))
SOURCE_EXPORT = _schema(("id", L), ("table_name", S), ("fields", T.ArrayType(S)))
# The highest id that each table ever gave out, kept by the jobs that write snapshots.
HIGHEST_IDS = _schema(("table_name", S), ("id", L))
EXTRA_TABLES: dict[str, T.StructType] = {"pro_locations": PRO_LOCATIONS, "delete_orders": DELETE_ORDERS,
                                         "source_export": SOURCE_EXPORT, "highest_ids": HIGHEST_IDS}

# Key columns of each table: rows sharing a key must be identical copies.
KEYS: dict[str, tuple[str, ...]] = {name: ("id",) for name in TABLES}
KEYS["catalog"] = ("kind", "id")
KEYS["requests"] = ("seq",)

# Value domains declared by the marketplace schema.
STATUSES = ("pendiente", "aceptado", "completado", "cancelado", "rechazado")
PAYMENT_METHODS = ("efectivo", "transferencia", "tarjeta", "paypal")
