r"""Import of another installation's text dump: one row of text values per line, in the source's column order.

``\N`` stands for NULL.  Lines that are cut short or hold values that do not fit
their column are not dropped: they carry an ``unread`` note, by which the ingest
puts them into its quarantine.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.sources.schemas import TABLES
from marketlens.sources.tables import typed_rows

# Source table: our table, and our names for its columns in order; "-" marks values that are not kept.
LAYOUTS = {
    "Oficios": ("catalog", "id name description icon is_active"),
    "Especialidades": ("catalog", "id name description is_active"),
    "usuarios": ("users", "id name phone email - birth_date photo registered_at last_login_at is_active "
                          "is_professional professional_id is_verified - - email_verified is_blocked"),
    "Profesionales": ("professionals", "id user_id description experience education certifications hourly_rate "
                                       "service_radius availability rating_avg rating_count is_verified verified_at "
                                       "id_photo selfie_photo"),
    "Prof_Oficio": ("pro_skills", "id professional_id catalog_id years_experience"),
    "Prof_Especialidad": ("pro_skills", "id professional_id catalog_id"),
    "Prof_MetodoPago": ("pro_payment_methods", "id professional_id method details"),
    "UbicacionTiempoReal": ("live_locations", "id user_id lat lon accuracy"),
    "UbicacionesGuardadas": ("addresses", "id user_id title address lat lon country is_primary created_at"),
    "Servicios": ("services", "id client_id professional_id created_at service_date service_time address_id notes "
                              "status active cancel_reason total_price rating rating_comment finished_at"),
    "Resenas": ("reviews", "id professional_id user_id service_id rating comment response created_at responded_at"),
    "Favoritos": ("favorites", "id user_id professional_id added_at"),
    "Mensajes": ("messages", "id service_id sender_id receiver_id body sent_at is_read"),
}
KINDS = {"Oficios": "trade", "Prof_Oficio": "trade", "Especialidades": "specialty", "Prof_Especialidad": "specialty"}


def source_rows(lines: DataFrame, source: str) -> DataFrame:
    """Typed rows of one source table, with ``unread`` naming the columns that did not convert."""
    table, layout = LAYOUTS[source]
    names = layout.split()
    values = {name: F.get("fields", F.lit(n)) for n, name in enumerate(names) if name != "-"}
    texts = {name: F.when(value != r"\N", value) for name, value in values.items()}
    if source in KINDS:
        texts["kind"] = F.lit(KINDS[source])
    rows = lines.where(F.col("table_name") == source).select(
        *[texts.get(f.name, F.lit(None).cast("string")).alias(f.name) for f in TABLES[table]],
        (F.size("fields") == len(names)).alias("_whole"))
    rows = typed_rows(rows, TABLES[table], "_whole")
    return rows.withColumn("unread", F.when(F.col("_whole"), F.col("unread"))
                           .otherwise(F.array_append("unread", "line"))).drop("_whole")


def dump_tables(lines: DataFrame) -> dict[str, DataFrame]:
    """Every snapshot table that the dump's ``lines`` (``table_name``, ``fields``) hold.

    Bookings and reviews name the provider's user id there; it becomes the id of
    the profile, or NULL without one.  Trades and specialties of professionals
    are numbered apart in the source: trades get even ids here, specialties odd ones.
    """
    parts: dict[str, list[DataFrame]] = {}
    for source, (table, _) in LAYOUTS.items():
        rows = source_rows(lines, source)
        if table == "pro_skills":
            rows = rows.withColumn("id", F.col("id") * 2 + F.lit(int(KINDS[source] == "specialty")))
        parts.setdefault(table, []).append(rows)
    tables = {table: reduce(DataFrame.unionByName, rows) for table, rows in parts.items()}
    profiles = (tables["professionals"].where(F.col("user_id").isNotNull())
                .groupBy(F.col("user_id").alias("_provider")).agg(F.min("id").alias("_profile")))
    for table in ("services", "reviews"):
        rows = tables[table]
        tables[table] = (rows.join(profiles, F.col("professional_id") == F.col("_provider"), "left")
                         .withColumn("professional_id", F.col("_profile")).select(*rows.columns))
    return tables
