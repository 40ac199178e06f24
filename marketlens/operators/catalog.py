"""The trade and specialty catalog: listing, seeding and pricing guidance."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.operators.directory import catalog_entries
from marketlens.sources.schemas import CATALOG
from marketlens.sources.tables import Tables

# The marketplace's seed catalog: twenty trades and twenty specialties, in seed
# order (their ids are 1 to 20 in this order).
SEED_TRADES = (
    "Plomero", "Electricista", "Carpintero", "Jardinero", "Albañil",
    "Pintor", "Mecánico", "Técnico Informático", "Desarrollador de Software",
    "Soporte Técnico", "Redes y Telecomunicaciones", "Diseñador Gráfico",
    "Instalador de CCTV", "Soldador", "Cerrajero", "Montador de Muebles",
    "Limpieza", "Mudanzas", "Fontanero", "Reparador de Electrodomésticos",
)
SEED_SPECIALTIES = (
    "Reparaciones", "Instalaciones", "Mantenimiento", "Emergencias", "Diseño",
    "Asesoría", "Renovaciones", "Programación", "Desarrollo Web", "Desarrollo de Apps",
    "Ciberseguridad", "Soporte Remoto", "Configuración de Redes", "Instalación de Software",
    "Recuperación de Datos", "Optimización de Sistemas", "Automatización",
    "Cableado Estructurado", "Edición de Video", "Fotografía",
)


def list_catalogs(t: Tables, kind: str | None = None) -> DataFrame:
    """Every catalog entry per kind in id order, active or not, with its 1-based position."""
    c = t.catalog.select("kind", "id", "name").dropDuplicates(["kind", "id"])
    if kind is not None:
        c = c.where(F.col("kind") == kind)
    # The catalog is a fixed list of a few dozen rows; one small window per kind.
    w = Window.partitionBy("kind").orderBy("id")
    return c.withColumn("position", F.row_number().over(w))


def seed_rows(spark, kind: str) -> DataFrame:
    names = SEED_TRADES if kind == "trade" else SEED_SPECIALTIES
    rows = [(i + 1, kind, n, None, None, True) for i, n in enumerate(names)]
    return spark.createDataFrame(rows, CATALOG)


def seed_catalogs(t: Tables) -> DataFrame:
    """Add the seed entries of each kind that has no row yet; other rows are untouched.

    The emptiness test is a tiny aggregate joined to the seed rows, so the job
    stays one plan and running it twice gives the same result.
    """
    spark = t.spark
    catalog = t.catalog.select(*CATALOG.fieldNames())
    seeds = seed_rows(spark, "trade").unionByName(seed_rows(spark, "specialty"))
    present = catalog.select(F.col("kind").alias("_k")).distinct()
    missing = seeds.join(present, seeds.kind == present._k, "left_anti")
    return catalog.unionByName(missing)


def approx_hourly_rate_quantiles(t: Tables, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of hourly rates per trade name."""
    names = catalog_entries(t).where(F.col("kind") == "trade").select(
        F.col("id").alias("catalog_id"), F.col("name").alias("trade"))
    skills = t.pro_skills.where(F.col("kind") == "trade").select("professional_id", "catalog_id")
    pairs = skills.join(names, "catalog_id").select("trade", "professional_id").distinct()
    rates = t.professionals.where(F.col("hourly_rate").isNotNull()).select(
        F.col("id").alias("professional_id"), "hourly_rate")
    j = pairs.join(rates, "professional_id")
    q = F.percentile_approx("hourly_rate", [0.5, 0.9], accuracy)
    return j.groupBy("trade").agg(F.count(F.lit(1)).alias("professionals"), q.alias("_q")).select(
        "trade", "professionals", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


LIST_CATALOGS_SQL = """
SELECT kind, id, name, CAST(row_number() OVER (PARTITION BY kind ORDER BY id) AS INTEGER) AS position
FROM (SELECT DISTINCT kind, id, name FROM catalog)
"""
