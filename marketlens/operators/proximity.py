"""Proximity search for every located user at once.

The marketplace application answers one searcher at a time by computing the distance to every
professional. Run for all users that would be a users x professionals product.
Instead both sides are bucketed into cubes of the search radius in 3-D (see
:mod:`marketlens.functions.geo`); the target side (located professionals, the
smaller one) is copied into its 27 neighbouring cubes and equi-joined with the
searchers on the cube, and only then is the exact distance computed and
filtered. Every pair within the radius meets exactly once.

A city centre can hold a large share of all positions in one cube. The rows of
dense cubes are dealt into slices on both sides, and each pair of slices is
checked on its own, so the candidates of one place are spread over many tasks.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.geo import cube_cell, distance_from_terms, neighbour_steps, trig_columns
from marketlens.functions.text import scheduled_at
from marketlens.operators.directory import professionals_with_trade
from marketlens.sources.tables import Tables

DEFAULT_RADIUS_KM = 10.0
# Distances closer than this are treated as equal when ranking.
DISTANCE_TIE_KM = 0.001
# Searchers in a cube before it is split.
SLICE_ROWS = 4096
# Only the densest cubes are split, which bounds their list to a few MB; where more are dense, the
# work is spread over that many cubes anyway.
MAX_SPLIT_CUBES = 50_000

PAIR_COLUMNS = ["origin_user_id", "origin_location_id", "user_id", "professional_id",
                "location_id", "distance_km", "position"]


def effective_radius(radius_km: float | str | None) -> float:
    """A missing, zero or unreadable radius means the default; a negative one matches nothing."""
    try:
        radius = float(radius_km or 0)
    except ValueError:
        return DEFAULT_RADIUS_KM
    return DEFAULT_RADIUS_KM if radius == 0 or math.isnan(radius) else radius


def located_professionals(t: Tables) -> DataFrame:
    """Live positions of flagged users linked to an existing professional."""
    users = t.users.where(F.col("is_professional")).select(
        F.col("id").alias("user_id"), F.col("professional_id").alias("_pid"))
    pros = t.professionals.select(F.col("id").alias("professional_id"))
    linked = users.join(pros, users._pid == pros.professional_id).drop("_pid")
    locs = t.live_locations.where(F.col("lat").isNotNull() & F.col("lon").isNotNull()).select(
        F.col("user_id").alias("_u"), F.col("id").alias("location_id"), "lat", "lon")
    return linked.join(locs, linked.user_id == locs._u).drop("_u")


def origins(t: Tables) -> DataFrame:
    """Every live position (its user need not exist)."""
    return t.live_locations.where(F.col("lat").isNotNull() & F.col("lon").isNotNull()).select(
        F.col("user_id").alias("origin_user_id"), F.col("id").alias("origin_location_id"),
        F.col("lat").alias("o_lat"), F.col("lon").alias("o_lon"))


def _dense_cubes(rows: DataFrame, cube: list[str]) -> DataFrame:
    """Cubes with more than ``SLICE_ROWS`` searchers, and into how many slices each side is dealt there.

    The bounded list is counted once, when the plan is built, as both sides need it.
    """
    dense = (rows.groupBy(*cube).count().where(F.col("count") > SLICE_ROWS)
             .orderBy(F.desc("count"), *cube).limit(MAX_SPLIT_CUBES)
             .select(*cube, F.ceil(F.col("count") / SLICE_ROWS).cast("int").alias("_slices")))
    return rows.sparkSession.createDataFrame(dense.collect(), dense.schema)


def _sliced(rows: DataFrame, dense: DataFrame, cube: list[str], own: str, other: str) -> DataFrame:
    """Deal the rows of dense cubes into slices ``own``, and copy each row for every slice ``other`` it must meet."""
    if dense.isEmpty():
        return rows.withColumns({own: F.lit(0), other: F.lit(0)})
    slices = F.coalesce("_slices", F.lit(1))
    return (rows.join(F.broadcast(dense), cube, "left")
            .withColumn(own, F.pmod(F.xxhash64(*rows.columns), slices).cast("int"))
            .withColumn(other, F.explode(F.sequence(F.lit(0), slices - 1))).drop("_slices"))


def pairs_within(origin_rows: DataFrame, targets: DataFrame, radius_km: float, *same: str) -> DataFrame:
    """All (origin, target) pairs within ``radius_km`` that agree in the columns ``same``, with the distance.

    The trigonometric terms of each point are computed once per row before the
    join, so each candidate pair costs one cosine and one arc cosine. The
    copied target side is spread over the shuffle partitions so the candidate
    check runs in parallel even when a source table arrives as one file.
    """
    side = max(radius_km, 1e-6)
    # An explicit count: the candidate check is CPU-bound (trigonometry per
    # pair), so it is spread over all shuffle partitions rather than coalesced
    # by bytes.
    parts = int(origin_rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    o = (origin_rows.withColumns(trig_columns(F.col("o_lat"), F.col("o_lon"), "_o"))
         .withColumn("_c", cube_cell(F.col("o_lat"), F.col("o_lon"), side))
         .select("*", F.col("_c.cx").alias("cx"), F.col("_c.cy").alias("cy"), F.col("_c.cz").alias("cz"))
         .drop("_c"))
    tg = (targets.withColumns(trig_columns(F.col("lat"), F.col("lon"), "_t"))
          .withColumn("_c", cube_cell(F.col("lat"), F.col("lon"), side))
          .withColumn("_n", F.explode(neighbour_steps()))
          .select("*", *((F.col(f"_c.c{axis}") + F.col(f"_n.d{axis}")).alias(f"c{axis}") for axis in "xyz"))
          .drop("_c", "_n"))
    cube = ["cx", "cy", "cz", *same]
    dense = _dense_cubes(o, cube)
    met = [*cube, "_os", "_ts"]
    joined = _sliced(o, dense, cube, "_os", "_ts").join(
        _sliced(tg, dense, cube, "_ts", "_os").repartition(parts, *met), met)
    return (joined.withColumn("distance_km", distance_from_terms("_o", "_t"))
            .where(F.col("distance_km") <= F.lit(radius_km))
            .drop("cx", "cy", "cz", "_os", "_ts", "_o_sin", "_o_cos", "_o_lam", "_t_sin", "_t_cos", "_t_lam"))


def _rank_key() -> Column:
    d = F.col("distance_km")
    return F.when(d < F.lit(DISTANCE_TIE_KM), F.lit(0.0)).otherwise(d)


def _ranked(pairs: DataFrame) -> DataFrame:
    # Targets per searcher are bounded by local density, so a plain window is safe.
    w = Window.partitionBy("origin_location_id").orderBy(
        _rank_key(), F.col("professional_id"), F.col("location_id"))
    return pairs.withColumn("position", F.row_number().over(w)).select(*PAIR_COLUMNS)


def nearby_professionals(t: Tables, radius_km: float | None = DEFAULT_RADIUS_KM,
                         origin_rows: DataFrame | None = None) -> DataFrame:
    """Directory professionals within the radius of each live position, nearest first."""
    radius = effective_radius(radius_km)
    src = origins(t) if origin_rows is None else origin_rows
    if radius < 0:
        src = src.where(F.lit(False))
    return _ranked(pairs_within(src, located_professionals(t), max(radius, 0.0)))


def nearby_professionals_by_trade(t: Tables, trade: str = "Electricidad",
                                  radius_km: float | None = DEFAULT_RADIUS_KM) -> DataFrame:
    """Proximity search keeping only professionals with that exact trade name."""
    radius = effective_radius(radius_km)
    src = origins(t)
    if radius < 0:
        src = src.where(F.lit(False))
    targets = located_professionals(t).join(professionals_with_trade(t, trade), "professional_id",
                                            "left_semi")
    return _ranked(pairs_within(src, targets, max(radius, 0.0)))


def nearby_professional_counts(t: Tables, radius_km: float | None = DEFAULT_RADIUS_KM) -> DataFrame:
    """Per live position: distinct professionals within the radius, 0 when none."""
    radius = effective_radius(radius_km)
    src = origins(t)
    pairs = pairs_within(src if radius >= 0 else src.where(F.lit(False)),
                         located_professionals(t), max(radius, 0.0))
    counts = pairs.groupBy("origin_location_id").agg(
        F.count_distinct("professional_id").alias("professionals"))
    return (src.select("origin_location_id", "origin_user_id")
            .join(counts, "origin_location_id", "left")
            .select("origin_location_id", "origin_user_id",
                    F.coalesce("professionals", F.lit(0).cast("long")).alias("professionals")))


def replacement_professionals(t: Tables, radius_km: float = DEFAULT_RADIUS_KM) -> DataFrame:
    """For each rejected booking, free professionals of the same trade near its address, nearest first."""
    booked = t.services.select("id", "client_id", "professional_id", "address_id", "status", scheduled_at(
        F.col("service_date"), F.col("service_time")).alias("scheduled_at")).where("scheduled_at is not null")
    trades = t.pro_skills.where("kind = 'trade'").select("professional_id", "catalog_id").distinct()
    places = t.addresses.select(F.col("id").alias("address_id"), F.col("lat").alias("o_lat"), F.col("lon").alias("o_lon"))
    wanted = (booked.where("status = 'rechazado'").join(places, "address_id").join(trades, "professional_id")
              .select(F.col("id").alias("service_id"), "client_id", F.col("professional_id").alias("rejected_by"),
                      "scheduled_at", "catalog_id", "o_lat", "o_lon"))
    owners = t.professionals.select(F.col("id").alias("professional_id"), F.col("user_id").alias("owner"))
    offered = (t.pro_locations.where("lat is not null and lon is not null").select("professional_id", "lat", "lon")
               .join(owners, "professional_id").join(trades, "professional_id"))
    busy = booked.where("status in ('pendiente', 'aceptado')").select("professional_id", "scheduled_at")
    pairs = (pairs_within(wanted, offered, radius_km, "catalog_id")
             .where("professional_id <> rejected_by and not (owner <=> client_id)")
             .select("service_id", "professional_id", "scheduled_at", "distance_km")
             .dropDuplicates(["service_id", "professional_id"])  # met once for each trade that both have
             .join(busy, ["professional_id", "scheduled_at"], "left_anti"))
    nearest = Window.partitionBy("service_id").orderBy(_rank_key(), "professional_id")
    return pairs.withColumn("position", F.row_number().over(nearest)).select(
        "service_id", "professional_id", "scheduled_at", "distance_km", "position")


REPLACEMENT_PROFESSIONALS_SQL = """
WITH s AS (
    SELECT *, service_date + CAST(trim(service_time) || ':00' AS TIME) AS scheduled_at
    FROM services WHERE regexp_full_match(trim(service_time), '([01]?[0-9]|2[0-3]):[0-5][0-9]')
), skills AS (
    SELECT professional_id, catalog_id FROM pro_skills WHERE kind = 'trade'
), pairs AS (
    SELECT DISTINCT s.id AS service_id, p.id AS professional_id, s.scheduled_at,
           6371 * acos(least(1, greatest(-1, cos(radians(a.lat)) * cos(radians(l.lat)) * cos(radians(l.lon) - radians(a.lon))
               + sin(radians(a.lat)) * sin(radians(l.lat))))) AS distance_km
    FROM s JOIN addresses a ON a.id = s.address_id JOIN skills x ON x.professional_id = s.professional_id
         JOIN skills y ON y.catalog_id = x.catalog_id JOIN professionals p ON p.id = y.professional_id
         JOIN pro_locations l ON l.professional_id = p.id
    WHERE s.status = 'rechazado' AND p.id <> s.professional_id AND p.user_id IS DISTINCT FROM s.client_id
      AND abs(a.lat - l.lat) < 1
      AND NOT EXISTS (SELECT 1 FROM s b WHERE b.professional_id = p.id AND b.scheduled_at = s.scheduled_at
                      AND b.status IN ('pendiente', 'aceptado'))
)
SELECT *, CAST(row_number() OVER (PARTITION BY service_id ORDER BY
    CASE WHEN distance_km < 0.001 THEN 0 ELSE distance_km END, professional_id) AS INT) AS position
FROM pairs WHERE distance_km <= 10
"""


_DIST_SQL = """6371 * acos(greatest(-1.0, least(1.0,
    cos(radians(o.lat)) * cos(radians(t.lat)) * cos(radians(t.lon) - radians(o.lon))
    + sin(radians(o.lat)) * sin(radians(t.lat)))))"""

_TARGETS_SQL = """targets AS (
  SELECT u.id AS user_id, p.id AS professional_id, l.id AS location_id, l.lat, l.lon
  FROM users u JOIN professionals p ON u.professional_id = p.id
  JOIN live_locations l ON l.user_id = u.id
  WHERE u.is_professional)"""

_PAIRS_SQL = """pairs AS (
  SELECT o.user_id AS origin_user_id, o.id AS origin_location_id, t.user_id, t.professional_id,
         t.location_id, """ + _DIST_SQL + """ AS distance_km
  FROM live_locations o, targets t)"""

NEARBY_PROFESSIONALS_SQL = "WITH " + _TARGETS_SQL + ", " + _PAIRS_SQL + """
SELECT *, CAST(row_number() OVER (PARTITION BY origin_location_id
    ORDER BY CASE WHEN distance_km < 0.001 THEN 0 ELSE distance_km END, professional_id,
             location_id) AS INTEGER) AS position
FROM pairs WHERE distance_km <= 10
"""

NEARBY_PROFESSIONALS_BY_TRADE_SQL = "WITH " + _TARGETS_SQL.replace(
    "WHERE u.is_professional)",
    """WHERE u.is_professional AND p.id IN (
    SELECT s.professional_id FROM pro_skills s JOIN catalog c
      ON s.kind = 'trade' AND c.kind = 'trade' AND c.id = s.catalog_id
    WHERE c.name = 'Electricidad'))""") + ", " + _PAIRS_SQL + """
SELECT *, CAST(row_number() OVER (PARTITION BY origin_location_id
    ORDER BY CASE WHEN distance_km < 0.001 THEN 0 ELSE distance_km END, professional_id,
             location_id) AS INTEGER) AS position
FROM pairs WHERE distance_km <= 10
"""

NEARBY_PROFESSIONAL_COUNTS_SQL = "WITH " + _TARGETS_SQL + ", " + _PAIRS_SQL + """
SELECT o.id AS origin_location_id, o.user_id AS origin_user_id,
       (SELECT count(DISTINCT professional_id) FROM pairs p
        WHERE p.origin_location_id = o.id AND p.distance_km <= 10) AS professionals
FROM live_locations o
"""
