"""Booking reads: admin lists, client and professional timelines, lookups, schedules.

Bookings are heavily skewed: one client or one professional can hold a large
share of all services. Per-key positions therefore use
:func:`marketlens.functions.ranking.position_within`, which splits hot keys
across tasks, and joins against per-professional lists rely on AQE's skew-join
splitting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.ranking import position_within
from marketlens.functions.text import is_clock_time, scheduled_at
from marketlens.operators.directory import skill_names, trade_lists
from marketlens.operators.requests import requests_of
from marketlens.sources.schemas import STATUSES
from marketlens.sources.tables import Tables

NO_PROFESSIONAL = "Profesional no disponible"
NO_ADDRESS = "No especificada"


def _empty_names():
    return F.array().cast("array<string>")


def services_by_status(t: Tables, statuses: tuple[str, ...] = ("pendiente", "completado")) -> DataFrame:
    """Services in the given statuses with the client's name (inner match on users)."""
    s = t.services.where(F.col("status").isin(*statuses))
    u = t.users.select(F.col("id").alias("_cid"), F.col("name").alias("client_name"))
    return s.join(u, s.client_id == u._cid).drop("_cid")


def trade_rows_lists(t: Tables) -> DataFrame:
    """Per professional: one trade name per skill row with an existing catalog entry, sorted."""
    return (skill_names(t, "trade").groupBy("professional_id")
            .agg(F.array_sort(F.collect_list("name")).alias("trades")))


def client_services(t: Tables) -> DataFrame:
    """Each existing user's bookings as a client, latest appointment first."""
    clients = t.users.select(F.col("id").alias("client_id"))
    at = scheduled_at(F.col("service_date"), F.col("service_time")).alias("scheduled_at")
    # Only ids and times are ranked; names and texts join the ranked bookings.
    ranked = position_within(
        t.services.join(clients, "client_id", "left_semi").select("client_id", "id", at), ["client_id"],
        [F.col("scheduled_at").desc_nulls_last(), F.col("id").desc()])
    s = t.services.join(ranked.select("id", "position", "scheduled_at"), "id")
    addr = t.addresses.select(F.col("id").alias("address_id"), F.col("title").alias("address_title"),
                              "address", F.col("lat").alias("address_lat"),
                              F.col("lon").alias("address_lon"))
    pros = t.professionals.select(F.col("id").alias("professional_id"), F.col("user_id").alias("_pu"))
    names = t.users.select(F.col("id").alias("_pu"), F.col("name").alias("_pname"))
    named = pros.join(names, "_pu").join(trade_rows_lists(t), "professional_id", "left")
    j = s.join(addr, "address_id", "left").join(named, "professional_id", "left")
    j = j.withColumns({
        "professional_name": F.coalesce("_pname", F.lit(NO_PROFESSIONAL)),
        "trades": F.when(F.col("_pname").isNull(), _empty_names())
                   .otherwise(F.coalesce("trades", _empty_names())),
    })
    return j.select("client_id", F.col("id").alias("service_id"), "position", "scheduled_at",
                         "service_date", "service_time", "status", "active", "total_price",
                         "rating", "rating_comment", "notes", "address_id", "address_title",
                         "address", "address_lat", "address_lon", "professional_id",
                         "professional_name", "trades")


def inactive_services(t: Tables) -> DataFrame:
    """Services no longer active (NULL does not match), with rating and address."""
    s = t.services.where(F.col("active") == F.lit(False))
    addr = t.addresses.select(F.col("id").alias("address_id"), F.col("title").alias("address_title"),
                              "address")
    return s.join(addr, "address_id", "left").select(
        F.col("id").alias("service_id"), "client_id", "professional_id", "status", "service_date",
        "service_time", "total_price", "rating", "rating_comment", "finished_at", "address_id",
        "address_title", "address")


def professional_timeline(t: Tables) -> DataFrame:
    """Per professional: bookings provided and bookings made as a client, in one list."""
    booking = t.services.select("id", "client_id", "professional_id", scheduled_at(
        F.col("service_date"), F.col("service_time")).alias("scheduled_at"))
    pros = t.professionals.select(F.col("id").alias("professional_id"), F.col("user_id").alias("_pro_user"))
    provided = booking.join(pros, "professional_id").select(
        F.col("professional_id").alias("owner"), "id", "scheduled_at", F.lit("proveedor").alias("role"),
        F.lit(0).alias("_role_order"), F.col("client_id").alias("counterpart_id"))
    owners = pros.select(F.col("professional_id").alias("owner"), F.col("_pro_user").alias("client_id"))
    booked = booking.join(owners, "client_id").join(pros, "professional_id", "left").select(
        "owner", "id", "scheduled_at", F.lit("cliente").alias("role"), F.lit(1).alias("_role_order"),
        F.col("_pro_user").alias("counterpart_id"))
    # Only ids and times are ranked; names and texts join the ranked bookings.
    ranked = position_within(provided.unionByName(booked), ["owner"], [
        F.col("scheduled_at").desc_nulls_last(), F.col("_role_order").asc(), F.col("id").desc()])
    users = t.users.select(F.col("id").alias("counterpart_id"), F.col("name").alias("counterpart_name"),
                           F.col("photo").alias("counterpart_photo"))
    addr = t.addresses.select(F.col("id").alias("address_id"), F.col("address").alias("_addr"))
    details = (t.services.select("id", "professional_id", "address_id", "status", "active", "total_price", "rating")
               .join(addr, "address_id", "left").join(trade_lists(t), "professional_id", "left").drop("professional_id"))
    ranked = (ranked.join(details, "id").join(users, "counterpart_id", "left")
              .withColumns({"address": F.coalesce("_addr", F.lit(NO_ADDRESS)), "trades": F.coalesce("trades", _empty_names())}))
    return ranked.select(F.col("owner").alias("professional_id"), F.col("id").alias("service_id"),
                         "role", "position", "scheduled_at", "status", "active", "total_price",
                         "rating", "counterpart_id", "counterpart_name", "counterpart_photo",
                         "address", "trades")


def service_details(t: Tables, lookups: DataFrame | None = None) -> DataFrame:
    """Answer each (viewer, service) lookup; only the two parties see the booking."""
    if lookups is None:
        lookups = requests_of(t, "view_service").select(
            "seq", F.col("actor_id").alias("viewer_id"), "service_id")
    s = t.services.select(F.col("id").alias("_sid"), "client_id", "professional_id", "status",
                          "service_date", "service_time", "address_id")
    client = t.users.select(F.col("id").alias("_cid"), F.col("name").alias("client_name"))
    pro = t.professionals.select(F.col("id").alias("_pid"), F.col("user_id").alias("_pu"),
                                 "hourly_rate")
    pro_user = t.users.select(F.col("id").alias("_puid"), F.col("name").alias("professional_name"))
    addr = t.addresses.select(F.col("id").alias("_aid"), "address", F.col("lat").alias("address_lat"),
                              F.col("lon").alias("address_lon"))
    lists = trade_lists(t).withColumnRenamed("professional_id", "_lp")
    j = (lookups.join(s, lookups.service_id == s._sid, "left")
         .join(client, F.col("client_id") == F.col("_cid"), "left")
         .join(pro, F.col("professional_id") == F.col("_pid"), "left")
         .join(pro_user, F.col("_pu") == F.col("_puid"), "left")
         .join(addr, F.col("address_id") == F.col("_aid"), "left")
         .join(lists, F.col("_pid") == F.col("_lp"), "left"))
    viewer = F.col("viewer_id")
    outcome = (F.when(F.col("_sid").isNull(), "not_found")
               .when(F.col("_cid").isNull() | F.col("_pid").isNull() | F.col("_puid").isNull(),
                     "missing_party")
               .when(~(F.coalesce(viewer == F.col("client_id"), F.lit(False))
                       | F.coalesce(viewer == F.col("_pu"), F.lit(False))), "forbidden")
               .otherwise("ok"))
    j = j.withColumn("outcome", outcome)
    ok = F.col("outcome") == "ok"

    def shown(c, name=None):
        col = F.col(c) if isinstance(c, str) else c
        return F.when(ok, col).alias(name or c)

    return j.select(
        "seq", "viewer_id", "service_id", "outcome",
        F.when(ok, F.when(viewer == F.col("client_id"), "cliente").otherwise("proveedor")).alias("role"),
        shown("status"), shown("service_date"), shown("service_time"), shown("address"),
        shown("address_lat"), shown("address_lon"), shown("client_id"), shown("client_name"),
        shown("professional_id"), shown("professional_name"), shown("hourly_rate"),
        F.when(ok, F.coalesce("trades", _empty_names())).alias("trades"))


def unparseable_schedules(t: Tables) -> DataFrame:
    """Bookings whose time text is not a clock time (they sort last in timelines)."""
    return t.services.where(~is_clock_time(F.col("service_time"))).select(
        F.col("id").alias("service_id"), "client_id", "service_date", "service_time")


def booking_conflicts(t: Tables) -> DataFrame:
    """Open bookings of one professional at the same date and time, which cannot all be kept.

    Bookings whose time text is not a clock time are left out.  Ids are gathered
    only for the slots that at least two bookings share.
    """
    bookings = (t.services.where(F.col("status").isin("pendiente", "aceptado"))
                .select("id", "professional_id", "client_id",
                        scheduled_at(F.col("service_date"), F.col("service_time")).alias("scheduled_at"))
                .where(F.col("scheduled_at").isNotNull()))
    slot = ["professional_id", "scheduled_at"]
    shared = bookings.groupBy(slot).count().where(F.col("count") > 1).drop("count")
    return bookings.join(shared, slot).groupBy(slot).agg(
        F.count("*").alias("service_count"), F.count_distinct("client_id").alias("client_count"),
        F.sort_array(F.collect_list("id")).alias("service_ids"))


def daily_booking_counts(t: Tables) -> DataFrame:
    """Bookings per appointment day and status, distinct clients and booked value."""
    return t.services.groupBy("service_date", "status").agg(
        F.count(F.lit(1)).alias("bookings"), F.count_distinct("client_id").alias("clients"),
        F.sum("total_price").alias("value"))


def professional_scorecard(t: Tables) -> DataFrame:
    """One performance row per professional from bookings, reviews and favorites."""
    st = F.col("status")

    def n_status(v: str):
        return F.count(F.when(st == v, F.lit(1)))

    svc = t.services.groupBy("professional_id").agg(
        F.count(F.lit(1)).alias("bookings"),
        *[n_status(v).alias(a) for v, a in zip(
            STATUSES, ("pending", "accepted", "completed", "cancelled", "rejected"))],
        F.sum(F.when(st == "completado", F.col("total_price"))).alias("_rev"),
        F.count("rating").alias("rated_services"),
        F.avg("rating").alias("service_rating_avg"))
    rev = t.reviews.groupBy("professional_id").agg(F.count(F.lit(1)).alias("reviews"),
                                                   F.avg("rating").alias("review_avg"))
    fav = t.favorites.groupBy("professional_id").agg(F.count(F.lit(1)).alias("favorites"))
    p = t.professionals.select(F.col("id").alias("professional_id"))
    j = p.join(svc, "professional_id", "left").join(rev, "professional_id", "left").join(
        fav, "professional_id", "left")
    zero = F.lit(0).cast("long")
    return j.select(
        "professional_id",
        *[F.coalesce(c, zero).alias(c) for c in
          ("bookings", "pending", "accepted", "completed", "cancelled", "rejected")],
        F.coalesce("_rev", F.lit(0.0)).alias("revenue"),
        F.coalesce("rated_services", zero).alias("rated_services"),
        "service_rating_avg",
        F.coalesce("reviews", zero).alias("reviews"), "review_avg",
        F.coalesce("favorites", zero).alias("favorites"))


def client_activity_summary(t: Tables) -> DataFrame:
    """One activity row per user: bookings, last appointment, reviews, favorites, addresses, chat."""
    def count_by(df: DataFrame, key: str, name: str) -> DataFrame:
        return df.groupBy(F.col(key).alias("user_id")).agg(F.count(F.lit(1)).alias(name))

    svc = t.services.groupBy(F.col("client_id").alias("user_id")).agg(
        F.count(F.lit(1)).alias("bookings"), F.max("service_date").alias("last_booking_date"))
    parts = [svc, count_by(t.reviews, "user_id", "reviews_written"),
             count_by(t.favorites, "user_id", "favorites"),
             count_by(t.addresses, "user_id", "addresses"),
             count_by(t.messages, "sender_id", "messages_sent")]
    j = t.users.select(F.col("id").alias("user_id"))
    for part in parts:
        j = j.join(part, "user_id", "left")
    zero = F.lit(0).cast("long")
    return j.select("user_id", F.coalesce("bookings", zero).alias("bookings"), "last_booking_date",
                    *[F.coalesce(c, zero).alias(c) for c in
                      ("reviews_written", "favorites", "addresses", "messages_sent")])


_SCHEDULED_SQL = """CASE WHEN regexp_full_match(trim(s.service_time), '([01]?[0-9]|2[0-3]):([0-5][0-9])')
  THEN s.service_date + to_minutes(
     CAST(split_part(trim(s.service_time), ':', 1) AS INTEGER) * 60
     + CAST(split_part(trim(s.service_time), ':', 2) AS INTEGER))
  END"""

SERVICES_BY_STATUS_SQL = """
SELECT s.*, u.name AS client_name FROM services s JOIN users u ON u.id = s.client_id
WHERE s.status IN ('pendiente', 'completado')
"""

CLIENT_SERVICES_SQL = """
WITH tl AS (
  SELECT sk.professional_id, list_sort(list(c.name)) AS trades
  FROM pro_skills sk JOIN (SELECT DISTINCT kind, id, name FROM catalog) c
    ON c.kind = 'trade' AND sk.kind = 'trade' AND c.id = sk.catalog_id
  GROUP BY sk.professional_id),
x AS (
  SELECT s.*, CAST(""" + _SCHEDULED_SQL + """ AS TIMESTAMP) AS scheduled_at
  FROM services s WHERE s.client_id IN (SELECT id FROM users))
SELECT x.client_id, x.id AS service_id,
       CAST(row_number() OVER (PARTITION BY x.client_id
            ORDER BY x.scheduled_at DESC NULLS LAST, x.id DESC) AS INTEGER) AS position,
       x.scheduled_at, x.service_date, x.service_time, x.status, x.active, x.total_price,
       x.rating, x.rating_comment, x.notes, x.address_id, a.title AS address_title, a.address,
       a.lat AS address_lat, a.lon AS address_lon, x.professional_id,
       coalesce(pu.name, 'Profesional no disponible') AS professional_name,
       CASE WHEN pu.name IS NULL THEN []::VARCHAR[] ELSE coalesce(tl.trades, []::VARCHAR[]) END
         AS trades
FROM x LEFT JOIN addresses a ON a.id = x.address_id
LEFT JOIN professionals p ON p.id = x.professional_id
LEFT JOIN users pu ON pu.id = p.user_id
LEFT JOIN tl ON tl.professional_id = x.professional_id
"""

INACTIVE_SERVICES_SQL = """
SELECT s.id AS service_id, s.client_id, s.professional_id, s.status, s.service_date,
       s.service_time, s.total_price, s.rating, s.rating_comment, s.finished_at, s.address_id,
       a.title AS address_title, a.address
FROM services s LEFT JOIN addresses a ON a.id = s.address_id
WHERE s.active = false
"""

PROFESSIONAL_TIMELINE_SQL = """
WITH tl AS (
  SELECT sk.professional_id, list_sort(list(DISTINCT c.name)) AS trades
  FROM pro_skills sk JOIN catalog c
    ON c.kind = 'trade' AND sk.kind = 'trade' AND c.id = sk.catalog_id
  GROUP BY sk.professional_id),
x AS (
  SELECT s.*, CAST(""" + _SCHEDULED_SQL + """ AS TIMESTAMP) AS scheduled_at,
         coalesce(a.address, 'No especificada') AS addr,
         coalesce(tl.trades, []::VARCHAR[]) AS trades, sp.user_id AS svc_pro_user
  FROM services s LEFT JOIN addresses a ON a.id = s.address_id
  LEFT JOIN tl ON tl.professional_id = s.professional_id
  LEFT JOIN professionals sp ON sp.id = s.professional_id),
rows AS (
  SELECT p.id AS owner, x.*, 'proveedor' AS role, x.client_id AS counterpart_id
  FROM professionals p JOIN x ON x.professional_id = p.id
  UNION ALL
  SELECT p.id AS owner, x.*, 'cliente' AS role, x.svc_pro_user AS counterpart_id
  FROM professionals p JOIN x ON x.client_id = p.user_id)
SELECT r.owner AS professional_id, r.id AS service_id, r.role,
       CAST(row_number() OVER (PARTITION BY r.owner ORDER BY r.scheduled_at DESC NULLS LAST,
            CASE WHEN r.role = 'proveedor' THEN 0 ELSE 1 END, r.id DESC) AS INTEGER) AS position,
       r.scheduled_at, r.status, r.active, r.total_price, r.rating, r.counterpart_id,
       u.name AS counterpart_name, u.photo AS counterpart_photo, r.addr AS address, r.trades
FROM rows r LEFT JOIN users u ON u.id = r.counterpart_id
"""

SERVICE_DETAILS_SQL = """
WITH r AS (SELECT DISTINCT ON (seq) * FROM requests WHERE kind = 'view_service' ORDER BY seq),
tl AS (
  SELECT sk.professional_id, list_sort(list(DISTINCT c.name)) AS trades
  FROM pro_skills sk JOIN catalog c
    ON c.kind = 'trade' AND sk.kind = 'trade' AND c.id = sk.catalog_id
  GROUP BY sk.professional_id),
j AS (
  SELECT r.seq, r.actor_id AS viewer_id, r.service_id, s.id AS sid, s.client_id,
         s.professional_id, s.status, s.service_date, s.service_time, a.address,
         a.lat AS address_lat, a.lon AS address_lon, cu.id AS cid, cu.name AS client_name,
         p.id AS pid, p.user_id AS pu, p.hourly_rate, pu.id AS puid,
         pu.name AS professional_name, tl.trades
  FROM r LEFT JOIN services s ON s.id = r.service_id
  LEFT JOIN users cu ON cu.id = s.client_id
  LEFT JOIN professionals p ON p.id = s.professional_id
  LEFT JOIN users pu ON pu.id = p.user_id
  LEFT JOIN addresses a ON a.id = s.address_id
  LEFT JOIN tl ON tl.professional_id = p.id),
o AS (
  SELECT *, CASE WHEN sid IS NULL THEN 'not_found'
                 WHEN cid IS NULL OR pid IS NULL OR puid IS NULL THEN 'missing_party'
                 WHEN NOT (coalesce(viewer_id = client_id, false) OR coalesce(viewer_id = pu, false))
                   THEN 'forbidden'
                 ELSE 'ok' END AS outcome
  FROM j)
SELECT seq, viewer_id, service_id, outcome,
       CASE WHEN outcome = 'ok' THEN CASE WHEN viewer_id = client_id THEN 'cliente'
            ELSE 'proveedor' END END AS role,
       CASE WHEN outcome = 'ok' THEN status END AS status,
       CASE WHEN outcome = 'ok' THEN service_date END AS service_date,
       CASE WHEN outcome = 'ok' THEN service_time END AS service_time,
       CASE WHEN outcome = 'ok' THEN address END AS address,
       CASE WHEN outcome = 'ok' THEN address_lat END AS address_lat,
       CASE WHEN outcome = 'ok' THEN address_lon END AS address_lon,
       CASE WHEN outcome = 'ok' THEN client_id END AS client_id,
       CASE WHEN outcome = 'ok' THEN client_name END AS client_name,
       CASE WHEN outcome = 'ok' THEN professional_id END AS professional_id,
       CASE WHEN outcome = 'ok' THEN professional_name END AS professional_name,
       CASE WHEN outcome = 'ok' THEN hourly_rate END AS hourly_rate,
       CASE WHEN outcome = 'ok' THEN coalesce(trades, []::VARCHAR[]) END AS trades
FROM o
"""

UNPARSEABLE_SCHEDULES_SQL = """
SELECT id AS service_id, client_id, service_date, service_time FROM services
WHERE NOT coalesce(regexp_full_match(trim(service_time), '([01]?[0-9]|2[0-3]):([0-5][0-9])'), false)
"""

DAILY_BOOKING_COUNTS_SQL = """
SELECT service_date, status, count(*) AS bookings, count(DISTINCT client_id) AS clients,
       sum(total_price) AS value
FROM services GROUP BY service_date, status
"""

PROFESSIONAL_SCORECARD_SQL = """
WITH s AS (
  SELECT professional_id, count(*) AS bookings,
         count(*) FILTER (WHERE status = 'pendiente') AS pending,
         count(*) FILTER (WHERE status = 'aceptado') AS accepted,
         count(*) FILTER (WHERE status = 'completado') AS completed,
         count(*) FILTER (WHERE status = 'cancelado') AS cancelled,
         count(*) FILTER (WHERE status = 'rechazado') AS rejected,
         sum(total_price) FILTER (WHERE status = 'completado') AS revenue,
         count(rating) AS rated_services, avg(rating) AS service_rating_avg
  FROM services GROUP BY professional_id),
r AS (SELECT professional_id, count(*) AS reviews, avg(rating) AS review_avg
      FROM reviews GROUP BY professional_id),
f AS (SELECT professional_id, count(*) AS favorites FROM favorites GROUP BY professional_id)
SELECT p.id AS professional_id, coalesce(s.bookings, 0) AS bookings,
       coalesce(s.pending, 0) AS pending, coalesce(s.accepted, 0) AS accepted,
       coalesce(s.completed, 0) AS completed, coalesce(s.cancelled, 0) AS cancelled,
       coalesce(s.rejected, 0) AS rejected, coalesce(s.revenue, 0.0) AS revenue,
       coalesce(s.rated_services, 0) AS rated_services, s.service_rating_avg,
       coalesce(r.reviews, 0) AS reviews, r.review_avg, coalesce(f.favorites, 0) AS favorites
FROM professionals p LEFT JOIN s ON s.professional_id = p.id
LEFT JOIN r ON r.professional_id = p.id LEFT JOIN f ON f.professional_id = p.id
"""

CLIENT_ACTIVITY_SUMMARY_SQL = """
SELECT u.id AS user_id,
  (SELECT count(*) FROM services s WHERE s.client_id = u.id) AS bookings,
  (SELECT max(service_date) FROM services s WHERE s.client_id = u.id) AS last_booking_date,
  (SELECT count(*) FROM reviews r WHERE r.user_id = u.id) AS reviews_written,
  (SELECT count(*) FROM favorites f WHERE f.user_id = u.id) AS favorites,
  (SELECT count(*) FROM addresses a WHERE a.user_id = u.id) AS addresses,
  (SELECT count(*) FROM messages m WHERE m.sender_id = u.id) AS messages_sent
FROM users u
"""

BOOKING_CONFLICTS_SQL = r"""
SELECT professional_id, scheduled_at, count(*) AS service_count, count(DISTINCT client_id) AS client_count,
       list(id ORDER BY id) AS service_ids
FROM (SELECT *, service_date + CAST(lpad(trim(service_time), 5, '0') AS TIME) AS scheduled_at FROM services
      WHERE status IN ('pendiente', 'aceptado')
        AND regexp_full_match(trim(service_time), '([01]?[0-9]|2[0-3]):[0-5][0-9]'))
GROUP BY professional_id, scheduled_at HAVING count(*) > 1
"""
