"""Marketplace health reports: booking funnel, chat reply latency, review replies, address usage."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.ranking import running_within
from marketlens.sources.tables import Tables

# Accuracy of the approximate percentiles (relative rank error about 1 / accuracy).
PERCENTILE_ACCURACY = 10000


def booking_funnel(t: Tables) -> DataFrame:
    """Per appointment month: bookings and how many reached each later stage.

    accepted counts bookings accepted or completed; closed_unfinished counts
    cancelled or rejected ones; rated counts bookings with a service rating;
    reviewed counts bookings cited by at least one review.
    """
    cited = (t.reviews.where(F.col("service_id").isNotNull())
             .select(F.col("service_id").alias("id")).distinct().withColumn("_cited", F.lit(True)))
    s = t.services.join(cited, "id", "left")
    st = F.col("status")

    def n(cond):
        return F.count(F.when(cond, F.lit(1)))

    return (s.groupBy(F.date_trunc("month", F.col("service_date")).cast("date").alias("month"))
            .agg(F.count(F.lit(1)).alias("bookings"),
                 n(st.isin("aceptado", "completado")).alias("accepted"),
                 n(st == "completado").alias("completed"),
                 n(st.isin("cancelado", "rechazado")).alias("closed_unfinished"),
                 n(F.col("rating").isNotNull()).alias("rated"),
                 n(F.col("_cited")).alias("reviewed")))


def chat_reply_latency(t: Tables) -> DataFrame:
    """Per booking chat: replies and the median and longest reply time in seconds.

    A reply is a message whose previous message in the thread (by send time,
    then id; messages without a time are left out) came from another sender;
    its latency is the time since that message. The previous message is found
    with the skew-safe running value, so the help-desk thread, which holds a
    large share of all messages, is split across tasks.
    """
    m = t.messages.where(F.col("sent_at").isNotNull()).select("id", "service_id", "sender_id", "sent_at")
    prev = running_within(m, ["service_id"], [F.col("sent_at").asc(), F.col("id").asc()],
                          lasts_before={"_prev_sender": F.col("sender_id"),
                                        "_prev_at": F.col("sent_at")})
    gap = F.unix_micros(F.col("sent_at").cast("timestamp")) - F.unix_micros(F.col("_prev_at").cast("timestamp"))
    replies = (prev.where(F.col("_prev_sender").isNotNull() & (F.col("_prev_sender") != F.col("sender_id")))
               .withColumn("_seconds", gap / F.lit(1e6)))
    return replies.groupBy("service_id").agg(
        F.count(F.lit(1)).alias("replies"),
        F.percentile_approx("_seconds", 0.5, PERCENTILE_ACCURACY).alias("median_reply_seconds"),
        F.max("_seconds").alias("max_reply_seconds"))


def review_response_times(t: Tables) -> DataFrame:
    """Per reviewed professional: reviews, replies, reply rate and median reply delay in hours."""
    r = t.reviews.withColumn(
        "_hours", (F.unix_micros(F.col("responded_at").cast("timestamp"))
                   - F.unix_micros(F.col("created_at").cast("timestamp"))) / F.lit(3.6e9))
    answered = F.col("response").isNotNull() & (F.trim(F.col("response")) != F.lit(""))
    return r.groupBy("professional_id").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count(F.when(answered, F.lit(1))).alias("responded"),
        (F.count(F.when(answered, F.lit(1))) / F.count(F.lit(1))).alias("response_rate"),
        F.percentile_approx(F.when(answered, F.col("_hours")), 0.5, PERCENTILE_ACCURACY)
        .alias("median_response_hours"))


def user_retention(t: Tables) -> DataFrame:
    """Users of each month of registration that are still active in each later month.

    Active means a booking, review, favorite or message of one's own; only distinct users and months are shuffled.
    """
    def month(at: str) -> Column:
        return (F.year(at) * 12 + F.month(at)).alias("month")

    cohorts = t.users.where("registered_at is not null").select(
        F.col("id").alias("user_id"), F.trunc(F.col("registered_at").cast("date"), "month").alias("cohort_month"))
    active = reduce(DataFrame.unionByName, [
        t[table].where(F.col(at).isNotNull()).select(F.col(who).alias("user_id"), month(at)) for table, who, at in (
            ("services", "client_id", "created_at"), ("reviews", "user_id", "created_at"),
            ("favorites", "user_id", "added_at"), ("messages", "sender_id", "sent_at"))]).distinct()
    later = active.join(cohorts, "user_id").withColumn("months_since", F.col("month") - month("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count("*").alias("cohort_size"))
    return (later.where("months_since >= 0").groupBy("cohort_month", "months_since")
            .agg(F.count("*").alias("active_users")).join(sizes, "cohort_month")
            .select("cohort_month", "months_since", "cohort_size", "active_users"))


USER_RETENTION_SQL = """
WITH active AS (
    SELECT client_id AS id, created_at AS happened FROM services UNION ALL SELECT user_id, created_at FROM reviews
    UNION ALL SELECT user_id, added_at FROM favorites UNION ALL SELECT sender_id, sent_at FROM messages
), cohorts AS (
    SELECT id, date_trunc('month', registered_at)::DATE AS cohort_month FROM users WHERE registered_at IS NOT NULL
), sizes AS (
    SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY cohort_month
)
SELECT cohort_month, date_diff('month', cohort_month, date_trunc('month', happened)::DATE)::INT AS months_since, cohort_size,
       count(DISTINCT id) AS active_users
FROM active JOIN cohorts USING (id) JOIN sizes USING (cohort_month)
WHERE happened IS NOT NULL AND date_trunc('month', happened) >= cohort_month
GROUP BY ALL
"""

BOOKING_FUNNEL_SQL = """
SELECT CAST(date_trunc('month', s.service_date) AS DATE) AS month, count(*) AS bookings,
       count(*) FILTER (WHERE s.status IN ('aceptado', 'completado')) AS accepted,
       count(*) FILTER (WHERE s.status = 'completado') AS completed,
       count(*) FILTER (WHERE s.status IN ('cancelado', 'rechazado')) AS closed_unfinished,
       count(*) FILTER (WHERE s.rating IS NOT NULL) AS rated,
       count(*) FILTER (WHERE s.id IN (SELECT service_id FROM reviews WHERE service_id IS NOT NULL))
         AS reviewed
FROM services s GROUP BY 1
"""


def address_usage(t: Tables) -> DataFrame:
    """Per saved address: bookings that cite it, how many by its owner, and the latest date.

    Addresses nobody books are candidates for clean-up; bookings by someone
    other than the owner point at shared or mistyped addresses.
    """
    uses = t.services.where(F.col("address_id").isNotNull()).select(
        F.col("address_id").alias("_aid"), F.col("client_id").alias("_client"), "service_date")
    a = t.addresses.select(F.col("id").alias("address_id"), "user_id",
                           F.coalesce("is_primary", F.lit(False)).alias("is_primary"))
    per = uses.join(a.select(F.col("address_id").alias("_aid"), F.col("user_id").alias("_owner")), "_aid")
    stats = per.groupBy("_aid").agg(
        F.count(F.lit(1)).alias("bookings"),
        F.count(F.when(F.col("_client") == F.col("_owner"), F.lit(1))).alias("owner_bookings"),
        F.max("service_date").alias("last_booking_date"))
    zero = F.lit(0).cast("long")
    return (a.join(stats, a.address_id == stats._aid, "left")
            .select("address_id", "user_id", "is_primary",
                    F.coalesce("bookings", zero).alias("bookings"),
                    F.coalesce("owner_bookings", zero).alias("owner_bookings"),
                    "last_booking_date"))


ADDRESS_USAGE_SQL = """
SELECT a.id AS address_id, a.user_id, coalesce(a.is_primary, false) AS is_primary,
       count(s.id) AS bookings, count(s.id) FILTER (WHERE s.client_id = a.user_id) AS owner_bookings,
       max(s.service_date) AS last_booking_date
FROM addresses a LEFT JOIN services s ON s.address_id = a.id
GROUP BY a.id, a.user_id, a.is_primary
"""
