"""Review reads: statistics, paged lists, summaries and integrity audits.

Paged lists are the per-key ``ORDER BY ... LIMIT`` queries of the marketplace application run for
every key at once. The rank filter ``position <= offset + limit`` lets Catalyst
insert a partial per-group limit before the shuffle (``WindowGroupLimit``), so a
professional with millions of reviews ships only ``limit`` rows per map task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.ranking import position_within, running_within
from marketlens.sources.tables import Tables


def newest_first() -> list[Column]:
    return [F.col("created_at").desc_nulls_last(), F.col("id").desc()]


def review_totals(t: Tables, key: str) -> DataFrame:
    """Count and unrounded mean rating of all reviews per ``key`` (partial aggregation)."""
    return t.reviews.groupBy(key).agg(F.count(F.lit(1)).alias("total"),
                                      F.avg("rating").alias("average"))


def review_stats(t: Tables) -> DataFrame:
    """Per professionals row: mean rating and count of its reviews, 0 and 0 with none."""
    totals = review_totals(t, "professional_id")
    pros = t.professionals.select(F.col("id").alias("professional_id"))
    return pros.join(totals, "professional_id", "left").select(
        "professional_id",
        F.coalesce("average", F.lit(0.0)).alias("rating_avg"),
        F.coalesce("total", F.lit(0).cast("long")).alias("rating_count"))


def _page(ranked: DataFrame, limit: int, offset: int) -> DataFrame:
    cond = F.col("position") > F.lit(offset)
    if limit >= 0:
        cond = cond & (F.col("position") <= F.lit(offset + limit))
    return ranked.where(cond)


def _rank(df: DataFrame, key: str, limit: int, offset: int) -> DataFrame:
    if limit >= 0:
        w = Window.partitionBy(key).orderBy(*newest_first())
        return df.withColumn("position", F.row_number().over(w))
    return position_within(df, [key], newest_first())


def professional_review_pages(t: Tables, limit: int = 10, offset: int = 0) -> DataFrame:
    """A page of each professional's reviews, newest first, with reviewer and service date.

    ``total`` and ``average`` cover all the professional's reviews; the rank
    counts only reviews whose author exists. A negative limit means no limit.
    """
    totals = review_totals(t, "professional_id")
    authors = t.users.select(F.col("id").alias("user_id"), F.col("name").alias("user_name"),
                             F.col("photo").alias("user_photo"))
    r = t.reviews.join(authors, "user_id")
    page = _page(_rank(r, "professional_id", limit, offset), limit, offset)
    svc = t.services.select(F.col("id").alias("service_id"), "service_date")
    out = page.join(svc, "service_id", "left").join(totals, "professional_id", "left")
    return out.select("professional_id", F.col("id").alias("review_id"),
                      F.col("position").cast("int").alias("position"), "rating", "comment",
                      "response", "created_at", "responded_at", "user_id", "user_name",
                      "user_photo", "service_id", "service_date", "total", "average")


def user_review_pages(t: Tables, limit: int = 10, offset: int = 0) -> DataFrame:
    """A page of each author's reviews, newest first, with professional name and service date."""
    totals = review_totals(t, "user_id").select("user_id", "total")
    pros = t.professionals.select(F.col("id").alias("professional_id"),
                                  F.col("user_id").alias("_pro_user"))
    r = t.reviews.join(pros, "professional_id")
    page = _page(_rank(r, "user_id", limit, offset), limit, offset)
    names = t.users.select(F.col("id").alias("_pro_user"), F.col("name").alias("professional_name"))
    svc = t.services.select(F.col("id").alias("service_id"), "service_date")
    out = (page.join(names, "_pro_user", "left").join(svc, "service_id", "left")
           .join(totals, "user_id", "left"))
    return out.select("user_id", F.col("id").alias("review_id"),
                      F.col("position").cast("int").alias("position"), "rating", "comment",
                      "response", "created_at", "professional_id", "professional_name",
                      "service_id", "service_date", "total")


def review_summaries(t: Tables, k: int = 3) -> DataFrame:
    """Per professional: total, average and the ids of the ``k`` latest reviews by known authors."""
    stats = review_stats(t)
    authors = t.users.select(F.col("id").alias("user_id"))
    r = t.reviews.join(authors, "user_id", "left_semi")
    w = Window.partitionBy("professional_id").orderBy(*newest_first())
    top = (r.withColumn("rn", F.row_number().over(w)).where(F.col("rn") <= k)
           .groupBy("professional_id")
           .agg(F.array_sort(F.collect_list(F.struct("rn", "id"))).alias("_l")))
    return stats.join(top, "professional_id", "left").select(
        "professional_id", F.col("rating_count").alias("total"), F.col("rating_avg").alias("average"),
        F.coalesce(F.transform("_l", lambda s: s["id"]), F.array().cast("array<bigint>")).alias("latest"))


def rating_consistency_audit(t: Tables) -> DataFrame:
    """Professionals whose stored rating or count disagrees with their reviews."""
    stats = review_stats(t).select("professional_id", F.col("rating_avg").alias("review_avg"),
                                   F.col("rating_count").alias("review_count"))
    p = t.professionals.select(F.col("id").alias("professional_id"),
                               F.col("rating_avg").alias("stored_avg"),
                               F.col("rating_count").alias("stored_count"))
    j = p.join(stats, "professional_id")
    sa = F.coalesce("stored_avg", F.lit(0.0))
    sc = F.coalesce("stored_count", F.lit(0).cast("long"))
    return j.where((sc != F.col("review_count")) | (F.abs(sa - F.col("review_avg")) > F.lit(1e-9))).select(
        "professional_id", "stored_avg", "stored_count", "review_avg", "review_count")


def duplicate_reviews(t: Tables) -> DataFrame:
    """Author-professional pairs reviewed more than once, with all their review ids."""
    return (t.reviews.groupBy("user_id", "professional_id")
            .agg(F.count(F.lit(1)).alias("reviews"), F.array_sort(F.collect_list("id")).alias("review_ids"))
            .where(F.col("reviews") >= 2))


def verified_reviews(t: Tables) -> DataFrame:
    """Every review with the latest completed booking that its author had with the professional beforehand.

    Bookings and reviews of a pair of people are laid out in time, so that each review finds the last
    booking before it without meeting all others.
    """
    pair = ["user_id", "professional_id"]
    done = t.services.where("status = 'completado' and finished_at is not null").select(
        F.col("client_id").alias("user_id"), "professional_id", F.col("finished_at").alias("at"), F.lit(0).alias("step"), "id")
    written = t.reviews.where("created_at is not null").select(*pair, F.col("created_at").alias("at"), F.lit(1).alias("step"), "id")
    known = done.join(written.select(*pair), pair, "left_semi").unionByName(written)
    backed = running_within(known, pair, [F.col("at").asc(), F.col("step").asc(), F.col("id").asc()],
                            lasts_before={"backing_service_id": F.when(F.col("step") == 0, F.col("id"))})
    backed = backed.where("step = 1").select("id", "backing_service_id")
    return t.reviews.select("id", *pair, "rating").join(backed, "id", "left").select(
        F.col("id").alias("review_id"), "professional_id", "user_id", "rating",
        F.col("backing_service_id").isNotNull().alias("verified"), "backing_service_id")


VERIFIED_REVIEWS_SQL = """
SELECT r.id AS review_id, r.professional_id, r.user_id, r.rating, count(s.id) > 0 AS verified,
       arg_max(s.id, (s.finished_at, s.id)) AS backing_service_id
FROM reviews r LEFT JOIN services s ON s.client_id = r.user_id AND s.professional_id = r.professional_id
     AND s.status = 'completado' AND s.finished_at <= r.created_at
GROUP BY r.id, r.professional_id, r.user_id, r.rating
"""

REVIEW_STATS_SQL = """
SELECT p.id AS professional_id, coalesce(avg(r.rating), 0) AS rating_avg,
       count(r.id) AS rating_count
FROM professionals p LEFT JOIN reviews r ON r.professional_id = p.id
GROUP BY p.id
"""

PROFESSIONAL_REVIEW_PAGES_SQL = """
WITH totals AS (SELECT professional_id, count(*) AS total, avg(rating) AS average
                FROM reviews GROUP BY professional_id),
ranked AS (
  SELECT r.*, u.name AS user_name, u.photo AS user_photo,
         row_number() OVER (PARTITION BY r.professional_id
                            ORDER BY r.created_at DESC NULLS LAST, r.id DESC) AS position
  FROM reviews r JOIN users u ON u.id = r.user_id)
SELECT r.professional_id, r.id AS review_id, CAST(r.position AS INTEGER) AS position, r.rating,
       r.comment, r.response, r.created_at, r.responded_at, r.user_id, r.user_name, r.user_photo,
       r.service_id, s.service_date, t.total, t.average
FROM ranked r LEFT JOIN services s ON s.id = r.service_id
JOIN totals t ON t.professional_id = r.professional_id
WHERE r.position <= 10
"""

USER_REVIEW_PAGES_SQL = """
WITH totals AS (SELECT user_id, count(*) AS total FROM reviews GROUP BY user_id),
ranked AS (
  SELECT r.*, p.user_id AS pro_user,
         row_number() OVER (PARTITION BY r.user_id
                            ORDER BY r.created_at DESC NULLS LAST, r.id DESC) AS position
  FROM reviews r JOIN professionals p ON p.id = r.professional_id)
SELECT r.user_id, r.id AS review_id, CAST(r.position AS INTEGER) AS position, r.rating, r.comment,
       r.response, r.created_at, r.professional_id, u.name AS professional_name, r.service_id,
       s.service_date, t.total
FROM ranked r LEFT JOIN users u ON u.id = r.pro_user
LEFT JOIN services s ON s.id = r.service_id
JOIN totals t ON t.user_id = r.user_id
WHERE r.position <= 10
"""

REVIEW_SUMMARIES_SQL = """
WITH stats AS (""" + REVIEW_STATS_SQL + """),
ranked AS (
  SELECT r.professional_id, r.id,
         row_number() OVER (PARTITION BY r.professional_id
                            ORDER BY r.created_at DESC NULLS LAST, r.id DESC) AS rn
  FROM reviews r WHERE r.user_id IN (SELECT id FROM users)),
top AS (SELECT professional_id, list(id ORDER BY rn) AS latest FROM ranked WHERE rn <= 3
        GROUP BY professional_id)
SELECT s.professional_id, s.rating_count AS total, s.rating_avg AS average,
       coalesce(top.latest, []::BIGINT[]) AS latest
FROM stats s LEFT JOIN top ON top.professional_id = s.professional_id
"""

RATING_CONSISTENCY_AUDIT_SQL = """
WITH stats AS (""" + REVIEW_STATS_SQL + """)
SELECT p.id AS professional_id, p.rating_avg AS stored_avg, p.rating_count AS stored_count,
       s.rating_avg AS review_avg, s.rating_count AS review_count
FROM professionals p JOIN stats s ON s.professional_id = p.id
WHERE coalesce(p.rating_count, 0) <> s.rating_count
   OR abs(coalesce(p.rating_avg, 0) - s.rating_avg) > 1e-9
"""

DUPLICATE_REVIEWS_SQL = """
SELECT user_id, professional_id, count(*) AS reviews, list_sort(list(id)) AS review_ids
FROM reviews GROUP BY user_id, professional_id HAVING count(*) >= 2
"""
