"""The three writers of a professional's stored rating.

The marketplace keeps ``rating_avg`` and ``rating_count`` on the profile and three
code paths overwrite them: a mean over reviews, a mean over rated services,
and a running mean fed by close-and-rate scores. They are kept as separate
operators; whichever runs last wins, as in the marketplace application.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.operators.requests import requests_of
from marketlens.sources.tables import Tables

RATING_COLUMNS = ["id", "user_id", "rating_avg", "rating_count", "is_verified", "hourly_rate"]


def _overwrite(professionals: DataFrame, touched: DataFrame, stats: DataFrame) -> DataFrame:
    """Set rating_avg/count of ``touched`` ids (column ``_tid``) from ``stats`` (``_sid``, ``_avg``, ``_n``)."""
    j = (professionals.join(touched, professionals.id == touched._tid, "left")
         .join(stats, professionals.id == stats._sid, "left"))
    hit = F.col("_tid").isNotNull()
    return j.withColumns({
        "rating_avg": F.when(hit, F.col("_avg")).otherwise(F.col("rating_avg")),
        "rating_count": F.when(hit, F.coalesce(F.col("_n"), F.lit(0).cast("long")))
                         .otherwise(F.col("rating_count")),
    }).drop("_tid", "_sid", "_avg", "_n")


def refresh_ratings_from_reviews(professionals: DataFrame, reviews: DataFrame,
                                 touched_ids: DataFrame) -> DataFrame:
    """Overwrite touched professionals' rating with the mean and count of their reviews."""
    touched = touched_ids.select(F.col("professional_id").alias("_tid")).distinct()
    stats = (reviews.join(touched, reviews.professional_id == touched._tid, "left_semi")
             .groupBy(F.col("professional_id").alias("_sid"))
             .agg(F.avg("rating").alias("_avg"), F.count(F.lit(1)).alias("_n")))
    return _overwrite(professionals, touched, stats)


def refresh_ratings_from_services(professionals: DataFrame, services: DataFrame,
                                  touched_ids: DataFrame) -> DataFrame:
    """Overwrite touched professionals' rating with the mean and count of rated services."""
    touched = touched_ids.select(F.col("professional_id").alias("_tid")).distinct()
    stats = (services.where(F.col("rating").isNotNull())
             .join(touched, services.professional_id == touched._tid, "left_semi")
             .groupBy(F.col("professional_id").alias("_sid"))
             .agg(F.avg("rating").alias("_avg"), F.count(F.lit(1)).alias("_n")))
    return _overwrite(professionals, touched, stats)


def merge_running_ratings(professionals: DataFrame, scores: DataFrame) -> DataFrame:
    """Fold scores (``professional_id``, ``score``) into the stored running mean and count.

    For stored mean a over n and k new scores summing to s the result is
    (a*n + s) / (n + k) over n + k, which equals folding them one at a time.
    """
    agg = (scores.where(F.col("score").isNotNull())
           .groupBy(F.col("professional_id").alias("_sid"))
           .agg(F.sum("score").alias("_s"), F.count(F.lit(1)).alias("_k")))
    j = professionals.join(agg, professionals.id == agg._sid, "left")
    a = F.coalesce(F.col("rating_avg"), F.lit(0.0))
    n = F.coalesce(F.col("rating_count"), F.lit(0).cast("long"))
    hit = F.col("_sid").isNotNull()
    return j.withColumns({
        "rating_avg": F.when(hit, (a * n + F.col("_s")) / (n + F.col("_k"))).otherwise(F.col("rating_avg")),
        "rating_count": F.when(hit, n + F.col("_k")).otherwise(F.col("rating_count")),
    }).drop("_sid", "_s", "_k")


def review_touched(t: Tables) -> DataFrame:
    """Professionals named (by their user id) in create_review requests."""
    r = t.requests.where(F.col("kind") == "create_review").select("provider_user_id").distinct()
    return t.professionals.join(r, t.professionals.user_id == r.provider_user_id, "left_semi").select(
        F.col("id").alias("professional_id"))


def service_touched(t: Tables) -> DataFrame:
    """Professionals of existing services named in rate_service requests."""
    r = t.requests.where(F.col("kind") == "rate_service").select(F.col("service_id").alias("_s")).distinct()
    return t.services.join(r, t.services.id == r._s, "left_semi").select("professional_id")


def refresh_from_reviews_job(t: Tables) -> DataFrame:
    return refresh_ratings_from_reviews(t.professionals, t.reviews, review_touched(t)).select(*RATING_COLUMNS)


def refresh_from_services_job(t: Tables) -> DataFrame:
    return refresh_ratings_from_services(t.professionals, t.services, service_touched(t)).select(*RATING_COLUMNS)


def accepted_scores(t: Tables) -> DataFrame:
    """Score requests (once per seq) for existing professionals with a score."""
    s = requests_of(t, "score").where(F.col("score").isNotNull()).select("seq", "professional_id", "score")
    return s.join(t.professionals.select(F.col("id").alias("professional_id")).distinct(),
                  "professional_id", "left_semi")


def merge_running_ratings_job(t: Tables) -> DataFrame:
    return merge_running_ratings(t.professionals, accepted_scores(t)).select(*RATING_COLUMNS)


_TOUCH_REVIEWS = "(SELECT id FROM professionals WHERE user_id IN (SELECT provider_user_id FROM requests WHERE kind = 'create_review'))"
_TOUCH_SERVICES = "(SELECT professional_id FROM services WHERE id IN (SELECT service_id FROM requests WHERE kind = 'rate_service'))"

REFRESH_RATINGS_FROM_REVIEWS_SQL = f"""
SELECT p.id, p.user_id,
  CASE WHEN p.id IN {_TOUCH_REVIEWS} THEN (SELECT avg(rating) FROM reviews r WHERE r.professional_id = p.id)
       ELSE p.rating_avg END AS rating_avg,
  CASE WHEN p.id IN {_TOUCH_REVIEWS} THEN (SELECT count(*) FROM reviews r WHERE r.professional_id = p.id)
       ELSE p.rating_count END AS rating_count,
  p.is_verified, p.hourly_rate
FROM professionals p
"""

REFRESH_RATINGS_FROM_SERVICES_SQL = f"""
SELECT p.id, p.user_id,
  CASE WHEN p.id IN {_TOUCH_SERVICES} THEN (SELECT avg(rating) FROM services s
       WHERE s.professional_id = p.id AND s.rating IS NOT NULL) ELSE p.rating_avg END AS rating_avg,
  CASE WHEN p.id IN {_TOUCH_SERVICES} THEN (SELECT count(rating) FROM services s
       WHERE s.professional_id = p.id) ELSE p.rating_count END AS rating_count,
  p.is_verified, p.hourly_rate
FROM professionals p
"""

MERGE_RUNNING_RATINGS_SQL = """
WITH s AS (
  SELECT professional_id, sum(score) AS s, count(*) AS k
  FROM (SELECT DISTINCT ON (seq) * FROM requests WHERE kind = 'score' ORDER BY seq)
  WHERE score IS NOT NULL AND professional_id IN (SELECT id FROM professionals)
  GROUP BY professional_id)
SELECT p.id, p.user_id,
  CASE WHEN s.k IS NULL THEN p.rating_avg
       ELSE (coalesce(p.rating_avg, 0) * coalesce(p.rating_count, 0) + s.s)
            / (coalesce(p.rating_count, 0) + s.k) END AS rating_avg,
  CASE WHEN s.k IS NULL THEN p.rating_count ELSE coalesce(p.rating_count, 0) + s.k END AS rating_count,
  p.is_verified, p.hourly_rate
FROM professionals p LEFT JOIN s ON s.professional_id = p.id
"""

