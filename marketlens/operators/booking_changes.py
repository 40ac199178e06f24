"""Booking and review changes: create, status, ratings, reviews and replies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.text import is_blank
from marketlens.operators.changes import (Change, Pin, append_rows, earliest_by_seq, first_reason,
                                          guarded_requests, high_water, is_blocked, keep, latest_by_seq,
                                          unguarded_requests)
from marketlens.operators.ratings import (merge_running_ratings, refresh_ratings_from_reviews,
                                          refresh_ratings_from_services)
from marketlens.sources.schemas import REVIEWS, SERVICES, STATUSES
from marketlens.sources.tables import Tables

SERVICE_COLUMNS = SERVICES.fieldNames()
REVIEW_COLUMNS = REVIEWS.fieldNames()


def provider_profiles(t: Tables) -> DataFrame:
    """Profile id per provider user id (``_prov_user`` -> ``_resolved``)."""
    return t.professionals.groupBy(F.col("user_id").alias("_prov_user")).agg(
        F.min("id").alias("_resolved"))


def _service_parties(t: Tables) -> DataFrame:
    """Per service: client, professional, the professional's user, status and active flag."""
    pros = t.professionals.select(F.col("id").alias("_p"), F.col("user_id").alias("_svc_pro_user"))
    s = t.services.select(F.col("id").alias("_sid"), F.col("client_id").alias("_client"),
                          F.col("professional_id").alias("_svc_pro"), F.col("status").alias("_status"),
                          F.col("active").alias("_active"))
    return s.join(pros, s._svc_pro == pros._p, "left").withColumn(
        "_pro_exists", F.col("_p").isNotNull()).drop("_p")


def _rating_out_of_range(c):
    return c.isNull() | (c < 1) | (c > 5)


def create_services(t: Tables, requests: DataFrame | None = None, pin: Pin = keep) -> Change:
    """Book services: provider and the caller's own address must exist; new rows are pending."""
    r = guarded_requests(t, "create_service", requests)
    r = r.join(provider_profiles(t), r.provider_user_id == F.col("_prov_user"), "left")
    owned = t.addresses.select(F.col("id").alias("_aid"), F.col("user_id").alias("_owner")).distinct()
    r = r.join(owned.withColumn("_owned", F.lit(True)),
               (r.address_id == owned._aid) & (r.actor_id == owned._owner), "left")
    reason = first_reason(
        is_blocked(),
        (F.col("provider_user_id").isNull() | F.col("service_date").isNull()
         | is_blank(F.col("service_time")) | F.col("address_id").isNull(), "missing_field"),
        (F.col("_resolved").isNull(), "unknown_provider"),
        (F.col("_owned").isNull(), "address_not_owned"))
    decided = pin(r.withColumn("reason", reason), "create_services")
    booked = decided.where(F.col("reason").isNull()).select(
        "seq", F.col("actor_id").alias("client_id"), F.col("_resolved").alias("professional_id"),
        F.col("ts").alias("created_at"), "service_date", "service_time", "address_id", "notes",
        F.lit("pendiente").alias("status"), F.lit(True).alias("active"),
        F.lit(None).cast("double").alias("total_price"))
    services = append_rows(t.services.select(*SERVICE_COLUMNS), booked, high_water(t, "services"))
    return Change(decided, {"booked": booked, "services": services})


def apply_status_changes(t: Tables, requests: DataFrame | None = None, pin: Pin = keep) -> Change:
    """Status changes by either party; each column takes its last accepted value.

    Validity never depends on the current status (any status may follow any
    other), so every request is checked against the snapshot and the accepted
    ones fold per column: status from the last change, reason from the last
    cancel/reject, price from the last completion, finish time from the last
    closing change; a cancel or reject anywhere leaves the booking inactive.
    """
    # The request's own ``reason`` argument is kept apart from the reject reason.
    r = guarded_requests(t, "status_change", requests).withColumnRenamed("reason", "cancel_text")
    r = r.join(_service_parties(t), r.service_id == F.col("_sid"), "left")
    st = F.col("status")
    closing = st.isin("cancelado", "rechazado")
    reason = first_reason(
        is_blocked(),
        (~st.isin(*STATUSES) | st.isNull(), "unknown_status"),
        (closing & is_blank(F.col("cancel_text")), "missing_reason"),
        ((st == "completado") & F.col("price").isNull(), "missing_price"),
        (F.col("_sid").isNull(), "not_found"),
        (~(F.coalesce(F.col("actor_id") == F.col("_client"), F.lit(False))
           | F.coalesce(F.col("actor_id") == F.col("_svc_pro_user"), F.lit(False))), "not_party"))
    decided = pin(r.withColumn("reason", reason), "apply_status_changes")
    ok = decided.where(F.col("reason").isNull())
    seq = F.col("seq")
    done = F.col("status").isin("cancelado", "rechazado", "completado")
    folded = ok.groupBy(F.col("service_id").alias("_target")).agg(
        F.max_by("status", seq).alias("_status"),
        F.bool_or(closing).alias("_closed"),
        F.max_by("cancel_text", F.when(closing, seq)).alias("_reason"),
        F.max(F.when(closing, seq)).alias("_reason_seq"),
        F.max_by("price", F.when(st == "completado", seq)).alias("_price"),
        F.max(F.when(st == "completado", seq)).alias("_price_seq"),
        F.max_by("ts", F.when(done, seq)).alias("_finished"),
        F.max(F.when(done, seq)).alias("_finished_seq"))
    s = t.services.join(folded, t.services.id == folded._target, "left")
    hit = F.col("_target").isNotNull()
    services = s.withColumns({
        "status": F.when(hit, F.col("_status")).otherwise(F.col("status")),
        "active": F.when(F.coalesce("_closed", F.lit(False)), F.lit(False)).otherwise(F.col("active")),
        "cancel_reason": F.when(F.col("_reason_seq").isNotNull(), F.col("_reason")).otherwise(F.col("cancel_reason")),
        "total_price": F.when(F.col("_price_seq").isNotNull(), F.col("_price")).otherwise(F.col("total_price")),
        "finished_at": F.when(F.col("_finished_seq").isNotNull(), F.col("_finished")).otherwise(F.col("finished_at")),
    }).select(*SERVICE_COLUMNS)
    return Change(decided, {"services": services})


def rate_services(t: Tables, requests: DataFrame | None = None, pin: Pin = keep) -> Change:
    """Clients rate completed bookings (last accepted wins), then service ratings refresh profiles."""
    r = guarded_requests(t, "rate_service", requests)
    r = r.join(_service_parties(t), r.service_id == F.col("_sid"), "left")
    reason = first_reason(
        is_blocked(), (_rating_out_of_range(F.col("rating")), "invalid_rating"),
        (F.col("_sid").isNull(), "not_found"),
        (~F.coalesce(F.col("_status") == "completado", F.lit(False)), "not_completed"),
        (~F.coalesce(F.col("actor_id") == F.col("_client"), F.lit(False)), "not_client"))
    decided = pin(r.withColumn("reason", reason), "rate_services")
    last = latest_by_seq(decided.where(F.col("reason").isNull()), "service_id", ["rating", "comment"]).select(
        F.col("service_id").alias("_target"), F.col("_last.rating").alias("_rating"),
        F.col("_last.comment").alias("_comment"))
    s = t.services.join(last, t.services.id == last._target, "left")
    hit = F.col("_target").isNotNull()
    services = s.withColumns({
        "rating": F.when(hit, F.col("_rating")).otherwise(F.col("rating")),
        "rating_comment": F.when(hit, F.col("_comment")).otherwise(F.col("rating_comment")),
    }).select(*SERVICE_COLUMNS)
    touched = services.join(last.select(F.col("_target").alias("id")), "id", "left_semi").select(
        "professional_id")
    professionals = refresh_ratings_from_services(t.professionals, services, touched)
    return Change(decided, {"services": services, "professionals": professionals})


def close_and_rate_services(t: Tables, requests: DataFrame | None = None, pin: Pin = keep) -> Change:
    """Close completed, active bookings with a rating; the first valid request per booking counts.

    Each accepted professional score is folded into the running mean.
    """
    r = guarded_requests(t, "close_and_rate", requests)
    r = r.join(_service_parties(t), r.service_id == F.col("_sid"), "left")
    open_now = F.coalesce((F.col("_status") == "completado") & F.col("_active"), F.lit(False))
    pre = first_reason(
        is_blocked(),
        (_rating_out_of_range(F.col("service_rating")) | _rating_out_of_range(F.col("professional_rating")),
         "invalid_rating"),
        (F.col("_sid").isNull(), "not_found"),
        (~open_now, "not_active"),
        (~F.coalesce(F.col("actor_id") == F.col("_client"), F.lit(False)), "not_client"),
        (~F.col("_pro_exists"), "missing_professional"))
    r = r.withColumn("_pre", pre)
    first = earliest_by_seq(r.where(F.col("_pre").isNull()), "service_id", []).select(
        F.col("service_id").alias("_w_sid"), F.col("_first.seq").alias("_win"))
    r = r.join(first, r.service_id == first._w_sid, "left")
    # After the first accepted request the booking is inactive for every later one.
    closed_before = F.col("_win").isNotNull() & (F.col("seq") > F.col("_win"))
    passes_shape = F.col("_pre").isNull() | F.col("_pre").isin("not_client", "missing_professional")
    reason = F.when(closed_before & passes_shape, F.lit("not_active")).otherwise(F.col("_pre"))
    decided = pin(r.withColumn("reason", reason), "close_and_rate_services")
    ok = decided.where(F.col("reason").isNull())
    won = ok.select(F.col("service_id").alias("_target"), F.col("service_rating").alias("_rating"),
                    F.col("comment").alias("_comment"), F.col("ts").alias("_ts"))
    s = t.services.join(won, t.services.id == won._target, "left")
    hit = F.col("_target").isNotNull()
    services = s.withColumns({
        "rating": F.when(hit, F.col("_rating")).otherwise(F.col("rating")),
        "rating_comment": F.when(hit, F.col("_comment")).otherwise(F.col("rating_comment")),
        "active": F.when(hit, F.lit(False)).otherwise(F.col("active")),
        "finished_at": F.when(hit, F.col("_ts")).otherwise(F.col("finished_at")),
    }).select(*SERVICE_COLUMNS)
    scores = ok.select(F.col("_svc_pro").alias("professional_id"),
                       F.col("professional_rating").alias("score"))
    professionals = merge_running_ratings(t.professionals, scores)
    return Change(decided, {"services": services, "professionals": professionals})


def create_reviews(t: Tables, requests: DataFrame | None = None, pin: Pin = keep) -> Change:
    """Add reviews (one per author and professional), then refresh the reviewed profiles."""
    r = guarded_requests(t, "create_review", requests)
    r = r.join(provider_profiles(t), r.provider_user_id == F.col("_prov_user"), "left")
    stored = t.reviews.select(F.col("user_id").alias("_ru"), F.col("professional_id").alias("_rp"),
                              F.lit(True).alias("_dup")).distinct()
    r = r.join(stored, (r.actor_id == stored._ru) & (F.col("_resolved") == stored._rp), "left")
    parties = _service_parties(t)
    involved = (r.select("seq", "actor_id", "service_id")
                .join(parties, F.col("service_id") == F.col("_sid"))
                .where(F.coalesce(F.col("actor_id") == F.col("_client"), F.lit(False))
                       | F.coalesce(F.col("actor_id") == F.col("_svc_pro_user"), F.lit(False)))
                .select("seq").distinct().withColumn("_involved", F.lit(True)))
    r = r.join(involved, "seq", "left")
    bad_service = F.col("service_id").isNotNull() & F.col("_involved").isNull()
    pre = first_reason(
        is_blocked(),
        (F.col("provider_user_id").isNull() | F.col("rating").isNull(), "missing_field"),
        (_rating_out_of_range(F.col("rating")), "invalid_rating"),
        (F.col("_resolved").isNull(), "unknown_provider"),
        (F.coalesce("_dup", F.lit(False)), "duplicate_review"),
        (bad_service, "service_mismatch"))
    r = r.withColumn("_pre", pre)
    first = earliest_by_seq(r.where(F.col("_pre").isNull()), ["actor_id", "_resolved"], []).select(
        F.col("actor_id").alias("_wa"), F.col("_resolved").alias("_wp"), F.col("_first.seq").alias("_win"))
    r = r.join(first, (r.actor_id == first._wa) & (F.col("_resolved") == first._wp), "left")
    # A later request for an already reviewed pair is a duplicate, whatever its service.
    later = F.col("_win").isNotNull() & (F.col("seq") > F.col("_win"))
    reason = F.when(later & (F.col("_pre").isNull() | (F.col("_pre") == "service_mismatch")),
                    F.lit("duplicate_review")).otherwise(F.col("_pre"))
    decided = pin(r.withColumn("reason", reason), "create_reviews")
    added = decided.where(F.col("reason").isNull()).select(
        "seq", F.col("_resolved").alias("professional_id"), F.col("actor_id").alias("user_id"),
        "service_id", "rating", "comment", F.col("ts").alias("created_at"))
    reviews = append_rows(t.reviews.select(*REVIEW_COLUMNS), added, high_water(t, "reviews"))
    professionals = refresh_ratings_from_reviews(t.professionals, reviews, added.select("professional_id"))
    return Change(decided, {"added": added, "reviews": reviews, "professionals": professionals})


def respond_to_reviews(t: Tables, requests: DataFrame | None = None, pin: Pin = keep) -> Change:
    """Professionals' replies to reviews about them; the last accepted reply wins."""
    r = unguarded_requests(t, "respond_review", requests)
    owners = (t.reviews.select(F.col("id").alias("_rid"), F.col("professional_id").alias("_rp"))
              .join(t.professionals.select(F.col("id").alias("_rp"), F.col("user_id").alias("_owner")),
                    "_rp", "left"))
    r = r.join(owners, r.review_id == owners._rid, "left")
    reason = first_reason(
        (is_blank(F.trim(F.col("response"))), "empty_response"),
        (F.col("_rid").isNull(), "not_found"),
        (~F.coalesce(F.col("actor_id") == F.col("_owner"), F.lit(False)), "not_owner"))
    decided = pin(r.withColumn("reason", reason), "respond_to_reviews")
    last = latest_by_seq(decided.where(F.col("reason").isNull()), "review_id", ["response", "ts"]).select(
        F.col("review_id").alias("_target"), F.col("_last.response").alias("_resp"),
        F.col("_last.ts").alias("_ts"))
    rv = t.reviews.join(last, t.reviews.id == last._target, "left")
    hit = F.col("_target").isNotNull()
    reviews = rv.withColumns({
        "response": F.when(hit, F.col("_resp")).otherwise(F.col("response")),
        "responded_at": F.when(hit, F.col("_ts")).otherwise(F.col("responded_at")),
    }).select(*REVIEW_COLUMNS)
    return Change(decided, {"reviews": reviews})
