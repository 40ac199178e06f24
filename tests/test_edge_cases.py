"""Hand-written edge cases from the marketplace's rules, on tiny made-up tables.

All names, emails and ids below are invented for the tests.
"""

import datetime as dt
import time

import pytest
from pyspark.sql import functions as F

from marketlens.functions.geo import distance_km
from marketlens.operators import ( booking_changes, directory,
                                  proximity, requests, reviews)
from marketlens.sources import schemas as S
from marketlens.sources.tables import Tables

T0 = dt.datetime(2024, 1, 1, 12, 0, 0)


def frame(spark, schema, rows):
    names = schema.fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)


def bundle(spark, **tables):
    frames = {name: frame(spark, getattr(S, name.upper()), rows) for name, rows in tables.items()}
    for name, schema in S.TABLES.items():
        frames.setdefault(name, spark.createDataFrame([], schema))
    return Tables(spark, None, frames=frames)


def req(seq, kind, actor=None, **kw):
    return {"seq": seq, "ts": T0 + dt.timedelta(seconds=seq), "actor_id": actor, "kind": kind, **kw}


def user(i, **kw):
    return {"id": i, "name": f"u{i}", "phone": "1", "email": f"u{i}@example.test", "is_active": True,
            "is_professional": False, "is_blocked": False, **kw}


def test_id_spaces_resolve_provider_to_profile(spark):
    # Professional 1 belongs to user 2, professional 2 to user 1.
    t = bundle(spark, users=[user(1), user(2), user(3)],
               professionals=[{"id": 1, "user_id": 2, "rating_avg": 0.0, "rating_count": 0},
                              {"id": 2, "user_id": 1, "rating_avg": 0.0, "rating_count": 0}],
               requests=[req(1, "create_review", 3, provider_user_id=2, rating=4.0)])
    change = booking_changes.create_reviews(t)
    rated = {r.id: (r.rating_avg, r.rating_count) for r in change.outputs["professionals"].collect()}
    assert rated == {1: (4.0, 1), 2: (0.0, 0)}


def test_fan_out_and_bare_professional(spark):
    t = bundle(spark, users=[user(10, is_professional=True, professional_id=1),
                             user(11, is_professional=True, professional_id=2)],
               professionals=[{"id": 1, "user_id": 10}, {"id": 2, "user_id": 11}],
               catalog=[{"id": 1, "kind": "trade", "name": "Pintor"}, {"id": 2, "kind": "trade", "name": "Plomero"},
                        {"id": 1, "kind": "specialty", "name": "A"}, {"id": 2, "kind": "specialty", "name": "B"}],
               pro_skills=[{"id": i, "professional_id": 1, "kind": k, "catalog_id": c}
                           for i, (k, c) in enumerate([("trade", 1), ("trade", 2), ("specialty", 1),
                                                       ("specialty", 2)])],
               pro_payment_methods=[{"id": 1, "professional_id": 1, "method": "paypal"},
                                    {"id": 2, "professional_id": 1, "method": "paypal"},
                                    {"id": 3, "professional_id": 1, "method": "efectivo"}])
    rows = {r.professional_id: r for r in directory.professional_directory(t).collect()}
    assert len(rows) == 2
    assert rows[1].trades == ["Pintor", "Plomero"] and rows[1].specialties == ["A", "B"]
    assert rows[1].payment_methods == ["efectivo", "paypal"]
    assert rows[2].trades == [] and rows[2].lat is None
    narrowed = directory.directory_by_trade(t, "Pintor").collect()
    assert [r.trades for r in narrowed] == [["Pintor"]]
    assert directory.directory_by_trade(t, "pintor").count() == 0
    stats = {r.professional_id: (r.rating_avg, r.rating_count) for r in reviews.review_stats(t).collect()}
    assert stats[2] == (0.0, 0)


@pytest.mark.parametrize("target,expected", [
    ((10.5, -66.9), 0.0), ((10.55, -66.9), 5.560), ((10.5, -66.81), 9.840), ((10.59, -66.9), None)])
def test_radius_is_inclusive_and_exact(spark, target, expected):
    t = bundle(spark, users=[user(1), user(2, is_professional=True, professional_id=7)],
               professionals=[{"id": 7, "user_id": 2}],
               live_locations=[{"id": 1, "user_id": 1, "lat": 10.5, "lon": -66.9},
                               {"id": 2, "user_id": 2, "lat": target[0], "lon": target[1]}])
    rows = [r for r in proximity.nearby_professionals(t).collect() if r.origin_location_id == 1]
    if expected is None:
        assert rows == []
    else:
        assert len(rows) == 1 and abs(rows[0].distance_km - expected) < 0.001


@pytest.mark.parametrize("a,b,km", [((10.0, 179.99), (10.0, -179.99), 2.190), ((89.99, 10.0), (89.99, -170.0), 2.224)])
def test_date_line_and_pole(spark, a, b, km):
    t = bundle(spark, users=[user(1), user(2, is_professional=True, professional_id=7)],
               professionals=[{"id": 7, "user_id": 2}],
               live_locations=[{"id": 1, "user_id": 1, "lat": a[0], "lon": a[1]},
                               {"id": 2, "user_id": 2, "lat": b[0], "lon": b[1]}])
    rows = [r for r in proximity.nearby_professionals(t).collect() if r.origin_location_id == 1]
    assert len(rows) == 1 and abs(rows[0].distance_km - km) < 0.001


def test_one_dense_place_is_split_over_tasks(spark, monkeypatch):
    monkeypatch.setattr(proximity, "SLICE_ROWS", 50)
    # Made-up positions: 400 searchers and 300 offers within a few km, two of each far away.
    place = "10.5D + (id % 37) * 0.003D"
    origins = spark.range(402).selectExpr("id as origin", f"if(id < 400, {place}, 40D) as o_lat", "-66.9D as o_lon")
    offers = spark.range(302).selectExpr("id as offer", f"if(id < 300, {place}, 40D) as lat", "-66.9D as lon")
    pairs = proximity.pairs_within(origins, offers, 5.0)
    plain = origins.crossJoin(offers).where(distance_km(*map(F.col, ("o_lat", "o_lon", "lat", "lon"))) <= 5.0)
    found = [tuple(r) for r in pairs.select("origin", "offer").collect()]
    assert len(found) > 40_000 and sorted(found) == sorted(tuple(r) for r in plain.select("origin", "offer").collect())
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        shares = [r["count"] for r in proximity.pairs_within(origins, offers, 5.0).groupBy(
            F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert len(shares) >= 6 and max(shares) < len(found) / 2


def _service(**kw):
    base = {"id": 1, "client_id": 1, "professional_id": 7, "service_date": dt.date(2024, 2, 1),
            "service_time": "10:00", "status": "pendiente", "active": True}
    return {**base, **kw}


def test_reopened_service_keeps_reason_and_stays_inactive(spark):
    t = bundle(spark, users=[user(1), user(2)], professionals=[{"id": 7, "user_id": 2}],
               services=[_service()],
               requests=[req(1, "status_change", 1, service_id=1, status="cancelado", reason="lluvia"),
                         req(2, "status_change", 2, service_id=1, status="aceptado")])
    s = booking_changes.apply_status_changes(t).outputs["services"].collect()[0]
    assert (s.status, s.active, s.cancel_reason) == ("aceptado", False, "lluvia")
    assert s.finished_at == T0 + dt.timedelta(seconds=1)


def test_price_null_rejected_then_zero_accepted(spark):
    t = bundle(spark, users=[user(1), user(2)], professionals=[{"id": 7, "user_id": 2}],
               services=[_service()],
               requests=[req(1, "status_change", 2, service_id=1, status="completado"),
                         req(2, "status_change", 2, service_id=1, status="completado", price=0.0)])
    change = booking_changes.apply_status_changes(t)
    reasons = {r.seq: r.reason for r in change.decided.collect()}
    assert reasons == {1: "missing_price", 2: None}
    s = change.outputs["services"].collect()[0]
    assert (s.status, s.total_price, s.active) == ("completado", 0.0, True)


def test_running_mean_and_single_close(spark):
    t = bundle(spark, users=[user(1), user(2)],
               professionals=[{"id": 7, "user_id": 2, "rating_avg": 4.0, "rating_count": 2}],
               services=[_service(status="completado")],
               requests=[req(1, "close_and_rate", 1, service_id=1, service_rating=5.0, professional_rating=5.0),
                         req(2, "close_and_rate", 1, service_id=1, service_rating=1.0, professional_rating=1.0)])
    change = booking_changes.close_and_rate_services(t)
    reasons = {r.seq: r.reason for r in change.decided.collect()}
    assert reasons == {1: None, 2: "not_active"}
    p = change.outputs["professionals"].collect()[0]
    assert p.rating_count == 3 and abs(p.rating_avg - 13 / 3) < 1e-12


def test_duplicate_review_keeps_only_first_valid(spark):
    t = bundle(spark, users=[user(1), user(2)], professionals=[{"id": 7, "user_id": 2}],
               requests=[req(1, "create_review", 1, provider_user_id=2, rating=6.0),
                         req(2, "create_review", 1, provider_user_id=2, rating=4.0),
                         req(3, "create_review", 1, provider_user_id=2, rating=5.0)])
    added = booking_changes.create_reviews(t).outputs["added"].collect()
    assert [(r.seq, r.rating) for r in added] == [(2, 4.0)]


def test_review_page_ties_break_by_id(spark):
    rows = [{"id": i, "professional_id": 7, "user_id": 1 if i < 4 else 99, "rating": 5.0,
             "created_at": T0} for i in range(1, 5)]
    t = bundle(spark, users=[user(1)], professionals=[{"id": 7, "user_id": 2}], reviews=rows)
    s = reviews.review_summaries(t).collect()[0]
    assert s.latest == [3, 2, 1] and s.total == 4


def test_upload_rules(spark):
    t = bundle(spark, requests=[
        req(1, "upload", path="a.svg", upload_kind="kyc", mime_type="image/svg+xml", size_bytes=1024),
        req(2, "upload", path="a.svg", upload_kind="profile", mime_type="image/svg+xml", size_bytes=1024),
        req(3, "upload", path="b.png", upload_kind="profile", mime_type="image/png", size_bytes=6 * 1024 * 1024),
        req(4, "upload", path="c.png", upload_kind="kyc", mime_type="image/png", size_bytes=None)])
    got = {r.seq: r.accepted for r in requests.validate_uploads(t).collect()}
    assert got == {1: True, 2: False, 3: False, 4: False}


def test_unknown_user_passes_block_filter(spark):
    t = bundle(spark, users=[user(1, is_blocked=True)],
               requests=[req(1, "add_favorite", 1, professional_id=7), req(2, "add_favorite", 42, professional_id=7)])
    kept = [r.seq for r in requests.drop_blocked(t.requests, t.users).collect()]
    assert kept == [2]
