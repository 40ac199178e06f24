"""Change jobs against one-request-at-a-time models, on sf0.01 and on the odd-rows snapshot."""

import pytest

from marketlens.operators import ( booking_changes,
                                  )
from marketlens.sources.tables import load_tables
from tests import sequential as seq
from tests.oracle import assert_same_rows

USER_COLS = ["id", "name", "phone", "email", "birth_date", "photo", "registered_at", "last_login_at",
             "is_active", "is_professional", "professional_id", "is_verified", "email_verified",
             "is_blocked"]
ADDR_COLS = ["id", "user_id", "title", "address", "lat", "lon", "country", "is_primary", "created_at"]
SERVICE_COLS = ["id", "client_id", "professional_id", "created_at", "service_date", "service_time",
                "address_id", "notes", "status", "active", "cancel_reason", "total_price", "rating",
                "rating_comment", "finished_at"]
REVIEW_COLS = ["id", "professional_id", "user_id", "service_id", "rating", "comment", "response",
               "created_at", "responded_at"]


def as_rows(dicts, cols):
    return [tuple(d[c] for c in cols) for d in dicts]


def spark_rows(df, cols):
    return [tuple(r) for r in df.select(*cols).collect()]


@pytest.fixture(params=["sf0.01", "odd"])
def snap(request):
    from tests.conftest import snapshot
    return snapshot(request.param)


def run(spark, snap, op):
    return op(load_tables(spark, snap))


def test_create_services(spark, snap):
    out = run(spark, snap, booking_changes.create_services).outputs["booked"]
    cols = out.columns
    assert_same_rows(spark_rows(out, cols), as_rows(seq.create_services(snap), cols))


@pytest.mark.parametrize("name", ["apply_status_changes", "rate_services"])
def test_service_changes(spark, snap, name):
    out = run(spark, snap, getattr(booking_changes, name)).outputs["services"]
    assert_same_rows(spark_rows(out, SERVICE_COLS), as_rows(getattr(seq, name)(snap), SERVICE_COLS))


def test_close_and_rate_services(spark, snap):
    change = run(spark, snap, booking_changes.close_and_rate_services)
    services, scores = seq.close_and_rate_services(snap)
    assert_same_rows(spark_rows(change.outputs["services"], SERVICE_COLS), as_rows(services, SERVICE_COLS))
    pros = {p["id"]: p for p in seq.load(snap, "professionals")}
    for pid, score in scores:
        p = pros[pid]
        a, n = p["rating_avg"] or 0.0, p["rating_count"] or 0
        p["rating_avg"], p["rating_count"] = (a * n + score) / (n + 1), n + 1
    cols = ["id", "rating_avg", "rating_count"]
    assert_same_rows(spark_rows(change.outputs["professionals"], cols), as_rows(pros.values(), cols))


def test_create_reviews(spark, snap):
    out = run(spark, snap, booking_changes.create_reviews).outputs["added"]
    cols = out.columns
    assert_same_rows(spark_rows(out, cols), as_rows(seq.create_reviews(snap), cols))


def test_respond_to_reviews(spark, snap):
    out = run(spark, snap, booking_changes.respond_to_reviews).outputs["reviews"]
    assert_same_rows(spark_rows(out, REVIEW_COLS), as_rows(seq.respond_to_reviews(snap), REVIEW_COLS))


def test_accepted_plus_rejected_is_input(spark, snap):
    t = load_tables(spark, snap)
    change = booking_changes.apply_status_changes(t)
    total = change.decided.count()
    assert change.accepted.count() + change.rejects.count() == total
    assert total == t.requests.where("kind = 'status_change'").select("seq").distinct().count()
