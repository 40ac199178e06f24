"""Marketplace health reports against brute-force Python over the same rows."""

import math

import pytest

from marketlens.operators import analytics
from marketlens.sources.tables import load_tables
from tests.oracle import check_against_sql


@pytest.fixture(params=["sf0.01", "odd"])
def snap(request):
    from tests.conftest import snapshot
    return snapshot(request.param)


def rank_ok(values, got, q=0.5):
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(values) if abs(v - got) < 1e-6]
    return bool(ranks) and min(abs(r - target) for r in ranks) <= max(1, 0.01 * n)


def test_booking_funnel_matches_sql(spark, snap):
    check_against_sql(analytics.booking_funnel(load_tables(spark, snap)), analytics.BOOKING_FUNNEL_SQL, snap)


def test_chat_reply_latency_brute_force(spark, snap):
    t = load_tables(spark, snap)
    got = {r.service_id: r for r in analytics.chat_reply_latency(t).collect()}
    threads = {}
    for m in t.messages.where("sent_at IS NOT NULL").collect():
        threads.setdefault(m.service_id, []).append(m)
    expected = {}
    for sid, ms in threads.items():
        ms.sort(key=lambda m: (m.sent_at, m.id))
        gaps = [(b.sent_at - a.sent_at).total_seconds() for a, b in zip(ms, ms[1:]) if a.sender_id != b.sender_id]
        if gaps:
            expected[sid] = gaps
    assert got.keys() == expected.keys()
    for sid, gaps in expected.items():
        assert got[sid].replies == len(gaps)
        assert abs(got[sid].max_reply_seconds - max(gaps)) < 1e-6
        assert rank_ok(gaps, got[sid].median_reply_seconds)


def test_review_response_times_brute_force(spark, snap):
    t = load_tables(spark, snap)
    got = {r.professional_id: r for r in analytics.review_response_times(t).collect()}
    by_pro = {}
    for r in t.reviews.collect():
        by_pro.setdefault(r.professional_id, []).append(r)
    assert got.keys() == by_pro.keys()
    for pid, rs in by_pro.items():
        answered = [r for r in rs if r.response is not None and r.response.strip(" ") != ""]
        assert got[pid].reviews == len(rs) and got[pid].responded == len(answered)
        hours = [(r.responded_at - r.created_at).total_seconds() / 3600 for r in answered
                 if r.responded_at is not None and r.created_at is not None]
        if hours:
            assert rank_ok(hours, got[pid].median_response_hours)
        else:
            assert got[pid].median_response_hours is None


def test_address_usage_matches_sql(spark, snap):
    check_against_sql(analytics.address_usage(load_tables(spark, snap)), analytics.ADDRESS_USAGE_SQL, snap)
