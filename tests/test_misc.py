"""Estimates, catalog seeding, ingest, document export, cascades and the skew-safe ranking."""

import json
import math
import tempfile

import pytest
from pyspark.sql import functions as F
from marketlens.operators import catalog, messages, proximity
from marketlens.sources import documents, ingest
from marketlens.sources.tables import load_tables
from tests.oracle import check_against_sql


@pytest.fixture(params=["sf0.01", "odd"])
def snap(request):
    from tests.conftest import snapshot
    return snapshot(request.param)


def test_chat_senders_are_counted_exactly(spark, snap):
    t = load_tables(spark, snap)
    est = {r.service_id: r.senders for r in messages.approx_distinct_chat_senders(t).collect()}
    exact = {r.service_id: r.senders for r in messages.service_chat_activity(t).collect()}
    assert est == exact


@pytest.mark.parametrize("radius, expected", [(None, 10), (0, 10), ("far", 10), ("", 10), (float("nan"), 10), ("2.5", 2.5),
                                              (-1, -1)])
def test_unreadable_radius_means_the_default(radius, expected):
    assert proximity.effective_radius(radius) == expected


def test_hourly_rate_quantiles_pick_ranked_rates(spark, snap):
    t = load_tables(spark, snap)
    got = {r.trade: r for r in catalog.approx_hourly_rate_quantiles(t).collect()}
    names = {(r.id): r.name for r in t.catalog.where("kind = 'trade'").collect()}
    rates = {r.id: r.hourly_rate for r in t.professionals.collect() if r.hourly_rate is not None}
    by_trade = {}
    for s in t.pro_skills.where("kind = 'trade'").collect():
        if s.catalog_id in names and s.professional_id in rates:
            by_trade.setdefault(names[s.catalog_id], set()).add(s.professional_id)
    assert set(got) == set(by_trade)
    for trade, pros in by_trade.items():
        values = sorted(rates[p] for p in pros)
        n = len(values)
        assert got[trade].professionals == n
        for q, v in ((0.5, got[trade].p50), (0.9, got[trade].p90)):
            target = math.ceil(q * n)
            tol = max(1, 0.01 * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= tol


def test_seed_catalogs_fills_only_empty_kinds_and_is_idempotent(spark, sf001):
    t = load_tables(spark, sf001)
    assert catalog.seed_catalogs(t).count() == t.catalog.count()
    trades_only = t.replace(catalog=t.catalog.where("kind = 'trade'"))
    once = catalog.seed_catalogs(trades_only)
    specs = once.where("kind = 'specialty'").orderBy("id").collect()
    assert [r.id for r in specs] == list(range(1, 21))
    assert specs[0].name == catalog.SEED_SPECIALTIES[0] and all(r.is_active for r in specs)
    twice = catalog.seed_catalogs(trades_only.replace(catalog=once))
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))


def test_ingest_counts_match_sql(spark, snap):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/ingest"
    check_against_sql(ingest.ingest_snapshot(spark, snap, out), ingest.INGEST_SNAPSHOT_SQL, snap)
    clean = ingest.clean_table(spark, out, "requests")
    assert clean.count() == clean.select("seq").distinct().count()


@pytest.mark.parametrize("kind", documents.DOCUMENTS)
def test_documents_round_trip(spark, sf001, kind):
    t = load_tables(spark, sf001)
    key, rows = {"professional": ("professional_id", t.reviews), "author": ("user_id", t.reviews),
                 "client": ("client_id", t.services.where("active = false"))}[kind]
    items = {}
    for d in documents.DOCUMENTS[kind](t, page_size=7).collect():
        body = json.loads(d.document)
        assert len(body["items"]) <= 7
        items.setdefault(body[key], []).append((body["page"], body["count"], body["items"]))
    order = [F.col("id")] if kind == "client" else [F.col("created_at").desc_nulls_last(), F.col("id").desc()]
    expected = {}
    for r in rows.orderBy(key, *order).collect():
        expected.setdefault(r[key], []).append(r.id)
    assert items.keys() == expected.keys()
    for pid, pages in items.items():
        pages.sort(key=lambda page: page[0])
        assert [it["id"] for _, _, page in pages for it in page] == expected[pid]
        assert all(count == len(expected[pid]) for _, count, _ in pages)
