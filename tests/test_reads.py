"""Each read job against reference SQL over the sf0.01 snapshot and the odd-rows snapshot."""

import pytest

from marketlens.operators import (accounts, addresses, analytics, catalog, messages, proximity, quality,
                                  ratings, requests, reviews, services)
from marketlens.plans import changes, reads
from tests.oracle import check_against_sql

CASES = [
    (reads.user_profiles, accounts.USER_PROFILES_SQL),
    (reads.list_clients, accounts.LIST_CLIENTS_SQL),
    (reads.list_professional_accounts, accounts.LIST_PROFESSIONAL_ACCOUNTS_SQL),
    (reads.kyc_status, accounts.KYC_STATUS_SQL),
    (reads.email_case_collisions, accounts.EMAIL_CASE_COLLISIONS_SQL),
    (reads.login_eligibility, requests.LOGIN_ELIGIBILITY_SQL),
    (reads.signup_eligibility, requests.SIGNUP_ELIGIBILITY_SQL),
    (reads.resolve_provider_keys, requests.RESOLVE_PROVIDER_KEYS_SQL),
    (reads.validate_uploads, requests.VALIDATE_UPLOADS_SQL),
    (reads.check_favorites, requests.CHECK_FAVORITES_SQL),
    (changes.clean_request_log, requests.CLEAN_REQUEST_LOG_SQL),
    (reads.review_stats, reviews.REVIEW_STATS_SQL),
    (reads.professional_review_pages, reviews.PROFESSIONAL_REVIEW_PAGES_SQL),
    (reads.user_review_pages, reviews.USER_REVIEW_PAGES_SQL),
    (reads.review_summaries, reviews.REVIEW_SUMMARIES_SQL),
    (reads.rating_consistency_audit, reviews.RATING_CONSISTENCY_AUDIT_SQL),
    (reads.duplicate_reviews, reviews.DUPLICATE_REVIEWS_SQL),
    (reads.services_by_status, services.SERVICES_BY_STATUS_SQL),
    (reads.client_services, services.CLIENT_SERVICES_SQL),
    (reads.inactive_services, services.INACTIVE_SERVICES_SQL),
    (reads.professional_timeline, services.PROFESSIONAL_TIMELINE_SQL),
    (reads.service_details, services.SERVICE_DETAILS_SQL),
    (reads.booking_conflicts, services.BOOKING_CONFLICTS_SQL),
    (reads.unparseable_schedules, services.UNPARSEABLE_SCHEDULES_SQL),
    (reads.daily_booking_counts, services.DAILY_BOOKING_COUNTS_SQL),
    (reads.professional_scorecard, services.PROFESSIONAL_SCORECARD_SQL),
    (reads.client_activity_summary, services.CLIENT_ACTIVITY_SUMMARY_SQL),
    (reads.message_history, messages.MESSAGE_HISTORY_SQL),
    (reads.service_chat_activity, messages.SERVICE_CHAT_ACTIVITY_SQL),
    (reads.list_addresses, addresses.LIST_ADDRESSES_SQL),
    (reads.multiple_primary_addresses, addresses.MULTIPLE_PRIMARY_ADDRESSES_SQL),
    (reads.list_favorites, addresses.LIST_FAVORITES_SQL),
    (reads.list_catalogs, catalog.LIST_CATALOGS_SQL),
    (reads.constraint_violations, quality.CONSTRAINT_VIOLATIONS_SQL),
    (reads.orphan_keys, quality.ORPHAN_KEYS_SQL),
    (reads.nearby_professionals, proximity.NEARBY_PROFESSIONALS_SQL),
    (reads.nearby_professionals_by_trade, proximity.NEARBY_PROFESSIONALS_BY_TRADE_SQL),
    (reads.nearby_professional_counts, proximity.NEARBY_PROFESSIONAL_COUNTS_SQL),
    (reads.refresh_ratings_from_reviews, ratings.REFRESH_RATINGS_FROM_REVIEWS_SQL),
    (reads.refresh_ratings_from_services, ratings.REFRESH_RATINGS_FROM_SERVICES_SQL),
    (reads.merge_running_ratings, ratings.MERGE_RUNNING_RATINGS_SQL),
    (reads.user_retention, analytics.USER_RETENTION_SQL),
    (reads.verified_reviews, reviews.VERIFIED_REVIEWS_SQL),
    (reads.replacement_professionals, proximity.REPLACEMENT_PROFESSIONALS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_read_matches_sql(spark, sf001, job, sql):
    check_against_sql(job(spark, sf001), sql, sf001)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_read_matches_sql_on_odd_rows(spark, odd, job, sql):
    check_against_sql(job(spark, odd), sql, odd)
