"""Read jobs: each takes a session and a snapshot folder and returns a DataFrame.

These are the entry points a scheduler calls; each one loads the typed
snapshot lazily and hands it to the operator, so Catalyst sees the whole plan
from the Parquet scans up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators import (accounts, addresses, analytics, catalog, directory, messages,
                                  proximity, quality, ratings, requests, reviews, services)
from marketlens.sources.tables import load_tables


def professional_directory(spark: SparkSession, path: str) -> DataFrame:
    return directory.professional_directory(load_tables(spark, path))


def directory_by_trade(spark: SparkSession, path: str, trade: str = "Electricidad") -> DataFrame:
    return directory.directory_by_trade(load_tables(spark, path), trade)


def directory_by_payment(spark: SparkSession, path: str, method: str = "PayPal") -> DataFrame:
    return directory.directory_by_payment(load_tables(spark, path), method)


def professionals_by_user(spark: SparkSession, path: str) -> DataFrame:
    return directory.professionals_by_user(load_tables(spark, path))


def professional_profiles(spark: SparkSession, path: str) -> DataFrame:
    return directory.professional_profiles(load_tables(spark, path))


def nearby_professionals(spark: SparkSession, path: str, radius_km: float = 10.0) -> DataFrame:
    return proximity.nearby_professionals(load_tables(spark, path), radius_km)


def nearby_professionals_by_trade(spark: SparkSession, path: str, trade: str = "Electricidad",
                                  radius_km: float = 10.0) -> DataFrame:
    return proximity.nearby_professionals_by_trade(load_tables(spark, path), trade, radius_km)


def nearby_professional_counts(spark: SparkSession, path: str, radius_km: float = 10.0) -> DataFrame:
    return proximity.nearby_professional_counts(load_tables(spark, path), radius_km)


def user_profiles(spark: SparkSession, path: str) -> DataFrame:
    return accounts.user_profiles(load_tables(spark, path))


def list_clients(spark: SparkSession, path: str) -> DataFrame:
    return accounts.list_clients(load_tables(spark, path))


def list_professional_accounts(spark: SparkSession, path: str) -> DataFrame:
    return accounts.list_professional_accounts(load_tables(spark, path))


def kyc_status(spark: SparkSession, path: str) -> DataFrame:
    return accounts.kyc_status(load_tables(spark, path))


def email_case_collisions(spark: SparkSession, path: str) -> DataFrame:
    return accounts.email_case_collisions(load_tables(spark, path))


def login_eligibility(spark: SparkSession, path: str) -> DataFrame:
    return requests.login_eligibility(load_tables(spark, path))


def signup_eligibility(spark: SparkSession, path: str) -> DataFrame:
    return requests.signup_eligibility(load_tables(spark, path))


def resolve_provider_keys(spark: SparkSession, path: str) -> DataFrame:
    return requests.resolved_provider_requests(load_tables(spark, path))


def validate_uploads(spark: SparkSession, path: str) -> DataFrame:
    return requests.validate_uploads(load_tables(spark, path))


def check_favorites(spark: SparkSession, path: str) -> DataFrame:
    return requests.check_favorites(load_tables(spark, path))


def review_stats(spark: SparkSession, path: str) -> DataFrame:
    return reviews.review_stats(load_tables(spark, path))


def professional_review_pages(spark: SparkSession, path: str, limit: int = 10,
                              offset: int = 0) -> DataFrame:
    return reviews.professional_review_pages(load_tables(spark, path), limit, offset)


def user_review_pages(spark: SparkSession, path: str, limit: int = 10, offset: int = 0) -> DataFrame:
    return reviews.user_review_pages(load_tables(spark, path), limit, offset)


def review_summaries(spark: SparkSession, path: str, k: int = 3) -> DataFrame:
    return reviews.review_summaries(load_tables(spark, path), k)


def rating_consistency_audit(spark: SparkSession, path: str) -> DataFrame:
    return reviews.rating_consistency_audit(load_tables(spark, path))


def duplicate_reviews(spark: SparkSession, path: str) -> DataFrame:
    return reviews.duplicate_reviews(load_tables(spark, path))


def services_by_status(spark: SparkSession, path: str,
                       statuses: tuple[str, ...] = ("pendiente", "completado")) -> DataFrame:
    return services.services_by_status(load_tables(spark, path), statuses)


def client_services(spark: SparkSession, path: str) -> DataFrame:
    return services.client_services(load_tables(spark, path))


def service_details(spark: SparkSession, path: str) -> DataFrame:
    return services.service_details(load_tables(spark, path))


def inactive_services(spark: SparkSession, path: str) -> DataFrame:
    return services.inactive_services(load_tables(spark, path))


def professional_timeline(spark: SparkSession, path: str) -> DataFrame:
    return services.professional_timeline(load_tables(spark, path))


def unparseable_schedules(spark: SparkSession, path: str) -> DataFrame:
    return services.unparseable_schedules(load_tables(spark, path))


def booking_conflicts(spark: SparkSession, path: str) -> DataFrame:
    return services.booking_conflicts(load_tables(spark, path))


def daily_booking_counts(spark: SparkSession, path: str) -> DataFrame:
    return services.daily_booking_counts(load_tables(spark, path))


def professional_scorecard(spark: SparkSession, path: str) -> DataFrame:
    return services.professional_scorecard(load_tables(spark, path))


def client_activity_summary(spark: SparkSession, path: str) -> DataFrame:
    return services.client_activity_summary(load_tables(spark, path))


def message_history(spark: SparkSession, path: str) -> DataFrame:
    return messages.message_history(load_tables(spark, path))


def service_chat_activity(spark: SparkSession, path: str) -> DataFrame:
    return messages.service_chat_activity(load_tables(spark, path))


def approx_distinct_chat_senders(spark: SparkSession, path: str) -> DataFrame:
    return messages.approx_distinct_chat_senders(load_tables(spark, path))


def list_addresses(spark: SparkSession, path: str) -> DataFrame:
    return addresses.list_addresses(load_tables(spark, path))


def multiple_primary_addresses(spark: SparkSession, path: str) -> DataFrame:
    return addresses.multiple_primary_addresses(load_tables(spark, path))


def list_favorites(spark: SparkSession, path: str) -> DataFrame:
    return addresses.list_favorites(load_tables(spark, path))


def list_catalogs(spark: SparkSession, path: str) -> DataFrame:
    return catalog.list_catalogs(load_tables(spark, path))


def approx_hourly_rate_quantiles(spark: SparkSession, path: str) -> DataFrame:
    return catalog.approx_hourly_rate_quantiles(load_tables(spark, path))


def constraint_violations(spark: SparkSession, path: str) -> DataFrame:
    return quality.constraint_violations(load_tables(spark, path))


def orphan_keys(spark: SparkSession, path: str) -> DataFrame:
    return quality.orphan_keys(load_tables(spark, path))


def refresh_ratings_from_reviews(spark: SparkSession, path: str) -> DataFrame:
    return ratings.refresh_from_reviews_job(load_tables(spark, path))


def refresh_ratings_from_services(spark: SparkSession, path: str) -> DataFrame:
    return ratings.refresh_from_services_job(load_tables(spark, path))


def merge_running_ratings(spark: SparkSession, path: str) -> DataFrame:
    return ratings.merge_running_ratings_job(load_tables(spark, path))


def booking_funnel(spark: SparkSession, path: str) -> DataFrame:
    return analytics.booking_funnel(load_tables(spark, path))


def chat_reply_latency(spark: SparkSession, path: str) -> DataFrame:
    return analytics.chat_reply_latency(load_tables(spark, path))


def review_response_times(spark: SparkSession, path: str) -> DataFrame:
    return analytics.review_response_times(load_tables(spark, path))


def address_usage(spark: SparkSession, path: str) -> DataFrame:
    return analytics.address_usage(load_tables(spark, path))


def user_retention(spark: SparkSession, path: str) -> DataFrame:
    return analytics.user_retention(load_tables(spark, path))


def verified_reviews(spark: SparkSession, path: str) -> DataFrame:
    return reviews.verified_reviews(load_tables(spark, path))


def replacement_professionals(spark: SparkSession, path: str) -> DataFrame:
    return proximity.replacement_professionals(load_tables(spark, path))
