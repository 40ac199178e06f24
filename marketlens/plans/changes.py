"""Change jobs: apply one kind of request to a snapshot and publish the result.

Each job decides every request once, writes the decided set to its run folder
(under the shared checkpoint folder), derives the changed tables and the
rejects from that written set, writes them next to it, and returns the main
output read back from storage. A lost executor therefore re-reads written
files instead of recomputing the decision, and the returned DataFrame does not
carry the whole lineage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators import (account_changes, address_changes, booking_changes, catalog,
                                  professional_changes, requests)
from marketlens.operators.changes import Change
from marketlens.session import materialize, run_folder
from marketlens.sources.snapshots import (NUMBERED_TABLES, SNAPSHOT_TABLES, highest_ids, highest_of, open_snapshot,
                                          publish)
from marketlens.sources.tables import Tables, load_tables


def publish_change(spark: SparkSession, t: Tables, op: Callable[..., Change],
                   folder: str) -> dict[str, DataFrame]:
    """Run ``op`` on ``t``, write ``decided``, ``rejects`` and every output, and publish the next snapshot in ``folder``.

    Returns the outputs (and ``rejects``) read back from storage.
    """
    change = op(t, pin=lambda df, name: materialize(df, f"{folder}/decided"))
    change.rejects.write.parquet(f"{folder}/rejects")
    written = {"rejects": spark.read.parquet(f"{folder}/rejects")}
    for name, df in change.outputs.items():
        df.write.parquet(f"{folder}/{name}")
        written[name] = spark.read.parquet(f"{folder}/{name}")
    tables = {name: (f"{folder}/{name}", "parquet") for name in change.outputs if name in SNAPSHOT_TABLES}
    following, numbered = t.stored(**tables), [name for name in tables if name in NUMBERED_TABLES]
    marks = highest_ids(t)
    publish(following, folder, highest_of(marks, highest_ids(following, *numbered)) if numbered else marks)
    return written


def run_change(spark: SparkSession, path: str, job: str,
               op: Callable[..., Change], output: str,
               columns: list[str] | None = None, out_dir: str | None = None) -> DataFrame:
    """Run ``op`` over the snapshot at ``path`` and publish its outputs.

    Writes under ``out_dir`` (a fresh folder under the checkpoint root by
    default) and returns the ``output`` table read back.
    """
    folder = out_dir or run_folder(spark, job)
    result = publish_change(spark, open_snapshot(spark, path), op, folder)[output]
    return result.select(*columns) if columns else result


def register_users(spark: SparkSession, path: str) -> DataFrame:
    return run_change(spark, path, "register_users", account_changes.register_users, "users")


def activate_users(spark: SparkSession, path: str) -> DataFrame:
    return run_change(spark, path, "activate_users", account_changes.activate_users, "users")


def patch_profiles(spark: SparkSession, path: str) -> DataFrame:
    return run_change(spark, path, "patch_profiles", account_changes.patch_profiles, "users")


def change_emails(spark: SparkSession, path: str) -> DataFrame:
    return run_change(spark, path, "change_emails", account_changes.change_emails, "users")


def set_blocked(spark: SparkSession, path: str) -> DataFrame:
    return run_change(spark, path, "set_blocked", account_changes.set_blocked, "users")


def verify_professionals(spark: SparkSession, path: str) -> DataFrame:
    return run_change(spark, path, "verify_professionals", professional_changes.verify_professionals,
                      "professionals", professional_changes.VERIFY_COLUMNS)


def onboard_professionals(spark: SparkSession, path: str) -> DataFrame:
    return run_change(spark, path, "onboard_professionals", professional_changes.onboard_professionals,
                      "professionals")


def add_addresses(spark: SparkSession, path: str) -> DataFrame:
    return run_change(spark, path, "add_addresses", address_changes.add_addresses, "addresses")


def update_addresses(spark: SparkSession, path: str) -> DataFrame:
    return run_change(spark, path, "update_addresses", address_changes.update_addresses, "addresses")


def set_primary_addresses(spark: SparkSession, path: str) -> DataFrame:
    return run_change(spark, path, "set_primary_addresses", address_changes.set_primary_addresses,
                      "addresses")


def delete_addresses(spark: SparkSession, path: str) -> DataFrame:
    return run_change(spark, path, "delete_addresses", address_changes.delete_addresses, "addresses")


def upsert_live_locations(spark: SparkSession, path: str) -> DataFrame:
    return run_change(spark, path, "upsert_live_locations", address_changes.upsert_live_locations,
                      "live_locations")


def upsert_pro_locations(spark: SparkSession, path: str) -> DataFrame:
    return run_change(spark, path, "upsert_pro_locations", address_changes.upsert_pro_locations,
                      "pro_locations")


def add_favorites(spark: SparkSession, path: str) -> DataFrame:
    return run_change(spark, path, "add_favorites", address_changes.add_favorites, "added")


def remove_favorites(spark: SparkSession, path: str) -> DataFrame:
    return run_change(spark, path, "remove_favorites", address_changes.remove_favorites, "favorites")


def create_services(spark: SparkSession, path: str) -> DataFrame:
    return run_change(spark, path, "create_services", booking_changes.create_services, "booked")


def apply_status_changes(spark: SparkSession, path: str) -> DataFrame:
    return run_change(spark, path, "apply_status_changes", booking_changes.apply_status_changes,
                      "services")


def rate_services(spark: SparkSession, path: str) -> DataFrame:
    return run_change(spark, path, "rate_services", booking_changes.rate_services, "services")


def close_and_rate_services(spark: SparkSession, path: str) -> DataFrame:
    return run_change(spark, path, "close_and_rate_services", booking_changes.close_and_rate_services,
                      "services")


def create_reviews(spark: SparkSession, path: str) -> DataFrame:
    return run_change(spark, path, "create_reviews", booking_changes.create_reviews, "added")


def respond_to_reviews(spark: SparkSession, path: str) -> DataFrame:
    return run_change(spark, path, "respond_to_reviews", booking_changes.respond_to_reviews, "reviews")


def drop_blocked(spark: SparkSession, path: str) -> DataFrame:
    """Split the de-duplicated request log into kept requests and those of blocked callers.

    Writes ``kept`` and ``dropped`` (with reason ``blocked``) and returns the kept requests.
    """
    folder = run_folder(spark, "drop_blocked")
    t = load_tables(spark, path)
    log = requests.distinct_requests(t.requests)
    requests.blocked_requests(log, t.users).select("seq", "kind", "actor_id", "reason").write.parquet(
        f"{folder}/dropped")
    requests.drop_blocked(log, t.users).write.parquet(f"{folder}/kept")
    return spark.read.parquet(f"{folder}/kept").select("seq", "actor_id", "kind")


def seed_catalogs(spark: SparkSession, path: str) -> DataFrame:
    """Seed empty catalog kinds and write the seeded catalog; returns it read back."""
    folder = run_folder(spark, "seed_catalogs")
    catalog.seed_catalogs(load_tables(spark, path)).write.parquet(f"{folder}/catalog")
    return spark.read.parquet(f"{folder}/catalog")


def clean_request_log(spark: SparkSession, path: str) -> DataFrame:
    """Write the de-duplicated request log with its validity flag, and quarantine invalid seqs.

    Writes ``log`` (every distinct request, all arguments, plus ``valid``) and
    ``quarantine`` (seq and kind of invalid requests); returns the flags read back.
    """
    folder = run_folder(spark, "clean_request_log")
    t = load_tables(spark, path)
    log = requests.distinct_requests(t.requests).withColumn(
        "valid", F.coalesce(requests.request_validity(F.col("kind"), F.col("actor_id"), F.col),
                            F.lit(False)))
    log.write.parquet(f"{folder}/log")
    written = spark.read.parquet(f"{folder}/log")
    written.where(~F.col("valid")).select("seq", "kind").write.parquet(f"{folder}/quarantine")
    return written.select("seq", "ts", "actor_id", "kind", "valid")
