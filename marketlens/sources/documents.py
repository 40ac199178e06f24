"""Nested JSON documents per key, shaped like the API's list responses.

A list response (a professional's reviews, a client's closed bookings, an author's
reviews) becomes one JSON document per key with the key's item count and its
ordered items. Items are numbered with the skew-safe ranking and split into
pages of at most ``page_size`` items, so even the busiest key never gathers an
unbounded list into one task or one row; a reader concatenates a key's pages
in page order.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.ranking import position_within
from marketlens.operators.services import inactive_services
from marketlens.sources.tables import Tables


def paged_documents(items: DataFrame, key: str, newest: str | None = None, page_size: int = 1000) -> DataFrame:
    """One row per (key, page): ``count`` (all items of the key) and ``document`` (JSON text).

    Items have a unique ``id``. They are ordered by the time in ``newest``, the latest first and then
    the highest id, or by id. Only these columns are ranked; the others join by id.
    """
    order = [F.col(newest).desc_nulls_last(), F.col("id").desc()] if newest else [F.col("id").asc()]
    keyed = items.select(key, "id", *[newest] * bool(newest)).where(F.col(key).isNotNull())
    ranked = position_within(keyed, [key], order).select(
        "id", "position", ((F.col("position") - 1) / page_size).cast("long").alias("page"))
    columns = [c for c in items.columns if c != key]
    pages = (items.join(ranked, "id").groupBy(key, "page")
             .agg(F.array_sort(F.collect_list(F.struct("position", *columns))).alias("items")))
    docs = pages.join(keyed.groupBy(key).agg(F.count(F.lit(1)).alias("count")), key)
    return docs.select(key, "page", "count", F.to_json(F.struct(key, "page", "count", "items")).alias("document"))


def professional_reviews(t: Tables, page_size: int = 1000) -> DataFrame:
    """Each professional's reviews, newest first, with the reviewer's name."""
    authors = t.users.select(F.col("id").alias("user_id"), F.col("name").alias("user_name"))
    items = t.reviews.select("id", "professional_id", "rating", "comment", "response", "created_at", "user_id")
    return paged_documents(items.join(authors, "user_id", "left"), "professional_id", "created_at", page_size)


def author_reviews(t: Tables, page_size: int = 1000) -> DataFrame:
    """Each author's reviews, newest first, with the professional's name and the service date."""
    names = t.users.select(F.col("id").alias("_user"), F.col("name").alias("professional_name"))
    owners = t.professionals.select(F.col("id").alias("professional_id"), F.col("user_id").alias("_user"))
    dates = t.services.select(F.col("id").alias("service_id"), "service_date")
    items = (t.reviews.select("id", "professional_id", "user_id", "service_id", "rating", "comment", "response", "created_at")
             .join(owners.join(names, "_user").drop("_user"), "professional_id", "left").join(dates, "service_id", "left"))
    return paged_documents(items, "user_id", "created_at", page_size)


def client_closed_services(t: Tables, page_size: int = 1000) -> DataFrame:
    """Each client's bookings that are no longer active, with rating and address."""
    return paged_documents(inactive_services(t).withColumnRenamed("service_id", "id"), "client_id", None, page_size)


DOCUMENTS = {"professional": professional_reviews, "author": author_reviews, "client": client_closed_services}


def export_documents(t: Tables, out: str, page_size: int = 1000) -> DataFrame:
    """Write the documents of every kind as JSON lines and return them with their ``kind`` and ``key``.

    The pages are written once as Parquet (``out/pages``); the JSON text (``out/json``, a folder
    for each kind) is derived from that written copy.
    """
    reduce(DataFrame.unionByName, [
        make(t, page_size).select(F.lit(kind).alias("kind"), F.col(key).alias("key"), "page", "count", "document")
        for (kind, make), key in zip(DOCUMENTS.items(), ("professional_id", "user_id", "client_id"))
    ]).write.parquet(f"{out}/pages")
    pages = t.spark.read.parquet(f"{out}/pages")
    pages.select("kind", "document").write.partitionBy("kind").text(f"{out}/json")
    return pages
