"""Streaming jobs run to completion over what a source folder holds now.

Each runner starts the stream with an ``availableNow`` trigger over the
table's export, waits for it, and returns the published result read back.
Run the same functions with ``available_now=False`` to keep them running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.session import run_folder
from marketlens.sources.tables import load_tables
from marketlens.streaming import jobs


def table_source(path: str, name: str) -> str:
    """File-stream source for one exported table (a file or a folder of part files)."""
    return f"{path.rstrip('/')}/{name}.parquet*"


def stream_messages(spark: SparkSession, path: str) -> DataFrame:
    folder = run_folder(spark, "stream_messages")
    t = load_tables(spark, path)
    q = jobs.start_message_stream(spark, table_source(path, "messages"), t.users, f"{folder}/out",
                                  f"{folder}/checkpoint")
    q.awaitTermination()
    return jobs.enriched_messages(spark, f"{folder}/out")


def stream_live_locations(spark: SparkSession, path: str) -> DataFrame:
    folder = run_folder(spark, "stream_live_locations")
    q = jobs.start_position_stream(spark, table_source(path, "requests"), f"{folder}/out",
                                   f"{folder}/checkpoint")
    q.awaitTermination()
    return jobs.latest_positions(spark, f"{folder}/out")


def stream_ratings(spark: SparkSession, path: str) -> DataFrame:
    folder = run_folder(spark, "stream_ratings")
    t = load_tables(spark, path)
    q = jobs.start_rating_stream(spark, table_source(path, "requests"), t.professionals,
                                 f"{folder}/out", f"{folder}/checkpoint")
    q.awaitTermination()
    return jobs.current_ratings(spark, f"{folder}/out")
