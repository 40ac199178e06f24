"""Chat reads: per-booking history and volume.

The help-desk booking collects a large share of all messages, so the history
position uses the skew-safe ranking and the volume uses aggregations that
combine partially on the map side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.ranking import position_within
from marketlens.sources.tables import Tables


def enrich_with_sender(messages: DataFrame, users: DataFrame) -> DataFrame:
    """Messages from known senders with the sender's name and photo (inner join)."""
    u = users.select(F.col("id").alias("_sender"), F.col("name").alias("sender_name"),
                     F.col("photo").alias("sender_photo"))
    return messages.join(u, messages.sender_id == u._sender).drop("_sender")


def message_history(t: Tables) -> DataFrame:
    """Each booking's messages from known senders, oldest first (NULL times first)."""
    known = t.messages.join(t.users.select(F.col("id").alias("sender_id")), "sender_id", "left_semi")
    ranked = position_within(known.select("service_id", "id", "sent_at"), ["service_id"],
                             [F.col("sent_at").asc_nulls_first(), F.col("id").asc()])
    # Texts join the positions by id, so that they are neither sorted nor checkpointed.
    return enrich_with_sender(t.messages.join(ranked.select("id", "position"), "id"), t.users).select("service_id", F.col("id").alias("message_id"), "position", "sender_id",
                         "sender_name", "sender_photo", "receiver_id", "body", "sent_at", "is_read")


def service_chat_activity(t: Tables) -> DataFrame:
    """Per booking: message count, distinct senders, first and last message time."""
    return t.messages.groupBy("service_id").agg(
        F.count(F.lit(1)).alias("messages"), F.count_distinct("sender_id").alias("senders"),
        F.min("sent_at").alias("first_sent_at"), F.max("sent_at").alias("last_sent_at"))


def approx_distinct_chat_senders(t: Tables) -> DataFrame:
    """Per booking: distinct senders as a double.

    Counted exactly: most chats have two senders, for which a sketch costs more
    than the senders themselves and can be wrong by half.
    """
    return t.messages.groupBy("service_id").agg(
        F.count_distinct("sender_id").cast("double").alias("senders"))


MESSAGE_HISTORY_SQL = """
SELECT m.service_id, m.id AS message_id,
       CAST(row_number() OVER (PARTITION BY m.service_id ORDER BY m.sent_at ASC NULLS FIRST, m.id)
            AS INTEGER) AS position,
       m.sender_id, u.name AS sender_name, u.photo AS sender_photo, m.receiver_id, m.body,
       m.sent_at, m.is_read
FROM messages m JOIN users u ON u.id = m.sender_id
"""

SERVICE_CHAT_ACTIVITY_SQL = """
SELECT service_id, count(*) AS messages, count(DISTINCT sender_id) AS senders,
       min(sent_at) AS first_sent_at, max(sent_at) AS last_sent_at
FROM messages GROUP BY service_id
"""
