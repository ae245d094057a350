"""Domain events: derivation from conversations and stored logs, and queue reads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callscope.functions.json_text import parse_json_text
from callscope.functions.ids import uuid_from_hash

EVENT_COLUMNS = ["event_type", "record_key", "conversation_id", "log_id", "session_id", "provider",
                 "model", "latency_ms", "status", "created_at"]
TOPIC_PREFIX = "llm.events."


def null(type_name: str):
    return F.lit(None).cast(type_name)


def conversation_events(conversations: DataFrame) -> DataFrame:
    """One 'conversation.created' event per conversation."""
    return conversations.select(
        F.lit("conversation.created").alias("event_type"), null("bigint").alias("record_key"),
        F.col("id").alias("conversation_id"), null("string").alias("log_id"), "session_id",
        null("string").alias("provider"), null("string").alias("model"),
        null("int").alias("latency_ms"), null("string").alias("status"), "created_at")


def inference_events(logs: DataFrame) -> DataFrame:
    """One inference event per stored log (which still carries ``session_id``).

    Success gives 'inference.completed'; every other status (cancelled and
    timeout too) gives 'inference.error'.  The log id is always filled.
    """
    return logs.select(
        F.when(F.col("status") == "success", F.lit("inference.completed"))
         .otherwise(F.lit("inference.error")).alias("event_type"),
        "record_key", null("string").alias("conversation_id"), F.col("id").alias("log_id"),
        "session_id", "provider", "model", "latency_ms", "status", "created_at")


def derive_events(conversations: DataFrame, logs: DataFrame) -> DataFrame:
    """Events of conversation creation and of stored calls."""
    return conversation_events(conversations).unionByName(inference_events(logs))


def event_ids(events: DataFrame) -> DataFrame:
    """Add a stable ``event_id``: conversation events by conversation, log events by log."""
    return events.withColumn("event_id", uuid_from_hash(
        F.col("event_type"), F.coalesce(F.col("log_id"), F.col("conversation_id"))))


def events_table(events: DataFrame) -> DataFrame:
    """The events table shape: id, type, JSON payload, processed flag, time."""
    payload = F.when(
        F.col("event_type") == "conversation.created",
        F.to_json(F.struct("conversation_id", "session_id"), {"ignoreNullFields": "false"})
    ).otherwise(F.to_json(F.struct("log_id", "provider", "model", "latency_ms", "status", "session_id"),
                          {"ignoreNullFields": "false"}))
    return event_ids(events).select(F.col("event_id").alias("id"), "event_type",
                                    payload.alias("payload"), F.lit(False).alias("processed"),
                                    "created_at")


def read_envelopes(envelopes: DataFrame) -> DataFrame:
    """Add ``readable`` and ``event_type`` ('unknown' when missing or null) from the value's JSON."""
    parsed = parse_json_text(F.col("value"))
    readable = parsed.isNotNull() & F.col("value").isNotNull()
    etype = F.try_variant_get(parsed, "$.event_type", "string")
    return (envelopes.withColumn("readable", readable)
                     .withColumn("event_type",
                                 F.when(readable, F.coalesce(etype, F.lit("unknown")))))


def queued_events(envelopes: DataFrame) -> DataFrame:
    """Each distinct queued event with its type and the time it was first queued."""
    return (read_envelopes(envelopes).groupBy("event_id")
            .agg(F.first("event_type", ignorenulls=True).alias("event_type"),
                 F.min("enqueued_at").alias("first_enqueued_at")))


def pending_events(envelopes: DataFrame, acks: DataFrame) -> DataFrame:
    """Distinct queued events with no acknowledgement, oldest first."""
    acked = acks.select("event_id").distinct()
    return (queued_events(envelopes).join(acked, "event_id", "left_anti")
            .orderBy("first_enqueued_at", "event_id")
            .select("event_id", "event_type", "first_enqueued_at"))


def retention_start(times: DataFrame, keep: int) -> int | None:
    """The second (since 1970) from which on the ``keep`` newest of all ``enqueued_at`` lie; None if all do.

    Entries are counted per day, then per minute of the day and per second of the minute in which
    the limit is reached, so nothing is sorted and only counts reach the driver.
    """
    start = None
    for unit in ("day", "minute", "second"):
        span = F.unix_seconds(F.date_trunc(unit, "enqueued_at")).alias("start")
        for start, count in times.groupBy(span).count().orderBy(F.desc("start")).collect():
            if count >= keep:
                break
            keep -= count
        else:
            return None
        times = times.where(span == start)
    return start


def retain_recent_events(envelopes: DataFrame, keep: int = 10_000) -> DataFrame:
    """The ``keep`` newest queue entries, as a bounded queue keeps them.

    Older entries are left out before the sort, which so gets little more than ``keep`` rows.
    """
    start = retention_start(envelopes.select("enqueued_at"), keep)
    recent = envelopes if start is None else envelopes.where(F.col("enqueued_at") >= F.timestamp_seconds(F.lit(start)))
    return (recent.orderBy(F.col("enqueued_at").desc(), F.col("event_id").desc())
                  .limit(keep).select("event_id", "topic", "value", "enqueued_at"))


# Independent SQL (DuckDB): queued events with no acknowledgement, oldest first.
PENDING_EVENTS_SQL = """
WITH env AS (
  SELECT event_id, enqueued_at, try(json(value)) AS j FROM event_envelopes),
firsts AS (
  SELECT event_id,
    any_value(CASE WHEN j IS NOT NULL THEN coalesce(j ->> 'event_type', 'unknown') END) AS event_type,
    min(enqueued_at) AS first_enqueued_at
  FROM env GROUP BY event_id)
SELECT * FROM firsts WHERE event_id NOT IN (SELECT event_id FROM event_acks)
ORDER BY first_enqueued_at, event_id
"""

# Independent SQL (DuckDB): the newest 10,000 queue entries.
RETAIN_RECENT_EVENTS_SQL = """
SELECT event_id, topic, value, enqueued_at FROM event_envelopes
ORDER BY enqueued_at DESC, event_id DESC LIMIT 10000
"""
