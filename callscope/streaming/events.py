"""Event publishing and consumption as streams.

Publishing wraps each derived event in a JSON envelope and writes it below
its topic folder; reading every topic folder together is the shared queue.
Consumption reads envelopes, skips unreadable ones, logs every readable
delivery and acknowledges each event exactly once: a streaming
de-duplication on the event id keeps one acknowledgement per event, however
often it is redelivered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from callscope.functions.ids import uuid_from_hash
from callscope.operators.conversations import create_conversations
from callscope.operators.events import (
    EVENT_COLUMNS, TOPIC_PREFIX, conversation_events, event_ids, inference_events, read_envelopes,
)
from callscope.operators.ingest import ingest_call_logs
from callscope.streaming.common import read_batches, run
from callscope.streaming.ingest import ParentIds, current_ids

ENVELOPE_SCHEMA = (
    "event_id string, event_type string, payload struct<conversation_id:string, log_id:string, "
    "session_id:string, provider:string, model:string, latency_ms:int, status:string>, "
    "timestamp timestamp"
)
PUBLISHED_COLUMNS = ["topic", "event_type", "event_id", "conversation_id", "log_id", "session_id",
                     "provider", "model", "latency_ms", "status", "timestamp"]
ENVELOPE_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def envelopes(events: DataFrame) -> DataFrame:
    """Topic and JSON envelope of each event with its ``event_id``; NULL payload fields are left out.

    Conversation events carry {conversation_id, session_id}; inference events
    {log_id, provider, model, latency_ms, status, session_id}.
    """
    payload = F.struct("conversation_id", "log_id", "session_id", "provider", "model",
                       "latency_ms", "status")
    value = F.to_json(F.struct("event_id", "event_type", payload.alias("payload"),
                               F.col("created_at").alias("timestamp")),
                      {"timestampFormat": ENVELOPE_TIME_FORMAT})
    return events.select(
        F.concat(F.lit(TOPIC_PREFIX), F.col("event_type")).alias("topic"), value.alias("value"))


def publish_sink(out: str):
    """Write each micro-batch's envelopes as JSON text, one folder per topic."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        (envelopes(batch).withColumn("batch_id", F.lit(batch_id))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("topic", "batch_id").text(f"{out}/queue"))
    return sink


def call_event_ids(events: DataFrame, batch_id: int) -> DataFrame:
    """Add an ``event_id`` of its own to each event of a micro-batch of calls.

    Exact copies of a delivery share their log id, so they are numbered; a replayed batch has the
    same copies and gives the same ids.
    """
    copy = F.row_number().over(Window.partitionBy("log_id").orderBy(*EVENT_COLUMNS))
    return (events.withColumn("copy", copy)
            .withColumn("event_id", uuid_from_hash(F.col("event_type"), F.col("log_id"), F.lit(batch_id), F.col("copy"))))


def stream_publish_events(creates: DataFrame, calls: DataFrame, prices: DataFrame, parent_ids: ParentIds, out: str,
                          trigger: dict | None = None):
    """Start publishing the events of created conversations and of stored calls to ``out/queue/topic=<topic>``.

    Both inputs are streams of received rows.  They have queries of their own, which write
    different topics; calls are checked against the conversations known at their micro-batch.
    """
    publish = publish_sink(out)

    def publish_calls(batch: DataFrame, batch_id: int) -> None:
        logs = ingest_call_logs(batch, prices, current_ids(parent_ids), spread_input=False).logs
        publish(call_event_ids(inference_events(logs), batch_id), batch_id)

    conversations, _ = create_conversations(creates)
    checkpoints = f"{out}/_checkpoints"
    return (run(event_ids(conversation_events(conversations)), "publish_conversations", checkpoints, publish, trigger),
            run(calls, "publish_calls", checkpoints, publish_calls, trigger))


def read_queue(spark: SparkSession, out: str) -> DataFrame:
    """Every published envelope of every topic: the shared queue."""
    raw = read_batches(spark, f"{out}/queue", fmt="text")
    if raw is None:
        return spark.createDataFrame([], ", ".join(
            ["topic string", "event_type string", "event_id string", "conversation_id string",
             "log_id string", "session_id string", "provider string", "model string",
             "latency_ms int", "status string", "timestamp timestamp"]))
    env = F.from_json("value", ENVELOPE_SCHEMA, {"timestampFormat": ENVELOPE_TIME_FORMAT})
    return raw.select("topic", env.alias("e")).select(
        "topic", "e.event_type", "e.event_id", "e.payload.conversation_id", "e.payload.log_id",
        "e.payload.session_id", "e.payload.provider", "e.payload.model", "e.payload.latency_ms",
        "e.payload.status", "e.timestamp")


def deliveries_sink(out: str):
    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/deliveries/batch_id={batch_id}")
    return sink


def acks_sink(out: str, consumer: str):
    def sink(batch: DataFrame, batch_id: int) -> None:
        (batch.select("event_id", F.current_timestamp().alias("processed_at"),
                      F.lit(consumer).alias("consumer"))
         .write.mode("overwrite").parquet(f"{out}/acks/batch_id={batch_id}"))
    return sink


def stream_consume_events(envelope_stream: DataFrame, out: str, consumer: str = "worker",
                          trigger: dict | None = None):
    """Start the consumer: a delivery log of readable envelopes and one ack per event."""
    readable = (read_envelopes(envelope_stream).where("readable")
                .select("event_id", "event_type", "enqueued_at"))
    checkpoints = f"{out}/_checkpoints"
    q1 = run(readable, "event_deliveries", checkpoints, deliveries_sink(out), trigger)
    q2 = run(readable.dropDuplicates(["event_id"]), "event_acks", checkpoints,
             acks_sink(out, consumer), trigger)
    return q1, q2


def consumed_events(spark: SparkSession, out: str) -> DataFrame:
    """Per acknowledged event: its type, first enqueue time and number of readable deliveries."""
    deliveries = read_batches(spark, f"{out}/deliveries")
    if deliveries is None:
        return spark.createDataFrame([], "event_id bigint, event_type string, first_enqueued_at timestamp, deliveries bigint")
    return deliveries.groupBy("event_id").agg(
        F.first("event_type").alias("event_type"),
        F.min("enqueued_at").alias("first_enqueued_at"),
        F.count(F.lit(1)).alias("deliveries"))
