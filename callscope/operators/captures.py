"""Captured provider calls all the way to stored inference logs and chat messages.

A normalized capture is a log payload like any other, so the rules of log and message ingestion
apply unchanged.  Its call id serves as record key.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callscope.operators.ingest import ingest_call_logs
from callscope.operators.messages import ingest_chat_messages
from callscope.operators.providers import calls_to_messages

STORED_CAPTURE_COLUMNS = [
    "conversation_id", "provider", "model", "request_timestamp", "response_timestamp", "latency_ms", "prompt_tokens",
    "completion_tokens", "total_tokens", "status", "error_code", "error_message", "http_status_code", "input_preview",
    "output_preview", "is_streaming", "stream_chunks", "time_to_first_token_ms", "estimated_cost_usd",
]


@dataclass
class CaptureIngest:
    """``logs`` and ``rejects`` together hold every capture once."""
    logs: DataFrame
    messages: DataFrame
    rejects: DataFrame
    message_rejects: DataFrame


def ingest_captures(payloads: DataFrame, unsupported: DataFrame, captures: DataFrame, prices: DataFrame,
                    parent_ids: DataFrame) -> CaptureIngest:
    """Store the ``payloads`` of normalized captures; ``unsupported`` captures join the rejects.

    A call counts as received when its response came, or when it was sent if none did.
    """
    received = payloads.select(
        "*", F.col("call_id").alias("record_key"), F.coalesce("response_timestamp", "request_timestamp").alias("received_at"),
        *[F.lit(None).cast("string").alias(c) for c in ("request_metadata", "response_metadata")])
    logs = ingest_call_logs(received, prices, parent_ids, id_parts=["record_key"])
    messages = calls_to_messages(payloads, captures).join(received.select("call_id", "record_key", "received_at"), "call_id")
    # A call has up to two messages, told apart by their roles.
    stored = ingest_chat_messages(messages, parent_ids, id_parts=("record_key", "role"))
    rejects = logs.rejects.withColumnRenamed("record_key", "call_id").drop("received_at")
    return CaptureIngest(logs.stored, stored.messages, rejects.unionByName(unsupported, allowMissingColumns=True),
                         stored.rejects)


def stored_captures(logs: DataFrame) -> DataFrame:
    """One row per capture stored in ``logs``."""
    return logs.select(F.col("record_key").alias("call_id"), *STORED_CAPTURE_COLUMNS)
