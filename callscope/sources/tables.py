"""Declared schemas of the input and stored tables, and their readers.

Inputs are read with a fixed schema (every column nullable) instead of being
inferred, so a bad file fails loudly and every job sees the same types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from callscope.session import ensure_session_settings

# Raw inputs, as the collector receives them.
INPUT_SCHEMAS = {
    "call_logs": (
        "record_key bigint, conversation_id string, session_id string, provider string, "
        "model string, request_timestamp timestamp, response_timestamp timestamp, "
        "latency_ms int, prompt_tokens int, completion_tokens int, total_tokens int, "
        "status string, error_code string, error_message string, http_status_code int, "
        "input_text string, output_text string, is_streaming boolean, stream_chunks int, "
        "time_to_first_token_ms int, request_metadata string, response_metadata string, "
        "received_at timestamp"
    ),
    "payload_batches": "batch_id bigint, received_at timestamp, body string",
    "chat_creates": (
        "conversation_id string, session_id string, provider string, model string, "
        "title string, metadata string, created_at timestamp"
    ),
    "chat_patches": (
        "conversation_id string, patch_seq int, patched_at timestamp, status string, title string"
    ),
    "chat_messages": (
        "record_key bigint, conversation_id string, role string, content string, "
        "sequence_num int, received_at timestamp"
    ),
    "provider_captures": (
        "call_id bigint, session_id string, conversation_id string, provider string, "
        "model string, history array<struct<role:string,content:string>>, "
        "request_timestamp timestamp, response_timestamp timestamp, is_streaming boolean, "
        "outcome string, http_status int, error_message string, body string"
    ),
    "stream_fragments": (
        "call_id bigint, provider string, seq int, received_at timestamp, data string"
    ),
    "http_requests": (
        "ts timestamp, method string, path string, status int, duration_ms double"
    ),
    "event_envelopes": "event_id bigint, topic string, value string, enqueued_at timestamp",
    "event_acks": "event_id bigint, processed_at timestamp, consumer string",
    "price_list": (
        "provider string, ordinal int, model string, input_per_1k decimal(12,9), "
        "output_per_1k decimal(12,9)"
    ),
    "model_catalog": "provider string, ordinal int, model string, label string",
}

# The stored inference log table: the 24 columns of the log record, plus the
# source record key and the request_date partition column.
INFERENCE_LOG_SCHEMA = (
    "record_key bigint, id string, conversation_id string, message_id string, "
    "provider string, model string, request_timestamp timestamp, "
    "response_timestamp timestamp, latency_ms int, prompt_tokens int, "
    "completion_tokens int, total_tokens int, status string, error_code string, "
    "error_message string, http_status_code int, input_preview string, "
    "output_preview string, is_streaming boolean, stream_chunks int, "
    "time_to_first_token_ms int, estimated_cost_usd decimal(10,8), "
    "request_metadata string, response_metadata string, created_at timestamp, "
    "request_date date"
)

CONVERSATION_SCHEMA = (
    "id string, session_id string, title string, provider string, model string, "
    "status string, created_at timestamp, updated_at timestamp, metadata string"
)

MESSAGE_SCHEMA = (
    "record_key bigint, id string, conversation_id string, role string, content string, "
    "content_preview string, is_redacted boolean, created_at timestamp, sequence_num int"
)

EVENT_SCHEMA = (
    "id string, event_type string, payload string, processed boolean, created_at timestamp"
)


def schema_of(ddl: str) -> StructType:
    return StructType.fromDDL(ddl)


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one input table below ``base`` with its declared schema."""
    return spark.read.schema(schema_of(INPUT_SCHEMAS[name])).parquet(table_path(base, name))


class Tables:
    """Lazy access to the input tables of one folder: ``Tables(spark, base).call_logs``."""

    def __init__(self, spark: SparkSession, base: str):
        ensure_session_settings(spark)
        self.spark = spark
        self.base = base

    def __getattr__(self, name: str) -> DataFrame:
        if name in INPUT_SCHEMAS:
            return read_table(self.spark, self.base, name)
        raise AttributeError(name)
