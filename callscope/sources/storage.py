"""Writing and re-reading the stored tables.

Parquet has no UPDATE or MERGE, so every change (a patch fold, a cascade
delete) writes a new snapshot to a new folder.  Written tables are read back
with their fixed schema, which also cuts the lineage of the job that built
them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callscope.sources.tables import (
    CONVERSATION_SCHEMA, EVENT_SCHEMA, INFERENCE_LOG_SCHEMA, MESSAGE_SCHEMA, schema_of,
)

# Times in exported JSON: ISO 8601 with microseconds and the zone offset.
ISO_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None,
                  mode: str = "overwrite") -> None:
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


# Rows per written file; keeps files of a busy day at a readable size.
MAX_RECORDS_PER_FILE = 5_000_000


# Lets a reader that looks for one conversation skip the row groups without it.
CONVERSATION_FILTERS = {"parquet.bloom.filter.enabled#conversation_id": "true",
                        "parquet.bloom.filter.adaptive.enabled": "true"}


def store_messages(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    df.write.mode("overwrite").options(**CONVERSATION_FILTERS).partitionBy(*partition_by or []).parquet(path)


def store_inference_logs(df: DataFrame, path: str) -> None:
    """Write stored log rows partitioned by request date, clustered by request time.

    Each task sorts its own rows by date and time and writes them, so there is
    no shuffle and no single task receives a whole day; sorting gives each
    file tight request-time statistics, so time-range filters skip row groups.
    """
    (df.sortWithinPartitions("request_date", "request_timestamp")
       .write.mode("overwrite").option("maxRecordsPerFile", MAX_RECORDS_PER_FILE).options(**CONVERSATION_FILTERS)
       .partitionBy("request_date").parquet(path))


def read_inference_logs(spark: SparkSession, path: str) -> DataFrame:
    """The stored log table with its fixed schema (partition column last)."""
    schema = schema_of(INFERENCE_LOG_SCHEMA)
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def read_conversations(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schema_of(CONVERSATION_SCHEMA)).parquet(path)


def read_messages(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schema_of(MESSAGE_SCHEMA)).parquet(path)


def read_events(spark: SparkSession, path: str) -> DataFrame:
    """The stored events table: id, type, JSON payload, processed flag, time."""
    return spark.read.schema(schema_of(EVENT_SCHEMA)).parquet(path)


def write_json_lines(df: DataFrame, path: str) -> None:
    """JSON-lines folder; NULL fields are written as nulls, times in ISO 8601 with zone."""
    (df.write.mode("overwrite")
       .option("timestampFormat", ISO_TIMESTAMP_FORMAT)
       .option("ignoreNullFields", "false")
       .json(path))


def read_json_lines(spark: SparkSession, path: str, schema) -> DataFrame:
    """A JSON-lines folder written by ``write_json_lines``, read with its schema."""
    return (spark.read.schema(schema).option("timestampFormat", ISO_TIMESTAMP_FORMAT)
            .json(path).select(*schema.fieldNames()))


PUBLIC_LOG_COLUMNS = [
    "id", "conversation_id", "provider", "model", "request_timestamp", "response_timestamp",
    "latency_ms", "prompt_tokens", "completion_tokens", "total_tokens", "status", "error_code",
    "error_message", "input_preview", "output_preview", "is_streaming", "time_to_first_token_ms",
    "estimated_cost_usd", "created_at",
]


def public_logs(logs: DataFrame) -> DataFrame:
    """The public shape of stored logs: internal columns dropped, cost as a double."""
    return logs.select(*[F.col(c).cast("double").alias(c) if c == "estimated_cost_usd" else F.col(c)
                         for c in PUBLIC_LOG_COLUMNS])
