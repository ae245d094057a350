"""Validation of received records.

Each validator adds ``reasons`` (the failed rules, in a fixed order) and
``valid`` (no reasons) without dropping rows, so valid plus invalid rows are
always the input.  Rules are plain column expressions: no shuffle, and they
fuse into the scan's whole-stage code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callscope.functions.ids import is_uuid_text

# Allowed values, checked case-sensitively and untrimmed.
LOG_STATUSES = ["success", "error", "cancelled", "timeout"]
MESSAGE_ROLES = ["user", "assistant", "system"]
CONVERSATION_STATUSES = ["active", "cancelled", "completed"]


def reasons_of(*rules: tuple[str, Column]) -> Column:
    """An array of the names of the rules whose condition is true, in order."""
    return F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]))


def log_rules(df: DataFrame) -> list[tuple[str, Column]]:
    cid = F.col("conversation_id")
    return [
        ("missing_session_id", F.col("session_id").isNull()),
        ("missing_provider", F.col("provider").isNull()),
        ("missing_model", F.col("model").isNull()),
        ("missing_request_timestamp", F.col("request_timestamp").isNull()),
        ("bad_status", F.col("status").isNotNull() & ~F.col("status").isin(LOG_STATUSES)),
        ("bad_conversation_id", cid.isNotNull() & (cid != "") & ~is_uuid_text(cid)),
    ]


def validate_logs(df: DataFrame) -> DataFrame:
    """Add ``reasons`` and ``valid`` to log payload rows."""
    return (df.withColumn("reasons", reasons_of(*log_rules(df)))
              .withColumn("valid", F.size("reasons") == 0))


def validate_messages(df: DataFrame) -> DataFrame:
    """Add ``reasons``, ``valid`` and the defaulted ``sequence_num`` to message payloads."""
    cid = F.col("conversation_id")
    rules = [
        ("missing_conversation_id", cid.isNull()),
        ("bad_conversation_id", cid.isNotNull() & ~is_uuid_text(cid)),
        ("bad_role", F.col("role").isNull() | ~F.col("role").isin(MESSAGE_ROLES)),
        ("missing_content", F.col("content").isNull()),
    ]
    return (df.withColumn("reasons", reasons_of(*rules))
              .withColumn("valid", F.size("reasons") == 0)
              .withColumn("sequence_num", F.coalesce(F.col("sequence_num"), F.lit(0))))


def validate_creates(df: DataFrame) -> DataFrame:
    """Conversation creates need a session, provider and model ('' passes)."""
    rules = [
        ("missing_session_id", F.col("session_id").isNull()),
        ("missing_provider", F.col("provider").isNull()),
        ("missing_model", F.col("model").isNull()),
    ]
    return (df.withColumn("reasons", reasons_of(*rules))
              .withColumn("valid", F.size("reasons") == 0))


def validate_patches(df: DataFrame) -> DataFrame:
    """A patch's status is NULL or one of the allowed values; titles are not checked."""
    rules = [("bad_status",
              F.col("status").isNotNull() & ~F.col("status").isin(CONVERSATION_STATUSES))]
    return (df.withColumn("reasons", reasons_of(*rules))
              .withColumn("valid", F.size("reasons") == 0))


def validate_conversation_changes(creates: DataFrame, patches: DataFrame) -> DataFrame:
    """Creates and patches checked together, one row per input row."""
    c = validate_creates(creates).select(
        F.lit("create").alias("kind"), "conversation_id",
        F.lit(None).cast("int").alias("patch_seq"), "valid", "reasons")
    p = validate_patches(patches).select(
        F.lit("patch").alias("kind"), "conversation_id", "patch_seq", "valid", "reasons")
    return c.unionByName(p)


# DuckDB predicate for a UUID text in one of the accepted forms.
UUID_TEXT_SQL = (
    "(regexp_full_match({c}, '(urn:uuid:)?([0-9a-fA-F]{{32}}|[0-9a-fA-F]{{8}}-[0-9a-fA-F]{{4}}-"
    "[0-9a-fA-F]{{4}}-[0-9a-fA-F]{{4}}-[0-9a-fA-F]{{12}})') OR regexp_full_match({c}, "
    "'\\{{([0-9a-fA-F]{{32}}|[0-9a-fA-F]{{8}}-[0-9a-fA-F]{{4}}-[0-9a-fA-F]{{4}}-[0-9a-fA-F]{{4}}-"
    "[0-9a-fA-F]{{12}})\\}}'))"
)

# Independent SQL (DuckDB): validity and reasons of every received call log.
VALIDATE_LOGS_SQL = """
SELECT record_key, received_at, len(r) = 0 AS valid, r AS reasons FROM (
  SELECT record_key, received_at, list_filter([
    CASE WHEN session_id IS NULL THEN 'missing_session_id' END,
    CASE WHEN provider IS NULL THEN 'missing_provider' END,
    CASE WHEN model IS NULL THEN 'missing_model' END,
    CASE WHEN request_timestamp IS NULL THEN 'missing_request_timestamp' END,
    CASE WHEN status IS NOT NULL AND status NOT IN ('success', 'error', 'cancelled', 'timeout')
         THEN 'bad_status' END,
    CASE WHEN conversation_id IS NOT NULL AND conversation_id <> '' AND NOT """ + UUID_TEXT_SQL.format(c="conversation_id") + """
         THEN 'bad_conversation_id' END], lambda x: x IS NOT NULL) AS r
  FROM call_logs)
"""

# Independent SQL (DuckDB): validity, reasons and defaulted sequence number of every message.
VALIDATE_MESSAGES_SQL = """
SELECT record_key, received_at, len(r) = 0 AS valid, r AS reasons, sequence_num FROM (
  SELECT record_key, received_at, coalesce(sequence_num, 0) AS sequence_num, list_filter([
    CASE WHEN conversation_id IS NULL THEN 'missing_conversation_id' END,
    CASE WHEN conversation_id IS NOT NULL AND NOT """ + UUID_TEXT_SQL.format(c="conversation_id") + """
         THEN 'bad_conversation_id' END,
    CASE WHEN role IS NULL OR role NOT IN ('user', 'assistant', 'system') THEN 'bad_role' END,
    CASE WHEN content IS NULL THEN 'missing_content' END], lambda x: x IS NOT NULL) AS r
  FROM chat_messages)
"""

# Independent SQL (DuckDB): creates and patches with their validity and reasons.
VALIDATE_CONVERSATION_CHANGES_SQL = """
SELECT 'create' AS kind, conversation_id, CAST(NULL AS INTEGER) AS patch_seq, len(r) = 0 AS valid, r AS reasons
FROM (SELECT conversation_id, list_filter([
        CASE WHEN session_id IS NULL THEN 'missing_session_id' END,
        CASE WHEN provider IS NULL THEN 'missing_provider' END,
        CASE WHEN model IS NULL THEN 'missing_model' END], lambda x: x IS NOT NULL) AS r FROM chat_creates)
UNION ALL
SELECT 'patch', conversation_id, patch_seq, len(r) = 0, r
FROM (SELECT conversation_id, patch_seq, list_filter([
        CASE WHEN status IS NOT NULL AND status NOT IN ('active', 'cancelled', 'completed')
             THEN 'bad_status' END], lambda x: x IS NOT NULL) AS r FROM chat_patches)
"""

# Independent SQL (DuckDB): daily counts of rejected call logs per reason.
REJECT_REASON_COUNTS_SQL = """
SELECT CAST(received_at AS DATE) AS received_date, reason, count(*) AS rows
FROM (SELECT received_at, unnest(reasons) AS reason FROM (""" + VALIDATE_LOGS_SQL + """) WHERE NOT valid)
GROUP BY 1, 2 ORDER BY 1, 2
"""
