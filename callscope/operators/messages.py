"""Chat messages: ingestion and the per-conversation reads built on it.

Ordering within a conversation uses windows partitioned by conversation id;
per-conversation figures use grouped aggregates with map-side partial
aggregation, so a hot session (many conversations) spreads across tasks.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callscope.functions.ids import canonical_uuid, uuid_from_hash
from callscope.functions.redaction import redact_pii, was_redacted
from callscope.functions.text import preview
from callscope.operators.conversations import SNAPSHOT_CTE
from callscope.operators.ingest import STORED_LOGS_CTE, check_conversation_links
from callscope.operators.ordering import position_within
from callscope.operators.validation import UUID_TEXT_SQL, validate_messages
from callscope.session import spread

MESSAGE_COLUMNS = ["record_key", "id", "conversation_id", "role", "content", "content_preview",
                   "is_redacted", "created_at", "sequence_num"]


@dataclass
class MessageIngest:
    messages: DataFrame
    rejects: DataFrame


def ingest_chat_messages(payloads: DataFrame, parent_ids: DataFrame | None = None,
                         id_parts: tuple[str, ...] = ("record_key", "received_at")) -> MessageIngest:
    """Validate, check the conversation exists, redact and preview message content.

    Storing a message does not touch its conversation's ``updated_at``.  Rows whose links were
    already checked carry ``link_id`` and ``link_found``, and are not joined again.
    """
    checked = validate_messages(spread(payloads))
    if "link_found" not in checked.columns:
        checked = check_conversation_links(checked, parent_ids)
    checked = (checked
               .withColumn("reasons", F.concat("reasons", F.array_compact(F.array(
                   F.when(F.col("link_found") == F.lit(False), F.lit("unknown_conversation"))))))
               .withColumn("valid", F.size("reasons") == 0)
               .withColumn("redacted", redact_pii(F.col("content"))))
    messages = checked.where("valid").select(
        "record_key",
        uuid_from_hash(F.lit("message"), *[F.col(c) for c in id_parts]).alias("id"),
        F.col("link_id").alias("conversation_id"),
        "role",
        F.col("redacted").alias("content"),
        preview(F.col("redacted"), empty_as_null=False).alias("content_preview"),
        was_redacted(F.col("content"), F.col("redacted")).alias("is_redacted"),
        F.col("received_at").alias("created_at"),
        "sequence_num")
    rejects = checked.where(~F.col("valid")).select(
        "record_key", "received_at", "reasons", "conversation_id", "role",
        F.col("redacted").alias("content"), "sequence_num")
    return MessageIngest(messages, rejects)


def _conversation_order():
    return Window.partitionBy("conversation_id").orderBy("sequence_num", "created_at", "record_key")


def conversation_messages(messages: DataFrame, conversation_id: str) -> DataFrame:
    """Every stored message of one conversation, in conversation order."""
    return (messages.where(F.col("conversation_id") == F.lit(conversation_id))
                    .orderBy("sequence_num", "created_at", "record_key")
                    .select(*MESSAGE_COLUMNS))


def search_messages(messages: DataFrame, text: str) -> DataFrame:
    """Messages whose stored content contains ``text``, ignoring case; '' matches all."""
    return (messages.where(F.lower(F.col("content")).contains(F.lower(F.lit(text))))
                    .select("record_key", "id", "conversation_id", "role", "content",
                            "sequence_num", "created_at"))


def number_messages(payloads: DataFrame) -> DataFrame:
    """Zero-based arrival position of each distinct message within its conversation."""
    distinct = payloads.where(F.col("conversation_id").isNotNull()).dropDuplicates(["record_key"])
    numbered = position_within(distinct, ["conversation_id"], F.date_trunc("hour", "received_at"),
                               ["received_at", "record_key"])
    return numbered.select("record_key", "conversation_id", "position")


TITLE_LENGTH = 50
UNTITLED = "Untitled"


def conversation_titles(conversations: DataFrame, messages: DataFrame) -> DataFrame:
    """Title each conversation from the trimmed start of its first user message."""
    first_user = (messages.where(F.col("role") == "user")
                  .groupBy("conversation_id")
                  .agg(F.min_by("content", F.struct("sequence_num", "created_at", "record_key"))
                       .alias("first_content")))
    trimmed = F.regexp_replace(F.col("first_content"), r"(?U)\A\s+|\s+\z", "")
    title = F.substring(trimmed, 1, TITLE_LENGTH)
    return (conversations.select("id")
            .join(first_user, F.col("id") == F.col("conversation_id"), "left")
            .select("id", F.when(F.coalesce(trimmed, F.lit("")) == "", F.lit(UNTITLED))
                    .otherwise(title).alias("title")))


def conversation_context(messages: DataFrame, max_turns: int | None = None) -> DataFrame:
    """For each user turn, the ordered history up to and including it.

    The output grows with the square of a conversation's length; ``max_turns``
    bounds the frame to the latest turns when that matters more than
    completeness.
    """
    order = _conversation_order()
    start = Window.unboundedPreceding if max_turns is None else -(max_turns - 1)
    frame = order.rowsBetween(start, Window.currentRow)
    return (messages
            .select("record_key", "conversation_id", "role",
                    (F.row_number().over(order) - 1).cast("int").alias("position"),
                    F.collect_list(F.struct("role", "content")).over(frame).alias("history"))
            .where(F.col("role") == "user")
            .select("record_key", "conversation_id", "position", "history"))


def conversation_rollup(conversations: DataFrame, messages: DataFrame, logs: DataFrame) -> DataFrame:
    """One line per conversation: state, message and call counts, tokens, cost, last activity."""
    msg = messages.groupBy(F.col("conversation_id").alias("m_id")).agg(
        F.count(F.lit(1)).alias("message_count"), F.max("created_at").alias("last_message"))
    calls = (logs.where(F.col("conversation_id").isNotNull())
             .groupBy(F.col("conversation_id").alias("l_id")).agg(
                 F.count(F.lit(1)).alias("call_count"),
                 F.sum("total_tokens").alias("total_tokens"),
                 F.sum("estimated_cost_usd").cast("decimal(20,8)").alias("total_cost_usd"),
                 F.max("request_timestamp").alias("last_call")))
    return (conversations
            .join(msg, F.col("id") == F.col("m_id"), "left")
            .join(calls, F.col("id") == F.col("l_id"), "left")
            .select("id", "session_id", "title", "status",
                    F.coalesce("message_count", F.lit(0)).cast("bigint").alias("message_count"),
                    F.coalesce("call_count", F.lit(0)).cast("bigint").alias("call_count"),
                    "total_tokens", "total_cost_usd",
                    F.greatest("updated_at", "last_message", "last_call").alias("last_activity")))


def check_references(call_logs: DataFrame, chat_messages: DataFrame, parent_ids: DataFrame) -> DataFrame:
    """Every log and message row with a non-empty conversation link, and whether it resolves."""
    children = (call_logs.select(F.lit("call_logs").alias("child"), "record_key", "received_at",
                                 "conversation_id")
                .unionByName(chat_messages.select(F.lit("chat_messages").alias("child"), "record_key",
                                                  "received_at", "conversation_id"))
                .where(F.col("conversation_id").isNotNull() & (F.col("conversation_id") != "")))
    linked = check_conversation_links(children, parent_ids)
    return linked.select("child", "record_key", "received_at", "conversation_id",
                         F.coalesce(F.col("link_found"), F.lit(False)).alias("found"))


def cascade_delete(conversations: DataFrame, messages: DataFrame, logs: DataFrame,
                   doomed: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Delete conversations: their messages go, their logs stay with the link cleared.

    ``doomed`` holds the ids to delete in column ``id``.  Deletion uses anti
    joins, so the set may be as large as the table.
    """
    doomed_ids = doomed.select(canonical_uuid(F.col("id")).alias("parent_id")).where(
        "parent_id IS NOT NULL").distinct()
    kept_conversations = conversations.join(
        doomed_ids, F.col("id") == F.col("parent_id"), "left_anti")
    kept_messages = messages.join(
        doomed_ids, F.col("conversation_id") == F.col("parent_id"), "left_anti")
    relinked = check_conversation_links(logs, doomed_ids)
    cleared = relinked.withColumn(
        "conversation_id",
        F.when(F.coalesce(F.col("link_found"), F.lit(False)), F.lit(None).cast("string"))
         .otherwise(F.col("conversation_id"))).drop("link_id", "link_found")
    return kept_conversations, kept_messages, cleared.select(*logs.columns)


# Independent SQL (DuckDB): arrival position of each distinct message in its conversation.
NUMBER_MESSAGES_SQL = """
SELECT record_key, conversation_id,
  CAST(row_number() OVER (PARTITION BY conversation_id ORDER BY received_at, record_key) - 1 AS INTEGER) AS position
FROM (SELECT * FROM chat_messages WHERE conversation_id IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY record_key) = 1)
"""

# Independent SQL (DuckDB): one line per conversation with message and call figures.
CONVERSATION_ROLLUP_SQL = "WITH " + SNAPSHOT_CTE + ", " + STORED_LOGS_CTE + """,
msg AS (
  SELECT lower(regexp_replace(regexp_replace(conversation_id, '^urn:uuid:', ''), '[{}-]', '', 'g')) AS d,
         received_at FROM chat_messages
  WHERE conversation_id IS NOT NULL AND """ + UUID_TEXT_SQL.format(c="conversation_id") + """
    AND role IN ('user', 'assistant', 'system') AND content IS NOT NULL),
msg_ids AS (
  SELECT substr(d, 1, 8) || '-' || substr(d, 9, 4) || '-' || substr(d, 13, 4) || '-' || substr(d, 17, 4)
         || '-' || substr(d, 21, 12) AS conversation_id, received_at FROM msg),
m AS (SELECT conversation_id, count(*) AS n, max(received_at) AS last_message FROM msg_ids GROUP BY 1),
l AS (SELECT conversation_id, count(*) AS n, CAST(sum(total_tokens) AS BIGINT) AS tokens,
             CAST(sum(estimated_cost_usd) AS DECIMAL(20,8)) AS cost, max(request_timestamp) AS last_call
      FROM stored_logs WHERE conversation_id IS NOT NULL GROUP BY 1)
SELECT c.id, c.session_id, c.title, c.status, coalesce(m.n, 0) AS message_count, coalesce(l.n, 0) AS call_count,
  l.tokens AS total_tokens, l.cost AS total_cost_usd,
  greatest(c.updated_at, coalesce(m.last_message, c.updated_at), coalesce(l.last_call, c.updated_at)) AS last_activity
FROM conversations c LEFT JOIN m ON m.conversation_id = c.id LEFT JOIN l ON l.conversation_id = c.id
"""


# Independent SQL (DuckDB): log and message rows with a conversation link, and whether it resolves.
CHECK_REFERENCES_SQL = "WITH " + SNAPSHOT_CTE + """,
children AS (
  SELECT 'call_logs' AS child, record_key, received_at, conversation_id FROM call_logs
  UNION ALL
  SELECT 'chat_messages', record_key, received_at, conversation_id FROM chat_messages),
linked AS (
  SELECT *, CASE WHEN """ + UUID_TEXT_SQL.format(c="conversation_id") + """
    THEN lower(regexp_replace(regexp_replace(conversation_id, '^urn:uuid:', ''), '[{}-]', '', 'g')) END AS d
  FROM children WHERE conversation_id IS NOT NULL AND conversation_id <> '')
SELECT child, record_key, received_at, conversation_id,
  coalesce(substr(d, 1, 8) || '-' || substr(d, 9, 4) || '-' || substr(d, 13, 4) || '-' || substr(d, 17, 4)
           || '-' || substr(d, 21, 12) IN (SELECT lower(id) FROM conversations), false) AS found
FROM linked
"""
