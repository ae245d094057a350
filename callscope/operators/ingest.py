"""Ingestion of call logs: validate, check references, redact, preview, time and price.

``ingest_call_logs`` is one narrow transformation of the payload table plus
two joins: the broadcast price arrays and the conversation reference check.
Rows without a conversation link take a salt of their own as their join key, so
the many NULL links do not pile into one shuffle partition; adaptive
execution turns the conversation join into a broadcast when the conversation
side measures small, and splits a hot conversation's partition otherwise.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callscope.functions.ids import canonical_uuid, uuid_from_hash
from callscope.functions.redaction import redact_pii
from callscope.functions.text import derive_latency, preview
from callscope.operators.pricing import with_cost
from callscope.operators.validation import validate_logs
from callscope.session import spread

STORED_LOG_COLUMNS = [
    "record_key", "id", "conversation_id", "message_id", "provider", "model",
    "request_timestamp", "response_timestamp", "latency_ms", "prompt_tokens",
    "completion_tokens", "total_tokens", "status", "error_code", "error_message",
    "http_status_code", "input_preview", "output_preview", "is_streaming", "stream_chunks",
    "time_to_first_token_ms", "estimated_cost_usd", "request_metadata", "response_metadata",
    "created_at", "request_date",
]

PAYLOAD_COLUMNS = [
    "conversation_id", "session_id", "provider", "model", "request_timestamp",
    "response_timestamp", "latency_ms", "prompt_tokens", "completion_tokens", "total_tokens",
    "status", "error_code", "error_message", "http_status_code", "input_text", "output_text",
    "is_streaming", "stream_chunks", "time_to_first_token_ms", "request_metadata",
    "response_metadata",
]

# Columns that tell rows apart, in whichever table they occur.
ROW_KEY_COLUMNS = ["record_key", "received_at", "created_at"]


@dataclass
class IngestResult:
    """``logs``: stored rows plus ``session_id``; ``rejects``: quarantined rows with reasons."""
    logs: DataFrame
    rejects: DataFrame

    @property
    def stored(self) -> DataFrame:
        return self.logs.select(*STORED_LOG_COLUMNS)


def check_conversation_links(df: DataFrame, parent_ids: DataFrame,
                             column: str = "conversation_id") -> DataFrame:
    """Add ``link_id`` (canonical UUID or NULL) and ``link_found`` (NULL when there is no link).

    ``parent_ids`` has one column ``parent_id`` of canonical ids.  Rows without
    a usable link get a salted key that can never match a UUID.
    """
    raw = F.col(column)
    link = F.when(raw.isNotNull() & (raw != ""), canonical_uuid(raw))
    # Hashed from the row's own key, so a stage that is run again deals every row as before.
    row_key = [c for c in ROW_KEY_COLUMNS if c in df.columns] or df.columns
    salted = F.concat(F.lit("~"), F.xxhash64(*row_key).cast("string"))
    keyed = df.withColumn("link_id", link).withColumn(
        "_link_key", F.coalesce(F.col("link_id"), salted))
    parents = parent_ids.select(F.col("parent_id").alias("_link_key"),
                                F.lit(True).alias("_parent")).distinct()
    return (keyed.join(parents, "_link_key", "left")
                 .withColumn("link_found",
                             F.when(F.col("link_id").isNotNull(), F.coalesce("_parent", F.lit(False))))
                 .drop("_link_key", "_parent"))


def with_open_links(df: DataFrame, column: str = "conversation_id") -> DataFrame:
    """Add ``link_id`` and take every usable link as found, for rows whose conversation is looked up later."""
    link = canonical_uuid(F.when(F.col(column) != "", F.col(column)))
    return df.withColumn("link_id", link).withColumn("link_found", F.when(link.isNotNull(), F.lit(True)))


def redact_and_preview(df: DataFrame) -> DataFrame:
    """Add both texts without personal data, and their previews.

    The redacted texts are their own columns, so the five-rule chain runs once per text rather
    than once per use in the preview expression.
    """
    return (df.withColumn("_input_redacted", redact_pii(F.col("input_text")))
              .withColumn("_output_redacted", redact_pii(F.col("output_text")))
              .withColumn("input_preview", preview(F.col("_input_redacted")))
              .withColumn("output_preview", preview(F.col("_output_redacted"))))


def ingest_call_logs(payloads: DataFrame, prices: DataFrame, parent_ids: DataFrame | None = None,
                     id_parts: list[str] | None = None, spread_input: bool = True) -> IngestResult:
    """Store every valid, linked, priceable payload; quarantine the rest with reasons.

    ``payloads`` has the 21 payload columns plus ``record_key`` and
    ``received_at``; rows whose links were already checked carry ``link_id``
    and ``link_found``, and are not joined again.  The id of a stored row is hashed from ``id_parts``
    (default: record key and arrival time), so a replayed delivery keeps its id.
    ``spread_input=False`` skips spreading a few-partition input over the
    cores, for callers that never read the redacted previews.
    """
    id_parts = id_parts or ["record_key", "received_at"]
    checked = validate_logs(spread(payloads) if spread_input else payloads)
    links_checked = "link_found" in checked.columns
    if not links_checked:
        # Previews are cut before the join, so no full text of a stored row crosses its shuffle.
        checked = check_conversation_links(redact_and_preview(checked), parent_ids)
    checked = with_cost(checked, prices)
    extra = F.array_compact(F.array(
        F.when(F.col("link_found") == F.lit(False), F.lit("unknown_conversation")),
        F.when(F.col("cost_overflow"), F.lit("cost_overflow"))))
    checked = (checked.withColumn("reasons", F.concat("reasons", extra))
                      .withColumn("valid", F.size("reasons") == 0))
    valid, invalid = checked.where("valid"), checked.where(~F.col("valid"))
    if links_checked:
        # Without a join in between, each side redacts its own rows only.
        valid, invalid = redact_and_preview(valid), redact_and_preview(invalid)
    logs = valid.select(
        "record_key",
        uuid_from_hash(F.lit("log"), *[F.col(c) for c in id_parts]).alias("id"),
        F.col("link_id").alias("conversation_id"),
        F.lit(None).cast("string").alias("message_id"),
        "provider", "model", "request_timestamp", "response_timestamp",
        derive_latency(F.col("latency_ms"), F.col("request_timestamp"),
                       F.col("response_timestamp")).alias("latency_ms"),
        "prompt_tokens", "completion_tokens", "total_tokens",
        F.coalesce("status", F.lit("success")).alias("status"),
        "error_code", "error_message", "http_status_code",
        "input_preview", "output_preview",
        F.coalesce("is_streaming", F.lit(False)).alias("is_streaming"),
        "stream_chunks", "time_to_first_token_ms", "estimated_cost_usd",
        F.coalesce("request_metadata", F.lit("{}")).alias("request_metadata"),
        F.coalesce("response_metadata", F.lit("{}")).alias("response_metadata"),
        F.col("received_at").alias("created_at"),
        F.to_date("request_timestamp").alias("request_date"),
        "session_id",
    )
    rejects = invalid.select(
        "record_key", "received_at", "reasons",
        *[F.col(f"_{c[:-5]}_redacted").alias(c) if c in ("input_text", "output_text") else F.col(c)
          for c in PAYLOAD_COLUMNS])
    return IngestResult(logs, rejects)


# Independent SQL (DuckDB) for the stored log rows, as a common table
# expression named ``stored_logs`` over views ``call_logs``, ``price_list`` and
# ``chat_creates``.  It states the same rules independently: validity, the
# conversation reference (valid creates' ids compared as UUID values), the
# price entry (exact first, then the first prefix in list order) and the
# cost bound.  Previews and ids are left out.
STORED_LOGS_CTE = r"""
parents AS (
    SELECT DISTINCT lower(conversation_id) AS parent_id FROM chat_creates
    WHERE session_id IS NOT NULL AND provider IS NOT NULL AND model IS NOT NULL
),
numbered0 AS (
    SELECT row_number() OVER () AS row_id, *,
        (regexp_full_match(conversation_id,
             '(urn:uuid:)?([0-9a-fA-F]{32}|[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12})')
         OR regexp_full_match(conversation_id,
             '\{([0-9a-fA-F]{32}|[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12})\}'))
            AS is_uuid,
        lower(regexp_replace(regexp_replace(conversation_id, '^urn:uuid:', ''), '[{}-]', '', 'g')) AS d
    FROM call_logs
),
numbered AS (
    SELECT *,
        CASE WHEN conversation_id IS NULL OR conversation_id = '' THEN NULL
             WHEN is_uuid THEN substr(d, 1, 8) || '-' || substr(d, 9, 4) || '-' || substr(d, 13, 4)
                               || '-' || substr(d, 17, 4) || '-' || substr(d, 21, 12)
             ELSE 'not-a-uuid' END AS link_id
    FROM numbered0
),
valid_rows AS (
    SELECT * FROM numbered
    WHERE session_id IS NOT NULL AND provider IS NOT NULL AND model IS NOT NULL
      AND request_timestamp IS NOT NULL
      AND (status IS NULL OR status IN ('success', 'error', 'cancelled', 'timeout'))
      AND (link_id IS NULL OR link_id IN (SELECT parent_id FROM parents))
),
priced AS (
    SELECT v.row_id, p.input_per_1k, p.output_per_1k
    FROM valid_rows v JOIN price_list p
      ON p.provider = lower(v.provider)
     AND (p.model = v.model OR starts_with(v.model, p.model) OR starts_with(p.model, v.model))
    QUALIFY row_number() OVER (PARTITION BY v.row_id
                               ORDER BY (p.model = v.model) DESC, p.ordinal) = 1
),
costed AS (
    SELECT v.*,
        CASE WHEN p.row_id IS NOT NULL AND (v.prompt_tokens IS NOT NULL OR v.completion_tokens IS NOT NULL)
             THEN round((p.input_per_1k * CAST(coalesce(v.prompt_tokens, 0) AS DECIMAL(10,0))
                       + p.output_per_1k * CAST(coalesce(v.completion_tokens, 0) AS DECIMAL(10,0)))
                       * CAST(0.001 AS DECIMAL(3,3)), 8) END AS exact_cost
    FROM valid_rows v LEFT JOIN priced p USING (row_id)
),
stored_logs AS (
    SELECT record_key, link_id AS conversation_id, provider, model, request_timestamp,
        response_timestamp,
        coalesce(latency_ms, CAST(trunc((epoch_us(response_timestamp) - epoch_us(request_timestamp)) / 1000.0) AS INTEGER)) AS latency_ms,
        prompt_tokens, completion_tokens, total_tokens,
        coalesce(status, 'success') AS status, error_code, error_message, http_status_code,
        coalesce(is_streaming, false) AS is_streaming, stream_chunks, time_to_first_token_ms,
        CAST(exact_cost AS DECIMAL(10,8)) AS estimated_cost_usd,
        received_at AS created_at, CAST(request_timestamp AS DATE) AS request_date, session_id
    FROM costed
    WHERE exact_cost IS NULL OR abs(exact_cost) < 100
)
"""
