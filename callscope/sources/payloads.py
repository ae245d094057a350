"""JSON log payloads: lenient parsing of received batches and rendering of wire payloads.

Bodies are parsed into variants, which keep the JSON type of every value and
tell an absent key from an explicit null.  Each payload field is converted
with the leniency a typed web model applies: integers accept integral
numbers and integer strings, timestamps accept ISO text (UTC when it has no
zone) or epoch seconds, metadata must be an object.  A value that does not
convert becomes NULL and marks the element as not parsed.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callscope.functions.json_text import parse_json_text
from callscope.operators.pricing import with_cost
from callscope.operators.ingest import IngestResult, check_conversation_links, ingest_call_logs
from callscope.operators.validation import log_rules, reasons_of
from callscope.session import spread

STRING_FIELDS = ["conversation_id", "session_id", "provider", "model", "status", "error_code",
                 "error_message", "input_text", "output_text"]
TIMESTAMP_FIELDS = ["request_timestamp", "response_timestamp"]
INT_FIELDS = ["latency_ms", "prompt_tokens", "completion_tokens", "total_tokens",
              "http_status_code", "stream_chunks", "time_to_first_token_ms"]
BOOL_FIELDS = ["is_streaming"]
OBJECT_FIELDS = ["request_metadata", "response_metadata"]
REQUIRED_FIELDS = ["session_id", "provider", "model", "request_timestamp"]
NOT_NULLABLE_FIELDS = ["status", "is_streaming", "request_metadata", "response_metadata"]

# The 21 payload fields in wire order.
PAYLOAD_FIELDS = ["conversation_id", "session_id", "provider", "model", "request_timestamp",
                  "response_timestamp", "latency_ms", "prompt_tokens", "completion_tokens",
                  "total_tokens", "status", "error_code", "error_message", "http_status_code",
                  "input_text", "output_text", "is_streaming", "stream_chunks",
                  "time_to_first_token_ms", "request_metadata", "response_metadata"]

MAX_BATCH_ITEMS = 100
INTEGER_TEXT = r"^[+-]?[0-9]+$"
_INTEGRAL_TYPES = ["BIGINT", "INT", "SMALLINT", "TINYINT"]


def _default(field: str) -> Column | None:
    if field == "status":
        return F.lit("success")
    if field == "is_streaming":
        return F.lit(False)
    if field in OBJECT_FIELDS:
        return F.lit("{}")
    return None


# A date, with or without a time of day and an offset from UTC.
ISO_TIME = r"^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}(:?\d{2})?)?)?\z"


def _convert(fv: Column, t: Column, kind: str) -> Column:
    """The field value ``fv`` (JSON type ``t``) converted, NULL when it does not convert."""
    if kind == "string":
        return F.when(t == "STRING", F.try_variant_get(fv, "$", "string"))
    if kind == "int":
        as_decimal = F.try_variant_get(fv, "$", "decimal(38,10)")
        as_double = F.try_variant_get(fv, "$", "double")
        as_text = F.try_variant_get(fv, "$", "string")
        return (F.when(t.isin(_INTEGRAL_TYPES), F.try_variant_get(fv, "$", "int"))
                 .when(t.startswith("DECIMAL") & (as_decimal == F.floor(as_decimal)),
                       F.try_variant_get(fv, "$", "int"))
                 .when(t.isin("DOUBLE", "FLOAT") & (as_double == F.floor(as_double)),
                       F.try_variant_get(fv, "$", "int"))
                 .when((t == "STRING") & as_text.rlike(INTEGER_TEXT), as_text.try_cast("int")))
    if kind == "timestamp":
        numeric = t.isin(_INTEGRAL_TYPES + ["DOUBLE", "FLOAT"]) | t.startswith("DECIMAL")
        iso = (t == "STRING") & F.try_variant_get(fv, "$", "string").rlike(ISO_TIME)
        return F.when(iso | numeric, F.try_variant_get(fv, "$", "timestamp"))
    if kind == "bool":
        return F.when(t == "BOOLEAN", F.try_variant_get(fv, "$", "boolean"))
    if kind == "object":
        return F.when(t.startswith("OBJECT"), F.to_json(fv))
    raise ValueError(kind)


def _kind(field: str) -> str:
    if field in STRING_FIELDS:
        return "string"
    if field in TIMESTAMP_FIELDS:
        return "timestamp"
    if field in INT_FIELDS:
        return "int"
    if field in BOOL_FIELDS:
        return "bool"
    return "object"


def parse_items(df: DataFrame, item: str = "e") -> DataFrame:
    """Replace the variant column ``item`` with ``parse_ok`` and the 21 typed payload fields.

    Each field's value and JSON type are projected once as their own columns
    and the conversions read those columns, so no lookup is repeated.
    """
    e = F.col(item)
    keep = [c for c in df.columns if c != item]
    looked_up = df.select(
        *keep, F.coalesce(F.schema_of_variant(e).startswith("OBJECT"), F.lit(False)).alias("_is_object"),
        *[F.try_variant_get(e, f"$.{f}", "variant").alias(f"_v_{f}") for f in PAYLOAD_FIELDS])
    typed = looked_up.select(
        *keep, "_is_object", *[f"_v_{f}" for f in PAYLOAD_FIELDS],
        *[F.schema_of_variant(F.col(f"_v_{f}")).alias(f"_t_{f}") for f in PAYLOAD_FIELDS])
    problems = []
    fields = []
    for field in PAYLOAD_FIELDS:
        fv, t = F.col(f"_v_{field}"), F.col(f"_t_{field}")
        present = fv.isNotNull()
        is_null = present & (t == "VOID")
        value = _convert(fv, t, _kind(field))
        problems.append(present & ~is_null & value.isNull())
        if field in REQUIRED_FIELDS:
            problems.append(~present | is_null)
        if field in NOT_NULLABLE_FIELDS:
            problems.append(is_null)
        default = _default(field)
        if default is not None:
            value = F.when(~present, default).otherwise(value)
        fields.append(F.when(F.col("_is_object"), value).alias(field))
    any_problem = F.greatest(*[F.coalesce(p, F.lit(False)) for p in problems])
    return typed.select(*keep, (F.col("_is_object") & ~any_problem).alias("parse_ok"), *fields)


def batch_items(batches: DataFrame) -> DataFrame:
    """Add ``items`` (the body's elements, NULL unless the body is a JSON array) and ``item_count``."""
    items = F.try_variant_get(parse_json_text(F.col("body")), "$", "array<variant>")
    return (batches.withColumn("items", items)
                   .withColumn("item_count", F.when(F.col("items").isNotNull(), F.size("items"))))


def parse_log_payloads(batches: DataFrame) -> DataFrame:
    """One typed row per element of each distinct batch whose body is a JSON array."""
    exploded = (batch_items(batches.dropDuplicates(["batch_id"]))
                .select("batch_id", F.posexplode("items").alias("item_index", "e"))
                .withColumn("item_index", F.col("item_index").cast("int")))
    return parse_items(spread(exploded)).select("batch_id", "item_index", "parse_ok", *PAYLOAD_FIELDS)


@dataclass
class BatchResult:
    batches: DataFrame
    stored: IngestResult


def ingest_payload_batches(batches: DataFrame, prices: DataFrame, parent_ids: DataFrame,
                           stage: Callable[[DataFrame, str], DataFrame] | None = None) -> BatchResult:
    """Accept or reject each received batch whole; store the items of accepted ones.

    A batch is accepted when its body is a JSON array of at most 100 elements
    and every element parses, passes the log rules and links to a known
    conversation when it names one.  Every received row is decided on its own,
    copies included.  ``stage`` may write the parsed items to a table and
    return its read-back, so the batch verdicts and the stored rows share one
    parse instead of repeating it.
    """
    b = batch_items(batches).withColumn("batch_row", F.monotonically_increasing_id())
    b = b.withColumn("body_ok", parse_json_text(F.col("body")).isNotNull())
    candidates = b.where(F.col("items").isNotNull() & (F.col("item_count") <= MAX_BATCH_ITEMS))
    items = parse_items(spread(candidates.select("batch_row", "batch_id", "received_at",
                                                 F.posexplode("items").alias("item_index", "e"))))
    items = items.withColumn("reasons", reasons_of(*log_rules(items)))
    items = check_conversation_links(items, parent_ids)
    # An item whose cost the log table cannot hold would be lost, so it rejects its batch too.
    items = with_cost(items, prices)
    items = items.withColumn("item_ok", F.col("parse_ok") & (F.size("reasons") == 0)
                             & ~F.coalesce(F.col("cost_overflow"), F.lit(False))
                             & F.coalesce(F.col("link_found"), F.lit(True)))
    items = items.withColumn("batch_ok", F.min(F.col("item_ok").cast("int"))
                             .over(Window.partitionBy("batch_row")) == 1)
    if stage is not None:
        items = stage(items, "batch_items")
    verdicts = items.groupBy("batch_row").agg(F.bool_and("item_ok").alias("all_ok"))
    decided = b.join(verdicts, "batch_row", "left")
    reason = (F.when(~F.col("body_ok"), F.lit("unparseable"))
               .when(F.col("items").isNull(), F.lit("not_array"))
               .when(F.col("item_count") > MAX_BATCH_ITEMS, F.lit("oversized"))
               .when(~F.coalesce(F.col("all_ok"), F.lit(True)), F.lit("bad_item")))
    decided = decided.select("batch_id", "received_at", F.col("item_count").cast("int"),
                             reason.isNull().alias("accepted"), reason.alias("reason"))
    decided = decided.withColumn(
        "stored_count", F.when(F.col("accepted"), F.col("item_count")).otherwise(F.lit(0)).cast("int"))
    accepted_items = (items.where("batch_ok")
                      .withColumn("record_key", F.lit(None).cast("bigint"))
                      .drop("reasons", "estimated_cost_usd", "cost_overflow"))
    stored = ingest_call_logs(accepted_items, prices, parent_ids,
                              id_parts=["batch_id", "received_at", "item_index"])
    return BatchResult(decided, stored)


def batch_rejection_report(decisions: DataFrame) -> DataFrame:
    """Rejected batches and their lost items per received date and first failing reason."""
    rejected = decisions.where(~F.col("accepted"))
    lost = F.when(F.col("reason").isin("unparseable", "not_array"), F.lit(0)).otherwise(F.col("item_count"))
    return (rejected.groupBy(F.to_date("received_at").alias("received_date"), "reason")
            .agg(F.count(F.lit(1)).alias("batches"), F.sum(lost).cast("bigint").alias("items_lost"))
            .orderBy("received_date", "reason"))


WIRE_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"


def to_wire_payloads(call_logs: DataFrame) -> DataFrame:
    """The JSON body a sender posts for each record; parsing it gives the record back.

    NULL fields are left out, metadata is always an object ({} when NULL),
    times are UTC ISO text cut to the millisecond.
    """
    def wire(field: str) -> Column:
        c = F.col(field)
        if field in TIMESTAMP_FIELDS:
            return F.date_format(c, WIRE_TIME_FORMAT).alias(field)
        if field in OBJECT_FIELDS:
            return F.coalesce(F.try_parse_json(c), F.parse_json(F.lit("{}"))).alias(field)
        return c.alias(field)

    return call_logs.select("record_key", F.to_json(F.struct(*[wire(f) for f in PAYLOAD_FIELDS])).alias("body"))
