"""Remove everything received from chosen client sessions from the raw tables.

A record belongs to a session by its session id, or by naming one of the session's conversations.
Fragments and acknowledgements follow their call or event.  Batches are JSON arrays, of which only
the items concerned go; text that is not readable as JSON is searched for the ids themselves.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callscope.functions.ids import canonical_uuid
from callscope.functions.json_text import parse_json_text
from callscope.operators.ingest import check_conversation_links

# Every place where a hyphenated UUID starts, so that ids that touch are all seen.
UUID_ANYWHERE = r"(?=([0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}))"
# What tells the rows of a table apart in the report.
ROW_KEYS = {"call_logs": "record_key", "payload_batches": "batch_id", "chat_creates": "conversation_id",
            "chat_patches": "conversation_id", "chat_messages": "record_key", "provider_captures": "call_id",
            "stream_fragments": "call_id", "event_envelopes": "event_id", "event_acks": "event_id"}


@dataclass
class Erasure:
    """The tables without what belongs to the sessions, and one row per removed or changed row."""

    kept: dict[str, DataFrame]
    report: DataFrame


def _listed(session_id: Column, sessions: list[str]) -> Column:
    return F.coalesce(session_id.isin(sessions), F.lit(False))


def _mark_records(df: DataFrame, ids: DataFrame, sessions: list[str]) -> DataFrame:
    """Add ``gone`` to rows with a ``conversation_id`` and, in most tables, a ``session_id``."""
    linked = check_conversation_links(df, ids)
    gone = F.coalesce("link_found", F.lit(False))
    if "session_id" in df.columns:
        gone = gone | _listed(F.col("session_id"), sessions)
    return linked.select(*df.columns, gone.alias("gone"))


def _mark_followers(df: DataFrame, key: str, leaders: DataFrame) -> DataFrame:
    """Add ``gone`` to rows whose ``key`` one of the removed ``leaders`` has."""
    removed = leaders.where("gone").select(F.col(key).alias("_key"), F.lit(True).alias("_gone")).distinct()
    return df.join(removed, F.col(key) == F.col("_key"), "left").select(
        *df.columns, F.coalesce("_gone", F.lit(False)).alias("gone"))


def _with_erased_ids(df: DataFrame, text: str, named: Column, ids: DataFrame) -> DataFrame:
    """Add ``erased_ids``: those of the conversation ids ``named`` in a text that are to be erased."""
    keyed = df.withColumn("named", named).withColumn("text_key", F.sha2(text, 256))
    found = (keyed.select("text_key", F.explode("named").alias("parent_id")).where("parent_id IS NOT NULL").distinct()
             .join(ids, "parent_id", "left_semi").groupBy("text_key").agg(F.collect_set("parent_id").alias("erased_ids")))
    return keyed.join(found, "text_key", "left").withColumn(
        "erased_ids", F.coalesce("erased_ids", F.array().cast("array<string>")))


def _text_of(value: Column, field: str) -> Column:
    return F.try_variant_get(value, f"$.{field}", "string")


def _ids_anywhere(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(UUID_ANYWHERE), F.lit(1))


def _belongs(value: Column, erased_ids: Column, sessions: list[str]) -> Column:
    """Whether a JSON object names a listed session or an erased conversation."""
    return _listed(_text_of(value, "session_id"), sessions) | F.coalesce(
        F.array_contains(erased_ids, canonical_uuid(_text_of(value, "conversation_id"))), F.lit(False))


def _holds_id(text: Column, sessions: list[str]) -> Column:
    holds = F.size("erased_ids") > 0
    for session in sessions:
        holds = holds | text.contains(session)
    return F.coalesce(holds, F.lit(False))


def _mark_batches(batches: DataFrame, ids: DataFrame, sessions: list[str]) -> DataFrame:
    """Add ``gone`` and ``changed``; a changed ``body`` keeps its other items as they are."""
    items = batches.withColumn("items", F.try_variant_get(parse_json_text(F.col("body")), "$", "array<variant>"))
    named = F.when(F.col("items").isNull(), _ids_anywhere(F.col("body"))).otherwise(
        F.transform("items", lambda i: canonical_uuid(_text_of(i, "conversation_id"))))
    marked = _with_erased_ids(items, "body", named, ids).withColumn(
        "of_sessions", F.transform("items", lambda i: _belongs(i, F.col("erased_ids"), sessions)))
    # Read as strings, items keep their fields in order; only strings need their quotes again.
    texts = F.zip_with(F.from_json("body", "array<string>"), "items", lambda text, item: F.when(
        text.isNull() | (F.schema_of_variant(item) == "STRING"), F.to_json(item)).otherwise(text))
    staying = F.filter(F.arrays_zip(texts.alias("text"), F.col("of_sessions").alias("gone")), lambda i: ~i["gone"])
    changed = F.coalesce(F.array_contains("of_sessions", True), F.lit(False))
    body = F.when(changed, F.concat(F.lit("["), F.array_join(staying["text"], ","), F.lit("]"))).otherwise(F.col("body"))
    return marked.select(*(body.alias(c) if c == "body" else F.col(c) for c in batches.columns),
                         (F.col("items").isNull() & _holds_id(F.col("body"), sessions)).alias("gone"),
                         changed.alias("changed"))


def _mark_envelopes(envelopes: DataFrame, ids: DataFrame, sessions: list[str]) -> DataFrame:
    event = envelopes.withColumn("event", parse_json_text(F.col("value")))
    readable = F.coalesce(F.schema_of_variant("event").startswith("OBJECT"), F.lit(False))
    event = event.withColumn("readable", readable).withColumn("payload", F.try_variant_get("event", "$.payload", "variant"))
    named = F.when(F.col("readable"), F.array(canonical_uuid(_text_of(F.col("payload"), "conversation_id")))).otherwise(
        _ids_anywhere(F.col("value")))
    gone = F.when(F.col("readable"), _belongs(F.col("payload"), F.col("erased_ids"), sessions)).otherwise(
        _holds_id(F.col("value"), sessions))
    return _with_erased_ids(event, "value", named, ids).select(*envelopes.columns, gone.alias("gone"))


def erase_sessions(tables: dict[str, DataFrame], sessions: list[str]) -> Erasure:
    """Take what belongs to ``sessions`` out of the nine raw tables named in ``ROW_KEYS``.

    Session ids are compared exactly and must not be empty; conversation ids are compared as UUID
    values.  Repeated rows are all removed and all reported.
    """
    if not all(sessions):
        raise ValueError("session ids must not be empty")
    ids = (tables["chat_creates"].where(_listed(F.col("session_id"), sessions))
           .select(canonical_uuid(F.col("conversation_id")).alias("parent_id")).where("parent_id IS NOT NULL").distinct())
    marked = {name: _mark_records(tables[name], ids, sessions)
              for name in ("call_logs", "chat_creates", "chat_patches", "chat_messages", "provider_captures")}
    marked["payload_batches"] = _mark_batches(tables["payload_batches"], ids, sessions)
    marked["event_envelopes"] = _mark_envelopes(tables["event_envelopes"], ids, sessions)
    marked["stream_fragments"] = _mark_followers(tables["stream_fragments"], "call_id", marked["provider_captures"])
    marked["event_acks"] = _mark_followers(tables["event_acks"], "event_id", marked["event_envelopes"])
    report = None
    for name, key in ROW_KEYS.items():
        changed = F.col("changed") if "changed" in marked[name].columns else F.lit(False)
        rows = marked[name].where(F.col("gone") | changed).select(
            F.lit(name).alias("table"), F.col(key).cast("string").alias("row_key"),
            F.when(changed, "changed").otherwise("removed").alias("action"))
        report = rows if report is None else report.unionByName(rows)
    return Erasure({name: df.where(~F.col("gone")).select(*tables[name].columns) for name, df in marked.items()}, report)
