"""Job entry points: each reads the input tables below a folder and returns a DataFrame.

Every function here has the signature ``(spark, base)``, where ``base`` is
the folder holding the input tables as ``<name>.parquet``.  They compose the
operators into the jobs a data team runs.  Range parameters default to the
whole history; callers pass their own bounds.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callscope.streaming.common import remove_own_folder
from callscope.operators import captures as capture_ops
from callscope.operators import conversations as conv_ops
from callscope.operators import entities as entity_ops
from callscope.operators import erasure
from callscope.operators import events as event_ops
from callscope.operators import learned_names
from callscope.operators import message_index
from callscope.operators import messages as msg_ops
from callscope.operators import providers as prov_ops
from callscope.operators import sse as sse_ops
from callscope.operators import topics
from callscope.functions.ids import canonical_uuid
from callscope.operators.conversations import build_conversation_snapshot, conversation_ids
from callscope.operators.ingest import IngestResult, ingest_call_logs
from callscope.operators.validation import validate_conversation_changes as _validate_changes
from callscope.operators.validation import validate_logs as _validate_logs
from callscope.operators.validation import validate_messages as _validate_messages
from callscope.functions.redaction import redact_pii as redact_pii_col
from callscope.functions.text import derive_latency as derive_latency_col
from callscope.functions.text import preview
from callscope.operators.pricing import resolve_prices as resolve_prices_op
from callscope.operators.pricing import with_cost
from callscope.plans import dashboard, metrics, monitoring, reports, usage
from callscope.session import ensure_session_settings, new_work_dir, spread
from callscope.sources import archive
from callscope.sources import payloads as payload_ops
from callscope.sources import storage
from callscope.sources.tables import Tables
from callscope.streaming import conversations as stream_conversations
from callscope.streaming import dedupe as stream_dedupe
from callscope.streaming import events as stream_events
from callscope.streaming import fold as stream_fold
from callscope.streaming import ingest as stream_ingest
from callscope.streaming import live as stream_live
from callscope.streaming import live_chats
from callscope.streaming.common import read_stream


class Pipeline:
    """The shared front half of the jobs over one folder of input tables."""

    def __init__(self, spark: SparkSession, base: str):
        ensure_session_settings(spark)
        self.spark = spark
        self.tables = Tables(spark, base)
        self._snapshot = None
        self._ingest = None

    @property
    def snapshot(self):
        if self._snapshot is None:
            self._snapshot = build_conversation_snapshot(self.tables.chat_creates,
                                                         self.tables.chat_patches)
        return self._snapshot

    @property
    def conversations(self) -> DataFrame:
        return self.snapshot.conversations

    @property
    def ingest(self) -> IngestResult:
        if self._ingest is None:
            self._ingest = ingest_call_logs(self.tables.call_logs, self.tables.price_list,
                                            conversation_ids(self.conversations))
        return self._ingest

    @property
    def stored_logs(self) -> DataFrame:
        """The inference log rows as ingestion stores them (26 columns)."""
        return self.ingest.stored

    @property
    def metric_ingest(self) -> IngestResult:
        """Ingestion for jobs that never read the text previews (no spreading of the input)."""
        if getattr(self, "_metric_ingest", None) is None:
            self._metric_ingest = ingest_call_logs(self.tables.call_logs, self.tables.price_list,
                                                   conversation_ids(self.conversations),
                                                   spread_input=False)
        return self._metric_ingest

    @property
    def metric_logs(self) -> DataFrame:
        """The stored log rows for aggregates that never read the text previews."""
        return self.metric_ingest.stored

    @property
    def parent_ids(self) -> DataFrame:
        return conversation_ids(self.conversations)

    @property
    def message_ingest(self) -> msg_ops.MessageIngest:
        if getattr(self, "_messages", None) is None:
            self._messages = msg_ops.ingest_chat_messages(self.tables.chat_messages, self.parent_ids)
        return self._messages

    @property
    def messages(self) -> DataFrame:
        return self.message_ingest.messages

    @property
    def metric_messages(self) -> DataFrame:
        """Stored message keys and links, for counts that never read the content."""
        return self.messages.select("record_key", "conversation_id", "role", "created_at",
                                    "sequence_num")


def model_cost_report(spark: SparkSession, base: str) -> DataFrame:
    """Per provider and model over all stored calls: calls, latency, errors, tokens, cost."""
    return metrics.model_cost_report(Pipeline(spark, base).metric_logs)


def metrics_summary(spark: SparkSession, base: str, since=None, until=None,
                    provider: str | None = None) -> DataFrame:
    """One-row summary of stored calls in a range (default: all history): counts, latency mean and exact percentiles, tokens, cost, error rate."""
    return metrics.metrics_summary(Pipeline(spark, base).metric_logs, since, until, provider)


def latency_timeseries(spark: SparkSession, base: str, since=None, until=None,
                       interval: str = "1 hour", provider: str | None = None) -> DataFrame:
    """Mean latency per time bucket for the latency chart; sub-hour intervals bucket by the minute, others as named."""
    return metrics.latency_timeseries(Pipeline(spark, base).metric_logs, since, until, interval, provider)


def throughput_timeseries(spark: SparkSession, base: str, since=None, until=None) -> DataFrame:
    """Stored calls per UTC hour, as a double, oldest first."""
    return metrics.throughput_timeseries(Pipeline(spark, base).metric_logs, since, until)


def error_timeseries(spark: SparkSession, base: str, since=None, until=None) -> DataFrame:
    """Percent of calls per UTC hour whose status is 'error'; cancelled and timed-out calls count only in the denominator."""
    return metrics.error_timeseries(Pipeline(spark, base).metric_logs, since, until)


def provider_breakdown(spark: SparkSession, base: str, since=None, until=None) -> DataFrame:
    """Per provider and model in a range: calls, mean latency, error rate, tokens and cost, busiest first."""
    return metrics.provider_breakdown(Pipeline(spark, base).metric_logs, since, until)


def provider_distribution(spark: SparkSession, base: str, since=None, until=None) -> DataFrame:
    """Stored calls per provider string as sent, for the provider share chart."""
    return metrics.provider_distribution(Pipeline(spark, base).metric_logs, since, until)


def hourly_metrics(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Hourly roll-up over all stored logs, written partitioned by date and read back."""
    out = out or new_work_dir(spark, "hourly-metrics")
    rollup = metrics.hourly_metrics(Pipeline(spark, base).metric_logs)
    storage.write_parquet(rollup.withColumn("date", F.to_date("hour")), f"{out}/hourly_metrics", ["date"])
    schema = rollup.withColumn("date", F.to_date("hour")).schema
    return spark.read.schema(schema).parquet(f"{out}/hourly_metrics").select(*metrics.HOURLY_COLUMNS)


def flag_error_rate(spark: SparkSession, base: str, since=None, until=None,
                    threshold: float = 5.0) -> DataFrame:
    """The range's and each model's error rate, marked unhealthy when strictly above the threshold."""
    return metrics.flag_error_rate(Pipeline(spark, base).metric_logs, since, until, threshold)


def recent_logs(spark: SparkSession, base: str, limit: int = 20) -> DataFrame:
    """The newest stored calls (at most 100) with their key figures and redacted previews.

    The newest deliveries are found on the preview-free ingestion; only those
    raw rows (a broadcast semi join on record key and arrival time, at most
    ``limit`` keys) are ingested again with their previews, so redaction runs
    on a handful of rows rather than the whole table.
    """
    if limit > metrics.MAX_RECENT:
        raise ValueError(f"limit must be at most {metrics.MAX_RECENT}")
    p = Pipeline(spark, base)
    newest = (p.metric_logs.orderBy(*metrics.newest_order()).limit(limit)
              .select("record_key", F.col("created_at").alias("received_at")).distinct())
    raw = p.tables.call_logs.join(F.broadcast(newest), ["record_key", "received_at"], "left_semi")
    picked = ingest_call_logs(raw, p.tables.price_list, p.parent_ids, spread_input=False).stored
    return metrics.recent_logs(picked, limit)

def validate_logs(spark: SparkSession, base: str) -> DataFrame:
    """Every received call log with its validity and the failed rules."""
    return _validate_logs(Tables(spark, base).call_logs).select(
        "record_key", "received_at", "valid", "reasons")


def validate_messages(spark: SparkSession, base: str) -> DataFrame:
    """Every received message with its validity, failed rules and defaulted sequence number."""
    return _validate_messages(Tables(spark, base).chat_messages).select(
        "record_key", "received_at", "valid", "reasons", "sequence_num")


def validate_conversation_changes(spark: SparkSession, base: str) -> DataFrame:
    """Every conversation create and patch with its validity and failed rules."""
    t = Tables(spark, base)
    return _validate_changes(t.chat_creates, t.chat_patches)


def reject_reason_counts(spark: SparkSession, base: str) -> DataFrame:
    """Daily counts of rejected call logs per validation reason."""
    checked = _validate_logs(Tables(spark, base).call_logs).where(~F.col("valid"))
    return (checked.select(F.to_date("received_at").alias("received_date"),
                           F.explode("reasons").alias("reason"))
            .groupBy("received_date", "reason").agg(F.count(F.lit(1)).alias("rows"))
            .orderBy("received_date", "reason"))


# --- ingestion and storage ---------------------------------------------------

def ingest_call_logs_job(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Ingest call logs: write the stored table (partitioned by date) and rejects, read it back."""
    p = Pipeline(spark, base)
    out = out or new_work_dir(spark, "ingest-call-logs")
    storage.store_inference_logs(p.stored_logs, f"{out}/inference_logs")
    storage.write_parquet(p.ingest.rejects, f"{out}/rejects")
    return storage.read_inference_logs(spark, f"{out}/inference_logs")


def build_conversation_snapshot_job(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Fold creates and patches; write the conversations table and the rejects."""
    p = Pipeline(spark, base)
    out = out or new_work_dir(spark, "conversations")
    storage.write_parquet(p.snapshot.conversations, f"{out}/conversations")
    storage.write_parquet(p.snapshot.rejects, f"{out}/rejects")
    return storage.read_conversations(spark, f"{out}/conversations")


def ingest_chat_messages_job(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Validate and redact messages; write the messages table and the rejects."""
    p = Pipeline(spark, base)
    out = out or new_work_dir(spark, "messages")
    storage.store_messages(p.messages, f"{out}/messages")
    storage.write_parquet(p.message_ingest.rejects, f"{out}/rejects")
    return storage.read_messages(spark, f"{out}/messages")


# --- conversation reads ------------------------------------------------------

def _first_conversation_id(p: Pipeline) -> str | None:
    """The id of the most recently updated conversation (one value to the driver)."""
    row = (p.conversations.orderBy(F.col("updated_at").desc(), F.col("id").asc())
           .select("id").first())
    return row["id"] if row else None


def get_conversation(spark: SparkSession, base: str, conversation_id: str | None = None) -> DataFrame:
    """One conversation by id; by default the most recently updated one."""
    p = Pipeline(spark, base)
    if conversation_id is None:
        conversation_id = _first_conversation_id(p)
    return conv_ops.get_conversation(p.conversations, conversation_id)


def list_conversations(spark: SparkSession, base: str, session_id: str | None = None,
                       status: str | None = None, limit: int = 50, offset: int = 0) -> DataFrame:
    """A page of conversations, optionally of one session and status, most recently updated first."""
    return conv_ops.list_conversations(Pipeline(spark, base).conversations, session_id, status,
                                       limit, offset)


def _busiest_conversation_id(rows: DataFrame) -> str | None:
    """The conversation id with the most rows (one value to the driver)."""
    row = (rows.where(F.col("conversation_id").isNotNull())
           .groupBy("conversation_id").count()
           .orderBy(F.col("count").desc(), F.col("conversation_id")).first())
    return row["conversation_id"] if row else None


def conversation_messages(spark: SparkSession, base: str, conversation_id: str | None = None,
                          stored: str | None = None) -> DataFrame:
    """All stored messages of one conversation; by default the one with the most messages.

    ``stored`` names a folder that ``ingest_chat_messages_job`` wrote; it is then read instead of
    ingesting the received messages again.
    """
    if stored:
        messages = storage.read_messages(spark, f"{stored}/messages")
        return msg_ops.conversation_messages(messages, conversation_id or _busiest_conversation_id(messages))
    p = Pipeline(spark, base)
    if conversation_id is None:
        conversation_id = _busiest_conversation_id(p.metric_messages)
    # Only this conversation's rows are ingested (and so redacted).
    raw = p.tables.chat_messages.where(canonical_uuid(F.col("conversation_id")) == F.lit(conversation_id))
    messages = msg_ops.ingest_chat_messages(raw, p.parent_ids).messages
    return msg_ops.conversation_messages(messages, conversation_id)


def _logs_of_conversation(logs: DataFrame, conversation_id: str | None) -> DataFrame:
    return (logs.where(F.col("conversation_id") == F.lit(conversation_id))
                .orderBy(F.col("request_timestamp").desc(), F.col("record_key").asc())
                .select("record_key", *storage.public_logs(logs).columns)
                .withColumn("estimated_cost_usd", F.col("estimated_cost_usd").cast("double")))


def conversation_logs(spark: SparkSession, base: str, conversation_id: str | None = None,
                      stored: str | None = None) -> DataFrame:
    """All stored calls of one conversation, newest first; by default the busiest one.

    ``stored`` names a folder that ``ingest_call_logs_job`` wrote; it is then read instead of
    ingesting the received calls again.
    """
    if stored:
        logs = storage.read_inference_logs(spark, f"{stored}/inference_logs")
        return _logs_of_conversation(logs, conversation_id or _busiest_conversation_id(logs))
    p = Pipeline(spark, base)
    if conversation_id is None:
        conversation_id = _busiest_conversation_id(p.metric_logs)
    # Only this conversation's rows are ingested (and so redacted).
    raw = p.tables.call_logs.where(canonical_uuid(F.col("conversation_id")) == F.lit(conversation_id))
    logs = ingest_call_logs(raw, p.tables.price_list, p.parent_ids, spread_input=False).stored
    return _logs_of_conversation(logs, conversation_id)


def search_messages(spark: SparkSession, base: str, text: str = "[EMAIL]") -> DataFrame:
    """Stored messages containing a text, ignoring case; by default redacted e-mail addresses."""
    return msg_ops.search_messages(Pipeline(spark, base).messages, text)


def search_stored_messages(spark: SparkSession, base: str, text: str = "[EMAIL]", stored: str | None = None) -> DataFrame:
    """Stored messages containing a text, found by an index of character triples.

    ``stored`` names a folder that ``message_index.store_searchable_messages`` wrote; without it the
    received messages are stored and indexed first.
    """
    if stored is None:
        stored = new_work_dir(spark, "searchable-messages")
        message_index.store_searchable_messages(Pipeline(spark, base).messages, stored)
    return message_index.search_stored_messages(spark, stored, text)


def number_messages(spark: SparkSession, base: str) -> DataFrame:
    """Zero-based arrival position of each distinct received message within its conversation."""
    return msg_ops.number_messages(Tables(spark, base).chat_messages)


def conversation_titles(spark: SparkSession, base: str) -> DataFrame:
    """A title per conversation: the trimmed start (50 characters) of its first user message, else 'Untitled'."""
    p = Pipeline(spark, base)
    return msg_ops.conversation_titles(p.conversations, p.messages)


def conversation_context(spark: SparkSession, base: str) -> DataFrame:
    """For each stored user message, the conversation history up to it, as sent to a model or restored on resume."""
    return msg_ops.conversation_context(Pipeline(spark, base).messages)


def conversation_rollup(spark: SparkSession, base: str) -> DataFrame:
    """One line per conversation: state, message and call counts, tokens, cost and last activity."""
    p = Pipeline(spark, base)
    return msg_ops.conversation_rollup(p.conversations, p.messages, p.metric_logs)


def check_references(spark: SparkSession, base: str) -> DataFrame:
    """Every call log and message naming a conversation, and whether that conversation exists."""
    p = Pipeline(spark, base)
    return msg_ops.check_references(p.tables.call_logs, p.tables.chat_messages, p.parent_ids)


def cascade_delete(spark: SparkSession, base: str, ids: list[str] | None = None,
                   out: str | None = None) -> DataFrame:
    """Delete conversations and write new snapshots of the three tables.

    ``ids`` defaults to the conversations their users cancelled.  Returns the
    surviving messages and the logs (links cleared where deleted).
    """
    p = Pipeline(spark, base)
    if ids is None:
        doomed = p.conversations.where(F.col("status") == "cancelled").select("id")
    else:
        doomed = spark.createDataFrame([(i,) for i in ids], "id string")
    convs, msgs, logs = msg_ops.cascade_delete(p.conversations, p.messages, p.stored_logs, doomed)
    out = out or new_work_dir(spark, "cascade-delete")
    storage.write_parquet(convs, f"{out}/conversations")
    storage.write_parquet(msgs, f"{out}/messages")
    storage.store_inference_logs(logs, f"{out}/inference_logs")
    kept_msgs = storage.read_messages(spark, f"{out}/messages")
    kept_logs = storage.read_inference_logs(spark, f"{out}/inference_logs")
    return (kept_msgs.select(F.lit("messages").alias("table"), "record_key", "conversation_id")
            .unionByName(kept_logs.select(F.lit("inference_logs").alias("table"), "record_key",
                                          "conversation_id")))


def export_public_records(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Write the public JSON shapes of logs, messages and conversations; return the log export."""
    p = Pipeline(spark, base)
    out = out or new_work_dir(spark, "export")
    public = storage.public_logs(p.stored_logs)
    storage.write_json_lines(public, f"{out}/inference_logs")
    storage.write_json_lines(p.messages.drop("record_key"), f"{out}/messages")
    storage.write_json_lines(p.conversations.drop("metadata"), f"{out}/conversations")
    # The written export, read back with its schema, rather than a second ingestion.
    return storage.read_json_lines(spark, f"{out}/inference_logs", public.schema)


# --- events -------------------------------------------------------------------

def derive_events(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Events of conversation creation and stored calls; writes the events table."""
    p = Pipeline(spark, base)
    events = event_ops.derive_events(p.conversations, p.metric_ingest.logs)
    out = out or new_work_dir(spark, "events")
    storage.write_parquet(event_ops.events_table(events), f"{out}/events")
    stored = storage.read_events(spark, f"{out}/events")
    if stored.where(F.col("processed")).limit(1).count():
        raise RuntimeError("a newly derived event is already marked processed")
    return events.select(*event_ops.EVENT_COLUMNS)


def pending_events(spark: SparkSession, base: str) -> DataFrame:
    """Queued events never acknowledged, oldest first, for replay after an outage."""
    t = Tables(spark, base)
    return event_ops.pending_events(t.event_envelopes, t.event_acks)


def retain_recent_events(spark: SparkSession, base: str, keep: int = 10_000) -> DataFrame:
    """The newest queue entries, as a queue bounded to ``keep`` entries retains them."""
    return event_ops.retain_recent_events(Tables(spark, base).event_envelopes, keep)


# --- provider captures -------------------------------------------------------

def _captures(spark: SparkSession, base: str) -> DataFrame:
    return Tables(spark, base).provider_captures


def normalize_chat_completions(spark: SparkSession, base: str) -> DataFrame:
    """Reply text, usage and finish reason of captured non-streamed chat-completion responses."""
    return prov_ops.normalize_chat_completions(_captures(spark, base))


def normalize_content_blocks(spark: SparkSession, base: str) -> DataFrame:
    """Reply text, usage and stop reason of captured non-streamed content-block responses."""
    return prov_ops.normalize_content_blocks(_captures(spark, base))


def normalize_candidates(spark: SparkSession, base: str) -> DataFrame:
    """Reply text and usage of captured non-streamed candidate-style responses."""
    return prov_ops.normalize_candidates(_captures(spark, base))


def normalize_errors(spark: SparkSession, base: str) -> DataFrame:
    """Status and error fields of captured failed, cancelled and timed-out calls."""
    return prov_ops.normalize_errors(_captures(spark, base))


def build_chat_requests(spark: SparkSession, base: str) -> DataFrame:
    """The chat-completion request body behind each capture, and the one input text that gets logged."""
    return prov_ops.build_chat_requests(_captures(spark, base))


def split_system_prompt(spark: SparkSession, base: str) -> DataFrame:
    """The system prompt and remaining turns a content-block provider receives."""
    return prov_ops.split_system_prompt(_captures(spark, base))


def build_parts_history(spark: SparkSession, base: str) -> DataFrame:
    """The prompt and parts-style history a candidate-style provider receives."""
    return prov_ops.build_parts_history(_captures(spark, base))


def extract_stream_chunks(spark: SparkSession, base: str) -> DataFrame:
    """Raw server-sent-event fragments turned into ordered chunks with text deltas and usage."""
    return sse_ops.extract_stream_chunks(Tables(spark, base).stream_fragments)


def fold_streamed_calls(spark: SparkSession, base: str) -> DataFrame:
    """Per streamed capture: first-token time, chunk count, text and usage rebuilt from its fragments."""
    t = Tables(spark, base)
    return sse_ops.fold_streamed_calls(t.provider_captures, t.stream_fragments)


def _normalized(t: Tables) -> prov_ops.CaptureResult:
    captures = t.provider_captures
    return prov_ops.normalize_provider_captures(
        captures, sse_ops.fold_streamed_calls(captures, t.stream_fragments))


def normalize_provider_captures(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Log payloads of every supported capture; captures of other providers are written as rejects."""
    result = _normalized(Tables(spark, base))
    out = out or new_work_dir(spark, "captures")
    storage.write_parquet(result.rejects, f"{out}/rejects")
    return result.payloads


def ingest_provider_captures(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Store captured provider calls as inference logs and chat messages; returns one row per stored call.

    Writes ``inference_logs``, ``messages`` and the ``rejects`` of both.
    """
    p = Pipeline(spark, base)
    out, scratch = out or new_work_dir(spark, "ingest-captures"), new_work_dir(spark, "capture-payloads")
    # Logs and messages are both made of the payloads, whose unredacted texts stay on disk only meanwhile.
    try:
        normalized = _normalized(p.tables)
        storage.write_parquet(normalized.payloads, f"{scratch}/payloads")
        result = capture_ops.ingest_captures(spark.read.parquet(f"{scratch}/payloads"), normalized.rejects,
                                             p.tables.provider_captures, p.tables.price_list, p.parent_ids)
        storage.store_inference_logs(result.logs, f"{out}/inference_logs")
        storage.write_parquet(result.messages, f"{out}/messages")
        storage.write_parquet(result.rejects, f"{out}/rejects")
        storage.write_parquet(result.message_rejects, f"{out}/message_rejects")
    finally:
        remove_own_folder(spark, scratch)
    return capture_ops.stored_captures(storage.read_inference_logs(spark, f"{out}/inference_logs"))


def calls_to_messages(spark: SparkSession, base: str) -> DataFrame:
    """The user and assistant messages a chat server stores for each captured call of a conversation."""
    t = Tables(spark, base)
    return prov_ops.calls_to_messages(_normalized(t).payloads, t.provider_captures)


def available_models(spark: SparkSession, base: str, enabled: list[str] | None = None) -> DataFrame:
    """Catalogue models a chat client can offer, given the enabled providers in their order."""
    return prov_ops.available_models(Tables(spark, base).model_catalog, enabled)


# --- payload batches and wire payloads ---------------------------------------

def parse_log_payloads(spark: SparkSession, base: str) -> DataFrame:
    """Every element of each received JSON batch, read leniently into the typed payload fields."""
    return payload_ops.parse_log_payloads(Tables(spark, base).payload_batches)


def _staging(spark: SparkSession, folder: str):
    """A stage function writing an intermediate table below ``folder`` and reading it back."""
    def stage(df: DataFrame, name: str) -> DataFrame:
        storage.write_parquet(df, f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")
    return stage


@contextmanager
def _batch_result(spark: SparkSession, base: str) -> Iterator[payload_ops.BatchResult]:
    """The decided batches.  Their parsed items, with unredacted texts, stay on disk only inside the block."""
    p, folder = Pipeline(spark, base), new_work_dir(spark, "batch-items")
    try:
        yield payload_ops.ingest_payload_batches(p.tables.payload_batches, p.tables.price_list,
                                                 p.parent_ids, stage=_staging(spark, folder))
    finally:
        remove_own_folder(spark, folder)


def ingest_payload_batches(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Decide every received batch; store accepted items and record every batch's verdict."""
    out = out or new_work_dir(spark, "payload-batches")
    with _batch_result(spark, base) as result:
        storage.write_parquet(result.batches, f"{out}/batch_verdicts")
        storage.store_inference_logs(result.stored.stored, f"{out}/inference_logs")
    verdicts = spark.read.parquet(f"{out}/batch_verdicts")
    return verdicts.select("batch_id", "received_at", "item_count", "accepted", "stored_count")


def batch_rejection_report(spark: SparkSession, base: str) -> DataFrame:
    """Rejected batches and the items they lost, per arrival date and first failing reason."""
    out = new_work_dir(spark, "batch-rejections")
    with _batch_result(spark, base) as result:
        storage.write_parquet(result.batches, f"{out}/batch_verdicts")
    return payload_ops.batch_rejection_report(spark.read.parquet(f"{out}/batch_verdicts"))


def to_wire_payloads(spark: SparkSession, base: str) -> DataFrame:
    """The JSON body a sender posts for each received call log."""
    return payload_ops.to_wire_payloads(Tables(spark, base).call_logs)


# --- reports ------------------------------------------------------------------

def session_spend(spark: SparkSession, base: str) -> DataFrame:
    """Calls, errors, tokens and cost per client session over all history, costliest first."""
    return reports.session_spend(Pipeline(spark, base).metric_ingest.logs)


def daily_model_spend(spark: SparkSession, base: str) -> DataFrame:
    """Daily calls, priced calls, token sums and cost per provider and model, for billing reconciliation."""
    return reports.daily_model_spend(Pipeline(spark, base).metric_logs)


def unpriced_models(spark: SparkSession, base: str) -> DataFrame:
    """Provider and model names the price list cannot price, with the calls they cover."""
    p = Pipeline(spark, base)
    return reports.unpriced_models(p.metric_logs, p.tables.price_list)


def error_breakdown(spark: SparkSession, base: str) -> DataFrame:
    """Non-successful calls per provider, status, error code and HTTP status, with first and last times."""
    return reports.error_breakdown(Pipeline(spark, base).metric_logs)


def streaming_ttft_stats(spark: SparkSession, base: str) -> DataFrame:
    """First-token time and chunk counts of successful streamed calls per provider and model."""
    return reports.streaming_ttft_stats(Pipeline(spark, base).metric_logs)


def approx_latency_percentiles(spark: SparkSession, base: str) -> DataFrame:
    """Sketch-based latency percentiles per provider and model, mergeable and cheap on very large tables."""
    return reports.approx_latency_percentiles(Pipeline(spark, base).metric_logs)


def approx_distinct_sessions(spark: SparkSession, base: str) -> DataFrame:
    """Calls and an estimated number of distinct sessions per request date and provider."""
    valid = _validate_logs(Tables(spark, base).call_logs).where("valid")
    return reports.approx_distinct_sessions(valid)


def late_arrival_report(spark: SparkSession, base: str) -> DataFrame:
    """How late call logs arrive after their request time, per request date, to size streaming delays."""
    return reports.late_arrival_report(Tables(spark, base).call_logs)


def _texts(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return reports.text_sources(t.call_logs, t.chat_messages)


def pii_exposure_report(spark: SparkSession, base: str) -> DataFrame:
    """How often each kind of personal data appears in stored texts, per text source."""
    return reports.pii_exposure_report(_texts(spark, base))


def redact_pii(spark: SparkSession, base: str) -> DataFrame:
    """Every stored text with personal data replaced by fixed placeholders, and whether anything changed."""
    return reports.redact_pii_texts(_texts(spark, base))


def build_previews(spark: SparkSession, base: str) -> DataFrame:
    """Previews of every stored text after redaction."""
    texts = spread(_texts(spark, base)).withColumn("redacted", redact_pii_col(F.col("text")))
    is_message = F.col("source") == "chat_messages.content"
    return texts.select("source", "record_key", "received_at",
                        F.when(is_message, preview(F.col("redacted"), empty_as_null=False))
                         .otherwise(preview(F.col("redacted"))).alias("preview"))


def model_labels(spark: SparkSession, base: str) -> DataFrame:
    """Two short labels per model name, for grouping and display."""
    return reports.model_labels(Tables(spark, base).call_logs)


def http_request_counts(spark: SparkSession, base: str) -> DataFrame:
    """Requests to the collector's API per method, raw path and status code."""
    return reports.http_request_counts(Tables(spark, base).http_requests)


def http_latency_histogram(spark: SparkSession, base: str) -> DataFrame:
    """Cumulative request-duration histogram per API path in seconds, with the default bounds."""
    return reports.http_latency_histogram(Tables(spark, base).http_requests)


def derive_latency(spark: SparkSession, base: str) -> DataFrame:
    """Latency of each received call: the supplied value, else the exact request-to-response gap."""
    logs = Tables(spark, base).call_logs
    return logs.select("record_key", "received_at",
                       derive_latency_col(F.col("latency_ms"), F.col("request_timestamp"),
                                          F.col("response_timestamp")).alias("latency_ms"))


def estimate_cost(spark: SparkSession, base: str) -> DataFrame:
    """Estimated cost of each received call with a provider and model, and whether it overflows the column."""
    t = Tables(spark, base)
    logs = t.call_logs.where(F.col("provider").isNotNull() & F.col("model").isNotNull())
    return with_cost(logs, t.price_list).select(
        "record_key", "received_at", "estimated_cost_usd", F.col("cost_overflow").alias("overflow"))


def resolve_prices(spark: SparkSession, base: str) -> DataFrame:
    """The price entry that applies to each provider and model pair seen in the call logs."""
    t = Tables(spark, base)
    return resolve_prices_op(t.call_logs, t.price_list)


def filter_time_range(spark: SparkSession, base: str, since=None, until=None,
                      preset: str | None = None, now=None) -> DataFrame:
    """Stored calls in a range: a preset, else the bounds.

    ``until`` defaults to ``now`` and ``since`` to 24 hours before it.  Without any argument these
    are the seven days up to the latest stored request time, which also stands in for ``now``.
    """
    if preset is None and since is None and until is None and now is None:
        preset = "7d"
    p = Pipeline(spark, base)
    logs = p.stored_logs
    if now is None:
        now = logs.agg(F.max("request_timestamp")).first()[0]
    if now is None:
        return logs.limit(0).select("record_key", "created_at", "request_timestamp", "provider", "model")
    return (metrics.filter_time_range(logs, since, until, preset, now)
            .select("record_key", "created_at", "request_timestamp", "provider", "model"))


def filter_provider(spark: SparkSession, base: str, provider: str | None = "openai") -> DataFrame:
    """Stored calls of one provider (exact match), or all when none is given."""
    return (metrics.filter_provider(Pipeline(spark, base).metric_logs, provider)
            .select("record_key", "created_at", "request_timestamp", "provider", "model"))


def dashboard_snapshot(spark: SparkSession, base: str, since=None, until=None) -> DataFrame:
    """All six dashboard panels for a range, from one read of the stored logs, as one long table."""
    return dashboard.dashboard_snapshot(Pipeline(spark, base).metric_logs, since, until)


# --- streams (bounded runs over the input folder) ----------------------------

def _stream_out(spark: SparkSession, name: str, out: str | None) -> str:
    return out or new_work_dir(spark, name)


def _finish(queries) -> None:
    for q in queries if isinstance(queries, tuple) else (queries,):
        q.awaitTermination()
        if q.exception() is not None:
            raise RuntimeError(str(q.exception()))


def stream_ingest_call_logs(spark: SparkSession, base: str, out: str | None = None,
                            trigger: dict | None = None) -> DataFrame:
    """Ingest call_logs read as a stream; returns the stored log table once the input is consumed."""
    p = Pipeline(spark, base)
    out = _stream_out(spark, "stream-ingest", out)
    stream = read_stream(spark, base, "call_logs")
    _finish(stream_ingest.stream_ingest_call_logs(stream, p.tables.price_list, p.conversations,
                                                  _known_conversations(spark, base), out, trigger or {"availableNow": True}))
    return stream_ingest.read_stored_logs(spark, out)


def stream_hourly_metrics(spark: SparkSession, base: str, out: str | None = None,
                          trigger: dict | None = None) -> DataFrame:
    """Keep the hourly rollup current from call_logs read as a stream; returns the rollup."""
    p = Pipeline(spark, base)
    out = _stream_out(spark, "stream-hourly", out)
    stream = read_stream(spark, base, "call_logs")
    _finish(stream_ingest.stream_hourly_metrics(stream, p.tables.price_list, _known_conversations(spark, base), out,
                                                trigger or {"availableNow": True}))
    return stream_ingest.read_hourly_metrics(spark, out)


def stream_consume_events(spark: SparkSession, base: str, out: str | None = None,
                          trigger: dict | None = None) -> DataFrame:
    """Consume event_envelopes read as a stream; returns one row per acknowledged event."""
    out = _stream_out(spark, "stream-consume", out)
    stream = read_stream(spark, base, "event_envelopes")
    _finish(stream_events.stream_consume_events(stream, out, trigger=trigger or {"availableNow": True}))
    return stream_events.consumed_events(spark, out)


def stream_publish_events(spark: SparkSession, base: str, out: str | None = None,
                          trigger: dict | None = None) -> DataFrame:
    """Publish the events of created conversations and stored calls, read as streams."""
    out = _stream_out(spark, "stream-publish", out)
    _finish(stream_events.stream_publish_events(
        read_stream(spark, base, "chat_creates"), read_stream(spark, base, "call_logs"), Tables(spark, base).price_list,
        _known_conversations(spark, base), out, trigger or {"availableNow": True}))
    return stream_events.read_queue(spark, out)


def stream_fold_chunks(spark: SparkSession, base: str, out: str | None = None,
                       trigger: dict | None = None) -> DataFrame:
    """Fold stream_fragments read as a stream; calls still open at its end are folded too."""
    t = Tables(spark, base)
    out = _stream_out(spark, "stream-fold", out)
    stream = read_stream(spark, base, "stream_fragments")
    _finish(stream_fold.stream_fold_chunks(stream, t.provider_captures, out,
                                           trigger or {"availableNow": True}))
    return stream_fold.fold_with_open_calls(t.provider_captures, t.stream_fragments, out)


def stream_dedupe_retries(spark: SparkSession, base: str, out: str | None = None,
                          trigger: dict | None = None) -> DataFrame:
    """Drop repeated deliveries of call_logs read as a stream, keeping the first received."""
    out = _stream_out(spark, "stream-dedupe", out)
    stream = read_stream(spark, base, "call_logs")
    _finish(stream_dedupe.stream_dedupe_retries(stream, out, trigger=trigger or {"availableNow": True}))
    return stream_dedupe.read_deduplicated(spark, out)


def _known_conversations(spark: SparkSession, base: str):
    """A function that reads the ids of all conversations created by the time it is called."""
    return lambda: Pipeline(spark, base).parent_ids


def _live_inputs(spark: SparkSession, base: str) -> tuple:
    return read_stream(spark, base, "call_logs"), Tables(spark, base).price_list, _known_conversations(spark, base)


def stream_error_alerts(spark: SparkSession, base: str, out: str | None = None,
                        threshold: float = 5.0, min_calls: int = 20,
                        trigger: dict | None = None) -> DataFrame:
    """Provider hours whose error rate exceeds the threshold, kept current from a stream."""
    out = _stream_out(spark, "stream-alerts", out)
    _finish(stream_live.stream_error_alerts(*_live_inputs(spark, base), out, threshold, min_calls,
                                            trigger or {"availableNow": True}))
    return stream_live.current_error_alerts(spark, out, threshold, min_calls)


def stream_provider_breakdown(spark: SparkSession, base: str, out: str | None = None,
                              trigger: dict | None = None) -> DataFrame:
    """Per-provider-and-model figures kept current from a stream of call logs."""
    out = _stream_out(spark, "stream-breakdown", out)
    _finish(stream_live.stream_provider_breakdown(*_live_inputs(spark, base), out,
                                                  trigger or {"availableNow": True}))
    return stream_live.current_provider_breakdown(spark, out)


def _default_names(spark: SparkSession, base: str) -> list[tuple[str, str]]:
    """Persons of the built-in list, and the places in the ``nation`` table."""
    places = spark.read.parquet(f"{base}/nation.parquet").select("n_name").distinct().collect()
    persons = [("PERSON", f"{given} {last}") for given in entity_ops.GIVEN_NAMES for last in entity_ops.SURNAMES]
    return persons + [("LOCATION", r.n_name) for r in places]


def redact_entities(spark: SparkSession, base: str, entities: list[str] | None = None,
                    names: dict | None = None, detector=None,
                    known_names: list[tuple[str, str]] | None = None) -> DataFrame:
    """Every stored text without the chosen types of entities.

    Persons and places are those in ``names``, or what the ``detector`` finds.  With neither, they
    are learned from the texts: ``known_names`` (pairs of type and name; by default a built-in list)
    tell which surroundings names have, and other names in such surroundings are replaced too.
    """
    texts = spread(_texts(spark, base).where(F.col("text").isNotNull()))
    texts = texts.withColumn("redacted", F.col("text"))
    wanted = entity_ops.DEFAULT_ENTITIES if entities is None else entities
    if names is None and detector is None:
        folder = new_work_dir(spark, "learned-names")
        known = [(kind, name) for kind, name in (known_names or _default_names(spark, base)) if kind in wanted]
        storage.write_parquet(learned_names.count_mentions(texts), f"{folder}/mentions")
        learned = learned_names.learn_names(spark.read.parquet(f"{folder}/mentions"), learned_names.name_list(texts, known))
        storage.write_parquet(learned, f"{folder}/names")
        texts = learned_names.replace_learned_names(texts, "redacted", spark.read.parquet(f"{folder}/names"))
        # Listed names of another form than two capitalised words are replaced as listed.
        names = {kind: [n for k, n in known if k == kind and not learned_names.is_plain_name(n)] for kind in wanted}
    texts = texts.withColumn("redacted", entity_ops.redact_entities(F.col("redacted"), entities, names, detector))
    return texts.select("source", "record_key", "received_at", "redacted",
                        F.coalesce(F.col("text") != F.col("redacted"), F.lit(False)).alias("was_redacted"))


def delivery_repeat_report(spark: SparkSession, base: str) -> DataFrame:
    """How many received call logs are first deliveries, sender retries or exact replays, per day."""
    return reports.delivery_repeat_report(Tables(spark, base).call_logs)


def model_latency_trend(spark: SparkSession, base: str) -> DataFrame:
    """Daily latency percentiles per provider and model with the day-over-day p95 change."""
    return reports.model_latency_trend(Pipeline(spark, base).metric_logs)


def event_lag_report(spark: SparkSession, base: str) -> DataFrame:
    """How long queued events wait for their acknowledgement, and how many still wait, per day and type."""
    t = Tables(spark, base)
    return monitoring.event_lag_report(t.event_envelopes, t.event_acks)


def session_request_peaks(spark: SparkSession, base: str) -> DataFrame:
    """The most requests each session made within any minute, to set rate limits."""
    return monitoring.session_request_peaks(Tables(spark, base).call_logs)


def conversation_cost_outliers(spark: SparkSession, base: str, factor: float = 5.0) -> DataFrame:
    """Conversations whose cost per message is far above their model's median, to find runaway chats."""
    p = Pipeline(spark, base)
    # Written once, since the medians and the comparison with them both read these rows.
    path = f"{new_work_dir(spark, 'conversation-costs')}/costs"
    costs = monitoring.costs_per_message(
        msg_ops.conversation_rollup(p.conversations, p.metric_messages, p.metric_logs), p.conversations)
    storage.write_parquet(costs, path)
    return monitoring.conversation_cost_outliers(spark.read.schema(costs.schema).parquet(path), factor)


def lost_log_report(spark: SparkSession, base: str) -> DataFrame:
    """Conversations with more assistant replies than logged successful calls, to find lost call logs."""
    p = Pipeline(spark, base)
    return monitoring.lost_log_report(p.conversations, p.metric_messages, p.metric_logs)


def mispriced_models(spark: SparkSession, base: str) -> DataFrame:
    """Models charged at another model's price, with what the closest price would have cost."""
    p = Pipeline(spark, base)
    return monitoring.mispriced_models(p.metric_logs, p.tables.price_list)


def redact_listed_names(spark: SparkSession, base: str, names: list[tuple[str, str]] | None = None) -> DataFrame:
    """Stored texts without personal data and without listed names of persons and places.

    ``names`` holds pairs of type (PERSON or LOCATION) and name; by default a built-in list of
    persons and the names in the ``nation`` table.
    """
    if names is None:
        names = _default_names(spark, base)
    texts = entity_ops.replace_names(redact_pii(spark, base), "redacted", names)

    def count(kind: str):
        return F.coalesce(F.size(F.filter("replaced", lambda k: k == kind)), F.lit(0))

    return texts.select("source", "record_key", "received_at", "redacted", count("PERSON").alias("persons"),
                        count("LOCATION").alias("locations"))


def stream_session_spend(spark: SparkSession, base: str, out: str | None = None,
                         trigger: dict | None = None) -> DataFrame:
    """Live spend per client session, kept current from a stream of call logs."""
    out = _stream_out(spark, "stream-session-spend", out)
    _finish(stream_live.stream_session_spend(*_live_inputs(spark, base), out, trigger or {"availableNow": True}))
    return stream_live.current_session_spend(spark, out)


def stream_ingest_live_chats(spark: SparkSession, base: str, out: str | None = None,
                             trigger: dict | None = None) -> DataFrame:
    """Ingest conversations, their updates, messages and call logs read as streams together.

    Returns one row per stored record once the input is consumed, whatever order it came in.
    """
    ensure_session_settings(spark)
    out = _stream_out(spark, "stream-live-chats", out)
    inputs = [read_stream(spark, base, table) for table in ("chat_creates", "chat_patches", "chat_messages", "call_logs")]
    _finish(live_chats.stream_ingest_live_chats(*inputs, Tables(spark, base).price_list, out, trigger or {"availableNow": True}))
    return live_chats.stored_records(spark, out)


def stream_conversation_snapshot(spark: SparkSession, base: str, out: str | None = None,
                                 trigger: dict | None = None) -> DataFrame:
    """Keep the conversations table current from creates and patches read as streams; returns the table."""
    ensure_session_settings(spark)
    out = _stream_out(spark, "stream-conversations", out)
    _finish(stream_conversations.stream_conversation_snapshot(
        read_stream(spark, base, "chat_creates"), read_stream(spark, base, "chat_patches"), out,
        trigger or {"availableNow": True}))
    return stream_conversations.current_conversations(spark, out)


def failure_recovery_report(spark: SparkSession, base: str) -> DataFrame:
    """How often and how soon clients get an answer after a failed call, and how often they leave, per model."""
    return usage.failure_recovery_report(Pipeline(spark, base).metric_ingest.logs)


def resent_context_report(spark: SparkSession, base: str) -> DataFrame:
    """How much of the text sent to each model is repeated history, to decide on prompt caching."""
    p = Pipeline(spark, base)
    return usage.resent_context_report(p.conversations, p.messages)


def token_speed_report(spark: SparkSession, base: str) -> DataFrame:
    """Tokens per second and longest pauses of streamed answers, per provider and model."""
    t = Tables(spark, base)
    return usage.token_speed_report(
        t.provider_captures, t.stream_fragments, _staging(spark, new_work_dir(spark, "token-speed")))


# A load test that ran against the collector.
LOAD_TEST_SESSION = "sess_7f3a9c0e51b24d18"


def erase_sessions(spark: SparkSession, base: str, sessions: list[str] | None = None, out: str | None = None) -> DataFrame:
    """Write the raw tables anew without everything received from some sessions; by default a load test.

    Returns one row per removed or changed row.
    """
    t = Tables(spark, base)
    erased = erasure.erase_sessions({name: getattr(t, name) for name in erasure.ROW_KEYS}, sessions or [LOAD_TEST_SESSION])
    out = out or new_work_dir(spark, "erase-sessions")
    for name, kept in erased.kept.items():
        storage.write_parquet(kept, f"{out}/{name}.parquet")
    return erased.report


# The longest time range that the dashboard offers.
DAYS_IN_STORE = 7


def archive_logs(spark: SparkSession, base: str, cutoff: dt.date | None = None, out: str | None = None) -> DataFrame:
    """Store the call logs, move those before a date into a compact archive, and count both per date.

    By default the last seven days up to the latest request stay in the store.
    """
    out = out or new_work_dir(spark, "archive-logs")
    batches = f"{out}/inference_logs"
    storage.store_inference_logs(Pipeline(spark, base).stored_logs, f"{batches}/batch_id=0")
    if cutoff is None:
        latest = storage.read_inference_logs(spark, f"{batches}/batch_id=0").agg(F.max("request_date")).first()[0]
        cutoff = (latest or dt.date.min + dt.timedelta(DAYS_IN_STORE)) - dt.timedelta(DAYS_IN_STORE)
    archive.archive_logs(spark, batches, out, cutoff)
    return archive.logs_by_tier(spark, batches, out)


def conversation_topics(spark: SparkSession, base: str) -> DataFrame:
    """What conversations are about, with the calls and cost of each topic, to see what the chat is used for."""
    p = Pipeline(spark, base)
    of_conversation, terms = topics.conversation_topics(p.messages, _staging(spark, new_work_dir(spark, "conversation-topics")))
    return topics.topic_report(p.conversations, p.metric_logs, of_conversation, terms)
