"""Ingest conversations, their updates, messages and call logs as streams together.

Records may reach the job before the conversation they belong to.  A keyed state holds them until
the conversation is created and passes later ones on at once, so the order of arrival does not
change what is stored.  Everything else happens outside the state with the code of the batch jobs:
records are validated, redacted and priced before it, so only finished rows wait, and conversations
are folded after it from the creates and patches that the state keeps.

A conversation with very many records would keep one task busy, so its records are dealt to
several slots, each of which learns of the create.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from callscope.functions.ids import canonical_uuid
from callscope.operators.conversations import SNAPSHOT_COLUMNS, build_conversation_snapshot
from callscope.operators.ingest import STORED_LOG_COLUMNS, ingest_call_logs, with_open_links
from callscope.operators.messages import MESSAGE_COLUMNS, ingest_chat_messages
from callscope.operators.validation import validate_creates, validate_patches
from callscope.sources.tables import (CONVERSATION_SCHEMA, INFERENCE_LOG_SCHEMA, INPUT_SCHEMAS, MESSAGE_SCHEMA,
                                      schema_of)
from callscope.streaming.common import read_batches, run, write_batch

SLOTS = 4
CHANGES = ("chat_creates", "chat_patches")
# A record on its way: the table it belongs to, its content as JSON, and the rules it failed.
RECORD_SCHEMA = "conversation_id string, slot int, table string, record string, reasons array<string>"
JSON_TIMES = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
# Keys of records that belong to no conversation start with this sign.
ALONE = "~"
WAITING = "unknown_conversation"
Record = Row("conversation_id", "slot", "table", "record", "reasons")
REJECT_SCHEMA = "table string, conversation_id string, record string, reasons array<string>, batch_id int"


class ConversationGate(StatefulProcessor):
    """Passes the records of created conversations and holds the others.

    A held record is also passed on once with the reason ``unknown_conversation``, which stands
    for as long as its conversation is missing.  When creates or patches arrive, all those of the
    conversation so far are passed on together, since patches may come in any order.
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.created = handle.getValueState("created", "created boolean")
        self.changes = handle.getListState("changes", "table string, record string")
        self.waiting = handle.getListState("waiting", "table string, record string")

    def handleInputRows(self, key, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        def passed(records, reasons=()):
            return (Record(*key, table, record, list(reasons)) for table, record in records)

        arrived = []
        for row in rows:
            if row.reasons:
                yield Record(*key, row.table, row.record, row.reasons)
            else:
                arrived.append((row.table, row.record))
        changes = [r for r in arrived if r[0] in CHANGES]
        records = [r for r in arrived if r[0] not in CHANGES]
        known = key[0].startswith(ALONE) or self.created.exists()
        if not known and any(table == "chat_creates" for table, _ in changes):
            known = True
            self.created.update((True,))
            yield from passed(self.waiting.get())
            self.waiting.clear()
        # Only the first slot keeps changes; the others need no more than the news of the create.
        if changes and key[1] == 0:
            self.changes.appendList(changes)
            yield from passed(self.changes.get() if known else changes, [] if known else [WAITING])
        if records and not known:
            self.waiting.appendList(records)
        yield from passed(records, [] if known else [WAITING])

    def close(self) -> None:
        pass


def _records(df: DataFrame, table: str, slot: Column, conversation_id: Column, reasons: Column | None = None) -> DataFrame:
    content = F.to_json(F.struct(*[F.col(c) for c in df.columns if c != "reasons"]), JSON_TIMES)
    return df.select(conversation_id.alias("conversation_id"), slot.cast("int").alias("slot"), F.lit(table).alias("table"),
                     content.alias("record"),
                     (F.array().cast("array<string>") if reasons is None else reasons).alias("reasons"))


def live_records(creates: DataFrame, patches: DataFrame, messages: DataFrame, logs: DataFrame,
                 prices: DataFrame) -> DataFrame:
    """All four inputs as one table of finished records, rejects included.

    Records that name no conversation, and rejects, need no state; they get keys of their own
    that spread over all tasks.
    """
    link = F.col("conversation_id")
    slot = F.pmod(F.xxhash64("record_key", "created_at"), F.lit(SLOTS))
    alone = F.concat(F.lit(ALONE), F.pmod(F.xxhash64("record_key"), F.lit(1 << 10)).cast("string"))
    every_slot = F.explode(F.sequence(F.lit(0), F.lit(SLOTS - 1)))
    stored_messages = ingest_chat_messages(with_open_links(messages))
    stored_logs = ingest_call_logs(with_open_links(logs), prices)
    parts = [_records(stored_messages.messages, "messages", slot, link),
             _records(stored_logs.stored, "inference_logs", slot, F.coalesce(link, alone)),
             _records(stored_messages.rejects, "messages", F.lit(0), alone, F.col("reasons")),
             _records(stored_logs.rejects, "inference_logs", F.lit(0), alone, F.col("reasons"))]
    for table, checked in (("chat_creates", validate_creates(creates)), ("chat_patches", validate_patches(patches))):
        valid, invalid = checked.where("valid").drop("valid"), checked.where("NOT valid").drop("valid")
        if table == "chat_creates":
            parts.append(_records(valid, table, F.lit(0), F.coalesce(canonical_uuid(link), link)).withColumn("slot", every_slot))
        else:
            parts.append(_records(valid, table, F.lit(0), F.coalesce(link, F.lit("none"))))
        parts.append(_records(invalid, table, F.lit(0), F.coalesce(F.concat(F.lit(ALONE), link), F.lit(ALONE)), F.col("reasons")))
    records = parts[0]
    for part in parts[1:]:
        records = records.unionByName(part)
    return records


def _content(records: DataFrame, table: str, schema, columns: list[str]) -> DataFrame:
    read = F.from_json("record", schema, JSON_TIMES)
    return records.where((F.col("table") == table) & (F.size("reasons") == 0)).select(read.alias("r")).select(
        *[F.col("r")[c].alias(c) for c in columns])


def live_sink(out: str):
    """Write what the state passed on: the three tables and the rejects of one micro-batch."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        write_batch(_content(batch, "inference_logs", schema_of(INFERENCE_LOG_SCHEMA), STORED_LOG_COLUMNS),
                    f"{out}/inference_logs", batch_id, ["request_date"])
        write_batch(_content(batch, "messages", schema_of(MESSAGE_SCHEMA), MESSAGE_COLUMNS), f"{out}/messages", batch_id)
        creates, patches = (_content(batch, table, schema_of(INPUT_SCHEMAS[table]), schema_of(INPUT_SCHEMAS[table]).fieldNames())
                            for table in CHANGES)
        write_batch(build_conversation_snapshot(creates, patches).conversations, f"{out}/conversations", batch_id)
        write_batch(batch.where(F.size("reasons") > 0).select("table", "conversation_id", "record", "reasons"),
                    f"{out}/rejects", batch_id)
        batch.unpersist()

    return sink


def stream_ingest_live_chats(creates: DataFrame, patches: DataFrame, messages: DataFrame, logs: DataFrame,
                             prices: DataFrame, out: str, trigger: dict | None = None):
    """Start ingesting the four streams into the tables below ``out``."""
    records = live_records(creates, patches, messages, logs, prices)
    gated = records.groupBy("conversation_id", "slot").transformWithState(
        ConversationGate(), RECORD_SCHEMA, "Append", "None")
    return run(gated, "live_chats", f"{out}/_checkpoints", live_sink(out), trigger)


def read_live_table(spark: SparkSession, out: str, table: str) -> DataFrame:
    """The stored ``inference_logs`` or ``messages``, or the latest state of all ``conversations``."""
    schema, columns = {"inference_logs": (INFERENCE_LOG_SCHEMA, STORED_LOG_COLUMNS), "messages": (MESSAGE_SCHEMA, MESSAGE_COLUMNS),
                       "conversations": (CONVERSATION_SCHEMA, SNAPSHOT_COLUMNS)}[table]
    rows = read_batches(spark, f"{out}/{table}")
    if rows is None:
        return spark.createDataFrame([], schema_of(schema)).select(*columns)
    if table == "conversations":
        latest = rows.groupBy("id").agg(F.max_by(F.struct(*columns), "batch_id").alias("latest"))
        return latest.select("latest.*")
    return rows.select(*columns)


def read_live_rejects(spark: SparkSession, out: str) -> DataFrame:
    """Records that failed a rule or whose conversation has not been created, as JSON with reasons."""
    rejects = read_batches(spark, f"{out}/rejects")
    if rejects is None:
        return spark.createDataFrame([], REJECT_SCHEMA).drop("batch_id")
    known = read_live_table(spark, out, "conversations").select(canonical_uuid(F.col("id")).alias("known_id"))
    held = F.array_contains("reasons", WAITING)
    return rejects.join(known, held & (F.col("conversation_id") == F.col("known_id")), "left_anti").drop("batch_id")


def stored_records(spark: SparkSession, out: str) -> DataFrame:
    """One row per stored conversation, message and call log."""
    empty = F.lit(None)
    conversations, messages, logs = (read_live_table(spark, out, t) for t in ("conversations", "messages", "inference_logs"))
    return (conversations.select(F.lit("conversations").alias("table"), empty.cast("long").alias("record_key"),
                                 F.col("id").alias("conversation_id"), "status", "created_at")
            .unionByName(messages.select(F.lit("messages").alias("table"), "record_key", "conversation_id",
                                         empty.cast("string").alias("status"), "created_at"))
            .unionByName(logs.select(F.lit("inference_logs").alias("table"), "record_key", "conversation_id", "status",
                                     "created_at")))
