"""Lookups of one conversation, the bounded event queue, and the reasons of rejected batches."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from callscope.operators.events import retain_recent_events, retention_start
from callscope.plans import jobs
from callscope.sources import storage
from callscope.sources.tables import INPUT_SCHEMAS, read_table, schema_of
from tests.rows import frame, prices, ts

ID, OTHER = "0f8fad5b-d9cb-469f-a165-70867728950e", "7c9e6679-7425-40de-944b-e07fc1f90ae7"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Input tables with two made-up conversations."""
    root = str(tmp_path_factory.mktemp("lookups"))

    def at(minute):
        return ts(f"2026-03-01 10:{minute:02}:00")

    def log(key, conversation_id, minute, **more):
        return {"record_key": key, "conversation_id": conversation_id, "session_id": "s", "provider": "openai", "model": "o1",
                "request_timestamp": at(minute), "received_at": at(minute), "input_text": "mail a@b.org"} | more

    def message(key, conversation_id, sequence_num, minute, content="text"):
        return {"record_key": key, "conversation_id": conversation_id, "role": "user", "content": content,
                "sequence_num": sequence_num, "received_at": at(minute)}

    def body(*items):
        return json.dumps([{"session_id": "s", "provider": "p", "model": "m", "request_timestamp": "2026-03-01T10:00:00Z"} | i
                           for i in items])

    tables = {
        "chat_creates": [{"conversation_id": i, "session_id": "s", "provider": "p", "model": "m", "created_at": at(0)}
                         for i in (ID, OTHER)],
        "chat_patches": [],
        "call_logs": [log(1, ID, 1), log(2, ID.upper(), 3), log(3, OTHER, 2), log(4, None, 4), log(5, ID, 3),
                      log(6, ID, 5, status="bad")],
        "chat_messages": [message(1, ID, 2, 1), message(2, ID, 1, 5), message(3, ID, 1, 4, "call 555-123-4567"),
                          message(4, OTHER, 0, 1), message(5, ID, 0, 9, None)],
        "payload_batches": [{"batch_id": 1, "received_at": at(1), "body": body({})},
                            {"batch_id": 2, "received_at": at(2), "body": body({}, {"status": "bad"}, {})},
                            {"batch_id": 3, "received_at": at(3), "body": "[{"},
                            {"batch_id": 4, "received_at": at(4), "body": body(*[{}] * 101)}],
    }
    for name, rows in tables.items():
        frame(spark, name, rows).write.parquet(f"{root}/{name}.parquet")
    prices(spark).write.parquet(f"{root}/price_list.parquet")
    return root


@pytest.mark.parametrize("from_store", [False, True])
def test_messages_of_a_conversation_come_in_order(spark, folder, tmp_path, from_store):
    if from_store:
        jobs.ingest_chat_messages_job(spark, folder, str(tmp_path))
    stored = str(tmp_path) if from_store else None
    got = jobs.conversation_messages(spark, folder, ID, stored).select("record_key", "sequence_num", "content").collect()
    assert [tuple(r) for r in got] == [(3, 1, "call [PHONE]"), (2, 1, "text"), (1, 2, "text")]
    assert jobs.conversation_messages(spark, folder, None, stored).count() == 3


@pytest.mark.parametrize("from_store", [False, True])
def test_calls_of_a_conversation_come_newest_first(spark, folder, tmp_path, from_store):
    if from_store:
        jobs.ingest_call_logs_job(spark, folder, str(tmp_path))
    stored = str(tmp_path) if from_store else None
    got = jobs.conversation_logs(spark, folder, ID, stored).select("record_key", "conversation_id", "input_preview").collect()
    assert [tuple(r) for r in got] == [(k, ID, "mail [EMAIL]") for k in (2, 5, 1)]
    assert jobs.conversation_logs(spark, folder, None, stored).count() == 3


def test_a_lookup_skips_files_without_the_conversation(spark, sf001, tmp_path):
    logs = jobs.Pipeline(spark, sf001).stored_logs.repartition(20, "conversation_id", "record_key")
    storage.store_inference_logs(logs, f"{tmp_path}/inference_logs")
    wanted = logs.where("conversation_id IS NOT NULL").select(F.max("conversation_id")).first()[0]
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        found = storage.read_inference_logs(spark, f"{tmp_path}/inference_logs").where(F.col("conversation_id") == wanted)
        assert found.count() > 0
        counting = found.groupBy().count()
        counting.collect()
        plan = counting._jdf.queryExecution().executedPlan()
        read = plan.collectLeaves().head().metrics().get("numOutputRows").get().value()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert 0 < read < logs.count() / 4


def test_batches_are_rejected_with_their_first_reason(spark, folder):
    day = dt.date(2026, 3, 1)
    assert [tuple(r) for r in jobs.batch_rejection_report(spark, folder).collect()] == [
        (day, "bad_item", 1, 3), (day, "oversized", 1, 101), (day, "unparseable", 1, 0)]


def test_only_recent_events_reach_the_sort(spark, data_root):
    for name in ("sf0.01", "odd"):
        events = read_table(spark, os.path.join(data_root, name), "event_envelopes")
        rows = sorted(events.collect(), key=lambda r: (r.enqueued_at, r.event_id), reverse=True)
        for keep in (0, 1, 100, len(rows), len(rows) + 5):
            got = [(r.enqueued_at, r.event_id) for r in retain_recent_events(events, keep).collect()]
            assert got == [(r.enqueued_at, r.event_id) for r in rows[:keep]]
        start = retention_start(events, 100)
        assert 100 <= events.where(F.unix_seconds("enqueued_at") >= start).count() < 150
    assert retain_recent_events(spark.createDataFrame([], schema_of(INPUT_SCHEMAS["event_envelopes"]))).count() == 0
