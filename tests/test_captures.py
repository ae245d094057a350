"""Captured provider calls as payloads, requests, messages and stored logs."""

import json
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from callscope.operators.captures import ingest_captures, stored_captures
from callscope.plans import jobs
from callscope.sources.tables import read_table
from tests.rows import frame, ts

ID = "0f8fad5b-d9cb-469f-a165-70867728950e"
SENT, ANSWERED = ts("2026-03-01 10:00:00"), ts("2026-03-01 10:00:01.5009")


def turns(*pairs):
    return [{"role": role, "content": content} for role, content in pairs]


@pytest.fixture(scope="module")
def captures(spark):
    # Made-up calls.
    def call(call_id, provider, **more):
        return {"call_id": call_id, "provider": provider, "model": "gpt-4o", "session_id": "s", "conversation_id": ID,
                "history": turns(("system", "be kind"), ("user", "mail a@b.org")), "request_timestamp": SENT,
                "response_timestamp": ANSWERED, "is_streaming": False, "outcome": "completed"} | more

    reply = {"choices": [{"message": {"content": "done"}, "finish_reason": "stop"}],
             "usage": {"prompt_tokens": 1000, "completion_tokens": 10, "total_tokens": 1010}}
    return frame(spark, "provider_captures", [
        call(1, "openai", body=json.dumps(reply)),
        call(2, "anthropic", body='{"content":[{"type":"text","text":"hi"}],"usage":{"input_tokens":3,"output_tokens":4}}'),
        call(3, "google", conversation_id=None, history=turns(("assistant", "a"), ("system", "b"), ("user", "c")), body="<html>"),
        call(4, "openai", outcome="api_error", http_status=429, error_message="slow down", body=None),
        call(5, "openai", is_streaming=True),
        call(6, "OpenAI", body=json.dumps(reply)),
        call(7, "xai", conversation_id="7c9e6679-7425-40de-944b-e07fc1f90ae7", body="{}", history=[]),
        call(8, "google", outcome="timeout", response_timestamp=None, history=turns(("user", "u"), ("assistant", "v")))])


@pytest.fixture(scope="module")
def fragments(spark):
    return frame(spark, "stream_fragments", [
        {"call_id": 5, "provider": "openai", "seq": 0, "received_at": ts("2026-03-01 10:00:00.250"),
         "data": 'data: {"choices":[{"delta":{"content":"str"}}]}\n\ndata: {"choices":[{"delta":{"content":"eam"}}]}\n\n'}])


def test_bodies_are_read_in_one_scan(spark, data_root):
    plan = jobs.normalize_provider_captures(spark, os.path.join(data_root, "sf0.01"))._jdf.queryExecution().sparkPlan()
    assert sum("FileScan" in line and "body#" in line for line in plan.toString().split("\n")) == 1


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_no_capture_is_lost_or_doubled(spark, data_root, folder):
    base, out = os.path.join(data_root, folder), tempfile.mkdtemp(prefix="captures-test-")
    stored = jobs.ingest_provider_captures(spark, base, out)
    together = stored.select("call_id").union(spark.read.parquet(f"{out}/rejects").select("call_id"))
    given = read_table(spark, base, "provider_captures").select("call_id")
    assert together.exceptAll(given).count() == given.exceptAll(together).count() == 0
    made = jobs.calls_to_messages(spark, base).count()
    assert made == spark.read.parquet(f"{out}/messages").count() + spark.read.parquet(f"{out}/message_rejects").count() > 0
    assert stored.where(F.col("input_preview").rlike("@[a-z]+\\.")).count() == 0
