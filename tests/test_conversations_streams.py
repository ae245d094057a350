"""Conversation folding, server-sent-event extraction and payload parsing on hand-built rows."""

import json
from pyspark.sql import functions as F

from callscope.operators.conversations import build_conversation_snapshot
from callscope.sources.payloads import ingest_payload_batches, parse_log_payloads, to_wire_payloads
from tests.rows import frame, prices, ts

CID = "0a0b0c0d-1111-2222-3333-444455556666"


def test_patches_fold_in_order_and_move_updated_at_only_on_change(spark):
    creates = frame(spark, "chat_creates", [dict(conversation_id=CID, session_id="s", provider="openai",
                                                 model="m", title="hello", created_at=ts("2026-03-01 10:00:00"))])
    patches = frame(spark, "chat_patches", [
        dict(conversation_id=CID, patch_seq=1, patched_at=ts("2026-03-01 11:00:00"), title="renamed"),
        dict(conversation_id=CID, patch_seq=2, patched_at=ts("2026-03-01 12:00:00"), status="completed"),
        dict(conversation_id=CID, patch_seq=3, patched_at=ts("2026-03-01 13:00:00")),
        dict(conversation_id=CID, patch_seq=4, patched_at=ts("2026-03-01 14:00:00"), status="completed"),
        dict(conversation_id=CID, patch_seq=5, patched_at=ts("2026-03-01 15:00:00"), status="Completed",
             title="ignored"),
        dict(conversation_id="0a0b0c0d-1111-2222-3333-999999999999", patch_seq=1,
             patched_at=ts("2026-03-01 15:00:00"), status="active"),
    ])
    result = build_conversation_snapshot(creates, patches)
    row = result.conversations.collect()[0]
    assert (row.title, row.status, row.updated_at) == ("renamed", "completed", ts("2026-03-01 12:00:00").replace(tzinfo=None))
    reasons = sorted(tuple(r.reasons) for r in result.rejects.collect())
    assert reasons == [("bad_status",), ("unknown_conversation",)]


def test_patch_order_does_not_depend_on_row_order(spark):
    rows = [dict(conversation_id=CID, patch_seq=i, patched_at=ts(f"2026-03-01 1{i}:00:00"),
                 status=["active", "cancelled", "completed"][i % 3]) for i in range(1, 7)]
    creates = frame(spark, "chat_creates", [dict(conversation_id=CID, session_id="s", provider="p",
                                                 model="m", created_at=ts("2026-03-01 09:00:00"))])
    a = build_conversation_snapshot(creates, frame(spark, "chat_patches", rows)).conversations.collect()
    b = build_conversation_snapshot(creates, frame(spark, "chat_patches", rows[::-1]).repartition(3)).conversations.collect()
    assert a == b


def _fragments(spark, call_id, provider, pieces, start="2026-03-01 10:00:00"):
    base = ts(start)
    import datetime as dt
    return [dict(call_id=call_id, provider=provider, seq=i, received_at=base + dt.timedelta(milliseconds=10 * (i + 1)),
                 data=p) for i, p in enumerate(pieces)]


STREAM = "".join(f'data: {{"choices":[{{"delta":{{"content":"w{i} "}}}}]}}\r\n\r\n' for i in range(12)) + "data: [DONE]\n\n"


def _batch(spark, bodies):
    return frame(spark, "payload_batches", [dict(batch_id=i, received_at=ts("2026-03-02 00:00:00"), body=b)
                                            for i, b in enumerate(bodies)])


# Made-up payloads for the parsing rules.
def _item(**kw):
    item = dict(session_id="s", provider="openai", model="gpt-4o", request_timestamp="2026-03-01T10:00:00Z")
    item.update(kw)
    return item


def test_lenient_parsing(spark):
    items = [_item(latency_ms="12"), _item(latency_ms=12.0), _item(latency_ms=1.5), _item(status=None),
             _item(request_timestamp=1772323200), _item(request_timestamp="2026-03-01T10:00:00"),
             _item(unknown_key=1, request_metadata={"a": {"b": [1]}}), _item(session_id=5), 7]
    rows = parse_log_payloads(_batch(spark, [json.dumps(items)])).orderBy("item_index").collect()
    assert [r.parse_ok for r in rows] == [True, True, False, False, True, True, True, False, False]
    assert rows[0].latency_ms == 12 and rows[1].latency_ms == 12 and rows[2].latency_ms is None
    assert rows[0].status == "success" and rows[0].is_streaming is False and rows[0].request_metadata == "{}"
    assert rows[4].request_timestamp == ts("2026-03-01 00:00:00").replace(tzinfo=None)
    assert json.loads(rows[6].request_metadata) == {"a": {"b": [1]}}


def test_batches_accept_or_reject_whole(spark):
    good = [_item() for _ in range(100)]
    bodies = [json.dumps(good), json.dumps(good + [_item()]), json.dumps(good[:99] + [_item(status="ok")]),
              "[]", "", "{\"a\": 1}", "[{\"cut"]
    creates = frame(spark, "chat_creates", [])
    ids = creates.select(F.col("conversation_id").alias("parent_id"))
    result = ingest_payload_batches(_batch(spark, bodies), prices(spark), ids)
    got = {r.batch_id: (r.accepted, r.item_count, r.stored_count, r.reason)
           for r in result.batches.collect()}
    assert got[0] == (True, 100, 100, None)
    assert got[1] == (False, 101, 0, "oversized")
    assert got[2] == (False, 100, 0, "bad_item")
    assert got[3] == (True, 0, 0, None)
    assert got[4][3] == "unparseable" and got[6][3] == "unparseable" and got[5][3] == "not_array"
    assert result.stored.stored.count() == 100


def test_wire_payloads_round_trip(spark, sf001):
    from callscope.sources.tables import read_table
    logs = read_table(spark, sf001, "call_logs")
    wire = to_wire_payloads(logs).withColumn("body", F.concat(F.lit("["), F.col("body"), F.lit("]")))
    batches = wire.select(F.col("record_key").alias("batch_id"), F.current_timestamp().alias("received_at"), "body")
    parsed = parse_log_payloads(batches)
    cols = ["conversation_id", "session_id", "provider", "model", "latency_ms", "prompt_tokens",
            "completion_tokens", "total_tokens", "error_code", "error_message", "http_status_code",
            "input_text", "output_text", "stream_chunks", "time_to_first_token_ms"]
    expected = logs.dropDuplicates(["record_key"]).select(
        F.col("record_key").alias("batch_id"), *cols,
        F.coalesce("status", F.lit("success")).alias("status"),
        F.coalesce("is_streaming", F.lit(False)).alias("is_streaming"),
        F.date_trunc("millisecond", "request_timestamp").alias("request_timestamp"),
        F.date_trunc("millisecond", "response_timestamp").alias("response_timestamp"))
    got = parsed.select("batch_id", *cols, "status", "is_streaming", "request_timestamp", "response_timestamp")
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, expected.collect()), key=repr)
