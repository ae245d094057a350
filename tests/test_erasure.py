"""Erasing client sessions from the raw tables, against a plain Python version."""

import json
import os
import re
import uuid
from collections import Counter

import pytest

from callscope.operators.erasure import ROW_KEYS, erase_sessions
from callscope.plans import jobs
from callscope.sources.tables import Tables
from tests.rows import frame

ID = "0f8fad5b-d9cb-469f-a165-70867728950e"


def as_uuid(text):
    plain = re.fullmatch(r"(?:urn:uuid:)?([0-9a-fA-F-]{32,36})|\{([0-9a-fA-F-]{32,36})\}", text or "")
    return str(uuid.UUID(plain[1] or plain[2])) if plain else None


def parsed(text):
    try:
        return json.loads(text)
    except (TypeError, ValueError):
        return None


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_matches_plain_python(spark, data_root, name, tmp_path):
    base, session = os.path.join(data_root, name), jobs.LOAD_TEST_SESSION
    before = {t: [r.asDict(recursive=True) for r in getattr(Tables(spark, base), t).collect()] for t in ROW_KEYS}
    chats = {r["conversation_id"] for r in before["chat_creates"] if r["session_id"] == session}

    def belongs(record):
        return isinstance(record, dict) and (record.get("session_id") == session or as_uuid(record.get("conversation_id")) in chats)

    def in_text(text):
        return text is not None and (session in text or any(c in text for c in chats if c))

    gone = {"calls": {r["call_id"] for r in before["provider_captures"] if belongs(r)}, "events": set()}
    want, kept = Counter(), {}
    for table in sorted(ROW_KEYS, key=lambda t: t == "event_acks"):
        kept[table] = []
        for r in before[table]:
            action = None
            if table == "payload_batches":
                body = parsed(r["body"])
                if isinstance(body, list):
                    rest = [i for i in body if not belongs(i)]
                    action = "changed" if len(rest) < len(body) else None
                    r = r | {"body": rest}
                else:
                    action = "removed" if in_text(r["body"]) else None
            elif table == "event_envelopes":
                value = parsed(r["value"])
                out = belongs(value.get("payload")) if isinstance(value, dict) else in_text(r["value"])
                action = "removed" if out else None
                gone["events"] |= {r["event_id"]} if out else set()
            elif table == "stream_fragments":
                action = "removed" if r["call_id"] in gone["calls"] else None
            elif table == "event_acks":
                action = "removed" if r["event_id"] in gone["events"] else None
            else:
                action = "removed" if belongs(r) else None
            if action:
                key = r[ROW_KEYS[table]]
                want[table, None if key is None else str(key), action] += 1
            if action != "removed":
                kept[table].append(r)
    got = jobs.erase_sessions(spark, base, out=str(tmp_path)).collect()
    assert Counter(map(tuple, got)) == want and want
    for table in ROW_KEYS:
        after = [r.asDict(recursive=True) for r in getattr(Tables(spark, str(tmp_path)), table).collect()]
        if table == "payload_batches":
            for r in after:
                body = parsed(r["body"])
                r["body"] = body if isinstance(body, list) else r["body"]
        assert Counter(map(repr, after)) == Counter(map(repr, kept[table])), table


def test_other_items_of_a_batch_stay_as_they_were(spark):
    # A made-up batch with items of every JSON type.
    body = '[{"session_id":"s"},{"b":751.0,"a":"x \\" é"},"text",5,null,{"conversation_id":"%s"},[1.5]]' % ID.upper()
    tables = {name: frame(spark, name, []) for name in ROW_KEYS}
    tables["chat_creates"] = frame(spark, "chat_creates", [{"conversation_id": ID, "session_id": "s"}])
    tables["payload_batches"] = frame(spark, "payload_batches", [
        {"batch_id": 1, "body": body}, {"batch_id": 2, "body": f"[cut 0{ID}"}, {"batch_id": 3, "body": "[1, 2]"}, {"batch_id": 4}])
    erased = erase_sessions(tables, ["s"])
    assert {r["batch_id"]: r["body"] for r in erased.kept["payload_batches"].collect()} == {
        1: '[{"b":751.0,"a":"x \\" é"},"text",5,null,[1.5]]', 3: "[1, 2]", 4: None}
    assert sorted(map(tuple, erased.report.collect())) == [
        ("chat_creates", ID, "removed"), ("payload_batches", "1", "changed"), ("payload_batches", "2", "removed")]
    with pytest.raises(ValueError):
        erase_sessions(tables, [""])
