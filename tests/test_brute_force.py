"""Jobs checked against plain-Python versions of their rules on the sf0.01 rows."""

import json
import re

import pytest

from callscope.plans import jobs
from callscope.sources.tables import read_table

# The redaction rules as Python patterns, applied in order.
PY_RULES = [
    (re.compile(r"\b[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Z|a-z]{2,}\b"), "[EMAIL]"),
    (re.compile(r"\b(?:\+?1[-.\s]?)?\(?\d{3}\)?[-.\s]?\d{3}[-.\s]?\d{4}\b"), "[PHONE]"),
    (re.compile(r"\b\d{3}-\d{2}-\d{4}\b"), "[SSN]"),
    (re.compile(r"\b(?:4[0-9]{12}(?:[0-9]{3})?|5[1-5][0-9]{14}|3[47][0-9]{13}|6(?:011|5[0-9]{2})[0-9]{12})\b"), "[CREDIT_CARD]"),
    (re.compile(r"\b(?:\d{1,3}\.){3}\d{1,3}\b"), "[IP_ADDRESS]"),
]


def py_redact(text):
    for pattern, repl in PY_RULES:
        text = pattern.sub(repl, text)
    return text


def py_preview(text, empty_as_null=True):
    if text is None or (empty_as_null and text == ""):
        return None
    return text if len(text) <= 200 else text[:200] + "…"


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    """Each check runs on the sf0.01 tables and on the odd rows (nulls, repeats, repeated keys)."""
    import os
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def texts(spark, folder):
    sf001 = folder
    logs = read_table(spark, sf001, "call_logs").select("record_key", "received_at", "input_text", "output_text").collect()
    msgs = read_table(spark, sf001, "chat_messages").select("record_key", "received_at", "content").collect()
    out = []
    for r in logs:
        out.append(("call_logs.input_text", r.record_key, r.received_at, r.input_text))
        out.append(("call_logs.output_text", r.record_key, r.received_at, r.output_text))
    out += [("chat_messages.content", r.record_key, r.received_at, r.content) for r in msgs]
    return out


def test_redaction_matches_python_re(spark, folder, texts):
    sf001 = folder
    got = sorted((r.source, r.record_key, r.received_at, r.redacted, r.was_redacted)
                 for r in jobs.redact_pii(spark, sf001).collect())
    want = sorted((s, k, t, py_redact(x), py_redact(x) != x) for s, k, t, x in texts if x is not None)
    assert got == want


def test_previews_match_python(spark, folder, texts):
    sf001 = folder
    got = sorted(((r.source, r.record_key, r.received_at, r.preview) for r in jobs.build_previews(spark, sf001).collect()),
                 key=repr)
    want = sorted(((s, k, t, py_preview(None if x is None else py_redact(x), s != "chat_messages.content"))
                   for s, k, t, x in texts), key=repr)
    assert got == want


def test_exposure_counts_match_python(spark, folder, texts):
    sf001 = folder
    counts = {}
    for source, _, _, text in texts:
        if text is None:
            continue
        for (pattern, repl), kind in zip(PY_RULES, ["EMAIL", "PHONE", "SSN", "CREDIT_CARD", "IP_ADDRESS"]):
            n = len(pattern.findall(text))
            c = counts.setdefault((source, kind), [0, 0, 0])
            c[0] += 1
            c[1] += n > 0
            c[2] += n
            text = pattern.sub(repl, text)
    got = {(r.source, r.kind): [r.texts_scanned, r.texts_with_match, r.matches]
           for r in jobs.pii_exposure_report(spark, sf001).collect()}
    assert got == counts


CHAT = {"openai", "deepseek", "xai", "huggingface"}


def py_lines(frags):
    buf, out = "", []
    for _, received_at, data in frags:
        buf += data
        while "\n" in buf:
            line, buf = buf.split("\n", 1)
            out.append((received_at, line[:-1] if line.endswith("\r") else line))
    return out


def py_chunks(provider, frags):
    rows = []
    for received_at, line in py_lines(frags):
        s = line.strip()
        if not s.startswith("data: "):
            continue
        payload = s[6:].strip()
        if payload == "[DONE]":
            continue
        try:
            v = json.loads(payload)
        except ValueError:
            continue
        delta, p, c, t = "", None, None, None
        get = lambda o, *path: _path(o, path)
        if provider in CHAT:
            delta = get(v, "choices", 0, "delta", "content")
            p, c, t = (get(v, "usage", k) for k in ("prompt_tokens", "completion_tokens", "total_tokens"))
        elif provider == "anthropic":
            kind = get(v, "type")
            delta = get(v, "delta", "text") if kind == "content_block_delta" else None
            p = get(v, "message", "usage", "input_tokens") if kind == "message_start" else None
            c = get(v, "usage", "output_tokens") if kind == "message_delta" else None
        elif provider == "google":
            parts = get(v, "candidates", 0, "content", "parts")
            delta = "".join((x.get("text") or "") if isinstance(x, dict) else "" for x in parts) if isinstance(parts, list) else ""
            p, c, t = (get(v, "usageMetadata", k) for k in ("promptTokenCount", "candidatesTokenCount", "totalTokenCount"))
        else:
            return []
        rows.append((received_at, delta if isinstance(delta, str) else ("" if delta is None else json.dumps(delta)), p, c, t))
    return rows


def _path(o, path):
    for step in path:
        if isinstance(step, int):
            if not isinstance(o, list) or len(o) <= step:
                return None
        elif not isinstance(o, dict) or step not in o:
            return None
        o = o[step]
    return o


def test_stream_chunks_match_python(spark, folder):
    sf001 = folder
    frags = read_table(spark, sf001, "stream_fragments").collect()
    by_call = {}
    for r in frags:
        by_call.setdefault((r.call_id, r.provider), {})[r.seq] = (r.seq, r.received_at, r.data)
    want = []
    for (call_id, provider), seqs in by_call.items():
        for i, row in enumerate(py_chunks(provider, [seqs[k] for k in sorted(seqs)])):
            want.append((call_id, i) + row)
    got = [(r.call_id, r.line_no, r.received_at, r.delta, r.prompt_tokens, r.completion_tokens, r.total_tokens)
           for r in jobs.extract_stream_chunks(spark, sf001).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_titles_match_python(spark, folder):
    sf001 = folder
    convs = {r.id for r in jobs.build_conversation_snapshot_job(spark, sf001).collect()}
    msgs = jobs.ingest_chat_messages_job(spark, sf001).collect()
    first = {}
    for m in msgs:
        if m.role == "user":
            key = (m.sequence_num, m.created_at, m.record_key)
            if m.conversation_id not in first or key < first[m.conversation_id][0]:
                first[m.conversation_id] = (key, m.content)
    want = {}
    for cid in convs:
        text = first.get(cid, (None, ""))[1].strip()
        want[cid] = text[:50] if text else "Untitled"
    got = {r.id: r.title for r in jobs.conversation_titles(spark, sf001).collect()}
    assert got == want


def test_context_histories_match_python(spark, folder):
    sf001 = folder
    msgs = jobs.ingest_chat_messages_job(spark, sf001).collect()
    by_conv = {}
    for m in msgs:
        by_conv.setdefault(m.conversation_id, []).append(m)
    want = set()
    for cid, rows in by_conv.items():
        rows.sort(key=lambda m: (m.sequence_num, m.created_at, m.record_key))
        for pos, m in enumerate(rows):
            if m.role == "user":
                want.add((m.record_key, cid, tuple((x.role, x.content) for x in rows[:pos + 1])))
    got = {(r.record_key, r.conversation_id, tuple((h.role, h.content) for h in r.history))
           for r in jobs.conversation_context(spark, sf001).collect()}
    assert got == want


def test_search_matches_python(spark, folder):
    sf001 = folder
    msgs = jobs.ingest_chat_messages_job(spark, sf001).collect()
    want = sorted(m.record_key for m in msgs if "[email]" in m.content.lower())
    assert sorted(r.record_key for r in jobs.search_messages(spark, sf001).collect()) == want


def test_approximations_stay_within_bounds(spark, folder):
    sf001 = folder
    logs = jobs.Pipeline(spark, sf001).stored_logs.collect()
    groups = {}
    for r in logs:
        if r.latency_ms is not None:
            groups.setdefault((r.provider, r.model), []).append(r.latency_ms)
    for r in jobs.approx_latency_percentiles(spark, sf001).collect():
        values = sorted(groups.get((r.provider, r.model), []))
        assert r.latency_count == len(values)
        for q, v in [(0.5, r.approx_p50_ms), (0.95, r.approx_p95_ms), (0.99, r.approx_p99_ms)]:
            if not values:
                assert v is None
                continue
            n = len(values)
            below = sum(x < v for x in values)
            at_most = sum(x <= v for x in values)
            assert below <= (q + 0.01) * n and at_most >= (q - 0.01) * n
    from pyspark.sql import functions as F
    from callscope.operators.validation import validate_logs
    valid = validate_logs(read_table(spark, sf001, "call_logs")).where("valid")
    exact = {(r.request_date, r.provider): r.n for r in valid.groupBy(
        F.to_date("request_timestamp").alias("request_date"), "provider").agg(
        F.countDistinct("session_id").alias("n")).collect()}
    for r in jobs.approx_distinct_sessions(spark, sf001).collect():
        n = exact[(r.request_date, r.provider)]
        assert abs(r.distinct_sessions - n) <= 0.05 * n, (r, n)


def test_event_counts_follow_stored_logs(spark, folder):
    sf001 = folder
    events = jobs.derive_events(spark, sf001).collect()
    stored = jobs.Pipeline(spark, sf001).stored_logs.count()
    convs = jobs.build_conversation_snapshot_job(spark, sf001).count()
    assert sum(e.event_type != "conversation.created" for e in events) == stored
    assert sum(e.event_type == "conversation.created" for e in events) == convs
    assert all(e.log_id is not None for e in events if e.event_type != "conversation.created")


def test_cascade_delete_keeps_the_rest(spark, folder):
    sf001 = folder
    convs = jobs.build_conversation_snapshot_job(spark, sf001).collect()
    doomed = {c.id for c in convs if c.status == "cancelled"}
    rows = jobs.cascade_delete(spark, sf001).collect()
    msgs = [r for r in rows if r.table == "messages"]
    logs = [r for r in rows if r.table == "inference_logs"]
    assert not any(m.conversation_id in doomed for m in msgs)
    assert not any(l.conversation_id in doomed for l in logs)
    assert len(logs) == jobs.Pipeline(spark, sf001).stored_logs.count()
    all_msgs = jobs.ingest_chat_messages_job(spark, sf001).collect()
    assert len(msgs) == sum(m.conversation_id not in doomed for m in all_msgs)


def _trunc_ms(delta):
    us = delta // __import__("datetime").timedelta(microseconds=1)
    return us // 1000 if us >= 0 else -((-us) // 1000)


def test_fold_matches_python(spark, folder):
    sf001 = folder
    frags = read_table(spark, sf001, "stream_fragments").collect()
    captures = {r.call_id: r for r in read_table(spark, sf001, "provider_captures").collect()}
    by_call = {}
    for r in frags:
        by_call.setdefault((r.call_id, r.provider), {})[r.seq] = (r.seq, r.received_at, r.data)
    want = {}
    for (call_id, provider), seqs in by_call.items():
        cap = captures.get(call_id)
        if cap is None or not cap.is_streaming:
            continue
        events = py_chunks(provider, [seqs[k] for k in sorted(seqs)])
        texts = [e for e in events if e[1] != ""]
        last = lambda i: next((e[i] for e in reversed(events) if e[i] is not None), None)
        p, c, t = last(2), last(3), last(4)
        if cap.provider == "anthropic" and p is not None and c is not None:
            t = p + c
        failed = cap.outcome == "api_error"
        status = {"completed": "success", "api_error": "error", "network_error": "error"}.get(cap.outcome, cap.outcome)
        want[call_id] = (status, _trunc_ms(texts[0][0] - cap.request_timestamp) if texts else None,
                         None if failed else len(texts), None if failed else "".join(e[1] for e in texts),
                         p, c, t,
                         _trunc_ms(cap.response_timestamp - cap.request_timestamp) if cap.response_timestamp else None)
    got = {r.call_id: (r.status, r.first_token_ms, r.chunk_count, r.output_text, r.prompt_tokens,
                       r.completion_tokens, r.total_tokens, r.latency_ms)
           for r in jobs.fold_streamed_calls(spark, sf001).collect()}
    assert got == want


def _py_int(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, int):
        out = v
    elif isinstance(v, float) and v.is_integer():
        out = int(v)
    elif isinstance(v, str) and re.fullmatch(r"[+-]?[0-9]+", v):
        out = int(v)
    else:
        return None
    return out if -2**31 <= out < 2**31 else None


def _py_time(v):
    import datetime as dt
    if isinstance(v, bool):
        return None
    if isinstance(v, (int, float)):
        return dt.datetime.fromtimestamp(v, dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, str):
        try:
            t = dt.datetime.fromisoformat(v)
        except ValueError:
            return None
        if t.tzinfo is not None:
            t = t.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return t
    return None


STRINGS = ["conversation_id", "session_id", "provider", "model", "status", "error_code", "error_message",
           "input_text", "output_text"]
INTS = ["latency_ms", "prompt_tokens", "completion_tokens", "total_tokens", "http_status_code",
        "stream_chunks", "time_to_first_token_ms"]


def py_parse(item):
    if not isinstance(item, dict):
        return False, {}
    ok, out = True, {}
    for f in STRINGS:
        v = item.get(f)
        out[f] = v if isinstance(v, str) else None
        ok &= f not in item or v is None or isinstance(v, str)
    for f in INTS:
        v = item.get(f)
        out[f] = _py_int(v) if v is not None else None
        ok &= f not in item or v is None or out[f] is not None
    for f in ["request_timestamp", "response_timestamp"]:
        v = item.get(f)
        out[f] = _py_time(v) if v is not None else None
        ok &= f not in item or v is None or out[f] is not None
    v = item.get("is_streaming")
    out["is_streaming"] = v if isinstance(v, bool) else (False if "is_streaming" not in item else None)
    ok &= "is_streaming" not in item or isinstance(v, bool)
    for f in ["request_metadata", "response_metadata"]:
        v = item.get(f)
        out[f] = v if isinstance(v, dict) else ({} if f not in item else None)
        ok &= f not in item or isinstance(v, dict)
    if "status" not in item:
        out["status"] = "success"
    ok &= item.get("status", "x") is not None
    for f in ["session_id", "provider", "model", "request_timestamp"]:
        ok &= item.get(f) is not None
    return ok, out


def test_payload_parsing_matches_python(spark, folder):
    sf001 = folder
    batches = read_table(spark, sf001, "payload_batches").collect()
    want = {}
    for b in batches:
        try:
            body = json.loads(b.body)
        except ValueError:
            continue
        if not isinstance(body, list):
            continue
        for i, item in enumerate(body):
            want[(b.batch_id, i)] = py_parse(item)
    got = {}
    for r in jobs.parse_log_payloads(spark, sf001).collect():
        d = r.asDict()
        for f in ["request_metadata", "response_metadata"]:
            d[f] = json.loads(d[f]) if d[f] is not None else None
        got[(r.batch_id, r.item_index)] = d
    assert set(got) == set(want)
    for key, (ok, fields) in want.items():
        assert got[key]["parse_ok"] == ok, (key, got[key], fields)
        if ok:
            for f, v in fields.items():
                assert got[key][f] == v, (key, f, got[key][f], v)


def test_export_writes_public_json(spark, folder, tmp_path):
    sf001 = folder
    out = str(tmp_path / "export")
    rows = jobs.export_public_records(spark, sf001, out=out)
    logs = spark.read.json(f"{out}/inference_logs")
    assert logs.count() == rows.count()
    assert set(logs.columns) == set(rows.columns)
    assert not {"message_id", "http_status_code", "stream_chunks", "request_metadata"} & set(logs.columns)
    msgs = spark.read.json(f"{out}/messages")
    assert "record_key" not in msgs.columns and "content_preview" in msgs.columns
    convs = spark.read.json(f"{out}/conversations")
    assert "metadata" not in convs.columns
    sample = spark.read.text(f"{out}/inference_logs").first()[0]
    stamp = json.loads(sample)["request_timestamp"]
    assert "T" in stamp and (stamp.endswith("Z") or "+" in stamp[-6:])


def test_recent_logs_are_the_newest(spark, folder):
    sf001 = folder
    stored = jobs.Pipeline(spark, sf001).stored_logs.select("record_key", "request_timestamp",
                                                            "estimated_cost_usd").collect()
    stored.sort(key=lambda r: (-r.request_timestamp.timestamp(), r.record_key))
    got = jobs.recent_logs(spark, sf001).collect()
    assert [r.record_key for r in got] == [r.record_key for r in stored[:20]]
    for g, s in zip(got, stored):
        assert g.estimated_cost_usd == (float(s.estimated_cost_usd) if s.estimated_cost_usd else None)
