"""Rules checked on small hand-built rows, including odd ones."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from callscope.functions.ids import canonical_uuid, is_uuid_text
from callscope.functions.redaction import redact_pii, was_redacted
from callscope.functions.text import derive_latency, preview
from callscope.operators.pricing import with_cost
from callscope.operators.validation import validate_logs
from tests.rows import frame, prices, ts

COST_CASES = [
    ("openai", "gpt-4o-mini", 1000, 1000, Decimal("0.00075000")),
    ("openai", "gpt-4o-mini-2024-07-18", 1000, 1000, Decimal("0.02000000")),
    ("openai", "gpt-4", 1000, 1000, Decimal("0.01000000")),
    ("openai", "", 1000, 1000, Decimal("0.01000000")),
    ("OpenAI", "gpt-4o", 1000, None, Decimal("0.00500000")),
    ("openai", "GPT-4O", 1000, 1000, None),
    ("openai", "gpt-4o", None, None, None),
    ("openai", "gpt-4o", 0, 0, Decimal("0E-8")),
    ("google", "gemini-1.5-flash", 3, 0, Decimal("0.00000023")),
    ("huggingface", "Qwen/Qwen2.5-7B-Instruct", 10, 10, None),
]


def test_cost_cases(spark):
    rows = [dict(record_key=i, provider=p, model=m, prompt_tokens=a, completion_tokens=b)
            for i, (p, m, a, b, _) in enumerate(COST_CASES)]
    got = {r.record_key: r.estimated_cost_usd for r in
           with_cost(frame(spark, "call_logs", rows), prices(spark)).collect()}
    for i, case in enumerate(COST_CASES):
        assert got[i] == case[4], case


def test_cost_overflow_is_flagged(spark):
    rows = [dict(record_key=1, provider="openai", model="o1", prompt_tokens=2_000_000_000,
                 completion_tokens=2_000_000_000)]
    r = with_cost(frame(spark, "call_logs", rows), prices(spark)).collect()[0]
    assert r.estimated_cost_usd is None and r.cost_overflow


# Made-up personal data for the redaction rules.
REDACTION_CASES = [
    ("mail a.b@example.com now", "mail [EMAIL] now"),
    ("555-123-4567", "[PHONE]"),
    ("(555) 123-4567", "([PHONE]"),
    ("+1 555-123-4567", "+[PHONE]"),
    ("5551234567@example.com", "[EMAIL]"),
    ("123-45-6789", "[SSN]"),
    ("4111111111111111", "[CREDIT_CARD]"),
    ("4111 1111 1111 1111", "4111 1111 1111 1111"),
    ("999.999.999.999", "[IP_ADDRESS]"),
    ("", ""),
    ("digits ١٢٣-٤٥-٦٧٨٩ are unicode", "digits [SSN] are unicode"),
]


def test_redaction_cases(spark):
    df = spark.createDataFrame([(a,) for a, _ in REDACTION_CASES] + [(None,)], "t string")
    out = df.select(redact_pii(F.col("t")).alias("r"), was_redacted(F.col("t"), redact_pii(F.col("t"))).alias("w")).collect()
    for (given, want), row in zip(REDACTION_CASES, out):
        assert row.r == want, given
        assert row.w == (given != want)
    assert out[-1].r is None and out[-1].w is False


def test_previews(spark):
    df = spark.createDataFrame([("a" * 200,), ("é" * 250,), ("",), (None,), ("😀" * 201,)], "t string")
    out = [r[0] for r in df.select(preview(F.col("t"))).collect()]
    assert out[0] == "a" * 200
    assert out[1] == "é" * 200 + "…"
    assert out[2] is None and out[3] is None
    assert out[4] == "😀" * 200 + "…"
    kept = df.select(preview(F.col("t"), empty_as_null=False)).collect()
    assert kept[2][0] == ""


def test_latency_rules(spark):
    rows = [
        dict(record_key=1, latency_ms=0, request_timestamp=ts("2026-03-01 10:00:00"),
             response_timestamp=ts("2026-03-01 10:00:05")),
        dict(record_key=2, request_timestamp=ts("2026-03-01 10:00:00"),
             response_timestamp=ts("2026-03-01 10:00:01.001900")),
        dict(record_key=3, request_timestamp=ts("2026-03-01 10:00:00.001500"),
             response_timestamp=ts("2026-03-01 10:00:00")),
        dict(record_key=4, request_timestamp=ts("2026-03-01 10:00:00")),
    ]
    df = frame(spark, "call_logs", rows)
    got = {r.record_key: r.l for r in df.select("record_key", derive_latency(
        F.col("latency_ms"), F.col("request_timestamp"), F.col("response_timestamp")).alias("l")).collect()}
    assert got == {1: 0, 2: 1001, 3: -1, 4: None}


def test_validation_reasons(spark):
    base = dict(session_id="s", provider="openai", model="m", request_timestamp=ts("2026-03-01 10:00:00"))
    rows = [
        dict(base, record_key=1),
        dict(base, record_key=2, status="SUCCESS"),
        dict(base, record_key=3, status=" success"),
        dict(record_key=4, conversation_id="not-a-uuid"),
        dict(base, record_key=5, conversation_id=""),
        dict(base, record_key=6, conversation_id="{0A0B0C0D-1111-2222-3333-444455556666}"),
        dict(base, record_key=7, conversation_id="urn:uuid:0a0b0c0d111122223333444455556666"),
        dict(base, record_key=8, session_id=""),
    ]
    got = {r.record_key: r.reasons for r in validate_logs(frame(spark, "call_logs", rows)).collect()}
    assert got[1] == [] and got[5] == [] and got[6] == [] and got[7] == [] and got[8] == []
    assert got[2] == ["bad_status"] and got[3] == ["bad_status"]
    assert got[4] == ["missing_session_id", "missing_provider", "missing_model",
                      "missing_request_timestamp", "bad_conversation_id"]


def test_uuid_forms(spark):
    forms = ["0A0B0C0D-1111-2222-3333-444455556666", "0a0b0c0d111122223333444455556666",
             "{0a0b0c0d-1111-2222-3333-444455556666}", "urn:uuid:0a0b0c0d-1111-2222-3333-444455556666",
             "0a0b0c0d-1111-2222-3333-44445555666", "0a0b0c0d-11112222-3333-444455556666", ""]
    df = spark.createDataFrame([(f,) for f in forms], "c string")
    out = df.select(is_uuid_text(F.col("c")).alias("ok"), canonical_uuid(F.col("c")).alias("id")).collect()
    assert [r.ok for r in out] == [True, True, True, True, False, False, False]
    assert {r.id for r in out[:4]} == {"0a0b0c0d-1111-2222-3333-444455556666"}


def _stored(spark, rows):
    base = dict(provider="openai", model="m", status="success",
                request_timestamp=ts("2026-03-01 10:00:00"))
    df = frame(spark, "call_logs", [dict(base, **r) for r in rows])
    return df.withColumn("estimated_cost_usd", F.lit(None).cast("decimal(10,8)")) \
             .withColumn("request_date", F.to_date("request_timestamp"))
