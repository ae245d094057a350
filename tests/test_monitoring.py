"""Name replacement, live session spend, request peaks and order-independent streams on small rows."""

import datetime as dt
import os
import tempfile
import time

from pyspark.sql import functions as F
from callscope.operators.ingest import ingest_call_logs
from callscope.plans import jobs, monitoring
from callscope.streaming import dedupe
from callscope.streaming.common import read_stream
from tests.rows import frame, prices, ts


def test_request_peak_spans_time_slices(spark):
    times = ["09:59:30", "10:00:10", "10:00:29.999999", "10:00:30", "12:00:00"]
    rows = [{"record_key": i, "session_id": "s", "request_timestamp": ts(f"2026-03-01 {t}"),
             "received_at": ts("2026-03-02 00:00:00")} for i, t in enumerate(times)]
    got = monitoring.session_request_peaks(frame(spark, "call_logs", rows + rows[:2])).collect()
    assert [(r.requests, r.peak_requests) for r in got] == [(5, 3)]
    start = monitoring.session_request_peaks(frame(spark, "call_logs", rows)).select(F.unix_seconds("peak_start"))
    assert start.first()[0] == int(ts("2026-03-01 09:59:30").timestamp())


def test_dedupe_keeps_first_received_when_it_lands_last(spark):
    scratch = tempfile.mkdtemp(prefix="dedupe-test-")
    for part, minute in enumerate((20, 5, 40)):
        row = {"record_key": 1, "session_id": str(minute), "received_at": ts(f"2026-03-01 10:{minute:02d}:00")}
        frame(spark, "call_logs", [row]).coalesce(1).write.parquet(f"{scratch}/staged{part}")
        [name] = [n for n in os.listdir(f"{scratch}/staged{part}") if n.endswith(".parquet")]
        os.makedirs(f"{scratch}/landing", exist_ok=True)
        os.link(f"{scratch}/staged{part}/{name}", f"{scratch}/landing/{part}.parquet")
        os.utime(f"{scratch}/landing/{part}.parquet", (1_700_000_000 + part, 1_700_000_000 + part))
    stream = read_stream(spark, f"{scratch}/landing", "call_logs", max_files_per_trigger=1, glob="*.parquet")
    dedupe.stream_dedupe_retries(stream, f"{scratch}/out", dt.timedelta(days=1)).awaitTermination()
    assert [r.session_id for r in dedupe.read_deduplicated(spark, f"{scratch}/out").collect()] == ["5"]


def test_full_texts_of_stored_logs_cross_no_shuffle(spark):
    logs = frame(spark, "call_logs", [{"record_key": 1, "received_at": ts("2026-03-01 10:00:00")}])
    parents = spark.range(3).select(F.col("id").cast("string").alias("parent_id"))
    stored = ingest_call_logs(logs, prices(spark), parents.hint("merge"), spread_input=False).stored
    plan = stored._jdf.queryExecution().optimizedPlan().toString()
    above = plan.split("Join LeftOuter, (_link_key")[0]
    assert "input_text" not in above and "output_text" not in above


def test_live_session_spend_equals_report(spark, sf001):
    columns = ["session_id", "calls", "total_tokens", "total_cost_usd", "last_request"]
    live = jobs.stream_session_spend(spark, sf001).select(*columns)
    report = jobs.session_spend(spark, sf001).select(*columns)
    assert live.exceptAll(report).count() == 0 and report.exceptAll(live).count() == 0
