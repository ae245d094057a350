"""Rows that once ended a job, vanished or were misread."""

import datetime as dt
import os
import re

from pyspark.sql import functions as F

from callscope.functions.ids import is_uuid_text
from callscope.functions.redaction import PII_RULES, redact_pii
from callscope.functions.text import gap_ms
from callscope.plans import jobs


def test_a_gap_of_a_month_does_not_end_the_job(spark):
    times = [(dt.datetime(2026, 3, 1), dt.datetime(2026, 3, 31)), (dt.datetime(2026, 3, 1), dt.datetime(2026, 3, 1, 0, 0, 1, 999)),
             (dt.datetime(2026, 3, 1, 0, 0, 1, 999), dt.datetime(2026, 3, 1))]
    rows = spark.createDataFrame(times, "a timestamp, b timestamp").select(gap_ms(F.col("a"), F.col("b")))
    assert [r[0] for r in rows.collect()] == [None, 1000, -1000]


def test_uuid_with_a_line_break_is_none(spark):
    text = "0" * 32
    rows = spark.createDataFrame([(text,), (text + "\n",)], "u string").select(is_uuid_text(F.col("u")))
    assert [r[0] for r in rows.collect()] == [True, False]


def test_phone_next_to_an_emoji_is_redacted_as_python_does(spark):
    # Made-up numbers and addresses.
    texts = ["☎️555-123-4567", "é555-123-4567", "é555-123-4567", "mail a@b.co🙂", "x 10.0.0.1️ y", "_555-123-4567"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(redact_pii(F.col("t"))).collect()
    for text, row in zip(texts, rows):
        for kind, pattern in PII_RULES:
            text = re.sub(pattern, f"[{kind}]", text)
        assert row[0] == text


def test_range_job_honours_bounds(spark, sf001):
    since, until = dt.datetime(2026, 3, 2), dt.datetime(2026, 3, 3)
    low, high = jobs.filter_time_range(spark, sf001, since=since, until=until).agg(
        F.min("request_timestamp"), F.max("request_timestamp")).first()
    assert since <= low <= high <= until


def test_batches_store_what_they_count_and_leave_no_raw_text(spark, sf001, tmp_path):
    out = f"{tmp_path}/batches"
    verdicts = jobs.ingest_payload_batches(spark, sf001, out)
    stored = spark.read.parquet(f"{out}/inference_logs").count()
    assert stored == verdicts.agg(F.sum("stored_count")).first()[0] > 0
    work = os.path.join(spark.conf.get("spark.checkpoint.dir"), "callscope")
    assert not [d for d in os.listdir(work) if d.startswith("batch-items")]
