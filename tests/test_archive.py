"""The log archive under late logs, repeated runs and runs that broke off."""

import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from callscope.plans import jobs
from callscope.sources import archive, storage
from callscope.operators.ingest import STORED_LOG_COLUMNS


def rows_of(df):
    return Counter(map(repr, df.select(*STORED_LOG_COLUMNS).collect()))


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_dates_are_in_one_tier(spark, data_root, name):
    base = os.path.join(data_root, name)
    logs = jobs.Pipeline(spark, base).metric_logs
    latest = logs.agg(F.max("request_date")).first()[0]
    want = {r["request_date"]: (r["n"], r["cost"]) for r in logs.groupBy("request_date").agg(
        F.count("*").alias("n"), F.sum("estimated_cost_usd").cast("decimal(20,8)").alias("cost")).collect()}
    got = jobs.archive_logs(spark, base).collect()
    assert {r["request_date"]: (r["logs"], r["total_cost_usd"]) for r in got} == want and len(got) == len(want)
    assert all((r["tier"] == "archive") == (r["request_date"] < latest - dt.timedelta(7)) for r in got)


def test_no_log_is_lost_or_doubled(spark, sf001, tmp_path, monkeypatch):
    logs = jobs.Pipeline(spark, sf001).stored_logs.cache()
    batches, out = f"{tmp_path}/inference_logs", f"{tmp_path}/tiers"
    parts = [logs.where(F.pmod(F.xxhash64("record_key"), F.lit(3)) == i) for i in range(3)]
    storage.store_inference_logs(parts[0], f"{batches}/batch_id=0")
    cutoff = dt.date(2026, 3, 10)

    def check(stored):
        old, recent = archive.archived_logs(spark, out), archive.recent_logs(spark, batches, out)
        assert rows_of(old) + rows_of(recent) == rows_of(stored)
        return old, recent

    check(parts[0])
    assert archive.archive_logs(spark, batches, out, cutoff)
    old, recent = check(parts[0])
    assert old.where(F.col("request_date") >= cutoff).count() == recent.where(F.col("request_date") < cutoff).count() == 0
    assert len(old.where("request_date = DATE'2026-03-05'").inputFiles()) <= 10
    assert not archive.archive_logs(spark, batches, out, cutoff)

    # Late logs are in the store until the next run, which breaks off between its two tables.
    storage.store_inference_logs(parts[1], f"{batches}/batch_id=1")
    both = parts[0].unionByName(parts[1])
    check(both)
    write = archive._write_compact

    def broken(df, path):
        if "/recent/" in path:
            raise OSError("the run is cut off here")
        write(df, path)

    monkeypatch.setattr(archive, "_write_compact", broken)
    with pytest.raises(OSError):
        archive.archive_logs(spark, batches, out, cutoff)
    check(both)
    monkeypatch.undo()
    storage.store_inference_logs(parts[2], f"{batches}/batch_id=2")
    assert archive.archive_logs(spark, batches, out, dt.date(2026, 3, 1))
    old, recent = check(logs)
    assert recent.where(F.col("request_date") < cutoff).count() == 0 < old.count()
