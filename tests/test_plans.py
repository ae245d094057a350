"""Physical plans have the shape the jobs rely on at scale."""

import datetime as dt

from callscope.plans import dashboard, jobs
from callscope.plans.jobs import Pipeline


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_ingestion_runs_no_python(spark, sf001):
    plan = plan_text(Pipeline(spark, sf001).stored_logs)
    assert "Python" not in plan and "ArrowEval" not in plan


def test_price_arrays_are_broadcast(spark, sf001):
    plan = plan_text(Pipeline(spark, sf001).stored_logs)
    assert "BroadcastExchange" in plan


def test_flagship_scan_reads_no_texts(spark, sf001):
    df = jobs.model_cost_report(spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "input_text" not in plan and "output_text" not in plan


def test_dashboard_reads_logs_once(spark, sf001):
    df = dashboard.dashboard_snapshot(Pipeline(spark, sf001).stored_logs)
    plan = plan_text(df)
    assert plan.count("call_logs.parquet") == 1
