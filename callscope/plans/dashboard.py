"""All six dashboard panels from one read of the stored logs.

One aggregate over the grouping sets (), (hour), (provider) and
(provider, model) computes every panel.  Percentiles are only needed for the
overall summary, so their input is masked to that set.  A grouping-sets
aggregate over no rows has no () row, so one synthetic anchor row (counted by
no aggregate) is added to keep the summary present for an empty range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callscope.operators.ingest import STORED_LOGS_CTE
from callscope.plans.metrics import PERCENTILES, SUM_COST_TYPE, in_range

SUMMARY_GID = 7          # (): hour, provider and model all rolled up
HOUR_GID = 3             # (hour)
PROVIDER_MODEL_GID = 4   # (provider, model)
PROVIDER_GID = 5         # (provider)

LONG_COLUMNS = ["panel", "bucket", "provider", "model", "metric", "value"]


def _row(panel: str, metric: str, value: Column, bucket: Column | None = None,
         provider: Column | None = None, model: Column | None = None) -> Column:
    return F.struct(
        F.lit(panel).alias("panel"),
        (bucket if bucket is not None else F.lit(None).cast("timestamp")).alias("bucket"),
        (provider if provider is not None else F.lit(None).cast("string")).alias("provider"),
        (model if model is not None else F.lit(None).cast("string")).alias("model"),
        F.lit(metric).alias("metric"),
        value.cast("double").alias("value"))


def _nullif_zero(c: Column) -> Column:
    return F.when(c != 0, c)


def dashboard_snapshot(logs: DataFrame, since=None, until=None) -> DataFrame:
    """The summary, latency, throughput, errors, providers and distribution panels as one long table."""
    cols = ["hour", "provider", "model", "status", "latency_ms", "total_tokens", "estimated_cost_usd"]
    df = (in_range(logs, since, until)
          .withColumn("hour", F.date_trunc("hour", "request_timestamp"))
          .select(*cols, F.lit(False).alias("_anchor")))
    types = dict(df.dtypes)
    # One synthetic row, counted by no aggregate, keeps the () group present
    # when the range is empty, without a second read of the logs.
    anchor = df.sparkSession.range(1).select(
        *[F.lit(None).cast(types[c]).alias(c) for c in cols], F.lit(True).alias("_anchor"))
    real = ~F.col("_anchor")
    gid = F.grouping_id("hour", "provider", "model")
    agg = df.unionByName(anchor).groupingSets(
        [[], ["hour"], ["provider"], ["provider", "model"]], "hour", "provider", "model").agg(
        gid.alias("gid"),
        F.count_if(real).alias("n"),
        F.count_if(real & (F.col("status") == "success")).alias("ok"),
        F.count_if(real & (F.col("status") == "error")).alias("err"),
        F.avg("latency_ms").alias("avg_lat"),
        F.sum("total_tokens").alias("tokens"),
        F.sum("estimated_cost_usd").cast(SUM_COST_TYPE).alias("cost"),
        F.percentile(F.when(gid == SUMMARY_GID, F.col("latency_ms")),
                     F.array(*[F.lit(p) for p in PERCENTILES])).alias("pct"))

    hour, prov, model = F.col("hour"), F.col("provider"), F.col("model")
    err_rate = F.col("err") * 100.0 / F.col("n")
    summary = F.array(
        _row("summary", "total_requests", F.col("n")),
        _row("summary", "successful_requests", F.col("ok")),
        _row("summary", "failed_requests", F.col("err")),
        _row("summary", "avg_latency_ms", _nullif_zero(F.col("avg_lat"))),
        *[_row("summary", name, _nullif_zero(F.get(F.col("pct"), i)))
          for i, name in enumerate(["p50_latency_ms", "p95_latency_ms", "p99_latency_ms"])],
        _row("summary", "total_tokens", _nullif_zero(F.col("tokens"))),
        _row("summary", "total_cost_usd", _nullif_zero(F.col("cost"))),
        _row("summary", "error_rate", F.when(F.col("n") > 0, err_rate).otherwise(F.lit(0.0))))
    panels = (F.when(F.col("gid") == SUMMARY_GID, summary)
               .when(F.col("gid") == HOUR_GID, F.array(
                  _row("latency", "value", F.coalesce(F.col("avg_lat"), F.lit(0.0)), bucket=hour),
                  _row("throughput", "value", F.col("n"), bucket=hour),
                  _row("errors", "value", err_rate, bucket=hour)))
               .when(F.col("gid") == PROVIDER_MODEL_GID, F.array(
                  _row("providers", "request_count", F.col("n"), provider=prov, model=model),
                  _row("providers", "avg_latency_ms", _nullif_zero(F.col("avg_lat")), provider=prov, model=model),
                  _row("providers", "error_rate", _nullif_zero(err_rate), provider=prov, model=model),
                  _row("providers", "total_tokens", _nullif_zero(F.col("tokens")), provider=prov, model=model),
                  _row("providers", "total_cost_usd", _nullif_zero(F.col("cost")), provider=prov, model=model)))
               .when(F.col("gid") == PROVIDER_GID, F.array(
                  _row("distribution", "request_count", F.col("n"), provider=prov))))
    kept = agg.where((F.col("gid") == SUMMARY_GID) | (F.col("n") > 0))
    return kept.select(F.inline(panels)).select(*LONG_COLUMNS)


# Independent SQL (DuckDB): the six panels over all stored logs, as separate queries unioned.
DASHBOARD_SNAPSHOT_SQL = "WITH " + STORED_LOGS_CTE + """,
s AS (SELECT count(*) AS n, count(*) FILTER (WHERE status = 'success') AS ok,
        count(*) FILTER (WHERE status = 'error') AS err, avg(latency_ms) AS a,
        quantile_cont(latency_ms, 0.5) AS p50, quantile_cont(latency_ms, 0.95) AS p95,
        quantile_cont(latency_ms, 0.99) AS p99, sum(total_tokens) AS tok, sum(estimated_cost_usd) AS cost
      FROM stored_logs),
h AS (SELECT date_trunc('hour', request_timestamp) AS b, count(*) AS n,
        count(*) FILTER (WHERE status = 'error') AS err, avg(latency_ms) AS a
      FROM stored_logs GROUP BY 1),
pm AS (SELECT provider, model, count(*) AS n, count(*) FILTER (WHERE status = 'error') AS err,
         avg(latency_ms) AS a, sum(total_tokens) AS tok, sum(estimated_cost_usd) AS cost
       FROM stored_logs GROUP BY 1, 2),
p AS (SELECT provider, count(*) AS n FROM stored_logs GROUP BY 1),
summary AS (
  SELECT unnest([
    {'m': 'total_requests', 'v': CAST(n AS DOUBLE)}, {'m': 'successful_requests', 'v': CAST(ok AS DOUBLE)},
    {'m': 'failed_requests', 'v': CAST(err AS DOUBLE)}, {'m': 'avg_latency_ms', 'v': nullif(a, 0)},
    {'m': 'p50_latency_ms', 'v': nullif(p50, 0)}, {'m': 'p95_latency_ms', 'v': nullif(p95, 0)},
    {'m': 'p99_latency_ms', 'v': nullif(p99, 0)}, {'m': 'total_tokens', 'v': CAST(nullif(tok, 0) AS DOUBLE)},
    {'m': 'total_cost_usd', 'v': CAST(nullif(cost, 0) AS DOUBLE)},
    {'m': 'error_rate', 'v': coalesce(err * 100.0 / nullif(n, 0), 0.0)}]) AS r FROM s)
SELECT 'summary' AS panel, CAST(NULL AS TIMESTAMPTZ) AS bucket, CAST(NULL AS VARCHAR) AS provider,
       CAST(NULL AS VARCHAR) AS model, r.m AS metric, r.v AS value FROM summary
UNION ALL SELECT 'latency', b, NULL, NULL, 'value', coalesce(a, 0.0) FROM h
UNION ALL SELECT 'throughput', b, NULL, NULL, 'value', CAST(n AS DOUBLE) FROM h
UNION ALL SELECT 'errors', b, NULL, NULL, 'value', err * 100.0 / n FROM h
UNION ALL SELECT 'providers', NULL, provider, model, 'request_count', CAST(n AS DOUBLE) FROM pm
UNION ALL SELECT 'providers', NULL, provider, model, 'avg_latency_ms', nullif(a, 0) FROM pm
UNION ALL SELECT 'providers', NULL, provider, model, 'error_rate', nullif(err * 100.0 / n, 0) FROM pm
UNION ALL SELECT 'providers', NULL, provider, model, 'total_tokens', CAST(nullif(tok, 0) AS DOUBLE) FROM pm
UNION ALL SELECT 'providers', NULL, provider, model, 'total_cost_usd', CAST(nullif(cost, 0) AS DOUBLE) FROM pm
UNION ALL SELECT 'distribution', NULL, provider, NULL, 'request_count', CAST(n AS DOUBLE) FROM p
"""
