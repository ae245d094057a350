"""Operational reports over the stored tables: spend, usage, errors, lateness and data quality.

Each report is one grouped aggregate (partial aggregation before the
exchange), so hot sessions or providers are combined map-side and never land
whole in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callscope.functions.redaction import ODD_SIGNS, PII_RULES, java_pattern, placeholder, redact_pii, was_redacted
from callscope.functions.text import family_label, short_label
from callscope.operators.ingest import STORED_LOGS_CTE
from callscope.operators.pricing import with_price_entry
from callscope.session import spread

SUM_COST_TYPE = "decimal(20,8)"


def session_spend(logs: DataFrame) -> DataFrame:
    """Spend, usage and failures per client session; ``logs`` carry ``session_id``."""
    return (logs.groupBy("session_id").agg(
                F.count(F.lit(1)).alias("calls"),
                F.count_if(F.col("status") == "error").alias("error_calls"),
                F.sum("total_tokens").alias("total_tokens"),
                F.sum("estimated_cost_usd").cast(SUM_COST_TYPE).alias("total_cost_usd"),
                F.min("request_timestamp").alias("first_request"),
                F.max("request_timestamp").alias("last_request"))
            .orderBy(F.col("total_cost_usd").desc_nulls_last(), F.col("session_id").asc()))


def daily_model_spend(logs: DataFrame) -> DataFrame:
    """Daily calls, token counts and cost per provider and model, zeros where nothing is summed."""
    return (logs.groupBy("request_date", "provider", "model").agg(
                F.count(F.lit(1)).alias("calls"),
                F.count("estimated_cost_usd").alias("priced_calls"),
                F.coalesce(F.sum("prompt_tokens"), F.lit(0)).cast("bigint").alias("prompt_tokens"),
                F.coalesce(F.sum("completion_tokens"), F.lit(0)).cast("bigint").alias("completion_tokens"),
                F.coalesce(F.sum("estimated_cost_usd"), F.lit(0)).cast(SUM_COST_TYPE).alias("total_cost_usd"))
            .orderBy("request_date", "provider", "model"))


def unpriced_models(logs: DataFrame, prices: DataFrame) -> DataFrame:
    """Provider and model pairs the price list cannot price, with the calls they cover.

    Logs are first reduced to one row per pair, so the price lookup runs on
    the distinct pairs only.
    """
    pairs = logs.groupBy("provider", "model").agg(
        F.count(F.lit(1)).alias("calls"),
        F.count_if(F.col("prompt_tokens").isNotNull() | F.col("completion_tokens").isNotNull())
         .alias("calls_with_tokens"))
    return (with_price_entry(pairs, prices).where(F.col("price").isNull())
            .select("provider", "model", "calls", "calls_with_tokens")
            .orderBy(F.col("calls").desc(), "provider", "model"))


def error_breakdown(logs: DataFrame) -> DataFrame:
    """Non-successful calls per provider, status, error code and HTTP status."""
    keys = ["provider", "status", "error_code", "http_status_code"]
    return (logs.where(F.col("status") != "success").groupBy(*keys).agg(
                F.count(F.lit(1)).alias("calls"),
                F.min("request_timestamp").alias("first_seen"),
                F.max("request_timestamp").alias("last_seen"))
            .orderBy(F.col("calls").desc(), *[F.col(k).asc_nulls_first() for k in keys]))


def streaming_ttft_stats(logs: DataFrame) -> DataFrame:
    """Time to first token and chunk counts of successful streamed calls per provider and model."""
    ttft = F.col("time_to_first_token_ms")
    return (logs.where(F.col("is_streaming") & (F.col("status") == "success"))
            .groupBy("provider", "model").agg(
                F.count(F.lit(1)).alias("streamed_calls"),
                F.count(ttft).alias("ttft_calls"),
                F.avg(ttft).cast("double").alias("avg_ttft_ms"),
                F.percentile(ttft, F.array(F.lit(0.5), F.lit(0.95))).alias("_p"),
                F.avg("stream_chunks").cast("double").alias("avg_chunks"))
            .select("provider", "model", "streamed_calls", "ttft_calls", "avg_ttft_ms",
                    F.get(F.col("_p"), 0).alias("p50_ttft_ms"), F.get(F.col("_p"), 1).alias("p95_ttft_ms"),
                    "avg_chunks"))


# Relative standard deviation asked of the distinct-count sketch; 1% keeps
# the estimates of thousands of groups within 5% of the exact count.
DISTINCT_RSD = 0.01
# Accuracy of the quantile sketch: a rank error of about 1/accuracy.
QUANTILE_ACCURACY = 10_000


def approx_latency_percentiles(logs: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Sketch-based latency quantiles per provider and model, mergeable and bounded in size."""
    lat = F.col("latency_ms")
    return (logs.groupBy("provider", "model").agg(
                F.count(lat).alias("latency_count"),
                F.percentile_approx(lat, [0.5, 0.95, 0.99], accuracy).alias("_q"))
            .select("provider", "model", "latency_count",
                    *[F.get(F.col("_q"), i).cast("double").alias(n) for i, n in
                      enumerate(["approx_p50_ms", "approx_p95_ms", "approx_p99_ms"])]))


def approx_distinct_sessions(valid_logs: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Calls and an estimate of distinct sessions per request date and provider."""
    return (valid_logs.groupBy(F.to_date("request_timestamp").alias("request_date"), "provider").agg(
                F.count(F.lit(1)).alias("calls"),
                F.approx_count_distinct("session_id", rsd).cast("double").alias("distinct_sessions"))
            .orderBy("request_date", "provider"))


def late_arrival_report(call_logs: DataFrame, threshold: dt.timedelta = dt.timedelta(hours=1)) -> DataFrame:
    """Per request date: rows, rows later than ``threshold``, and the largest delay in seconds."""
    delay_us = F.unix_micros("received_at") - F.unix_micros("request_timestamp")
    limit_us = int(threshold.total_seconds() * 1_000_000)
    return (call_logs.where(F.col("request_timestamp").isNotNull())
            .groupBy(F.to_date("request_timestamp").alias("request_date")).agg(
                F.count(F.lit(1)).alias("rows"),
                F.count_if(delay_us > F.lit(limit_us)).alias("late_rows"),
                (F.max(delay_us) / F.lit(1_000_000.0)).alias("max_delay_seconds"))
            .orderBy("request_date"))


TEXT_SOURCES = ["call_logs.input_text", "call_logs.output_text", "chat_messages.content"]


def text_sources(call_logs: DataFrame, chat_messages: DataFrame) -> DataFrame:
    """Every stored text as (source, record_key, received_at, text)."""
    return (call_logs.select(F.lit(TEXT_SOURCES[0]).alias("source"), "record_key", "received_at",
                             F.col("input_text").alias("text"))
            .unionByName(call_logs.select(F.lit(TEXT_SOURCES[1]).alias("source"), "record_key",
                                          "received_at", F.col("output_text").alias("text")))
            .unionByName(chat_messages.select(F.lit(TEXT_SOURCES[2]).alias("source"), "record_key",
                                              "received_at", F.col("content").alias("text"))))


def pii_exposure_report(texts: DataFrame) -> DataFrame:
    """Texts scanned, texts with a match, and matches per source and kind; all 15 rows present.

    Each kind is counted on the text as the earlier rules left it.  One
    global aggregate computes every cell, so the result is complete even for
    an empty source.
    """
    # One column per rule's output: each rule scans the previous column, and
    # every chain step runs once.
    staged = spread(texts.where(F.col("text").isNotNull()).select("source", "text"))
    current = "text"
    staged = staged.withColumn("odd", F.col("text").rlike(ODD_SIGNS))
    for i, (kind, pattern) in enumerate(PII_RULES):
        edges = F.when(F.col("odd"), F.lit(java_pattern(pattern))).otherwise(F.lit(java_pattern(pattern, odd_signs=False)))
        staged = staged.withColumn(f"n_{kind}", F.regexp_count(F.col(current), edges))
        if i < len(PII_RULES) - 1:
            staged = staged.withColumn(f"t_{kind}", F.when(F.col(f"n_{kind}") > 0, F.regexp_replace(
                F.col(current), edges, F.lit(placeholder(kind)))).otherwise(F.col(current)))
            current = f"t_{kind}"
    scored = staged.select("source", *[f"n_{kind}" for kind, _ in PII_RULES])
    aggs: list[Column] = []
    for i, source in enumerate(TEXT_SOURCES):
        mine = F.col("source") == source
        aggs.append(F.count_if(mine).alias(f"s{i}_scanned"))
        for kind, _ in PII_RULES:
            n = F.col(f"n_{kind}")
            aggs.append(F.count_if(mine & (n > 0)).alias(f"s{i}_{kind}_texts"))
            aggs.append(F.coalesce(F.sum(F.when(mine, n)), F.lit(0)).cast("bigint").alias(f"s{i}_{kind}_matches"))
    totals = scored.agg(*aggs)
    cells = []
    for i, source in enumerate(TEXT_SOURCES):
        for kind, _ in PII_RULES:
            cells.append(F.struct(F.lit(source).alias("source"), F.lit(kind).alias("kind"),
                                  F.col(f"s{i}_scanned").alias("texts_scanned"),
                                  F.col(f"s{i}_{kind}_texts").alias("texts_with_match"),
                                  F.col(f"s{i}_{kind}_matches").alias("matches")))
    return totals.select(F.inline(F.array(*cells)))


def redact_pii_texts(texts: DataFrame) -> DataFrame:
    """Every non-NULL stored text with its redacted form and whether redaction changed it."""
    t = spread(texts.where(F.col("text").isNotNull())).withColumn("redacted", redact_pii(F.col("text")))
    return t.select("source", "record_key", "received_at", "redacted",
                    was_redacted(F.col("text"), F.col("redacted")).alias("was_redacted"))


def model_labels(call_logs: DataFrame) -> DataFrame:
    """Two short labels per distinct model name."""
    models = call_logs.where(F.col("model").isNotNull()).select("model").distinct()
    return models.select("model", family_label(F.col("model")).alias("family"),
                         short_label(F.col("model")).alias("short"))


# Default upper bounds of a request-duration histogram, in seconds.
HISTOGRAM_BOUNDS = [0.005, 0.01, 0.025, 0.05, 0.075, 0.1, 0.25, 0.5, 0.75, 1.0, 2.5, 5.0, 7.5, 10.0,
                    float("inf")]


def http_request_counts(access_log: DataFrame) -> DataFrame:
    return (access_log.groupBy("method", "path", "status")
            .agg(F.count(F.lit(1)).alias("request_count")))


def http_latency_histogram(access_log: DataFrame, bounds: list[float] | None = None) -> DataFrame:
    """Cumulative duration counts per path at each bound, with the path's sum and count."""
    bounds = bounds or HISTOGRAM_BOUNDS
    seconds = F.col("duration_ms") / F.lit(1000.0)
    per_path = access_log.groupBy("path").agg(
        F.sum(seconds).alias("sum_seconds"), F.count(F.lit(1)).alias("request_count"),
        *[F.count_if(seconds <= F.lit(b)).alias(f"le_{i}") for i, b in enumerate(bounds)])
    buckets = F.array(*[F.struct(F.lit(b).cast("double").alias("le"), F.col(f"le_{i}").alias("bucket_count"))
                        for i, b in enumerate(bounds)])
    return (per_path.select("path", "sum_seconds", "request_count", F.inline(buckets))
            .select("path", "le", "bucket_count", "sum_seconds", "request_count"))


# Independent SQL (DuckDB) over the ``stored_logs`` common table expression.
SESSION_SPEND_SQL = "WITH " + STORED_LOGS_CTE + """
SELECT session_id, count(*) AS calls, count(*) FILTER (WHERE status = 'error') AS error_calls,
  CAST(sum(total_tokens) AS BIGINT) AS total_tokens,
  CAST(sum(estimated_cost_usd) AS DECIMAL(20,8)) AS total_cost_usd,
  min(request_timestamp) AS first_request, max(request_timestamp) AS last_request
FROM stored_logs GROUP BY session_id ORDER BY total_cost_usd DESC NULLS LAST, session_id
"""

DAILY_MODEL_SPEND_SQL = "WITH " + STORED_LOGS_CTE + """
SELECT request_date, provider, model, count(*) AS calls, count(estimated_cost_usd) AS priced_calls,
  CAST(coalesce(sum(prompt_tokens), 0) AS BIGINT) AS prompt_tokens,
  CAST(coalesce(sum(completion_tokens), 0) AS BIGINT) AS completion_tokens,
  CAST(coalesce(sum(estimated_cost_usd), 0) AS DECIMAL(20,8)) AS total_cost_usd
FROM stored_logs GROUP BY 1, 2, 3 ORDER BY 1, 2, 3
"""

UNPRICED_MODELS_SQL = "WITH " + STORED_LOGS_CTE + """,
pairs AS (SELECT provider, model, count(*) AS calls,
            count(*) FILTER (WHERE prompt_tokens IS NOT NULL OR completion_tokens IS NOT NULL) AS calls_with_tokens
          FROM stored_logs GROUP BY 1, 2)
SELECT provider, model, calls, calls_with_tokens FROM pairs a
WHERE NOT EXISTS (SELECT 1 FROM price_list p WHERE p.provider = lower(a.provider)
   AND (p.model = a.model OR starts_with(a.model, p.model) OR starts_with(p.model, a.model)))
ORDER BY calls DESC, provider, model
"""

ERROR_BREAKDOWN_SQL = "WITH " + STORED_LOGS_CTE + """
SELECT provider, status, error_code, http_status_code, count(*) AS calls,
  min(request_timestamp) AS first_seen, max(request_timestamp) AS last_seen
FROM stored_logs WHERE status <> 'success' GROUP BY ALL
ORDER BY calls DESC, provider NULLS FIRST, status NULLS FIRST, error_code NULLS FIRST, http_status_code NULLS FIRST
"""

STREAMING_TTFT_STATS_SQL = "WITH " + STORED_LOGS_CTE + """
SELECT provider, model, count(*) AS streamed_calls, count(time_to_first_token_ms) AS ttft_calls,
  avg(time_to_first_token_ms) AS avg_ttft_ms,
  quantile_cont(time_to_first_token_ms, 0.5) AS p50_ttft_ms,
  quantile_cont(time_to_first_token_ms, 0.95) AS p95_ttft_ms,
  avg(stream_chunks) AS avg_chunks
FROM stored_logs WHERE is_streaming AND status = 'success' GROUP BY 1, 2
"""

LATE_ARRIVAL_REPORT_SQL = """
SELECT CAST(request_timestamp AS DATE) AS request_date, count(*) AS rows,
  count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(request_timestamp) > 3600000000) AS late_rows,
  max(epoch_us(received_at) - epoch_us(request_timestamp)) / 1000000.0 AS max_delay_seconds
FROM call_logs WHERE request_timestamp IS NOT NULL GROUP BY 1 ORDER BY 1
"""

HTTP_REQUEST_COUNTS_SQL = """
SELECT method, path, status, count(*) AS request_count FROM http_requests GROUP BY ALL
"""

HTTP_LATENCY_HISTOGRAM_SQL = """
WITH bounds AS (SELECT unnest([0.005, 0.01, 0.025, 0.05, 0.075, 0.1, 0.25, 0.5, 0.75, 1.0, 2.5, 5.0, 7.5, 10.0,
                               'infinity'::DOUBLE]) AS le)
SELECT h.path, b.le, count(*) FILTER (WHERE h.duration_ms / 1000.0 <= b.le) AS bucket_count,
  any_value(t.sum_seconds) AS sum_seconds, any_value(t.request_count) AS request_count
FROM http_requests h CROSS JOIN bounds b
JOIN (SELECT path, sum(duration_ms / 1000.0) AS sum_seconds, count(*) AS request_count
      FROM http_requests GROUP BY path) t USING (path)
GROUP BY h.path, b.le
"""


def delivery_repeat_report(call_logs: DataFrame) -> DataFrame:
    """Per arrival date: rows, distinct records, retries and exact replays.

    A retry is a later delivery of a record already received (same record
    key, later arrival); a replay is an exact copy of a delivery (same record
    key and arrival time).  Counting is two grouped aggregates, so a record
    delivered very many times is combined map-side.
    """
    deliveries = call_logs.groupBy("record_key", "received_at").agg(F.count(F.lit(1)).alias("copies"))
    firsts = deliveries.groupBy("record_key").agg(F.min("received_at").alias("first_at"))
    marked = deliveries.join(firsts, "record_key")
    return (marked.groupBy(F.to_date("received_at").alias("received_date")).agg(
                F.sum("copies").cast("bigint").alias("rows"),
                F.count_if(F.col("received_at") == F.col("first_at")).alias("first_deliveries"),
                F.count_if(F.col("received_at") > F.col("first_at")).alias("retries"),
                F.sum(F.col("copies") - 1).cast("bigint").alias("replays"))
            .orderBy("received_date"))


def model_latency_trend(logs: DataFrame) -> DataFrame:
    """Daily calls and latency percentiles per provider and model, with the change from the previous day.

    The window runs over one model's days only, so its partitions hold one
    row per day.
    """
    daily = (logs.groupBy("request_date", "provider", "model").agg(
                 F.count(F.lit(1)).alias("calls"),
                 F.percentile("latency_ms", F.array(F.lit(0.5), F.lit(0.95))).alias("_p"))
             .select("request_date", "provider", "model", "calls",
                     F.get(F.col("_p"), 0).alias("p50_latency_ms"),
                     F.get(F.col("_p"), 1).alias("p95_latency_ms")))
    w = Window.partitionBy("provider", "model").orderBy("request_date")
    return (daily.withColumn("p95_change_ms", F.col("p95_latency_ms") - F.lag("p95_latency_ms").over(w))
            .orderBy("provider", "model", "request_date"))


# Independent SQL (DuckDB): deliveries, retries and replays per arrival date.
DELIVERY_REPEAT_REPORT_SQL = """
WITH d AS (SELECT record_key, received_at, count(*) AS copies FROM call_logs GROUP BY 1, 2),
f AS (SELECT record_key, min(received_at) AS first_at FROM d GROUP BY 1)
SELECT CAST(received_at AS DATE) AS received_date, CAST(sum(copies) AS BIGINT) AS rows,
  count(*) FILTER (WHERE received_at = first_at) AS first_deliveries,
  count(*) FILTER (WHERE received_at > first_at) AS retries,
  CAST(sum(copies - 1) AS BIGINT) AS replays
FROM d JOIN f USING (record_key) GROUP BY 1 ORDER BY 1
"""

# Independent SQL (DuckDB): daily latency percentiles per model and the day-over-day p95 change.
MODEL_LATENCY_TREND_SQL = "WITH " + STORED_LOGS_CTE + """,
daily AS (SELECT request_date, provider, model, count(*) AS calls,
            quantile_cont(latency_ms, 0.5) AS p50_latency_ms, quantile_cont(latency_ms, 0.95) AS p95_latency_ms
          FROM stored_logs GROUP BY 1, 2, 3)
SELECT *, p95_latency_ms - lag(p95_latency_ms) OVER (PARTITION BY provider, model ORDER BY request_date) AS p95_change_ms
FROM daily ORDER BY provider, model, request_date
"""
