"""Reports that watch the collector itself: queue delays, request peaks, costly chats, lost logs, wrong prices."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callscope.operators.conversations import SNAPSHOT_CTE
from callscope.operators.events import queued_events
from callscope.operators.ingest import STORED_LOGS_CTE
from callscope.operators.messages import CONVERSATION_ROLLUP_SQL
from callscope.operators.pricing import exact_cost, with_price_entry
from callscope.operators.validation import UUID_TEXT_SQL

SUM_COST_TYPE = "decimal(20,8)"
SECOND = 1_000_000


def event_lag_report(envelopes: DataFrame, acks: DataFrame) -> DataFrame:
    """How long queued events waited for their first acknowledgement, and how many still wait.

    One row per UTC date of first queueing and event type.  Lags are NULL where no event of the
    group is acknowledged; acknowledgements of unknown events are ignored.
    """
    acked = acks.groupBy("event_id").agg(F.min("processed_at").alias("acked_at"))
    lag = (F.unix_micros("acked_at") - F.unix_micros("first_enqueued_at")) / F.lit(float(SECOND))
    return (queued_events(envelopes).join(acked, "event_id", "left").withColumn("lag", lag)
            .groupBy(F.to_date("first_enqueued_at").alias("enqueued_date"), "event_type").agg(
                F.count(F.lit(1)).alias("events"),
                F.count_if(F.col("acked_at").isNull()).alias("pending"),
                F.percentile("lag", F.lit(0.5)).alias("p50_lag_seconds"),
                F.percentile("lag", F.lit(0.95)).alias("p95_lag_seconds"),
                F.max("lag").alias("max_lag_seconds")))


def session_request_peaks(call_logs: DataFrame, window: dt.timedelta = dt.timedelta(seconds=60)) -> DataFrame:
    """The most requests of each session within any ``window``, and when that peak first began.

    Repeated deliveries of a request count once.  A session's requests are dealt by time slice, so
    a session that sends a large share of all calls is spread over many tasks; requests near the
    start of a slice are also seen by the slice before, whose windows reach them.
    """
    length = int(window / dt.timedelta(microseconds=1))
    slice_length = max(length, 3600 * SECOND)
    at = F.unix_micros("request_timestamp")
    requests = (call_logs.where(F.col("session_id").isNotNull() & F.col("request_timestamp").isNotNull())
                .select("session_id", "record_key", at.alias("at")).distinct())

    def slice_of(time):
        return time - F.pmod(time, F.lit(slice_length))

    own = slice_of(F.col("at"))
    dealt = requests.select("session_id", "at", own.alias("own"), F.explode(
        F.array_distinct(F.array(own, slice_of(F.col("at") - F.lit(length - 1))))).alias("slice"))
    following = Window.partitionBy("session_id", "slice").orderBy("at").rangeBetween(0, length - 1)
    return (dealt.withColumn("n", F.count(F.lit(1)).over(following)).where("slice = own")
            .groupBy("session_id").agg(
                F.count(F.lit(1)).alias("requests"), F.max("n").alias("peak_requests"),
                F.timestamp_micros(F.min_by("at", F.struct(-F.col("n"), "at"))).alias("peak_start")))


def costs_per_message(rollup: DataFrame, conversations: DataFrame) -> DataFrame:
    """Cost per message of each conversation that has messages and a known cost."""
    return (rollup.where((F.col("message_count") > 0) & F.col("total_cost_usd").isNotNull())
            .select("id", "message_count", "total_cost_usd",
                    (F.col("total_cost_usd").cast("double") / F.col("message_count")).alias("cost_per_message"))
            .join(conversations.select("id", "provider", "model"), "id"))


def conversation_cost_outliers(costs: DataFrame, factor: float = 5.0) -> DataFrame:
    """Conversations whose cost per message exceeds ``factor`` times the median of their model."""
    medians = costs.groupBy("provider", "model").agg(
        F.percentile("cost_per_message", F.lit(0.5)).alias("median_cost_per_message"))
    return (costs.join(medians, ["provider", "model"])
            .where(F.col("cost_per_message") > F.lit(factor) * F.col("median_cost_per_message"))
            .orderBy(F.col("cost_per_message").desc(), "id")
            .select("id", "provider", "model", "message_count", "total_cost_usd", "cost_per_message",
                    "median_cost_per_message"))


def lost_log_report(conversations: DataFrame, messages: DataFrame, logs: DataFrame) -> DataFrame:
    """Conversations with more stored assistant replies than logged successful calls.

    Every reply comes from one successful call, so the difference is what senders failed to log.
    """
    replies = (messages.where(F.col("role") == "assistant").groupBy(F.col("conversation_id").alias("id"))
               .agg(F.count_distinct("record_key").alias("replies")))
    logged = (logs.where((F.col("status") == "success") & F.col("conversation_id").isNotNull())
              .groupBy(F.col("conversation_id").alias("id"))
              .agg(F.count_distinct("record_key").alias("logged")))
    return (conversations.select("id", "session_id", "provider", "model").join(replies, "id")
            .join(logged, "id", "left")
            .withColumn("logged_calls", F.coalesce("logged", F.lit(0)).cast("bigint"))
            .where(F.col("replies") > F.col("logged_calls"))
            .select("id", "session_id", "provider", "model", "replies", "logged_calls",
                    (F.col("replies") - F.col("logged_calls")).alias("lost_logs")))


def mispriced_models(logs: DataFrame, prices: DataFrame) -> DataFrame:
    """Models charged by an entry although a longer one fits their name, with both costs.

    A model without an entry of its own is charged by the first entry whose name begins its name
    or is begun by it.  The closest entry is the longest that begins the model's name.
    """
    priced = with_price_entry(logs, prices, keep_entries=True)
    fitting = F.filter("entries", lambda e: F.col("model").startswith(e["model"]))
    longest = F.array_max(F.transform(fitting, lambda e: F.struct(
        F.length(e["model"]).alias("length"), (-e["ordinal"]).alias("order"), e.alias("entry"))))["entry"]
    priced = priced.where(F.col("price_match") == "prefix").withColumn("closest", F.coalesce(longest, "price"))
    cost = F.round(exact_cost(F.col("closest"), F.col("prompt_tokens"), F.col("completion_tokens")), 8)
    return (priced.where(F.col("closest.ordinal") != F.col("price.ordinal"))
            .groupBy("provider", "model", F.col("price.model").alias("charged_model"),
                     F.col("closest.model").alias("closest_model"))
            .agg(F.count(F.lit(1)).alias("calls"),
                 F.sum("estimated_cost_usd").cast(SUM_COST_TYPE).alias("charged_cost_usd"),
                 F.sum(cost).cast(SUM_COST_TYPE).alias("closest_cost_usd")))


# Independent SQL (DuckDB): waiting times of queued events.
EVENT_LAG_REPORT_SQL = """
WITH env AS (SELECT event_id, enqueued_at, try(json(value)) AS j FROM event_envelopes),
firsts AS (
  SELECT event_id, min(enqueued_at) AS first_at,
    any_value(CASE WHEN j IS NOT NULL THEN coalesce(j ->> 'event_type', 'unknown') END) AS event_type
  FROM env GROUP BY event_id),
lags AS (
  SELECT f.*, (epoch_us(a.acked_at) - epoch_us(f.first_at)) / 1000000.0 AS lag FROM firsts f
  LEFT JOIN (SELECT event_id, min(processed_at) AS acked_at FROM event_acks GROUP BY 1) a USING (event_id))
SELECT CAST(first_at AS DATE) AS enqueued_date, event_type, count(*) AS events, count(*) - count(lag) AS pending,
  quantile_cont(lag, 0.5) AS p50_lag_seconds, quantile_cont(lag, 0.95) AS p95_lag_seconds,
  max(lag) AS max_lag_seconds
FROM lags GROUP BY 1, 2
"""

# Independent SQL (DuckDB): the busiest minute of each session.
SESSION_REQUEST_PEAKS_SQL = """
WITH requests AS (SELECT DISTINCT session_id, record_key, request_timestamp AS t FROM call_logs
                  WHERE session_id IS NOT NULL AND request_timestamp IS NOT NULL),
windows AS (SELECT session_id, t, count(*) OVER (PARTITION BY session_id ORDER BY epoch_us(t)
                                                RANGE BETWEEN CURRENT ROW AND 59999999 FOLLOWING) AS n FROM requests)
SELECT session_id, count(*) AS requests, max(n) AS peak_requests,
  min(t) FILTER (WHERE n = top) AS peak_start
FROM (SELECT *, max(n) OVER (PARTITION BY session_id) AS top FROM windows) GROUP BY session_id
"""

# Independent SQL (DuckDB): conversations far above their model's median cost per message.
CONVERSATION_COST_OUTLIERS_SQL = "WITH rollup_rows AS (" + CONVERSATION_ROLLUP_SQL + "), " + SNAPSHOT_CTE + """,
costs AS (
  SELECT c.id, c.provider, c.model, r.message_count, r.total_cost_usd,
    CAST(r.total_cost_usd AS DOUBLE) / r.message_count AS cost_per_message
  FROM rollup_rows r JOIN conversations c ON c.id = r.id
  WHERE r.message_count > 0 AND r.total_cost_usd IS NOT NULL),
medians AS (SELECT provider, model, quantile_cont(cost_per_message, 0.5) AS median_cost_per_message
            FROM costs GROUP BY 1, 2)
SELECT costs.*, median_cost_per_message FROM costs JOIN medians USING (provider, model)
WHERE cost_per_message > 5 * median_cost_per_message ORDER BY cost_per_message DESC, id
"""

# Independent SQL (DuckDB): assistant replies without a logged call.
LOST_LOG_REPORT_SQL = "WITH " + SNAPSHOT_CTE + ", " + STORED_LOGS_CTE + """,
replies AS (
  SELECT replace(lower(regexp_replace(regexp_replace(conversation_id, '^urn:uuid:', ''), '[{}]', '', 'g')), '-', '') AS d,
         count(DISTINCT record_key) AS replies
  FROM chat_messages WHERE role = 'assistant' AND content IS NOT NULL AND conversation_id IS NOT NULL
    AND """ + UUID_TEXT_SQL.format(c="conversation_id") + """ GROUP BY 1),
logged AS (SELECT conversation_id, count(DISTINCT record_key) AS n FROM stored_logs WHERE status = 'success' GROUP BY 1)
SELECT c.id, c.session_id, c.provider, c.model, r.replies, coalesce(l.n, 0) AS logged_calls,
  r.replies - coalesce(l.n, 0) AS lost_logs
FROM conversations c JOIN replies r ON r.d = replace(c.id, '-', '') LEFT JOIN logged l ON l.conversation_id = c.id
WHERE r.replies > coalesce(l.n, 0)
"""

# Independent SQL (DuckDB): models charged by another entry than the closest.
MISPRICED_MODELS_SQL = "WITH " + STORED_LOGS_CTE + """,
pairs AS (SELECT DISTINCT provider, model FROM stored_logs),
charged AS (
  SELECT a.provider, a.model, p.* EXCLUDE (provider, model), p.model AS price_model FROM pairs a JOIN price_list p
    ON p.provider = lower(a.provider) AND (starts_with(a.model, p.model) OR starts_with(p.model, a.model))
  QUALIFY row_number() OVER (PARTITION BY a.provider, a.model ORDER BY (p.model = a.model) DESC, p.ordinal) = 1),
closest AS (
  SELECT a.provider, a.model, p.* EXCLUDE (provider, model), p.model AS price_model FROM pairs a JOIN price_list p
    ON p.provider = lower(a.provider) AND starts_with(a.model, p.model)
  QUALIFY row_number() OVER (PARTITION BY a.provider, a.model ORDER BY length(p.model) DESC, p.ordinal) = 1)
SELECT s.provider, s.model, h.price_model AS charged_model, c.price_model AS closest_model, count(*) AS calls,
  CAST(sum(s.estimated_cost_usd) AS DECIMAL(20,8)) AS charged_cost_usd,
  CAST(sum(CASE WHEN s.prompt_tokens IS NOT NULL OR s.completion_tokens IS NOT NULL THEN
    round((c.input_per_1k * CAST(coalesce(s.prompt_tokens, 0) AS DECIMAL(10,0))
         + c.output_per_1k * CAST(coalesce(s.completion_tokens, 0) AS DECIMAL(10,0)))
         * CAST(0.001 AS DECIMAL(3,3)), 8) END) AS DECIMAL(20,8)) AS closest_cost_usd
FROM stored_logs s JOIN charged h USING (provider, model) JOIN closest c USING (provider, model)
WHERE h.ordinal <> c.ordinal AND h.price_model <> s.model GROUP BY ALL
"""
