"""Small text and time expressions shared by the jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PREVIEW_LENGTH = 200
ELLIPSIS = "…"


def preview(c: Column, max_length: int = PREVIEW_LENGTH, empty_as_null: bool = True) -> Column:
    """At most ``max_length`` code points, else the first ``max_length`` plus an ellipsis.

    Spark's ``length`` and ``substring`` count Unicode code points.  With
    ``empty_as_null`` an empty text gives NULL (log previews); otherwise ''
    stays '' (message previews).
    """
    cut = F.when(F.length(c) > max_length,
                 F.concat(F.substring(c, 1, max_length), F.lit(ELLIPSIS))).otherwise(c)
    if empty_as_null:
        return F.when(c != "", cut)
    return cut


def gap_ms(start: Column, end: Column) -> Column:
    """``end - start`` in whole milliseconds, truncated toward zero; NULL when an int cannot hold it."""
    micros = F.unix_micros(end) - F.unix_micros(start)
    return F.call_function("div", micros, F.lit(1000)).try_cast("int")


def derive_latency(latency_ms: Column, request_ts: Column, response_ts: Column) -> Column:
    """The supplied latency (0 and negatives kept), else the request-to-response gap."""
    return F.coalesce(latency_ms, gap_ms(request_ts, response_ts))


def family_label(model: Column) -> Column:
    """First three '-'-separated parts of a model name."""
    return F.substring_index(model, "-", 3)


def short_label(model: Column) -> Column:
    """First two '-'-separated parts of the text after the last '/'."""
    return F.substring_index(F.substring_index(model, "/", -1), "-", 2)


# Dashboard interval names and the unit each one truncates to.  The two
# sub-hour intervals bucket by the minute and '6 hours' by the hour; any
# other value buckets by the hour.
INTERVAL_UNITS = {
    "5 minutes": "minute",
    "15 minutes": "minute",
    "1 hour": "hour",
    "6 hours": "hour",
    "1 day": "day",
}


def bucket_unit(interval: str | None) -> str:
    return INTERVAL_UNITS.get(interval or "", "hour")


def utc_hour(ts: Column) -> Column:
    return F.date_trunc("hour", ts)


# Independent SQL (DuckDB): supplied latency, else the exact request-to-response gap.
DERIVE_LATENCY_SQL = """
SELECT record_key, received_at,
  coalesce(latency_ms, TRY_CAST(trunc((epoch_us(response_timestamp) - epoch_us(request_timestamp)) / 1000.0) AS INTEGER)) AS latency_ms
FROM call_logs
"""

# Independent SQL (DuckDB): two short labels per distinct model name.
MODEL_LABELS_SQL = """
SELECT model,
  array_to_string(list_slice(string_split(model, '-'), 1, 3), '-') AS family,
  array_to_string(list_slice(string_split(string_split(model, '/')[-1], '-'), 1, 2), '-') AS short
FROM (SELECT DISTINCT model FROM call_logs WHERE model IS NOT NULL)
"""
