"""Reports on how chats use the models: recovery after failures, history sent again, speed of streamed answers."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callscope.operators.ingest import STORED_LOGS_CTE
from callscope.operators.ordering import running_total
from callscope.operators.percentiles import percentiles, with_percentiles
from callscope.operators.sse import extract_stream_chunks, fold_chunks

# Writes a table under a name and reads it back.
Stage = Callable[[DataFrame, str], DataFrame]
MODEL = ["provider", "model"]
SECOND = 1_000_000


def failure_recovery_report(logs: DataFrame, window: dt.timedelta = dt.timedelta(hours=1)) -> DataFrame:
    """How often and how soon a session gets an answer after a failed call, per provider and model.

    ``logs`` carry ``session_id``.  A session's calls are dealt by time slice, so that a session with
    a large share of all calls is spread over many tasks; answers that a failed call of the slice
    before can wait for are seen there too.
    """
    length = int(window / dt.timedelta(microseconds=1))
    slice_length = max(length, 3600 * SECOND)

    def slice_of(time):
        return time - F.pmod(time, F.lit(slice_length))

    # One row per session and moment, with what happened then to each model.
    calls = logs.groupBy("session_id", F.unix_micros("request_timestamp").alias("at"), *MODEL).agg(
        F.count_if(F.col("status") == "error").alias("failed"), F.max(F.col("status") == "success").alias("answered"))
    moments = calls.groupBy("session_id", "at").agg(
        F.collect_list(F.struct(*MODEL, "failed", "answered")).alias("calls"))
    answers = F.filter("calls", lambda c: c["answered"])
    dealt = moments.withColumn("answers", F.transform(answers, lambda c: F.struct(c["provider"], c["model"]))).withColumn(
        "own", slice_of(F.col("at"))).withColumn("slice", F.explode(F.when(
            F.size("answers") > 0, F.array_distinct(F.array("own", slice_of(F.col("at") - F.lit(length)))))
            .otherwise(F.array("own"))))
    # Latest first, so the smallest time so far is the next answer.
    later = Window.partitionBy("session_id", "slice").orderBy(F.col("at").desc()).rangeBetween(Window.unboundedPreceding, -1)
    following = dealt.withColumn("next", F.min(F.when(F.size("answers") > 0, F.struct("at", "answers"))).over(later))
    failures = (following.where("slice = own").select("session_id", "at", "next", F.explode("calls").alias("call"))
                .where("call.failed > 0")
                .withColumn("wait", F.when(F.col("next.at") - F.col("at") <= length, F.col("next.at") - F.col("at")))
                .withColumn("switched", ~F.array_contains("next.answers", F.struct("call.provider", "call.model"))))
    last = logs.groupBy(F.col("session_id").alias("of_session")).agg(
        F.max(F.unix_micros("request_timestamp")).alias("last_at"))
    failures = failures.join(last, F.col("session_id") == F.col("of_session")).select(
        "call.provider", "call.model", "call.failed", "wait", "switched", (F.col("at") == F.col("last_at")).alias("left"))

    def failed_where(condition):
        return F.sum(F.when(condition, F.col("failed")).otherwise(0))

    groups = failures.groupBy(*MODEL).agg(
        F.sum("failed").alias("failed_calls"), failed_where(F.col("wait").isNotNull()).alias("recovered_calls"),
        failed_where(F.col("wait").isNotNull() & F.col("switched")).alias("switched_calls"),
        failed_where(F.col("left")).alias("abandoned_calls"))
    # Calls of one moment that failed together count one by one.
    waits = failures.where("wait IS NOT NULL").select(*MODEL, "wait", F.explode(F.sequence(F.lit(1), F.col("failed"))))
    return with_percentiles(groups, percentiles(waits, MODEL, "wait", {"p50": 0.5}), MODEL).select(
        *groups.columns, (F.col("p50") / SECOND).alias("p50_recovery_seconds"))


FAILURE_RECOVERY_REPORT_SQL = f"""
WITH {STORED_LOGS_CTE},
logs AS (SELECT row_number() OVER () AS n, * FROM stored_logs),
failures AS (
    SELECT f.n, f.provider, f.model, f.session_id, f.request_timestamp AS failed_at,
        (SELECT min(s.request_timestamp) FROM logs s
         WHERE s.session_id = f.session_id AND s.status = 'success' AND s.request_timestamp > f.request_timestamp
           AND s.request_timestamp <= f.request_timestamp + INTERVAL 1 HOUR) AS recovery,
        NOT EXISTS (SELECT 1 FROM logs s WHERE s.session_id = f.session_id
                    AND s.request_timestamp > f.request_timestamp) AS abandoned
    FROM logs f WHERE f.status = 'error'
)
SELECT provider, model, count(*) AS failed_calls, count(recovery) AS recovered_calls,
    count_if(recovery IS NOT NULL AND NOT EXISTS (
        SELECT 1 FROM logs s WHERE s.session_id = failures.session_id AND s.request_timestamp = failures.recovery
          AND s.status = 'success' AND s.provider = failures.provider AND s.model = failures.model)) AS switched_calls,
    count_if(abandoned) AS abandoned_calls,
    quantile_cont((epoch_us(recovery) - epoch_us(failed_at)) / 1e6, 0.5) AS p50_recovery_seconds
FROM failures GROUP BY provider, model
"""


# Message numbers of a conversation that one task adds up.
MESSAGES_TOGETHER = 1000


def resent_context_report(conversations: DataFrame, messages: DataFrame) -> DataFrame:
    """How much of the text sent to each model is history that was sent before.

    Every user turn sends all messages up to it.  What a conversation sends for the first time adds
    up to the history of its last turn, so the rest of what it sends is sent again.
    """
    sizes = messages.select("conversation_id", "role", "sequence_num", "created_at", "record_key",
                            F.coalesce(F.length("content"), F.lit(0)).cast("long").alias("chars"))
    place = F.floor(F.coalesce("sequence_num", F.lit(-1)) / MESSAGES_TOGETHER)
    histories = running_total(sizes, ["conversation_id"], place, ["sequence_num", "created_at", "record_key"],
                              "chars", "sent").where("role = 'user'")
    sent = histories.groupBy("conversation_id").agg(
        F.count(F.lit(1)).alias("turns"), F.sum("sent").alias("sent_chars"), F.max("sent").alias("longest"))
    return (conversations.select(F.col("id").alias("conversation_id"), *MODEL).join(sent, "conversation_id")
            .groupBy(*MODEL).agg(
                F.sum("turns").alias("turns"), F.sum("sent_chars").alias("sent_chars"),
                F.sum(F.col("sent_chars") - F.col("longest")).alias("resent_chars"),
                F.max("longest").alias("longest_chars"))
            .select(*MODEL, "turns", "sent_chars", "resent_chars",
                    F.try_divide("resent_chars", "sent_chars").alias("resent_share"), "longest_chars"))


def token_speed_report(captures: DataFrame, fragments: DataFrame, stage: Stage) -> DataFrame:
    """How fast successful streamed answers arrive and how long they stall, per provider and model.

    ``stage`` writes the figures of each call and reads them back, since every percentile goes through
    them several times.
    Chunks are ordered per call; a call's stream is bounded by the tokens a model may answer with.
    """
    arrived = F.when(F.col("delta") != "", F.unix_micros("received_at"))
    before = Window.partitionBy("call_id").orderBy("received_at", "line_no").rowsBetween(Window.unboundedPreceding, -1)
    chunks = extract_stream_chunks(fragments).withColumn("at", arrived).withColumn(
        "pause", F.col("at") - F.last("at", ignorenulls=True).over(before))
    folded = fold_chunks(chunks, (F.max("at") - F.min("at")).alias("duration"), F.coalesce(
        F.max("pause"), F.lit(0)).alias("pause")).where("chunk_count > 0")
    calls = (captures.where("is_streaming AND outcome = 'completed'").select("call_id", *MODEL)
             .join(folded, "call_id")
             .withColumn("speed", F.try_divide(F.col("completion_tokens") * F.lit(float(SECOND)), F.col("duration"))))
    calls = stage(calls.select(*MODEL, "speed", "pause"), "calls")
    groups = calls.groupBy(*MODEL).agg(
        F.count(F.lit(1)).alias("calls"), F.count("speed").alias("timed_calls"), F.max("pause").alias("longest"))
    speeds = percentiles(calls, MODEL, "speed", {"p50_tokens_per_second": 0.5}, lambda speed: F.floor(speed * 10))
    pauses = percentiles(calls, MODEL, "pause", {"p95": 0.95})
    return with_percentiles(with_percentiles(groups, speeds, MODEL), pauses, MODEL).select(
        *MODEL, "calls", "timed_calls", "p50_tokens_per_second", (F.col("p95") / SECOND).alias("p95_pause_seconds"),
        (F.col("longest") / SECOND).alias("max_pause_seconds"))
