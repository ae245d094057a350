"""Streams equal their batch jobs under micro-batching, restarts and replays."""

import os
import tempfile

from pyspark.sql import functions as F
from callscope.sources.tables import read_table
from callscope.streaming import dedupe, events
from callscope.streaming.common import read_stream


def _land(df, folder, parts):
    """Write ``df`` as ``parts`` files into a landing folder, one write per file."""
    os.makedirs(folder, exist_ok=True)
    chunks = df.randomSplit([1.0] * parts, seed=7)
    for i, chunk in enumerate(chunks):
        chunk.coalesce(1).write.mode("overwrite").parquet(f"{folder}/part{i}")
    return [f"{folder}/part{i}" for i in range(parts)]


def _rows(df, cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


def _copy_files(src_dirs, dest):
    """Copy the files into ``dest`` with strictly increasing modification times.

    The file source reads files in modification-time order, so the times set
    the arrival order even when the copies land within one millisecond.
    """
    import shutil
    import time
    os.makedirs(dest, exist_ok=True)
    stamp = time.time() + len(os.listdir(dest)) * 10
    for d in src_dirs:
        for name in sorted(os.listdir(d)):
            if name.endswith(".parquet"):
                target = os.path.join(dest, f"{os.path.basename(d)}-{name}")
                shutil.copy(os.path.join(d, name), target)
                stamp += 10
                os.utime(target, (stamp, stamp))


def _land_in_arrival_order(df, folder, parts):
    """Write ``df`` as ``parts`` files that follow each other in ``received_at`` order."""
    bounds = df.approxQuantile("received_at_s", [i / parts for i in range(1, parts)], 0.0)
    edges = [float("-inf")] + bounds + [float("inf")]
    dirs = []
    for i, (lo, hi) in enumerate(zip(edges, edges[1:])):
        part = df.where((F.col("received_at_s") > lo) & (F.col("received_at_s") <= hi)).drop("received_at_s")
        part.coalesce(1).write.mode("overwrite").parquet(f"{folder}/part{i}")
        dirs.append(f"{folder}/part{i}")
    return dirs


def test_dedupe_stream_keeps_first_delivery(spark, sf001):
    scratch = tempfile.mkdtemp(prefix="stream-test-")
    logs = read_table(spark, sf001, "call_logs")
    landing = f"{scratch}/landing"
    timed = logs.withColumn("received_at_s", F.unix_micros("received_at").cast("double"))
    _copy_files(_land_in_arrival_order(timed, f"{scratch}/staged", 3), landing)
    stream = read_stream(spark, landing, "call_logs", max_files_per_trigger=1, glob="*.parquet")
    dedupe.stream_dedupe_retries(stream, f"{scratch}/out", trigger={"availableNow": True}).awaitTermination()
    got = dedupe.read_deduplicated(spark, f"{scratch}/out")
    want = dedupe.first_deliveries(logs)
    assert got.count() == logs.select("record_key").distinct().count()
    assert _rows(got, ["record_key", "received_at"]) == _rows(want, ["record_key", "received_at"])


def test_consumer_acknowledges_each_event_once(spark, sf001):
    scratch = tempfile.mkdtemp(prefix="stream-test-")
    env = read_table(spark, sf001, "event_envelopes")
    landing = f"{scratch}/landing"
    _copy_files(_land(env, f"{scratch}/staged", 3), landing)
    stream = read_stream(spark, landing, "event_envelopes", max_files_per_trigger=1, glob="*.parquet")
    for q in events.stream_consume_events(stream, f"{scratch}/out", trigger={"availableNow": True}):
        q.awaitTermination()
    acks = spark.read.parquet(f"{scratch}/out/acks")
    assert acks.count() == acks.select("event_id").distinct().count()
    consumed = events.consumed_events(spark, f"{scratch}/out")
    assert consumed.count() == acks.count()
    readable = env.where(F.try_parse_json("value").isNotNull())
    assert consumed.agg(F.sum("deliveries")).first()[0] == readable.count()


def test_published_queue_holds_each_event_once(spark, sf001):
    from callscope.plans import jobs
    queue = jobs.stream_publish_events(spark, sf001)
    derived = jobs.derive_events(spark, sf001)
    assert queue.count() == derived.count() == queue.select("event_id").distinct().count()
    by_type = {r.event_type: r["count"] for r in queue.groupBy("event_type").count().collect()}
    want = {r.event_type: r["count"] for r in derived.groupBy("event_type").count().collect()}
    assert by_type == want
    assert queue.where(F.col("topic") != F.concat(F.lit("llm.events."), F.col("event_type"))).count() == 0
    inference = queue.where(F.col("event_type") != "conversation.created")
    assert inference.where(F.col("log_id").isNull()).count() == 0
    assert _rows(inference, ["log_id", "provider", "model", "latency_ms", "status", "session_id"]) == \
        _rows(derived.where(F.col("event_type") != "conversation.created"),
              ["log_id", "provider", "model", "latency_ms", "status", "session_id"])


def test_consumer_restart_acknowledges_redeliveries_once(spark, sf001):
    scratch = tempfile.mkdtemp(prefix="stream-test-")
    env = read_table(spark, sf001, "event_envelopes")
    staged = _land(env, f"{scratch}/staged", 2)
    landing, out = f"{scratch}/landing", f"{scratch}/out"
    import shutil
    shutil.copytree(staged[0], f"{scratch}/redelivered")

    def consume():
        stream = read_stream(spark, landing, "event_envelopes", max_files_per_trigger=1, glob="*.parquet")
        for q in events.stream_consume_events(stream, out, trigger={"availableNow": True}):
            q.awaitTermination()

    _copy_files(staged[:1], landing)
    consume()
    # After a stop: the rest of the queue, plus a redelivered copy of the first part.
    _copy_files(staged[1:] + [f"{scratch}/redelivered"], landing)
    consume()
    acks = spark.read.parquet(f"{out}/acks")
    assert acks.count() == acks.select("event_id").distinct().count()
    readable = env.where(F.try_parse_json("value").isNotNull())
    assert acks.count() == readable.select("event_id").distinct().count()
    first_part = spark.read.parquet(staged[0]).where(F.try_parse_json("value").isNotNull()).count()
    assert events.consumed_events(spark, out).agg(F.sum("deliveries")).first()[0] == readable.count() + first_part
