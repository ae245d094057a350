"""Removal of repeated deliveries of call logs, in batch and as a stream.

A record can arrive several times (sender retries, replays).  The first
delivery (smallest ``received_at``) is kept.  In a stream, each micro-batch
keeps its first delivery per record and drops those that arrived after one
that earlier batches wrote within a look-back window; the window bounds what
is consulted (two columns of recent output), and a replayed batch only
compares with batches before it, so it rewrites the same rows.  A delivery
that lands late but was received first is written too, and readers take the
first of what is stored, so the result depends neither on the order of files
nor on the window.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callscope.sources.tables import INPUT_SCHEMAS, schema_of
from callscope.streaming.common import read_batches, run

DEFAULT_LOOKBACK = dt.timedelta(days=7)


def first_deliveries(df: DataFrame) -> DataFrame:
    """One row per record key: the delivery with the smallest ``received_at``.

    A grouped aggregate with partial aggregation, so a record delivered very
    many times is reduced map-side before the exchange.
    """
    cols = [c for c in df.columns if c != "record_key"]
    picked = df.groupBy("record_key").agg(
        F.min_by(F.struct(*cols), F.struct("received_at", *[c for c in cols if c != "received_at"]))
        .alias("r"))
    return picked.select("record_key", "r.*").select(*df.columns)


def dedupe_sink(out: str, lookback: dt.timedelta):
    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        firsts = first_deliveries(batch).persist()
        earliest = firsts.agg(F.min("received_at")).first()[0]
        if earliest is None:
            firsts.unpersist()
            return
        seen = read_batches(spark, f"{out}/records")
        fresh = firsts
        if seen is not None:
            recent = (seen.where((F.col("batch_id") < batch_id)
                                 & (F.col("received_date") >= F.lit((earliest - lookback).date())))
                      .groupBy("record_key").agg(F.min("received_at").alias("stored_at")))
            fresh = (firsts.join(recent, "record_key", "left")
                     .where(F.col("stored_at").isNull() | (F.col("received_at") <= F.col("stored_at")))
                     .drop("stored_at"))
        (fresh.withColumn("received_date", F.to_date("received_at"))
         .write.mode("overwrite").partitionBy("received_date")
         .parquet(f"{out}/records/batch_id={batch_id}"))
        firsts.unpersist()
    return sink


def stream_dedupe_retries(stream: DataFrame, out: str, lookback: dt.timedelta = DEFAULT_LOOKBACK,
                          trigger: dict | None = None):
    """Start de-duplicating a call-log stream into ``out/records``."""
    return run(stream, "dedupe_retries", f"{out}/_checkpoints", dedupe_sink(out, lookback), trigger)


def read_deduplicated(spark: SparkSession, out: str) -> DataFrame:
    """The first delivery of every record written so far."""
    cols = schema_of(INPUT_SCHEMAS["call_logs"]).fieldNames()
    df = read_batches(spark, f"{out}/records")
    if df is None:
        return spark.createDataFrame([], INPUT_SCHEMAS["call_logs"])
    return first_deliveries(df.select(*cols))
