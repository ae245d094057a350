"""Move older stored logs into a compact archive while streams keep storing new ones.

Streams store logs in many small files, one folder per micro-batch.  A run takes the micro-batches
stored since the last run together with the recent logs that run kept.  It writes those before the
cutoff date to ``archive`` and the others to ``recent``, each date merged into few files, and then
notes in ``runs`` which micro-batches it took.  Only noted runs are read.  So a log is in exactly
one place at any moment, a run that broke off is repeated over its own unfinished folders, and
nothing has to be deleted for a result to be right; micro-batches up to the noted one are free to
be cleared away by whoever owns the folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from callscope.operators.ingest import STORED_LOG_COLUMNS
from callscope.sources.storage import CONVERSATION_FILTERS
from callscope.sources.tables import INFERENCE_LOG_SCHEMA
from callscope.streaming.common import read_batches

RUN_SCHEMA = "last_batch bigint, cutoff date, run int"
FIRST = Row(last_batch=-1, cutoff=dt.date.min, run=0)


def last_run(spark: SparkSession, out: str) -> Row:
    """The latest finished run: the micro-batches it took and its cutoff."""
    runs = read_batches(spark, f"{out}/runs", schema=RUN_SCHEMA)
    return (runs and runs.orderBy(F.col("run").desc()).first()) or FIRST


def _read(spark: SparkSession, folder: str, column: str) -> DataFrame:
    """Stored logs below ``folder`` with the number that their ``column=<n>`` folder names."""
    schema = f"{INFERENCE_LOG_SCHEMA}, {column} bigint"
    found = read_batches(spark, folder, schema=schema)
    return spark.createDataFrame([], schema) if found is None else found


def archived_logs(spark: SparkSession, out: str) -> DataFrame:
    return _read(spark, f"{out}/archive", "run").where(F.col("run") <= last_run(spark, out).run).select(*STORED_LOG_COLUMNS)


def recent_logs(spark: SparkSession, batches: str, out: str) -> DataFrame:
    """The logs in the store: what the last run kept there, and all micro-batches since."""
    last = last_run(spark, out)
    kept = _read(spark, f"{out}/recent", "run").where(F.col("run") == last.run)
    new = _read(spark, batches, "batch_id").where(F.col("batch_id") > last.last_batch)
    return kept.select(*STORED_LOG_COLUMNS).unionByName(new.select(*STORED_LOG_COLUMNS))


def _write_compact(logs: DataFrame, path: str) -> None:
    """Write few files per date; a date too large for one task is split by size."""
    (logs.hint("rebalance", F.col("request_date")).sortWithinPartitions("request_date", "request_timestamp")
         .write.mode("overwrite").options(**CONVERSATION_FILTERS).partitionBy("request_date").parquet(path))


def archive_logs(spark: SparkSession, batches: str, out: str, cutoff: dt.date) -> bool:
    """Archive the logs requested before ``cutoff``; tells whether there was anything to do.

    ``batches`` holds the stored logs below ``batch_id=<n>``.  A date once archived stays archived:
    its late logs follow at the next run, and an earlier cutoff than before changes nothing.
    """
    last = last_run(spark, out)
    cutoff = max(cutoff, last.cutoff)
    new = _read(spark, batches, "batch_id").where(F.col("batch_id") > last.last_batch)
    newest = new.agg(F.max("batch_id")).first()[0]
    if newest is None and cutoff == last.cutoff:
        return False
    newest = last.last_batch if newest is None else newest
    kept = _read(spark, f"{out}/recent", "run").where(F.col("run") == last.run)
    # Micro-batches stored while this run works are left to the next one.
    logs = kept.select(*STORED_LOG_COLUMNS).unionByName(
        new.where(F.col("batch_id") <= newest).select(*STORED_LOG_COLUMNS))
    run = last.run + 1
    _write_compact(logs.where(F.col("request_date") < F.lit(cutoff)), f"{out}/archive/run={run}")
    _write_compact(logs.where(F.col("request_date") >= F.lit(cutoff)), f"{out}/recent/run={run}")
    (spark.createDataFrame([(newest, cutoff)], "last_batch bigint, cutoff date").coalesce(1)
          .write.mode("overwrite").parquet(f"{out}/runs/run={run}"))
    return True


def logs_by_tier(spark: SparkSession, batches: str, out: str) -> DataFrame:
    """Logs and cost per request date, and whether they are in the archive or in the store."""
    both = archived_logs(spark, out).withColumn("tier", F.lit("archive")).unionByName(
        recent_logs(spark, batches, out).withColumn("tier", F.lit("store")))
    return both.groupBy("request_date", "tier").agg(
        F.count(F.lit(1)).alias("logs"), F.sum("estimated_cost_usd").cast("decimal(20,8)").alias("total_cost_usd"))
