"""Shared pieces of the streaming jobs: sources, idempotent batch sinks, runners.

Every sink writes a micro-batch below ``batch_id=<n>`` with overwrite, so a
batch replayed after a failure replaces its own earlier output and nothing
is lost or doubled.  Progress lives in a checkpoint folder per query; running
a job again with the same output folder resumes where it stopped.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from callscope.session import ensure_session_settings
from callscope.sources.tables import INPUT_SCHEMAS, schema_of


def read_stream(spark: SparkSession, folder: str, table: str, max_files_per_trigger: int | None = None,
                glob: str | None = None) -> DataFrame:
    """Stream the files of one input table from ``folder``.

    ``glob`` selects the table's files in a shared folder (default
    ``<table>.parquet*`` when the folder holds other tables too; pass ``"*"``
    for a landing folder of the table alone).
    """
    ensure_session_settings(spark)
    reader = spark.readStream.schema(schema_of(INPUT_SCHEMAS[table]))
    reader = reader.option("pathGlobFilter", glob or f"{table}.parquet*")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def batch_path(root: str, batch_id: int) -> str:
    return f"{root}/batch_id={batch_id}"


def write_batch(df: DataFrame, root: str, batch_id: int, partition_by: list[str] | None = None,
                fmt: str = "parquet") -> None:
    """Write one micro-batch's rows idempotently below ``root/batch_id=<n>``."""
    writer = df.write.mode("overwrite").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(batch_path(root, batch_id))


def run(query: DataFrame, name: str, checkpoints: str, sink: Callable[[DataFrame, int], None],
        trigger: dict | None = None, output_mode: str = "append") -> StreamingQuery:
    """Start ``query`` with a ``foreachBatch`` sink and its own checkpoint."""
    writer = (query.writeStream.queryName(f"{name}_{abs(hash(checkpoints)) % 10**8}")
              .outputMode(output_mode)
              .option("checkpointLocation", f"{checkpoints}/{name}")
              .foreachBatch(sink))
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def run_to_end(query: DataFrame, name: str, checkpoints: str, sink: Callable[[DataFrame, int], None],
               output_mode: str = "append") -> None:
    """Process everything available now, then stop (a bounded replay or catch-up run)."""
    q = run(query, name, checkpoints, sink, {"availableNow": True}, output_mode)
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))


def read_batches(spark: SparkSession, root: str, fmt: str = "parquet",
                 schema: str | None = None) -> DataFrame | None:
    """Everything written below ``root`` by the batch sinks, or None before the first batch."""
    reader = spark.read.format(fmt)
    if schema:
        reader = reader.schema(schema)
    try:
        df = reader.load(root)
        df.schema  # resolve now, so a missing folder is reported here
        return df
    except AnalysisException as error:
        # Only a folder that is missing or still empty means that nothing was written.
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a scratch folder this run created itself (for example a per-batch staging copy)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(hadoop_path, True)
