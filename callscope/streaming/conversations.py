"""The conversations table kept current from creates and patches read as streams.

Every received change is stored.  A micro-batch folds again only the conversations it has changes of,
from all their changes so far, so patches may come in any order and before their conversation.  The
new rows are written under the batch id; a conversation's row of the latest micro-batch is the current one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callscope.operators.conversations import SNAPSHOT_COLUMNS, build_conversation_snapshot
from callscope.sources.tables import CONVERSATION_SCHEMA, INPUT_SCHEMAS, schema_of
from callscope.streaming.common import read_batches, run, write_batch

REJECT_SCHEMA = "kind string, conversation_id string, patch_seq int, reasons array<string>"


def _columns(table: str) -> list[str]:
    return schema_of(INPUT_SCHEMAS[table]).fieldNames()


def snapshot_sink(out: str):
    """Store the changes of each micro-batch and fold the conversations they belong to."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{out}/changes", batch_id)
        changes = read_batches(batch.sparkSession, f"{out}/changes").where(F.col("batch_id") <= batch_id)
        touched = changes.where(F.col("batch_id") == batch_id).select(F.col("conversation_id").alias("touched")).distinct()
        history = changes.join(touched, F.col("conversation_id").eqNullSafe(F.col("touched")), "left_semi")
        result = build_conversation_snapshot(history.where("NOT is_patch").select(*_columns("chat_creates")),
                                             history.where("is_patch").select(*_columns("chat_patches")))
        write_batch(result.conversations, f"{out}/conversations", batch_id)
        write_batch(result.rejects, f"{out}/rejects", batch_id)
    return sink


def stream_conversation_snapshot(creates: DataFrame, patches: DataFrame, out: str, trigger: dict | None = None):
    """Start keeping ``out/conversations`` current from streams of received creates and patches."""
    changes = creates.withColumn("is_patch", F.lit(False)).unionByName(
        patches.withColumn("is_patch", F.lit(True)), allowMissingColumns=True)
    return run(changes, "conversation_snapshot", f"{out}/_checkpoints", snapshot_sink(out), trigger)


def current_conversations(spark: SparkSession, out: str) -> DataFrame:
    """The conversations table as of the last micro-batch."""
    rows = read_batches(spark, f"{out}/conversations")
    if rows is None:
        return spark.createDataFrame([], CONVERSATION_SCHEMA)
    return (rows.groupBy("id").agg(F.max_by(F.struct(*SNAPSHOT_COLUMNS), "batch_id").alias("latest"))
                .select("latest.*"))


def current_rejects(spark: SparkSession, out: str) -> DataFrame:
    """Rejected creates and patches; those accepted since, when their conversation came, are left out."""
    rejects, changes = read_batches(spark, f"{out}/rejects"), read_batches(spark, f"{out}/changes")
    if rejects is None or changes is None:
        return spark.createDataFrame([], REJECT_SCHEMA)
    latest = changes.groupBy(F.col("conversation_id").alias("changed")).agg(F.max("batch_id").alias("last_batch"))
    same = F.col("conversation_id").eqNullSafe(F.col("changed")) & (F.col("batch_id") == F.col("last_batch"))
    return rejects.join(latest, same, "left_semi").drop("batch_id")
