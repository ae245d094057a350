"""Conversations: the snapshot folded from creates and patches, and its reads.

Creates and patches are event tables; the conversations table is their fold.
Patches apply per conversation in (patched_at, patch_seq) order.  A window
over one conversation's patches finds which patches changed a value, then a
grouped aggregate picks the final values.  Patches are human actions, so a
conversation's partition stays small; the hot session spreads over many
conversations.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callscope.functions.ids import canonical_uuid, is_uuid_text
from callscope.operators.validation import validate_creates, validate_patches

SNAPSHOT_COLUMNS = ["id", "session_id", "title", "provider", "model", "status",
                    "created_at", "updated_at", "metadata"]
PUBLIC_COLUMNS = SNAPSHOT_COLUMNS[:-1]


@dataclass
class SnapshotResult:
    conversations: DataFrame
    rejects: DataFrame


def create_conversations(creates: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Valid creates become conversations (one per id); the rest are rejects."""
    checked = validate_creates(creates)
    conversations = (
        checked.where("valid")
        .dropDuplicates(["conversation_id"])
        .select(F.col("conversation_id").alias("id"), "session_id", "title", "provider", "model",
                F.lit("active").alias("status"), "created_at",
                F.col("created_at").alias("updated_at"),
                F.coalesce(F.col("metadata"), F.lit("{}")).alias("metadata")))
    rejects = checked.where(~F.col("valid")).select(
        F.lit("create").alias("kind"), "conversation_id", F.lit(None).cast("int").alias("patch_seq"),
        "reasons")
    return conversations, rejects


def build_conversation_snapshot(creates: DataFrame, patches: DataFrame) -> SnapshotResult:
    """Fold creates and patches into the current conversations table.

    A patch is rejected when its conversation is unknown or its status is not
    allowed; a rejected patch changes nothing.  A valid patch sets each of
    status and title when it carries one, and ``updated_at`` is the time of
    the last valid patch that changed either to a different value.
    """
    base, create_rejects = create_conversations(creates)
    checked = validate_patches(patches.dropDuplicates(["conversation_id", "patch_seq"]))
    exists = base.select(F.col("id").alias("conversation_id"), F.lit(True).alias("_exists"))
    checked = (checked.join(exists, "conversation_id", "left")
               .withColumn("reasons", F.when(F.col("_exists").isNull(),
                                             F.concat(F.col("reasons"), F.array(F.lit("unknown_conversation"))))
                           .otherwise(F.col("reasons")))
               .withColumn("valid", F.size("reasons") == 0)
               .drop("_exists"))
    patch_rejects = checked.where(~F.col("valid")).select(
        F.lit("patch").alias("kind"), "conversation_id", "patch_seq", "reasons")

    titles = base.select(F.col("id").alias("conversation_id"), F.col("title").alias("created_title"))
    valid = checked.where("valid").join(titles, "conversation_id", "inner")
    order = Window.partitionBy("conversation_id").orderBy("patched_at", "patch_seq")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    prev_status = F.coalesce(F.last("status", ignorenulls=True).over(before), F.lit("active"))
    prev_title_patch = F.last("title", ignorenulls=True).over(before)
    has_prev_title = F.count("title").over(before) > 0
    prev_title = F.when(has_prev_title, prev_title_patch).otherwise(F.col("created_title"))
    changes = valid.select(
        "conversation_id", "patched_at", "patch_seq", "status", "title",
        ((F.col("status").isNotNull() & (F.col("status") != prev_status))
         | (F.col("title").isNotNull() & ~F.col("title").eqNullSafe(prev_title))).alias("changed"))
    order_key = F.struct("patched_at", "patch_seq")
    folded = changes.groupBy("conversation_id").agg(
        F.max_by("status", F.when(F.col("status").isNotNull(), order_key)).alias("last_status"),
        F.max_by("title", F.when(F.col("title").isNotNull(), order_key)).alias("last_title"),
        F.count("title").alias("title_patches"),
        F.max(F.when(F.col("changed"), F.col("patched_at"))).alias("last_change"))
    conversations = (
        base.join(folded, base["id"] == folded["conversation_id"], "left")
        .select("id", "session_id",
                F.when(F.coalesce(F.col("title_patches"), F.lit(0)) > 0, F.col("last_title"))
                 .otherwise(F.col("title")).alias("title"),
                "provider", "model",
                F.coalesce(F.col("last_status"), F.col("status")).alias("status"),
                "created_at",
                F.coalesce(F.col("last_change"), F.col("updated_at")).alias("updated_at"),
                "metadata"))
    return SnapshotResult(conversations, create_rejects.unionByName(patch_rejects))


def conversation_ids(conversations: DataFrame) -> DataFrame:
    """Canonical ids of the snapshot, for reference checks."""
    return conversations.select(canonical_uuid(F.col("id")).alias("parent_id")).where("parent_id IS NOT NULL")


def get_conversation(conversations: DataFrame, conversation_id: str | None) -> DataFrame:
    """The conversation whose id equals the given UUID text in any case or form."""
    key = F.lit(conversation_id).cast("string")
    return (conversations
            .where(is_uuid_text(key) & (canonical_uuid(F.col("id")) == canonical_uuid(key)))
            .select(*PUBLIC_COLUMNS))


MAX_CONVERSATION_PAGE = 200


def list_conversations(conversations: DataFrame, session_id: str | None = None,
                       status: str | None = None, limit: int = 50, offset: int = 0) -> DataFrame:
    """A page of conversations, most recently updated first, then by id."""
    if limit > MAX_CONVERSATION_PAGE:
        raise ValueError(f"limit must be at most {MAX_CONVERSATION_PAGE}")
    if limit < 0 or offset < 0:
        raise ValueError("limit and offset must not be negative")
    df = conversations
    if session_id is not None:
        df = df.where(F.col("session_id") == session_id)
    if status is not None:
        df = df.where(F.col("status") == status)
    return (df.orderBy(F.col("updated_at").desc(), F.col("id").asc())
              .offset(offset).limit(limit).select(*PUBLIC_COLUMNS))


# Independent SQL (DuckDB) for the conversation snapshot, as a common table
# expression named ``conversations`` over ``chat_creates`` and ``chat_patches``.
SNAPSHOT_CTE = """
creates AS (
  SELECT * FROM chat_creates WHERE session_id IS NOT NULL AND provider IS NOT NULL AND model IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY conversation_id ORDER BY created_at) = 1),
patches AS (
  SELECT * FROM chat_patches QUALIFY row_number() OVER (PARTITION BY conversation_id, patch_seq) = 1),
valid_patches AS (
  SELECT p.*, c.title AS created_title FROM patches p JOIN creates c USING (conversation_id)
  WHERE p.status IS NULL OR p.status IN ('active', 'cancelled', 'completed')),
marked AS (
  SELECT *,
    coalesce(last_value(status IGNORE NULLS) OVER w, 'active') AS prev_status,
    count(title) OVER w AS prev_titles,
    last_value(title IGNORE NULLS) OVER w AS prev_title
  FROM valid_patches
  WINDOW w AS (PARTITION BY conversation_id ORDER BY patched_at, patch_seq
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
folded AS (
  SELECT conversation_id,
    (list(status ORDER BY patched_at, patch_seq) FILTER (WHERE status IS NOT NULL))[-1] AS last_status,
    (list(title ORDER BY patched_at, patch_seq) FILTER (WHERE title IS NOT NULL))[-1] AS last_title,
    count(title) AS title_patches,
    max(patched_at) FILTER (WHERE (status IS NOT NULL AND status <> prev_status)
        OR (title IS NOT NULL AND title IS DISTINCT FROM
            CASE WHEN prev_titles > 0 THEN prev_title ELSE created_title END)) AS last_change
  FROM marked GROUP BY conversation_id),
conversations AS (
  SELECT c.conversation_id AS id, c.session_id,
    CASE WHEN coalesce(f.title_patches, 0) > 0 THEN f.last_title ELSE c.title END AS title,
    c.provider, c.model, coalesce(f.last_status, 'active') AS status, c.created_at,
    coalesce(f.last_change, c.created_at) AS updated_at, coalesce(c.metadata, '{}') AS metadata
  FROM creates c LEFT JOIN folded f USING (conversation_id))
"""

# Independent SQL (DuckDB): the snapshot itself.
BUILD_CONVERSATION_SNAPSHOT_SQL = "WITH " + SNAPSHOT_CTE + "SELECT * FROM conversations"

# Independent SQL (DuckDB): the first page of conversations, most recently updated first.
LIST_CONVERSATIONS_SQL = "WITH " + SNAPSHOT_CTE + """
SELECT id, session_id, title, provider, model, status, created_at, updated_at
FROM conversations ORDER BY updated_at DESC, id LIMIT 50
"""

# Independent SQL (DuckDB): the most recently updated conversation, looked up by its id.
GET_CONVERSATION_SQL = "WITH " + SNAPSHOT_CTE + """
SELECT id, session_id, title, provider, model, status, created_at, updated_at
FROM conversations ORDER BY updated_at DESC, id LIMIT 1
"""
