"""The live chats stream stores what the batch jobs store, whatever order the records come in."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from callscope.operators.conversations import SNAPSHOT_COLUMNS, build_conversation_snapshot, conversation_ids
from callscope.operators.ingest import STORED_LOG_COLUMNS, ingest_call_logs
from callscope.operators.messages import MESSAGE_COLUMNS, ingest_chat_messages
from callscope.sources.tables import read_table
from callscope.streaming import live_chats
from callscope.streaming.common import read_stream
from tests.rows import frame, prices, ts

TABLES = ["chat_creates", "chat_patches", "chat_messages", "call_logs"]
ID = "0f8fad5b-d9cb-469f-a165-70867728950e"
OTHER = "7c9e6679-7425-40de-944b-e07fc1f90ae7"


def rows_of(df, columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=repr)


class Landing:
    """Folders that the stream reads, one per input table, and one run of the job over them."""

    def __init__(self, spark):
        self.spark, self.root = spark, tempfile.mkdtemp(prefix="live-chats-test-")
        self.out = f"{self.root}/out"
        for table in TABLES:
            os.makedirs(f"{self.root}/{table}")

    def add(self, table, df):
        df.coalesce(1).write.mode("append").parquet(f"{self.root}/{table}")

    def run(self, price_list):
        inputs = [read_stream(self.spark, f"{self.root}/{t}", t, max_files_per_trigger=1, glob="*.parquet") for t in TABLES]
        query = live_chats.stream_ingest_live_chats(*inputs, price_list, self.out, {"availableNow": True})
        query.awaitTermination()

    def forget_last_commit(self):
        """As after a crash between a micro-batch's writes and its commit: the batch runs again."""
        commits = f"{self.out}/_checkpoints/live_chats/commits"
        last = max(int(n) for n in os.listdir(commits) if n.isdigit())
        os.remove(f"{commits}/{last}")
        if os.path.exists(f"{commits}/.{last}.crc"):
            os.remove(f"{commits}/.{last}.crc")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_any_arrival_order_stores_what_the_batch_jobs_store(spark, data_root, folder):
    landing, base = Landing(spark), os.path.join(data_root, folder)
    tables = {t: read_table(spark, base, t) for t in TABLES}
    price_list = read_table(spark, base, "price_list")
    # Conversations are created last, and every table comes in random parts; the job stops in between.
    parts = {t: df.randomSplit([1.0, 1.0], seed=3) for t, df in tables.items()}
    for table in ("call_logs", "chat_messages", "chat_patches"):
        landing.add(table, parts[table][0])
    landing.add("chat_creates", parts["chat_creates"][0])
    landing.run(price_list)
    landing.forget_last_commit()
    for table in TABLES:
        landing.add(table, parts[table][1])
    landing.run(price_list)

    snapshot = build_conversation_snapshot(tables["chat_creates"], tables["chat_patches"])
    known = conversation_ids(snapshot.conversations)
    logs = ingest_call_logs(tables["call_logs"], price_list, known)
    messages = ingest_chat_messages(tables["chat_messages"], known)
    for table, want, columns in (("conversations", snapshot.conversations, SNAPSHOT_COLUMNS),
                                 ("messages", messages.messages, MESSAGE_COLUMNS),
                                 ("inference_logs", logs.stored, STORED_LOG_COLUMNS)):
        assert rows_of(live_chats.read_live_table(spark, landing.out, table), columns) == rows_of(want, columns)
    rejects = live_chats.read_live_rejects(spark, landing.out).groupBy("table").count()
    counts = dict(rejects.collect())
    assert counts["messages"] == messages.rejects.count()
    assert counts["inference_logs"] == logs.rejects.count()


def test_records_wait_for_their_conversation(spark):
    landing, price_list = Landing(spark), prices(spark)
    # Made-up chat turns.
    landing.add("chat_messages", frame(spark, "chat_messages", [
        {"record_key": k, "conversation_id": c, "role": "user", "content": "mail me at a@b.org", "received_at": ts("2026-03-01 10:00:00")}
        for k, c in ((1, ID.upper()), (2, OTHER), (1, ID.upper()))]))
    landing.add("chat_patches", frame(spark, "chat_patches", [
        {"conversation_id": ID, "patch_seq": 2, "patched_at": ts("2026-03-01 12:00:00"), "status": "completed"}]))
    landing.run(price_list)
    assert live_chats.stored_records(spark, landing.out).count() == 0
    held = live_chats.read_live_rejects(spark, landing.out).collect()
    assert sorted(r.table for r in held) == ["chat_patches", "messages", "messages", "messages"]
    assert all(r.reasons == ["unknown_conversation"] and "a@b.org" not in r.record for r in held)

    landing.add("chat_creates", frame(spark, "chat_creates", [
        {"conversation_id": ID, "session_id": "s", "provider": "openai", "model": "o1", "created_at": ts("2026-03-01 09:00:00")}]))
    landing.run(price_list)
    # An earlier patch that comes late is folded in before the later one.
    landing.add("chat_patches", frame(spark, "chat_patches", [
        {"conversation_id": ID, "patch_seq": 1, "patched_at": ts("2026-03-01 11:00:00"), "status": "cancelled", "title": "t"}]))
    landing.run(price_list)
    stored = live_chats.stored_records(spark, landing.out).select("table", "record_key", "conversation_id", "status").collect()
    assert sorted(map(tuple, stored), key=repr) == [("conversations", None, ID, "completed"), ("messages", 1, ID, None),
                                                    ("messages", 1, ID, None)]
    title, updated = live_chats.read_live_table(spark, landing.out, "conversations").select("title", "updated_at").first()
    assert (title, updated.hour) == ("t", 12)
    held = live_chats.read_live_rejects(spark, landing.out)
    assert [r.conversation_id for r in held.collect()] == [OTHER]
    assert held.where(F.array_contains("reasons", "unknown_conversation")).count() == 1
