"""The conversations table kept by a stream equals the one folded at once."""

import pytest
from pyspark.sql import functions as F

from callscope.operators.conversations import SNAPSHOT_COLUMNS, build_conversation_snapshot
from callscope.sources.tables import read_table
from callscope.streaming.common import read_stream
from callscope.streaming.conversations import current_conversations, current_rejects, stream_conversation_snapshot
from tests.rows import frame, ts


def _same(a, b):
    return sorted(map(repr, a.collect())) == sorted(map(repr, b.collect()))


def _receive(spark, folder, out):
    inputs = [read_stream(spark, f"{folder}/{table}", table, max_files_per_trigger=1, glob="*.parquet")
              for table in ("chat_creates", "chat_patches")]
    stream_conversation_snapshot(*inputs, out).awaitTermination()


@pytest.mark.parametrize("source", ["sf001", "odd"])
def test_changes_in_any_order_give_the_table_folded_at_once(spark, request, tmp_path, source):
    base = request.getfixturevalue(source)
    creates, patches = (read_table(spark, base, table) for table in ("chat_creates", "chat_patches"))
    # Patches are dealt by a hash, so later ones come before earlier ones and before their conversation.
    for run in range(2):
        for name, table in (("chat_creates", creates), ("chat_patches", patches)):
            part = table.where(F.pmod(F.xxhash64(*table.columns), F.lit(2)) == run)
            part.repartition(2).write.mode("append").parquet(f"{tmp_path}/{name}")
        _receive(spark, tmp_path, f"{tmp_path}/out")
    want = build_conversation_snapshot(creates, patches)
    assert _same(current_conversations(spark, f"{tmp_path}/out").select(*SNAPSHOT_COLUMNS),
                 want.conversations.select(*SNAPSHOT_COLUMNS))
    rejects = ["kind", "conversation_id", "patch_seq", "reasons"]
    assert _same(current_rejects(spark, f"{tmp_path}/out").select(*rejects), want.rejects.select(*rejects))


def test_only_conversations_with_new_changes_are_written(spark, tmp_path):
    def create(name):
        return {"conversation_id": name, "session_id": "s", "provider": "p", "model": "m", "created_at": ts("2026-03-01 10:00:00")}

    def patch(name, seq, minute, title):
        return {"conversation_id": name, "patch_seq": seq, "patched_at": ts(f"2026-03-01 10:{minute}:00"), "title": title}

    def land(table, rows):
        frame(spark, table, rows).coalesce(1).write.mode("append").parquet(f"{tmp_path}/{table}")

    out = f"{tmp_path}/out"
    land("chat_creates", [create("a"), create("b")])
    land("chat_patches", [patch("a", 2, 20, "second"), patch("late", 1, 10, "early")])
    _receive(spark, tmp_path, out)
    assert [(r.conversation_id, r.reasons) for r in current_rejects(spark, out).collect()] == [("late", ["unknown_conversation"])]
    land("chat_patches", [patch("a", 1, 10, "first")])
    land("chat_creates", [create("late")])
    _receive(spark, tmp_path, out)
    written = spark.read.parquet(f"{out}/conversations")
    assert {r.id for r in written.where("batch_id > 0").collect()} == {"a", "late"}
    assert {r.id: r.title for r in current_conversations(spark, out).collect()} == {"a": "second", "b": None, "late": "early"}
    assert current_rejects(spark, out).isEmpty()
