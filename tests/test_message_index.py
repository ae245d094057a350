"""Searching stored messages by their character triples equals reading all of them."""

import re

import pytest

from callscope.operators import message_index
from callscope.operators.message_index import find_candidates, search_stored_messages, store_searchable_messages
from callscope.operators.messages import search_messages
from callscope.sources.tables import MESSAGE_SCHEMA, schema_of
from tests.rows import ts

CONTENTS = ["The quick brown fox", "THE QUICK fox", "thequick", "", None, "ab", "a\nb\nc", "Straße ÉCOLE", "école straße",
            "tea 😀😀 time", "abcabcabc", "abc xbca cab", "100% [EMAIL] .*", "İstanbul", "The quick brown fox"]


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    """Messages made up for the test over three dates, one without a time."""
    rows = [(i, f"id{i % 14}", "c", "user", text, text, False, ts(f"2026-03-0{i % 3 + 1} 10:00:00") if i != 7 else None, i)
            for i, text in enumerate(CONTENTS)]
    messages = spark.createDataFrame(rows, schema_of(MESSAGE_SCHEMA))
    out = str(tmp_path_factory.mktemp("searchable"))
    store_searchable_messages(messages, out)
    return messages, out


@pytest.mark.parametrize("text", ["", "a", "AB", "the quick", "QUICK", "école", "😀", "😀😀", "a 😀😀 t", "\nb\n", "abcabc", "[email]",
                                  ".*", "% [", "i̇st", "İst", "no such text", "straße é"])
def test_search_finds_what_a_full_scan_finds(spark, stored, text):
    messages, out = stored
    want = sorted(r.record_key for r in search_messages(messages, text).collect())
    assert sorted(r.record_key for r in search_stored_messages(spark, out, text).collect()) == want


def test_search_reads_only_dates_with_candidates(spark, stored):
    _, out = stored
    assert [r.id for r in find_candidates(spark, out, ["teh", "tea"]).collect()] == []
    assert [r.id for r in find_candidates(spark, out, ["tea"]).collect()] == ["id9"]
    plan = search_stored_messages(spark, out, "tea")._jdf.queryExecution().executedPlan().toString()
    scan = next(line for line in plan.splitlines() if "FileScan" in line and "content#" in line)
    assert re.search(r"PartitionFilters: \[[^]]*day#\d+ = 2026-03-01", scan)


def test_a_task_indexes_a_bounded_length_of_text(spark, tmp_path, monkeypatch):
    # Messages made up for the test, all of one date and written as one file.
    monkeypatch.setattr(message_index, "CHARS_PER_TASK", 100, raising=False)
    rows = [(i, f"id{i}", "c", "user", f"message number {i}", "", False, ts("2026-03-01 10:00:00"), i) for i in range(40)]
    out = str(tmp_path)
    store_searchable_messages(spark.createDataFrame(rows, schema_of(MESSAGE_SCHEMA)).coalesce(1), out)
    assert len(list(tmp_path.glob("message_grams/day=*/*.parquet"))) >= 4
    assert [r.record_key for r in search_stored_messages(spark, out, "number 17").collect()] == [17]
