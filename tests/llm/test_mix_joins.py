"""The slots of a mix grow with the corpus, so no join may send them to every task; the texts are made up for the test."""

import pytest

from callscope.llm import source_mixing


@pytest.mark.parametrize("mix", [source_mixing.mixed_words, source_mixing.mixed_blocks])
def test_slots_are_not_broadcast(spark, mix):
    docs = spark.createDataFrame([(i, f"word{i} " * 30, "ab"[i % 2]) for i in range(40)], "doc_id long, text string, source string")
    plan = mix(docs, block_words=8)._jdf.queryExecution().optimizedPlan().toString()
    joins = [line for line in plan.splitlines() if "Join Inner" in line and "block" in line]
    assert joins and all("strategy=merge" in line for line in joins)
