"""Topics of made-up conversations about two subjects."""

import random

from callscope.operators.topics import conversation_topics, topic_report

SUBJECTS = ["engine brake clutch tyre garage petrol wheel mirror".split(), "flour butter oven dough yeast sugar recipe cake".split()]


def test_conversations_of_a_subject_share_a_topic(spark):
    rng = random.Random(3)
    rows = [(f"c{i}", " ".join(rng.sample(SUBJECTS[i % 2], 5)) + " please [EMAIL]") for i in range(80)]
    messages = spark.createDataFrame(rows + [("silent", None), ("silent", "[PHONE] the 123")], "conversation_id string, content string")
    of_conversation, terms = conversation_topics(messages, lambda df, name: df.cache(), topics=2)
    found = {r["conversation_id"]: r["topic"] for r in of_conversation.collect()}
    assert len(found) == 80
    assert len({found[f"c{i}"] for i in range(0, 80, 2)}) == len({found[f"c{i}"] for i in range(1, 80, 2)}) == 1
    assert found["c0"] != found["c1"]
    assert set(dict(terms.collect())[found["c0"]]) <= set(SUBJECTS[0])

    conversations = messages.selectExpr("conversation_id AS id").distinct()
    logs = spark.createDataFrame([("c0", 2), ("c2", 3), ("silent", 5), (None, 7)], "conversation_id string, cost int").selectExpr(
        "conversation_id", "CAST(cost AS decimal(10,8)) AS estimated_cost_usd")
    got = {r["topic"]: (r["conversations"], r["calls"], r["total_cost_usd"]) for r in topic_report(
        conversations, logs, of_conversation, terms).collect()}
    assert got == {found["c0"]: (40, 2, 5), found["c1"]: (40, 0, None), None: (1, 1, 5)}


def test_no_words_give_no_topics(spark):
    of_conversation, terms = conversation_topics(
        spark.createDataFrame([("a", None), ("b", "")], "conversation_id string, content string"), lambda df, name: df)
    assert of_conversation.count() == terms.count() == 0
