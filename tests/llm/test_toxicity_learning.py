"""Every labelled text teaches the toxicity model; texts and insults are made up for the test."""

import random

from callscope.llm import toxicity
from tests.llm.test_corpus_operators import prose


def test_insults_of_few_texts_are_learned(spark):
    rng = random.Random(4)
    rare = ["".join(rng.choices("bdfgkmpr", k=7)) for _ in range(20)]
    insults = [w for w in rare for _ in range(4)] + ["blorkhead"] * 4_000
    rows = [(i, f"{prose(rng, 'en', 6)} {w} {prose(rng, 'en', 3)}", 1) for i, w in enumerate(insults)]
    rows += [(10_000 + i, prose(rng, "en", 10), 0) for i in range(4_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(docs.drop("toxic"), docs.drop("text"))
    held = spark.createDataFrame([(i, f"the {w} ing") for i, w in enumerate([*rare, "tion"])], "doc_id long, text string")
    got = {r["doc_id"]: r["predicted"] for r in toxicity.add_toxicity(held, model).collect()}
    assert got == {i: int(i < len(rare)) for i in range(len(rare) + 1)}


def test_labels_of_one_kind_and_none(spark):
    held = spark.createDataFrame([(1, "the ing"), (2, None)], "doc_id long, text string")
    for rows, expected in (([], 0), ([("the ing", 0), ("", 1)], 0), ([("the ing", 1), ("tion on", 1)], 1)):
        got = toxicity.add_toxicity(held, toxicity.fit(rows)).collect()
        assert [r["predicted"] for r in got] == [expected] * 2


def test_texts_are_moved_once_to_meet_their_labels(spark):
    rows = [(1, "the ing"), (1, "the ing"), (2, "the ing"), (3, "tion on"), (3, "ing"), (4, "the ing"), (5, ""), (6, None),
            (None, "on"), (7, "no label"), (8, "odd label")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(1, 0), (2, 0), (2, 0), (3, 1), (4, 1), (5, 1), (6, 1), (None, 1), (8, 2)], "doc_id long, toxic long")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        texts = toxicity.labelled_texts(docs, labels)
        formatted = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
        steps = texts._jdf.queryExecution().explainString(formatted).split("\n\n")
        moved = [s for s in steps if ") Exchange\n" in s and ("text#" in s or "first#" in s)]
        assert len(moved) == 1
        assert sorted(map(tuple, texts.collect())) == [("ing", 1), ("the ing", 0), ("the ing", 1), ("tion on", 1)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_held_out_texts_are_scored_but_not_moved_to_learn(spark, tmp_path, monkeypatch):
    rows = [(i, f"tion on {'blorkhead' if i % 3 == 0 else 'the'} ing{i % 7}") for i in range(60)]
    rows += [(5, "the ing"), (None, "the ing"), (None, None), (100, None), (101, "")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(60)] + [(5, 0), (None, 1)], "doc_id long, toxic int").write.parquet(
        str(tmp_path / "labels.parquet"))
    taught, fit = [], toxicity.fit_toxicity
    monkeypatch.setattr(toxicity, "fit_toxicity", lambda docs, labels: taught.append((docs, labels)) or fit(docs, labels))
    got = toxicity.document_toxicity(spark, str(tmp_path)).collect()
    (docs, labels), = taught
    held_out = {r["doc_id"] for r in got if r["held_out"]}
    assert held_out and not held_out & {r["doc_id"] for r in docs.collect()}
    every = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(toxicity.labelled_texts(docs, labels).collect()) == sorted(toxicity.labelled_texts(every, labels).collect())
    assert sorted((str(r["doc_id"]), r["predicted"]) for r in got) == sorted(
        (str(i), int("blorkhead" in (text or ""))) for i, text in rows)
