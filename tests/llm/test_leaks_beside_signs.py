"""Benchmark items beside typographic signs, and items indexed in parts; the texts are made up for the test."""

from callscope.llm import decontamination

QUESTION = "in which city is the tall iron tower of the world fair located"


def test_signs_beside_words_make_no_difference(spark):
    items = spark.createDataFrame([(7, f"{QUESTION}?", "paris")], "item_id long, question string, answer string")
    endings = ["? paris yes", "? “paris” yes", "?—paris—yes", "… »PARIS« 🙂", "? lyon yes"]
    docs = spark.createDataFrame([(i, QUESTION + e) for i, e in enumerate(endings)], "doc_id long, text string")
    found = decontamination.add_leaks(docs, items).where("size(leaks) > 0").collect()
    assert sorted(r["doc_id"] for r in found) == [0, 1, 2, 3]


def test_scores_do_not_depend_on_the_parts_of_the_index(spark, monkeypatch):
    words = QUESTION.split()
    items = spark.createDataFrame([(i, " ".join(words[i:] + [f"word{i}"]), words[i]) for i in range(9)],
                                  "item_id long, question string, answer string")
    docs = spark.createDataFrame([(i, " ".join(words[i:] + [f"word{i}", words[i]])) for i in range(9)],
                                 "doc_id long, text string")

    def found():
        rows = decontamination.add_leaks(docs, items).selectExpr("doc_id", "inline(leaks)").collect()
        return sorted((r["doc_id"], r["item_id"], r["first_word"], round(r["score"], 9)) for r in rows)

    together = found()
    monkeypatch.setattr(decontamination, "ITEMS_PER_INDEX", 2)
    assert found() == together and len(together) >= 9
