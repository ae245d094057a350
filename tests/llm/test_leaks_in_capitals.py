"""Benchmark items written in capitals; the texts are made up for the test."""

from callscope.llm import decontamination


def test_accented_capitals_match(spark):
    item = "où était élevé le château près de la forêt"
    docs = spark.createDataFrame([(1, f"avant {item.upper()} après"), (2, "rien du tout")], "doc_id long, text string")
    for question in (item, item.upper()):
        items = spark.createDataFrame([(7, question, "À Évreux")], "item_id long, question string, answer string")
        text = docs.selectExpr("doc_id", "concat(text, ' à évreux') AS text")
        found = decontamination.add_leaks(text, items).where("size(leaks) > 0").collect()
        assert [(r["doc_id"], r["leaks"][0]["question_overlap"]) for r in found] == [(1, 1.0)]
