"""Licences named by a heading or an SPDX tag alone; the texts are made up for the test."""

from callscope.llm import licence_paragraphs


def test_titles_and_tags_name_a_licence(spark):
    rows = [(1, "MIT License"), (2, "// SPDX-License-Identifier: MIT"), (3, "text\nSPDX-License-Identifier: Apache-2.0\nmore"),
            (4, "License"), (5, "the MIT students found a new route to the city"), (6, "BSD 3-Clause License"),
            (7, "GNU General Public License")]
    plain = [(i, f"plain words number {i} of the text\nok {i}") for i in range(10, 200)]
    docs = spark.createDataFrame(rows + plain, "doc_id long, text string")
    model, least = licence_paragraphs.fit_licences(docs)
    got = {(r["doc_id"], r["family"]) for r in licence_paragraphs.find_licences(docs, model, least).collect()}
    assert got == {(1, "mit"), (2, "mit"), (3, "apache"), (6, "bsd"), (7, "gpl")}


def test_paragraphs_of_every_document_teach_the_model(spark):
    plain = [(i, f"plain words number {i} of the text") for i in range(5_000)]

    def weights(text):
        docs = spark.createDataFrame([*plain, (7_001, text)], "doc_id long, text string")
        return licence_paragraphs.fit_licences(docs)[0].coefficientMatrix.toArray()

    assert abs(weights("plain words") - weights("\n".join(["any person may take this seat"] * 500))).max() > 0.01
