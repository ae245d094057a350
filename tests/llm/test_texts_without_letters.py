"""Languages of texts that hold signs but no letters; the texts are made up for the test."""

import random

from callscope.llm import language_mixture
from tests.llm.test_corpus_operators import prose


def test_signs_have_no_language(spark):
    rng = random.Random(7)
    labelled = [(i, prose(rng, lang, 50), lang) for i, lang in enumerate(["en", "de"] * 20)]
    model = language_mixture.fit_languages(spark.createDataFrame(labelled, "doc_id long, text string, lang string"))
    signs = ["🙂 🙂🙂", "❤️ ❤️", "— – “ ” …", "٣٤٥ १२३", "\u0301"]
    docs = spark.createDataFrame([(x,) for x in [*signs, "— schön —"]], "text string")
    got = {r["text"]: (r["lang_pred"], r["score"]) for r in language_mixture.add_language(docs, model).collect()}
    assert got.pop("— schön —")[0] == "de"
    assert set(got.values()) == {("und", 0.0)} and len(got) == len(signs)
