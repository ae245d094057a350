"""Outliers in languages and sources with few texts; the texts are made up for the test."""

import random

from callscope.llm import quality_outliers
from tests.llm.test_corpus_operators import prose


def test_few_texts_are_judged_by_a_wider_group(spark):
    rng = random.Random(6)
    texts = [(i, prose(rng, "en", rng.randint(60, 90)), "en", "s") for i in range(300)]
    texts += [(1_000 + i, prose(rng, "en", rng.randint(60, 90)), "en", "small") for i in range(5)]
    texts += [(2_000 + i, prose(rng, "de", rng.randint(60, 90)), "de", "s") for i in range(40)]
    texts += [(number, " ".join(w + "$$$" for w in prose(rng, lang or "en", 70).split()), lang, source)
              for number, lang, source in ((9_001, "en", "small"), (9_002, "de", "s"), (9_003, None, None))]
    docs = spark.createDataFrame(texts, "doc_id long, text string, lang string, source string")
    got = quality_outliers.quality_verdicts(docs).collect()
    assert len(got) == len(texts)
    assert sorted(r["doc_id"] for r in got if not r["kept"]) == [9_001, 9_002, 9_003]
