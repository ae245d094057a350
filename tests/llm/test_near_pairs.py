"""How often near duplicates are compared, and what repeated and missing ids give; the texts are made up for the test."""

import random

from callscope.llm import near_duplicates
from tests.llm.test_corpus_operators import prose


def test_classes_that_share_several_keys_are_compared_once(spark):
    rows = [(name, key, name, main, 10, [0, 0, 0], [7, 8, 9], list(range(10)))
            for key, main in ((7, 1), (8, 2), (9, 3)) for name in (1, 2, 3)]
    apart = spark.createDataFrame(rows, "class long, key long, component long, main long, n_shingles long, "
                                        "bits array<long>, keys array<long>, shingles array<long>")
    links = near_duplicates._links_apart(apart, 80, 1e-5)
    assert sorted(sorted(r) for r in links.collect()) == [[1, 2], [1, 3], [2, 3]]
    assert links._jdf.queryExecution().optimizedPlan().toString().count("array_intersect(shingles") == 1


def test_groups_of_repeated_and_missing_ids(spark):
    rng = random.Random(3)
    words = prose(rng, "en", 80).split()
    near = [" ".join(words[:i] + ["changed"] + words[i + 1:]) for i in (10, 20, 30)]
    other, lone = prose(rng, "en", 50), prose(rng, "en", 50)
    rows = [(5, near[0]), (5, near[0]), (4, near[1]), (6, near[2]), (7, other), (7, None), (8, other), (9, lone), (9, ""),
            (None, None), (None, lone)]
    got = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"), width=2).select(
        "doc_id", "component_id", "kept").collect()
    assert sorted(map(tuple, got), key=str) == sorted([
        (4, 4, True), (5, 4, False), (5, 4, False), (6, 4, False), (7, 7, True), (7, 7, True), (8, 7, False), (9, 9, True),
        (9, 9, True), (None, None, None), (None, 9, None)], key=str)
