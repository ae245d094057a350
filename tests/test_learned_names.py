"""Names that no list holds are found by the words around them."""

import os
from callscope.operators.learned_names import (count_mentions, is_plain_name, learn_names, name_list,
                                               replace_learned_names)

# Made-up texts.
TEXTS = ["please ask Ada Byron, id 7", "please ask Alan Turner, id 8", "ask Grace Hill, id 9", "ask Émile Noël, id 1",
         "ask Zoë O'Hara, id 2 and tell Émile Noël too", "flights from Norland to Oslo", "flights from Sudland to Rome",
         "flights from Westmark to Bern", "flights from Eastmark to Paris", "The Report. As Quick Brown foxes", None, "",
         "tell Big Company about it", "xÉmile Noël stays"]


def learned(spark, known, texts=TEXTS):
    table = spark.createDataFrame([(t,) for t in texts], "text string")
    names = learn_names(count_mentions(table).cache(), name_list(table, known))
    return table, names


def test_names_in_the_same_surroundings_are_learned(spark):
    known = [("PERSON", n) for n in ("Ada Byron", "Alan Turner", "Grace Hill")]
    known += [("LOCATION", n) for n in ("Norland", "Sudland", "Westmark")]
    table, names = learned(spark, known)
    found = {(r.kind, r.name) for r in names.collect()}
    assert found - set(known) == {("PERSON", "Émile Noël"), ("PERSON", "Zoë O'Hara"), ("LOCATION", "Eastmark")}
    texts = [r.text for r in replace_learned_names(table, "text", names).collect()]
    assert sorted(t for t in texts if t and "[" in t)[:5] == [
        "ask [PERSON], id 1", "ask [PERSON], id 2 and tell [PERSON] too", "ask [PERSON], id 9",
        "flights from [LOCATION] to Bern", "flights from [LOCATION] to Oslo"]
    # Names inside longer words, NULL and empty texts stay.
    assert {None, "", "xÉmile Noël stays", "tell Big Company about it"} <= set(texts) and len(texts) == len(TEXTS)


def test_plain_names_have_one_or_two_capitalised_words():
    assert all(map(is_plain_name, ["Ada Byron", "NORLAND", "Émile Holloway-Rune"]))
    assert not any(map(is_plain_name, ["Ludwig van Beethoven", "de Vries", "Al Li", "R2 Unit", ""]))


def test_without_known_names_nothing_is_learned(spark):
    assert learned(spark, [])[1].count() == 0
    assert learned(spark, [("PERSON", "Ada Byron")])[1].count() == 1
    assert learned(spark, [("PERSON", "Ada Byron")], [])[1].count() == 1
