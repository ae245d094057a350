"""Every corpus operator on small rows made up for the test, against plain Python versions.

The rows include NULL in every column, an empty text, repeated rows, a long text, ties and an
extra column; empty tables are tried too.
"""

import math
import os
import pickle
import random
import re
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from callscope.llm import (attention_model, decontamination, language_mixture, licence_paragraphs, line_dedup,
                           near_duplicates, quality_outliers, source_mixing, text_likelihood, token_counts, toxicity)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, score string"
SYLLABLES = {"en": "the ing er and on tion wh ou".split(), "de": "sch ung keit ein ver lich ö ß".split()}
TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def prose(rng, lang, n):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    made = []
    for i in range(120):
        lang = "en" if i % 3 else "de"
        made.append((i, "\n".join(prose(rng, lang, rng.randint(15, 40)) for _ in range(3)), lang, f"s{i % 4}"))
    words = made[7][1].split(" ")
    made.append((200, " ".join(["changed", *words[1:]]), "en", "s1"))      # a near copy
    made.append((201, made[9][1], "de", "s1"))                              # an exact copy
    made += [(202, None, "en", "s0"), (203, "", None, None), (204, "word", None, "s2"), (205, "123 !!", "en", None),
             (206, " \n\t ", "en", "s1"), (207, prose(rng, "en", 20_000), "en", "s3"), (207, None, None, None),
             (None, "a text without an id", None, None), made[3], (208, "a a a a a a a a a a a", "en", "s1")]
    return [(*r, None if r[1] is None else len(r[1]), "own column") for r in made]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def words_of(text):
    return (text or "").encode().lower().split()


def test_token_counts_match_the_library(docs, rows, empty):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(TOKENIZER)
    odd = ["a  b", " lead", "tail ", "x \n y", "a b c", "<|endoftext|> x<|endoftext|>", "it's  'll", "\x1c a", "é 漢字 🙂 b"]
    spark = docs.sparkSession
    more = docs.select("text").union(spark.createDataFrame([(x,) for x in odd], "text string"))
    got = token_counts.count_tokens(more, TOKENIZER).collect()
    assert len(got) == len(rows) + len(odd)
    for r in got:
        assert r["n_tokens"] == len(tokenizer.encode(r["text"] or "", add_special_tokens=False)), r["text"]
    assert token_counts.count_tokens(empty, TOKENIZER).count() == 0


def test_mix_reaches_targets_and_repeats(docs, rows, empty):
    first = source_mixing.mixed_words(docs, block_words=8)
    got = sorted(map(tuple, first.collect()), key=str)
    assert got == sorted(map(tuple, source_mixing.mixed_words(docs, block_words=8).collect()), key=str)
    assert len(got) == len(rows)
    assert all(taken <= 3 * size for _, size, _, _, taken in got)
    for target in {r[3] for r in got}:
        taken = sum(r[4] for r in got if r[3] == target)
        assert abs(taken - target) <= 16 + 0.01 * target
    assert source_mixing.mixed_words(empty).count() == 0


def test_targets_share_what_capped_sources_leave():
    assert source_mixing.targets({"a": 10, "b": 70, None: 20}) == pytest.approx({"a": 30.0, "b": 140 / 3, None: 70 / 3})


def test_permutation_hits_every_place_once():
    for n in (1, 2, 7, 1000):
        at = np.arange(n)
        assert sorted(source_mixing.permute(at, np.full(n, n), np.full(n, 3))) == list(range(n))


def test_mixed_blocks_hold_the_words_of_their_documents(docs):
    one = docs.where("doc_id < 100").dropDuplicates(["doc_id"])
    words = {r["doc_id"]: r["text"].split() for r in one.collect()}
    for r in source_mixing.mixed_blocks(one, block_words=16).limit(200).collect():
        part, own = r["text"].split(), words[r["doc_id"]]
        assert any(own[i:i + len(part)] == part for i in range(len(own)))


def test_languages_of_held_out_texts(docs, empty):
    model = language_mixture.fit_languages(docs.where("doc_id % 4 <> 2"))
    got = language_mixture.add_language(docs, model).collect()
    assert all(r["lang_pred"] == r["lang"] for r in got if r["doc_id"] is not None and r["doc_id"] < 120)
    assert all(r["lang_pred"] == "und" and r["score"] == 0 for r in got if not re.search("[a-z]", r["text"] or ""))
    rng = random.Random(1)
    mixed = [(prose(rng, "en", 60) + " " + prose(rng, "de", 40)).encode()]
    assert language_mixture.identify(mixed, model)[0] == pytest.approx([0.4, 0.6], abs=0.12)
    assert language_mixture.add_language(docs, language_mixture.fit_languages(empty)).where("lang_pred <> 'und'").count() == 0


def test_toxicity_sees_through_disguise(spark):
    # Insults and texts are made up for the test.
    rng = random.Random(2)
    rude = ["blorkhead", "snarfling"]
    rows = [(i, f"{prose(rng, 'en', 30)} {rude[i % 2] if i % 3 == 0 else 'fine'} {prose(rng, 'en', 9)}") for i in range(240)]
    model = toxicity.fit([(t, int(i % 3 == 0)) for i, t in rows])
    held = spark.createDataFrame([(1, "the bl0rkhead ing"), (2, "and a b l o r k h e a d on"), (3, "the snarfling"),
                                  (4, "the ing"), (5, None), (6, "")], "doc_id long, text string")
    got = {r["doc_id"]: r["predicted"] for r in toxicity.add_toxicity(held, model).collect()}
    assert got == {1: 1, 2: 1, 3: 1, 4: 0, 5: 0, 6: 0}


def test_near_duplicates_match_brute_force(docs, rows, empty):
    def shingles(text):
        w = words_of(text)
        return set(zip(w, w[1:])) if len(w) > 1 else set(map(tuple, [w] if w else []))

    known = [r for r in rows if r[0] is not None]
    sets = [shingles(r[1]) for r in known]
    group = [r[0] for r in known]
    for _ in range(3):
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and 100 * len(a & b) >= 80 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    got = near_duplicates.near_duplicate_groups(docs.where("doc_id IS NOT NULL"), width=2).collect()
    assert sorted((r["doc_id"], r["n_shingles"], r["component_id"]) for r in got) == sorted(
        (r[0], len(s), g) for r, s, g in zip(known, sets, group))
    assert near_duplicates.near_duplicate_groups(empty).count() == 0


def test_repeated_lines_match_brute_force(spark, empty):
    base = "one two three four five six seven eight nine ten"
    texts = [(1, base), (2, f"{base}\nshort"), (3, base.replace("three", "3")), (4, f"new {base}"),
             (5, base.replace("nine ", "")), (6, base.replace("one", "1").replace("ten", "10")), (7, None), (8, ""),
             (9, "x" * 50 + "\n" + "x" * 50)]
    got = {r["doc_id"]: r for r in line_dedup.remove_repeated_lines(
        spark.createDataFrame(texts, "doc_id long, text string")).collect()}
    assert {k: r["removed"] for k, r in got.items()} == {
        1: [], 2: [0], 3: [0], 4: [0], 5: [0], 6: [], 7: [], 8: [], 9: [1]}
    assert got[2]["text"] == "short" and got[7]["text"] is None
    assert line_dedup.remove_repeated_lines(empty).count() == 0


def test_short_lines_go_when_they_repeat_exactly(spark):
    texts = [(1, "Read more\n\nfirst"), (2, "Read more\n\nsecond"), (3, "Read less\n \n \nok\nok")]
    got = line_dedup.remove_repeated_lines(spark.createDataFrame(texts, "doc_id long, text string"))
    assert {r["doc_id"]: r["removed"] for r in got.collect()} == {1: [], 2: [0], 3: [4]}


def test_benchmark_leaks(docs, rows, spark):
    item = " ".join(rows[5][1].split()[4:30])
    items = spark.createDataFrame([(1, item, ""), (2, "not in any text at all", "no"), (3, None, None)],
                                  "item_id long, question string, answer string")
    got = decontamination.add_leaks(docs, items).where("size(leaks) > 0").select("doc_id", "leaks.item_id").collect()
    assert [tuple(r) for r in got] == [(5, [1])]
    assert decontamination.add_leaks(docs, items.limit(0)).where("size(leaks) > 0").count() == 0


def test_licences(spark):
    rows = [(1, "some text\nLicensed under the Apache License, Version 2.0.\nmore"), (2, "Released under the MIT License."),
            (3, "the driver holds a licence to drive a truck in the city"), (4, None), (5, "")]
    docs = spark.createDataFrame(rows + [(i, f"plain words number {i} of the text") for i in range(10, 60)], "doc_id long, text string")
    model, least = licence_paragraphs.fit_licences(docs)
    got = {(r["doc_id"], r["paragraph"], r["family"]) for r in licence_paragraphs.find_licences(docs, model, least).collect()}
    assert got == {(1, 1, "apache"), (2, 0, "mit")}


def test_quality_counts_and_outliers(docs, rows, empty, spark):
    def repeats(words):
        runs = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
        return len({i + k for i in range(len(words) - 7) if runs[tuple(words[i:i + 8])] > 1 for k in range(8)})

    got = quality_outliers.quality_verdicts(docs).collect()
    want = [(r[0], len((r[1] or "").split()), repeats((r[1] or "").split())) for r in rows]
    assert sorted(((r["doc_id"], r["n_words"], r["n_repeat_words"]) for r in got), key=str) == sorted(want, key=str)
    assert quality_outliers.quality_verdicts(empty).count() == 0
    rng = random.Random(3)
    texts = [(i, prose(rng, "en", rng.randint(60, 90)), "en", "s") for i in range(300)]
    texts.append((999, " ".join(w + "$$$" for w in texts[0][1].split()), "en", "s"))
    judged = quality_outliers.quality_verdicts(spark.createDataFrame(texts, "doc_id long, text string, lang string, source string"))
    assert [r["doc_id"] for r in judged.where("NOT kept").collect()] == [999]


def test_likelihood_base_score_and_model(docs, rows):
    marked = docs.selectExpr("doc_id", "text", "coalesce(doc_id % 7 = 2, false) AS held_out")
    got = text_likelihood.score_texts(marked, TOKENIZER).collect()
    held = lambda r: r[0] is not None and r[0] % 7 == 2
    counts = Counter(w for r in rows if not held(r) for w in [*words_of(r[1]), None])
    total, distinct = sum(counts.values()), len(counts)
    want = sorted((str(r[0]), round(sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in [*words_of(r[1]), None]), 4))
                  for r in rows)
    assert sorted((str(r["doc_id"]), round(r["base_score"], 4)) for r in got) == want
    assert sum(r["score"] for r in got if r["held_out"]) > sum(r["base_score"] for r in got if r["held_out"])


def test_language_model_learns_from_every_text(spark):
    rng = random.Random(4)
    rare = ["".join(rng.choices("bcdfghjklmnpqrstvwxz", k=14)) for _ in range(20)]
    texts = [(i, prose(rng, "en", 8) + " " + (rare[i % 20] if i < 80 else "end"), False) for i in range(4_000)]
    texts += [(5_000 + i, word, True) for i, word in enumerate(rare)]
    marked = spark.createDataFrame(texts, "doc_id long, text string, held_out boolean")
    got = text_likelihood.score_texts(marked, TOKENIZER, count_share=0.0).where("held_out").collect()
    # Each word stands in four texts; spelled letter by letter it would be far less likely.
    assert len(got) == 20 and min(r["score"] for r in got) > -8


def test_attention_never_looks_ahead_and_gradients_hold():
    rng = np.random.default_rng(0)
    w = {n: rng.normal(size=(4, 4)) for n in "QKVG"} | {"b": rng.normal(size=4), "fade": np.array(-1.0)}
    x, open_, p = rng.normal(size=(2, 6, 4)), np.ones((2, 6), bool), rng.random((2, 6, 4))
    changed = x.copy()
    changed[:, 4:] += 1
    assert np.allclose(attention_model.attend(x, open_, w, 6)[0][:, :4], attention_model.attend(changed, open_, w, 6)[0][:, :4])
    value, grads, _ = attention_model.gradients(x, open_, p, w)
    for name in w:
        moved = w | {name: w[name] + 1e-5 * np.sign(grads[name])}
        assert (attention_model.gradients(x, open_, p, moved)[0] - value) / 1e-5 == pytest.approx(np.abs(grads[name]).sum(), rel=1e-2)


def test_pipeline_stages_keep_the_columns(docs, data_root):
    # Columns named like results of the operators belong to the caller and keep their values.
    clashing = ["lang_pred", "languages", "shares", "n_lines", "removed", "leaks", "own"]
    current = docs.selectExpr("*", *(f"'{c} of the caller' AS {c}" for c in clashing))
    columns = current.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        current = stage(docs.sparkSession, current, os.path.join(data_root, "sf0.001")).cache()
        assert current.columns == columns, name
        for row in current.select("score", *clashing).distinct().collect():
            assert list(row) == ["own column", *(f"{c} of the caller" for c in clashing)], name
    kept = {r["doc_id"] for r in current.collect()}
    assert set(range(120)) <= kept and 201 not in kept


def test_language_model_is_small_to_send_and_sums_pairs_by_word():
    with open(TOKENIZER, encoding="utf-8") as f:
        subwords = attention_model.Subwords(attention_model.small_tokenizer(f.read()))
    texts = ["the cat saw the été".encode(), b"", b"a cat " + b"xy" * 300]
    words, edge = attention_model.Words.of(texts, subwords), attention_model.EDGE
    member, pairs = np.array([[1.0, 0], [0, 1], [0.25, 0.75]]), np.zeros(((edge + 1) ** 2, 2))
    for text, share in zip(texts, member):
        for word in text.split():
            ids = [edge, *subwords.of([word])[0].tolist(), edge]
            for before, after in zip(ids, ids[1:]):
                pairs[before * (edge + 1) + after] += share
    weights, (pair, of) = words.weights(member), words.pairs()
    assert np.allclose([np.bincount(pair, w[of], len(pairs)) for w in weights], pairs.T)

    model = attention_model.untrained(pairs, np.full(2, 0.5), np.zeros(0, np.uint64), np.zeros((0, 2)))
    assert len(pickle.dumps(model)) < 100_000
    assert np.allclose(np.exp(model.chain).sum(axis=1), 1, atol=1e-4)
    ids = [edge, *subwords.of([texts[2].split()[2]])[0].tolist(), edge]
    want = np.exp(sum(model.chain[before, after].astype(float) for before, after in zip(ids, ids[1:])))
    assert np.allclose(attention_model.chain_probability(model.chain, words.ids, words.sizes)[-1], want, rtol=1e-3)
