"""Near words, their forms and roots against a comparison of all pairs."""

import random
import re
import zlib
from collections import Counter
from itertools import combinations

from callscope.llm.spelling_variants import choose_pivots, count_words, near_pairs, spelling_variants


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def made_up_words(seed, n):
    """Random words over few letters, and words one edit away from them."""
    rng, words = random.Random(seed), set()
    while len(words) < n:
        word = "".join(rng.choice("abcéÿ") for _ in range(rng.randint(7, 12)))
        place, letter = rng.randrange(len(word)), rng.choice("abcéÿ")
        for other in (word, word[:place] + word[place + 1:], word[:place] + letter + word[place:],
                      word[:place] + letter + word[place + 1:]):
            if len(other) >= 7:
                words.add(other)
    return sorted(words) + ["a" * 7, "a" * 8, "a" * 9, "b" * 59, "b" * 60, "b" * 61, "b" * 20_000, "b" * 20_001]


def test_near_pairs_equal_a_comparison_of_all_pairs(spark):
    words = made_up_words(3, 1500)
    got = near_pairs(spark.createDataFrame([(w,) for w in words], "word string")).collect()
    want = {(a, b) for a, b in combinations(words, 2) if abs(len(a) - len(b)) < 2 and one_edit(a, b)}
    assert len(want) > 1000
    assert sorted(map(tuple, got)) == sorted(want | {(b, a) for a, b in want})


def test_pivots_share_no_letter_and_cost_least():
    rng = random.Random(5)
    for _ in range(300):
        places = sorted(rng.sample(range(12), rng.randint(3, 6)))
        costs = [rng.randint(1, 9) for _ in places]
        cost = dict(zip(places, costs))
        a, b = choose_pivots(places, costs)
        assert b - a >= 2
        assert cost[a] + cost[b] == min(cost[x] + cost[y] for x, y in combinations(places, 2) if y - x >= 2)


def test_forms_lead_to_the_most_common_spelling(spark):
    words = spark.createDataFrame([("separate", 1000), ("seperate", 100), ("seperatte", 10), ("seperattte", 1),
                                   ("apparent", 10), ("apparant", 10), ("kindness", 5), ("windless", 50),
                                   ("kindless", 1), ("mindless", 50)], "word string, n long")
    got = {r.word: tuple(r)[1:] for r in spelling_variants(words).collect()}
    assert got["seperattte"] == ("seperatte", "separate", 1, 1, 10)
    assert got["seperatte"] == ("seperate", "separate", 10, 2, 100)
    assert got["separate"] == (None, "separate", 1000, 1, None)
    assert got["apparent"] == (None, "apparent", 10, 1, None)
    # Two equally common words are near; the first in code-point order is the form.
    assert got["kindless"] == ("mindless", "mindless", 1, 3, 50)
    assert len(got) == 10


def test_words_are_counted_over_whole_texts(spark):
    rows = [(1, "Kindness, kindness! ÉCOLIERS short"), (2, None), (3, ""), (None, "kindness écolières"), (1, "kindness\nÉCOLIERS"),
            (4, "x" * 9 + "1" + "x" * 9)]
    docs = spark.createDataFrame([(*r, 7) for r in rows], "doc_id long, text string, n int")
    assert {tuple(r) for r in count_words(docs).collect()} == {("kindness", 4), ("Écoliers", 2), ("x" * 9, 2)}


def test_slips_depend_on_word_and_document(spark):
    words = made_up_words(8, 300)[:300]
    docs = [(i, " ".join(words)) for i in range(6)]
    want = Counter()
    for i, text in docs:
        for word in re.findall("[A-Za-zÀ-ÿ]+", text):
            h = zlib.crc32(f"{i}:{word}".encode())
            want[word[:h % len(word)] + word[h % len(word) + 1:] if h % 31 == 0 else word] += 1
    got = dict(count_words(spark.createDataFrame(docs, "doc_id long, text string"), slips=True).collect())
    assert got == {w: n for w, n in want.items() if n > 1 and len(w) > 6}


def test_an_empty_table_gives_no_words(spark):
    words = count_words(spark.createDataFrame([], "doc_id long, text string"))
    assert spelling_variants(words).count() == 0
