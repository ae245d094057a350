"""Lines that differ in one word, against a comparison of all lines."""

import random

from callscope.llm.line_dedup import remove_repeated_lines


def one_word_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) <= 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def test_removed_lines_equal_a_comparison_of_all_lines(spark):
    rng, lines = random.Random(11), []
    for _ in range(120):
        words = [rng.choice(["alpha", "beta", "gamma"]) + "x" * rng.randint(3, 5) for _ in range(rng.randint(6, 9))]
        place = rng.randrange(len(words))
        lines += [words, words[:place] + words[place + 1:], words[:place] + ["other"] + words[place:],
                  words[:place] + ["another"] + words[place + 1:]]
        if rng.random() < 0.3:
            lines.append([*words[:place], "two", *words[place:], "more"])
    lines += [["w" * 50], ["v" * 50], ["short", "one"], ["short", "two"], ["short", "one"]]
    rng.shuffle(lines)
    want, seen = {}, []
    for i, words in enumerate(lines):
        text = " ".join(words)
        near = [one_word_apart(words, other) and (words == other or min(len(text), len(" ".join(other))) >= 40) for other in seen]
        want[i] = [0] if any(near) else []
        seen.append(words)
    docs = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(lines)], "doc_id long, text string")
    got = {r.doc_id: r.removed for r in remove_repeated_lines(docs).collect()}
    missed, extra = ([i for i in want if (want[i] > got[i]) == flag and want[i] != got[i]] for flag in (True, False))
    assert (missed, extra) == ([], [])
