"""Group words that differ by one letter, and name the common form of each misspelling.

Words are compared by pivotal grams.  Pairs of neighbouring letters are ranked from rare to
common.  A word's prefix is its three rarest pairs, and its pivots are two pairs of the prefix
that share no letter.  One edit spoils at most one of two separate pivots, so of any two words one
edit apart, one keeps a pivot that stands in the other's prefix.

The edit lies on one side of that pivot, so on its other side both words are equal up to their
ends, and so is half of the side with the edit.  Words meet only if they share all of that.
Comparing them is left to the join itself, which returns near words only.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callscope.llm.common import LOWER, UPPER, read_documents, stored

MIN_LETTERS = 7
MIN_COUNT = 2
# A form must be this many times as common as the word it stands for.
FORM_RATIO = 10
# From this length on, half of a word is telling enough without its rare pairs.
MANY_LETTERS = 60
# One document word in this many gets a letter removed, where such test slips are asked for.
SLIP_EVERY = 31

LONG_WORD = re.compile(f"[a-zÀ-ÿ]{{{MIN_LETTERS},}}")
TO_LOWER = bytes.maketrans(UPPER.encode(), LOWER.encode())
# Distinct words that a task counts before it passes them on.
COUNTED = 300_000


def with_slip(word: str, doc_id: bytes) -> str:
    """The word, without one letter if its hash with the document's id says so."""
    h = zlib.crc32(word.encode(), zlib.crc32(doc_id + b":"))
    place = h % len(word)
    return word if h % SLIP_EVERY else word[:place] + word[place + 1:]


def word_counter(slips: bool):
    """Count the long words of each task's documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()

        def counted() -> pa.RecordBatch:
            rows = pa.record_batch([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])
            counts.clear()
            return rows

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if not text:
                    continue
                words = Counter(LONG_WORD.findall(text.encode().translate(TO_LOWER).decode()))
                if slips:
                    name = b"" if doc_id is None else doc_id.encode()
                    for word, n in words.items():
                        counts[with_slip(word, name)] += n
                else:
                    counts.update(words)
                if len(counts) > COUNTED:
                    yield counted()
        yield counted()

    return count


def count_words(docs: DataFrame, slips: bool = False) -> DataFrame:
    """Words of at least seven letters that occur at least twice, with their number of occurrences.

    A word is an unbroken run of the letters A-Z and those from U+00C0 to U+00FF; only A-Z are put
    in lower case.  NULL and empty texts have no words; repeated documents count each.  With
    ``slips``, one word in 31 loses a letter first, always the same one in the same document.
    """
    words = docs.select(F.col("doc_id").cast("string"), "text").mapInArrow(word_counter(slips), "word string, n long")
    return (words.where(F.char_length("word") >= MIN_LETTERS)
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= MIN_COUNT))


def choose_pivots(places: list[int], costs: list[int]) -> tuple[int, int]:
    """Two of the ascending places, at least two apart, that cost least together.

    ``cheapest`` holds the cheapest of the first places seen so far, so each place is tried with
    the cheapest partner before it.
    """
    cheapest, best = [], None
    for i, place in enumerate(places):
        partner = i - 1 if i and places[i - 1] < place - 1 else i - 2
        if partner >= 0:
            total = (costs[i] + cheapest[partner][0], cheapest[partner][1], place)
            best = total if best is None else min(best, total)
        own = (costs[i], place)
        cheapest.append(min(cheapest[-1], own) if cheapest else own)
    return best[1], best[2]


def meeting_keys(kept: str, rest: str) -> list[str]:
    """What two words share if their ``kept`` parts are equal and one edit lies in their ``rest``.

    One half of the rest is equal too.  The other word's rest may be a letter longer or shorter,
    so halves are measured both for this length and, where that makes a difference, for one less.
    """
    keys = []
    for half in {len(rest) // 2, max(len(rest) - 1, 0) // 2}:
        keys.append(f"{kept} {rest[:half]} ")
        if half:
            keys.append(f"{kept}  {rest[-half:]}")
    return keys


def word_keys(word: str, counts: dict[str, int], ranks: dict[str, int]) -> Iterator[tuple[str, bool]]:
    """The keys of a word's prefix, and for each whether it belongs to a pivot."""
    if len(word) >= MANY_LETTERS:
        for key in meeting_keys("", word):
            yield key, True
    if len(word) > MANY_LETTERS:
        return
    grams = [word[i:i + 2] for i in range(len(word) - 1)]
    # Every place of the third rarest pair belongs to the prefix.
    bound = sorted(map(ranks.__getitem__, grams))[2]
    places = [i for i, gram in enumerate(grams) if ranks[gram] <= bound]
    first, second = choose_pivots(places, [counts[grams[i]] for i in places])
    for place in places:
        # An edit before the second pivot leaves everything from there on equal; any other leaves
        # everything up to the first pivot equal.
        for key in meeting_keys(word[:place + 2], word[place + 2:]):
            yield "<" + key, place == first
        for key in meeting_keys(word[place:], word[:place]):
            yield ">" + key, place == second


def key_maker(counts: dict[str, int]):
    """Keys of every word, given how many times each pair of letters occurs."""
    ranks = {gram: i for i, gram in enumerate(sorted(counts, key=lambda g: (counts[g], g)))}

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(word, *key) for word in batch.column("word").to_pylist() for key in word_keys(word, counts, ranks)]
            words, keys, pivotal = zip(*rows) if rows else ((), (), ())
            yield pa.record_batch([pa.array(words, pa.string()), pa.array(keys, pa.string()), pa.array(pivotal, pa.bool_())],
                                  ["word", "key", "pivotal"])

    return make


def near_pairs(words: DataFrame) -> DataFrame:
    """All pairs of words one inserted, deleted or replaced letter apart, in both directions, once each.

    ``words`` holds each word once, of at least seven letters.
    """
    places = F.sequence(F.lit(1), F.char_length("word") - 1)
    grams = words.select(F.explode(F.transform(places, lambda i: F.substring("word", i, F.lit(2)))).alias("gram"))
    # At most one row per pair of the alphabet's 90 letters.
    counts = {r["gram"]: r["count"] for r in grams.groupBy("gram").count().collect()}
    keys = stored(words.select("word").mapInArrow(key_maker(counts), "word string, key string, pivotal boolean")
                  .select("word", F.xxhash64("key").alias("key"), "pivotal"), "word-keys")
    pivots = keys.where("pivotal").select("key", F.col("word").alias("a"))
    others = keys.select("key", F.col("word").alias("b"))
    near = pivots.join(others, (pivots["key"] == others["key"]) & (F.col("a") != F.col("b"))
                       & (F.levenshtein("a", "b", 1) == 1))
    both = F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))
    return near.select(F.inline(both)).distinct()


def follow_forms(forms: DataFrame) -> DataFrame:
    """The last word that each word leads to by its form, its form's form and so on.

    Every step leads to a word at least ten times as common.  Counts are 64-bit numbers, so no
    chain has more than 18 steps, and five rounds that double the steps reach every end.
    """
    roots = forms.select("word", F.col("form").alias("root"))
    for _ in range(5):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
    return roots


def spelling_variants(words: DataFrame) -> DataFrame:
    """Every word with its common form and the end of its chain of forms.

    ``words`` holds each ``word`` once with its count ``n``.  A word's form is its most common near
    word (of equals, the first in code-point order), if that is at least ten times as common; else
    NULL.  ``root`` is the word itself where there is no form.  An empty table gives no rows.
    """
    near = near_pairs(words).join(words.select(F.col("word").alias("b"), F.col("n").alias("b_n")), "b")
    best = near.groupBy(F.col("a").alias("word")).agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("b_n")).alias("less"), F.col("b").alias("b"))).alias("best"))
    common = -F.col("best.less") >= F.col("n") * FORM_RATIO
    judged = stored(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(common, F.col("best.b")).alias("form"), F.when(common, -F.col("best.less")).alias("form_n")), "word-forms")
    roots = follow_forms(judged.where("form IS NOT NULL"))
    return judged.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def document_spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Spelling variants among the words of all documents, with test slips made on the way."""
    return spelling_variants(stored(count_words(read_documents(spark, folder), slips=True), "words"))
