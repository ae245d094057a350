"""Find near-duplicate texts: MinHash bands propose pairs, Bayesian tests prune, full sets confirm.

1. Each text becomes its set of word shingles.  Texts with equal sets form one class, so
   thousands of exact copies cost one row from here on.
2. A class has a MinHash signature.  Bands of it are keys; classes sharing a key are candidates.
   Within a key every class is first paired only with one leading class, so a group of n near
   copies gives n pairs.  Keys choose their leads by hash: where a lead is no match, another is.  After their components are known, classes of one key that are still
   apart are paired too, so no link between components is lost.
3. Candidates compare one bit of each signature position, a batch of 64 at a time.  A pair is
   dropped as soon as the posterior probability of reaching the wanted similarity falls below
   the chosen miss probability.
4. Survivors are confirmed on their full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callscope.llm.common import blocks, read_documents, stored
from callscope.llm.components import connected_components
from callscope.llm.hashing import BASE, WORD_SIGNS, mix, word_hashes

BAND_ROWS, BANDS = 6, 32
BATCH = 64
SIMILARITY_PERCENT = 80
MISS_PROBABILITY = 1e-5

_random = np.random.default_rng(20240607)
MULTIPLIERS = _random.integers(1, 1 << 31, BAND_ROWS * BANDS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def shingle_sets(texts: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of all texts, one text after another, and how many each has."""
    words, starts = word_hashes(b" ".join(texts), WORD_SIGNS)
    ends = np.cumsum([len(t) + 1 for t in texts])
    of = np.searchsorted(ends, starts, side="right")
    n_words = np.bincount(of, minlength=len(texts))
    first = np.cumsum(n_words) - n_words
    # A text with fewer words than the width gives its whole sequence as one shingle.
    rolled, full = words.copy(), np.arange(len(words)) - first[of] + width <= n_words[of]
    for i in range(1, width):
        following = np.append(words[i:], np.zeros(min(i, len(words)), np.uint64))
        same = np.arange(len(words)) - first[of] + i < n_words[of]
        rolled = np.where(same, mix(rolled * np.uint64(BASE) + following), rolled)
    keep = full | ((n_words[of] < width) & (np.arange(len(words)) == first[of]))
    of, rolled = of[keep], rolled[keep]
    # Words come text by text, so only the hashes within a text are to be sorted.
    for own in np.split(rolled, np.cumsum(np.bincount(of, minlength=len(texts)))[:-1]):
        own.sort()
    new = np.append(True, (of[1:] != of[:-1]) | (rolled[1:] != rolled[:-1]))[:len(of)]
    return rolled[new], np.bincount(of[new], minlength=len(texts))


def fingerprints(texts: list[bytes], width: int) -> pd.DataFrame:
    """Set size, two checksums of the set, signature bits and band keys of each text."""
    hashes, sizes = shingle_sets(texts, width)
    filled = sizes > 0
    starts = (np.cumsum(sizes) - sizes)[filled]
    out = {name: np.zeros(len(texts), dtype=np.int64) for name in ("sum_1", "sum_2")}
    signature = np.zeros((len(texts), BAND_ROWS * BANDS), dtype=np.uint32)
    if len(hashes):
        out["sum_1"][filled] = np.add.reduceat(hashes, starts).view(np.int64)
        out["sum_2"][filled] = np.add.reduceat(mix(hashes + np.uint64(1)), starts).view(np.int64)
        short = (hashes >> np.uint64(32)).astype(np.uint32)
        for k, factor in enumerate(MULTIPLIERS):
            mixed = short * factor
            signature[filled, k] = np.minimum.reduceat(mixed ^ (mixed >> np.uint32(15)), starts)
    spread = mix(signature.astype(np.uint64) + np.uint64(1))
    bits = np.packbits((spread & np.uint64(1)).astype(np.uint8), axis=1).view(np.int64)
    bands = np.zeros((len(texts), BANDS), dtype=np.uint64)
    for r in range(BAND_ROWS):
        bands = mix(bands + spread[:, r::BAND_ROWS] + np.arange(BANDS, dtype=np.uint64))
    return pd.DataFrame({"n_shingles": sizes.astype(np.int64), **out, "bits": list(bits),
                         "bands": list(bands.view(np.int64))})


def _fingerprint_of(text: Column, width: int) -> Column:
    @F.pandas_udf("n_shingles long, sum_1 long, sum_2 long, bits array<long>, bands array<long>")
    def compute(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = list(batch)
            yield pd.concat([fingerprints(texts[lo:hi], width) for lo, hi in blocks(texts)], ignore_index=True)

    return compute(F.coalesce(text, F.lit("")).cast("binary"))


def _set_of(text: Column, width: int) -> Column:
    @F.pandas_udf("array<long>")
    def compute(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            texts, sets = list(batch), []
            for lo, hi in blocks(texts):
                hashes, sizes = shingle_sets(texts[lo:hi], width)
                sets += np.split(hashes.view(np.int64), np.cumsum(sizes)[:-1])
            yield pd.Series(sets)

    return compute(F.coalesce(text, F.lit("")).cast("binary"))


def most_differing_bits(compared: int, similarity: float, miss: float) -> int:
    """Most differing bits among ``compared`` with which a pair may still reach ``similarity``.

    Signature bits of two sets of similarity s agree with probability (1 + s) / 2.  With s
    uniform beforehand, the posterior after m agreeing bits is a beta distribution cut to
    1/2..1, whose tails are binomial sums.
    """
    def above(p: float, agreeing: int) -> float:
        n = compared + 1
        return sum(comb(n, j) * p**j * (1 - p) ** (n - j) for j in range(agreeing + 1))

    allowed = 0
    while allowed < compared and above((1 + similarity) / 2, compared - allowed - 1) >= miss * above(
            0.5, compared - allowed - 1):
        allowed += 1
    return allowed


def may_be_similar(a: str, b: str, percent: int, miss: float) -> Column:
    """Whether two rows with ``bits`` and ``n_shingles`` pass the size bound and every batch."""
    test = (F.least(f"{a}.n_shingles", f"{b}.n_shingles") * 100
            >= F.greatest(f"{a}.n_shingles", f"{b}.n_shingles") * percent)
    differing = F.lit(0)
    for i in range(BAND_ROWS * BANDS // BATCH):
        differing = differing + F.bit_count(F.col(f"{a}.bits")[i].bitwiseXOR(F.col(f"{b}.bits")[i]))
        test = test & (differing <= most_differing_bits((i + 1) * BATCH, percent / 100, miss))
    return test


def _similar(a: Column, b: Column, percent: int) -> Column:
    # common / (a + b - common) >= percent / 100, put so that the costly intersection stands in it once.
    common = F.size(F.array_intersect(a, b)).cast("long")
    return common * (100 + percent) >= (F.size(a) + F.size(b)).cast("long") * percent


def _confirm(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of classes whose full shingle sets are similar enough."""
    one, two = (sets.select(F.col("class").alias(x), F.col("shingles").alias(f"set_{x}")) for x in "ab")
    return pairs.join(one, "a").join(two, "b").where(_similar(F.col("set_a"), F.col("set_b"), percent)).select("a", "b")


def _links_apart(apart: DataFrame, percent: int, miss: float) -> DataFrame:
    """Links (a, b) between classes that share a key but not a component.

    The sets are compared within the join, so that it gives links and not pairs.  Two classes that
    share several keys are compared at the smallest of them only.
    """
    return apart.alias("x").where("component <> main").join(apart.alias("y"), (
        F.col("x.key") == F.col("y.key")) & (F.col("x.component") != F.col("y.component")) & (
        (F.col("y.component") == F.col("y.main")) | (F.col("x.class") < F.col("y.class")))
        & may_be_similar("x", "y", percent, miss)
        & (F.col("x.key") == F.array_min(F.array_intersect("x.keys", "y.keys")))
        & _similar(F.col("x.shingles"), F.col("y.shingles"), percent)).select(
        F.col("x.class").alias("a"), F.col("y.class").alias("b"))


def near_duplicate_groups(docs: DataFrame, width: int = 5, percent: int = SIMILARITY_PERCENT,
                          miss: float = MISS_PROBABILITY) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for each row of ``docs`` (doc_id, text).

    Texts link when their sets of ``width``-word shingles have a Jaccard similarity of at least
    ``percent`` per cent.  A component's id is its smallest ``doc_id``, and only that document is
    kept.  NULL texts and texts without words have an empty set and link with nothing.  Rows that
    repeat a ``doc_id`` are linked by their texts and share the id.  Other columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    printed = stored(docs.select("doc_id", _fingerprint_of(F.col("text"), width).alias("p")).select(
        "doc_id", "p.*"), "fingerprints")
    same_set = ["n_shingles", "sum_1", "sum_2"]
    classes = stored(printed.where("n_shingles > 0").groupBy(*same_set).agg(
        F.min("doc_id").alias("class"), F.first("bits").alias("bits"), F.first("bands").alias("bands")), "classes")

    keyed = classes.select("class", F.posexplode("bands").alias("band", "key")).select(
        "class", F.xxhash64("band", "key").alias("key"))
    shared = keyed.groupBy("key").agg(F.min(F.struct(F.xxhash64("class", "key"), "class"))["class"].alias("lead"), F.count("*").alias("n")).where("n > 1")
    members = stored(keyed.join(shared.drop("n"), "key"), "candidates")

    signed = classes.select("class", "n_shingles", "bits")
    candidates = members.select("class").distinct()
    sets = stored(docs.join(candidates, F.col("doc_id") == F.col("class"), "left_semi").select(
        F.col("doc_id").alias("class"), _set_of(F.col("text"), width).alias("shingles"))
        .dropDuplicates(["class"]), "shingles")

    stars = members.where("class <> lead").select(
        F.least("lead", "class").alias("a"), F.greatest("lead", "class").alias("b")).distinct()
    stars = (stars.join(signed.alias("x"), F.col("a") == F.col("x.class"))
             .join(signed.alias("y"), F.col("b") == F.col("y.class"))
             .where(may_be_similar("x", "y", percent, miss)).select("a", "b"))
    links = stored(_confirm(stars, sets, percent), "links")
    component = stored(connected_components(links), "components")

    # Classes that share a key but are still apart: all but the largest component of the key are
    # paired with the rest of it.
    placed = members.join(component, F.col("class") == F.col("node"), "left").select(
        "key", "class", F.coalesce("component", "class").alias("component"))
    largest = placed.groupBy("key", "component").count().groupBy("key").agg(
        F.count("*").alias("apart"), F.max_by("component", F.struct("count", "component")).alias("main")).where("apart > 1")
    keys = members.groupBy("class").agg(F.collect_set("key").alias("keys"))
    apart = stored(placed.join(largest.drop("apart"), "key").join(signed, "class").join(keys, "class").join(
        sets, "class"), "apart")
    more = stored(_links_apart(apart, percent, miss), "links")
    if not more.isEmpty():
        component = connected_components(links.union(more))

    groups = classes.select(*same_set, "class").join(component, F.col("class") == F.col("node"), "left").select(
        *same_set, F.coalesce("component", "class").alias("component"))
    return printed.select("doc_id", *same_set).join(groups, same_set, "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")).withColumn(
        "kept", F.col("doc_id") == F.col("component_id"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents by their pairs of neighbouring words."""
    return near_duplicate_groups(read_documents(spark, folder), width=2)
