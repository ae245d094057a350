"""Mix document sources to target weights, as fixed-length blocks dealt to output shards.

The words of each source form one long stream, documents ordered by a hash of their id.  The
stream is cut into blocks of equal length.  For every output shard a multinomial draw says how
many blocks each source gives; the draws are made from what each source still owes, so that
they add up to its target exactly.  The slots of a source, counted over all shards, run through
its blocks in the order of a pseudorandom permutation, a new one each time all were used.  So no
block is used again before all others of its source were, and no table is ever sorted as a whole.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from callscope.llm.common import read_documents, stored, word_count, word_list

WEIGHTS = (5.0, 2.0, 1.0)
MOST_REPEATS = 3
BLOCK_WORDS = 128
SHARDS = 256
FEISTEL_ROUNDS = 4


def targets(sizes: dict[str | None, int], weights: tuple[float, ...] = WEIGHTS,
            most_repeats: int = MOST_REPEATS) -> dict[str | None, float]:
    """Words to take from each source.

    Sources in code point order, NULL last, weigh ``weights`` in turn and share the total size.
    A target stops at ``most_repeats`` times its source's size; what is left over goes to the
    other sources by weight until none is above.
    """
    names = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    left, free, result = float(sum(sizes.values())), [s for s in names if sizes[s]], dict.fromkeys(names, 0.0)
    while free:
        unit = left / sum(weight[s] for s in free)
        full = [s for s in free if unit * weight[s] > most_repeats * sizes[s]]
        if not full:
            result.update({s: unit * weight[s] for s in free})
            break
        for s in full:
            result[s] = float(most_repeats * sizes[s])
            left -= result[s]
        free = [s for s in free if s not in full]
    return result


def draw_shards(owed: list[int], n_shards: int, seed: int) -> np.ndarray:
    """Blocks per shard (rows) and source (columns): multinomial draws whose columns sum to ``owed``."""
    rng, left = np.random.default_rng(seed), np.array(owed, dtype=np.int64)
    shards, shard_blocks = [], max(1, -(-int(left.sum()) // n_shards))
    while left.sum():
        size, drawn = min(shard_blocks, int(left.sum())), np.zeros(len(left), dtype=np.int64)
        while (missing := size - int(drawn.sum())) > 0:
            rest = left - drawn
            drawn += np.minimum(rng.multinomial(missing, rest / rest.sum()), rest)
        shards.append(drawn)
        left -= drawn
    return np.array(shards, dtype=np.int64).reshape(len(shards), len(left))


def permute(position: np.ndarray, n: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Where pseudorandom permutations of 0..n-1 put each ``position``; equal keys, equal permutation.

    A Feistel network permutes the numbers of just enough bits; a number that lands outside
    0..n-1 goes through it again until it comes back inside, which keeps it a permutation.
    """
    half = ((np.ceil(np.log2(np.maximum(n, 2))).astype(np.uint64) + 1) // 2).astype(np.uint64)
    mask, n, key = (np.uint64(1) << half) - np.uint64(1), n.astype(np.uint64), key.astype(np.uint64)
    result, open_ = position.astype(np.uint64), np.arange(len(position))
    while len(open_):
        h, m, k = half[open_], mask[open_], key[open_]
        left, right = result[open_] >> h, result[open_] & m
        for r in range(FEISTEL_ROUNDS):
            x = (right + k * np.uint64(FEISTEL_ROUNDS) + np.uint64(r + 1)) * np.uint64(0x9E3779B97F4A7C15)
            x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ ((x ^ (x >> np.uint64(31))) & m)
        result[open_] = (left << h) | right
        open_ = open_[result[open_] >= n[open_]]
    return result.astype(np.int64)


@F.pandas_udf(LongType())
def block_of_slot(slot: pd.Series, n_blocks: pd.Series, key: pd.Series) -> pd.Series:
    """The block that a source's slot takes; each full pass over the blocks has its own permutation."""
    n, at = n_blocks.to_numpy(), slot.to_numpy()
    return pd.Series(permute(at % n, n, key.to_numpy() * 1_000_003 + at // n))


def place_documents(sizes: DataFrame) -> DataFrame:
    """Add ``start``, the position of each document's first word in the stream of its source.

    Takes ``source`` and ``size`` with a ``doc_id``.  Running sums are taken within hash buckets
    of about 1,000 documents and then over the buckets, so a source that holds most documents
    is still summed by many tasks.
    """
    buckets = sizes.count() // 1_000 + 1
    placed = sizes.withColumn("bucket", F.pmod(F.xxhash64("doc_id"), F.lit(buckets)))
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("source", "bucket").agg(F.sum("size").alias("words")).select(
        F.col("source").alias("in_source"), F.col("bucket").alias("in_bucket"),
        F.coalesce(F.sum("words").over(
            before.partitionBy("source").orderBy("bucket")), F.lit(0)).alias("bucket_start"))
    within = before.partitionBy("source", "bucket").orderBy("doc_id", "size")
    return placed.withColumn("within", F.coalesce(F.sum("size").over(within), F.lit(0))).join(
        starts, F.col("source").eqNullSafe(F.col("in_source")) & (F.col("bucket") == F.col("in_bucket"))
    ).withColumn("start", F.col("bucket_start") + F.col("within")).drop(
        "bucket", "within", "in_source", "in_bucket", "bucket_start")


def plan_slots(spark: SparkSession, sizes: DataFrame, block_words: int, n_shards: int,
               seed: int) -> tuple[DataFrame, DataFrame]:
    """The sources with their sizes and targets, and every slot of the mix with the block it takes.

    Sources are few; only their total sizes reach the driver, which draws the shards.  The slots grow
    with the corpus, though Spark takes them for as few as the ranges they come from: join them with
    the hint "merge", or all of them are sent to every task.
    """
    size_of = {r["source"]: r["size"] or 0 for r in
               sizes.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    target_of = targets(size_of)
    rows, owed = [], []
    for number, (source, target) in enumerate(target_of.items()):
        n_blocks = -(-size_of[source] // block_words)
        owed.append(round(target / size_of[source] * n_blocks) if n_blocks else 0)
        rows.append((source, number, size_of[source], target, n_blocks))
    sources = spark.createDataFrame(
        rows, "source string, source_no int, source_size long, target double, n_blocks long")
    shards = draw_shards(owed, n_shards, seed)
    starts = np.cumsum(shards, axis=0) - shards
    ranges = [(int(i), int(k), rows[k][4], int(starts[i, k]), int(shards[i, k]))
              for i, k in zip(*np.nonzero(shards))]
    ranges = spark.createDataFrame(
        ranges, "shard int, source_no int, n_blocks long, first long, n long")
    # Long ranges are cut before they are dealt out, so that no task expands a whole shard.
    slots = (ranges.withColumn("from", F.explode(F.expr("sequence(first, first + n - 1, 10000L)")))
             .repartition(F.col("source_no"), F.col("from"))
             .withColumn("slot", F.explode(F.expr("sequence(from, least(from + 9999, first + n - 1))")))
             .select("shard", "source_no", "slot", block_of_slot(
                 "slot", "n_blocks", F.col("source_no") + F.lit(seed * 1000)).alias("block")))
    return sources, slots


def in_blocks(placed: DataFrame, block_words: int) -> DataFrame:
    """One row per document and block that it reaches into, with the part's ``from`` and ``n`` words."""
    length = F.lit(block_words)
    last = F.floor((F.col("start") + F.col("size") - 1) / length)
    return (placed.where("size > 0")
            .withColumn("block", F.explode(F.sequence(F.floor(F.col("start") / length), last)))
            .withColumn("from", F.greatest(F.col("block") * length - F.col("start"), F.lit(0)))
            .withColumn("n", F.least((F.col("block") + 1) * length - F.col("start"), F.col("size")) - F.col("from")))


def mixed_words(docs: DataFrame, block_words: int = BLOCK_WORDS, n_shards: int = SHARDS,
                seed: int = 7) -> DataFrame:
    """How many words of each document the mix takes, repeats counted.

    Returns ``doc_id, size, source_size, target, taken``.  A document without words is never
    taken; a NULL source is a source of its own; repeated rows are placed and taken each.  The
    same rows and seed give the same mix.  An empty table gives no rows.
    """
    sizes = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "sizes")
    sources, slots = plan_slots(docs.sparkSession, sizes, block_words, n_shards, seed)
    placed = place_documents(sizes).join(
        sources.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
    used = slots.groupBy("source_no", "block").agg(F.count("*").alias("times"))
    taken = in_blocks(placed.select("source_no", "start", "size"), block_words).join(
        used.hint("merge"), ["source_no", "block"]).groupBy("source_no", "start").agg(
        F.sum(F.col("n") * F.col("times")).alias("taken"), F.lit(True).alias("has_words"))
    return placed.withColumn("has_words", F.col("size") > 0).join(
        taken, ["source_no", "start", "has_words"], "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))


def mixed_blocks(docs: DataFrame, block_words: int = BLOCK_WORDS, n_shards: int = SHARDS,
                 seed: int = 7) -> DataFrame:
    """The mix itself: ``shard, slot, source, part, doc_id, text``.

    A block is the rows of one shard, source and slot; ``part`` orders its documents' pieces.
    White space between words becomes one space.
    """
    sizes = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "sizes")
    sources, slots = plan_slots(docs.sparkSession, sizes, block_words, n_shards, seed)
    starts = place_documents(sizes).join(
        sources.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).select(
        F.col("doc_id").alias("id"), "source_no", "start", "size")
    # Texts are split after the join, since arrays of words take more room in a shuffle.
    words = docs.select("doc_id", "source", "text").join(starts, F.col("doc_id") == F.col("id")).withColumn(
        "words", word_list(F.col("text"))).drop("text")
    pieces = in_blocks(words, block_words).select(
        "source_no", "block", "source", "doc_id", F.col("start").alias("part"),
        F.array_join(F.slice("words", F.col("from").cast("int") + 1, F.col("n").cast("int")), " ").alias("text"))
    return pieces.join(slots.hint("merge"), ["source_no", "block"]).select(
        "shard", "slot", "source", "part", "doc_id", "text")


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The words that a mix of all documents takes from each of them."""
    return mixed_words(read_documents(spark, folder))
