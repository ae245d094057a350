"""Rank documents for search texts by the weight of the terms they share, exactly.

A document is a vector with one coordinate for each search term in it, and a search text is one
too; a score is their inner product.  Each task takes its documents by falling vector length, in
small buckets.  A search text that cannot reach its twentieth best score with a bucket's longest
vector skips the bucket.  Inside, its rarest terms are compared first, and the rest of the product
is bounded by the lengths of what is left.  Only documents that may still get in are scored, in
whole numbers.

Search texts are taken in blocks, so what a task holds does not depend on their number.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import batched
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from callscope.llm.common import read_documents, stored

BEST = 20
ITEMS_PER_BLOCK = 2_000
BUCKET = 512
# Terms of a search text that are compared before the rest is bounded.
FIRST_TERMS = 6
# Thresholds to start with come from one document in this many.  They only save work.
THRESHOLD_SHARE = 16
# Lengths are rounded numbers, so bounds get this much more.
MARGIN = 1 + 1e-9

# A term is a run of digits, letters A-Z and characters beyond ASCII; A-Z are put in lower case.
TERM_SIGNS = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))


def terms_of(text: str | None) -> list[bytes]:
    return text.encode().translate(TERM_SIGNS).split() if text else []


def vector_maker(numbers: dict[bytes, int]):
    """Numbers and frequencies of the search terms in each document, and its count of all terms."""

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, found = [], []
            for text in batch.column(1):
                terms = terms_of(text.as_py())
                counts = Counter(map(numbers.get, terms))
                counts.pop(None, None)
                lengths.append(len(terms))
                found.append(counts)
            yield pa.record_batch([batch.column(0), pa.array(lengths, pa.int64()),
                                   pa.array([list(c.keys()) for c in found], pa.list_(pa.int32())),
                                   pa.array([list(c.values()) for c in found], pa.list_(pa.int64()))],
                                  ["doc_id", "n", "terms", "counts"])

    return make


def impact_maker(weights: np.ndarray, n_docs: int, n_terms: int):
    """Replace frequencies by impacts and add the length of each vector."""

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_id, n, terms, counts = batch.columns
            sizes = np.diff(terms.offsets.to_numpy())
            tf, term = counts.flatten().to_numpy(), terms.flatten().to_numpy()
            m = np.repeat(100 - 25 + 25 * n.to_numpy() * n_docs // n_terms, sizes)
            impacts = 1_000_000_000 * tf // (1000 * tf + 12 * m)
            rows = np.repeat(np.arange(len(sizes)), sizes)
            squares = np.bincount(rows, weights[term] * impacts.astype(float) ** 2, len(sizes))
            offsets = pa.array(np.append(0, np.cumsum(sizes)), pa.int32())
            yield pa.record_batch([doc_id, pa.array(np.sqrt(squares)), pa.ListArray.from_arrays(offsets, pa.array(term)),
                                   pa.ListArray.from_arrays(offsets, pa.array(impacts.astype(np.int32)))],
                                  ["doc_id", "length", "terms", "impacts"])

    return make


class Search:
    """One search text and the best documents that a task has found for it."""

    def __init__(self, item: int, counts: dict[int, int], weights: np.ndarray, threshold: int):
        terms = np.array(sorted(counts, key=lambda t: (-weights[t], t)), np.int64)
        repeats = np.array([counts[t] for t in terms], np.int64)
        self.item, self.terms, self.factors = item, terms, repeats * weights[terms]
        # The root of a weight goes to either vector, which makes the bound on their product tightest.
        coordinates = repeats * np.sqrt(weights[terms])
        self.length = MARGIN * np.linalg.norm(coordinates)
        self.rest_length = MARGIN * np.linalg.norm(coordinates[FIRST_TERMS:])
        self.threshold = max(threshold, 1)
        self.scores, self.docs = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def look_at(self, docs: np.ndarray, lengths: np.ndarray, impacts: np.ndarray) -> None:
        """Take in a bucket: documents by falling length, with a row of impacts each."""
        if self.length * lengths[0] < self.threshold:
            return
        near = np.count_nonzero(self.length * lengths >= self.threshold)
        first = impacts[:near, self.terms[:FIRST_TERMS]] @ self.factors[:FIRST_TERMS]
        left = np.flatnonzero(first + self.rest_length * lengths[:near] >= self.threshold)
        scores = impacts[left[:, None], self.terms] @ self.factors
        good = scores >= self.threshold
        if not good.any():
            return
        scores, docs = np.append(self.scores, scores[good]), np.append(self.docs, docs[left[good]])
        best = np.lexsort((docs, -scores))[:BEST]
        self.scores, self.docs = scores[best], docs[best]
        if len(best) == BEST:
            self.threshold = max(self.threshold, int(self.scores[-1]))


def searcher(items: list[tuple[int, dict[int, int]]], weights: np.ndarray, thresholds: dict[int, int]):
    """The best documents of each task for every search text; documents come by falling vector length."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searches = [Search(i, counts, weights, thresholds.get(i, 0)) for i, counts in enumerate(items)]
        for batch in batches:
            for start in range(0, len(batch), BUCKET):
                doc_id, length, terms, impacts = batch.slice(start, BUCKET).columns
                sizes = np.diff(terms.offsets.to_numpy())
                table = np.zeros((len(sizes), len(weights)), np.int32)
                table[np.repeat(np.arange(len(sizes)), sizes), terms.flatten().to_numpy()] = impacts.flatten().to_numpy()
                docs, lengths = doc_id.to_numpy(), length.to_numpy()
                for s in searches:
                    s.look_at(docs, lengths, table)
        yield pa.record_batch([pa.array(np.repeat(np.arange(len(searches)), [len(s.docs) for s in searches]), pa.int32()),
                               pa.array(np.concatenate([s.docs for s in searches])),
                               pa.array(np.concatenate([s.scores for s in searches]))], ["item", "doc_id", "score"])

    return search


def best_of(found: DataFrame) -> DataFrame:
    """The best documents of every search text among those that the tasks found."""
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= BEST)


def rank_block(docs: DataFrame, items: list[tuple[object, str]]) -> DataFrame:
    """Ranks for one block of search texts: ``item`` (the place in the list), ``rank``, ``doc_id``, ``score``."""
    numbers: dict[bytes, int] = {}
    searches = [{numbers.setdefault(t, len(numbers)): n for t, n in Counter(terms_of(text)).items()} for _, text in items]
    vectors = stored(docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), "text").mapInArrow(
        vector_maker(numbers), "doc_id long, n long, terms array<int>, counts array<long>").where("n > 0"), "term-vectors")
    n_docs, n_terms = vectors.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(1))).first()
    # One row per term of the block's search texts.
    holding = dict(vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weights = np.array([floor(1000 * log((2 * n_docs + 2) / (2 * holding.get(t, 0) + 1))) for t in range(len(numbers))]
                       or [0], np.int64)

    def search(part: DataFrame, thresholds: dict[int, int]) -> DataFrame:
        weighed = part.where(F.size("terms") > 0).mapInArrow(
            impact_maker(weights, n_docs, n_terms), "doc_id long, length double, terms array<int>, impacts array<int>")
        return best_of(weighed.sortWithinPartitions(F.desc("length")).mapInArrow(
            searcher(searches, weights, thresholds), "item int, doc_id long, score long"))

    some = vectors.where(F.pmod(F.xxhash64("doc_id"), F.lit(THRESHOLD_SHARE)) == 0)
    thresholds = dict(search(some, {}).where(F.col("rank") == BEST).select("item", "score").collect())
    return search(vectors, thresholds)


def rank_documents(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The 20 documents that score highest for each search text: ``item_id``, ``rank``, ``doc_id``, ``score``.

    ``items`` has ``item_id`` and ``text``.  Equal scores are ranked by ascending ``doc_id``;
    documents that share no term with a text are not ranked for it, nor are those without an id.
    NULL and empty texts, and empty tables, give no rows.  An ``item_id`` that comes several times
    counts once, with the first of its texts in their order.
    """
    spark, ids = docs.sparkSession, items.schema["item_id"]
    schema = f"item_id {ids.dataType.simpleString()}, rank int, doc_id long, score long"
    ranked = spark.createDataFrame([], schema)
    once = items.groupBy("item_id").agg(F.min("text").alias("text")).where("text IS NOT NULL").orderBy("item_id")
    for block in batched(once.toLocalIterator(), ITEMS_PER_BLOCK):
        names = spark.createDataFrame([(i, item_id) for i, (item_id, _) in enumerate(block)],
                                      f"item int, item_id {ids.dataType.simpleString()}")
        found = rank_block(docs, block).join(F.broadcast(names), "item")
        ranked = ranked.unionByName(found.select("item_id", "rank", "doc_id", "score"))
    return ranked


def benchmark_rankings(spark: SparkSession, folder: str) -> DataFrame:
    """The best documents for every item of ``benchmark``."""
    return rank_documents(read_documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))
