"""Find passages of a benchmark in training documents.

The test items form a BM25 inverted index.  Every document is cut into overlapping passages, and
each passage is a query.  A score is divided by what the item scores against itself, so one
threshold suits short and long items.  Retrieval follows block-max WAND with that threshold
fixed: a passage goes when the largest impacts of its terms cannot reach it, then every block of
items whose largest impacts cannot; only what is left is scored exactly, and all items above the
threshold are retrieved.  The steps work on whole arrays of passages.  A hit counts as a leak if
word sequences of both the question and the answer occur in the passage.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callscope.llm.common import blocks, read_documents
from callscope.llm.hashing import BASE, LETTERS_AND_DIGITS, mix, word_hashes

K1, B = 1.2, 0.75
THRESHOLD = 0.6
OVERLAP = 0.6
SEQUENCE = 3
BLOCK_ITEMS = 16
ITEMS_PER_INDEX = 20_000
# Signs beside words, such as typographic quotes and dashes; ASCII ones are told apart by their bytes.
SIGNS = r"[^\x00-\x7F\p{L}\p{M}\p{N}]+"
HIT = "item_id: long, first_word: long, score: double, question_overlap: double, answer_overlap: double"


def sequences(words: np.ndarray, n: int = SEQUENCE) -> np.ndarray:
    """Hashes of the distinct runs of ``n`` words; fewer words are one run."""
    n = max(1, min(n, len(words)))
    run = words[:len(words) - n + 1]
    for i in range(1, n):
        run = mix(run * np.uint64(BASE) + words[i:len(words) - n + 1 + i])
    return np.unique(run)


@dataclass
class Postings:
    """For each term a run of targets (items or blocks) and their impacts."""

    starts: np.ndarray
    targets: np.ndarray
    impacts: np.ndarray

    @classmethod
    def of(cls, terms: np.ndarray, targets: np.ndarray, impacts: np.ndarray, n_terms: int) -> Postings:
        """From rows sorted by term, then target; equal rows keep the largest impact."""
        new = np.flatnonzero(np.append(True, (terms[1:] != terms[:-1]) | (targets[1:] != targets[:-1]))[:len(terms)])
        impacts = np.maximum.reduceat(impacts, new) if len(new) else impacts
        return cls(np.searchsorted(terms[new], np.arange(n_terms + 1)), targets[new], impacts)

    def sums(self, passage: np.ndarray, term: np.ndarray, width: int, allowed: np.ndarray | None = None,
             group: int = 1) -> tuple[np.ndarray, np.ndarray]:
        """Summed impacts per passage and target, as sorted keys ``passage * width + target``.

        ``allowed`` holds sorted keys of blocks of ``group`` targets; others are left out.
        """
        n = self.starts[term + 1] - self.starts[term]
        at = np.repeat(self.starts[term] - np.cumsum(n) + n, n) + np.arange(n.sum())
        passage, target, impact = np.repeat(passage, n), self.targets[at], self.impacts[at]
        if allowed is not None:
            keep = np.isin(passage * (-(-width // group)) + target // group, allowed)
            passage, target, impact = passage[keep], target[keep], impact[keep]
        keys, inverse = np.unique(passage * width + target, return_inverse=True)
        return keys, np.bincount(inverse, impact, len(keys))


Items = list[tuple[int, bytes, bytes]]


def words_of_items(items: Items) -> list[tuple[int, np.ndarray, np.ndarray]]:
    """Each item that has words, with the word hashes of its question and its answer."""
    texts = [(i, *(word_hashes(x, LETTERS_AND_DIGITS)[0] for x in (q, a))) for i, q, a in items]
    return [t for t in texts if len(t[1]) + len(t[2])]


@dataclass
class ItemStatistics:
    """Figures of all test items, so that an item scores alike in whichever part it is indexed."""

    n_items: int
    n_words: int
    longest: int
    terms: np.ndarray
    df: np.ndarray

    @classmethod
    def of(cls, parts: Iterable[Items]) -> ItemStatistics:
        total = cls(0, 0, 1, np.zeros(0, np.uint64), np.zeros(0, np.int64))
        for part in parts:
            words = [np.concatenate(t[1:]) for t in words_of_items(part)]
            terms = np.concatenate([total.terms, *(np.unique(w) for w in words)])
            df = np.concatenate([total.df, np.ones(len(terms) - len(total.df), np.int64)])
            terms, at = np.unique(terms, return_inverse=True)
            total = cls(total.n_items + len(words), total.n_words + sum(map(len, words)),
                        max([total.longest, *map(len, words)]), terms, np.bincount(at, df, len(terms)).astype(np.int64))
        return total


class Index:
    """A BM25 index of test items given as (item_id, question, answer) in UTF-8."""

    def __init__(self, items: Items, every: ItemStatistics):
        # Items of like length share a block, which keeps the largest impacts of blocks low.
        texts = sorted(words_of_items(items), key=lambda t: len(t[1]) + len(t[2]))
        self.ids = [t[0] for t in texts]
        # Each part as its sequences, with their length, which is shorter in short parts.
        self.parts = [[(sequences(x), max(1, min(SEQUENCE, len(x)))) for x in t[1:]] for t in texts]
        words = [np.concatenate(t[1:]) for t in texts]
        lengths = np.array([len(w) for w in words])
        self.longest = every.longest
        rows = [np.unique(w, return_counts=True) for w in words]
        hashes = np.concatenate([r[0] for r in rows] or [np.zeros(0, np.uint64)])
        counts = np.concatenate([r[1] for r in rows] or [np.zeros(0)])
        item = np.repeat(np.arange(len(rows)), [len(r[0]) for r in rows])
        self.terms, term = np.unique(hashes, return_inverse=True)
        df = every.df[np.searchsorted(every.terms, self.terms)]
        idf = np.log(1 + (every.n_items - df + 0.5) / (df + 0.5))
        norm = K1 * (1 - B + B * lengths * every.n_items / max(1, every.n_words))
        impact = idf[term] * counts * (K1 + 1) / (counts + norm[item])
        impact = impact / np.bincount(item, impact, len(rows))[item]
        order = np.lexsort((item, term))
        term, item, impact = term[order], item[order], impact[order]
        self.items = Postings.of(term, item, impact, len(self.terms))
        self.blocks = Postings.of(term, item // BLOCK_ITEMS, impact, len(self.terms))
        self.largest = np.maximum.reduceat(impact, self.items.starts[:-1]) if len(term) else impact

    def search(self, passage: np.ndarray, term: np.ndarray, threshold: float) -> tuple[np.ndarray, ...]:
        """Passages, items and scores of all hits, for distinct (passage, term) rows."""
        n_items = len(self.ids)
        possible = np.bincount(passage, self.largest[term]) >= threshold if len(passage) else passage
        keep = possible[passage] if len(passage) else passage.astype(bool)
        passage, term = passage[keep], term[keep]
        keys, bound = self.blocks.sums(passage, term, -(-n_items // BLOCK_ITEMS))
        keys, score = self.items.sums(passage, term, n_items, keys[bound >= threshold - 1e-9], BLOCK_ITEMS)
        hit = score >= threshold
        return keys[hit] // n_items, keys[hit] % n_items, score[hit]


def leaks_in(texts: list[bytes], index: Index, threshold: float, overlap: float) -> list[tuple]:
    """(text number, item_id, first word, score, overlaps) of the best passage per text and item."""
    words, starts = word_hashes(b" ".join(texts), LETTERS_AND_DIGITS)
    ends = np.cumsum([len(t) + 1 for t in texts])
    of = np.searchsorted(ends, starts, side="right")
    n_words = np.bincount(of, minlength=len(texts))
    first = np.cumsum(n_words) - n_words
    # Passages start every ``step`` words and are twice as long, so each item fits into one.
    step = index.longest
    n_passages = n_words // step + 1
    first_passage = np.cumsum(n_passages) - n_passages
    term = np.searchsorted(index.terms, words)
    known = np.flatnonzero(index.terms[np.minimum(term, len(index.terms) - 1)] == words)
    part = (known - first[of[known]]) // step
    passage = first_passage[of[known]] + part
    both = np.concatenate([passage, passage[part > 0] - 1]) * len(index.terms) + np.concatenate(
        [term[known], term[known][part > 0]])
    both = np.unique(both)
    found: dict[tuple[int, int], tuple] = {}
    for p, item, score in zip(*index.search(both // len(index.terms), both % len(index.terms), threshold)):
        text = int(np.searchsorted(first_passage, p, side="right")) - 1
        start = int(p - first_passage[text]) * step
        runs = {n: sequences(words[first[text] + start:first[text] + min(start + 2 * step, n_words[text])], n)
                for n in range(1, SEQUENCE + 1)}
        shares = [float(np.isin(own, runs[n]).mean()) if len(own) else 1.0 for own, n in index.parts[item]]
        if min(shares) >= overlap and score > found.get((text, int(item)), (0,) * 4)[3]:
            found[text, int(item)] = (text, index.ids[item], start, float(score), *shares)
    return list(found.values())


def question_and_answer(text: Column) -> list[Column]:
    """An item's text up to its last sentence, and that sentence; one sentence is all question."""
    text = F.coalesce(text, F.lit(""))
    start = F.regexp_extract(text, r"(?s)^(.*[.?!\n])\s*[^.?!\n]*[^\s.?!][.?!]*\s*$", 1)
    return [F.when(start == "", text).otherwise(start).alias("question"),
            F.when(start == "", "").otherwise(F.substring(text, F.length(start) + 1, F.length(text))).alias("answer")]


def plain_text(text: Column) -> Column:
    """A text in lower case with blanks for signs outside ASCII, in UTF-8."""
    return F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), SIGNS, " ").cast("binary")


def add_leaks(docs: DataFrame, items: DataFrame, threshold: float = THRESHOLD, overlap: float = OVERLAP) -> DataFrame:
    """Add ``leaks``, the test items found in each ``text``: an array of structs with the fields of ``HIT``.

    ``items`` has ``item_id``, ``question`` and ``answer``.  They are indexed in parts of about
    20,000, each small enough to send to every task; all passages query every part, and scores do
    not depend on the parts.  NULL and empty
    texts hold no leak, an item without words is never found, equal items are each found, and
    repeated rows get equal results.  Without items all arrays are empty.  Other columns pass
    through, but one named ``leaks`` is replaced.  Case and the signs beside words make no
    difference, in any alphabet.
    """
    n_parts = items.count() // ITEMS_PER_INDEX + 1
    plain = items.select("item_id", plain_text(F.col("question")).alias("question"), plain_text(F.col("answer")).alias("answer"))

    def part(number: int) -> Items:
        rows = plain.where(F.pmod(F.xxhash64("item_id"), F.lit(n_parts)) == number).collect()
        return [(r["item_id"], bytes(r["question"]), bytes(r["answer"])) for r in rows]

    every = ItemStatistics.of(map(part, range(n_parts)))
    found = [F.array().cast(f"array<struct<{HIT}>>")]
    for number in range(n_parts):
        index = Index(part(number), every)
        if index.ids:
            found.append(_searcher(index, threshold, overlap)(plain_text(F.col("text"))))
    return docs.withColumn("leaks", F.concat(*found))


def _searcher(index: Index, threshold: float, overlap: float):
    shared = SparkSession.active().sparkContext.broadcast(index)
    names = [c.split(":")[0] for c in HIT.split(", ")]

    @F.pandas_udf(f"array<struct<{HIT}>>")
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            texts, hits = list(batch), [[] for _ in range(len(batch))]
            for lo, hi in blocks(texts):
                for text, *hit in leaks_in(texts[lo:hi], shared.value, threshold, overlap):
                    hits[lo + text].append(dict(zip(names, hit)))
            yield pd.Series(hits)

    return search


def read_items(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/benchmark.parquet").select("item_id", *question_and_answer(F.col("text")))


def document_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds an item of the benchmark, with the item."""
    docs = read_documents(spark, folder).select("doc_id", "text")
    return add_leaks(docs, read_items(spark, folder)).select("doc_id", F.inline("leaks"))
