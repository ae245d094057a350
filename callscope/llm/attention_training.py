"""Train the attention model on all texts of a table.

Texts are cut into subwords once and stored as blocks of numbers, which every later step reads.
Every step is a sum over the texts that tasks add up on their own: subword counts of each cluster
of texts, then subword pairs and common words of each expert, then attention weights.  For the
last, each task takes gradient steps through its texts from the same start, and the weights are
averaged by the number of words behind them.  Only tables of fixed size reach the driver.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callscope.llm.attention_model import (EDGE, EXPERTS, AttentionModel, Subwords, Trainer, Words, first_profiles, lookup,
                                           memberships, profiles_of, untrained)
from callscope.llm.common import blocks

FIRST_TEXTS = 1_000
CLUSTER_ROUNDS = 5
LEAST_WORDS = 2_000_000  # small tables are gone through several times, up to so many words
MOST_PASSES = 60
BLOCK_BYTES = 1 << 19
COLUMNS = [f"e{i}" for i in range(EXPERTS)]
ARRAYS = {"hashes": np.uint64, "ids": np.int16, "sizes": np.int32, "word": np.int32, "length": np.int32}


def encoded_blocks(texts: DataFrame, definition: str) -> DataFrame:
    """Blocks of whole texts as numbers; held-out texts and others stand in blocks of their own.

    Takes ``doc_id, text`` (binary) and ``held_out``; gives ``held_out``, the ``doc_id`` array of
    the texts of a block and the arrays of ``Words`` as binary columns.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        subwords = Subwords(definition)
        for batch in batches:
            for held_out in (False, True):
                part = batch.filter(pyarrow.compute.equal(batch["held_out"], held_out))
                for lo, hi in blocks([memoryview(text.as_buffer()) for text in part["text"]], BLOCK_BYTES):
                    words = Words.of(part["text"][lo:hi].to_pylist(), subwords)
                    arrays = [pa.array([np.ascontiguousarray(getattr(words, name), kind).tobytes()], pa.binary())
                              for name, kind in ARRAYS.items()]
                    ids = pa.ListArray.from_arrays(pa.array([0, hi - lo], pa.int32()), part["doc_id"][lo:hi])
                    yield pa.RecordBatch.from_arrays([pa.array([held_out]), ids, *arrays], ["held_out", "doc_id", *ARRAYS])

    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.select("doc_id", "text", "held_out").mapInArrow(
        encode, f"held_out boolean, doc_id array<{kind}>, " + ", ".join(f"{name} binary" for name in ARRAYS))


def words_of(batches: Iterator[pd.DataFrame]) -> Iterator[Words]:
    for batch in batches:
        for row in batch[list(ARRAYS)].itertuples(index=False):
            yield Words(*(np.frombuffer(x, kind) for x, kind in zip(row, ARRAYS.values())))


def _rows(values: np.ndarray) -> Iterator[pd.DataFrame]:
    """Rows of a table that aren't zero, with their numbers."""
    key = np.flatnonzero(values.any(axis=1))
    for i in range(0, len(key), 50_000):
        part = key[i:i + 50_000]
        yield pd.DataFrame({"key": part} | {c: values[part, e] for e, c in enumerate(COLUMNS)})


def _summed(rows: DataFrame, task: Callable, n: int) -> np.ndarray:
    """The sum of the tables of ``n`` rows that all tasks give."""
    schema = "key long, " + ", ".join(f"{c} double" for c in COLUMNS)
    found = rows.mapInPandas(task, schema).groupBy("key").agg(*(F.sum(c).alias(c) for c in COLUMNS)).toArrow()
    total, key = np.zeros((n, EXPERTS)), found["key"].to_numpy()
    for e, c in enumerate(COLUMNS):
        total[key, e] = found[c].to_numpy()
    return total


def cluster_profiles(encoded: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Clusters of all texts; a few texts only tell where to start."""
    n_texts = encoded.agg(F.coalesce(F.sum(F.size("doc_id")), F.lit(0))).first()[0]
    share = min(1.0, FIRST_TEXTS / max(n_texts, 1))

    def some(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for words in words_of(batches):
            counts = words.subword_counts().astype(np.int32)
            yield pd.DataFrame({"counts": [c.tobytes() for c in counts[counts.any(axis=1)]]})

    rows = encoded.mapInPandas(some, "counts binary").where(F.crc32("counts") < share * (1 << 32)).distinct().collect()
    rows = sorted(bytes(r["counts"]) for r in rows)
    first = np.frombuffer(b"".join(rows), np.int32).reshape(-1, EDGE + 1).astype(np.float64)
    profiles, shares = first_profiles(first if rows else np.ones((1, EDGE + 1)))
    for _ in range(CLUSTER_ROUNDS):

        def add(batches: Iterator[pd.DataFrame], profiles=profiles, shares=shares) -> Iterator[pd.DataFrame]:
            total = np.zeros((EDGE + 2, EXPERTS))
            for words in words_of(batches):
                counts = words.subword_counts()[words.length > 0]
                member = memberships(counts, profiles, shares)
                total[:-1] += counts.T @ member
                total[-1] += member.sum(axis=0)
            yield from _rows(total)

        total = _summed(encoded.select(*ARRAYS), add, EDGE + 2)
        profiles, shares = profiles_of(total[:-1].T, total[-1])
    return profiles, shares


def fit_experts(encoded: DataFrame, known: np.ndarray) -> AttentionModel:
    """Experts from the subword pairs and the ``known`` words (sorted hashes) of all texts."""
    profiles, shares = cluster_profiles(encoded)
    shared, n_pairs = SparkSession.active().sparkContext.broadcast(known), (EDGE + 1) ** 2

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = shared.value
        total = np.zeros((EXPERTS, n_pairs + len(known)))
        for words in words_of(batches):
            weights = words.weights(memberships(words.subword_counts(), profiles, shares))
            pair, of = words.pairs()
            place, found = lookup(known, words.hashes)
            own = np.flatnonzero(found)
            for e in np.flatnonzero(weights.any(axis=1)):
                some = np.flatnonzero((weights[e] > 0)[of])
                np.add.at(total[e], pair[some], weights[e, of[some]])
                total[e, n_pairs + place[own]] += weights[e, own]
        yield from _rows(total.T)

    total = _summed(encoded.select(*ARRAYS), count, n_pairs + len(known))
    shared.destroy()
    return untrained(total[:n_pairs], shares, known, total[n_pairs:])


def train(encoded: DataFrame, known: np.ndarray, n_words: int) -> AttentionModel:
    """Fit the experts, then the attention, on all encoded blocks.

    ``known`` are sorted hashes of the words whose frequencies each expert keeps, ``n_words`` is
    the number of words of all texts.
    """
    model = fit_experts(encoded, known)
    shared = SparkSession.active().sparkContext.broadcast(model)
    passes = min(MOST_PASSES, -(-LEAST_WORDS // max(n_words, 1)))
    shapes = {name: np.atleast_2d(np.broadcast_to(x, (EXPERTS,)) if x.ndim == 0 else x).shape for name, x in model.weights.items()}
    n_rows = sum(s[0] for s in shapes.values())

    def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        trainer, seen = Trainer(shared.value), 0
        for words in words_of(batches):
            trainer.learn(words, passes)
            seen += len(words.word)
        table = np.concatenate([np.broadcast_to(trainer.w[name], shape) for name, shape in shapes.items()])
        yield from _rows(np.concatenate([table, np.ones((1, EXPERTS))]) * seen)

    total = _summed(encoded.select(*ARRAYS), learn, n_rows + 1)
    shared.destroy()
    if total[-1, 0]:
        mean, at = (total[:-1] / total[-1]).astype(np.float32), 0
        for name, shape in shapes.items():
            part, at = mean[at:at + shape[0]], at + shape[0]
            old = model.weights[name]
            model.weights[name] = part[0, 0] if old.ndim == 0 else part.reshape(old.shape)
    return model
