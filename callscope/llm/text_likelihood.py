"""Score texts by a language model, next to a plain word-frequency score.

Two sources are mixed for every word.  The attention model says how likely the word is after the
words before it.  The word counts say how common the word is.  Both learn from all training
texts.  Counts of the commonest words go to every task.  Rarer words, too many for that, are joined to their counts by hash.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callscope.llm.attention_model import AttentionModel, lookup, next_word_probabilities, small_tokenizer, vectors
from callscope.llm.attention_training import ARRAYS, encoded_blocks, train, words_of
from callscope.llm.common import fold_of, read_documents, stored

COMMON_WORDS = 100_000
KNOWN_FROM = 3  # occurrences from which a word's frequency in each expert is trusted
COUNT_SHARE = 0.3


def word_counts(encoded: DataFrame) -> DataFrame:
    """``word`` (hash) and ``n`` over all encoded blocks, summed within tasks first."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words, numbers, new = np.zeros(0, np.uint64), np.zeros(0, np.int64), []
        for block in words_of(batches):
            new.append((block.hashes, np.bincount(block.word, minlength=len(block.hashes))))
            if sum(len(h) for h, _ in new) > 1_000_000:
                words, numbers, new = *merge([(words, numbers), *new]), []
        words, numbers = merge([(words, numbers), *new])
        for i in range(0, len(words), 100_000):
            yield pd.DataFrame({"word": words[i:i + 100_000].view(np.int64), "n": numbers[i:i + 100_000]})

    def merge(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        both, inverse = np.unique(np.concatenate([h for h, _ in parts]), return_inverse=True)
        return both, np.bincount(inverse, np.concatenate([n for _, n in parts]), len(both)).astype(np.int64)

    return encoded.select(*ARRAYS).mapInPandas(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _scorer(model: AttentionModel, common: np.ndarray, counts: np.ndarray, total: int, distinct: int, n_texts: int,
            count_share: float):
    """Sums over the common words of each text, and its other words with their model probability."""
    shared = SparkSession.active().sparkContext.broadcast((model, common, counts))
    end = n_texts / total if n_texts else 0.5

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, common, counts = shared.value
        row = TaskContext.get().partitionId() << 33
        for batch in batches:
            for i, block in enumerate(words_of([batch.select(list(ARRAYS)).to_pandas()])):
                size, n, of = block.length.astype(np.int64), block.n_texts, block.text
                p = next_word_probabilities(model.in_experts(block).take(block.word, axis=0),
                                            vectors(model.weights["E"], block.ids, block.sizes).take(block.word, axis=0),
                                            np.cumsum(size) - size, size, model.weights)
                p = (1 - count_share) * (1 - end) * p
                place, found = lookup(common, block.hashes)
                known = found[block.word]
                c = counts[place[block.word[known]]] if len(common) else np.zeros(0)
                sums = [np.bincount(of[known], v, n) for v in (
                    np.log10((c + 1) / (total + distinct + 1)), np.log10(count_share * c / max(total, 1) + p[known]))]
                cuts = pa.array(np.append(0, np.cumsum(np.bincount(of[~known], minlength=n))), pa.int32())
                columns = {
                    "row": row + np.arange(n), "doc_id": batch["doc_id"][i].values,
                    "held_out": pa.array([batch["held_out"][i].as_py()] * n, pa.bool_()), "n_tokens": size + 1,
                    "n_common": np.bincount(of[known], minlength=n),
                    "base": sums[0] + np.log10((n_texts + 1) / (total + distinct + 1)), "model": sums[1] + np.log10(end),
                    "words": pa.ListArray.from_arrays(cuts, block.hashes[block.word[~known]].view(np.int64)),
                    "chances": pa.ListArray.from_arrays(cuts, p[~known].astype(np.float32))}
                yield pa.RecordBatch.from_pydict(columns)
                row += n

    return score


def score_texts(docs: DataFrame, tokenizer_file: str, count_share: float = COUNT_SHARE) -> DataFrame:
    """``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score`` for each row of ``docs``.

    Needs ``doc_id, text, held_out``; rows not held out are learned from.  A text's tokens are its
    words and one end.  ``base_score`` sums log10 of add-one word frequencies, ``score`` is log10 of
    the model's probability.  NULL texts count as empty: only their end is scored.  Repeated rows
    are each scored and each learned from.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"), "held_out")
    with open(tokenizer_file, encoding="utf-8") as f:
        encoded = stored(encoded_blocks(texts, small_tokenizer(f.read())), "encoded_texts")
    learned = encoded.where("NOT held_out")
    counts = stored(word_counts(learned), "word_counts")
    n_texts = learned.agg(F.coalesce(F.sum(F.size("doc_id")), F.lit(0))).first()[0]
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    total, distinct = total + n_texts, distinct + bool(n_texts)
    common = counts.orderBy(F.desc("n"), "word").limit(COMMON_WORDS).toPandas()
    hashes = common["word"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(hashes)
    model = train(learned, np.sort(hashes[common["n"].to_numpy() >= KNOWN_FROM]), total - n_texts)

    schema = (f"row long, doc_id {docs.schema['doc_id'].dataType.simpleString()}, held_out boolean, n_tokens long, "
              "n_common long, base double, model double, words array<long>, chances array<float>")
    scored = stored(encoded.mapInArrow(_scorer(model, hashes[order], common["n"].to_numpy()[order], total, distinct,
                                               n_texts, count_share), schema), "scores")
    rare = scored.select("row", F.explode(F.arrays_zip("words", "chances")).alias("w")).select(
        "row", F.col("w.words").alias("word"), F.col("w.chances").alias("chance"))
    n = F.coalesce("n", F.lit(0))
    rest = rare.join(counts, "word", "left").groupBy("row").agg(
        F.sum(F.log10((n + 1) / (total + distinct + 1.0))).alias("rare_base"),
        F.sum(F.log10(count_share * n / max(total, 1) + F.col("chance"))).alias("rare_model"),
        F.sum((n > 0).cast("long")).alias("rare_known"))
    zero = F.lit(0)
    return scored.drop("words", "chances").join(rest, "row", "left").select(
        "doc_id", "held_out", "n_tokens",
        (F.col("n_common") + F.coalesce("rare_known", zero) + int(n_texts > 0)).cast("long").alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("rare_base", zero)).alias("base_score"),
        (F.col("model") + F.coalesce("rare_model", zero)).alias("score"))


def document_likelihood(spark: SparkSession, folder: str, tokenizer_file: str | None = None) -> DataFrame:
    """Score all documents; six of seven folds are learned from.

    The subword ids come from ``byte_bpe_50k.json`` in the folder ``TOKENIZER_DIR`` names, unless
    another file is given.
    """
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = read_documents(spark, folder).select("doc_id", "text", (fold_of(F.col("doc_id"), 7) == 2).alias("held_out"))
    return score_texts(docs, path)
