"""Score texts for toxicity after undoing the tricks that hide insults.

A disguised word is read as the noisy form of a plain one.  Its characters span a lattice: a
look-alike sign may stand for a letter, a repeated letter or a separator for nothing.  Viterbi
decoding finds the plain reading that is likeliest under a character trigram model.  Words
without any such sign have one reading, themselves.  A sparse logistic regression then scores
the restored words and word beginnings.

All labelled texts teach both models.  Spark counts their letter triples and features and runs the
regression.  Features are numbered by a hash, so the model's size does not follow the corpus.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Container, Iterable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from math import log
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from callscope.llm.common import fold_of, read_documents, stored

FEATURES = 1 << 20
PENALTY = 0.1
# Tokens whose features a task remembers: with all of them, or only with those of some weight.
REMEMBERED, REMEMBERED_WEIGHTS = 200_000, 1_000_000

# Letters that look-alike signs stand for.
LOOK_ALIKES = {"0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t",
               "8": "b", "9": "g", "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "€": "e",
               "*": "aeiou"}
SWAP_COST, DROP_COST, REPEAT_COST = 0.7, 7.0, 1.0

EDGES = re.compile(r"^[^\w@$]+|[^\w@$]+$|([*#$%&])\1+$")
DISGUISED = re.compile(r"[^\W\d_].*[\W\d_]|[\W\d_].*[^\W\d_]|(\w)\1\1", re.S)
SPACED = re.compile(r"(?<!\S)(?:\S[ .\-_]){2,}\S(?!\S)")


@dataclass
class CharacterModel:
    """Letter trigram counts of words, with bigram and unigram counts to fall back on."""

    counts: dict[str, int] = field(default_factory=dict)

    @classmethod
    def fit(cls, trigrams: dict[str, int]) -> CharacterModel:
        counts = Counter()
        for trigram, n in trigrams.items():
            for part in (trigram, trigram[1:], trigram[2], "", "<" + trigram[:2], "<" + trigram[1]):
                counts[part] += n
        return cls(dict(counts))

    def log_p(self, before: str, letter: str) -> float:
        get = self.counts.get
        p = (get(letter, 0) + 0.1) / (get("", 0) + 10)
        p = (get(before[-1] + letter, 0) + 4 * p) / (get("<" + before[-1], 0) + 4)
        return log((get(before + letter, 0) + 4 * p) / (get("<" + before, 0) + 4))


def restore(token: str, model: CharacterModel) -> str:
    """The likeliest plain reading of a disguised lower-case token.

    A state is the last two letters read so far; each keeps its best score and reading.
    """
    best: dict[str, tuple[float, tuple | None]] = {"  ": (0.0, None)}
    previous = ""
    for sign in token:
        options = [(sign, 0.0)] if sign.isalpha() else [(x, SWAP_COST) for x in LOOK_ALIKES.get(sign, "")]
        if not sign.isalpha():
            options.append(("", DROP_COST if options else 0.0))
        elif sign == previous:
            options.append(("", REPEAT_COST))
        after: dict[str, tuple[float, tuple | None]] = {}
        for state, (score, path) in best.items():
            for letter, cost in options:
                to = state[1] + letter if letter else state
                value = score - cost + (model.log_p(state, letter) if letter else 0.0)
                if to not in after or value > after[to][0]:
                    after[to] = (value, (path, letter) if letter else path)
        best, previous = after, sign
    path = max((score + model.log_p(state, " "), state, path) for state, (score, path) in best.items())[2]
    letters = []
    while path:
        path, letter = path
        letters.append(letter)
    return "".join(reversed(letters))


def readings(token: str, model: CharacterModel) -> list[str]:
    """Plain readings of one token of a lower-case text."""
    core = EDGES.sub("", token)
    if not DISGUISED.search(core):
        return [core]
    return [restore(core, model), *(x for x in re.split(r"[\W\d_]+", core) if len(x) > 2)]


def tokens_of(text: str) -> set[str]:
    """Distinct tokens of a text; letters spaced out in a row also form a token together."""
    text = text.lower()
    tokens = set(text.split())
    for run in SPACED.findall(text):
        joined = re.sub(r"[ .\-_]", "", run)
        tokens |= {joined, joined[1:], joined[:-1]}
    return tokens


def features(word: str) -> list[str]:
    """The word itself and its beginnings, which inflected forms share."""
    return [word + " ", *(word[:n] for n in (4, 5, 6) if len(word) >= n)]


def feature_reader(characters: CharacterModel, numbers: Container[int] = range(FEATURES), remembered: int = REMEMBERED):
    """A function giving the feature numbers of a text's tokens, of those in ``numbers``.

    It works out each distinct token once.
    """
    known: dict[str, tuple[int, ...]] = {}

    def read(tokens: Iterable[str]) -> set[int]:
        if len(known) > remembered:
            known.clear()
        for w in tokens:
            if w not in known:
                found = {crc32(f.encode()) % FEATURES for r in readings(w, characters) if r for f in features(r)}
                known[w] = tuple(n for n in found if n in numbers)
        return {n for w in tokens for n in known[w]}

    return read


@dataclass
class ToxicityModel:
    """How letters follow each other, and the weights of numbered features."""

    characters: CharacterModel
    weights: dict[int, float]
    intercept: float


def token_lists(text: Column) -> Column:
    @F.pandas_udf("array<string>")
    def split(texts: pd.Series) -> pd.Series:
        return pd.Series([list(tokens_of(t)) for t in texts], dtype="object")

    return split(text)


def feature_numbers(tokens: Column, characters: CharacterModel, numbers: Container[int] = range(FEATURES)) -> Column:
    shared = SparkSession.active().sparkContext.broadcast((characters, numbers))

    @F.pandas_udf("array<int>")
    def number(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        read = shared_reader(shared)
        for batch in batches:
            yield pd.Series([sorted(read(ts)) for ts in batch], dtype="object")

    return number(tokens)


@lru_cache(maxsize=1)
def shared_reader(shared: Broadcast):
    """The feature reader of a worker, whose memory outlives its tasks."""
    return feature_reader(*shared.value)


def fit_characters(texts: DataFrame) -> CharacterModel:
    """Count the letter triples of all words in ``tokens``, once per text that has the word.

    Only the distinct triples reach the driver; they are as many as the alphabets allow.
    """
    words = texts.select(F.explode("tokens").alias("word")).where(F.col("word").rlike(r"^\p{L}+$")).groupBy("word").count()
    marked = F.concat(F.lit("  "), "word", F.lit(" "))
    triples = F.transform(F.sequence(F.lit(1), F.length("word") + 1), lambda i: F.substring(marked, i, F.lit(3)))
    counts = words.select(F.explode(F.array_distinct(triples)).alias("triple"), "count").groupBy("triple").agg(
        F.sum("count").alias("n"))
    return CharacterModel.fit({r["triple"]: r["n"] for r in counts.collect()})


def choose_features(texts: DataFrame, characters: CharacterModel, n_bad: int, n_good: int) -> list[int]:
    """Features that are far more frequent in toxic texts than in others."""
    held = texts.select("toxic", F.explode(feature_numbers(F.col("tokens"), characters)).alias("feature"))
    counts = held.groupBy("feature").agg(F.sum("toxic").alias("bad"), F.count("*").alias("all"))
    often = F.col("bad") / n_bad > 4 * (F.col("all") - F.col("bad") + 0.5) / n_good
    return sorted(r["feature"] for r in counts.where((F.col("bad") >= 2) & often).select("feature").collect())


def fit_texts(texts: DataFrame) -> ToxicityModel:
    """Train on all rows of ``tokens`` and ``toxic`` (0 or 1); a written table is best, since they are read several times."""
    n_all, n_bad = texts.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    characters = fit_characters(texts)
    chosen = choose_features(texts, characters, n_bad, n_all - n_bad) if 0 < n_bad < n_all else []
    if not chosen:
        return ToxicityModel(characters, {}, log((n_bad + 0.5) / (n_all - n_bad + 0.5)) if n_all else -5.0)

    place, width = {n: i for i, n in enumerate(chosen)}, len(chosen)
    vector = F.udf(lambda ns: Vectors.sparse(width, [place[n] for n in ns], [1.0] * len(ns)), VectorUDT())
    # Most texts hold none of the chosen features, so equal rows are trained on as one.
    rows = stored(texts.select("toxic", feature_numbers(F.col("tokens"), characters, place).alias("held")).groupBy(
        "toxic", "held").agg(F.count("*").cast("double").alias("n")), "features")
    model = LogisticRegression(
        labelCol="toxic", weightCol="n", elasticNetParam=1.0, regParam=PENALTY / n_all, standardization=False,
        maxIter=100).fit(rows.select("toxic", "n", vector("held").alias("features")))
    weights = model.coefficients.toArray()
    return ToxicityModel(characters, {n: float(w) for n, w in zip(chosen, weights) if w}, model.intercept)


def fit(sample: list[tuple[str, int]]) -> ToxicityModel:
    """Train on a short list of (text, toxic 0 or 1) rows."""
    rows = [(i, text, toxic) for i, (text, toxic) in enumerate(sample)]
    docs = SparkSession.active().createDataFrame(rows, "doc_id int, text string, toxic int")
    return fit_toxicity(docs.select("doc_id", "text"), docs.select("doc_id", "toxic"))


def scorer(model: ToxicityModel):
    """A function scoring one text."""
    read = feature_reader(model.characters, model.weights, REMEMBERED_WEIGHTS)

    def score(text: str) -> float:
        value = model.intercept + sum(model.weights[n] for n in sorted(read(tokens_of(text))))
        return 1 / (1 + np.exp(-max(-30.0, min(30.0, value))))

    return score


@lru_cache(maxsize=1)
def shared_scorer(shared: Broadcast):
    """The scorer of a worker, whose memory outlives its tasks."""
    return scorer(shared.value)


def toxicity_of(text: Column, model: ToxicityModel) -> Column:
    shared = SparkSession.active().sparkContext.broadcast(model)

    @F.pandas_udf(DoubleType())
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        score = shared_scorer(shared)
        for texts in batches:
            yield pd.Series([score(t) for t in texts], dtype="float64")

    return predict(F.coalesce(text, F.lit("")))


def labelled_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``text`` and ``toxic`` of all documents that ``labels`` mark as toxic or not, equal rows once.

    Labels are matched to checksums of the texts first, so each text is moved between machines
    once at most, and copies of a text on one machine together.
    """
    known = labels.where("toxic IN (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    texts = docs.where("text <> ''").select("doc_id", "text", F.unhex(F.md5("text")).alias("checksum"))
    marked = texts.select("doc_id", "checksum").join(known, "doc_id").select("checksum", "toxic").distinct()
    return texts.groupBy("checksum").agg(F.first("text").alias("text")).join(marked, "checksum").select("text", "toxic")


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train on all documents that ``labels`` mark as toxic or not; equal texts count once, empty ones not at all."""
    return fit_texts(stored(labelled_texts(docs, labels).select("toxic", token_lists(F.col("text")).alias("tokens")), "tokens"))


def add_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 from 0.5 on) by each row's whole ``text``.

    NULL and empty texts get the score of a text without any insult.  Repeated rows get equal
    scores; other columns pass through, except that columns of these two names are replaced.
    """
    return docs.withColumn("score", toxicity_of(F.col("text"), model)).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document; four of five folds of the labels teach the model."""
    docs = read_documents(spark, folder).select("doc_id", "text")
    held_out = fold_of(F.col("doc_id"), 5) == 0
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out)
    # Held-out documents have no label to learn from, so their texts need not be moved to meet one.
    model = fit_toxicity(docs.where(~held_out), labels)
    return add_toxicity(docs.withColumn("held_out", held_out), model).select(
        "doc_id", "held_out", "score", "predicted")
