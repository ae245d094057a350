"""Identify the languages of a text and their proportions by expectation-maximisation.

Every word is taken as written in one language, whose letter trigrams give the word's
likelihood.  Expectation-maximisation finds the proportions of languages under which the words
of a text are likeliest.  Which languages a text really holds is then decided by penalised
likelihood: a language stays only if the words become likelier by more than what one more
proportion is worth by chance.  All of it runs on arrays of whole blocks of texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callscope.llm.common import blocks, fold_of, read_documents, sample_labelled

BUCKET_BITS = 18
DOCS_PER_LANGUAGE = 1_500
ROUNDS = 12
UNKNOWN = "und"
RESULT = "lang_pred string, score double, languages array<string>, shares array<double>"

# What stands between words: all but letters and the marks on them.
BETWEEN = r"(^|[^\p{L}\p{M}])[^\p{L}]*"
# Bytes of letters: a-z in lower case and, with all else blanked out, every non-ASCII byte.
LETTER = np.zeros(256, dtype=bool)
LETTER[97:123] = LETTER[128:] = True


@dataclass(frozen=True)
class LanguageModel:
    """Log likelihoods of hashed letter trigrams, one column per language."""

    languages: list[str]
    trigrams: np.ndarray


def words_of(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hashed letter trigrams of a lower-case text, and where each word's trigrams start.

    A word is a run of letters; its trigrams include one boundary on either side.
    """
    letters = np.frombuffer(b" " + text + b"  ", dtype=np.uint8)
    letters = np.where(LETTER[letters], letters, 32).astype(np.uint32)
    code = (letters[:-2] << 16) | (letters[1:-1] << 8) | letters[2:]
    inside = letters[1:-1] != 32
    starts = np.flatnonzero(inside & (letters[:-2] == 32))
    position = np.cumsum(inside) - inside
    hashed = (code[inside] * np.uint32(2654435761)) >> np.uint32(32 - BUCKET_BITS)
    return hashed, position[starts]


def fit(sample: list[tuple[str, bytes]]) -> LanguageModel:
    """Trigram frequencies of (language, lower-case text) rows, smoothed by one count per bucket."""
    languages = sorted({language for language, _ in sample})
    counts = np.full((1 << BUCKET_BITS, max(1, len(languages))), 0.02, dtype=np.float64)
    for i, language in enumerate(languages):
        for text in (t for name, t in sample if name == language):
            counts[:, i] += np.bincount(words_of(text)[0], minlength=1 << BUCKET_BITS)
    return LanguageModel(languages, np.log(counts / counts.sum(axis=0)).astype(np.float32))


def word_likelihoods(text: bytes, model: LanguageModel, piece: int = 1 << 20) -> np.ndarray:
    """Log likelihood of each word in each language; long texts go in pieces cut between words."""
    found, at = [], 0
    while at < len(text):
        end = len(text) if len(text) - at <= piece else max(text.rfind(b" ", at, at + piece), at) + 1
        if end == at + 1 and len(text) - at > piece:
            end = at + piece
        trigrams, starts = words_of(text[at:end])
        if len(starts):
            found.append(np.add.reduceat(model.trigrams[trigrams], starts, axis=0))
        at = end
    return np.concatenate(found) if found else np.zeros((0, model.trigrams.shape[1]), np.float32)


def proportions(p: np.ndarray, starts: np.ndarray, of: np.ndarray, shares: np.ndarray,
                rounds: int) -> tuple[np.ndarray, np.ndarray]:
    """Expectation-maximisation from ``shares``; also the log likelihood of each text.

    ``p`` has a row per word, ``of`` the text of each word, ``starts`` each text's first word.
    A share of zero stays zero, so the rounds keep to the languages they start with.
    """
    length = np.diff(np.append(starts, len(p)))[:, None]
    for _ in range(rounds):
        joint = p * shares[of]
        joint /= joint.sum(axis=1, keepdims=True)
        shares = np.add.reduceat(joint, starts, axis=0) / length
    fit_of_words = np.log((p * shares[of]).sum(axis=1))
    return shares, np.add.reduceat(fit_of_words, starts)


def identify(texts: list[bytes], model: LanguageModel) -> np.ndarray:
    """Language proportions of lower-case texts, zero for languages a text does not hold.

    A text without letters has only zeros.
    """
    k = model.trigrams.shape[1]
    result = np.zeros((len(texts), k))
    for lo, hi in blocks(texts):
        likelihoods = [word_likelihoods(t, model) for t in texts[lo:hi]]
        sizes = np.array([len(x) for x in likelihoods])
        filled = np.flatnonzero(sizes)
        if not len(filled) or not model.languages:
            continue
        words, sizes = np.concatenate(likelihoods), sizes[filled]
        top = words.max(axis=1, keepdims=True)
        p = np.maximum(np.exp(words - top), 1e-12)
        starts = np.cumsum(sizes) - sizes
        of = np.repeat(np.arange(len(sizes)), sizes)
        shares, reached = proportions(p, starts, of, np.full((len(sizes), k), 1.0 / k, np.float32), ROUNDS)
        order = np.argsort(-shares, axis=1, kind="stable")
        cost = 0.5 * np.log(sizes + 1.0) + 2.0  # of one more proportion
        alone = np.add.reduceat(np.log(p), starts, axis=0)
        best = alone.argmax(axis=1)
        chosen = np.eye(k)[best]
        value = alone[np.arange(len(best)), best]
        # No set of languages is likelier than all of them together, so a text that gains less
        # than one proportion's cost from all of them is settled.
        rest = np.flatnonzero(reached - cost > value)
        for size in range(2, k + 1) if len(rest) else ():
            mask = np.zeros((len(rest), k), dtype=np.float32)
            np.put_along_axis(mask, order[rest][:, :size], 1.0, axis=1)
            own = np.isin(of, rest)
            new_of = np.searchsorted(rest, of[own])
            first = np.cumsum(sizes[rest]) - sizes[rest]
            start = np.maximum(shares[rest], 1e-3) * mask
            part, fit_part = proportions(p[own], first, new_of, start / start.sum(axis=1, keepdims=True), 5)
            better = fit_part - cost[rest] * (size - 1) > value[rest]
            chosen[rest[better]] = part[better]
            value[rest[better]] = (fit_part - cost[rest] * (size - 1))[better]
        result[lo + filled] = chosen
    return result


def letters_of(text: Column) -> Column:
    """The text in lower case with one space for everything between words, in UTF-8."""
    return F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), BETWEEN, " ").cast("binary")


def language_of(text: Column, model: LanguageModel) -> Column:
    """A struct of the main language, its share, and all languages with their shares, largest first."""
    shared = SparkSession.active().sparkContext.broadcast(model)

    @F.pandas_udf(RESULT)
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        names = np.array(shared.value.languages + [UNKNOWN], dtype=object)
        for batch in batches:
            shares = identify(list(batch), shared.value)
            order = np.argsort(-shares, axis=1, kind="stable")
            ordered = np.take_along_axis(shares, order, axis=1)
            held = (ordered > 0).sum(axis=1)
            yield pd.DataFrame({
                "lang_pred": np.where(held > 0, names[order[:, 0]], UNKNOWN),
                "score": np.clip(ordered[:, 0], 0.0, 1.0),
                "languages": [names[o[:n]].tolist() for o, n in zip(order, held)],
                "shares": [s[:n].tolist() for s, n in zip(ordered, held)]})

    return predict(letters_of(text))


def fit_languages(labelled: DataFrame, docs_per_language: int = DOCS_PER_LANGUAGE) -> LanguageModel:
    """Fit trigram models on about ``docs_per_language`` rows of each ``lang`` value (with ``text``)."""
    rows = labelled.where("text IS NOT NULL AND lang IS NOT NULL")
    sample = sample_labelled(rows, "lang", docs_per_language).select(
        "lang", letters_of(F.col("text")).alias("text"))
    return fit([(r["lang"], bytes(r["text"])) for r in sample.collect()])


def add_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, ``score``, ``languages`` and ``shares`` by each row's whole ``text``.

    NULL texts and texts without letters give 'und', score 0 and empty lists, as does a model
    without languages.  Repeated rows get equal results; all other columns pass through, except
    that columns of these four names are replaced.
    """
    found = docs.withColumn("_language", language_of(F.col("text"), model))
    names = ["lang_pred", "score", "languages", "shares"]
    return found.withColumns({n: F.col("_language")[n] for n in names}).drop("_language")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of every document; three of four folds teach the model."""
    docs = read_documents(spark, folder).select("doc_id", "text", "lang")
    held_out = fold_of(F.col("doc_id"), 4) == 2
    model = fit_languages(docs.where(~held_out))
    return add_language(docs.select("doc_id", "text", held_out.alias("held_out")), model).drop("text")
