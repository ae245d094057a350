"""Clean a corpus of documents and mix it for training.

Each stage takes the documents that its predecessor kept and calls one operator of the corpus
package.  All but the last return the columns of ``documents``; the last returns the mix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callscope.llm.common import read_documents, stored
from callscope.llm.decontamination import add_leaks, read_items
from callscope.llm.language_mixture import add_language, fit_languages
from callscope.llm.line_dedup import remove_repeated_lines
from callscope.llm.near_duplicates import near_duplicate_groups
from callscope.llm.source_mixing import mixed_blocks

# A text of one or two languages always passes; one that is spread thinner is no usable prose.
LEAST_MAIN_LANGUAGE = 0.4


def set_aside(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text``, and all other columns in ``own``, where no operator's result replaces them."""
    return docs.select("doc_id", "text", F.struct(*(c for c in docs.columns if c not in ("doc_id", "text"))).alias("own"))


def restored(docs: DataFrame, columns: list[str]) -> DataFrame:
    return docs.select(*(F.col(c if c in ("doc_id", "text") else f"own.`{c}`").alias(c) for c in columns))


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with a recognisable main language; NULL and empty texts have none and go."""
    known = add_language(set_aside(docs), fit_languages(docs)).where(F.col("score") >= LEAST_MAIN_LANGUAGE)
    return restored(known, docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without lines seen earlier; a document of which nothing is left goes.

    NULL and empty texts have no lines to lose and stay.
    """
    cleaned = remove_repeated_lines(set_aside(docs)).where((F.size("removed") == 0) | F.col("text").rlike(r"\S"))
    return restored(cleaned, docs.columns).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates, and one row of each ``doc_id``; empty texts are in no group."""
    kept = near_duplicate_groups(docs).where("kept").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no test item of the benchmark; NULL and empty texts hold none."""
    return restored(add_leaks(set_aside(docs), read_items(spark, folder)).where(F.size("leaks") == 0), docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Training blocks that hold each source in its target share."""
    return mixed_blocks(docs)


STAGES = [
    ("language", keep_known_languages),
    ("repeated lines", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The mix of all cleaned documents of a folder."""
    docs = read_documents(spark, folder)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "_"))
    return docs
