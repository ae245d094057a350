"""Readers and expressions shared by the corpus operators.

Words are runs of characters other than the six ASCII white-space characters; case is
folded for A-Z only.  ``bytes.lower().split()`` on UTF-8 text follows the same two rules,
so Python tasks and SQL expressions agree on every word.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callscope.session import new_work_dir

WORD = r"[^\x20\x09-\x0D]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def fold_of(doc_id: Column, folds: int) -> Column:
    """A stable fold number of a document: crc32 of its id as text, modulo ``folds``."""
    return F.crc32(doc_id.cast("string").cast("binary")) % F.lit(folds)


def fold_case(text: Column) -> Column:
    return F.translate(text, UPPER, LOWER)


def word_list(text: Column) -> Column:
    """The words of a text in order; NULL and empty texts give an empty array."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), F.lit(0))


def word_count(text: Column) -> Column:
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD)).cast("long")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table to the shared folder and read it back.

    Later steps then start from files that survive a lost executor, instead of from a long
    lineage, and read only the columns they need.
    """
    path = f"{new_work_dir(df.sparkSession, name)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sample_labelled(rows: DataFrame, label: str, rows_per_label: int) -> DataFrame:
    """About ``rows_per_label`` whole rows of each label value, chosen by a hash of ``doc_id``.

    Rare labels keep all their rows.  Reading the label counts first keeps the sample size
    independent of the table's size, so a model fitted on it stays bounded.
    """
    counts = rows.groupBy(label).count()
    rate = F.least(F.lit(1.0), F.lit(float(rows_per_label)) / F.col("count"))
    rates = [r.asDict() for r in counts.select(label, rate.alias("rate")).collect()]
    if not rates:
        return rows.limit(0)
    share = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 30)) / F.lit(float(1 << 30))
    keep = F.lit(False)
    for r in rates:
        keep = keep | (F.col(label).eqNullSafe(F.lit(r[label])) & (share < r["rate"]))
    return rows.where(keep)


def blocks(texts: list[bytes], max_bytes: int = 1 << 20) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive texts of about ``max_bytes`` together; a longer text stands alone."""
    start = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > max_bytes:
            yield start, i
            start, size = i, 0
        size += len(text) + 1
    if start < len(texts):
        yield start, len(texts)
