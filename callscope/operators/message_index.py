"""An index of character triples, to search stored messages without reading all of them.

A text can only contain the searched one if it holds each of its triples.  The index has one row per
message and distinct triple of its lower-cased content, in folders by the date of the message and
sorted by triple, so a search reads a few row groups of it.  The messages found there are then
compared with the whole text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callscope.operators.messages import search_messages
from callscope.sources import storage
from callscope.sources.tables import MESSAGE_SCHEMA, schema_of

# A task sorts at most one row per character of its messages.
CHARS_PER_TASK = 2_000_000
INDEX_SCHEMA = "gram string, id string, day date"
# Lets a reader skip the row groups without the triples it looks for.
GRAM_FILTERS = {"parquet.bloom.filter.enabled#gram": "true", "parquet.bloom.filter.adaptive.enabled": "true"}


def grams(text: Column) -> Column:
    """The distinct triples of characters of a text in lower case."""
    # The match itself is empty, so that triples overlap.
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit("(?s)(?=(...))"), F.lit(1)))


def store_searchable_messages(messages: DataFrame, out: str) -> None:
    """Write the messages in folders by date, and the index of what was written.

    Each task sorts and writes the triples of its own messages, so a triple that occurs in most
    messages is no heavier than others.  Messages are dealt to tasks by date and id, in shares of a
    fixed length of text, so that a task's memory does not follow the size of the store.
    """
    day = F.coalesce(F.to_date("created_at"), F.lit("1970-01-01").cast("date"))
    storage.store_messages(messages.withColumn("day", day), f"{out}/messages", ["day"])
    stored = read_searchable_messages(messages.sparkSession, out)
    length = stored.agg(F.sum(F.char_length("content"))).first()[0] or 0
    (stored.select("content", "id", "day").repartitionByRange(length // CHARS_PER_TASK + 1, "day", "id")
     .select(F.explode(grams(F.col("content"))).alias("gram"), "id", "day")
     .sortWithinPartitions("day", "gram")
     .write.mode("overwrite").options(**GRAM_FILTERS).partitionBy("day").parquet(f"{out}/message_grams"))


def read_searchable_messages(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.schema(schema_of(MESSAGE_SCHEMA).add("day", "date")).parquet(f"{out}/messages")


def find_candidates(spark: SparkSession, out: str, wanted: list[str]) -> DataFrame:
    """Date and id of the messages that hold every one of some distinct triples."""
    index = spark.read.schema(INDEX_SCHEMA).parquet(f"{out}/message_grams")
    return (index.where(F.col("gram").isin(wanted)).groupBy("day", "id").agg(F.collect_set("gram").alias("found"))
            .where(F.size("found") == len(wanted)).select("day", "id"))


def search_stored_messages(spark: SparkSession, out: str, text: str) -> DataFrame:
    """Stored messages whose content contains ``text``, ignoring case, as ``search_messages`` finds them.

    Texts of fewer than three characters have no triple, so all messages are read for them.
    """
    messages = read_searchable_messages(spark, out)
    wanted = spark.range(1).select(grams(F.lit(text))).first()[0]
    if wanted:
        candidates = find_candidates(spark, out, wanted)
        # Dates without a candidate are not read; there are at most as many as days in store.
        days = [r.day for r in candidates.select("day").distinct().collect()]
        messages = messages.where(F.col("day").isin(days)).join(candidates, ["day", "id"], "left_semi")
    return search_messages(messages, text)
