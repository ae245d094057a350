"""What conversations are about, learned from their words.

A topic model needs one row of words per conversation.  The words are first cut down to a bounded
vocabulary, so that a conversation's row is bounded too, however long the conversation is.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.clustering import LDA
from pyspark.ml.feature import CountVectorizerModel, StopWordsRemover
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TOPICS = 12
VOCABULARY = 5_000
TERMS_SHOWN = 6
# Words in more conversations than this share tell nothing apart.
COMMON = 0.5
WORD = r"(?<![\p{L}\[])\p{L}{3,}(?![\p{L}\]])"


Stage = Callable[[DataFrame, str], DataFrame]


def conversation_words(messages: DataFrame, stage: Stage, vocabulary: int = VOCABULARY) -> DataFrame:
    """``conversation_id`` and its distinct ``words``, of the words that most conversations share.

    Placeholders of redacted values, function words and words of a single conversation are left out.
    """
    skipped = StopWordsRemover.loadDefaultStopWords("english")
    words = stage(messages.select("conversation_id", F.explode(F.array_distinct(
                      F.regexp_extract_all(F.lower("content"), F.lit(WORD), F.lit(0)))).alias("word"))
                  .where(~F.col("word").isin(skipped)).distinct(), "words")
    conversations = words.agg(F.count_distinct("conversation_id")).first()[0]
    known = (words.groupBy("word").count().where((F.col("count") > 1) & (F.col("count") <= max(2, conversations * COMMON)))
             .orderBy(F.col("count").desc(), "word").limit(vocabulary).select("word"))
    return words.join(F.broadcast(known), "word").groupBy("conversation_id").agg(
        F.sort_array(F.collect_set("word")).alias("words"))


def conversation_topics(messages: DataFrame, stage: Stage, topics: int = TOPICS) -> tuple[DataFrame, DataFrame]:
    """The main ``topic`` of each conversation that has usable words, and the ``terms`` of each topic.

    ``stage`` writes a table and returns its read-back; learning passes over it many times.
    """
    spark = messages.sparkSession
    rows = stage(conversation_words(messages, stage), "conversation_words")
    vocabulary = [r["word"] for r in rows.select(F.explode("words").alias("word")).distinct().orderBy("word").collect()]
    if not vocabulary:
        return (spark.createDataFrame([], "conversation_id string, topic int"),
                spark.createDataFrame([], "topic int, terms array<string>"))
    vectors = CountVectorizerModel.from_vocabulary(vocabulary, "words", "features").transform(rows)
    model = LDA(k=topics, maxIter=30, seed=1, subsamplingRate=0.2, topicDistributionCol="shares").fit(vectors)
    shares = vector_to_array("shares")
    of_conversation = model.transform(vectors).select(
        "conversation_id", (F.array_position(shares, F.array_max(shares)) - 1).cast("int").alias("topic"))
    terms = model.describeTopics(TERMS_SHOWN).select("topic", F.transform(
        "termIndices", lambda i: F.get(F.lit(vocabulary), i)).alias("terms"))
    return of_conversation, terms


def topic_report(conversations: DataFrame, logs: DataFrame, of_conversation: DataFrame, terms: DataFrame) -> DataFrame:
    """Conversations, calls and cost per topic; conversations without usable words have topic NULL."""
    calls = logs.where("conversation_id IS NOT NULL").groupBy("conversation_id").agg(
        F.count(F.lit(1)).alias("calls"), F.sum("estimated_cost_usd").alias("cost"))
    return (conversations.select(F.col("id").alias("conversation_id"))
            .join(of_conversation, "conversation_id", "left").join(calls, "conversation_id", "left")
            .groupBy("topic").agg(
                F.count(F.lit(1)).alias("conversations"), F.coalesce(F.sum("calls"), F.lit(0)).alias("calls"),
                F.sum("cost").cast("decimal(20,8)").alias("total_cost_usd"))
            .join(F.broadcast(terms), "topic", "left")
            .select("topic", F.coalesce("terms", F.array().cast("array<string>")).alias("terms"), "conversations", "calls",
                    "total_cost_usd")
            .orderBy(F.col("total_cost_usd").desc_nulls_last(), "topic"))
