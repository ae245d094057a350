"""Find names of persons and places by the words around them, starting from a list of known names.

A mention is one or two capitalised words with the word before and the sign and word after them.
Words around known names are trusted if enough of what stands between them is known.  What mostly
stands between trusted words is then taken for a name of the same type, and the next round starts
from the longer list.  So "ask Ada Byron, id 7" helps to find every other name between "ask" and
", id", and then those names wherever else they stand.

Everything is counted over distinct pairs of a name and its surroundings, which Spark adds up
before any shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CAPITALISED = r"\p{Lu}[\p{L}\p{M}'’-]*\p{Ll}[\p{L}\p{M}'’-]*|\p{Lu}{3,}"
NAME = rf"(?:(?:{CAPITALISED}) )?(?:{CAPITALISED})(?![\p{{L}}\p{{N}}_'’-]| \p{{Lu}})"
# The word before, the name, and up to two signs with the word after.
MENTION = (r"(?=[\p{L}\p{N}_])(?<![\p{L}\p{N}_])(?:([\p{L}\p{N}_]++)[ ](?=\p{Lu}))?"
           rf"({NAME})([^\p{{L}}\p{{N}}]{{0,2}}\p{{L}}*)")

ROUNDS = 3
# Surroundings are trusted with this many known names in them, making up this share of all.
LEAST_KNOWN = 3
LEAST_SHARE = 0.2
# A name is learned if this share of its mentions has trusted surroundings.
LEAST_TRUSTED = 0.5


def is_plain_name(name: str) -> bool:
    """Whether a name has one or two capitalised words, so that it is found among the words of a text."""
    words = name.split(" ")
    return len(words) <= 2 and all(len(w) > 2 and w[0].isupper() and w.replace("-", "").replace("'", "").isalpha() for w in words)


def name_list(texts: DataFrame, names: Iterable[tuple[str, str]]) -> DataFrame:
    """Pairs of type and name as a table; a name given twice keeps its first type."""
    kinds: dict[str, str] = {}
    for kind, name in names:
        if name:
            kinds.setdefault(name, kind)
    return texts.sparkSession.createDataFrame([(n, k) for n, k in kinds.items()], "name string, kind string")


def count_mentions(texts: DataFrame, column: str = "text") -> DataFrame:
    """How often each capitalised ``name`` stands between which words (``around``)."""
    mention = F.explode(F.regexp_extract_all(column, F.lit(MENTION), F.lit(0))).alias("mention")

    def part(i: int) -> Column:
        return F.regexp_extract("mention", MENTION, i)

    return (texts.select(mention).select(part(2).alias("name"), F.struct(F.lower(part(1)).alias("before"),
                                                                        F.lower(part(3)).alias("after")).alias("around"))
            .groupBy("name", "around").agg(F.count(F.lit(1)).alias("n")))


def learn_names(mentions: DataFrame, known: DataFrame) -> DataFrame:
    """The ``known`` names (``name``, ``kind``) and those learned from ``mentions`` (see ``count_mentions``).

    ``mentions`` is read several times, so pass a written table.  Without known names, or where
    fewer than three of them share their surroundings, nothing is learned.
    """
    names = known
    for _ in range(ROUNDS):
        marked = mentions.join(names, "name", "left")
        in_all = marked.groupBy("around").agg(F.count(F.lit(1)).alias("all_names"))
        trusted = (marked.where("kind IS NOT NULL").groupBy("around", "kind").agg(F.count(F.lit(1)).alias("known_names"))
                   .where(F.col("known_names") >= LEAST_KNOWN).join(in_all, "around")
                   .where(F.col("known_names") >= LEAST_SHARE * F.col("all_names")))
        # Surroundings that fit two types count for the one with more known names.
        kind_of = trusted.groupBy("around").agg(F.max_by("kind", F.struct("known_names", "kind")).alias("kind"))
        found = (mentions.join(kind_of, "around", "left").groupBy("name")
                 .agg(F.sum("n").alias("n"), F.sum(F.when(F.col("kind").isNotNull(), F.col("n"))).alias("trusted"),
                      F.max_by("kind", F.when(F.col("kind").isNotNull(), F.col("n"))).alias("kind"))
                 .where(F.col("trusted") >= LEAST_TRUSTED * F.col("n")).select("name", "kind"))
        names = known.unionByName(found.join(known, "name", "left_anti"))
    return names


def replace_learned_names(texts: DataFrame, column: str, names: DataFrame) -> DataFrame:
    """Replace every name of the table ``names`` in ``column`` by its ``[KIND]``.

    Each text looks up the capitalised words it holds, so the list may be of any length.  NULL
    texts stay NULL; repeated rows repeat.
    """
    text_key = F.xxhash64(F.col(column))
    held = texts.select(text_key.alias("_text"), F.explode(F.regexp_extract_all(column, F.lit(NAME), F.lit(0))).alias("name"))
    wanted = (held.distinct().join(names, "name").groupBy("_text")
              .agg(F.sort_array(F.collect_list(F.struct(F.char_length("name").alias("length"), "name", "kind")), False).alias("_names")))

    def replaced(text: Column, name: Column) -> Column:
        quoted = F.concat(F.lit(r"\Q"), name["name"], F.lit(r"\E"))
        exact = F.concat(F.lit("(?="), quoted, F.lit(r")(?<![\p{L}\p{N}_])"), quoted, F.lit(r"(?![\p{L}\p{N}_])"))
        return F.regexp_replace(text, exact, F.concat(F.lit("["), name["kind"], F.lit("]")))

    return (texts.withColumn("_text", text_key).join(wanted, "_text", "left")
            .withColumn(column, F.when(F.col("_names").isNull(), F.col(column))
                                 .otherwise(F.aggregate("_names", F.col(column), replaced)))
            .drop("_text", "_names"))
