"""Remove lines that repeat an earlier line of the corpus, exactly or but for one word.

Two lines are near copies when one becomes the other by replacing, adding or leaving out one
word.  Deletion neighbourhoods find them without comparing lines with each other: every line
emits the hashes of itself and of itself without each single word, and near copies share one.

Emitting that for every line would write the corpus many times over.  Near copies also agree in
their first or their second half, so lines first emit hashes of their halves, and only those
that share one with another line go on.  That loses no pair.

A line goes when any earlier line is equal or a near copy, earlier meaning by ``doc_id`` and then
by position.  Every group of equal hashes is reduced to its earliest line, never to pairs.
Equal lines are found at every length; short lines have no near copies, since another word makes
them say something else.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callscope.llm.common import read_documents, stored

NEAR_CHARS = 40
WHOLE = -1
GROUPS = 1 << 20


def _lines(docs: DataFrame) -> DataFrame:
    """All lines that are not blank, with 128 bits of hash as their identity."""
    return docs.select("doc_id", F.posexplode(F.split(F.coalesce("text", F.lit("")), "\n")).alias("line_no", "line")).where(
        F.col("line").rlike(r"\S")).withColumns({
            "line_1": F.xxhash64("line"), "line_2": F.xxhash64(F.lit(1), "line")})


def _half_keys(words: Column) -> Column:
    """Hashes of which two lines share at least one if one word makes the difference.

    Lines of n and n + 1 words must be cut alike, so each line is cut once as a line of its own
    length and once as one of a word more.  The four hashes are those of the first and second half
    for either cut.
    """
    keys = []
    for extra in (0, 1):
        length = F.size(words) + extra
        half = F.floor(length / 2).cast("int")
        keys += [F.xxhash64(F.lit("first"), length, F.slice(words, F.lit(1), half)),
                 F.xxhash64(F.lit("second"), length, F.slice(words, half - extra + 1, length - half))]
    return F.array(*keys)


def _without(words: Column, i: Column) -> Column:
    return F.concat(F.slice(words, F.lit(1), i), F.slice(words, i + 2, F.size(words)))


def _one_word_apart(a: Column, b: Column) -> Column:
    """Whether word lists differ by at most one replaced, added or missing word.

    Both rests after the first difference must agree, with one word skipped on either or both sides.
    """
    same = F.zip_with(a, b, lambda x, y: x.eqNullSafe(y))
    at = F.array_position(same, F.lit(False)).cast("int")
    rest_a, rest_b = F.slice(a, at + 1, F.size(a)), F.slice(b, at + 1, F.size(b))
    return F.when(at == 0, F.size(a) == F.size(b)).otherwise(
        (rest_a == rest_b) | (F.slice(a, at, F.size(a)) == rest_b) | (rest_a == F.slice(b, at, F.size(b))))


def repeated_lines(docs: DataFrame, near_chars: int = NEAR_CHARS) -> DataFrame:
    """``doc_id, removed``: the positions (from 0) of the lines to remove, for documents with any."""
    lines = _lines(docs)
    place = F.struct("doc_id", "line_no")
    identity = ["line_1", "line_2"]
    # The array around the words makes Spark split a line once, not once per hash.
    keys = F.when(F.length("line") >= near_chars, F.get(F.transform(F.array(F.split("line", " ")), _half_keys), 0))
    distinct = stored(lines.withColumn("keys", keys).groupBy(*identity).agg(
        F.min(place).alias("first"), F.count("*").alias("n"), F.first("keys").alias("keys")), "lines")

    halves = distinct.select(*identity, F.posexplode("keys").alias("part", "key"))
    shared = halves.groupBy("key").count().where("count > 1").select("key")
    # With a first half in common, the other word is in the second half, and the other way round.
    # A line that is the shorter of two lacks no word itself.
    candidates = halves.join(shared, "key").groupBy(*identity).agg(
        F.max(F.col("part") == 0).alias("in_second"), F.max(F.col("part") == 1).alias("in_first"))
    candidates = stored(candidates.join(distinct.drop("keys", "n"), identity), "candidates")
    # A line's hash falls into one of 2^20 groups.  The groups with candidates are few enough to send
    # to every task, whatever the size of the corpus, and spare most other lines the shuffle.
    group = F.pmod("line_1", F.lit(GROUPS))
    groups = candidates.select(group.alias("line_group")).distinct()
    near_candidates = lines.withColumn("line_group", group).join(F.broadcast(groups), "line_group", "left_semi")
    # Words are compared by their 64-bit hashes from here on.
    words = F.transform(F.split("line", " "), lambda w: F.xxhash64(w))
    texts = stored(near_candidates.join(candidates, identity).where(place == F.col("first")).select(
        *identity, "first", "in_first", "in_second", words.alias("words")).dropDuplicates(identity), "words")

    # One row per word that may be the other one, left out, and one for the whole line.
    half = F.floor(F.size("words") / 2).cast("int")
    positions = F.filter(F.sequence(F.lit(WHOLE), F.size("words") - 1), lambda i: (i == WHOLE) | F.when(
        i < half, F.col("in_first")).otherwise(F.col("in_second")))
    variants = texts.select(*identity, "first", F.explode(F.transform(positions, lambda i: F.struct(
        i.alias("at"), F.xxhash64(F.when(i == WHOLE, F.col("words")).otherwise(_without(F.col("words"), i))).alias("key")
    ))).alias("v")).select(*identity, "first", "v.*")
    variants = stored(variants, "variants")
    line = F.struct("first", *identity)
    leads = variants.groupBy("key", "at").agg(F.min(line).alias("lead"), F.count("*").alias("n"))
    # Replaced words leave equal rests at the same place; an added word leaves the whole other line.
    whole, partial = leads.where(F.col("at") == WHOLE), leads.where(F.col("at") != WHOLE)
    replaced = partial.where("n > 1").select("key", "at", "lead")
    grown = whole.select("key", "lead").join(partial.select("key", "at").distinct(), "key").select("key", "at", "lead")
    shrunk = partial.groupBy("key").agg(F.min("lead").alias("lead")).join(
        whole.select("key"), "key").select("key", F.lit(WHOLE).alias("at"), "lead")
    earlier = variants.join(replaced.union(grown).union(shrunk), ["key", "at"]).where(
        F.col("lead.first") < F.col("first")).select(
        *identity, F.col("lead.line_1").alias("of_1"), F.col("lead.line_2").alias("of_2")).distinct()
    leading = texts.select(F.col("line_1").alias("of_1"), F.col("line_2").alias("of_2"), F.col("words").alias("of_words"))
    near = earlier.join(texts.select(*identity, "words"), identity).join(leading, ["of_1", "of_2"]).where(
        _one_word_apart(F.col("words"), F.col("of_words"))).select(*identity, F.lit(True).alias("near")).distinct()

    # Lines that occur once and have no earlier near copy need no second look.
    gone = distinct.select(*identity, "first", "n").join(near, identity, "left").where("n > 1 OR near")
    return _lines(docs).drop("line").join(gone, identity).where(
        F.col("near") | (place != F.col("first"))).groupBy("doc_id").agg(
        F.sort_array(F.collect_set("line_no")).alias("removed"))


def remove_repeated_lines(docs: DataFrame, near_chars: int = NEAR_CHARS) -> DataFrame:
    """``docs`` with shortened ``text``, plus ``n_lines`` before and the ``removed`` positions.

    Lines under ``near_chars`` characters go only if they repeat an earlier line exactly.  Blank
    lines always stay.  NULL and empty texts stay as they are.  Rows that repeat a ``doc_id`` count as one document and
    lose the same lines.  Extra columns pass through; columns named like the two new ones are replaced.
    """
    found = repeated_lines(docs.select("doc_id", "text"), near_chars).select(
        F.col("doc_id").alias("_id"), F.col("removed").alias("_removed"))
    lines = F.split("text", "\n")
    docs = docs.withColumn("n_lines", F.coalesce(F.size(lines), F.lit(0)))
    joined = docs.join(found, F.col("doc_id").eqNullSafe(F.col("_id")), "left")
    kept = F.filter(lines, lambda _, i: ~F.array_contains("_removed", i))
    return joined.withColumns({
        "removed": F.coalesce("_removed", F.array().cast("array<int>")),
        "text": F.when(F.col("_removed").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")),
    }).drop("_id", "_removed")


def document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of each document that repeat an earlier one, and how many it has."""
    return remove_repeated_lines(read_documents(spark, folder)).select(
        "doc_id", "n_lines", F.size("removed").alias("n_removed"), "removed")
