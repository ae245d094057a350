"""Reject texts whose statistics are outliers among texts of the same language and source.

Every text is described by a few transformed statistics.  For each language and source the
minimum covariance determinant method estimates their centre and covariance from the 75% of texts
that lie closest together, so that junk can't shift the estimates it is judged by.  It starts from
medians and repeats concentration steps: measure all distances, keep the closest texts, estimate
again.  A text goes when its Mahalanobis distance is beyond what a normal distribution would
plausibly give.  Every step is an aggregate over a narrow table, so a source that holds most of
the texts is summed by all tasks.
"""

from __future__ import annotations

from statistics import NormalDist

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callscope.llm.common import read_documents, stored, word_list

SYMBOLS = r"[#*$%&|<>]"
WINDOW = 8
MIN_WORDS = 20
CORE_SHARE = 0.75
STEPS = 4
MIN_GROUP = 100
TAIL = 1e-5

# Smallest spread each statistic is credited with: many texts share a value such as no symbols.
SPREADS = {"length": 0.5, "word_length": 0.5, "symbols": 0.12, "repeats": 0.15, "lines": 0.15}
CELL = ["cell_lang", "cell_source"]


def count_repeats(texts: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``: words inside runs of eight that occur twice or more in ``words``.

    Hashes of all runs are compared first; only texts with equal ones sort them with their places.
    """
    runs = F.when(F.size("words") >= WINDOW, F.transform(
        F.sequence(F.lit(1), F.size("words") - WINDOW + 1), lambda i: F.xxhash64(F.slice("words", i, WINDOW))))
    placed = F.sort_array(F.transform("runs", lambda x, i: F.struct(x.alias("run"), i.alias("at"))))
    repeated = F.filter("placed", lambda x, i: (
        (x["run"] == F.get(F.col("placed"), i + 1)["run"]) | (x["run"] == F.get(F.col("placed"), i - 1)["run"])))
    covered = F.aggregate("places", F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last")), lambda seen, at: F.struct(
        (seen["n"] + F.least(F.lit(WINDOW), at - seen["last"])).alias("n"), at.alias("last")), lambda seen: seen["n"])
    return (texts.withColumn("runs", runs)
            .withColumn("placed", F.when(F.size(F.array_distinct("runs")) < F.size("runs"), placed))
            .withColumn("places", F.sort_array(F.transform(repeated, lambda x: x["at"])))
            .withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long"))
            .drop("runs", "placed", "places"))


def text_statistics(docs: DataFrame) -> DataFrame:
    """Add the counts of each ``text`` and whether it fails the plain rules; NULL has no words."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    counted = count_repeats(docs.withColumns({"words": word_list(text), "lines": lines}))
    return counted.withColumns({
        "n_words": F.size("words").cast("long"),
        "word_chars": F.length(F.translate(text, " \t\n\x0b\x0c\r", "")).cast("long"),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOLS)).cast("long"),
        "n_dup_lines": (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"),
        "n_lines": F.size("lines").cast("long"),
    }).withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > 30 * F.col("n_words"))).drop("words", "lines")


def vectors(counts: DataFrame) -> DataFrame:
    """Add the transformed statistics that are compared."""
    words = F.greatest("n_words", F.lit(1))
    return counts.withColumns({
        "length": F.log1p("n_words"),
        "word_length": F.sqrt(F.least(words, F.lit(400)) / 100.0) * F.col("word_chars") / words,
        "symbols": F.sqrt(F.col("n_symbols") / words),
        "repeats": F.sqrt(F.col("n_repeat_words") / words),
        "lines": F.sqrt(F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)))})


def _with_factor(moments: DataFrame) -> DataFrame:
    """Replace covariances ``c_i_j`` by their Cholesky factor ``l_i_j``."""
    n = len(SPREADS)
    for j in range(n):
        rest = F.col(f"c_{j}_{j}")
        for k in range(j):
            rest = rest - F.col(f"l_{j}_{k}") ** 2
        moments = moments.withColumn(f"l_{j}_{j}", F.sqrt(F.greatest(rest, F.lit(1e-6))))
        below = {}
        for i in range(j + 1, n):
            rest = F.col(f"c_{i}_{j}")
            for k in range(j):
                rest = rest - F.col(f"l_{i}_{k}") * F.col(f"l_{j}_{k}")
            below[f"l_{i}_{j}"] = rest / F.col(f"l_{j}_{j}")
        moments = moments.withColumns(below) if below else moments
    return moments.select(*CELL, *(f"m_{i}" for i in range(n)), *(f"l_{i}_{j}" for i in range(n) for j in range(i + 1)))


def _estimate(rows: DataFrame) -> DataFrame:
    """Mean and factored covariance of each group."""
    names = list(SPREADS)
    means = [F.avg(x).alias(f"m_{i}") for i, x in enumerate(names)]
    spread = [(F.covar_pop(names[i], names[j]) + (SPREADS[names[i]] ** 2 if i == j else 0)).alias(f"c_{i}_{j}")
              for i in range(len(names)) for j in range(i + 1)]
    return _with_factor(rows.groupBy(*CELL).agg(*means, *spread))


def _distances(rows: DataFrame, estimates: DataFrame, how: str = "inner") -> DataFrame:
    """Add ``distance``, the squared Mahalanobis distance from the group's centre."""
    names = list(SPREADS)
    scale = [c for c in estimates.columns if c == "scale"]
    joined = rows.join(estimates, CELL, how)
    for i, name in enumerate(names):
        rest = F.col(name) - F.col(f"m_{i}")
        for k in range(i):
            rest = rest - F.col(f"l_{i}_{k}") * F.col(f"z_{k}")
        joined = joined.withColumn(f"z_{i}", rest / F.col(f"l_{i}_{i}"))
    total = sum((F.col(f"z_{i}") ** 2 for i in range(1, len(names))), F.col("z_0") ** 2)
    return joined.withColumn("distance", total).select(*rows.columns, *scale, "distance")


def _first_estimate(rows: DataFrame) -> DataFrame:
    """Medians as centre, and the distance of the quartiles as spread."""
    quartiles = {x: F.percentile_approx(x, [0.25, 0.5, 0.75], 1000) for x in SPREADS}
    found = rows.groupBy(*CELL).agg(*(q.alias(f"q_{i}") for i, q in enumerate(quartiles.values())))
    columns = {f"m_{i}": F.col(f"q_{i}")[1] for i in range(len(SPREADS))}
    for i, least in enumerate(SPREADS.values()):
        columns |= {f"c_{i}_{j}": F.lit(0.0) for j in range(i)}
        columns[f"c_{i}_{i}"] = ((F.col(f"q_{i}")[2] - F.col(f"q_{i}")[0]) / 1.349) ** 2 + least**2
    return _with_factor(found.withColumns(columns))


def chi_square_quantile(p: float, n: int) -> float:
    """Wilson and Hilferty's approximation."""
    return n * (1 - 2 / (9 * n) + NormalDist().inv_cdf(p) * (2 / (9 * n)) ** 0.5) ** 3


def _judges(counts: DataFrame) -> DataFrame:
    """For each language and source, the group that judges its texts and the groups that learn from them.

    A source with enough usable texts judges itself, the small ones of a language are judged
    together.  If those are too few, the whole language judges them, and then all texts do.
    """
    def group(lang: Column, source: Column) -> Column:
        return F.struct(lang.alias("cell_lang"), source.alias("cell_source"))

    lang, source, every = F.col("cell_lang"), F.col("cell_source"), F.lit("all")
    sizes = stored(counts.groupBy(*CELL).agg(F.sum((~F.col("base_failed")).cast("long")).alias("n")), "sizes")
    small = F.col("n") < MIN_GROUP
    languages = sizes.groupBy("cell_lang").agg(
        F.sum("n").alias("n_lang"), F.sum(F.when(small, F.col("n"))).alias("n_few"))
    language, everything = group(lang, every), group(every, every)
    few = F.coalesce("n_few", F.lit(MIN_GROUP)) < MIN_GROUP
    judged = sizes.join(languages, "cell_lang").withColumn("judge", F.when(~small, group(lang, source)).when(
        ~few, group(lang, F.lit("few"))).when(F.col("n_lang") >= MIN_GROUP, language).otherwise(everything))
    teaches = F.array_compact(F.array(
        "judge", F.when(few & (F.col("n_lang") >= MIN_GROUP), language),
        F.when(F.lit(not judged.where(F.col("judge") == everything).isEmpty()), everything)))
    return judged.select(*CELL, "judge", F.array_distinct(teaches).alias("teaches"))


def quality_verdicts(docs: DataFrame, tail: float = TAIL) -> DataFrame:
    """``doc_id``, the counts, ``base_failed``, ``distance`` and ``kept`` for each row of ``docs``.

    Needs ``doc_id, text, lang, source``; NULL languages and sources form groups of their own.
    Sources with fewer than 100 usable texts in a language are judged together; if they are fewer
    than that even together, by the whole language, or by all texts if it has too few.  Equal rows get equal verdicts, NULL and
    empty texts fail the plain rules, and an empty table gives no rows.
    """
    counts = stored(vectors(text_statistics(docs.select("doc_id", "lang", "source", "text")).drop("text")), "statistics")
    no_null = {"cell_lang": F.concat(F.lit("="), "lang"), "cell_source": F.concat(F.lit("="), "source")}
    counts = counts.withColumns({name: F.coalesce(c, F.lit("")) for name, c in no_null.items()})
    placed = stored(counts.join(_judges(counts), CELL).drop(*CELL), "statistics")
    usable = placed.where("NOT base_failed").select(*SPREADS, F.inline("teaches"))
    placed = placed.select("*", "judge.*").drop("judge", "teaches")

    estimates = stored(_first_estimate(usable), "estimates")
    for _ in range(STEPS):
        measured = _distances(usable, estimates)
        core = measured.groupBy(*CELL).agg(F.percentile_approx("distance", CORE_SHARE, 1000).alias("limit"))
        estimates = stored(_estimate(measured.join(core, CELL).where("distance <= limit")), "estimates")

    # The core is narrower than the whole; the median distance says by how much.
    n = len(SPREADS)
    scale = _distances(usable, estimates).groupBy(*CELL).agg(
        F.percentile_approx("distance", 0.5, 1000).alias("median")).select(*CELL, F.greatest(
            F.col("median") / chi_square_quantile(0.5, n), F.lit(1.0)).alias("scale"))
    measured = _distances(placed, estimates.join(scale, CELL), "left")
    distance = F.col("distance") / F.col("scale")
    return measured.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        distance.alias("distance"),
        (~F.col("base_failed") & F.coalesce(distance <= chi_square_quantile(1 - tail, n), F.lit(True))).alias("kept"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts and verdicts of all documents."""
    return quality_verdicts(read_documents(spark, folder))
