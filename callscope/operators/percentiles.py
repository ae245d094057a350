"""Exact percentiles of groups of any size.

Spark's own exact percentile keeps every distinct value of a group in one task.  Here equal values
are counted first and counted again per range of values; only the ranges that hold a wanted rank
are then sorted, each by itself.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def micros_range(value: Column) -> Column:
    """The range of a length of time in microseconds: about a second each."""
    return F.shiftright(value, 20)


def percentiles(df: DataFrame, keys: list[str], value: str, fractions: dict[str, float],
                range_of: Callable[[Column], Column] = micros_range) -> DataFrame:
    """``keys`` and, per name in ``fractions``, that percentile of ``value`` with linear interpolation.

    NULL values are left out, and groups without any other value have no row; NULL keys form
    groups like any other.  ``range_of`` must not fall as the value rises.
    """
    counts = (df.where(F.col(value).isNotNull())
              .groupBy(F.struct(*keys).alias("key"), F.col(value).alias("value")).agg(F.count(F.lit(1)).alias("n"))
              .withColumn("range", range_of(F.col("value"))))
    earlier = Window.partitionBy("key").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = counts.groupBy("key", "range").agg(F.sum("n").alias("held")).select(
        "key", "range", "held", F.coalesce(F.sum("held").over(earlier), F.lit(0)).alias("before"),
        F.sum("held").over(Window.partitionBy("key")).alias("total"))
    ranks = {name: F.lit(fraction) * (F.col("total") - 1) for name, fraction in fractions.items()}
    wanted = F.lit(False)
    for rank in ranks.values():
        wanted = wanted | ((F.col("before") <= F.ceil(rank)) & (F.col("before") + F.col("held") > F.floor(rank)))
    smaller = Window.partitionBy("key", "range").orderBy("value").rowsBetween(Window.unboundedPreceding, -1)
    placed = counts.join(ranges.where(wanted), ["key", "range"]).withColumn(
        "first", F.col("before") + F.coalesce(F.sum("n").over(smaller), F.lit(0)))

    def value_at(rank: Column) -> Column:
        return F.max(F.when((F.col("first") <= rank) & (rank < F.col("first") + F.col("n")), F.col("value")))

    found = placed.groupBy("key").agg(F.max("total").alias("total"), *(
        c for name, rank in ranks.items()
        for c in (value_at(F.floor(rank)).alias(f"{name}_low"), value_at(F.ceil(rank)).alias(f"{name}_high"))))
    return found.select(*(F.col("key")[k].alias(k) for k in keys), *(
        (F.col(f"{name}_low") + (F.col(f"{name}_high") - F.col(f"{name}_low")) * (rank - F.floor(rank))).cast("double").alias(name)
        for name, rank in ranks.items()))


def with_percentiles(groups: DataFrame, found: DataFrame, keys: list[str]) -> DataFrame:
    """``groups`` with the columns of ``found`` beside equal keys, NULL where a group has none."""
    renamed = found.withColumnsRenamed({k: f"{k}_found" for k in keys})
    same = F.lit(True)
    for k in keys:
        same = same & groups[k].eqNullSafe(F.col(f"{k}_found"))
    return groups.join(renamed, same, "left").drop(*(f"{k}_found" for k in keys))
