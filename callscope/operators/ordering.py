"""Positions within a group that stay parallel when one group is huge.

A window over a whole group runs in one task.  Here each group is first cut
into ordered buckets (a coarse, order-preserving key such as the minute of
arrival or a range of sequence numbers):

1. per (group, bucket) totals, a grouped aggregate with map-side combining;
2. each bucket's offset, a running sum over the group's buckets only (one row
   per bucket, so this window stays small);
3. the local rank inside (group, bucket), a window whose
   partitions are single buckets, so a hot group is spread over its buckets;
4. offset plus local value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _offsets(df: DataFrame, keys: list[str], bucket: str, amount: Column) -> DataFrame:
    totals = df.groupBy(*keys, bucket).agg(F.sum(amount).alias("_bucket_total"))
    before = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    return totals.select(*keys, bucket,
                         F.coalesce(F.sum("_bucket_total").over(before), F.lit(0)).alias("_offset"))


def position_within(df: DataFrame, keys: list[str], bucket: Column, order: list[str],
                    name: str = "position") -> DataFrame:
    """Add ``name``: the zero-based position of each row in its ``keys`` group by ``order``.

    ``bucket`` must not decrease along ``order`` within a group.
    """
    b = "_bucket"
    staged = df.withColumn(b, bucket)
    offsets = _offsets(staged, keys, b, F.lit(1))
    local = F.row_number().over(Window.partitionBy(*keys, b).orderBy(*order)) - 1
    return (staged.withColumn("_local", local)
            .join(offsets, keys + [b])
            .withColumn(name, (F.col("_offset") + F.col("_local")).cast("int"))
            .drop(b, "_local", "_offset"))


def running_total(df: DataFrame, keys: list[str], bucket: Column, order: list[str], amount: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``amount`` over a group's rows up to and including each row.

    ``bucket`` must not decrease along ``order`` within a group.
    """
    staged = df.withColumn("_bucket", bucket)
    up_to_here = Window.partitionBy(*keys, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return (staged.withColumn("_local", F.sum(amount).over(up_to_here))
            .join(_offsets(staged, keys, "_bucket", F.col(amount)), keys + ["_bucket"])
            .withColumn(name, F.col("_offset") + F.col("_local"))
            .drop("_bucket", "_local", "_offset"))
