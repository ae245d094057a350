"""Bucketed positions equal their single-window form, hot group included."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from callscope.operators.ordering import position_within


def _rows(n=3000, seed=3):
    rnd = random.Random(seed)
    # One hot group holds most rows; ties in the order key are broken by the second column.
    return [("hot" if rnd.random() < 0.7 else f"g{rnd.randrange(20)}", rnd.randrange(500), i,
             rnd.random() < 0.3) for i in range(n)]


def test_position_within_matches_row_number(spark):
    df = spark.createDataFrame(_rows(), "g string, t int, k int, f boolean").repartition(5)
    got = position_within(df, ["g"], F.floor(F.col("t") / 37), ["t", "k"]).select("k", "position")
    want = df.select("k", (F.row_number().over(Window.partitionBy("g").orderBy("t", "k")) - 1).alias("position"))
    assert sorted(got.collect()) == sorted(want.collect())
