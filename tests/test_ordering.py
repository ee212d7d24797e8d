"""Distributed positions and running totals equal plain window functions, also with one
group holding most rows."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from strider.operators.ordering import index_within, running_total


def table(spark):
    rnd = random.Random(3)
    rows = [(i, 0 if rnd.random() < 0.6 else rnd.randint(1, 40),
             None if rnd.random() < 0.05 else rnd.random(), rnd.randint(0, 3)) for i in range(5000)]
    return spark.createDataFrame(rows, "id long, k long, t double, w long").repartition(6)


def test_positions_within_hot_group(spark):
    df = table(spark)
    order = [F.col("t").asc_nulls_last(), F.col("id").asc()]
    got = index_within(df, ["k"], order, num_partitions=9)
    ref = df.withColumn("ref", F.row_number().over(
        Window.partitionBy("k").orderBy(F.col("t").asc_nulls_last(), "id")) - 1)
    assert got.join(ref, "id").filter("rn != ref").count() == 0
    assert got.count() == df.count()


def test_global_positions_and_weighted_totals(spark):
    df = table(spark)
    order = [F.col("t").asc_nulls_last(), F.col("id").asc()]
    got = index_within(df, [], order, num_partitions=5)
    ref = df.withColumn("ref", F.row_number().over(Window.orderBy(*order)) - 1)
    assert got.join(ref, "id").filter("rn != ref").count() == 0
    tot = running_total(df, ["k"], order, "cum", "w", num_partitions=7)
    ref = df.withColumn("ref", F.coalesce(F.sum("w").over(
        Window.partitionBy("k").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0)))
    assert tot.join(ref, "id").filter("cum != ref").count() == 0
