"""The piecewise rank equals a plain window rank, also with one very large group."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from edirecon.operators.ranking import rank_within_groups


def test_rank_equals_window_with_a_hot_group(spark):
    # a third of the rows in group 'hot', ties in the first order column, NULLs in it
    rows = [("hot" if i % 3 == 0 else f"g{i % 17}", None if i % 11 == 0 else i % 5, i) for i in range(3000)]
    df = spark.createDataFrame(rows, "g string, k int, i int")
    order = [F.col("k").asc_nulls_first(), F.col("i").asc()]
    got = rank_within_groups(df, "g", order, partitions=7)
    expected = df.withColumn("seq", F.row_number().over(Window.partitionBy("g").orderBy(*order)))
    assert sorted(got.select("g", "i", "seq").collect()) == sorted(expected.select("g", "i", "seq").collect())
    sizes = {r.g: r.group_size for r in got.select("g", "group_size").distinct().collect()}
    assert sizes["hot"] == 1000
