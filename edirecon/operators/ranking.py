"""Rank rows within groups without gathering a group in one task.

A window ``row_number() OVER (PARTITION BY g ORDER BY k)`` sends every row of a
group to one task; one document with a tenth of all events would make that
task hold a tenth of the data. Here the rank is built in pieces:

1. the rows are range-partitioned and sorted by (g, k), so a large group spans
   several partitions; the partition id is stored with each row in a table
   written to the checkpoint folder, so every later step sees the same slices;
2. each row is numbered within its (partition, group) slice;
3. each slice gets the number of rows of its group in earlier partitions, from
   a window over slice counts (at most one row per partition and group);
4. rank = number within the slice + offset of the slice.

The result equals the plain window for every total order ``k``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from edirecon.plans.warehouse import scratch_root


def rank_within_groups(df: DataFrame, group: str, order: list[Column], rank: str = "seq",
                       size: str = "group_size", partitions: int | None = None) -> DataFrame:
    """``df`` with the 1-based ``rank`` of each row in its group by ``order`` and the group's ``size``."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    location = f"{scratch_root(spark)}/tables/ranked-{uuid.uuid4().hex}"
    (df.repartitionByRange(n, F.col(group), *order)
     .withColumn("_slice", F.spark_partition_id())
     .write.parquet(location))
    ordered = spark.read.parquet(location)
    local = ordered.withColumn(
        "_in_slice", F.row_number().over(Window.partitionBy("_slice", group).orderBy(*order)))
    earlier = Window.partitionBy(group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = (ordered.groupBy("_slice", group).agg(F.count(F.lit(1)).alias("_n"))
              .select("_slice", group,
                      F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"),
                      F.sum("_n").over(Window.partitionBy(group)).alias(size)))
    return (local.join(slices, ["_slice", group])
            .withColumn(rank, (F.col("_in_slice") + F.col("_offset")).cast("int"))
            .drop("_slice", "_in_slice", "_offset"))
