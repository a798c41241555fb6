"""Reading corpus tables and keeping intermediate results on shared storage."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edirecon.plans.warehouse import scratch_root


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def keep(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back.

    Cuts the lineage: a lost executor re-reads a file and repeats no earlier work.
    """
    path = f"{scratch_root(df.sparkSession)}/{name}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def without_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose doc_id is not in the one column of ``ids``; columns stay as they are.

    Rows without doc_id stay. The ids are written first, so that Spark knows their size and need
    not shuffle the texts where they are few.
    """
    dropped = keep(ids.toDF("dropped_id").where("dropped_id is not null").distinct(), "dropped-ids")
    return docs.join(dropped, docs["doc_id"] == dropped["dropped_id"], "left_anti")
