"""Successive incremental runs of a job, computed as one set-based plan.

A file version's outcome depends only on the file and the tables, never on the
run that handles it. So when the job runs once per day over the files landed
up to the end of that day, starting from an empty ledger:

* a file without error is handled by the run of the day it landed, and joins
  the ledger;
* a file with an error stays pending and fails again in that run and in every
  later one.

Hence per day d: handled(d) = files without error landed on d, and failed(d) =
files with an error landed on or before d. One aggregation per day and a
running sum over the calendar of days (one row per day, not per file) give
the report of all runs without running them one by one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from edirecon.functions.values import utc_day


def runs_by_day(routes: DataFrame) -> DataFrame:
    """One row per UTC day from the first to the last landing: handled and failed files."""
    per_file = routes.select(utc_day(F.col("modification_time")).alias("day"),
                             F.col("error_code").isNotNull().alias("failed"))
    per_day = per_file.groupBy("day").agg(
        F.count_if(~F.col("failed")).alias("handled_today"),
        F.count_if(F.col("failed")).alias("failed_today"))
    calendar = per_file.agg(F.sequence(F.min("day"), F.max("day")).alias("days")).select(
        F.explode("days").alias("day"))
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (calendar.join(per_day, "day", "left")
            .select("day",
                    F.coalesce(F.col("handled_today"), F.lit(0)).alias("handled"),
                    F.sum(F.coalesce(F.col("failed_today"), F.lit(0))).over(running).alias("failed")))
