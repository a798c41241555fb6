"""Trend of the order backlog: orders sent, answered and still open on each day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from edirecon.functions.values import utc_day

# Stands for the answer day of an order without an answer.
NEVER = dt.date(9999, 12, 31)


def backlog_by_day(registry: DataFrame, order_routes: DataFrame) -> DataFrame:
    """One row per day on which an order was sent or answered: day, sent, answered, open, oldest_open.

    An order is sent on the day of its earliest date and answered on the day its first response without
    error landed, but not before it was sent. Orders without any date are left out.

    Orders are counted per day first. The running figures then need one row per calendar day, so
    their window is small however many orders there are.
    """
    orders = (registry.where("doc_type = 'ORDERS' and doc_id is not null").groupBy("doc_id")
              .agg(utc_day(F.min("doc_date")).alias("sent_on")).where("sent_on is not null"))
    answers = (order_routes.where("error_code is null").groupBy("doc_id")
               .agg(utc_day(F.min("modification_time")).alias("landed_on")))
    # greatest() skips nulls, so an unanswered order must not reach it
    answered_on = F.when(F.col("landed_on").isNotNull(), F.greatest("landed_on", "sent_on")).otherwise(F.lit(NEVER))
    counts = (orders.join(answers, "doc_id", "left").withColumn("answered_on", answered_on)
              .groupBy("sent_on", "answered_on").agg(F.count("*").alias("orders")))
    sides = F.array(F.struct(F.col("sent_on").alias("day"), F.col("orders").alias("sent"), F.lit(0).cast("bigint").alias("answered"),
                             F.col("answered_on").alias("until")),
                    F.struct(F.col("answered_on").alias("day"), F.lit(0).cast("bigint").alias("sent"), F.col("orders").alias("answered"),
                             F.lit(None).cast("date").alias("until")))
    days = (counts.select(F.explode(sides).alias("side")).select("side.*").where(F.col("day") < F.lit(NEVER)).groupBy("day")
            .agg(F.sum("sent").alias("sent"), F.sum("answered").alias("answered"), F.max("until").alias("until")))

    so_far = Window.orderBy("day")
    before = so_far.rowsBetween(Window.unboundedPreceding, -1)
    days = days.withColumn("open", F.sum(F.col("sent") - F.col("answered")).over(so_far)).withColumn("covered", F.max("until").over(before))
    # A day's orders are the oldest open ones from when all earlier orders are answered until its own last answer,
    # so these spells don't overlap, and each day belongs to the one that began last.
    spells = days.where("until > coalesce(covered, date'0001-01-01')").select(
        F.greatest("day", "covered").alias("day"), F.struct(F.col("day").alias("sent_on"), "until").alias("spell"))
    return (days.join(spells, "day", "left").withColumn("spell", F.last("spell", ignorenulls=True).over(so_far))
            .select("day", "sent", "answered", "open", F.when(F.col("spell.until") > F.col("day"), F.col("spell.sent_on")).alias("oldest_open")))
