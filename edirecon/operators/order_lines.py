"""Order lines that a supplier confirmed in another quantity than was ordered."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edirecon.functions.xml import first, parse_order_lines


def quantity(text: Column) -> Column:
    """Number of up to 15 digits and 3 decimals, blanks around it ignored; NULL for any other text."""
    digits = F.regexp_extract(text, r"^\s*([0-9]{1,15}(?:\.[0-9]{1,3})?)\s*$", 1)
    return F.nullif(digits, F.lit("")).cast("decimal(18,3)")


def latest_responses(routes: DataFrame) -> DataFrame:
    """Per document the version key of its latest response without error, whatever its action."""
    order = F.struct("msg_date", "path", "modification_time")
    return (routes.where("error_code is null").groupBy("doc_id")
            .agg(F.max_by(F.struct("path", "modification_time"), order).alias("latest"))
            .select("latest.path", "latest.modification_time"))


def line_changes(routes: DataFrame) -> DataFrame:
    """Lines of each document's latest response whose two quantities are not the same number.

    A line with a missing or unreadable quantity is listed too. ``routes`` are routed order responses
    with their text, as a written table: it is read twice, first without the texts to find
    the latest responses, so that only their files are parsed for lines.
    """
    latest = routes.join(latest_responses(routes), ["path", "modification_time"], "left_semi")
    response = first(F.col("parsed.orderResponse"))
    lines = (latest.select("doc_id", "action", "path", "modification_time", parse_order_lines(F.col("text")).alias("parsed"))
             .select("doc_id", "action", "path", "modification_time", F.posexplode(first(response["lineItems"])["lineItem"]).alias("at", "line")))
    rows = lines.select(
        "doc_id", (F.col("at") + 1).cast("int").alias("line_no"),
        first(F.col("line.gtin")).alias("gtin"), first(F.col("line.internalBuyerCode")).alias("buyer_code"),
        quantity(first(F.col("line.orderedQuantity"))["_VALUE"]).alias("ordered"),
        quantity(first(F.col("line.confirmedQuantity"))["_VALUE"]).alias("confirmed"),
        "action", "path", "modification_time")
    return rows.where("ordered is null or confirmed is null or ordered != confirmed")
