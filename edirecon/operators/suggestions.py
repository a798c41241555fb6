"""Registry documents that unmatched order responses probably answer, for staff to settle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edirecon import config as C
from edirecon.functions.values import utc_day
from edirecon.operators.landed import VERSION_KEY
from edirecon.operators.ranking import rank_within_groups


def plain_number(text: Column) -> Column:
    """A document number without blanks, letter case and leading zeros of its digit runs; NULL if nothing is left."""
    return F.nullif(F.regexp_replace(F.lower(F.replace(text, F.lit(" "), F.lit(""))), "(?<![0-9])0+", ""), F.lit(""))


def day_first_date(text: Column) -> Column:
    """Day of a text 'dd.MM.yyyy', or NULL if it has another form or doesn't exist."""
    return F.when(text.rlike(r"^[0-9]{2}\.[0-9]{2}\.[0-9]{4}\z"), F.try_to_date(text, "dd.MM.yyyy"))


def suggest_documents(order_routes: DataFrame, registry: DataFrame) -> DataFrame:
    """One row per response without a document or valid date, and document of the same plain number.

    Documents of every date and type count. day_gap is the distance in days between the order day the response
    names and the nearest date of the document, and rank orders a response's documents by it, those without a gap last.
    """
    failed = order_routes.where(F.col("error_code").isin(C.BAD_DATE, C.DOC_NOT_FOUND)).select(
        *VERSION_KEY, "error_code", plain_number(F.col("origin_number")).alias("number"),
        F.coalesce("origin_day", day_first_date(F.col("origin_date"))).alias("named_day"))
    # at most one entry per calendar day, however often a document was sent
    documents = (registry.select(plain_number(F.col("doc_name")).alias("number"), "doc_id", utc_day(F.col("doc_date")).alias("day"))
                 .where("number is not null").groupBy("number", "doc_id").agg(F.collect_set("day").alias("days")))
    gap = F.array_min(F.transform("days", lambda day: F.abs(F.datediff(day, F.col("named_day")))))
    found = failed.where("number is not null").join(documents, "number").select(
        *VERSION_KEY, "error_code", "doc_id", gap.alias("day_gap"), F.struct(*VERSION_KEY).alias("file"))
    ranked = rank_within_groups(found, "file", [F.col("day_gap").asc_nulls_last(), F.col("doc_id").asc()], rank="rank")
    return ranked.select(*VERSION_KEY, "error_code", "doc_id", "day_gap", "rank")
