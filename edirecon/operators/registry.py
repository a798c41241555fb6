"""The registry of outbound messages, reduced to one row per lookup key.

Both reductions are aggregations (``max_by`` over an ordering struct), so they
combine map-side: a message id or document key repeated any number of times
leaves one row per task before the shuffle. Struct ordering puts NULL fields
lowest, which is the tie rule of both lookups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edirecon.functions.values import text_key, utc_day

# Join keys built for rows that must not match anything start with this
# character, which no registry key starts with (see registry_by_document).
NO_MATCH_PREFIX = "\u0000"

REGISTRY_COLUMNS = ["message_id", "doc_id", "doc_type", "doc_name", "doc_date", "message_filename"]


def registry_by_message(registry: DataFrame) -> DataFrame:
    """One row per message id: greatest doc_date, then greatest other columns."""
    order = F.struct("doc_date", "doc_id", "doc_type", "doc_name", "message_filename")
    best = F.max_by(F.struct(*REGISTRY_COLUMNS[1:]), order)
    return (
        registry.groupBy("message_id")
        .agg(best.alias("best"), F.count(F.lit(1)).alias("n_rows"))
        .select("message_id", *[F.col(f"best.{c}").alias(c) for c in REGISTRY_COLUMNS[1:]], "n_rows")
    )


def registry_by_document(registry: DataFrame) -> DataFrame:
    """One row per (normalised doc_name, UTC day of doc_date), dated rows only."""
    keyed = registry.where(F.col("doc_date").isNotNull()).select(
        text_key(F.col("doc_name")).alias("name_key"),
        utc_day(F.col("doc_date")).alias("doc_day"),
        "message_id", "doc_id", "doc_type", "doc_date",
    ).where(~F.col("name_key").startswith(NO_MATCH_PREFIX))
    best = F.max_by(F.struct("message_id", "doc_id", "doc_type", "doc_date"),
                    F.struct("doc_date", "message_id"))
    return (
        keyed.groupBy("name_key", "doc_day")
        .agg(best.alias("best"),
             F.countDistinct("message_id").alias("n_messages"),
             F.countDistinct("doc_id").alias("n_docs"))
        .select("name_key", "doc_day", "best.message_id", "best.doc_id", "best.doc_type",
                "best.doc_date", "n_messages", "n_docs")
    )


def ambiguous_documents(registry: DataFrame) -> DataFrame:
    """Keys (normalised doc_name, UTC day) that name at least two documents, with their ids and names."""
    return (registry.where("doc_date is not null and doc_name is not null")
            .groupBy(text_key(F.col("doc_name")).alias("name_key"), utc_day(F.col("doc_date")).alias("doc_day"))
            .agg(F.sort_array(F.collect_set("doc_id")).alias("doc_ids"), F.sort_array(F.collect_set("doc_name")).alias("doc_names"))
            .where(F.size("doc_ids") >= 2))


KNOWN, HELD_ID, HELD_NUMBER, ADDED = "known", "held_id", "held_number", "added"


def merge_states(branch: DataFrame, registry: DataFrame) -> DataFrame:
    """Each distinct message of ``branch`` with what happens to it when the branch joins the registry.

    known: the registry has the same row. held_id: its message id names several documents in both tables
    together. held_number: its number and day do. added: none of these, so no lookup that found a
    document before can find another one through it.
    """
    both = branch.select(*REGISTRY_COLUMNS, F.lit(True).alias("ours")).unionByName(
        registry.select(*REGISTRY_COLUMNS, F.lit(False).alias("ours")))
    rows = both.groupBy(*REGISTRY_COLUMNS).agg(F.bool_or("ours").alias("ours"), F.bool_and("ours").alias("new")).where("ours")
    shared_ids = (both.groupBy("message_id").agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("greatest"))
                  .where("least != greatest").select("message_id", F.lit(True).alias("shared_id")))
    shared_numbers = ambiguous_documents(both).select("name_key", "doc_day", F.lit(True).alias("shared_number"))
    state = (F.when(~F.col("new"), KNOWN).when(F.col("shared_id"), HELD_ID).when(F.col("shared_number"), HELD_NUMBER)
             .otherwise(ADDED))
    keyed = rows.withColumns({"name_key": text_key(F.col("doc_name")), "doc_day": utc_day(F.col("doc_date"))})
    return (keyed.join(shared_ids, "message_id", "left").join(shared_numbers, ["name_key", "doc_day"], "left")
            .select(*REGISTRY_COLUMNS, state.alias("state")))
