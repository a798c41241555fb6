"""Status reports: shred items, take the first one, check its id, look up the document.

Per file (narrow): decode, name the root, parse with ``from_xml``. The first
status item in document order is found with higher-order array functions, so
no explode or window is needed for the per-file effects; ``report_items``
explodes all items for those who need them. Then one row per file version and
a left join to the registry reduced to one row per message id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edirecon import config as C
from edirecon.config import Folders, Texts
from edirecon.functions.text import decode_columns, root_element_name
from edirecon.functions.values import canonical_guid
from edirecon.functions.xml import CORRUPT_COLUMN, first, parse_status_report
from edirecon.operators.landed import (
    COPY_ORDER,
    one_per_version,
    spread,
    select_report_files,
    with_copy_order,
)
from edirecon.operators.registry import NO_MATCH_PREFIX, registry_by_message


def classify_report_files(raw: DataFrame) -> DataFrame:
    """One row per raw row: text, well-formedness, items and the first item."""
    decoded = decode_columns(with_copy_order(raw).withColumn("is_empty", F.octet_length("content") == 0))
    parsed = decoded.select(
        "*",
        root_element_name(F.col("text")).alias("root_name"),
        parse_status_report(F.col("text")).alias("doc"),
    )
    malformed = F.col("is_empty") | F.col("text").isNull() | F.col(f"doc.{CORRUPT_COLUMN}").isNotNull()
    is_report = ~F.col("malformed") & F.coalesce(F.col("root_name") == C.STATUS_REPORT_ROOT, F.lit(False))
    items = F.col("items")
    # First reportItem that has a statusItem: the first status row in document order.
    with_status = F.filter(items, lambda it: F.coalesce(F.size(it["statusItem"]), F.lit(0)) > 0)
    flagged = (parsed.withColumn("malformed", malformed)
               .withColumn("is_report", is_report)
               .withColumn("items", F.when(F.col("is_report"), F.col("doc.reportItem"))))
    with_first = flagged.withColumn("_first_item", first(with_status))
    with_first = with_first.withColumn("_first_status", first(F.col("_first_item.statusItem")))
    return with_first.select(
        "path", "modification_time", "file_name", "length", COPY_ORDER, "text", "root_name",
        "malformed", "is_report", "items",
        first(F.col("_first_item.messageId")).alias("message_id_raw"),
        first(F.col("_first_status.dateTime")).alias("date_time"),
        first(F.col("_first_status.description")).alias("description"),
    )


def report_files(raw: DataFrame, folders: Folders) -> DataFrame:
    """Every report file version in the reports folder, classified."""
    return one_per_version(classify_report_files(spread(select_report_files(raw, folders))))


def with_guid_check(files: DataFrame) -> DataFrame:
    canon = canonical_guid(F.col("message_id_raw"))
    return files.withColumn("canonical_id", canon).withColumn(
        "is_guid", F.when(F.col("message_id_raw").isNotNull(), F.col("canonical_id").isNotNull()))


def routed(files: DataFrame, registry: DataFrame, texts: Texts = Texts()) -> DataFrame:
    """Every report file version with its error code or outcome and document."""
    checked = with_guid_check(files)
    error = (F.when(F.col("malformed"), F.lit(C.MALFORMED_XML))
             .when(F.col("is_guid") == F.lit(False), F.lit(C.BAD_GUID)))
    checked = checked.withColumn("error_code", error)
    joinable = F.col("error_code").isNull() & F.col("canonical_id").isNotNull()
    keyed = checked.withColumn(
        "_message_key",
        F.when(joinable, F.col("canonical_id")).otherwise(F.concat(F.lit(NO_MATCH_PREFIX), F.col("path"))))
    registry_rows = registry_by_message(registry).select(
        # computed after the aggregation, so that this side gets a shuffle of its own and
        # adaptive execution may split a message that very many reports are about
        F.concat(F.col("message_id"), F.lit("")).alias("_message_key"),
        F.col("doc_id").alias("_doc_id"), F.col("doc_type").alias("_doc_type"),
        F.col("doc_date").alias("_doc_date"), F.col("message_filename").alias("_message_filename"))
    m = keyed.join(registry_rows, "_message_key", "left").drop("_message_key")
    ok = F.col("error_code").isNull()
    outcome = (F.when(~ok, F.col("error_code"))
               .when(F.col("doc_id").isNotNull(), F.lit(C.UPDATED))
               .when(F.col("message_id").isNotNull(), F.lit(C.UNKNOWN_MESSAGE))
               .otherwise(F.lit(C.NO_ITEMS)))
    error_message = (F.when(F.col("error_code") == C.MALFORMED_XML, F.lit(texts.malformed_message))
                     .when(F.col("error_code") == C.BAD_GUID, F.lit(texts.bad_guid_message)))
    updated = F.col("outcome") == C.UPDATED
    return (
        m.withColumn("message_id", F.when(ok, F.col("canonical_id")))
        .withColumn("doc_id", F.when(ok, F.col("_doc_id")))
        .withColumn("doc_type", F.when(ok, F.col("_doc_type")))
        .withColumn("doc_date", F.when(ok, F.col("_doc_date")))
        .withColumn("message_filename", F.when(ok, F.col("_message_filename")))
        .drop("_doc_id", "_doc_type", "_doc_date", "_message_filename")
        .withColumn("outcome", outcome)
        .withColumn("status_text", F.when(updated, F.col("description")))
        .withColumn("status_time", F.when(updated, F.col("date_time")))
        .withColumn("error_number", F.lit(None).cast("int"))
        .withColumn("error_message", error_message)
    )


# ---- projections -----------------------------------------------------------

def item_rows(files: DataFrame) -> DataFrame:
    """One row per statusItem of every reportItem of well-formed statusReport files."""
    items = files.where(F.col("is_report")).select(
        "path", "modification_time", "file_name",
        F.posexplode("items").alias("item_index", "item"))
    return items.select(
        "path", "modification_time", "file_name",
        (F.col("item_index") + 1).cast("int").alias("item_pos"),
        first(F.col("item.messageId")).alias("message_id"),
        F.posexplode("item.statusItem").alias("status_index", "status"),
    ).select(
        "path", "modification_time", "file_name", "item_pos",
        (F.col("status_index") + 1).cast("int").alias("status_pos"),
        "message_id",
        first(F.col("status.dateTime")).alias("date_time"),
        first(F.col("status.description")).alias("description"),
    )


def first_item_rows(files: DataFrame) -> DataFrame:
    return files.where(~F.col("malformed")).select(
        "path", "modification_time", "file_name", F.col("message_id_raw").alias("message_id"),
        "date_time", "description")


def guid_check_rows(files: DataFrame) -> DataFrame:
    return with_guid_check(files.where(~F.col("malformed") & F.col("message_id_raw").isNotNull())).select(
        "path", "modification_time", F.col("message_id_raw").alias("raw_id"), "canonical_id", "is_guid")


def lookup_rows(routes: DataFrame) -> DataFrame:
    return routes.where(F.col("error_code").isNull()).select(
        "path", "modification_time", "file_name", "message_id", "doc_id", "doc_type")


def doc_status_rows(routes: DataFrame) -> DataFrame:
    return routes.where(F.col("outcome") == C.UPDATED).select(
        "path", "modification_time", "file_name", "doc_id", "doc_type", "status_text", "status_time")


def log_rows(routes: DataFrame, texts: Texts = Texts()) -> DataFrame:
    return routes.where(F.col("error_code").isNull()).select(
        "path", "modification_time", F.lit(C.STATUS_REPORTS).alias("source"), "file_name",
        F.lit(texts.report_log).alias("log_text"), "message_id", "doc_id",
        F.col("text").alias("log_xml"))


def error_rows(routes: DataFrame) -> DataFrame:
    return routes.where(F.col("error_code").isNotNull()).select(
        "path", "modification_time", F.lit(C.STATUS_REPORTS).alias("procedure_name"), "file_name",
        "error_code", "error_number", "error_message")


def outcome_rows(routes: DataFrame) -> DataFrame:
    return routes.select("path", "modification_time", "file_name", "outcome", "message_id", "doc_id",
                         "doc_type", "status_text", "status_time")


def acknowledged_outbound(routes: DataFrame) -> DataFrame:
    """Outbound files acknowledged by handled reports: message_filename, message_id."""
    return (routes.where((F.col("outcome") == C.UPDATED) & F.col("message_filename").isNotNull())
            .select("message_filename", "message_id").distinct())
