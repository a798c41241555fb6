"""Order responses: classify, shred, match to the registry and route by status.

Per file (narrow, no shuffle): decode the bytes by the declared encoding, name
the root element, parse the first message with ``from_xml`` and take the nine
fields, convert the origin order date. Then one row per file version (an
aggregation combined map-side), a left join to the registry keyed by
(normalised order number, order day), and a routing projection that gives each
file either an error code or the action its status demands.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edirecon import config as C
from edirecon.config import Folders, Texts
from edirecon.functions.text import decode_columns, root_element_name
from edirecon.functions.values import parse_order_day, text_key
from edirecon.functions.xml import CORRUPT_COLUMN, first, parse_order_response
from edirecon.operators.landed import (
    COPY_ORDER,
    one_per_version,
    spread,
    select_inbox_files,
    with_copy_order,
)
from edirecon.operators.registry import NO_MATCH_PREFIX, registry_by_document

SHRED_COLUMNS = [
    "msg_id", "sender_gln", "recipient_gln", "document_type",
    "msg_number", "msg_date", "msg_status", "origin_number", "origin_date",
]


def classify_order_files(raw: DataFrame) -> DataFrame:
    """One row per raw row: text, root, well-formedness and shredded fields.

    ``raw`` holds rows of files that are already selected as inbox files.
    Repeated copies are kept; see :func:`order_response_files`.
    """
    decoded = decode_columns(with_copy_order(raw).withColumn("is_empty", F.octet_length("content") == 0))
    parsed = decoded.select(
        "*",
        root_element_name(F.col("text")).alias("root_name"),
        parse_order_response(F.col("text")).alias("doc"),
    )
    header = first(F.col("doc.interchangeHeader"))
    response = first(F.col("doc.orderResponse"))
    origin = first(response["originOrder"])
    malformed = F.col("is_empty") | F.col("text").isNull() | F.col(f"doc.{CORRUPT_COLUMN}").isNotNull()
    return parsed.select(
        "path", "modification_time", "file_name", "length", COPY_ORDER, "text", "root_name",
        malformed.alias("malformed"),
        F.coalesce(F.col("root_name") == C.ORDER_RESPONSE_ROOT, F.lit(False)).alias("is_message"),
        F.col("doc._id").alias("msg_id"),
        first(header["sender"]).alias("sender_gln"),
        first(header["recipient"]).alias("recipient_gln"),
        first(header["documentType"]).alias("document_type"),
        response["_number"].alias("msg_number"),
        response["_date"].alias("msg_date"),
        response["_status"].alias("msg_status"),
        origin["_number"].alias("origin_number"),
        origin["_date"].alias("origin_date"),
    )


def order_response_files(raw: DataFrame, folders: Folders) -> DataFrame:
    """Every inbox order-response file version, classified (see classify_order_files)."""
    return one_per_version(classify_order_files(spread(select_inbox_files(raw, folders))))


def is_shredded(files: DataFrame) -> Column:
    return ~files["malformed"] & files["is_message"]


def shredded(files: DataFrame) -> DataFrame:
    """Well-formed files whose root is the order-response message."""
    return files.where(is_shredded(files))


def with_origin_day(files: DataFrame) -> DataFrame:
    day = parse_order_day(F.col("origin_date"))
    state = (F.when(F.col("origin_date").isNull(), F.lit("absent"))
             .when(F.col("origin_day").isNotNull(), F.lit("ok"))
             .otherwise(F.lit("bad")))
    return files.withColumn("origin_day", day).withColumn("date_state", state)


def matched_files(files: DataFrame, registry: DataFrame) -> DataFrame:
    """Classified files with origin day and the registry document they answer.

    Only shredded files with a valid day take part in the join; for the others
    the join key is a per-file value that matches nothing, which also keeps
    them from piling up in one shuffle partition under a NULL key.
    """
    keyed = with_origin_day(files)
    joinable = is_shredded(keyed) & (F.col("date_state") == "ok")
    keyed = keyed.withColumn(
        "_name_key",
        F.when(joinable, text_key(F.col("origin_number")))
        .otherwise(F.concat(F.lit(NO_MATCH_PREFIX), F.col("path"))),
    ).withColumn("_day_key", F.when(joinable, F.col("origin_day")))
    docs = registry_by_document(registry).select(
        F.col("name_key").alias("_name_key"), F.col("doc_day").alias("_day_key"),
        "message_id", "doc_id", "doc_type", "doc_date")
    return keyed.join(docs, ["_name_key", "_day_key"], "left").drop("_name_key", "_day_key")


def routed(files: DataFrame, registry: DataFrame, texts: Texts = Texts()) -> DataFrame:
    """Every inbox file version with its error code or action and derived values."""
    m = matched_files(files, registry)
    error = (
        F.when(F.col("malformed"), F.lit(C.MALFORMED_XML))
        .when(~F.col("is_message"), F.lit(C.ROOT_MISMATCH))
        .when(F.col("date_state") == "bad", F.lit(C.BAD_DATE))
        .when(F.col("doc_id").isNull(), F.lit(C.DOC_NOT_FOUND))
    )
    status = text_key(F.col("msg_status"))
    action = (
        F.when(F.col("error_code").isNotNull(), F.lit(None).cast("string"))
        .when(status == "accepted", F.lit(C.ACCEPT))
        .when(status == "rejected", F.lit(C.REJECT))
        .when(status == "changed", F.lit(C.CHANGE))
        .otherwise(F.lit(C.NO_ACTION))
    )
    act = F.col("action")
    not_found_message = F.concat(
        F.lit(texts.not_found_prefix), F.col("origin_number"), F.lit(texts.not_found_middle),
        F.col("origin_date"), F.lit(texts.not_found_suffix))
    error_message = (
        F.when(F.col("error_code") == C.DOC_NOT_FOUND, not_found_message)
        .when(F.col("error_code") == C.MALFORMED_XML, F.lit(texts.malformed_message))
        .when(F.col("error_code") == C.ROOT_MISMATCH,
              F.concat(F.lit(texts.root_mismatch_message + ": "), F.coalesce(F.col("root_name"), F.lit(""))))
        .when(F.col("error_code") == C.BAD_DATE, F.lit(texts.bad_date_message))
    )
    ok_doc = F.col("error_code").isNull()
    return (
        m.withColumn("error_code", error)
        .withColumn("action", action)
        .withColumn("new_state", F.when(act == C.ACCEPT, F.lit(C.STATE_ACCEPTED))
                    .when(act == C.REJECT, F.lit(C.STATE_REJECTED)).cast("int"))
        .withColumn("status_text", F.when(act == C.ACCEPT, F.lit(texts.accepted_status))
                    .when(act == C.REJECT, F.lit(texts.rejected_status)))
        .withColumn("report_result", F.when(act.isin(C.ACCEPT, C.REJECT), F.lit(C.RESULT_OK))
                    .when(act == C.CHANGE, F.lit(C.RESULT_FAIL)))
        .withColumn("error_number", F.when(F.col("error_code") == C.DOC_NOT_FOUND,
                                           F.lit(C.DOC_NOT_FOUND_NUMBER)).cast("int"))
        .withColumn("error_message", error_message)
        .withColumn("message_id", F.when(ok_doc, F.col("message_id")))
        .withColumn("doc_id", F.when(ok_doc, F.col("doc_id")))
        .withColumn("doc_type", F.when(ok_doc, F.col("doc_type")))
        .withColumn("outcome", F.coalesce(F.col("error_code"), F.col("action")))
    )


# ---- projections of the routed frame, one per published table -------------

def shred_rows(files: DataFrame) -> DataFrame:
    return shredded(files).select("path", "modification_time", "file_name", *SHRED_COLUMNS)


def root_check_rows(files: DataFrame) -> DataFrame:
    return files.select("path", "modification_time", "file_name", "root_name", "is_message")


def malformed_rows(files: DataFrame) -> DataFrame:
    return files.where(F.col("malformed")).select("path", "modification_time", "file_name", "length")


def origin_date_rows(files: DataFrame) -> DataFrame:
    return with_origin_day(shredded(files)).select(
        "path", "modification_time", F.col("origin_date").alias("origin_date_text"),
        "origin_day", "date_state")


def match_rows(routes: DataFrame) -> DataFrame:
    return routes.where(is_shredded(routes) & (F.col("date_state") == "ok")).select(
        "path", "modification_time", "file_name", "msg_status", "message_id", "doc_id", "doc_type")


def unmatched_rows(routes: DataFrame) -> DataFrame:
    return routes.where(F.col("error_code") == C.DOC_NOT_FOUND).select(
        "path", "modification_time", "file_name", "error_number", "error_message")


def unmatched_keys(routes: DataFrame) -> DataFrame:
    """The registry keys that responses without a document wait for."""
    return routes.where(F.col("error_code") == C.DOC_NOT_FOUND).select(
        "path", "modification_time", text_key(F.col("origin_number")).alias("name_key"), F.col("origin_day").alias("doc_day"))


def route_rows(routes: DataFrame) -> DataFrame:
    return routes.select("path", "modification_time", "file_name", "doc_id", "error_code", "action",
                         "new_state", "status_text", "report_result")


def store_request_events(routes: DataFrame, store_requests: DataFrame) -> DataFrame:
    """State changes of store requests by accepted and rejected responses."""
    events = routes.where(F.col("action").isin(C.ACCEPT, C.REJECT)).select(
        F.col("doc_id").alias("strqt_id"), "new_state", "msg_date", "path", "modification_time")
    return events.join(store_requests.select("strqt_id"), "strqt_id", "left_semi")


def doc_status_rows(routes: DataFrame) -> DataFrame:
    return routes.where(F.col("action").isin(C.ACCEPT, C.REJECT)).select(
        "path", "modification_time", "file_name", "doc_id", "doc_type", "status_text",
        F.col("msg_date").alias("status_time"))


def status_report_rows(routes: DataFrame, texts: Texts = Texts()) -> DataFrame:
    ok = F.col("report_result") == C.RESULT_OK
    return routes.where(F.col("report_result").isNotNull()).select(
        "path", "modification_time", "message_id", "doc_id",
        F.col("file_name").alias("source_file"),
        F.col("report_result").alias("result"),
        F.when(ok, F.lit(texts.delivered)).otherwise(F.lit(texts.processing_error)).alias("description"),
        F.when(~ok, F.lit(texts.change_not_supported)).alias("error_text"),
    )


def log_rows(routes: DataFrame, texts: Texts = Texts()) -> DataFrame:
    return routes.where(F.col("error_code").isNull()).select(
        "path", "modification_time", F.lit(C.ORDER_RESPONSES).alias("source"), "file_name",
        F.lit(texts.response_log).alias("log_text"), "message_id", "doc_id",
        F.col("text").alias("log_xml"))


def error_rows(routes: DataFrame) -> DataFrame:
    return routes.where(F.col("error_code").isNotNull()).select(
        "path", "modification_time", F.lit(C.ORDER_RESPONSES).alias("procedure_name"), "file_name",
        "error_code", "error_number", "error_message")


def outcome_rows(routes: DataFrame) -> DataFrame:
    return routes.select("path", "modification_time", "file_name", "outcome", "message_id", "doc_id",
                         "doc_type", "new_state")
