"""Current state of documents and store requests, rebuilt from the message log alone.

The log keeps the text of every handled message and the document it was matched to, so
the state can be restored after the event tables and the input files are gone.
Messages are read again but never matched again: a log row belongs to the document it
names, even if the registry has changed since. The latest event of each document or
request wins, so neither the order of log rows nor repeated rows change the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edirecon import config as C
from edirecon.config import Texts
from edirecon.functions.values import text_key
from edirecon.functions.xml import first, parse_order_response, parse_status_report
from edirecon.operators import state
from edirecon.plans.warehouse import Warehouse


def response_events(log: DataFrame, texts: Texts = Texts()) -> DataFrame:
    """Accepted and rejected order responses of the log, with the state and status they set."""
    rows = (log.where((F.col("source") == C.ORDER_RESPONSES) & F.col("doc_id").isNotNull())
            .withColumn("response", first(parse_order_response(F.col("log_xml"))["orderResponse"])))
    accepted = text_key(F.col("response._status")) == "accepted"
    rejected = text_key(F.col("response._status")) == "rejected"
    return rows.where(accepted | rejected).select(
        "path", "modification_time", "file_name", "doc_id", F.col("response._date").alias("status_time"),
        F.when(accepted, texts.accepted_status).otherwise(texts.rejected_status).alias("status_text"),
        F.when(accepted, C.STATE_ACCEPTED).otherwise(C.STATE_REJECTED).alias("new_state"))


def report_events(log: DataFrame) -> DataFrame:
    """Document status set by the first status item of each status report of the log."""
    items = parse_status_report(F.col("log_xml"))["reportItem"]
    rows = log.where((F.col("source") == C.STATUS_REPORTS) & F.col("doc_id").isNotNull()).withColumn("items", items)
    with_status = F.filter("items", lambda item: F.coalesce(F.size(item["statusItem"]), F.lit(0)) > 0)
    rows = rows.withColumn("status", first(first(with_status)["statusItem"]))
    return rows.select("path", "modification_time", "file_name", "doc_id",
                       first(F.col("status.dateTime")).alias("status_time"),
                       first(F.col("status.description")).alias("status_text"))


def rebuild_state(warehouse: Warehouse, log: DataFrame, registry: DataFrame, store_requests: DataFrame) -> DataFrame:
    """Publish both current-state tables from the log; each document's status and the state it set.

    Publishes ``doc_status_current`` and ``store_request_current`` (every store request is kept).
    Returns doc_id, status_text, status_time, source and new_state, which is NULL for a
    document without an accepted or rejected response, or without a store request.
    """
    responses = response_events(log)
    types = registry.groupBy("doc_id").agg(F.max("doc_type").alias("doc_type"))
    events = state.doc_status_events(responses.withColumn("doc_type", F.lit(None).cast("string")),
                                     report_events(log).withColumn("doc_type", F.lit(None).cast("string")))
    latest = state.doc_status_latest(events).drop("doc_type").join(types, "doc_id", "left")
    warehouse.publish("doc_status_current", latest.select("doc_id", "doc_type", "status_text", "status_time", "source"))

    changes = (responses.withColumnsRenamed({"doc_id": "strqt_id", "status_time": "msg_date"})
               .join(store_requests.select("strqt_id"), "strqt_id", "left_semi"))
    warehouse.publish("store_request_current", state.store_request_state(store_requests, changes))

    changed = warehouse.current("store_request_current").where("changed").select(
        F.col("strqt_id").alias("doc_id"), F.col("state").alias("new_state"))
    return (warehouse.current("doc_status_current").join(changed, "doc_id", "left")
            .select("doc_id", "status_text", "status_time", "source", "new_state"))
