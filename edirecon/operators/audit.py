"""Housekeeping reports: folders against ledger, files to send, reports owed, orders nobody answered."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edirecon import config as C
from edirecon.functions.values import parse_status_time
from edirecon.operators.landed import VERSION_KEY, handled_keys


def folder_audit(listing: DataFrame, candidates: DataFrame, ledger: DataFrame) -> DataFrame:
    """One row per path that is listed, or landed and not handled: path, kind, state, modification_time.

    Of each landed path the newest version counts. State is not_landed, waiting (for a
    run), not_removed (handled, still in the folder) or gone (before a run handled it).
    """
    newest = candidates.groupBy("path").agg(F.max("modification_time").alias("modification_time"),
                                            F.max("kind").alias("landed_kind"))
    handled = handled_keys(ledger).withColumn("handled", F.lit(True))
    landed = newest.join(handled, VERSION_KEY, "left")
    listed = listing.select(F.col("full_path").alias("path"), F.col("kind").alias("listed_kind"))
    state = (F.when(F.col("modification_time").isNull(), "not_landed")
             .when(F.col("listed_kind").isNull(), F.when(F.col("handled").isNull(), "gone"))
             .when(F.col("handled").isNull(), "waiting").otherwise("not_removed"))
    return (listed.join(landed, "path", "full")
            .select("path", F.coalesce("listed_kind", "landed_kind").alias("kind"), state.alias("state"), "modification_time")
            .where("state is not null"))


def _committed_batches(ledger: DataFrame) -> DataFrame:
    return ledger.where(F.col("job") == C.ORDER_RESPONSES).select("batch_id").distinct()


def _sent_files(transfers: DataFrame) -> DataFrame:
    return transfers.where("result = 'sent'").select("path").distinct()


def files_to_send(reports: DataFrame, transfers: DataFrame, ledger: DataFrame) -> DataFrame:
    """Outgoing files of committed order-response runs without a successful transfer."""
    committed, sent = _committed_batches(ledger), _sent_files(transfers)
    return (reports.join(committed, "batch_id", "left_semi").join(sent, "path", "left_anti")
            .select("path", "batch_id", "response_path", "response_modification_time"))


def acknowledgements(order_routes: DataFrame, reports: DataFrame, transfers: DataFrame, ledger: DataFrame) -> DataFrame:
    """Order responses that did not get exactly one status report when due, or got one when not.

    A report is due once a run has handled a response that calls for one. State is uncalled (sent, though not
    due), repeated (several sent), unsent (written by a committed run, none sent) or missing. ``written`` and
    ``sent`` count the response's report files. Responses in order give no row.
    """
    files = (reports.select("path", "batch_id", "response_path", "response_modification_time").distinct()
             .join(_sent_files(transfers).withColumn("was_sent", F.lit(True)), "path", "left")
             .join(_committed_batches(ledger).withColumn("was_committed", F.lit(True)), "batch_id", "left"))
    counts = files.groupBy(F.col("response_path").alias("path"), F.col("response_modification_time").alias("modification_time")).agg(
        F.count("*").alias("written"), F.count("was_sent").alias("sent"), F.count("was_committed").alias("committed"))
    handled = handled_keys(ledger.where(F.col("job") == C.ORDER_RESPONSES)).withColumn("handled", F.lit(True))
    written, sent, committed = (F.coalesce(name, F.lit(0)) for name in ("written", "sent", "committed"))
    due = F.col("report_result").isNotNull() & F.col("handled").isNotNull()
    state = (F.when(~due, F.when(sent > 0, "uncalled")).when(sent > 1, "repeated")
             .when(sent == 0, F.when(committed > 0, "unsent").otherwise("missing")))
    return (order_routes.select(*VERSION_KEY, "report_result").join(handled, VERSION_KEY, "left").join(counts, VERSION_KEY, "left")
            .select(*VERSION_KEY, state.alias("state"), written.alias("written"), sent.alias("sent")).where("state is not null"))


def stalled_orders(registry: DataFrame, order_routes: DataFrame, latest: DataFrame, before: dt.datetime) -> DataFrame:
    """Orders neither accepted nor rejected whose latest status (or else their own date) is before ``before``."""
    orders = (registry.where("doc_type = 'ORDERS' and doc_id is not null").groupBy("doc_id")
              .agg(F.max_by("doc_name", F.struct("doc_date", "message_id", "doc_name")).alias("doc_name"),
                   F.max("doc_date").alias("ordered_at")))
    answered = order_routes.where(F.col("action").isin(C.ACCEPT, C.REJECT)).select("doc_id").distinct()
    status = latest.select("doc_id", F.col("status_text").alias("last_status"),
                           parse_status_time(F.col("status_time")).alias("status_at"))
    return (orders.join(answered, "doc_id", "left_anti").join(status, "doc_id", "left")
            .select("doc_id", "doc_name", "last_status", F.coalesce("status_at", "ordered_at").alias("last_time"))
            .where(F.col("last_time") < F.lit(before)))
