"""Published queries: each takes (spark, data_dir) and returns a DataFrame.

``data_dir`` is a folder holding the input tables as ``<name>.parquet``. The
functions only wire tables into the operators; all logic lives in
``edirecon.operators``, ``edirecon.plans`` and ``edirecon.streaming``.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edirecon import config as C
from edirecon.operators import audit, backlog, landed, order_lines, retire, suggestions
from edirecon.operators import order_responses as orr
from edirecon.operators import registry as reg
from edirecon.operators import status_reports as srp
from edirecon.plans import export, incremental, jobs, merge
from edirecon.plans.warehouse import Warehouse, scratch_root
from edirecon.sources.tables import Tables, table_path
from edirecon.streaming import aggregates
from edirecon.streaming import jobs as streams
from edirecon.streaming import state as stream_state


def _order_files(t: Tables) -> DataFrame:
    return orr.order_response_files(t.response_files, t.folders)


def _order_routes(t: Tables) -> DataFrame:
    return orr.routed(_order_files(t), t.registry)


def _report_files(t: Tables) -> DataFrame:
    return srp.report_files(t.report_files, t.folders)


def _report_routes(t: Tables) -> DataFrame:
    return srp.routed(_report_files(t), t.registry)


# ---- landed files ----------------------------------------------------------

def inbox_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return landed.inbox_listing(t.folder_listing, t.folders)


def pending_files(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return landed.pending_files(t.response_files, t.report_files, t.folders, t.handled_files)


def settings_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return landed.settings_paths(t.response_files, t.report_files, t.folders)


def empty_inbound_files(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return landed.empty_inbound_files(t.response_files, t.report_files)


def redelivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return landed.redelivered_files(t.response_files, t.report_files)


def dedupe_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return landed.dedupe_landed_files(t.response_files, t.report_files)


def decode_message_text(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return landed.decode_message_text(t.response_files, t.report_files)


# ---- registry --------------------------------------------------------------

def registry_by_message(spark: SparkSession, data_dir: str) -> DataFrame:
    return reg.registry_by_message(Tables(spark, data_dir).registry)


def registry_by_document(spark: SparkSession, data_dir: str) -> DataFrame:
    return reg.registry_by_document(Tables(spark, data_dir).registry).drop("doc_date")


def ambiguous_document_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Document keys that name several documents, branch registries included."""
    t = Tables(spark, data_dir)
    return reg.ambiguous_documents(t.registry.unionByName(t.table("branch_messages")))


def merge_branch_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take the branch stores' messages into a new registry; what happened to each of them."""
    t = Tables(spark, data_dir)
    return merge.merge_branch(Warehouse.fresh(spark, "registry"), t.table("branch_messages"), t.registry)


# ---- housekeeping ------------------------------------------------------------

def folder_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files whose place in the folders does not agree with landing and ledger."""
    t = Tables(spark, data_dir)
    return audit.folder_audit(landed.inbox_listing(t.folder_listing, t.folders),
                              landed.candidate_files(t.response_files, t.report_files, t.folders), t.handled_files)


def outbox_dispatch_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report files of committed runs that still have to be sent."""
    t = Tables(spark, data_dir)
    return audit.files_to_send(t.table("outgoing_reports"), t.table("outbox_transfers"), t.handled_files)


def acknowledgement_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order responses whose status reports are missing, unsent, repeated or uncalled for."""
    t = Tables(spark, data_dir)
    return audit.acknowledgements(_order_routes(t), t.table("outgoing_reports"), t.table("outbox_transfers"), t.handled_files)


def suggest_unmatched_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that order responses without a match probably answer, nearest date first."""
    t = Tables(spark, data_dir)
    return suggestions.suggest_documents(_order_routes(t), t.registry)


def order_backlog_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders sent, answered and open on each day, and the oldest open one."""
    t = Tables(spark, data_dir)
    return backlog.backlog_by_day(t.registry, _order_routes(t))


# ---- order responses -------------------------------------------------------

def ordrsp_shred(spark: SparkSession, data_dir: str) -> DataFrame:
    return orr.shred_rows(_order_files(Tables(spark, data_dir)))


def ordrsp_root_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return orr.root_check_rows(_order_files(Tables(spark, data_dir)))


def ordrsp_malformed(spark: SparkSession, data_dir: str) -> DataFrame:
    return orr.malformed_rows(_order_files(Tables(spark, data_dir)))


def ordrsp_origin_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return orr.origin_date_rows(_order_files(Tables(spark, data_dir)))


def ordrsp_match(spark: SparkSession, data_dir: str) -> DataFrame:
    return orr.match_rows(_order_routes(Tables(spark, data_dir)))


def ordrsp_unmatched(spark: SparkSession, data_dir: str) -> DataFrame:
    return orr.unmatched_rows(_order_routes(Tables(spark, data_dir)))


def ordrsp_route(spark: SparkSession, data_dir: str) -> DataFrame:
    return orr.route_rows(_order_routes(Tables(spark, data_dir)))


def ordrsp_store_request_events(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return orr.store_request_events(_order_routes(t), t.store_requests)


def ordrsp_doc_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return orr.doc_status_rows(_order_routes(Tables(spark, data_dir))).drop("file_name")


def ordrsp_status_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return orr.status_report_rows(_order_routes(Tables(spark, data_dir)))


def ordrsp_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return orr.log_rows(_order_routes(Tables(spark, data_dir)))


def ordrsp_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    return orr.error_rows(_order_routes(Tables(spark, data_dir)))


# ---- status reports --------------------------------------------------------

def report_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return srp.item_rows(_report_files(Tables(spark, data_dir)))


def report_first_item(spark: SparkSession, data_dir: str) -> DataFrame:
    return srp.first_item_rows(_report_files(Tables(spark, data_dir)))


def report_guid_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return srp.guid_check_rows(_report_files(Tables(spark, data_dir)))


def report_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return srp.lookup_rows(_report_routes(Tables(spark, data_dir)))


def report_doc_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return srp.doc_status_rows(_report_routes(Tables(spark, data_dir))).drop("file_name")


def report_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return srp.log_rows(_report_routes(Tables(spark, data_dir)))


def report_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    return srp.error_rows(_report_routes(Tables(spark, data_dir)))


# ---- cross-job state and tables --------------------------------------------


def _store_events(t: Tables) -> DataFrame:
    return orr.store_request_events(_order_routes(t), t.store_requests)


def message_log(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return orr.log_rows(_order_routes(t)).unionByName(srp.log_rows(_report_routes(t)))


def ingest_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    rows = orr.error_rows(_order_routes(t)).unionByName(srp.error_rows(_report_routes(t)))
    return rows.select("procedure_name", "path", "modification_time", "file_name", "error_code",
                       "error_number", "error_message")


def files_to_retire(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return retire.files_to_retire(_order_routes(t), _report_routes(t))


def outbound_files_to_retire(spark: SparkSession, data_dir: str) -> DataFrame:
    return srp.acknowledged_outbound(_report_routes(Tables(spark, data_dir)))


def handled_files_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return retire.ledger_rows(_order_routes(t), _report_routes(t), t.handled_files)


# ---- reports -----------------------------------------------------------------


def _materialised(df: DataFrame) -> DataFrame:
    """``df`` written once as a table in the checkpoint folder, for plans that read it in several branches."""
    location = f"{scratch_root(df.sparkSession)}/tables/{uuid.uuid4().hex}"
    df.write.parquet(location)
    return df.sparkSession.read.parquet(location)


def order_line_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of the latest response to each order whose confirmed quantity is not the ordered one."""
    return order_lines.line_changes(_materialised(_order_routes(Tables(spark, data_dir))))


# ---- whole jobs ---------------------------------------------------------------

ORDER_OUTCOME_COLUMNS = ["path", "modification_time", "file_name", "outcome", "message_id", "doc_id",
                         "doc_type", "new_state"]
REPORT_OUTCOME_COLUMNS = ["path", "modification_time", "file_name", "outcome", "message_id", "doc_id",
                          "doc_type", "status_text", "status_time"]


def order_inputs(t: Tables) -> jobs.JobInputs:
    return jobs.JobInputs(raw=t.response_files, folders=t.folders, registry=t.registry,
                          ledger=t.handled_files, store_requests=t.store_requests)


def report_inputs(t: Tables) -> jobs.JobInputs:
    return jobs.JobInputs(raw=t.report_files, folders=t.folders, registry=t.registry, ledger=t.handled_files)


def order_job(spark: SparkSession, warehouse: Warehouse | None = None) -> jobs.OrderResponseJob:
    warehouse = warehouse or Warehouse.fresh(spark, "order-responses")
    return jobs.OrderResponseJob(spark, warehouse)


def report_job(spark: SparkSession, warehouse: Warehouse | None = None) -> jobs.StatusReportJob:
    return jobs.StatusReportJob(spark, warehouse or Warehouse.fresh(spark, "status-reports"))


def import_order_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the order-response job over all pending inbox files; its outcome rows."""
    t = Tables(spark, data_dir)
    return order_job(spark).run(order_inputs(t)).outcomes.select(*ORDER_OUTCOME_COLUMNS)


def import_status_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the status-report job over all pending report files; its outcome rows."""
    t = Tables(spark, data_dir)
    return report_job(spark).run(report_inputs(t)).outcomes.select(*REPORT_OUTCOME_COLUMNS)


def import_order_responses_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the order-response job on the files that no earlier run handled, late and old ones included."""
    t = Tables(spark, data_dir)
    return order_job(spark).run(order_inputs(t), incremental=True).outcomes.select(*ORDER_OUTCOME_COLUMNS)


def import_status_reports_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the status-report job on the files that no earlier run handled, late and old ones included."""
    t = Tables(spark, data_dir)
    return report_job(spark).run(report_inputs(t), incremental=True).outcomes.select(*REPORT_OUTCOME_COLUMNS)


# ---- streams ------------------------------------------------------------------

def _run_streams(spark: SparkSession, t: Tables, warehouse: Warehouse, which: tuple[str, ...],
                 with_ledger: bool = True) -> None:
    """Run the named job streams over the raw tables until they are drained.

    With ``with_ledger`` the given ledger of handled files is respected, as by
    the jobs; without it every landed file is processed, as by the views.
    """
    # one after the other: a run takes the batch id after the last committed one
    if "order_responses" in which:
        inputs = order_inputs(t) if with_ledger else replace(order_inputs(t), ledger=None)
        stream = streams.JobStream(order_job(spark, warehouse), inputs, "order_responses")
        streams.run_to_end(stream.start(streams.raw_stream(spark, table_path(t.base_dir, "response_files")),
                                        warehouse.path("_checkpoints/order_responses")))
    if "status_reports" in which:
        inputs = report_inputs(t) if with_ledger else replace(report_inputs(t), ledger=None)
        stream = streams.JobStream(report_job(spark, warehouse), inputs, "status_reports")
        streams.run_to_end(stream.start(streams.raw_stream(spark, table_path(t.base_dir, "report_files")),
                                        warehouse.path("_checkpoints/status_reports")))


def _streamed(spark: SparkSession, data_dir: str, which: tuple[str, ...],
              with_ledger: bool = True) -> tuple[Tables, Warehouse]:
    t = Tables(spark, data_dir)
    warehouse = Warehouse.fresh(spark, "streams")
    _run_streams(spark, t, warehouse, which, with_ledger)
    return t, warehouse


def order_responses_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order-response job as a drained stream; its outcome rows."""
    _, wh = _streamed(spark, data_dir, ("order_responses",))
    return wh.committed("outcomes").where("job = 'order_responses'").select(*ORDER_OUTCOME_COLUMNS)


def status_reports_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The status-report job as a drained stream; its outcome rows."""
    _, wh = _streamed(spark, data_dir, ("status_reports",))
    return wh.committed("outcomes").where("job = 'status_reports'").select(*REPORT_OUTCOME_COLUMNS)


def doc_status_latest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current document status kept by a streaming aggregation over both raw-file streams."""
    t = Tables(spark, data_dir)
    warehouse = Warehouse.fresh(spark, "doc-status-stream")
    orders = stream_state.order_routes_stream(
        streams.raw_stream(spark, table_path(data_dir, "response_files")), t.folders, t.registry)
    reports = stream_state.report_routes_stream(
        streams.raw_stream(spark, table_path(data_dir, "report_files")), t.folders, t.registry)
    table = warehouse.path("doc_status_changes")
    streams.run_to_end(stream_state.start_changelog(stream_state.doc_status_changes(orders, reports), table,
                                                    warehouse.path("_checkpoints/doc_status")))
    return stream_state.current_rows(spark, table, "doc_id").select(
        "doc_id", "doc_type", "status_text", "status_time", "source")


def store_request_state_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current store-request state kept by a streaming aggregation over the inbox stream."""
    t = Tables(spark, data_dir)
    warehouse = Warehouse.fresh(spark, "store-request-stream")
    orders = stream_state.order_routes_stream(
        streams.raw_stream(spark, table_path(data_dir, "response_files")), t.folders, t.registry)
    table = warehouse.path("store_request_changes")
    streams.run_to_end(stream_state.start_changelog(stream_state.store_request_changes(orders, t.store_requests),
                                                    table, warehouse.path("_checkpoints/store_requests")))
    current = stream_state.current_rows(spark, table, "strqt_id")
    return (t.store_requests.join(current, "strqt_id", "left")
            .select("strqt_id", F.coalesce(F.col("new_state"), F.col("state_id")).cast("int").alias("state"),
                    F.col("events").isNotNull().alias("changed")))


def message_log_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The message-log sink after both streams drained."""
    _, wh = _streamed(spark, data_dir, ("order_responses", "status_reports"), with_ledger=False)
    return wh.committed("message_log").select("path", "modification_time", "source", "file_name", "log_text",
                                              "message_id", "doc_id", "log_xml")


def ingest_errors_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The error sink after both streams drained."""
    _, wh = _streamed(spark, data_dir, ("order_responses", "status_reports"), with_ledger=False)
    return wh.committed("ingest_errors").select("procedure_name", "path", "modification_time", "file_name",
                                                "error_code", "error_number", "error_message")


def hourly_status_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly status counts kept up to date by a stream, read after the stream drained."""
    t = Tables(spark, data_dir)
    warehouse = Warehouse.fresh(spark, "hourly-counts")
    streams.run_to_end(aggregates.start_hourly_counts(streams.raw_stream(spark, table_path(data_dir, "report_files")),
                                                      t.folders, warehouse, warehouse.path("_checkpoints/hourly")))
    return aggregates.current_hourly_counts(warehouse)


# ---- outgoing status reports --------------------------------------------------

def _export(spark: SparkSession, data_dir: str) -> tuple[DataFrame, str]:
    t = Tables(spark, data_dir)
    folder = Warehouse.fresh(spark, "outbox").root
    return export.export_reports(spark, _order_routes(t), folder), folder


def export_status_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one statusReport file per acknowledged response to an outbox; the report rows."""
    rows, _ = _export(spark, data_dir)
    return rows.select("path", "modification_time", "message_id", "doc_id", "source_file", "result",
                       "description", "error_text")


def export_then_import_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exported report files read back by the report shredder, beside what was exported."""
    rows, folder = _export(spark, data_dir)
    return export.round_trip(spark, rows, folder)


def status_report_file_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bytes of every exported status-report file, by the response it answers."""
    rows, folder = _export(spark, data_dir)
    files = export.read_report_files(spark, folder + "/files").select(F.col("file_name").alias("report_file"), "content")
    return rows.select("path", "modification_time", "report_file").join(files, "report_file", "left")


def incremental_runs_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report of daily order-response runs from an empty ledger: handled and failed per day."""
    return incremental.runs_by_day(_order_routes(Tables(spark, data_dir)))
