"""Hourly status counts, kept up to date while report files stream in.

Each micro-batch counts the file versions that no earlier one has counted and appends its counts beside the
keys of these versions, committed together. So a copy of a file is never counted again, however late it
comes, and a report landing days late still counts in its hour. The current counts are sums over the appended
ones; their number grows with hours and descriptions, not with files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from edirecon.config import Folders
from edirecon.operators.analytics import hourly_status_counts
from edirecon.operators.landed import VERSION_KEY, pending, select_report_files
from edirecon.operators.status_reports import first_item_rows, report_files
from edirecon.plans.warehouse import Warehouse, new_run_id

STREAM_ID = "hourly_counts"


def start_hourly_counts(raw: DataFrame, folders: Folders, warehouse: Warehouse, checkpoint: str) -> StreamingQuery:
    """Start to count the report files of a stream of raw file rows."""

    def count(batch: DataFrame, epoch: int) -> None:
        if warehouse.is_committed(STREAM_ID, epoch):
            return
        run_id = new_run_id(f"{STREAM_ID}-e{epoch}")
        keys = batch.select(*VERSION_KEY).distinct()
        # the counted keys are first cut to those of the batch, which Spark can broadcast if they are few
        counted = warehouse.committed("counted_files").join(keys, VERSION_KEY, "left_semi")
        warehouse.append("counted_files", pending(keys, counted), run_id)
        new = warehouse.raw("counted_files").where(F.col("run_id") == run_id).select(*VERSION_KEY)
        files = report_files(batch.join(new, VERSION_KEY, "left_semi"), folders)
        warehouse.append("hourly_counts", hourly_status_counts(first_item_rows(files)), run_id)
        warehouse.commit(run_id, STREAM_ID, 0, STREAM_ID, epoch)

    return (select_report_files(raw, folders).writeStream.option("checkpointLocation", checkpoint)
            .foreachBatch(count).trigger(availableNow=True).start())


def current_hourly_counts(warehouse: Warehouse) -> DataFrame:
    """Report files per hour of their status time and description, over all committed micro-batches."""
    return warehouse.committed("hourly_counts").groupBy("hour", "description").agg(F.sum("reports").alias("reports"))
