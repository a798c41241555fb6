"""Current document status and store-request state kept by streaming aggregations.

The raw file rows of both folders are read as streams. Each file version is
taken once (``once_per_version``: de-duplication in the state store, kept for a
retention period after the version arrived), parsed
and routed without state, and matched to the registry by stream-static joins.
The status changes then feed a stateful aggregation per key: ``max_by`` over
the latest-wins order keeps, in the checkpointed state store, the current row
of every document (or store request) across micro-batches. ``max_by`` is
order-independent, so arrival order, late files and micro-batch boundaries do
not change the result.

In update mode each micro-batch emits the keys it changed; they are appended
with their epoch to a changelog table, and the current table is, per key, the
row of the greatest epoch. A replayed epoch appends the same rows again, which
leaves the current table unchanged.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from edirecon import config as C
from edirecon.config import Folders
from edirecon.operators import order_responses as orr
from edirecon.operators import status_reports as srp
from edirecon.operators.landed import select_inbox_files, select_report_files
from edirecon.operators.state import EVENT_COLUMNS, latest_store_request_events
from edirecon.streaming.jobs import once_per_version


def order_routes_stream(raw: DataFrame, folders: Folders, registry: DataFrame) -> DataFrame:
    """Routed order responses of a raw-file stream, each file version once."""
    versions = once_per_version(select_inbox_files(raw, folders))
    return orr.routed(orr.classify_order_files(versions), registry)


def report_routes_stream(raw: DataFrame, folders: Folders, registry: DataFrame) -> DataFrame:
    """Routed status reports of a raw-file stream, each file version once."""
    versions = once_per_version(select_report_files(raw, folders))
    return srp.routed(srp.classify_report_files(versions), registry)


def doc_status_changes(order_routes: DataFrame, report_routes: DataFrame) -> DataFrame:
    """Per document the current status, as a streaming aggregation."""
    events = (orr.doc_status_rows(order_routes).withColumn("source", F.lit(C.SOURCE_ORDER_RESPONSE))
              .select(*EVENT_COLUMNS)
              .unionByName(srp.doc_status_rows(report_routes).withColumn("source", F.lit(C.SOURCE_STATUS_REPORT))
                           .select(*EVENT_COLUMNS)))
    source_rank = F.when(F.col("source") == C.SOURCE_STATUS_REPORT, 1).otherwise(0)
    order = F.struct(F.col("status_time"), source_rank, F.col("file_name"), F.col("modification_time"))
    best = F.max_by(F.struct("doc_type", "status_text", "status_time", "source"), order)
    return (events.groupBy("doc_id").agg(best.alias("e"))
            .select("doc_id", "e.doc_type", "e.status_text", "e.status_time", "e.source"))


def store_request_changes(order_routes: DataFrame, store_requests: DataFrame) -> DataFrame:
    """Per store request the state of its latest event, as a streaming aggregation."""
    return latest_store_request_events(orr.store_request_events(order_routes, store_requests))


def start_changelog(changes: DataFrame, table: str, checkpoint: str) -> StreamingQuery:
    """Append the keys each micro-batch changes, with the epoch, to ``table``."""

    def append(batch: DataFrame, epoch: int) -> None:
        batch.withColumn("epoch", F.lit(epoch).cast("long")).write.mode("append").parquet(table)

    return (changes.writeStream.queryName(f"changelog-{uuid.uuid4().hex[:8]}").outputMode("update")
            .option("checkpointLocation", checkpoint).foreachBatch(append)
            .trigger(availableNow=True).start())


def current_rows(spark: SparkSession, table: str, key: str) -> DataFrame:
    """The current table of a changelog: per key the row of the greatest epoch."""
    changes = spark.read.parquet(table)
    values = [c for c in changes.columns if c not in (key, "epoch")]
    latest = F.max_by(F.struct(*values), "epoch")
    return changes.groupBy(key).agg(latest.alias("v")).select(key, *[F.col(f"v.{c}").alias(c) for c in values])
