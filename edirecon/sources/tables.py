"""Typed readers of the input tables.

Every table is read with an explicit schema, so that a schema change in the
files is an error at read time and not a silent type change downstream, and so
that streaming reads of the same tables get the schema they require.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from edirecon.config import Folders

RAW_FILE_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("modification_time", T.TimestampType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.BinaryType()),
])

REGISTRY_SCHEMA = T.StructType([
    T.StructField("message_id", T.StringType()),
    T.StructField("doc_id", T.StringType()),
    T.StructField("doc_type", T.StringType()),
    T.StructField("doc_name", T.StringType()),
    T.StructField("doc_date", T.TimestampType()),
    T.StructField("message_filename", T.StringType()),
])

STORE_REQUEST_SCHEMA = T.StructType([
    T.StructField("strqt_id", T.StringType()),
    T.StructField("state_id", T.IntegerType()),
])

FOLDER_SETTINGS_SCHEMA = T.StructType([
    T.StructField("inbox_dir", T.StringType()),
    T.StructField("outbox_dir", T.StringType()),
    T.StructField("reports_dir", T.StringType()),
])

FOLDER_LISTING_SCHEMA = T.StructType([
    T.StructField("folder", T.StringType()),
    T.StructField("fname", T.StringType()),
    T.StructField("d", T.IntegerType()),
    T.StructField("f", T.IntegerType()),
])

LEDGER_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modification_time", T.TimestampType()),
    T.StructField("job", T.StringType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("handled_at", T.TimestampType()),
])

OUTGOING_REPORT_SCHEMA = "path string, batch_id bigint, response_path string, response_modification_time timestamp, written_at timestamp"
TRANSFER_SCHEMA = "path string, attempted_at timestamp, result string"

SCHEMAS = {
    "branch_messages": REGISTRY_SCHEMA,
    "outgoing_reports": OUTGOING_REPORT_SCHEMA,
    "outbox_transfers": TRANSFER_SCHEMA,
    "response_files": RAW_FILE_SCHEMA,
    "report_files": RAW_FILE_SCHEMA,
    "outbound_messages": REGISTRY_SCHEMA,
    "store_requests": STORE_REQUEST_SCHEMA,
    "folder_settings": FOLDER_SETTINGS_SCHEMA,
    "folder_listing": FOLDER_LISTING_SCHEMA,
    "handled_files": LEDGER_SCHEMA,
}


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one input table from ``base_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def read_folders(spark: SparkSession, base_dir: str) -> Folders:
    """The configured folders from the one-row settings table.

    The settings are configuration: one row, read once on the driver.
    """
    rows = read_table(spark, base_dir, "folder_settings").take(2)
    if len(rows) != 1:
        raise ValueError(f"folder_settings must hold exactly one row, found {len(rows)}")
    row = rows[0]
    return Folders(inbox_dir=row.inbox_dir, outbox_dir=row.outbox_dir, reports_dir=row.reports_dir)


class Tables:
    """The input tables of one data folder, read lazily with their schemas."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir
        self._folders: Folders | None = None

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base_dir, name)

    @property
    def folders(self) -> Folders:
        if self._folders is None:
            self._folders = read_folders(self.spark, self.base_dir)
        return self._folders

    @property
    def response_files(self) -> DataFrame:
        return self.table("response_files")

    @property
    def report_files(self) -> DataFrame:
        return self.table("report_files")

    @property
    def registry(self) -> DataFrame:
        return self.table("outbound_messages")

    @property
    def store_requests(self) -> DataFrame:
        return self.table("store_requests")

    @property
    def folder_listing(self) -> DataFrame:
        return self.table("folder_listing")

    @property
    def handled_files(self) -> DataFrame:
        return self.table("handled_files")
