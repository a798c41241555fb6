"""Landed files: selection by folder, file versions, pending work and listings.

A *file version* is one ``(path, modification_time)``. The raw tables may hold
exact repeats of a version (a file landed twice); every job works on versions.
Repeats are removed by an aggregation keyed on the version, which Spark
combines map-side before the shuffle, so even a version repeated millions of
times costs one row per task in the exchange.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edirecon.config import (
    KIND_ORDER_RESPONSE,
    KIND_STATUS_REPORT,
    ORDER_RESPONSE_PREFIX,
    Folders,
)
from edirecon.functions.text import decode_columns

VERSION_KEY = ["path", "modification_time"]

# Deterministic choice among rows that share a version key: the copy with the
# greatest hash of its bytes. Exact repeats have equal hashes and equal values.
COPY_ORDER = "_copy_order"


def _directly_in(folder: str) -> Column:
    prefix = folder + "/"
    # The prefix test is redundant with the equality but can be pushed to the scan.
    return F.col("path").startswith(prefix) & (
        F.col("path") == F.concat(F.lit(prefix), F.col("file_name"))
    )


def is_order_response_name(name: Column) -> Column:
    """File name starts with the order-response prefix, in any case."""
    return F.upper(name).startswith(ORDER_RESPONSE_PREFIX)


def select_inbox_files(raw: DataFrame, folders: Folders) -> DataFrame:
    """Raw rows of order-response files directly in the inbox folder."""
    return raw.where(_directly_in(folders.inbox_dir) & is_order_response_name(F.col("file_name")))


def select_report_files(raw: DataFrame, folders: Folders) -> DataFrame:
    """Raw rows of any file directly in the status-report folder."""
    return raw.where(_directly_in(folders.reports_dir))


def spread(raw: DataFrame) -> DataFrame:
    """Spread rows over all cores before per-file work when the input has too few splits.

    Decoding and parsing are per file and CPU-bound. Large inputs arrive in
    many files and are left as they are; an input with fewer files than
    the cluster has cores (a small table of large blobs) is redistributed
    round-robin, which moves each blob once.
    """
    if raw.isStreaming:
        return raw
    cores = raw.sparkSession.sparkContext.defaultParallelism
    return raw.repartition(cores) if len(raw.inputFiles()) < cores else raw


def with_copy_order(raw: DataFrame) -> DataFrame:
    return raw.withColumn(COPY_ORDER, F.xxhash64("content"))


def one_per_version(df: DataFrame, key: list[str] | None = None) -> DataFrame:
    """One row per version key; among differing copies the greatest copy order wins.

    ``df`` must carry the ``COPY_ORDER`` column. Each output column is its own
    aggregate, so columns a query does not use are pruned from the plan.
    """
    key = key or VERSION_KEY
    others = [c for c in df.columns if c not in key and c != COPY_ORDER]
    return df.groupBy(*key).agg(*[F.max_by(c, COPY_ORDER).alias(c) for c in others])


def file_versions(raw: DataFrame) -> DataFrame:
    """Distinct (path, modification_time) with file name, one row each."""
    return one_per_version(with_copy_order(raw).select("path", "modification_time", "file_name", COPY_ORDER))


def candidate_files(response_files: DataFrame, report_files: DataFrame, folders: Folders) -> DataFrame:
    """Work candidates of both jobs: kind, path, file_name, modification_time."""
    inbox = select_inbox_files(response_files, folders).select(
        F.lit(KIND_ORDER_RESPONSE).alias("kind"), "path", "file_name", "modification_time")
    reports = select_report_files(report_files, folders).select(
        F.lit(KIND_STATUS_REPORT).alias("kind"), "path", "file_name", "modification_time")
    return inbox.unionByName(reports).dropDuplicates(["kind", "path", "modification_time", "file_name"])


def handled_keys(ledger: DataFrame) -> DataFrame:
    """Distinct (path, modification_time) of a ledger.

    Repeated ledger rows are removed first (combined map-side), so no key is
    repeated on the build side of the anti-join that follows.
    """
    return ledger.select(*VERSION_KEY).distinct()


def pending(versions: DataFrame, ledger: DataFrame) -> DataFrame:
    """Versions whose (path, modification_time) is not in the ledger."""
    return versions.join(handled_keys(ledger), VERSION_KEY, "left_anti")


def pending_files(response_files: DataFrame, report_files: DataFrame, folders: Folders,
                  ledger: DataFrame) -> DataFrame:
    """Landed files of either job that no run has handled yet."""
    cands = candidate_files(response_files, report_files, folders)
    return pending(cands, ledger).select("kind", "path", "file_name", "modification_time")


def inbox_listing(listing: DataFrame, folders: Folders) -> DataFrame:
    """Work list from a folder listing: files either job would take."""
    kind = (
        F.when((F.col("folder") == folders.inbox_dir) & is_order_response_name(F.col("fname")),
               F.lit(KIND_ORDER_RESPONSE))
        .when(F.col("folder") == folders.reports_dir, F.lit(KIND_STATUS_REPORT))
    )
    return (
        listing.where(F.col("f") == 1)
        .select(kind.alias("kind"), F.col("fname").alias("file_name"),
                F.concat(F.col("folder"), F.lit("/"), F.col("fname")).alias("full_path"))
        .where(F.col("kind").isNotNull())
        .dropDuplicates(["full_path"])
    )


def both_tables(response_files: DataFrame, report_files: DataFrame) -> DataFrame:
    """Raw rows of both tables with a source_table column."""
    return (response_files.withColumn("source_table", F.lit("response_files"))
            .unionByName(report_files.withColumn("source_table", F.lit("report_files"))))


def settings_paths(response_files: DataFrame, report_files: DataFrame, folders: Folders) -> DataFrame:
    """Role (inbox, reports, other), depth and sub-folder of every landed version."""
    versions = both_tables(response_files, report_files).select("path", "modification_time").distinct()
    inbox_prefix, reports_prefix = folders.inbox_dir + "/", folders.reports_dir + "/"
    role = (F.when(F.col("path").startswith(inbox_prefix), F.lit("inbox"))
            .when(F.col("path").startswith(reports_prefix), F.lit("reports"))
            .otherwise(F.lit("other")))
    prefix_len = (F.when(F.col("role") == "inbox", F.lit(len(inbox_prefix)))
                  .when(F.col("role") == "reports", F.lit(len(reports_prefix))))
    rest = F.substring(F.col("path"), prefix_len + 1, F.lit(1 << 30))
    depth = F.size(F.split(rest, "/", -1))
    return (
        versions.withColumn("role", role)
        .withColumn("rest", F.when(F.col("role") != "other", rest))
        .select(
            "path", "modification_time", "role",
            F.when(F.col("rest").isNotNull(), depth).cast("int").alias("depth"),
            F.when(F.col("rest").isNotNull() & (depth > 1),
                   F.regexp_extract(F.col("rest"), r"(?s)^(.*)/[^/]*\z", 1)).alias("sub_folder"),
        )
    )


def empty_inbound_files(response_files: DataFrame, report_files: DataFrame) -> DataFrame:
    """Landed versions with zero bytes, in either table and any folder."""
    return (
        both_tables(response_files, report_files)
        .where(F.octet_length("content") == 0)
        .select("source_table", "path", "modification_time", "file_name")
        .dropDuplicates(["path", "modification_time"])
    )


def redelivered_files(response_files: DataFrame, report_files: DataFrame) -> DataFrame:
    """Paths landed with more than one modification time, and whether bytes changed."""
    versions = (
        both_tables(response_files, report_files)
        .select("path", "modification_time", F.md5("content").alias("digest"))
        .distinct()
    )
    return (
        versions.groupBy("path")
        .agg(F.countDistinct("modification_time").alias("versions"),
             F.min("modification_time").alias("first_time"),
             F.max("modification_time").alias("last_time"),
             (F.countDistinct("digest") > 1).alias("content_changed"))
        .where(F.col("versions") >= 2)
    )


def dedupe_landed_files(response_files: DataFrame, report_files: DataFrame) -> DataFrame:
    """The raw rows without exact repeats, with the number of copies of each.

    The bytes are part of the grouping key, so distinct contents under one
    version stay apart and equality is exact.
    """
    key = ["source_table", "path", "modification_time", "content"]
    return (
        both_tables(response_files, report_files)
        .groupBy(*key)
        .agg(F.max("file_name").alias("file_name"), F.max("length").alias("length"),
             F.count(F.lit(1)).alias("copies"))
        .select("source_table", "path", "modification_time", "file_name", "length", "content", "copies")
    )


def decode_message_text(response_files: DataFrame, report_files: DataFrame) -> DataFrame:
    """Declared encoding and decoded text of every landed version."""
    rows = with_copy_order(both_tables(response_files, report_files))
    decoded = decode_columns(rows).select("path", "modification_time", COPY_ORDER, "encoding", "text")
    return one_per_version(decoded)
