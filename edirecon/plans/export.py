"""Outgoing status reports: one XML file per acknowledged order response.

Each file has root ``statusReport`` and one ``reportItem``, so that our own
report job (and the partner's) reads it like any inbound status report:

    statusReport / reportItem / messageId, documentId, sourceFile, result,
                                statusItem / dateTime, description, errorText

The XML text of each report is rendered by Spark (``to_xml``); the files are
then written by the tasks themselves, one per report, flat in the outbox
folder. Spark's own writers produce one file per task or per partition value,
and a partition value per report costs a directory and a writer set-up each.
"""

from __future__ import annotations

import re
import uuid

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edirecon.config import Texts
from edirecon.functions.values import utc_text
from edirecon.operators.order_responses import status_report_rows
from edirecon.operators.status_reports import classify_report_files, first_item_rows
from edirecon.sources.files import SCHEME_RE, list_files, open_location, qualified, read_files


def with_report_file(rows: DataFrame) -> DataFrame:
    """Add ``report_file``: a stable file name per response version."""
    version = F.concat_ws("|", F.col("path"), F.unix_micros("modification_time").cast("string"))
    name = F.concat(F.lit("status_"), F.coalesce(F.col("message_id"), F.lit("unknown")), F.lit("_"),
                    F.substring(F.sha2(version, 256), 1, 16), F.lit(".xml"))
    return rows.withColumn("report_file", name)


def report_documents(rows: DataFrame) -> DataFrame:
    """One struct row per report, shaped as the reportItem element."""
    status = F.struct(utc_text(F.col("modification_time")).alias("dateTime"),
                      F.col("description").alias("description"),
                      F.col("error_text").alias("errorText"))
    return rows.select(
        "report_file",
        F.col("message_id").alias("messageId"),
        F.col("doc_id").alias("documentId"),
        F.col("source_file").alias("sourceFile"),
        F.col("result").alias("result"),
        status.alias("statusItem"),
    )


# Opening a file dominates the cost of a report, so the rows are spread over all cores,
# in a few tasks each to even out slow writes.
TASKS_PER_CORE = 4

XML_DECLARATION = '<?xml version="1.0" encoding="UTF-8"?>\n'

WRITE_RESULT_SCHEMA = "report_file string, bytes long"


def render_documents(rows: DataFrame) -> DataFrame:
    """report_file and the full XML text of each report, rendered by Spark."""
    docs = report_documents(rows)
    item = F.to_xml(F.struct(*[c for c in docs.columns if c != "report_file"]), {"rowTag": "reportItem"})
    text = F.concat(F.lit(XML_DECLARATION + "<statusReport>\n"), item, F.lit("\n</statusReport>\n"))
    return docs.select("report_file", text.alias("xml"))


def _file_writer(folder: str):
    """Per task: write each row's XML text as ``folder/<report_file>``.

    A file is written in a hidden folder of the task and then moved into place,
    so a reader never sees a partial file and a retried task rewrites the same
    file with the same bytes. New files in a folder of their own don't wait for those of other tasks.
    """
    def write(batches):
        fs, base = open_location(folder)
        drafts = f"{base}/.{uuid.uuid4().hex}"
        fs.create_dir(drafts, recursive=True)
        for pdf in batches:
            sizes = []
            for name, text in zip(pdf["report_file"], pdf["xml"]):
                data = text.encode("utf-8")
                with fs.open_output_stream(f"{drafts}/{name}") as out:
                    out.write(data)
                fs.move(f"{drafts}/{name}", f"{base}/{name}")
                sizes.append(len(data))
            yield pd.DataFrame({"report_file": pdf["report_file"], "bytes": sizes})
        fs.delete_dir(drafts)
    return write


def write_report_files(rows: DataFrame, folder: str) -> None:
    """Write one statusReport XML file per row into ``folder``, under the name in ``report_file``."""
    tasks = rows.sparkSession.sparkContext.defaultParallelism * TASKS_PER_CORE
    docs = render_documents(rows).repartition(tasks, "report_file")
    docs.mapInPandas(_file_writer(qualified(rows.sparkSession, folder)), WRITE_RESULT_SCHEMA).write.format("noop").mode("overwrite").save()


def read_report_files(spark, folder: str) -> DataFrame:
    """Read files written by :func:`write_report_files` as raw report rows.

    Columns as the raw tables: file_name (the report name), path,
    modification_time, length, content. The files are listed and read by tasks, many
    in each, so the driver keeps no list of them.
    """
    place = re.match(SCHEME_RE, qualified(spark, folder))[0] + "/"
    files = list_files(spark, [folder]).where(F.col("path").endswith(".xml"))
    tasks = spark.sparkContext.defaultParallelism * TASKS_PER_CORE
    name = F.substring_index("path", "/", -1)
    return read_files(files.repartition(tasks, "path"), place).select(
        name.alias("file_name"), "path", "modification_time", "length", "content")


def export_reports(spark, order_routes: DataFrame, folder: str, texts: Texts = Texts()) -> DataFrame:
    """Write the status reports the order responses demand; return their rows.

    The rows (those of ``status_report_rows`` plus ``report_file``, the name of
    the file written below ``folder``) are staged first, so the routing is
    computed once for both the rows and the files.
    """
    rows = with_report_file(status_report_rows(order_routes, texts))
    staged = folder + "/_rows"
    rows.write.parquet(staged)
    rows = spark.read.parquet(staged)
    write_report_files(rows, folder + "/files")
    return rows


def round_trip(spark, exported: DataFrame, folder: str) -> DataFrame:
    """Read the written report files back with the report shredder and pair them with their rows."""
    read = first_item_rows(classify_report_files(read_report_files(spark, folder + "/files"))).select(
        F.col("file_name").alias("report_file"),
        F.col("message_id").alias("read_message_id"),
        F.col("description").alias("read_description"))
    return exported.join(read, "report_file", "left").select(
        "path", "modification_time", "source_file", "message_id", "read_message_id", "read_description")
