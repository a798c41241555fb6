"""Landing from, and clearing of, real folders; stops between any two steps."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from edirecon.config import Folders
from edirecon.plans import export
from edirecon.sources import files

FOLDERS = Folders("/in", "/out", "/reports")
DAY = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def put(root: str, path: str, content: bytes, time: dt.datetime = DAY) -> None:
    """A file whose content is made up for the test."""
    os.makedirs(os.path.dirname(root + path), exist_ok=True)
    with open(root + path, "wb") as out:
        out.write(content)
    os.utime(root + path, (time.timestamp(), time.timestamp()))


def tree(folder: str) -> dict[str, bytes]:
    found = {}
    for base, _, names in os.walk(folder):
        for name in names:
            if not name.startswith("."):
                with open(os.path.join(base, name), "rb") as source:
                    found[os.path.relpath(os.path.join(base, name), folder)] = source.read()
    return found


MOVED = {"/in/ORDRSP_1.xml", "/in/ordrsp_2.xml", "/reports/s1.xml", "/out/ORDERS_1.xml"}


def test_exported_reports_are_read_back_without_a_list_on_the_driver(spark, scratch_dir):
    columns = "path string, modification_time timestamp, message_id string, doc_id string, source_file string, result string, description string, error_text string"
    rows = export.with_report_file(spark.createDataFrame([(f"/in/{i}", DAY, f"m{i}", "d", "f", "ok", "é & <", None) for i in range(50)], columns))
    export.write_report_files(rows, scratch_dir + "/out")
    written = tree(scratch_dir + "/out")
    read = export.read_report_files(spark, scratch_dir + "/out")
    assert read.inputFiles() == []
    assert {row.file_name: bytes(row.content) for row in read.collect()} == {os.path.basename(path): content for path, content in written.items()}
    assert len(written) == 50 and len(os.listdir(scratch_dir + "/out")) == 50


def test_files_of_one_folder_are_looked_up_by_many_tasks(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "inbox")
    os.makedirs(os.path.join(folder, "sub"))
    for n in range(50):
        with open(os.path.join(folder, f"f{n}.xml"), "wb") as out:
            out.write(b"x" * n)
    listed = files.list_files(spark, [folder, os.path.join(scratch_dir, "absent")])
    assert {(row.path, row.length) for row in listed.collect()} == {(f"{folder}/f{n}.xml", n) for n in range(50)}
    assert listed.select(F.spark_partition_id()).distinct().count() > 2


def test_contents_of_listed_files_are_not_sent_to_every_executor(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "joined")
    os.makedirs(folder)
    for name in "abc":
        with open(os.path.join(folder, name), "w") as file:
            file.write(name)
    wanted = spark.createDataFrame([(os.path.join(folder, name),) for name in "abcd"], "path string")
    joined = wanted.join(files.read_files(files.list_files(spark, [folder]), ""), "path", "left")
    assert sorted(bytes(row.content or b"") for row in joined.collect()) == [b"", b"a", b"b", b"c"]
    assert "BroadcastHashJoin" not in joined._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
