"""Output tables of the jobs, with run-level commits.

Every table lives in its own folder under one root and is partitioned by
``run_id``. A run appends its rows to a partition of its own and, last of all,
adds one small file to the ``commits`` folder. Readers see only rows of committed
runs. Hence:

* an interrupted run leaves no visible effect (its partitions are never
  committed), and running again writes a complete new run;
* nothing is ever overwritten or deleted, so a replay cannot lose data;
* a stream epoch that was committed is recognised and skipped on replay;
* a committed run can be withdrawn by one more file, after which readers no longer see its rows;
* of two runs that started from the same state only one can commit: both want the same file name,
  and a file system gives a name once. The other run starts again from the new state.

The root should be a shared, durable folder (the cluster's checkpoint folder
or a table location), never a machine-local one.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SINK_SCHEMAS = {
    "store_request_events": "strqt_id string, new_state int, msg_date string, path string, "
                            "modification_time timestamp, batch_id bigint",
    "doc_status_events": "path string, modification_time timestamp, file_name string, source string, "
                         "doc_id string, doc_type string, status_text string, status_time string, batch_id bigint",
    "status_reports": "path string, modification_time timestamp, message_id string, doc_id string, "
                      "source_file string, result string, description string, error_text string, "
                      "report_file string, batch_id bigint",
    "message_log": "path string, modification_time timestamp, source string, file_name string, log_text string, "
                   "message_id string, doc_id string, log_xml string, batch_id bigint",
    "ingest_errors": "procedure_name string, path string, modification_time timestamp, file_name string, "
                     "error_code string, error_number int, error_message string, batch_id bigint",
    "unmatched_responses": "path string, modification_time timestamp, name_key string, doc_day date, batch_id bigint",
    "files_to_retire": "path string, reason string, batch_id bigint",
    "counted_files": "path string, modification_time timestamp",
    "hourly_counts": "hour timestamp, description string, reports bigint",
    "planned_moves": "path string, modification_time timestamp, reason string, source string, target string",
    "archived_files": "path string, modification_time timestamp, reason string, archived_as string",
    "outcomes": "job string, path string, modification_time timestamp, file_name string, outcome string, "
                "message_id string, doc_id string, doc_type string, new_state int, status_text string, "
                "status_time string, batch_id bigint",
    "ledger": "path string, modification_time timestamp, job string, batch_id bigint, handled_at timestamp",
    "registry": "message_id string, doc_id string, doc_type string, doc_name string, doc_date timestamp, message_filename string",
    "branch_states": "message_id string, doc_id string, doc_type string, doc_name string, doc_date timestamp, "
                     "message_filename string, state string",
    "held_messages": "message_id string, doc_id string, doc_type string, doc_name string, doc_date timestamp, "
                     "message_filename string, state string",
    "doc_status_current": "doc_id string, doc_type string, status_text string, status_time string, source string",
    "store_request_current": "strqt_id string, state int, changed boolean",
}

# Commit job names of published snapshots start with this prefix.
SNAPSHOT_JOB = "snapshot:"
# Commits under this name take back the run that they name.
WITHDRAWN = "withdrawn"

COMMIT_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("job", T.StringType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("stream_id", T.StringType()),
    T.StructField("epoch", T.LongType()),
    T.StructField("committed_at", T.TimestampType()),
])


def scratch_root(spark: SparkSession) -> str:
    """Shared folder for job outputs: the session's checkpoint folder.

    On a cluster ``spark.checkpoint.dir`` names a shared folder. In local mode,
    when it is unset, a fresh temporary folder is created and registered.
    """
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a shared folder for job outputs")
    root = tempfile.mkdtemp(prefix="edirecon-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir() or root


def new_run_id(prefix: str = "run") -> str:
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{prefix}-{stamp}-{uuid.uuid4().hex[:12]}"


class Warehouse:
    """The jobs' tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def fresh(cls, spark: SparkSession, name: str = "warehouse") -> "Warehouse":
        """A new, empty warehouse below the session's scratch root."""
        return cls(spark, os.path.join(scratch_root(spark), f"{name}-{uuid.uuid4().hex[:12]}"))

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def exists(self) -> bool:
        """Whether anything was written below the root."""
        return self._exists(self.root)

    def _exists(self, path: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        fs = hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return fs.exists(hpath)

    # ---- writing ----------------------------------------------------------

    def append(self, name: str, df: DataFrame, run_id: str) -> None:
        """Append the rows of one run to table ``name`` (invisible until commit).

        They go straight into the run's own partition folder: writers that share an output folder disturb each other.
        """
        cols = [f.split()[0] for f in SINK_SCHEMAS[name].split(", ")]
        df.select(*cols).write.mode("append").parquet(f"{self.path(name)}/run_id={run_id}")

    def _claim(self, name: str, content: str) -> bool:
        """Create a file with its content in one step; False if another process has the name already."""
        jvm = self.spark.sparkContext._jvm
        target = jvm.org.apache.hadoop.fs.Path(self.path(name))
        fs = target.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        draft = jvm.org.apache.hadoop.fs.Path(target.getParent(), f"_{uuid.uuid4().hex}")
        out = fs.create(draft, False)
        out.write(bytearray(content.encode("utf-8")))
        out.close()
        local = lambda path: jvm.java.io.File(path.toUri().getPath()).toPath()
        try:
            if fs.getScheme() != "file":
                return fs.rename(draft, target)  # refused if the target exists
            jvm.java.nio.file.Files.createLink(local(target), local(draft))
            return True
        except Py4JJavaError as error:
            if "FileAlreadyExists" not in error.java_exception.getClass().getName():
                raise
            return False
        finally:
            fs.delete(draft, False)

    def commit(self, run_id: str, job: str, batch_id: int, stream_id: str | None = None,
               epoch: int | None = None, place: int | None = None) -> bool:
        """Make a run visible. Must be the last write of the run.

        ``place`` is the number of the job's commits that the run has taken into account. If another
        run has taken the next place in the meantime, nothing happens and the result is False.
        """
        row = {"run_id": run_id, "job": job, "batch_id": int(batch_id), "stream_id": stream_id, "epoch": epoch,
               "committed_at": dt.datetime.now(dt.timezone.utc).isoformat()}
        return self._claim(f"commits/{run_id if place is None else f'{job}-{place:09d}'}.json", json.dumps(row))

    def withdraw(self, run_id: str) -> None:
        """Take back a committed run: its rows are no longer read, its files are pending again. Repeating it changes nothing."""
        if self.history().where(F.col("run_id") == run_id).isEmpty():
            raise ValueError(f"run {run_id} was never committed")
        self._claim(f"commits/{WITHDRAWN}-{run_id}.json", json.dumps({"run_id": run_id, "job": WITHDRAWN}))

    def places_taken(self, job: str) -> int:
        """Number of commits of a job that takes places, withdrawn ones included."""
        return self.history().where(F.col("job") == job).count()

    # ---- reading ----------------------------------------------------------

    def commits(self) -> DataFrame:
        """Commits of the runs that count."""
        history = self.history()
        return history.join(history.where(F.col("job") == WITHDRAWN).select("run_id"), "run_id", "left_anti")

    def history(self) -> DataFrame:
        """All commits ever made, those of withdrawn runs and the withdrawals included."""
        if not self._exists(self.path("commits")):
            return self.spark.createDataFrame([], COMMIT_SCHEMA)
        return self.spark.read.schema(COMMIT_SCHEMA).json(self.path("commits"))

    def raw(self, name: str) -> DataFrame:
        """All rows of a table, committed or not, with their run_id."""
        schema = SINK_SCHEMAS[name] + ", run_id string"
        if not self._exists(self.path(name)):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self.path(name))

    def committed(self, name: str) -> DataFrame:
        """Rows of committed runs only."""
        runs = self.commits().select("run_id")
        return self.raw(name).join(runs, "run_id", "left_semi")

    def is_committed(self, stream_id: str, epoch: int) -> bool:
        """Whether a stream's epoch was committed (a one-row check)."""
        hits = self.history().where((F.col("stream_id") == stream_id) & (F.col("epoch") == epoch)).limit(1)
        return hits.count() > 0

    def committed_epochs(self, stream_id: str) -> set[int]:
        """Epochs of a stream that were committed (a small set, one row per micro-batch)."""
        rows = self.history().where(F.col("stream_id") == stream_id).select("epoch").distinct().collect()
        return {r.epoch for r in rows}

    def publish(self, name: str, df: DataFrame) -> str:
        """Write ``df`` as a new snapshot of the current-state table ``name`` and commit it.

        Earlier snapshots stay; readers take the newest committed one.
        """
        run_id = new_run_id(f"snapshot-{name}")
        self.append(name, df, run_id)
        self.commit(run_id, SNAPSHOT_JOB + name, 0)
        return run_id

    def current(self, name: str) -> DataFrame:
        """Rows of the newest committed snapshot of ``name``."""
        newest = (self.commits().where(F.col("job") == SNAPSHOT_JOB + name)
                  .orderBy(F.col("committed_at").desc(), F.col("run_id").desc()).limit(1).select("run_id"))
        return self.raw(name).join(newest, "run_id", "left_semi").drop("run_id")

    def ledger(self, given: DataFrame | None = None) -> DataFrame:
        """Handled file versions: the given ledger plus committed ledger rows."""
        ours = self.committed("ledger").drop("run_id")
        if given is None:
            return ours
        return given.select(*ours.columns).unionByName(ours)

    def next_batch_id(self, given_max: int | None = None) -> int:
        """A batch id of its own for a run, above those of the committed runs and ``given_max``.

        Every run's batch id is in the small commits table, so the (large)
        ledger is not scanned; ``given_max`` is the greatest batch id of a
        ledger kept elsewhere. Runs that start together get different ids.
        """
        runs = self.history().where(~F.col("job").startswith(SNAPSHOT_JOB))
        batch_id = max(runs.agg(F.max("batch_id")).first()[0] or 0, given_max or 0) + 1
        while not self._claim(f"_batch_ids/{batch_id}", ""):
            batch_id += 1
        return batch_id
