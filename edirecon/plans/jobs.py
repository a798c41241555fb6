"""The two import jobs as batch runs with all their effects.

A run:

1. reads the raw file rows and keeps the job's files that are pending, i.e.
   whose (path, modification_time) is not in the ledger (the given ledger plus
   the committed ledger rows of earlier runs);
2. classifies, shreds, matches and routes them, and stages the routed rows as
   a table of the run (this cuts the lineage: every effect below is read from
   the staged table, so a lost executor never re-parses files);
3. appends every effect to its table under the run's id;
4. appends the ledger rows of files handled without error;
5. commits the run;
6. writes the outgoing report files of committed runs to the outbox.

Effects of a run become visible only at step 5, so a run interrupted at any
point can simply be started again. If another run of the job has committed since step 1, step 5
is refused and the run starts again with what is still pending, so runs that overlap
never handle a file twice. Files with an error stay pending and are
tried again by the next run, which records one more error row for them.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edirecon import config as C
from edirecon.config import Folders, JobOptions
from edirecon.operators import order_responses as orr
from edirecon.operators import status_reports as srp
from edirecon.operators.landed import VERSION_KEY, pending, select_inbox_files, select_report_files
from edirecon.operators.registry import registry_by_document
from edirecon.operators.retire import ACKNOWLEDGED_OUTBOUND, HANDLED_INPUT
from edirecon.plans import export
from edirecon.plans.warehouse import Warehouse, new_run_id


# Commits under this name mark runs whose report files are in the outbox.
DELIVERED = "delivered"


@dataclass
class JobInputs:
    """Input tables of one run. ``raw`` holds the landed file rows of the job."""

    raw: DataFrame
    folders: Folders
    registry: DataFrame
    ledger: DataFrame | None = None
    store_requests: DataFrame | None = None


@dataclass
class RunPlan:
    """A planned run: its id, batch id and staged routed rows."""

    job: str
    run_id: str
    batch_id: int
    routes: DataFrame
    stream_id: str | None = None
    epoch: int | None = None
    place: int = 0
    written: list[str] = field(default_factory=list)


@dataclass
class RunResult:
    run_id: str
    batch_id: int
    outcomes: DataFrame


class ImportJob:
    """Common run logic of both jobs; subclasses say how files are routed and what effects follow."""

    job: str = ""

    def __init__(self, spark: SparkSession, warehouse: Warehouse, options: JobOptions = JobOptions(),
                 outbox_root: str | None = None):
        self.spark = spark
        self.warehouse = warehouse
        self.options = options
        self.outbox_root = warehouse.path("outbox_root") if outbox_root is None else outbox_root
        self._given_max: tuple[DataFrame, int | None] | None = None

    def given_ledger_max(self, inputs: JobInputs) -> int | None:
        """Greatest batch id of the given ledger, read once per ledger."""
        if inputs.ledger is None:
            return None
        if self._given_max is None or self._given_max[0] is not inputs.ledger:
            self._given_max = inputs.ledger, inputs.ledger.agg(F.max("batch_id")).first()[0]
        return self._given_max[1]

    # ---- to be provided by the jobs --------------------------------------

    def select_raw(self, raw: DataFrame, folders: Folders) -> DataFrame:
        """Raw rows of the files this job takes."""
        raise NotImplementedError

    def files(self, inputs: JobInputs) -> DataFrame:
        raise NotImplementedError

    def route(self, files: DataFrame, inputs: JobInputs) -> DataFrame:
        raise NotImplementedError

    def effects(self, routes: DataFrame, inputs: JobInputs) -> dict[str, DataFrame]:
        raise NotImplementedError

    # ---- run -------------------------------------------------------------

    def waiting(self, inputs: JobInputs, ledger: DataFrame, run_id: str, keys: DataFrame | None = None) -> DataFrame:
        """Raw rows of the file versions that no run has handled, however old they are, or of those in ``keys`` only.

        The keys alone are compared with the ledger and written; the files' content is
        read only for those, and shuffled only if they are too many to broadcast.
        """
        if keys is None:
            keys = self.select_raw(inputs.raw, inputs.folders).select(*VERSION_KEY).distinct()
        table = self.warehouse.path(f"_waiting/{run_id}")
        pending(keys, ledger).write.mode("errorifexists").parquet(table)
        return inputs.raw.join(self.spark.read.schema(keys.schema).parquet(table), VERSION_KEY, "left_semi")

    def plan(self, inputs: JobInputs, run_id: str | None = None, stream_id: str | None = None,
             epoch: int | None = None, small_input: bool = False, incremental: bool = False,
             keys: DataFrame | None = None) -> RunPlan:
        """Select pending files, route them and stage the routed rows of the run.

        An ``incremental`` run expects few pending files among many landed ones and
        finds them first (see ``waiting``), so it parses only those; ``keys`` narrows them further. With
        ``small_input`` (a stream's micro-batch), the ledger is first cut to the
        versions in the input: a semi-join whose small side Spark can broadcast into a
        scan of the ledger, so the ledger is not shuffled for every micro-batch.
        """
        run_id = run_id or new_run_id(f"{stream_id}-e{epoch}" if stream_id else self.job)
        place = self.warehouse.places_taken(self.job)  # before the ledger is read
        batch_id = self.warehouse.next_batch_id(self.given_ledger_max(inputs))
        ledger = self.warehouse.ledger(inputs.ledger)
        if incremental:
            files = self.files(replace(inputs, raw=self.waiting(inputs, ledger, run_id, keys)))
        else:
            if small_input:
                ledger = ledger.join(inputs.raw.select(*VERSION_KEY).distinct(), VERSION_KEY, "left_semi")
            files = pending(self.files(inputs), ledger)
        routes = self.route(files, inputs)
        staging = self.warehouse.path(f"_staging/{run_id}")
        routes.write.mode("errorifexists").parquet(staging)
        staged = self.spark.read.parquet(staging)
        return RunPlan(self.job, run_id, batch_id, staged, stream_id, epoch, place)

    def write_effects(self, plan: RunPlan, inputs: JobInputs, tables: list[str] | None = None) -> None:
        """Append the run's effects (all, or the named tables) under its run id."""
        frames = self.effects(plan.routes, inputs)
        for name in tables or list(frames):
            df = frames[name].withColumn("batch_id", F.lit(plan.batch_id).cast("long"))
            self.warehouse.append(name, df, plan.run_id)
            plan.written.append(name)

    def write_ledger(self, plan: RunPlan) -> None:
        handled = plan.routes.where(F.col("error_code").isNull()).select(
            *VERSION_KEY, F.lit(self.job).alias("job"), F.lit(plan.batch_id).cast("long").alias("batch_id"),
            F.current_timestamp().alias("handled_at"))
        self.warehouse.append("ledger", handled, plan.run_id)

    def commit(self, plan: RunPlan) -> bool:
        """Commit the run; False if another run of the job has committed since it was planned."""
        return self.warehouse.commit(plan.run_id, self.job, plan.batch_id, plan.stream_id, plan.epoch, plan.place)

    def complete(self, inputs: JobInputs, **options) -> RunPlan:
        """Plan a run, write its effects and commit it; again from the start if another run was faster."""
        while True:
            plan = self.plan(inputs, **options)
            self.write_effects(plan, inputs)
            self.write_ledger(plan)
            if self.commit(plan):
                self.deliver(inputs.folders)
                return plan
            options["incremental"] = True  # most files are handled now and need no second parsing

    def deliver(self, folders: Folders) -> None:
        """Do what a committed run still owes outside the warehouse; safe to repeat."""

    def run(self, inputs: JobInputs, incremental: bool = False) -> RunResult:
        """Plan, write every effect, write the ledger, commit, deliver."""
        plan = self.complete(inputs, incremental=incremental)
        return RunResult(plan.run_id, plan.batch_id, self.run_outcomes(plan.run_id))

    def run_outcomes(self, run_id: str) -> DataFrame:
        return (self.warehouse.committed("outcomes").where(F.col("run_id") == run_id)
                .drop("run_id", "job", "batch_id"))


class OrderResponseJob(ImportJob):
    """Import of order responses from the inbox."""

    job = C.ORDER_RESPONSES

    def outbox(self, folders: Folders) -> str:
        """Folder of outgoing reports: the configured outbox below ``outbox_root``.

        With an empty root it is the configured folder itself.
        """
        return f"{self.outbox_root}/{folders.outbox_dir.lstrip('/')}" if self.outbox_root else folders.outbox_dir

    def deliver(self, folders: Folders) -> None:
        """Write the report files of committed runs to the outbox.

        A file's name depends only on the response it answers, and a run is marked once
        its files are written. A stop in between is made good by the next run,
        which writes the same files again under the same names.
        """
        commits = self.warehouse.commits()
        owed = (commits.where(F.col("job") == self.job).select("run_id")
                .exceptAll(commits.where(F.col("job") == DELIVERED).select("run_id")))
        runs = [row.run_id for row in owed.collect()]
        if runs:
            rows = self.warehouse.raw("status_reports").where(F.col("run_id").isin(runs))
            export.write_report_files(rows, self.outbox(folders))
        for run_id in runs:
            self.warehouse.commit(run_id, DELIVERED, 0)

    def select_raw(self, raw: DataFrame, folders: Folders) -> DataFrame:
        return select_inbox_files(raw, folders)

    def files(self, inputs: JobInputs) -> DataFrame:
        return orr.order_response_files(inputs.raw, inputs.folders)

    def route(self, files: DataFrame, inputs: JobInputs) -> DataFrame:
        routes = orr.routed(files, inputs.registry, self.options.texts)
        return routes.select(
            "path", "modification_time", "file_name", "text", "malformed", "is_message", "root_name",
            *orr.SHRED_COLUMNS, "origin_day", "date_state", "doc_date",
            "message_id", "doc_id", "doc_type", "error_code", "action", "outcome", "new_state",
            "status_text", "report_result", "error_number", "error_message")

    def effects(self, routes: DataFrame, inputs: JobInputs) -> dict[str, DataFrame]:
        texts = self.options.texts
        frames = {
            "doc_status_events": orr.doc_status_rows(routes).withColumn("source", F.lit(C.SOURCE_ORDER_RESPONSE)),
            "status_reports": export.with_report_file(orr.status_report_rows(routes, texts)),
            "message_log": orr.log_rows(routes, texts),
            "ingest_errors": orr.error_rows(routes),
            "unmatched_responses": orr.unmatched_keys(routes),
            "files_to_retire": routes.where(F.col("error_code").isNull()).select(
                "path", F.lit(HANDLED_INPUT).alias("reason")),
            "outcomes": orr.outcome_rows(routes).select(
                F.lit(self.job).alias("job"), "*", F.lit(None).cast("string").alias("status_text"),
                F.lit(None).cast("string").alias("status_time")),
        }
        if inputs.store_requests is not None:
            frames = {"store_request_events": orr.store_request_events(routes, inputs.store_requests), **frames}
        return frames


    def retry_unmatched(self, inputs: JobInputs, new_messages: DataFrame) -> RunResult:
        """Try responses without a document again after the registry has grown by ``new_messages``.

        The keys of these responses are kept as a table and joined with the new messages alone, so
        only files that can match now are read and parsed. For all others the failed attempt
        is recorded again as it was.
        """
        known = self.warehouse.committed("unmatched_responses")
        unmatched = pending(known.drop("run_id", "batch_id").distinct(), self.warehouse.ledger(inputs.ledger))
        found = registry_by_document(new_messages).select("name_key", "doc_day")
        keys = unmatched.join(found, ["name_key", "doc_day"], "left_semi").select(*VERSION_KEY)
        plan = self.plan(inputs, incremental=True, keys=keys)
        self.write_effects(plan, inputs)
        tried = plan.routes.select(*VERSION_KEY)
        rest = unmatched.select(*VERSION_KEY).join(tried, VERSION_KEY, "left_anti")
        for name in ("ingest_errors", "outcomes"):
            rows = self.warehouse.committed(name).drop("run_id")
            newest = rows.groupBy(*VERSION_KEY).agg(F.max_by(F.struct(*[c for c in rows.columns if c not in VERSION_KEY]), "batch_id").alias("row"))
            again = newest.join(rest, VERSION_KEY, "left_semi").select(*VERSION_KEY, "row.*")
            self.warehouse.append(name, again.withColumn("batch_id", F.lit(plan.batch_id).cast("long")), plan.run_id)
        self.write_ledger(plan)
        if not self.commit(plan):
            return self.retry_unmatched(inputs, new_messages)
        self.deliver(inputs.folders)
        return RunResult(plan.run_id, plan.batch_id, self.run_outcomes(plan.run_id))


class StatusReportJob(ImportJob):
    """Import of status reports from the reports folder."""

    job = C.STATUS_REPORTS

    def select_raw(self, raw: DataFrame, folders: Folders) -> DataFrame:
        return select_report_files(raw, folders)

    def files(self, inputs: JobInputs) -> DataFrame:
        return srp.report_files(inputs.raw, inputs.folders)

    def route(self, files: DataFrame, inputs: JobInputs) -> DataFrame:
        routes = srp.routed(files, inputs.registry, self.options.texts)
        return routes.select(
            "path", "modification_time", "file_name", "text", "malformed", "root_name", "message_id_raw",
            "date_time", "description", "canonical_id", "is_guid", "message_id", "doc_id", "doc_type",
            "doc_date", "message_filename", "error_code", "outcome", "status_text", "status_time",
            "error_number", "error_message")

    def effects(self, routes: DataFrame, inputs: JobInputs) -> dict[str, DataFrame]:
        texts = self.options.texts
        handled = routes.where(F.col("error_code").isNull()).select("path", F.lit(HANDLED_INPUT).alias("reason"))
        acknowledged = srp.acknowledged_outbound(routes).select(
            F.col("message_filename").alias("path"), F.lit(ACKNOWLEDGED_OUTBOUND).alias("reason"))
        return {
            "doc_status_events": srp.doc_status_rows(routes).withColumn("source", F.lit(C.SOURCE_STATUS_REPORT)),
            "message_log": srp.log_rows(routes, texts),
            "ingest_errors": srp.error_rows(routes),
            "files_to_retire": handled.unionByName(acknowledged),
            "outcomes": srp.outcome_rows(routes).select(
                F.lit(self.job).alias("job"), "path", "modification_time", "file_name", "outcome", "message_id",
                "doc_id", "doc_type", F.lit(None).cast("int").alias("new_state"), "status_text", "status_time"),
        }
