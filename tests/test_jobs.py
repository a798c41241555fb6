"""Whole-job behaviour: outcomes, effects, reruns, interruption, streams."""

from __future__ import annotations

import datetime as dt
import os
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

import brute
from compare import spark_rows
from edirecon import queries as Q
from edirecon.plans.jobs import OrderResponseJob, StatusReportJob
from edirecon.plans.warehouse import Warehouse
from edirecon.sources.tables import Tables
from edirecon.streaming import jobs as streams


@pytest.fixture(scope="module")
def data_dir():
    from conftest import data_root

    return os.path.join(data_root(), "sf0.001")


def ledger_keys(data_dir):
    return {(r["path"], brute.naive(r["modification_time"]))
            for r in brute.read_rows(f"{data_dir}/handled_files.parquet")}


@pytest.fixture(params=["sf0.001", "odd"])
def any_data_dir(request):
    from conftest import data_root

    return os.path.join(data_root(), request.param)


def test_order_job_outcomes_match_brute_force(spark, any_data_dir, scratch_dir):
    data_dir = any_data_dir
    t = Tables(spark, data_dir)
    job = OrderResponseJob(spark, Warehouse(spark, scratch_dir))
    got = {(r.path, r.modification_time): r.outcome for r in job.run(Q.order_inputs(t)).outcomes.collect()}
    handled = ledger_keys(data_dir)
    expected = {k: e["outcome"] for k, e in brute.order_routes(data_dir).items() if k not in handled}
    assert got == expected


def test_report_job_outcomes_match_brute_force(spark, any_data_dir, scratch_dir):
    data_dir = any_data_dir
    t = Tables(spark, data_dir)
    job = StatusReportJob(spark, Warehouse(spark, scratch_dir))
    got = {(r.path, r.modification_time): r.outcome for r in job.run(Q.report_inputs(t)).outcomes.collect()}
    handled = ledger_keys(data_dir)
    expected = {k: e["outcome"] for k, e in brute.report_routes(data_dir).items() if k not in handled}
    assert got == expected


def test_rerun_adds_only_error_rows(spark, data_dir, scratch_dir):
    t = Tables(spark, data_dir)
    wh = Warehouse(spark, scratch_dir)
    job = OrderResponseJob(spark, wh)
    first = job.run(Q.order_inputs(t))
    second = job.run(Q.order_inputs(t))
    errors_first = first.outcomes.where(F.col("outcome").isin("MALFORMED_XML", "ROOT_MISMATCH", "BAD_DATE",
                                                               "DOC_NOT_FOUND"))
    # the second run sees exactly the files that failed, with the same outcomes
    assert spark_rows(second.outcomes) == spark_rows(errors_first)
    log = wh.committed("message_log")
    assert log.count() == log.select("path", "modification_time").distinct().count()
    assert wh.committed("ingest_errors").count() == 2 * errors_first.count()
    assert second.batch_id == first.batch_id + 1


def test_stream_equals_batch_across_microbatches_and_restart(spark, data_dir, scratch_dir):
    t = Tables(spark, data_dir)
    inputs = Q.order_inputs(t)
    batch = OrderResponseJob(spark, Warehouse(spark, scratch_dir + "/batch")).run(inputs).outcomes

    # the raw rows land in two halves; each half is written as several files
    raw_dir = scratch_dir + "/raw"
    raw = t.response_files
    middle = raw.approxQuantile("length", [0.5], 0.0)[0]
    first_half, second_half = raw.where(F.col("length") <= middle), raw.where(F.col("length") > middle)
    first_half.repartition(3).write.parquet(raw_dir)
    wh = Warehouse(spark, scratch_dir + "/stream")
    checkpoint = wh.path("_checkpoints/orders")
    stream = streams.JobStream(OrderResponseJob(spark, wh), inputs, "orders")
    streams.run_to_end(stream.start(streams.raw_stream(spark, raw_dir, max_files_per_trigger=1), checkpoint))
    epochs_first = wh.committed_epochs("orders")
    assert len(epochs_first) >= 2
    # more files arrive; the stream restarts from its checkpoint
    second_half.repartition(3).write.mode("append").parquet(raw_dir)
    streams.run_to_end(stream.start(streams.raw_stream(spark, raw_dir, max_files_per_trigger=1), checkpoint))
    assert wh.committed_epochs("orders") > epochs_first
    streamed = wh.committed("outcomes").drop("run_id", "job", "batch_id")
    assert spark_rows(streamed) == spark_rows(batch)
    log = wh.committed("message_log")
    assert log.count() == log.select("path", "modification_time").distinct().count()
    errors = wh.committed("ingest_errors")
    assert errors.count() == errors.select("path", "modification_time").distinct().count()


def test_replayed_epoch_is_skipped(spark, data_dir, scratch_dir):
    t = Tables(spark, data_dir)
    inputs = Q.order_inputs(t)
    wh = Warehouse(spark, scratch_dir)
    stream = streams.JobStream(OrderResponseJob(spark, wh), inputs, "orders")
    stream.process_batch(t.response_files, 0)
    before = wh.committed("outcomes").count()
    stream.process_batch(t.response_files, 0)
    assert wh.committed("outcomes").count() == before


def test_runs_by_day_equals_successive_runs(spark, data_dir, scratch_dir):


    t = Tables(spark, data_dir)
    inputs = Q.order_inputs(t)
    report = {r.day: (r.handled, r.failed) for r in Q.incremental_runs_by_day(spark, data_dir).collect()}
    days = sorted(report)
    wh = Warehouse(spark, scratch_dir)
    job = OrderResponseJob(spark, wh)
    empty = spark.createDataFrame([], t.handled_files.schema)
    # three real runs at the ends of three of the reported days
    previous_day = None
    for day in (days[len(days) // 4], days[len(days) // 2], days[-1]):
        end = dt.datetime.combine(day + dt.timedelta(days=1), dt.time(), tzinfo=dt.timezone.utc)
        raw = t.response_files.where(F.col("modification_time") < F.lit(end))
        outcomes = job.run(Q.jobs.JobInputs(raw, t.folders, t.registry, empty, t.store_requests)).outcomes
        errors = {"MALFORMED_XML", "ROOT_MISMATCH", "BAD_DATE", "DOC_NOT_FOUND"}
        rows = outcomes.collect()
        handled = sum(1 for r in rows if r.outcome not in errors)
        failed = sum(1 for r in rows if r.outcome in errors)
        window = [d for d in days if (previous_day is None or d > previous_day) and d <= day]
        assert handled == sum(report[d][0] for d in window)
        assert failed == report[day][1]
        previous_day = day


@pytest.mark.parametrize("stream_name, batch_name", [
    ("message_log_stream", "message_log"),
    ("ingest_errors_stream", "ingest_errors"),
])
def test_stream_views_equal_batch_views(spark, data_dir, stream_name, batch_name):
    streamed = getattr(Q, stream_name)(spark, data_dir)
    batch = getattr(Q, batch_name)(spark, data_dir)
    assert streamed.columns == batch.columns
    assert spark_rows(streamed) == spark_rows(batch)


@pytest.mark.parametrize("job_class, raw_name, make_inputs", [
    (OrderResponseJob, "response_files", Q.order_inputs), (StatusReportJob, "report_files", Q.report_inputs)])
def test_incremental_runs_with_late_files_add_up_to_one_full_run(spark, data_dir, scratch_dir, job_class, raw_name, make_inputs):
    t = Tables(spark, data_dir)
    inputs = make_inputs(t)
    full = job_class(spark, Warehouse(spark, scratch_dir + "/full")).run(inputs).outcomes
    job = job_class(spark, Warehouse(spark, scratch_dir + "/inc"))
    raw = getattr(t, raw_name)
    # a tenth of the files, of any age, lands only after two runs
    late = F.pmod(F.xxhash64("path"), F.lit(10)) == 0
    half = F.col("modification_time") < F.lit("2026-05-20")
    rows = []
    for landed in (raw.where(~late & half), raw.where(~late), raw):
        rows += job.run(replace(inputs, raw=landed), incremental=True).outcomes.distinct().collect()
    assert {tuple(r) for r in rows} == {tuple(r) for r in full.collect()}
    errors = ["MALFORMED_XML", "ROOT_MISMATCH", "BAD_DATE", "DOC_NOT_FOUND", "BAD_GUID"]
    ledger = job.warehouse.committed("ledger").select("path", "modification_time")
    assert spark_rows(ledger) == spark_rows(full.where(~F.col("outcome").isin(errors)).select("path", "modification_time"))


def test_each_report_is_in_the_outbox_once_after_any_stop(spark, data_dir, scratch_dir):
    t = Tables(spark, data_dir)
    inputs = Q.order_inputs(t)
    job = OrderResponseJob(spark, Warehouse(spark, scratch_dir))
    stopped_early = job.plan(inputs)
    job.write_effects(stopped_early, inputs)
    outbox = job.outbox(t.folders)
    assert outbox.endswith(t.folders.outbox_dir) and not os.path.exists(outbox)
    stopped_late = job.plan(inputs)
    job.write_effects(stopped_late, inputs)
    job.write_ledger(stopped_late)
    job.commit(stopped_late)
    job.run(inputs)
    expected = sorted(r.report_file for r in job.warehouse.committed("status_reports").select("report_file").collect())
    assert expected and sorted(n for n in os.listdir(outbox) if not n.startswith(".")) == expected


def test_streams_of_both_jobs_never_share_a_batch_id(spark):
    from conftest import data_root

    _, warehouse = Q._streamed(spark, os.path.join(data_root(), "sf0.001"), ("order_responses", "status_reports"))
    rows = warehouse.commits().where("job != 'delivered'").select("job", "batch_id").collect()
    assert {r.job for r in rows} == {"order_responses", "status_reports"}
    assert len({r.batch_id for r in rows}) == len(rows)


def test_a_micro_batch_is_read_once_and_an_empty_one_makes_no_run(spark, data_dir, scratch_dir):
    t = Tables(spark, data_dir)
    warehouse = Warehouse(spark, scratch_dir)
    stream = streams.JobStream(OrderResponseJob(spark, warehouse), Q.order_inputs(t), "orders")
    stream.process_batch(t.response_files.limit(0), 0)
    assert warehouse.history().isEmpty()
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    stream.process_batch(t.response_files.mapInArrow(counted, t.response_files.schema), 1)
    assert read.value == t.response_files.count()
    assert warehouse.committed("outcomes").count() > 0


def test_a_stream_passes_its_versions_once(spark, data_dir, scratch_dir):
    t = Tables(spark, data_dir)
    warehouse = Warehouse(spark, scratch_dir)
    before = spark.conf.get(streams.EMPTY_BATCHES)
    stream = streams.JobStream(OrderResponseJob(spark, warehouse), Q.order_inputs(t), "orders")
    streams.run_to_end(stream.start(streams.raw_stream(spark, f"{data_dir}/response_files.parquet"), warehouse.path("_checkpoints/orders")))
    assert len(os.listdir(warehouse.path("_batches"))) == 1  # no second batch that only forgets old versions
    assert spark.conf.get(streams.EMPTY_BATCHES) == before
