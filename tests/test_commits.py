"""Commits, batch ids and targeted retries of runs."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

from pyspark.sql import functions as F

from compare import spark_rows
from edirecon import queries as Q
from edirecon.plans.jobs import StatusReportJob
from edirecon.plans.warehouse import Warehouse
from edirecon.sources.tables import Tables


def test_a_place_is_given_once(spark, scratch_dir):
    warehouses = [Warehouse(spark, scratch_dir) for _ in range(8)]
    with ThreadPoolExecutor(8) as threads:
        won = list(threads.map(lambda i: warehouses[i].commit(f"run-{i}", "job", i, place=0), range(8)))
        ids = list(threads.map(lambda warehouse: warehouse.next_batch_id(40), warehouses))
    assert sum(won) == 1
    assert [row.run_id for row in warehouses[0].commits().collect()] == [f"run-{won.index(True)}"]
    assert len(set(ids)) == 8 and min(ids) == 41


def test_a_run_that_was_overtaken_starts_again_with_what_is_left(spark, sf001, scratch_dir):
    t = Tables(spark, sf001)
    job = Q.report_job(spark, Warehouse(spark, scratch_dir))
    inputs = Q.report_inputs(t)
    slow = job.plan(inputs)
    first = job.run(inputs).outcomes
    job.write_effects(slow, inputs)
    assert not job.commit(slow)
    again = job.run(inputs).outcomes
    assert job.warehouse.committed("ledger").groupBy("path", "modification_time").count().where("count > 1").count() == 0
    assert spark_rows(again) == spark_rows(first.where(F.upper("outcome") == F.col("outcome")))


def test_an_overtaken_run_parses_no_handled_file_again(spark, sf001, scratch_dir):
    t = Tables(spark, sf001)
    inputs = replace(Q.report_inputs(t), ledger=None)
    read = []

    class Overtaken(StatusReportJob):
        def files(self, inputs):
            read.append(inputs.raw.count())
            return super().files(inputs)

        def commit(self, plan):
            if len(read) == 1:  # another run is faster
                StatusReportJob(spark, self.warehouse).run(inputs)
            return super().commit(plan)

    job = Overtaken(spark, Warehouse(spark, scratch_dir))
    outcomes = job.run(inputs).outcomes
    assert outcomes.where(F.upper("outcome") != F.col("outcome")).isEmpty()
    assert len(read) == 2 and read[1] < read[0] / 4


def test_retry_reads_only_files_that_can_match_and_leaves_the_same_rows(spark, sf001, scratch_dir):
    t = Tables(spark, sf001)
    inputs = Q.order_inputs(t)
    new = t.registry.where("doc_date >= '2026-04-01'")
    early = replace(inputs, registry=t.registry.exceptAll(new))
    full, targeted = (Q.order_job(spark, Warehouse(spark, f"{scratch_dir}/{name}")) for name in ("full", "targeted"))
    full.run(early)
    unmatched = targeted.run(early).outcomes.where("outcome = 'DOC_NOT_FOUND'")
    expected = full.run(inputs).outcomes.join(unmatched.select("path", "modification_time"), ["path", "modification_time"], "left_semi")
    result = targeted.retry_unmatched(inputs, new)
    assert spark_rows(result.outcomes.select(*expected.columns)) == spark_rows(expected)
    read = spark.read.parquet(targeted.warehouse.path(f"_staging/{result.run_id}"))
    assert 0 < read.count() == expected.where("outcome != 'DOC_NOT_FOUND'").count()
    failed = targeted.warehouse.committed("ingest_errors").where("error_code = 'DOC_NOT_FOUND'")
    attempts = {r.path: r.n for r in failed.groupBy("path", "modification_time").agg(F.count("*").alias("n")).collect()}
    assert set(attempts.values()) == {1, 2}
    assert {p for p, n in attempts.items() if n == 2} == {r.path for r in expected.where("outcome = 'DOC_NOT_FOUND'").collect()}
