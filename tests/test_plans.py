"""Physical-plan properties the design relies on: JVM-side work, pushdown, single parse."""

from __future__ import annotations

import os

import pytest

from edirecon import queries as Q


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString() + df._jdf.queryExecution().optimizedPlan().toString()


@pytest.fixture(scope="module")
def data_dir():
    from conftest import data_root

    return os.path.join(data_root(), "sf0.001")


@pytest.mark.parametrize("name", ["ordrsp_route", "report_lookup", "message_log"
                                  ])
def test_no_python_in_query_plans(spark, data_dir, name):
    text = plan_text(getattr(Q, name)(spark, data_dir))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas"):
        assert marker not in text, f"{name} runs Python: {marker}"


def test_each_table_is_parsed_once(spark, data_dir):
    text = Q.ordrsp_route(spark, data_dir)._jdf.queryExecution().executedPlan().toString()
    assert text.count("from_xml(") == 1
    text = Q.message_log(spark, data_dir)._jdf.queryExecution().executedPlan().toString()
    assert text.count("from_xml(") == 2  # one per folder


def test_folder_prefix_and_columns_reach_the_scan(spark, data_dir):
    from edirecon.sources.tables import Tables

    inbox = Tables(spark, data_dir).folders.inbox_dir
    text = Q.ordrsp_route(spark, data_dir)._jdf.queryExecution().executedPlan().toString()
    assert f"StringStartsWith(path,{inbox}/)" in text
    scans = [line for line in text.splitlines() if "FileScan parquet" in line and "response_files" in line]
    assert scans and all("length" not in line.split("ReadSchema")[-1] for line in scans)


def test_a_message_with_very_many_reports_is_split_over_tasks(spark):
    from conftest import data_root

    # small thresholds stand for large data; merged small partitions would leave nothing to split
    settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10KB",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.2",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10KB"}
    before = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        df = Q.report_lookup(spark, os.path.join(data_root(), "sf0.01"))
        df.collect()
        assert "skew=true" in df._jdf.queryExecution().executedPlan().toString()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
