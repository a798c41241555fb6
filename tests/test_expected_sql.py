"""Queries over the tables alone agree with the SQL statement of their result."""

from __future__ import annotations

import pytest

from compare import duckdb_rows, spark_rows
from edirecon import queries as Q
from edirecon.operators import expected_sql


@pytest.mark.parametrize("name", expected_sql.NAMES)
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_query_matches_expected_sql(spark, name, folder):
    import os
    from conftest import data_root

    data_dir = os.path.join(data_root(), folder)
    got = spark_rows(getattr(Q, name)(spark, data_dir))
    expected = duckdb_rows(data_dir, expected_sql.statement(name))
    assert len(got) == len(expected)
    assert got == expected
