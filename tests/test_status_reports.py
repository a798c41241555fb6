"""Status-report queries agree with a brute-force walk over every report file."""

from __future__ import annotations

import collections
import os

import pytest

import brute
from edirecon import queries as Q


def by_key(df):
    return {(r["path"], r["modification_time"]): r.asDict() for r in df.collect()}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request):
    from conftest import data_root

    data_dir = os.path.join(data_root(), request.param)
    return data_dir, brute.report_routes(data_dir)


def test_items(spark, case):
    data_dir, exp = case
    got = collections.defaultdict(list)
    for r in Q.report_items(spark, data_dir).collect():
        got[(r.path, r.modification_time)].append(
            (r.item_pos, r.status_pos, r.message_id, r.date_time, r.description))
    want = {k: sorted(e["items"]) for k, e in exp.items() if e["items"]}
    assert {k: sorted(v) for k, v in got.items()} == want


def test_first_item(spark, case):
    data_dir, exp = case
    got = by_key(Q.report_first_item(spark, data_dir))
    assert got.keys() == {k for k, e in exp.items() if not e["malformed"]}
    for k, g in got.items():
        first = exp[k]["first"]
        assert (g["message_id"], g["date_time"], g["description"]) == (
            (first[2], first[3], first[4]) if first else (None, None, None)), k


def test_guid_check(spark, case):
    data_dir, exp = case
    got = by_key(Q.report_guid_check(spark, data_dir))
    assert got.keys() == {k for k, e in exp.items() if not e["malformed"] and e["raw_id"] is not None}
    for k, g in got.items():
        assert (g["raw_id"], g["canonical_id"]) == (exp[k]["raw_id"], exp[k]["canonical_id"]), k
        assert g["is_guid"] == (exp[k]["canonical_id"] is not None)


def test_lookup_and_errors(spark, case):
    data_dir, exp = case
    lookups = by_key(Q.report_lookup(spark, data_dir))
    errors = by_key(Q.report_errors(spark, data_dir))
    assert lookups.keys() == {k for k, e in exp.items() if e["error_code"] is None}
    assert {k: g["error_code"] for k, g in errors.items()} == {
        k: e["error_code"] for k, e in exp.items() if e["error_code"]}
    for k, g in lookups.items():
        doc = exp[k]["doc"]
        assert g["message_id"] == exp[k]["canonical_id"], k
        assert (g["doc_id"], g["doc_type"]) == ((doc["doc_id"], doc["doc_type"]) if doc else (None, None)), k
