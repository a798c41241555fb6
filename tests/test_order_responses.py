"""Order-response queries agree with a brute-force walk over every inbox file."""

from __future__ import annotations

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
    return data_dir, brute.order_routes(data_dir)


def test_root_check(spark, case):
    data_dir, exp = case
    got = by_key(Q.ordrsp_root_check(spark, data_dir))
    assert got.keys() == exp.keys()
    for k, e in exp.items():
        assert (got[k]["root_name"], got[k]["is_message"]) == (e["root_name"], e["is_message"]), k


def test_malformed(spark, case):
    data_dir, exp = case
    got = set(by_key(Q.ordrsp_malformed(spark, data_dir)))
    assert got == {k for k, e in exp.items() if e["malformed"]}


def test_shred_fields(spark, case):
    data_dir, exp = case
    got = by_key(Q.ordrsp_shred(spark, data_dir))
    shredded = {k: e for k, e in exp.items() if not e["malformed"] and e["is_message"]}
    assert got.keys() == shredded.keys()
    cols = ["msg_id", "sender_gln", "recipient_gln", "document_type", "msg_number", "msg_date",
            "msg_status", "origin_number", "origin_date"]
    for k, e in shredded.items():
        assert [got[k][c] for c in cols] == [e[c] for c in cols], k


def test_origin_date(spark, case):
    data_dir, exp = case
    got = by_key(Q.ordrsp_origin_date(spark, data_dir))
    for k, g in got.items():
        e = exp[k]
        assert (g["origin_day"], g["date_state"]) == (e["origin_day"], e["date_state"]), k


def test_route_and_match(spark, case):
    data_dir, exp = case
    got = by_key(Q.ordrsp_route(spark, data_dir))
    assert got.keys() == exp.keys()
    for k, e in exp.items():
        g = got[k]
        assert g["error_code"] == e["error_code"], k
        assert g["action"] == e["action"], k
        assert g["doc_id"] == (e["doc"]["doc_id"] if e["doc"] else None), k
        assert g["new_state"] == {"accept": 11, "reject": 10}.get(e["action"]), k
        assert g["report_result"] == {"accept": "Ok", "reject": "Ok", "change": "Fail"}.get(e["action"]), k


def test_unmatched_messages(spark, case):
    data_dir, exp = case
    got = by_key(Q.ordrsp_unmatched(spark, data_dir))
    assert got.keys() == {k for k, e in exp.items() if e["error_code"] == "DOC_NOT_FOUND"}
    for k, g in got.items():
        e = exp[k]
        msg = (None if e["origin_number"] is None or e["origin_date"] is None
               else f"document N{e['origin_number']} of {e['origin_date']} not found")
        assert (g["error_number"], g["error_message"]) == (50001, msg), k


def test_every_file_is_logged_or_an_error(spark, case):
    data_dir, exp = case
    logged = set(by_key(Q.ordrsp_log(spark, data_dir)))
    errors = set(by_key(Q.ordrsp_errors(spark, data_dir)))
    assert not logged & errors
    assert logged | errors == set(exp)
