"""Branch registries, acknowledgements, suggestions and the order backlog against plain Python."""

from __future__ import annotations

import datetime as dt
import re
from collections import defaultdict

import pytest

import brute
from edirecon import queries as Q
from edirecon.plans.merge import merge_branch
from edirecon.plans.warehouse import Warehouse
from edirecon.sources.tables import Tables

COLUMNS = ["message_id", "doc_id", "doc_type", "doc_name", "doc_date", "message_filename"]


@pytest.fixture(params=["sf001", "odd"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def rows_of(data_dir: str, name: str) -> list[dict]:
    return brute.read_rows(f"{data_dir}/{name}.parquet")


def day_of(row: dict) -> dt.date | None:
    return row["doc_date"] and brute.naive(row["doc_date"]).date()


def test_merge_branch_registry(spark, data_dir):
    branch, registry = ([tuple(r[c] for c in COLUMNS) for r in rows_of(data_dir, n)] for n in ("branch_messages", "outbound_messages"))
    ids, numbers = defaultdict(set), defaultdict(set)
    key = lambda r: r[4] and (r[3].rstrip(" ").lower(), brute.naive(r[4]).date())
    for row in branch + registry:
        ids[row[0]].add(row[1])
        numbers[key(row)].add(row[1])
    state = lambda r: ("known" if r in registry_rows else "held_id" if len(ids[r[0]]) > 1
                       else "held_number" if key(r) and len(numbers[key(r)]) > 1 else "added")
    registry_rows = set(registry)
    expected = {tuple(map(str, r[:4])): state(r) for r in set(branch)}

    t = Tables(spark, data_dir)
    warehouse = Warehouse.fresh(spark, "merge-test")
    merged = merge_branch(warehouse, t.table("branch_messages"), t.registry).collect()
    assert len(merged) == len(set(branch)) and {tuple(map(str, r[:4])): r.state for r in merged} == expected
    held = warehouse.current("held_messages").count()
    assert held == sum(r.state.startswith("held") for r in merged)
    assert warehouse.current("registry").count() == len(registry) + sum(r.state == "added" for r in merged)

    again = merge_branch(warehouse, t.table("branch_messages"), warehouse.current("registry")).collect()
    assert {r[:6]: r.state for r in again} == {r[:6]: r.state.replace("added", "known") for r in merged}


def test_acknowledgement_audit(spark, data_dir):
    handled = [r for r in rows_of(data_dir, "handled_files") if r["job"] == "order_responses"]
    versions = {(r["path"], brute.naive(r["modification_time"])) for r in handled}
    batches = {r["batch_id"] for r in handled}
    sent = {r["path"] for r in rows_of(data_dir, "outbox_transfers") if r["result"] == "sent"}
    reports = defaultdict(dict)
    for r in rows_of(data_dir, "outgoing_reports"):
        reports[r["response_path"], brute.naive(r["response_modification_time"])][r["path"]] = r["batch_id"]
    expected = {}
    for (path, time), route in brute.order_routes(data_dir).items():
        own = reports[path, time]
        n = sum(p in sent for p in own)
        due = route["action"] in ("accept", "reject", "change") and (path, time) in versions
        state = (("uncalled" if n else None) if not due else "repeated" if n > 1 else None if n
                 else "unsent" if batches & set(own.values()) else "missing")
        if state:
            expected[path, time] = state, len(own), n
    rows = Q.acknowledgement_audit(spark, data_dir).collect()
    assert {(r.path, brute.naive(r.modification_time)): (r.state, r.written, r.sent) for r in rows} == expected
    assert len(rows) == len(expected) > 0


def plain(text: str | None) -> str:
    return re.sub("(^|[^0-9])0+", r"\1", (text or "").replace(" ", "").lower())


def test_suggest_unmatched_documents(spark, data_dir):
    documents = defaultdict(lambda: defaultdict(set))
    for r in rows_of(data_dir, "outbound_messages"):
        documents[plain(r["doc_name"])][r["doc_id"]].add(day_of(r))
    expected = {}
    for (path, time), route in brute.order_routes(data_dir).items():
        if route["error_code"] not in ("BAD_DATE", "DOC_NOT_FOUND") or not plain(route["origin_number"]):
            continue
        day = route["origin_day"]
        if day is None and re.fullmatch(r"[0-9]{2}\.[0-9]{2}\.[0-9]{4}", route["origin_date"] or ""):
            try:
                day = dt.datetime.strptime(route["origin_date"], "%d.%m.%Y").date()
            except ValueError:
                pass
        found = []
        for doc, days in documents[plain(route["origin_number"])].items():
            gaps = [abs((d - day).days) for d in days if d and day]
            found.append((min(gaps, default=None), doc))
        found.sort(key=lambda f: (f[0] is None, f[0] or 0, f[1]))
        expected |= {(path, time, doc): (route["error_code"], gap, i) for i, (gap, doc) in enumerate(found, 1)}
    rows = Q.suggest_unmatched_documents(spark, data_dir).collect()
    assert {(r.path, brute.naive(r.modification_time), r.doc_id): (r.error_code, r.day_gap, r.rank) for r in rows} == expected
    assert len(rows) == len(expected) > 0


def test_order_backlog_by_day(spark, data_dir):
    sent, answered = {}, {}
    for r in rows_of(data_dir, "outbound_messages"):
        if r["doc_type"] == "ORDERS" and r["doc_date"]:
            sent[r["doc_id"]] = min(day_of(r), sent.get(r["doc_id"], dt.date.max))
    for (_, time), route in brute.order_routes(data_dir).items():
        if route["error_code"] is None and route["doc"]["doc_id"] in sent:
            doc, day = route["doc"]["doc_id"], time.date()
            answered[doc] = max(min(day, answered.get(doc, dt.date.max)), sent[doc])
    expected = {}
    for day in {*sent.values(), *answered.values()}:
        still = [s for doc, s in sent.items() if s <= day < answered.get(doc, dt.date.max)]
        expected[day] = (sum(s == day for s in sent.values()), sum(a == day for a in answered.values()), len(still), min(still, default=None))
    rows = Q.order_backlog_by_day(spark, data_dir).collect()
    assert {r.day: (r.sent, r.answered, r.open, r.oldest_open) for r in rows} == expected and len(rows) == len(expected)
