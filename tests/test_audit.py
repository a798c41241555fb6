"""Housekeeping reports against SQL of what they must return."""

from __future__ import annotations

import duckdb
import pytest

import brute
from edirecon import queries as Q
from edirecon.functions.text import decode_columns

AMBIGUOUS = """
with r as (select * from read_parquet('{d}/outbound_messages.parquet') union all select * from read_parquet('{d}/branch_messages.parquet'))
select lower(rtrim(doc_name, ' ')), cast(doc_date as date), list_sort(list(distinct doc_id)), list_sort(list(distinct doc_name))
from r where doc_date is not null and doc_name is not null group by 1, 2 having count(distinct doc_id) >= 2"""

TO_SEND = """
select path, batch_id, response_path from read_parquet('{d}/outgoing_reports.parquet')
where batch_id in (select batch_id from read_parquet('{d}/handled_files.parquet') where job = 'order_responses')
and path not in (select path from read_parquet('{d}/outbox_transfers.parquet') where result = 'sent')"""


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_tables_only_reports(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    for query, sql, columns in ((Q.ambiguous_document_numbers, AMBIGUOUS, None),
                                (Q.outbox_dispatch_list, TO_SEND, ["path", "batch_id", "response_path"])):
        got = query(spark, data_dir)
        rows = {repr(tuple(r)) for r in got.select(*(columns or got.columns)).collect()}
        assert rows == {repr(r) for r in duckdb.sql(sql.format(d=data_dir)).fetchall()}


def test_folder_audit(spark, sf001):
    listed = {r.full_path: r.kind for r in Q.inbox_listing(spark, sf001).collect()}
    pending = {(r.path, r.modification_time) for r in Q.pending_files(spark, sf001).collect()}
    newest = {}
    for path, time in [*brute.order_routes(sf001), *brute.report_routes(sf001)]:
        newest[path] = max(time, newest.get(path, time))
    expected = {}
    for path in listed.keys() | newest.keys():
        waits = (path, newest.get(path)) in pending
        if path not in newest:
            expected[path] = ("not_landed", None)
        elif path in listed or waits:
            expected[path] = ("gone" if path not in listed else "waiting" if waits else "not_removed", newest[path])
    assert {r.path: (r.state, r.modification_time) for r in Q.folder_audit(spark, sf001).collect()} == expected


def test_long_declarations_and_further_code_pages(spark):
    # made-up files
    texts = {"windows-1250": "Łódź žluťoučký", "iso-8859-2": "Łódź", "windows-1251": "Заказ", "koi8-u": "Київ"}
    rows = [(name, f"<?xml version='1.0'{' ' * blanks}encoding='{name}'?><a>{text}</a>".encode(
        {"koi8-u": "koi8_u"}.get(name, name))) for name, text in texts.items() for blanks in (1, 400)]
    got = decode_columns(spark.createDataFrame(rows, "name string, content binary")).collect()
    assert len(got) == 8 and all(r.encoding == r.name and f"<a>{texts[r.name]}</a>" in r.text for r in got)
