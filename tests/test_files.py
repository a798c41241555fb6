"""Hand-written files pin the byte-level rules: encodings, roots, fragments, absent and empty values.

All messages below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest

from edirecon.config import Folders
from edirecon.operators import order_responses as orr
from edirecon.operators import status_reports as srp
from edirecon.sources.tables import RAW_FILE_SCHEMA

FOLDERS = Folders("/in", "/out", "/rep")
T0 = dt.datetime(2026, 3, 1, 12, 0, 0)

REGISTRY_SCHEMA = ("message_id string, doc_id string, doc_type string, doc_name string, doc_date timestamp, "
                   "message_filename string")


def message(status="Accepted", number="SR-1", date="2026-02-27", extra="", sender="111", recipient="<recipient>222</recipient>"):
    return (f'<eDIMessage id="m1"><interchangeHeader><sender>{sender}</sender>{recipient}'
            f'<documentType>ORDRSP</documentType></interchangeHeader>'
            f'<orderResponse number="R1" date="2026-03-01" status="{status}">'
            f'<originOrder number="{number}" date="{date}"/>{extra}</orderResponse></eDIMessage>')


INBOX = {
    "ORDRSP_ok.xml": ('<?xml version="1.0" encoding="utf-8"?>\n' + message()).encode(),
    "ORDRSP_bad.xml": message().encode()[:60],
    "ORDRSP_root.xml": b"<eDIEnvelope><orderResponse status='Accepted'/></eDIEnvelope>",
    "ORDRSP_nest.xml": ("<wrapper>" + message() + "</wrapper>").encode(),
    "ORDRSP_frag.xml": (message("Rejected") + "\n" + message("Accepted")).encode(),
    "ORDRSP_bom.xml": b"\xef\xbb\xbf" + ('<?xml version="1.0"?>\n<!-- gateway -->\n' + message()).encode(),
    "ORDRSP_1251.xml": ('<?xml version="1.0" encoding="windows-1251"?>'
                        + message(number="ТЗ-7", extra="<comment>Поставка</comment>")).encode("cp1251"),
    "ORDRSP_zero.xml": b"",
    "ORDRSP_rep.xml": ('<eDIMessage id="m1"><interchangeHeader><sender>s1</sender><sender>s2</sender>'
                       '</interchangeHeader><orderResponse status="Changed"><originOrder number="SR-1" '
                       'date="2026-02-27"/><originOrder number="SR-2" date="2026-02-28"/></orderResponse>'
                       '<orderResponse status="Accepted"/></eDIMessage>').encode(),
    "ORDRSP_empty.xml": message(sender="", recipient="").encode(),
    "ORDRSP_blank.xml": message(status="accepted  ", number="sr-1  ").encode(),
    "ORDRSP_lead.xml": message(status=" Accepted").encode(),
    "ORDRSP_day.xml": message(date="20260227").encode(),
    "ORDRSP_dmy.xml": message(date="27.02.2026").encode(),
    "ORDRSP_time.xml": message(date="2026-02-27T00:00:00").encode(),
    "ORDRSP_none.xml": message(date="2026-02-20").encode(),
    "ordrsp_lower.xml": message().encode(),
    "DESADV_other.xml": message().encode(),
    "ORDRSP_junk.xml": b"\x9c\xecE_8\xacb<\x12\xba",
    "ORDRSP_amp.xml": message(extra="<note>a &amp; b</note>").replace('id="m1"', 'id="a&amp;b"').encode(),
}


@pytest.fixture(scope="module")
def order_files(spark):
    rows = [(name, f"/in/{name}", T0, len(data), bytearray(data)) for name, data in INBOX.items()]
    rows.append(("ORDRSP_n.xml", "/in/sub/ORDRSP_n.xml", T0, 10, bytearray(message().encode())))
    rows.append(rows[0])  # an exact repeat of the first file
    raw = spark.createDataFrame(rows, RAW_FILE_SCHEMA)
    return orr.order_response_files(raw, FOLDERS)


@pytest.fixture(scope="module")
def registry(spark):
    return spark.createDataFrame([
        ("a1", "d1", "ORDERS", "SR-1", dt.datetime(2026, 2, 27, 15, 0), None),
        ("a0", "d0", "ORDERS", "SR-1", dt.datetime(2026, 2, 27, 9, 0), None),
        ("a7", "d7", "ORDERS", "тз-7", dt.datetime(2026, 2, 27, 1, 0), None),
    ], REGISTRY_SCHEMA)


def by_name(df):
    return {r["file_name"]: r.asDict() for r in df.collect()}


def test_selection(order_files):
    names = set(by_name(order_files))
    assert "DESADV_other.xml" not in names
    assert "ORDRSP_n.xml" not in names
    assert "ordrsp_lower.xml" in names
    assert order_files.count() == len(INBOX) - 1


def test_root_and_well_formedness(order_files):
    f = by_name(order_files)
    assert f["ORDRSP_bad.xml"]["malformed"]
    assert f["ORDRSP_zero.xml"]["malformed"] and f["ORDRSP_zero.xml"]["root_name"] is None
    assert f["ORDRSP_junk.xml"]["malformed"] and f["ORDRSP_junk.xml"]["root_name"] is None
    assert not f["ORDRSP_root.xml"]["malformed"] and f["ORDRSP_root.xml"]["root_name"] == "eDIEnvelope"
    assert f["ORDRSP_nest.xml"]["root_name"] == "wrapper" and not f["ORDRSP_nest.xml"]["is_message"]
    assert not f["ORDRSP_frag.xml"]["malformed"]
    assert f["ORDRSP_bom.xml"]["is_message"] and not f["ORDRSP_bom.xml"]["malformed"]
    assert f["ORDRSP_1251.xml"]["is_message"] and not f["ORDRSP_1251.xml"]["malformed"]
    assert "Поставка" in f["ORDRSP_1251.xml"]["text"]


def test_shredded_values(order_files):
    f = by_name(order_files)
    assert f["ORDRSP_frag.xml"]["msg_status"] == "Rejected"
    assert f["ORDRSP_rep.xml"]["sender_gln"] == "s1"
    assert f["ORDRSP_rep.xml"]["msg_status"] == "Changed"
    assert f["ORDRSP_rep.xml"]["origin_number"] == "SR-1"
    assert f["ORDRSP_empty.xml"]["sender_gln"] == ""
    assert f["ORDRSP_empty.xml"]["recipient_gln"] is None
    assert f["ORDRSP_blank.xml"]["msg_status"] == "accepted  "
    assert f["ORDRSP_1251.xml"]["origin_number"] == "ТЗ-7"
    assert f["ORDRSP_amp.xml"]["msg_id"] == "a&b"


def test_routing(order_files, registry):
    r = by_name(orr.routed(order_files, registry))
    assert r["ORDRSP_ok.xml"]["action"] == "accept" and r["ORDRSP_ok.xml"]["doc_id"] == "d1"
    assert r["ORDRSP_ok.xml"]["new_state"] == 11
    assert r["ORDRSP_bad.xml"]["error_code"] == "MALFORMED_XML"
    assert r["ORDRSP_zero.xml"]["error_code"] == "MALFORMED_XML"
    assert r["ORDRSP_root.xml"]["error_code"] == "ROOT_MISMATCH"
    assert r["ORDRSP_nest.xml"]["error_code"] == "ROOT_MISMATCH"
    assert r["ORDRSP_frag.xml"]["action"] == "reject" and r["ORDRSP_frag.xml"]["new_state"] == 10
    assert r["ORDRSP_rep.xml"]["action"] == "change" and r["ORDRSP_rep.xml"]["report_result"] == "Fail"
    assert r["ORDRSP_blank.xml"]["action"] == "accept" and r["ORDRSP_blank.xml"]["doc_id"] == "d1"
    assert r["ORDRSP_lead.xml"]["action"] == "none"
    assert r["ORDRSP_day.xml"]["doc_id"] == "d1"
    assert r["ORDRSP_time.xml"]["doc_id"] == "d1"
    assert r["ORDRSP_dmy.xml"]["error_code"] == "BAD_DATE"
    assert r["ORDRSP_none.xml"]["error_code"] == "DOC_NOT_FOUND"
    assert r["ORDRSP_none.xml"]["error_number"] == 50001
    assert r["ORDRSP_none.xml"]["error_message"] == "document NSR-1 of 2026-02-20 not found"
    assert r["ORDRSP_1251.xml"]["doc_id"] == "d7"


REPORTS = {
    "RPT_two.xml": ("<statusReport><reportItem><messageId>{A}</messageId>"
                    "<statusItem><dateTime>t1</dateTime><description>first</description></statusItem>"
                    "<statusItem><dateTime>t2</dateTime><description>second</description></statusItem>"
                    "</reportItem><reportItem><messageId>B</messageId><statusItem><dateTime>t3</dateTime>"
                    "</statusItem></reportItem></statusReport>"),
    "RPT_none.xml": "<statusReport><reportDateTime>x</reportDateTime></statusReport>",
    "RPT_guid.xml": ("<statusReport><reportItem><messageId>{0A1B2C3D-0000-4000-8000-00000000000F}</messageId>"
                     "<statusItem><dateTime>2026-03-01T10:00:00</dateTime><description>\n  read\n</description>"
                     "</statusItem></reportItem></statusReport>"),
    "RPT_bad.xml": ("<statusReport><reportItem><messageId>not-a-guid</messageId><statusItem/></reportItem>"
                    "</statusReport>"),
    "RPT_skip.xml": ("<statusReport><reportItem><messageId>X</messageId></reportItem><reportItem>"
                     "<messageId>0a1b2c3d-0000-4000-8000-00000000000f</messageId><statusItem>"
                     "<description></description></statusItem></reportItem></statusReport>"),
    "RPT_other.xml": "<statusReports><reportItem><messageId>Y</messageId></reportItem></statusReports>",
    "RPT_empty.xml": "",
}


@pytest.fixture(scope="module")
def report_files(spark):
    rows = [(name, f"/rep/{name}", T0, len(data.encode()), bytearray(data.encode())) for name, data in REPORTS.items()]
    return srp.report_files(spark.createDataFrame(rows, RAW_FILE_SCHEMA), FOLDERS)


def test_report_items_and_first_item(report_files):
    items = sorted((r.file_name, r.item_pos, r.status_pos, r.message_id, r.description)
                   for r in srp.item_rows(report_files).collect())
    assert ("RPT_two.xml", 1, 1, "{A}", "first") in items
    assert ("RPT_two.xml", 2, 1, "B", None) in items
    assert not [i for i in items if i[0] == "RPT_skip.xml" and i[1] == 1]
    first = by_name(srp.first_item_rows(report_files))
    assert first["RPT_two.xml"]["description"] == "first"
    assert first["RPT_none.xml"]["message_id"] is None
    assert first["RPT_other.xml"]["message_id"] is None
    assert first["RPT_guid.xml"]["description"] == "\n  read\n"
    assert first["RPT_skip.xml"]["message_id"] == "0a1b2c3d-0000-4000-8000-00000000000f"
    assert first["RPT_skip.xml"]["description"] == ""
    assert "RPT_empty.xml" not in first


def test_report_routing(spark, report_files):
    registry = spark.createDataFrame([
        ("0a1b2c3d-0000-4000-8000-00000000000f", "d9", "ORDERS", "SR-9", T0, "C:\\out\\o.xml"),
    ], REGISTRY_SCHEMA)
    r = by_name(srp.routed(report_files, registry))
    assert r["RPT_guid.xml"]["outcome"] == "updated" and r["RPT_guid.xml"]["doc_id"] == "d9"
    assert r["RPT_guid.xml"]["message_id"] == "0a1b2c3d-0000-4000-8000-00000000000f"
    assert r["RPT_two.xml"]["error_code"] == "BAD_GUID"
    assert r["RPT_bad.xml"]["outcome"] == "BAD_GUID"
    assert r["RPT_none.xml"]["outcome"] == "no_items"
    assert r["RPT_other.xml"]["outcome"] == "no_items"
    assert r["RPT_empty.xml"]["error_code"] == "MALFORMED_XML"
    assert r["RPT_skip.xml"]["status_text"] == ""
    outbound = srp.acknowledged_outbound(srp.routed(report_files, registry)).collect()
    assert [(o.message_filename, o.message_id) for o in outbound] == [
        ("C:\\out\\o.xml", "0a1b2c3d-0000-4000-8000-00000000000f")]
