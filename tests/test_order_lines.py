"""Changed order lines agree with a walk over every file, and odd lines have defined values."""

from __future__ import annotations

import decimal
import os
import re

import pytest

import brute
from edirecon import queries as Q
from edirecon.operators.order_lines import line_changes

NUMBER = re.compile(r"[0-9]{1,15}(\.[0-9]{1,3})?")


def number(text):
    text = (text or "").strip(" \t\r\n")
    return decimal.Decimal(text).quantize(decimal.Decimal("0.001")) if NUMBER.fullmatch(text) else None


def expected(data_dir):
    latest = {}
    for (path, time), f in brute.order_routes(data_dir).items():
        if f["error_code"] is None:
            rank = (f["msg_date"] is not None, f["msg_date"] or "", path, time)
            doc = f["doc"]["doc_id"]
            latest[doc] = max(latest.get(doc, (rank, f)), (rank, f), key=lambda pair: pair[0])
    rows = []
    for doc, (rank, f) in latest.items():
        _, root = brute.parse_first_root(f["text"])
        lists = [n for r in root.kids("orderResponse")[:1] for n in r.kids("lineItems")[:1]]
        for i, line in enumerate(lists[0].kids("lineItem") if lists else [], 1):
            ordered, confirmed = (number(brute.first_text(line, tag)) for tag in ("orderedQuantity", "confirmedQuantity"))
            if ordered is None or ordered != confirmed:
                rows.append((doc, i, brute.first_text(line, "gtin"), brute.first_text(line, "internalBuyerCode"),
                             ordered, confirmed, f["action"], rank[2], rank[3]))
    return sorted(rows, key=repr)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_line_changes_agree_with_a_walk_over_the_files(spark, folder):
    from conftest import data_root

    data_dir = os.path.join(data_root(), folder)
    got = sorted((tuple(r) for r in Q.order_line_changes(spark, data_dir).collect()), key=repr)
    assert got and got == expected(data_dir)


def test_odd_lines(spark):
    """The message is made up for the test."""
    line = "<lineItem>{}</lineItem>".format
    text = ("<eDIMessage><orderResponse><lineItems>"
            + line("<gtin>1</gtin><gtin>2</gtin><orderedQuantity u='x'> 5 </orderedQuantity><confirmedQuantity>5.00</confirmedQuantity>")
            + line("<gtin/><orderedQuantity>5</orderedQuantity><confirmedQuantity u='x'>\n4.5\n</confirmedQuantity>")
            + line("") + "<lineItem/>"
            + line("<gtin> 7 </gtin><orderedQuantity>1,5</orderedQuantity><confirmedQuantity/>")
            + "</lineItems><lineItems>" + line("<gtin>8</gtin>") + "</lineItems></orderResponse></eDIMessage>")
    routes = spark.createDataFrame(
        [("d", None, "old", 1, "accept", None, "<eDIMessage/>"), ("d", None, "new", 1, "none", "2026", text), ("e", "BAD_DATE", "x", 1, None, "2027", text)],
        "doc_id string, error_code string, path string, modification_time int, action string, msg_date string, text string")
    got = {r.line_no: (r.gtin, r.ordered and float(r.ordered), r.confirmed and float(r.confirmed), r.action) for r in line_changes(routes).collect()}
    assert got == {2: ("", 5.0, 4.5, "none"), 3: (None, None, None, "none"), 4: (None, None, None, "none"), 5: (" 7 ", None, None, "none")}
