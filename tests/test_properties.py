"""Generated values: the Spark parsers agree with the plain-Python rules of the brute-force module.

All values are made up by the generators below.
"""

from __future__ import annotations

import string

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import brute
from edirecon.functions import values

HEX = "0123456789abcdefABCDEF"


def guid_like():
    def part(n):
        return st.text(HEX, min_size=n - 1, max_size=n + 1)

    core = st.tuples(part(8), part(4), part(4), part(4), part(12)).map("-".join)
    wrapped = st.tuples(st.sampled_from(["", "{", " ", "{{"]), core, st.sampled_from(["", "}", " ", "\n"]))
    return st.one_of(wrapped.map("".join), st.text(string.printable, max_size=40))


def date_like():
    def digits(n):
        return st.text("0123456789", min_size=n, max_size=n)

    iso = st.tuples(digits(4), st.just("-"), digits(2), st.just("-"), digits(2),
                    st.sampled_from(["", "T00:00:00", " 10:00", "x", "T", "\n"])).map("".join)
    compact = digits(8)
    return st.one_of(iso, compact, st.text("0123456789-.T :", max_size=14))


def spark_values(spark, expr, inputs):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(inputs)], "i int, v string")
    return [r.r for r in df.select("i", expr(F.col("v")).alias("r")).orderBy("i").collect()]


@settings(max_examples=8, deadline=None)
@given(st.lists(guid_like(), min_size=20, max_size=60))
def test_canonical_guid_matches_rule(spark, inputs):
    assert spark_values(spark, values.canonical_guid, inputs) == [brute.canonical_guid(v) for v in inputs]


@settings(max_examples=8, deadline=None)
@given(st.lists(date_like(), min_size=20, max_size=60))
def test_parse_order_day_matches_rule(spark, inputs):
    assert spark_values(spark, values.parse_order_day, inputs) == [brute.parse_day(v) for v in inputs]


def status_time_rule(text):
    """Plain-Python reading of 'yyyy-MM-ddTHH:mm:ss[.f][Z|+hh:mm]' as a UTC wall-clock value."""
    import datetime as dt
    import re

    m = re.fullmatch(r"([0-9]{4})-([0-9]{2})-([0-9]{2})T([0-9]{2}):([0-9]{2}):([0-9]{2})"
                     r"(?:\.([0-9]+))?(Z|[+-][0-9]{2}:[0-9]{2})?", text or "")
    if not m:
        return None
    try:
        micro = int((m.group(7) or "").ljust(6, "0")[:6])
        value = dt.datetime(*(int(m.group(i)) for i in range(1, 7)), micro)
    except ValueError:
        return None
    zone = m.group(8)
    if zone and zone != "Z":
        sign = 1 if zone[0] == "+" else -1
        hours, minutes = int(zone[1:3]), int(zone[4:6])
        if hours > 18 or minutes > 59:
            return None
        value -= sign * dt.timedelta(hours=hours, minutes=minutes)
    return value.strftime("%Y-%m-%d %H:%M:%S.%f")


def time_like():
    def digits(n):
        return st.text("0123456789", min_size=n, max_size=n)

    base = st.tuples(st.just("2026-"), st.sampled_from(["01", "02", "12", "13"]), st.just("-"),
                     st.sampled_from(["01", "28", "29", "31"]), st.just("T"),
                     st.sampled_from(["00", "09", "23", "24"]), st.just(":"), digits(2), st.just(":"),
                     st.sampled_from(["00", "59", "60"])).map("".join)
    fraction = st.one_of(st.just(""), digits(1).map(lambda d: "." + d), digits(3).map(lambda d: "." + d),
                         digits(7).map(lambda d: "." + d))
    zone = st.sampled_from(["", "Z", "+03:00", "-02:30", "+14:00"])
    return st.tuples(base, fraction, zone).map("".join)


@settings(max_examples=8, deadline=None)
@given(st.lists(time_like(), min_size=20, max_size=60))
def test_parse_status_time_matches_rule(spark, inputs):
    def as_text(c):
        return F.date_format(values.parse_status_time(c), "yyyy-MM-dd HH:mm:ss.SSSSSS")

    assert spark_values(spark, as_text, inputs) == [status_time_rule(v) for v in inputs]


@settings(max_examples=6, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["", "utf-8", "windows-1251", "koi8-r", "us-ascii", "cp1252", "x-unknown"]),
                          st.binary(max_size=30)), min_size=10, max_size=30))
def test_decoding_matches_python_codecs(spark, cases):
    from edirecon.functions.text import decode_columns

    blobs = [(i, bytearray((f'<?xml version="1.0" encoding="{enc}"?>'.encode() if enc else b"") + body))
             for i, (enc, body) in enumerate(cases)]
    df = spark.createDataFrame(blobs, "i int, content binary")
    got = [(r.encoding, r.text) for r in decode_columns(df).orderBy("i").collect()]
    assert got == [(brute.encoding_of(bytes(b)), brute.decode(bytes(b))) for _, b in blobs]


def order_document():
    """Made-up order responses with absent, empty, repeated and padded parts, sometimes cut."""
    value = st.sampled_from(["", "A", " padded ", "a &amp; b", "Принята", "x&lt;y"])
    def optional(strategy):
        return st.one_of(st.just(None), strategy)

    def element(tag):
        return optional(st.lists(value, min_size=1, max_size=2)).map(
            lambda vs: "" if vs is None else "".join(f"<{tag}>{v}</{tag}>" for v in vs))

    def attribute(name):
        return optional(value).map(lambda v: "" if v is None else f' {name}="{v}"')

    origin = st.lists(st.tuples(attribute("number"), attribute("date")), max_size=2).map(
        lambda os: "".join(f"<originOrder{n}{d}/>" for n, d in os))
    response = st.lists(st.tuples(attribute("number"), attribute("date"), attribute("status"), origin),
                        max_size=2).map(
        lambda rs: "".join(f"<orderResponse{n}{d}{s}>{o}<lineItems><lineItem/></lineItems></orderResponse>"
                           for n, d, s, o in rs))
    header = st.tuples(element("sender"), element("recipient"), element("documentType")).map(
        lambda h: f"<interchangeHeader>\n  {h[0]}{h[1]}{h[2]}\n</interchangeHeader>")
    message = st.tuples(attribute("id"), optional(header), response).map(
        lambda m: f"<eDIMessage{m[0]}>\n{m[1] or ''}\n{m[2]}</eDIMessage>")
    doc = st.tuples(st.sampled_from(["", '<?xml version="1.0"?>\n', "﻿<!-- c -->"]), message,
                    st.sampled_from(["", "\n<eDIMessage id='2'/>"]))
    cut = st.one_of(st.just(None), st.integers(min_value=5, max_value=80))
    return st.tuples(doc.map("".join), cut).map(lambda dc: dc[0] if dc[1] is None else dc[0][:dc[1]])


@settings(max_examples=6, deadline=None)
@given(st.lists(order_document(), min_size=10, max_size=30))
def test_shredding_matches_expat(spark, documents):
    from edirecon.operators import order_responses as orr

    rows = [(f"ORDRSP_{i}.xml", f"/in/ORDRSP_{i}.xml", None, 0, bytearray(d.encode("utf-8")))
            for i, d in enumerate(documents)]
    raw = spark.createDataFrame(rows, "file_name string, path string, modification_time timestamp, "
                                      "length long, content binary")
    got = {r.file_name: r.asDict() for r in orr.classify_order_files(raw).collect()}
    cols = ["msg_id", "sender_gln", "recipient_gln", "document_type", "msg_number", "msg_date",
            "msg_status", "origin_number", "origin_date"]
    for name, _, _, _, content in rows:
        expected = brute.order_file({"content": bytes(content)})
        g = got[name]
        assert (g["malformed"], g["root_name"], g["is_message"]) == (
            expected["malformed"], expected["root_name"], expected["is_message"]), bytes(content)
        if not expected["malformed"] and expected["is_message"]:
            assert [g[c] for c in cols] == [expected[c] for c in cols], bytes(content)


def report_document():
    """Made-up status reports: items with and without status items, optional and empty values."""
    value = st.sampled_from(["", "x", "\n  padded\n", "{0A1B2C3D-0000-4000-8000-00000000000F}", "a &amp; b"])

    def element(tag):
        return st.one_of(st.just(""), value.map(lambda v: f"<{tag}>{v}</{tag}>"))

    status = st.tuples(element("dateTime"), element("stage"), element("description")).map(
        lambda s: f"<statusItem>{s[0]}{s[1]}{s[2]}</statusItem>")
    item = st.tuples(element("messageId"), st.lists(status, max_size=3)).map(
        lambda it: f"<reportItem>{it[0]}{''.join(it[1])}</reportItem>")
    root = st.sampled_from(["statusReport", "statusReports"])
    doc = st.tuples(root, st.lists(item, max_size=3)).map(
        lambda d: f'<?xml version="1.0"?>\n<{d[0]}><reportDateTime>t</reportDateTime>{"".join(d[1])}</{d[0]}>')
    cut = st.one_of(st.just(None), st.integers(min_value=10, max_value=120))
    return st.tuples(doc, cut).map(lambda dc: dc[0] if dc[1] is None else dc[0][:dc[1]])


@settings(max_examples=6, deadline=None)
@given(st.lists(report_document(), min_size=10, max_size=30))
def test_report_items_match_expat(spark, documents):
    from edirecon.operators import status_reports as srp

    rows = [(f"r{i}.xml", f"/rep/r{i}.xml", None, 0, bytearray(d.encode("utf-8"))) for i, d in enumerate(documents)]
    raw = spark.createDataFrame(rows, "file_name string, path string, modification_time timestamp, "
                                      "length long, content binary")
    files = srp.classify_report_files(raw)
    items = {}
    for r in srp.item_rows(files).collect():
        items.setdefault(r.file_name, []).append((r.item_pos, r.status_pos, r.message_id, r.date_time, r.description))
    first = {r.file_name: (r.message_id, r.date_time, r.description) for r in srp.first_item_rows(files).collect()}
    for name, _, _, _, content in rows:
        expected = brute.report_file({"content": bytes(content)})
        assert sorted(items.get(name, [])) == sorted(expected["items"]), bytes(content)
        if expected["malformed"]:
            assert name not in first, bytes(content)
        else:
            top = min(expected["items"]) if expected["items"] else None
            assert first[name] == ((top[2], top[3], top[4]) if top else (None, None, None)), bytes(content)
