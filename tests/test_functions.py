"""Column functions on small made-up values, including odd ones."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from edirecon.functions import text, values


def one(spark, expr, value, schema):
    return spark.createDataFrame([(value,)], f"v {schema}").select(expr(F.col("v")).alias("r")).first().r


def decode(spark, data: bytes):
    df = spark.createDataFrame([(bytearray(data),)], "content binary")
    return tuple(text.decode_columns(df).select("encoding", "text").first())


@pytest.mark.parametrize("data, expected", [
    (b"", ("utf-8", "")),
    (b"<a/>", ("utf-8", "<a/>")),
    (b"\xef\xbb\xbf<a>\xd0\x96</a>", ("utf-8", "<a>Ж</a>")),
    (b"<a>\xff</a>", ("utf-8", None)),
    ('<?xml version="1.0" encoding="Windows-1251"?><a>Ж</a>'.encode("cp1251"),
     ("windows-1251", '<?xml version="1.0" encoding="Windows-1251"?><a>Ж</a>')),
    (b"<?xml version='1.0' encoding='windows-1251'?><a>\x98</a>", ("windows-1251", None)),
    (b'<?xml version="1.0" encoding="us-ascii"?><a>\xe9</a>', ("us-ascii", None)),
    (b'<?xml version="1.0" encoding="ebcdic-xx"?><a/>', ("ebcdic-xx", None)),
    (b'<?xml version="1.0" encoding="koi8-r"?><a>\xf0</a>', ("koi8-r", '<?xml version="1.0" encoding="koi8-r"?><a>П</a>')),
    (b' <?xml version="1.0" encoding="windows-1251"?><a/>', ("utf-8", ' <?xml version="1.0" encoding="windows-1251"?><a/>')),
])
def test_decode(spark, data, expected):
    assert decode(spark, data) == expected


@pytest.mark.parametrize("value, expected", [
    ('<?xml version="1.0"?>\n<!-- c --><?pi x?>\n<!DOCTYPE r [<!ENTITY e "x">]>\n<eDIMessage id="1"/>', "eDIMessage"),
    ("﻿  <statusReport>", "statusReport"),
    ("<ns:root xmlns:ns='u'/>", "ns:root"),
    ("   ", None),
    ("junk <a/>", None),
    ("<!-- only a comment -->", None),
    ("<eDIMessage", "eDIMessage"),
    (" " * 20000 + "x", None),
])
def test_root_element_name(spark, value, expected):
    assert one(spark, text.root_element_name, value, "string") == expected


@pytest.mark.parametrize("value, expected", [
    ("2026-02-27", dt.date(2026, 2, 27)),
    ("2026-02-27T00:00:00", dt.date(2026, 2, 27)),
    ("2026-02-27 10:00", dt.date(2026, 2, 27)),
    ("20260227", dt.date(2026, 2, 27)),
    ("2026-02-30", None),
    ("27.02.2026", None),
    ("2026-02-27x", None),
    ("", None),
    (" 2026-02-27", None),
    ("not-a-date", None),
    (None, None),
])
def test_parse_order_day(spark, value, expected):
    assert one(spark, values.parse_order_day, value, "string") == expected


@pytest.mark.parametrize("value, expected", [
    ("0A1B2C3D-0000-4000-8000-00000000000F", "0a1b2c3d-0000-4000-8000-00000000000f"),
    ("{0a1b2c3d-0000-4000-8000-00000000000f}", "0a1b2c3d-0000-4000-8000-00000000000f"),
    ("{{0a1b2c3d-0000-4000-8000-00000000000f}}", None),
    (" 0a1b2c3d-0000-4000-8000-00000000000f", None),
    ("0a1b2c3d-0000-4000-8000-00000000000f\n", None),
    ("0a1b2c3d00004000800000000000000f", None),
    ("", None),
    ("{}", None),
])
def test_canonical_guid(spark, value, expected):
    assert one(spark, values.canonical_guid, value, "string") == expected


@pytest.mark.parametrize("value, expected", [
    ("2026-03-01T10:15:30", dt.datetime(2026, 3, 1, 10, 15, 30)),
    ("2026-03-01T10:15:30Z", dt.datetime(2026, 3, 1, 10, 15, 30)),
    ("2026-03-01T10:15:30.123", dt.datetime(2026, 3, 1, 10, 15, 30, 123000)),
    ("2026-03-01T10:15:30.1234567+03:00", dt.datetime(2026, 3, 1, 7, 15, 30, 123456)),
    ("2026-03-01T01:00:00-02:00", dt.datetime(2026, 3, 1, 3, 0, 0)),
    ("2026-03-01 10:15:30", None),
    ("2026-03-01T25:00:00", None),
    ("2026-03-01", None),
])
def test_parse_status_time(spark, value, expected):
    got = spark.createDataFrame([(value,)], "v string").select(
        F.date_format(values.parse_status_time(F.col("v")), "yyyy-MM-dd HH:mm:ss.SSSSSS").alias("r")).first().r
    assert got == (expected.strftime("%Y-%m-%d %H:%M:%S.%f") if expected else None)


def test_utc_text_day_and_hour(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 3, 1, 23, 59, 58, tzinfo=dt.timezone.utc),)], "t timestamp")
    row = df.select(values.utc_text(F.col("t")).alias("s"), values.utc_day(F.col("t")).alias("d"),
                    F.date_format(values.utc_hour(F.col("t")), "HH:mm").alias("h")).first()
    assert row.s == "2026-03-01T23:59:58"
    assert row.d == dt.date(2026, 3, 1)
    assert row.h == "23:00"


def test_text_key(spark):
    assert one(spark, values.text_key, "ТЗ-01  ", "string") == "тз-01"
    assert one(spark, values.text_key, " SR-1", "string") == " sr-1"
