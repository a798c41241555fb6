"""Values with markup and files in wide and multi-byte encodings, against an independent XML parser and Python's codecs."""

from __future__ import annotations

import random
import xml.etree.ElementTree as ET

import pytest
from pyspark.sql import functions as F

from edirecon.functions.text import decode_columns
from edirecon.functions.xml import MARK, parse_order_response, parse_status_report

# Pieces of an element's content, made up for the test.
PIECES = ["a ", "é", "&lt;b&gt;", "&#60;", "&#x3C;", "&amp;lt;", "<i>", "</i>", "<b x=\"1\" y='2'/>", "<!-- <i> & -->", "<?p <i> ?>",
          "<![CDATA[<i> & ]] ]]>", "<![CDATA[<!--]]>", "\n", ">", MARK, MARK + "0", MARK + "1", "<description2>", "</description2>"]


def contents(count: int) -> list[str]:
    """Random contents, among them unbalanced ones."""
    rng = random.Random(11)
    return ["".join(rng.choices(PIECES, k=rng.randint(0, 7))) for _ in range(count)]


def test_values_are_the_whole_text_of_their_element(spark):
    rows, expected = [], []
    for i, content in enumerate(contents(4000)):
        text = f"<r><interchangeHeader><sender>{content}</sender></interchangeHeader></r>"
        report = (f"<r><reportItem><messageId>{content}</messageId><statusItem><stage><q/></stage>"
                  f"<description>{content}</description></statusItem></reportItem></r>")
        try:
            expected.append((i, "".join(ET.fromstring(text).find("interchangeHeader/sender").itertext())))
        except ET.ParseError:
            continue
        rows.append((i, text, report))
    assert len(rows) > 1000
    got = spark.createDataFrame(rows, "i int, text string, report string").select(
        "i", parse_order_response(F.col("text"))["interchangeHeader"][0]["sender"][0].alias("sender"),
        parse_status_report(F.col("report"))["reportItem"][0].alias("item")).collect()
    for row, (i, value) in zip(sorted(got), expected):
        assert (row.i, row.sender) == (i, value)
        assert row["item"].messageId == [value] and row["item"].statusItem[0].description == [value]


TEXT = "привет 漢字 é"


@pytest.mark.parametrize("content, encoding, text", [
    (b"\xff\xfe" + f"<?xml version='1.0' encoding='UTF-16'?><a>{TEXT}</a>".encode("utf-16-le"), "utf-16", f"<?xml version='1.0' encoding='UTF-16'?><a>{TEXT}</a>"),
    (b"\xfe\xff" + f"<a>{TEXT}</a>".encode("utf-16-be"), "utf-16", f"<a>{TEXT}</a>"),
    ("<?xml?>é".encode("utf-16-le"), "utf-16", "<?xml?>é"),
    ("<?xml?>é".encode("utf-16-be"), "utf-16", "<?xml?>é"),
    (b"\xff\xfe" + "ab".encode("utf-16-le")[:3], "utf-16", None),
    (b"\xfe\xff\xd8\x00\x00a", "utf-16", None),
    ("<?xml version='1.0' encoding='GB18030'?>漢字 привет".encode("gb18030"), "gb18030", "<?xml version='1.0' encoding='GB18030'?>漢字 привет"),
    ("<?xml version='1.0' encoding='Shift_JIS'?>漢字".encode("shift_jis"), "shift_jis", "<?xml version='1.0' encoding='Shift_JIS'?>漢字"),
    (b"<?xml version='1.0' encoding='GB18030'?>\xff\xff", "gb18030", None),
    (b"<?xml version='1.0' encoding='no-such'?>a", "no-such", None),
    (b"", "utf-8", ""),
])
def test_wide_and_multi_byte_encodings(spark, content, encoding, text):
    row = decode_columns(spark.createDataFrame([(content,)], "content binary")).first()
    assert (row.encoding, row.text) == (encoding, text)


def test_stretches_between_ascii_are_decoded_as_the_whole(spark):
    head = '<?xml version="1.0" encoding="%s"?>'
    texts = {name: head % name + text for name, text in (
        ("GB18030", '<a b="привет1">漢9A字 é€😀%41+~</a>'), ("Big5", '<a b="漢字">功能A許+%</a>'), ("EUC-KR", '<a>한국어 "한"</a>'), ("EUC-JP", "<a>日本語ｱ</a>"))}
    rows = spark.createDataFrame([(name, bytearray(text.encode(name))) for name, text in texts.items()], "name string, content binary")
    assert {row.name: row.text for row in decode_columns(rows).collect()} == texts


def test_utf_16_is_decoded_without_escaping_it(spark):
    plan = decode_columns(spark.createDataFrame([(b"",)], "content binary"))._jdf.queryExecution().optimizedPlan().toString()
    assert "UTF-16LE" in plan and "UTF-16BE" in plan
