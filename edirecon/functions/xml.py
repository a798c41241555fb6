"""Document schemas for ``from_xml`` and the options that give XPath-like values.

Every element that may repeat is declared as an array so that index 0 is the
first occurrence (a struct field would keep the last one). Attributes carry the
``_`` prefix. Values keep their surrounding blanks; entities are decoded by the
parser. A corrupt-record column reports text that is not well-formed from its
start to the end of the first root element.

The value of an element is all text in it, whatever child elements, CDATA sections, comments
and processing instructions lie in between. The parser gives child elements back as tags within the value, where
they look like escaped text. So in documents with such values every '<' that is text is marked before
parsing; afterwards the remaining tags go and the marks become '<' again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

CORRUPT_COLUMN = "_corrupt"

XML_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT_COLUMN,
    "ignoreSurroundingSpaces": "false",
    "attributePrefix": "_",
    "valueTag": "_VALUE",
}

# Order response: eDIMessage @id / interchangeHeader / orderResponse / originOrder.
ORDER_RESPONSE_SCHEMA = (
    "_id string, "
    "interchangeHeader array<struct<"
    "sender: array<string>, recipient: array<string>, documentType: array<string>>>, "
    "orderResponse array<struct<"
    "_number: string, _date: string, _status: string, "
    "originOrder: array<struct<_number: string, _date: string>>>>, "
    f"{CORRUPT_COLUMN} string"
)

# Status report: statusReport / reportItem / messageId, statusItem / dateTime, description.
STATUS_REPORT_SCHEMA = (
    "reportItem array<struct<"
    "messageId: array<string>, "
    "statusItem: array<struct<dateTime: array<string>, description: array<string>>>>>, "
    f"{CORRUPT_COLUMN} string"
)

# Elements of both messages that hold a value.
VALUE_ELEMENTS = ("sender", "recipient", "documentType", "messageId", "dateTime", "description")

# The start of a value element whose next markup is not an end tag.
_VALUE_THEN_MARKUP = "(?:" + "|".join(VALUE_ELEMENTS) + r")(?:\s[^>]*+)?+>[^<]*+<(?!/)"
_MARKED_UP_RE = r"<(?:[\w.-]++:)?+" + _VALUE_THEN_MARKUP

# The same without the namespace prefix. Looking for a prefix in every tag takes long, so it is left to documents that this finds.
_PERHAPS_MARKED_UP_RE = "[<:]" + _VALUE_THEN_MARKUP

# Comments, processing instructions, CDATA sections, tags, and the text between them.
_TOKEN_RE = r"(?s)(<!--.*?-->|<\?.*?\?>|<!\[CDATA\[.*?\]\]>|<[^<>]*>?|[^<]+)"
_TAG_RE = r"""<(?:[^<>"]|"[^"]*")*>"""

# Stands for '<' in text; where the character itself occurs, it is followed by '0' instead of '1'.
MARK = "\uf8f0"

# Lines of an order response; parsed apart, since few queries need them and they are most of a file.
ORDER_LINES_SCHEMA = (
    "orderResponse array<struct<lineItems: array<struct<lineItem: array<struct<"
    "gtin: array<string>, internalBuyerCode: array<string>, "
    "orderedQuantity: array<struct<_VALUE: string>>, confirmedQuantity: array<struct<_VALUE: string>>>>>>>>, "
    f"{CORRUPT_COLUMN} string"
)

# Minimal schema used only to test well-formedness of any document.
WELL_FORMED_SCHEMA = f"{CORRUPT_COLUMN} string"


def with_marks(text: Column) -> Column:
    """The document without comments and processing instructions, its CDATA as plain text and every '<' of text marked."""
    def token(part: Column) -> Column:
        inner = F.substring(part, F.lit(10), F.length(part) - 12)
        escaped = F.replace(F.replace(inner, F.lit("&"), F.lit("&amp;")), F.lit("<"), F.lit("&lt;"))
        return (F.when(part.startswith("<!--") | part.startswith("<?"), F.lit(""))
                .when(part.startswith("<![CDATA["), F.replace(escaped, F.lit(">"), F.lit("&gt;"))).otherwise(part))

    marked = F.replace(text, F.lit(MARK), F.lit(MARK + "0"))
    plain = F.array_join(F.transform(F.regexp_extract_all(marked, F.lit(_TOKEN_RE), F.lit(1)), token), "")
    return F.regexp_replace(plain, "&(?:lt|#0*60|#[xX]0*3[cC]);", MARK + "1")


def without_tags(value: Column) -> Column:
    """A value as parsed from a document :func:`with_marks`, as the text that it stands for."""
    text = F.regexp_replace(value, _TAG_RE, "")
    return F.replace(F.replace(text, F.lit(MARK + "1"), F.lit("<")), F.lit(MARK + "0"), F.lit(MARK))


def _cleaned(structs: Column, *names: str) -> Column:
    """Structs whose named fields are arrays of values, with the text of each value."""
    def clean(struct: Column) -> Column:
        for name in names:
            struct = struct.withField(name, F.transform(struct[name], without_tags))
        return struct
    return F.transform(structs, clean)


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value worked out once however often it is used."""
    return first(F.transform(F.array(value), use))


def _parsed(text: Column, schema: str, clean: Callable[[Column], Column]) -> Column:
    """The parsed document; ``clean`` gets the ones with marked-up values."""
    def parse(marked: Column) -> Column:
        document = F.from_xml(F.when(marked, with_marks(text)).otherwise(text), schema, XML_OPTIONS)
        return _with(document, lambda parsed: F.when(marked, clean(parsed)).otherwise(parsed))
    return _with(text.rlike(_PERHAPS_MARKED_UP_RE) & text.rlike(_MARKED_UP_RE), parse)


def parse_order_response(text: Column) -> Column:
    return _parsed(text, ORDER_RESPONSE_SCHEMA, lambda document: document.withField(
        "interchangeHeader", _cleaned(document["interchangeHeader"], "sender", "recipient", "documentType")))


def parse_order_lines(text: Column) -> Column:
    return F.from_xml(text, ORDER_LINES_SCHEMA, XML_OPTIONS)


def parse_status_report(text: Column) -> Column:
    def clean(item: Column) -> Column:
        return item.withField("statusItem", _cleaned(item["statusItem"], "dateTime", "description"))
    return _parsed(text, STATUS_REPORT_SCHEMA, lambda document: document.withField(
        "reportItem", F.transform(_cleaned(document["reportItem"], "messageId"), clean)))


def first(array_col: Column) -> Column:
    """First element of an array column, NULL when the array is NULL or empty."""
    return F.get(array_col, 0)
