"""Byte-to-text decoding and root-element detection, as Spark column expressions.

Every landed file is a blob. Its text is obtained by the encoding its XML
declaration names (UTF-8 when there is none). All work stays inside the JVM:

* UTF-8 is validated with ``try_validate_utf8`` (NULL for invalid bytes).
* Single-byte code pages (windows-1251 and friends) are decoded by reading the
  bytes as ISO-8859-1, which maps byte ``b`` to code point ``b`` one to one, and
  then translating the upper half through a table taken from Python's codec for
  that code page. Bytes a code page leaves undefined become U+FFFD, which marks
  the file as undecodable.
* UTF-16 is told by its byte-order mark or by the zero bytes in its first characters. It and all other
  encodings that the JVM knows (GB18030, Shift_JIS ...) are decoded by the JVM's own
  decoders, again with U+FFFD for bytes that are invalid.

No Python UDF is involved.
"""

from __future__ import annotations

import codecs
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Encoding names (lower case) that mean UTF-8.
UTF8_NAMES = ("utf-8", "utf8")

# Single-byte code pages that can be decoded, keyed by the names a declaration
# may use (lower case), valued by the Python codec that defines the mapping.
SINGLE_BYTE_CODECS = {
    **{f"{prefix}{page}": f"cp{page}" for page in range(1250, 1259) for prefix in ("windows-", "cp")},
    **{f"iso-8859-{part}": f"iso8859_{part}" for part in (*range(2, 12), *range(13, 17))},
    "koi8-r": "koi8_r",
    "koi8-u": "koi8_u",
    "cp866": "cp866",
    "ibm866": "cp866",
    "iso-8859-1": "latin_1",
    "latin1": "latin_1",
    "us-ascii": "ascii",
    "ascii": "ascii",
}

REPLACEMENT_CHAR = "�"

# Multi-byte encodings in which a byte below 80 is ASCII unless it follows a higher one, and '<' and '"' always are.
ASCII_BASED = ("gb18030", "gbk", "gb2312", "big5", "euc-jp", "euc-kr")

# ASCII, or a stretch of higher bytes with up to 40 ASCII bytes in between, up to the next '<' or '"'.
_STRETCH_RE = r"""([\x00-\x7F]+|[\x{80}-\x{FF}]++(?:[\x00-\x7F]{1,40}+[\x{80}-\x{FF}]++)*+[^<"]*)"""

# Valid UTF-16 as ISO-8859-1 characters: pairs of surrogates and other characters, without the last 256, some of which are invalid.
_UTF_16LE_RE = r"(?s)^(?:(?:.[^\x{D8}-\x{DF}\x{FF}])++|.[\x{D8}-\x{DB}].[\x{DC}-\x{DF}])*+\z"
_UTF_16BE_RE = r"(?s)^(?:(?:[^\x{D8}-\x{DF}\x{FF}].)++|[\x{D8}-\x{DB}].[\x{DC}-\x{DF}].)*+\z"

# XML declaration at the very start of the file, after an optional UTF-8
# byte-order mark (seen as the three ISO-8859-1 characters EF BB BF).
_DECLARED_ENCODING_RE = (
    r"^(?:\x{EF}\x{BB}\x{BF})?<\?xml\s[^>]*?encoding\s*=\s*[\"']([A-Za-z0-9._:-]+)[\"']"
)

# Name of the first element: skip a byte-order mark, white space, the XML
# declaration and processing instructions, comments and a doctype.
# The skip group is possessive (``*+``) and its branches start with distinct
# characters, so a long run of blanks or junk cannot make the match backtrack.
_ROOT_NAME_RE = (
    r"^\x{FEFF}?(?:\s|<\?.*?\?>|<!--.*?-->|<!DOCTYPE(?:[^\[>]|\[.*?\])*>)*+"
    r"<([A-Za-z_:][^\s/>!?]*)"
)


@lru_cache(maxsize=None)
def _upper_half(codec: str) -> str:
    """Characters of the bytes 80 to FF in a code page; U+FFFD where it has none."""
    return "".join(codecs.decode(bytes([b]), codec, "replace") for b in range(0x80, 0x100))


def declared_encoding(content: Column) -> Column:
    """Lower-cased encoding named by the XML declaration, 'utf-8' when none."""
    # up to the end of the declaration, however long it is
    head = F.decode(F.substring(content, F.lit(1), F.position(F.lit(b"?>"), content) + 1), "ISO-8859-1")
    found = F.nullif(F.regexp_extract(head, _DECLARED_ENCODING_RE, 1), F.lit(""))
    return F.coalesce(F.lower(found), F.lit("utf-8"))


def wide_encoding(content: Column) -> Column:
    """'utf-16le' or 'utf-16be' for content that starts with a byte-order mark or '<?' in it, else NULL."""
    two, four = F.substring(content, 1, 2), F.substring(content, 1, 4)
    return (F.when((two == F.lit(b"\xff\xfe")) | (four == F.lit(b"<\0?\0")), F.lit("utf-16le"))
            .when((two == F.lit(b"\xfe\xff")) | (four == F.lit(b"\0<\0?")), F.lit("utf-16be")))


def jvm_text(content: Column, encoding: Column) -> Column:
    """Content decoded by the JVM's decoder of that name, without a byte-order mark; NULL if there is none.

    Spark's own ``decode`` reads UTF-16, but fails on invalid bytes, so it gets contents without any. Other bytes
    are handed over percent-encoded, the form in which a built-in function can pass them to a decoder. That is slow,
    so of encodings that extend ASCII only the stretches with other characters take this way.
    """
    def decoded(part: Column) -> Column:
        escaped = F.regexp_replace(F.hex(part), "(..)", "%$1")
        return F.try_reflect(F.lit("java.net.URLDecoder"), F.lit("decode"), escaped, encoding)

    def stretch(part: Column) -> Column:
        return F.when(part.rlike(r"^[\x{80}-\x{FF}]"), decoded(F.encode(part, "ISO-8859-1"))).otherwise(part)

    latin = F.decode(content, "ISO-8859-1")
    stretches = F.transform(F.regexp_extract_all(latin, F.lit(_STRETCH_RE), F.lit(1)), stretch)
    text = (F.when((encoding == "utf-16le") & latin.rlike(_UTF_16LE_RE), F.decode(content, "UTF-16LE"))
            .when((encoding == "utf-16be") & latin.rlike(_UTF_16BE_RE), F.decode(content, "UTF-16BE"))
            .when(encoding.isin(*ASCII_BASED), F.array_join(stretches, "", REPLACEMENT_CHAR))
            .otherwise(decoded(content)))
    return F.regexp_replace(text, r"^\x{FEFF}", "")


def utf8_text(content: Column) -> Column:
    """Content as UTF-8 without a leading byte-order mark; NULL if not valid UTF-8."""
    marked = F.substring(content, 1, 3) == F.lit(b"\xef\xbb\xbf")
    return F.try_validate_utf8(F.when(marked, F.substring(content, 4, 1 << 30)).otherwise(content).cast("string"))


def single_byte_text(content: Column, encoding: Column) -> Column:
    """Content decoded by a known single-byte code page, else NULL.

    Bytes the code page leaves undefined come out as U+FFFD; see
    :func:`decode_columns`.
    """
    latin = F.decode(content, "ISO-8859-1")
    page = None
    for name, codec in SINGLE_BYTE_CODECS.items():
        characters = F.lit(_upper_half(codec))
        page = F.when(encoding == name, characters) if page is None else page.when(encoding == name, characters)
    return F.call_function("translate", latin, F.lit(_upper_half("latin_1")), page)


def decode_columns(df, content: str = "content"):
    """Add ``encoding`` and ``text`` to ``df`` (each decoding step evaluated once).

    ``encoding`` is 'utf-16' for both byte orders. ``text`` is NULL when the bytes are not valid or the encoding is unknown.
    """
    bytes_, name = F.col(content), F.col("encoding")
    known = [*UTF8_NAMES, *SINGLE_BYTE_CODECS]
    decoder = F.coalesce(F.col("_wide"), F.when(~name.isin(*known), name))
    candidates = (df.withColumn("_wide", wide_encoding(bytes_))
                  .withColumn("encoding", F.when(F.col("_wide").isNotNull(), F.lit("utf-16")).otherwise(declared_encoding(bytes_)))
                  .withColumn("_utf8", F.when(name.isin(*UTF8_NAMES), utf8_text(bytes_)))
                  .withColumn("_other", F.when(~name.isin(*UTF8_NAMES), F.coalesce(
                      F.when(decoder.isNotNull(), jvm_text(bytes_, decoder)), single_byte_text(bytes_, name)))))
    other = F.when(~F.contains(F.col("_other"), F.lit(REPLACEMENT_CHAR)), F.col("_other"))
    return candidates.withColumn("text", F.when(name.isin(*UTF8_NAMES), F.col("_utf8")).otherwise(other)).drop("_wide", "_utf8", "_other")


def root_element_name(text: Column) -> Column:
    """Name of the first element of the text; NULL when there is none."""
    return F.nullif(F.regexp_extract(text, "(?s)" + _ROOT_NAME_RE, 1), F.lit(""))
