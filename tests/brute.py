"""Brute-force version of the file-level rules, in plain Python.

Used only by the tests: it reads the parquet tables with pyarrow, walks every
file with expat and computes per-file expectations with dictionaries, with no
Spark involved. It follows the written rules of each query directly and makes
no attempt to be fast.
"""

from __future__ import annotations

import codecs
import re
import xml.parsers.expat as expat
from dataclasses import dataclass, field

import pyarrow.parquet as pq

DECL_RE = re.compile(rb"^(?:\xef\xbb\xbf)?<\?xml\s[^>]*?encoding\s*=\s*[\"']([A-Za-z0-9._:-]+)[\"']")
ROOT_RE = re.compile(
    r"^﻿?(?:\s|<\?.*?\?>|<!--.*?-->|<!DOCTYPE(?:[^\[>]|\[.*?\])*>)*<([A-Za-z_:][^\s/>!?]*)", re.S)
GUID_RE = re.compile(r"[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}")
CODECS = {"utf-8": "utf-8", "utf8": "utf-8", "windows-1251": "cp1251", "cp1251": "cp1251",
          "windows-1252": "cp1252", "cp1252": "cp1252", "koi8-r": "koi8_r", "iso-8859-5": "iso8859_5",
          "cp866": "cp866", "iso-8859-1": "latin_1", "latin1": "latin_1", "us-ascii": "ascii",
          "ascii": "ascii", "windows-1250": "cp1250", "iso-8859-2": "iso8859_2"}


def read_rows(path: str) -> list[dict]:
    return pq.read_table(path).to_pylist()


# First bytes of UTF-16 content: a byte-order mark, or the characters '<?'.
WIDE = {b"\xff\xfe": "utf-16-le", b"<\0?\0": "utf-16-le", b"\xfe\xff": "utf-16-be", b"\0<\0?": "utf-16-be"}


def wide_codec(content: bytes) -> str | None:
    return next((codec for start, codec in WIDE.items() if content.startswith(start)), None)


def encoding_of(content: bytes) -> str:
    if wide_codec(content):
        return "utf-16"
    m = DECL_RE.match(content)
    return m.group(1).decode("ascii").lower() if m else "utf-8"


def decode(content: bytes) -> str | None:
    enc = encoding_of(content)
    codec = wide_codec(content) or CODECS.get(enc)
    if codec is None:
        return None
    try:
        text = codecs.decode(content, codec)
    except UnicodeDecodeError:
        return None
    if codec.startswith("utf-") and text.startswith("﻿"):
        text = text[1:]
    return text


@dataclass
class Node:
    tag: str
    attrs: dict
    children: list = field(default_factory=list)
    parts: list = field(default_factory=list)

    def kids(self, tag: str) -> list["Node"]:
        return [c for c in self.children if isinstance(c, Node) and c.tag == tag]

    def text(self) -> str:
        return "".join(self.parts)


class _Done(Exception):
    pass


def parse_first_root(text: str) -> tuple[bool, Node | None]:
    """(well_formed, root): parse up to the end of the first root element."""
    if text is None or text == "":
        return False, None
    parser = expat.ParserCreate("UTF-8")
    stack: list[Node] = []
    result: list[Node] = []

    def start(tag, attrs):
        node = Node(tag, dict(attrs))
        if stack:
            stack[-1].children.append(node)
        stack.append(node)

    def end(tag):
        node = stack.pop()
        if not stack:
            result.append(node)
            raise _Done()

    def chars(data):
        if stack:
            stack[-1].parts.append(data)

    parser.StartElementHandler = start
    parser.EndElementHandler = end
    parser.CharacterDataHandler = chars
    try:
        parser.Parse(text.encode("utf-8"), True)
    except _Done:
        return True, result[0]
    except expat.ExpatError:
        return False, None
    return bool(result), (result[0] if result else None)


def first_text(node: Node | None, tag: str) -> str | None:
    if node is None:
        return None
    kids = node.kids(tag)
    return kids[0].text() if kids else None


def root_name(text: str | None) -> str | None:
    if text is None:
        return None
    m = ROOT_RE.match(text)
    return m.group(1) if m else None


def versions(rows: list[dict], keep) -> dict:
    """One row per (path, modification_time) among rows where keep(row)."""
    out = {}
    for r in rows:
        if keep(r):
            out.setdefault((r["path"], r["modification_time"]), r)
    return out


def in_folder(r: dict, folder: str) -> bool:
    return r["path"] == folder + "/" + r["file_name"]


def order_file(r: dict) -> dict:
    content = r["content"]
    text = decode(content)
    wf, root = parse_first_root(text)
    malformed = len(content) == 0 or text is None or not wf
    name = root_name(text)
    out = {"text": text, "malformed": malformed, "root_name": name,
           "is_message": name == "eDIMessage"}
    if not malformed and out["is_message"]:
        hdr = root.kids("interchangeHeader")
        hdr = hdr[0] if hdr else None
        resp = root.kids("orderResponse")
        resp = resp[0] if resp else None
        orig = resp.kids("originOrder")[0] if resp is not None and resp.kids("originOrder") else None
        out.update(
            msg_id=root.attrs.get("id"),
            sender_gln=first_text(hdr, "sender"), recipient_gln=first_text(hdr, "recipient"),
            document_type=first_text(hdr, "documentType"),
            msg_number=resp.attrs.get("number") if resp is not None else None,
            msg_date=resp.attrs.get("date") if resp is not None else None,
            msg_status=resp.attrs.get("status") if resp is not None else None,
            origin_number=orig.attrs.get("number") if orig is not None else None,
            origin_date=orig.attrs.get("date") if orig is not None else None,
        )
    return out


def report_file(r: dict) -> dict:
    content = r["content"]
    text = decode(content)
    wf, root = parse_first_root(text)
    malformed = len(content) == 0 or text is None or not wf
    name = root_name(text)
    items = []
    if not malformed and name == "statusReport":
        for i, it in enumerate(root.kids("reportItem"), 1):
            mid = first_text(it, "messageId")
            for j, st in enumerate(it.kids("statusItem"), 1):
                items.append((i, j, mid, first_text(st, "dateTime"), first_text(st, "description")))
    return {"text": text, "malformed": malformed, "root_name": name, "items": items}


def canonical_guid(raw: str | None) -> str | None:
    if raw is None:
        return None
    s = raw[1:-1] if len(raw) >= 2 and raw.startswith("{") and raw.endswith("}") else raw
    s = s.lower()
    return s if GUID_RE.fullmatch(s) else None


# ---- whole-job expectations ---------------------------------------------------

ISO_DAY_RE = re.compile(r"([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[T ].*)?", re.S)
COMPACT_RE = re.compile(r"[0-9]{8}")


def parse_day(text):
    import datetime as dt
    if text is None:
        return None
    m = ISO_DAY_RE.fullmatch(text)
    try:
        if m:
            return dt.date.fromisoformat(m.group(1))
        if COMPACT_RE.fullmatch(text):
            return dt.date(int(text[:4]), int(text[4:6]), int(text[6:8]))
    except ValueError:
        return None
    return None


def folders(data_dir: str) -> dict:
    return read_rows(f"{data_dir}/folder_settings.parquet")[0]


def registry_by_document(data_dir: str) -> dict:
    import datetime as dt
    best = {}
    for r in read_rows(f"{data_dir}/outbound_messages.parquet"):
        if r["doc_date"] is None:
            continue
        day = r["doc_date"].astimezone(dt.timezone.utc).date()
        key = (r["doc_name"].rstrip(" ").lower(), day)
        rank = (r["doc_date"], r["message_id"])
        if key not in best or rank > best[key][0]:
            best[key] = (rank, r)
    return {k: v[1] for k, v in best.items()}


def registry_by_message(data_dir: str) -> dict:
    def rank(r):
        return tuple((v is not None, v) for v in (r["doc_date"], r["doc_id"], r["doc_type"], r["doc_name"],
                                                  r["message_filename"]))
    best = {}
    for r in read_rows(f"{data_dir}/outbound_messages.parquet"):
        if r["message_id"] not in best or rank(r) > rank(best[r["message_id"]]):
            best[r["message_id"]] = r
    return best


def naive(ts):
    import datetime as dt
    return ts.astimezone(dt.timezone.utc).replace(tzinfo=None)


def order_routes(data_dir: str) -> dict:
    """Per inbox file version: the routed values of the order-response job."""
    inbox = folders(data_dir)["inbox_dir"]
    rows = read_rows(f"{data_dir}/response_files.parquet")
    vers = versions(rows, lambda r: in_folder(r, inbox) and r["file_name"].upper().startswith("ORDRSP"))
    docs = registry_by_document(data_dir)
    out = {}
    for (path, mt), r in vers.items():
        f = order_file(r)
        f["file_name"] = r["file_name"]
        doc = None
        if f["malformed"]:
            code = "MALFORMED_XML"
        elif not f["is_message"]:
            code = "ROOT_MISMATCH"
        else:
            f["origin_day"] = parse_day(f["origin_date"])
            f["date_state"] = ("absent" if f["origin_date"] is None
                               else "ok" if f["origin_day"] is not None else "bad")
            if f["date_state"] == "bad":
                code = "BAD_DATE"
            else:
                if f["date_state"] == "ok" and f["origin_number"] is not None:
                    doc = docs.get((f["origin_number"].rstrip(" ").lower(), f["origin_day"]))
                code = None if doc is not None else "DOC_NOT_FOUND"
        f["error_code"] = code
        f["doc"] = doc
        action = None
        if code is None:
            status = (f["msg_status"] or "").rstrip(" ").lower() if f["msg_status"] is not None else None
            action = {"accepted": "accept", "rejected": "reject", "changed": "change"}.get(status, "none")
        f["action"] = action
        f["outcome"] = code or action
        out[(path, naive(mt))] = f
    return out


def report_routes(data_dir: str) -> dict:
    """Per report file version: first item, GUID check, lookup and outcome."""
    reports_dir = folders(data_dir)["reports_dir"]
    rows = read_rows(f"{data_dir}/report_files.parquet")
    vers = versions(rows, lambda r: in_folder(r, reports_dir))
    registry = registry_by_message(data_dir)
    out = {}
    for (path, mt), r in vers.items():
        f = report_file(r)
        f["file_name"] = r["file_name"]
        first = min(f["items"]) if f["items"] else None
        f["first"] = first
        raw = first[2] if first else None
        canon = canonical_guid(raw)
        f["raw_id"], f["canonical_id"] = raw, canon
        if f["malformed"]:
            code = "MALFORMED_XML"
        elif raw is not None and canon is None:
            code = "BAD_GUID"
        else:
            code = None
        doc = registry.get(canon) if code is None and canon is not None else None
        f["error_code"], f["doc"] = code, doc
        f["outcome"] = code or ("updated" if doc else "unknown_message" if canon else "no_items")
        out[(path, naive(mt))] = f
    return out
