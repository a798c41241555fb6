"""Parameters and fixed vocabularies of the two import jobs.

The folders come from the one-row settings table; the texts below are the
values the jobs write into the log, the error table, the document status
events and the outgoing status reports.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class Folders:
    """The three configured folders. Paths of landed files start with these."""

    inbox_dir: str
    outbox_dir: str
    reports_dir: str


# Job names, used as procedure_name in the error table, as source in the message
# log and as job in the ledger of handled files.
ORDER_RESPONSES = "order_responses"
STATUS_REPORTS = "status_reports"

# Source labels of document status events.
SOURCE_ORDER_RESPONSE = "order_response"
SOURCE_STATUS_REPORT = "status_report"

# File kinds of the work list.
KIND_ORDER_RESPONSE = "order_response"
KIND_STATUS_REPORT = "status_report"

# Name prefix of order-response files in the inbox (compared ignoring case).
ORDER_RESPONSE_PREFIX = "ORDRSP"

# Root elements of the two message types (compared exactly).
ORDER_RESPONSE_ROOT = "eDIMessage"
STATUS_REPORT_ROOT = "statusReport"

# Error codes, in the order of precedence used when several apply.
MALFORMED_XML = "MALFORMED_XML"
ROOT_MISMATCH = "ROOT_MISMATCH"
BAD_DATE = "BAD_DATE"
DOC_NOT_FOUND = "DOC_NOT_FOUND"
BAD_GUID = "BAD_GUID"
ERROR_CODES = (MALFORMED_XML, ROOT_MISMATCH, BAD_DATE, DOC_NOT_FOUND, BAD_GUID)

# Error number recorded for an order response whose document is unknown.
DOC_NOT_FOUND_NUMBER = 50001

# Store-request state codes set by order responses.
STATE_REJECTED = 10
STATE_ACCEPTED = 11

# Actions of order responses by status.
ACCEPT = "accept"
REJECT = "reject"
CHANGE = "change"
NO_ACTION = "none"

# Outcomes of status reports without error.
UPDATED = "updated"
UNKNOWN_MESSAGE = "unknown_message"
NO_ITEMS = "no_items"

# Results of outgoing status reports.
RESULT_OK = "Ok"
RESULT_FAIL = "Fail"


@dataclass(frozen=True)
class Texts:
    """Texts written by the jobs. Override to localise them."""

    accepted_status: str = "accepted"
    rejected_status: str = "rejected"
    delivered: str = "message delivered"
    processing_error: str = "error while processing the message"
    change_not_supported: str = "changing orders is not supported"
    response_log: str = "order response received"
    report_log: str = "status report received"
    not_found_prefix: str = "document N"
    not_found_middle: str = " of "
    not_found_suffix: str = " not found"
    malformed_message: str = "file is not well-formed XML in its declared encoding"
    root_mismatch_message: str = "root element is not the expected message"
    bad_date_message: str = "origin order date is not a date"
    bad_guid_message: str = "message id is not a GUID"


@dataclass(frozen=True)
class JobOptions:
    """Options shared by the jobs."""

    texts: Texts = field(default_factory=Texts)
