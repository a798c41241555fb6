"""SQL statements of the expected result of the queries that need the tables alone.

Each statement reads the input tables as views under their own names and
returns the same rows as the query of the same name. The tests run them in an
embedded SQL engine and compare.
"""

from __future__ import annotations

from importlib import resources

NAMES = (
    "inbox_listing", "pending_files", "settings_paths", "empty_inbound_files",
    "redelivered_files", "dedupe_landed_files", "registry_by_message", "registry_by_document",
)


def statement(name: str) -> str:
    return resources.files("edirecon.operators").joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")


def statements() -> dict[str, str]:
    return {name: statement(name) for name in NAMES}
