"""Inbound EDI message reconciliation on Spark: order responses and status reports."""
