"""Structured Streaming forms of the jobs, landing and streaming aggregates."""
