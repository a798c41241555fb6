"""Typed readers of the input tables."""
