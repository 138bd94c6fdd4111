"""Sinks: raw JSON landings and compacted columnar landings."""

from racelake.sinks.bronze import land_records

__all__ = ["land_records"]
