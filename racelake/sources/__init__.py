"""Sources: landed raw tables, JSON landing folders and recorded feed responses."""

from racelake.sources.landing import RAW_TABLES, read_json_landing, read_raw, read_raw_tables

__all__ = ["RAW_TABLES", "read_json_landing", "read_raw", "read_raw_tables"]
