"""Jobs: ingest, publish silver and gold, season runs, compaction and merges."""
