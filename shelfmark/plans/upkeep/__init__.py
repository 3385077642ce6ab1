"""Data lake maintenance: incremental merges, compaction and schema evolution."""
