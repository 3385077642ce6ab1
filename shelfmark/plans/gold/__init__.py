"""The star schema, its aggregates and the warehouse refresh pipelines."""
