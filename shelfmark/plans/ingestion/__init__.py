"""Validate saved book service responses and ingest their records into Bronze."""
