"""Bronze file audits, plus business rule, statistical and referential integrity checks on ingested records."""
