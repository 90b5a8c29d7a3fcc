"""Data quality audits: constraint violations, key integrity, failed title lookups and missing events."""
