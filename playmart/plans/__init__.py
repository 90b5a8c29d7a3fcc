"""Batch jobs for staging loads, the star schema, reports and incremental updates."""
