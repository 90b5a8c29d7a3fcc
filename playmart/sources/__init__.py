"""Readers for sources outside the warehouse: raw JSON Lines, object store listings and input tables."""
