"""Incremental jobs that update the warehouse batch by batch, without a full reload."""
