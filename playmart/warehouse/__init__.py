"""Parquet tables with atomic writes, and scratch space on shared storage."""

from playmart.warehouse.catalog import Warehouse
from playmart.warehouse.commits import Step
from playmart.warehouse.scratch import Snapshots, materialize, scratch_scope
from playmart.warehouse.table import MissingTable, RefusedRows, Table, WriteConflict

__all__ = [
    "MissingTable",
    "RefusedRows",
    "Snapshots",
    "Step",
    "Table",
    "Warehouse",
    "WriteConflict",
    "materialize",
    "scratch_scope",
]
