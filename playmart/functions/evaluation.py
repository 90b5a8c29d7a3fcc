"""Helpers to avoid repeated evaluation of expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def prevent_inlining(column: Column) -> Column:
    """Wrap an expression so predicate pushdown cannot inline it into filters. Its value is unchanged."""
    return explode(array(column))
