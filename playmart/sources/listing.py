"""File manifests, object counts and reconciliation for the source object store listing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from playmart.operators.relational import union_all

_IS_FILE = "NOT endswith(object_key, '/')"
_IN_SOURCE_FOLDER = "prefix IN ('log_data', 'song_data')"
_PREFIX = "if(contains(object_key, '/'), substring_index(object_key, '/', 1), '')"
_FILE_NAME = "substring_index(object_key, '/', -1)"
_DIRECTORY = f"left(object_key, length(object_key) - length({_FILE_NAME}) - 1)"


def manifest(objects: DataFrame) -> DataFrame:
    """Return one row per file, flagging non-empty, non-hidden source files as ``loadable``."""
    files = objects.filter(_IS_FILE).selectExpr(
        "object_key AS path",
        f"{_PREFIX} AS prefix",
        f"{_DIRECTORY} AS directory",
        f"{_FILE_NAME} AS file_name",
        "size_bytes",
    )
    is_loadable = f"{_IN_SOURCE_FOLDER} AND size_bytes > 0 AND left(file_name, 1) NOT IN ('_', '.')"
    return files.selectExpr("*", f"{is_loadable} AS loadable")


def count_objects(objects: DataFrame) -> DataFrame:
    """Count objects, files, directory markers, directories with files, and bytes per top-level prefix.

    The row with a null prefix is the grand total, and is returned even for an empty listing.
    """
    file_directory = f"if({_IS_FILE} AND contains(object_key, '/'), {_DIRECTORY}, NULL)"
    prefix_counts = objects.groupBy(expr(f"{_PREFIX} AS prefix")).agg(
        expr("count(*) AS objects"),
        expr(f"count_if({_IS_FILE}) AS files"),
        expr(f"count_if(NOT ({_IS_FILE})) AS markers"),
        expr(f"count(DISTINCT {file_directory}) AS directories"),
        expr(f"sum(if({_IS_FILE}, size_bytes, 0)) AS total_bytes"),
    )
    total_exprs = [
        f"coalesce(sum({name}), 0) AS {name}" for name in prefix_counts.columns[1:]
    ]
    return union_all([prefix_counts, prefix_counts.selectExpr(*total_exprs)])


def reconcile(objects: DataFrame, fetched_lines: DataFrame) -> DataFrame:
    """Compare listed and fetched source files, reporting ``not_fetched``, ``not_listed`` or ``size_differs``."""
    listed_files = manifest(objects).filter(_IN_SOURCE_FOLDER)
    fetched_files = fetched_lines.groupBy(expr("file_path AS path")).agg(
        expr("sum(octet_length(line) + 1) AS fetched_bytes"),
        expr("count(*) AS fetched_lines"),
    )
    mismatch_expr = """CASE WHEN fetched_lines IS NULL THEN 'not_fetched'
                      WHEN size_bytes IS NULL THEN 'not_listed'
                      WHEN size_bytes <> fetched_bytes THEN 'size_differs' END AS problem"""
    return (
        listed_files.join(fetched_files, "path", "full")
        .selectExpr(
            "path",
            mismatch_expr,
            "size_bytes AS listed_bytes",
            "fetched_bytes",
            "fetched_lines",
        )
        .filter("problem IS NOT NULL")
    )
