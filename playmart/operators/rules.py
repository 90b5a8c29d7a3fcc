"""Column validation rules: data types, not-null constraints and maximum string lengths.

Parquet enforces none of them and Spark's ``VARCHAR`` counts characters, not bytes. They are
therefore checked as expressions, in the same pass that writes or reads the rows.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from playmart.schema import Field, TableSpec

# The column holding a row's rejection reason. It is null for valid rows.
REJECTION_COLUMN = "refusal"
REJECTION_TYPE = "struct<column_name: string, reason: string, file_path: string, line_no: bigint, line: string>"


class ValidationRule(NamedTuple):
    """A column constraint, with the SQL condition that detects a violation."""

    column_name: str
    reason: str
    is_broken: str


def build_field_rules(field: Field, value_sql: str) -> list[ValidationRule]:
    """Build the not-null and length rules of `field` for the SQL expression `value_sql`."""
    rules = []
    if field.required:
        rules.append(ValidationRule(field.name, "null", f"{value_sql} IS NULL"))
    if field.width is not None:
        too_long = (
            f"{value_sql} IS NOT NULL AND octet_length({value_sql}) > {field.width}"
        )
        rules.append(ValidationRule(field.name, "too_long", too_long))
    return rules


def build_table_rules(
    spec: TableSpec, columns: Collection[str]
) -> list[ValidationRule]:
    """Build the rules for the fields of `spec` listed in `columns`, in schema order."""
    fields = [field for field in spec.fields if field.name in columns]
    return [rule for field in fields for rule in build_field_rules(field, field.name)]


def first_violation_sql(rules: Iterable[ValidationRule]) -> str:
    """Build SQL that yields the ``column_name`` and ``reason`` of the first violated rule, or null."""
    when_clauses = " ".join(
        f"WHEN {rule.is_broken} THEN ('{rule.column_name}', '{rule.reason}')"
        for rule in rules
    )
    violation_sql = f"CASE {when_clauses} END" if when_clauses else "NULL"
    return f"CAST({violation_sql} AS struct<column_name: string, reason: string>)"


def is_valid_sql(spec: TableSpec, columns: Collection[str]) -> str:
    """Build a SQL predicate that is true when a row passes all rules of `spec` for `columns`."""
    return (
        " AND ".join(
            f"NOT ({rule.is_broken})" for rule in build_table_rules(spec, columns)
        )
        or "true"
    )


def filter_valid_rows(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the rows that pass all rules of `spec` for the columns present in `df`."""
    return df.filter(is_valid_sql(spec, df.columns))


def mark_rejected(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Cast `df` to the schema of `spec` and record each row's first violation in ``refusal``.

    Columns are matched by name, and missing columns are null. The reasons are ``bad_value`` for a
    failed cast, ``null`` and ``too_long``.
    """
    source_types = dict(df.dtypes)
    select_exprs, rules = [], []
    for field in spec.fields:
        value_sql = field.name
        if field.name not in source_types:
            value_sql = f"CAST(NULL AS {field.type})"
        elif source_types[field.name] != field.type:
            value_sql = f"try_cast({field.name} AS {field.type})"
            cast_failed = f"{field.name} IS NOT NULL AND {value_sql} IS NULL"
            rules.append(ValidationRule(field.name, "bad_value", cast_failed))
        select_exprs.append(f"{value_sql} AS {field.name}")
        rules += build_field_rules(field, value_sql)
    return df.selectExpr(
        *select_exprs, f"{first_violation_sql(rules)} AS {REJECTION_COLUMN}"
    )


def map_columns_by_position(
    df: DataFrame, spec: TableSpec, columns: Sequence[str] = ()
) -> DataFrame:
    """Rename the columns of `df` by position, like SQL's ``INSERT INTO table (columns) SELECT ...``.

    `columns` defaults to all columns of `spec` except the identity column, in schema order.
    """
    target_cols = list(columns) or [
        name for name in spec.columns if name != spec.identity
    ]
    if unknown_cols := [name for name in target_cols if name not in spec.columns]:
        raise ValueError(f"{spec.name} has no column {', '.join(unknown_cols)}")
    if len(target_cols) != len(df.columns):
        raise ValueError(
            f"{spec.name}: {len(df.columns)} values for {len(target_cols)} columns"
        )
    return df.toDF(*target_cols)
