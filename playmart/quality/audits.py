"""Table-level data quality audits, driven by the table specs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from playmart.operators.joins import find_unmatched
from playmart.operators.relational import find_duplicate_keys
from playmart.operators.rules import build_table_rules
from playmart.schema import Field, TableSpec
from playmart.session import create_literal_df


def count_rule_violations(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Count the rows violating each rule of `spec`. A row counts towards every rule it violates."""
    count_exprs = ", ".join(
        f"('{rule.column_name}', '{rule.reason}', count_if({rule.is_broken}))"
        for rule in build_table_rules(spec, df.columns)
    )
    return (
        df.selectExpr(f"array({count_exprs}) AS counts")
        .selectExpr(
            f"'{spec.name}' AS table_name",
            "inline(counts) AS (column_name, rule, violations)",
        )
        .filter("violations > 0")
    )


def audit_duplicate_keys(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return duplicate values of the declared key, with their total and distinct row counts."""
    return find_duplicate_keys(df, spec.key).selectExpr(
        f"'{spec.name}' AS table_name",
        f"concat_ws(',', {', '.join(spec.key)}) AS key_value",
        "row_count",
        "variants",
    )


def find_orphan_keys(
    songplays: DataFrame, dimension: DataFrame, spec: TableSpec
) -> DataFrame:
    """Return foreign keys missing from `dimension`, with play counts and first and last play times.

    The fact table is aggregated to one row per key before the join.
    """
    (key,) = spec.key
    plays_by_key = songplays.filter(f"{key} IS NOT NULL").groupBy(key)
    key_stats = plays_by_key.agg(
        expr("count(*) AS plays"),
        expr("min(start_time) AS first_time"),
        expr("max(start_time) AS last_time"),
    )
    return find_unmatched(key_stats, dimension, [key]).selectExpr(
        f"'{spec.name}' AS dimension",
        f"string({key}) AS key_value",
        *key_stats.columns[1:],
    )


def profile_columns(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Profile each column: null count, exact distinct count, and string length or numeric range.

    A single scan computes value counts for all columns, and every statistic is derived from those.
    """

    def build_stack_row(position: int, field: Field) -> str:
        # Integers get their own column, because casting to double would merge distinct large values.
        templates = {"string": "{}, NULL, NULL", "double": "NULL, NULL, {}"}
        values = templates.get(field.type, "NULL, bigint({}), NULL").format(field.name)
        return f"{position}, {values}"

    stack_args = ", ".join(
        build_stack_row(*indexed_field) for indexed_field in enumerate(spec.fields)
    )
    unpivoted = df.selectExpr(
        f"stack({len(spec.fields)}, {stack_args}) AS (position, text, whole, real)"
    )
    numeric_expr = "coalesce(double(whole), nanvl(double(real), NULL))"
    stats = (
        unpivoted.groupBy(unpivoted.columns)
        .agg(expr("count(*) AS n"))
        .selectExpr("*", "text IS NULL AND whole IS NULL AND real IS NULL AS is_null")
        .groupBy("position")
        .agg(
            expr("sum(n) AS row_count"),
            expr("sum(if(is_null, n, 0)) AS null_count"),
            expr("count_if(NOT is_null) AS distinct_count"),
            expr("sum(if(text = '', n, 0)) AS empty_count"),
            expr("max(octet_length(text)) AS max_bytes"),
            expr(f"min({numeric_expr}) AS min_value"),
            expr(f"max({numeric_expr}) AS max_value"),
        )
    )
    metadata = [
        dict(position=i, name=f.name, type=f.type) for i, f in enumerate(spec.fields)
    ]
    metadata_df = create_literal_df(
        df.sparkSession, metadata, "position int, name string, type string"
    )
    count_columns = ["row_count", "null_count", "distinct_count"]
    return metadata_df.join(stats, "position", "left").selectExpr(
        f"'{spec.name}' AS table_name",
        "name AS column_name",
        *(f"coalesce({column}, 0) AS {column}" for column in count_columns),
        "if(type = 'string', coalesce(empty_count, 0), NULL) AS empty_count",
        "max_bytes",
        "min_value",
        "max_value",
    )
