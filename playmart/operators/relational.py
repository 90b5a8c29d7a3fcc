"""Helpers for counting, selecting, ranking and numbering rows by key."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, coalesce, desc, expr, row_number


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def count_rows(df: DataFrame, alias: str) -> DataFrame:
    """Return a single-row DataFrame with the row count, which is 0 for an empty input."""
    return df.selectExpr(f"count(*) AS {alias}")


def count_per_key(df: DataFrame, keys: Sequence[str | Column], alias: str) -> DataFrame:
    """Count the rows for each key, including null keys."""
    return df.groupBy(*keys).agg(expr(f"count(*) AS {alias}"))


def max_per_key(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Return the maximum value of `column` for each key."""
    return df.groupBy(*keys).agg(F.max(column).alias(column))


def first_per_key(df: DataFrame, key: str) -> DataFrame:
    """Return the first row for each key, ordered by the non-key columns with nulls last."""
    value_cols = [name for name in df.columns if name != key]
    sort_sql = ", ".join(f"{name} IS NULL, {name}" for name in value_cols)
    first_df = df.groupBy(key).agg(expr(f"min(struct({sort_sql})) AS first"))
    return first_df.select(key, *(f"first.{name}" for name in value_cols))


def most_common(df: DataFrame, key: str, column: str) -> DataFrame:
    """Return the most frequent non-null value of `column` per key, choosing the smallest on ties.

    Avoids Spark's ``mode``, which holds all distinct values of a key in one aggregation buffer.
    """
    counts_df = count_per_key(df.filter(f"{column} IS NOT NULL"), [key, column], "n")
    return counts_df.groupBy(key).agg(expr(f"min((-n, {column})).{column} AS {column}"))


def top_k(
    df: DataFrame, order_col: str, k: int = 5, tie_break: Sequence[str] = ()
) -> DataFrame:
    """Return the top `k` rows by `order_col`, breaking ties by ascending `tie_break`, nulls last."""
    return df.orderBy(desc(order_col), *map(asc_nulls_last, tie_break)).limit(k)


def top_k_per_key(
    df: DataFrame, keys: Sequence[str], order_col: str, k: int, tie_break: Sequence[str]
) -> DataFrame:
    """Return the top `k` rows by `order_col` for each key, with their 1-based rank in ``place``.

    Spark also applies the limit before the shuffle, so each task emits at most `k` rows per key.
    """
    window = Window.partitionBy(*keys).orderBy(
        desc(order_col), *map(asc_nulls_last, tie_break)
    )
    return df.withColumn("place", row_number().over(window)).filter(f"place <= {k}")


def assign_identity(df: DataFrame, column: str, start: int = 0) -> DataFrame:
    """Assign a unique id of at least `start` to every row that has none in `column`.

    Each task numbers its own rows, so there is no shuffle and no second pass, but the ids have
    gaps. Use this as the last step before a write, so that a retried task generates the same id
    range and only one attempt is committed.
    """
    new_id = expr(f"monotonically_increasing_id() + {start}")
    return df.withColumn(
        column, coalesce(column, new_id) if column in df.columns else new_id
    )


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their total (``row_count``) and distinct (``variants``) row counts."""
    return (
        count_per_key(df, df.columns, "copies")
        .groupBy(*keys)
        .agg(expr("sum(copies) AS row_count"), expr("count(*) AS variants"))
        .filter("row_count > 1")
    )
