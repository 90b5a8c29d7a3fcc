"""Skew-resistant window operations that never sort all rows of a key in one task.

A plain window over ``session_id`` or ``user_id`` stalls on a hot key such as a shared account. These
operators bucket each key by its order column, process the buckets in parallel, and exchange only a row
or two per bucket. Deduplicate first: a bucket's span only bounds its size if timestamps are distinct.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, explode, sequence, struct

from playmart.functions.times import MINUTE_MS, bucket_index
from playmart.operators.joins import sample_keys, skew_join
from playmart.operators.relational import max_per_key, union_all
from playmart.warehouse import materialize

_SPAN_MS = 5 * MINUTE_MS
_RANKING_BUCKETS = 64


def _over_clause(
    partition_cols: Sequence[str], order: Sequence[str], frame: str = ""
) -> str:
    partition_by = f"PARTITION BY {', '.join(partition_cols)}" if partition_cols else ""
    return f"OVER ({partition_by} ORDER BY {', '.join(order)} {frame})"


def latest_per_key(df: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Return all rows with the maximum `order` per key, dropping rows with a null key or `order`.

    In a single scan, each task emits only its own latest rows per key, into one of several salt
    buckets. Each bucket's latest rows are then filtered against the key's overall maximum. Few rows are
    shuffled, and no task ranks an entire key, even if its latest row is heavily duplicated.
    """
    join_keys = [*keys, order]
    window = _over_clause([*keys, "_lane"], [f"{order} DESC"])
    candidates_df = materialize(
        df.dropna(subset=join_keys)
        .selectExpr("*", f"spark_partition_id() % {_RANKING_BUCKETS} AS _lane")
        .selectExpr("*", f"rank() {window} AS _rank")
        .filter("_rank = 1")
    )
    max_df = max_per_key(candidates_df, keys, order)
    sample_df = sample_keys(candidates_df, join_keys)
    return skew_join(
        candidates_df,
        max_df,
        join_keys,
        "left_semi",
        spread_by="_lane",
        keys_from=sample_df,
    ).select(df.columns)


def with_lag_lead(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    *,
    previous: Sequence[str] = (),
    following: Sequence[str] = (),
    span: int = _SPAN_MS,
) -> DataFrame:
    """Add ``previous_<column>`` and ``next_<column>``, like ``lag`` and ``lead`` partitioned by `keys`.

    Rows are sorted by `order`, nulls last, which must be unique within a key. Its first column must
    be a non-null integer.
    """
    offset_df = _with_offset_rows(df, keys, order, previous, following, 1, span)
    return offset_df.selectExpr(
        *df.columns,
        *(f"_lag_1.{name} AS previous_{name}" for name in previous),
        *(f"_lead_1.{name} AS next_{name}" for name in following),
    )


def with_next_values(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    column: str,
    count: int,
    span: int = _SPAN_MS,
) -> DataFrame:
    """Like :func:`with_lag_lead`, but add the next `count` values of `column` as the array ``upcoming``."""
    values_sql = ", ".join(f"_lead_{offset}.{column}" for offset in range(1, count + 1))
    offset_df = _with_offset_rows(df, keys, order, [], [column], count, span)
    return offset_df.selectExpr(*df.columns, f"array({values_sql}) AS upcoming")


def _with_offset_rows(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    previous: Sequence[str],
    following: Sequence[str],
    max_offset: int,
    span: int,
) -> DataFrame:
    """Add the lag at `max_offset` and every lead up to `max_offset`, as structs of the requested columns.

    The first window runs within each bucket. The second runs over the boundary rows of all buckets
    of a key, filling in the lags and leads that cross a bucket boundary.
    """
    window = _over_clause(
        [*keys, "_slice"], [f"{column} NULLS LAST" for column in order]
    )
    offset_specs = [
        ("lag", previous, max_offset),
        *(("lead", following, offset) for offset in range(1, max_offset + 1)),
    ]
    offset_exprs = {
        f"_{function}_{offset}": f"{function}(struct({', '.join(columns) or 1}), {offset}) {window}"
        for function, columns, offset in offset_specs
    }
    is_boundary_row = f"_lag_{max_offset} IS NULL OR _lead_{max_offset} IS NULL"
    return (
        df.withColumn("_slice", bucket_index(order[0], span))
        .selectExpr("*", *(f"{expr} AS {name}" for name, expr in offset_exprs.items()))
        .withColumn("_slice", F.expr(f"if({is_boundary_row}, NULL, _slice)"))
        .selectExpr(
            *df.columns,
            *(
                f"coalesce({name}, {expr}) {name}"
                for name, expr in offset_exprs.items()
            ),
        )
    )


class RunningAggregate(NamedTuple):
    """A cumulative aggregate of the SQL expression `value`, up to the current row or from it onward."""

    how: Literal["sum", "min", "max"]
    value: str
    from_here_on: bool = False


_COMBINE_TEMPLATES = {
    "sum": "coalesce({}, 0) + coalesce({}, 0)",
    "min": "least({}, {})",
    "max": "greatest({}, {})",
}


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    bucket_col: Column,
    order: str,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add running aggregates partitioned by `keys`, ordered by `bucket_col` and then `order`.

    Tied rows are included in each other's aggregates. `keys`, `bucket_col` and `order` must be
    non-null. Each bucket combines its own window result with the totals of the preceding buckets.
    """
    bucketed_df = df.withColumn("_slice", bucket_col)
    bucket_keys = [*keys, "_slice"]
    total_exprs = []
    prefix_exprs = []
    result_exprs = []
    for name, (agg_fn, value_sql, descending) in aggregates.items():
        direction = "DESC" if descending else "ASC"
        preceding_window = _over_clause(
            keys,
            [f"_slice {direction}"],
            "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING",
        )
        local_agg = f"{agg_fn}({value_sql}) {_over_clause(bucket_keys, [f'{order} {direction}'])}"
        total_exprs.append(F.expr(f"{agg_fn}({value_sql}) AS _total_{name}"))
        prefix_exprs.append(
            f"{agg_fn}(_total_{name}) {preceding_window} AS _carried_{name}"
        )
        result_exprs.append(
            f"{_COMBINE_TEMPLATES[agg_fn].format(local_agg, f'_carried_{name}')} AS {name}"
        )
    prefix_df = (
        bucketed_df.groupBy(*bucket_keys)
        .agg(*total_exprs)
        .selectExpr(*bucket_keys, *prefix_exprs)
    )
    return bucketed_df.join(prefix_df, bucket_keys).selectExpr(
        *df.columns, *result_exprs
    )


def with_global_row_number(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """Add a 1-based global row number, ``position``, using a distributed sort.

    The sorted rows are materialized because recomputing the sort may change its partition boundaries.
    """
    sorted_df = materialize(
        df.orderBy(*order).selectExpr(
            "*",
            "spark_partition_id() AS _range",
            "monotonically_increasing_id() AS _id",
        )
    )
    counts_df = sorted_df.groupBy("_range").agg(
        F.expr("count(*) AS n"), F.expr("max(_id) AS last")
    )
    # Small enough to broadcast: one row per sort partition.
    offsets_df = broadcast(
        counts_df.selectExpr("_range", "sum(n) OVER (ORDER BY _range) - last AS _shift")
    )
    return sorted_df.join(offsets_df, "_range").selectExpr(
        *df.columns, "_id + _shift AS position"
    )


def asof_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    time: str,
    tolerance: int,
    *,
    forward: bool = False,
) -> DataFrame:
    """Join each left row to its key's latest right row at or before it, as the struct ``match``.

    With `forward`, use the earliest row at or after it. The match is null if no row is within
    `tolerance`, inclusive. `right` must be unique by key and time, and neither may be null. Right rows
    near the end of a bucket are replicated into the next one, so a single shuffle is enough.
    """
    sort_key = f"(-1 - {time})" if forward else time
    span = 8 * max(tolerance, 1)
    bucket = bucket_index(sort_key, span)
    overlaps_next = F.expr(f"int(pmod({sort_key}, {span}) >= {span - tolerance})")
    bucketed_right = right.select(
        *keys,
        time,
        struct(*(name for name in right.columns if name not in keys)).alias("_offer"),
        explode(sequence(bucket, bucket + overlaps_next)).alias("_slice"),
    )
    window = _over_clause(
        [*keys, "_slice"], [sort_key, "_offer IS NULL"], "ROWS UNBOUNDED PRECEDING"
    )
    within_tolerance = f"abs(_nearest.{time} - {time}) <= {tolerance}"
    return (
        union_all([left.withColumn("_slice", bucket), bucketed_right])
        .selectExpr("*", f"last(_offer, true) {window} AS _nearest")
        .filter("_offer IS NULL")
        .selectExpr(*left.columns, f"if({within_tolerance}, _nearest, NULL) AS match")
    )
