"""History of each user's free and paid periods (SCD Type 2), which the user dimension does not retain."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from playmart.functions.conditions import IS_USER_EVENT
from playmart.functions.times import HOUR_MS, bucket_index
from playmart.operators.relational import max_per_key
from playmart.operators.sequences import (
    RunningAggregate,
    with_lag_lead,
    with_running_aggregates,
)
from playmart.warehouse import materialize


def build_level_history(events: DataFrame) -> DataFrame:
    """Return one row per user and contiguous period at one level, numbered from 1 in ``period_no``.

    ``valid_from`` and ``last_seen`` are the period's first and last event times, and ``valid_to`` is
    the start of the next period. If several levels share a timestamp, the maximum is used.
    """
    valid_df = events.filter(f"{IS_USER_EVENT} AND level IS NOT NULL")
    deduplicated_df = max_per_key(valid_df, ["user_id", "ts"], "level")
    lag_lead_df = with_lag_lead(
        deduplicated_df,
        ["user_id"],
        ["ts"],
        previous=["level"],
        following=["ts", "level"],
    )
    boundaries_df = materialize(
        lag_lead_df.filter("NOT (level <=> previous_level AND level <=> next_level)")
    )
    period_no = RunningAggregate("sum", "int(NOT level <=> previous_level)")
    numbered_df = with_running_aggregates(
        boundaries_df, ["user_id"], bucket_index("ts", HOUR_MS), "ts", number=period_no
    )
    return numbered_df.groupBy(
        "user_id", expr("int(number) AS period_no"), "level"
    ).agg(
        expr("min(ts) AS valid_from"),
        expr("max(ts) AS last_seen"),
        expr("max(if(level = next_level, NULL, next_ts)) AS valid_to"),
    )
