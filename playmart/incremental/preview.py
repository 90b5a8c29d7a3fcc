"""A dry run of the fact table upsert."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from playmart.functions.times import utc_date
from playmart.operators.relational import union_all
from playmart.operators.rules import filter_valid_rows
from playmart.plans.star import plays, songplay_rows
from playmart.schema import SONGPLAYS
from playmart.warehouse.periods import storage_period


def preview_upsert(
    songplays: DataFrame, events: DataFrame, catalogue: DataFrame
) -> DataFrame:
    """Count, per day, the keys that upserting the staged plays would insert, update or rewrite unchanged.

    A key is unchanged if its existing and incoming rows are equal as multisets, ignoring surrogate
    ids. Both sides are counted in one aggregation, which avoids collecting or joining a key's rows.
    """
    batch_df = filter_valid_rows(
        songplay_rows(events, catalogue).drop("song"), SONGPLAYS
    )
    period = storage_period("start_time").alias("period")
    # Safe to broadcast: there are fewer than 2,000 possible storage periods.
    affected_periods_df = broadcast(plays(events).select(period).distinct())
    existing_df = songplays.select("*", period).join(
        affected_periods_df, "period", "left_semi"
    )
    combined_df = union_all(
        [
            existing_df.selectExpr(*batch_df.columns, "1 AS old", "0 AS new"),
            batch_df.selectExpr("*", "0 AS old", "1 AS new"),
        ]
    )
    count_exprs = [expr("sum(old) AS old"), expr("sum(new) AS new")]
    key_counts_df = (
        combined_df.groupBy(batch_df.columns)
        .agg(*count_exprs)
        .groupBy(*SONGPLAYS.replace_on)
        .agg(expr("every(old = new) AS same"), *count_exprs)
        .filter("new > 0")
    )
    return key_counts_df.groupBy(utc_date("start_time").alias("play_date")).agg(
        expr("count_if(old = 0) AS keys_new"),
        expr("count_if(old > 0 AND NOT same) AS keys_changed"),
        expr("count_if(same) AS keys_same"),
        expr("sum(old) AS rows_deleted"),
        expr("sum(new) AS rows_inserted"),
    )
