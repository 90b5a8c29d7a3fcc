"""Daily summary of the fact table, recomputed only for the dates that changed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from playmart.functions.times import DAY_MS, utc_date
from playmart.operators.joins import skew_join
from playmart.schema import SONGPLAYS, TableSpec
from playmart.warehouse import Step, Warehouse, materialize

DAILY_PLAYS = TableSpec.of(
    "daily_plays",
    """play_date date, level string, plays bigint, matched_plays bigint, listeners bigint,
       sessions bigint, refreshed boolean""",
    replace_on=("play_date",),
)


def summarise_days(songplays: DataFrame) -> DataFrame:
    """Count plays, matched plays, listeners and sessions per UTC date and level."""
    return songplays.groupBy(utc_date("start_time").alias("play_date"), "level").agg(
        expr("count(*) AS plays"),
        expr("count(song_id) AS matched_plays"),
        expr("count(DISTINCT user_id) AS listeners"),
        expr("count(DISTINCT session_id) AS sessions"),
    )


def refresh_summary(warehouse: Warehouse) -> None:
    """Build the summary, or recompute the dates with new fact rows and mark them ``refreshed``.

    The summary stores the fact table's next id as a high-water mark. Ids increase monotonically, so
    this identifies new rows across any number of upserts, and Parquet statistics let the scan skip
    files with no new rows.
    """
    fact = warehouse.table(SONGPLAYS)
    summary = warehouse.table(DAILY_PLAYS).create(about=[fact])
    step = Step("next fact id", fact.next_id)
    first_new_id = summary.last_step(step.job)
    if first_new_id is None:
        summary.overwrite(
            summarise_days(fact.read()).selectExpr("*", "false AS refreshed"), step=step
        )
        return
    play_date = utc_date("start_time").alias("play_date")
    new_plays_df = fact.read().filter(f"songplay_id >= {first_new_id}")
    changed_dates_df = materialize(
        new_plays_df.groupBy(play_date).agg(expr("min(start_time) AS instant"))
    )
    candidates_df = fact.read_around(changed_dates_df, "instant", DAY_MS).select(
        "*", play_date
    )
    affected_df = skew_join(
        candidates_df,
        changed_dates_df,
        "play_date",
        "left_semi",
        spread_by="start_time",
    )
    summary.amend(
        summarise_days(affected_df).selectExpr("*", "true AS refreshed"), step=step
    )
