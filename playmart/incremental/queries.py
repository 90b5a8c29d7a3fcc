"""Named queries that run the incremental jobs from a data directory into a scratch warehouse."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from playmart.incremental import deliveries, dimensions
from playmart.incremental.daily_plays import DAILY_PLAYS, refresh_summary
from playmart.incremental.history import build_level_history
from playmart.incremental.preview import preview_upsert
from playmart.incremental.rematch import rematch
from playmart.operators.relational import union_all
from playmart.plans.star import songplay_rows
from playmart.schema import ARTISTS, SONGPLAYS, TITLED_SONGPLAYS, TableSpec
from playmart.sources.inputs import Inputs
from playmart.warehouse import Step, Table, Warehouse


def run_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply every batch to all five star schema tables, and return the row counts after each batch."""
    warehouse = Warehouse.scratch(spark)
    deliveries.catch_up(warehouse, Inputs(spark, data_dir))
    return warehouse.table(deliveries.FINISHED_DELIVERIES).read()


def upsert_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Atomically upsert each batch into the existing fact table, and return the final table."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    fact = warehouse.table(deliveries.BATCHED_SONGPLAYS).start_from(
        inputs["stored_songplays"]
    )
    deliveries.upsert_batches_atomically(
        warehouse, inputs["staging_songs"], inputs["event_batches"]
    )
    return deliveries.with_lineage(fact.read())


def upsert_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview, per day, the effect of upserting the staged plays into the existing fact table."""
    inputs = Inputs(spark, data_dir)
    return preview_upsert(
        inputs["stored_songplays"], inputs["staging_events"], inputs["staging_songs"]
    )


def _merged(
    spec: TableSpec,
    merge_fn: Callable[[Table, DataFrame, Step | None], None],
    staged_df: DataFrame,
    batches_df: DataFrame,
) -> DataFrame:
    table = Warehouse.scratch(staged_df.sparkSession).table(spec).create()
    merge_fn(table, deliveries.mark_as_initial_load(staged_df), None)
    for number in deliveries.list_batch_numbers(batches_df):
        merge_fn(
            table,
            deliveries.filter_by_batch(batches_df, number),
            Step("delivery", number),
        )
    return table.read()


def upsert_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user dimension, one row per user, after merging staging and all event batches."""
    inputs = Inputs(spark, data_dir)
    event_dfs = inputs["staging_events"], inputs["event_batches"]
    return _merged(dimensions.CURRENT_USERS, dimensions.merge_users, *event_dfs)


def upsert_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the song dimension after merging staging and all batches; re-sent songs replace old rows."""
    inputs = Inputs(spark, data_dir)
    catalogue_dfs = inputs["staging_songs"], inputs["song_batches"]
    return _merged(dimensions.BATCHED_SONGS, dimensions.merge_songs, *catalogue_dfs)


def upsert_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the artist dimension, one consolidated row per artist, after merging staging and all batches."""
    inputs = Inputs(spark, data_dir)
    catalogue_dfs = inputs["staging_songs"], inputs["song_batches"]
    return _merged(ARTISTS, dimensions.merge_artists, *catalogue_dfs)


def extend_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that each batch adds to the existing fact table's time dimension."""
    inputs = Inputs(spark, data_dir)
    timestamp_dfs = (
        inputs["stored_songplays"].selectExpr("start_time AS ts"),
        inputs["event_batches"],
    )
    time_df = _merged(dimensions.BATCHED_TIME, dimensions.extend_time, *timestamp_dfs)
    return time_df.filter("batch_no IS NOT NULL")


def user_level_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each user's free and paid periods, built from the staged events and all event batches."""
    inputs = Inputs(spark, data_dir)
    history_df = build_level_history(
        union_all([inputs["staging_events"], inputs["event_batches"]])
    )
    return Warehouse.scratch(spark).save("user_level_history", history_df)


def rematch_late_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the staged plays, match them to late-arriving songs, and return the newly matched rows."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    fact = warehouse.table(TITLED_SONGPLAYS).create()
    fact.append(songplay_rows(inputs["staging_events"], inputs["staging_songs"]))
    rematch(warehouse, inputs["staging_songs"], inputs["song_batches"])
    rematched_df = fact.read().filter("matched_in IS NOT NULL")
    return rematched_df.selectExpr(*SONGPLAYS.columns[1:], "matched_in AS batch_no")


def refresh_daily_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table's daily summary, upsert the staged plays, and recompute the affected dates."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    fact = warehouse.table(SONGPLAYS).start_from(inputs["stored_songplays"])
    refresh_summary(warehouse)
    fact.upsert(songplay_rows(inputs["staging_events"], inputs["staging_songs"]))
    refresh_summary(warehouse)
    return warehouse.table(DAILY_PLAYS).read()
