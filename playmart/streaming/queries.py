"""Queries that run each streaming job over all available input in a data folder, using a scratch warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmart.incremental.deliveries import BATCHED_SONGPLAYS, with_lineage
from playmart.schema import STAGING_EVENTS
from playmart.sources.inputs import Inputs
from playmart.sources.mapping import event_paths
from playmart.streaming import activity, engagement, ingest
from playmart.warehouse import Warehouse


def stream_load_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream raw event lines into staging with exactly-once semantics."""
    lines = Inputs(spark, data_dir).stream("event_lines")
    staged = ingest.load_events(
        Warehouse.scratch(spark), lines, event_paths(spark)
    ).catch_up()
    return staged.select("file_path", "line_no", *STAGING_EVENTS.columns)


def stream_upsert_songplays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert delivered events into the existing fact table, with corrections replacing old plays."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    warehouse.table(BATCHED_SONGPLAYS).start_from(inputs["stored_songplays"])
    job = ingest.upsert_songplays(
        warehouse, inputs.stream("event_batches"), inputs["staging_songs"]
    )
    return with_lineage(job.catch_up())


def stream_current_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's current name and level from events that may arrive out of order."""
    events = Inputs(spark, data_dir).stream("event_batches")
    return ingest.current_users(Warehouse.scratch(spark), events).catch_up()


def stream_dedupe_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate plays within and across deliveries."""
    events = Inputs(spark, data_dir).stream("event_batches")
    return ingest.distinct_plays(Warehouse.scratch(spark), events).catch_up()


def stream_hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events, plays, errors and active users per hour and level."""
    events = Inputs(spark, data_dir).stream("event_batches")
    return activity.hourly_activity(Warehouse.scratch(spark), events).catch_up()


def stream_trending_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most played songs per 24-hour event-time window, sliding every six hours."""
    inputs = Inputs(spark, data_dir)
    events = inputs.stream("event_batches")
    catalogue = inputs["staging_songs"]
    return activity.trending_songs(
        Warehouse.scratch(spark), events, catalogue
    ).catch_up()


def stream_user_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's events into visits with a 30-minute inactivity timeout."""
    events = Inputs(spark, data_dir).stream("event_batches")
    return engagement.user_visits(Warehouse.scratch(spark), events).catch_up()


def stream_rated_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each thumbs-up or thumbs-down to the track that was playing."""
    events = Inputs(spark, data_dir).stream("event_batches")
    return engagement.rated_plays(Warehouse.scratch(spark), events).catch_up()
