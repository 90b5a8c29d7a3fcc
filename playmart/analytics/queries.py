"""Entry points that run the analytics reports on the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmart.analytics import audience, charts, listening, sessions, sketches
from playmart.plans import star
from playmart.sources.inputs import Inputs
from playmart.warehouse import Warehouse


def songplays_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a denormalized table of stored plays and their dimension attributes for analysts."""
    inputs = Inputs(spark, data_dir)
    events = inputs["staging_events"]
    catalogue = inputs["staging_songs"]
    dimensions = star.users(events), star.songs(catalogue), star.artists(catalogue)
    enriched_plays = listening.flatten(inputs["stored_songplays"], *dimensions)
    return Warehouse.scratch(spark).save("songplays_wide", enriched_plays)


def plays_by_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plays and listeners by weekday, hour and subscription level."""
    return listening.aggregate_by_weekday_and_hour(
        Inputs(spark, data_dir)["stored_songplays"]
    )


def plays_calendar_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up plays, listeners and sessions by day, month and year, with a grand total."""
    return listening.rollup_by_calendar(Inputs(spark, data_dir)["stored_songplays"])


def plays_by_level_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plays and listeners by subscription level at play time and gender, with all subtotals."""
    inputs = Inputs(spark, data_dir)
    users = star.users(inputs["staging_events"])
    return listening.aggregate_by_level_and_gender(inputs["stored_songplays"], users)


def plays_by_release_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return catalogue coverage, plays and listening hours per release decade."""
    inputs = Inputs(spark, data_dir)
    songs = star.songs(inputs["staging_songs"])
    return listening.aggregate_by_release_decade(inputs["stored_songplays"], songs)


def plays_by_artist_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate plays by artist location on a five-degree lat/lon grid."""
    inputs = Inputs(spark, data_dir)
    return listening.aggregate_by_artist_area(
        inputs["stored_songplays"], inputs["staging_songs"]
    )


def plays_by_platform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate weekly plays by the device platform parsed from the user agent."""
    return listening.aggregate_by_platform(Inputs(spark, data_dir)["stored_songplays"])


def artist_monthly_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly plays, listeners, play share and rank for each artist."""
    inputs = Inputs(spark, data_dir)
    return charts.build_monthly_artist_stats(
        inputs["stored_songplays"], inputs["staging_songs"]
    )


def weekly_song_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly top 100 songs with their chart history."""
    return charts.build_weekly_chart(Inputs(spark, data_dir)["stored_songplays"])


def top_songs_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most played songs per location, with lift over their global play share."""
    return charts.build_location_charts(Inputs(spark, data_dir)["stored_songplays"])


def songs_played_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return song pairs that co-occur in at least three sessions, for related-song lists."""
    return charts.compute_song_cooccurrence(Inputs(spark, data_dir)["stored_songplays"])


def user_listening_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a listening profile for each user."""
    return audience.build_listener_profiles(Inputs(spark, data_dir)["stored_songplays"])


def active_users_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact daily, 7-day and 28-day active user counts."""
    return audience.count_rolling_active_users(
        Inputs(spark, data_dir)["staging_events"]
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly retention for each cohort of new listeners."""
    return audience.compute_weekly_retention(
        Inputs(spark, data_dir)["stored_songplays"]
    )


def upgrade_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the conversion funnel: free play, upgrade page, upgrade submission, first paid play."""
    return audience.compute_funnel(Inputs(spark, data_dir)["staging_events"])


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's start and end times, play count, and entry and exit pages."""
    return sessions.summarise_sessions(Inputs(spark, data_dir)["staging_events"])


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count page-to-page transitions and session exits."""
    return sessions.count_page_transitions(Inputs(spark, data_dir)["staging_events"])


def song_skip_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute skip rates per track. A skip is a play followed by another in under 30 seconds."""
    return sessions.compute_skip_rates(Inputs(spark, data_dir)["staging_events"])


def peak_concurrent_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute peak concurrent plays per hour, for capacity planning."""
    return sessions.compute_hourly_peak_concurrency(
        Inputs(spark, data_dir)["staging_events"]
    )


def approx_song_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct listeners per song."""
    return sketches.estimate_song_listeners(Inputs(spark, data_dir)["stored_songplays"])


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily user sketches and merge them to estimate active users over longer periods."""
    daily_sketches = sketches.daily_user_sketches(
        Inputs(spark, data_dir)["staging_events"]
    )
    return sketches.active_users(
        Warehouse.scratch(spark).save("daily_user_sketches", daily_sketches)
    )


def approx_session_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate session length percentiles per week."""
    return sketches.estimate_session_length_percentiles(
        Inputs(spark, data_dir)["staging_events"]
    )


def approx_hit_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter titles using a frequent-items sketch instead of counting every title."""
    return sketches.find_frequent_titles(Inputs(spark, data_dir)["staging_events"])


def approx_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate audience overlap for each pair of the 50 most played artists."""
    return sketches.estimate_audience_overlap(
        Inputs(spark, data_dir)["stored_songplays"]
    )
