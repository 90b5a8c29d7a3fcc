"""Individual load steps, each run in isolation on a data directory.

Use these to inspect intermediate results when a figure in a report looks wrong.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmart.functions.conditions import IS_PLAY
from playmart.functions.times import calendar_parts, epoch_ms_to_timestamp
from playmart.operators import relational
from playmart.operators.joins import delete_matching
from playmart.operators.rules import filter_valid_rows
from playmart.operators.sequences import latest_per_key
from playmart.plans import reports, star
from playmart.schema import SONGPLAYS, SONGS
from playmart.sources.inputs import Inputs
from playmart.warehouse import Warehouse


def play_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged play events."""
    return Inputs(spark, data_dir)["staging_events"].filter(IS_PLAY)


def identified_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return catalogue records with a non-null song id, as required by the song dimension."""
    return Inputs(spark, data_dir)["staging_songs"].filter("song_id IS NOT NULL")


def credited_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the artist columns of each catalogue record, renamed to match the artist dimension."""
    return star.extract_artist_records(Inputs(spark, data_dir)["staging_songs"])


def artist_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct artist records before validation. Nulls compare as equal."""
    return star.artist_rows(Inputs(spark, data_dir)["staging_songs"])


def last_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the timestamp of each user's latest event."""
    return relational.max_per_key(
        Inputs(spark, data_dir)["staging_events"], ["user_id"], "ts"
    )


def latest_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's latest event in full, including ties. These feed the user dimension."""
    return latest_per_key(Inputs(spark, data_dir)["staging_events"], ["user_id"], "ts")


def event_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each staged event's time as a UTC timestamp with second precision."""
    events = Inputs(spark, data_dir)["staging_events"]
    return events.select(
        "session_id", "ts", epoch_ms_to_timestamp("ts").alias("event_time")
    )


def event_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each staged event's hour, day, week, month, year and weekday."""
    events = Inputs(spark, data_dir)["staging_events"]
    return events.select("session_id", "ts", *calendar_parts("ts"))


def looked_up_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged plays after the title lookup and before validation."""
    inputs = Inputs(spark, data_dir)
    return star.songplay_rows(inputs["staging_events"], inputs["staging_songs"]).drop(
        "song"
    )


def surviving_songplays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored fact rows that an upsert of the staged plays would not delete."""
    batch = filter_valid_rows(looked_up_plays(spark, data_dir), SONGPLAYS)
    stored = Inputs(spark, data_dir)["stored_songplays"]
    return delete_matching(stored, batch, SONGPLAYS.replace_on)


def ids_after_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the staged plays to the stored fact table and count rows, distinct ids and new ids."""
    stored = Inputs(spark, data_dir)["stored_songplays"]
    fact = Warehouse.scratch(spark).table(SONGPLAYS).start_from(stored)
    new_ids_expr = f"count_if(songplay_id >= {fact.next_id}) AS new_ids"
    fact.append(looked_up_plays(spark, data_dir))
    return fact.read().selectExpr(
        "count(*) AS row_count",
        "count(DISTINCT songplay_id) AS distinct_ids",
        new_ids_expr,
    )


def songs_after_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the song dimension after applying all later batches in a single upsert."""
    inputs = Inputs(spark, data_dir)
    songs = Warehouse.scratch(spark).table(SONGS).create()
    songs.append(star.song_rows(inputs["staging_songs"]))
    songs.upsert(star.song_rows(inputs["song_batches"]))
    return songs.read()


def total_songplays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in the stored fact table."""
    return relational.count_rows(
        Inputs(spark, data_dir)["stored_songplays"], "total_songplays"
    )


def songplays_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored fact rows per user. Plays with a null user id form one group."""
    stored = Inputs(spark, data_dir)["stored_songplays"]
    return relational.count_per_key(stored, ["user_id"], "total_songplays")


def top_stored_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five songs by row count in the stored fact table."""
    return reports.popular_songs(Inputs(spark, data_dir)["stored_songplays"])
