"""Match rate, fan-out and unmatched-title checks for the title-only join of plays to the catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from playmart.functions.conditions import IS_PLAY
from playmart.functions.times import utc_date
from playmart.operators.edit_distance import find_nearest_within_two_edits
from playmart.operators.joins import skew_join, find_unmatched
from playmart.operators.relational import count_per_key


def _count_plays_per_title(events: DataFrame) -> DataFrame:
    return count_per_key(
        events.filter(f"{IS_PLAY} AND song IS NOT NULL"), ["song"], "plays"
    )


def _get_catalogue_titles(catalogue: DataFrame) -> DataFrame:
    return catalogue.selectExpr("title AS song").filter("song IS NOT NULL").distinct()


def compute_fanout(events: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Return played titles with multiple catalogue records and the ``extra_rows`` they add to the fact table."""
    catalogue_counts = catalogue.groupBy("title").agg(
        expr("count(*) AS catalogue_rows"),
        expr("count(DISTINCT song_id) AS song_ids"),
        expr("count(DISTINCT artist_id) AS artist_ids"),
    )
    return (
        catalogue_counts.filter("catalogue_rows > 1")
        .join(
            _count_plays_per_title(events).withColumnRenamed("song", "title"), "title"
        )
        .selectExpr("*", "plays * (catalogue_rows - 1) AS extra_rows")
    )


def compute_daily_match_rate(events: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Compute the catalogue match rate per UTC date.

    Also counts plays with a null title and plays whose title matches zero, one or multiple records.
    """
    play_date = utc_date("ts").alias("play_date")
    play_counts = count_per_key(events.filter(IS_PLAY), [play_date, "song"], "n")
    catalogue_counts = count_per_key(catalogue, [expr("title AS song")], "records")
    return (
        skew_join(play_counts, catalogue_counts, "song", spread_by="play_date")
        .groupBy("play_date")
        .agg(
            expr("sum(n) AS plays"),
            expr("sum(if(song IS NULL, n, 0)) AS untitled"),
            expr("sum(if(song IS NOT NULL AND records IS NULL, n, 0)) AS unmatched"),
            expr("sum(if(records = 1, n, 0)) AS matched_once"),
            expr("sum(if(records > 1, n, 0)) AS matched_many"),
        )
        .selectExpr("*", "(matched_once + matched_many) / plays AS match_rate")
    )


def missing(events: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Count plays and listeners per title and artist for titles missing from the catalogue."""
    titled_plays = events.filter(f"{IS_PLAY} AND song IS NOT NULL")
    unmatched_plays = skew_join(
        titled_plays,
        _get_catalogue_titles(catalogue),
        "song",
        "left_anti",
        spread_by="ts",
    )
    return unmatched_plays.groupBy("song", "artist").agg(
        expr("count(*) AS plays"),
        expr("count(DISTINCT user_id) AS listeners"),
        expr("min(ts) AS first_ts"),
        expr("max(ts) AS last_ts"),
    )


def find_near_matches(events: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Find the nearest catalogue title within edit distance 2 of each unmatched played title.

    Matching is case-insensitive, so a distance of 0 means the titles differ only in case.
    """
    catalogue_titles = _get_catalogue_titles(catalogue)
    unmatched_titles = find_unmatched(
        _count_plays_per_title(events), catalogue_titles, ["song"]
    )
    nearest_matches = find_nearest_within_two_edits(
        unmatched_titles.selectExpr("struct(song, plays) AS id", "lower(song) AS text"),
        catalogue_titles.selectExpr("song AS id", "lower(song) AS text"),
    )
    return nearest_matches.selectExpr(
        "probe.song", "target AS title", "distance", "probe.plays"
    )
