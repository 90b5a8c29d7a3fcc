"""Aggregations of the songplays fact table by dimension.

Dimension tables may contain duplicate keys. Each is deduplicated to one row per join key before
joining, to avoid double counting plays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from playmart.functions.conditions import has_valid_coordinates
from playmart.functions.text import platform
from playmart.functions.times import calendar_parts, week_start
from playmart.operators.joins import sample_keys, skew_join
from playmart.operators.relational import count_per_key, first_per_key, union_all
from playmart.operators.sizing import fits_broadcast
from playmart.session import create_literal_df
from playmart.warehouse import materialize


def flatten(
    songplays: DataFrame, users: DataFrame, songs: DataFrame, artists: DataFrame
) -> DataFrame:
    """Denormalize the fact table to one row per play with user, song, artist and time attributes."""
    user_dim = first_per_key(users, "user_id").selectExpr(
        "user_id", "gender", "level AS current_level"
    )
    song_dim = first_per_key(songs, "song_id").selectExpr(
        "song_id", "title", "year AS release_year", "duration"
    )
    artist_dim = first_per_key(artists, "artist_id").selectExpr(
        "artist_id", "name AS artist_name", "location AS artist_location"
    )
    dimensions = {"user_id": user_dim, "song_id": song_dim, "artist_id": artist_dim}
    enriched_plays, key_sample = songplays, None
    if not all(map(fits_broadcast, dimensions.values())):
        key_sample = materialize(sample_keys(songplays, list(dimensions)))
    for join_key, dimension in dimensions.items():
        enriched_plays = skew_join(
            enriched_plays,
            dimension,
            join_key,
            spread_by="songplay_id",
            keys_from=key_sample,
        )
    return enriched_plays.select(
        "songplay_id",
        "start_time",
        *calendar_parts("start_time", "hour", "weekday"),
        "user_id",
        "level",
        "gender",
        "current_level",
        *song_dim.columns,
        *artist_dim.columns,
    )


def aggregate_by_weekday_and_hour(songplays: DataFrame) -> DataFrame:
    """Count plays and listeners per weekday, hour and level, with the play share within each level."""
    return (
        songplays.groupBy(*calendar_parts("start_time", "weekday", "hour"), "level")
        .agg(expr("count(*) AS plays"), expr("count(DISTINCT user_id) AS listeners"))
        .selectExpr("*", "plays / sum(plays) OVER (PARTITION BY level) AS share")
    )


def rollup_by_calendar(songplays: DataFrame) -> DataFrame:
    """Roll up plays, listeners and sessions by day, month and year, with a grand total.

    Plays are pre-aggregated by day, user and session so that the rollup expands far fewer rows.
    Plays whose year overflows ``smallint`` count only towards the grand total.
    """
    date_cols = ["year", "month", "day"]
    daily_sessions = songplays.groupBy(
        *calendar_parts("start_time", *date_cols), "user_id", "session_id"
    ).agg(expr("count(*) AS plays"), expr("count_if(level = 'paid') AS paid_plays"))
    totals = daily_sessions.rollup(*date_cols).agg(
        expr("sum(plays) AS plays"),
        expr("sum(paid_plays) AS paid_plays"),
        expr("count(DISTINCT user_id) AS listeners"),
        expr("count(DISTINCT session_id) AS sessions"),
        expr("grouping(year) = 1 AS is_total"),
    )
    valid_totals = totals.filter("is_total OR year IS NOT NULL").drop("is_total")
    return _ensure_grand_total(valid_totals, dict.fromkeys(date_cols))


def aggregate_by_level_and_gender(songplays: DataFrame, users: DataFrame) -> DataFrame:
    """Count plays and listeners by subscription level at play time and gender, with all subtotals."""
    genders = users.groupBy("user_id").agg(expr("min(gender) AS gender"))
    play_counts = count_per_key(songplays, ["user_id", "level"], "plays")
    totals = (
        play_counts.join(genders, "user_id", "left")
        .cube("level", "gender")
        .agg(
            expr("grouping(level) = 1 AS all_levels"),
            expr("grouping(gender) = 1 AS all_genders"),
            expr("sum(plays) AS plays"),
            expr("count(DISTINCT user_id) AS listeners"),
        )
    )
    return _ensure_grand_total(
        totals, dict(all_levels=True, all_genders=True, level=None, gender=None)
    )


def _ensure_grand_total(totals: DataFrame, total_key: dict) -> DataFrame:
    """Add a zero grand total row if missing, since Spark rollups return no rows for empty input."""
    zero_metrics = {name: 0 for name in totals.columns if name not in total_key}
    ddl = ", ".join(" ".join(column) for column in totals.dtypes)
    padded = union_all(
        [
            totals,
            create_literal_df(totals.sparkSession, [total_key | zero_metrics], ddl),
        ]
    )
    return padded.groupBy(*total_key).agg(
        *(F.sum(name).alias(name) for name in zero_metrics)
    )


def aggregate_by_release_decade(songplays: DataFrame, songs: DataFrame) -> DataFrame:
    """Return catalogue size, songs played, play count and hours played per release decade."""
    song_releases = songs.groupBy("song_id").agg(
        expr("max((year, duration)) AS release")
    )
    decade_expr = (
        "if(release.year > 0, release.year - release.year % 10, NULL) AS decade"
    )
    return (
        song_releases.join(
            count_per_key(songplays, ["song_id"], "n"), "song_id", "left"
        )
        .groupBy(expr(decade_expr))
        .agg(
            expr("count(*) AS songs"),
            expr("count(n) AS songs_played"),
            expr("coalesce(sum(n), 0) AS plays"),
            expr("coalesce(sum(n * release.duration), 0) / 3600 AS hours"),
        )
    )


def aggregate_by_artist_area(
    songplays: DataFrame, catalogue: DataFrame, cell_degrees: int = 5
) -> DataFrame:
    """Count plays, artists and listeners per artist lat/lon grid cell (null if the location is unknown)."""
    artist_cells = (
        catalogue.filter(has_valid_coordinates("artist_latitude", "artist_longitude"))
        .groupBy("artist_id")
        .agg(expr("min((artist_latitude AS lat, artist_longitude AS lon)) AS home"))
        .selectExpr(
            "artist_id",
            f"int(floor(home.lat / {cell_degrees})) * {cell_degrees} AS cell_lat",
            f"int(floor(home.lon / {cell_degrees})) * {cell_degrees} AS cell_lon",
        )
    )
    play_counts = count_per_key(songplays, ["artist_id", "user_id"], "plays")
    return (
        skew_join(
            play_counts,
            artist_cells,
            "artist_id",
            spread_by="user_id",
            keys_from=songplays,
        )
        .groupBy("cell_lat", "cell_lon")
        .agg(
            expr("sum(plays) AS plays"),
            expr("count(DISTINCT artist_id) AS artists"),
            expr("count(DISTINCT user_id) AS listeners"),
        )
    )


def aggregate_by_platform(songplays: DataFrame) -> DataFrame:
    """Return weekly plays, listeners, sessions and play share per device platform."""
    weekly_sessions = count_per_key(
        songplays,
        [
            week_start("start_time").alias("week_start"),
            platform("user_agent").alias("platform"),
            "user_id",
            "session_id",
        ],
        "plays",
    )
    return (
        weekly_sessions.groupBy("week_start", "platform")
        .agg(
            expr("sum(plays) AS plays"),
            expr("count(DISTINCT user_id) AS listeners"),
            expr("count(DISTINCT session_id) AS sessions"),
        )
        .selectExpr("*", "plays / sum(plays) OVER (PARTITION BY week_start) AS share")
    )
