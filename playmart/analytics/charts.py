"""Rankings of songs and artists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from playmart.functions.times import month_start, week_start
from playmart.operators.cooccurrence import find_frequent_pairs
from playmart.operators.joins import skew_join
from playmart.operators.relational import count_per_key, most_common, top_k_per_key
from playmart.warehouse import materialize


def build_monthly_artist_stats(songplays: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Return plays, listeners, songs, play share and rank (``place``) per month and artist.

    Ranking artists directly would sort a whole month in one task. Rank depends only on play count,
    so it is computed over the distinct counts, of which there are fewer than sqrt(2n) for n plays.
    """
    month = month_start("start_time").alias("month_start")
    artist_stats = materialize(
        songplays.filter("artist_id IS NOT NULL")
        .groupBy(month, "artist_id")
        .agg(
            expr("count(*) AS plays"),
            expr("count_if(level = 'paid') AS paid_plays"),
            expr("count(DISTINCT user_id) AS listeners"),
            expr("count(DISTINCT song_id) AS songs"),
        )
    )
    ranks = count_per_key(artist_stats, ["month_start", "plays"], "artists").selectExpr(
        "month_start",
        "plays",
        "plays / sum(plays * artists) OVER (PARTITION BY month_start) AS share",
        "sum(artists) OVER (PARTITION BY month_start ORDER BY plays DESC) - artists + 1 AS place",
    )
    return (
        skew_join(artist_stats, ranks, ["month_start", "plays"], spread_by="artist_id")
        .join(most_common(catalogue, "artist_id", "artist_name"), "artist_id", "left")
        .select(
            "month_start",
            "artist_id",
            "artist_name",
            *artist_stats.columns[2:],
            "share",
            "place",
        )
    )


def build_weekly_chart(songplays: DataFrame, top_n: int = 100) -> DataFrame:
    """Return each week's top songs with prior-week rank, weeks on the chart and best rank to date."""
    week = week_start("start_time").alias("week_start")
    weekly_counts = count_per_key(
        songplays.filter("song_id IS NOT NULL"), [week, "song_id"], "plays"
    )
    song_window = "OVER (PARTITION BY song_id ORDER BY week_start)"
    charted_last_week = f"lag(week_start) {song_window} = week_start - 7"
    return top_k_per_key(
        weekly_counts, ["week_start"], "plays", top_n, ["song_id"]
    ).selectExpr(
        "week_start",
        "place",
        "song_id",
        "plays",
        f"if({charted_last_week}, lag(place) {song_window}, NULL) AS previous_place",
        f"row_number() {song_window} AS weeks_on_chart",
        f"min(place) {song_window} AS best_place",
    )


def build_location_charts(songplays: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the top songs per location. ``lift`` is local play share divided by global play share."""
    matched_plays = songplays.filter("song_id IS NOT NULL")
    local_counts = count_per_key(matched_plays, ["location", "song_id"], "plays")
    charts = top_k_per_key(local_counts, ["location"], "plays", top_n, ["song_id"])
    charts = materialize(
        charts.join(count_per_key(matched_plays, ["location"], "there"), "location")
    )
    global_counts = count_per_key(matched_plays, ["song_id"], "everywhere")
    return (
        skew_join(charts, global_counts, "song_id", spread_by="location")
        .withColumn("overall", matched_plays.selectExpr("count(*)").scalar())
        .selectExpr(
            "location",
            "place",
            "song_id",
            "plays",
            "plays / there / (everywhere / overall) AS lift",
        )
    )


def compute_song_cooccurrence(songplays: DataFrame, min_sessions: int = 3) -> DataFrame:
    """Return song pairs that co-occur in at least `min_sessions` sessions, with cosine similarity."""
    matched_plays = songplays.filter("song_id IS NOT NULL")
    pairs = find_frequent_pairs(
        matched_plays.selectExpr("session_id AS basket", "song_id AS item"),
        min_sessions,
    )
    return pairs.toDF(
        "song_a", "song_b", "shared_sessions", "sessions_a", "sessions_b"
    ).selectExpr(
        "*", "shared_sessions / sqrt(double(sessions_a) * sessions_b) AS similarity"
    )
