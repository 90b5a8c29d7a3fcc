"""Session activity and playback concurrency reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr, lit, sequence

from playmart.functions.conditions import IS_PLAY, IS_SESSION_EVENT
from playmart.functions.times import HOUR_MS, SECOND_MS, floor_to_interval
from playmart.operators.joins import sample_keys, skew_join
from playmart.operators.sequences import with_lag_lead


def summarise_sessions(events: DataFrame) -> DataFrame:
    """Return each session's time range, event, play, title and user counts, and entry and exit pages.

    Entry and exit pages need a sort-based aggregate, while distinct counts expand rows, so they are
    computed separately. Both results are partitioned by session, so the join needs no extra shuffle.
    """
    sessions = events.filter(IS_SESSION_EVENT).groupBy("session_id")
    sort_key = "(ts, item_in_session IS NULL, item_in_session, page IS NULL, page)"
    session_stats = sessions.agg(
        expr("min(user_id) AS some_user"),
        expr("count(*) AS events"),
        expr(f"count_if({IS_PLAY}) AS plays"),
        expr(f"min({sort_key}) AS entry"),
        expr(f"max({sort_key}) AS exit"),
    )
    distinct_counts = sessions.agg(
        expr("count(DISTINCT user_id) AS user_count"),
        expr(f"count(DISTINCT if({IS_PLAY}, song, NULL)) AS titles"),
    )
    return session_stats.join(distinct_counts, "session_id").selectExpr(
        "session_id",
        "if(user_count = 1, some_user, NULL) AS user_id",
        "user_count",
        "entry.ts AS started",
        "exit.ts AS ended",
        "events",
        "plays",
        "titles",
        "entry.page AS entry_page",
        "exit.page AS exit_page",
    )


def count_page_transitions(events: DataFrame) -> DataFrame:
    """Count page-to-page transitions within sessions. A null ``to_page`` marks a session exit."""
    order_cols = ["ts", "item_in_session", "page"]
    page_views = events.filter(f"{IS_SESSION_EVENT} AND page IS NOT NULL").select(
        "session_id", *order_cols
    )
    return (
        with_lag_lead(
            page_views.distinct(), ["session_id"], order_cols, following=["ts", "page"]
        )
        .groupBy(expr("page AS from_page"), expr("next_page AS to_page"))
        .agg(
            expr("count(*) AS moves"),
            expr("avg(next_ts - ts) / 1000 AS mean_gap_seconds"),
        )
        .selectExpr(
            "from_page",
            "to_page",
            "moves",
            "moves / sum(moves) OVER (PARTITION BY from_page) AS share",
            "mean_gap_seconds",
        )
    )


def compute_skip_rates(
    events: DataFrame, skip_threshold_ms: int = 30 * SECOND_MS
) -> DataFrame:
    """Compute play counts and skip rate per track.

    A play is skipped if the session's next play starts less than `skip_threshold_ms` later. The rate
    only considers plays that are followed by another.
    """
    join_keys = ["session_id", "ts"]
    plays = events.filter(f"{IS_PLAY} AND {IS_SESSION_EVENT}")
    play_times = with_lag_lead(
        plays.select(join_keys).distinct(), ["session_id"], ["ts"], following=["ts"]
    )
    tracks = (
        plays.filter("song IS NOT NULL").select(*join_keys, "song", "artist").distinct()
    )
    return (
        skew_join(
            tracks,
            play_times,
            join_keys,
            "inner",
            spread_by="song",
            keys_from=sample_keys(plays, join_keys),
        )
        .groupBy("song", "artist")
        .agg(
            expr("count(*) AS plays"),
            expr("count(next_ts) AS followed"),
            expr(f"count_if(next_ts - ts < {skip_threshold_ms}) AS skipped"),
        )
        .selectExpr("*", "try_divide(skipped, followed) AS skip_rate")
    )


def compute_hourly_peak_concurrency(events: DataFrame) -> DataFrame:
    """Return each hour's peak concurrent plays, earliest peak timestamp and number of plays started.

    Each play is split at hour boundaries, at most 24 times, so hours can be processed independently.
    Concurrency is a running sum of start and stop deltas, with at most one row per millisecond.
    """
    valid_plays = events.filter(
        f"{IS_PLAY} AND ts IS NOT NULL AND length > 0 AND length <= 86400"
    )
    intervals = valid_plays.selectExpr("ts", "ts + ceil(length) * 1000 AS stop")
    hours = sequence(
        floor_to_interval("ts", HOUR_MS),
        floor_to_interval("stop - 1", HOUR_MS),
        lit(HOUR_MS),
    )
    deltas = (
        intervals.withColumn("hour_start", explode(hours))
        .selectExpr(
            "hour_start",
            "stack(2, greatest(ts, hour_start), 1, ts >= hour_start, stop, -1, false)"
            " AS (instant, change, is_start)",
        )
        .filter(f"instant < hour_start + {HOUR_MS}")
    )
    return (
        deltas.groupBy("hour_start", "instant")
        .agg(expr("sum(change) AS change"), expr("count_if(is_start) AS started"))
        .selectExpr(
            "*",
            "sum(change) OVER (PARTITION BY hour_start ORDER BY instant) AS playing",
        )
        .groupBy("hour_start")
        .agg(
            expr("max(playing) AS peak"),
            expr("min((-playing, instant)).instant AS peak_at"),
            expr("sum(started) AS started"),
        )
    )
