"""Approximate aggregations using mergeable sketches, with bounded memory regardless of group size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, lit, percentile_approx

from playmart.functions.conditions import IS_PLAY, IS_SESSION_EVENT, IS_USER_EVENT
from playmart.functions.times import utc_date, week_start
from playmart.operators.relational import count_per_key, top_k

# A theta sketch keeps the 2^12 smallest hashes: exact below that, 1.6% standard error above.
_USER_THETA_SKETCH = "theta_sketch_agg(user_id, 12)"

# HyperLogLog with 2^14 registers has a standard error of 0.8%.
_USER_HLL_SKETCH = "hll_sketch_agg(user_id, 14)"

_MERGE_TASKS = 64


def estimate_song_listeners(songplays: DataFrame) -> DataFrame:
    """Return the exact play count and estimated distinct listeners per song.

    The estimate is unaffected by duplicates or row order.
    """
    return (
        songplays.filter("song_id IS NOT NULL")
        .groupBy("song_id")
        .agg(
            expr("count(*) AS plays"),
            expr(f"theta_sketch_estimate({_USER_THETA_SKETCH}) AS listeners"),
        )
    )


def daily_user_sketches(events: DataFrame) -> DataFrame:
    """Return the event count and an HLL sketch of users (a few kilobytes) per UTC day."""
    events_by_day = events.filter(IS_USER_EVENT).groupBy(utc_date("ts").alias("day"))
    return events_by_day.agg(
        expr("count(*) AS events"), expr(f"{_USER_HLL_SKETCH} AS users")
    )


def active_users(daily_sketches: DataFrame) -> DataFrame:
    """Merge daily sketches into event counts and estimated users per day, week, month and overall."""
    periods_expr = """stack(4, 'day', day, 'week', trunc(day, 'week'), 'month', trunc(day, 'month'),
                          'all', NULL) AS (grain, period_start)"""
    return (
        daily_sketches.selectExpr("*", periods_expr)
        .groupBy("grain", "period_start")
        .agg(
            expr("sum(events) AS events"),
            expr("hll_sketch_estimate(hll_union_agg(users)) AS active_users"),
        )
    )


def estimate_session_length_percentiles(
    events: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Estimate session length percentiles by session start week, with at most 0.01% rank error."""
    sessions = events.filter(IS_SESSION_EVENT).groupBy("session_id")
    length_percentiles = percentile_approx(
        "length", [percentile / 100 for percentile in percentiles], 10_000
    )
    return (
        sessions.agg(expr("min(ts) AS started"), expr("max(ts) - min(ts) AS length"))
        .groupBy(week_start("started").alias("week_start"))
        .agg(expr("count(*) AS sessions"), length_percentiles.alias("length_ms"))
        .withColumn("percentile", lit(list(percentiles)))
        .selectExpr(
            "week_start", "sessions", "inline(arrays_zip(percentile, length_ms))"
        )
        .select("week_start", "percentile", "sessions", "length_ms")
    )


def find_frequent_titles(events: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return all titles with at least `min_share` of total plays, and none below half that threshold.

    A frequent-items sketch tracking 20 / `min_share` titles estimates each share to within
    `min_share` / 5. Per-partition sketches are merged in two levels so no single task receives them all.
    """
    max_items_tracked = round(20 / min_share)
    max_results = round(2 / min_share)
    return (
        events.filter(f"{IS_PLAY} AND song IS NOT NULL")
        .selectExpr("song", f"spark_partition_id() % {_MERGE_TASKS} AS merger")
        .groupBy("merger")
        .agg(
            expr("count(*) AS n"),
            expr(f"approx_top_k_accumulate(song, {max_items_tracked}) AS sketch"),
        )
        # Group by a constant: a global aggregate needs a sketch from empty partitions, which Spark cannot emit.
        .groupBy(lit("all"))
        .agg(
            expr("sum(n) total_plays"),
            expr(f"approx_top_k_combine(sketch, {max_items_tracked}) sketch"),
        )
        .selectExpr(
            f"inline(approx_top_k_estimate(sketch, {max_results}))", "total_plays"
        )
        .toDF("song", "plays", "total_plays")
        .filter(f"plays >= {0.75 * min_share}D * total_plays")
    )


def estimate_audience_overlap(songplays: DataFrame, top_n: int = 50) -> DataFrame:
    """Estimate audience union and intersection sizes for each pair of the `top_n` most played artists."""
    valid_plays = songplays.filter("artist_id IS NOT NULL AND user_id IS NOT NULL")
    top_artists = top_k(
        count_per_key(valid_plays, ["artist_id"], "plays"),
        "plays",
        top_n,
        ["artist_id"],
    )
    indexed_artists = top_artists.selectExpr(
        "artist_id", "row_number() OVER (ORDER BY artist_id) AS number"
    )
    audience_sketches = (
        valid_plays.join(broadcast(indexed_artists), "artist_id")
        .groupBy("number", "artist_id")
        .agg(expr(_USER_THETA_SKETCH))
    )
    candidate_pairs = audience_sketches.toDF("a", "artist_a", "of_a").selectExpr(
        "*", f"explode(sequence(a + 1, {top_n + 1})) AS b"
    )
    return candidate_pairs.join(
        audience_sketches.toDF("b", "artist_b", "of_b"), "b"
    ).selectExpr(
        "artist_a",
        "artist_b",
        "theta_sketch_estimate(theta_union(of_a, of_b, 13)) AS combined",
        "least(theta_sketch_estimate(theta_intersection(of_a, of_b)), combined) AS shared",
    )
