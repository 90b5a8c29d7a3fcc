"""Streaming event-time aggregations: hourly activity and trending songs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr, lit, sequence

from playmart.functions.conditions import IS_PLAY
from playmart.functions.times import HOUR_MS, floor_to_interval
from playmart.operators.joins import skew_join
from playmart.operators.relational import count_per_key, top_k_per_key
from playmart.schema import TableSpec
from playmart.streaming.runner import StreamJob
from playmart.warehouse import Step, Table, Warehouse

HOURLY_USERS = TableSpec.of(
    "hourly_user_counts",
    "hour_start bigint, level string, user_id bigint, events bigint, plays bigint, errors bigint",
    time_column="hour_start",
)
HOURLY_ACTIVITY = TableSpec.of(
    "hourly_activity",
    """hour_start bigint, level string, events bigint, plays bigint, errors bigint,
       active_users bigint""",
    replace_on=("hour_start",),
)
PERIOD_PLAYS = TableSpec.of(
    "period_song_counts",
    "period_start bigint, song_id string, plays bigint",
    time_column="period_start",
)
TRENDING_SONGS = TableSpec.of(
    "trending_songs",
    "period_start bigint, place int, song_id string, plays bigint",
    replace_on=("period_start",),
)


def hourly_activity(warehouse: Warehouse, events: DataFrame) -> StreamJob:
    """Maintain counts of events, plays, errors and exact distinct users per hour and level.

    Distinct counts are not additive, so each micro-batch appends per-user counts to a state table,
    from which the affected hours are recomputed.
    """
    user_counts = warehouse.table(HOURLY_USERS).create()
    hourly = warehouse.table(HOURLY_ACTIVITY).create()

    def process_batch(batch: DataFrame, step: Step) -> None:
        sums = [F.sum(name).alias(name) for name in ("events", "plays", "errors")]
        user_counts.append(
            batch.groupBy("hour_start", "level", "user_id").agg(*sums), step=step
        )
        grouped = _read_affected_counts(user_counts, batch, "user_id").groupBy(
            "hour_start", "level"
        )
        hourly.amend(
            grouped.agg(*sums, expr("count(DISTINCT user_id) AS active_users")),
            step=step,
        )

    event_metrics = events.filter("ts IS NOT NULL").select(
        floor_to_interval("ts", HOUR_MS).alias("hour_start"),
        "level",
        "user_id",
        expr("1 AS events"),
        expr(f"if({IS_PLAY}, 1, 0) AS plays"),
        expr("if(status >= 400, 1, 0) AS errors"),
    )
    return StreamJob(event_metrics, process_batch, hourly, user_counts)


def trending_songs(
    warehouse: Warehouse,
    events: DataFrame,
    catalogue: DataFrame,
    places: int = 5,
    period_ms: int = 24 * HOUR_MS,
    every_ms: int = 6 * HOUR_MS,
) -> StreamJob:
    """Maintain the most played songs per sliding window of length `period_ms` and slide `every_ms`.

    Each micro-batch appends its counts per window and song, then re-ranks the affected windows. Plays
    are pre-aggregated by title before the catalogue join, so a popular song joins once per window.
    """
    counts = warehouse.table(PERIOD_PLAYS).create()
    trending = warehouse.table(TRENDING_SONGS).create()
    songs = catalogue.filter("song_id IS NOT NULL")
    song_lookup = count_per_key(songs, [expr("title AS song"), "song_id"], "records")

    def process_batch(batch: DataFrame, step: Step) -> None:
        title_counts = count_per_key(batch, ["period_start", "song"], "n")
        song_counts = skew_join(
            song_lookup, title_counts, "song", "inner", spread_by="song_id"
        )
        counts.append(song_counts.selectExpr("*", "n * records AS plays"), step=step)
        totals = _read_affected_counts(counts, batch, "song_id").groupBy(
            "period_start", "song_id"
        )
        totals = totals.agg(expr("sum(plays) AS plays"))
        top_songs = top_k_per_key(
            totals, ["period_start"], "plays", places, ["song_id"]
        )
        trending.amend(top_songs, step=step)

    first_start = floor_to_interval(f"ts - {period_ms} + {every_ms}", every_ms)
    window_starts = explode(
        sequence(first_start, floor_to_interval("ts", every_ms), lit(every_ms))
    )
    plays = events.filter(f"{IS_PLAY} AND ts IS NOT NULL")
    return StreamJob(
        plays.select(window_starts.alias("period_start"), "song"),
        process_batch,
        trending,
        counts,
    )


def _read_affected_counts(counts: Table, batch: DataFrame, spread_by: str) -> DataFrame:
    """Read all stored counts for the time windows present in `batch`."""
    time_col = counts.spec.time_column
    windows = batch.select(time_col).distinct()
    return skew_join(
        counts.read_around(batch, time_col),
        windows,
        time_col,
        "left_semi",
        spread_by=spread_by,
    )
