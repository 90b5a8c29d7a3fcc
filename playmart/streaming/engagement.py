"""Streaming engagement jobs: sessionize user events into visits, and match ratings to plays."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from playmart.functions.conditions import IS_PLAY, IS_SESSION_EVENT, IS_USER_EVENT
from playmart.functions.times import MINUTE_MS, bucket_index
from playmart.operators.joins import skew_join
from playmart.operators.relational import union_all
from playmart.operators.sequences import asof_join
from playmart.schema import TableSpec
from playmart.streaming.runner import StreamJob
from playmart.warehouse import Step, Warehouse
from playmart.warehouse.periods import Hours

VISITS = TableSpec.of(
    "user_visits",
    "user_id bigint, started bigint, ended bigint, events bigint, plays bigint",
    replace_on=("user_id", "started"),
    time_column="started",
)
SESSION_PLAYS = TableSpec.of(
    "session_plays",
    "session_id bigint, ts bigint, batch_no int, song string",
    time_column="ts",
)
RATED_PLAYS = TableSpec.of(
    "rated_plays",
    "session_id bigint, rated_at bigint, rating string, played_at bigint, song string",
    replace_on=("session_id", "rated_at", "rating"),
    time_column="rated_at",
)

_IS_RATING = "page IN ('Thumbs Up', 'Thumbs Down')"


def user_visits(
    warehouse: Warehouse, events: DataFrame, silence_ms: int = 30 * MINUTE_MS
) -> StreamJob:
    """Sessionize each user's events into visits, split on inactivity gaps longer than `silence_ms`.

    A late event can extend an existing visit or bridge two, so potentially affected visits are
    merged with the micro-batch's events and replaced.
    """
    visits = warehouse.table(VISITS).create()

    def process_batch(batch: DataFrame, step: Step) -> None:
        candidates = find_candidate_visits(visits.read(), batch, silence_ms)
        visits.amend(
            merge_intervals(union_all([batch, candidates]), silence_ms),
            delete=candidates,
            step=step,
        )

    event_intervals = events.filter(IS_USER_EVENT).selectExpr(
        "user_id",
        "ts AS started",
        "ts AS ended",
        "1L AS events",
        f"if({IS_PLAY}, 1L, 0L) AS plays",
    )
    return StreamJob(event_intervals, process_batch, visits)


def find_candidate_visits(
    visits: DataFrame, new_events: DataFrame, silence_ms: int
) -> DataFrame:
    """Return a superset of the visits that `new_events` can extend, filtered by user and nearby hours."""
    overlapping = visits.filter(
        Hours.around(new_events, "started", silence_ms).overlap("started", "ended")
    )
    users = new_events.select("user_id").distinct()
    return skew_join(overlapping, users, "user_id", "left_semi", spread_by="started")


def merge_intervals(intervals: DataFrame, silence_ms: int) -> DataFrame:
    """Merge each user's activity intervals that overlap or are at most `silence_ms` apart.

    Intervals that start in the same `silence_ms`-wide bucket always merge, so they are pre-aggregated.
    The window function then processes at most one row per user and bucket, however active the user is.
    """
    aggregations = [
        expr("min(started) AS started"),
        expr("max(ended) AS ended"),
        expr("sum(events) AS events"),
        expr("sum(plays) AS plays"),
    ]
    window_spec = "PARTITION BY user_id ORDER BY started"
    previous_end = f"max(ended) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    return (
        intervals.groupBy("user_id", bucket_index("started", silence_ms).alias("cell"))
        .agg(*aggregations)
        .selectExpr(
            "*", f"if(started - {previous_end} <= {silence_ms}, 0, 1) AS is_new"
        )
        .selectExpr("*", f"sum(is_new) OVER ({window_spec}) AS visit")
        .groupBy("user_id", "visit")
        .agg(*aggregations)
        .drop("visit")
    )


def rated_plays(
    warehouse: Warehouse, events: DataFrame, reach_ms: int = 10 * MINUTE_MS
) -> StreamJob:
    """Match each thumbs-up or thumbs-down to its session's latest play in the preceding `reach_ms`.

    A play can arrive after its rating, so existing ratings in sessions with new plays are rematched
    along with the new ratings.
    """
    plays, ratings = (
        warehouse.table(spec).create() for spec in (SESSION_PLAYS, RATED_PLAYS)
    )

    def process_batch(batch: DataFrame, step: Step) -> None:
        plays.append(batch.filter(IS_PLAY), step=step)
        sessions = batch.select("session_id").distinct()
        existing = ratings.read_around(batch, "ts", reach_ms).select(
            "session_id", "rated_at", "rating"
        )
        affected = skew_join(
            existing, sessions, "session_id", "left_semi", spread_by="rated_at"
        )
        to_match = (
            batch.filter(_IS_RATING)
            .select("session_id", "ts", "page")
            .union(affected)
            .distinct()
        )
        plays_in_range = plays.read_around(batch, "ts", 2 * reach_ms)
        candidates = (
            skew_join(
                plays_in_range, sessions, "session_id", "left_semi", spread_by="ts"
            )
            .groupBy("session_id", "ts")
            .agg(expr("max((batch_no, song)).song AS song"))
        )
        joined = asof_join(to_match, candidates, ["session_id"], "ts", reach_ms)
        ratings.amend(
            joined.select(*to_match.columns, "match.*").toDF(*RATED_PLAYS.columns),
            step=step,
        )

    relevant = events.filter(f"{IS_SESSION_EVENT} AND ({IS_PLAY} OR {_IS_RATING})")
    return StreamJob(
        relevant.select("session_id", "ts", "page", "batch_no", "song"),
        process_batch,
        ratings,
        plays,
    )
