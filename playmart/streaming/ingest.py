"""Streaming ingestion into staging, the fact table, current users and deduplicated plays."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from playmart.functions.conditions import IS_PLAY, IS_SESSION_EVENT, IS_USER_EVENT
from playmart.incremental.deliveries import BATCHED_SONGPLAYS
from playmart.operators.joins import skew_join, find_unmatched
from playmart.operators.relational import union_all
from playmart.operators.rules import mark_rejected
from playmart.operators.sequences import latest_per_key
from playmart.plans.star import songplay_rows
from playmart.schema import STAGING_EVENTS, TRACED_EVENTS, TableSpec
from playmart.sources.lines import assign_line_numbers
from playmart.sources.mapping import validate_mapping
from playmart.sources.records import parse_lines
from playmart.streaming.runner import StreamJob
from playmart.warehouse import Step, Warehouse, materialize

LIVE_USERS = TableSpec.of(
    "live_users",
    """user_id bigint, first_name string, last_name string, gender string, level string,
       first_ts bigint, last_ts bigint, events bigint""",
    replace_on=("user_id",),
)
DISTINCT_PLAYS = TableSpec.of(
    "distinct_plays",
    "session_id bigint, ts bigint, user_id bigint, song string, artist string",
    time_column="ts",
)


def load_events(
    warehouse: Warehouse, lines: DataFrame, paths: Sequence[str]
) -> StreamJob:
    """Parse incoming lines and append them to staging, as in a bulk load. Rejected lines are quarantined."""
    validate_mapping(paths, STAGING_EVENTS)
    staging = warehouse.table(TRACED_EVENTS).create()

    def process_batch(batch: DataFrame, step: Step) -> None:
        staging.append(
            parse_lines(assign_line_numbers(batch), STAGING_EVENTS, paths), step=step
        )

    return StreamJob(lines, process_batch, staging)


def upsert_songplays(
    warehouse: Warehouse, events: DataFrame, catalogue: DataFrame
) -> StreamJob:
    """Upsert plays into the fact table, keeping the rows from the latest delivery for each key.

    Deliveries may arrive out of order or span micro-batches. Existing rows are therefore ranked with
    the new ones, and those from the same or a later delivery are rewritten with their original IDs.
    """
    fact = warehouse.table(BATCHED_SONGPLAYS).create()
    key = list(fact.spec.replace_on)

    def process_batch(batch: DataFrame, step: Step) -> None:
        rows = materialize(
            mark_rejected(songplay_rows(batch, catalogue, "batch_no"), fact.spec)
        )
        valid = rows.filter("refusal IS NULL")
        existing = fact.read_around(valid, "start_time").filter("batch_no IS NOT NULL")
        matched = skew_join(
            existing,
            valid.select(key).distinct(),
            key,
            "left_semi",
            spread_by="songplay_id",
        )
        latest = latest_per_key(union_all([valid, matched]), key, "batch_no")
        fact.amend(union_all([latest, rows.filter("refusal IS NOT NULL")]), step=step)

    return StreamJob(events.filter(IS_PLAY), process_batch, fact)


def current_users(warehouse: Warehouse, events: DataFrame) -> StreamJob:
    """Maintain each user's latest name and level, first and last event times, and event count.

    State is limited to one row per user, so it is kept in Spark's state store. Replays are idempotent
    because they upsert the same rows.
    """
    users = warehouse.table(LIVE_USERS).create()
    state = (
        events.filter(IS_USER_EVENT)
        .groupBy("user_id")
        .agg(
            expr(
                "max((ts AS last_ts, batch_no, level, last_name, first_name, gender)) AS newest"
            ),
            expr("min(ts) AS first_ts"),
            expr("count(*) AS events"),
        )
    )
    updates = state.select("user_id", "newest.*", "first_ts", "events")
    return StreamJob(
        updates, lambda batch, _: users.amend(batch), users, output_mode="update"
    )


def distinct_plays(warehouse: Warehouse, events: DataFrame) -> StreamJob:
    """Deduplicate plays by appending only the first occurrence, however late the duplicates arrive."""
    plays = warehouse.table(DISTINCT_PLAYS).create()

    def process_batch(batch: DataFrame, step: Step) -> None:
        timestamps = batch.select("ts").distinct()
        existing = skew_join(
            plays.read_around(batch, "ts"),
            timestamps,
            "ts",
            "left_semi",
            spread_by="session_id",
        )
        plays.append(
            find_unmatched(batch.distinct(), existing, batch.columns), step=step
        )

    play_events = events.filter(f"{IS_PLAY} AND {IS_SESSION_EVENT}")
    return StreamJob(play_events.select(DISTINCT_PLAYS.columns), process_batch, plays)
