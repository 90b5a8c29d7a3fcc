"""Permanent deletion of user data."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from playmart.incremental.daily_plays import DAILY_PLAYS
from playmart.operators.joins import (
    delete_matching,
    sample_keys,
    skew_join,
    find_unmatched,
)
from playmart.operators.relational import union_all
from playmart.schema import SONGPLAYS, STAGING_EVENTS, TIME
from playmart.session import run_in_parallel
from playmart.warehouse import Warehouse, materialize

log = logging.getLogger(__name__)


def erase_users(warehouse: Warehouse, users: DataFrame) -> list[str]:
    """Delete all rows for `users` from every table that has a ``user_id`` column.

    Also deletes rejected and superseded rows, and ``time`` rows referenced only by these users. Each
    table is updated atomically, and an interrupted run can be resumed by repeating the call. The daily
    summary is dropped so that its next refresh recomputes it.

    Returns the unreferenced folders written by earlier processes. They are no longer visible to
    readers, but the erasure is complete only once their owner has deleted them.
    """
    users = materialize(users.select("user_id").dropna().distinct())
    fact = warehouse.table(SONGPLAYS)
    time_dim = warehouse.table(TIME)
    # Handle these two derived tables first, while the users' rows still exist to identify dependent data.
    if (
        time_dim.exists()
        and (exclusive_timestamps := _find_exclusive_timestamps(warehouse, users))
        is not None
    ):
        time_dim.delete(exclusive_timestamps)
    if (
        fact.exists()
        and not skew_join(fact.read(), users, "user_id", "left_semi").isEmpty()
    ):
        warehouse.table(DAILY_PLAYS).drop()
    user_tables = [
        table for table in warehouse.tables() if "user_id" in table.read().columns
    ]
    run_in_parallel(warehouse.spark, lambda table: table.delete(users), user_tables)
    if stale_folders := warehouse.purge():
        log.warning(
            "%d folders of earlier runs may hold erased rows until they are deleted",
            len(stale_folders),
        )
    return stale_folders


def _find_exclusive_timestamps(
    warehouse: Warehouse, users: DataFrame
) -> DataFrame | None:
    sources = [
        table.read().selectExpr("user_id", f"{column} AS start_time")
        for spec, column in ((STAGING_EVENTS, "ts"), (SONGPLAYS, "start_time"))
        if (table := warehouse.table(spec)).exists()
    ]
    if not sources:
        return None
    events = union_all(sources)
    user_events = skew_join(
        events, users, "user_id", "left_semi", spread_by="start_time"
    )
    timestamps = materialize(user_events.select("start_time").distinct())
    sample = sample_keys(events, ["start_time"])
    matching_events = skew_join(
        events,
        timestamps,
        "start_time",
        "left_semi",
        spread_by="user_id",
        keys_from=sample,
    )
    return find_unmatched(
        timestamps,
        delete_matching(materialize(matching_events), users, ["user_id"]),
        TIME.key,
    )
