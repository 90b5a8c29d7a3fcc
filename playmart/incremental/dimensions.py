"""Merge a batch into each dimension table.

Every batch has a ``batch_no`` column, which is null for the initial load from staging. A merge
writes only the keys present in its batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from playmart.functions.conditions import has_valid_coordinates
from playmart.operators.joins import find_unmatched
from playmart.operators.relational import union_all
from playmart.operators.rules import filter_valid_rows
from playmart.plans.star import extract_artist_records, song_rows, time_rows
from playmart.schema import ARTISTS, BATCH_NO, SONGS, TIME, USERS, Field
from playmart.warehouse import Step, Table, materialize

CURRENT_USERS = USERS.plus(Field("last_ts", "bigint"), BATCH_NO)
BATCHED_SONGS = SONGS.plus(BATCH_NO)
BATCHED_TIME = TIME.plus(BATCH_NO)


def merge_users(table: Table, events: DataFrame, step: Step | None = None) -> None:
    """Upsert one row per user from their latest event that passes the dimension's validation rules.

    A late-arriving event never overwrites a newer one. Ties are broken by the later batch and then by
    the greatest attribute values, so the result does not depend on duplicates or row order.
    """
    users_df = events.filter("ts IS NOT NULL").selectExpr(
        *USERS.columns, "ts AS last_ts", "batch_no"
    )

    def get_latest_records(df: DataFrame) -> DataFrame:
        latest_expr = expr(
            "max(struct(last_ts, batch_no, level, last_name, first_name, gender)) AS newest"
        )
        return df.groupBy("user_id").agg(latest_expr).select("user_id", "newest.*")

    batch_df = materialize(
        get_latest_records(filter_valid_rows(users_df, CURRENT_USERS))
    )
    table.amend(
        get_latest_records(union_all([_get_existing_rows(table, batch_df), batch_df])),
        step=step,
    )


def merge_songs(table: Table, catalogue: DataFrame, step: Step | None = None) -> None:
    """Upsert songs, replacing all existing rows for a song with its distinct records in the batch."""
    table.amend(song_rows(catalogue, "batch_no"), step=step)


def merge_artists(table: Table, catalogue: DataFrame, step: Step | None = None) -> None:
    """Upsert one consolidated row per artist, never overwriting a known value with a missing one.

    Name, location and coordinates each take the most frequent valid value in the batch, with ties
    broken by the smallest value. The existing value has a count of zero, so it is only a fallback.
    """
    position_expr = f"if({has_valid_coordinates('latitude', 'longitude')}, (latitude, longitude), NULL) AS position"
    cleaned_exprs = [
        "artist_id",
        "name",
        "nullif(location, '') AS location",
        position_expr,
    ]
    attributes = ["name", "location", "position"]
    value_counts_df = materialize(
        filter_valid_rows(extract_artist_records(catalogue), ARTISTS)
        .selectExpr(*cleaned_exprs)
        .groupingSets(
            [["artist_id", name] for name in attributes], "artist_id", *attributes
        )
        .agg(expr("count(*) AS votes"))
    )
    mode_exprs = [
        expr(
            f"(min((-votes, {name})) FILTER (WHERE {name} IS NOT NULL)).{name} AS {name}"
        )
        for name in attributes
    ]
    existing_df = _get_existing_rows(table, value_counts_df).selectExpr(
        *cleaned_exprs, "0L AS votes"
    )
    merged_df = (
        union_all([existing_df, value_counts_df]).groupBy("artist_id").agg(*mode_exprs)
    )
    table.amend(
        merged_df.select("artist_id", "name", "location", "position.*"), step=step
    )


def extend_time(table: Table, events: DataFrame, step: Step | None = None) -> None:
    """Append missing timestamps to the time dimension, reading only the time ranges around the batch."""
    timestamped_df = events.filter("ts IS NOT NULL")
    batch_df = time_rows(timestamped_df, "batch_no")
    existing_df = table.read_around(timestamped_df, "ts").join(
        batch_df, "start_time", "left_semi"
    )
    table.append(find_unmatched(batch_df, existing_df, TIME.key), step=step)


def _get_existing_rows(table: Table, batch_df: DataFrame) -> DataFrame:
    """Return the table's rows whose keys appear in the batch."""
    key_cols = list(table.spec.key)
    return table.read().join(batch_df.select(key_cols), key_cols, "left_semi")
