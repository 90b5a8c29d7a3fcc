"""The star schema: four dimensions and the songplays fact table, derived from staging.

The transformations return unvalidated rows; rows that violate a constraint are rejected on write.
Where a function accepts `also`, it lists additional input columns to pass through.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from playmart.functions.conditions import IS_PLAY
from playmart.functions.times import calendar_parts
from playmart.operators.joins import skew_join
from playmart.operators.relational import union_all
from playmart.operators.rules import filter_valid_rows
from playmart.operators.sequences import latest_per_key
from playmart.schema import (
    ARTISTS,
    SONGPLAYS,
    SONGS,
    STAR_LAYER,
    TIME,
    TITLED_SONGPLAYS,
    USERS,
    TableSpec,
)
from playmart.session import run_in_parallel
from playmart.warehouse import Step, Warehouse


def user_rows(events: DataFrame) -> DataFrame:
    """Return name, gender and level from each user's latest event on any page, keeping ties."""
    return latest_per_key(events.select(*USERS.columns, "ts"), ["user_id"], "ts").drop(
        "ts"
    )


def song_rows(catalogue: DataFrame, *also: str) -> DataFrame:
    """Return distinct song records. A song with conflicting records yields multiple rows."""
    return (
        catalogue.filter("song_id IS NOT NULL").select(*SONGS.columns, *also).distinct()
    )


def extract_artist_records(catalogue: DataFrame) -> DataFrame:
    """Select the artist columns of each catalogue record, renamed to match the dimension."""
    attributes = [f"artist_{column} AS {column}" for column in ARTISTS.columns[1:]]
    return catalogue.selectExpr("artist_id", *attributes)


def artist_rows(catalogue: DataFrame) -> DataFrame:
    """Return distinct artist records. Conflicting names or locations yield multiple rows."""
    return extract_artist_records(catalogue).filter("artist_id IS NOT NULL").distinct()


def time_rows(events: DataFrame, *also: str) -> DataFrame:
    """Return the distinct event timestamps across all pages, with their calendar parts."""
    timestamps = events.selectExpr("ts AS start_time", *also).distinct()
    return timestamps.select("start_time", *calendar_parts("start_time"), *also)


def plays(events: DataFrame) -> DataFrame:
    """Filter to play events and rename ``ts`` to the fact table's ``start_time``."""
    return events.filter(IS_PLAY).withColumnRenamed("ts", "start_time")


def songplay_rows(
    events: DataFrame, catalogue: DataFrame, *also: str, bulk: bool = False
) -> DataFrame:
    """Left join plays to the catalogue on exact title. Unmatched plays get null ids.

    Title is the only join key between the two sources, so shared titles and duplicate records
    fan out plays. Rows without a song id keep the title in ``song``.

    A `bulk` load is skewed towards a few popular titles, so those are broadcast to avoid a shuffle.
    """
    titles = catalogue.selectExpr("title AS song", "song_id", "artist_id")
    matched = skew_join(
        plays(events),
        titles,
        "song",
        spread_by="start_time",
        fans_out=True,
        broadcast_popular=bulk,
    )
    return matched.selectExpr(
        *SONGPLAYS.columns[1:], "if(song_id IS NULL, song, NULL) AS song", *also
    )


def derive_table_rows(
    spec: TableSpec, events: DataFrame, catalogue: DataFrame
) -> DataFrame:
    """Derive the rows for one of the five star schema tables from staging."""
    transforms = {
        USERS.name: partial(user_rows, events),
        SONGS.name: partial(song_rows, catalogue),
        ARTISTS.name: partial(artist_rows, catalogue),
        TIME.name: partial(time_rows, events),
        SONGPLAYS.name: partial(songplay_rows, events, catalogue, bulk=True),
    }
    return transforms[spec.name]()


def users(events: DataFrame) -> DataFrame:
    """Return the valid user dimension rows for `events`, without writing them."""
    return filter_valid_rows(user_rows(events), USERS)


def songs(catalogue: DataFrame) -> DataFrame:
    """Return the valid song dimension rows for `catalogue`, without writing them."""
    return filter_valid_rows(song_rows(catalogue), SONGS)


def artists(catalogue: DataFrame) -> DataFrame:
    """Return the valid artist dimension rows for `catalogue`, without writing them."""
    return filter_valid_rows(artist_rows(catalogue), ARTISTS)


def build_star(
    warehouse: Warehouse,
    events: DataFrame,
    catalogue: DataFrame,
    specs: Iterable[TableSpec] = STAR_LAYER,
    *,
    strict: bool = False,
    step: Step | None = None,
) -> None:
    """Append to the dimensions and upsert into the fact table, creating any missing tables.

    Each table depends only on staging, so all are written in parallel.
    """

    def load_table(spec: TableSpec) -> None:
        df = derive_table_rows(spec, events, catalogue)
        if spec.name == SONGPLAYS.name:
            warehouse.table(TITLED_SONGPLAYS).create().upsert(
                df, strict=strict, step=step
            )
        else:
            warehouse.table(spec).create().append(df, strict=strict, step=step)

    run_in_parallel(warehouse.spark, load_table, specs)


def summarize_row_counts(warehouse: Warehouse) -> DataFrame:
    """Count written rows, rejected rows and distinct natural keys for each star schema table."""

    def summarize_table(spec: TableSpec) -> DataFrame:
        table = warehouse.table(spec)
        key = ", ".join(spec.replace_on or spec.key)
        counts = table.read().selectExpr(
            "count(*) AS n", f"count(DISTINCT {key}) AS distinct_keys"
        )
        return counts.select(
            expr(f"'{spec.name}' AS table_name"),
            expr("n AS rows_written"),
            table.refused().selectExpr("count(*)").scalar().alias("rows_refused"),
            "distinct_keys",
        )

    return union_all(map(summarize_table, STAR_LAYER))
