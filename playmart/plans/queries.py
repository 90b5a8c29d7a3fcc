"""Batch jobs that each read a data directory into a new warehouse in the shared scratch directory.

Rejected rows are quarantined in their table. With `strict`, the first one fails the write instead.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from playmart.config import Config
from playmart.operators.relational import count_per_key, union_all
from playmart.operators.rules import map_columns_by_position
from playmart.plans import reports, staging, star
from playmart.plans.full_load import load_tables, run_load
from playmart.schema import (
    ALL_TABLES,
    ARTISTS,
    SONGPLAYS,
    SONGS,
    STAGING_EVENTS,
    STAGING_LAYER,
    STAGING_SONGS,
    STAR_LAYER,
    TIME,
    TITLED_SONGPLAYS,
    TRACED_EVENTS,
    USERS,
    TableSpec,
)
from playmart.session import run_in_parallel, create_literal_df
from playmart.sources.inputs import Inputs
from playmart.sources.lines import read_lines
from playmart.sources.mapping import event_paths, paths_by_name
from playmart.sources.records import parse_lines
from playmart.warehouse import RefusedRows, Warehouse
from playmart.warehouse.scratch import scratch_path


def _build_load_config(spark: SparkSession, data_dir: str) -> Config:
    inputs = Inputs(spark, data_dir)
    return Config(
        scratch_path(spark), inputs.path("event_lines"), inputs.path("song_lines")
    )


def run_etl(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Load the raw lines into all seven tables, and return the four reports."""
    return run_load(spark, replace(_build_load_config(spark, data_dir), strict=strict))


def rerun_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the same lines twice without a reset, and count every table's rows after each run."""
    config = _build_load_config(spark, data_dir)
    warehouse = Warehouse(spark, config.warehouse)
    count_dfs = []
    for run_no in (1, 2):
        load_tables(warehouse, config)
        inventory_df = warehouse.inventory()
        count_dfs.append(
            inventory_df.selectExpr(f"{run_no} AS run_no", "table_name", "row_count")
        )
    return union_all(count_dfs)


def resume_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop and resume a load twice, then return each table's total and distinct row counts."""
    config = _build_load_config(spark, data_dir)
    for last_table in (STAGING_EVENTS, SONGS, SONGPLAYS):
        # A new Warehouse instance sees only the state committed by earlier attempts.
        warehouse = Warehouse(spark, config.warehouse)
        load_tables(warehouse, config, until=last_table.name)

    def count_table_rows(spec: TableSpec) -> DataFrame:
        data_cols = [column for column in spec.columns if column != spec.identity]
        return count_per_key(
            warehouse.table(spec).read(), data_cols, "copies"
        ).selectExpr(
            f"'{spec.name}' AS table_name",
            "coalesce(sum(copies), 0) AS row_count",
            "count(*) AS distinct_rows",
        )

    return union_all(map(count_table_rows, ALL_TABLES))


def load_staging_events(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Load the raw event lines using the mapping file, and return the staging table."""
    table = Warehouse.scratch(spark).table(STAGING_EVENTS).create()
    lines_df = read_lines(spark, Inputs(spark, data_dir).path("event_lines"))
    staging.load_mapped(table, lines_df, event_paths(spark), strict=strict)
    return table.read()


def load_staging_songs(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Load the raw catalogue lines, matching JSON keys to column names, and return the staging table."""
    table = Warehouse.scratch(spark).table(STAGING_SONGS).create()
    lines_df = read_lines(spark, Inputs(spark, data_dir).path("song_lines"))
    staging.load_by_name(table, lines_df, strict=strict)
    return table.read()


def load_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every raw line rejected by staging to the quarantine table, with its rejection reason."""
    inputs = Inputs(spark, data_dir)
    events_df = staging.refused_lines(
        inputs["event_lines"], STAGING_EVENTS, event_paths(spark)
    )
    songs_df = staging.refused_lines(
        inputs["song_lines"], STAGING_SONGS, paths_by_name(STAGING_SONGS)
    )
    rejected_df = events_df.selectExpr("'events' AS source", "*").union(
        songs_df.selectExpr("'songs'", "*")
    )
    return Warehouse.scratch(spark).save("load_rejects", rejected_df.hint("rebalance"))


def load_files_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load only the event files with no invalid lines, and return each file's load status."""
    warehouse = Warehouse.scratch(spark)
    staging.load_files_atomically(
        warehouse, Inputs(spark, data_dir)["event_lines"], event_paths(spark)
    )
    return warehouse.table(staging.FILE_LOADS).read()


def replay_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the event lines, then replay the rejected ones twice, reading location from a nested field."""
    warehouse = Warehouse.scratch(spark)
    json_paths = event_paths(spark)
    table = warehouse.table(TRACED_EVENTS).create()
    table.append(
        parse_lines(Inputs(spark, data_dir)["event_lines"], STAGING_EVENTS, json_paths)
    )
    json_paths[STAGING_EVENTS.columns.index("location")] += "['town']"
    staging.replay_rejected(warehouse, json_paths)
    staging.replay_rejected(warehouse, json_paths)
    staged_df = table.read().selectExpr(
        "*", "if(replayed, 'replayed', 'loaded') AS outcome"
    )
    lines_df = union_all(
        [staged_df, table.refused().selectExpr("refusal.*", "'refused' AS outcome")]
    )
    return lines_df.select(
        "file_path",
        "line_no",
        "outcome",
        "reason",
        "column_name",
        *STAGING_EVENTS.columns,
    )


def build_star_schema(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Build the five star schema tables from staging, and return a row count reconciliation."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    star.build_star(
        warehouse, inputs["staging_events"], inputs["staging_songs"], strict=strict
    )
    return star.summarize_row_counts(warehouse)


def _append_and_read(spec: TableSpec, df: DataFrame, strict: bool = False) -> DataFrame:
    table = Warehouse.scratch(df.sparkSession).table(spec).create()
    table.append(df, strict=strict)
    return table.read()


def dim_users(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Write the user dimension from each user's latest events."""
    return _append_and_read(
        USERS, star.user_rows(Inputs(spark, data_dir)["staging_events"]), strict
    )


def dim_songs(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Write the song dimension from the staged catalogue."""
    return _append_and_read(
        SONGS, star.song_rows(Inputs(spark, data_dir)["staging_songs"]), strict
    )


def dim_artists(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Write the artist dimension from the staged catalogue."""
    return _append_and_read(
        ARTISTS, star.artist_rows(Inputs(spark, data_dir)["staging_songs"]), strict
    )


def dim_time(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Write the time dimension from the timestamps of all staged events."""
    return _append_and_read(
        TIME, star.time_rows(Inputs(spark, data_dir)["staging_events"]), strict
    )


def fact_songplays(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Append the staged plays to an empty fact table, with ids looked up by title."""
    inputs = Inputs(spark, data_dir)
    songplays_df = star.songplay_rows(inputs["staging_events"], inputs["staging_songs"])
    return _append_and_read(TITLED_SONGPLAYS, songplays_df, strict).select(
        SONGPLAYS.columns
    )


def append_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the staged plays by position into a subset of the fact table's columns, without a lookup.

    The remaining columns are null, except the id, which is generated.
    """
    plays_df = star.plays(Inputs(spark, data_dir)["staging_events"])
    insert_df = plays_df.select(
        "session_id", "start_time", "user_id", "level", "location", "user_agent"
    )
    return _append_and_read(
        SONGPLAYS, map_columns_by_position(insert_df, SONGPLAYS, insert_df.columns)
    )


def upsert_songplays(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Upsert the staged plays into the stored fact table. ``kept_id`` marks retained existing rows."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    fact_table = warehouse.table(SONGPLAYS).start_from(inputs["stored_songplays"])
    kept_id_sql = (
        f"if(songplay_id < {fact_table.next_id}, songplay_id, NULL) AS kept_id"
    )
    star.build_star(
        warehouse,
        inputs["staging_events"],
        inputs["staging_songs"],
        [SONGPLAYS],
        strict=strict,
    )
    return fact_table.read().selectExpr(
        "songplay_id", kept_id_sql, *SONGPLAYS.columns[1:]
    )


def strict_writes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each star schema table in strict mode, and return its row count and any failure reason."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    events_df = inputs["staging_events"]
    catalogue_df = inputs["staging_songs"]

    def try_write(spec: TableSpec) -> dict:
        try:
            star.build_star(warehouse, events_df, catalogue_df, [spec], strict=True)
        except RefusedRows as exc:
            return exc.as_row()
        return {"table_name": spec.name}

    results_df = create_literal_df(
        spark, run_in_parallel(spark, try_write, STAR_LAYER), RefusedRows.COLUMNS
    )
    return results_df.join(
        warehouse.inventory(STAR_LAYER).drop("column_names"), "table_name"
    )


def create_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the missing tables in a warehouse with only staging and fact tables, and list all tables."""
    warehouse = Inputs(spark, data_dir).copy_to(Warehouse.scratch(spark))
    warehouse.create_tables()
    return warehouse.inventory()


def drop_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the star layer from a warehouse with only staging and fact tables, and list the remaining ones."""
    warehouse = Inputs(spark, data_dir).copy_to(Warehouse.scratch(spark))
    warehouse.drop_tables(STAR_LAYER)
    return warehouse.inventory()


def reset_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """List a warehouse's tables after creating them, dropping staging twice, and a full reset."""
    warehouse = Inputs(spark, data_dir).copy_to(Warehouse.scratch(spark))

    def snapshot_inventory(phase: str) -> DataFrame:
        return warehouse.inventory().selectExpr(f"'{phase}' AS phase", "*")

    warehouse.create_tables()
    after_create_df = snapshot_inventory("create")
    warehouse.drop_tables(STAGING_LAYER)
    warehouse.drop_tables(STAGING_LAYER)
    after_drop_df = snapshot_inventory("drop_staging")
    warehouse.reset_tables()
    return union_all([after_create_df, after_drop_df, snapshot_inventory("reset")])


def run_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the four reports on the stored fact table and the dimensions derived from staging."""
    inputs = Inputs(spark, data_dir)
    users_df = star.users(inputs["staging_events"])
    songs_df = star.songs(inputs["staging_songs"])
    return reports.build_report_summary(users_df, songs_df, inputs["stored_songplays"])


def total_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in the user dimension derived from staging."""
    return reports.total_users(star.users(Inputs(spark, data_dir)["staging_events"]))


def total_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in the song dimension derived from staging."""
    return reports.total_songs(star.songs(Inputs(spark, data_dir)["staging_songs"]))


def popular_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most played songs, computed directly from staging."""
    inputs = Inputs(spark, data_dir)
    return reports.staged_popular_songs(
        inputs["staging_events"], inputs["staging_songs"]
    )


def top_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five users with the most plays, computed directly from staging."""
    inputs = Inputs(spark, data_dir)
    return reports.staged_top_active_users(
        inputs["staging_events"], inputs["staging_songs"]
    )
