"""Queries that run each maintenance job on a scratch warehouse loaded from a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from playmart.operators.relational import count_per_key, top_k, union_all
from playmart.plans.star import build_star
from playmart.schema import (
    SONGPLAYS,
    STAGING_EVENTS,
    STAGING_LAYER,
    STAR_LAYER,
    TIME,
    USERS,
    TableSpec,
)
from playmart.session import run_in_parallel, create_literal_df
from playmart.sources.inputs import Inputs
from playmart.upkeep.erasure import erase_users
from playmart.upkeep.export import export_star
from playmart.warehouse import Warehouse, materialize
from playmart.warehouse.scratch import scratch_path
from playmart.warehouse.table import REFUSED_FOLDER

# Example analytical query. Plays are pre-aggregated by ID and joined to deduplicated dimension IDs, so
# popular songs and shared accounts do not skew the join, and duplicate keys cause no fan-out.
MONTHLY_COVERAGE = """
    WITH mentions AS (
            SELECT year, month, level, kind, id, count(*) AS n
            FROM songplays LEFT JOIN (SELECT DISTINCT start_time, year, month FROM time) USING (start_time)
            LATERAL VIEW stack(3, 'user', string(user_id), 'song', song_id, 'artist', artist_id) ids AS kind, id
            GROUP BY ALL),
         known AS (
            SELECT 'user' AS kind, string(user_id) AS id FROM users
            UNION SELECT 'song', song_id FROM songs
            UNION SELECT 'artist', artist_id FROM artists)
    SELECT year, month, level,
           sum(if(m.kind = 'user', n, 0)) AS plays,
           sum(if(k.kind = 'user', n, 0)) AS with_user,
           sum(if(k.kind = 'song', n, 0)) AS with_song,
           sum(if(k.kind = 'artist', n, 0)) AS with_artist
    FROM mentions m LEFT JOIN known k ON k.kind = m.kind AND k.id = m.id
    GROUP BY ALL"""


def _build_warehouse(
    spark: SparkSession, data_dir: str, *tables: TableSpec
) -> Warehouse:
    """Copy staging and the stored fact table to a scratch warehouse, and build `tables` from staging."""
    warehouse = Inputs(spark, data_dir).copy_to(Warehouse.scratch(spark))
    build_star(
        warehouse, *(warehouse.table(spec).read() for spec in STAGING_LAYER), tables
    )
    return warehouse


def query_warehouse_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use SQL to count, per month and level, the plays matching the user, song and artist dimensions."""
    return _build_warehouse(spark, data_dir, *STAR_LAYER).sql(MONTHLY_COVERAGE)


def export_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the star schema as Parquet files partitioned by month, and return the manifest."""
    return export_star(
        _build_warehouse(spark, data_dir, *STAR_LAYER), scratch_path(spark)
    )


def erase_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase the most active user, then all who cancelled, and count each user's rows before and after."""
    inputs = Inputs(spark, data_dir)
    warehouse = _build_warehouse(spark, data_dir, USERS, TIME)

    def count_rows_per_user(count_col: str) -> DataFrame:
        tables = (
            warehouse.table(spec) for spec in (STAGING_EVENTS, SONGPLAYS, USERS, TIME)
        )
        df = union_all(
            table.read().withColumn("table_name", lit(table.spec.name))
            for table in tables
        )
        return count_per_key(df, ["table_name", "user_id"], count_col)

    before = materialize(count_rows_per_user("rows_before"))
    play_counts = count_per_key(
        inputs["stored_songplays"].filter("user_id IS NOT NULL"), ["user_id"], "plays"
    )
    erase_users(warehouse, top_k(play_counts, "plays", 1, tie_break=["user_id"]))
    erase_users(warehouse, inputs["staging_events"].filter("page = 'Submit Cancel'"))
    counts = (
        expr(f"coalesce(sum({name}), 0) AS {name}")
        for name in ("rows_before", "rows_after")
    )
    return (
        union_all([before, count_rows_per_user("rows_after")])
        .groupBy("table_name", "user_id")
        .agg(*counts)
    )


def purge_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge after an upsert, a reload and a drop, and compare live row counts with those in storage."""
    warehouse = _build_warehouse(spark, data_dir, SONGPLAYS)
    specs = (*STAGING_LAYER, SONGPLAYS)

    def count_rows(spec: TableSpec) -> dict:
        table = warehouse.table(spec)
        folders = [
            folder
            for folder in table.stored_folders()
            if not folder.endswith(REFUSED_FOLDER)
        ]
        return {
            "table_name": spec.name,
            "live_rows": table.read().count() if table.exists() else None,
            "file_rows": (
                spark.read.schema(spec.ddl).parquet(*folders).count() if folders else 0
            ),
        }

    def purge_and_count(phase: str) -> list[dict]:
        warehouse.purge()
        return [
            {"phase": phase, **counts}
            for counts in run_in_parallel(spark, count_rows, specs)
        ]

    stats = purge_and_count("upsert")
    warehouse.drop_tables(specs)
    Inputs(spark, data_dir).copy_to(warehouse)
    stats += purge_and_count("reload")
    warehouse.drop_tables(STAGING_LAYER)
    stats += purge_and_count("drop")
    return create_literal_df(
        spark,
        stats,
        "phase string, table_name string, live_rows bigint, file_rows bigint",
    )
