"""End-to-end ETL: load raw JSON into staging, build the star schema and run the reports."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from playmart.config import Config
from playmart.plans.reports import run_reports
from playmart.plans.staging import load_by_name, load_mapped
from playmart.plans.star import build_star
from playmart.schema import (
    ALL_TABLES,
    STAGING_EVENTS,
    STAGING_LAYER,
    STAR_LAYER,
    TableSpec,
)
from playmart.session import run_in_parallel
from playmart.sources.lines import read_lines, read_small_files
from playmart.sources.mapping import validate_mapping, event_paths
from playmart.warehouse import Step, Warehouse

log = logging.getLogger(__name__)

_JOB_NAME = "full load"


def run_load(spark: SparkSession, config: Config) -> DataFrame:
    """Load all seven tables and return the report summary, dropping the tables afterwards if configured."""
    warehouse = Warehouse(spark, config.warehouse)
    load_tables(warehouse, config)
    summary_df = run_reports(warehouse)
    if config.drop_after:
        warehouse.drop_tables()
        warehouse.purge()
    return summary_df


def load_tables(
    warehouse: Warehouse, config: Config, until: str = ALL_TABLES[-1].name
) -> None:
    """Resume an interrupted load, or start a new one if there is none.

    A new load appends the sources to staging, appends dimension rows derived from all staged data
    and upserts the fact table. Loading the same files twice therefore creates duplicates; reset the
    tables first for a full reload.

    Args:
        until: The last table to write, in ``ALL_TABLES`` order. The next call resumes after it.
    """
    json_paths = event_paths(warehouse.spark, config.event_mapping)
    validate_mapping(json_paths, STAGING_EVENTS)
    event_source = config.required("events")
    song_source = config.required("songs")
    target_tables = ALL_TABLES[: [spec.name for spec in ALL_TABLES].index(until) + 1]

    warehouse.create_tables()
    step = _get_current_load(warehouse)
    pending_tables = [
        spec for spec in target_tables if not warehouse.table(spec).has_taken(step)
    ]
    log.info(
        "load %d writes %s",
        step.number,
        ", ".join(spec.name for spec in pending_tables) or "nothing",
    )
    options = {"strict": config.strict, "step": step}

    def load_staging_table(spec: TableSpec) -> None:
        table = warehouse.table(spec)
        if spec is STAGING_EVENTS:
            load_mapped(
                table, read_lines(warehouse.spark, event_source), json_paths, **options
            )
        else:
            load_by_name(
                table, read_small_files(warehouse.spark, song_source), **options
            )

    run_in_parallel(
        warehouse.spark,
        load_staging_table,
        [spec for spec in pending_tables if spec in STAGING_LAYER],
    )
    if star_tables := [spec for spec in pending_tables if spec in STAR_LAYER]:
        events_df, catalogue_df = (
            warehouse.table(spec).read() for spec in STAGING_LAYER
        )
        build_star(warehouse, events_df, catalogue_df, star_tables, **options)


def _get_current_load(warehouse: Warehouse) -> Step:
    """Return the unfinished load or the next one, based on the load number in each table's commits."""
    last_load_by_table = {
        spec: warehouse.table(spec).last_step(_JOB_NAME) or 0 for spec in ALL_TABLES
    }
    latest_load = max(last_load_by_table.values())
    is_complete = all(last_load_by_table[spec] == latest_load for spec in STAR_LAYER)
    return Step(_JOB_NAME, latest_load + 1 if is_complete else latest_load)
