"""Bulk loads of raw JSON lines into the staging tables."""

from __future__ import annotations

import logging
import time
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from playmart.operators.joins import delete_matching, skew_join
from playmart.operators.relational import count_per_key, union_all
from playmart.schema import STAGING_EVENTS, TRACED_EVENTS, Field, TableSpec
from playmart.sources.lines import assign_line_numbers
from playmart.sources.mapping import paths_by_name
from playmart.sources.records import parse_lines
from playmart.warehouse import Step, Table, Warehouse, materialize

log = logging.getLogger(__name__)

FILE_LOADS = TableSpec.of(
    "file_loads",
    """file_path string, line_count bigint, blank_lines bigint, refused_lines bigint,
       first_refused bigint, loaded boolean, rows_loaded bigint""",
    replace_on=("file_path",),
)
REPLAYED_EVENTS = TRACED_EVENTS.plus(Field("replayed", "boolean"))


def load_mapped(
    table: Table,
    lines: DataFrame,
    json_paths: Sequence[str],
    *,
    strict: bool = False,
    step: Step | None = None,
) -> None:
    """Append `lines` to a staging table, mapping JSON paths to columns by position."""
    _timed_append(table, parse_lines(lines, table.spec, json_paths), strict, step)


def load_by_name(
    table: Table, lines: DataFrame, *, strict: bool = False, step: Step | None = None
) -> None:
    """Append `lines` to a staging table, mapping JSON keys to columns by name.

    Used for the catalogue, which arrives as one small file per record. Rows are rebalanced
    before the write to avoid creating many small output files.
    """
    parsed = parse_lines(lines, table.spec, paths_by_name(table.spec))
    _timed_append(table, parsed.hint("rebalance"), strict, step)


def _timed_append(table: Table, df: DataFrame, strict: bool, step: Step | None) -> None:
    started = time.monotonic()
    table.append(df, strict=strict, step=step)
    log.info("loaded %s in %.1f s", table.spec.name, time.monotonic() - started)


def refused_lines(
    lines: DataFrame, spec: TableSpec, json_paths: Sequence[str]
) -> DataFrame:
    """Return the lines a load would reject, with the reason and the first invalid column."""
    rejected = parse_lines(assign_line_numbers(lines), spec, json_paths).filter(
        "refusal IS NOT NULL"
    )
    return rejected.select("refusal.*").select(
        "file_path", "line_no", "reason", "column_name", "line"
    )


def load_files_atomically(
    warehouse: Warehouse, lines: DataFrame, json_paths: Sequence[str]
) -> None:
    """Load each event file atomically and record its result in ``file_loads``.

    All files share one parse and one write, so the cost does not depend on the file count. Files that
    are already loaded are skipped and failed files are retried, so the job is safe to rerun at any
    time, even after a failure between its two writes.
    """
    staging = warehouse.table(TRACED_EVENTS).create()
    file_loads = warehouse.table(FILE_LOADS).create(about=[staging])
    step = Step("whole files", (file_loads.last_step("whole files") or 0) + 1)

    lines = assign_line_numbers(lines, without=file_loads.read().filter("loaded"))
    parsed = materialize(parse_lines(lines, STAGING_EVENTS, json_paths))
    parse_stats = parsed.groupBy("file_path").agg(
        expr("count(*) AS records"),
        expr("count(refusal.reason) AS refused_lines"),
        expr("min(refusal.line_no) AS first_refused"),
    )
    load_results = materialize(
        count_per_key(lines, ["file_path"], "line_count")
        .join(parse_stats, "file_path", "left")
        .fillna(0, ["records", "refused_lines"])
        .selectExpr(
            "*",
            "line_count - records AS blank_lines",
            "refused_lines = 0 AS loaded",
            "if(refused_lines = 0, records, 0) AS rows_loaded",
        )
    )
    failed_files = load_results.filter("NOT loaded").select("file_path")
    valid_rows = skew_join(
        parsed, failed_files, "file_path", "left_anti", spread_by="line_no"
    )
    if staging.has_taken(step):
        # The previous run wrote to staging but failed before recording its files in file_loads.
        _timed_append(
            staging,
            delete_matching(valid_rows, staging.read(), ["file_path"]),
            strict=True,
            step=None,
        )
    else:
        _timed_append(staging, valid_rows, strict=True, step=step)
    file_loads.upsert(load_results, step=step)


def replay_rejected(warehouse: Warehouse, json_paths: Sequence[str]) -> None:
    """Reprocess quarantined event lines with a corrected mapping.

    Lines that are now valid are appended and marked ``replayed``. The rest stay quarantined with their
    latest rejection reason. Both happen in one commit, so a failure cannot lose or duplicate a line.
    """
    staging = warehouse.table(REPLAYED_EVENTS)
    rejected = staging.refused()
    lines = rejected.filter("refusal.line IS NOT NULL").select(
        "refusal.file_path", "refusal.line_no", "refusal.line"
    )
    retried = parse_lines(lines, STAGING_EVENTS, json_paths).withColumn(
        "replayed", lit(True)
    )
    staging.retry_refused(union_all([retried, rejected.filter("refusal.line IS NULL")]))
