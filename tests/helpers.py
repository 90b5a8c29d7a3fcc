"""Helpers for building test inputs and comparing results."""

from collections import Counter
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from playmart.sources.inputs import INPUT_TABLES
from playmart.warehouse.commits import CommitLog

_ARROW_TYPES = {
    "string": pa.string(),
    "smallint": pa.int16(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_arrow_table(rows, ddl: str) -> pa.Table:
    """Build an Arrow table from tuples in column order, or from dicts (missing columns are null)."""
    columns = [column.split() for column in ddl.split(",")]
    schema = pa.schema([(name, _ARROW_TYPES[type_name]) for name, type_name in columns])
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def make_df(spark, rows, ddl: str) -> DataFrame:
    """Build a DataFrame. `ddl` is a DDL schema or the name of an input table whose schema to use."""
    return spark.createDataFrame(make_arrow_table(rows, INPUT_TABLES.get(ddl, ddl)))


def write_data_dir(folder: Path, **tables) -> str:
    """Write all input tables as Parquet; omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, ddl in INPUT_TABLES.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), ddl), folder / f"{name}.parquet"
        )
    return str(folder)


def row_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the rows as tuples and count the occurrences of each."""
    return Counter(map(tuple, df.select(*columns or ["*"]).collect()))


def run_sql(sql: str, data_dir) -> pa.Table:
    with duckdb.connect() as connection:
        for name in INPUT_TABLES:
            # Without can_have_nan, DuckDB infers from Parquet statistics that there are no NaNs.
            source = f"read_parquet('{data_dir}/{name}.parquet', can_have_nan = true)"
            connection.sql(f"CREATE VIEW {name} AS FROM {source}")
        return pa.table(connection.sql(sql))


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and floating-point error."""
    assert [(c.name, c.type) for c in actual.schema] == [
        (c.name, c.type) for c in expected.schema
    ]
    actual_rows = _sorted_rows(actual)
    expected_rows = _sorted_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        if actual_row != expected_row:
            assert actual_row == tuple(map(_approx_if_float, expected_row))
    assert len(actual_rows) == len(expected_rows)


def _approx_if_float(value):
    return (
        pytest.approx(value, rel=1e-9, nan_ok=True)
        if isinstance(value, float)
        else value
    )


def _sorted_rows(table: pa.Table) -> list[tuple]:
    def sort_key(row: tuple) -> list[str]:
        return [
            f"{value + 0:.7g}" if isinstance(value, float) else repr(value)
            for value in row
        ]

    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=sort_key)


@contextmanager
def work_done(spark):
    """Yield a counter that is populated on exit with the ``rows_read`` and ``rows_shuffled`` of the block's stages."""
    sc = spark.sparkContext
    job_group = uuid4().hex
    metrics = Counter()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    for stage_id in {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }:
        # The stage may be missing: Spark evicts skipped stages from the status store first.
        if tracker.getStageInfo(stage_id):
            stage = store.lastStageAttempt(stage_id)
            metrics.update(
                rows_read=stage.inputRecords(),
                rows_shuffled=stage.shuffleWriteRecords(),
            )


class SimulatedCrash(BaseException):
    """Simulates a process being killed without a chance to clean up."""


@contextmanager
def crash_before_commit(table_name: str, after: int = 0, error: type = SimulatedCrash):
    """Raise `error` after the job writes rows to a table but before it commits them.

    The first `after` such commits are allowed to proceed.
    """
    original_add = CommitLog.add
    allowed_commits = iter(range(after))

    def add_or_crash(commit_log, commit):
        added_folders = commit.folders - commit_log.latest().folders
        if (
            f"/{table_name}/" in commit_log.folder
            and added_folders
            and next(allowed_commits, None) is None
        ):
            raise error(table_name)
        return original_add(commit_log, commit)

    with patch.object(CommitLog, "add", add_or_crash):
        yield


def simulate_new_process():
    """Return a context manager that temporarily resets the set of folders written by this process."""
    return patch("playmart.warehouse.files._own_folders", set())


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (x != y)))
    return row[-1]
