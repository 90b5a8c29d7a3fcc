"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``.

Rows written there outlive any executor, so a lost machine costs one task and not a whole lineage.
"""

from __future__ import annotations

import atexit
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from tempfile import TemporaryDirectory
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from playmart.warehouse.files import GuardedFileSystem

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


@cache
def _create_local_temp_dir() -> str:
    """Create a temporary directory that is deleted when the process exits."""
    temp_dir = TemporaryDirectory(prefix="playmart-", ignore_cleanup_errors=True)
    atexit.register(temp_dir.cleanup)
    return f"file:{temp_dir.name}"


def _get_scratch_root(spark: SparkSession) -> str:
    """Return the scratch root. A checkpoint directory is required unless Spark runs in local mode."""
    base_dir = (
        spark.conf.get(_CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not base_dir:
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise ValueError(
                f"set {_CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
            )
        base_dir = _create_local_temp_dir()
    return f"{base_dir.rstrip('/')}/playmart"


def scratch_path(spark: SparkSession) -> str:
    """Return a unique path in the scratch directory."""
    return f"{_scope.get() or _get_scratch_root(spark)}/{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch data written inside the block on exit.

    DataFrames are lazy and may depend on that data, so consume or write them inside the block. Data
    written outside any scope is not cleaned up, just like Spark's own checkpoints.
    """
    parent = _scope.get() or _get_scratch_root(spark)
    fs = GuardedFileSystem(spark, parent)
    scope_dir = fs.new_folder(parent)
    token = _scope.set(scope_dir)
    try:
        yield
    finally:
        _scope.reset(token)
        fs.discard(scope_dir)


def _write_and_read(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to scratch storage and read them back, so they are computed only once.

    Unlike a checkpoint, Parquet allows column pruning downstream and gives the planner an accurate size.
    """
    return _write_and_read(rows, scratch_path(rows.sparkSession))


class Snapshots:
    """Materialized state for an iterative computation. Only the latest snapshot is retained."""

    def __init__(self, spark: SparkSession) -> None:
        self._root = scratch_path(spark)
        self._files = GuardedFileSystem(spark, self._root)
        self._newest: str | None = None
        self.measures: dict = {}

    def save(self, rows: DataFrame, **metrics: str) -> DataFrame:
        """Write the next snapshot, which may be derived from the previous one.

        The SQL aggregates in `metrics` are observed during the write and stored in :attr:`measures`.
        """
        observation = Observation()
        if metrics:
            aggregates = [expr(sql).alias(name) for name, sql in metrics.items()]
            rows = rows.observe(observation, *aggregates)
        snapshot_dir = self._files.new_folder(self._root)
        snapshot_df = _write_and_read(rows, snapshot_dir)
        self.measures = observation.get if metrics else {}
        if self._newest:
            self._files.discard(self._newest)
        self._newest = snapshot_dir
        return snapshot_df
