"""SparkSession setup and utilities."""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from pathlib import Path
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit

T = TypeVar("T")
R = TypeVar("R")

# Performance settings only: every job returns the same results without them.
TUNING_CONFIG = {
    # Split skewed join partitions even if this introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Each task writes to at most a few partition directories, so it can skip sorting by partition.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    # Every batch reuses the same few hundred generated classes; the default cache holds only 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str, config_overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Master, memory and partition counts are left to the deployment."""
    config = {**TUNING_CONFIG, **(config_overrides or {})}
    return SparkSession.builder.appName(app_name).config(map=config).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def add_library_to_worker_path(spark: SparkSession) -> None:
    """Add the library to the PYTHONPATH of local Python workers. On a cluster, use ``--py-files``."""
    environment = spark.sparkContext.environment
    root = str(Path(__file__).resolve().parents[1])
    paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if root not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([*paths, root])


def run_in_parallel(
    spark: SparkSession, job: Callable[[T], R], items: Iterable[T]
) -> list[R]:
    """Run `job` on all items concurrently so that straggler tasks do not leave executors idle.

    Waits for all jobs to finish, then raises the first failure in input order, if any.
    """
    inherit_properties = inheritable_thread_target(spark)
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, inherit_properties(job), item)
            for item in items
        ]
    return [future.result() for future in futures]


def create_literal_df(
    spark: SparkSession, rows: Iterable[Mapping], ddl: str
) -> DataFrame:
    """Create a small DataFrame from a literal in the query plan, so reading it needs no Python worker."""
    records = from_json(lit(json.dumps(list(rows))), f"array<struct<{ddl}>>")
    return spark.range(0, 1, numPartitions=1).select(inline(records))
