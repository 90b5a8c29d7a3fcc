"""Broadcast and repartitioning decisions based on Spark's DataFrame size estimates."""

from __future__ import annotations

from pyspark.sql import DataFrame


def _estimate_size_bytes(rows: DataFrame) -> int:
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def _get_sql_conf(rows: DataFrame):
    """Return the session's JVM ``SQLConf``, which parses sizes such as "10MB" into bytes."""
    return rows.sparkSession._jsparkSession.sessionState().conf()


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether the rows are within ``spark.sql.autoBroadcastJoinThreshold``."""
    return (
        _estimate_size_bytes(rows) <= _get_sql_conf(rows).autoBroadcastJoinThreshold()
    )


def is_skew_join_enabled(rows: DataFrame) -> bool:
    """Return whether the session allows adaptive query execution to split skewed join partitions."""
    conf_keys = ("spark.sql.adaptive.enabled", "spark.sql.adaptive.skewJoin.enabled")
    return all(rows.sparkSession.conf.get(key).lower() == "true" for key in conf_keys)


def repartition_small_input(rows: DataFrame) -> DataFrame:
    """Repartition a small input with few files to parallelize expensive per-row work.

    Compressed files are read by one task each. An input with a file or a full split for every core
    already has enough parallelism and is not shuffled.
    """
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    is_small = (
        _estimate_size_bytes(rows)
        < num_cores * _get_sql_conf(rows).filesMaxPartitionBytes()
    )
    return (
        rows.repartition(num_cores)
        if is_small and len(rows._jdf.inputFiles()) < num_cores
        else rows
    )
