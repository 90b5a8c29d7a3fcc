"""Queries over the raw sources in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmart.schema import STAGING_SONGS
from playmart.sources import listing
from playmart.sources.drift import profile_json_keys
from playmart.sources.inputs import Inputs
from playmart.sources.mapping import event_paths, paths_by_name


def source_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every file in the source object store with its directory, size and ``loadable`` flag."""
    return listing.manifest(Inputs(spark, data_dir)["bucket_objects"])


def source_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count objects and bytes in the source object store, per top-level prefix and in total."""
    return listing.count_objects(Inputs(spark, data_dir)["bucket_objects"])


def source_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return files with a mismatch between the object store listing and the fetched lines."""
    inputs = Inputs(spark, data_dir)
    fetched_lines = inputs["event_lines"].unionByName(inputs["song_lines"])
    return listing.reconcile(inputs["bucket_objects"], fetched_lines)


def json_key_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the JSON keys and value types in both raw sources, including unmapped keys."""
    inputs = Inputs(spark, data_dir)
    event_profile = profile_json_keys(inputs["event_lines"], event_paths(spark))
    song_profile = profile_json_keys(inputs["song_lines"], paths_by_name(STAGING_SONGS))
    return event_profile.selectExpr("'events' AS source", "*").union(
        song_profile.selectExpr("'songs'", "*")
    )
