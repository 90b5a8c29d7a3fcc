"""Entry points that run the data quality audits on the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmart.operators.relational import union_all
from playmart.plans import star
from playmart.quality import audits, events, titles
from playmart.quality.matching import match_plays
from playmart.schema import (
    ARTISTS,
    SONGS,
    STAGING_LAYER,
    STAR_LAYER,
    TIME,
    USERS,
    TableSpec,
)
from playmart.sources.inputs import Inputs
from playmart.warehouse import Warehouse


def _read_staging(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    inputs = Inputs(spark, data_dir)
    return inputs["staging_events"], inputs["staging_songs"]


def _build_dimensions(
    spark: SparkSession, data_dir: str
) -> list[tuple[DataFrame, TableSpec]]:
    staged_events, catalogue = _read_staging(spark, data_dir)
    return [
        (star.users(staged_events), USERS),
        (star.songs(catalogue), SONGS),
        (star.artists(catalogue), ARTISTS),
    ]


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that would violate each star schema constraint, before any write."""
    staging = _read_staging(spark, data_dir)
    derived = {spec: star.derive_table_rows(spec, *staging) for spec in STAR_LAYER}
    # Calendar parts derive from the timestamp, so check only the key to report a null timestamp once.
    derived[TIME] = derived[TIME].select(*TIME.key)
    return union_all(
        audits.count_rule_violations(df, spec) for spec, df in derived.items()
    )


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user, song and artist ids that would be duplicated in their dimension."""
    return union_all(
        audits.audit_duplicate_keys(*dimension)
        for dimension in _build_dimensions(spark, data_dir)
    )


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored fact table's user, song and artist ids that have no dimension row."""
    fact = Inputs(spark, data_dir)["stored_songplays"]
    return union_all(
        audits.find_orphan_keys(fact, *dimension)
        for dimension in _build_dimensions(spark, data_dir)
    )


def staging_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, distinct counts, lengths and ranges for every column of both staging tables."""
    inputs = Inputs(spark, data_dir)
    return union_all(
        audits.profile_columns(inputs[spec.name], spec) for spec in STAGING_LAYER
    )


def title_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the join fan-out of plays caused by each shared or duplicate title."""
    return titles.compute_fanout(*_read_staging(spark, data_dir))


def daily_match_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the plays per day that match zero, one or multiple songs."""
    return titles.compute_daily_match_rate(*_read_staging(spark, data_dir))


def missing_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the played titles that are missing from the catalogue."""
    return titles.missing(*_read_staging(spark, data_dir))


def suggest_near_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a catalogue title within an edit distance of two for each unmatched played title."""
    return titles.find_near_matches(*_read_staging(spark, data_dir))


def match_plays_to_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each staged play to at most one song, avoiding join fan-out."""
    return match_plays(*_read_staging(spark, data_dir))


def dedupe_staging_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a copy of the staged events without the duplicates caused by redelivered logs."""
    deduplicated = events.deduplicate_events(Inputs(spark, data_dir)["staging_events"])
    return Warehouse.scratch(spark).save("clean_events", deduplicated)


def find_lost_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each session's item sequence, which indicate lost log records."""
    return events.find_sequence_gaps(Inputs(spark, data_dir)["staging_events"])


def delivery_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report event arrival delays per batch, which determine the lookback window a load needs."""
    return events.compute_delivery_lateness(Inputs(spark, data_dir)["event_batches"])


def attribute_anonymous_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute anonymous events to the next user who logs in during the same session."""
    return events.attribute_anonymous(Inputs(spark, data_dir)["staging_events"])
