"""Event log quality checks: duplicates, sequence gaps, late arrivals and anonymous events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from playmart.functions.conditions import IS_SESSION_EVENT
from playmart.functions.times import MINUTE_MS, bucket_index
from playmart.operators.joins import skew_join
from playmart.operators.quantiles import exact_percentiles
from playmart.operators.relational import count_per_key, max_per_key
from playmart.operators.sequences import asof_join, with_lag_lead
from playmart.warehouse import materialize


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Return the distinct events, with each one's occurrence count in ``copies``."""
    return count_per_key(events, events.columns, "copies")


def find_sequence_gaps(events: DataFrame) -> DataFrame:
    """Return each range of missing item numbers in a session, and the time its log resumed."""
    items = (
        events.filter("session_id IS NOT NULL AND item_in_session >= 0")
        .groupBy("session_id", expr("item_in_session AS item"))
        .agg(expr("min(ts) AS resumed_ts"))
    )
    lagged = with_lag_lead(
        items, ["session_id"], ["item"], previous=["item"], span=2**16
    )
    return lagged.selectExpr(
        "session_id",
        "coalesce(previous_item + 1, 0) AS first_missing",
        "item - 1 AS last_missing",
        "bigint(item - first_missing) AS missing",
        "resumed_ts",
    ).filter("missing > 0")


def compute_delivery_lateness(event_batches: DataFrame) -> DataFrame:
    """Compute the exact median, 99th percentile and maximum arrival delay for each batch.

    ``behind`` counts events older than the latest event across all earlier batches. An incremental
    load that filtered on a high-water mark would miss those.
    """
    arrival_us = "timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01', delivered_at)"
    delay = bucket_index(arrival_us, 1000) - col("ts")
    delays = event_batches.select("batch_no", "ts", delay.alias("delay"))
    # This unpartitioned window only processes one row per batch.
    prior_batches = (
        "OVER (ORDER BY batch_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    batch_max_ts = max_per_key(delays, ["batch_no"], "ts")
    high_water_marks = materialize(
        batch_max_ts.selectExpr("batch_no", f"max(ts) {prior_batches} AS high_water")
    )
    counts = (
        skew_join(delays, high_water_marks, "batch_no", spread_by="ts")
        .groupBy("batch_no")
        .agg(
            expr("count(*) AS events"),
            expr("count_if(ts IS NULL) AS undated"),
            expr("count_if(ts < high_water) AS behind"),
            expr("max(delay) AS max_ms"),
        )
    )
    percentiles = (
        exact_percentiles(delays, "batch_no", "delay", [50, 99])
        .groupBy("batch_no")
        .agg(expr("min(delay) AS median_ms"), expr("max(delay) AS p99_ms"))
    )
    return counts.join(percentiles, "batch_no", "left").select(
        "batch_no", "events", "undated", "behind", "median_ms", "p99_ms", "max_ms"
    )


def attribute_anonymous(
    events: DataFrame, tolerance_ms: int = 30 * MINUTE_MS
) -> DataFrame:
    """Attribute each anonymous event to the next user seen in its session within `tolerance_ms`."""
    session_events = events.filter(IS_SESSION_EVENT)
    join_keys = ["session_id", "ts"]
    anonymous = session_events.filter("user_id IS NULL").select(
        *join_keys, "item_in_session", "page"
    )
    identified = session_events.filter("user_id IS NOT NULL").groupBy(join_keys)
    attributions = asof_join(
        anonymous.select(join_keys).distinct(),
        identified.agg(expr("min(user_id) AS user_id")),
        ["session_id"],
        "ts",
        tolerance_ms,
        forward=True,
    ).selectExpr(
        *join_keys, "match.user_id AS attributed_user_id", "match.ts - ts AS wait_ms"
    )
    return skew_join(anonymous, attributions, join_keys, spread_by="item_in_session")
