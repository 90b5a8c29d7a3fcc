"""Detect accounts that appear to be shared or automated and would distort the top charts."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from playmart.functions.conditions import IS_PLAY, IS_USER_EVENT
from playmart.functions.times import DAY_MS, MINUTE_MS, bucket_index
from playmart.warehouse import materialize

_SLOT_MS = 10 * MINUTE_MS


class AbuseSignal(NamedTuple):
    """An account metric, the abuse pattern a high value suggests, and its normal maximum for one person."""

    measure: str
    suggests: str
    harmless: float


ABUSE_SIGNALS = (
    AbuseSignal("parallel_hours", "shared", 3),
    AbuseSignal("locations", "shared", 10),
    AbuseSignal("devices", "shared", 6),
    AbuseSignal("longest_day_hours", "automated", 14),
    AbuseSignal("busiest_day_plays", "automated", 300),
    AbuseSignal("plays_per_title", "automated", 10),
)


def compute_account_metrics(events: DataFrame) -> DataFrame:
    """Compute each user's distinct ``plays`` and the metrics in ``ABUSE_SIGNALS``.

    Listening time is counted in ten-minute slots that contain a play; ``parallel_hours`` covers slots
    with plays from more than one session. Duplicate events are counted once.
    """
    plays = events.filter(f"{IS_PLAY} AND {IS_USER_EVENT}")
    slots = plays.groupBy(
        "user_id",
        bucket_index("ts", DAY_MS).alias("day"),
        bucket_index("ts", _SLOT_MS).alias("slot"),
    ).agg(
        expr("count(DISTINCT ts) AS plays"),
        expr("min(session_id) < max(session_id) AS parallel"),
    )
    time_metrics = (
        slots.groupBy("user_id", "day")
        .agg(
            expr("sum(plays) AS plays"),
            expr("count(*) AS slots"),
            expr("count_if(parallel) AS parallel_slots"),
        )
        .groupBy("user_id")
        .agg(
            expr("sum(plays) AS plays"),
            expr("sum(parallel_slots) / 6 AS parallel_hours"),
            expr("max(slots) / 6 AS longest_day_hours"),
            expr("max(plays) AS busiest_day_plays"),
        )
    )
    distinct_counts = plays.groupBy("user_id").agg(
        expr("count(DISTINCT location) AS locations"),
        expr("count(DISTINCT user_agent) AS devices"),
        expr("count(DISTINCT song) AS titles"),
    )
    plays_per_title = expr("coalesce(try_divide(plays, titles), 1)")
    return (
        time_metrics.join(distinct_counts, "user_id")
        .withColumn("plays_per_title", plays_per_title)
        .drop("titles")
    )


def score_accounts(events: DataFrame, iqr_multiplier: float = 1.5) -> DataFrame:
    """Return each listener's metrics and anomaly ``score``. Accounts scoring above 1 are ``flagged``.

    Each metric is divided by its threshold: the greater of the signal's ``harmless`` value and Tukey's
    upper fence on a log scale, Q3 + `iqr_multiplier` * IQR. The score is the highest ratio;
    ``reason`` and ``pattern`` identify the signal that produced it.
    """
    metrics = materialize(compute_account_metrics(events))

    def build_threshold_sql(signal: AbuseSignal) -> str:
        q1, q3 = (
            f"percentile_approx(log1p({signal.measure}), {q})" for q in (0.25, 0.75)
        )
        upper_fence = f"expm1({q3} + {iqr_multiplier}D * ({q3} - {q1}))"
        return f"greatest({upper_fence}, {signal.harmless})"

    thresholds = metrics.selectExpr(*map(build_threshold_sql, ABUSE_SIGNALS)).first()
    ratios = ", ".join(
        f"({signal.measure} / {threshold!r}D AS score, '{signal.measure}' AS why, '{signal.suggests}' AS kind)"
        for signal, threshold in zip(ABUSE_SIGNALS, thresholds)
    )
    return metrics.selectExpr("*", f"greatest({ratios}) AS worst").selectExpr(
        "user_id",
        "worst.score",
        "worst.score > 1 AS flagged",
        "if(flagged, worst.kind, NULL) AS pattern",
        "if(flagged, worst.why, NULL) AS reason",
        *metrics.columns[1:],
    )
