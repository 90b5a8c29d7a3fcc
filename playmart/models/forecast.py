"""Forecast hourly play counts for the coming week."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import expr

from playmart.functions.conditions import IS_PLAY
from playmart.functions.times import HOUR_MS, WEEK_MS, midnight_ms
from playmart.operators.relational import count_per_key
from playmart.warehouse import materialize

log = logging.getLogger(__name__)


def forecast_week(
    events: DataFrame, cutoff: date, history_weeks: int = 11, decay: float = 0.7
) -> DataFrame:
    """Return the ``forecast``, ``actual`` plays and a flat ``baseline`` for the 168 hours from `cutoff`.

    The forecast is a weekly volume times each hour's share of the week, both estimated from the
    `history_weeks` before the cutoff. The volume is an exponentially weighted mean with a weekly
    `decay` factor. Each hour's observed share is shrunk towards the product of its day-of-week and
    hour-of-day shares, to the extent that week-to-week noise explains the deviations from that product.
    """
    start_ms = midnight_ms(cutoff) - history_weeks * WEEK_MS
    plays = events.filter(
        f"{IS_PLAY} AND ts >= {start_ms} AND ts < {start_ms + (history_weeks + 1) * WEEK_MS}"
    )
    counts = count_per_key(plays, [expr(f"(ts - {start_ms}) div {HOUR_MS} AS id")], "n")
    # The data is bounded from here on: one row per hour for a fixed number of weeks.
    hour_spine = events.sparkSession.range(
        0, (history_weeks + 1) * 168, numPartitions=1
    )
    hourly_plays = hour_spine.join(counts, "id", "left").selectExpr(
        "id div 168 AS week",
        "id % 168 AS hour",
        "coalesce(n, 0) AS plays",
        # Treat weeks before the first play as missing data rather than zero plays.
        f"id < {history_weeks * 168} AND count(n) OVER (ORDER BY id div 168) > 0 AS is_history",
    )
    recency_weight = f"pow({decay}D, {history_weeks} - week)"
    hourly_stats = hourly_plays.groupBy("hour").agg(
        expr(f"sum(plays) FILTER (WHERE week = {history_weeks}) AS actual"),
        expr(f"avg(plays) FILTER (WHERE week < {history_weeks}) AS flat"),
        expr("avg(plays) FILTER (WHERE is_history) AS usual"),
        expr(
            "try_divide(variance(plays) FILTER (WHERE is_history), count_if(is_history)) noise"
        ),
        expr(f"sum(if(is_history, plays * {recency_weight}, 0)) AS weighted"),
        expr(f"sum(if(is_history, {recency_weight}, 0)) AS weights"),
    )
    day_of_week_total = "sum(usual) OVER (ORDER BY hour div 24 RANGE CURRENT ROW)"
    hour_of_day_total = "sum(usual) OVER (ORDER BY hour % 24 RANGE CURRENT ROW)"
    seasonal_prior = f"try_divide({day_of_week_total} * {hour_of_day_total}, sum(usual) OVER ()) AS rhythm"
    residual_weight = "greatest(0, 1 - try_divide(sum(noise) OVER (), sum(pow(usual - rhythm, 2)) OVER ()))"
    growth_factor = "try_divide(sum(weighted) OVER (), weights * sum(usual) OVER ())"
    return materialize(
        hourly_stats.selectExpr("*", seasonal_prior).selectExpr(
            f"{midnight_ms(cutoff)} + hour * {HOUR_MS} AS hour_start",
            "actual",
            f"coalesce({growth_factor} * (rhythm + {residual_weight} * (usual - rhythm)), 0) AS forecast",
            "avg(flat) OVER () AS baseline",
        )
    )


def evaluate_forecast(forecast: DataFrame) -> Row:
    """Log and return the root mean squared errors of the ``model`` and the ``baseline``."""
    rmse = forecast.selectExpr(
        "sqrt(avg(pow(forecast - actual, 2))) AS model",
        "sqrt(avg(pow(baseline - actual, 2))) AS baseline",
    ).first()
    log.info("hourly plays are off by %.2f, and by %.2f for the baseline", *rmse)
    return rmse
