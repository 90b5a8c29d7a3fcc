"""Time-based table partitioning, and the time range filters that limit what a batch reads."""

from __future__ import annotations

from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from playmart.functions.times import DAY_MS, HOUR_MS

PERIOD_MS = 28 * DAY_MS

# Timestamps before 1970 or after 2100 are clamped, which bounds the number of periods and hours.
ALL_PERIODS = range(1701)
_HOURS_PER_PERIOD = PERIOD_MS // HOUR_MS
_LAST_HOUR = ALL_PERIODS[-1] * _HOURS_PER_PERIOD

_MAX_FILTER_RANGES = 64


def storage_period(epoch_ms_expr: str | None) -> Column:
    """Return the four-week partition number for a timestamp, or 0 if there is no time column."""
    return F.expr(
        _clamp_sql(f"({epoch_ms_expr}) div {PERIOD_MS}", ALL_PERIODS[-1])
        if epoch_ms_expr
        else "0"
    )


def collect_storage_periods(df: DataFrame, epoch_ms_expr: str | None) -> set[int]:
    """Collect the distinct periods of `df`. With no time column there is only one, so one row is enough."""
    periods_df = df.select(storage_period(epoch_ms_expr))
    return {
        period
        for (period,) in (
            periods_df.distinct().collect() if epoch_ms_expr else periods_df.take(1)
        )
    }


class Hours(NamedTuple):
    """Hour buckets since the Unix epoch, in ascending order."""

    numbers: list[int]

    @classmethod
    def around(cls, df: DataFrame, column: str, margin_ms: int = 0) -> Hours:
        """Collect the hours within `margin_ms` of any timestamp in the given column of `df`."""
        ts_expr = _clamp_sql(column, _LAST_HOUR * HOUR_MS)
        bounds = [
            _clamp_sql(f"({ts_expr} {sign} {margin_ms}) div {HOUR_MS}", _LAST_HOUR)
            for sign in "-+"
        ]
        ranges = (
            df.filter(f"{column} IS NOT NULL").selectExpr(*bounds).distinct().collect()
        )
        return cls(
            sorted({hour for first, last in ranges for hour in range(first, last + 1)})
        )

    def periods(self) -> set[int]:
        return {hour // _HOURS_PER_PERIOD for hour in self.numbers}

    def contain(self, column: str) -> Column:
        """Return a predicate that is true when the timestamp in `column` falls in one of these hours."""
        hour = _clamp_sql(f"{column} div {HOUR_MS}", _LAST_HOUR)
        return self.overlap(column, column) & F.expr(
            f"{hour} IN ({', '.join(map(str, self.numbers)) or 'NULL'})"
        )

    def overlap(self, start_col: str, end_col: str) -> Column:
        """Return a predicate that matches intervals from `start_col` to `end_col` overlapping these hours.

        The predicate is a short list of ranges that Parquet can use to skip files and pages. To keep
        it short, only the widest gaps between hours are excluded, so it may match extra rows.
        """
        if not self.numbers:
            return lit(False)
        gaps = sorted(
            ((b - a, a, b) for a, b in pairwise(self.numbers) if b - a > 1),
            reverse=True,
        )
        gap_bounds = sorted(
            hour
            for _, *endpoints in gaps[: _MAX_FILTER_RANGES - 1]
            for hour in endpoints
        )
        bounds = [self.numbers[0], *gap_bounds, self.numbers[-1]]
        conditions = []
        for first, last in zip(bounds[0::2], bounds[1::2]):
            lower_bound = f"{end_col} >= {first * HOUR_MS}" if first > 0 else "true"
            upper_bound = (
                f"{start_col} < {(last + 1) * HOUR_MS}" if last < _LAST_HOUR else "true"
            )
            conditions.append(f"({lower_bound} AND {upper_bound})")
        return F.expr(" OR ".join(conditions))


def _clamp_sql(expr: str, max_value: int) -> str:
    return f"least(greatest({expr}, 0), {max_value})"
