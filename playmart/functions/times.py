"""UTC calendar expressions over epoch milliseconds.

The column functions take a column name or a SQL expression and ignore the session time zone. Values
that overflow their type become null instead of failing the job: a date beyond five million years, a
timestamp beyond 290,000 years, and a ``smallint`` year beyond 32,767.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import expr

SECOND_MS = 1000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS
WEEK_MS = 7 * DAY_MS

# Dates are 32-bit days (less a year of headroom for date arithmetic); timestamps are 64-bit microseconds.
_DATE_RANGE_MS = (2**31 - 366) * DAY_MS
_TIMESTAMP_RANGE_MS = 2**63 // 1000 - DAY_MS


def midnight_ms(day: date) -> int:
    """Return the start of a UTC date in epoch milliseconds."""
    return (day - date(1970, 1, 1)).days * DAY_MS


def _floor_div(value: str, divisor: int) -> str:
    return f"(({value}) div {divisor} - int(({value}) % {divisor} < 0))"


def _null_if_out_of_range(epoch_ms: str, range_ms: int) -> str:
    return f"if(({epoch_ms}) >= -{range_ms} AND ({epoch_ms}) <= {range_ms}, {epoch_ms}, NULL)"


def _utc_date_sql(epoch_ms: str) -> str:
    return f"date_from_unix_date(int({_floor_div(_null_if_out_of_range(epoch_ms, _DATE_RANGE_MS), DAY_MS)}))"


def bucket_index(value: str, bucket_size: int) -> Column:
    """Floor-divide `value` by `bucket_size` using exact integer arithmetic."""
    return expr(_floor_div(value, bucket_size))


def floor_to_interval(epoch_ms: str, interval_ms: int) -> Column:
    """Round a timestamp down to a multiple of `interval_ms`."""
    return expr(f"{_floor_div(epoch_ms, interval_ms)} * {interval_ms}")


def utc_date(epoch_ms: str) -> Column:
    return expr(_utc_date_sql(epoch_ms))


def week_start(epoch_ms: str) -> Column:
    """Return the Monday of the timestamp's week."""
    return expr(f"trunc({_utc_date_sql(epoch_ms)}, 'week')")


def month_start(epoch_ms: str) -> Column:
    return expr(f"trunc({_utc_date_sql(epoch_ms)}, 'month')")


def epoch_ms_to_timestamp(epoch_ms: str) -> Column:
    """Convert epoch milliseconds to a UTC ``timestamp_ntz``, truncated toward zero to whole seconds."""
    seconds_sql = f"{_null_if_out_of_range(epoch_ms, _TIMESTAMP_RANGE_MS)} div 1000"
    return expr(f"TIMESTAMP_NTZ'1970-01-01' + ({seconds_sql}) * INTERVAL '1' SECOND")


def calendar_parts(epoch_ms: str, *parts: str) -> list[Column]:
    """Extract the requested calendar parts (all six by default) as ``smallint`` columns.

    The timestamp is first truncated to whole seconds. ``week`` is the ISO 8601 week and ``year`` the
    calendar year, so 2024-12-31 is in week 1 of year 2024. ``weekday`` runs from 0 (Sunday) to 6.
    """
    truncated_ms = f"({epoch_ms}) div 1000 * 1000"
    date_sql = _utc_date_sql(truncated_ms)
    part_exprs = {
        "hour": f"pmod({truncated_ms}, {DAY_MS}) div {HOUR_MS}",
        "day": f"dayofmonth({date_sql})",
        "week": f"weekofyear({date_sql})",
        "month": f"month({date_sql})",
        "year": f"year({date_sql})",
        "weekday": f"dayofweek({date_sql}) - 1",
    }
    return [
        expr(f"try_cast({part_exprs[part]} AS smallint) AS {part}")
        for part in parts or part_exprs
    ]
