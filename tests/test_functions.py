import unicodedata
from datetime import date, datetime, timedelta

from pyspark.sql.functions import year

from playmart.analytics.audience import count_rolling_active_users
from playmart.analytics.listening import rollup_by_calendar
from playmart.functions.text import normalise_text, platform
from playmart.functions.times import (
    calendar_parts,
    epoch_ms_to_timestamp,
    midnight_ms,
    month_start,
    bucket_index,
    utc_date,
    week_start,
)
from playmart.quality.titles import compute_daily_match_rate
from tests.helpers import row_multiset, make_df

EPOCH = datetime(1970, 1, 1)
TIMESTAMPS_MS = [
    0,
    999,
    -1,
    -999,
    -1000,
    -1001,
    1_546_214_400_000,
    1_609_631_999_999,
    1_609_632_000_000,
]
TIMESTAMPS_MS += [
    1_709_251_199_999,
    1_735_603_200_000,
    1_731_713_561,
    -3_000_000_000_000,
]


def make_timestamps_df(spark, values=TIMESTAMPS_MS):
    return make_df(spark, [(value,) for value in values], "ts bigint")


def test_calendar_parts_truncate_to_seconds_toward_zero(spark):
    result_df = make_timestamps_df(spark).select(
        "ts", epoch_ms_to_timestamp("ts"), *calendar_parts("ts")
    )
    for ts, *parts in result_df.collect():
        dt = EPOCH + timedelta(seconds=int(ts / 1000))
        week = dt.isocalendar().week
        weekday = dt.isoweekday() % 7
        assert parts == [dt, dt.hour, dt.day, week, dt.month, dt.year, weekday]


def test_date_functions_use_millisecond_precision(spark):
    result_df = make_timestamps_df(spark).select(
        "ts", utc_date("ts"), week_start("ts"), month_start("ts")
    )
    for ts, *dates in result_df.collect():
        day = (EPOCH + timedelta(milliseconds=ts)).date()
        assert dates == [day, day - timedelta(day.weekday()), day.replace(day=1)]
    assert midnight_ms(date(2024, 12, 31)) == 1_735_603_200_000


def test_out_of_range_timestamps_return_null_dates(spark):
    int64_bounds = [2**63 - 1, -(2**63)]
    result_df = make_timestamps_df(spark, int64_bounds).select(
        bucket_index("ts", 7),
        utc_date("ts"),
        epoch_ms_to_timestamp("ts"),
        *calendar_parts("ts", "year"),
    )
    assert set(row_multiset(result_df)) == {
        (ts // 7, None, None, None) for ts in int64_bounds
    }


def test_microsecond_timestamp_is_counted_once_in_each_calendar_report(spark):
    ts_millis = 1_735_603_200_000
    ts_micros = 1_735_603_200_000_000
    years_df = make_timestamps_df(spark, [ts_micros]).select(
        year(utc_date("ts")), year(epoch_ms_to_timestamp("ts"))
    )
    assert years_df.first() == (56969, 56969)
    assert make_timestamps_df(spark, [ts_micros]).select(
        calendar_parts("ts", "year")
    ).first() == (None,)

    plays = [
        dict(page="NextSong", user_id=1, ts=ts, start_time=ts)
        for ts in (ts_millis, ts_micros)
    ]
    totals_df = rollup_by_calendar(make_df(spark, plays, "stored_songplays"))
    assert row_multiset(totals_df, "year", "plays") == {(None, 2): 1, (2024, 1): 3}
    events_df = make_df(spark, [*plays, dict(page="NextSong")], "staging_events")
    assert row_multiset(
        count_rolling_active_users(events_df),
        "daily_users",
        "weekly_users",
        "monthly_users",
    ) == {(1, 1, 1): 2}
    assert row_multiset(
        compute_daily_match_rate(events_df, make_df(spark, [], "staging_songs")),
        "plays",
    ) == {(1,): 3}


def test_normalise_text_standardises_case_spaces_and_unicode_form(spark):
    decomposed = unicodedata.normalize("NFD", "ÉTÉ")
    expected = {
        f"  {decomposed}   X ": "été x",
        "A\tB": "a\tb",
        "": "",
        "null": "null",
        None: None,
    }
    texts_df = make_df(spark, [(text,) for text in expected], "text string")
    assert dict(texts_df.select("text", normalise_text("text")).collect()) == expected


def test_platform_extracts_first_item_in_parentheses(spark):
    expected = {
        "A/1 (Desk; x) B (Other)": "Desk",
        '"A/1 ( Big Phone )"': "Big Phone",
        "A; B) (C)": "C",
        "A/1 ( ; x)": None,
        "A/1 (never closed": None,
        "plain": None,
    }
    user_agents_df = make_df(
        spark, [(user_agent,) for user_agent in expected], "agent string"
    )
    assert dict(user_agents_df.select("agent", platform("agent")).collect()) == expected
