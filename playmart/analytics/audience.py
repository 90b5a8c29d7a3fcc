"""User engagement, retention and conversion reports.

Activity is first deduplicated to distinct days or weeks per user. This bounds each user's window
partition by the date range, even for shared accounts with many rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from playmart.functions.conditions import IS_PLAY, IS_USER_EVENT
from playmart.functions.times import utc_date, week_start
from playmart.operators.joins import skew_join
from playmart.operators.relational import count_per_key, most_common
from playmart.session import create_literal_df
from playmart.warehouse import Snapshots, materialize

UPGRADE_STEPS = (
    f"{IS_PLAY} AND level = 'free'",
    "page = 'Upgrade'",
    "page = 'Submit Upgrade'",
    f"{IS_PLAY} AND level = 'paid'",
)


def build_listener_profiles(songplays: DataFrame) -> DataFrame:
    """Return each user's play, song and session counts, active days, longest streak and top artist."""
    user_plays = songplays.filter("user_id IS NOT NULL")
    play_stats = user_plays.groupBy("user_id").agg(
        expr("count(*) AS plays"),
        expr("count_if(level = 'paid') AS paid_plays"),
        expr("count(DISTINCT song_id) AS songs"),
        expr("count(DISTINCT session_id) AS sessions"),
    )
    user_days = user_plays.select(
        "user_id", utc_date("start_time").alias("day")
    ).distinct()
    # Gaps and islands: date minus row number is constant across consecutive days.
    streaks = user_days.selectExpr(
        "*", "day - row_number() OVER (PARTITION BY user_id ORDER BY day) run"
    )
    activity_stats = (
        streaks.groupBy("user_id", "run")
        .agg(
            expr("int(count(*)) AS days"),
            expr("min(day) AS since"),
            expr("max(day) AS till"),
        )
        .groupBy("user_id")
        .agg(
            expr("int(sum(days)) AS active_days"),
            expr("min(since) AS first_day"),
            expr("max(till) AS last_day"),
            expr("max(days) AS longest_streak"),
        )
    )
    top_artists = most_common(user_plays, "user_id", "artist_id").toDF(
        "user_id", "top_artist_id"
    )
    return play_stats.join(activity_stats, "user_id").join(
        top_artists, "user_id", "left"
    )


def count_rolling_active_users(events: DataFrame) -> DataFrame:
    """Return exact active user counts per day and over trailing 7-day and 28-day windows.

    Each user-day counts only until that user's next active day, which avoids double counting.
    Aggregating by that gap leaves at most 28 rows per day to explode over the following days.
    """
    user_days = (
        events.filter(IS_USER_EVENT)
        .select("user_id", utc_date("ts").alias("day"))
        .dropna()
        .distinct()
    )
    gap_expr = "datediff(lead(day) OVER (PARTITION BY user_id ORDER BY day), day)"
    activity_gaps = user_days.selectExpr("day", f"least({gap_expr}, 28) AS days")
    return (
        count_per_key(activity_gaps, ["day", "days"], "users")
        .selectExpr("*", "explode(sequence(0, days - 1)) AS age")
        .groupBy(expr("day + age AS activity_date"))
        .agg(
            expr("sum(if(age < 1, users, 0)) AS daily_users"),
            expr("sum(if(age < 7, users, 0)) AS weekly_users"),
            expr("sum(users) AS monthly_users"),
        )
        .filter("daily_users > 0")
        .selectExpr("*", "daily_users / monthly_users AS stickiness")
    )


def compute_weekly_retention(songplays: DataFrame) -> DataFrame:
    """Compute weekly retention by first-play cohort, including weeks with no retained users."""
    week = week_start("start_time").alias("week")
    user_weeks = (
        songplays.filter("user_id IS NOT NULL").select("user_id", week).distinct()
    )
    cohort_activity = user_weeks.selectExpr(
        "min(week) OVER (PARTITION BY user_id) AS cohort_week", "week"
    )
    cohort_counts = materialize(
        count_per_key(cohort_activity, ["cohort_week", "week"], "users")
    )
    week_spine = (
        cohort_counts.filter("week = cohort_week")
        .withColumn("last_week", cohort_counts.selectExpr("max(week)").scalar())
        .selectExpr(
            "cohort_week",
            "explode(sequence(0, int(datediff(last_week, cohort_week) div 7))) AS weeks_since",
            "users AS cohort_size",
        )
        .selectExpr("*", "cohort_week + 7 * weeks_since AS week")
    )
    return week_spine.join(cohort_counts, ["cohort_week", "week"], "left").selectExpr(
        "cohort_week",
        "weeks_since",
        "cohort_size",
        "coalesce(users, 0) AS retained",
        "retained / cohort_size AS retention",
    )


def compute_funnel(
    events: DataFrame, steps: Sequence[str] = UPGRADE_STEPS
) -> DataFrame:
    """Compute the user count, conversion rate and mean time to convert for each funnel step.

    `steps` is an ordered sequence of SQL predicates. A user reaches a step at their earliest matching
    event strictly after reaching the previous step. Each step needs only a join and a min aggregate
    over its own events, which avoids sorting user histories.
    """
    user_events = events.filter(IS_USER_EVENT)
    snapshots = Snapshots(events.sparkSession)
    converted_users, report_rows = None, []
    for step_number, condition in enumerate(steps, 1):
        step_events = user_events.filter(condition).select("user_id", "ts")
        if converted_users is None:
            step_events = step_events.selectExpr("*", "bigint(NULL) AS since")
        else:
            previous_step = converted_users.selectExpr("user_id", "ts AS since")
            step_events = skew_join(
                step_events, previous_step, "user_id", "inner", spread_by="ts"
            ).filter("ts > since")
        converted_users = snapshots.save(
            step_events.groupBy("user_id", "since").agg(expr("min(ts) AS ts")),
            user_count="count(*)",
            mean_wait_seconds="avg(ts - since) / 1000",
        )
        previous_count = report_rows[-1]["user_count"] if report_rows else 0
        conversion = (
            snapshots.measures["user_count"] / previous_count
            if previous_count
            else None
        )
        report_rows.append(
            {"step": step_number, "conversion": conversion, **snapshots.measures}
        )
    schema = "step int, user_count bigint, conversion double, mean_wait_seconds double"
    return create_literal_df(events.sparkSession, report_rows, schema)
