"""Check that estimates stay within their error bounds on inputs that exceed sketch capacity."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    collect_set,
    count_distinct,
    expr,
    lit,
    sort_array,
)

from playmart.analytics import sketches
from playmart.functions.times import month_start, utc_date, week_start
from playmart.operators.relational import union_all
from tests.helpers import row_multiset


@pytest.fixture(scope="module")
def plays(spark):
    """Generate 300,000 plays with long-tailed song popularity, anonymous users and some nulls."""

    def uniform_sql(seed):
        return f"(pmod(xxhash64(id, {seed}), 1000000) / 1000000)"

    return spark.range(0, 300_000, 1, 6).selectExpr(
        f"if(id % 11 = 0, NULL, bigint({uniform_sql(1)} * 90000)) AS user_id",
        f"if(id % 13 = 0, NULL, 's' || int(pow(90000, {uniform_sql(2)}))) AS song_id",
        "song_id AS song",
        f"if(id % 17 = 0, NULL, 'a' || int(pow(60, {uniform_sql(3)}))) AS artist_id",
        "if(id % 19 = 0, NULL, id div 4) AS session_id",
        f"if(id % 23 = 0, NULL, 1735000000000 + id * 4000 + bigint(pow(1e7, {uniform_sql(4)}))) AS ts",
        "if(id % 29 = 0, 'Home', 'NextSong') AS page",
    )


def test_song_listener_estimates_are_within_tolerance_and_ignore_duplicates(plays):
    exact_df = (
        plays.groupBy("song_id").agg(F.count("*"), count_distinct("user_id")).dropna()
    )
    estimates_df = sketches.estimate_song_listeners(plays)
    rows = estimates_df.join(exact_df, "song_id", "full").collect()
    assert max(row[4] for row in rows) > 10_000 and min(row[4] for row in rows) == 0
    for _, count, listeners, exact_count, exact_listeners in rows:
        assert count == exact_count and listeners == pytest.approx(
            exact_listeners, rel=0.05
        )
    duplicated_df = sketches.estimate_song_listeners(plays.union(plays).repartition(5))
    assert row_multiset(duplicated_df, "song_id", "listeners") == row_multiset(
        estimates_df, "song_id", "listeners"
    )


def test_active_users_roll_up_from_stored_daily_sketches(plays, warehouse):
    daily_df = warehouse.save("daily", sketches.daily_user_sketches(plays))
    assert daily_df.selectExpr("max(length(users))").first()[0] < 20_000
    period_starts = dict(
        day=utc_date("ts"),
        week=week_start("ts"),
        month=month_start("ts"),
        all=lit(None),
    )
    exact_df = union_all(
        plays.dropna(subset=["user_id", "ts"])
        .groupBy(lit(grain).alias("grain"), start.alias("start"))
        .agg(F.count("*"), count_distinct("user_id"))
        for grain, start in period_starts.items()
    )
    estimates = {row[:3]: row[3] for row in sketches.active_users(daily_df).collect()}
    assert estimates == pytest.approx(
        {row[:3]: row[3] for row in exact_df.collect()}, rel=0.05
    )


def test_session_length_percentiles_are_within_rank_error(plays):
    sessions = plays.dropna(subset=["session_id", "ts"]).groupBy("session_id")
    lengths_df = sessions.agg(
        expr("min(ts) AS ts"), expr("max(ts) - min(ts) AS length")
    )
    lengths_by_week = dict(
        lengths_df.groupBy(week_start("ts"))
        .agg(sort_array(collect_list("length")))
        .collect()
    )
    rows = sketches.estimate_session_length_percentiles(plays).collect()
    assert len(rows) == 5 * len(lengths_by_week)
    for week, percentile, count, length in rows:
        min_rank = bisect_left(lengths_by_week[week], length) + 1
        max_rank = bisect_right(lengths_by_week[week], length)
        tolerance = 0.005 * count + 1
        assert count == len(lengths_by_week[week]) and min_rank <= max_rank
        assert min_rank - tolerance <= percentile / 100 * count <= max_rank + tolerance


@pytest.mark.parametrize("order", ["ts", "song"])
def test_finds_frequent_titles_regardless_of_input_order(plays, order):
    song_plays_df = plays.filter("page = 'NextSong' AND song IS NOT NULL")
    exact_counts = dict(song_plays_df.groupBy("song").count().collect())
    total = sum(exact_counts.values())
    rows = sketches.find_frequent_titles(plays.orderBy(order)).collect()
    assert len(exact_counts) > 30_000
    assert {row.song for row in rows} >= {
        song for song, n in exact_counts.items() if n >= 0.002 * total
    }
    for song, estimate, total_plays in rows:
        assert total_plays == total and exact_counts[song] >= 0.001 * total
        assert abs(estimate - exact_counts[song]) <= 0.001 * total


def test_audience_overlap_estimates_are_within_tolerance(plays):
    plays_by_artist = plays.dropna(subset=["artist_id", "user_id"]).groupBy("artist_id")
    artists = plays_by_artist.agg(F.count("*"), collect_set("user_id")).collect()
    top_audiences = {
        a: set(users)
        for a, _, users in sorted(artists, key=lambda r: (-r[1], r[0]))[:50]
    }
    rows = sketches.estimate_audience_overlap(plays).collect()
    assert sorted(row[:2] for row in rows) == sorted(
        (a, b) for a in top_audiences for b in top_audiences if a < b
    )
    for a, b, estimated_union, estimated_overlap in rows:
        overlap = len(top_audiences[a] & top_audiences[b])
        union = len(top_audiences[a]) + len(top_audiences[b]) - overlap
        assert (
            abs(estimated_union - union) <= 0.07 * union
            and abs(estimated_overlap - overlap) <= 0.07 * union
        )
        assert 0 <= estimated_overlap <= estimated_union
