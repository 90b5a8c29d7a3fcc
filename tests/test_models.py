"""Evaluate models on held-out periods of the sample data and on synthetic data with known structure."""

import random
from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pytest

from playmart.functions.times import DAY_MS, HOUR_MS, MINUTE_MS, midnight_ms
from playmart.models import artists, flow, propensity, queries, segments
from playmart.models.accounts import score_accounts
from playmart.models.forecast import evaluate_forecast, forecast_week
from playmart.models.recommend import Recommender, report_hits
from playmart.sources.inputs import Inputs
from tests.helpers import row_multiset, make_df


@pytest.fixture(scope="module")
def sample(spark, data_root):
    return Inputs(spark, str(data_root / "sf0.1"))


def songplays(spark, sessions):
    """Build songplays where session n belongs to user n. Song IDs start with a genre and an artist character."""
    rows = [
        dict(
            session_id=n,
            user_id=n,
            start_time=i * 20 * MINUTE_MS,
            song_id=s,
            artist_id=s and s[:2],
        )
        for n, session in enumerate(sessions)
        for i, s in enumerate(session)
    ]
    return make_df(spark, rows, "stored_songplays")


@pytest.fixture(scope="module")
def three_genres(spark):
    """Build single-genre sessions with noise: a global hit, a few cross-genre plays and unmatched plays."""
    rng = random.Random(4)

    def sample_song(genre):
        song_id = (
            f"{rng.choice(genre * 30 + 'abc')}{rng.randrange(8)}{rng.randrange(4)}"
        )
        return rng.choice([song_id] * 6 + ["HIT", "HIT", None])

    return songplays(
        spark,
        [[sample_song("abc"[n % 3]) for _ in range(15)] for n in range(300)]
        + [["zzz"]],
    )


def test_song_pagerank_uses_transitions_between_distinct_songs(spark):
    plays_df = songplays(spark, [["a", "a", None, "b"], ["a", "b"], ["c"]])
    duplicate_plays_df = plays_df.filter("song_id = 'b'").replace("b", "shadow")
    rows = sorted(
        flow.compute_song_pagerank(plays_df.union(duplicate_plays_df)).collect()
    )
    assert [(row.song_id, row.in_weight) for row in rows] == [
        ("a", 0),
        ("b", 2),
        ("c", 0),
    ]
    assert [row.score for row in rows] == pytest.approx(
        [1 / 3.85, 1.85 / 3.85, 1 / 3.85], rel=1e-3
    )


def test_similar_songs_share_genre(three_genres):
    similar_by_song = defaultdict(list)
    for row in sorted(flow.find_similar_songs(three_genres).collect()):
        similar_by_song[row.song_id].append(row)
    del similar_by_song["HIT"]
    assert len(similar_by_song) == 96
    for rows in similar_by_song.values():
        assert [row.place for row in rows] == list(range(1, 11))
        assert all(
            0 < b.similarity <= a.similarity <= 1 for a, b in zip(rows, rows[1:])
        )
    same_genre = [
        row.similar_song_id[0] == song[0]
        for song, rows in similar_by_song.items()
        for row in rows
    ]
    assert np.mean(same_genre) > 0.88


def test_similar_songs_beat_popularity_baseline_on_held_out_transitions(sample):
    plays_df = sample["stored_songplays"]
    train_filter = f"start_time < {midnight_ms(date(2024, 10, 21))}"
    similar_pairs = row_multiset(
        flow.find_similar_songs(plays_df.filter(train_filter)),
        "song_id",
        "similar_song_id",
    )
    top_songs = [
        song
        for (song,), _ in row_multiset(
            plays_df.filter(train_filter).dropna(), "song_id"
        ).most_common(11)
    ]
    # Exclude the most popular song: it follows every song, so it carries no similarity signal.
    transitions = (
        flow.count_song_transitions(plays_df.filter(f"NOT {train_filter}"))
        .filter(f"dst <> '{top_songs[0]}'")
        .collect()
    )
    model_hits = sum(
        weight for src, dst, weight in transitions if (src, dst) in similar_pairs
    )
    assert model_hits > sum(
        weight for _, dst, weight in transitions if dst in top_songs
    )


def test_artist_communities_recover_genres(three_genres):
    rows = artists.detect_artist_communities(three_genres).collect()
    sizes = Counter(row.community_id for row in rows)
    assert all(row.community_size == sizes[row.community_id] for row in rows)
    pairs = {
        (row.artist_id[0], row.community_id) for row in rows if row.artist_id != "HI"
    }
    assert len(pairs) == len(sizes) == 4 and ("z", "zz") in pairs


def test_recommendations_match_user_genre(three_genres):
    rows = Recommender(three_genres).recommend().filter("user_id < 300").collect()
    assert np.mean([row.song_id[0] == "abc"[row.user_id % 3] for row in rows]) > 0.9


def test_recommends_all_unplayed_songs_when_few_remain(spark):
    songs = [f"s{i:02}" for i in range(13)]
    model = Recommender(songplays(spark, [songs, songs[:10], songs[:1], [None]]))
    rows = sorted(model.recommend().collect())
    assert {row.song_id for row in rows if row.user_id == 1} == set(songs[10:])
    assert [row[:2] for row in rows] == [(1, n) for n in (1, 2, 3)] + [
        (2, n + 1) for n in range(10)
    ]
    assert [row.song_id for row in sorted(model.baseline().collect())] == songs[
        10:
    ] + songs[1:11]


def test_recommendations_beat_popularity_baseline_on_held_out_plays(sample, warehouse):
    plays_df = sample["stored_songplays"]
    train_filter = f"start_time < {midnight_ms(date(2024, 10, 21))}"
    model = Recommender(plays_df.filter(train_filter))
    recommendations_df = warehouse.save("lists", model.recommend())
    hits = report_hits(
        plays_df.filter(f"NOT {train_filter}"),
        model=recommendations_df,
        baseline=model.baseline(),
    )
    assert hits["model"] > 1.1 * hits["baseline"] > 0
    assert recommendations_df.join(
        plays_df.filter(train_filter), ["user_id", "song_id"]
    ).isEmpty()
    listeners = row_multiset(
        plays_df.filter(train_filter).dropna(subset=["user_id", "song_id"]), "user_id"
    )
    assert row_multiset(recommendations_df, "user_id") == dict.fromkeys(listeners, 10)


@pytest.mark.parametrize(
    "question", [propensity.CHURN, propensity.UPGRADE], ids=lambda q: q.outcome
)
def test_propensity_model_meets_auc_threshold_without_data_leakage(sample, question):
    events_df = sample["staging_events"]
    cutoff = date(2024, 12, 30)
    predictions_df = propensity.predict(events_df, question, cutoff)
    rows = predictions_df.collect()
    pos_scores, neg_scores = (
        np.array([row[2] for row in rows if row[1] is label]) for label in (True, False)
    )
    auc = (np.sign(pos_scores[:, None] - neg_scores).mean() + 1) / 2
    assert auc > 0.7
    assert propensity.compute_held_out_auc(predictions_df, question) == pytest.approx(
        auc
    )

    history_only_df = propensity.predict(
        events_df.filter(f"ts < {midnight_ms(cutoff)}"), question, cutoff
    )
    assert {row[0]: row[2] for row in history_only_df.collect()} == {
        row[0]: row[2] for row in rows
    }


def test_segments_are_compact_and_users_map_to_nearest_centroid(spark, sample):
    rows = np.array(queries.segment_listeners(spark, sample.data_dir).collect())
    points = rows[:, 1:5]
    labels = rows[:, 5].astype(int)
    assert points.sum(axis=1) == pytest.approx(1) and set(labels) == {0, 1, 2, 3}
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(4)])
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == labels).mean() > 0.98
    assert ((points - centroids[labels]) ** 2).sum() < 0.4 * (
        (points - points.mean(axis=0)) ** 2
    ).sum()


def test_day_part_boundaries_fall_on_the_hour(spark):
    timestamps = [0, 6 * HOUR_MS - 1, 6 * HOUR_MS, -1]
    plays_df = make_df(
        spark, [dict(user_id=1, start_time=ms) for ms in timestamps], "stored_songplays"
    )
    listeners_df, centroids_df = segments.segment(
        segments.compute_day_part_shares(plays_df)
    )
    assert list(row_multiset(listeners_df)) == [(1, 0.5, 0.25, 0, 0.25, 0)]
    assert list(row_multiset(centroids_df)) == [(0, 0.5, 0.25, 0, 0.25)]


def test_forecast_beats_flat_baseline_without_data_leakage(sample):
    events_df = sample["staging_events"]
    cutoff = date(2025, 1, 20)
    forecast_df = forecast_week(events_df, cutoff)
    errors = evaluate_forecast(forecast_df)
    assert errors.model < 0.85 * errors.baseline
    history_only_df = forecast_week(
        events_df.filter(f"ts < {midnight_ms(cutoff)}"), cutoff
    )
    assert row_multiset(history_only_df, "hour_start", "forecast") == row_multiset(
        forecast_df, "hour_start", "forecast"
    )


def test_forecast_recovers_exact_weekly_seasonality_from_short_history(spark):
    cutoff = date(2025, 1, 20)
    plays_by_hour = {3: 2, 30: 5, 167: 1}
    timestamps = [
        midnight_ms(cutoff) + (168 * week + hour) * HOUR_MS
        for week in (-3, -2, -1, 0)
        for hour, play_count in plays_by_hour.items()
        for _ in range(play_count)
    ]
    events = [dict(page="NextSong", ts=ts) for ts in [*timestamps, None, 5]]
    rows = sorted(
        forecast_week(make_df(spark, events, "staging_events"), cutoff).collect()
    )
    expected = [plays_by_hour.get(hour, 0) for hour in range(168)]
    assert [row.actual for row in rows] == expected
    assert [row.forecast for row in rows] == pytest.approx(expected)


def test_flags_shared_and_automated_accounts_but_not_heavy_users(spark):
    def make_session(user_id, session_id, start_ms, play_count, title_count=1000):
        base_event = dict(page="NextSong", user_id=user_id, session_id=session_id)
        return [
            base_event
            | dict(
                ts=start_ms + n * 4 * MINUTE_MS, song=f"{session_id}-{n % title_count}"
            )
            for n in range(play_count)
        ]

    events = [
        event
        for user_id in range(60)
        for event in make_session(user_id, user_id, 0, 3 + user_id % 20)
    ]
    heavy_user, duplicate_events_user, shared_user, always_on_user, looping_user = (
        range(100, 105)
    )
    for day in range(20):
        events += make_session(heavy_user, day, day * DAY_MS, 90)
    events += make_session(duplicate_events_user, 1, 0, 10) * 50
    events += make_session(shared_user, 1, 0, 70) + make_session(shared_user, 2, 1, 70)
    events += make_session(always_on_user, 1, 0, 360) + make_session(
        looping_user, 1, 0, 100, title_count=2
    )
    scored_df = score_accounts(make_df(spark, events, "staging_events"))
    assert scored_df.count() == 65
    assert sorted(
        row_multiset(scored_df.filter("flagged"), "user_id", "pattern", "reason")
    ) == [
        (shared_user, "shared", "parallel_hours"),
        (always_on_user, "automated", "longest_day_hours"),
        (looping_user, "automated", "plays_per_title"),
    ]
