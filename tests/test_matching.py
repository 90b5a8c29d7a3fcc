from itertools import permutations
from math import inf

import pytest

from playmart.quality.matching import match_plays
from playmart.quality.sql import MATCH_PLAYS_TO_SONGS
from playmart.sources.inputs import Inputs
from tests.helpers import assert_same_rows, row_multiset, make_df, run_sql


@pytest.mark.parametrize("crowd", [0, 6])
def test_hot_title_results_match_reference_sql(spark, awkward_dir, crowd):
    inputs = Inputs(spark, awkward_dir)
    matched_df = match_plays(inputs["staging_events"], inputs["staging_songs"], crowd)
    assert_same_rows(matched_df.toArrow(), run_sql(MATCH_PLAYS_TO_SONGS, awkward_dir))


def test_matching_strategies_agree_on_infinite_and_null_lengths(spark):
    lengths = [-inf, 1.0, 2.0, inf, None]
    title_durations = {
        str(durations): durations
        for size in (1, 2, 3)
        for durations in permutations(lengths, size)
    }
    songs = [
        dict(title=t, song_id=f"s{n}", duration=d)
        for t in title_durations
        for n, d in enumerate(title_durations[t])
    ]
    plays = [
        dict(page="NextSong", song=t, ts=n, length=d)
        for t in title_durations
        for n, d in enumerate(lengths)
    ]
    input_dfs = make_df(spark, plays, "staging_events"), make_df(
        spark, songs, "staging_songs"
    )
    assert row_multiset(match_plays(*input_dfs, crowd=0)) == row_multiset(
        match_plays(*input_dfs, crowd=100)
    )


def test_title_shared_by_all_songs_avoids_join_explosion(spark):
    """Comparing every track with every song would produce ten billion rows."""
    ids_df = spark.range(100_000)
    songs_df = ids_df.selectExpr(
        "'Intro' AS title",
        "'A' AS artist_name",
        "id / 100 AS duration",
        "id AS song_id",
        "0 AS artist_id",
    )
    events_df = ids_df.selectExpr(
        "'NextSong' AS page",
        "'intro' AS song",
        "if(id % 2 = 0, 'a', 'b') AS artist",
        "id / 100 + 0.001 AS length",
        *(f"id AS {name}" for name in ("ts", "session_id", "user_id")),
    )
    result_df = match_plays(events_df, songs_df).selectExpr(
        "song_id = ts", "ts % 2", "matched_by"
    )
    assert row_multiset(result_df) == {
        (True, 0, "title_artist"): 50_000,
        (True, 1, "title"): 50_000,
    }
