"""Test that queries without reference SQL handle edge-case and empty tables."""

from collections import Counter

import pytest

from playmart.registry import QUERIES
from playmart.session import run_in_parallel
from tests.helpers import row_multiset, edit_distance, run_sql
from tests.test_against_sql import get_reference_sql


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if not get_reference_sql(name)]
)
def test_edge_case_and_empty_inputs_produce_same_column_types(
    spark, awkward_dir, empty_dir, name
):
    data_dirs = [awkward_dir, empty_dir]
    edge_case_result, empty_result = run_in_parallel(
        spark, lambda data_dir: QUERIES[name](spark, data_dir).toArrow(), data_dirs
    )
    assert edge_case_result.schema.types == empty_result.schema.types
    assert edge_case_result.num_rows > 0
    assert all(
        value == value for row in edge_case_result.to_pylist() for value in row.values()
    )
    assert empty_result.num_rows == (168 if name == "forecast_hourly_plays" else 0)


def test_suggested_titles_match_brute_force(spark, data_root, awkward_dir):
    for data_dir in (str(data_root / "sf0.001"), awkward_dir):
        played_songs = run_sql(
            "SELECT song FROM staging_events WHERE page = 'NextSong'", data_dir
        )
        titles = set(
            run_sql("FROM staging_songs", data_dir)["title"].drop_null().to_pylist()
        )
        expected = Counter()
        for song, play_count in Counter(
            played_songs["song"].drop_null().to_pylist()
        ).items():
            distance, title = min(
                (edit_distance(song.lower(), t.lower()), t) for t in titles
            )
            if song not in titles and distance <= 2:
                expected[song, title, distance, play_count] += 1
        assert (
            expected
            and row_multiset(QUERIES["suggest_near_titles"](spark, data_dir))
            == expected
        )
