"""Tests for user erasure, exports, replays and SQL on an existing warehouse. All JSON data is synthetic."""

import json
from pathlib import Path

import duckdb
import pytest

from playmart.cli import main
from playmart.plans.reports import run_reports
from playmart.plans.staging import load_mapped, replay_rejected
from playmart.plans.star import build_star
from playmart.schema import ALL_TABLES, SONGPLAYS, STAGING_EVENTS, STAR_LAYER, TIME
from playmart.sources.mapping import event_paths
from playmart.upkeep.erasure import erase_users
from playmart.upkeep.export import export_star
from playmart.warehouse import Warehouse
from tests.helpers import (
    SimulatedCrash,
    simulate_new_process,
    row_multiset,
    crash_before_commit,
    make_df,
    work_done,
)

FEBRUARY_START_MS = 31 * 86_400_000
USER_FIELDS = dict(first_name="F", last_name="L", gender="X", level="free")
PLAY = USER_FIELDS | dict(page="NextSong", song="Alpha", location="", user_agent="")
EVENTS = [
    PLAY | dict(user_id=1, session_id=1, ts=10),
    PLAY | dict(user_id=1, session_id=1, ts=20),
    PLAY | dict(user_id=1, session_id=1, ts=30, location=None),
    PLAY | dict(user_id=None, session_id=1, ts=40),
    PLAY | dict(user_id=2, session_id=2, ts=20),
    PLAY | dict(user_id=2, session_id=2, ts=FEBRUARY_START_MS, location=None),
]
SONG = dict(
    song_id="s",
    title="Alpha",
    artist_id="a",
    artist_name="Ann",
    year=2001,
    duration=1.0,
)


@pytest.fixture
def loaded(spark, warehouse):
    """Return a populated warehouse in which an amendment supersedes one of user 1's plays."""
    events_df = make_df(spark, EVENTS, "staging_events")
    warehouse.create_tables()
    warehouse.table(STAGING_EVENTS).append(events_df)
    build_star(warehouse, events_df, make_df(spark, [SONG], "staging_songs"))
    correction = PLAY | dict(user_id=2, session_id=1, start_time=10)
    warehouse.table(SONGPLAYS).amend(make_df(spark, [correction], "stored_songplays"))
    return warehouse


def read_parquet_rows(pattern: str, columns: str) -> list[tuple]:
    return duckdb.sql(
        f"SELECT {columns} FROM read_parquet('{pattern}', union_by_name = true) ORDER BY ALL"
    ).fetchall()


def test_erasure_recovers_from_crash_and_removes_user_from_all_files(spark, loaded):
    with crash_before_commit("songplays"), pytest.raises(SimulatedCrash):
        erase_users(loaded, make_df(spark, [(1,), (None,)], "user_id bigint"))
    assert main(["erase", "1", "--warehouse", loaded.root]) == 0
    assert read_parquet_rows(f"{loaded.root}/**/*.parquet", "DISTINCT user_id") == [
        (2,),
        (None,),
    ]
    assert row_multiset(loaded.table(SONGPLAYS).read(), "start_time") == {
        (10,): 1,
        (20,): 1,
        (40,): 1,
    }
    assert row_multiset(loaded.table(SONGPLAYS).refused(), "user_id") == {(2,): 1}
    assert sorted(row_multiset(loaded.table(TIME).read(), "start_time")) == [
        (10,),
        (20,),
        (40,),
        (FEBRUARY_START_MS,),
    ]

    files_before = set(Path(loaded.root).rglob("*"))
    assert erase_users(loaded, make_df(spark, [(99,)], "user_id bigint")) == []
    assert set(Path(loaded.root).rglob("*")) == files_before
    with simulate_new_process():
        retained_dirs = erase_users(loaded, make_df(spark, [(2,)], "user_id bigint"))
    user_dirs = read_parquet_rows(
        f"{loaded.root}/**/*.parquet", "DISTINCT user_id, parse_dirpath(filename)"
    )
    assert {directory for user_id, directory in user_dirs if user_id == 2} <= set(
        retained_dirs
    )


def test_erasure_scans_staging_four_times_and_time_dimension_once(spark, tmp_path):
    session, row_count = spark.newSession(), 200_000
    # The user ID fits under the broadcast threshold, but the user's timestamps do not.
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "2k")
    warehouse = Warehouse(session, str(tmp_path))
    events_df = session.range(row_count).selectExpr(
        "id % 100 AS user_id", "id * 1000 AS ts"
    )
    warehouse.table(STAGING_EVENTS).create().append(events_df)
    build_star(warehouse, events_df, make_df(session, [], "staging_songs"), [TIME])
    with work_done(session) as metrics:
        erase_users(warehouse, make_df(session, [(1,)], "user_id bigint"))
    assert 5 * row_count <= metrics["rows_read"] < 5.5 * row_count
    assert warehouse.table(TIME).read().count() == row_count - row_count // 100


def test_erasure_preserves_shared_timestamps_and_null_user_rows(
    spark, warehouse, no_broadcasts
):
    event_rows = [
        (1, 10),
        (1, 10),
        (1, 20),
        (1, 30),
        (1, None),
        (1, -5),
        (None, 20),
        (None, None),
        (2, 30),
        (2, FEBRUARY_START_MS),
    ]
    events_df = make_df(spark, event_rows, "user_id bigint, ts bigint")
    staging = warehouse.table(STAGING_EVENTS).create()
    time_table = warehouse.table(TIME)
    staging.append(events_df)
    for _ in range(2):
        build_star(warehouse, events_df, make_df(spark, [], "staging_songs"), [TIME])
    unaffected_files = {
        path for path in time_table.read().inputFiles() if "stored_period=1" in path
    }
    erase_users(warehouse, make_df(spark, [(1,), (1,), (None,)], "user_id bigint"))
    assert row_multiset(staging.read(), "user_id", "ts") == {
        row: 1 for row in event_rows if row[0] != 1
    }
    assert row_multiset(time_table.read(), "start_time") == {
        (20,): 2,
        (30,): 2,
        (FEBRUARY_START_MS,): 2,
    }
    assert row_multiset(time_table.refused(), "start_time") == {(None,): 2}
    assert unaffected_files and unaffected_files < set(time_table.read().inputFiles())


def test_export_writes_current_rows_as_parquet_and_replaces_previous_export(
    loaded, tmp_path
):
    first_manifest = row_multiset(export_star(loaded, str(tmp_path / "out")))
    assert row_multiset(export_star(loaded, str(tmp_path / "out"))) == first_manifest
    assert (
        first_manifest[("time", 1970, 2, 1, FEBRUARY_START_MS, FEBRUARY_START_MS)] == 1
    )
    (export_dir,) = (tmp_path / "out").iterdir()
    assert (export_dir / "_manifest" / "_SUCCESS").exists()
    for spec in STAR_LAYER:
        exported = read_parquet_rows(
            f"{export_dir}/{spec.name}/**/*.parquet", ", ".join(spec.columns)
        )
        assert sorted(exported, key=str) == sorted(
            row_multiset(loaded.table(spec).read(), *spec.columns).elements(), key=str
        )


def test_sql_returns_current_rows_and_is_read_only(spark, loaded):
    assert all(
        loaded.sql(f"SELECT * FROM {spec.name}").columns == spec.columns
        for spec in ALL_TABLES
    )
    loaded.register_views()
    reports_df = spark.sql("""SELECT 'total_users', NULL, count(*) FROM users
           UNION ALL SELECT 'total_songs', NULL, count(*) FROM songs
           UNION ALL (SELECT 'popular_songs', song_id, count(*) FROM songplays WHERE song_id IS NOT NULL
                      GROUP BY 2 ORDER BY 3 DESC LIMIT 5)
           UNION ALL (SELECT 'top_active_users', string(user_id), count(*) FROM songplays
                      GROUP BY 2 ORDER BY 3 DESC LIMIT 5)""")
    assert row_multiset(reports_df) == row_multiset(run_reports(loaded).drop("place"))
    assert (
        main(
            ["sql", "INSERT INTO users SELECT * FROM users", "--warehouse", loaded.root]
        )
        == 1
    )
    loaded.reset_tables()
    assert loaded.sql("SELECT count(*) FROM songplays").first() == (0,)


def test_replay_loads_recovered_lines_exactly_once_after_crash(
    spark, warehouse, tmp_path
):
    json_lines = [
        '{"ts": 1, "location": "A"}',
        '{"ts": 2, "location": {"town": "B"}}',
        '{"ts": "x", "location": {}}',
    ]
    staging = warehouse.table(STAGING_EVENTS).create()
    paths = event_paths(spark)
    load_mapped(
        staging,
        make_df(
            spark, [("f", n, line) for n, line in enumerate(json_lines)], "event_lines"
        ),
        paths,
    )
    corrected_paths = [path.replace("['location']", ".location.town") for path in paths]
    with crash_before_commit("staging_events"), pytest.raises(SimulatedCrash):
        replay_rejected(warehouse, corrected_paths)
    (tmp_path / "paths.json").write_text(json.dumps({"jsonpaths": corrected_paths}))
    for _ in range(2):
        assert (
            main(
                [
                    "replay",
                    "--warehouse",
                    warehouse.root,
                    "--event-mapping",
                    str(tmp_path / "paths.json"),
                ]
            )
            == 0
        )
    assert row_multiset(staging.read(), "ts", "location", "replayed") == {
        (1, "A", None): 1,
        (2, "B", True): 1,
    }
    assert row_multiset(staging.refused(), "refusal.column_name", "refusal.line") == {
        ("ts", json_lines[2]): 1
    }
