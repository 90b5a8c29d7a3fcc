"""End-to-end tests of the full load, using handcrafted raw files where each row exercises one rule."""

import json
import logging
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from playmart.cli import main
from playmart.config import Config
from playmart.plans.full_load import load_tables, run_load
from playmart.plans.star import songplay_rows
from playmart.schema import (
    ALL_TABLES,
    SONGPLAYS,
    STAGING_SONGS,
    STAR_LAYER,
    TIME,
    USERS,
)
from playmart.sources.inputs import INPUT_TABLES
from playmart.sources.mapping import event_paths
from playmart.warehouse import RefusedRows, Warehouse
from tests.helpers import (
    SimulatedCrash,
    make_arrow_table,
    row_multiset,
    crash_before_commit,
    make_df,
)

SONG_KEYS = [
    "song_id",
    "title",
    "artist_id",
    "artist_name",
    "artist_location",
    "duration",
    "year",
]
SONG_RECORDS = [
    ("so1", "Alpha", "ar1", "Ann", "Oslo", 200.5, 2001),
    ("so2", "Beta", "ar1", "Ann", None, 180.0, 0),
    ("so3", "Beta", "ar2", "Bo", "Lima", 240.0, 1999),
    ("so4", "Gamma", "ar2", "Bo", "Lima", 99.5, 2010),
    ("so4", "Gamma", "ar2", "Bo", "Lima", 99.5, 2010),
    (None, "Orphan", None, None, None, None, None),
]
EVENT_KEYS = ["at", "userId", "level", "sessionId", "page", "song"]
EVENT_RECORDS = [
    (1609631999999, 1, "free", 10, "NextSong", "Alpha"),
    (1609632000000, 1, "free", 10, "NextSong", "Beta"),
    (1609632001000, 1, "paid", 10, "Home", None),
    (1609632000000, 2, "free", 20, "NextSong", "Gamma"),
    (1609718400000, 2, "free", 21, "NextSong", "alpha"),
    (1609718400000, 2, "paid", 22, "NextSong", "Alpha"),
    (1609632002000, "", "free", 30, "NextSong", None),
    (1546214400000, "", "free", 31, "Home", None),
    (1609632002500, 3, "free", 40, "nextsong", "Alpha"),
]
COMMON_EVENT_FIELDS = dict(
    location="Town", userAgent="UA", firstName="F", lastName="L", gender="X"
)

ROW_COUNTS = dict(
    staging_events=9, staging_songs=6, users=4, songs=4, artists=3, time=7, songplays=8
)
EXPECTED_REPORT_ROWS = [
    ("popular_songs", 1, "so1", 2),
    ("popular_songs", 2, "so4", 2),
    ("popular_songs", 3, "so2", 1),
    ("popular_songs", 4, "so3", 1),
    ("top_active_users", 1, "2", 4),
    ("top_active_users", 2, "1", 3),
    ("top_active_users", 3, None, 1),
    ("total_songs", 1, None, 4),
    ("total_users", 1, None, 4),
]


def write_json_lines(path: Path, records) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(json.dumps(record) + "\n" for record in records))


@pytest.fixture
def config(spark, tmp_path, warehouse):
    events = [
        dict(zip(EVENT_KEYS, record)) | COMMON_EVENT_FIELDS for record in EVENT_RECORDS
    ]
    write_json_lines(tmp_path / "logs/2021/01/a.json", events[:4])
    write_json_lines(tmp_path / "logs/b.json", events[4:])
    for index, record in enumerate(SONG_RECORDS):
        write_json_lines(
            tmp_path / f"songs/A/{index % 2}/{index}.json",
            [dict(zip(SONG_KEYS, record))],
        )
    json_paths = [path.replace("['ts']", ".at") for path in event_paths(spark)]
    write_json_lines(tmp_path / "paths.json", [{"jsonpaths": json_paths}])
    return Config(
        warehouse.root,
        *(str(tmp_path / name) for name in ("logs", "songs", "paths.json")),
    )


def row_counts(warehouse):
    return dict(warehouse.inventory().select("table_name", "row_count").collect())


def test_full_load_builds_star_schema_and_reports(spark, config, warehouse, caplog):
    caplog.set_level(logging.INFO, "playmart")
    assert sorted(row_multiset(run_load(spark, config))) == EXPECTED_REPORT_ROWS
    assert row_counts(warehouse) == ROW_COUNTS
    assert (
        "loaded staging_events in" in caplog.text
        and "popular_songs #1 so1: 2" in caplog.text
    )
    levels = row_multiset(warehouse.table(USERS).read(), "user_id", "level")
    assert sorted(levels) == [(1, "paid"), (2, "free"), (2, "paid"), (3, "free")]
    assert sorted(row_multiset(warehouse.table(TIME).read()))[:3] == [
        (1546214400000, 0, 31, 1, 12, 2018, 1),
        (1609631999999, 23, 2, 53, 1, 2021, 6),
        (1609632000000, 0, 3, 53, 1, 2021, 0),
    ]

    fact_table = warehouse.table(SONGPLAYS)
    play = dict(page="NextSong", location="Town", user_agent="UA")
    old_ids = set(row_multiset(fact_table.read(), "songplay_id"))
    corrections = [
        play
        | dict(ts=1609632000000, user_id=1, level="paid", session_id=10, song="Alpha"),
        play
        | dict(ts=1609632003000, user_id=3, level="free", session_id=40, song="Gamma"),
    ]
    for batch in (corrections, corrections, []):
        events_df = make_df(spark, batch, "staging_events")
        fact_table.upsert(
            songplay_rows(events_df, warehouse.table(STAGING_SONGS).read())
        )
        ids = set(row_multiset(fact_table.read(), "songplay_id"))
        assert (len(ids & old_ids), len(ids - old_ids)) == (6, 3)


def test_second_load_appends_and_reset_clears_tables(config, warehouse):
    load_tables(warehouse, config)
    load_tables(warehouse, config)
    assert list(row_counts(warehouse).values()) == [18, 12, 12, 8, 6, 14, 28]
    assert len(row_multiset(warehouse.table(SONGPLAYS).read(), "songplay_id")) == 28
    warehouse.reset_tables()
    load_tables(warehouse, config)
    assert row_counts(warehouse) == ROW_COUNTS


def test_load_recovers_from_repeated_crashes(spark, config, warehouse):
    for table_name in ("staging_songs", "songplays", "songplays"):
        with crash_before_commit(table_name), pytest.raises(SimulatedCrash):
            run_load(spark, config)
        assert row_counts(warehouse)[table_name] == 0
    assert sorted(row_multiset(run_load(spark, config))) == EXPECTED_REPORT_ROWS
    assert row_counts(warehouse) == ROW_COUNTS


def test_dropped_star_layer_is_rebuilt_without_reloading_staging(config, warehouse):
    load_tables(warehouse, config)
    warehouse.drop_tables(STAR_LAYER)
    load_tables(warehouse, config)
    assert row_counts(warehouse) == ROW_COUNTS


def test_strict_mode_aborts_load_on_invalid_row(spark, config, warehouse):
    invalid_play = (
        dict(zip(EVENT_KEYS, EVENT_RECORDS[0]))
        | COMMON_EVENT_FIELDS
        | {"location": None}
    )
    write_json_lines(Path(config.events, "c.json"), [invalid_play])
    with pytest.raises(RefusedRows, match=r"songplays\.location"):
        run_load(spark, replace(config, strict=True, drop_after=True))
    assert row_counts(warehouse)["songplays"] == 0


def test_cli_loads_reports_and_resets(spark, config, warehouse, tmp_path, capsys):
    config_path = tmp_path / "playmart.toml"
    config_keys = ("warehouse", "events", "songs", "event_mapping")
    config_path.write_text(
        "".join(f'{key} = "{getattr(config, key)}"\n' for key in config_keys)
    )

    def run_cli(*args):
        return main([*args, "--config", str(config_path)])

    assert run_cli("report") == 1
    assert run_cli("load", "--until", "staging_songs") == 0
    assert row_counts(warehouse)["users"] == 0
    assert run_cli("load", "--strict") == 0
    assert "top_active_users" in capsys.readouterr().out
    assert run_cli("report", "--output", str(tmp_path / "sheet")) == 0
    assert (
        sorted(row_multiset(spark.read.parquet(str(tmp_path / "sheet"))))
        == EXPECTED_REPORT_ROWS
    )
    assert run_cli("query", "weekly_song_chart") == 0
    assert "2020-12-28" in capsys.readouterr().out
    assert run_cli("query", "stream_dedupe_plays") == 1
    assert row_counts(warehouse) == ROW_COUNTS

    assert run_cli("reset") == 0
    assert row_counts(warehouse) == {spec.name: 0 for spec in ALL_TABLES}
    assert run_cli("unused") == 0
    assert f"{warehouse.root}/songplays/data/" in capsys.readouterr().out
    assert run_cli("load", "--drop-after") == 0
    assert "so4" in capsys.readouterr().out
    assert Warehouse(spark, config.warehouse).tables() == []


def test_incremental_load_continues_from_full_load(config, warehouse, tmp_path):
    load_tables(warehouse, config)
    play = dict(
        batch_no=1,
        ts=5,
        page="NextSong",
        song="Alpha",
        session_id=50,
        location="",
        user_agent="",
    )
    new_user = dict(user_id=4, first_name="N", last_name="L", gender="X", level="free")
    for table, rows in dict(event_batches=[play | new_user], song_batches=[]).items():
        pq.write_table(
            make_arrow_table(rows, INPUT_TABLES[table]), tmp_path / f"{table}.parquet"
        )
    assert (
        main(["deliveries", "--warehouse", warehouse.root, "--data", str(tmp_path)])
        == 0
    )
    assert row_counts(warehouse) == ROW_COUNTS | dict(artists=2, time=8, songplays=9)
    assert sorted(row_multiset(warehouse.table(USERS).read(), "user_id")) == [
        (1,),
        (2,),
        (3,),
        (4,),
    ]


def test_reset_clears_state_for_all_jobs(config, warehouse, tmp_path):
    play = dict(
        batch_no=1,
        page="NextSong",
        session_id=50,
        level="free",
        location="",
        user_agent="",
    )
    song = dict(batch_no=1, title="alpha", song_id="so9", artist_id="ar1")

    def run_all_jobs(day: int) -> list:
        for table, rows in dict(
            event_batches=[play | {"ts": day * 86_400_000}], song_batches=[song]
        ).items():
            pq.write_table(
                make_arrow_table(rows, INPUT_TABLES[table]),
                tmp_path / f"{table}.parquet",
            )
        load_tables(warehouse, config)
        for command in ("deliveries", "rematch", "summarise"):
            assert (
                main([command, "--warehouse", warehouse.root, "--data", str(tmp_path)])
                == 0
            )
        assert (
            warehouse.table(SONGPLAYS)
            .read()
            .filter("song_id = 'so9' AND session_id = 21")
            .count()
            == 1
        )
        assert row_multiset(
            warehouse.open("finished_deliveries").read(), "songplay_rows"
        ) == {(9,): 1}
        assert row_counts(warehouse)["songplays"] == 9
        return warehouse.sql(
            "SELECT day(play_date), plays FROM daily_plays WHERE year(play_date) = 1970"
        ).collect()

    assert run_all_jobs(day=0) == [(1, 1)]
    warehouse.reset_tables()
    assert len(warehouse.tables()) == len(ALL_TABLES)
    assert run_all_jobs(day=1) == [(2, 1)]


def test_config_loads_example_and_rejects_unknown_key(tmp_path):
    example_path = Path(__file__).parent.parent / "conf" / "playmart.example.toml"
    assert "spark.checkpoint.dir" in Config.from_file(example_path).spark
    (tmp_path / "bad.toml").write_text("stict = true")
    with pytest.raises(ValueError, match="stict"):
        Config.from_file(tmp_path / "bad.toml")
