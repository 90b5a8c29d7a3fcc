"""Test crash recovery, batch replay and idempotency of the incremental jobs."""

from unittest.mock import patch

import pytest

from playmart.cli import main
from playmart.incremental import deliveries, dimensions, sql
from playmart.incremental.daily_plays import DAILY_PLAYS, refresh_summary
from playmart.incremental.rematch import rematch
from playmart.plans.star import songplay_rows
from playmart.schema import ARTISTS, SONGPLAYS, TITLED_SONGPLAYS
from playmart.sources.inputs import Inputs
from playmart.warehouse import Table
from tests.helpers import (
    SimulatedCrash,
    assert_same_rows,
    row_multiset,
    crash_before_commit,
    make_df,
    run_sql,
    write_data_dir,
)

DAY_MS = 86_400_000
PLAY = dict(
    page="NextSong", ts=1, session_id=1, level="free", location="", user_agent=""
)


@pytest.fixture
def inputs(spark, awkward_dir):
    return Inputs(spark, awkward_dir)


def test_incremental_load_recovers_from_mid_batch_crash(warehouse, inputs):
    with crash_before_commit("songplays", after=2), pytest.raises(SimulatedCrash):
        deliveries.catch_up(warehouse, inputs)
    completed_table = warehouse.table(deliveries.FINISHED_DELIVERIES)
    assert sorted(row_multiset(completed_table.read(), "batch_no")) == [(-1,), (0,)]
    for command in ("deliveries", "compact", "deliveries"):
        assert (
            main([command, "--warehouse", warehouse.root, "--data", inputs.data_dir])
            == 0
        )

    reference_sql = {
        deliveries.FINISHED_DELIVERIES: sql.RUN_INCREMENTAL_LOAD,
        dimensions.CURRENT_USERS: sql.UPSERT_USERS,
        dimensions.BATCHED_SONGS: sql.UPSERT_SONGS,
        ARTISTS: sql.UPSERT_ARTISTS,
    }
    for spec, statement in reference_sql.items():
        assert_same_rows(
            warehouse.table(spec).read().toArrow(), run_sql(statement, inputs.data_dir)
        )
    assert set(
        row_multiset(warehouse.table(SONGPLAYS).read(), "songplay_id").values()
    ) == {1}


def test_atomic_upsert_recovers_from_invalid_batch_and_crash(warehouse, inputs):
    fact_table = warehouse.table(deliveries.BATCHED_SONGPLAYS).start_from(
        inputs["stored_songplays"]
    )
    sources = inputs["staging_songs"], inputs["event_batches"]
    with crash_before_commit("songplays", after=1), pytest.raises(SimulatedCrash):
        deliveries.upsert_batches_atomically(warehouse, *sources)
    assert (
        main(["upsert-plays", "--warehouse", warehouse.root, "--data", inputs.data_dir])
        == 0
    )

    actual = deliveries.with_lineage(fact_table.read()).toArrow()
    assert_same_rows(actual, run_sql(sql.UPSERT_BATCHES, inputs.data_dir))
    assert set(row_multiset(fact_table.read(), "songplay_id").values()) == {1}
    (failure,) = warehouse.table(deliveries.FAILED_DELIVERIES).read().collect()
    assert failure[:2] == (0, "songplays") and failure.column_name in SONGPLAYS.columns


def make_incremental_loader(warehouse, inputs):
    """Initialise the star schema and return a function that applies batches matching event and song filters."""
    catalogue_df = inputs["staging_songs"]
    deliveries.initialise_star_schema(
        warehouse, inputs["stored_songplays"], inputs["staging_events"], catalogue_df
    )
    return lambda events, songs: deliveries.apply_batches(
        warehouse,
        catalogue_df,
        inputs["event_batches"].filter(events),
        inputs["song_batches"].filter(songs),
    )


def test_songs_arriving_before_events_are_not_double_counted(warehouse, inputs):
    load_batches = make_incremental_loader(warehouse, inputs)
    load_batches(events="batch_no < 2", songs="batch_no <= 2")
    with patch.object(
        deliveries, "_all_rows", side_effect=AssertionError("a full recount")
    ):
        load_batches(events="true", songs="true")
    completed_df = warehouse.table(deliveries.FINISHED_DELIVERIES).read()
    assert_same_rows(
        completed_df.toArrow(), run_sql(sql.RUN_INCREMENTAL_LOAD, inputs.data_dir)
    )


def test_existing_rows_are_looked_up_once_for_all_pending_batches(
    spark, warehouse, tmp_path
):
    song = dict(
        song_id="s",
        title="Alpha",
        artist_id="a",
        artist_name="Ann",
        year=2001,
        duration=1.0,
    )
    existing_plays = [
        PLAY | dict(songplay_id=n, start_time=ts)
        for n, ts in enumerate([1, 1, 2, 3, 4])
    ]
    edge_cases = [
        dict(song="Alpha"),
        dict(song="Alpha"),
        dict(ts=None),
        dict(ts=4, session_id=None),
        dict(ts=4, level=None),
    ]
    data_dir = write_data_dir(
        tmp_path / "data",
        stored_songplays=existing_plays,
        staging_songs=[song, song | dict(year=2002)],
        event_batches=[
            PLAY | overrides | dict(batch_no=n)
            for n in (2, 3, 5)
            for overrides in [dict(ts=n), *edge_cases]
        ],
        song_batches=[
            song | dict(batch_no=n, song_id=song_id)
            for n in (2, 3, 5)
            for song_id in ("s", None)
        ],
    )
    load_batches = make_incremental_loader(warehouse, Inputs(spark, data_dir))
    folders = [
        folder
        for name in ("songs", "time", "songplays")
        for folder in warehouse.open(name).stored_folders()
    ]
    with patch.object(
        Table, "_scan", autospec=True, side_effect=Table._scan
    ) as scan_spy:
        load_batches(events="true", songs="true")
    scanned_paths = [
        f"{call.args[0].path}/{folder}"
        for call in scan_spy.call_args_list
        for folder in call.args[1]
    ]
    # Expect two scans per folder: one for the initial row count and one for the lookup.
    assert [scanned_paths.count(folder) for folder in folders] == [2, 2, 2]
    completed_df = warehouse.table(deliveries.FINISHED_DELIVERIES).read()
    assert_same_rows(
        completed_df.toArrow(), run_sql(sql.RUN_INCREMENTAL_LOAD, data_dir)
    )


def test_out_of_order_batch_raises(warehouse, inputs):
    load_batches = make_incremental_loader(warehouse, inputs)
    load_batches(events="batch_no = 2", songs="false")
    inventory_before = row_multiset(warehouse.inventory())
    for late_filters in (
        dict(events="true", songs="false"),
        dict(events="batch_no = 2", songs="batch_no = 2"),
    ):
        with pytest.raises(deliveries.OutOfOrderBatchError, match="above 2"):
            load_batches(**late_filters)
    assert row_multiset(warehouse.inventory()) == inventory_before


def test_atomic_upsert_accepts_late_batches_and_tracks_progress_independently(
    warehouse, inputs
):
    fact_table = warehouse.table(deliveries.BATCHED_SONGPLAYS).start_from(
        inputs["stored_songplays"]
    )
    for batch_filter in ("batch_no > 2", "true"):
        batches_df = inputs["event_batches"].filter(batch_filter)
        deliveries.upsert_batches_atomically(
            warehouse, inputs["staging_songs"], batches_df
        )
    actual = deliveries.with_lineage(fact_table.read()).toArrow()
    assert_same_rows(actual, run_sql(sql.UPSERT_BATCHES, inputs.data_dir))
    assert fact_table.read().filter("batch_no = 0").isEmpty()
    make_incremental_loader(warehouse, inputs)(events="batch_no = 0", songs="false")
    assert not fact_table.read().filter("batch_no = 0").isEmpty()


@pytest.mark.parametrize(
    ("spec", "merge", "source"),
    [
        (dimensions.CURRENT_USERS, dimensions.merge_users, "event_batches"),
        (dimensions.BATCHED_TIME, dimensions.extend_time, "event_batches"),
        (dimensions.BATCHED_SONGS, dimensions.merge_songs, "song_batches"),
        (ARTISTS, dimensions.merge_artists, "song_batches"),
    ],
)
def test_dimension_merge_is_idempotent(warehouse, inputs, spec, merge, source):
    table = warehouse.table(spec).create()
    batch_df = inputs[source].filter("batch_no = 2")
    merge(table, batch_df)
    first_result = table.read().toArrow()
    merge(table, batch_df)
    assert_same_rows(table.read().toArrow(), first_result)


def test_rematch_updates_only_unmatched_rows_and_is_idempotent(spark, warehouse):
    titles = ["late", "late", "known", "known without ids", "never"]
    events_df = make_df(
        spark, [PLAY | {"song": title} for title in titles], "staging_events"
    )
    known_songs = [dict(title="known", song_id="s0"), dict(title="known without ids")]
    catalogue_df = make_df(spark, known_songs, "staging_songs")
    entries = [
        (1, "late", "s1"),
        (2, "late", "s1"),
        (2, "late", "s2"),
        (1, titles[3], "s3"),
    ]
    batch_rows = [
        dict(batch_no=n, title=title, song_id=song_id, artist_id="a")
        for n, title, song_id in entries
    ]
    song_batches_df = make_df(spark, batch_rows, "song_batches")
    fact_table = warehouse.table(TITLED_SONGPLAYS).create()
    fact_table.append(songplay_rows(events_df, catalogue_df))
    unaffected_rows = row_multiset(fact_table.read().filter("NOT song <=> 'late'"))

    rematch(warehouse, catalogue_df, song_batches_df)
    assert (
        row_multiset(
            fact_table.read().filter("NOT song <=> 'late'"), *fact_table.spec.columns
        )
        == unaffected_rows
    )
    rematched_rows = row_multiset(
        fact_table.read().filter("song = 'late'"), "song_id", "matched_in"
    )
    assert rematched_rows == {("s1", 1): 2, ("s2", 2): 2}
    first_result = row_multiset(fact_table.read())
    rematch(warehouse, catalogue_df, song_batches_df)
    assert row_multiset(fact_table.read()) == first_result and len(first_result) == 7


def test_refresh_summary_recomputes_changed_days_and_drops_empty_groups(
    spark, warehouse
):
    def make_plays_df(*days_and_levels):
        rows = [
            PLAY | dict(start_time=day * DAY_MS, level=level)
            for day, level in days_and_levels
        ]
        return make_df(spark, rows, "stored_songplays")

    fact_table = warehouse.table(SONGPLAYS).create()
    summary_table = warehouse.table(DAILY_PLAYS)
    fact_table.append(make_plays_df((0, "free"), (1, "free")))
    refresh_summary(warehouse)
    initial_files = set(summary_table.read().inputFiles())
    fact_table.upsert(make_plays_df((1, "paid")))
    fact_table.upsert(make_plays_df((30, "free"), (30, "free")))
    refresh_summary(warehouse)
    refresh_summary(warehouse)
    actual = row_multiset(
        summary_table.read().selectExpr("day(play_date)", "level", "plays", "refreshed")
    )
    assert actual == {
        (1, "free", 1, False): 1,
        (2, "paid", 1, True): 1,
        (31, "free", 2, True): 1,
    }
    assert initial_files < set(summary_table.read().inputFiles())

    fact_table.drop()
    fact_table.create().append(make_plays_df((4, "paid")))
    refresh_summary(warehouse)
    assert row_multiset(
        summary_table.read().selectExpr("day(play_date)", "level", "plays")
    ) == {(5, "paid", 1): 1}
