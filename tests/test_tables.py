import random
from collections import Counter
from pathlib import Path
from unittest.mock import Mock, patch
from urllib.parse import urlparse

import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException

from playmart.functions.times import HOUR_MS
from playmart.operators.rules import map_columns_by_position
from playmart.schema import Field, TableSpec
from playmart.session import run_in_parallel
from playmart.warehouse import (
    MissingTable,
    RefusedRows,
    Snapshots,
    Step,
    Warehouse,
    WriteConflict,
    materialize,
    scratch_scope,
)
from playmart.warehouse.commits import CommitLog
from playmart.warehouse.files import GuardedFileSystem
from playmart.warehouse.periods import PERIOD_MS
from playmart.warehouse.scratch import scratch_path
from tests.helpers import (
    SimulatedCrash,
    simulate_new_process,
    row_multiset,
    crash_before_commit,
    make_df,
)

NOTES_SPEC = TableSpec(
    "notes",
    (
        Field("id", "bigint"),
        Field("ts", "bigint", required=True),
        Field("text", "string", 4),
    ),
    replace_on=("ts",),
    identity="id",
    time_column="ts",
)


@pytest.fixture
def notes(warehouse):
    return warehouse.table(NOTES_SPEC).create()


@pytest.fixture
def rows(spark):
    return lambda *pairs: make_df(spark, pairs, "ts bigint, text string")


def read_sorted_rows(table):
    return sorted(row_multiset(table.read(), "ts", "text").elements())


def test_create_preserves_rows_and_drop_clears_all_state(warehouse, notes, rows):
    notes.append(rows((1, "a"), (None, "b")), step=Step("job", 1))
    assert read_sorted_rows(notes.create()) == [(1, "a")]
    notes.drop()
    notes.drop()
    assert warehouse.tables() == []
    with pytest.raises(MissingTable):
        notes.read()
    notes.create()
    assert notes.read().isEmpty() and notes.refused().isEmpty()
    assert not notes.has_taken(Step("job", 1))


def test_skewed_timestamp_is_split_across_write_tasks(spark, notes):
    skewed_ts = f"if(id % 3 = 0, 0, (1 + id % 500) * {HOUR_MS}) AS ts"
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    try:
        notes.append(
            spark.range(0, 60_000, numPartitions=12).selectExpr(
                skewed_ts, "left(md5(string(id)), 4) AS text"
            )
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    rows_per_file = row_multiset(
        notes.read().filter("ts = 0").selectExpr("input_file_name()")
    )
    assert rows_per_file.total() == 20_000 and max(rows_per_file.values()) <= 5000
    assert notes.read().select("id").distinct().count() == 60_000


def test_rejected_rows_are_quarantined_with_column_and_reason(spark, notes):
    input_rows = [("1", "éé"), ("2", "ééa"), (None, "too long"), ("x", "b")]
    notes.append(make_df(spark, input_rows, "ts string, text string"))
    assert read_sorted_rows(notes) == [(1, "éé")]
    assert sorted(
        row_multiset(notes.refused(), "text", "refusal.column_name", "refusal.reason")
    ) == [
        ("b", "ts", "bad_value"),
        ("too long", "ts", "null"),
        ("ééa", "text", "too_long"),
    ]


@pytest.mark.parametrize("write", ["append", "upsert", "amend", "overwrite"])
def test_strict_write_rolls_back_on_rejected_row(notes, rows, write):
    notes.append(rows((1, "old")))
    with pytest.raises(RefusedRows, match=r"notes\.text .* too_long"):
        getattr(notes, write)(rows((1, "new"), (2, "too long")), strict=True)
    assert read_sorted_rows(notes) == [(1, "old")]
    assert notes.unused_folders() == []


def test_task_failure_leaves_table_unchanged(spark, notes, rows):
    notes.append(rows((1, "old")))
    failing_df = spark.range(0, 8, 1, 4).selectExpr(
        "id AS ts", "string(1 div (7 - id)) AS text"
    )
    with pytest.raises(PySparkException):
        notes.overwrite(failing_df)
    assert read_sorted_rows(notes) == [(1, "old")]


def test_task_retries_do_not_duplicate_rows_or_ids(spark, warehouse):
    def fail_first_attempt(batches):
        for batch in batches:
            yield batch
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("executor lost")

    table = warehouse.table(
        TableSpec.of("numbers", "key bigint, id bigint", identity="key")
    ).create()
    table.append(
        spark.range(0, 60_000, 1, 3).mapInArrow(fail_first_attempt, "id bigint")
    )
    table.append(spark.range(60_000, 60_010))
    counts_df = table.read().selectExpr(
        "count(*)", "count(DISTINCT id)", "count(DISTINCT key)"
    )
    assert counts_df.first() == (60_010,) * 3


def test_uncommitted_write_is_invisible_and_step_can_be_retried(notes, rows):
    notes.append(rows((1, "old"), (2, "old")))
    with crash_before_commit("notes"), pytest.raises(SimulatedCrash):
        notes.upsert(rows((1, "new")), step=Step("job", 0))
    assert read_sorted_rows(notes) == [(1, "old"), (2, "old")]
    # One directory holds the incoming batch, the other the existing rows it did not replace.
    assert len(notes.unused_folders()) == 2
    notes.upsert(rows((1, "new")), step=Step("job", 0))
    notes.append(rows((3, "late")), step=Step("job", 0))
    assert read_sorted_rows(notes) == [(1, "new"), (2, "old")]


def test_slower_concurrent_writer_raises_write_conflict(spark, warehouse, notes, rows):
    concurrent_writer = Warehouse(spark, warehouse.root).table(NOTES_SPEC)
    original_add = CommitLog.add

    def add_after_concurrent_write(commit_log, commit):
        with patch.object(CommitLog, "add", original_add):
            concurrent_writer.append(rows((1, "fast")))
        return original_add(commit_log, commit)

    with patch.object(CommitLog, "add", add_after_concurrent_write), pytest.raises(
        WriteConflict
    ):
        notes.append(rows((1, "slow")))
    assert read_sorted_rows(notes) == [(1, "fast")]


def test_upsert_replaces_all_rows_for_key_without_reusing_ids(spark, warehouse, rows):
    existing_rows = [(-3, 1, "a"), (90, 1, "b"), (7, 2, "unchecked"), (8, 3, "d")]
    notes = warehouse.table(NOTES_SPEC).start_from(
        make_df(spark, existing_rows, NOTES_SPEC.ddl)
    )
    notes.upsert(rows((1, "x"), (1, "x"), (1, "y"), (3, "refused")))
    actual = sorted(row_multiset(notes.read()))
    assert actual[:2] == existing_rows[2:]
    assert sorted(row[1:] for row in actual[2:]) == [(1, "x"), (1, "x"), (1, "y")]
    assert actual[2][0] > 90


def test_write_sequence_matches_in_memory_model(spark, warehouse, notes, rows):
    rng, expected = random.Random(3), []
    timestamps = [-5 * PERIOD_MS, 0, 1, PERIOD_MS, PERIOD_MS + 1, 9 * PERIOD_MS, 2**62]
    for index, action in enumerate("admuacmdaomudmc"):
        new_rows = [
            (rng.choice(timestamps), str(index)) for _ in range(rng.randint(0, 4))
        ]
        delete_keys = rng.sample(timestamps, 2) if action == "d" else []
        if action == "a":
            notes.append(rows(*new_rows))
            expected += new_rows
        elif action == "o":
            notes.overwrite(notes.read().filter("ts > 0"))
            expected = [row for row in expected if row[0] > 0]
        elif action == "c":
            before = row_multiset(notes.read())
            Warehouse(spark, warehouse.root).open("notes").compact()
            assert row_multiset(notes.read()) == before
        else:
            if action == "u":
                notes.upsert(rows(*new_rows))
            else:
                notes.amend(
                    rows(*new_rows),
                    delete=(
                        rows(*((ts, None) for ts in delete_keys))
                        if delete_keys
                        else None
                    ),
                )
            affected_keys = {ts for ts, _ in new_rows}.union(delete_keys)
            expected = [
                row for row in expected if row[0] not in affected_keys
            ] + new_rows
        actual = notes.read().collect()
        assert Counter(row[1:] for row in actual) == Counter(expected)
        assert len({row.id for row in actual}) == len(actual)


@pytest.mark.parametrize("narrowed", [False, True])
def test_last_change_matches_snapshot_diff(notes, rows, no_broadcasts, narrowed):
    notes.append(
        rows(
            (1, "a"),
            (1, "a"),
            (2, "b"),
            (3, "c"),
            (PERIOD_MS, None),
            (5 * HOUR_MS, "far"),
        )
    )
    notes.amend(rows((2, "d")))
    keys_df = rows(*((ts, None) for ts in (1, 1, 2, 3, 4, PERIOD_MS, None))).select(
        "ts"
    )
    table = notes.narrowed_to(keys_df, "id", "text") if narrowed else notes

    def write_and_verify(write, *args, **kwargs):
        before = row_multiset(notes.read())
        write(*args, **kwargs)
        after = row_multiset(table.read())
        changes_df = table.last_change()
        assert (
            row_multiset(changes_df.filter("sign = 1").drop("sign")) == after - before
        )
        assert (
            row_multiset(changes_df.filter("sign = -1").drop("sign")) == before - after
        )
        assert row_multiset(table.read_around(keys_df, "ts")) == {
            row: n for row, n in after.items() if row[2] != "far"
        }

    write_and_verify(
        table.amend, rows((1, "e"), (1, "e"), (2, "f"), (3, "too long"), (None, "g"))
    )
    write_and_verify(table.append, rows((1, "h"), (4, "i")))
    write_and_verify(
        table.amend, rows((1, "j"), (4, "k")), delete=rows((PERIOD_MS, None))
    )
    table.compact()
    write_and_verify(table.amend, rows((1, "l"), (3, "m"), (PERIOD_MS, "n")))
    assert (5 * HOUR_MS, "far") in read_sorted_rows(notes)


@pytest.mark.parametrize(("write", "n_files"), [("upsert", 3), ("amend", 2)])
def test_upsert_and_compaction_do_not_rewrite_other_partitions(
    notes, rows, write, n_files
):
    notes.append(rows((0, "a"), (PERIOD_MS, "b"), (PERIOD_MS + 1, "c")))
    first_partition_df = notes.read_around(rows((5, None)), "ts", margin_ms=5)
    getattr(notes, write)(rows((PERIOD_MS, "x")))
    notes.compact()
    assert row_multiset(first_partition_df, "text") == {("a",): 1}
    assert set(first_partition_df.inputFiles()) < set(notes.read().inputFiles())
    assert len(notes.read().inputFiles()) == n_files


def test_upsert_commits_plain_parquet_atomically_with_snapshot_isolation(
    spark, notes, rows
):
    notes.append(rows((1, "old"), (2, "old")))
    snapshot_df = notes.read()
    dirs_before = set(notes.stored_folders())
    with patch.object(
        CommitLog, "add", autospec=True, side_effect=CommitLog.add
    ) as commit_spy:
        notes.upsert(rows((1, "new"), (3, "new")))
    assert commit_spy.call_count == 1
    written_df = spark.read.option("mergeSchema", True).parquet(
        *set(notes.stored_folders()) - dirs_before
    )
    assert row_multiset(written_df.drop("refusal")) == row_multiset(notes.read())
    assert notes.purge(retain_seconds=3600) == []
    assert row_multiset(snapshot_df, "text") == {("old",): 2}
    notes.purge()
    assert not dirs_before & set(notes.stored_folders())
    assert read_sorted_rows(notes) == [(1, "new"), (2, "old"), (3, "new")]


def test_steps_are_applied_exactly_once_in_any_order(notes, rows):
    for step_number in (1, 3, 4, 1, 2, 3):
        notes.append(rows((step_number, "a")), step=Step("job", step_number))
    assert read_sorted_rows(notes) == [
        (step_number, "a") for step_number in (1, 2, 3, 4)
    ]
    assert notes.last_step("job") == 4 and not notes.has_taken(Step("job", 0))


def test_sparse_timestamps_read_only_matching_hours(spark, notes, rows):
    start_hour = 480_000
    notes.append(
        spark.range(start_hour, start_hour + 2000).selectExpr(
            f"id * {HOUR_MS} + 5 AS ts"
        )
    )
    hours = range(start_hour, start_hour + 2000, 20)
    batch_df = rows(
        (1_700_000, "1970"),
        (2**63 - 1, "far"),
        (None, None),
        *((h * HOUR_MS, None) for h in hours),
    )
    assert sorted(row_multiset(notes.read_around(batch_df, "ts"), "ts")) == [
        (hour * HOUR_MS + 5,) for hour in hours
    ]
    assert notes.read_around(batch_df, "ts", margin_ms=1).count() == 2 * len(hours) - 1


def test_compaction_merges_rejected_row_directories(notes, rows):
    for _ in range(3):
        notes.append(rows((None, "bad")))
    with patch("playmart.warehouse.table._MANY_FOLDERS", 2):
        notes.compact()
    assert row_multiset(notes.refused(), "text", "refusal.reason") == {
        ("bad", "null"): 3
    }
    assert len(notes.refused().inputFiles()) == 1


def test_added_columns_are_preserved_by_compaction_with_older_schema(
    spark, warehouse, notes, rows
):
    notes.append(rows((1, "a"), (2, "b")))
    evolved_table = warehouse.table(NOTES_SPEC.plus(Field("mark", "int")))
    evolved_table.amend(
        make_df(spark, [(2, "c", 5)], "ts bigint, text string, mark int")
    )
    notes.compact()
    assert sorted(row_multiset(notes.read(), "text", "mark")) == [("a", None), ("c", 5)]


def test_values_can_be_inserted_by_position(spark, notes):
    notes.append(
        map_columns_by_position(
            make_df(spark, [(1, 22)], "text int, ts int"), NOTES_SPEC
        )
    )
    notes.append(
        map_columns_by_position(
            make_df(spark, [("3",)], "anything string"), NOTES_SPEC, ["ts"]
        )
    )
    assert read_sorted_rows(notes) == [(1, "22"), (3, None)]
    for columns in (["ts", "text"], ["nowhere"]):
        with pytest.raises(ValueError, match="notes"):
            map_columns_by_position(spark.range(1), NOTES_SPEC, columns)


def test_only_directories_created_by_current_process_are_deleted(
    spark, warehouse, notes, rows, tmp_path
):
    notes.append(rows((1, "a")))
    with simulate_new_process():
        notes.append(rows((2, "b"), (None, "c")))
        notes.drop()
        (retained_dir,) = Warehouse(spark, warehouse.root).purge()
        assert notes.stored_folders() == [retained_dir]
        assert not GuardedFileSystem(spark, str(tmp_path)).discard(retained_dir)
    assert row_multiset(spark.read.parquet(retained_dir), "text") == {("a",): 1}


def test_scratch_data_is_written_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in path for path in materialize(spark.range(3)).inputFiles()
    )
    snapshots = Snapshots(spark)
    first_df = snapshots.save(spark.range(3))
    second_df = snapshots.save(first_df.selectExpr("id * 2 AS id"), total="sum(id)")
    assert snapshots.measures == {"total": 6} and second_df.count() == 3


def test_scratch_scope_deletes_only_its_own_files(spark):
    def write_scratch_file(_=None):
        return Path(urlparse(materialize(spark.range(3)).inputFiles()[0]).path)

    unscoped_path = write_scratch_file()
    with scratch_scope(spark):
        scoped_paths = [
            write_scratch_file(),
            *run_in_parallel(spark, write_scratch_file, range(2)),
        ]
        assert all(path.exists() for path in scoped_paths)
    assert unscoped_path.exists() and not any(path.exists() for path in scoped_paths)


def test_scratch_path_does_not_set_checkpoint_dir_in_local_mode():
    local_session = Mock(
        **{"conf.get.return_value": None, "sparkContext.master": "local[2]"}
    )
    local_session.sparkContext.getCheckpointDir.return_value = None
    assert scratch_path(local_session).startswith("file:")
    local_session.sparkContext.setCheckpointDir.assert_not_called()


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    cluster_session = Mock(
        **{"conf.get.return_value": None, "sparkContext.master": "yarn"}
    )
    cluster_session.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch_path(cluster_session)
