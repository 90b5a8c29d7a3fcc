"""Check that streaming results are independent of arrival order, micro-batch boundaries and crashes."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from playmart.functions.times import HOUR_MS
from playmart.incremental.deliveries import BATCHED_SONGPLAYS, with_lineage
from playmart.incremental.sql import BATCH_PLAYS
from playmart.plans.sql import LOAD_REJECTS, is_valid_sql
from playmart.schema import STAGING_EVENTS
from playmart.sources.inputs import Inputs
from playmart.sources.lines import stream_lines
from playmart.sources.mapping import event_paths
from playmart.streaming import ingest, sql
from playmart.streaming.engagement import find_candidate_visits
from playmart.streaming.jobs import STREAM_NAMES, build_stream_job
from tests.helpers import (
    assert_same_rows,
    row_multiset,
    crash_before_commit,
    make_df,
    run_sql,
)

EXPECTED = {
    "songplays": sql.STREAM_UPSERT_SONGPLAYS,
    "current_users": sql.STREAM_CURRENT_USERS,
    "distinct_plays": sql.STREAM_DEDUPE_PLAYS,
    "hourly_activity": sql.STREAM_HOURLY_ACTIVITY,
    "trending_songs": sql.STREAM_TRENDING_SONGS,
    "user_visits": sql.STREAM_USER_VISITS,
    "rated_plays": sql.STREAM_RATED_PLAYS,
}


def uncommit_last_batch(job) -> None:
    """Delete the latest checkpoint commit to simulate a crash after the tables have committed."""
    commits_dir = Path(job.result.path, "stream-1", "commits")
    latest_commit = max(commits_dir.glob("[0-9]*"), key=lambda path: int(path.name))
    latest_commit.unlink()
    (commits_dir / f".{latest_commit.name}.crc").unlink(missing_ok=True)


def run_with_failures(create_job, write_batch):
    """Process three input batches, crashing before and after the second commit, then compact."""
    write_batch(0)
    create_job().catch_up()
    write_batch(1)
    job = create_job()
    with crash_before_commit(job.result.spec.name, error=OSError):
        with pytest.raises(StreamingQueryException):
            job.catch_up()
    create_job().catch_up()
    uncommit_last_batch(job)
    write_batch(2)
    create_job().start(compact_every=2).awaitTermination()
    return job.result


@pytest.mark.parametrize("name", STREAM_NAMES)
def test_out_of_order_stream_matches_batch_result(
    spark, warehouse, awkward_dir, tmp_path, name
):
    events = pq.read_table(f"{awkward_dir}/event_batches.parquet")
    shuffled_indices = random.Random(2).sample(range(len(events)), len(events))
    (tmp_path / "event_batches.parquet").mkdir()
    (tmp_path / "staging_songs.parquet").symlink_to(
        f"{awkward_dir}/staging_songs.parquet"
    )
    if name == "songplays":
        warehouse.table(BATCHED_SONGPLAYS).start_from(
            Inputs(spark, awkward_dir)["stored_songplays"]
        )

    def write_batch(batch_id):
        pq.write_table(
            events.take(shuffled_indices[batch_id::3]),
            tmp_path / f"event_batches.parquet/{batch_id}",
        )

    table = run_with_failures(
        lambda: build_stream_job(name, warehouse, Inputs(spark, str(tmp_path))),
        write_batch,
    )
    result_df = table.read()
    if name == "songplays":
        assert set(row_multiset(result_df, "songplay_id").values()) == {1}
        rejected_sql = f"FROM ({BATCH_PLAYS}) WHERE NOT {is_valid_sql('songplays')}"
        assert (
            table.refused().count() == run_sql(rejected_sql, awkward_dir).num_rows > 0
        )
        result_df = with_lineage(result_df)
    assert_same_rows(result_df.toArrow(), run_sql(EXPECTED[name], awkward_dir))


def test_late_event_from_1970_does_not_reopen_unrelated_visits(spark):
    start_ms = 480_000 * HOUR_MS
    visits_df = spark.range(1000).selectExpr(
        "1L AS user_id", f"{start_ms} + id * 3 * {HOUR_MS} AS started"
    )
    visits_df = visits_df.selectExpr("*", f"started + {HOUR_MS} AS ended")
    late_events = [
        (1, 1_700_000_000),
        (1, start_ms + HOUR_MS + 5),
        (1, start_ms + 2700 * HOUR_MS - 5),
    ]
    candidates_df = find_candidate_visits(
        visits_df,
        make_df(spark, late_events, "user_id bigint, started bigint"),
        HOUR_MS // 2,
    )
    assert sorted(row_multiset(candidates_df, "started")) == [
        (start_ms,),
        (start_ms + 2700 * HOUR_MS,),
    ]


def test_dropped_result_table_is_rebuilt_without_double_counting(
    spark, warehouse, awkward_dir
):
    for _ in range(2):
        job = build_stream_job("hourly_activity", warehouse, Inputs(spark, awkward_dir))
        assert_same_rows(
            job.catch_up().toArrow(), run_sql(sql.STREAM_HOURLY_ACTIVITY, awkward_dir)
        )
        job.result.drop()


def test_incoming_log_files_are_loaded_exactly_once(
    spark, warehouse, awkward_dir, tmp_path
):
    files_sql = "SELECT file_path, list(line ORDER BY line_no) AS lines FROM event_lines GROUP BY 1"
    logs = run_sql(files_sql, awkward_dir).to_pylist()

    def write_batch(batch_id):
        for log in logs[batch_id::3]:
            path = tmp_path / log["file_path"]
            path.parent.mkdir(parents=True, exist_ok=True)
            path.write_bytes("".join(f"{line}\n" for line in log["lines"]).encode())

    def create_job():
        lines_df = stream_lines(spark, str(tmp_path / "log_data"))
        return ingest.load_events(warehouse, lines_df, event_paths(spark))

    table = run_with_failures(create_job, write_batch)
    loaded = (
        table.read().select("file_path", "line_no", *STAGING_EVENTS.columns).toArrow()
    )
    assert_same_rows(loaded, run_sql(sql.STREAM_LOAD_EVENTS, awkward_dir))
    rejects = run_sql(
        f"SELECT * EXCLUDE source FROM ({LOAD_REJECTS}) WHERE source = 'events'",
        awkward_dir,
    )
    assert_same_rows(
        table.refused().select("refusal.*").select(rejects.column_names).toArrow(),
        rejects,
    )

    table.drop()
    assert create_job().catch_up().count() == loaded.num_rows
