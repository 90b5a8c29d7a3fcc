"""Apply numbered batches of events and songs to a warehouse exactly once.

Each table records the set of batches applied to it, per job and per source, so a late-arriving
batch is never mistaken for one that was already applied.
"""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame

from playmart.incremental import dimensions
from playmart.incremental.dimensions import CURRENT_USERS, BATCHED_SONGS, BATCHED_TIME
from playmart.operators.joins import delete_matching
from playmart.operators.relational import top_k, union_all
from playmart.operators.rules import mark_rejected
from playmart.plans.star import songplay_rows
from playmart.schema import ARTISTS, BATCH_NO, SONGPLAYS, TITLED_SONGPLAYS, TableSpec
from playmart.session import run_in_parallel, create_literal_df
from playmart.sources.inputs import Inputs
from playmart.warehouse import RefusedRows, Step, Table, Warehouse, materialize

log = logging.getLogger(__name__)

BATCHED_SONGPLAYS = TITLED_SONGPLAYS.plus(BATCH_NO)
FINISHED_DELIVERIES = TableSpec.of(
    "finished_deliveries",
    """batch_no int, user_rows bigint, song_rows bigint, artist_rows bigint, time_rows bigint,
       songplay_rows bigint, matched_rows bigint""",
)
FAILED_DELIVERIES = TableSpec.of(
    "failed_deliveries", f"batch_no int, {RefusedRows.COLUMNS}"
)

_SONGS = "delivered songs"
_EVENTS = "delivered events"
_WHOLE = "whole deliveries"

# Compact a partition once it has this many deltas, to bound the number of joins per read.
_COMPACT_AFTER = 4


class _LoadTarget(NamedTuple):
    """A star schema table, its source, and the predicates used for its row counts.

    A table that is much larger than its batches also defines `keys`, as expressions over the source
    columns, and `counted_by`, the additional columns that the predicates need.
    """

    spec: TableSpec
    source: str
    counts: dict[str, str]
    keys: tuple[str, ...] = ()
    counted_by: tuple[str, ...] = ()


_LOAD_TARGETS = (
    _LoadTarget(CURRENT_USERS, _EVENTS, {"user_rows": "true"}),
    _LoadTarget(BATCHED_SONGS, _SONGS, {"song_rows": "true"}, keys=("song_id",)),
    _LoadTarget(ARTISTS, _SONGS, {"artist_rows": "true"}),
    _LoadTarget(
        BATCHED_TIME, _EVENTS, {"time_rows": "true"}, keys=("ts AS start_time",)
    ),
    _LoadTarget(
        BATCHED_SONGPLAYS,
        _EVENTS,
        {"songplay_rows": "true", "matched_rows": "song_id IS NOT NULL"},
        keys=("ts AS start_time", "session_id"),
        counted_by=("song_id",),
    ),
)


class OutOfOrderBatchError(ValueError):
    """A batch arrived after batches that depend on it. No changes were applied."""


def list_batch_numbers(batches_df: DataFrame) -> list[int]:
    return sorted(
        number for (number,) in batches_df.select("batch_no").distinct().collect()
    )


def filter_by_batch(batches_df: DataFrame, number: int) -> DataFrame:
    return batches_df.filter(f"batch_no = {number}")


def mark_as_initial_load(df: DataFrame) -> DataFrame:
    """Add a null ``batch_no`` to mark staged rows as preceding every batch."""
    return df.selectExpr("*", "CAST(NULL AS int) AS batch_no")


def with_lineage(songplays: DataFrame) -> DataFrame:
    """Return fact rows with their ``batch_no`` or, for initial-load rows, their id as ``kept_id``."""
    kept_id_expr = "if(batch_no IS NULL, songplay_id, NULL) AS kept_id"
    return songplays.selectExpr(kept_id_expr, "batch_no", *SONGPLAYS.columns[1:])


def catch_up(warehouse: Warehouse, inputs: Inputs) -> None:
    """Initialise the star schema from a data directory if needed, then apply pending batches."""
    catalogue = inputs["staging_songs"]
    initialise_star_schema(
        warehouse, inputs["stored_songplays"], inputs["staging_events"], catalogue
    )
    apply_batches(warehouse, catalogue, inputs["event_batches"], inputs["song_batches"])


def initialise_star_schema(
    warehouse: Warehouse, songplays: DataFrame, events: DataFrame, catalogue: DataFrame
) -> None:
    """Seed the star schema from existing fact rows and staging, skipping tables already initialised."""
    users, songs, artists, time, fact = (
        warehouse.table(target.spec) for target in _LOAD_TARGETS
    )
    events, catalogue = mark_as_initial_load(events), mark_as_initial_load(catalogue)
    timestamps_df = mark_as_initial_load(songplays.selectExpr("start_time AS ts"))
    step = Step("first content", 1)
    writers = {
        users: lambda: dimensions.merge_users(users.create(), events, step),
        songs: lambda: dimensions.merge_songs(songs.create(), catalogue, step),
        artists: lambda: dimensions.merge_artists(artists.create(), catalogue, step),
        time: lambda: dimensions.extend_time(time.create(), timestamps_df, step),
        fact: lambda: fact.start_from(songplays),
    }
    run_in_parallel(
        warehouse.spark,
        lambda table: writers[table](),
        [t for t in writers if not t.has_taken(step)],
    )


def apply_batches(
    warehouse: Warehouse,
    catalogue: DataFrame,
    event_batches: DataFrame,
    song_batches: DataFrame,
) -> None:
    """Apply pending batches to all five star schema tables, recording row counts after each batch.

    A batch's plays are matched against `catalogue` and all song batches up to and including its own.
    Its events may therefore arrive after its songs, but any other out-of-order arrival raises
    :class:`OutOfOrderBatchError`. An interrupted run resumes with only the missing writes. Row counts
    are updated incrementally from the rows that each write adds and replaces. Large tables are
    scanned once for the keys of all pending batches.
    """
    targets = {warehouse.table(target.spec): target for target in _LOAD_TARGETS}
    audit_table = warehouse.table(FINISHED_DELIVERIES).create(about=targets)
    sources = {_SONGS: song_batches, _EVENTS: event_batches}
    available = {
        source: list_batch_numbers(batches_df) for source, batches_df in sources.items()
    }
    pending: dict[int, list[Table]] = {}
    for number in sorted({*available[_SONGS], *available[_EVENTS]}):
        steps = {
            table: Step(t.source, number)
            for table, t in targets.items()
            if number in available[t.source]
        }
        pending_tables = [
            table for table, step in steps.items() if not table.has_taken(step)
        ]
        for table in pending_tables:
            _validate_batch_order(steps[table], targets)
        if pending_tables or not audit_table.has_taken(
            _get_row_count_step(number, targets)
        ):
            pending[number] = pending_tables
    if not pending:
        return

    def prune_to_pending_keys(table: Table) -> Table:
        target = targets[table]
        numbers = [number for number, tables in pending.items() if table in tables]
        if not target.keys or len(numbers) < 2:
            return table
        batches_df = sources[target.source]
        keys_df = batches_df.filter(batches_df.batch_no.isin(numbers)).selectExpr(
            *target.keys
        )
        return table.narrowed_to(keys_df, *target.counted_by)

    row_counts = _get_recorded_row_counts(audit_table, targets) or _count_table_rows(
        targets, _all_rows
    )
    pruned_tables = dict(
        zip(targets, run_in_parallel(warehouse.spark, prune_to_pending_keys, targets))
    )
    for number, pending_tables in pending.items():
        known_songs = union_all(
            [catalogue, song_batches.filter(f"batch_no <= {number}")]
        )
        write = _make_batch_writer(
            number,
            filter_by_batch(event_batches, number),
            filter_by_batch(song_batches, number),
            known_songs,
        )
        row_counts.update(
            _count_table_rows(
                {pruned_tables[table]: targets[table] for table in pending_tables},
                write,
            )
        )
        audit_df = create_literal_df(
            warehouse.spark,
            [{**row_counts, "batch_no": number}],
            FINISHED_DELIVERIES.ddl,
        )
        other_batches_df = audit_table.read().filter(f"batch_no <> {number}")
        audit_table.overwrite(
            other_batches_df.union(audit_df).coalesce(1),
            step=_get_row_count_step(number, targets),
        )
        log.info("applied delivery %d", number)
    run_in_parallel(
        warehouse.spark, lambda table: table.compact(_COMPACT_AFTER), targets
    )


def _validate_batch_order(step: Step, targets: dict[Table, _LoadTarget]) -> None:
    """Check that batches are applied in ascending order, with songs before events within a batch."""
    if any(table.has_taken(step) for table in targets):
        return
    positions = (
        (table.last_step(target.source), target.source == _EVENTS)
        for table, target in targets.items()
    )
    latest = max(
        (position for position in positions if position[0] is not None), default=None
    )
    if latest and (step.number, step.job == _EVENTS) < latest:
        raise OutOfOrderBatchError(
            f"the {step.job} of batch {step.number} came after batch {latest[0]} was applied; "
            f"deliver them again with a number above {latest[0]}, or reset the star layer"
        )


def _get_row_count_step(number: int, targets: dict[Table, _LoadTarget]) -> Step:
    """Return the step for recording a batch's row counts.

    The step names the applied sources, so counts are recorded again when the second source arrives.
    """
    sources = {
        t.source
        for table, t in targets.items()
        if table.has_taken(Step(t.source, number))
    }
    return Step(f"sizes after {' and '.join(sorted(sources))}", number)


def _get_recorded_row_counts(
    audit_table: Table, targets: dict[Table, _LoadTarget]
) -> Counter | None:
    """Return the last recorded row counts, or None if they are missing or stale."""
    if any(table.last_writer != target.source for table, target in targets.items()):
        return None
    number = max(table.last_step(target.source) for table, target in targets.items())
    if not audit_table.has_taken(_get_row_count_step(number, targets)):
        return None
    return Counter(top_k(audit_table.read(), "batch_no", 1).first().asDict())


def _make_batch_writer(
    number: int, events: DataFrame, new_songs: DataFrame, known_songs: DataFrame
) -> Callable[[Table], DataFrame]:
    """Build a function that writes one batch to a table and returns the changed rows."""
    events_step = Step(_EVENTS, number)
    songs_step = Step(_SONGS, number)
    writers = {
        CURRENT_USERS: lambda table: dimensions.merge_users(table, events, events_step),
        BATCHED_SONGS: lambda table: dimensions.merge_songs(
            table, new_songs, songs_step
        ),
        ARTISTS: lambda table: dimensions.merge_artists(table, new_songs, songs_step),
        BATCHED_TIME: lambda table: dimensions.extend_time(table, events, events_step),
        BATCHED_SONGPLAYS: lambda table: table.amend(
            songplay_rows(events, known_songs, "batch_no"), step=events_step
        ),
    }

    def write(table: Table) -> DataFrame:
        writers[table.spec](table)
        return table.last_change()

    return write


def _all_rows(table: Table) -> DataFrame:
    return table.read().selectExpr("*", "1 AS sign")


def _count_table_rows(
    targets: dict[Table, _LoadTarget], get_signed_rows: Callable[[Table], DataFrame]
) -> Counter:
    """Compute net row counts for all tables in one query, summing ``sign`` from `get_signed_rows`."""

    def select_count_deltas(table: Table) -> DataFrame:
        predicates = targets[table].counts
        return get_signed_rows(table).selectExpr(
            *(f"if({p}, sign, 0) AS {name}" for name, p in predicates.items())
        )

    if not targets:
        return Counter()
    deltas_df = union_all(
        run_in_parallel(next(iter(targets)).spark, select_count_deltas, targets)
    )
    sum_exprs = (f"coalesce(sum({name}), 0) AS {name}" for name in deltas_df.columns)
    return Counter(deltas_df.selectExpr(*sum_exprs).first().asDict())


def upsert_batches_atomically(
    warehouse: Warehouse, catalogue: DataFrame, event_batches: DataFrame
) -> None:
    """Atomically upsert each batch's plays into the fact table.

    A batch with a rejected row is not applied. It is recorded in ``failed_deliveries`` with the
    offending table and column, and processing continues with the next batch. A late-arriving batch
    does not overwrite keys written by later batches, so the result is independent of arrival order.
    """
    fact = warehouse.table(BATCHED_SONGPLAYS)
    failures_table = warehouse.table(FAILED_DELIVERIES).create(about=[fact])
    for number in list_batch_numbers(event_batches):
        step = Step(_WHOLE, number)
        if fact.has_taken(step) or failures_table.has_taken(step):
            continue
        batch_df = songplay_rows(
            filter_by_batch(event_batches, number), catalogue, "batch_no"
        )
        if any(
            last is not None and last > number
            for last in map(fact.last_step, (_WHOLE, _EVENTS))
        ):
            batch_df = _drop_superseded_rows(fact, batch_df, number)
        try:
            fact.amend(batch_df, strict=True, step=step)
        except RefusedRows as exc:
            log.warning("delivery %d failed: %s", number, exc)
            error_row = {"batch_no": number, **exc.as_row()}
            failures_table.append(
                create_literal_df(warehouse.spark, [error_row], FAILED_DELIVERIES.ddl),
                step=step,
            )
    fact.compact(_COMPACT_AFTER)


def _drop_superseded_rows(fact: Table, batch_df: DataFrame, number: int) -> DataFrame:
    """Drop valid rows whose key a later batch has written. Keep rejected rows so the batch still fails."""
    flagged_df = materialize(mark_rejected(batch_df, fact.spec))
    valid_df = flagged_df.filter("refusal IS NULL")
    newer_df = fact.read_around(valid_df, "start_time").filter(f"batch_no > {number}")
    return delete_matching(valid_df, newer_df, fact.spec.replace_on).union(
        flagged_df.filter("refusal IS NOT NULL")
    )
