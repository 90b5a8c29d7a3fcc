"""Validated, atomic writes to a Parquet table.

Each write stores its valid rows, partitioned by period, and its rejected rows in new directories, then
makes a single commit. Existing directories are never modified, so in-flight readers are unaffected.

A bulk :meth:`Table.upsert` is copy-on-write: it rewrites the affected partitions. That is too expensive
for a few scattered corrections, so :meth:`Table.amend` is merge-on-read and writes only the changes.
Reads then drop superseded rows with an anti-join until :meth:`Table.compact` rewrites those partitions.
"""

from __future__ import annotations

import time
from collections import Counter
from collections.abc import Collection, Iterable, Sequence
from copy import copy
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, isnull, when

from playmart.functions.times import HOUR_MS
from playmart.operators.joins import delete_matching, sample_keys, skew_join
from playmart.operators.relational import assign_identity, union_all
from playmart.operators.rules import REJECTION_COLUMN, REJECTION_TYPE, mark_rejected
from playmart.operators.sizing import fits_broadcast
from playmart.schema import TableSpec
from playmart.session import create_literal_df
from playmart.warehouse.commits import Commit, CommitLog, Part, Step
from playmart.warehouse.files import GuardedFileSystem
from playmart.warehouse.periods import (
    ALL_PERIODS,
    Hours,
    collect_storage_periods,
    storage_period,
)
from playmart.warehouse.scratch import materialize

REFUSED_FOLDER = "stored_period=refused"

_MANY_FOLDERS = 50


class MissingTable(LookupError):
    """The table has not been created, or has been dropped."""


class WriteConflict(RuntimeError):
    """A concurrent writer changed the table, so this write was not committed."""


class RefusedRows(ValueError):
    """A row failed validation during a strict write, so nothing was committed."""

    COLUMNS = "table_name string, column_name string, reason string"

    def __init__(self, table_name: str, rejection: Row) -> None:
        self.table_name = table_name
        self.column_name = rejection.column_name
        self.reason = rejection.reason
        target = ".".join(filter(None, [table_name, rejection.column_name]))
        source = f" in {rejection.file_path}" if rejection.file_path else ""
        super().__init__(f"{target} refuses a row{source}: {rejection.reason}")

    def as_row(self) -> dict[str, str]:
        """Return the error as a row matching the :attr:`COLUMNS` schema."""
        return dict(
            table_name=self.table_name, column_name=self.column_name, reason=self.reason
        )


class _PendingCommit(NamedTuple):
    """The state a table will have once the staged directories are committed."""

    state: Commit
    added: list[Part]


class _PrunedSnapshot(NamedTuple):
    """A materialized copy of the live rows in some parts, limited to certain keys and columns."""

    parts: frozenset[Part] = frozenset()
    rows: DataFrame | None = None
    left_out: Sequence[str] = ()

    def plus(self, newer_df: DataFrame) -> DataFrame:
        return union_all([newer_df, self.rows]) if self.parts else newer_df


class Table:
    """A warehouse table that supports a single writer and any number of concurrent readers.

    The write methods match columns by name and share two options. With ``strict``, a rejected row
    raises :class:`RefusedRows` instead of being quarantined. With ``step``, the write is skipped if
    that step is already committed, so a restarted job can safely replay all its writes.
    """

    def __init__(
        self, spark: SparkSession, fs: GuardedFileSystem, path: str, spec: TableSpec
    ) -> None:
        self.spark = spark
        self.spec = spec
        self.path = path
        self._files = fs
        self._commits = CommitLog(fs, path)
        self._excerpt = _PrunedSnapshot()

    def exists(self) -> bool:
        return bool(self._commits.latest().columns)

    def create(self, about: Iterable[Table] = ()) -> Table:
        """Create an empty table if it does not exist. Existing rows are preserved.

        A summary or job metadata table lists the tables it describes in `about`. It is reset if any
        of them has since been dropped and recreated.
        """
        base = self._commits.latest()
        generations = {table.spec.name: table.generation for table in about}
        if not base.columns or (generations and generations != base.about):
            self._commit(replace(self._newly_created(base), about=generations))
        return self

    def drop(self) -> None:
        """Drop the table if it exists. A table recreated at the same path starts empty."""
        base = self._commits.latest()
        if base.columns:
            self._commit(Commit(base.number, base.generation))

    @property
    def generation(self) -> int:
        """The number of times a table has been created at this path."""
        return self._current().generation

    @property
    def next_id(self) -> int:
        """The lower bound for newly generated IDs, greater than every ID the table has ever held."""
        return self._current().next_id

    @property
    def about(self) -> set[str]:
        """The names of the tables this table describes, as passed to :meth:`create`."""
        return set(self._current().about)

    @property
    def last_writer(self) -> str | None:
        """The job that last changed the data, or None if that write had no step."""
        return self._current().last_writer

    def last_step(self, job: str) -> int | None:
        """Return the highest step number committed for `job`, or None if there is none."""
        return max(
            (last for _, last in self._commits.latest().steps.get(job, ())),
            default=None,
        )

    def has_taken(self, step: Step | None) -> bool:
        return step is not None and self._commits.latest().has_taken(step)

    def read(self) -> DataFrame:
        """Read the table as of its latest commit."""
        return self._live_rows(self._current(), ALL_PERIODS)

    def read_around(self, df: DataFrame, column: str, margin_ms: int = 0) -> DataFrame:
        """Read the rows in the hours within `margin_ms` of any timestamp in the given column of `df`.

        A batch therefore reads only the hours it affects, however far apart its timestamps are.
        """
        commit = self._current()
        hours = Hours.around(df, column, margin_ms) if commit.parts else Hours([])
        live_df = self._live_rows(commit, hours.periods(), self._excerpt_of(commit))
        return live_df.filter(hours.contain(commit.time_column)).drop(
            *self._excerpt.left_out
        )

    def narrowed_to(self, keys: DataFrame, *extra_cols: str) -> Table:
        """Return a table handle for a series of appends and amendments that only affect `keys`.

        Rows matching the keys are materialized once, eagerly. The handle's :meth:`read_around` and
        :meth:`last_change` then see only those rows and any later writes, limited to the columns of
        `keys` and `extra_cols`. Its other methods operate on the full table.
        """
        commit, pruned_table = self._current(), copy(self)
        if commit.parts:
            cast_exprs = (
                f"try_cast({name} AS {commit.columns[name]}) AS {name}"
                for name in keys.columns
            )
            keys = materialize(keys.selectExpr(*cast_exprs).distinct())
            stored_df = (
                self.read_around(keys, commit.time_column)
                if commit.time_column
                else self.read()
            )
            pruned_cols = [
                name
                for name in commit.columns
                if name not in (*keys.columns, *extra_cols)
            ]
            key_sample = sample_keys(stored_df, keys.columns)
            matched_df = skew_join(
                stored_df.drop(*pruned_cols),
                keys,
                keys.columns,
                "left_semi",
                keys_from=key_sample,
            )
            pruned_table._excerpt = _PrunedSnapshot(
                frozenset(commit.parts), materialize(matched_df), pruned_cols
            )
        return pruned_table

    def last_change(self) -> DataFrame:
        """Return the rows added (``sign`` 1) and removed (``sign`` -1) by the latest append or amendment."""
        current = self._current()
        previous = self._commits.at(current.number - 1)
        new_parts = set(current.parts) - set(previous.parts)
        written_df = self._versions(current, new_parts)
        changes = [
            written_df.filter("_deleted IS NULL").selectExpr(
                *current.columns, "1 AS sign"
            )
        ]
        if periods := {part.period for part in new_parts if part.replaces}:
            changes.append(
                self._replaced_rows(previous, current, periods).selectExpr(
                    "*", "-1 AS sign"
                )
            )
        return union_all(changes).drop(*self._excerpt.left_out)

    def refused(self) -> DataFrame:
        """Read the quarantined rows, with the rejection reason in the ``refusal`` column."""
        commit = self._current()
        return self._scan(
            commit.refused, {**commit.columns, REJECTION_COLUMN: REJECTION_TYPE}
        )

    def append(
        self, df: DataFrame, *, strict: bool = False, step: Step | None = None
    ) -> None:
        """Append `df` without deduplicating against existing rows."""
        if not self.has_taken(step):
            self._publish(self._write(self._current(), self._checked(df), strict), step)

    def overwrite(
        self, df: DataFrame, *, strict: bool = False, step: Step | None = None
    ) -> None:
        """Replace all rows with `df`, which may be derived from the table itself."""
        if not self.has_taken(step):
            truncated = self._current().without(ALL_PERIODS)
            self._publish(self._write(truncated, self._checked(df), strict), step)

    def upsert(
        self, df: DataFrame, *, strict: bool = False, step: Step | None = None
    ) -> None:
        """Delete every row whose ``replace_on`` key appears in `df`, then insert all of `df`.

        The key need not be unique: m existing rows can become n new ones. Rejected rows delete nothing.
        The batch is written once. The affected partitions are anti-joined with its keys, and their
        remaining rows are committed together with the batch.
        """
        if self.has_taken(step):
            return
        base = self._keyed()
        pending = self._write(base, self._checked(df), strict)
        if periods := {part.period for part in pending.added} & base.periods:
            batch_df = self._scan(
                [part.folder for part in pending.added if part.period in periods],
                base.columns,
            )
            retained_df = delete_matching(
                self._live_rows(base, periods), batch_df, base.replace_on
            )
            merged = replace(
                pending.state, parts=base.without(periods).parts + pending.added
            )
            pending = self._write(merged, retained_df)
        self._publish(pending, step)

    def amend(
        self,
        df: DataFrame,
        *,
        delete: DataFrame | None = None,
        strict: bool = False,
        step: Step | None = None,
    ) -> None:
        """Apply a merge-on-read :meth:`upsert`, writing only `df` and tombstones for the keys in `delete`."""
        if self.has_taken(step):
            return
        base = self._keyed()
        changes_df = self._checked(df)
        periods = base.periods
        if delete is not None:
            tombstones_df = delete.selectExpr(*base.replace_on, "true AS _deleted")
            changes_df = union_all([changes_df, tombstones_df])
            periods = ALL_PERIODS
        self._publish(self._write(base, changes_df, strict, replacing_in=periods), step)

    def retry_refused(self, df: DataFrame) -> None:
        """Append `df` as a retry of the rejected rows. Only rows that fail again remain quarantined."""
        self._publish(
            self._write(replace(self._current(), refused=[]), self._checked(df))
        )

    def delete(self, keys: DataFrame) -> None:
        """Delete rows matching `keys`, including superseded and rejected rows, by rewriting their partitions.

        If the key is just the time column, the partitions are derived from the keys without a table scan.
        """
        base, keys = self._current(), keys.distinct()
        if by_time := keys.columns == [base.time_column]:
            keys = materialize(keys.dropna())

        def filter_by_keys(df: DataFrame) -> DataFrame:
            return skew_join(df, keys, keys.columns, "left_semi", materialized=by_time)

        matched_df = (
            keys
            if by_time
            else filter_by_keys(
                self._scan([part.folder for part in base.parts], base.columns)
            )
        )
        periods = collect_storage_periods(matched_df, base.time_column) & base.periods
        state = base.without(periods)
        affected_df = self._live_rows(base, periods)
        if base.refused and not filter_by_keys(self.refused()).isEmpty():
            state = replace(state, refused=[])
            affected_df = union_all([affected_df, self.refused()])
        if state != base:
            self._publish(
                self._write(
                    state,
                    delete_matching(
                        affected_df, keys, keys.columns, materialized=by_time
                    ),
                )
            )

    def start_from(self, df: DataFrame) -> Table:
        """Create the table from `df` without validation, unless the table already exists."""
        base = self._commits.latest()
        if not base.columns:
            self._publish(
                self._write(self._newly_created(base), df.select(self._known(df)))
            )
        return self

    def compact(self, min_amendments: int = 1) -> None:
        """Compact partitions with at least `min_amendments` amendments or too many directories, to speed up reads."""
        state = base = self._current()
        part_counts = Counter(part.period for part in base.parts)
        amendment_counts = Counter(part.period for part in base.parts if part.replaces)
        if periods := {
            n
            for n in part_counts
            if amendment_counts[n] >= min_amendments or part_counts[n] > _MANY_FOLDERS
        }:
            state = self._write(
                base.without(periods), self._live_rows(base, periods), regroup=True
            ).state
        if len(base.refused) > _MANY_FOLDERS:
            state = self._write(
                replace(state, refused=[]), self.refused(), regroup=True
            ).state
        if state is not base:
            self._commit(state)

    def stored_folders(self) -> list[str]:
        """List all data directories in storage, including those of dropped generations of the table."""
        data_dir = f"{self.path}/data"
        write_ids = self._files.names(data_dir) if self._files.exists(data_dir) else []
        return [
            f"{self.path}/{folder}"
            for write_id in write_ids
            for folder in self._period_folders(f"data/{write_id}")
        ]

    def unused_folders(self, retain_seconds: float = 0) -> list[str]:
        """List the data directories not needed by any reader that started in the last `retain_seconds`."""
        commits = self._commits.current_since(time.time() - retain_seconds)
        referenced = {
            f"{self.path}/{folder}" for commit in commits for folder in commit.folders
        }
        return [folder for folder in self.stored_folders() if folder not in referenced]

    def purge(self, retain_seconds: float = 0) -> list[str]:
        """Delete the :meth:`unused_folders` written by this process, and return those left by earlier processes.

        This counts as a write, so it must not run concurrently with another writer.
        """
        return [
            folder
            for folder in self.unused_folders(retain_seconds)
            if not self._files.discard(folder)
        ]

    def _current(self) -> Commit:
        commit = self._commits.latest()
        if not commit.columns:
            raise MissingTable(f"no table at {self.path}")
        return commit

    def _keyed(self) -> Commit:
        commit = self._current()
        if not commit.replace_on:
            raise ValueError(f"{self.spec.name} has no key to replace rows on")
        return commit

    def _declared_columns(self) -> dict[str, str]:
        return {field.name: field.type for field in self.spec.fields}

    def _newly_created(self, base: Commit) -> Commit:
        return Commit(
            base.number,
            base.generation + 1,
            columns=self._declared_columns(),
            replace_on=list(self.spec.replace_on),
            time_column=self.spec.time_column,
        )

    def _known(self, df: DataFrame) -> list[str]:
        return [name for name in df.columns if name in self.spec.columns]

    def _checked(self, df: DataFrame) -> DataFrame:
        """Flag rows that fail validation, unless `df` already has a rejection column (e.g. parsed lines)."""
        if REJECTION_COLUMN in df.columns:
            return df.select(*self._known(df), REJECTION_COLUMN)
        return mark_rejected(df, self.spec)

    def _period_folders(self, write_dir: str) -> list[str]:
        names = self._files.names(f"{self.path}/{write_dir}")
        return [
            f"{write_dir}/{name}" for name in names if name.startswith("stored_period=")
        ]

    def _scan(self, folders: Sequence[str], columns: dict[str, str]) -> DataFrame:
        ddl = ", ".join(f"{name} {data_type}" for name, data_type in columns.items())
        if not folders:
            return create_literal_df(self.spark, [], ddl).limit(0)
        return self.spark.read.schema(ddl).parquet(
            *(f"{self.path}/{name}" for name in folders)
        )

    def _versions(self, commit: Commit, parts: Iterable[Part]) -> DataFrame:
        """Read all row versions in `parts`, including superseded rows and tombstones."""
        columns = {**commit.columns, "_commit": "bigint", "_deleted": "boolean"}
        return self._scan([part.folder for part in parts], columns)

    def _replaced_rows(
        self, previous: Commit, current: Commit, periods: Collection[int]
    ) -> DataFrame:
        """Return the rows superseded by `current`, excluding those an earlier amendment already superseded."""
        snapshot = self._excerpt_of(previous)
        new_parts = set(current.parts) - set(previous.parts)
        parts = [
            part
            for part in current.parts
            if part.period in periods and part not in snapshot.parts
        ]
        old_df = snapshot.plus(
            self._versions(previous, [p for p in parts if p not in new_parts])
        ).filter("_deleted IS NULL")
        amendments_df = self._versions(current, [p for p in parts if p.replaces])
        if current.time_column:
            hour_filter = Hours.around(
                self._versions(current, new_parts), current.time_column
            ).contain(current.time_column)
            old_df = old_df.filter(hour_filter)
            amendments_df = amendments_df.filter(hour_filter)
        history_df = amendments_df.groupBy(*current.replace_on).agg(
            expr("max(_commit) AS _newest"),
            expr(
                f"max(_commit) FILTER (WHERE _commit < {current.number}) AS _previous"
            ),
        )
        keys = history_df.filter(f"_newest = {current.number}").drop("_newest")
        if not fits_broadcast(keys):
            keys = materialize(keys)
        matched_df = skew_join(
            old_df,
            keys,
            current.replace_on,
            "inner",
            keys_from=sample_keys(old_df, current.replace_on),
        )
        return matched_df.filter(
            "_previous IS NULL OR _commit >= _previous"
        ).selectExpr(*previous.columns)

    def _excerpt_of(self, commit: Commit) -> _PrunedSnapshot:
        """Return this handle's pruned snapshot, or an empty one if any of its parts has been rewritten."""
        return (
            self._excerpt
            if self._excerpt.parts <= set(commit.parts)
            else _PrunedSnapshot()
        )

    def _live_rows(
        self,
        commit: Commit,
        periods: Collection[int],
        snapshot: _PrunedSnapshot = _PrunedSnapshot(),
    ) -> DataFrame:
        parts = [
            part
            for part in commit.parts
            if part.period in periods and part not in snapshot.parts
        ]
        amended_periods = {part.period for part in parts if part.replaces}
        unamended_df = self._scan(
            [p.folder for p in parts if p.period not in amended_periods], commit.columns
        )
        if not amended_periods:
            return snapshot.plus(unamended_df)
        versions_df = snapshot.plus(
            self._versions(commit, [p for p in parts if p.period in amended_periods])
        )
        amendments_df = self._versions(commit, [p for p in parts if p.replaces])
        retained_df = delete_matching(
            versions_df.filter("_deleted IS NULL"),
            amendments_df,
            commit.replace_on,
            version="_commit",
        )
        return unamended_df.unionByName(retained_df.selectExpr(*commit.columns))

    def _write(
        self,
        state: Commit,
        df: DataFrame,
        strict: bool = False,
        *,
        replacing_in: Collection[int] = (),
        regroup: bool = False,
    ) -> _PendingCommit:
        """Stage `df` on top of `state`, as an amendment in the `replacing_in` periods and an append elsewhere."""
        if replacing_in or any(part.replaces for part in state.parts):
            df = df.withColumn("_commit", expr(f"{state.number + 1}L"))
        output_dir = self._files.new_folder(f"{self.path}/data")
        try:
            next_id = self._write_files(state, df, output_dir, regroup)
            folders = self._period_folders(output_dir.removeprefix(f"{self.path}/"))
            rejected_folders = [
                folder for folder in folders if folder.endswith(REFUSED_FOLDER)
            ]
            if strict and rejected_folders:
                rejections_df = self._scan(
                    rejected_folders, {REJECTION_COLUMN: REJECTION_TYPE}
                )
                raise RefusedRows(
                    self.spec.name,
                    rejections_df.agg(F.min(REJECTION_COLUMN)).first()[0],
                )
        except Exception:
            self._files.discard(output_dir)
            raise
        period_by_folder = {
            f: int(f.rpartition("=")[2]) for f in folders if f not in rejected_folders
        }
        new_parts = [
            Part(folder, period, period in replacing_in)
            for folder, period in period_by_folder.items()
        ]
        new_state = replace(
            state,
            columns=state.columns | self._declared_columns(),
            parts=state.parts + new_parts,
            refused=state.refused + rejected_folders,
            next_id=next_id,
        )
        return _PendingCommit(new_state, new_parts)

    def _write_files(
        self, state: Commit, df: DataFrame, output_dir: str, regroup: bool
    ) -> int:
        """Write `df` to `output_dir`, partitioned by period, and return the next available ID."""
        time_column = state.time_column
        identity = self.spec.identity
        period = storage_period(time_column).cast("string")
        if REJECTION_COLUMN in df.columns:
            period = when(isnull(REJECTION_COLUMN), period).otherwise("refused")
        df = df.withColumn("stored_period", period)
        if time_column:
            # Cluster by hour so time filters can skip files. Rebalancing also splits skewed hours.
            with_hour_df = df.selectExpr("*", f"{time_column} div {HOUR_MS} AS _hour")
            df = with_hour_df.hint("rebalance", "_hour").drop("_hour")
        elif regroup:
            df = df.hint("rebalance")
        observation = Observation()
        if identity:
            df = assign_identity(df, identity, state.next_id)
            df = df.observe(
                observation, expr(f"coalesce(max({identity}) + 1, 0) AS next_id")
            )
        df.write.partitionBy("stored_period").parquet(output_dir)
        return (
            max(state.next_id, observation.get["next_id"])
            if identity
            else state.next_id
        )

    def _publish(self, pending: _PendingCommit, step: Step | None = None) -> None:
        self._commit(pending.state.written_by(step))

    def _commit(self, state: Commit) -> None:
        if not self._commits.add(
            replace(state, number=state.number + 1, made_at=time.time())
        ):
            raise WriteConflict(f"{self.path} was changed by another writer")
