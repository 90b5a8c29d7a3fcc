"""The commit log that tracks which data directories make up a table.

Spark cannot replace several Parquet directories atomically, so a write goes to a new directory and
only becomes visible once the next commit references it. The commit also records the job step that
made the write, so the data and the step's completion are committed atomically.
"""

from __future__ import annotations

import json
from collections.abc import Collection, Iterator
from dataclasses import asdict, dataclass, field, replace
from typing import NamedTuple

from playmart.warehouse.files import GuardedFileSystem


class Step(NamedTuple):
    """A numbered job step, used as an idempotency key. A table commits each step once, in any order."""

    job: str
    number: int


class Part(NamedTuple):
    """The data directory for one write and period, and whether its rows supersede older rows."""

    folder: str
    period: int
    replaces: bool


@dataclass(frozen=True)
class Commit:
    """A table's state at one version. A commit with no columns means the table does not exist.

    Attributes:
        steps: The committed step numbers for each job, as inclusive ranges.
        about: For a summary or job metadata table, the generation of each table it describes.
    """

    number: int = 0
    generation: int = 0
    columns: dict[str, str] = field(default_factory=dict)
    replace_on: list[str] = field(default_factory=list)
    time_column: str | None = None
    parts: list[Part] = field(default_factory=list)
    refused: list[str] = field(default_factory=list)
    next_id: int = 0
    steps: dict[str, list[list[int]]] = field(default_factory=dict)
    last_writer: str | None = None
    about: dict[str, int] = field(default_factory=dict)
    made_at: float = 0

    @property
    def folders(self) -> set[str]:
        return {part.folder for part in self.parts} | set(self.refused)

    @property
    def periods(self) -> set[int]:
        return {part.period for part in self.parts}

    def without(self, periods: Collection[int]) -> Commit:
        return replace(
            self, parts=[part for part in self.parts if part.period not in periods]
        )

    def has_taken(self, step: Step) -> bool:
        return any(
            first <= step.number <= last for first, last in self.steps.get(step.job, ())
        )

    def written_by(self, step: Step | None) -> Commit:
        if step is None:
            return replace(self, last_writer=None)
        ranges: list[list[int]] = []
        for first, last in sorted(
            [*self.steps.get(step.job, ()), [step.number, step.number]]
        ):
            if ranges and ranges[-1][1] + 1 == first:
                ranges[-1][1] = last
            else:
                ranges.append([first, last])
        return replace(
            self, steps=self.steps | {step.job: ranges}, last_writer=step.job
        )


class CommitLog:
    """The sequentially numbered commits in a table's ``commits`` directory."""

    def __init__(self, fs: GuardedFileSystem, table_path: str) -> None:
        self._files = fs
        self.folder = f"{table_path}/commits"
        self._known = Commit()

    def latest(self) -> Commit:
        """Return the latest commit, using exponential search to avoid listing a long history."""
        version, stride = self._known.number, 1
        while stride:
            if self._files.exists(self._path(version + stride)):
                version, stride = version + stride, stride * 2
            else:
                stride //= 2
        if version != self._known.number:
            self._known = self.at(version)
        return self._known

    def at(self, version: int) -> Commit:
        record = (
            json.loads(self._files.read_text(self._path(version)))
            if version
            else {"parts": []}
        )
        return Commit(**{**record, "parts": [Part(*part) for part in record["parts"]]})

    def current_since(self, timestamp: float) -> Iterator[Commit]:
        """Yield every commit that was current at or after `timestamp` (epoch seconds), latest first."""
        yield (commit := self.latest())
        while commit.number and commit.made_at > timestamp:
            yield (commit := self.at(commit.number - 1))

    def add(self, commit: Commit) -> bool:
        """Publish `commit`. Return False if another writer has already committed that version."""
        added = self._files.publish_text(
            self._path(commit.number), json.dumps(asdict(commit))
        )
        if added:
            self._known = commit
        return added

    def _path(self, version: int) -> str:
        return f"{self.folder}/{version:010d}.json"
