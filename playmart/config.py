"""The settings of a deployment, read from a TOML file. See ``conf/playmart.example.toml``."""

from __future__ import annotations

import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, field, fields, replace
from pathlib import Path


@dataclass(frozen=True)
class Config:
    """Source and warehouse paths, load options and Spark settings.

    Attributes:
        warehouse: Root directory of the warehouse tables.
        events: Directory of raw event logs.
        songs: Directory of raw catalogue files.
        event_mapping: Mapping file for the event logs, overriding the bundled one.
        data: Directory of input tables for incremental batches, streams and named queries.
        strict: Whether a rejected row fails the write instead of being quarantined.
        drop_after: Whether a load drops all tables after running its reports.
        spark: Configuration for the Spark session that the CLI creates.
    """

    warehouse: str | None = None
    events: str | None = None
    songs: str | None = None
    event_mapping: str | None = None
    data: str | None = None
    strict: bool = False
    drop_after: bool = False
    spark: dict[str, str] = field(default_factory=dict)

    @classmethod
    def from_file(cls, path: str | Path) -> Config:
        settings = tomllib.loads(Path(path).read_text(encoding="utf-8"))
        if unknown_keys := settings.keys() - {setting.name for setting in fields(cls)}:
            raise ValueError(
                f"{path} has unknown settings: {', '.join(sorted(unknown_keys))}"
            )
        return cls(**settings)

    def overridden_by(self, options: Mapping) -> Config:
        """Return a copy with settings overridden by the matching truthy values in `options`."""
        override_keys = [
            setting.name for setting in fields(self) if options.get(setting.name)
        ]
        return replace(self, **{name: options[name] for name in override_keys})

    def required(self, name: str) -> str:
        """Return a required setting, raising ``ValueError`` if it is not set."""
        if (value := getattr(self, name)) is None:
            raise ValueError(f"this job needs the setting {name}")
        return value
