"""JSON-to-column mappings: an ordered list of JSONPath expressions, where path i maps to column i.

A mapping file looks like ``{"jsonpaths": ["$['artist']", "$.user.ids[0]", ...]}``.
"""

from __future__ import annotations

import json
import re
from collections.abc import Sequence
from importlib.resources import files

from pyspark.sql import SparkSession

from playmart.schema import TableSpec
from playmart.warehouse.files import GuardedFileSystem

_KEY_PATTERN = r"""\.([^.\[\]*'"\s]+)|\['([^'*]+)'\]"""
_TOP_LEVEL_PATH_RE = re.compile(rf"\$(?:{_KEY_PATTERN})")
_PATH_RE = re.compile(rf"\$(?:{_KEY_PATTERN})(?:{_KEY_PATTERN}|\[[0-9]+\])*")


def event_paths(spark: SparkSession, mapping_file: str | None = None) -> list[str]:
    """Load JSON paths from `mapping_file`, defaulting to the bundled mapping for the app's camelCase logs."""
    if mapping_file is None:
        text = files(__package__).joinpath("event_paths.json").read_text()
    else:
        text = GuardedFileSystem(spark, mapping_file).read_text(mapping_file)
    mapping = json.loads(text)
    if not isinstance(mapping, dict) or not isinstance(mapping.get("jsonpaths"), list):
        raise ValueError(f"{mapping_file} holds no list called jsonpaths")
    return mapping["jsonpaths"]


def paths_by_name(spec: TableSpec) -> list[str]:
    """Return JSON paths that map each column to the top-level key with exactly the same name."""
    return [f"$['{column}']" for column in spec.columns]


def validate_mapping(json_paths: Sequence[str], spec: TableSpec) -> None:
    """Raise ValueError unless there is one JSON path per column and each selects a single value."""
    if len(json_paths) != len(spec.fields):
        raise ValueError(
            f"{spec.name} has {len(spec.fields)} columns but {len(json_paths)} paths"
        )
    for path in json_paths:
        if not isinstance(path, str) or not _PATH_RE.fullmatch(path):
            raise ValueError(f"{path!r} is not a path of keys and array positions")


def get_leaf_key(path: str) -> str:
    """Return the innermost key in `path`."""
    return "".join(re.findall(_KEY_PATTERN, path)[-1])


def top_level_key(path: str) -> str | None:
    """Return the top-level key selected by `path`, or None if the path is nested."""
    match = _TOP_LEVEL_PATH_RE.fullmatch(path)
    return (match[1] or match[2]) if match else None
