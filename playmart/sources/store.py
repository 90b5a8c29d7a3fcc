"""Distributed listing and reading of files in a source store.

Spark's file sources collect the full listing on the driver, which does not scale to a catalogue with
one file per song, and they skip hidden and empty files. This module builds the listing as a DataFrame.

A store's `root` is a path mounted on all executors, or a URI supported by ``pyarrow.fs``.
"""

from __future__ import annotations

import io
import os
from collections.abc import Iterator
from itertools import islice
from urllib.parse import urlparse

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileSystem, FileType, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession

from playmart.operators.relational import union_all
from playmart.session import create_literal_df, get_shuffle_partitions
from playmart.sources.inputs import LINE_COLUMNS, OBJECT_COLUMNS
from playmart.warehouse import materialize

_ROWS_PER_BATCH = 5000


def _to_absolute_path(root: str) -> str:
    return root if urlparse(root).scheme else os.path.abspath(root)


def _repartition_paths(paths: DataFrame) -> DataFrame:
    """Repartition explicitly to prevent size-based coalescing: paths are small, but each costs a request."""
    return paths.repartition(get_shuffle_partitions(paths.sparkSession), *paths.columns)


def is_reachable_folder(root: str) -> bool:
    try:
        fs, base = FileSystem.from_uri(_to_absolute_path(root))
    except (OSError, pa.ArrowException):
        return False
    return fs.get_file_info(base).type == FileType.Directory


def list_objects(spark: SparkSession, root: str, *, hidden: bool = True) -> DataFrame:
    """Recursively list a folder in object store format: one key per file, and ``key/`` per folder.

    Runs one job per tree level, without opening any files. Mounted folders are listed in pages; on
    other storage, ``pyarrow.fs`` returns a folder's entire listing at once. Entries that are neither
    files nor folders, such as broken symlinks or concurrently renamed files, are listed as empty files.

    Args:
        hidden: Whether to include names starting with ``_`` or ``.``, and to recurse into such folders.
    """
    root = _to_absolute_path(root)

    def iter_entries(fs: FileSystem, folder: str) -> Iterator[FileInfo]:
        if isinstance(fs, LocalFileSystem):
            with os.scandir(folder) as dir_entries:
                yield from (fs.get_file_info(entry.path) for entry in dir_entries)
        else:
            yield from fs.get_file_info(FileSelector(folder))

    def list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base = FileSystem.from_uri(root)
        base = base.rstrip("/") + "/"
        folders = (
            base + folder
            for batch in batches
            for folder in batch["object_key"].to_pylist()
        )
        entries = (entry for folder in folders for entry in iter_entries(fs, folder))
        while page := list(islice(entries, _ROWS_PER_BATCH)):
            keys = [
                e.path.removeprefix(base)
                + ("/" if e.type == FileType.Directory else "")
                for e in page
            ]
            mtimes_us = [e.mtime_ns and e.mtime_ns // 1000 for e in page]
            yield pa.record_batch(
                {
                    "object_key": pa.array(keys, pa.string()),
                    "size_bytes": pa.array([e.size or 0 for e in page], pa.int64()),
                    "modified_at": pa.array(mtimes_us, pa.timestamp("us")),
                }
            )

    levels = []
    folders = create_literal_df(spark, [{"object_key": ""}], "object_key string")
    while not folders.isEmpty():
        level = _repartition_paths(folders).mapInArrow(list_folders, OBJECT_COLUMNS)
        levels.append(
            materialize(
                level if hidden else level.filter("NOT object_key RLIKE '(^|/)[_.]'")
            )
        )
        folders = levels[-1].filter("endswith(object_key, '/')").select("object_key")
    return union_all(levels)


def fetch_lines(manifest: DataFrame, root: str) -> DataFrame:
    """Read every ``path`` in `manifest` from the store at `root`, and return its lines with line numbers.

    The result can be saved as a Parquet archive and loaded instead of the original files. Each file is
    read by a single task, so this suits many small files; large files are better loaded directly.
    """
    root = _to_absolute_path(root)

    def iter_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        fs, base = FileSystem.from_uri(root)
        for batch in batches:
            for path in batch["path"].to_pylist():
                with io.BufferedReader(fs.open_input_stream(f"{base}/{path}")) as file:
                    for line_no, line in enumerate(file, 1):
                        encoding = "utf-8-sig" if line_no == 1 else "utf-8"
                        text = line.removesuffix(b"\n").decode(
                            encoding, errors="replace"
                        )
                        yield {"file_path": path, "line_no": line_no, "line": text}

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines = iter_lines(batches)
        while chunk := list(islice(lines, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(chunk)

    return _repartition_paths(manifest.select("path")).mapInArrow(
        read_partition, LINE_COLUMNS
    )
