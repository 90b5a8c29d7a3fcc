"""Read JSON Lines files recursively into rows of ``file_path``, ``line_no`` and ``line``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, expr, lit, monotonically_increasing_id, substr

from playmart.operators.joins import delete_matching, skew_join
from playmart.sources import store
from playmart.sources.inputs import LINE_COLUMNS
from playmart.warehouse import materialize
from playmart.warehouse.files import GuardedFileSystem

# Split on line feeds only, since JSON treats a carriage return as whitespace.
_TEXT_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": "true"}


def read_lines(spark: SparkSession, location: str) -> DataFrame:
    """Recursively read the lines of all files under `location`, including compressed files.

    Paths start with the directory's own name, and files whose names start with ``_`` or ``.`` are
    skipped. Line numbers require a second pass, so they are null until :func:`assign_line_numbers`
    is called. A location ending in ``.parquet`` is an archive that already has the three columns.
    """
    if _is_archive(location):
        return spark.read.schema(LINE_COLUMNS).parquet(location)
    return _with_file_metadata(
        spark.read.options(**_TEXT_OPTIONS).text(location), location
    )


def read_small_files(spark: SparkSession, location: str) -> DataFrame:
    """Read many small files like :func:`read_lines`, but both list and read them on the executors.

    No single process holds the full file listing. Falls back to Spark's reader for storage that
    only Spark can access.
    """
    if _is_archive(location) or not store.is_reachable_folder(location):
        return read_lines(spark, location)
    objects = store.list_objects(spark, location, hidden=False)
    files = objects.filter("size_bytes > 0 AND NOT endswith(object_key, '/')")
    lines = store.fetch_lines(files.selectExpr("object_key AS path"), location)
    dir_name = location.rstrip("/").rpartition("/")[2]
    return lines.withColumn("file_path", concat(lit(f"{dir_name}/"), "file_path"))


def _is_archive(location: str) -> bool:
    return location.rstrip("/").endswith(".parquet")


def stream_lines(
    spark: SparkSession, location: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream the lines of the files under `location`, processing each new file once."""
    reader = spark.readStream.options(
        **_TEXT_OPTIONS, maxFilesPerTrigger=files_per_batch
    )
    return _with_file_metadata(reader.text(location), location)


def _with_file_metadata(text_df: DataFrame, location: str) -> DataFrame:
    parent_dir = (
        GuardedFileSystem(text_df.sparkSession, location)
        .parent_path(location)
        .rstrip("/")
        + "/"
    )
    uri_path = "regexp_replace(_metadata.file_path, '^[^:]+:(//[^/]*)?', '')"
    path = expr(f"url_decode(replace({uri_path}, '+', '%2B'))")
    return text_df.select(
        substr(path, lit(len(parent_dir) + 1)).alias("file_path"),
        expr("CAST(NULL AS bigint) AS line_no"),
        expr("value AS line"),
        expr("_metadata.file_block_start AS split_start"),
    )


def assign_line_numbers(
    lines: DataFrame, without: DataFrame | None = None
) -> DataFrame:
    """Populate ``line_no``, starting at 1 per file, for the unmodified output of the readers above.

    Large files are read as multiple splits across tasks. Only the per-split line counts are
    shuffled to compute each split's offset. Row positions depend on how splits are packed into
    tasks, which can vary between jobs, so they are materialized once.

    Args:
        without: DataFrame of ``file_path`` values to exclude.
    """
    is_numbered = "split_start" not in lines.columns
    if not is_numbered:
        lines = lines.withColumn("position", monotonically_increasing_id())
    if without is not None:
        lines = delete_matching(lines, without, ["file_path"])
    if is_numbered:
        return lines
    materialized_lines = materialize(lines)
    split_keys = ["file_path", "split_start"]
    split_stats = materialized_lines.groupBy(*split_keys).agg(
        expr("count(*) AS n"), expr("max(position) AS last")
    )
    split_offsets = split_stats.selectExpr(
        *split_keys,
        "sum(n) OVER (PARTITION BY file_path ORDER BY split_start) - last AS shift",
    )
    lines_with_offsets = skew_join(
        materialized_lines, materialize(split_offsets), split_keys
    )
    return lines_with_offsets.selectExpr(
        "file_path", "position + shift AS line_no", "line"
    )
