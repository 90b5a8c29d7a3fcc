"""Read input tables from a data directory, each a Parquet file or directory named ``<table>.parquet``.

A loaded warehouse can also serve as a data directory for the two staging tables and the stored
fact table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from playmart.schema import SONGPLAYS, STAGING_EVENTS, STAGING_SONGS
from playmart.session import run_in_parallel
from playmart.warehouse import Warehouse
from playmart.warehouse.files import GuardedFileSystem

LINE_COLUMNS = "file_path string, line_no bigint, line string"
OBJECT_COLUMNS = "object_key string, size_bytes bigint, modified_at timestamp_ntz"

INPUT_TABLES = {
    "staging_events": STAGING_EVENTS.ddl,
    "staging_songs": STAGING_SONGS.ddl,
    "stored_songplays": SONGPLAYS.ddl,
    "event_batches": f"batch_no int, delivered_at timestamp_ntz, {STAGING_EVENTS.ddl}",
    "song_batches": f"batch_no int, {STAGING_SONGS.ddl}",
    "event_lines": LINE_COLUMNS,
    "song_lines": LINE_COLUMNS,
    "bucket_objects": OBJECT_COLUMNS,
}


@dataclass(frozen=True)
class Inputs:
    """Reads input tables with their declared schemas: ``Inputs(spark, data_dir)["staging_songs"]``.

    Tables missing from `data_dir` fall back to the warehouse at `warehouse_root`, if there is one.
    """

    spark: SparkSession
    data_dir: str
    warehouse_root: str | None = None

    def path(self, table: str) -> str:
        path = f"{self.data_dir}/{table}.parquet"
        if not GuardedFileSystem(self.spark, path).exists(path):
            raise FileNotFoundError(f"{self.data_dir} has no table {table}")
        return path

    def __getitem__(self, table: str) -> DataFrame:
        try:
            return self.spark.read.schema(INPUT_TABLES[table]).parquet(self.path(table))
        except FileNotFoundError:
            warehouse = Warehouse(self.spark, self.warehouse_root or self.data_dir)
            warehouse_table = warehouse.open(table.removeprefix("stored_"))
            if not warehouse_table.exists():
                raise
            return warehouse_table.read().to(StructType.fromDDL(INPUT_TABLES[table]))

    def copy_to(self, warehouse: Warehouse) -> Warehouse:
        """Copy the two staging tables and the stored fact table to `warehouse` without validation."""
        sources = {
            STAGING_EVENTS: "staging_events",
            STAGING_SONGS: "staging_songs",
            SONGPLAYS: "stored_songplays",
        }
        run_in_parallel(
            self.spark,
            lambda spec: warehouse.table(spec).start_from(self[sources[spec]]),
            sources,
        )
        return warehouse

    def stream(self, table: str, files_per_batch: int = 1000) -> DataFrame:
        """Read the table as a file stream that also picks up files added later."""
        reader = self.spark.readStream.schema(INPUT_TABLES[table])
        # The file stream source requires a directory or glob; the braces let it read a single file too.
        parent_dir, _, name = self.path(table).rpartition("/")
        return reader.option("maxFilesPerTrigger", files_per_batch).parquet(
            f"{parent_dir}/{{{name}}}"
        )
