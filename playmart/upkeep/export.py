"""Export the star schema as plain Parquet files for tools that cannot read the warehouse format.

Each export creates a new version in a subfolder named after the export timestamp. Its ``_manifest``
is written last. Readers use the last version by name that contains ``_manifest/_SUCCESS``, so they
never see a partial export or a mix of two exports.
"""

from __future__ import annotations

import logging
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from playmart.functions.times import DAY_MS, calendar_parts
from playmart.operators.relational import union_all
from playmart.schema import STAR_LAYER, TableSpec
from playmart.session import run_in_parallel
from playmart.warehouse import Warehouse
from playmart.warehouse.files import GuardedFileSystem

log = logging.getLogger(__name__)

MANIFEST_COLUMNS = [
    "table_name",
    "year",
    "month",
    "row_count",
    "first_time",
    "last_time",
]

_VERSION_PREFIX = "edition-"


def export_star(warehouse: Warehouse, output_dir: str) -> DataFrame:
    """Export the five star schema tables as a new version in `output_dir`, and return its manifest.

    ``songplays`` and ``time`` are partitioned by ``utc_year=<y>/utc_month=<m>``. Older versions written
    by this process are deleted; those from earlier processes are logged for their owner to delete.
    """
    spark = warehouse.spark
    output_dir = output_dir.rstrip("/")
    fs = GuardedFileSystem(spark, output_dir)
    version_dir = fs.new_folder(
        output_dir, prefix=f"{_VERSION_PREFIX}{datetime.now(UTC):%Y%m%dT%H%M%S%f}-"
    )

    def export_table(spec: TableSpec) -> DataFrame:
        df = warehouse.table(spec).read().select(spec.columns)
        path = f"{version_dir}/{spec.name}"
        partition_cols = {}
        aggregations = [expr("count(*) AS row_count")]
        if time_col := spec.time_column:
            partition_cols = {
                f"utc_{p}": calendar_parts(time_col, p)[0].cast("int")
                for p in ("year", "month")
            }
            aggregations += [
                F.min(time_col).alias("first_time"),
                F.max(time_col).alias("last_time"),
            ]
            rebalanced = df.selectExpr("*", f"{time_col} div {DAY_MS} AS _day").hint(
                "rebalance", "_day"
            )
            df = rebalanced.drop("_day").withColumns(partition_cols)
        df.write.partitionBy(*partition_cols).parquet(path)
        written = (
            spark.read.schema(df.schema)
            .parquet(path)
            .withColumn("table_name", lit(spec.name))
        )
        return written.groupBy("table_name", *partition_cols).agg(*aggregations)

    stats = union_all(run_in_parallel(spark, export_table, STAR_LAYER))
    manifest = stats.withColumnsRenamed(
        {"utc_year": "year", "utc_month": "month"}
    ).select(MANIFEST_COLUMNS)
    manifest.repartition(1).write.parquet(f"{version_dir}/_manifest")
    for name in fs.names(output_dir):
        candidate_dir = f"{output_dir}/{name}"
        if (
            name.startswith(_VERSION_PREFIX)
            and candidate_dir < version_dir
            and not fs.discard(candidate_dir)
        ):
            log.warning("%s is replaced and can be deleted", candidate_dir)
    return spark.read.schema(manifest.schema).parquet(
        f"{version_dir}/_manifest/*.parquet"
    )
