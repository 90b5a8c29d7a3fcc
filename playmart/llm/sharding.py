"""Uniformly shuffle a corpus and split it into shards using a two-pass external shuffle.

The first pass partitions records by a seeded hash into buckets that fit in memory. The second applies
a Fisher-Yates shuffle to each bucket. Concatenating the buckets gives a uniform permutation of all
records (Sanders, "Random Permutations on Distributed, External and Hierarchical Memory", 1998).
Shards are equal-sized ranges of that permutation, so shard count and size do not affect task memory.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from playmart.llm.batches import map_cogroups
from playmart.llm.corpus import estimate_row_bytes
from playmart.operators.joins import skew_join
from playmart.session import add_library_to_worker_path
from playmart.warehouse import Snapshots, materialize

# Per-row shuffle overhead, in addition to the row's own size.
_ROW_BYTES = 64
_BUCKETS_PER_SECTION = 4096


def shuffle_into_shards(
    docs: DataFrame,
    n_shards: int,
    *,
    key: Sequence[str] = ("doc_id", "text"),
    seed: int = 0,
    bucket_bytes: int = 16 << 20,
) -> DataFrame:
    """Shuffle `docs` and add ``shard``, ``slot`` (contiguous from 0) and ``bucket`` columns.

    Shard row counts differ by at most one. `key` lists the columns that identify a row, such as
    ``sequence_id`` for packed sequences. Each bucket holds about `bucket_bytes` across all columns.
    The order depends only on the keys, `seed` and the bucket count, not on input order or
    partitioning, so task retries produce the same slots.

    Rows with nulls are shuffled normally. Rows with duplicate keys each get a slot and share a bucket,
    unless they would overflow it, in which case they are salted by input position. Empty input returns
    no rows. Existing ``shard``, ``slot`` and ``bucket`` columns are replaced.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    add_library_to_worker_path(docs.sparkSession)
    docs = docs.drop("shard", "slot", "bucket")
    records = docs.select(
        xxhash64(lit(seed).cast("bigint"), *key).alias("draw"),
        (estimate_row_bytes(docs) + _ROW_BYTES).alias("size"),
        struct("*").alias("row"),
    )
    snapshots = Snapshots(docs.sparkSession)
    hashes = snapshots.save(
        records.drop("row"),
        count="greatest(count(*), 1)",
        size="coalesce(sum(size), 1)",
    )
    n_rows = snapshots.measures["count"]
    n_buckets = math.ceil(snapshots.measures["size"] / bucket_bytes)
    records, hashes = _salt_skewed_duplicates(records, hashes, bucket_bytes)
    bucket = pmod("draw", lit(n_buckets)).alias("bucket")

    def shuffle_bucket(rows: pa.Table, offsets: pa.Table) -> pa.Table:
        order = fisher_yates(rows.num_rows, seed, rows["bucket"][0].as_py())
        shuffled = rows.drop_columns("draw").take(
            pc.sort_indices(rows["draw"]).take(order)
        )
        return shuffled.append_column(
            "place", [offsets["rows_before"][0].as_py() + np.arange(rows.num_rows)]
        )

    bucketed = records.select(bucket, "draw", "row")
    schema = (
        StructType()
        .add("bucket", "long")
        .add("row", records.schema["row"].dataType)
        .add("place", "long")
    )
    bucket_offsets = _compute_bucket_offsets(hashes.groupBy(bucket).count())
    indexed = map_cogroups(
        bucketed.groupBy("bucket"),
        bucket_offsets.groupBy("bucket"),
        shuffle_bucket,
        schema,
    )
    sharded = indexed.selectExpr("*", f"int(place * {n_shards} div {n_rows}) AS shard")
    shard_offset = f"(shard * {n_rows}L + {n_shards - 1}) div {n_shards}"
    return sharded.selectExpr(
        "row.*", "shard", f"place - {shard_offset} AS slot", "bucket"
    )


def write_shards(docs: DataFrame, path: str, n_shards: int, **options) -> DataFrame:
    """Write the output of :func:`shuffle_into_shards` to a new directory and return the written rows.

    Each shard is stored as Parquet files under ``shard=<n>/bucket=<m>``. Reading its buckets in
    ascending order yields its rows in slot order.
    """
    sharded = shuffle_into_shards(docs, n_shards, **options)
    ordered = sharded.sortWithinPartitions("shard", "bucket", "slot")
    ordered.write.partitionBy("shard", "bucket").parquet(path)
    return docs.sparkSession.read.schema(sharded.schema).parquet(path)


def fisher_yates(n: int, *seeds: int) -> list[int]:
    """Return a uniformly random permutation of ``range(n)``, deterministic for the given seeds."""
    order = list(range(n))
    random_values = (
        np.random.PCG64([seed % 2**64 for seed in seeds]).random_raw(n).tolist()
    )
    for i in range(n - 1, 0, -1):
        j = random_values[i] * (i + 1) >> 64
        order[i], order[j] = order[j], order[i]
    return order


def _salt_skewed_duplicates(
    records: DataFrame, hashes: DataFrame, bucket_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Salt the hashes of duplicate keys that would overflow a bucket, and materialize the salted rows."""
    totals = hashes.groupBy("draw").agg(
        count("*").alias("copies"), F.sum("size").alias("size")
    )
    hot_keys = materialize(
        totals.filter(f"copies > 1 AND size > {bucket_bytes}").select("draw")
    )
    if hot_keys.isEmpty():
        return records, hashes
    salted_hash = xxhash64("draw", monotonically_increasing_id())
    salted = materialize(
        skew_join(records, hot_keys, "draw", "left_semi", keys_from=hashes).withColumn(
            "draw", salted_hash
        )
    )
    records, hashes = (
        skew_join(df, hot_keys, "draw", "left_anti", keys_from=hashes).union(
            salted.select(df.columns)
        )
        for df in (records, hashes)
    )
    return records, hashes


def _compute_bucket_offsets(bucket_counts: DataFrame) -> DataFrame:
    """Compute each bucket's starting row offset. Only per-section totals go through a single task."""

    def exclusive_prefix_sum(window: WindowSpec) -> Column:
        return F.sum("count").over(window) - col("count")

    bucket_counts = bucket_counts.selectExpr(
        "*", f"bucket div {_BUCKETS_PER_SECTION} AS section"
    )
    totals = bucket_counts.groupBy("section").agg(F.sum("count").alias("count"))
    sections = totals.select(
        "section",
        exclusive_prefix_sum(Window.orderBy("section")).alias("section_start"),
    )
    offset_in_section = exclusive_prefix_sum(
        Window.partitionBy("section").orderBy("bucket")
    )
    return bucket_counts.join(sections, "section").select(
        "bucket", (col("section_start") + offset_in_section).alias("rows_before")
    )
