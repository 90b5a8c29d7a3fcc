"""Near-duplicate detection using SimHash and bit-sliced Hamming distance counters.

Two fingerprints within Hamming distance `radius` match on at least one of ``radius + 1`` bit bands, so
only fingerprints that share a band are compared. Oversized buckets are split recursively on their
remaining bits. No matches are lost, and the work per fingerprint is bounded independently of the
corpus.

Within a bucket, each block of 64 fingerprints is transposed into one machine word per bit plane. A
single XOR then compares one bit of all 64 against a probe, carry-save adders count the differences in
parallel, and the block is pruned once every count exceeds the radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    lit,
    map_from_arrays,
    nullif,
    struct,
)
from xxhash import xxh64_digest

from playmart.llm.batches import (
    run_start_mask,
    map_batches,
    slice_by_size,
    concat_ranges,
)
from playmart.llm.corpus import MAX_DOC_ID, select_id_and_text, row_key_columns
from playmart.operators.graphs import connected_components
from playmart.operators.joins import skew_join
from playmart.operators.relational import union_all
from playmart.operators.sizing import repartition_small_input
from playmart.session import add_library_to_worker_path
from playmart.warehouse import materialize

_SEED = 42
_ALL_LANES = np.uint64(2**64 - 1)
_LOW_LANES = np.array([2**n - 1 for n in range(65)], np.uint64)
_SHINGLE_BATCH_SIZE = 1 << 16
_BLOCK_BATCH_SIZE = 1 << 16


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """Compute a signed 64-bit SimHash: the bits set in more than half of the shingles' XXH64 hashes.

    The text is split on ASCII whitespace, with A-Z lowercased. A text with too few words forms a single
    shingle, and a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words))))
    )
    hashes = map(xxh64_digest, map(b" ".join, shingles), repeat(_SEED))
    votes = np.zeros(64, np.int64)
    while digests := b"".join(islice(hashes, _SHINGLE_BATCH_SIZE)):
        bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, 64)
        votes += 2 * bits.sum(axis=0, dtype=np.int32) - len(bits)
    return int.from_bytes(np.packbits(votes > 0).tobytes(), "big", signed=True)


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2, *, bucket_size: int = 8192
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (the smallest connected id).

    Fingerprints are connected if they differ in at most `radius` bits. Null, empty and blank texts all
    have fingerprint 0 and are matched normally. Duplicate rows are preserved. Rows with null ids are
    matched but never supply a group's id; a group with only null ids has a null ``component_id``. Empty
    input returns no rows, and other columns are ignored. `bucket_size` does not affect the result.
    """
    groups = _with_canonical_keys(docs, shingle_words, radius, bucket_size)
    smallest_id = nullif("keeper.seniority", lit(MAX_DOC_ID))
    return groups.select(
        "doc_id", "fingerprint", coalesce(smallest_id, "doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2, *, bucket_size: int = 8192
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from :func:`near_duplicate_groups`.

    The row with the smallest id is kept. Rows with that same id and text are deduplicated.
    """
    groups = _with_canonical_keys(docs, shingle_words, radius, bucket_size)
    key_columns = ["seniority", "digest"]
    canonical_keys = (
        groups.filter(struct(*key_columns) == col("keeper"))
        .select(key_columns)
        .distinct()
    )
    rows = docs.select(*row_key_columns(), struct("*").alias("row")).dropDuplicates(
        key_columns
    )
    return rows.join(canonical_keys, key_columns).select("row.*")


def find_near_duplicate_edges(
    fingerprints: DataFrame, radius: int, bucket_size: int = 8192
) -> DataFrame:
    """Return ``src``, ``dst`` edges that transitively connect distinct fingerprints within `radius`.

    Matching pairs are reduced locally to star graphs, so a dense cluster yields few edges.
    """
    if not 0 <= radius < 32:
        raise ValueError("the radius must be from 0 to 31 bits")
    add_library_to_worker_path(fingerprints.sparkSession)

    def find_partition_edges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        carryover = np.zeros((3, 0), np.int64)
        for batch in batches:
            if batch.num_rows:
                rows = np.hstack(
                    [carryover, [column.to_numpy() for column in batch.columns]]
                )
                masks, keys, values = rows
                is_bucket_start = run_start_mask(masks) | run_start_mask(keys)
                bucket_starts = np.flatnonzero(is_bucket_start)[
                    np.cumsum(is_bucket_start) - 1
                ]
                roots = np.arange(len(values))
                for pairs in find_pairs_within_radius(
                    values, bucket_starts, carryover.shape[1], radius
                ):
                    roots = _union_components(roots, *pairs)
                is_child = roots != np.arange(len(values))
                yield pa.record_batch(
                    [values[is_child], values[roots[is_child]]], ["src", "dst"]
                )
                carryover = rows[:, bucket_starts[-1] :]

    buckets = _bucket_fingerprints(fingerprints, radius, bucket_size).select(
        "mask", "key", "fingerprint"
    )
    ordered = buckets.repartition("mask", "key").sortWithinPartitions(*buckets.columns)
    return ordered.mapInArrow(find_partition_edges, "src bigint, dst bigint")


def find_pairs_within_radius(
    values: np.ndarray, bucket_starts: np.ndarray, first_probe: int, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index pairs matching values from `first_probe` on to earlier same-bucket values within `radius`."""
    planes = _to_bit_planes(values)
    probes = np.arange(first_probe, len(values))
    probes = probes[bucket_starts[probes] < probes]
    first_blocks = bucket_starts[probes] // 64
    n_blocks = (probes - 1) // 64 - first_blocks + 1
    for chunk in slice_by_size(n_blocks, _BLOCK_BATCH_SIZE):
        probe, block = np.repeat(probes[chunk], n_blocks[chunk]), concat_ranges(
            first_blocks[chunk], n_blocks[chunk]
        )
        low, high = (
            np.clip(bound - 64 * block, 0, 64)
            for bound in (bucket_starts[probe], probe)
        )
        lanes = _match_lanes_within_radius(
            planes, values[probe], block, _LOW_LANES[high] & ~_LOW_LANES[low], radius
        )
        hits = np.flatnonzero(lanes)
        hit, lane = np.nonzero(_unpack_bits(lanes[hits]))
        yield probe[hits[hit]], 64 * block[hits[hit]] + lane


def _unpack_bits(words: np.ndarray) -> np.ndarray:
    return np.unpackbits(words.astype("<u8").view(np.uint8), bitorder="little").reshape(
        -1, 64
    )


def _to_bit_planes(values: np.ndarray) -> np.ndarray:
    """Transpose so that bit ``lane`` of ``planes[b, block]`` is bit ``b`` of ``values[64 * block + lane]``."""
    bits = _unpack_bits(np.pad(values, (0, -len(values) % 64)))
    return np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view(
        "<u8"
    )


def _match_lanes_within_radius(
    planes: np.ndarray,
    probes: np.ndarray,
    blocks: np.ndarray,
    lanes: np.ndarray,
    radius: int,
) -> np.ndarray:
    """For each probe and its block, return a bitmask of the `lanes` within `radius` of the probe."""
    result, active_indices = np.zeros_like(lanes), np.arange(len(lanes))
    # Bias the counters so that they overflow as soon as the distance exceeds the radius.
    n_digits = max(radius.bit_length(), 1)
    bias = 2**n_digits - 1 - radius
    digits = [
        np.full_like(lanes, _ALL_LANES if bias >> n & 1 else 0) for n in range(n_digits)
    ]
    for plane in range(0, 64, 2):
        a, b = (
            planes[p][blocks] ^ (probes << (63 - p) >> 63).view(np.uint64)
            for p in (plane, plane + 1)
        )
        partial_sum = a ^ b
        carry, digits[0] = a & b | partial_sum & digits[0], partial_sum ^ digits[0]
        for n in range(1, n_digits):
            carry, digits[n] = digits[n] & carry, digits[n] ^ carry
        lanes = lanes & ~carry
        if plane % 8 == 6:
            remaining = np.flatnonzero(lanes)
            active_indices, probes, blocks, lanes, *digits = (
                column[remaining]
                for column in (active_indices, probes, blocks, lanes, *digits)
            )
    result[active_indices] = lanes
    return result


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge the components of the given pairs and return the smallest connected index for each index."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != (compressed := roots[roots])).any():
            roots = compressed
    return roots


def _bucket_fingerprints(
    fingerprints: DataFrame, radius: int, bucket_size: int
) -> DataFrame:
    """Bucket fingerprints by ``mask`` and masked value (``key``) so that near duplicates share a bucket.

    Splitting always terminates: a bucket with n unmasked bits holds at most 2 ** n fingerprints.
    """
    rows, masks, finalized = (
        fingerprints.select("fingerprint", lit(0).cast("bigint").alias("mask")),
        {0},
        [],
    )
    while True:
        refined = {mask: _refine_mask(mask, radius) for mask in masks}
        mask_lookup = map_from_arrays(
            lit(list(refined)).cast("array<bigint>"),
            lit(list(refined.values())).cast("array<array<bigint>>"),
        )
        rows = rows.select(
            "fingerprint", explode(mask_lookup[col("mask")]).alias("mask")
        )
        rows = rows.selectExpr("*", "fingerprint & mask AS key")
        sizes = rows.groupBy("mask", "key").count()
        oversized = materialize(
            sizes.filter(col("count") > max(bucket_size, 2**radius)).drop("count")
        )
        masks = {row.mask for row in oversized.select("mask").distinct().collect()}
        if not masks:
            return union_all([*finalized, rows])
        finalized.append(
            skew_join(
                rows, oversized, ["mask", "key"], "left_anti", spread_by="fingerprint"
            )
        )
        rows = materialize(
            skew_join(
                rows, oversized, ["mask", "key"], "left_semi", spread_by="fingerprint"
            )
        )


def _refine_mask(mask: int, radius: int) -> list[int]:
    """Return ``radius + 1`` signed masks, each extending `mask` with one band of its unset bits."""
    unset_bits = [
        -(2**63) if bit == 63 else 2**bit for bit in range(64) if not mask >> bit & 1
    ]
    return [mask + sum(unset_bits[band :: radius + 1]) for band in range(radius + 1)]


def _with_canonical_keys(
    docs: DataFrame, shingle_words: int, radius: int, bucket_size: int
) -> DataFrame:
    """Return each row's key and fingerprint, with the smallest key in its group as ``keeper``."""

    def add_fingerprints(batch: pa.RecordBatch) -> list:
        texts = batch["text"].cast(pa.binary()).to_pylist()
        return [
            *batch.columns[:-1],
            [fingerprint(text, shingle_words) for text in texts],
        ]

    texts = repartition_small_input(select_id_and_text(docs)).select(
        "doc_id", *row_key_columns(), "text"
    )
    schema = "doc_id bigint, seniority bigint, digest bigint, fingerprint bigint"
    rows = materialize(map_batches(texts, add_fingerprints, schema))
    fingerprints = materialize(
        rows.groupBy("fingerprint").agg(expr("min((seniority, digest)) AS keeper"))
    )
    components = connected_components(
        find_near_duplicate_edges(fingerprints, radius, bucket_size)
    )
    clustered = fingerprints.join(
        components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    clustered = materialize(
        clustered.withColumn("component", coalesce("component", "fingerprint"))
    )
    canonical_keys = clustered.groupBy("component").agg(F.min("keeper").alias("keeper"))
    key_lookup = skew_join(
        clustered.drop("keeper"), canonical_keys, "component", spread_by="fingerprint"
    )
    return skew_join(
        rows, key_lookup.drop("component"), "fingerprint", spread_by="seniority"
    )
