"""Pack documents into training sequences using best-fit decreasing, with optimality bounds.

Pieces are hashed into partitions of bounded size, and each partition is packed independently. Dual
feasible functions give a lower bound on its sequence count; a packing that meets the bound is
optimal for that partition and is not revisited. Partitions with an optimality gap are grouped into
small pools, where the pieces of their partially filled sequences are repacked together.
"""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, pmod, xxhash64

from playmart.llm.batches import (
    TextBuffer,
    map_batches,
    lengths_to_offsets,
    concat_ranges,
)
from playmart.llm.corpus import select_id_and_text
from playmart.llm.pretokens import find_piece_starts
from playmart.llm.vocabulary import Vocabulary
from playmart.operators.sizing import repartition_small_input
from playmart.session import add_library_to_worker_path
from playmart.warehouse import Snapshots

_PLACEMENT_SCHEMA = "item bigint, length bigint, partition bigint, sequence_id bigint, offset bigint, gap bigint"
_PARTITIONS_PER_POOL = 4
_NUM_DUAL_FEASIBLE_FUNCTIONS = 20


def tokenise_and_split(
    docs: DataFrame, vocabulary: Vocabulary, capacity: int, eos_id: int
) -> DataFrame:
    """Tokenise each row, append `eos_id`, and split into pieces of at most `capacity` tokens.

    Returns ``doc_id``, ``piece`` (zero-based), ``start``, ``length`` and ``ids``, encoded as
    little-endian uint32. Only a document's first piece can be shorter than the capacity. Null or
    empty text yields one piece containing only `eos_id`. Duplicate rows and null ids are processed
    like any other, empty input returns no rows, and other columns are ignored.
    """
    vocabulary_bc = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def split_batch(batch: pa.RecordBatch) -> list:
        texts = TextBuffer.of(batch["text"])
        ids, offsets = vocabulary_bc.value.encode(texts, find_piece_starts(texts))
        ids = np.insert(ids, offsets[1:], eos_id).astype("<u4")
        n_tokens = np.diff(offsets) + 1
        n_pieces = -(-n_tokens // capacity)
        doc_idx = np.repeat(np.arange(batch.num_rows), n_pieces)
        piece_idx = concat_ranges(np.zeros_like(n_pieces), n_pieces)
        end = n_tokens[doc_idx] - (n_pieces[doc_idx] - 1 - piece_idx) * capacity
        length = np.minimum(end, capacity)
        id_bytes = TextBuffer(
            ids.view(np.uint8), lengths_to_offsets(4 * length)
        ).to_arrow()
        return [
            batch["doc_id"].take(doc_idx),
            piece_idx,
            end - length,
            length,
            id_bytes,
        ]

    schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    return map_batches(
        repartition_small_input(select_id_and_text(docs)), split_batch, schema
    )


def pack(
    pieces: DataFrame,
    capacity: int,
    *,
    partition_size: int = 20_000,
    exchanges: int = 3,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within it, keeping all rows and columns.

    Every ``length`` must be between 1 and `capacity`. Repacking shuffles lengths, not payloads, and
    runs for at most `exchanges` rounds, stopping once all partitions are proven optimal or a round
    saves nothing. ``gap`` is an upper bound on the sequences the piece's partition could still save.
    Ties in length are broken by input order. The three output columns overwrite any existing
    columns of the same name.
    """
    add_library_to_worker_path(pieces.sparkSession)
    snapshots = Snapshots(pieces.sparkSession)
    indexed = pieces.drop("sequence_id", "offset", "gap").selectExpr(
        "monotonically_increasing_id() AS item",
        "bigint(length) AS length",
        "struct(*) AS row",
    )
    stored = snapshots.save(
        indexed,
        partial=f"count_if(length < {capacity})",
        invalid=f"count_if(length IS NULL OR length NOT BETWEEN 1 AND {capacity})",
    )
    if snapshots.measures["invalid"]:
        raise ValueError(
            f"{snapshots.measures['invalid']} pieces have no length from 1 to {capacity}"
        )
    partial = stored.where(f"length < {capacity}")
    full = stored.where(f"length = {capacity}")
    n_partitions = max(math.ceil(snapshots.measures["partial"] / partition_size), 1)
    placements = _assign_to_sequences(
        partial.drop("row"), capacity, n_partitions, exchanges
    )
    packed = partial.join(placements.drop("length"), "item").select(
        "row.*", "sequence_id", "offset", "gap"
    )
    return packed.union(full.selectExpr("row.*", "item", "0L", "0L"))


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return the concatenated ``ids`` and the piece start ``offsets`` for each ``sequence_id``."""
    parts = packed.groupBy("sequence_id").agg(
        expr("sort_array(collect_list((offset, ids))) AS parts")
    )
    return parts.selectExpr(
        "sequence_id",
        "aggregate(parts, X'', (ids, part) -> concat(ids, part.ids)) AS ids",
        "parts.offset AS offsets",
    )


def best_fit_decreasing(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's bin id (the index of the bin's first item) and its offset in that bin."""
    bin_ids = np.zeros(len(lengths), np.int64)
    offsets = np.zeros(len(lengths), np.int64)
    bins_by_free_space: dict[int, list[int]] = defaultdict(list)
    # Bit n is set while some bin has exactly n units of free space.
    free_space_mask = 0
    order = np.argsort(-lengths, kind="stable")
    for item_idx, length in zip(order.tolist(), lengths[order].tolist()):
        if fit_mask := free_space_mask >> length:
            free_space = length + (fit_mask & -fit_mask).bit_length() - 1
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        else:
            free_space, bin_id = capacity, item_idx
        bin_ids[item_idx], offsets[item_idx] = bin_id, capacity - free_space
        bins_by_free_space[free_space - length].append(bin_id)
        free_space_mask |= 1 << (free_space - length)
    return bin_ids, offsets


def bin_count_lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the bin count (Fekete and Schepers, "New Classes of Fast Lower Bounds", 2001).

    A dual feasible function transforms lengths so that any set that fits in one bin still fits. This
    evaluates the identity and the staircase functions, each composed with every rounding that drops
    lengths below a threshold and counts those within that threshold of the capacity as a full bin.
    """
    sizes, counts = np.unique(lengths, return_counts=True)
    thresholds = np.append(sizes[2 * sizes <= capacity], 0)
    low_idx = np.searchsorted(sizes, thresholds)
    high_idx = np.searchsorted(sizes, capacity - thresholds, "right")
    full_bins = len(lengths) - lengths_to_offsets(counts)[high_idx]
    functions = [(sizes, capacity)]
    for k in range(1, _NUM_DUAL_FEASIBLE_FUNCTIONS + 1):
        steps, remainder = np.divmod((k + 1) * sizes, capacity)
        functions.append(
            (np.where(remainder == 0, k * sizes, steps * capacity), k * capacity)
        )
    best_bound = 0
    for values, scaled_capacity in functions:
        prefix_sums = lengths_to_offsets(values * counts)
        best_bound = max(
            best_bound,
            (
                full_bins
                - (prefix_sums[low_idx] - prefix_sums[high_idx]) // scaled_capacity
            ).max(),
        )
    return int(best_bound)


def _assign_to_sequences(
    items: DataFrame, capacity: int, n_partitions: int, exchanges: int
) -> DataFrame:
    def pack_partition(pdf: pd.DataFrame) -> pd.DataFrame:
        return _with_optimality_gap(_pack_rows(pdf, capacity), capacity)

    def repack_pool(pdf: pd.DataFrame) -> pd.DataFrame:
        return _repack_pool(pdf.drop(columns="pool"), capacity)

    snapshots = Snapshots(items.sparkSession)
    metrics = {
        "sequences": "count_if(offset = 0)",
        "uncertified": "coalesce(avg(int(gap > 0)), 0)",
    }
    partitioned = items.withColumn(
        "partition", pmod(xxhash64("item"), lit(n_partitions))
    )
    placements = snapshots.save(
        partitioned.groupBy("partition").applyInPandas(
            pack_partition, _PLACEMENT_SCHEMA
        ),
        **metrics,
    )
    for iteration in range(exchanges):
        prev_count = snapshots.measures["sequences"]
        n_with_gap = round(snapshots.measures["uncertified"] * n_partitions)
        if n_with_gap < 2:
            break
        pool_id = pmod(
            xxhash64("partition", lit(iteration)),
            lit(math.ceil(n_with_gap / _PARTITIONS_PER_POOL)),
        )
        pools = placements.where("gap > 0").withColumn("pool", pool_id).groupBy("pool")
        repacked = pools.applyInPandas(repack_pool, _PLACEMENT_SCHEMA)
        placements = snapshots.save(
            placements.where("gap = 0").union(repacked), **metrics
        )
        if snapshots.measures["sequences"] == prev_count:
            break
    return placements


def _pack_rows(pdf: pd.DataFrame, capacity: int) -> pd.DataFrame:
    """Pack rows into sequences. Each takes its first piece's id, so ids stay unique across partitions."""
    pdf = pdf.sort_values("item")
    bin_ids, offsets = best_fit_decreasing(pdf["length"].to_numpy(), capacity)
    return pdf.assign(sequence_id=pdf["item"].to_numpy()[bin_ids], offset=offsets)


def _with_optimality_gap(pdf: pd.DataFrame, capacity: int) -> pd.DataFrame:
    return pdf.assign(
        gap=pdf["sequence_id"].nunique()
        - bin_count_lower_bound(pdf["length"].to_numpy(), capacity)
    )


def _repack_pool(pool: pd.DataFrame, capacity: int) -> pd.DataFrame:
    """Repack a pool's partially filled sequences and, if their count drops, rebalance its partitions."""
    is_full = pool.groupby("sequence_id")["length"].transform("sum") == capacity
    repacked = _pack_rows(pool[~is_full], capacity)
    if repacked["sequence_id"].nunique() >= pool["sequence_id"][~is_full].nunique():
        return pool
    pool, partitions = pd.concat([pool[is_full], repacked]), np.unique(
        pool["partition"]
    )
    pool["partition"] = partitions[
        pool.groupby("sequence_id").ngroup() % len(partitions)
    ]
    return pd.concat(
        _with_optimality_gap(pdf, capacity) for _, pdf in pool.groupby("partition")
    )
