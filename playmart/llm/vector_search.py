"""Exact maximum inner product search (MIPS) over vectors bucketed by norm.

This follows Teflioudi et al., "LEMP: Fast Retrieval of Large Entries in a Matrix Product" (2015). The
highest-norm vectors give each query a lower bound (``floor``) on its k-th best score. A query is only
routed to the norm tiers that can reach that bound, where it scans the buckets in descending norm order.
The bound divided by both norms is the minimum cosine similarity required in a bucket. Above 1 the
bucket is skipped. Near 1, coordinate-based pruning works best; otherwise norm-based pruning does.
The remaining candidates are scored exactly, which tightens the bound for the next bucket.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    element_at,
    explode,
    floor,
    from_json,
    lit,
    log2,
)
from pyspark.sql.types import IntegralType

from playmart.llm.batches import (
    run_start_mask,
    map_batches,
    slice_by_size,
    concat_ranges,
)
from playmart.operators.relational import top_k, top_k_per_key
from playmart.warehouse import materialize

_SEED_VECTORS = 1024
_BANDS_PER_DOUBLING = 8
_QUERY_BATCH_SIZE = 512
_MAX_BATCH_ELEMENTS = 1 << 20
_FOCUS_COORDINATES = 4
_COORDINATE_COSINE = 0.8
# Cost of a single vector lookup, roughly, relative to one inner product in a matrix multiplication.
_LOOKUP_COST = 8
# Bounds are relaxed by a margin well above any floating-point rounding error.
_TOLERANCE = 1e-9
_ANGLE_TOLERANCE = 1e-6
_INT64_INFO = np.iinfo(np.int64)

Pairs = tuple[np.ndarray, np.ndarray]


def find_top_k_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    *,
    block_rows: int = 32_768,
    bucket_rows: int = 1024,
) -> DataFrame:
    """Return each query's top `k` inner products as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding``. A query never matches its own id, and ties go to the
    smaller id. If both inputs are integral, scores are exact integers clamped to the 64-bit range;
    otherwise they are doubles. Each task holds about `block_rows` queries and as many vectors.

    Rows with a null id, a null vector, or a null or non-finite component or norm are dropped. Vectors
    with fewer dimensions are zero-padded. Duplicate ids keep their lexicographically greatest vector.
    The result is empty if either input is empty, and other columns are ignored.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    element_types = [
        df.schema["embedding"].dataType.elementType for df in (queries, vectors)
    ]
    sql_type = (
        "bigint"
        if all(isinstance(dtype, IntegralType) for dtype in element_types)
        else "double"
    )
    # Among identical vectors only the k smallest ids can be returned, plus one to replace a self-match.
    candidates = top_k_per_key(
        _select_valid_vectors(vectors, sql_type),
        ["vector"],
        "norm",
        k + 1,
        tie_break=["id"],
    )
    items = materialize(candidates.drop("place"))
    bounded_queries = materialize(
        _with_score_lower_bounds(
            _select_valid_vectors(queries, sql_type), items, k, sql_type, bucket_rows
        )
    )
    n_blocks = max(math.ceil(bounded_queries.count() / block_rows), 1)
    tiers = _assign_norm_tiers(items, block_rows)

    item_tier = element_at(
        F.filter(tiers, lambda tier: tier.longest >= col("norm")), -1
    )
    replicated_items = items.withColumn("tier", item_tier).selectExpr(
        *items.columns,
        "tier.first + pmod(xxhash64(id), tier.parts) AS part",
        f"explode(sequence(0L, {n_blocks - 1})) AS block",
    )
    reachable_tiers = F.filter(
        tiers,
        lambda tier: tier.longest * col("norm") * (1 + _TOLERANCE) >= col("floor"),
    )
    routed_queries = bounded_queries.withColumn(
        "tier", explode(reachable_tiers)
    ).selectExpr(
        *bounded_queries.columns,
        "explode(sequence(tier.first, tier.first + tier.parts - 1)) AS part",
        f"pmod(xxhash64(id), {n_blocks}) AS block",
    )

    def search_cogroup(query_table: pa.Table, item_table: pa.Table) -> pa.Table:
        query_vectors = Vectors.of(query_table)
        floors = query_table["floor"].to_numpy().copy()
        query_idx, vec_id, score = search(
            query_vectors, floors, Vectors.of(item_table), k, bucket_rows
        )
        return pa.table(
            {"query_id": query_vectors.ids[query_idx], "vec_id": vec_id, "score": score}
        )

    cogrouped = routed_queries.groupBy("part", "block").cogroup(
        replicated_items.groupBy("part", "block")
    )
    matches = cogrouped.applyInArrow(
        search_cogroup, f"query_id bigint, vec_id bigint, score {sql_type}"
    )
    top_matches = top_k_per_key(matches, ["query_id"], "score", k, tie_break=["vec_id"])
    return top_matches.select("query_id", col("place").alias("rank"), "vec_id", "score")


class Vectors(NamedTuple):
    ids: np.ndarray
    norms: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, batch: pa.Table | pa.RecordBatch) -> Vectors:
        dims = pc.list_value_length(batch["vector"]).to_numpy()
        flat_values = pc.list_flatten(batch["vector"]).to_numpy()
        values = np.zeros((len(dims), dims.max(initial=1)), flat_values.dtype)
        values[np.arange(values.shape[1]) < dims[:, None]] = flat_values
        return cls(batch["id"].to_numpy(), batch["norm"].to_numpy(), values)

    def only(self, indexer: np.ndarray | slice) -> Vectors:
        return Vectors(*(column[indexer] for column in self))

    def as_wide_as(self, other: Vectors) -> Vectors:
        padding = other.values.shape[1] - self.values.shape[1]
        return (
            self._replace(values=np.pad(self.values, [(0, 0), (0, padding)]))
            if padding > 0
            else self
        )

    def angles(self) -> np.ndarray:
        """Return the angle between each vector and each coordinate axis."""
        return np.arccos(
            np.clip(
                self.values / np.where(self.norms > 0, self.norms, 1)[:, None], -1, 1
            )
        )


def search(
    queries: Vectors, floors: np.ndarray, items: Vectors, k: int, bucket_rows: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the query index, item id and score of each query's top `k` items that meet its lower bound.

    The lower bounds in `floors` are raised in place to each query's k-th best score.
    """
    queries, items = queries.as_wide_as(items), items.as_wide_as(queries).only(
        np.argsort(-items.norms)
    )
    top_matches = (
        np.zeros(0, np.int64),
        np.zeros(0, np.int64),
        np.zeros(0, items.values.dtype),
    )
    for start in range(0, len(items.ids), bucket_rows):
        bucket = items.only(slice(start, start + bucket_rows))
        matches = [top_matches]
        for query_idx, item_idx in _generate_candidates(queries, floors, bucket):
            not_self = queries.ids[query_idx] != bucket.ids[item_idx]
            query_idx = query_idx[not_self]
            item_idx = item_idx[not_self]
            matches.append(
                _top_k_per_query(
                    query_idx,
                    bucket.ids[item_idx],
                    _compute_inner_products(queries, query_idx, bucket, item_idx),
                    k,
                )
            )
        top_matches = query_idx, _, score = _top_k_per_query(
            *map(np.concatenate, zip(*matches)), k
        )
        is_kth = (_rank_within_groups(query_idx) == k - 1) & (score != _INT64_INFO.min)
        np.maximum.at(floors, query_idx[is_kth], score[is_kth])
    return top_matches


def _generate_candidates(
    queries: Vectors, floors: np.ndarray, bucket: Vectors
) -> Iterator[Pairs]:
    """Generate candidate pairs, choosing each query's pruning method by its cosine threshold for the bucket."""
    upper_bounds = queries.norms * bucket.norms[0] * (1 + _TOLERANCE)
    active_idx = np.flatnonzero(floors <= upper_bounds)
    min_cosines = np.divide(
        floors,
        upper_bounds,
        out=np.full(len(floors), -1.0),
        where=(floors > 0) & (upper_bounds > 0),
    )
    prefix_lengths = np.searchsorted(
        -bucket.norms, -min_cosines * bucket.norms[0], side="right"
    )
    high_cosine_idx = active_idx[min_cosines[active_idx] >= _COORDINATE_COSINE]
    handled_idx, pairs = _prune_by_coordinates(
        queries,
        high_cosine_idx,
        min_cosines[high_cosine_idx],
        prefix_lengths[high_cosine_idx],
        bucket,
    )
    return chain(
        pairs,
        _by_length(
            queries,
            np.setdiff1d(active_idx, handled_idx),
            floors,
            prefix_lengths,
            bucket,
        ),
    )


def _prune_by_coordinates(
    queries: Vectors,
    asking: np.ndarray,
    min_cosines: np.ndarray,
    long_enough: np.ndarray,
    bucket: Vectors,
) -> tuple[np.ndarray, list[Pairs]]:
    """Return the query indices for which coordinate pruning beats norm pruning, and their candidates.

    `asking` holds the query indices to try, and `long_enough` their candidate counts under norm pruning.
    The angle between two vectors bounds the difference between their angles to any axis.
    """
    if not len(asking):
        return asking, []
    query_angles = queries.only(asking).angles()
    item_angles = bucket.angles()
    max_angles = np.arccos(min_cosines) + _ANGLE_TOLERANCE
    focus_axes = np.argsort(-np.abs(query_angles - np.pi / 2), axis=1)[
        :, :_FOCUS_COORDINATES
    ]
    handled_idx, pairs = [], []
    for axis in np.unique(focus_axes[:, 0]):
        group_idx = np.flatnonzero(focus_axes[:, 0] == axis)
        order = np.argsort(item_angles[:, axis])
        low, high = np.searchsorted(
            item_angles[order, axis],
            query_angles[group_idx, axis] + [[-1], [1]] * max_angles[group_idx],
        )
        is_cheaper = (high - low) * _LOOKUP_COST <= long_enough[group_idx]
        query_idx = np.repeat(group_idx[is_cheaper], (high - low)[is_cheaper])
        item_idx = order[concat_ranges(low[is_cheaper], (high - low)[is_cheaper])]
        for axes in focus_axes.T[1:]:
            in_range = (
                np.abs(
                    item_angles[item_idx, axes[query_idx]]
                    - query_angles[query_idx, axes[query_idx]]
                )
                <= max_angles[query_idx]
            )
            query_idx = query_idx[in_range]
            item_idx = item_idx[in_range]
        handled_idx.append(asking[group_idx[is_cheaper]])
        pairs.append((asking[query_idx], item_idx))
    return np.concatenate(handled_idx), pairs


def _by_length(
    queries: Vectors,
    asking: np.ndarray,
    floors: np.ndarray,
    long_enough: np.ndarray,
    bucket: Vectors,
) -> Iterator[Pairs]:
    """Yield candidates by multiplying queries with the bucket prefix whose norms can reach their lower bound."""
    asking = asking[np.argsort(long_enough[asking])]
    values = bucket.values.astype(float)
    for start in range(0, len(asking), _QUERY_BATCH_SIZE):
        batch_idx = asking[start : start + _QUERY_BATCH_SIZE]
        products = (
            queries.values[batch_idx].astype(float)
            @ values[: long_enough[batch_idx[-1]]].T
        )
        thresholds = (
            floors[batch_idx] - _TOLERANCE * queries.norms[batch_idx] * bucket.norms[0]
        )
        query_idx, item_idx = np.nonzero(products >= thresholds[:, None])
        yield batch_idx[query_idx], item_idx


def _compute_inner_products(
    queries: Vectors, query: np.ndarray, items: Vectors, item: np.ndarray
) -> np.ndarray:
    scores = np.zeros(len(query), items.values.dtype)
    for chunk in slice_by_size(
        np.full(len(query), items.values.shape[1]), _MAX_BATCH_ELEMENTS
    ):
        scores[chunk] = (queries.values[query[chunk]] * items.values[item[chunk]]).sum(
            axis=1
        )
    if scores.dtype == np.int64:
        for pair in np.flatnonzero(queries.norms[query] * items.norms[item] >= 2.0**62):
            exact_score = queries.values[query[pair]].astype(object) @ items.values[
                item[pair]
            ].astype(object)
            scores[pair] = min(max(exact_score, _INT64_INFO.min), _INT64_INFO.max)
    return scores


def _top_k_per_query(
    query: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    """Return the top `k` rows per query, grouped by query and sorted by descending score."""
    order = np.lexsort([~ids, scores, query])[::-1]
    order = order[_rank_within_groups(query[order]) < k]
    return query[order], ids[order], scores[order]


def _rank_within_groups(group_keys: np.ndarray) -> np.ndarray:
    positions = np.arange(len(group_keys))
    return positions - np.maximum.accumulate(
        np.where(run_start_mask(group_keys), positions, 0)
    )


def _select_valid_vectors(df: DataFrame, number: str) -> DataFrame:
    """Return one valid ``vector`` and its ``norm`` per ``id``. The infinity check also drops null and NaN norms."""
    norm_sql = "sqrt(aggregate(vector, 0D, (total, x) -> total + double(x) * x))"
    typed_df = df.selectExpr(
        "bigint(vec_id) AS id", f"CAST(embedding AS array<{number}>) AS vector"
    )
    valid_df = typed_df.filter(f"id IS NOT NULL AND {norm_sql} < double('infinity')")
    return (
        valid_df.groupBy("id")
        .agg(F.max("vector").alias("vector"))
        .selectExpr("*", f"{norm_sql} AS norm")
    )


def _with_score_lower_bounds(
    queries: DataFrame, items: DataFrame, k: int, number: str, bucket_rows: int
) -> DataFrame:
    """Add ``floor``, each query's k-th best score against a fixed number of the highest-norm vectors."""
    seed_table = top_k(
        items, "norm", max(_SEED_VECTORS, k + 1), tie_break=["id"]
    ).toArrow()
    seeds = queries.sparkSession.sparkContext.broadcast(Vectors.of(seed_table))

    def add_lower_bounds(batch: pa.RecordBatch) -> list:
        floors = np.full(batch.num_rows, -np.inf)
        # Use small buckets: the first one has no lower bound to prune with and is scored in full.
        search(Vectors.of(batch), floors, seeds.value, k, max(bucket_rows // 8, 1))
        return [*batch.columns, floors]

    return map_batches(
        queries,
        add_lower_bounds,
        f"id bigint, vector array<{number}>, norm double, floor double",
    )


def _assign_norm_tiers(items: DataFrame, block_rows: int) -> Column:
    """Return norm tiers in descending order, each with ``parts`` hash partitions numbered from ``first``.

    Tiers are built from narrow norm bands. The range of a double bounds the number of bands collected.
    """
    band = floor(log2("norm") * _BANDS_PER_DOUBLING)
    bands = (
        items.groupBy(band)
        .agg(F.max("norm").alias("longest"), count("*").alias("size"))
        .collect()
    )
    parallelism = items.sparkSession.sparkContext.defaultParallelism
    partition_rows = min(
        block_rows, math.ceil(sum(band.size for band in bands) / parallelism)
    )
    tiers, tier_rows = [], 0
    for band in sorted(bands, key=lambda band: -band.longest):
        if not tiers or tier_rows >= partition_rows:
            first_partition = tiers[-1]["first"] + tiers[-1]["parts"] if tiers else 0
            tiers.append({"longest": band.longest, "first": first_partition})
            tier_rows = 0
        tier_rows += band.size
        tiers[-1]["parts"] = math.ceil(tier_rows / partition_rows)
    return from_json(
        lit(json.dumps(tiers)),
        "array<struct<longest double, first bigint, parts bigint>>",
    )
