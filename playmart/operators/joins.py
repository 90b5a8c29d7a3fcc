"""Equi-joins that handle key skew on either side."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, lit

from playmart.operators.relational import top_k, union_all
from playmart.operators.sizing import fits_broadcast, is_skew_join_enabled
from playmart.session import get_shuffle_partitions

# Keys with more joined rows than this are salted. The session setting overrides the default.
ROWS_PER_SALT = 20_000
ROWS_PER_SALT_SETTING = "spark.playmart.rowsPerLane"

_SAMPLES_PER_SALT = 200

# Caps the broadcast list of hot keys. Any other key accounts for under 0.1% of the joined rows.
MAX_HOT_KEYS = 1000

# Together these cap the rows broadcast for popular keys at a few MB, regardless of table size.
MAX_POPULAR_KEYS = 20_000
_MAX_MATCHES_PER_POPULAR_KEY = 4

# A key is only worth broadcasting if it produces more joined rows than this.
_MIN_ROWS_PER_POPULAR_KEY = 10


def skew_join(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    *,
    spread_by: str | None = None,
    keys_from: DataFrame | None = None,
    fans_out: bool = False,
    materialized: bool = False,
    broadcast_popular: bool = False,
) -> DataFrame:
    """Compute ``left.join(right, on, how)`` without sending all rows of a hot key to one task.

    The right side is broadcast if its size is within the session's broadcast threshold. Otherwise
    both sides are shuffled, with the hot keys salted. Adaptive query execution (AQE) is not enough:
    it cannot split a join whose right side is aggregated on the join key, as in most lookups.

    Args:
        spread_by: Columns of `left` that vary within a key, hashed to compute the salt.
        keys_from: DataFrame to count keys in when `left` is expensive to compute: the plain table it
            derives from, or a sample from :func:`sample_keys`.
        fans_out: Whether `right` can also have any number of rows per key, so its keys must be counted.
        materialized: Whether `right` is materialized with one row per key, and `left` is not expected
            to be skewed. Key counting is then skipped, since AQE can split such a join.
        broadcast_popular: Whether to broadcast-join up to ``MAX_POPULAR_KEYS`` of the most frequent keys
            and shuffle only the rest. This costs an extra scan of both sides.
    """
    join_types = (
        ("inner", "left") if fans_out else ("inner", "left", "left_semi", "left_anti")
    )
    if how not in join_types:
        raise ValueError(f"this lookup is one of {join_types}, not {how!r}")
    keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(right):
        return left.join(broadcast(right), keys, how)
    if materialized and is_skew_join_enabled(left):
        return left.join(right, keys, how)
    left_keys_df = left if keys_from is None else keys_from
    right_keys_df = right if fans_out or broadcast_popular else None
    hot = find_hot_keys(
        left_keys_df,
        right_keys_df,
        keys,
        get_rows_per_salt(left.sparkSession),
        popular_too=broadcast_popular,
    )
    if "_weight" in left_keys_df.columns or broadcast_popular:
        # Collect the hot keys once: both sides must use the same list, and recomputing could change it.
        hot = left.sparkSession.createDataFrame(hot.toArrow(), hot.schema)
    join_fn = _split_join if broadcast_popular else salted_join
    return join_fn(left, right, keys, how, hot, spread_by)


def _split_join(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    how: str,
    hot: DataFrame,
    spread_by: str | None,
) -> DataFrame:
    """Use a broadcast join for `hot` keys with few matches, and a salted join for all other keys."""
    low_fanout_df = hot.filter(f"_right <= {_MAX_MATCHES_PER_POPULAR_KEY}")
    popular_keys_df = broadcast(
        low_fanout_df.selectExpr(*(f"_hot_{key} AS {key}" for key in keys))
    )
    popular_left, popular_right = (
        side.join(popular_keys_df, keys, "left_semi") for side in (left, right)
    )
    other_left, other_right = (
        side.join(popular_keys_df, keys, "left_anti") for side in (left, right)
    )
    shuffled_df = salted_join(
        other_left,
        other_right,
        keys,
        how,
        hot.filter("_lanes * _shards > 1"),
        spread_by,
    )
    return popular_left.join(broadcast(popular_right), keys, how).unionByName(
        shuffled_df
    )


def get_rows_per_salt(spark: SparkSession) -> int:
    return int(spark.conf.get(ROWS_PER_SALT_SETTING, str(ROWS_PER_SALT)))


def sample_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return a weighted key sample for detecting hot keys when an exact count would shuffle most rows."""
    fraction = min(_SAMPLES_PER_SALT / get_rows_per_salt(df.sparkSession), 1.0)
    return (
        df.select(*keys)
        .sample(fraction, seed=0)
        .withColumn("_weight", lit(1 / fraction))
    )


def find_hot_keys(
    left: DataFrame,
    right: DataFrame | None,
    keys: Sequence[str],
    rows_per_lane: int = ROWS_PER_SALT,
    *,
    popular_too: bool = False,
) -> DataFrame:
    """Return the top ``MAX_HOT_KEYS`` keys by joined row count, among those above `rows_per_lane`.

    ``_lanes`` and ``_shards`` are the numbers of left and right salt buckets for each key. Left buckets
    grow only with the square root of the match count, since the matches are replicated to each one.
    With `popular_too`, keys that fit in one bucket are also included, up to ``MAX_POPULAR_KEYS`` in total.
    """
    threshold, limit = (
        (_MIN_ROWS_PER_POPULAR_KEY, MAX_POPULAR_KEYS)
        if popular_too
        else (rows_per_lane, MAX_HOT_KEYS)
    )
    weight = "_weight" if "_weight" in left.columns else "1"
    sides = [left.selectExpr(*keys, f"{weight} AS _left", "0 AS _right")]
    if right is not None:
        sides.append(
            right.dropna(subset=keys).selectExpr(*keys, "0 AS _left", "1 AS _right")
        )
    counts_df = (
        union_all(sides)
        .groupBy(*keys)
        .agg(
            expr("greatest(sum(_left), 1) AS _left"),
            expr("greatest(sum(_right), 1) AS _right"),
        )
    )
    hot_keys_df = counts_df.selectExpr("*", "double(_left) * _right AS _work").filter(
        f"_work > {threshold}"
    )
    # Salt buckets are hashed to partitions, so an even distribution needs several per partition.
    max_left_buckets = 8 * get_shuffle_partitions(left.sparkSession)
    bucket_counts_df = hot_keys_df.selectExpr(
        *(f"{key} AS _hot_{key}" for key in keys),
        "_work",
        "_right",
        f"ceil(_right / {rows_per_lane}) AS _shards",
        f"least(ceil(_left * sqrt(_right / _shards) / {rows_per_lane}), {max_left_buckets}) AS _lanes",
    )
    return top_k(
        bucket_counts_df, "_work", limit, tie_break=[f"_hot_{key}" for key in keys]
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    hot: DataFrame,
    spread_by: str | None = None,
) -> DataFrame:
    """Join with the `hot` keys salted on both sides, using one salt per pair of left and right buckets.

    Each row is replicated for every bucket of the other side, so each matching pair joins exactly
    once. A row's bucket depends only on its values and input partition, never on randomness or row
    order, so a retried task assigns the same salts as its first attempt.
    """
    is_hot_key = expr(" AND ".join(f"{key} <=> _hot_{key}" for key in keys))
    n_left = "coalesce(_lanes, 1)"
    n_right = "coalesce(_shards, 1)"

    def add_salt(
        df: DataFrame, offset: str, num_copies: str, stride: str, *flag_exprs: str
    ) -> DataFrame:
        return (
            df.join(broadcast(hot), is_hot_key, "left")
            .selectExpr("*", f"explode(sequence(0, {num_copies} - 1)) AS _copy")
            .selectExpr(
                *df.columns, *flag_exprs, f"{offset} + _copy * {stride} AS _cell"
            )
        )

    def bucket_sql(hash_cols: str, num_buckets: str) -> str:
        return f"if({num_buckets} = 1, 0, pmod(bigint(hash({hash_cols})) + spark_partition_id(), {num_buckets}))"

    left_bucket = bucket_sql(spread_by or "0", n_left)
    right_bucket = bucket_sql(", ".join(right.columns), n_right)
    salted_left = add_salt(
        left, f"{left_bucket} * {n_right}", n_right, "1", f"{n_right} > 1 AS _is_copied"
    )
    salted_right = add_salt(right, right_bucket, n_left, n_right, "true AS _is_match")
    joined_df = salted_left.join(salted_right, [*keys, "_cell"], how)
    if how == "left":
        # Drop unmatched replicas: a key with several right buckets has matches, even if one is empty.
        joined_df = joined_df.filter("_is_match OR NOT _is_copied")
    return joined_df.drop("_cell", "_is_copied", "_is_match")


def delete_matching(
    target: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    version: str | None = None,
    *,
    materialized: bool = False,
) -> DataFrame:
    """Return the rows of `target` whose key is not in `batch`. Keys containing a null never match.

    If `version` names a column on both sides, a batch row only deletes rows with a lower or null version.
    The batch is deduplicated before the join, unless it is `materialized` (see :func:`skew_join`).
    """
    skew_options = dict(
        spread_by=", ".join(target.columns), keys_from=sample_keys(target, keys)
    )
    if version is None:
        delete_keys_df = (
            batch.select(*keys) if materialized else batch.select(*keys).distinct()
        )
        retained_df = skew_join(
            target,
            delete_keys_df,
            keys,
            "left_anti",
            materialized=materialized,
            **skew_options,
        )
    else:
        latest_df = batch.groupBy(*keys).agg(F.max(version).alias("_newest"))
        retained_df = skew_join(target, latest_df, keys, **skew_options).filter(
            f"_newest IS NULL OR {version} >= _newest"
        )
    return retained_df.select(target.columns)


def find_unmatched(
    aggregated_df: DataFrame, reference_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of `aggregated_df` (one per key) with no null-safe key match in `reference_df`.

    The outer join is deliberate. Spark would push an anti-join below the aggregation on its left
    side, where it would process every row of a hot key instead of one.
    """
    known_keys_df = (
        reference_df.select(*keys)
        .distinct()
        .selectExpr("*", "true AS _found")
        .alias("known")
    )
    join_condition = expr(" AND ".join(f"given.{key} <=> known.{key}" for key in keys))
    joined_df = aggregated_df.alias("given").join(known_keys_df, join_condition, "left")
    return joined_df.filter("_found IS NULL").select("given.*")
