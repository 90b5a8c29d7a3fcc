"""Exact percentiles of large groups, using histogram-based selection instead of a full sort."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from playmart.functions.times import bucket_index
from playmart.operators.joins import skew_join
from playmart.operators.relational import count_per_key
from playmart.warehouse import materialize


def exact_percentiles(
    df: DataFrame,
    key: str,
    value_col: str,
    percentiles: Sequence[int],
    bin_width: int = 2**20,
) -> DataFrame:
    """Return the integer `value_col` at 1-based rank ceil(n * percent / 100), per key and ``percent``.

    A histogram with bins of `bin_width` locates the bin containing each rank. A second pass counts
    each distinct value in those bins only, so no task sorts more than `bin_width` values.
    Null values are ignored.
    """
    binned_df = df.filter(f"{value_col} IS NOT NULL").select(
        key, value_col, bucket_index(value_col, bin_width).alias("bin")
    )
    histogram_df = count_per_key(binned_df, [key, "bin"], "n").selectExpr(
        "*",
        f"sum(n) OVER (PARTITION BY {key} ORDER BY bin) - n AS below",
        f"sum(n) OVER (PARTITION BY {key}) AS total",
    )
    target_bins_df = (
        histogram_df.selectExpr(
            "*", f"explode(array({', '.join(map(str, percentiles))})) AS percent"
        )
        .selectExpr("*", "(total * percent + 99) div 100 - below AS position")
        .filter("position BETWEEN 1 AND n")
        .select(key, "bin", "percent", "position")
    )
    candidates_df = skew_join(
        binned_df,
        materialize(target_bins_df),
        [key, "bin"],
        "inner",
        spread_by=value_col,
    )
    return (
        count_per_key(candidates_df, [key, "percent", "position", value_col], "n")
        .selectExpr(
            "*",
            f"sum(n) OVER (PARTITION BY {key}, percent ORDER BY {value_col}) AS reached",
        )
        .filter("position BETWEEN reached - n + 1 AND reached")
        .select(key, "percent", value_col)
    )
