"""User segmentation by listening time of day."""

from __future__ import annotations

import math

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, expr

from playmart.functions.times import DAY_MS
from playmart.session import run_in_parallel, create_literal_df
from playmart.warehouse import materialize

# The four six-hour periods of the UTC day, starting at midnight.
DAY_PARTS = ("night", "morning", "afternoon", "evening")

_GRID_STEPS = 50


def compute_day_part_shares(songplays: DataFrame) -> DataFrame:
    """Return each user's share of plays in each day part."""
    day_part_sql = f"pmod(start_time, {DAY_MS}) div {DAY_MS // 4}"
    share_cols = [
        expr(f"avg(int({day_part_sql} = {n})) AS {part}")
        for n, part in enumerate(DAY_PARTS)
    ]
    return songplays.filter("user_id IS NOT NULL").groupBy("user_id").agg(*share_cols)


def segment(
    shares: DataFrame, k: int = 4, restarts: int = 4, tolerance: float = 1e-6
) -> tuple[DataFrame, DataFrame]:
    """Cluster users with k-means. Return `shares` with a ``segment`` column, and the centroids.

    After initialization, Lloyd's algorithm iterates over all users until no centroid moves by more
    than `tolerance`. Each centroid is then the mean of the users nearest to it.
    """
    centroids = _init_centroids(shares, k, restarts)
    while centroids:
        means = shares.groupBy(_nearest_centroid(centroids)).avg(*DAY_PARTS).collect()
        prev_centroids, centroids = centroids, sorted(
            (list(mean[1:]) for mean in means), reverse=True
        )
        if (
            len(prev_centroids) == len(centroids)
            and max(map(math.dist, prev_centroids, centroids)) <= tolerance
        ):
            break
    rows = [
        dict(zip(DAY_PARTS, centroid), segment=n)
        for n, centroid in enumerate(centroids)
    ]
    schema = "segment int, " + ", ".join(f"{part} double" for part in DAY_PARTS)
    return shares.select("*", _nearest_centroid(centroids)), create_literal_df(
        shares.sparkSession, rows, schema
    )


def _nearest_centroid(centroids: list[list[float]]) -> Column:
    def squared_distance_sql(centroid: list[float]) -> str:
        return " + ".join(
            f"pow({part} - {x!r}D, 2)" for part, x in zip(DAY_PARTS, centroid)
        )

    distances_sql = f"array({', '.join(map(squared_distance_sql, centroids)) or '0D'})"
    return expr(
        f"int(array_position({distances_sql}, array_min({distances_sql})) - 1) AS segment"
    )


def _init_centroids(shares: DataFrame, k: int, restarts: int) -> list[list[float]]:
    """Return initial centroids from the best of several k-means runs on binned shares.

    Each run fits the cells of a fine grid, weighted by user count, so its cost does not depend on
    the number of users.
    """
    bin_cols = [expr(f"int({part} * {_GRID_STEPS})") for part in DAY_PARTS]
    cells = shares.groupBy(*bin_cols).agg(
        expr("count(*) AS users"), *(avg(part).alias(part) for part in DAY_PARTS)
    )
    points = VectorAssembler(inputCols=list(DAY_PARTS), outputCol="features").transform(
        materialize(cells.select("users", *DAY_PARTS))
    )

    def fit(seed: int) -> KMeansModel:
        return KMeans(k=k, weightCol="users", seed=seed, maxIter=100).fit(points)

    centroids = [cell.features for cell in points.take(k + 1)]
    if len(centroids) > k:
        models = run_in_parallel(shares.sparkSession, fit, range(restarts))
        centroids = min(
            models, key=lambda model: model.summary.trainingCost
        ).clusterCenters()
    return sorted(
        ([float(x) for x in centroid] for centroid in centroids), reverse=True
    )
