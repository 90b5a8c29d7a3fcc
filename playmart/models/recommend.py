"""Top-k recommendations of songs that a user has not played yet.

Users are assigned to a few taste clusters, each with its own probability distribution over songs.
Fitting this mixture model is linear in the number of plays. A user's score for a song is its
probability in their cluster, boosted for the artists they play. All users therefore share the same
song ranking within a cluster, and within each artist in a cluster. The exact top k can be taken from
the top of those rankings, without scoring every user-song pair.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, desc, expr, lit

from playmart.operators.joins import skew_join
from playmart.operators.relational import count_per_key, top_k_per_key, union_all
from playmart.operators.sequences import with_global_row_number
from playmart.warehouse import Snapshots, materialize

log = logging.getLogger(__name__)

# Pseudocount per song used to smooth each cluster's probabilities, distributed by overall popularity.
_SMOOTHING_PER_SONG = 0.25
_CONVERGENCE_THRESHOLD = 0.02
_RANKING_PAGE_SIZE = 4096


class Recommender:
    """A song recommender trained on the `songplays` rows with a non-null user and song.

    Args:
        top_k: Number of songs to recommend per user.
        num_clusters: Number of taste clusters.
        max_iterations: Maximum number of iterations that reassign users to their most likely cluster.
        artist_weight: Weight of a user's artist affinity relative to their taste cluster.
    """

    def __init__(
        self,
        songplays: DataFrame,
        top_k: int = 10,
        num_clusters: int = 16,
        max_iterations: int = 5,
        artist_weight: float = 0.15,
    ) -> None:
        self._places = top_k
        self._tastes = num_clusters
        self._passes = max_iterations
        self._artist_weight = artist_weight
        plays = songplays.filter("user_id IS NOT NULL AND song_id IS NOT NULL")
        self._history = materialize(
            count_per_key(plays, ["user_id", "song_id"], "plays")
        )
        self._users = self._history.groupBy("user_id").agg(
            expr("count(*) AS songs"), expr("sum(plays) AS all_plays")
        )
        song_artists = plays.groupBy("song_id").agg(expr("min(artist_id) AS artist_id"))
        snapshots = Snapshots(songplays.sparkSession)
        self._songs = snapshots.save(
            count_per_key(self._history, ["song_id"], "listeners").join(
                song_artists, "song_id"
            ),
            prior=f"greatest(count(*), 1) * {_SMOOTHING_PER_SONG}D",
            listens="coalesce(sum(listeners), 1)",
        )
        self._prior = snapshots.measures["prior"]
        self._prior_per_listen = self._prior / snapshots.measures["listens"]

    def recommend(self) -> DataFrame:
        """Return each user's top unplayed songs as ``user_id``, ``place``, ``song_id`` and ``score``."""
        users, cluster_sizes_sql = self._learn_tastes()
        listens = self._listens(users)
        song_probs = (
            self._songs.join(self._song_counts(listens), "song_id")
            .selectExpr("song_id", "artist_id", "posexplode(counts) AS (taste, count)")
            .selectExpr(
                "song_id",
                "artist_id",
                "taste",
                f"count / {cluster_sizes_sql}[taste] AS chance",
            )
        )
        song_probs = materialize(song_probs)
        artist_listens = skew_join(
            listens,
            self._songs,
            "song_id",
            spread_by="user_id",
            keys_from=self._history,
        )
        artist_affinity = artist_listens.groupBy("user_id", "taste", "artist_id").agg(
            expr("count(*) AS songs"), expr("sum(plays) / max(all_plays) AS share")
        )
        boosted_score_sql = (
            f"chance * (1 + {self._artist_weight}D * share / chart_chance)"
        )
        cluster_candidates = self._chart_tops(users, song_probs, ["taste"], "chance")
        artist_candidates = self._chart_tops(
            artist_affinity, song_probs, ["taste", "artist_id"], boosted_score_sql
        )
        return self._best_unplayed(union_all([cluster_candidates, artist_candidates]))

    def baseline(self) -> DataFrame:
        """Return popularity-only recommendations as a baseline for evaluating the model."""
        popularity = self._songs.selectExpr(
            "song_id", "0 AS taste", "double(listeners) AS chance"
        )
        all_users = self._users.withColumn("taste", lit(0))
        return self._best_unplayed(
            self._chart_tops(all_users, popularity, ["taste"], "chance")
        )

    def _learn_tastes(self) -> tuple[DataFrame, str]:
        """Fit the clusters and return each user's ``taste`` and a SQL array of smoothed listens per cluster.

        Likelihoods use leave-one-out counts. Including a user's own listens would keep them from
        ever being reassigned.
        """
        cluster_ids = range(self._tastes)
        snapshots = Snapshots(self._history.sparkSession)
        totals_sql = ", ".join(
            f"coalesce(sum(if(taste = {n}, songs, 0)), 0)" for n in cluster_ids
        )

        def save_assignments(users: DataFrame) -> tuple[DataFrame, str]:
            saved = snapshots.save(
                users,
                sizes=f"array({totals_sql})",
                moved="coalesce(avg(int(moved)), 0)",
            )
            return (
                saved,
                f"array({', '.join(f'{n + self._prior!r}D' for n in snapshots.measures['sizes'])})",
            )

        random_cluster_sql = f"int(pmod(xxhash64(user_id), {self._tastes})) AS taste"
        users, cluster_sizes_sql = save_assignments(
            self._users.selectExpr("*", random_cluster_sql, "true AS moved")
        )
        for _ in range(self._passes):
            listens = self._listens(users)
            counts = materialize(self._song_counts(listens))
            listens_with_counts = skew_join(
                listens, counts, "song_id", spread_by="user_id", keys_from=self._history
            )
            log_counts_sql = ", ".join(
                f"sum(ln(counts[{n}] - int(taste = {n})))" for n in cluster_ids
            )
            log_likelihood_sql = f"round(logs[n] - songs * ln({cluster_sizes_sql}[n] - if(taste = n, songs, 0)), 6)"
            best_cluster_sql = f"array_max(transform(sequence(0, {cluster_ids[-1]}), n -> ({log_likelihood_sql}, n AS n))).n"
            users, cluster_sizes_sql = save_assignments(
                listens_with_counts.groupBy("user_id", "songs", "all_plays", "taste")
                .agg(expr(f"array({log_counts_sql}) AS logs"))
                .selectExpr("*", f"{best_cluster_sql} AS best")
                .selectExpr(
                    *self._users.columns, "best AS taste", "best <> taste AS moved"
                )
            )
            if snapshots.measures["moved"] < _CONVERGENCE_THRESHOLD:
                break
        return users, cluster_sizes_sql

    def _listens(self, users: DataFrame) -> DataFrame:
        return skew_join(self._history, users, "user_id", spread_by="song_id")

    def _song_counts(self, listens: DataFrame) -> DataFrame:
        """Return each song's smoothed listener ``counts`` per cluster."""
        count_exprs = (
            f"count_if(taste = {n}) + count(*) * {self._prior_per_listen!r}D"
            for n in range(self._tastes)
        )
        return listens.groupBy("song_id").agg(
            expr(f"array({', '.join(count_exprs)}) AS counts")
        )

    def _chart_tops(
        self,
        users: DataFrame,
        song_probs: DataFrame,
        group_cols: Sequence[str],
        score_sql: str,
    ) -> DataFrame:
        """Generate scored candidates from the top-ranked songs in each of a user's groups.

        Takes enough songs to leave k candidates even if all the user's played songs are among them.
        """
        ranked = materialize(
            with_global_row_number(
                song_probs, [*map(asc, group_cols), desc("chance"), asc("song_id")]
            )
        )
        group_bounds = ranked.groupBy(*group_cols).agg(
            expr("min(position) AS top"),
            expr("max(position) AS bottom"),
            expr("sum(chance) AS chart_chance"),
        )
        pages = (
            skew_join(users, group_bounds, group_cols, "inner", spread_by="user_id")
            .selectExpr("*", f"least(top + songs + {self._places - 1}, bottom) AS last")
            .selectExpr(
                "*", f"explode(sequence(top, last, {_RANKING_PAGE_SIZE})) AS first"
            )
        )
        positions = pages.repartition("user_id", "first").selectExpr(
            "*",
            f"explode(sequence(first, least(first + {_RANKING_PAGE_SIZE - 1}, last))) AS position",
        )
        songs = ranked.select("position", "song_id", "chance")
        candidates = skew_join(
            positions, songs, "position", "inner", spread_by="user_id"
        )
        return candidates.selectExpr("user_id", "song_id", f"{score_sql} AS score")

    def _best_unplayed(self, candidates: DataFrame) -> DataFrame:
        unplayed = (
            union_all([candidates, self._history])
            .groupBy("user_id", "song_id")
            # Round so that floating-point summation order does not affect tie-breaking.
            .agg(
                expr("round(max(score), 14) AS score"),
                expr("count(plays) > 0 AS played"),
            )
            .filter("NOT played")
        )
        top_songs = top_k_per_key(
            unplayed, ["user_id"], "score", self._places, ["song_id"]
        )
        return top_songs.select("user_id", "place", "song_id", "score")


def report_hits(
    holdout_songplays: DataFrame, **recommendations: DataFrame
) -> dict[str, int]:
    """Log and return, per named recommendation set, how many user-song pairs appear in the holdout plays."""
    join_keys = ["user_id", "song_id"]
    recommended = union_all(
        df.selectExpr(f"'{name}' AS name", *join_keys)
        for name, df in recommendations.items()
    )
    matched = recommended.join(
        holdout_songplays.select(join_keys).distinct(), join_keys, "left_semi"
    )
    hits = matched.selectExpr(
        *(f"count_if(name = '{name}') AS {name}" for name in recommendations)
    ).first()
    log.info("recommendations that were played later: %s", hits.asDict())
    return hits.asDict()
