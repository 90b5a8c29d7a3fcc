"""Song transitions, PageRank and similarity, derived from play order within sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from playmart.operators.graphs import pagerank
from playmart.operators.joins import skew_join
from playmart.operators.relational import count_per_key, top_k_per_key
from playmart.operators.sequences import with_lag_lead, with_next_values
from playmart.warehouse import materialize


def _deduplicate_plays(songplays: DataFrame) -> DataFrame:
    """Keep one song (``src``) per session and timestamp, removing join fan-out from shared titles."""
    grouped_plays = songplays.filter("song_id IS NOT NULL").groupBy(
        "session_id", "start_time"
    )
    return grouped_plays.agg(expr("min(song_id) AS src"))


def count_song_transitions(songplays: DataFrame) -> DataFrame:
    """Count in-session transitions from one song (``src``) to a different one (``dst``) as ``weight``.

    Plays without a song id are skipped.
    """
    plays = _deduplicate_plays(songplays)
    transitions = with_lag_lead(
        plays, ["session_id"], ["start_time"], following=["src"]
    )
    edges = transitions.selectExpr("src", "next_src AS dst").filter("src <> dst")
    return count_per_key(edges, ["src", "dst"], "weight")


def compute_song_pagerank(songplays: DataFrame) -> DataFrame:
    """Compute each song's PageRank ``score`` and weighted in-degree (``in_weight``) in the transition graph."""
    songs = _deduplicate_plays(songplays).selectExpr("src AS node").distinct()
    edges = materialize(count_song_transitions(songplays))
    in_weights = edges.groupBy(expr("dst AS node")).agg(
        expr("sum(weight) AS in_weight")
    )
    return (
        pagerank(songs, edges)
        .join(in_weights, "node", "left")
        .selectExpr("node AS song_id", "score", "coalesce(in_weight, 0) AS in_weight")
    )


def find_similar_songs(
    songplays: DataFrame, n_neighbours: int = 10, window: int = 3, smoothing: float = 10
) -> DataFrame:
    """Return each song's `n_neighbours` most similar songs by distance-weighted co-occurrence.

    This is a count-based skip-gram model. Two plays up to `window` apart in a session add 1 / distance
    to their songs' co-occurrence weight, so the cost is linear in plays rather than quadratic in session
    length. ``similarity`` is that weight divided by the geometric mean of both songs' totals, which
    corrects for popularity bias. `smoothing` is added to each total to discount chance co-occurrences
    of rare songs.
    """
    context_windows = with_next_values(
        _deduplicate_plays(songplays), ["session_id"], ["start_time"], "src", window
    )
    cooccurrences = materialize(
        context_windows.selectExpr("src", "posexplode(upcoming) AS (skipped, dst)")
        .filter("src <> dst")
        .selectExpr(
            "stack(2, src, dst, dst, src) AS (song_id, similar_song_id)", "skipped"
        )
        .groupBy("song_id", "similar_song_id")
        .agg(expr("sum(1 / (skipped + 1)) AS closeness"))
    )
    totals = materialize(
        cooccurrences.groupBy("song_id").agg(
            expr(f"sum(closeness) + {smoothing} AS total")
        )
    )
    neighbour_totals = totals.withColumnRenamed("song_id", "similar_song_id")
    # A song's own total is constant across its neighbours, so it can be applied after the top-k selection.
    partial_scores = skew_join(
        cooccurrences, neighbour_totals, "similar_song_id", spread_by="song_id"
    ).selectExpr(
        "song_id", "similar_song_id", "round(closeness / sqrt(total), 10) AS pull"
    )
    return (
        top_k_per_key(
            partial_scores, ["song_id"], "pull", n_neighbours, ["similar_song_id"]
        )
        .join(totals, "song_id")
        .selectExpr(
            "song_id", "place", "similar_song_id", "pull / sqrt(total) AS similarity"
        )
    )
