"""Match each play to at most one song by title, artist and duration."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from playmart.functions.conditions import IS_PLAY
from playmart.functions.text import normalise_text
from playmart.operators.joins import skew_join
from playmart.operators.relational import count_per_key, union_all
from playmart.operators.sequences import RunningAggregate, with_running_aggregates
from playmart.warehouse import materialize


def match_plays(events: DataFrame, catalogue: DataFrame, crowd: int = 100) -> DataFrame:
    """Return one row per play with its best matching song's ids and the match type in ``matched_by``.

    Candidates share the play's title, ignoring case, whitespace and Unicode form. They are ranked by
    matching artist, then closest duration, then smallest ids. Each distinct track (title, artist and
    duration) is matched once, regardless of its play count.

    Args:
        crowd: Maximum catalogue records per title for pairwise comparison. Titles above this
            threshold are treated as hot keys and use a nearest-duration search instead.
    """
    plays = events.filter(IS_PLAY).selectExpr(
        "ts", "session_id", "user_id", "struct(song, artist, length) AS track"
    )
    ids = "struct(song_id, artist_id IS NULL AS no_artist, artist_id) AS ids"
    songs = _normalize_for_matching(
        catalogue.filter("song_id IS NOT NULL"), "title", "artist_name", "duration", ids
    )
    tracks = _normalize_for_matching(
        plays.select("track").distinct(),
        "track.song",
        "track.artist",
        "track.length",
        "track",
    )

    hot_titles = materialize(
        count_per_key(songs, ["name"], "n").filter(f"n > {crowd}").select("name")
    )
    non_hot_songs = skew_join(songs, hot_titles, "name", "left_anti", spread_by="ids")
    candidates = _all_candidates(tracks, non_hot_songs)
    if not hot_titles.isEmpty():
        hot_dfs = (
            skew_join(df, hot_titles, "name", "left_semi", spread_by="seconds")
            for df in (tracks, songs)
        )
        candidates = union_all([candidates, _nearest_candidates(*hot_dfs)])

    best_matches = candidates.groupBy("track").agg(
        expr("min((other_artist, difference, ids)) AS best")
    )
    matched_by = (
        "if(best IS NULL, 'none', if(best.other_artist, 'title', 'title_artist'))"
    )
    return skew_join(
        plays, materialize(best_matches), "track", spread_by="ts"
    ).selectExpr(
        "ts",
        "session_id",
        "user_id",
        "track.song",
        "best.ids.song_id",
        "best.ids.artist_id",
        f"{matched_by} AS matched_by",
    )


def _normalize_for_matching(
    df: DataFrame, title_col: str, artist_col: str, duration_col: str, extra_expr: str
) -> DataFrame:
    """Normalize tracks or songs to ``name``, ``artist`` and ``seconds``. Null durations become NaN to sort last."""
    return materialize(
        df.filter(f"{title_col} IS NOT NULL").select(
            normalise_text(title_col).alias("name"),
            normalise_text(artist_col).alias("artist"),
            expr(f"coalesce({duration_col}, double('NaN')) AS seconds"),
            expr(extra_expr),
        )
    )


def _all_candidates(tracks: DataFrame, songs: DataFrame) -> DataFrame:
    candidate_songs = songs.selectExpr(
        "name", "artist AS credit", "seconds AS duration", "ids"
    )
    return skew_join(
        tracks, candidate_songs, "name", "inner", spread_by="track"
    ).selectExpr(
        "track",
        "(artist = credit) IS NOT TRUE AS other_artist",
        "abs(duration - seconds) AS difference",
        "ids",
    )


def _nearest_candidates(tracks: DataFrame, songs: DataFrame) -> DataFrame:
    """Return a bounded set of candidates per track, however many songs share its title.

    Tracks and songs are sorted together by duration within blocks (``shelf``): one per title and one
    per title and artist. The best match in a block is the nearest shorter or nearest longer song.
    For a track of unknown or infinite duration, all songs at infinite distance tie, or all songs if
    there are none, so the tied song with the smallest ids on each side is also a candidate.
    """
    block_expr = "explode(array_distinct(array((name, artist), (name, string(NULL) AS artist)))) AS shelf"
    song_blocks = (
        songs.selectExpr("*", block_expr)
        .groupBy("shelf", "seconds")
        .agg(expr("min(ids) AS ids"))
    )
    by_duration = "if(ids IS NULL, NULL, struct(seconds, ids))"

    def build_min_ids_agg(condition: str, forward: bool = False) -> RunningAggregate:
        return RunningAggregate(
            "min",
            f"if(ids IS NOT NULL AND {condition}, struct(ids, seconds), NULL)",
            forward,
        )

    tie_breakers = dict(
        any_before=build_min_ids_agg("true"),
        any_after=build_min_ids_agg("true", forward=True),
        far_before=build_min_ids_agg("seconds < double('inf')"),
        far_after=build_min_ids_agg(
            "seconds > double('-inf') AND NOT isnan(seconds)", forward=True
        ),
    )
    candidate_exprs = ", ".join(
        [
            "shorter",
            "longer",
            *(f"({name}.seconds, {name}.ids)" for name in tie_breakers),
        ]
    )
    with_candidates = with_running_aggregates(
        materialize(
            union_all([song_blocks, tracks.selectExpr(block_expr, "seconds", "track")])
        ),
        ["shelf"],
        expr("floor(least(greatest(seconds, 0), 86400))"),
        "seconds",
        shorter=RunningAggregate("max", by_duration),
        longer=RunningAggregate("min", by_duration, from_here_on=True),
        **tie_breakers,
    )
    return (
        with_candidates.filter("track IS NOT NULL")
        .selectExpr("*", f"explode(array({candidate_exprs})) AS song")
        .filter("song.ids IS NOT NULL")
        .selectExpr(
            "track",
            "shelf.artist IS NULL AS other_artist",
            "abs(song.seconds - seconds) AS difference",
            "song.ids",
        )
    )
