"""The four standard reports: total users, total songs, most played songs, most active users."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from playmart.operators.joins import skew_join
from playmart.operators.relational import count_per_key, count_rows, top_k, union_all
from playmart.operators.rules import is_valid_sql, filter_valid_rows
from playmart.plans.star import plays
from playmart.schema import SONGPLAYS, SONGS, USERS
from playmart.session import create_literal_df
from playmart.warehouse import Warehouse

log = logging.getLogger(__name__)

REPORT_COLUMNS = "report string, place int, subject string, total bigint"
TOP_K = 5


def total_users(users_df: DataFrame) -> DataFrame:
    """Count the rows in the user dimension. A user with tied latest events counts more than once."""
    return count_rows(users_df, "total_users")


def total_songs(songs_df: DataFrame) -> DataFrame:
    """Count the rows in the song dimension. A song with conflicting records counts more than once."""
    return count_rows(songs_df, "total_songs")


def popular_songs(
    songplays_df: DataFrame, k: int = TOP_K, weight: str = "1"
) -> DataFrame:
    """Return the top `k` songs by fact row count, counting each input row as `weight` fact rows."""
    return _top_by_play_count(
        songplays_df.filter("song_id IS NOT NULL"), "song_id", k, weight
    )


def top_active_users(
    songplays_df: DataFrame, k: int = TOP_K, weight: str = "1"
) -> DataFrame:
    """Return the top `k` users by fact row count. Plays with a null user id form a single group."""
    return _top_by_play_count(songplays_df, "user_id", k, weight)


def _top_by_play_count(
    songplays_df: DataFrame, key: str, k: int, weight: str
) -> DataFrame:
    totals_df = songplays_df.groupBy(key).agg(expr(f"sum({weight}) AS total_songplays"))
    return top_k(totals_df, "total_songplays", k, tie_break=[key])


def staged_popular_songs(
    events_df: DataFrame, catalogue_df: DataFrame, k: int = TOP_K
) -> DataFrame:
    """Compute :func:`popular_songs` directly from staging, without building the fact table.

    Plays are pre-aggregated by title, so a popular song contributes only one row to the join.
    """
    play_counts_df = count_per_key(
        filter_valid_rows(plays(events_df), SONGPLAYS), ["song"], "plays"
    )
    songs_df = filter_valid_rows(
        catalogue_df.selectExpr("title AS song", "song_id", "artist_id"), SONGPLAYS
    )
    return popular_songs(
        skew_join(songs_df, play_counts_df, "song", "inner", spread_by="song_id"),
        k,
        "plays",
    )


def staged_top_active_users(
    events_df: DataFrame, catalogue_df: DataFrame, k: int = TOP_K
) -> DataFrame:
    """Compute :func:`top_active_users` directly from staging, without building the fact table.

    Each play is weighted by the fact rows it would produce, avoiding join fan-out on duplicate titles.
    """
    play_counts_df = count_per_key(
        filter_valid_rows(plays(events_df), SONGPLAYS), ["user_id", "song"], "plays"
    )
    match_counts_df = catalogue_df.groupBy(expr("title AS song")).agg(
        expr(
            f"count_if({is_valid_sql(SONGPLAYS, ['song_id', 'artist_id'])}) AS matches"
        )
    )
    weighted_df = skew_join(
        play_counts_df, match_counts_df, "song", spread_by="user_id"
    ).fillna(1, ["matches"])
    return top_active_users(weighted_df.filter("matches > 0"), k, "plays * matches")


def build_report_summary(
    users_df: DataFrame, songs_df: DataFrame, songplays_df: DataFrame
) -> DataFrame:
    """Run and log the four reports. The summary (at most 12 rows) stays valid if the tables are dropped."""

    def format_total(report_df: DataFrame) -> DataFrame:
        name = report_df.columns[0]
        return report_df.selectExpr(
            f"'{name}' AS report", "1 AS place", f"{name} AS total"
        )

    def format_ranking(name: str, report_df: DataFrame) -> DataFrame:
        key = report_df.columns[0]
        return report_df.selectExpr(
            f"'{name}' AS report",
            f"row_number() OVER (ORDER BY total_songplays DESC, {key} NULLS LAST) AS place",
            f"string({key}) AS subject",
            "total_songplays AS total",
        )

    summary_df = union_all(
        [
            format_total(total_users(users_df)),
            format_total(total_songs(songs_df)),
            format_ranking("popular_songs", popular_songs(songplays_df)),
            format_ranking("top_active_users", top_active_users(songplays_df)),
        ]
    )
    records = [row.asDict() for row in summary_df.collect()]
    for record in records:
        log.info("%(report)s #%(place)d %(subject)s: %(total)d", record)
    return create_literal_df(songplays_df.sparkSession, records, REPORT_COLUMNS)


def run_reports(warehouse: Warehouse) -> DataFrame:
    """Return the report summary for a loaded warehouse without modifying any tables."""
    return build_report_summary(
        *(warehouse.table(spec).read() for spec in (USERS, SONGS, SONGPLAYS))
    )
