"""Independent DuckDB reference queries for the maintenance jobs, used by the tests."""

from playmart.plans.sql import (
    DIM_ARTISTS,
    DIM_SONGS,
    DIM_TIME,
    DIM_USERS,
    UPSERT_SONGPLAYS_WITHOUT_IDS,
    date_parts_sql,
    union_all_sql,
)

_FROM_SONGPLAYS = f"FROM ({UPSERT_SONGPLAYS_WITHOUT_IDS})"

QUERY_WAREHOUSE_SQL = f"""
    SELECT year, month, level, count(*) AS plays,
           count(*) FILTER (user_id IN (SELECT user_id {DIM_USERS})) AS with_user,
           count(*) FILTER (song_id IN (SELECT song_id {DIM_SONGS})) AS with_song,
           count(*) FILTER (artist_id IN (SELECT artist_id {DIM_ARTISTS})) AS with_artist
    {_FROM_SONGPLAYS} LEFT JOIN ({DIM_TIME}) USING (start_time) GROUP BY year, month, level"""

EXPORT_STAR_SCHEMA = union_all_sql(
    [
        *(
            f"""SELECT '{table}' AS table_name, year::INTEGER AS year, month::INTEGER AS month,
                       count(*) AS row_count, min(start_time) AS first_time, max(start_time) AS last_time
                FROM (SELECT start_time, {date_parts_sql("start_time")} {from_clause}) GROUP BY year, month"""
            for table, from_clause in dict(
                songplays=_FROM_SONGPLAYS, time=DIM_TIME
            ).items()
        ),
        *(
            f"SELECT '{table}', NULL, NULL, count(*), NULL, NULL {from_clause} HAVING count(*) > 0"
            for table, from_clause in dict(
                users=DIM_USERS, songs=DIM_SONGS, artists=DIM_ARTISTS
            ).items()
        ),
    ]
)

ERASE_USER = f"""
    WITH erased AS (
            (SELECT user_id FROM stored_songplays WHERE user_id IS NOT NULL
             GROUP BY 1 ORDER BY count(*) DESC, user_id LIMIT 1)
            UNION SELECT user_id FROM staging_events WHERE page = 'Submit Cancel' AND user_id IS NOT NULL),
         personal AS (
            SELECT *, user_id IS NULL OR user_id NOT IN (FROM erased) AS stays FROM (
                SELECT 'staging_events' AS table_name, user_id, ts FROM staging_events
                UNION ALL SELECT 'songplays', user_id, start_time FROM stored_songplays
                UNION ALL SELECT 'users', user_id, NULL {DIM_USERS}))
    SELECT table_name, user_id, count(*) AS rows_before, count(*) FILTER (stays) AS rows_after FROM (
        FROM personal
        UNION ALL SELECT 'time', NULL, NULL, start_time IN (SELECT ts FROM personal WHERE stays) {DIM_TIME})
    GROUP BY ALL"""

PURGE_TABLES = f"""
    WITH sizes(table_name, copied, upserted) AS (
        SELECT 'staging_events', count(*), count(*) FROM staging_events
        UNION ALL SELECT 'staging_songs', count(*), count(*) FROM staging_songs
        UNION ALL SELECT 'songplays', count(*), (SELECT count(*) {_FROM_SONGPLAYS}) FROM stored_songplays)
    SELECT *, coalesce(live_rows, 0) AS file_rows FROM (
        SELECT 'upsert' AS phase, table_name, upserted AS live_rows FROM sizes
        UNION ALL SELECT 'reload', table_name, copied FROM sizes
        UNION ALL SELECT 'drop', table_name, if(table_name = 'songplays', copied, NULL) FROM sizes)"""
