"""DuckDB reference queries for each streaming job's final result, used by the tests."""

from playmart.incremental.sql import BATCH_PLAYS, upserted_fact_sql
from playmart.plans.sql import PARSED_EVENTS, is_valid_sql

STREAM_LOAD_EVENTS = f"""
    SELECT * EXCLUDE (line, reason, column_name) FROM ({PARSED_EVENTS}) WHERE reason IS NULL"""

STREAM_UPSERT_SONGPLAYS = upserted_fact_sql(
    f"FROM ({BATCH_PLAYS}) WHERE {is_valid_sql('songplays')}"
)

STREAM_CURRENT_USERS = """
    SELECT user_id, first_name, last_name, gender, level,
           min(ts) OVER (PARTITION BY user_id) AS first_ts, ts AS last_ts,
           count(*) OVER (PARTITION BY user_id) AS events
    FROM event_batches WHERE user_id IS NOT NULL AND ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, batch_no DESC, level DESC,
                               last_name DESC, first_name DESC, gender DESC) = 1"""

STREAM_DEDUPE_PLAYS = """
    SELECT DISTINCT session_id, ts, user_id, song, artist FROM event_batches
    WHERE page = 'NextSong' AND session_id IS NOT NULL AND ts IS NOT NULL"""

STREAM_HOURLY_ACTIVITY = """
    SELECT floor(ts / 3600000)::BIGINT * 3600000 AS hour_start, level, count(*) AS events,
           count(*) FILTER (page = 'NextSong') AS plays, count(*) FILTER (status >= 400) AS errors,
           count(DISTINCT user_id) AS active_users
    FROM event_batches WHERE ts IS NOT NULL GROUP BY 1, 2"""

STREAM_TRENDING_SONGS = """
    SELECT period_start,
           row_number() OVER (PARTITION BY period_start ORDER BY count(*) DESC, song_id)::INTEGER
               AS place,
           song_id, count(*) AS plays
    FROM (SELECT (floor(ts / 21600000)::BIGINT - unnest(range(4))) * 21600000 AS period_start, song_id
          FROM event_batches JOIN staging_songs ON title = song
          WHERE page = 'NextSong' AND ts IS NOT NULL AND song_id IS NOT NULL)
    GROUP BY period_start, song_id QUALIFY place <= 5"""

STREAM_USER_VISITS = """
    WITH marked AS (
        SELECT user_id, ts, page,
               coalesce(ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) > 1800000, true) AS opens
        FROM event_batches WHERE user_id IS NOT NULL AND ts IS NOT NULL)
    SELECT user_id, started, max(ts) AS ended, count(*) AS events,
           count(*) FILTER (page = 'NextSong') AS plays
    FROM (SELECT *, max(ts) FILTER (opens) OVER (PARTITION BY user_id ORDER BY ts) AS started
          FROM marked)
    GROUP BY 1, 2"""

STREAM_RATED_PLAYS = """
    WITH ratings AS (
        SELECT DISTINCT session_id, ts AS rated_at, page AS rating FROM event_batches
        WHERE page IN ('Thumbs Up', 'Thumbs Down') AND session_id IS NOT NULL AND ts IS NOT NULL)
    SELECT r.*, p.ts AS played_at, p.song
    FROM ratings r LEFT JOIN (FROM event_batches WHERE page = 'NextSong') p
        ON p.session_id = r.session_id AND p.ts BETWEEN rated_at - 600000 AND rated_at
    QUALIFY row_number() OVER (PARTITION BY r.session_id, rated_at, rating
                               ORDER BY p.ts DESC, batch_no DESC, song DESC) = 1"""
