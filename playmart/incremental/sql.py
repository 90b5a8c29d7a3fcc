"""DuckDB reference queries that compute the expected result of each incremental job for the tests."""

from playmart.plans.sql import (
    FACT_SONGPLAYS_WITHOUT_IDS,
    UPSERT_SONGPLAYS_WITHOUT_IDS,
    date_parts_sql,
    is_valid_sql,
    songplays_sql,
)

_ALL_EVENTS = "(FROM staging_events UNION ALL BY NAME FROM event_batches)"
_ALL_SONGS = "(FROM staging_songs UNION ALL BY NAME FROM song_batches)"
_VALID_EVENTS = f"(FROM {_ALL_EVENTS} WHERE ts IS NOT NULL AND {is_valid_sql('users')})"
_VALID_SONGS = f"""(
    SELECT DISTINCT song_id, title, artist_id, year, duration, batch_no FROM {_ALL_SONGS}
    WHERE {is_valid_sql("songs")})"""
_VALID_ARTISTS = f"""(
    FROM (SELECT *, artist_name AS name, artist_location AS location FROM {_ALL_SONGS})
    WHERE {is_valid_sql("artists")})"""

BATCH_PLAYS = songplays_sql("event_batches", "staging_songs", ", batch_no")


def upserted_fact_sql(incoming_sql: str) -> str:
    """Build SQL for the fact table after upserting `incoming_sql`, keeping the latest batch per key."""
    return f"""
        WITH delivered AS ({incoming_sql})
        SELECT songplay_id AS kept_id, NULL::INTEGER AS batch_no, * EXCLUDE (songplay_id)
        FROM stored_songplays ANTI JOIN delivered USING (session_id, start_time)
        UNION ALL BY NAME
        (FROM delivered QUALIFY batch_no = max(batch_no) OVER (PARTITION BY session_id, start_time))"""


UPSERT_BATCHES = upserted_fact_sql(
    f"FROM ({BATCH_PLAYS}) QUALIFY bool_and({is_valid_sql('songplays')}) OVER (PARTITION BY batch_no)"
)

RUN_INCREMENTAL_LOAD = f"""
    WITH steps AS (SELECT batch_no AS step FROM event_batches UNION SELECT batch_no FROM song_batches),
    delivered AS (
        SELECT e.*, ts AS start_time, song_id, artist_id
        FROM event_batches e LEFT JOIN {_ALL_SONGS} s
            ON title = song AND coalesce(s.batch_no <= e.batch_no, true)
        WHERE page = 'NextSong'),
    plays AS (FROM stored_songplays UNION ALL BY NAME FROM delivered WHERE {is_valid_sql("songplays")}),
    instants AS (SELECT start_time AS ts FROM stored_songplays
                 UNION ALL BY NAME SELECT ts, batch_no FROM event_batches),
    song_states AS (
        FROM steps JOIN {_VALID_SONGS} ON coalesce(batch_no <= step, true)
        QUALIFY batch_no IS NOT DISTINCT FROM max(batch_no) OVER (PARTITION BY step, song_id)),
    fact_states AS (
        SELECT step, song_id FROM steps JOIN plays ON coalesce(batch_no <= step, true)
        QUALIFY batch_no IS NOT DISTINCT FROM
                max(batch_no) OVER (PARTITION BY step, session_id, start_time))
    SELECT step AS batch_no,
        (SELECT count(DISTINCT user_id) FROM {_VALID_EVENTS} x
         WHERE coalesce(x.batch_no <= step, true)) AS user_rows,
        (SELECT count(*) FROM song_states x WHERE x.step = steps.step) AS song_rows,
        (SELECT count(DISTINCT artist_id) FROM {_VALID_ARTISTS} x
         WHERE coalesce(x.batch_no <= step, true)) AS artist_rows,
        (SELECT count(DISTINCT ts) FROM instants x
         WHERE coalesce(x.batch_no <= step, true)) AS time_rows,
        (SELECT count(*) FROM fact_states x WHERE x.step = steps.step) AS songplay_rows,
        (SELECT count(song_id) FROM fact_states x WHERE x.step = steps.step) AS matched_rows
    FROM steps"""

_CONTENT_AGG = "list_sort(list((user_id, level, song_id, artist_id, location, user_agent))) AS content"

UPSERT_PREVIEW = f"""
    WITH old AS (SELECT session_id, start_time, {_CONTENT_AGG} FROM stored_songplays GROUP BY 1, 2),
    new AS (SELECT session_id, start_time, {_CONTENT_AGG} {FACT_SONGPLAYS_WITHOUT_IDS} GROUP BY 1, 2)
    SELECT epoch_ms(start_time)::DATE AS play_date,
           count(*) - count(old.content) AS keys_new,
           count(old.content) FILTER (old.content IS DISTINCT FROM new.content) AS keys_changed,
           count(*) FILTER (old.content IS NOT DISTINCT FROM new.content) AS keys_same,
           coalesce(sum(len(old.content)), 0)::BIGINT AS rows_deleted,
           sum(len(new.content))::BIGINT AS rows_inserted
    FROM new LEFT JOIN old USING (session_id, start_time) GROUP BY 1"""

UPSERT_USERS = f"""
    SELECT user_id, first_name, last_name, gender, level, ts AS last_ts, batch_no
    FROM {_VALID_EVENTS}
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, batch_no DESC NULLS LAST,
                               level DESC, last_name DESC, first_name DESC, gender DESC) = 1"""

UPSERT_SONGS = f"""
    FROM {_VALID_SONGS}
    QUALIFY batch_no IS NOT DISTINCT FROM max(batch_no) OVER (PARTITION BY song_id)"""


def _most_frequent_value_sql(value_expr: str, predicate: str) -> str:
    return f"""(
        SELECT artist_id, {value_expr} AS winner FROM {_VALID_ARTISTS} WHERE {predicate}
        GROUP BY artist_id, batch_no, winner
        QUALIFY row_number() OVER (PARTITION BY artist_id
                                   ORDER BY batch_no DESC NULLS LAST, count(*) DESC, winner) = 1)"""


HAS_VALID_COORDINATES = "abs(artist_latitude) <= 90 AND abs(artist_longitude) <= 180"

UPSERT_ARTISTS = f"""
    SELECT artist_id, n.winner AS name, l.winner AS location,
           p.winner[1] AS latitude, p.winner[2] AS longitude
    FROM {_most_frequent_value_sql("name", "true")} n
    LEFT JOIN {_most_frequent_value_sql("location", "strlen(location) > 0")} l USING (artist_id)
    LEFT JOIN {_most_frequent_value_sql("[artist_latitude, artist_longitude]", HAS_VALID_COORDINATES)} p USING (artist_id)"""

EXTEND_TIME = f"""
    SELECT ts AS start_time, {date_parts_sql("ts")}, min(batch_no) AS batch_no
    FROM event_batches ANTI JOIN stored_songplays ON ts = start_time
    WHERE ts IS NOT NULL GROUP BY ts"""

USER_LEVEL_HISTORY = f"""
    WITH instants AS (
        SELECT user_id, ts, max(level) AS level FROM {_ALL_EVENTS}
        WHERE user_id IS NOT NULL AND ts IS NOT NULL AND level IS NOT NULL GROUP BY 1, 2),
    runs AS (
        SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts)
                  - row_number() OVER (PARTITION BY user_id, level ORDER BY ts) AS run
        FROM instants)
    SELECT user_id, (row_number() OVER history)::INTEGER AS period_no, level,
           min(ts) AS valid_from, max(ts) AS last_seen, lead(min(ts)) OVER history AS valid_to
    FROM runs GROUP BY user_id, level, run
    WINDOW history AS (PARTITION BY user_id ORDER BY min(ts))"""

REMATCH_LATE_SONGS = f"""
    WITH entries AS (
        SELECT title AS song, song_id, artist_id, min(batch_no) AS batch_no FROM song_batches
        WHERE strlen(song_id) <= 30 AND strlen(artist_id) <= 30 GROUP BY ALL),
    waiting AS (
        SELECT *, ts AS start_time FROM staging_events ANTI JOIN staging_songs ON title = song
        WHERE page = 'NextSong')
    SELECT start_time, user_id, level, song_id, artist_id, session_id, location, user_agent, batch_no
    FROM waiting JOIN entries USING (song) WHERE {is_valid_sql("songplays")}"""

REFRESH_DAILY_PLAYS = f"""
    SELECT epoch_ms(start_time)::DATE AS play_date, level, count(*) AS plays,
           count(song_id) AS matched_plays, count(DISTINCT user_id) AS listeners,
           count(DISTINCT session_id) AS sessions,
           bool_or(count(kept_id) < count(*)) OVER (PARTITION BY play_date) AS refreshed
    FROM ({UPSERT_SONGPLAYS_WITHOUT_IDS}) GROUP BY 1, 2"""
