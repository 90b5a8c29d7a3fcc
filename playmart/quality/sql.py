"""Independent brute-force DuckDB SQL implementations of the data quality checks, used in tests."""

from playmart.plans.sql import (
    DERIVED_ROWS,
    DIM_ARTISTS,
    DIM_SONGS,
    DIM_USERS,
    PLAY_EVENTS,
    build_violation_checks,
    union_all_sql,
)
from playmart.sources.sql import EVENT_KEYS, SONG_KEYS

_DIMENSIONS = [
    ("users", "user_id", DIM_USERS),
    ("songs", "song_id", DIM_SONGS),
    ("artists", "artist_id", DIM_ARTISTS),
]

CONSTRAINT_VIOLATIONS = union_all_sql(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, '{rule}' AS rule,
               count(*) AS violations FROM ({query}) WHERE {condition} HAVING count(*) > 0"""
    for table, query in DERIVED_ROWS.items()
    for column, rule, condition in build_violation_checks(table)
)

DUPLICATE_KEYS = union_all_sql(
    f"""SELECT '{table}' AS table_name, {key}::VARCHAR AS key_value, count(*) AS row_count,
               count(DISTINCT whole_row) AS variants
        FROM ({query}) whole_row GROUP BY {key} HAVING count(*) > 1"""
    for table, key, query in _DIMENSIONS
)

ORPHAN_KEYS = union_all_sql(
    f"""SELECT '{table}' AS dimension, {key}::VARCHAR AS key_value, count(*) AS plays,
               min(start_time) AS first_time, max(start_time) AS last_time
        FROM stored_songplays ANTI JOIN ({query}) USING ({key})
        WHERE {key} IS NOT NULL GROUP BY {key}""" for table, key, query in _DIMENSIONS
)

_TEXT_STATS = """count(*) FILTER (x = '') AS empty_count, max(strlen(x))::INTEGER AS max_bytes,
                   NULL::DOUBLE AS min_value, NULL::DOUBLE AS max_value"""
_NUMERIC_STATS = (
    "NULL, NULL, min(x) FILTER (NOT isnan(x)), max(x) FILTER (NOT isnan(x))"
)

STAGING_PROFILE = union_all_sql(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
               count(*) - count(x) AS null_count, count(DISTINCT x) AS distinct_count,
               {_TEXT_STATS if data_type == "VARCHAR" else _NUMERIC_STATS}
        FROM (SELECT {column} AS x FROM {table})"""
    for table, column_specs in (
        ("staging_events", EVENT_KEYS),
        ("staging_songs", SONG_KEYS),
    )
    for column, (_, data_type, _) in column_specs.items()
)

TITLE_FANOUT = f"""
    SELECT title, count(*) AS catalogue_rows, count(DISTINCT song_id) AS song_ids,
           count(DISTINCT artist_id) AS artist_ids, plays, plays * (count(*) - 1) AS extra_rows
    FROM staging_songs JOIN (SELECT song, count(*) AS plays {PLAY_EVENTS} GROUP BY 1) ON title = song
    GROUP BY title, plays HAVING count(*) > 1"""

DAILY_MATCH_RATE = f"""
    SELECT epoch_ms(ts)::DATE AS play_date, count(*) AS plays,
           count(*) - count(song) AS untitled, count(song) FILTER (records = 0) AS unmatched,
           count(*) FILTER (records = 1) AS matched_once,
           count(*) FILTER (records > 1) AS matched_many,
           avg((records > 0)::INTEGER) AS match_rate
    FROM (SELECT *, (SELECT count(*) FROM staging_songs WHERE title = song) AS records {PLAY_EVENTS})
    GROUP BY 1"""

_UNMATCHED_PLAYS = f"FROM ({PLAY_EVENTS}) ANTI JOIN staging_songs ON title = song WHERE song IS NOT NULL"

MISSING_TITLES = f"""
    SELECT song, artist, count(*) AS plays, count(DISTINCT user_id) AS listeners,
           min(ts) AS first_ts, max(ts) AS last_ts
    {_UNMATCHED_PLAYS} GROUP BY ALL"""


def _normalize_text_sql(column: str) -> str:
    return f"trim(regexp_replace(lower(nfc_normalize({column})), ' +', ' ', 'g'), ' ')"


MATCH_PLAYS_TO_SONGS = f"""
    WITH plays AS (SELECT *, row_number() OVER () AS play {PLAY_EVENTS}),
    candidates AS (
        SELECT *, coalesce({_normalize_text_sql("artist")} = {_normalize_text_sql("artist_name")}, false) AS same_artist,
               nullif(abs(duration - length), 'NaN') AS difference
        FROM plays LEFT JOIN (FROM staging_songs WHERE song_id IS NOT NULL)
            ON {_normalize_text_sql("title")} = {_normalize_text_sql("song")})
    SELECT ts, session_id, user_id, song, song_id, artist_id,
           CASE WHEN song_id IS NULL THEN 'none' WHEN same_artist THEN 'title_artist'
                ELSE 'title' END AS matched_by
    FROM candidates
    QUALIFY row_number() OVER (PARTITION BY play
                               ORDER BY same_artist DESC, difference, song_id, artist_id) = 1"""

DEDUPE_STAGING_EVENTS = "SELECT *, count(*) AS copies FROM staging_events GROUP BY ALL"

FIND_LOST_EVENTS = """
    SELECT session_id,
           lag(item_in_session, 1, -1) OVER (PARTITION BY session_id ORDER BY item_in_session) + 1
               AS first_missing,
           item_in_session - 1 AS last_missing,
           (item_in_session - first_missing)::BIGINT AS missing, min(ts) AS resumed_ts
    FROM staging_events WHERE session_id IS NOT NULL AND item_in_session >= 0
    GROUP BY session_id, item_in_session QUALIFY missing > 0"""

DELIVERY_LATENESS = """
    WITH delays AS (
        SELECT batch_no, ts, epoch_us(delivered_at) // 1000 - ts AS delay,
               (SELECT max(ts) FROM event_batches e WHERE e.batch_no < b.batch_no) AS high_water
        FROM event_batches b)
    SELECT batch_no, count(*) AS events, count(*) - count(ts) AS undated,
           count(*) FILTER (ts < high_water) AS behind,
           list(delay ORDER BY delay)[(count(ts) + 1) // 2] AS median_ms,
           list(delay ORDER BY delay)[(99 * count(ts) + 99) // 100] AS p99_ms,
           max(delay) AS max_ms
    FROM delays GROUP BY batch_no"""

ATTRIBUTE_ANONYMOUS_EVENTS = """
    WITH anonymous AS (
        SELECT *, row_number() OVER () AS event FROM staging_events
        WHERE user_id IS NULL AND session_id IS NOT NULL AND ts IS NOT NULL)
    SELECT a.session_id, a.ts, a.item_in_session, a.page,
           k.user_id AS attributed_user_id, k.ts - a.ts AS wait_ms
    FROM anonymous a LEFT JOIN (FROM staging_events WHERE user_id IS NOT NULL) k
        ON k.session_id = a.session_id AND k.ts BETWEEN a.ts AND a.ts + 1800000
    QUALIFY row_number() OVER (PARTITION BY event ORDER BY k.ts, k.user_id) = 1"""
