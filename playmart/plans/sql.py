"""Independent DuckDB SQL reference implementations of the batch jobs, used by the tests."""

from playmart.sources.sql import EVENT_KEYS, SONG_KEYS, parse_lines_sql

PARSED_EVENTS = parse_lines_sql("event_lines", EVENT_KEYS)
PARSED_SONGS = parse_lines_sql("song_lines", SONG_KEYS)

_VALUE_COLUMNS = "* EXCLUDE (file_path, line_no, line, reason, column_name)"
LOAD_STAGING_EVENTS = (
    f"SELECT {_VALUE_COLUMNS} FROM ({PARSED_EVENTS}) WHERE reason IS NULL"
)
LOAD_STAGING_SONGS = (
    f"SELECT {_VALUE_COLUMNS} FROM ({PARSED_SONGS}) WHERE reason IS NULL"
)

LOAD_REJECTS = f"""
    SELECT 'events' AS source, file_path, line_no, reason, column_name, line
    FROM ({PARSED_EVENTS}) WHERE reason IS NOT NULL
    UNION ALL SELECT 'songs', file_path, line_no, reason, column_name, line
    FROM ({PARSED_SONGS}) WHERE reason IS NOT NULL"""

LOAD_FILES_STRICT = f"""
    SELECT file_path, count(*) AS line_count, count(*) - count(p.line) AS blank_lines,
           count(reason) AS refused_lines,
           min(line_no) FILTER (reason IS NOT NULL) AS first_refused,
           refused_lines = 0 AS loaded, if(loaded, count(p.line), 0) AS rows_loaded
    FROM event_lines LEFT JOIN ({PARSED_EVENTS}) p USING (file_path, line_no) GROUP BY 1"""

_TOWN_KEYS = EVENT_KEYS | {"location": ("location.town", "VARCHAR", 200)}
REPLAY_REJECTED_LINES = f"""
    WITH first_load AS ({PARSED_EVENTS}),
         quarantine AS (SELECT file_path, line_no, line FROM first_load WHERE reason IS NOT NULL),
         replay AS ({parse_lines_sql("quarantine", _TOWN_KEYS)})
    SELECT file_path, line_no, outcome, reason, column_name, {", ".join(EVENT_KEYS)} FROM (
        SELECT *, 'loaded' AS outcome FROM first_load WHERE reason IS NULL
        UNION ALL SELECT *, 'replayed' FROM replay WHERE reason IS NULL
        UNION ALL BY NAME SELECT file_path, line_no, reason, column_name, 'refused' AS outcome
        FROM replay WHERE reason IS NOT NULL)"""

# Column constraints for each star schema table, as (required, maximum length in bytes).
RULES = {
    "users": {
        "user_id": (True, None),
        "first_name": (True, 50),
        "last_name": (True, 100),
        "gender": (True, 1),
        "level": (True, 10),
    },
    "songs": {
        "song_id": (True, 30),
        "title": (True, 300),
        "artist_id": (True, 30),
        "year": (True, None),
        "duration": (True, None),
    },
    "artists": {"artist_id": (True, 30), "name": (True, 300), "location": (False, 200)},
    "time": {"start_time": (True, None)},
    "songplays": {
        "start_time": (True, None),
        "level": (True, 10),
        "song_id": (False, 30),
        "artist_id": (False, 30),
        "session_id": (True, None),
        "location": (True, 200),
        "user_agent": (True, 200),
    },
}


def build_violation_checks(table: str) -> list[tuple[str, str, str]]:
    checks = []
    for column, (required, max_bytes) in RULES[table].items():
        if required:
            checks.append((column, "null", f"{column} IS NULL"))
        if max_bytes:
            checks.append(
                (column, "too_long", f"coalesce(strlen({column}), 0) > {max_bytes}")
            )
    return checks


def is_valid_sql(table: str) -> str:
    return (
        "NOT ("
        + " OR ".join(condition for _, _, condition in build_violation_checks(table))
        + ")"
    )


def date_parts_sql(epoch_ms: str) -> str:
    functions = dict(
        hour="hour",
        day="day",
        week="weekofyear",
        month="month",
        year="year",
        weekday="dayofweek",
    )
    timestamp = f"make_timestamp({epoch_ms} // 1000 * 1000000)"
    return ", ".join(
        f'{func}({timestamp})::SMALLINT AS "{part}"' for part, func in functions.items()
    )


def songplays_sql(events: str, songs: str, extra_columns: str = "") -> str:
    return f"""
        SELECT ts AS start_time, user_id, level, song_id, artist_id, session_id, location,
               user_agent {extra_columns}
        FROM (FROM {events} WHERE page = 'NextSong')
        LEFT JOIN (SELECT title AS song, song_id, artist_id FROM {songs}) USING (song)"""


def _artist_records_sql(songs: str) -> str:
    return f"""
        FROM (SELECT artist_id, artist_name, artist_location, artist_latitude, artist_longitude
              FROM {songs}) credits(artist_id, name, location, latitude, longitude)"""


def _derived_rows_sql(events: str, songs: str) -> dict[str, str]:
    return {
        "users": f"""
            SELECT user_id, first_name, last_name, gender, level FROM {events}
            WHERE user_id IS NOT NULL QUALIFY ts = max(ts) OVER (PARTITION BY user_id)""",
        "songs": f"""
            SELECT song_id, title, artist_id, year, duration FROM {songs}
            GROUP BY ALL HAVING count(song_id) > 0""",
        "artists": f"SELECT DISTINCT * {_artist_records_sql(songs)} WHERE artist_id IS NOT NULL",
        "time": f"SELECT ts AS start_time, {date_parts_sql('ts')} FROM {events} GROUP BY ts",
        "songplays": songplays_sql(events, songs),
    }


def _valid_rows_sql(events: str, songs: str) -> dict[str, str]:
    derived = _derived_rows_sql(events, songs)
    return {
        table: f"FROM ({query}) WHERE {is_valid_sql(table)}"
        for table, query in derived.items()
    }


def union_all_sql(queries) -> str:
    return " UNION ALL ".join(f"({query})" for query in queries)


DERIVED_ROWS = _derived_rows_sql("staging_events", "staging_songs")
_VALID_ROWS = _valid_rows_sql("staging_events", "staging_songs")

DIM_USERS = _VALID_ROWS["users"]
DIM_SONGS = _VALID_ROWS["songs"]
DIM_ARTISTS = _VALID_ROWS["artists"]
DIM_TIME = _VALID_ROWS["time"]

# Generated ids are non-deterministic, so these three queries omit songplay_id.
FACT_SONGPLAYS_WITHOUT_IDS = _VALID_ROWS["songplays"]
APPEND_ROWS_WITHOUT_IDS = _valid_rows_sql(
    "staging_events", "(FROM staging_songs WHERE false)"
)["songplays"]
UPSERT_SONGPLAYS_WITHOUT_IDS = f"""
    WITH batch AS ({FACT_SONGPLAYS_WITHOUT_IDS})
    SELECT * RENAME (songplay_id AS kept_id)
    FROM stored_songplays ANTI JOIN batch USING (session_id, start_time)
    UNION ALL BY NAME FROM batch"""

_NATURAL_KEYS = dict(
    users="user_id",
    songs="song_id",
    artists="artist_id",
    time="start_time",
    songplays="(session_id, start_time)",
)

BUILD_STAR_SCHEMA = union_all_sql(
    f"""SELECT '{table}' AS table_name, count(*) FILTER (sound) AS rows_written,
               count(*) FILTER (NOT sound) AS rows_refused,
               count(DISTINCT {_NATURAL_KEYS[table]}) FILTER (sound) AS distinct_keys
        FROM (SELECT *, {is_valid_sql(table)} AS sound FROM ({query}))"""
    for table, query in DERIVED_ROWS.items()
)


def _first_violation_sql(table: str) -> str:
    cases = (
        f"WHEN {condition} THEN ['{column}', '{rule}']"
        for column, rule, condition in build_violation_checks(table)
    )
    return f"CASE {' '.join(cases)} END"


STRICT_WRITES = union_all_sql(
    f"""SELECT '{table}' AS table_name, min(fault)[1] AS column_name, min(fault)[2] AS reason,
               if(count(fault) = 0, count(*), 0) AS row_count
        FROM (SELECT {_first_violation_sql(table)} AS fault FROM ({query}))"""
    for table, query in DERIVED_ROWS.items()
)


def _top_five_sql(songplays: str, key: str) -> str:
    having = "count(song_id) > 0" if key == "song_id" else "true"
    return f"""
        SELECT {key}, count(*) AS total_songplays FROM ({songplays}) GROUP BY {key} HAVING {having}
        QUALIFY row_number() OVER (ORDER BY count(*) DESC, {key} NULLS LAST) <= 5"""


def _report_summary_sql(users: str, songs: str, songplays: str) -> str:
    totals = [
        f"SELECT '{name}' AS report, 1 AS place, NULL::VARCHAR AS subject, count(*) AS total {query}"
        for name, query in (("total_users", users), ("total_songs", songs))
    ]
    rankings = [
        f"""SELECT '{name}', row_number() OVER (ORDER BY total_songplays DESC, {key})::INTEGER,
                   {key}::VARCHAR, total_songplays FROM ({_top_five_sql(songplays, key)})"""
        for name, key in (("popular_songs", "song_id"), ("top_active_users", "user_id"))
    ]
    return union_all_sql(totals + rankings)


TOTAL_USERS = f"SELECT count(*) AS total_users {DIM_USERS}"
TOTAL_SONGS = f"SELECT count(*) AS total_songs {DIM_SONGS}"
POPULAR_SONGS = _top_five_sql(FACT_SONGPLAYS_WITHOUT_IDS, "song_id")
TOP_ACTIVE_USERS = _top_five_sql(FACT_SONGPLAYS_WITHOUT_IDS, "user_id")
RUN_REPORTS = _report_summary_sql(DIM_USERS, DIM_SONGS, "FROM stored_songplays")

_LOAD_CTES = f"""
    WITH events_1 AS ({LOAD_STAGING_EVENTS}), songs_1 AS ({LOAD_STAGING_SONGS}),
         events_2 AS (FROM events_1 UNION ALL FROM events_1),
         songs_2 AS (FROM songs_1 UNION ALL FROM songs_1)"""
_AFTER_FIRST_LOAD = dict(staging_events="FROM events_1", staging_songs="FROM songs_1")
_AFTER_FIRST_LOAD |= _valid_rows_sql("events_1", "songs_1")
_AFTER_SECOND_LOAD = dict(
    staging_events="FROM events_2", staging_songs="FROM songs_2"
) | {
    table: (
        query
        if table == "songplays"
        else union_all_sql([_AFTER_FIRST_LOAD[table], query])
    )
    for table, query in _valid_rows_sql("events_2", "songs_2").items()
}

RUN_ETL = _LOAD_CTES + _report_summary_sql(
    _AFTER_FIRST_LOAD["users"],
    _AFTER_FIRST_LOAD["songs"],
    _AFTER_FIRST_LOAD["songplays"],
)

RERUN_ETL = _LOAD_CTES + union_all_sql(
    f"SELECT {run_no} AS run_no, '{table}' AS table_name, count(*) AS row_count FROM ({query})"
    for run_no, tables in enumerate([_AFTER_FIRST_LOAD, _AFTER_SECOND_LOAD], 1)
    for table, query in tables.items()
)

RESUME_ETL = _LOAD_CTES + union_all_sql(
    f"""SELECT '{table}' AS table_name, count(*) AS row_count,
               count(DISTINCT whole_row) AS distinct_rows FROM ({query}) whole_row"""
    for table, query in _AFTER_FIRST_LOAD.items()
)

_COLUMNS = {
    "staging_events": ",".join(EVENT_KEYS),
    "staging_songs": ",".join(SONG_KEYS),
    "songplays": "songplay_id,start_time,user_id,level,song_id,artist_id,session_id,location,"
    "user_agent",
    "users": "user_id,first_name,last_name,gender,level",
    "songs": "song_id,title,artist_id,year,duration",
    "artists": "artist_id,name,location,latitude,longitude",
    "time": "start_time,hour,day,week,month,year,weekday",
}

CREATE_TABLES = f"""
    SELECT table_name,
           CASE table_name WHEN 'staging_events' THEN (SELECT count(*) FROM staging_events)
                           WHEN 'staging_songs' THEN (SELECT count(*) FROM staging_songs)
                           WHEN 'songplays' THEN (SELECT count(*) FROM stored_songplays)
                           ELSE 0 END AS row_count,
           column_names
    FROM (VALUES {", ".join(map(str, _COLUMNS.items()))}) tables(table_name, column_names)"""

DROP_TABLES = f"FROM ({CREATE_TABLES}) WHERE table_name LIKE 'staging%'"

RESET_TABLES = f"""
    WITH created AS ({CREATE_TABLES})
    SELECT 'create' AS phase, * FROM created
    UNION ALL SELECT 'drop_staging', * FROM created WHERE table_name NOT LIKE 'staging%'
    UNION ALL SELECT 'reset', table_name, 0, column_names FROM created"""

PLAY_EVENTS = "FROM staging_events WHERE page = 'NextSong'"
IDENTIFIED_SONGS = "FROM staging_songs WHERE song_id IS NOT NULL"
CREDITED_ARTISTS = _artist_records_sql("staging_songs")
ARTIST_VARIANTS = DERIVED_ROWS["artists"]
LAST_SEEN = "SELECT user_id, max(ts) AS ts FROM staging_events GROUP BY ALL"
LATEST_EVENTS = """
    FROM staging_events WHERE user_id IS NOT NULL
    QUALIFY ts = max(ts) OVER (PARTITION BY user_id)"""
EVENT_TIMESTAMPS = """
    SELECT session_id, ts, make_timestamp(ts // 1000 * 1000000) AS event_time FROM staging_events"""
EVENT_CALENDAR = f"SELECT session_id, ts, {date_parts_sql('ts')} FROM staging_events"
LOOKED_UP_PLAYS = DERIVED_ROWS["songplays"]
SURVIVING_SONGPLAYS = f"""
    FROM stored_songplays ANTI JOIN ({FACT_SONGPLAYS_WITHOUT_IDS}) USING (session_id, start_time)"""
IDS_AFTER_APPEND = f"""
    SELECT stored + new_ids AS row_count, stored + new_ids AS distinct_ids, new_ids
    FROM (SELECT count(*) AS new_ids, (SELECT count(*) FROM stored_songplays) AS stored
          {FACT_SONGPLAYS_WITHOUT_IDS})"""
SONGS_AFTER_UPSERT = f"""
    WITH batch AS ({_valid_rows_sql("staging_events", "song_batches")["songs"]})
    FROM ({DIM_SONGS}) ANTI JOIN batch USING (song_id) UNION ALL FROM batch"""
TOTAL_SONGPLAYS = "SELECT count(*) AS total_songplays FROM stored_songplays"
SONGPLAYS_PER_USER = (
    "SELECT user_id, count(*) AS total_songplays FROM stored_songplays GROUP BY ALL"
)
TOP_STORED_SONGS = _top_five_sql("FROM stored_songplays", "song_id")
