"""Independent DuckDB SQL implementations of the source queries and JSON parsing rules, used in tests."""

# Staging column -> (JSON key, SQL type, maximum width in bytes for string columns).
EVENT_KEYS = {
    "artist": ("artist", "VARCHAR", 200),
    "auth": ("auth", "VARCHAR", 30),
    "first_name": ("firstName", "VARCHAR", 50),
    "gender": ("gender", "VARCHAR", 1),
    "item_in_session": ("itemInSession", "INTEGER", None),
    "last_name": ("lastName", "VARCHAR", 100),
    "length": ("length", "DOUBLE", None),
    "level": ("level", "VARCHAR", 10),
    "location": ("location", "VARCHAR", 200),
    "method": ("method", "VARCHAR", 4),
    "page": ("page", "VARCHAR", 20),
    "registration": ("registration", "DOUBLE", None),
    "session_id": ("sessionId", "BIGINT", None),
    "song": ("song", "VARCHAR", 200),
    "status": ("status", "INTEGER", None),
    "ts": ("ts", "BIGINT", None),
    "user_agent": ("userAgent", "VARCHAR", 200),
    "user_id": ("userId", "BIGINT", None),
}
SONG_KEYS = {
    "num_songs": ("num_songs", "INTEGER", None),
    "artist_id": ("artist_id", "VARCHAR", 30),
    "artist_latitude": ("artist_latitude", "DOUBLE", None),
    "artist_longitude": ("artist_longitude", "DOUBLE", None),
    "artist_location": ("artist_location", "VARCHAR", 200),
    "artist_name": ("artist_name", "VARCHAR", 300),
    "song_id": ("song_id", "VARCHAR", 30),
    "title": ("title", "VARCHAR", 300),
    "duration": ("duration", "DOUBLE", None),
    "year": ("year", "SMALLINT", None),
}

_DOCUMENT = "CASE WHEN json_valid(line) THEN if(json_type(line) = 'OBJECT', line::JSON, NULL) END"


def parse_lines_sql(table: str, column_specs: dict) -> str:
    """Build SQL that parses each non-blank line into typed values, with a ``reason`` if it is rejected."""
    value_exprs, violation_cases = [], []
    for column, (key, data_type, width) in column_specs.items():
        text_expr = f"(doc ->> '$.{key}')"
        bad_value, too_long = (
            f"['{column}', '{reason}']" for reason in ("bad_value", "too_long")
        )
        violation_cases.append(
            f"WHEN json_type(doc, '$.{key}') IN ('ARRAY', 'OBJECT') THEN {bad_value}"
        )
        if width:
            value_expr = text_expr
            violation_cases.append(
                f"WHEN strlen({text_expr}) > {width} THEN {too_long}"
            )
        else:
            pattern = (
                r"-?\d+(\.\d+)?([eE][-+]?\d+)?" if data_type == "DOUBLE" else r"-?\d+"
            )
            value_expr = f"if(regexp_full_match({text_expr}, '{pattern}'), try_cast({text_expr} AS {data_type}), NULL)"
            violation_cases.append(
                f"WHEN {text_expr} <> '' AND {value_expr} IS NULL THEN {bad_value}"
            )
        value_exprs.append(f'{value_expr} AS "{column}"')
    return f"""
        SELECT * EXCLUDE (fault), fault[2] AS reason, fault[1] AS column_name FROM (
            SELECT file_path, line_no, line, {", ".join(value_exprs)},
                   CASE WHEN doc IS NULL THEN [NULL, 'malformed'] {" ".join(violation_cases)} END AS fault
            FROM (SELECT *, {_DOCUMENT} AS doc FROM {table})
            WHERE trim(line, ' ' || chr(9) || chr(10) || chr(13)) <> '')"""


SOURCE_MANIFEST = """
    SELECT object_key AS path,
           regexp_extract(object_key, '^([^/]*)/', 1) AS prefix,
           regexp_extract(object_key, '(?s)^(.*)/', 1) AS directory,
           regexp_extract(object_key, '[^/]*$') AS file_name,
           size_bytes,
           prefix IN ('log_data', 'song_data') AND size_bytes > 0
               AND NOT regexp_matches(file_name, '^[_.]') AS loadable
    FROM bucket_objects WHERE object_key NOT LIKE '%/'"""

SOURCE_COUNTS = """
    SELECT prefix, count(*) AS objects,
           count(*) FILTER (is_file) AS files,
           count(*) FILTER (NOT is_file) AS markers,
           count(DISTINCT nullif(folder, '')) FILTER (is_file) AS directories,
           coalesce(sum(size_bytes) FILTER (is_file), 0)::BIGINT AS total_bytes
    FROM (SELECT regexp_extract(object_key, '^([^/]*)/', 1) AS prefix,
                 regexp_extract(object_key, '(?s)^.*/') AS folder,
                 object_key NOT LIKE '%/' AS is_file, size_bytes
          FROM bucket_objects)
    GROUP BY ROLLUP (prefix)"""

SOURCE_RECONCILE = """
    WITH listed AS (
        SELECT object_key AS path, size_bytes AS listed_bytes FROM bucket_objects
        WHERE regexp_matches(object_key, '^(log|song)_data/') AND object_key NOT LIKE '%/'),
    fetched AS (
        SELECT file_path AS path, sum(strlen(line) + 1)::BIGINT AS fetched_bytes,
               count(*) AS fetched_lines
        FROM (FROM event_lines UNION ALL FROM song_lines) GROUP BY 1)
    SELECT path,
           CASE WHEN listed_bytes IS NULL THEN 'not_listed'
                WHEN fetched_bytes IS NULL THEN 'not_fetched' ELSE 'size_differs' END AS problem,
           listed_bytes, fetched_bytes, fetched_lines
    FROM listed FULL JOIN fetched USING (path)
    WHERE listed_bytes IS DISTINCT FROM fetched_bytes"""

JSON_KEY_DRIFT = f"""
    WITH documents AS (
        SELECT 'events' AS source, file_path, {_DOCUMENT} AS doc FROM event_lines
        UNION ALL SELECT 'songs', file_path, {_DOCUMENT} FROM song_lines),
    entries AS (SELECT *, unnest(json_keys(doc)) AS json_key FROM documents)
    SELECT source, json_key,
           CASE json_type(doc, '$."' || json_key || '"')
               WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
               WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object' ELSE 'number' END AS json_type,
           count(*) AS line_count, count(DISTINCT file_path) AS file_count,
           list_contains(if(source = 'events', {[key for key, _, _ in EVENT_KEYS.values()]},
                            {list(SONG_KEYS)}), json_key) AS mapped
    FROM entries GROUP BY ALL"""
