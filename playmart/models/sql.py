"""Brute-force DuckDB reference query for testing artist grouping, the only model with an exact result."""

GROUP_ARTIST_IDS = """
    WITH RECURSIVE names AS (
        SELECT DISTINCT artist_id, nullif(trim(lower(artist_name), ' '), '') AS name
        FROM staging_songs WHERE artist_id IS NOT NULL),
    reach AS (
        SELECT artist_id, artist_id AS other FROM names
        UNION
        SELECT reach.artist_id, b.artist_id
        FROM reach JOIN names a ON a.artist_id = other JOIN names b USING (name))
    SELECT artist_id, min(other) AS group_id, count(*) AS group_size FROM reach GROUP BY 1"""
