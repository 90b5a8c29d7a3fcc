"""Independent, brute-force DuckDB reference queries for testing the exact reports."""

from playmart.incremental.sql import HAS_VALID_COORDINATES
from playmart.plans.sql import (
    DIM_ARTISTS,
    DIM_SONGS,
    DIM_USERS,
    PLAY_EVENTS,
    date_parts_sql,
)

_DATED_PLAYS = f"""(
    SELECT *, {date_parts_sql("start_time")}, epoch_ms(start_time)::DATE AS play_date,
           date_trunc('week', play_date)::DATE AS week_start,
           date_trunc('month', play_date)::DATE AS month_start
    FROM stored_songplays)"""
_SESSION_EVENTS = (
    "(FROM staging_events WHERE session_id IS NOT NULL AND ts IS NOT NULL)"
)
_USER_EVENTS = "(FROM staging_events WHERE user_id IS NOT NULL AND ts IS NOT NULL)"

SONGPLAYS_WIDE = f"""
    SELECT songplay_id, start_time, hour, weekday, p.user_id, p.level, gender,
           u.level AS current_level, p.song_id, title, s.year AS release_year, duration,
           p.artist_id, a.name AS artist_name, a.location AS artist_location
    FROM {_DATED_PLAYS} p
    LEFT JOIN (SELECT DISTINCT ON (user_id) * {DIM_USERS} ORDER BY ALL) u USING (user_id)
    LEFT JOIN (SELECT DISTINCT ON (song_id) * {DIM_SONGS} ORDER BY ALL) s USING (song_id)
    LEFT JOIN (SELECT DISTINCT ON (artist_id) * {DIM_ARTISTS} ORDER BY ALL) a
        ON a.artist_id = p.artist_id"""

PLAYS_BY_WEEKDAY_HOUR = f"""
    SELECT weekday, hour, level, count(*) AS plays, count(DISTINCT user_id) AS listeners,
           count(*) / sum(count(*)) OVER (PARTITION BY level) AS share
    FROM {_DATED_PLAYS} GROUP BY 1, 2, 3"""

PLAYS_CALENDAR_TOTALS = f"""
    SELECT year, month, day, count(*) AS plays, count(*) FILTER (level = 'paid') AS paid_plays,
           count(DISTINCT user_id) AS listeners, count(DISTINCT session_id) AS sessions
    FROM {_DATED_PLAYS} GROUP BY ROLLUP (year, month, day)"""

PLAYS_BY_LEVEL_GENDER = f"""
    SELECT grouping(level) = 1 AS all_levels, grouping(gender) = 1 AS all_genders, level, gender,
           count(*) AS plays, count(DISTINCT user_id) AS listeners
    FROM stored_songplays
    LEFT JOIN (SELECT user_id, min(gender) AS gender {DIM_USERS} GROUP BY 1) USING (user_id)
    GROUP BY CUBE (level, gender)"""

PLAYS_BY_RELEASE_DECADE = f"""
    SELECT if(year > 0, year // 10 * 10, NULL)::INTEGER AS decade,
           count(DISTINCT s.song_id) AS songs, count(DISTINCT p.song_id) AS songs_played,
           count(p.song_id) AS plays, sum(if(p.song_id IS NULL, 0, duration)) / 3600 AS hours
    FROM (SELECT DISTINCT ON (song_id) * {DIM_SONGS} ORDER BY year DESC, duration DESC) s
    LEFT JOIN stored_songplays p USING (song_id) GROUP BY 1"""

PLAYS_BY_ARTIST_AREA = f"""
    SELECT (floor(home[1] / 5) * 5)::INTEGER AS cell_lat,
           (floor(home[2] / 5) * 5)::INTEGER AS cell_lon,
           count(*) AS plays, count(DISTINCT artist_id) AS artists,
           count(DISTINCT user_id) AS listeners
    FROM stored_songplays LEFT JOIN (
        SELECT artist_id, min([artist_latitude, artist_longitude]) AS home FROM staging_songs
        WHERE {HAS_VALID_COORDINATES} GROUP BY 1) USING (artist_id)
    GROUP BY 1, 2"""

PLAYS_BY_PLATFORM = rf"""
    SELECT week_start,
           nullif(trim(regexp_extract(user_agent, '(?s)\((.*?)[;)]', 1), ' '), '') AS platform,
           count(*) AS plays, count(DISTINCT user_id) AS listeners,
           count(DISTINCT session_id) AS sessions,
           count(*) / sum(count(*)) OVER (PARTITION BY week_start) AS share
    FROM {_DATED_PLAYS} GROUP BY 1, 2"""

ARTIST_MONTHLY_PLAYS = f"""
    WITH names AS (
        SELECT DISTINCT ON (artist_id) artist_id, artist_name FROM staging_songs
        WHERE artist_name IS NOT NULL GROUP BY 1, 2 ORDER BY count(*) DESC, artist_name)
    SELECT month_start, artist_id, artist_name, count(*) AS plays,
           count(*) FILTER (level = 'paid') AS paid_plays, count(DISTINCT user_id) AS listeners,
           count(DISTINCT song_id) AS songs,
           count(*) / sum(count(*)) OVER (PARTITION BY month_start) AS share,
           rank() OVER (PARTITION BY month_start ORDER BY count(*) DESC) AS place
    FROM {_DATED_PLAYS} LEFT JOIN names USING (artist_id)
    WHERE artist_id IS NOT NULL GROUP BY 1, 2, 3"""

WEEKLY_SONG_CHART = f"""
    WITH chart AS (
        SELECT week_start, song_id, count(*) AS plays,
               row_number() OVER (PARTITION BY week_start ORDER BY count(*) DESC, song_id)::INTEGER
                   AS place
        FROM {_DATED_PLAYS} WHERE song_id IS NOT NULL GROUP BY 1, 2 QUALIFY place <= 100)
    SELECT c.week_start, c.place, c.song_id, c.plays,
           min(past.place) FILTER (past.week_start = c.week_start - 7) AS previous_place,
           count(*)::INTEGER AS weeks_on_chart, min(past.place) AS best_place
    FROM chart c JOIN chart past ON past.song_id = c.song_id AND past.week_start <= c.week_start
    GROUP BY 1, 2, 3, 4"""

TOP_SONGS_BY_LOCATION = """
    SELECT location,
           row_number() OVER (PARTITION BY location ORDER BY plays DESC, song_id)::INTEGER AS place,
           song_id, plays,
           plays / sum(plays) OVER (PARTITION BY location)
               / (sum(plays) OVER (PARTITION BY song_id) / sum(plays) OVER ()) AS lift
    FROM (SELECT location, song_id, count(*) AS plays FROM stored_songplays
          WHERE song_id IS NOT NULL GROUP BY ALL)
    QUALIFY place <= 5"""

SONGS_PLAYED_TOGETHER = """
    WITH heard AS (
        SELECT session_id, song_id, count(*) OVER (PARTITION BY song_id) AS sessions
        FROM stored_songplays GROUP BY 1, 2)
    SELECT a.song_id AS song_a, b.song_id AS song_b, count(*) AS shared_sessions,
           a.sessions AS sessions_a, b.sessions AS sessions_b,
           count(*) / sqrt(a.sessions * b.sessions) AS similarity
    FROM heard a JOIN heard b ON a.session_id = b.session_id AND a.song_id < b.song_id
    GROUP BY 1, 2, 4, 5 HAVING count(*) >= 3"""

USER_LISTENING_SUMMARY = f"""
    WITH days AS (SELECT DISTINCT user_id, play_date FROM {_DATED_PLAYS}),
    numbered AS (SELECT *, rank() OVER (PARTITION BY user_id ORDER BY play_date) AS n FROM days),
    streaks AS (
        SELECT user_id, max(b.n - a.n + 1)::INTEGER AS longest_streak
        FROM numbered a JOIN numbered b USING (user_id)
        WHERE b.n - a.n = b.play_date - a.play_date GROUP BY 1),
    favourites AS (
        SELECT DISTINCT ON (user_id) user_id, artist_id AS top_artist_id FROM stored_songplays
        WHERE artist_id IS NOT NULL GROUP BY 1, 2 ORDER BY count(*) DESC, artist_id)
    SELECT user_id, count(*) AS plays, count(*) FILTER (level = 'paid') AS paid_plays,
           count(DISTINCT song_id) AS songs, count(DISTINCT session_id) AS sessions,
           count(DISTINCT play_date)::INTEGER AS active_days, min(play_date) AS first_day,
           max(play_date) AS last_day, longest_streak, top_artist_id
    FROM {_DATED_PLAYS} JOIN streaks USING (user_id) LEFT JOIN favourites USING (user_id)
    GROUP BY ALL"""

ACTIVE_USERS_ROLLING = f"""
    WITH active AS (SELECT DISTINCT user_id, epoch_ms(ts)::DATE AS day FROM {_USER_EVENTS})
    SELECT activity_date,
           count(DISTINCT user_id) FILTER (day = activity_date) AS daily_users,
           count(DISTINCT user_id) FILTER (day > activity_date - 7) AS weekly_users,
           count(DISTINCT user_id) AS monthly_users, daily_users / monthly_users AS stickiness
    FROM (SELECT DISTINCT day AS activity_date FROM active)
    JOIN active ON day BETWEEN activity_date - 27 AND activity_date GROUP BY 1"""

COHORT_RETENTION = f"""
    WITH active AS (
        SELECT DISTINCT user_id, week_start FROM {_DATED_PLAYS} WHERE user_id IS NOT NULL),
    cohorts AS (
        SELECT user_id, min(week_start) AS cohort_week, max(max(week_start)) OVER () AS last_week
        FROM active GROUP BY 1),
    chances AS (
        SELECT *, unnest(range((last_week - cohort_week) // 7 + 1))::INTEGER AS weeks_since
        FROM cohorts)
    SELECT cohort_week, weeks_since, count(*) AS cohort_size, count(week_start) AS retained,
           retained / cohort_size AS retention
    FROM chances c LEFT JOIN active a
        ON a.user_id = c.user_id AND week_start = cohort_week + 7 * weeks_since
    GROUP BY 1, 2"""

UPGRADE_FUNNEL = f"""
    WITH RECURSIVE attempts AS (
        SELECT user_id, ts,
               CASE WHEN page = 'NextSong' AND level = 'free' THEN 1 WHEN page = 'Upgrade' THEN 2
                    WHEN page = 'Submit Upgrade' THEN 3
                    WHEN page = 'NextSong' AND level = 'paid' THEN 4 END AS step
        FROM {_USER_EVENTS}),
    reached AS (
        SELECT user_id, step, min(ts) AS ts, NULL::BIGINT AS wait FROM attempts
        WHERE step = 1 GROUP BY 1, 2
        UNION ALL
        SELECT a.user_id, a.step, min(a.ts), min(a.ts - r.ts) FROM reached r JOIN attempts a
            ON a.user_id = r.user_id AND a.step = r.step + 1 AND a.ts > r.ts
        GROUP BY 1, 2)
    SELECT step, count(user_id) AS user_count,
           count(user_id) / nullif(lag(count(user_id)) OVER (ORDER BY step), 0) AS conversion,
           avg(wait) / 1000 AS mean_wait_seconds
    FROM (VALUES (1), (2), (3), (4)) steps(step) LEFT JOIN reached USING (step) GROUP BY step"""

SESSION_SUMMARY = f"""
    SELECT session_id, if(min(user_id) = max(user_id), min(user_id), NULL) AS user_id,
           count(DISTINCT user_id) AS user_count, min(ts) AS started, max(ts) AS ended,
           count(*) AS events, count(*) FILTER (page = 'NextSong') AS plays,
           count(DISTINCT song) FILTER (page = 'NextSong') AS titles,
           list(page ORDER BY ts, item_in_session, page)[1] AS entry_page,
           list(page ORDER BY ts, item_in_session, page)[-1] AS exit_page
    FROM {_SESSION_EVENTS} GROUP BY 1"""

PAGE_TRANSITIONS = f"""
    WITH moves AS (
        SELECT page AS from_page, lead(page) OVER visit AS to_page, lead(ts) OVER visit - ts AS gap
        FROM {_SESSION_EVENTS} WHERE page IS NOT NULL GROUP BY session_id, ts, item_in_session, page
        WINDOW visit AS (PARTITION BY session_id ORDER BY ts, item_in_session, page))
    SELECT from_page, to_page, count(*) AS moves,
           count(*) / sum(count(*)) OVER (PARTITION BY from_page) AS share,
           avg(gap) / 1000 AS mean_gap_seconds
    FROM moves GROUP BY 1, 2"""

SONG_SKIP_RATES = f"""
    WITH plays AS (
        SELECT DISTINCT session_id, ts, song, artist FROM {_SESSION_EVENTS} WHERE page = 'NextSong')
    SELECT song, artist, count(*) AS plays, count(gap) AS followed,
           count(*) FILTER (gap < 30000) AS skipped, avg((gap < 30000)::INTEGER) AS skip_rate
    FROM (SELECT *, (SELECT min(ts) FROM plays q WHERE q.session_id = p.session_id AND q.ts > p.ts)
                    - ts AS gap FROM plays p)
    WHERE song IS NOT NULL GROUP BY 1, 2"""

PEAK_CONCURRENT_PLAYS = f"""
    WITH plays AS (
        SELECT ts, ts + ceil(length)::BIGINT * 1000 AS stop FROM ({PLAY_EVENTS})
        WHERE ts IS NOT NULL AND length > 0 AND length <= 86400),
    changes AS (
        SELECT ts AS instant, 1 AS change FROM plays
        UNION ALL SELECT stop, -1 FROM plays
        UNION ALL SELECT DISTINCT (floor(ts / 3600000)::BIGINT + unnest(range(26))) * 3600000, 0
        FROM plays),
    levels AS (
        SELECT instant, sum(sum(change)) OVER (ORDER BY instant)::BIGINT AS playing,
               count(*) FILTER (change = 1) AS starts
        FROM changes GROUP BY 1)
    SELECT floor(instant / 3600000)::BIGINT * 3600000 AS hour_start, max(playing) AS peak,
           first(instant ORDER BY playing DESC, instant) AS peak_at, sum(starts)::BIGINT AS started
    FROM levels GROUP BY 1 HAVING peak > 0"""
