"""Listening reports over a folder of listening data.

Each function takes a session and the folder of input tables and returns
the report. The ``*_SQL`` constants state the same reports in plain SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmart.operators import facts, reports
from playmart.plans import star
from playmart.sources import tables


def _ev(spark, folder):
    return tables.log_events(spark, folder)


def _rec(spark, folder):
    return tables.song_records(spark, folder)


def top_songs_per_week(spark: SparkSession, folder: str) -> DataFrame:
    """Ten most played catalog songs per ISO week (Monday start)."""
    return reports.top_songs_per_week(_ev(spark, folder), _rec(spark, folder))


def top_artists_by_listeners(spark: SparkSession, folder: str) -> DataFrame:
    """Twenty artists with the most distinct listeners."""
    return reports.top_artists_by_listeners(_ev(spark, folder), _rec(spark, folder))


def daily_active_listeners(spark: SparkSession, folder: str) -> DataFrame:
    """Listeners, plays and events per UTC day and level."""
    return reports.daily_active_listeners(_ev(spark, folder))


def plays_by_hour_weekday(spark: SparkSession, folder: str) -> DataFrame:
    """Plays and listeners per weekday (Monday = 0) and UTC hour."""
    return reports.plays_by_hour_weekday(_ev(spark, folder))


def page_event_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Events, users and sessions per (page, auth, level)."""
    return reports.page_event_counts(_ev(spark, folder))


def listener_region_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Plays and listeners per region code of the location, per level."""
    return reports.listener_region_rollup(_ev(spark, folder))


def session_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One row per session: listener, events, plays, span and last item."""
    return reports.session_summary(_ev(spark, folder))


def listener_top_songs(spark: SparkSession, folder: str) -> DataFrame:
    """Each listener's five most played songs."""
    return reports.listener_top_songs(_ev(spark, folder))


def level_conversions(spark: SparkSession, folder: str) -> DataFrame:
    """Upgrades and downgrades per listener in event order."""
    return reports.level_conversions(_ev(spark, folder))


def user_level_history(spark: SparkSession, folder: str) -> DataFrame:
    """Stretches of time at one level per listener, with validity bounds."""
    return reports.user_level_history(_ev(spark, folder))


def unmatched_play_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Fifty most played songs missing from the catalog."""
    return reports.unmatched_play_titles(_ev(spark, folder), _rec(spark, folder))


def conflicting_song_records(spark: SparkSession, folder: str) -> DataFrame:
    """Song ids whose records disagree on title, artist, year or duration."""
    return reports.conflicting_song_records(_rec(spark, folder))


def artist_variant_report(spark: SparkSession, folder: str) -> DataFrame:
    """Artist ids whose repeated attributes disagree across records."""
    return reports.artist_variant_report(_rec(spark, folder))


def duplicate_song_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog match keys shared by several song_ids, with how many and the first."""
    return reports.duplicate_song_ids(_rec(spark, folder))


def catalog_match_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Per day, plays found by each loader family's matching rule."""
    return reports.catalog_match_rate(_ev(spark, folder), _rec(spark, folder))


def late_event_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per log file: rows, rows dated before the file day, and the largest delay."""
    return reports.late_event_report(_ev(spark, folder))


def duplicate_event_report(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of identical events logged more than once."""
    return reports.duplicate_event_report(_ev(spark, folder))


def fact_id_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """MD5 songplay ids of the hashed fact that repeat."""
    return reports.fact_id_collisions(facts.songplays_hashed(_ev(spark, folder),
                                                             _rec(spark, folder)))


# ----------------------------------------------------------------- the same results in plain SQL
_PLAYS = "(SELECT * FROM log_events WHERE page = 'NextSong')"
_DAY = "CAST(make_timestamp(ts * 1000) AS DATE)"
_LISTENER = "CASE WHEN userId <> '' THEN userId END"

DAILY_ACTIVE_LISTENERS_SQL = f"""
SELECT {_DAY} AS day, level, count(DISTINCT userId) AS listeners,
       count(*) FILTER (WHERE page = 'NextSong') AS plays, count(*) AS events
FROM log_events WHERE userId <> '' GROUP BY ALL
"""

PLAYS_BY_HOUR_WEEKDAY_SQL = f"""
SELECT CAST(isodow(make_timestamp(ts * 1000)) - 1 AS INTEGER) AS weekday,
       CAST(hour(make_timestamp(ts * 1000)) AS INTEGER) AS hour,
       count(*) AS plays, count(DISTINCT {_LISTENER}) AS listeners
FROM {_PLAYS} GROUP BY ALL
"""

PAGE_EVENT_COUNTS_SQL = f"""
SELECT page, auth, level, count(*) AS events, count(DISTINCT {_LISTENER}) AS users,
       count(DISTINCT sessionId) AS sessions
FROM log_events GROUP BY ALL
"""

LISTENER_REGION_ROLLUP_SQL = f"""
SELECT CASE WHEN strpos(location, ', ') > 0 THEN regexp_extract(location, '^.*, (.*)$', 1) END
         AS region,
       level, count(*) AS plays, count(DISTINCT {_LISTENER}) AS listeners
FROM {_PLAYS} GROUP BY ALL
"""

SESSION_SUMMARY_SQL = """
SELECT sessionId AS session_id,
       min(TRY_CAST(userId AS BIGINT)) FILTER (WHERE userId <> '') AS user_id,
       count(*) AS events, count(*) FILTER (WHERE page = 'NextSong') AS plays,
       make_timestamp(min(ts) * 1000) AS first_ts, make_timestamp(max(ts) * 1000) AS last_ts,
       (max(ts) - min(ts)) / 1000.0 AS duration_s, max(itemInSession) AS max_item
FROM (SELECT DISTINCT artist, auth, firstName, gender, itemInSession, lastName, length, level,
        location, method, page, registration, sessionId, song, status, ts, userAgent, userId
      FROM log_events)
GROUP BY sessionId
"""

LISTENER_TOP_SONGS_SQL = """
SELECT user_id, CAST(rank AS INTEGER) AS rank, song, artist, plays FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY plays DESC, song, artist) AS rank
  FROM (SELECT TRY_CAST(userId AS BIGINT) AS user_id, song, artist, count(*) AS plays
        FROM log_events WHERE page = 'NextSong' AND userId <> '' GROUP BY ALL))
WHERE rank <= 5
"""

_ORDERED_LEVELS = """
SELECT TRY_CAST(userId AS BIGINT) AS user_id, ts, level,
       lag(level) OVER (PARTITION BY userId ORDER BY ts, sessionId, itemInSession, level,
                        file_path) AS prev,
       row_number() OVER (PARTITION BY userId ORDER BY ts, sessionId, itemInSession, level,
                          file_path) AS pos,
       sessionId, itemInSession, file_path
FROM log_events WHERE userId <> ''
"""

LEVEL_CONVERSIONS_SQL = f"""
SELECT user_id, arg_min(level, pos) AS first_level, arg_max(level, pos) AS last_level,
       CAST(count(*) FILTER (WHERE prev = 'free' AND level = 'paid') AS INTEGER) AS upgrades,
       CAST(count(*) FILTER (WHERE prev = 'paid' AND level = 'free') AS INTEGER) AS downgrades
FROM ({_ORDERED_LEVELS}) GROUP BY user_id
"""

USER_LEVEL_HISTORY_SQL = f"""
SELECT user_id, level, make_timestamp(ts * 1000) AS valid_from,
       make_timestamp(lead(ts) OVER (PARTITION BY user_id ORDER BY pos) * 1000) AS valid_to,
       lead(ts) OVER (PARTITION BY user_id ORDER BY pos) IS NULL AS is_current
FROM ({_ORDERED_LEVELS}) WHERE prev IS NULL OR prev IS DISTINCT FROM level
"""

UNMATCHED_PLAY_TITLES_SQL = f"""
SELECT CAST(rank AS INTEGER) AS rank, song, artist, plays, listeners FROM (
  SELECT *, row_number() OVER (ORDER BY plays DESC, song, artist) AS rank FROM (
    SELECT song, artist, count(*) AS plays, count(DISTINCT {_LISTENER}) AS listeners
    FROM {_PLAYS} p
    WHERE NOT EXISTS (SELECT 1 FROM song_records r WHERE r.title = p.song
                      AND r.artist_name = p.artist AND r.duration = p.length)
    GROUP BY ALL))
WHERE rank <= 50
"""

CONFLICTING_SONG_RECORDS_SQL = """
SELECT song_id, count(*) AS records,
       count(DISTINCT (title, artist_id, year, duration)) AS variants
FROM song_records WHERE song_id IS NOT NULL GROUP BY song_id
HAVING count(DISTINCT (title, artist_id, year, duration)) > 1
"""

ARTIST_VARIANT_REPORT_SQL = """
SELECT artist_id,
       count(DISTINCT (artist_name, artist_location, artist_latitude, artist_longitude)) AS variants,
       count(DISTINCT (artist_name,)) AS names, count(DISTINCT (artist_location,)) AS locations
FROM song_records WHERE artist_id IS NOT NULL GROUP BY artist_id
HAVING count(DISTINCT (artist_name, artist_location, artist_latitude, artist_longitude)) > 1
"""

CATALOG_MATCH_RATE_SQL = f"""
SELECT {_DAY} AS day, count(*) AS plays,
  count(*) FILTER (WHERE EXISTS (SELECT 1 FROM song_records r WHERE r.title = p.song
       AND r.artist_name = p.artist AND r.duration = p.length)) AS exact_matches,
  count(*) FILTER (WHERE EXISTS (SELECT 1 FROM song_records r WHERE r.title = p.song
       AND r.artist_name = p.artist AND round(r.duration) = round(p.length))) AS rounded_matches,
  count(*) FILTER (WHERE EXISTS (SELECT 1 FROM song_records r WHERE r.title = p.song
       AND r.artist_name = p.artist)) AS name_matches
FROM {_PLAYS} p GROUP BY ALL
"""

LATE_EVENT_REPORT_SQL = f"""
SELECT file_path, count(*) AS rows,
  count(*) FILTER (WHERE TRY_CAST(regexp_extract(file_path, '(\\d{{4}}-\\d{{2}}-\\d{{2}})', 1) AS DATE)
                         > {_DAY}) AS late_rows,
  CAST(greatest(coalesce(max(TRY_CAST(regexp_extract(file_path, '(\\d{{4}}-\\d{{2}}-\\d{{2}})', 1)
                                      AS DATE) - {_DAY}), 0), 0) AS INTEGER) AS max_days_late
FROM log_events GROUP BY file_path
"""

DUPLICATE_EVENT_REPORT_SQL = """
SELECT sessionId, itemInSession, ts, userId, page, count(*) AS copies,
       count(DISTINCT file_path) AS files
FROM log_events
GROUP BY artist, auth, firstName, gender, itemInSession, lastName, length, level, location,
         method, page, registration, sessionId, song, status, ts, userAgent, userId
HAVING count(*) > 1
"""

TOP_SONGS_PER_WEEK_SQL = f"""
SELECT week_start, CAST(rank AS INTEGER) AS rank, w.song_id, s.title, plays FROM (
  SELECT *, row_number() OVER (PARTITION BY week_start ORDER BY plays DESC, song_id) AS rank
  FROM (SELECT CAST(date_trunc('week', start_time) AS DATE) AS week_start, song_id,
               count(*) AS plays
        FROM ({star.SONGPLAYS_LOOKUP_SQL}) WHERE song_id IS NOT NULL GROUP BY ALL)) w
LEFT JOIN ({star.DIM_SONGS_BY_KEY_SQL}) s ON s.song_id = w.song_id
WHERE rank <= 10
"""

TOP_ARTISTS_BY_LISTENERS_SQL = f"""
SELECT CAST(rank AS INTEGER) AS rank, t.artist_id, a.name, listeners, plays FROM (
  SELECT *, row_number() OVER (ORDER BY listeners DESC, plays DESC, artist_id) AS rank
  FROM (SELECT artist_id, count(DISTINCT user_id) AS listeners, count(*) AS plays
        FROM ({star.SONGPLAYS_LOOKUP_SQL})
        WHERE artist_id IS NOT NULL AND user_id IS NOT NULL GROUP BY artist_id)) t
LEFT JOIN ({star.DIM_ARTISTS_BY_KEY_SQL}) a ON a.artist_id = t.artist_id
WHERE rank <= 20
"""

FACT_ID_COLLISIONS_SQL = f"""
SELECT songplay_id, count(*) AS rows,
       count(DISTINCT (start_time, user_id, session_id, level, location, user_agent)) AS plays
FROM ({star.SONGPLAYS_HASHED_SQL}) GROUP BY songplay_id HAVING count(*) > 1
"""

DUPLICATE_SONG_IDS_SQL = """
SELECT title, artist_name, duration, count(DISTINCT song_id) AS song_ids,
       min(song_id) AS first_song_id, count(*) AS records
FROM song_records
WHERE title IS NOT NULL AND artist_name IS NOT NULL AND duration IS NOT NULL
  AND song_id IS NOT NULL
GROUP BY title, artist_name, duration HAVING count(DISTINCT song_id) > 1
"""
