"""Star-schema tables over a folder of listening data.

Each function takes a session and the folder holding the input tables and
returns the table as a DataFrame; nothing is collected. The ``*_SQL``
constants state the same results in plain SQL over the input tables, for
testing against an independent engine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.functions import time as tm
from playmart.operators import catalog, dims, facts
from playmart.sources import tables


def _inputs(spark: SparkSession, folder: str):
    return tables.log_events(spark, folder), tables.song_records(spark, folder)


# ----------------------------------------------------------------- dimensions
def dim_songs_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Song dimension, one row per song_id, first record (by file) winning."""
    return dims.dim_songs_by_key(tables.song_records(spark, folder))


def dim_songs_distinct(spark: SparkSession, folder: str) -> DataFrame:
    """Song dimension as distinct rows over all five columns."""
    return dims.dim_songs_distinct(tables.song_records(spark, folder))


def dim_artists_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Artist dimension, one row per artist_id, first record (by file) winning."""
    return dims.dim_artists_by_key(tables.song_records(spark, folder))


def dim_artists_distinct(spark: SparkSession, folder: str) -> DataFrame:
    """Artist dimension as distinct rows; variants of one artist stay apart."""
    return dims.dim_artists_distinct(tables.song_records(spark, folder))


def dim_users_distinct(spark: SparkSession, folder: str) -> DataFrame:
    """Users with a play, once per (names, gender, level) they appear with."""
    return dims.dim_users_distinct(tables.log_events(spark, folder))


def dim_users_current(spark: SparkSession, folder: str) -> DataFrame:
    """One row per user: first play's names and gender, last play's level."""
    return dims.dim_users_current(tables.log_events(spark, folder))


def dim_time_ms(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct play times to the millisecond, UTC, Monday = 0."""
    return dims.dim_time_ms(tables.log_events(spark, folder))


def dim_time_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct play times to the millisecond, UTC, Sunday = 0."""
    return dims.dim_time_warehouse(tables.log_events(spark, folder))


def dim_time_lake(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct play seconds as instants, UTC parts, Sunday = 1."""
    return dims.dim_time_lake(tables.log_events(spark, folder))


def dim_time_from_fact(spark: SparkSession, folder: str) -> DataFrame:
    """One time row per row of the hashed songplays fact."""
    return dims.dim_time_from_fact(facts.songplays_hashed(*_inputs(spark, folder)))


# ----------------------------------------------------------------- catalog and facts
def catalog_song_artist(spark: SparkSession, folder: str) -> DataFrame:
    """Key-unique songs joined to key-unique artists."""
    return catalog.catalog_song_artist(tables.song_records(spark, folder))


def catalog_full_join(spark: SparkSession, folder: str) -> DataFrame:
    """Row-distinct songs full-outer-joined to row-distinct artists."""
    return catalog.catalog_full_join(tables.song_records(spark, folder))


def songplays_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """One fact row per play, looked up in the key-unique catalog."""
    return facts.songplays_lookup(*_inputs(spark, folder))


def matched_songplays(spark: SparkSession, folder: str) -> DataFrame:
    """The lookup fact's rows whose play was found in the catalog."""
    fact = songplays_lookup(spark, folder)
    return fact.where(F.col("song_id").isNotNull() & F.col("artist_id").isNotNull())


def songplays_matched(spark: SparkSession, folder: str) -> DataFrame:
    """Plays joined to raw records on title and artist name; unmatched dropped."""
    return facts.songplays_matched(*_inputs(spark, folder))


def songplays_hashed(spark: SparkSession, folder: str) -> DataFrame:
    """All plays, whole-second durations matched, MD5 ids."""
    return facts.songplays_hashed(*_inputs(spark, folder))


def play_time_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct play time under every time convention the loaders use."""
    events = tables.log_events(spark, folder)
    ts = dims.plays(events).select("ts").where(F.col("ts").isNotNull()).distinct()
    ms = tm.epoch_ms_to_ntz("ts")
    return ts.select(
        F.col("ts"), ms.alias("start_ms"), tm.epoch_s_to_ntz("ts").alias("start_s"),
        F.hour(ms).alias("hour"), F.dayofmonth(ms).alias("day"),
        F.weekofyear(ms).alias("week"), F.month(ms).alias("month"),
        F.year(ms).alias("year"),
        tm.weekday_number(ms, tm.MONDAY_0).alias("weekday_mon0"),
        tm.weekday_number(ms, tm.SUNDAY_0).alias("weekday_sun0"),
        tm.weekday_number(ms, tm.SUNDAY_1).alias("dayofweek"))


# ----------------------------------------------------------------- the same results in plain SQL
_PLAYS = "(SELECT * FROM log_events WHERE page = 'NextSong')"

DIM_SONGS_BY_KEY_SQL = """
SELECT song_id, title, artist_id, year, duration FROM (
  SELECT *, row_number() OVER (PARTITION BY song_id ORDER BY file_path,
    title NULLS FIRST, artist_id NULLS FIRST, year NULLS FIRST, duration NULLS FIRST) AS rn
  FROM song_records WHERE song_id IS NOT NULL) WHERE rn = 1
"""

DIM_SONGS_DISTINCT_SQL = """
SELECT DISTINCT song_id, title, artist_id, year, duration FROM song_records
"""

DIM_ARTISTS_BY_KEY_SQL = """
SELECT artist_id, artist_name AS name, artist_location AS location,
       artist_latitude AS latitude, artist_longitude AS longitude FROM (
  SELECT *, row_number() OVER (PARTITION BY artist_id ORDER BY file_path,
    artist_name NULLS FIRST, artist_location NULLS FIRST,
    artist_latitude NULLS FIRST, artist_longitude NULLS FIRST) AS rn
  FROM song_records WHERE artist_id IS NOT NULL) WHERE rn = 1
"""

DIM_ARTISTS_DISTINCT_SQL = """
SELECT DISTINCT artist_id, artist_name AS name, artist_location AS location,
       artist_latitude AS latitude, artist_longitude AS longitude FROM song_records
"""

DIM_USERS_DISTINCT_SQL = f"""
SELECT DISTINCT CASE WHEN regexp_full_match(userId, '[0-9]+') THEN TRY_CAST(userId AS INTEGER) END AS user_id,
       firstName AS first_name, lastName AS last_name, gender, level
FROM {_PLAYS}
"""

DIM_USERS_CURRENT_SQL = f"""
WITH p AS (
  SELECT CAST(userId AS INTEGER) AS user_id, firstName, lastName, gender, level,
         row_number() OVER (PARTITION BY userId ORDER BY ts, sessionId, itemInSession, file_path,
                            firstName NULLS FIRST, lastName NULLS FIRST, gender NULLS FIRST,
                            level NULLS FIRST) AS first_rn,
         row_number() OVER (PARTITION BY userId ORDER BY ts DESC, sessionId DESC,
                            itemInSession DESC, file_path DESC, firstName DESC NULLS LAST,
                            lastName DESC NULLS LAST, gender DESC NULLS LAST,
                            level DESC NULLS LAST) AS last_rn
  FROM {_PLAYS} WHERE regexp_full_match(userId, '[0-9]+'))
SELECT f.user_id, f.firstName AS first_name, f.lastName AS last_name, f.gender, l.level
FROM p f JOIN p l ON f.user_id = l.user_id AND l.last_rn = 1
WHERE f.first_rn = 1
"""


def _time_sql(expr: str, weekday: str) -> str:
    return f"""
SELECT start_time, CAST(hour(start_time) AS INTEGER) AS hour,
       CAST(day(start_time) AS INTEGER) AS day, CAST(weekofyear(start_time) AS INTEGER) AS week,
       CAST(month(start_time) AS INTEGER) AS month, CAST(year(start_time) AS INTEGER) AS year,
       CAST({weekday} AS INTEGER) AS weekday
FROM (SELECT DISTINCT {expr} AS start_time FROM {_PLAYS} WHERE ts IS NOT NULL)
"""


DIM_TIME_LAKE_SQL = f"""
SELECT to_timestamp(s) AS start_time, CAST(hour(w) AS INTEGER) AS hour,
       CAST(day(w) AS INTEGER) AS day, CAST(weekofyear(w) AS INTEGER) AS week,
       CAST(month(w) AS INTEGER) AS month, CAST(year(w) AS INTEGER) AS year,
       CAST(dayofweek(w) + 1 AS INTEGER) AS weekday
FROM (SELECT s, make_timestamp(s * 1000000) AS w
      FROM (SELECT DISTINCT ts // 1000 AS s FROM {_PLAYS} WHERE ts IS NOT NULL))
"""

DIM_TIME_MS_SQL = _time_sql("make_timestamp(ts * 1000)", "isodow(start_time) - 1")
DIM_TIME_WAREHOUSE_SQL = _time_sql("make_timestamp(ts * 1000)", "dayofweek(start_time)")

CATALOG_SONG_ARTIST_SQL = f"""
SELECT s.song_id, s.title, s.artist_id, a.name, s.duration
FROM ({DIM_SONGS_BY_KEY_SQL}) s JOIN ({DIM_ARTISTS_BY_KEY_SQL}) a ON s.artist_id = a.artist_id
"""

CATALOG_FULL_JOIN_SQL = f"""
SELECT s.song_id, s.title, coalesce(s.artist_id, a.artist_id) AS artist_id, a.name, s.duration
FROM ({DIM_SONGS_DISTINCT_SQL}) s FULL OUTER JOIN ({DIM_ARTISTS_DISTINCT_SQL}) a
  ON s.artist_id = a.artist_id
"""

SONGPLAYS_LOOKUP_SQL = f"""
WITH cat AS (
  SELECT title, name, duration, song_id, artist_id FROM (
    SELECT *, row_number() OVER (PARTITION BY title, name, duration ORDER BY song_id, artist_id) rn
    FROM ({CATALOG_SONG_ARTIST_SQL})) WHERE rn = 1)
SELECT CAST(row_number() OVER (ORDER BY p.ts, p.sessionId, p.itemInSession, p.file_path,
                               p.userId, p.level, c.song_id, c.artist_id, p.location,
                               p.userAgent) AS BIGINT) AS songplay_id,
       make_timestamp(p.ts * 1000) AS start_time,
       CASE WHEN regexp_full_match(p.userId, '[0-9]+') THEN TRY_CAST(p.userId AS INTEGER) END AS user_id,
       p.level, c.song_id, c.artist_id, p.sessionId AS session_id, p.location,
       p.userAgent AS user_agent
FROM {_PLAYS} p LEFT JOIN cat c
  ON p.song = c.title AND p.artist = c.name AND p.length = c.duration
"""

MATCHED_SONGPLAYS_SQL = f"""
SELECT * FROM ({SONGPLAYS_LOOKUP_SQL}) WHERE song_id IS NOT NULL AND artist_id IS NOT NULL
"""

SONGPLAYS_MATCHED_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY p.ts, p.sessionId, p.itemInSession, p.file_path,
                               r.song_id, r.artist_id, p.userId, p.level, p.location,
                               p.userAgent) - 1 AS BIGINT) AS songplay_id,
       make_timestamp(p.ts * 1000) AS start_time,
       CASE WHEN regexp_full_match(p.userId, '[0-9]+') THEN TRY_CAST(p.userId AS INTEGER) END AS user_id,
       p.level, r.song_id, r.artist_id, p.sessionId AS session_id, p.location,
       p.userAgent AS user_agent
FROM {_PLAYS} p JOIN song_records r ON p.song = r.title AND p.artist = r.artist_name
"""

SONGPLAYS_HASHED_SQL = f"""
SELECT md5(CAST(p.sessionId AS VARCHAR) || strftime(make_timestamp((p.ts // 1000) * 1000000),
                                                   '%Y-%m-%d %H:%M:%S')) AS songplay_id,
       make_timestamp((p.ts // 1000) * 1000000) AS start_time,
       CASE WHEN regexp_full_match(p.userId, '[0-9]+') THEN TRY_CAST(p.userId AS INTEGER) END AS user_id,
       p.level, r.song_id, r.artist_id, p.sessionId AS session_id, p.location,
       p.userAgent AS user_agent
FROM {_PLAYS} p LEFT JOIN song_records r
  ON p.song = r.title AND p.artist = r.artist_name AND round(p.length) = round(r.duration)
"""

DIM_TIME_FROM_FACT_SQL = f"""
SELECT start_time, CAST(hour(start_time) AS INTEGER) AS hour, CAST(day(start_time) AS INTEGER) AS day,
       CAST(weekofyear(start_time) AS INTEGER) AS week, CAST(month(start_time) AS VARCHAR) AS month,
       CAST(year(start_time) AS INTEGER) AS year, CAST(dayofweek(start_time) AS VARCHAR) AS weekday
FROM ({SONGPLAYS_HASHED_SQL})
"""

PLAY_TIME_PARTS_SQL = f"""
SELECT ts, make_timestamp(ts * 1000) AS start_ms, make_timestamp((ts // 1000) * 1000000) AS start_s,
       CAST(hour(make_timestamp(ts * 1000)) AS INTEGER) AS hour,
       CAST(day(make_timestamp(ts * 1000)) AS INTEGER) AS day,
       CAST(weekofyear(make_timestamp(ts * 1000)) AS INTEGER) AS week,
       CAST(month(make_timestamp(ts * 1000)) AS INTEGER) AS month,
       CAST(year(make_timestamp(ts * 1000)) AS INTEGER) AS year,
       CAST(isodow(make_timestamp(ts * 1000)) - 1 AS INTEGER) AS weekday_mon0,
       CAST(dayofweek(make_timestamp(ts * 1000)) AS INTEGER) AS weekday_sun0,
       CAST(dayofweek(make_timestamp(ts * 1000)) + 1 AS INTEGER) AS dayofweek
FROM (SELECT DISTINCT ts FROM {_PLAYS} WHERE ts IS NOT NULL)
"""
