"""Session and listener lookup tables from the daily CSV exports.

``build_query_tables`` is the job: it writes the play extract as quoted CSV
and the three keyed tables into a database, then returns the extract. The
single-table functions return each table without writing it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmart.operators import lookups, sinks
from playmart.session import fresh_location
from playmart.sources import csv_events as csv
from playmart.sources import tables


def song_at_session_item(spark: SparkSession, folder: str) -> DataFrame:
    """session_song: what played at an item of a session."""
    return lookups.session_song(tables.csv_events(spark, folder))


def session_playlist(spark: SparkSession, folder: str) -> DataFrame:
    """session_user: a user's songs in a session, by item."""
    return lookups.session_user(tables.csv_events(spark, folder))


def song_listeners(spark: SparkSession, folder: str) -> DataFrame:
    """user_song: each listener of a song title once."""
    return lookups.user_song(tables.csv_events(spark, folder))


def build_query_tables(csv_rows: DataFrame, database: str, extract_path: str,
                       buckets: int | None = None) -> DataFrame:
    """Write the extract and the three keyed tables; return the extract.

    ``buckets`` defaults to the session's shuffle partitions, so the tables
    are laid out as wide as the cluster. Any write error propagates and
    fails the run.
    """
    spark = csv_rows.sparkSession
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    extract = csv.play_extract(csv_rows)
    csv.write_quoted_csv(extract, extract_path)
    sinks.create_database(spark, database)
    builders = {"session_song": lookups.session_song, "session_user": lookups.session_user,
                "user_song": lookups.user_song}
    for name, build in builders.items():
        pk, ck = lookups.LAYOUTS[name]
        lookups.write_keyed_table(build(csv_rows), f"{database}.{name}", pk, ck, buckets)
    return extract


def load_query_tables(spark: SparkSession, csv_folder: str, database: str,
                      extract_path: str) -> DataFrame:
    """Run the lookup-table job over a folder of daily CSV exports; returns the extract."""
    return build_query_tables(csv.read_event_csvs(spark, csv_folder), database, extract_path)


def session_query_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Run the lookup-table job over a folder's CSV rows; returns the extract."""
    out = fresh_location(spark, "query_tables")
    return build_query_tables(tables.csv_events(spark, folder), "playmart_lookups",
                              f"{out}/play_extract")


# ----------------------------------------------------------------- the same results in plain SQL
def _last(keys: str, select: str, where: str) -> str:
    return f"""
SELECT {select} FROM (
  SELECT *, row_number() OVER (PARTITION BY {keys} ORDER BY source_file DESC, line_no DESC) AS rn
  FROM csv_events WHERE {where}) WHERE rn = 1
"""


SONG_AT_SESSION_ITEM_SQL = _last(
    "TRY_CAST(nullif(sessionId, '') AS INTEGER), TRY_CAST(nullif(itemInSession, '') AS INTEGER)",
    "TRY_CAST(nullif(sessionId, '') AS INTEGER) AS session_id, "
    "TRY_CAST(nullif(itemInSession, '') AS INTEGER) AS item_in_session, artist, "
    "song AS song_title, TRY_CAST(nullif(length, '') AS FLOAT) AS song_length",
    "artist <> ''")

SESSION_PLAYLIST_SQL = _last(
    "TRY_CAST(nullif(sessionId, '') AS INTEGER), TRY_CAST(nullif(userId, '') AS INTEGER), "
    "TRY_CAST(nullif(itemInSession, '') AS INTEGER)",
    "TRY_CAST(nullif(sessionId, '') AS INTEGER) AS session_id, "
    "TRY_CAST(nullif(userId, '') AS INTEGER) AS user_id, "
    "TRY_CAST(nullif(itemInSession, '') AS INTEGER) AS item_in_session, artist, "
    "song AS song_title, firstName AS first_name, lastName AS last_name",
    "artist <> '' AND userId <> ''")

SONG_LISTENERS_SQL = _last(
    "song, TRY_CAST(nullif(userId, '') AS INTEGER)",
    "song AS song_title, TRY_CAST(nullif(userId, '') AS INTEGER) AS user_id, "
    "firstName AS first_name, lastName AS last_name",
    "artist <> '' AND userId <> ''")

SESSION_QUERY_TABLES_SQL = """
SELECT artist, firstName, gender, itemInSession, lastName, length, level, location, sessionId,
       song, userId
FROM csv_events WHERE artist <> ''
"""
