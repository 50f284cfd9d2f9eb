"""Declared schemas of the inputs, staging tables and star-schema outputs."""

from __future__ import annotations

from pyspark.sql import types as T

# The eighteen keys of an activity-log record, in log order, with their types.
LOG_FIELDS = [
    ("artist", T.StringType()),
    ("auth", T.StringType()),
    ("firstName", T.StringType()),
    ("gender", T.StringType()),
    ("itemInSession", T.IntegerType()),
    ("lastName", T.StringType()),
    ("length", T.DoubleType()),
    ("level", T.StringType()),
    ("location", T.StringType()),
    ("method", T.StringType()),
    ("page", T.StringType()),
    ("registration", T.DoubleType()),
    ("sessionId", T.IntegerType()),
    ("song", T.StringType()),
    ("status", T.IntegerType()),
    ("ts", T.LongType()),
    ("userAgent", T.StringType()),
    ("userId", T.StringType()),
]
LOG_KEYS = [name for name, _ in LOG_FIELDS]
LOG_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in LOG_FIELDS])

# The ten keys of a song record, in the order the typed catalog lists them.
SONG_FIELDS = [
    ("num_songs", T.IntegerType()),
    ("artist_id", T.StringType()),
    ("artist_latitude", T.DoubleType()),
    ("artist_longitude", T.DoubleType()),
    ("artist_location", T.StringType()),
    ("artist_name", T.StringType()),
    ("song_id", T.StringType()),
    ("title", T.StringType()),
    ("duration", T.DoubleType()),
    ("year", T.IntegerType()),
]
SONG_KEYS = [name for name, _ in SONG_FIELDS]
SONG_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in SONG_FIELDS])

WHOLE = T.DecimalType(18, 0)

# Staging table for events, filled column by column from the JSON path list.
STAGING_EVENTS_FIELDS = [
    ("artist", T.StringType()),
    ("auth", T.StringType()),
    ("first_name", T.StringType()),
    ("gender", T.StringType()),
    ("item_in_session", T.IntegerType()),
    ("last_name", T.StringType()),
    ("length", WHOLE),
    ("level", T.StringType()),
    ("location", T.StringType()),
    ("method", T.StringType()),
    ("page", T.StringType()),
    ("registration", WHOLE),
    ("session_id", T.IntegerType()),
    ("song", T.StringType()),
    ("status", T.IntegerType()),
    ("ts", T.LongType()),
    ("user_agent", T.StringType()),
    ("user_id", T.IntegerType()),
]

# Staging table for songs, filled by matching JSON keys to column names.
STAGING_SONGS_FIELDS = [
    ("num_songs", T.IntegerType()),
    ("artist_id", T.StringType()),
    ("artist_name", T.StringType()),
    ("artist_latitude", WHOLE),
    ("artist_longitude", WHOLE),
    ("artist_location", T.StringType()),
    ("song_id", T.StringType()),
    ("title", T.StringType()),
    ("duration", WHOLE),
    ("year", T.IntegerType()),
]

# Columns of a songplays fact after its id.
FACT_COLUMNS = ["start_time", "user_id", "level", "song_id", "artist_id",
                "session_id", "location", "user_agent"]

USER_COLUMNS = ["user_id", "first_name", "last_name", "gender", "level"]
SONG_DIM_COLUMNS = ["song_id", "title", "artist_id", "year", "duration"]
ARTIST_DIM_COLUMNS = ["artist_id", "name", "location", "latitude", "longitude"]
TIME_COLUMNS = ["start_time", "hour", "day", "week", "month", "year", "weekday"]


def ddl_of(fields) -> str:
    return ", ".join(f"`{n}` {t.simpleString()}" for n, t in fields)
