"""Dimensions of the star schema: songs, artists, users and time.

Each loader family keeps its dimensions in its own way, and each way is a
function here:

* key-unique (the upserting loader): one row per key, the first record to
  arrive winning, which ``min(struct(order, values))`` expresses as a
  partial aggregate that combines map-side, so a hot key never lands whole
  in one task;
* row-distinct (the set-based loaders): ``distinct`` over all columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions import time as tm
from playmart.functions.keys import digits_to_int
from playmart.operators.plays import digit_users, order_struct, plays


# --------------------------------------------------------------------------- songs
def songs_projection(records: DataFrame) -> DataFrame:
    return records.select("song_id", "title", "artist_id", "year", "duration")


def dim_songs_distinct(records: DataFrame) -> DataFrame:
    """Distinct (song_id, title, artist_id, year, duration) rows."""
    return songs_projection(records).distinct()


def dim_songs_by_key(records: DataFrame) -> DataFrame:
    """One row per song_id: the record with the smallest file_path wins.

    Ties go to the smallest (title, artist_id, year, duration), nulls first.
    """
    pick = F.min(F.struct("file_path", "title", "artist_id", "year", "duration"))
    return (records.where(F.col("song_id").isNotNull())
                   .groupBy("song_id").agg(pick.alias("r"))
                   .select("song_id", "r.title", "r.artist_id", "r.year", "r.duration"))


# --------------------------------------------------------------------------- artists
def artists_projection(records: DataFrame) -> DataFrame:
    return records.select(
        "artist_id",
        F.col("artist_name").alias("name"),
        F.col("artist_location").alias("location"),
        F.col("artist_latitude").alias("latitude"),
        F.col("artist_longitude").alias("longitude"))


def dim_artists_distinct(records: DataFrame) -> DataFrame:
    """Distinct artist rows; name variants stay separate rows."""
    return artists_projection(records).distinct()


def dim_artists_by_key(records: DataFrame) -> DataFrame:
    """One row per artist_id from the record with the smallest file_path."""
    pick = F.min(F.struct("file_path", "artist_name", "artist_location",
                          "artist_latitude", "artist_longitude"))
    return (records.where(F.col("artist_id").isNotNull())
                   .groupBy("artist_id").agg(pick.alias("r"))
                   .select("artist_id",
                           F.col("r.artist_name").alias("name"),
                           F.col("r.artist_location").alias("location"),
                           F.col("r.artist_latitude").alias("latitude"),
                           F.col("r.artist_longitude").alias("longitude")))


# --------------------------------------------------------------------------- users
def users_projection(events: DataFrame, id_type: str = "int") -> DataFrame:
    return events.select(
        digits_to_int("userId", id_type).alias("user_id"),
        F.col("firstName").alias("first_name"),
        F.col("lastName").alias("last_name"),
        "gender", "level")


def dim_users_distinct(events: DataFrame) -> DataFrame:
    """Users with a play, once per distinct (names, gender, level)."""
    return users_projection(plays(events)).distinct()


def users_first_last(new_events: DataFrame, id_type: str = "int") -> DataFrame:
    """Per user: the earliest play's names and gender, the latest play's level.

    Also returns the whole earliest and latest rows (``first``/``last``) so
    merge strategies can pick what they need. Both picks are partial
    aggregates, so a user holding a large share of the log still combines
    map-side before the shuffle.
    """
    rows = digit_users(plays(new_events))
    payload = ("firstName", "lastName", "gender", "level")
    return (rows.groupBy(digits_to_int("userId", id_type).alias("user_id"))
                .agg(F.min(order_struct(*payload)).alias("first"),
                     F.max(order_struct(*payload)).alias("last")))


def dim_users_current(events: DataFrame) -> DataFrame:
    """One row per user: names and gender from the earliest play, level from the latest."""
    fl = users_first_last(events)
    return fl.select("user_id",
                     F.col("first.firstName").alias("first_name"),
                     F.col("first.lastName").alias("last_name"),
                     F.col("first.gender").alias("gender"),
                     F.col("last.level").alias("level"))


# --------------------------------------------------------------------------- time
def dim_time(events: DataFrame, precision: str, convention: str) -> DataFrame:
    """One row per distinct play time.

    precision 'ms' keeps milliseconds as timestamp_ntz; 's_instant' floors to
    whole seconds as an instant (parts still in UTC).
    """
    p = plays(events)
    if precision == "ms":
        times = p.select(tm.epoch_ms_to_ntz("ts").alias("start_time")).distinct()
        return times.select("start_time", *tm.calendar_parts("start_time", convention))
    if precision == "s_instant":
        secs = p.select(F.floor(F.col("ts") / 1000).alias("_s")).distinct()
        wall = F.timestamp_add("SECOND", F.col("_s"), F.expr(tm.EPOCH_NTZ))
        return secs.select(F.timestamp_seconds("_s").alias("start_time"),
                           *tm.calendar_parts(wall, convention))
    raise ValueError(f"unknown precision {precision!r}")


def dim_time_ms(events: DataFrame) -> DataFrame:
    return dim_time(events, "ms", tm.MONDAY_0)


def dim_time_warehouse(events: DataFrame) -> DataFrame:
    return dim_time(events, "ms", tm.SUNDAY_0)


def dim_time_lake(events: DataFrame) -> DataFrame:
    return dim_time(events, "s_instant", tm.SUNDAY_1)


def dim_time_from_fact(fact: DataFrame) -> DataFrame:
    """One row per fact row (no dedup); month and weekday stored as text."""
    t = F.col("start_time")
    return fact.select(
        t.alias("start_time"),
        F.hour(t).alias("hour"),
        F.dayofmonth(t).alias("day"),
        F.weekofyear(t).alias("week"),
        F.month(t).cast("string").alias("month"),
        F.year(t).alias("year"),
        tm.weekday_number(t, tm.SUNDAY_0).cast("string").alias("weekday"))
