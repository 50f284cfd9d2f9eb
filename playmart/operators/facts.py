"""Songplays facts, one function per loader family.

All four start from the plays of the log (page = 'NextSong', repeats kept)
and differ in how a play meets the catalog:

* lookup  - key-unique catalog, exact (title, name, duration), at most one match;
* matched - raw records on (title, name) only, unmatched plays dropped;
* hashed  - raw records on (title, name, whole-second duration), MD5 ids;
* lake    - row-distinct catalog, exact match, every match kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions import time as tm
from playmart.functions.keys import digits_to_int, round_half_away, session_second_hash
from playmart.operators.catalog import (
    catalog_song_artist, exact_key, first_match_per_key, records_by_title_artist)
from playmart.operators.dims import artists_projection, dim_artists_distinct, dim_songs_distinct
from playmart.operators.ids import number_rows
from playmart.operators.plays import EVENT_ORDER, plays
from playmart.schemas import FACT_COLUMNS

_PLAY_COLUMNS = ["ts", "sessionId", "itemInSession", "file_path", "userId", "level",
                 "location", "userAgent", "song", "artist", "length"]


def _play_side(events: DataFrame) -> DataFrame:
    return plays(events).select(*[c for c in _PLAY_COLUMNS if c in events.columns])


def _fact_columns(start_time, keep=()) -> list:
    return [start_time.alias("start_time"),
            digits_to_int("userId").alias("user_id"),
            "level", "song_id", "artist_id",
            F.col("sessionId").alias("session_id"),
            "location", F.col("userAgent").alias("user_agent"), *keep]


def _looked_up(events: DataFrame, records: DataFrame, keep=()) -> DataFrame:
    """Event order and fact columns of every play, looked up in the key-unique catalog.

    The catalog is reduced to one row per match key before the join, so the
    join cannot fan out; a play without a match keeps NULL ids.
    """
    p = _play_side(events).alias("p")
    cat = first_match_per_key(catalog_song_artist(records)).alias("c")
    joined = p.join(cat, exact_key(p, cat), "left")
    return joined.select(*[F.col(f"p.{c}") for c in EVENT_ORDER],
                         *_fact_columns(tm.epoch_ms_to_ntz("p.ts"), keep))


def songplays_lookup(events: DataFrame, records: DataFrame) -> DataFrame:
    """Exactly one row per play, ids from 1 in event order.

    Plays equal in event order are numbered by what they matched, so the
    join comes first.
    """
    numbered = number_rows(_looked_up(events, records), EVENT_ORDER, "songplay_id", start=1)
    return numbered.select("songplay_id", *FACT_COLUMNS)


SONG_KEY = ["song", "artist", "length"]


def songplays_with_song(events: DataFrame, records: DataFrame) -> DataFrame:
    """``songplays_lookup`` with what the log says about the song, to look it up again later."""
    numbered = number_rows(_looked_up(events, records, SONG_KEY), EVENT_ORDER, "songplay_id", start=1)
    return numbered.select("songplay_id", *FACT_COLUMNS, *SONG_KEY)


def look_up_again(unmatched: DataFrame, catalog: DataFrame) -> DataFrame:
    """(songplay_id, song_id, artist_id) of the plays (songplay_id, song, artist, length) found in a catalog."""
    p, cat = unmatched.alias("p"), first_match_per_key(catalog).alias("c")
    return p.join(cat, exact_key(p, cat)).select("songplay_id", "song_id", "artist_id")


def looked_up_plays(events: DataFrame, records: DataFrame) -> DataFrame:
    """The rows of ``songplays_lookup`` without their ids, which take a sort of all plays."""
    return _looked_up(events, records).select(*FACT_COLUMNS)


def songplays_matched(events: DataFrame, records: DataFrame) -> DataFrame:
    """One row per (play, record) pair with equal title and artist name.

    Duration is not compared and records are not deduplicated; unmatched
    plays are dropped. Ids from 0 in event order, then song and artist id.
    """
    p = _play_side(events).alias("p")
    r = records_by_title_artist(records).alias("r")
    joined = p.join(r, (p["song"] == r["_title"]) & (p["artist"] == r["_name"]), "inner")
    rows = joined.select(*[F.col(f"p.{c}") for c in EVENT_ORDER],
                         *_fact_columns(tm.epoch_ms_to_ntz("p.ts")))
    numbered = number_rows(rows, EVENT_ORDER + ["song_id", "artist_id"], "songplay_id", start=0)
    return numbered.select("songplay_id", *FACT_COLUMNS)


def songplays_hashed(events: DataFrame, records: DataFrame) -> DataFrame:
    """All plays, matched on title, name and whole-second duration; MD5 ids.

    The id hashes the session and the start second, so it repeats on fan-out
    and for two plays in one session-second.
    """
    p = _play_side(events).withColumn("_whole_length", round_half_away("length")).alias("p")
    r = records_by_title_artist(records).alias("r")
    cond = ((p["song"] == r["_title"]) & (p["artist"] == r["_name"])
            & (p["_whole_length"] == r["_whole_duration"]))
    joined = p.join(r, cond, "left")
    start = tm.epoch_s_to_ntz("p.ts")
    return joined.select(
        session_second_hash(F.col("p.sessionId"), start).alias("songplay_id"),
        *_fact_columns(start))


def _lake_matches(events: DataFrame, songs: DataFrame, artists: DataFrame) -> DataFrame:
    """Plays with each exact match among the songs, once per artist row of that name.

    Artist rows are counted per (artist_id, name) before they meet the songs,
    which keeps the catalog small; only matched plays are repeated. Unmatched
    plays are kept with NULL ids.
    """
    counts = (artists.where(F.col("name").isNotNull())
              .groupBy("artist_id", "name").agg(F.count(F.lit(1)).alias("_n")))
    cat = songs.select("song_id", "title", "artist_id", "duration").join(counts, "artist_id").alias("c")
    p = _play_side(events).alias("p")
    return (p.join(cat, exact_key(p, cat), "left")
            .withColumn("_rep", F.explode(F.sequence(F.lit(1), F.coalesce("_n", F.lit(1))))))


def _lake_columns() -> list:
    """start_time in whole seconds as an instant; user_id stays text."""
    return [tm.epoch_s_to_instant("p.ts").alias("start_time"),
            F.col("userId").alias("user_id"), "level", "song_id", "artist_id",
            F.col("sessionId").alias("session_id"), "location",
            F.col("userAgent").alias("user_agent")]


def songplays_lake(events: DataFrame, records: DataFrame) -> DataFrame:
    """Plays matched with row-distinct songs and artists, with their year and month."""
    wall = tm.epoch_s_to_ntz("p.ts")
    return (_lake_matches(events, dim_songs_distinct(records), dim_artists_distinct(records))
            .select(*_lake_columns(), F.year(wall).alias("year"), F.month(wall).alias("month")))


def songplays_lake_local(events: DataFrame, records: DataFrame) -> DataFrame:
    """Lake fact without any deduplication: every record is a song row and an artist row."""
    return _lake_matches(events, records, artists_projection(records)).select(*_lake_columns())
