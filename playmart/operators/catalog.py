"""The song catalog and the rules that match a play to it.

Matching is always an equi-join (NULL never matches) on text compared
exactly. The catalog grows with the data, so no join here is forced to
broadcast: adaptive execution turns a join into a broadcast at run time
only when the measured catalog side is below
``spark.sql.adaptive.autoBroadcastJoinThreshold``, and otherwise keeps the
sort-merge join, splitting partitions of hot songs (skew join).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.keys import round_half_away
from playmart.operators.dims import (
    dim_artists_by_key, dim_artists_distinct, dim_songs_by_key, dim_songs_distinct)

CATALOG_COLUMNS = ["song_id", "title", "artist_id", "name", "duration"]


def catalog_song_artist(records: DataFrame) -> DataFrame:
    """Key-unique songs joined to key-unique artists (inner, on artist_id)."""
    songs = dim_songs_by_key(records)
    artists = dim_artists_by_key(records).select("artist_id", "name")
    return songs.join(artists, "artist_id").select(*CATALOG_COLUMNS)


def catalog_full_join(records: DataFrame) -> DataFrame:
    """Row-distinct songs full-outer-joined to row-distinct artists.

    artist_id is the common value, or the one present.
    """
    songs = dim_songs_distinct(records).alias("s")
    artists = dim_artists_distinct(records).select("artist_id", "name").alias("a")
    joined = songs.join(artists, F.col("s.artist_id") == F.col("a.artist_id"), "full")
    return joined.select(
        F.col("s.song_id"), F.col("s.title"),
        F.coalesce(F.col("s.artist_id"), F.col("a.artist_id")).alias("artist_id"),
        F.col("a.name"), F.col("s.duration"))


def first_match_per_key(catalog: DataFrame) -> DataFrame:
    """One catalog row per (title, name, duration): the smallest (song_id, artist_id).

    A lookup against this never fans out.
    """
    return (catalog.where(F.col("title").isNotNull() & F.col("name").isNotNull()
                          & F.col("duration").isNotNull())
                   .groupBy("title", "name", "duration")
                   .agg(F.min(F.struct("song_id", "artist_id")).alias("m"))
                   .select("title", "name", "duration", "m.song_id", "m.artist_id"))


def exact_key(plays: DataFrame, catalog: DataFrame, title="title", name="name",
              duration="duration"):
    """Join condition: song, artist and length all exactly equal."""
    return ((plays["song"] == catalog[title]) & (plays["artist"] == catalog[name])
            & (plays["length"] == catalog[duration]))


def records_by_title_artist(records: DataFrame) -> DataFrame:
    """Raw catalog records keyed for name-only and whole-second matching."""
    return records.select(
        F.col("title").alias("_title"), F.col("artist_name").alias("_name"),
        round_half_away("duration").alias("_whole_duration"),
        "song_id", "artist_id")
