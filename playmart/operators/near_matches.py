"""The catalog song that a play without an exact match most likely means."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.operators.catalog import exact_key
from playmart.operators.plays import plays

SECONDS = 2.0
RECORD = ["song_id", "artist_id", "title", "name", "duration"]


def plain(text: str) -> Column:
    """Text compared without regard to case and to spaces at its ends."""
    return F.trim(F.lower(text))


def near_matches(events: DataFrame, records: DataFrame, seconds: float = SECONDS) -> DataFrame:
    """Each (song, artist, length) of plays that match no record exactly, with its nearest record.

    A record is near if title and artist are equal but for case and outer spaces
    and the lengths differ by at most ``seconds``. The nearest one wins, then
    the smallest by its columns; without one they are null. Lengths are dealt into
    bins of that width and each play looks into three of them, so a title with
    many records is spread out and no pair is compared in vain.
    """
    played = (plays(events).groupBy("song", "artist", "length").agg(F.count(F.lit(1)).alias("plays"))).alias("p")
    catalog = records.select("song_id", "artist_id", "title", F.col("artist_name").alias("name"), "duration").distinct().alias("c")
    unmatched = played.join(catalog, exact_key(played, catalog), "left_anti")

    def binned(length: str) -> Column:
        return F.floor(F.col(length) / seconds)

    keyed = catalog.select(plain("title").alias("_title"), plain("name").alias("_name"), binned("duration").alias("_bin"), *RECORD)
    probes = unmatched.where("song IS NOT NULL AND artist IS NOT NULL AND length IS NOT NULL").select(
        "song", "artist", "length", plain("song").alias("_title"), plain("artist").alias("_name"),
        F.explode(F.sequence(binned("length") - 1, binned("length") + 1)).alias("_bin"))
    apart = F.abs(F.col("duration") - F.col("length"))
    nearest = (probes.join(keyed, ["_title", "_name", "_bin"]).where(apart <= seconds)
               .groupBy("song", "artist", "length").agg(F.min(F.struct(apart.alias("apart"), *RECORD)).alias("r"))
               .select("song", "artist", "length", "r.*").drop("apart"))
    return unmatched.join(nearest, ["song", "artist", "length"], "left").select("song", "artist", "length", "plays", *RECORD)
