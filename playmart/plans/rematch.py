"""Plays that were loaded before their song reached the catalog.

The load keeps, beside the fact, what the log says about the songs it could
not find. When new songs arrive, only those plays are looked up again; plays that
have a song keep it. Every table is replaced as a new version, so a run that fails
leaves the old ones, and another run changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.operators import catalog, dims, facts, merges, sinks
from playmart.schemas import ARTIST_DIM_COLUMNS, FACT_COLUMNS, SONG_DIM_COLUMNS
from playmart.session import stored_copy


def load_plays(spark: SparkSession, events: DataFrame, records: DataFrame, database: str, root: str) -> None:
    """Store songs, artists, songplays and the plays without a song (unmatched_plays)."""
    sinks.create_database(spark, database)
    sinks.publish(dims.dim_songs_by_key(records), f"{database}.songs", root)
    sinks.publish(dims.dim_artists_by_key(records), f"{database}.artists", root)
    plays = facts.songplays_with_song(events, records)  # numbering has stored them
    sinks.publish(plays.select("songplay_id", *FACT_COLUMNS), f"{database}.songplays", root)
    sinks.publish(plays.where(F.col("song_id").isNull()).select("songplay_id", *facts.SONG_KEY), f"{database}.unmatched_plays", root)


def add_songs(spark: SparkSession, records: DataFrame, database: str, root: str) -> DataFrame:
    """Add new songs and artists, then find the plays that lacked them; returns songplays."""
    for name, key, columns, new in (("songs", "song_id", SONG_DIM_COLUMNS, dims.dim_songs_by_key(records)),
                                    ("artists", "artist_id", ARTIST_DIM_COLUMNS, dims.dim_artists_by_key(records))):
        table = f"{database}.{name}"
        sinks.publish(merges.insert_ignore(spark.table(table), new.withColumn("_o", F.lit(0)), key, ["_o"], columns[1:]), table, root)
    grown = spark.table(f"{database}.songs").join(spark.table(f"{database}.artists").select("artist_id", "name"), "artist_id")
    unmatched = spark.table(f"{database}.unmatched_plays")
    found = stored_copy(facts.look_up_again(unmatched, grown.select(*catalog.CATALOG_COLUMNS)), "found-plays")

    # Plays with a song stay as they are, so only the others take part in the join.
    plays = spark.table(f"{database}.songplays")
    again = plays.where(F.col("song_id").isNull()).alias("p").join(found.alias("f"), "songplay_id", "left")
    columns = [F.coalesce(f"p.{c}", f"f.{c}").alias(c) if c in ("song_id", "artist_id") else F.col(f"p.{c}") for c in FACT_COLUMNS]
    grown_fact = plays.where(F.col("song_id").isNotNull()).unionByName(again.select("songplay_id", *columns))
    fact = sinks.publish(grown_fact, f"{database}.songplays", root)
    sinks.publish(unmatched.join(found, "songplay_id", "left_anti"), f"{database}.unmatched_plays", root)
    return fact
