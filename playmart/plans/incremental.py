"""Incremental star-schema load: merge a new batch of songs and logs into
existing tables, as an upserting loader does.

* songs, artists and time: insert-ignore (an existing key keeps its row);
* users: names and gender keep their first value, level takes the latest;
* songplays: appended, ids continuing from the current maximum + 1, one
  row per play looked up in the key-unique catalog (songs joined to artists).

Songs, artists and users are replaced as a new version (``sinks.publish``), so a
failed batch leaves the previous ones. Time and the fact only grow: new times
are appended, and each batch of plays is written as its own partition (``batch``). The catalog lookup uses the merged
dimensions, so a play can match a song that arrived in the same batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.functions import time as tm
from playmart.operators import catalog, dims, merges, sinks
from playmart.operators.ids import number_rows
from playmart.operators.plays import EVENT_ORDER, digit_users, plays
from playmart.schemas import ARTIST_DIM_COLUMNS, FACT_COLUMNS, SONG_DIM_COLUMNS, TIME_COLUMNS, USER_COLUMNS

TABLES = ("songs", "artists", "users", "time", "songplays")


def _current(spark: SparkSession, table: str, empty: DataFrame) -> DataFrame:
    return spark.table(table) if spark.catalog.tableExists(table) else empty


def merge_batch(spark: SparkSession, events: DataFrame, records: DataFrame, database: str,
                root: str, batch_id: str) -> dict[str, DataFrame]:
    """Merge one batch; returns the five tables as published.

    Rerunning a batch (same ``batch_id``) after a failure gives the same
    tables: the dimension merges are idempotent, and the batch's fact rows
    replace its own fact partition, numbered after the other batches.
    """
    sinks.create_database(spark, database)
    name = {t: f"{database}.{t}" for t in TABLES}

    new_songs = dims.dim_songs_by_key(records)
    songs_now = _current(spark, name["songs"], new_songs.limit(0))
    songs = merges.insert_ignore(songs_now, new_songs.withColumn("_o", F.lit(0)), "song_id",
                                 ["_o"], SONG_DIM_COLUMNS[1:])

    new_artists = dims.dim_artists_by_key(records)
    artists_now = _current(spark, name["artists"], new_artists.limit(0))
    artists = merges.insert_ignore(artists_now, new_artists.withColumn("_o", F.lit(0)),
                                   "artist_id", ["_o"], ARTIST_DIM_COLUMNS[1:])

    new_users = digit_users(plays(events)).select(
        F.col("userId").try_cast("int").alias("user_id"),
        F.col("firstName").alias("first_name"), F.col("lastName").alias("last_name"),
        "gender", "level", *EVENT_ORDER)
    users_now = _current(spark, name["users"],
                         dims.dim_users_current(events).limit(0))
    users = merges.upsert_columns(users_now, new_users, "user_id", EVENT_ORDER,
                                  USER_COLUMNS[1:], ["level"])

    new_time = dims.dim_time_ms(events)
    time_now = _current(spark, name["time"], new_time.limit(0))
    time = new_time.join(time_now.select("start_time"), "start_time", "left_anti").select(*TIME_COLUMNS)

    published = {
        "songs": sinks.publish(songs, name["songs"], root),
        "artists": sinks.publish(artists, name["artists"], root),
        "users": sinks.publish(users, name["users"], root),
    }
    if spark.catalog.tableExists(name["time"]):
        sinks.append(time, name["time"])
        published["time"] = spark.table(name["time"])
    else:
        published["time"] = sinks.publish(time, name["time"], root)

    cat = catalog.first_match_per_key(
        published["songs"].join(published["artists"].select("artist_id", "name"), "artist_id")
        .select(*catalog.CATALOG_COLUMNS)).alias("c")
    p = plays(events).alias("p")
    rows = p.join(cat, catalog.exact_key(p, cat), "left").select(
        *[F.col(f"p.{c}") for c in EVENT_ORDER],
        tm.epoch_ms_to_ntz("p.ts").alias("start_time"),
        F.when(F.col("p.userId").rlike(r"^[0-9]+$"), F.col("p.userId").try_cast("int"))
        .alias("user_id"),
        "p.level", "c.song_id", "c.artist_id", F.col("p.sessionId").alias("session_id"),
        "p.location", F.col("p.userAgent").alias("user_agent"))
    exists = spark.catalog.tableExists(name["songplays"])
    start = 1
    if exists:
        others = spark.table(name["songplays"]).where(F.col("batch") != batch_id)
        start = (others.agg(F.max("songplay_id")).first()[0] or 0) + 1
    numbered = (number_rows(rows, EVENT_ORDER, "songplay_id", start=start)
                .select("songplay_id", *FACT_COLUMNS).withColumn("batch", F.lit(batch_id)))
    if exists and numbered.isEmpty():
        # nothing would be overwritten, and an earlier run of the batch may have left plays
        spark.sql(f"ALTER TABLE {name['songplays']} DROP IF EXISTS PARTITION (batch = '{batch_id}')")
        spark.catalog.refreshTable(name["songplays"])
        published["songplays"] = spark.table(name["songplays"])
    elif exists:
        # facts only grow: overwrite just this batch's partition, never the table
        mode_key = "spark.sql.sources.partitionOverwriteMode"
        previous = spark.conf.get(mode_key)
        spark.conf.set(mode_key, "dynamic")
        try:
            numbered.write.insertInto(name["songplays"], overwrite=True)
        finally:
            spark.conf.set(mode_key, previous)
        spark.catalog.refreshTable(name["songplays"])
        published["songplays"] = spark.table(name["songplays"])
    else:
        published["songplays"] = sinks.publish(numbered, name["songplays"], root,
                                               partition_by=["batch"])
    return published
