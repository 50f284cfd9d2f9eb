"""Songs that the catalog holds under several ids, merged into one.

Records with the same title and artist, but for case and outer spaces, belong
together when their lengths are at most two seconds apart. Such records form runs;
ids that share a run are one song, and so are ids connected over several runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmart.operators.near_matches import SECONDS, plain
from playmart.session import stored_copy


def same_song_runs(records: DataFrame, seconds: float = SECONDS) -> DataFrame:
    """(song_id, run) for all records with title, artist and duration.

    Lengths are first put into bins of ``seconds``, within which all records belong
    together, so only bins have to be ordered, however many records a title has.
    """
    key = ["title", "name"]
    named = (records.where("title IS NOT NULL AND artist_name IS NOT NULL AND duration IS NOT NULL")
             .select("song_id", plain("title").alias("title"), plain("artist_name").alias("name"), "duration",
                     F.floor(F.col("duration") / seconds).alias("bin")))
    by_length = Window.partitionBy(*key).orderBy("bin")
    before = F.lag("longest").over(by_length)
    bins = (named.groupBy(*key, "bin").agg(F.min("duration").alias("shortest"), F.max("duration").alias("longest"))
            .withColumn("opens", F.when(before.isNull() | (F.col("shortest") - before > seconds), F.col("bin")))
            .select(*key, "bin", F.max("opens").over(by_length).alias("first_bin")))
    return (named.join(bins, [*key, "bin"])
            .select("song_id", F.struct(*key, "first_bin").alias("run")).distinct())


def merged_songs(records: DataFrame, seconds: float = SECONDS) -> DataFrame:
    """(song_id, merged_id, song_ids): each id with the smallest id of its song and their number.

    Every turn gives an id the smallest label found in its runs, then that label's
    own label. The distance a label travels so doubles each turn.
    """
    runs = stored_copy(same_song_runs(records, seconds), "song-runs")
    labels = stored_copy(records.where(F.col("song_id").isNotNull()).select("song_id", F.col("song_id").alias("merged_id")).distinct(), "song-labels")
    changed = True
    while changed:
        least = runs.join(labels, "song_id").groupBy("run").agg(F.min("merged_id").alias("least"))
        found = runs.join(least, "run").groupBy("song_id").agg(F.min("least").alias("least"))
        near = labels.join(found, "song_id", "left").select("song_id", F.col("merged_id").alias("was"), F.coalesce("least", "merged_id").alias("via"))
        targets = near.select(F.col("song_id").alias("via"), F.col("via").alias("merged_id"))
        new = stored_copy(near.join(targets, "via").select("song_id", "was", "merged_id"), "song-labels")
        changed = not new.where(F.col("was") != F.col("merged_id")).isEmpty()
        labels = new.drop("was")
    sizes = labels.groupBy("merged_id").agg(F.count(F.lit(1)).alias("song_ids"))
    return labels.join(sizes, "merged_id").select("song_id", "merged_id", "song_ids")
