"""Plays loaded before their song reached the catalog."""

from __future__ import annotations

from pyspark.sql import functions as F

from playmart.operators import facts
from playmart.plans.rematch import add_songs, load_plays
from playmart.sources import tables


def _by_id(df):
    return {r.songplay_id: tuple(r)[1:] for r in df.collect()}


def test_new_songs_fill_in_unmatched_plays(spark, sf_small, scratch_dir):
    events, records = tables.log_events(spark, sf_small), tables.song_records(spark, sf_small)
    old = F.col("file_path") < "song_data/I"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS rematch LOCATION '{scratch_dir}/db'")
    load_plays(spark, events, records.where(old), "rematch", f"{scratch_dir}/v")
    before, full = _by_id(spark.table("rematch.songplays")), _by_id(facts.songplays_lookup(events, records))
    for _ in range(2):  # the second run changes nothing
        after = _by_id(add_songs(spark, records.where(~old), "rematch", f"{scratch_dir}/v"))
        song = 3  # position of song_id, artist_id follows
        assert after == {i: row if before[i][song] is None else before[i] for i, row in full.items()}
    assert 0 < sum(r[song] is None for r in after.values()) < sum(r[song] is None for r in before.values())
    assert spark.table("rematch.unmatched_plays").count() == sum(r[song] is None for r in after.values())
    assert spark.table("rematch.songs").count() == records.select("song_id").distinct().count()
