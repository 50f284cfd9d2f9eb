"""The incremental star load: two time-ordered batches give the same tables as one."""

from __future__ import annotations

from pyspark.sql import functions as F

from playmart.plans.incremental import merge_batch
from playmart.sources import tables


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_two_batches_equal_one(spark, sf_small, scratch_dir):
    events = tables.log_events(spark, sf_small)
    records = tables.song_records(spark, sf_small)
    cut = events.approxQuantile("ts", [0.5], 0.0)[0]
    spark.sql(f"CREATE DATABASE IF NOT EXISTS inc_one LOCATION '{scratch_dir}/one'")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS inc_two LOCATION '{scratch_dir}/two'")
    one = merge_batch(spark, events, records, "inc_one", f"{scratch_dir}/one_v", batch_id="all")
    merge_batch(spark, events.where(F.col("ts") < cut), records, "inc_two", f"{scratch_dir}/two_v",
                batch_id="a")
    late = events.where(F.col("ts") >= cut)
    merge_batch(spark, late, records.limit(0), "inc_two", f"{scratch_dir}/two_v", batch_id="b")
    # the second batch again, as after a failed run: nothing is added twice
    two = merge_batch(spark, late, records.limit(0), "inc_two", f"{scratch_dir}/two_v",
                      batch_id="b")
    for name in ("songs", "artists", "users", "time", "songplays"):
        assert _rows(one[name].drop("batch")) == _rows(two[name].drop("batch")), name
    n = events.where(F.col("page") == "NextSong").count()
    ids = two["songplays"].agg(F.min("songplay_id"), F.max("songplay_id"),
                               F.countDistinct("songplay_id")).first()
    assert tuple(ids) == (1, n, n)


def test_rerun_without_plays_leaves_none(spark, sf_small, scratch_dir):
    events, records = tables.log_events(spark, sf_small), tables.song_records(spark, sf_small)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS inc_none LOCATION '{scratch_dir}/none'")
    early = F.col("ts") < events.approxQuantile("ts", [0.5], 0.0)[0]
    first = merge_batch(spark, events.where(early), records, "inc_none", f"{scratch_dir}/v", batch_id="a")
    kept, times = _rows(first["songplays"]), first["time"].count()
    merge_batch(spark, events.where(~early), records, "inc_none", f"{scratch_dir}/v", batch_id="b")
    again = merge_batch(spark, events.limit(0), records, "inc_none", f"{scratch_dir}/v", batch_id="b")
    assert _rows(again["songplays"]) == kept
    assert again["time"].count() == again["time"].select("start_time").distinct().count() > times
    back = merge_batch(spark, events.where(~early), records, "inc_none", f"{scratch_dir}/v", batch_id="b")
    assert back["songplays"].count() == events.where("page = 'NextSong'").count()
