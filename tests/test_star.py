"""Star-schema tables against their SQL statements, on clean and odd data."""

from __future__ import annotations

import pytest

from playmart.plans import star
from tests.compare import assert_same_rows, duck

CASES = [
    (star.dim_songs_by_key, star.DIM_SONGS_BY_KEY_SQL),
    (star.dim_songs_distinct, star.DIM_SONGS_DISTINCT_SQL),
    (star.dim_artists_by_key, star.DIM_ARTISTS_BY_KEY_SQL),
    (star.dim_artists_distinct, star.DIM_ARTISTS_DISTINCT_SQL),
    (star.dim_users_distinct, star.DIM_USERS_DISTINCT_SQL),
    (star.dim_users_current, star.DIM_USERS_CURRENT_SQL),
    (star.dim_time_ms, star.DIM_TIME_MS_SQL),
    (star.dim_time_warehouse, star.DIM_TIME_WAREHOUSE_SQL),
    (star.dim_time_lake, star.DIM_TIME_LAKE_SQL),
    (star.catalog_song_artist, star.CATALOG_SONG_ARTIST_SQL),
    (star.catalog_full_join, star.CATALOG_FULL_JOIN_SQL),
    (star.songplays_lookup, star.SONGPLAYS_LOOKUP_SQL),
    (star.matched_songplays, star.MATCHED_SONGPLAYS_SQL),
    (star.songplays_matched, star.SONGPLAYS_MATCHED_SQL),
    (star.songplays_hashed, star.SONGPLAYS_HASHED_SQL),
    (star.dim_time_from_fact, star.DIM_TIME_FROM_FACT_SQL),
    (star.play_time_parts, star.PLAY_TIME_PARTS_SQL),
]


@pytest.mark.parametrize("runner,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_small", "odd"])
def test_matches_sql(spark, request, which, runner, sql):
    folder = request.getfixturevalue(which)
    assert_same_rows(runner(spark, folder), duck(folder), sql)


def test_lookup_one_row_per_play(spark, sf_mid):
    from pyspark.sql import functions as F
    fact = star.songplays_lookup(spark, sf_mid)
    events = spark.read.parquet(f"{sf_mid}/log_events.parquet")
    n_plays = events.where(F.col("page") == "NextSong").count()
    ids = fact.agg(F.count("*"), F.min("songplay_id"), F.max("songplay_id"),
                   F.countDistinct("songplay_id")).first()
    assert ids[0] == n_plays
    assert (ids[1], ids[2], ids[3]) == (1, n_plays, n_plays)


@pytest.mark.parametrize("runner,sql", [
    (star.dim_time_ms, star.DIM_TIME_MS_SQL),
    (star.songplays_hashed, star.SONGPLAYS_HASHED_SQL),
    (star.play_time_parts, star.PLAY_TIME_PARTS_SQL),
], ids=["dim_time_ms", "songplays_hashed", "play_time_parts"])
def test_results_do_not_depend_on_session_zone(spark, sf_small, runner, sql):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        assert_same_rows(runner(spark, sf_small), duck(sf_small), sql)
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
