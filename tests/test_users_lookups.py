"""User merges and keyed lookup tables.

The users and CSV rows built here are made up for the tests.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from playmart.operators import lookups
from playmart.plans import lookup_tables as lt
from playmart.plans import users
from tests.compare import assert_same_rows, duck

CASES = [
    (users.insert_ignore_users, users.INSERT_IGNORE_USERS_SQL),
    (users.upsert_user_level, users.UPSERT_USER_LEVEL_SQL),
    (users.upsert_last_wins_users, users.UPSERT_LAST_WINS_USERS_SQL),
    (lt.song_at_session_item, lt.SONG_AT_SESSION_ITEM_SQL),
    (lt.session_playlist, lt.SESSION_PLAYLIST_SQL),
    (lt.song_listeners, lt.SONG_LISTENERS_SQL),
]


@pytest.mark.parametrize("runner,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_small", "odd"])
def test_matches_sql(spark, request, which, runner, sql):
    folder = request.getfixturevalue(which)
    assert_same_rows(runner(spark, folder), duck(folder), sql)


def _events(spark, rows):
    cols = ("ts long, sessionId int, itemInSession int, file_path string, userId string, "
            "firstName string, lastName string, gender string, level string, page string")
    return spark.createDataFrame(rows, cols)


def test_merge_policies_and_idempotence(spark):
    target = spark.createDataFrame([(1, "Ann", "Old", "F", "free")],
                                   "user_id long, first_name string, last_name string, "
                                   "gender string, level string")
    batch = _events(spark, [
        (10, 1, 0, "f1", "1", "Anna", "New", "F", "paid", "NextSong"),
        (20, 1, 1, "f1", "1", "Anna", "New", "F", None, "NextSong"),
        (5, 2, 0, "f1", "2", "Bo", "B", "M", "free", "NextSong"),
        (6, 2, 1, "f1", "2", "Bob", "B", "M", "paid", "NextSong"),
        (7, 3, 0, "f1", "", None, None, None, "free", "NextSong"),
    ])
    expected = {
        "insert_ignore": {1: ("Ann", "Old", "F", "free"), 2: ("Bo", "B", "M", "free")},
        "upsert_level": {1: ("Ann", "Old", "F", None), 2: ("Bo", "B", "M", "paid")},
        "last_wins": {1: ("Anna", "New", "F", None), 2: ("Bob", "B", "M", "paid")},
    }
    for policy, want in expected.items():
        once = users.merge_users(target, batch, policy)
        twice = users.merge_users(once, batch, policy)
        for df in (once, twice):
            got = {r.user_id: tuple(r)[1:] for r in df.collect()}
            assert got == want, policy


def test_lookup_order_and_last_wins(spark, tmp_path):
    rows = [("d1.csv", 2, "A", "1", "10", "S10", "Ann", "L"),
            ("d1.csv", 3, "A", "1", "2", "S2", "Ann", "L"),
            ("d1.csv", 4, "A", "1", "1", "S1", "Ann", "L"),
            ("d2.csv", 2, "A", "1", "2", "S2b", "Ann", "L")]
    df = spark.createDataFrame(rows, "source_file string, line_no int, artist string, "
                               "sessionId string, itemInSession string, song string, "
                               "firstName string, lastName string")
    df = df.withColumn("userId", df.sessionId).withColumn("length", df.itemInSession)
    table = lookups.session_user(df)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS lookups_case LOCATION '{tmp_path}'")
    lookups.write_keyed_table(table, "lookups_case.session_user", ["session_id"],
                              ["user_id", "item_in_session"], 4)
    got = lookups.read_partition_ordered(spark, "lookups_case.session_user",
                                         {"session_id": 1, "user_id": 1},
                                         ["item_in_session"]).collect()
    assert [(r.item_in_session, r.song_title) for r in got] == [(1, "S1"), (2, "S2b"), (10, "S10")]


def test_merge_into_stored_table_twice(spark, sf_small, scratch_dir):
    from playmart.sources import tables
    events = tables.log_events(spark, sf_small)
    seed = tables.listener_dim(spark, sf_small)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS users_case LOCATION '{scratch_dir}/db'")
    for policy in ("insert_ignore", "upsert_level", "last_wins"):
        table = f"users_case.users_{policy}"
        once = users.merge_users_into(spark, table, events, policy, f"{scratch_dir}/v", seed)
        first = sorted(tuple(r) for r in once.collect())
        twice = users.merge_users_into(spark, table, events, policy, f"{scratch_dir}/v", seed)
        assert sorted(tuple(r) for r in twice.collect()) == first
        assert first == sorted(tuple(r) for r in users.merge_users(seed, events, policy).collect())


def test_a_hit_song_is_written_by_many_tasks(spark, scratch_dir):
    """One title holds most rows; its bucket gets several files, and a lookup reads no others."""
    rows = spark.range(40_000).select(F.when(F.col("id") % 10 == 0, F.concat(F.lit("song "), F.col("id"))).otherwise("hit").alias("song_title"),
                                      F.col("id").cast("int").alias("user_id"), F.sha2(F.col("id").cast("string"), 256).alias("first_name"))
    spark.sql(f"CREATE DATABASE IF NOT EXISTS hits LOCATION '{scratch_dir}/hits'")
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, "200k")
    try:
        lookups.write_keyed_table(rows, "hits.user_song", *lookups.LAYOUTS["user_song"], buckets=8)
    finally:
        spark.conf.set(size, before)
    found = lookups.read_partition_ordered(spark, "hits.user_song", {"song_title": "hit"}, ["user_id"])
    assert [r.user_id for r in found.collect()] == [i for i in range(40_000) if i % 10]
    files = [r.f for r in spark.table("hits.user_song").where("song_title = 'hit'").select(F.col("_metadata.file_name").alias("f")).distinct().collect()]
    assert len(files) > 3 and len({name.rsplit("_", 1)[1][:5] for name in files}) == 1
