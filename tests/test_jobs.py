"""Job behaviour: partition pruning, reruns, validated replaces, failing checks, CSV round trip.

Rows built here are made up for the tests.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from playmart.operators import quality, sinks
from playmart.plans import jobs, lookup_tables
from playmart.sources import csv_events as csv
from playmart.sources import tables
from tests.compare import assert_same_rows, duck


def test_lake_month_reads_one_partition(spark, sf_small, scratch_dir):
    out = jobs.build_lake(spark, sf_small, f"{scratch_dir}/lake")
    month = jobs.lake_month(spark, out, 2024, 1)
    plan = month._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(year" in plan and "(month#" in plan
    full = jobs.read_lake_songplays(spark, out)
    assert month.count() == full.where("year = 2024 AND month = 1").count() > 0
    assert dict(month.dtypes)["year"] == "int"
    n = full.count()
    again = jobs.build_lake(spark, sf_small, out)
    assert jobs.read_lake_songplays(spark, again).count() == n


def test_warehouse_rerun_appends(spark, sf_small, scratch_dir):
    spark.sql(f"CREATE DATABASE IF NOT EXISTS wh_case LOCATION '{scratch_dir}/wh'")
    args = (tables.log_lines(spark, sf_small), tables.json_paths(spark, sf_small),
            tables.song_files(spark, sf_small))
    first = jobs.load_warehouse(spark, *args, "wh_case").count()
    users = spark.table("wh_case.users").count()
    second = jobs.load_warehouse(spark, *args, "wh_case", reset=False).count()
    assert second == 2 * first
    assert spark.table("wh_case.users").count() == 2 * users
    ids = spark.table("wh_case.songplays").agg(F.min("songplay_id")).first()[0]
    assert ids == 0


def test_publish_keeps_old_version_when_rejected(spark, scratch_dir):
    old = spark.createDataFrame([(1, "a")], "id int, v string")
    sinks.publish(old, "default.publish_case", scratch_dir)
    new = spark.createDataFrame([(2, "b")], "id int, v string")

    def reject(df):
        raise ValueError("bad rows")

    with pytest.raises(sinks.LoadRejected):
        sinks.publish(new, "default.publish_case", scratch_dir, validate=reject)
    assert [tuple(r) for r in spark.table("default.publish_case").collect()] == [(1, "a")]
    sinks.publish(new, "default.publish_case", scratch_dir)
    assert [tuple(r) for r in spark.table("default.publish_case").collect()] == [(2, "b")]


def test_rules_stop_at_first_failure(spark):
    songs = spark.createDataFrame([("S1",), (None,)], "song_id string")
    rules = spark.createDataFrame(
        [(1, "songs", "SELECT COUNT(*) FROM songs", 2),
         (2, "songs", "SELECT COUNT(*) FROM songs WHERE song_id IS NULL", 0),
         (3, "songs", "SELECT COUNT(*) FROM songs", 2)],
        "rule_id int, target_table string, check_sql string, expected_value long")
    report = quality.run_rules(spark, rules, {"songs": songs})
    assert [(r.rule_id, r.actual, r.passed) for r in report.orderBy("rule_id").collect()] == \
        [(1, 2, True), (2, 1, False)]
    with pytest.raises(quality.QualityCheckFailed):
        quality.raise_on_failure(report)


def test_null_key_check_counts_rows(spark):
    users = spark.createDataFrame([(1,), (None,)], "user_id int")
    report = quality.null_key_counts([("users", "user_id", users)]).first()
    assert report.null_rows == 1 and report.passed is False


def test_constraint_counts(spark):
    df = spark.createDataFrame([("a", 1), ("a", 2), ("a", 3), ("b", 4), (None, 5), (None, 6)],
                               "k string, v int")
    r = quality.constraint_violations("t", df, "k", ["k"]).first()
    assert (r.rows, r.null_rows, r.duplicate_keys, r.extra_rows) == (6, 2, 1, 2)


def test_extract_csv_round_trip(spark, sf_small, scratch_dir):
    rows = tables.csv_events(spark, sf_small)
    extract = lookup_tables.build_query_tables(rows, "lookup_case", f"{scratch_dir}/extract")
    back = (spark.read.option("header", True).option("escape", '"').option("multiLine", True)
            .csv(f"{scratch_dir}/extract").na.fill(""))
    assert extract.exceptAll(back).count() == 0 and back.exceptAll(extract).count() == 0
    for name in ("session_song", "session_user", "user_song"):
        assert spark.table(f"lookup_case.{name}").count() > 0


def test_read_event_csvs(spark, scratch_dir):
    # Made-up export with a quoted comma, a doubled quote, an empty field and trailing spaces.
    header = ",".join(csv.CSV_FIELDS)
    line = ('"Art, ist","Logged In","Ann","F","0","Lee","200.5","free","Town, ST","PUT",'
            '"NextSong","1.70286E+12","7","Say ""hi"" ","200","1702860000123",""')
    path = f"{scratch_dir}/event_data"
    import os
    os.makedirs(path)
    with open(f"{path}/2024-01-01-events.csv", "w", encoding="utf-8") as fh:
        fh.write(header + "\r\n" + line + "\r\n")
    got = csv.read_event_csvs(spark, path).first()
    assert got.artist == "Art, ist" and got.song == 'Say "hi" ' and got.userId == ""
    typed = csv.typed_events(csv.read_event_csvs(spark, path)).first()
    assert typed.registration == 1702860000000 and typed.ts == 1702860000123
    assert typed.userId is None and typed.length == 200.5


def test_refresh_rerun_same_tables_and_failed_load_keeps_old(spark, sf_small, scratch_dir):
    spark.sql(f"CREATE DATABASE IF NOT EXISTS refresh_case LOCATION '{scratch_dir}/db'")
    args = [tables.log_lines(spark, sf_small), tables.json_paths(spark, sf_small),
            tables.song_files(spark, sf_small), tables.quality_rules(spark, sf_small),
            "refresh_case", f"{scratch_dir}/versions"]
    jobs.hourly_refresh(spark, *args, fail_on_rule=False)
    first = sorted(tuple(r) for r in spark.table("refresh_case.songplays").collect())
    jobs.hourly_refresh(spark, *args, fail_on_rule=False)
    assert sorted(tuple(r) for r in spark.table("refresh_case.songplays").collect()) == first
    # a run whose staged events hold no play is rejected before songplays is replaced
    no_lines = args[0].limit(0)
    with pytest.raises(sinks.LoadRejected):
        jobs.hourly_refresh(spark, no_lines, *args[1:], fail_on_rule=False)
    assert sorted(tuple(r) for r in spark.table("refresh_case.songplays").collect()) == first


@pytest.mark.parametrize("runner,sql", [
    (jobs.lake_star_build, jobs.LAKE_STAR_BUILD_SQL),
    (jobs.lake_month_plays, jobs.LAKE_MONTH_PLAYS_SQL),
    (jobs.lake_star_local, jobs.LAKE_STAR_LOCAL_SQL),
    (jobs.null_key_counts, jobs.NULL_KEY_COUNTS_SQL),
    (jobs.constraint_violations, jobs.CONSTRAINT_VIOLATIONS_SQL),
], ids=["lake_star_build", "lake_month_plays", "lake_star_local", "null_key_counts",
        "constraint_violations"])
def test_jobs_match_sql(spark, odd, runner, sql):
    assert_same_rows(runner(spark, odd), duck(odd), sql)
