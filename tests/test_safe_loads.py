"""Loads that fail or run again leave correct tables; JSON values keep their type."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from playmart.operators import quality, reports, sinks
from playmart.plans import jobs
from playmart.sources import files, tables


def _log(spark, lines):
    rows = [(f"log_data/2024/01/2024-01-0{i + 1}-events.json", 1, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_path string, line_no int, line string")


# Made-up log lines, some deliberately malformed.
LINES = [
    '{"ts":1.704E+12,"song":5,"sessionId":"7","length":218.5,"status":true}',
    '{"ts":1704000000000,"song":"A","sessionId":7,"length":"218.5","status":3.7}',
    '{"a":{"b":1}} {"a":2}',
    "{'song':'A'}",
    '{"song":"A","length":NaN}',
    '{"song":"A"},{"song":"B"}',
    "[1]",
]


def _refresh(spark, folder, songs, root):
    return jobs.hourly_refresh(spark, tables.log_lines(spark, folder), tables.json_paths(spark, folder), songs,
                               tables.quality_rules(spark, folder), "safe_refresh", root, fail_on_rule=False)


def test_refresh_without_songs_keeps_all_tables(spark, sf_small, scratch_dir):
    songs = tables.song_files(spark, sf_small)
    sinks.create_database(spark, "safe_refresh", drop=True, location=f"{scratch_dir}/db")
    _refresh(spark, sf_small, songs, f"{scratch_dir}/v")
    names = ("songplays", "users", "songs", "artists", "time")
    before = {n: spark.table(f"safe_refresh.{n}").count() for n in names}
    with pytest.raises(sinks.LoadRejected):
        _refresh(spark, sf_small, songs.limit(0), f"{scratch_dir}/v")
    assert all(before.values())
    assert {n: spark.table(f"safe_refresh.{n}").count() for n in names} == before


def test_warehouse_ids_continue(spark, sf_small, scratch_dir):
    sinks.create_database(spark, "safe_warehouse", drop=True, location=f"{scratch_dir}/db")
    inputs = (tables.log_lines(spark, sf_small), tables.json_paths(spark, sf_small), tables.song_files(spark, sf_small))
    count = jobs.load_warehouse(spark, *inputs, "safe_warehouse").count()
    again = jobs.load_warehouse(spark, *inputs, "safe_warehouse", reset=False)
    assert sorted(r.songplay_id for r in again.select("songplay_id").collect()) == list(range(2 * count))


def test_partitioned_and_managed_tables_are_replaced(spark, scratch_dir):
    sinks.create_database(spark, "safe_publish", drop=True, location=f"{scratch_dir}/db")
    for value in (1, 2, 3):
        rows = spark.createDataFrame([(value, "p")], "x int, part string")
        assert sinks.publish(rows, "safe_publish.t", f"{scratch_dir}/v", partition_by=["part"]).first().x == value
    spark.range(3).write.saveAsTable("safe_publish.m")
    assert sinks.publish(spark.range(5), "safe_publish.m", f"{scratch_dir}/v").count() == 5


def test_rules_leave_the_callers_views_alone(spark):
    rules = spark.createDataFrame([(1, "select count(*) from users", 2)], "rule_id int, check_sql string, expected_value long")
    spark.range(9).createOrReplaceTempView("users")
    report = quality.run_rules(spark, rules, {"users": spark.range(2), "songs": spark.range(1)})
    assert report.first().passed and spark.table("users").count() == 9
    assert "songs" not in {t.name for t in spark.catalog.listTables()}
    spark.catalog.dropTempView("users")


def test_late_report_takes_undated_paths(spark, sf_small):
    events = tables.log_events(spark, sf_small).limit(3).withColumn("file_path", F.lit("log_data/manual.json"))
    assert [(r.rows, r.late_rows, r.max_days_late) for r in reports.late_event_report(events).collect()] == [(3, 0, 0)]


def test_files_under_a_root_with_special_characters(spark, scratch_dir):
    root = f"{scratch_dir}/a+b(1)"
    spark.createDataFrame([("{}",)], "value string").coalesce(1).write.text(f"{root}/log")
    assert files.read_whole_files(spark, root, "*.txt").first().file_path.startswith("log/")


def test_refresh_quarantines_rows_with_null_keys(spark, sf_mid, scratch_dir):
    report = jobs.hourly_refresh(spark, tables.log_lines(spark, sf_mid), tables.json_paths(spark, sf_mid), tables.song_files(spark, sf_mid),
                                 tables.quality_rules(spark, sf_mid), "null_keys", scratch_dir, fail_on_rule=False)
    for name, columns in {**jobs.NOT_NULL, "time": ("start_time",)}.items():
        assert spark.table(f"null_keys.{name}").where(" OR ".join(f"{c} IS NULL" for c in columns)).count() == 0
    reasons = {r.reason: r["count"] for r in spark.table("null_keys.quarantine").groupBy("reason").count().collect()}
    assert reasons["null_in_users"] > 0 and reasons["null_in_songplays"] > 0 and reasons["not_json"] > 0
    assert report.orderBy("rule_id").first().passed
