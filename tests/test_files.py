"""Reading raw files from a directory tree. The files are made up for the test."""

from __future__ import annotations

import os

from playmart.operators import lookups
from playmart.plans import jobs, raw_files
from playmart.sources import csv_events
from playmart.sources.files import read_line_files, read_whole_files


def _write(root, rel, text):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def test_a_task_reads_many_tiny_files(spark, scratch_dir):
    root = os.path.join(scratch_dir, "tiny")
    for n in range(200):
        _write(root, f"{n % 7}/{n}.json", f"{n}\n")
    size, group = "spark.sql.files.maxPartitionBytes", f"tiny files {scratch_dir}"
    before = spark.conf.get(size), spark.conf.get("spark.sql.files.openCostInBytes")
    spark.conf.set(size, "8m")
    spark.sparkContext.setJobGroup(group, group)
    try:
        got = {(r.file_path, r.content) for r in read_whole_files(spark, root).collect()}
    finally:
        spark.conf.set(size, before[0])
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert got == {(f"{n % 7}/{n}.json", f"{n}\n") for n in range(200)}
    assert spark.conf.get("spark.sql.files.openCostInBytes") == before[1]
    status = spark.sparkContext.statusTracker()
    stages = [status.getStageInfo(s) for j in status.getJobIdsForGroup(group) for s in status.getJobInfo(j).stageIds]
    assert 0 < max(s.numTasks for s in stages if s) <= 20


def test_lake_from_json_files(spark, scratch_dir):
    root = os.path.join(scratch_dir, "files")
    play = '{"artist":"A","song":"T","length":2.5,"page":"NextSong","ts":1704067200000,"userId":"7","sessionId":1}'
    _write(root, "log_data/2024/01/2024-01-01-events.json", play + '\n{"page":"Home","ts":1}\n')
    for name in ("TR1", "TR2"):  # the same song in two files
        _write(root, f"song_data/A/B/C/{name}.json",
               '{"song_id":"S1","title":"T","artist_id":"R1","artist_name":"A","duration":2.5,"year":1999}')
    tables = os.path.join(scratch_dir, "tables")
    raw_files.import_json_tree(spark, root, tables)
    jobs.build_lake(spark, tables, f"{tables}/lake")
    got = jobs.read_lake_songplays(spark, f"{tables}/lake").collect()
    assert [(r.user_id, r.song_id, r.artist_id, r.year, r.month) for r in got] == [("7", "S1", "R1", 2024, 1)]


def test_last_csv_row_of_a_session_item_wins(spark, scratch_dir):
    root = os.path.join(scratch_dir, "csv")
    header = ",".join(csv_events.CSV_FIELDS)

    def row(artist):
        values = {"artist": artist, "song": "T", "length": "1.5", "sessionId": "1", "itemInSession": "2"}
        return ",".join(values.get(name, "") for name in csv_events.CSV_FIELDS)

    _write(root, "2024-01-01-events.csv", "\n".join([header, row("old"), row("older"), row("")]) + "\n")
    _write(root, "2024-01-02-events.csv", "\n".join([header, row("first"), row("last")]) + "\n")
    got = lookups.session_song(csv_events.read_event_csvs(spark, root)).collect()
    assert [(r.session_id, r.item_in_session, r.artist) for r in got] == [(1, 2, "last")]


def test_line_numbers_of_a_file_read_by_many_tasks(spark, scratch_dir):
    root = os.path.join(scratch_dir, "50% more + é")
    lines = [("x" * (i % 90)) + ("\r" if i % 7 == 0 else " ") for i in range(400)] + ["", "", "end"]
    _write(root, "a/large 1+1.json", "\n".join(lines) + "\n")
    _write(root, "a/b%20c.json", "one\n\ntwo")
    _write(root, "a/none.json", "")
    _write(root, "a/other.txt", "no")
    size = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, "256")
    try:
        read = read_line_files(spark, root)
        assert read.select("file_path").distinct().count() == 2
        got = {(r.file_path, r.line_no): r.line for r in read.collect()}
    finally:
        spark.conf.set(size, before)
    want = {("a/large 1+1.json", n): line for n, line in enumerate(lines, 1)}
    assert got == want | {("a/b%20c.json", 1): "one", ("a/b%20c.json", 2): "", ("a/b%20c.json", 3): "two"}


def test_csv_rows_with_line_breaks_and_quotes(spark, scratch_dir):
    root = os.path.join(scratch_dir, "daily csv")
    odd = ["", " a ", 'say ""hi""', "a,b", "back\\", '\\""', "two\nlines", "cr\rlf\r\nend", "Ã©", "NULL", "#x"]
    for day in (1, 2):
        rows = [",".join(f'"{value if i == 9 else odd[(n + i) % len(odd)] if i in (0, 13) else ""}"' for i in range(17))
                for n, value in enumerate(odd * day)]
        _write(root, f"event_data/2024-01-0{day}.csv", "\n".join([",".join(csv_events.CSV_FIELDS), *rows]) + "\n")
    got = {(r.source_file, r.line_no): (r.artist, r.method, r.song) for r in csv_events.read_event_csvs(spark, root).collect()}
    plain = [value.replace('""', '"') for value in odd]
    n = len(odd)
    assert got == {(f"event_data/2024-01-0{day}.csv", at + 2): (plain[at % n], plain[at % n], plain[(at + 13) % n])
                   for day in (1, 2) for at in range(n * day)}


def test_lake_straight_from_files(spark, scratch_dir):
    root = os.path.join(scratch_dir, "raw files +1")
    play = '{"artist":"A","song":"T","length":2.5,"page":"NextSong","ts":1704067200000,"userId":"7","sessionId":1}'
    _write(root, "log_data/2024/01/2024-01-01-events.json", play + "\nbroken\n" + play)
    _write(root, "song_data/A/B/C/TR1.json", '{"song_id":"S1","title":"T","artist_id":"R1","artist_name":"A","duration":2.5,"year":1999}')
    for _ in range(2):
        out = jobs.build_lake_from_files(spark, root, f"{scratch_dir}/lake")
    got = jobs.read_lake_songplays(spark, out).collect()
    assert [(r.user_id, r.song_id, r.artist_id, r.year, r.month) for r in got] == [("7", "S1", "R1", 2024, 1)] * 2
