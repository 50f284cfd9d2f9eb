"""The end-to-end jobs: lake build, warehouse load and checked hourly refresh.

Each job has one entry point taking its input and output locations. The
``*_query`` wrappers run a job over a folder of input tables into a fresh
folder of the shared work directory and return the table named in their
docstring.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playmart.functions import time as tm
from playmart.functions.keys import session_second_hash
from playmart.operators import dims, facts, folders, quality, sinks
from playmart.operators.ids import number_rows
from playmart.plans import star
from playmart.plans.ingest import DAY_TEMPLATE, day_params
from playmart.schemas import (
    FACT_COLUMNS, LOG_SCHEMA, SONG_SCHEMA, STAGING_EVENTS_FIELDS, STAGING_SONGS_FIELDS, ddl_of)
from playmart.session import fresh_location, stored_copy
from playmart.sources import raw_json, tables
from playmart.sources.files import read_line_files, read_whole_files
from playmart.sources.paths import render_template

# ====================================================================== lake
LAKE_SONGPLAYS_SCHEMA = ("start_time timestamp, user_id string, level string, song_id string, "
                         "artist_id string, session_id int, location string, user_agent string, "
                         "year int, month int")


def _read_declared(spark: SparkSession, folder: str):
    """Typed inputs read with their declared schemas (no inference)."""
    path_field = T.StructField("file_path", T.StringType(), True)
    song_cols = T.StructType(SONG_SCHEMA.fields + [path_field])
    log_cols = T.StructType(LOG_SCHEMA.fields + [path_field])
    songs = spark.read.schema(song_cols).parquet(tables.table_path(folder, "song_records"))
    events = spark.read.schema(log_cols).parquet(tables.table_path(folder, "log_events"))
    return songs, events


def _write(df: DataFrame, path: str, partition_by: list[str] | None = None,
           wide: bool = False) -> None:
    """Overwrite a Parquet dataset, optionally partitioned into folders.

    ``wide`` layouts have many folders of little data each (songs by year and
    artist): rows are hashed on the partition columns over a fixed number of
    writers, so each folder gets one file and the folders are spread over
    all tasks (adaptive coalescing would otherwise leave one task creating
    every folder). On a mounted file system (file:/...) the tasks make those
    folders themselves, see ``folders``. Other layouts have few folders holding much data (facts
    by month): a rebalance on the partition columns lets adaptive execution
    split each large folder's rows into advisory-sized files over many
    tasks, instead of sending a whole month to one task.
    """
    w = df
    if partition_by and wide and path.startswith("file:/"):
        folders.write_folders(df, path, partition_by)
        return
    if partition_by and wide:
        n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        w = df.repartition(n, *partition_by)
    elif partition_by:
        w = df.hint("rebalance", *partition_by)
    writer = w.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def build_lake(spark: SparkSession, input_folder: str, output: str,
               song_partitions: tuple[str, ...] = ("year", "artist_id")) -> str:
    """Write songs, artists, users, time and songplays as Parquet datasets.

    Every dataset is overwritten, so a rerun gives the same output. Songs are
    partitioned by ``song_partitions`` (year and artist by default; one
    folder per artist at scale, so make it coarser for big catalogs), time
    and songplays by year and month.
    """
    records, events = _read_declared(spark, input_folder)
    return write_lake(events, records, output, song_partitions)


def build_lake_from_files(spark: SparkSession, root: str, output: str,
                          song_partitions: tuple[str, ...] = ("year", "artist_id")) -> str:
    """The same datasets straight from a folder of raw JSON files.

    Songs are read from song_data and events from log_data below ``root``, as
    ``read_song_json`` and ``read_log_json`` define them. Each file is parsed
    once; its records are kept as Parquet for the five datasets.
    """
    events = raw_json.read_log_json(_below("log_data", read_line_files(spark, f"{root}/log_data")))
    records = raw_json.read_song_json(_below("song_data", read_whole_files(spark, f"{root}/song_data")))
    return write_lake(stored_copy(events, "lake-events"), stored_copy(records, "lake-records"), output, song_partitions)


def _below(part: str, files: DataFrame) -> DataFrame:
    return files.withColumn("file_path", F.concat(F.lit(f"{part}/"), "file_path"))


def write_lake(events: DataFrame, records: DataFrame, output: str, song_partitions: tuple[str, ...]) -> str:
    """Overwrite the five datasets of the lake with those of ``events`` and ``records``."""
    _write(dims.dim_songs_distinct(records), f"{output}/songs", list(song_partitions), wide=True)
    _write(dims.dim_artists_distinct(records), f"{output}/artists")
    users = dims.plays(events).select(
        F.col("userId").alias("user_id"), F.col("firstName").alias("first_name"),
        F.col("lastName").alias("last_name"), "gender", "level").distinct()
    _write(users, f"{output}/users")
    _write(dims.dim_time_lake(events), f"{output}/time", ["year", "month"])
    write_lake_songplays(events, records, output)
    return output


def write_lake_songplays(events: DataFrame, records: DataFrame, output: str) -> None:
    """The songplays dataset of the lake, partitioned by year and month."""
    _write(facts.songplays_lake(events, records), f"{output}/songplays", ["year", "month"])


def read_lake_songplays(spark: SparkSession, output: str) -> DataFrame:
    """The written songplays with their declared schema (partition types kept)."""
    return spark.read.schema(LAKE_SONGPLAYS_SCHEMA).parquet(f"{output}/songplays")


def lake_star_build(spark: SparkSession, folder: str) -> DataFrame:
    """Build the lake over a folder; returns the songplays dataset read back."""
    out = build_lake(spark, folder, fresh_location(spark, "lake"))
    return read_lake_songplays(spark, out)


def lake_month(spark: SparkSession, output: str, year: int, month: int) -> DataFrame:
    """One month of written songplays; the filter prunes to that partition."""
    plays = read_lake_songplays(spark, output)
    return plays.where((F.col("year") == year) & (F.col("month") == month))


def lake_month_plays(spark: SparkSession, folder: str, year: int = 2024,
                     month: int = 1) -> DataFrame:
    """Write the lake's songplays over a folder, then read back one month's partition."""
    records, events = _read_declared(spark, folder)
    out = fresh_location(spark, "lake")
    write_lake_songplays(events, records, out)
    return lake_month(spark, out, year, month)


def build_lake_local(spark: SparkSession, input_folder: str, output: str) -> str:
    """Local variant: nothing deduplicated, nothing partitioned."""
    records, events = _read_declared(spark, input_folder)
    _write(dims.songs_projection(records), f"{output}/songs")
    _write(dims.artists_projection(records), f"{output}/artists")
    _write(dims.plays(events).select(
        F.col("userId").alias("user_id"), F.col("firstName").alias("first_name"),
        F.col("lastName").alias("last_name"), "gender", "level"), f"{output}/users")
    time = dims.plays(events).select(tm.epoch_s_to_instant("ts").alias("start_time"),
                                     *tm.calendar_parts(tm.epoch_s_to_ntz("ts"), tm.SUNDAY_1))
    _write(time, f"{output}/time")
    _write(facts.songplays_lake_local(events, records), f"{output}/songplays")
    return output


def lake_star_local(spark: SparkSession, folder: str) -> DataFrame:
    """Build the local lake variant over a folder; returns its songplays read back."""
    out = build_lake_local(spark, folder, fresh_location(spark, "lake_local"))
    return spark.read.schema(LAKE_SONGPLAYS_SCHEMA.rsplit(", year", 1)[0]) \
        .parquet(f"{out}/songplays")


# ====================================================================== warehouse
STAGING_EVENTS_DDL = ddl_of(STAGING_EVENTS_FIELDS)
STAGING_SONGS_DDL = ddl_of(STAGING_SONGS_FIELDS)
QUARANTINE_DDL = "`file_path` string, `line_no` int, `reason` string, `line` string"
SONGPLAYS_DDL = ("`songplay_id` bigint, `start_time` timestamp_ntz, `user_id` int, "
                 "`level` string, `song_id` string, `artist_id` string, `session_id` int, "
                 "`location` string, `user_agent` string")
USERS_DDL = "`user_id` int, `first_name` string, `last_name` string, `gender` string, " \
            "`level` string"
WH_SONGS_DDL = ("`song_id` string, `title` string, `artist_id` string, `year` int, "
                "`duration` decimal(18,0)")
WH_ARTISTS_DDL = ("`artist_id` string, `name` string, `location` string, "
                  "`latitude` decimal(18,0), `longitude` decimal(18,0)")
WH_TIME_DDL = ("`start_time` timestamp_ntz, `hour` int, `day` int, `week` int, `month` int, "
               "`year` int, `weekday` int")

_WAREHOUSE_TABLES = {
    "staging_events": STAGING_EVENTS_DDL, "staging_songs": STAGING_SONGS_DDL,
    "quarantine": QUARANTINE_DDL, "songplays": SONGPLAYS_DDL, "users": USERS_DDL,
    "songs": WH_SONGS_DDL, "artists": WH_ARTISTS_DDL, "time": WH_TIME_DDL,
}


def warehouse_tables(staged_events: DataFrame, staged_songs: DataFrame, first_id: int = 0) -> dict:
    """The five star tables as the staged warehouse builds them, ids from ``first_id`` on."""
    p = staged_events.where(F.col("page") == "NextSong").alias("e")
    s = staged_songs.alias("s")
    joined = p.join(s, (F.col("e.song") == F.col("s.title"))
                    & (F.col("e.artist") == F.col("s.artist_name")), "inner")
    rows = joined.select(
        "e.ts", F.col("e.session_id"), F.col("e.item_in_session"),
        tm.epoch_ms_to_ntz("e.ts").alias("start_time"), F.col("e.user_id"), F.col("e.level"),
        F.col("s.song_id"), F.col("s.artist_id"), F.col("e.location"), F.col("e.user_agent"))
    songplays = number_rows(rows, ["ts", "session_id", "item_in_session", "song_id", "artist_id"],
                            "songplay_id", start=first_id).select("songplay_id", *FACT_COLUMNS)
    plays = staged_events.where(F.col("page") == "NextSong")
    users = plays.select("user_id", "first_name", "last_name", "gender", "level").distinct()
    songs = staged_songs.select("song_id", "title", "artist_id", "year", "duration").distinct()
    artists = staged_songs.select(
        "artist_id", F.col("artist_name").alias("name"),
        F.col("artist_location").alias("location"),
        F.col("artist_latitude").alias("latitude"),
        F.col("artist_longitude").alias("longitude")).distinct()
    times = (plays.select(tm.epoch_ms_to_ntz("ts").alias("start_time"))
             .where(F.col("start_time").isNotNull()).distinct()
             .select("start_time", *tm.calendar_parts("start_time", tm.SUNDAY_0)))
    return {"songplays": songplays, "users": users, "songs": songs, "artists": artists,
            "time": times}


def _staged_once(log_lines: DataFrame, json_paths: DataFrame, song_files: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(staged events, staged songs, quarantined lines), every line parsed once."""
    events = stored_copy(raw_json.parse_events(log_lines, raw_json.staging_paths(json_paths)), "parsed-events")
    songs = stored_copy(raw_json.parse_songs(song_files), "parsed-songs")
    (staged, bad_lines), (records, bad_songs) = raw_json.split_parsed(events), raw_json.split_parsed(songs)
    return staged, records, bad_lines.unionByName(bad_songs)


def load_warehouse(spark: SparkSession, log_lines: DataFrame, json_paths: DataFrame,
                   song_files: DataFrame, database: str, reset: bool = True) -> DataFrame:
    """Stage both inputs, then append the five star tables; returns songplays.

    With ``reset`` the staging and star tables are dropped and created first;
    without it a rerun appends everything again, as an append-only load does,
    with ids that continue after the last one.
    """
    sinks.create_database(spark, database)
    for name, ddl in _WAREHOUSE_TABLES.items():
        if reset:
            sinks.drop_table(spark, f"{database}.{name}")
        sinks.create_table(spark, f"{database}.{name}", ddl)
    staged, songs, bad = _staged_once(log_lines, json_paths, song_files)
    staged.select(*raw_json.STAGING_EVENT_COLUMNS).write.insertInto(
        f"{database}.staging_events", overwrite=True)
    songs.select(*raw_json.STAGING_SONG_COLUMNS).write.insertInto(
        f"{database}.staging_songs", overwrite=True)
    bad.write.insertInto(f"{database}.quarantine", overwrite=True)
    last_id = spark.table(f"{database}.songplays").agg(F.max("songplay_id")).first()[0]
    star = warehouse_tables(spark.table(f"{database}.staging_events"),
                            spark.table(f"{database}.staging_songs"),
                            first_id=0 if last_id is None else last_id + 1)
    for name in ("songplays", "users", "songs", "artists", "time"):
        sinks.append(star[name], f"{database}.{name}")
    return spark.table(f"{database}.songplays")


def warehouse_star_load(spark: SparkSession, folder: str) -> DataFrame:
    """Run the warehouse load over a folder's raw lines and files; returns songplays."""
    root = fresh_location(spark, "warehouse")
    database = "playmart_warehouse"
    sinks.create_database(spark, database, drop=True, location=root)
    return load_warehouse(spark, tables.log_lines(spark, folder),
                          tables.json_paths(spark, folder), tables.song_files(spark, folder),
                          database)


# ====================================================================== hourly refresh
def refresh_tables(staged_events: DataFrame, staged_songs: DataFrame) -> dict:
    """The five star tables as the hourly refresh builds them from staging.

    Durations are already whole numbers in staging, so equality of the
    decimal columns is the whole-second match.
    """
    p = staged_events.where(F.col("page") == "NextSong").alias("e")
    s = staged_songs.alias("s")
    cond = ((F.col("e.song") == F.col("s.title")) & (F.col("e.artist") == F.col("s.artist_name"))
            & (F.col("e.length") == F.col("s.duration")))
    start = tm.epoch_s_to_ntz("e.ts")
    songplays = p.join(s, cond, "left").select(
        session_second_hash(F.col("e.session_id"), start).alias("songplay_id"),
        start.alias("start_time"), F.col("e.user_id"), F.col("e.level"), F.col("s.song_id"),
        F.col("s.artist_id"), F.col("e.session_id"), F.col("e.location"),
        F.col("e.user_agent"))
    plays = staged_events.where(F.col("page") == "NextSong")
    users = plays.select("user_id", "first_name", "last_name", "gender", "level").distinct()
    songs = staged_songs.select("song_id", "title", "artist_id", "year", "duration").distinct()
    artists = staged_songs.select(
        "artist_id", F.col("artist_name").alias("name"),
        F.col("artist_location").alias("location"), F.col("artist_latitude").alias("latitude"),
        F.col("artist_longitude").alias("longitude")).distinct()
    return {"songplays": songplays, "users": users, "songs": songs, "artists": artists}


# Columns of the refreshed tables that must not be null; time follows songplays.
NOT_NULL = {"songplays": ("songplay_id", "start_time", "user_id"), "users": ("user_id",), "songs": ("song_id",),
            "artists": ("artist_id",)}


def split_incomplete(rows: DataFrame, name: str) -> tuple[DataFrame, DataFrame]:
    """Rows of a star table to load, and those with a null in a not-null column.

    The latter come in the form of quarantined lines: the row as JSON, and as
    reason 'null_in_' and the table's name.
    """
    complete = F.lit(True)
    for column in NOT_NULL[name]:
        complete = complete & F.col(column).isNotNull()
    return rows.where(complete), rows.where(~complete).select(
        F.lit(None).cast("string").alias("file_path"), F.lit(None).cast("int").alias("line_no"),
        F.lit(f"null_in_{name}").alias("reason"), F.to_json(F.struct("*")).alias("line"))


def _non_empty(df: DataFrame) -> None:
    if df.limit(1).count() == 0:
        raise ValueError("new version is empty")


def hourly_refresh(spark: SparkSession, log_lines: DataFrame, json_paths: DataFrame,
                   song_files: DataFrame, rules: DataFrame, database: str, root: str,
                   params: dict | None = None, template: str | None = None,
                   fail_on_rule: bool = True) -> DataFrame:
    """Create, stage, replace fact and dimensions, then check; returns the report.

    ``params`` with a ``template`` limits staging to the log files under the
    rendered path (one execution hour or day). Rows with a null in a column of
    ``NOT_NULL`` are quarantined with the unreadable lines. All five star tables are
    written and checked before the first is replaced, so a failed load, such as
    one without song files, leaves the previous tables, and a rerun after a
    stop gives the same tables. Rules run in rule_id order;
    the report is written before a failing rule fails the job.
    """
    sinks.create_database(spark, database)
    if params and template:
        prefix = render_template(template, params)
        log_lines = log_lines.where(F.col("file_path").startswith(prefix))
    staged, songs, bad = _staged_once(log_lines, json_paths, song_files)
    staging_events = sinks.publish(staged.select(*raw_json.STAGING_EVENT_COLUMNS),
                                   f"{database}.staging_events", root)
    staging_songs = sinks.publish(songs.select(*raw_json.STAGING_SONG_COLUMNS),
                                  f"{database}.staging_songs", root)
    versions = {}
    for name, df in refresh_tables(staging_events, staging_songs).items():
        complete, incomplete = split_incomplete(stored_copy(df, name), name)
        bad = bad.unionByName(incomplete)
        versions[name] = sinks.write_version(complete, f"{database}.{name}", root, validate=_non_empty)
    versions["time"] = sinks.write_version(dims.dim_time_from_fact(versions["songplays"][1]),
                                           f"{database}.time", root, validate=_non_empty)
    sinks.publish(bad, f"{database}.quarantine", root)
    star = {name: sinks.switch_version(spark, f"{database}.{name}", location, written.schema)
            for name, (location, written) in versions.items()}
    report = quality.run_rules(spark, rules, star)
    report = sinks.publish(report, f"{database}.quality_report", root)
    if fail_on_rule:
        quality.raise_on_failure(report)
    return report


def checked_hourly_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Run the refresh over a folder's raw inputs; returns the check report.

    The report is returned even when a rule fails; ``hourly_refresh`` with
    ``fail_on_rule`` is the form a scheduler calls.
    """
    root = fresh_location(spark, "refresh")
    return hourly_refresh(spark, tables.log_lines(spark, folder),
                          tables.json_paths(spark, folder), tables.song_files(spark, folder),
                          tables.quality_rules(spark, folder), "playmart_refresh", root,
                          fail_on_rule=False)


def hourly_params(ds: str) -> tuple[str, dict]:
    """Template and parameters for one execution day's log files."""
    return DAY_TEMPLATE, day_params(ds)


# ====================================================================== checks
def _star_lookup(spark: SparkSession, folder: str) -> dict:
    events, records = tables.log_events(spark, folder), tables.song_records(spark, folder)
    return {"songplays": facts.songplays_lookup(events, records),
            "users": dims.dim_users_current(events),
            "songs": dims.dim_songs_by_key(records),
            "artists": dims.dim_artists_by_key(records),
            "time": dims.dim_time_ms(events)}


def quality_checks(spark: SparkSession, folder: str, fail_on_rule: bool = False) -> DataFrame:
    """Load the key-unique star schema, then run the configured rules on it."""
    root = fresh_location(spark, "checked_star")
    database = "playmart_checked"
    sinks.create_database(spark, database)
    star = {name: sinks.publish(df, f"{database}.{name}", root)
            for name, df in _star_lookup(spark, folder).items()}
    report = quality.run_rules(spark, tables.quality_rules(spark, folder), star)
    report = sinks.publish(report, f"{database}.quality_report", root)
    if fail_on_rule:
        quality.raise_on_failure(report)
    return report


def null_key_counts(spark: SparkSession, folder: str, fail: bool = False) -> DataFrame:
    """Rows with a NULL user or song key in the set-based dimensions."""
    events, records = tables.log_events(spark, folder), tables.song_records(spark, folder)
    report = quality.null_key_counts([
        ("users", "user_id", dims.dim_users_distinct(events)),
        ("songs", "song_id", dims.dim_songs_distinct(records))])
    if fail and report.where(~F.col("passed")).limit(1).count() > 0:
        raise quality.QualityCheckFailed("a loaded dimension has NULL keys")
    return report


def constraint_violations(spark: SparkSession, folder: str) -> DataFrame:
    """NOT NULL and primary-key violations of the five tables the refresh loads.

    The fact is stored once, as two of the tables are checked from it.
    """
    events, records = tables.log_events(spark, folder), tables.song_records(spark, folder)
    stored = fresh_location(spark, "checked_fact")
    facts.songplays_hashed(events, records).write.parquet(stored)
    fact = spark.read.parquet(stored)
    parts = [
        quality.constraint_violations("songplays", fact, "songplay_id",
                                      ["songplay_id", "start_time", "user_id"]),
        quality.constraint_violations("users", dims.dim_users_distinct(events), "user_id",
                                      ["user_id"]),
        quality.constraint_violations("songs", dims.dim_songs_distinct(records), "song_id",
                                      ["song_id"]),
        quality.constraint_violations("artists", dims.dim_artists_distinct(records),
                                      "artist_id", ["artist_id"]),
        quality.constraint_violations("time", dims.dim_time_from_fact(fact), "start_time",
                                      ["start_time"]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ====================================================================== the same results in plain SQL
_PLAYS = "(SELECT * FROM log_events WHERE page = 'NextSong')"
_SECOND = "make_timestamp((p.ts // 1000) * 1000000)"

LAKE_STAR_BUILD_SQL = f"""
WITH songs AS (SELECT DISTINCT song_id, title, artist_id, year, duration FROM song_records),
artists AS (SELECT DISTINCT artist_id, artist_name AS name, artist_location, artist_latitude,
                            artist_longitude FROM song_records),
cat AS (SELECT s.song_id, s.title, s.artist_id, a.name, s.duration
        FROM songs s JOIN artists a ON s.artist_id = a.artist_id)
SELECT to_timestamp(p.ts // 1000) AS start_time, p.userId AS user_id, p.level, c.song_id,
       c.artist_id, p.sessionId AS session_id, p.location, p.userAgent AS user_agent,
       CAST(year({_SECOND}) AS INTEGER) AS year, CAST(month({_SECOND}) AS INTEGER) AS month
FROM {_PLAYS} p LEFT JOIN cat c
  ON p.song = c.title AND p.artist = c.name AND p.length = c.duration
"""

LAKE_MONTH_PLAYS_SQL = f"SELECT * FROM ({LAKE_STAR_BUILD_SQL}) WHERE year = 2024 AND month = 1"

LAKE_STAR_LOCAL_SQL = f"""
SELECT to_timestamp(p.ts // 1000) AS start_time, p.userId AS user_id, p.level, s.song_id,
       s.artist_id, p.sessionId AS session_id, p.location, p.userAgent AS user_agent
FROM {_PLAYS} p LEFT JOIN (
  SELECT s.song_id, s.title, s.artist_id, s.duration, a.artist_name AS name
  FROM song_records s JOIN song_records a ON s.artist_id = a.artist_id) s
  ON p.song = s.title AND p.artist = s.name AND p.length = s.duration
"""

NULL_KEY_COUNTS_SQL = f"""
SELECT 'users' AS table_name, 'user_id' AS key_column, count(*) AS null_rows,
       count(*) = 0 AS passed
FROM (SELECT DISTINCT CASE WHEN regexp_full_match(userId, '[0-9]+')
                           THEN TRY_CAST(userId AS INTEGER) END AS user_id,
                      firstName, lastName, gender, level FROM {_PLAYS})
WHERE user_id IS NULL
UNION ALL
SELECT 'songs', 'song_id', count(*), count(*) = 0
FROM (SELECT DISTINCT song_id, title, artist_id, year, duration FROM song_records)
WHERE song_id IS NULL
"""


def _violations_sql(table: str, source: str, key: str, not_null: list[str]) -> str:
    nulls = " OR ".join(f"{c} IS NULL" for c in not_null)
    return f"""
SELECT '{table}' AS table_name, sum(n)::BIGINT AS rows, sum(nulls)::BIGINT AS null_rows,
       count(*) FILTER (WHERE k IS NOT NULL AND n > 1) AS duplicate_keys,
       (sum(n) - count(*) FILTER (WHERE k IS NOT NULL)
        - coalesce(sum(n) FILTER (WHERE k IS NULL), 0))::BIGINT AS extra_rows
FROM (SELECT {key} AS k, count(*) AS n, count(*) FILTER (WHERE {nulls}) AS nulls
      FROM ({source}) GROUP BY {key})
"""


CONSTRAINT_VIOLATIONS_SQL = " UNION ALL ".join([
    _violations_sql("songplays", star.SONGPLAYS_HASHED_SQL, "songplay_id",
                    ["songplay_id", "start_time", "user_id"]),
    _violations_sql("users", star.DIM_USERS_DISTINCT_SQL, "user_id", ["user_id"]),
    _violations_sql("songs", star.DIM_SONGS_DISTINCT_SQL, "song_id", ["song_id"]),
    _violations_sql("artists", star.DIM_ARTISTS_DISTINCT_SQL, "artist_id", ["artist_id"]),
    _violations_sql("time", star.DIM_TIME_FROM_FACT_SQL, "start_time", ["start_time"]),
])
