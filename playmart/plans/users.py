"""Keeping the users dimension current from new plays.

New rows are plays whose userId is digits; their order is event time, then
session, item and file. Each merge returns the whole new table; ``publish``
(see ``playmart.operators.sinks``) replaces the stored table only after the
new version is written and validated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.functions.keys import digits_to_int
from playmart.operators import merges
from playmart.operators.plays import EVENT_ORDER, digit_users, plays
from playmart.sources import tables

VALUES = ["first_name", "last_name", "gender", "level"]


def new_user_rows(events: DataFrame) -> DataFrame:
    return digit_users(plays(events)).select(
        digits_to_int("userId", "bigint").alias("user_id"),
        F.col("firstName").alias("first_name"), F.col("lastName").alias("last_name"),
        "gender", "level", *EVENT_ORDER)


def merge_users(target: DataFrame, events: DataFrame, policy: str) -> DataFrame:
    new = new_user_rows(events)
    target = target.select(F.col("user_id").cast("bigint").alias("user_id"), *VALUES)
    if policy == "insert_ignore":
        return merges.insert_ignore(target, new, "user_id", EVENT_ORDER, VALUES)
    if policy == "upsert_level":
        return merges.upsert_columns(target, new, "user_id", EVENT_ORDER, VALUES, ["level"])
    if policy == "last_wins":
        return merges.upsert_last_wins(target, new, "user_id", EVENT_ORDER, VALUES)
    raise ValueError(f"unknown merge policy {policy!r}")


def _run(spark: SparkSession, folder: str, policy: str) -> DataFrame:
    return merge_users(tables.listener_dim(spark, folder), tables.log_events(spark, folder),
                       policy)


def insert_ignore_users(spark: SparkSession, folder: str) -> DataFrame:
    """Existing users keep their row; new users take their earliest play."""
    return _run(spark, folder, "insert_ignore")


def upsert_user_level(spark: SparkSession, folder: str) -> DataFrame:
    """Level from the latest play; names and gender keep the first value."""
    return _run(spark, folder, "upsert_level")


def upsert_last_wins_users(spark: SparkSession, folder: str) -> DataFrame:
    """The latest play replaces the whole row of its user."""
    return _run(spark, folder, "last_wins")


# ----------------------------------------------------------------- the same results in plain SQL
_NEW = """
SELECT CAST(userId AS BIGINT) AS user_id, firstName AS first_name, lastName AS last_name,
       gender, level,
       row_number() OVER (PARTITION BY CAST(userId AS BIGINT) ORDER BY ts, sessionId,
         itemInSession, file_path, firstName, lastName, gender, level) AS first_rn,
       row_number() OVER (PARTITION BY CAST(userId AS BIGINT) ORDER BY ts DESC, sessionId DESC,
         itemInSession DESC, file_path DESC, firstName DESC NULLS LAST, lastName DESC NULLS LAST,
         gender DESC NULLS LAST, level DESC NULLS LAST) AS last_rn
FROM log_events WHERE page = 'NextSong' AND regexp_full_match(userId, '[0-9]+')
"""

INSERT_IGNORE_USERS_SQL = f"""
SELECT user_id, first_name, last_name, gender, level FROM listener_dim
UNION ALL
SELECT user_id, first_name, last_name, gender, level FROM ({_NEW}) n
WHERE first_rn = 1 AND user_id NOT IN (SELECT user_id FROM listener_dim)
"""

UPSERT_USER_LEVEL_SQL = f"""
WITH n AS ({_NEW}),
f AS (SELECT * FROM n WHERE first_rn = 1), l AS (SELECT * FROM n WHERE last_rn = 1)
SELECT coalesce(t.user_id, f.user_id) AS user_id,
       CASE WHEN t.user_id IS NOT NULL THEN t.first_name ELSE f.first_name END AS first_name,
       CASE WHEN t.user_id IS NOT NULL THEN t.last_name ELSE f.last_name END AS last_name,
       CASE WHEN t.user_id IS NOT NULL THEN t.gender ELSE f.gender END AS gender,
       CASE WHEN l.user_id IS NOT NULL THEN l.level ELSE t.level END AS level
FROM listener_dim t FULL OUTER JOIN f ON t.user_id = f.user_id
LEFT JOIN l ON l.user_id = coalesce(t.user_id, f.user_id)
"""

UPSERT_LAST_WINS_USERS_SQL = f"""
WITH l AS (SELECT * FROM ({_NEW}) WHERE last_rn = 1)
SELECT coalesce(l.user_id, t.user_id) AS user_id,
       CASE WHEN l.user_id IS NOT NULL THEN l.first_name ELSE t.first_name END AS first_name,
       CASE WHEN l.user_id IS NOT NULL THEN l.last_name ELSE t.last_name END AS last_name,
       CASE WHEN l.user_id IS NOT NULL THEN l.gender ELSE t.gender END AS gender,
       CASE WHEN l.user_id IS NOT NULL THEN l.level ELSE t.level END AS level
FROM listener_dim t FULL OUTER JOIN l ON t.user_id = l.user_id
"""


def merge_users_into(spark: SparkSession, table: str, events: DataFrame, policy: str,
                     root: str, initial: DataFrame | None = None) -> DataFrame:
    """Merge new plays into a stored users table and replace it as a whole.

    The merged table is written as a new version and only then becomes the
    table, so a failed merge leaves the old one. ``initial`` seeds the table
    when it does not exist yet (for example an earlier dimension).
    """
    from playmart.operators import sinks

    if spark.catalog.tableExists(table):
        current = spark.table(table)
    elif initial is not None:
        current = initial
    else:
        current = spark.createDataFrame([], "user_id bigint, first_name string, "
                                            "last_name string, gender string, level string")
    return sinks.publish(merge_users(current, events, policy), table, root)
