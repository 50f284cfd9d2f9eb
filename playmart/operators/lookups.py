"""Keyed lookup tables built from the daily CSV exports.

Each table answers one question by key, the way a wide-column store lays a
table out for a single access pattern. A later row replaces an earlier one
with the same key, "later" meaning (source_file, line_no) order; the pick is
``max(struct(source_file, line_no, values))`` per key, a partial aggregate
that stays cheap on a hot session or song.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.functions.keys import text_to_number

ARRIVAL = ["source_file", "line_no"]


def last_per_key(rows: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """One row per key holding the values of its last row in arrival order."""
    last = F.max(F.struct(*[F.col(c) for c in ARRIVAL], *[F.col(c) for c in values]))
    return (rows.groupBy(*keys).agg(last.alias("_last"))
                .select(*keys, *[F.col(f"_last.{c}").alias(c) for c in values]))


def _with_artist(csv_rows: DataFrame) -> DataFrame:
    return csv_rows.where(F.col("artist") != "")


def session_song(csv_rows: DataFrame) -> DataFrame:
    """(session_id, item_in_session) -> artist, song_title, song_length (float)."""
    rows = _with_artist(csv_rows).select(
        text_to_number("sessionId", "int").alias("session_id"),
        text_to_number("itemInSession", "int").alias("item_in_session"),
        "artist", F.col("song").alias("song_title"),
        text_to_number("length", "float").alias("song_length"), *ARRIVAL)
    return last_per_key(rows, ["session_id", "item_in_session"],
                        ["artist", "song_title", "song_length"])


def session_user(csv_rows: DataFrame) -> DataFrame:
    """(session_id, user_id, item_in_session) -> artist, song_title, names."""
    rows = _with_artist(csv_rows).where(F.col("userId") != "").select(
        text_to_number("sessionId", "int").alias("session_id"),
        text_to_number("userId", "int").alias("user_id"),
        text_to_number("itemInSession", "int").alias("item_in_session"),
        "artist", F.col("song").alias("song_title"),
        F.col("firstName").alias("first_name"), F.col("lastName").alias("last_name"), *ARRIVAL)
    return last_per_key(rows, ["session_id", "user_id", "item_in_session"],
                        ["artist", "song_title", "first_name", "last_name"])


def user_song(csv_rows: DataFrame) -> DataFrame:
    """(song_title, user_id) -> first_name, last_name; namesakes stay apart."""
    rows = _with_artist(csv_rows).where(F.col("userId") != "").select(
        F.col("song").alias("song_title"),
        text_to_number("userId", "int").alias("user_id"),
        F.col("firstName").alias("first_name"), F.col("lastName").alias("last_name"), *ARRIVAL)
    return last_per_key(rows, ["song_title", "user_id"], ["first_name", "last_name"])


# Layout of each table: partition key first, then clustering columns.
LAYOUTS = {
    "session_song": (["session_id"], ["item_in_session"]),
    "session_user": (["session_id"], ["user_id", "item_in_session"]),
    "user_song": (["song_title"], ["user_id"]),
}


def write_keyed_table(df: DataFrame, table: str, partition_key: list[str],
                      clustering: list[str], buckets: int) -> None:
    """Save a table bucketed on its first partition-key column and sorted by
    the whole key, so a lookup by partition key reads one bucket, in order.

    Tasks write whole buckets. One that holds much more than the others, such as that of a
    hit song, is split into several files of the advisory size.
    """
    bucket = F.pmod(F.hash(partition_key[0]), F.lit(buckets))
    (df.withColumn("_bucket", bucket).hint("rebalance", "_bucket").drop("_bucket")
       .write.mode("overwrite").format("parquet")
       .bucketBy(buckets, partition_key[0])
       .sortBy(*partition_key, *clustering)
       .saveAsTable(table))


def read_partition_ordered(spark: SparkSession, table: str, partition_values: dict,
                           clustering: list[str]) -> DataFrame:
    """One partition of a keyed table in ascending clustering-key order."""
    df = spark.table(table)
    for col, value in partition_values.items():
        df = df.where(F.col(col) == F.lit(value))
    return df.orderBy(*clustering)
