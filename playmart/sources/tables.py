"""Typed input tables stored as Parquet, one dataset per table in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The inputs a folder of listening data holds.
INPUT_TABLES = ("log_events", "log_lines", "csv_events", "song_records",
                "song_files", "listener_dim", "json_paths", "quality_rules")


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one input table; Parquet gives column pruning and filter pushdown."""
    return spark.read.parquet(table_path(folder, name))


def log_events(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "log_events")


def song_records(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "song_records")


def log_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "log_lines")


def song_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "song_files")


def csv_events(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "csv_events")


def listener_dim(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "listener_dim")


def json_paths(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "json_paths")


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "quality_rules")
