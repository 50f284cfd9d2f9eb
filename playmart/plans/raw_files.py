"""Turning a tree of raw JSON files into the input tables the jobs read."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from playmart.sources import raw_json, tables
from playmart.sources.files import read_line_files, read_whole_files


def import_json_tree(spark: SparkSession, root: str, output: str) -> None:
    """Write the files under ``root``'s folders log_data and song_data as tables.

    ``output`` gets the raw tables log_lines and song_files and the typed ones
    log_events and song_records. Existing tables are not replaced.
    """
    for name, part, read in (("log_lines", "log_data", read_line_files),
                             ("song_files", "song_data", read_whole_files)):
        (read(spark, f"{root.rstrip('/')}/{part}")
         .withColumn("file_path", F.concat(F.lit(f"{part}/"), "file_path"))
         .write.parquet(tables.table_path(output, name)))
    raw_json.read_log_json(tables.log_lines(spark, output)).write.parquet(tables.table_path(output, "log_events"))
    raw_json.read_song_json(tables.song_files(spark, output)).write.parquet(tables.table_path(output, "song_records"))
