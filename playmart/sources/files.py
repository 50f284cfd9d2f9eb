"""Reading raw files from a directory tree into the shapes the loaders use.

``read_line_files`` gives (file_path, line_no, line) rows — the shape of
the raw log table — and ``read_whole_files`` gives (file_path, content) —
the shape of the raw song table — so every validation and staging function
runs unchanged on files in storage. Files are found at any depth; Spark
skips hidden and underscore-prefixed names itself, and the loaders' path
rules leave out editor autosave copies.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playmart.session import stored_copy
from playmart.sources.paths import is_loadable_json

OPEN_COST = "spark.sql.files.openCostInBytes"
SCHEME = r"^[a-zA-Z][a-zA-Z0-9+.-]*:(//[^/]*)?"


def relative_path(root: str) -> Column:
    """Path of a row's file below ``root``, spelled as in storage.

    Spark reports paths as URIs, in which a space is %20 but a plus sign
    stands for itself.
    """
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    path = F.regexp_replace(F.regexp_replace(path, SCHEME, ""), "^/+", "")
    base = re.sub(SCHEME, "", root).strip("/") + "/"
    return F.when(F.startswith(path, F.lit(base)), F.substring(path, F.lit(len(base) + 1), F.length(path))).otherwise(path)


def with_row_numbers(rows: DataFrame, file: str, number: str, first: int = 1) -> DataFrame:
    """Number the rows of each file in file order, from ``first`` and without gaps.

    ``rows`` must come straight from a reader and have ``block_start``, where the
    part of the file begins that a row was read from; the result lacks it. A large file
    is read in many parts by many tasks. Each part's rows are counted, and the
    counts of the parts before it, one small row each, give its first number.
    """
    read = stored_copy(rows.withColumn("_read", F.monotonically_increasing_id()), "numbered-files")
    before = Window.partitionBy(file).orderBy("block_start").rowsBetween(Window.unboundedPreceding, -1)
    parts = (read.groupBy(file, "block_start").agg(F.min("_read").alias("_from"), F.count(F.lit(1)).alias("_rows"))
             .withColumn("_before", F.coalesce(F.sum("_rows").over(before), F.lit(0))))
    place = F.col("_before") + F.col("_read") - F.col("_from") + first
    return (read.join(parts, [file, "block_start"]).withColumn(number, place.cast("int"))
            .select(file, number, *(c for c in rows.columns if c not in (file, "block_start"))))


def read_whole_files(spark: SparkSession, root: str, glob: str = "*.json") -> DataFrame:
    """One row per file under ``root``: (file_path, content), paths relative to root.

    The bytes are taken as they are: compressed files stay compressed. Spark
    counts 4 MB for opening a file, which gives a task of its own to every few
    tiny files. Here opening counts less, so a task reads hundreds of them,
    and the contents are kept in few Parquet files.
    """
    files = (spark.read.option("recursiveFileLookup", True).option("pathGlobFilter", glob)
             .format("binaryFile").load(root)
             .select(relative_path(root).alias("file_path"), F.col("content").cast("string").alias("content")))
    before = spark.conf.get(OPEN_COST)
    spark.conf.set(OPEN_COST, "64k")
    try:
        return stored_copy(files.hint("rebalance"), "whole-files")
    finally:
        spark.conf.set(OPEN_COST, before)


def read_line_files(spark: SparkSession, root: str, glob: str = "*.json") -> DataFrame:
    """One row per line of each file under ``root``: (file_path, line_no from 1, line).

    Only a line feed ends a line, and the last one does not start another.
    Files of any size are split over tasks.
    """
    lines = (spark.read.option("recursiveFileLookup", True).option("pathGlobFilter", glob).option("lineSep", "\n").text(root))
    return with_row_numbers(
        lines.select(relative_path(root).alias("file_path"), F.col("_metadata.file_block_start").alias("block_start"),
                     F.col("value").alias("line")), "file_path", "line_no")


def read_log_folder(spark: SparkSession, root: str) -> DataFrame:
    """Numbered lines of all log files under ``root``, without editor autosave copies."""
    return read_line_files(spark, root).where(is_loadable_json("file_path"))
