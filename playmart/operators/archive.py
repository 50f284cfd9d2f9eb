"""A clean archive of the activity log: every event once, filed under its day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions import time as tm
from playmart.schemas import LOG_KEYS


def clean_events(events: DataFrame) -> DataFrame:
    """Distinct events with event_date, first_file and copies.

    Events are the same when all log fields are equal, nulls included, whatever
    file they came in. The copies are counted where they are read first, so an
    event logged any number of times is no burden to one task.
    """
    return (events.groupBy(*LOG_KEYS).agg(F.min("file_path").alias("first_file"), F.count(F.lit(1)).alias("copies"))
            .select(*LOG_KEYS, tm.utc_date("ts").alias("event_date"), "first_file", "copies"))


def write_archive(events: DataFrame, path: str) -> None:
    """Write the clean events partitioned by event_date; a rerun replaces the archive.

    Large days are split into several files.
    """
    (clean_events(events).hint("rebalance", "event_date")
     .write.mode("overwrite").partitionBy("event_date").parquet(path))
