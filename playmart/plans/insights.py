"""Approximate statistics and the churn model over a folder of listening data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmart.operators import churn, sketches
from playmart.sources import tables


def approx_distinct_listeners_per_song(spark: SparkSession, folder: str) -> DataFrame:
    """Exact plays and sketched distinct listeners per (song, artist)."""
    return sketches.distinct_listeners_per_song(tables.log_events(spark, folder))


def approx_daily_listeners(spark: SparkSession, folder: str) -> DataFrame:
    """Events and sketched distinct listeners per day and level."""
    return sketches.daily_listeners(tables.log_events(spark, folder))


def approx_weekly_listeners(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly listeners per level, merged from the daily sketches."""
    daily = sketches.daily_listener_sketches(tables.log_events(spark, folder))
    return sketches.weekly_listeners(daily)


def approx_session_length_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Median and upper quantiles of plays per session, per level."""
    return sketches.session_length_quantiles(tables.log_events(spark, folder))


def approx_top_songs(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty most played songs."""
    return sketches.top_songs(tables.log_events(spark, folder))


def churn_propensity(spark: SparkSession, folder: str) -> DataFrame:
    """Each listener's modelled likelihood to cancel."""
    return churn.churn_propensity(tables.log_events(spark, folder))
