"""Approximate listening statistics with mergeable sketches.

Distinct listeners use Apache DataSketches HLL (``hll_sketch_agg``): the
sketch is built map-side per group, merged in the shuffle, and stays exact
for small groups (it keeps individual coupons until it fills). Daily sketches
can be stored and unioned later (``hll_union_agg``), so weekly totals need no
second pass over the log. Quantiles use ``percentile_approx``, whose
per-partition summaries also merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmart.functions import time as tm
from playmart.operators.plays import PLAY_PAGE, known_listener, plays

# Sketch sizes: 2^lg_k registers; relative standard error about 1.04 / sqrt(2^lg_k).
SONG_LG_K = 12     # ~1.6 %: 5 % is about three standard errors
DAILY_LG_K = 14    # ~0.8 %: 3 % is nearly four standard errors


def _listener():
    return F.when(F.col("userId") != "", F.col("userId"))


def distinct_listeners_per_song(events: DataFrame, lg_k: int = SONG_LG_K) -> DataFrame:
    """Per (song, artist): exact plays and estimated distinct listeners.

    Theta sketches keep the hashes themselves up to 2 ** lg_k listeners, so
    smaller counts are exact.
    """
    return (plays(events).groupBy("song", "artist")
            .agg(F.count(F.lit(1)).alias("plays"),
                 F.theta_sketch_agg(_listener(), lg_k).alias("_sk"))
            .select("song", "artist", "plays",
                    F.theta_sketch_estimate("_sk").cast("double").alias("listeners")))


def daily_listener_sketches(events: DataFrame, lg_k: int = DAILY_LG_K) -> DataFrame:
    """Per (day, level): exact events and a listener sketch to merge later."""
    return (known_listener(events)
            .groupBy(tm.utc_date("ts").alias("day"), "level")
            .agg(F.count(F.lit(1)).alias("events"),
                 F.hll_sketch_agg("userId", lg_k).alias("sketch")))


def daily_listeners(events: DataFrame) -> DataFrame:
    s = daily_listener_sketches(events)
    return s.select("day", "level", "events",
                    F.hll_sketch_estimate("sketch").cast("double").alias("listeners"))


def weekly_listeners(daily_sketches: DataFrame) -> DataFrame:
    """Distinct listeners per ISO week and level, merged from daily sketches."""
    week = F.date_sub(F.col("day"), F.weekday(F.col("day")))
    return (daily_sketches.groupBy(week.alias("week_start"), "level")
            .agg(F.sum("events").alias("events"),
                 F.hll_union_agg("sketch").alias("_u"))
            .select("week_start", "level", "events",
                    F.hll_sketch_estimate("_u").cast("double").alias("listeners")))


def session_length_quantiles(events: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per level: sessions and the 50th, 90th and 99th percentile of plays per session.

    A session's level is that of its last row in (ts, itemInSession) order;
    sessions without plays count with 0.
    """
    per_session = (events.groupBy("sessionId")
                   .agg(F.count_if(F.col("page") == PLAY_PAGE).alias("plays"),
                        F.max(F.struct("ts", "itemInSession", "level")).alias("_last")))
    q = F.percentile_approx("plays", [0.5, 0.9, 0.99], accuracy)
    return (per_session.groupBy(F.col("_last.level").alias("level"))
            .agg(F.count(F.lit(1)).alias("sessions"), q.alias("_q"))
            .select("level", "sessions",
                    F.col("_q")[0].cast("double").alias("p50"),
                    F.col("_q")[1].cast("double").alias("p90"),
                    F.col("_q")[2].cast("double").alias("p99")))


def top_songs(events: DataFrame, k: int = 20) -> DataFrame:
    """The k most played (song, artist) pairs.

    Counting per pair is a map-side-combined aggregate whose size is the
    number of distinct songs, not plays, so the counts are kept exact (an
    error of zero is within any bound); the top k is then taken with a
    per-partition limit before the final sort.
    """
    counts = plays(events).groupBy("song", "artist").agg(F.count(F.lit(1)).alias("plays"))
    w = Window.orderBy(F.desc("plays"), F.asc("song"), F.asc("artist"))
    return (counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select(F.col("rank").cast("int"), "song", "artist",
                    F.col("plays").cast("double")))
