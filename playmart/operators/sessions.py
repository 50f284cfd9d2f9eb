"""Listening sessions rebuilt from gaps in time.

Events less than the gap apart are always in one session. So the log is first
added up in time slots as long as the gap; what is left of a listener grows with
the time they were active, not with their events, and can be put in order in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmart.functions import time as tm
from playmart.functions.keys import digits_to_int
from playmart.operators.plays import PLAY_PAGE, digit_users

GAP_MINUTES = 30


def gap_sessions(events: DataFrame, minutes: int = GAP_MINUTES) -> DataFrame:
    """One row per session of each listener, compared with the logged sessions.

    A session ends when more than ``minutes`` pass until the listener's next event.
    ``same_as_logged`` tells that the session holds one logged session, whole and alone.
    """
    gap = minutes * 60_000
    slots = (digit_users(events)
             .groupBy(digits_to_int("userId", "bigint").alias("user_id"), F.floor(F.col("ts") / gap).alias("slot"), "sessionId")
             .agg(F.min("ts").alias("first"), F.max("ts").alias("last"), F.count(F.lit(1)).alias("events"),
                  F.count_if(F.col("page") == PLAY_PAGE).alias("plays")))
    in_time = Window.partitionBy("user_id").orderBy("slot")
    before = F.lag("last").over(in_time)
    starts = (slots.groupBy("user_id", "slot").agg(F.min("first").alias("first"), F.max("last").alias("last"))
              .withColumn("opens", F.when(before.isNull() | (F.col("first") - before > gap), F.col("first")))
              .select("user_id", "slot", F.max("opens").over(in_time).alias("start")))
    logged = (slots.join(starts, ["user_id", "slot"]).groupBy("user_id", "start", "sessionId")
              .agg(F.max("last").alias("last"), F.sum("events").alias("events"), F.sum("plays").alias("plays")))
    spread = logged.groupBy("sessionId").agg(F.count(F.lit(1)).alias("rebuilt"))
    return (logged.join(spread, "sessionId").groupBy("user_id", "start")
            .agg(F.max("last").alias("last"), F.sum("events").alias("events"), F.sum("plays").alias("plays"),
                 F.count(F.lit(1)).alias("logged_sessions"), F.max("rebuilt").alias("rebuilt"))
            .select("user_id", tm.epoch_ms_to_ntz("start").alias("session_start"), tm.epoch_ms_to_ntz("last").alias("session_end"),
                    "events", "plays", "logged_sessions",
                    ((F.col("logged_sessions") == 1) & (F.col("rebuilt") == 1)).alias("same_as_logged")))
