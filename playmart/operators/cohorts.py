"""Totals of the star schema by period and group: cubes, retention and payouts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions import time as tm
from playmart.operators.plays import digit_users, order_struct, plays

CUBE = {"week_start": "all_weeks", "level": "all_levels", "gender": "all_genders"}


def listening_cube(fact: DataFrame, users: DataFrame) -> DataFrame:
    """Plays, listeners and songs by every combination of week, level and gender.

    A column that a row is not grouped by is null and marked as a total, which
    keeps an unknown gender apart from all genders. Plays are added up by listener
    and by song first, so the cube multiplies those few rows and not the plays.
    """
    rows = (fact.join(users.select("user_id", "gender"), "user_id", "left")
            .withColumn("week_start", tm.week_start("start_time")))

    def cubed(column: str, name: str) -> DataFrame:
        added = rows.groupBy(*CUBE, column).agg(F.count(F.lit(1)).alias("n"))
        return added.cube(*CUBE).agg(*((F.grouping(c) == 1).alias(total) for c, total in CUBE.items()),
                                     F.sum("n").alias("plays"), F.count_distinct(column).alias(name))

    listeners, songs = cubed("user_id", "listeners").alias("l"), cubed("song_id", "songs").alias("s")
    same = [F.col(f"l.{c}").eqNullSafe(F.col(f"s.{c}")) for c in (*CUBE, *CUBE.values())]
    return (listeners.join(songs, same)
            .select(*(f"l.{c}" for c in (*CUBE, *CUBE.values())), "l.plays", "l.listeners", "s.songs"))


def cohort_retention(events: DataFrame) -> DataFrame:
    """Share of each cohort, by week of registration and first level, that plays in later weeks.

    Every later week in which anybody played has a row, also if none of the cohort did.
    """
    week = tm.week_start(tm.epoch_ms_to_ntz("ts"))
    first = F.min(order_struct("level"))
    listeners = (digit_users(events).groupBy("userId").agg(F.min("registration").alias("registration"), first.alias("first"))
                 .where(F.col("registration").isNotNull())
                 .select("userId", tm.week_start(tm.epoch_ms_to_ntz(F.floor("registration").cast("bigint"))).alias("cohort_week"),
                         F.col("first.level").alias("level")))
    played = plays(events).groupBy("userId", week.alias("week_start")).agg(F.lit(1).alias("played"))
    weeks = plays(events).select(week.alias("week_start")).distinct()
    cohorts = listeners.groupBy("cohort_week", "level").agg(F.count(F.lit(1)).alias("listeners"))
    active = (played.join(listeners, "userId").groupBy("cohort_week", "level", "week_start").agg(F.count(F.lit(1)).alias("active"))).alias("a")
    last = plays(events).agg(F.max(week)).scalar()
    later = F.when(F.col("cohort_week") < last, F.sequence(F.date_add("cohort_week", 7), last, F.expr("INTERVAL 7 DAYS")))
    grid = cohorts.withColumn("week_start", F.explode(later)).join(weeks, "week_start").alias("g")
    same = [F.col(f"g.{c}").eqNullSafe(F.col(f"a.{c}")) for c in ("cohort_week", "level", "week_start")]
    count = F.coalesce("a.active", F.lit(0))
    return grid.join(active, same, "left").select(
        "g.cohort_week", "g.level", "g.week_start", (F.date_diff("g.week_start", "g.cohort_week") / 7).cast("int").alias("weeks_after"),
        "g.listeners", count.alias("active"), (count / F.col("g.listeners")).alias("retention"))


def payout_shares(fact: DataFrame) -> DataFrame:
    """What each artist earned in a month of the listeners who pay.

    A paying listener is worth 1 a month, split by plays over the artists they
    played. Rows of the fact that are equal count once.
    """
    paid = (fact.where((F.col("level") == "paid") & F.col("user_id").isNotNull() & F.col("artist_id").isNotNull()).distinct()
            .groupBy(F.trunc(F.to_date("start_time"), "month").alias("month"), "user_id", "artist_id").agg(F.count(F.lit(1)).alias("plays")))
    total = paid.groupBy("month", "user_id").agg(F.sum("plays").alias("all_plays"))
    return (paid.join(total, ["month", "user_id"]).groupBy("month", "artist_id")
            .agg(F.count(F.lit(1)).alias("listeners"), F.sum("plays").alias("plays"), F.sum(F.col("plays") / F.col("all_plays")).alias("share"))
            .withColumn("share", F.least("share", F.col("listeners").cast("double"))))
