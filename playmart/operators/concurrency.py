"""How many songs play at the same time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmart.functions import time as tm
from playmart.operators.plays import plays
from playmart.schemas import LOG_KEYS
from playmart.session import stored_copy

HOUR = 3_600_000


def peak_streams(events: DataFrame) -> DataFrame:
    """(hour_start, started, peak, peak_at) for each hour in which a song plays.

    Starts and ends of songs are added up by millisecond, which leaves at most
    3.6 million rows an hour. How many songs an hour takes over from those
    before it follows from the sums of the hours.
    """
    sounding = (plays(events).where((F.col("length") > 0) & (F.col("length") < float("inf"))).select(*LOG_KEYS).distinct()
                .select("ts", (F.col("ts") + F.ceil(F.col("length") * 1000)).alias("end")))
    changes = (sounding.select(F.explode(F.array(
        F.struct(F.col("ts").alias("t"), F.lit(1).alias("change"), F.lit(1).alias("started")),
        F.struct(F.col("end").alias("t"), F.lit(-1).alias("change"), F.lit(0).alias("started")))).alias("c"))
        .groupBy("c.t").agg(F.sum("c.change").alias("change"), F.sum("c.started").alias("started")))
    changes = stored_copy(changes.withColumn("hour", F.floor(F.col("t") / HOUR)), "stream-changes")

    in_order = Window.orderBy("hour")  # one row per hour
    hours = (changes.groupBy("hour").agg(F.sum("change").alias("change"), F.sum("started").alias("started"))
             .withColumn("after", F.sum("change").over(in_order))
             .withColumn("next", F.lead("hour").over(in_order))
             .withColumn("before", F.col("after") - F.col("change")))
    # Hours without any change that songs play through.
    through = (hours.where((F.col("after") > 0) & (F.col("next") > F.col("hour") + 1))
               .select(F.explode(F.sequence(F.col("hour") + 1, F.col("next") - 1)).alias("hour"), F.col("after").alias("peak"))
               .select("hour", F.lit(0).cast("long").alias("started"), "peak", (F.col("hour") * HOUR).alias("peak_at")))

    level = F.sum("change").over(Window.partitionBy("hour").orderBy("t"))
    starts = hours.select((F.col("hour") * HOUR).alias("t"), F.col("before").alias("change"), "hour")
    levels = starts.unionByName(changes.select("t", "change", "hour")).groupBy("hour", "t").agg(F.sum("change").alias("change"))
    best = F.max(F.struct("level", (-F.col("t")).alias("sooner"))).alias("best")
    peaks = (levels.withColumn("level", level).groupBy("hour").agg(best)
             .select("hour", F.col("best.level").alias("peak"), (-F.col("best.sooner")).alias("peak_at")))
    busy = peaks.join(hours.select("hour", "started"), "hour").where(F.col("peak") > 0).select("hour", "started", "peak", "peak_at")
    return busy.unionByName(through).select(
        tm.epoch_ms_to_ntz(F.col("hour") * HOUR).alias("hour_start"), "started", "peak", tm.epoch_ms_to_ntz("peak_at").alias("peak_at"))
