"""Listening reports over the log, the catalog and the songplays facts.

All counts are grouped aggregates, which Spark combines map-side before the
shuffle, so a hot listener or a hit song costs no more than its share of
partial results. Top-k lists use ``row_number() <= k``, which Spark plans
with a partial per-partition limit (WindowGroupLimit) ahead of the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmart.functions import time as tm
from playmart.functions.keys import digits_to_int, region_code, round_half_away
from playmart.operators import dims
from playmart.operators.catalog import catalog_song_artist, exact_key, first_match_per_key
from playmart.operators.plays import known_listener, plays
from playmart.operators.sequences import previous_in_order
from playmart.schemas import LOG_KEYS



def listener():
    """userId when it names a listener, NULL for logged-out rows."""
    return F.when(F.col("userId") != "", F.col("userId"))


def _top(df: DataFrame, partition: list[str], order: list, k: int,
         rank_col: str = "rank") -> DataFrame:
    w = Window.partitionBy(*partition).orderBy(*order) if partition else Window.orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


# ------------------------------------------------------------------ fact-based
def lookup_matches(events: DataFrame, records: DataFrame) -> DataFrame:
    """The lookup fact's columns without its sequential id (cheaper to build)."""
    p = plays(events).alias("p")
    cat = first_match_per_key(catalog_song_artist(records)).alias("c")
    joined = p.join(cat, exact_key(p, cat), "left")
    return joined.select(tm.epoch_ms_to_ntz("p.ts").alias("start_time"),
                         digits_to_int("p.userId").alias("user_id"),
                         "c.song_id", "c.artist_id")


def top_songs_per_week(events: DataFrame, records: DataFrame, k: int = 10) -> DataFrame:
    fact = lookup_matches(events, records).where(F.col("song_id").isNotNull())
    counts = (fact.groupBy(tm.week_start("start_time").alias("week_start"), "song_id")
                  .agg(F.count(F.lit(1)).alias("plays")))
    top = _top(counts, ["week_start"], [F.desc("plays"), F.asc("song_id")], k)
    titles = dims.dim_songs_by_key(records).select("song_id", "title")
    return (top.join(titles, "song_id", "left")
               .select("week_start", F.col("rank").cast("int"), "song_id", "title", "plays"))


def top_artists_by_listeners(events: DataFrame, records: DataFrame, k: int = 20) -> DataFrame:
    fact = lookup_matches(events, records).where(
        F.col("artist_id").isNotNull() & F.col("user_id").isNotNull())
    counts = fact.groupBy("artist_id").agg(F.countDistinct("user_id").alias("listeners"),
                                           F.count(F.lit(1)).alias("plays"))
    top = _top(counts, [], [F.desc("listeners"), F.desc("plays"), F.asc("artist_id")], k)
    names = dims.dim_artists_by_key(records).select("artist_id", "name")
    return (top.join(names, "artist_id", "left")
               .select(F.col("rank").cast("int"), "artist_id", "name", "listeners", "plays"))


# ------------------------------------------------------------------ activity
def daily_active_listeners(events: DataFrame) -> DataFrame:
    rows = known_listener(events)
    return (rows.groupBy(tm.utc_date("ts").alias("day"), "level")
                .agg(F.countDistinct("userId").alias("listeners"),
                     F.count_if(F.col("page") == "NextSong").alias("plays"),
                     F.count(F.lit(1)).alias("events")))


def plays_by_hour_weekday(events: DataFrame) -> DataFrame:
    t = tm.epoch_ms_to_ntz("ts")
    return (plays(events)
            .groupBy(tm.weekday_number(t, tm.MONDAY_0).alias("weekday"), F.hour(t).alias("hour"))
            .agg(F.count(F.lit(1)).alias("plays"), F.countDistinct(listener()).alias("listeners")))


def page_event_counts(events: DataFrame) -> DataFrame:
    return (events.groupBy("page", "auth", "level")
                  .agg(F.count(F.lit(1)).alias("events"),
                       F.countDistinct(listener()).alias("users"),
                       F.countDistinct("sessionId").alias("sessions")))


def listener_region_rollup(events: DataFrame) -> DataFrame:
    return (plays(events)
            .groupBy(region_code("location").alias("region"), "level")
            .agg(F.count(F.lit(1)).alias("plays"), F.countDistinct(listener()).alias("listeners")))


def session_summary(events: DataFrame) -> DataFrame:
    """One row per session: listener, distinct events and plays, span, last item."""
    distinct_events = events.select(*LOG_KEYS).distinct()
    return (distinct_events.groupBy(F.col("sessionId").alias("session_id"))
            .agg(F.min(F.when(F.col("userId") != "", F.col("userId").try_cast("bigint")))
                  .alias("user_id"),
                 F.count(F.lit(1)).alias("events"),
                 F.count_if(F.col("page") == "NextSong").alias("plays"),
                 F.min("ts").alias("_first"), F.max("ts").alias("_last"),
                 F.max("itemInSession").alias("max_item"))
            .select("session_id", "user_id", "events", "plays",
                    tm.epoch_ms_to_ntz("_first").alias("first_ts"),
                    tm.epoch_ms_to_ntz("_last").alias("last_ts"),
                    ((F.col("_last") - F.col("_first")) / F.lit(1000.0)).alias("duration_s"),
                    "max_item"))


def listener_top_songs(events: DataFrame, k: int = 5) -> DataFrame:
    rows = known_listener(plays(events))
    counts = (rows.groupBy(F.col("userId").try_cast("bigint").alias("user_id"), "song", "artist")
                  .agg(F.count(F.lit(1)).alias("plays")))
    top = _top(counts, ["user_id"], [F.desc("plays"), F.asc("song"), F.asc("artist")], k)
    return top.select("user_id", F.col("rank").cast("int"), "song", "artist", "plays")


# ------------------------------------------------------------------ level changes
_USER_ORDER = ["ts", "sessionId", "itemInSession", "level", "file_path"]


def _ordered_levels(events: DataFrame) -> DataFrame:
    rows = known_listener(events).select(
        F.col("userId").try_cast("bigint").alias("user_id"), *_USER_ORDER)
    return previous_in_order(rows, "user_id", _USER_ORDER, ["level"])


def level_conversions(events: DataFrame) -> DataFrame:
    """Per listener: first and last level, upgrades and downgrades in event order."""
    scanned = _ordered_levels(events)
    prev = F.col("prev.level")
    return (scanned.groupBy("user_id")
            .agg(F.min(F.struct(*_USER_ORDER)).alias("_f"),
                 F.max(F.struct(*_USER_ORDER)).alias("_l"),
                 F.count_if((prev == "free") & (F.col("level") == "paid")).alias("upgrades"),
                 F.count_if((prev == "paid") & (F.col("level") == "free")).alias("downgrades"))
            .select("user_id", F.col("_f.level").alias("first_level"),
                    F.col("_l.level").alias("last_level"),
                    F.col("upgrades").cast("int"), F.col("downgrades").cast("int")))


def user_level_history(events: DataFrame) -> DataFrame:
    """One row per stretch at one level, valid from its first row to the next stretch."""
    scanned = _ordered_levels(events)
    starts = scanned.where(F.col("prev").isNull()
                           | ~F.col("prev.level").eqNullSafe(F.col("level")))
    starts = starts.select("user_id", *_USER_ORDER)
    nxt = previous_in_order(starts, "user_id", _USER_ORDER, ["ts"], descending=True,
                            prev_col="next")
    return nxt.select("user_id", "level",
                      tm.epoch_ms_to_ntz("ts").alias("valid_from"),
                      tm.epoch_ms_to_ntz("next.ts").alias("valid_to"),
                      F.col("next").isNull().alias("is_current"))


# ------------------------------------------------------------------ catalog quality
def unmatched_play_titles(events: DataFrame, records: DataFrame, k: int = 50) -> DataFrame:
    p = plays(events).alias("p")
    keys = (records.select("title", "artist_name", "duration")
                   .where(F.col("title").isNotNull() & F.col("artist_name").isNotNull()
                          & F.col("duration").isNotNull())
                   .distinct().alias("r"))
    cond = ((p["song"] == keys["title"]) & (p["artist"] == keys["artist_name"])
            & (p["length"] == keys["duration"]))
    unmatched = p.join(keys, cond, "left_anti")
    counts = (unmatched.groupBy("song", "artist")
              .agg(F.count(F.lit(1)).alias("plays"), F.countDistinct(listener()).alias("listeners")))
    top = _top(counts, [], [F.desc("plays"), F.asc("song"), F.asc("artist")], k)
    return top.select(F.col("rank").cast("int"), "song", "artist", "plays", "listeners")


def conflicting_song_records(records: DataFrame) -> DataFrame:
    combo = F.struct("title", "artist_id", "year", "duration")
    per_variant = (records.where(F.col("song_id").isNotNull())
                   .groupBy("song_id", combo.alias("v")).agg(F.count(F.lit(1)).alias("n")))
    return (per_variant.groupBy("song_id")
            .agg(F.sum("n").alias("records"), F.count(F.lit(1)).alias("variants"))
            .where(F.col("variants") > 1))


def duplicate_song_ids(records: DataFrame) -> DataFrame:
    """Match keys (title, artist name, duration) held by more than one song_id.

    These twins are why the lookup fact must pick one song per play while
    the other loaders fan out.
    """
    keys = records.where(F.col("title").isNotNull() & F.col("artist_name").isNotNull()
                         & F.col("duration").isNotNull() & F.col("song_id").isNotNull())
    return (keys.groupBy("title", "artist_name", "duration")
            .agg(F.count_distinct("song_id").alias("song_ids"),
                 F.min("song_id").alias("first_song_id"),
                 F.count(F.lit(1)).alias("records"))
            .where(F.col("song_ids") > 1))


def artist_variant_report(records: DataFrame) -> DataFrame:
    combo = F.struct("artist_name", "artist_location", "artist_latitude", "artist_longitude")
    variants = (records.where(F.col("artist_id").isNotNull())
                .select("artist_id", combo.alias("v")).distinct())
    return (variants.groupBy("artist_id")
            .agg(F.count(F.lit(1)).alias("variants"),
                 F.count_distinct(F.struct(F.col("v.artist_name"))).alias("names"),
                 F.count_distinct(F.struct(F.col("v.artist_location"))).alias("locations"))
            .where(F.col("variants") > 1))


def catalog_match_rate(events: DataFrame, records: DataFrame) -> DataFrame:
    """Per day: plays, and how many of them each matching rule finds.

    Plays are first counted per (day, song, artist, length), so each distinct
    play key meets the catalog once. Each rule joins distinct record keys, so
    a play counts once however many records it matches.
    """
    keys = (plays(events)
            .groupBy(tm.utc_date("ts").alias("day"), "song", "artist", "length")
            .agg(F.count(F.lit(1)).alias("_n"))).alias("p")
    base = records.where(F.col("title").isNotNull() & F.col("artist_name").isNotNull())
    exact = (base.where(F.col("duration").isNotNull())
             .select("title", "artist_name", "duration").distinct()
             .withColumn("_e", F.lit(True)).alias("e"))
    whole = (base.where(F.col("duration").isNotNull())
             .select(F.col("title").alias("w_title"), F.col("artist_name").alias("w_name"),
                     round_half_away("duration").alias("whole")).distinct()
             .withColumn("_r", F.lit(True)).alias("w"))
    names = (base.select(F.col("title").alias("n_title"), F.col("artist_name").alias("n_name"))
             .distinct().withColumn("_m", F.lit(True)).alias("n"))
    flagged = (keys
               .join(exact, (F.col("p.song") == F.col("e.title"))
                     & (F.col("p.artist") == F.col("e.artist_name"))
                     & (F.col("p.length") == F.col("e.duration")), "left")
               .join(whole, (F.col("p.song") == F.col("w_title"))
                     & (F.col("p.artist") == F.col("w_name"))
                     & (round_half_away(F.col("p.length")) == F.col("whole")), "left")
               .join(names, (F.col("p.song") == F.col("n_title"))
                     & (F.col("p.artist") == F.col("n_name")), "left"))

    def counted(flag):
        return F.sum(F.when(F.col(flag), F.col("_n")).otherwise(F.lit(0))).cast("bigint")

    return (flagged.groupBy("day")
            .agg(F.sum("_n").cast("bigint").alias("plays"),
                 counted("_e").alias("exact_matches"),
                 counted("_r").alias("rounded_matches"),
                 counted("_m").alias("name_matches")))


# ------------------------------------------------------------------ log hygiene
def late_event_report(events: DataFrame) -> DataFrame:
    file_day = F.regexp_substr("file_path", F.lit(r"\d{4}-\d{2}-\d{2}")).try_cast("date")
    days_late = F.datediff(file_day, tm.utc_date("ts"))
    return (events.groupBy("file_path")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(days_late > 0).alias("late_rows"),
                 F.greatest(F.max(days_late), F.lit(0)).cast("int").alias("max_days_late")))


def duplicate_event_report(events: DataFrame) -> DataFrame:
    groups = (events.groupBy(*LOG_KEYS)
              .agg(F.count(F.lit(1)).alias("copies"),
                   F.countDistinct("file_path").alias("files"))
              .where(F.col("copies") > 1))
    return groups.select("sessionId", "itemInSession", "ts", "userId", "page",
                         "copies", "files")


def fact_id_collisions(hashed_fact: DataFrame) -> DataFrame:
    play = F.struct("start_time", "user_id", "session_id", "level", "location", "user_agent")
    return (hashed_fact.groupBy("songplay_id")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(play).alias("plays"))
            .where(F.col("rows") > 1))

