"""Approximate statistics against exact answers, and the churn model on held-out listeners."""

from __future__ import annotations

from pyspark.sql import functions as F

from playmart.operators import churn
from playmart.plans import insights
from playmart.sources import tables


def _events(spark, folder):
    return tables.log_events(spark, folder)


def test_listeners_per_song_within_bounds(spark, sf_mid):
    ev = _events(spark, sf_mid)
    est = insights.approx_distinct_listeners_per_song(spark, sf_mid)
    exact = (ev.where(F.col("page") == "NextSong").groupBy("song", "artist")
             .agg(F.count(F.lit(1)).alias("xplays"),
                  F.countDistinct(F.when(F.col("userId") != "", F.col("userId"))).alias("x")))
    j = est.join(exact, ["song", "artist"], "full").collect()
    assert all(r.plays == r.xplays for r in j)
    errs = [abs(r.listeners - r.x) / max(r.x, 1) for r in j]
    assert all(r.listeners == r.x for r in j if r.x <= 100)
    assert max(errs) <= 0.15
    assert sum(e <= 0.05 for e in errs) >= 0.95 * len(errs)


def test_daily_listeners_and_weekly_merge(spark, sf_mid):
    ev = _events(spark, sf_mid).where(F.col("userId") != "")
    day = F.to_date(F.expr("timestampadd(MILLISECOND, ts, TIMESTAMP_NTZ'1970-01-01 00:00:00')"))
    exact = ev.groupBy(day.alias("day"), "level").agg(F.count(F.lit(1)).alias("xe"),
                                                      F.countDistinct("userId").alias("x"))
    j = insights.approx_daily_listeners(spark, sf_mid).join(exact, ["day", "level"]).collect()
    assert len(j) == exact.count()
    assert all(r.events == r.xe and abs(r.listeners - r.x) <= 0.03 * r.x for r in j)
    wk = F.date_sub(day, F.weekday(day))
    wexact = ev.groupBy(wk.alias("week_start"), "level").agg(F.countDistinct("userId").alias("x"))
    w = insights.approx_weekly_listeners(spark, sf_mid).join(wexact, ["week_start", "level"])
    assert all(abs(r.listeners - r.x) <= 0.03 * r.x for r in w.collect())


def test_session_quantiles_rank_error(spark, sf_mid):
    ev = _events(spark, sf_mid)
    per = (ev.groupBy("sessionId")
           .agg(F.count_if(F.col("page") == "NextSong").alias("plays"),
                F.max(F.struct("ts", "itemInSession", "level")).alias("l"))
           .select(F.col("l.level").alias("level"), "plays"))
    got = {r.level: r for r in insights.approx_session_length_quantiles(spark, sf_mid).collect()}
    for level, rows in per.groupBy("level").agg(F.sort_array(F.collect_list("plays"))
                                                 .alias("v")).collect():
        r = got[level]
        n = len(rows)
        assert r.sessions == n
        for q, val in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo = sum(x < val for x in rows)
            hi = sum(x <= val for x in rows)
            target = q * n
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_top_songs_exact_counts(spark, sf_mid):
    ev = _events(spark, sf_mid).where(F.col("page") == "NextSong")
    exact = ev.groupBy("song", "artist").count().orderBy(F.desc("count"), "song", "artist") \
        .limit(20).collect()
    got = insights.approx_top_songs(spark, sf_mid).orderBy("rank").collect()
    assert [(r.song, r.artist, r.plays) for r in got] == \
        [(r.song, r.artist, float(r["count"])) for r in exact]


def test_churn_beats_chance_on_held_out(spark, sf_mid):
    feats = churn.listener_features(_events(spark, sf_mid))
    train, test = churn.split(feats)
    model = churn.fit(train)
    assert churn.held_out_auc(model, test) > 0.55
    scored = insights.churn_propensity(spark, sf_mid)
    assert scored.count() == feats.count()
    assert scored.where((F.col("churn_score") < 0) | (F.col("churn_score") > 1)).count() == 0
