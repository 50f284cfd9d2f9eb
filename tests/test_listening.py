"""Listening analyses against SQL on the given tables and against small made-up logs."""

from __future__ import annotations

import datetime as dt
import random
import re
from collections import Counter
from itertools import permutations

import pytest

from playmart.operators import companions, concurrency, merged_songs, near_matches, sessions
from playmart.schemas import LOG_FIELDS, LOG_KEYS, ddl_of


def test_companions_with_a_huge_session(spark):
    rng = random.Random(2)
    heard = {(s, f"s{int(rng.expovariate(0.1)):03d}") for s in range(300) for _ in range(rng.randint(1, 9))}
    heard |= {(1000 + s, f"s{i:03d}") for s in range(2) for i in range(0, 90, s + 1)}
    together = Counter(pair for session in {s for s, _ in heard} for pair in permutations([x for s, x in heard if s == session], 2))
    want = {}
    for song in {a for a, _ in together}:
        best = sorted((-n, b) for (a, b), n in together.items() if a == song)[:10]
        want |= {(song, rank): (b, -n) for rank, (n, b) in enumerate(best, 1)}
    rows = [*heard, *list(heard)[:50], (None, "s000"), (5, None)]
    table = spark.createDataFrame(rows, "session_id int, song_id string")
    for large, block in ((1000, 1024), (30, 16)):
        found = companions.heard_together(table, large=large, block=block).collect()
        assert {(r.song_id, r["rank"]): (r.other_song_id, r.sessions) for r in found} == want


def test_more_pairs_of_songs_are_counted_by_more_tasks(spark, monkeypatch):
    heard = spark.createDataFrame([(s, f"s{(s * i) % 41:02d}") for s in range(60) for i in range(8)], "session_id int, song_id string")
    usual = companions.heard_together(heard)
    monkeypatch.setattr(companions, "PAIRS_A_TASK", 100)
    spread = companions.heard_together(heard)
    assert sorted(spread.collect()) == sorted(usual.collect())
    plan = spread._jdf.queryExecution().optimizedPlan().toString()
    assert max(int(n) for n in re.findall(r"RepartitionByExpression \[song#\d+L?\], (\d+)", plan)) > 8


def test_lengths_of_exactly_two_seconds_and_ties(spark):
    records = spark.createDataFrame(
        [("S2", "A", "Song ", "Me", 100.0), ("S1", "A", "song", "ME ", 104.0), ("S3", "A", "song", "me", 107.5)],
        "song_id string, artist_id string, title string, artist_name string, duration double")
    plays = [("SONG", "me", length) for length in (98.0, 97.9, 102.0, 106.0, 109.5, 109.6)] + [("Song ", "Me", 100.0), ("SONG", "me", None)]
    events = spark.createDataFrame([("NextSong", *p) for p in plays], "page string, song string, artist string, length double")
    found = {(r.song, r.length): r.song_id for r in near_matches.near_matches(events, records).collect()}
    assert found == {("SONG", 98.0): "S2", ("SONG", 97.9): None, ("SONG", 102.0): "S1", ("SONG", 106.0): "S3",
                     ("SONG", 109.5): "S3", ("SONG", 109.6): None, ("SONG", None): None}


def test_gaps_of_exactly_half_an_hour(spark):
    gap = 30 * 60_000
    times = [5, 5 + gap, 5 + 2 * gap + 1, 5 + 3 * gap + 1, 5 + 9 * gap]
    rows = [("7", t, "NextSong", 1) for t in times] + [("8", t, "Home", 2) for t in range(0, 3 * gap, gap // 50)]
    found = sessions.gap_sessions(spark.createDataFrame(rows, "userId string, ts long, page string, sessionId int"))
    assert sorted((r.user_id, r.events, r.same_as_logged) for r in found.collect()) == [
        (7, 1, False), (7, 2, False), (7, 2, False), (8, 150, True)]


def test_chains_of_songs_merge(spark):
    """Lengths two seconds apart link songs over any number of steps, also through other titles."""
    rows = [(f"S{i:02d}", "Song " if i % 2 else "SONG", "me", 100.0 + 2 * i) for i in range(20, 0, -1)]
    rows += [("S20", "other", "me", 5.0), ("S00", "Other ", "Me", 7.0), ("S30", "other", "me", 9.1), ("S31", None, "me", 5.0), ("S20", "other", "me", 5.0)]
    found = merged_songs.merged_songs(spark.createDataFrame(rows, "song_id string, title string, artist_name string, duration double"))
    assert {r.song_id: (r.merged_id, r.song_ids) for r in found.collect()} == {
        **{f"S{i:02d}": ("S00", 21) for i in range(21)}, "S30": ("S30", 1), "S31": ("S31", 1)}


def test_songs_that_play_over_hours(spark):
    hour = 3_600_000
    plays = [(0, 1.0), (999, 1.0), (1000, 2 * 3600.0), (5 * hour - 1, 0.001), (9 * hour, 0.0004), (9 * hour, float("nan")), (9 * hour, 0.0)]
    rows = [tuple("NextSong" if k == "page" else ts if k == "ts" else length if k == "length" else None for k in LOG_KEYS) for ts, length in plays]
    found = concurrency.peak_streams(spark.createDataFrame(rows + rows[:2], ddl_of(LOG_FIELDS))).collect()
    epoch = dt.datetime(1970, 1, 1)
    got = sorted(((r.hour_start - epoch) // dt.timedelta(hours=1), r.started, r.peak, (r.peak_at - epoch) // dt.timedelta(milliseconds=1)) for r in found)
    assert got == [(0, 3, 2, 999), (1, 0, 1, hour), (2, 0, 1, 2 * hour), (4, 1, 1, 5 * hour - 1), (9, 1, 1, 9 * hour)]


def _hits(found, held):
    return found.join(held, ["user_id", "song_id"]).count()
