"""Results do not depend on how the input is partitioned."""

from __future__ import annotations

import pytest

from playmart.operators import facts, reports
from playmart.sources import tables

CASES = [
    ("songplays_lookup", lambda ev, rec: facts.songplays_lookup(ev, rec)),
    ("songplays_matched", lambda ev, rec: facts.songplays_matched(ev, rec)),
    ("level_conversions", lambda ev, rec: reports.level_conversions(ev)),
    ("user_level_history", lambda ev, rec: reports.user_level_history(ev)),
    ("listener_top_songs", lambda ev, rec: reports.listener_top_songs(ev)),
]


@pytest.mark.parametrize("name,build", CASES, ids=[c[0] for c in CASES])
def test_partitioning_does_not_change_results(spark, odd, name, build):
    ev, rec = tables.log_events(spark, odd), tables.song_records(spark, odd)
    one = build(ev.coalesce(1), rec.coalesce(1))
    many = build(ev.repartition(7), rec.repartition(3))
    a = sorted(tuple(r) for r in one.collect())
    b = sorted(tuple(r) for r in many.collect())
    assert a == b
