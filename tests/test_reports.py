"""Reports against their SQL statements, on clean and odd data."""

from __future__ import annotations

import pytest

from playmart.plans import reports as r
from tests.compare import assert_same_rows, duck

CASES = [
    (r.daily_active_listeners, r.DAILY_ACTIVE_LISTENERS_SQL),
    (r.plays_by_hour_weekday, r.PLAYS_BY_HOUR_WEEKDAY_SQL),
    (r.page_event_counts, r.PAGE_EVENT_COUNTS_SQL),
    (r.listener_region_rollup, r.LISTENER_REGION_ROLLUP_SQL),
    (r.session_summary, r.SESSION_SUMMARY_SQL),
    (r.listener_top_songs, r.LISTENER_TOP_SONGS_SQL),
    (r.level_conversions, r.LEVEL_CONVERSIONS_SQL),
    (r.user_level_history, r.USER_LEVEL_HISTORY_SQL),
    (r.unmatched_play_titles, r.UNMATCHED_PLAY_TITLES_SQL),
    (r.conflicting_song_records, r.CONFLICTING_SONG_RECORDS_SQL),
    (r.artist_variant_report, r.ARTIST_VARIANT_REPORT_SQL),
    (r.duplicate_song_ids, r.DUPLICATE_SONG_IDS_SQL),
    (r.catalog_match_rate, r.CATALOG_MATCH_RATE_SQL),
    (r.late_event_report, r.LATE_EVENT_REPORT_SQL),
    (r.duplicate_event_report, r.DUPLICATE_EVENT_REPORT_SQL),
    (r.top_songs_per_week, r.TOP_SONGS_PER_WEEK_SQL),
    (r.top_artists_by_listeners, r.TOP_ARTISTS_BY_LISTENERS_SQL),
    (r.fact_id_collisions, r.FACT_ID_COLLISIONS_SQL),
]


@pytest.mark.parametrize("runner,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_small", "odd"])
def test_matches_sql(spark, request, which, runner, sql):
    folder = request.getfixturevalue(which)
    assert_same_rows(runner(spark, folder), duck(folder), sql)
