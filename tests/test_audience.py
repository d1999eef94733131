import pytest

from starloom.plans import audience as A
from starloom.plans.reference_sql import reference_sql
from tests.compare import assert_matches_sql

QUERIES = {
    "page_events_per_hour": A.run_page_events_per_hour,
    "hourly_level_mix": A.run_hourly_level_mix,
    "weekly_retention": A.run_weekly_retention,
    "weekly_song_chart": A.run_weekly_song_chart,
    "songs_heard_together": A.run_songs_heard_together,
    "page_transitions": A.run_page_transitions,
    "unmatched_songs": A.run_unmatched_songs,
    "suggest_song_matches": A.run_suggest_song_matches,
}


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("where", ["sf0.01", "odd"])
def test_matches_sql(spark, tables01, odd_dir, duck01, duck_odd, name, where):
    d, con = (tables01, duck01) if where == "sf0.01" else (odd_dir, duck_odd)
    assert_matches_sql(QUERIES[name](spark, d), con, reference_sql(name))


def test_songs_heard_together_of_a_few_sessions(spark):
    # made-up plays: (user, session, songs)
    sessions = [("1", 1, "abc"), ("1", 2, "ab"), ("2", 1, "bca"), ("2", 2, "aab"), ("3", 1, "d"), ("3", 2, "d")]
    rows = [("NextSong", user, session, "x", song) for user, session, songs in sessions for song in songs]
    events = spark.createDataFrame(rows, "page string, userId string, sessionId bigint, artist string, song string")
    found = sorted((r["song"], r["rank"], r["other_song"], r["sessions"]) for r in A.songs_heard_together(events).collect())
    assert found == [("a", 1, "b", 4), ("a", 2, "c", 2), ("b", 1, "a", 4), ("b", 2, "c", 2), ("c", 1, "a", 2), ("c", 2, "b", 2)]
    assert len(A.songs_heard_together(events, min_sessions=3, k=1).collect()) == 2


def test_retention_counts_a_listener_once_a_week(spark):
    day = 86_400_000
    monday = 4 * day  # 5 January 1970
    rows = [("NextSong", u, t) for u, t in [("1", monday), ("1", monday + 6 * day), ("1", monday + 14 * day), ("2", monday - 1), ("", monday)]]
    found = A.weekly_retention(spark.createDataFrame(rows, "page string, userId string, ts bigint"))
    assert sorted((str(r[0]), r[1], r[2]) for r in found.collect()) == [("1969-12-29", 0, 1), ("1970-01-05", 0, 1), ("1970-01-05", 2, 1)]
