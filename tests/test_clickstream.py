import pytest

from starloom.plans import clickstream as C
from starloom.plans.reference_sql import reference_sql
from tests.compare import assert_matches_sql, rows_of_spark

QUERIES = {
    "distinct_pages": C.run_distinct_pages,
    "user_activity": C.run_user_activity,
    "plays_per_hour": C.run_plays_per_hour,
    "valid_events": C.run_valid_events,
    "downgrade_events": C.run_downgrade_events,
    "downgrade_phases": C.run_downgrade_phases,
    "anonymous_pages": C.run_anonymous_pages,
    "pages_not_visited": C.run_pages_not_visited,
    "users_by_gender": C.run_users_by_gender,
    "top_artist": C.run_top_artist,
    "top_artist_song_summary": C.run_top_artist_song_summary,
    "songs_between_home_visits": C.run_songs_between_home_visits,
    "describe_play_lengths": C.run_describe_play_lengths,
    "dedupe_events": C.run_dedupe_events,
    "session_funnel": C.run_session_funnel,
    "play_streaks": C.run_play_streaks,
    "level_changes": C.run_level_changes,
}
ORDERED = {"distinct_pages", "plays_per_hour"}


@pytest.mark.parametrize("name", sorted(QUERIES))
@pytest.mark.parametrize("where", ["sf0.01", "odd"])
def test_matches_sql(spark, tables01, odd_dir, duck01, duck_odd, name, where):
    d, con = (tables01, duck01) if where == "sf0.01" else (odd_dir, duck_odd)
    assert_matches_sql(QUERIES[name](spark, d), con, reference_sql(name), ordered=name in ORDERED)


def test_marker_phase_small_rows(spark):
    rows = [("u", 10, 0), ("u", 20, 1), ("u", 20, 0), ("u", 3_600_000 * 5, 1), ("u", 3_600_000 * 6, 0),
            ("v", 5, 1), ("v", 5, 1), ("w", 1, 0)]
    df = spark.createDataFrame(rows, "k string, ts bigint, f int")
    got = sorted(tuple(r) for r in C.marker_phase(df, "k", "ts", "f", slot_ms=3_600_000).collect())
    assert got == sorted([("u", 10, 0, 2), ("u", 20, 1, 2), ("u", 20, 0, 2), ("u", 18_000_000, 1, 1),
                          ("u", 21_600_000, 0, 0), ("v", 5, 1, 2), ("v", 5, 1, 2), ("w", 1, 0, 0)])


def test_approx_listeners_within_tolerance(spark, tables01, duck01):
    got = {(r[0], r[1]): r[2] for r in rows_of_spark(C.run_approx_listeners_per_song(spark, tables01))}
    exact = {(r[0], r[1]): r[2] for r in duck01.execute(
        "SELECT song, artist, count(DISTINCT userId) FROM listen_events WHERE page = 'NextSong' "
        "AND userId IS NOT NULL AND userId <> '' GROUP BY song, artist").fetchall()}
    assert set(got) == set(exact)
    for key, n in exact.items():
        assert abs(got[key] - n) <= (1 if n < 20 else 0.05 * n), key


def test_approx_quantiles_within_rank_tolerance(spark, tables01, duck01):
    got = {r[0]: (r[1], r[2]) for r in rows_of_spark(C.run_approx_play_length_quantiles(spark, tables01))}
    levels = duck01.execute("SELECT DISTINCT level FROM listen_events WHERE page = 'NextSong' "
                            "AND length IS NOT NULL").fetchall()
    assert set(got) == {r[0] for r in levels}
    for level, (p50, p90) in got.items():
        cond = "level IS NULL" if level is None else f"level = '{level}'"
        lengths = sorted(r[0] for r in duck01.execute(
            f"SELECT length FROM listen_events WHERE page = 'NextSong' AND length IS NOT NULL AND {cond}").fetchall())
        n = len(lengths)
        for value, q in [(p50, 0.5), (p90, 0.9)]:
            lo = sum(1 for x in lengths if x < value)
            hi = sum(1 for x in lengths if x <= value)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_level_changes_inside_and_across_slots(spark):
    from starloom.sources.tables import LISTEN_EVENTS
    base = (None, "NextSong", "Logged In", "PUT", 200)
    rows = []
    # made-up events: one user switches within an hour, back across an hour boundary, and again days later
    for ts, level in [(1_000, "free"), (2_000, "paid"), (3_599_999, "paid"), (3_600_001, "free"),
                      (90_000_000, "free"), (90_000_500, "paid")]:
        rows.append((ts, "7", 1, ts // 1000, base[1], base[2], base[3], base[4], level, "A", "B", "F", "X",
                     1.0, "agent", "art", "song", 1.0, "f"))
    rows.append((5_000, "", 2, 0, "Home", "Logged Out", "GET", 200, "paid", None, None, None, None, None,
                 "agent", None, None, None, "f"))
    got = sorted((r.userId, r.from_level, r.to_level) for r in C.level_changes(
        spark.createDataFrame(rows, LISTEN_EVENTS)).collect())
    assert got == sorted([("7", "free", "paid"), ("7", "paid", "free"), ("7", "free", "paid")])
