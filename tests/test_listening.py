import pytest
from pyspark.sql import functions as F

from starloom.plans import listening as L
from starloom.plans.common import Tables
from starloom.plans.reference_sql import reference_sql
from tests.compare import assert_matches_sql, rows_of_spark

QUERIES = {
    "dim_songs": L.run_dim_songs,
    "dim_artists": L.run_dim_artists,
    "dim_users": L.run_dim_users,
    "dim_time": L.run_dim_time,
    "play_history": L.run_play_history,
    "stage_listen_events": L.run_stage_listen_events,
    "stage_song_catalog": L.run_stage_song_catalog,
    "dim_users_staged": L.run_dim_users_staged,
    "dim_time_staged": L.run_dim_time_staged,
    "dim_time_lake": L.run_dim_time_lake,
    "dim_users_lake": L.run_dim_users_lake,
    "upsert_user_levels": L.run_upsert_user_levels,
}
NUMBERED = {
    "songplays_lookup": L.run_songplays_lookup,
    "songplays_staged": L.run_songplays_staged,
    "songplays_by_title": L.run_songplays_by_title,
}
ORDERED = {"play_history"}


@pytest.mark.parametrize("name", sorted(NUMBERED))
@pytest.mark.parametrize("where", ["sf0.01", "odd"])
def test_numbered_fact_matches_sql(spark, tables01, odd_dir, duck01, duck_odd, name, where):
    d, con = (tables01, duck01) if where == "sf0.01" else (odd_dir, duck_odd)
    df = NUMBERED[name](spark, d)
    assert_matches_sql(df.drop("songplay_id"), con, reference_sql(f"{name}_without_ids"))
    ids = sorted(r[0] for r in df.select("songplay_id").collect())
    if name == "songplays_by_title":
        assert len(set(ids)) == len(ids)
    else:
        assert ids == list(range(1, len(ids) + 1))


def test_dense_ids_survive_repartitioning(spark, tables01):
    t = Tables(spark, tables01)
    a = L.songplays_lookup(t.listen_events, t.song_catalog)
    b = L.songplays_lookup(t.listen_events.repartition(7), t.song_catalog.repartition(3))
    assert sorted(map(tuple, a.collect()), key=str) == sorted(map(tuple, b.collect()), key=str)


def test_build_listening_star_lookup(spark, tables01, duck01, tmp_path):
    out = str(tmp_path / "star")
    counts = dict(rows_of_spark(L.run_build_listening_star_lookup(spark, tables01, out)))
    assert set(counts) == {"songs", "artists", "users", "time", "songplays"}
    for name, sql in [("songs", "dim_songs"), ("artists", "dim_artists"), ("users", "dim_users"),
                      ("time", "dim_time")]:
        assert_matches_sql(spark.read.parquet(f"{out}/{name}"), duck01, reference_sql(sql))
    assert_matches_sql(spark.read.parquet(f"{out}/songplays").drop("songplay_id"), duck01,
                       reference_sql("songplays_lookup_without_ids"))
    again = dict(rows_of_spark(L.run_build_listening_star_lookup(spark, tables01, out)))
    assert again == counts


def test_listening_star_checks_clean(spark, tables01):
    rows = dict(rows_of_spark(L.run_listening_star_checks(spark, tables01)))
    assert set(rows) == {"songs_key_repeats", "artists_key_repeats", "users_key_repeats", "time_key_repeats",
                         "songplays_null_start", "songplays_orphan_user", "songplays_orphan_song",
                         "songplays_orphan_artist"}
    assert all(v == 0 for v in rows.values())


def test_listening_star_checks_find_violations(spark, tmp_path):
    songs = spark.createDataFrame([("S1",), ("S1",), ("S2",)], "song_id string")
    artists = spark.createDataFrame([("A1",)], "artist_id string")
    users = spark.createDataFrame([(1,), (2,)], "user_id bigint")
    time = spark.createDataFrame([(1,)], "start_time int")
    fact = spark.createDataFrame([(1, 1, "S1", "A1"), (None, 3, "S9", None), (2, None, None, "A7")],
                                 "start_time int, user_id bigint, song_id string, artist_id string")
    star = {"songs": songs, "artists": artists, "users": users, "time": time, "songplays": fact}
    rows = dict(rows_of_spark(L.listening_star_checks(star, str(tmp_path / "rows"))))
    assert rows == {"songs_key_repeats": 2, "artists_key_repeats": 0, "users_key_repeats": 0,
                    "time_key_repeats": 0, "songplays_null_start": 1, "songplays_orphan_user": 1,
                    "songplays_orphan_song": 1, "songplays_orphan_artist": 1}
    side = spark.read.parquet(str(tmp_path / "rows")).where("rule = 'songplays_orphan_song'").collect()
    assert len(side) == 1 and '"song_id":"S9"' in side[0]["row"]


def test_upsert_batches_in_any_order_agree(spark, tables01):
    events = Tables(spark, tables01).listen_events
    files = sorted(r[0] for r in events.select("log_file").distinct().collect())
    state = L._user_rows_with_order(events.limit(0), nulls_first=True)
    for f in files[:6]:
        state = L.apply_user_level_batch(state, events.where(F.col("log_file") == f))
    state = L.apply_user_level_batch(state, events.where(F.col("log_file").isin(files[6:])))
    once = L.apply_user_level_batch(L._user_rows_with_order(events.limit(0), nulls_first=True), events)
    twice = L.apply_user_level_batch(once, events)
    a = sorted(map(tuple, state.drop("play_order").collect()))
    assert a == sorted(map(tuple, once.drop("play_order").collect()))
    assert a == sorted(map(tuple, twice.drop("play_order").collect()))
