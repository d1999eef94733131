import random

from pyspark.sql import functions as F

from starloom.plans.common import Tables
from starloom.plans.listening import plays
from starloom.plans.recommendations import recommend_songs

SCHEMA = "page string, userId string, sessionId bigint, itemInSession int, artist string, song string"


def test_listeners_get_songs_of_their_taste(spark):
    rnd = random.Random(3)
    rows = []
    for user in range(60):  # made-up plays: each listener keeps to one of two kinds of music
        kind = "ab"[user % 2]
        rows += [("NextSong", str(user), user * 10 + i // 5, i, kind, f"{kind}{rnd.randrange(30)}") for i in range(20)]
    events = spark.createDataFrame(rows + [("NextSong", "", 1, 1, "a", "a1"), ("Home", "99", 1, 1, None, None)], SCHEMA)
    found = recommend_songs(events, k=5).collect()
    heard = {(r[1], r[5]) for r in rows}
    assert {r["userId"] for r in found} == {str(u) for u in range(60)}
    assert not any((r["userId"], r["song"]) in heard for r in found)
    assert sum(r["artist"] == "ab"[int(r["userId"]) % 2] for r in found) >= 0.95 * len(found)
    assert recommend_songs(events.where("page = 'Home'").unionAll(events.limit(1)), k=5).isEmpty()


def test_whole_log(spark, odd_dir):
    events = Tables(spark, odd_dir).listen_events
    found = recommend_songs(events)
    known = plays(events).where("userId <> '' and song is not null and artist is not null")
    assert found.join(known, ["userId", "artist", "song"], "left_semi").isEmpty()
    per_user = found.groupBy("userId").agg(F.count("*").alias("n"), F.max("rank").alias("last"), F.count_distinct("artist", "song").alias("songs"))
    assert per_user.where("n <> last or n > 10 or songs <> n").isEmpty()
    assert per_user.count() == known.select("userId").distinct().count()
