"""Songs for each listener to discover, by a factor model of everyone's plays.

Scoring every song for every listener would grow with the product of both.
So candidates come first: the songs most often heard in one session with
those that the listener played, and the songs played most by everyone.  The
model, alternating least squares on play counts, then ranks the candidates.
"""

from __future__ import annotations

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.operators.keys import dense_key, row_fingerprint
from starloom.operators.topk import top_k
from starloom.plans.audience import songs_heard_together
from starloom.plans.common import Tables
from starloom.plans.listening import plays
from starloom.session import checkpoint_root

SONG = ["artist", "song"]


def play_counts(plays: DataFrame) -> DataFrame:
    """How often each listener played each song; repeated rows count once.

    Rows are told apart by a fingerprint, so that their other columns are not shuffled.
    """
    marks = [mark.alias(name) for name, mark in row_fingerprint(plays.columns).items()]
    different = plays.select("userId", *SONG, *marks).repartition("userId", *SONG).distinct()
    return different.groupBy("userId", *SONG).agg(F.count(F.lit(1)).cast("float").alias("plays"))


def recommend_songs(events: DataFrame, k: int = 10, popular: int = 100, rank: int = 16, seed: int = 7) -> DataFrame:
    """The ``k`` songs with the highest predicted interest that each known listener hasn't played yet.

    Returns userId, rank (from 1), artist, song and score.  A listener who has played all of the
    ``popular`` songs and whatever is heard with their own gets fewer than ``k``.
    """
    checkpoint_root(events.sparkSession)
    known = plays(events).where("userId <> '' AND artist IS NOT NULL AND song IS NOT NULL")
    counts = play_counts(known).checkpoint()
    # the model wants small whole numbers as ids
    users = dense_key(counts.select("userId").distinct(), "user").checkpoint()
    songs = dense_key(counts.groupBy(*SONG).agg(F.count(F.lit(1)).alias("listeners")), "item").checkpoint()
    played = (counts.join(users, "userId").join(songs, SONG)
              .select(F.col("user").cast("int"), F.col("item").cast("int"), "plays").checkpoint())
    model = ALS(userCol="user", itemCol="item", ratingCol="plays", implicitPrefs=True, rank=rank, regParam=0.1, seed=seed).fit(played)

    item = songs.select(F.col("item").cast("int"), *SONG)
    partner = item.select(F.col("item").alias("other"), F.col("artist").alias("other_artist"), F.col("song").alias("other_song"))
    together = songs_heard_together(known).join(item, SONG).join(partner, ["other_artist", "other_song"]).select("item", "other")
    chart = top_k(songs, [F.desc("listeners"), F.col("artist"), F.col("song")], popular).agg(
        F.collect_list(F.col("item").cast("int")))
    favourites = chart.first()[0]  # at most ``popular`` numbers
    candidates = (played.join(together, "item").select("user", F.col("other").alias("item"))
                  .unionAll(users.select(F.col("user").cast("int"), F.explode(F.lit(favourites)).alias("item"))).distinct()
                  .join(played, ["user", "item"], "left_anti"))
    scored = model.transform(candidates).join(item, "item")
    order = Window.partitionBy("user").orderBy(F.desc("prediction"), *SONG)
    best = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return best.join(users, "user").select("userId", "rank", *SONG, F.col("prediction").alias("score"))


def run_recommend_songs(spark, tables_dir):
    return recommend_songs(Tables(spark, tables_dir).listen_events)
