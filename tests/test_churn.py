import random

from pyspark.sql import functions as F

from starloom.plans import churn
from starloom.plans.common import Tables
from starloom.sources.tables import LISTEN_EVENTS


def _made_up_events(spark, users=400, seed=7):
    """Made-up event rows: churners give many thumbs down and few plays."""
    rnd = random.Random(seed)
    rows = []
    for u in range(1, users + 1):
        churner = u % 4 == 0
        n = rnd.randint(30, 60)
        for i in range(n):
            if churner:
                page = rnd.choice(["Thumbs Down"] * 3 + ["NextSong"] * 2 + ["Home"])
            else:
                page = rnd.choice(["NextSong"] * 6 + ["Thumbs Up", "Home", "Thumbs Down"])
            rows.append((1_541_000_000_000 + i * 60_000, str(u), u * 10 + i // 20, i, page, "Logged In", "PUT", 200,
                         "free", "A", "B", "F", "X", 1.5e12, "agent", "art" if page == "NextSong" else None,
                         "song" if page == "NextSong" else None, 200.0 if page == "NextSong" else None, "f"))
        if churner:
            rows.append((1_541_000_000_000 + n * 60_000, str(u), u * 10, n, "Cancellation Confirmation", "Cancelled",
                         "GET", 200, "free", "A", "B", "F", "X", 1.5e12, "agent", None, None, None, "f"))
    rows.append((1_541_000_000_000, "", 1, 0, "Home", "Logged Out", "GET", 200, "free", None, None, None, None,
                 None, "agent", None, None, None, "f"))
    return spark.createDataFrame(rows, LISTEN_EVENTS)


def test_held_out_accuracy_on_separable_users(spark):
    scored = churn.churn_prediction(_made_up_events(spark))
    held = scored.where("held_out").select("churned", (F.col("risk") > 0.5).cast("double").alias("guess"))
    n = held.count()
    right = held.where(F.col("churned") == F.col("guess")).count()
    assert n > 40 and right / n >= 0.9


def test_scores_every_known_user(spark, tables01):
    events = Tables(spark, tables01).listen_events
    scored = churn.churn_prediction(events)
    users = events.where("userId <> ''").select("userId").distinct().count()
    assert scored.count() == users
    bad = scored.where(F.col("risk").isNull() | (F.col("risk") < 0) | (F.col("risk") > 1)).count()
    assert bad == 0
