"""Churn risk: a model that scores each listener's risk of cancelling.

Labels come from the event log itself: a user who reached the cancellation
confirmation page churned.  Features summarise each user's activity (page
counts, sessions, distinct artists, tenure, level, gender) without the
cancellation pages, which would give the label away.  Feature building is
one grouped aggregation per user (partially aggregated before the shuffle,
so a very active user costs no more than others); training and scoring are
Spark ML stages, distributed like any other job.

Users are split into training and held-out sets by a hash of the user id,
so the split is stable across runs and scales without sampling.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.plans.common import Tables

CHURN_PAGE = "Cancellation Confirmation"
# Pages that only appear while cancelling; they are left out of the features.
CANCEL_PAGES = ["Cancel", "Cancellation Confirmation"]
# Activity pages counted per user.
ACTIVITY_PAGES = ["NextSong", "Thumbs Up", "Thumbs Down", "Add to Playlist", "Add Friend", "Roll Advert",
                  "Downgrade", "Submit Downgrade", "Upgrade", "Submit Upgrade", "Error", "Help", "Settings",
                  "Save Settings", "Home", "About", "Logout"]
DAY_MS = 86_400_000
HELD_OUT_BUCKETS = 5


def _page_feature(page: str) -> str:
    return "n_" + page.lower().replace(" ", "_")


def churn_labels(events: DataFrame) -> DataFrame:
    """One row per known user: ``churned`` = 1.0 when the user confirmed a cancellation."""
    known = events.where(F.col("userId").isNotNull() & (F.col("userId") != ""))
    return known.groupBy("userId").agg(
        F.max(F.when(F.col("page") == CHURN_PAGE, F.lit(1.0)).otherwise(F.lit(0.0))).alias("churned"))


def user_features(events: DataFrame) -> DataFrame:
    """Per-user activity summary, cancellation pages excluded."""
    known = events.where(F.col("userId").isNotNull() & (F.col("userId") != "")
                         & ~F.col("page").isin(CANCEL_PAGES))
    page_counts = [F.sum(F.when(F.col("page") == p, F.lit(1.0)).otherwise(F.lit(0.0))).alias(_page_feature(p))
                   for p in ACTIVITY_PAGES]
    agg = known.groupBy("userId").agg(
        *page_counts,
        F.count(F.lit(1)).cast("double").alias("n_events"),
        F.count_distinct("sessionId").cast("double").alias("n_sessions"),
        F.count_distinct("artist").cast("double").alias("n_artists"),
        ((F.max("ts") - F.min("ts")) / DAY_MS).alias("active_days"),
        ((F.max("ts") - F.min("registration")) / DAY_MS).alias("tenure_days"),
        F.max(F.when(F.col("level") == "paid", F.lit(1.0)).otherwise(F.lit(0.0))).alias("paid"),
        F.max(F.when(F.col("gender") == "M", F.lit(1.0)).otherwise(F.lit(0.0))).alias("male"),
    )
    return (agg.withColumn("plays_per_session", F.col("n_nextsong") / F.greatest(F.col("n_sessions"), F.lit(1.0)))
            .withColumn("thumbs_down_share", F.col("n_thumbs_down") / F.greatest(F.col("n_events"), F.lit(1.0)))
            .fillna(0.0))


def feature_columns(features: DataFrame) -> list[str]:
    return [c for c in features.columns if c != "userId"]


def labelled_users(events: DataFrame) -> DataFrame:
    """Features and label per user, with a class weight and a stable held-out flag."""
    labels = churn_labels(events)
    data = user_features(events).join(labels, "userId")
    held_out = F.pmod(F.xxhash64("userId"), F.lit(HELD_OUT_BUCKETS)) == 0
    # the churn rate is one number, computed by a global aggregate; it balances the classes
    rate = labels.agg(F.avg("churned")).collect()[0][0] or 0.0
    weights = (1.0 - rate, rate) if 0.0 < rate < 1.0 else (1.0, 1.0)
    return (data.withColumn("held_out", held_out)
            .withColumn("weight", F.when(F.col("churned") == 1.0, F.lit(weights[0])).otherwise(F.lit(weights[1]))))


def train_churn_model(train: DataFrame, features: list[str], reg: float = 0.05) -> PipelineModel:
    assembler = VectorAssembler(inputCols=features, outputCol="raw_features")
    scaler = StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True)
    model = LogisticRegression(featuresCol="features", labelCol="churned", weightCol="weight",
                               regParam=reg, elasticNetParam=0.0, maxIter=100)
    return Pipeline(stages=[assembler, scaler, model]).fit(train)


def churn_prediction(events: DataFrame) -> DataFrame:
    """Churn risk per known user: ``risk`` is the model's probability of cancelling.

    Returns userId, churned (the observed label), risk and held_out (whether
    the user was kept out of training, for honest evaluation).
    """
    data = labelled_users(events)
    features = [c for c in feature_columns(user_features(events.limit(0)))]
    model = train_churn_model(data.where(~F.col("held_out")), features)
    scored = model.transform(data)
    return scored.select("userId", "churned",
                         vector_to_array("probability")[1].alias("risk"), "held_out")


def run_churn_prediction(spark, tables_dir):
    return churn_prediction(Tables(spark, tables_dir).listen_events)
