"""Who listens to what, and when: charts, retention, co-listening, page paths and gaps in the catalog."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.sql import register_sql_functions
from starloom.functions.time import from_epoch_millis
from starloom.operators.keys import dealt, sparse_key
from starloom.plans.clickstream import known_user, plays
from starloom.plans.common import Tables
from starloom.plans.listening import dim_artists, dim_songs, song_matches
from starloom.session import checkpoint_root


def monday_of(ms: str) -> Column:
    """The Monday (UTC) of the week of a time in epoch milliseconds."""
    day = from_epoch_millis(ms).cast("date")
    return F.date_sub(day, F.weekday(day))


def page_events_per_hour(spark: SparkSession, events: DataFrame) -> DataFrame:
    """Events per page and hour of day, in SQL with the named function ``get_hour``."""
    register_sql_functions(spark)
    return spark.sql("SELECT page, get_hour(ts) AS hour, count(*) AS events FROM {events} GROUP BY page, get_hour(ts)", events=events)


def hourly_level_mix(events: DataFrame) -> DataFrame:
    """Plays per hour of day and level, and their share of the hour's plays."""
    hour = F.hour(from_epoch_millis("ts")).alias("hour")
    mix = plays(events).groupBy(hour, "level").agg(F.count(F.lit(1)).alias("plays"))
    return mix.withColumn("share", F.col("plays") / F.sum("plays").over(Window.partitionBy("hour")))


def weekly_retention(events: DataFrame) -> DataFrame:
    """Of the listeners who first played in ``first_week``, how many played again so many weeks later.

    A listener's plays shrink to one row a week before they meet, so a hot one costs no more than others.
    """
    weeks = plays(events).where(known_user()).select("userId", monday_of("ts").alias("week")).distinct()
    first = F.min("week").over(Window.partitionBy("userId")).alias("first_week")
    later = (F.date_diff("week", "first_week") / 7).cast("int").alias("weeks_later")
    return weeks.select("week", first).groupBy("first_week", later).agg(F.count(F.lit(1)).alias("listeners"))


def weekly_song_chart(events: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most played songs of each week and their rank in the week before."""
    named = plays(events).where("artist IS NOT NULL AND song IS NOT NULL").distinct()
    counted = named.groupBy(monday_of("ts").alias("week_start"), "artist", "song").agg(F.count(F.lit(1)).alias("plays"))
    order = Window.partitionBy("week_start").orderBy(F.desc("plays"), "artist", "song")
    ranked = counted.withColumn("rank", F.row_number().over(order))
    before = ranked.select(F.date_add("week_start", 7).alias("week_start"), "artist", "song", F.col("rank").alias("previous_rank"))
    return (ranked.where(F.col("rank") <= k).join(before, ["week_start", "artist", "song"], "left")
            .select("week_start", "rank", "artist", "song", "plays", "previous_rank"))


def songs_in_sessions(heard: DataFrame, songs: DataFrame) -> DataFrame:
    """The distinct songs of each session by their ``id`` in ``songs``.

    Repeats go after texts have given way to numbers, so that the texts are shuffled once at most.
    """
    return heard.join(songs, ["artist", "song"]).select("userId", "sessionId", "id").distinct()


def songs_heard_together(events: DataFrame, min_sessions: int = 2, k: int = 10) -> DataFrame:
    """For each song the ``k`` others heard in the most sessions with it, in at least ``min_sessions``.

    Songs heard in fewer sessions have no such partner and are left out before sessions are
    paired with themselves.  Pairs carry two numbers, not four texts.
    """
    checkpoint_root(events.sparkSession)
    song = ["artist", "song"]
    heard = (plays(events).where("song IS NOT NULL AND artist IS NOT NULL AND sessionId IS NOT NULL")
             .select("userId", "sessionId", *song))
    often = heard.distinct().groupBy(*song).count().where(F.col("count") >= min_sessions).drop("count")
    songs = sparse_key(often, "id").checkpoint()  # so that all uses see the same ids
    in_session = songs_in_sessions(heard, songs).checkpoint()
    # users may be null, and two null users are the same one
    one, other = (in_session.select(F.struct("userId", "sessionId").alias("session"), F.col("id").alias(x)) for x in ("a", "b"))
    pairs = (one.join(other, "session").where("a < b").groupBy("a", "b").agg(F.count(F.lit(1)).alias("sessions"))
             .where(F.col("sessions") >= min_sessions))
    both = pairs.unionAll(pairs.select("b", "a", "sessions"))
    partner = songs.select(F.col("id").alias("b"), F.col("artist").alias("other_artist"), F.col("song").alias("other_song"))
    order = Window.partitionBy("a").orderBy(F.desc("sessions"), "other_artist", "other_song")
    best = both.join(partner, "b").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return (best.join(songs.withColumnRenamed("id", "a"), "a")
            .select("artist", "song", "rank", "other_artist", "other_song", "sessions"))


def page_transitions(events: DataFrame) -> DataFrame:
    """How often each page is followed by each other in a session, or by none, and its share.

    Events are dealt by session once, for dropping repeats and for ordering alike.
    """
    session = Window.partitionBy("userId", "sessionId").orderBy("ts", "itemInSession", "page")
    steps = (dealt(events.where("sessionId IS NOT NULL"), "userId", "sessionId").distinct()
             .select("page", F.lead("page").over(session).alias("next_page")))
    counted = steps.groupBy("page", "next_page").agg(F.count(F.lit(1)).alias("transitions"))
    return counted.withColumn("share", F.col("transitions") / F.sum("transitions").over(Window.partitionBy("page")))


def unmatched_songs(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Played songs that the catalog lookup misses, with the first of title, artist and duration that fails."""
    songs, artists = dim_songs(catalog), dim_artists(catalog)
    missed = (plays(events).distinct().join(song_matches(songs, artists), ["song", "length", "artist"], "left_anti")
              .groupBy("song", "artist", "length").agg(F.count(F.lit(1)).alias("plays")))
    titles = songs.select(F.col("title").alias("song")).distinct().withColumn("_title", F.lit(True))
    named = (songs.join(artists, "artist_id").select(F.col("title").alias("song"), F.col("name").alias("artist")).distinct()
             .withColumn("_artist", F.lit(True)))
    reason = F.when(F.col("_title").isNull(), "title").when(F.col("_artist").isNull(), "artist").otherwise("duration")
    return (missed.join(titles, "song", "left").join(named, ["song", "artist"], "left")
            .select("song", "artist", "length", "plays", reason.alias("reason")))


def suggest_song_matches(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """For each missed song the one of the same title and artist, but for case and outer spaces, nearest in duration."""
    loose = lambda c: F.lower(F.trim(c))
    candidates = (dim_songs(catalog).join(dim_artists(catalog), "artist_id")
                  .select("song_id", "artist_id", "duration", loose("title").alias("_title"), loose("name").alias("_name")))
    missed = unmatched_songs(events, catalog).drop("reason")
    difference = F.col("duration") - F.col("length")
    nearest = F.min(F.struct(F.coalesce(F.abs(difference), F.lit(0.0)).alias("distance"), "song_id", "artist_id", "duration",
                             difference.alias("difference")))
    return (missed.join(candidates, (loose("song") == F.col("_title")) & (loose("artist") == F.col("_name")))
            .groupBy("song", "artist", "length", "plays").agg(nearest.alias("x"))
            .select("song", "artist", "length", "plays", "x.song_id", "x.artist_id", "x.duration", "x.difference"))


# --- entry points -----------------------------------------------------------

def run_page_events_per_hour(spark, tables_dir):
    return page_events_per_hour(spark, Tables(spark, tables_dir).listen_events)


def run_hourly_level_mix(spark, tables_dir):
    return hourly_level_mix(Tables(spark, tables_dir).listen_events)


def run_weekly_retention(spark, tables_dir):
    return weekly_retention(Tables(spark, tables_dir).listen_events)


def run_weekly_song_chart(spark, tables_dir):
    return weekly_song_chart(Tables(spark, tables_dir).listen_events)


def run_songs_heard_together(spark, tables_dir):
    return songs_heard_together(Tables(spark, tables_dir).listen_events)


def run_page_transitions(spark, tables_dir):
    return page_transitions(Tables(spark, tables_dir).listen_events)


def run_unmatched_songs(spark, tables_dir):
    t = Tables(spark, tables_dir)
    return unmatched_songs(t.listen_events, t.song_catalog)


def run_suggest_song_matches(spark, tables_dir):
    t = Tables(spark, tables_dir)
    return suggest_song_matches(t.listen_events, t.song_catalog)
