"""Clickstream analytics on the app event log.

Cleaning (valid users and sessions, duplicate removal), page and artist
counts, per-user marker phases (downgrades, home-page visits), descriptive
statistics and approximate counts for reports at scale.

Per-user ordered computations never put one user's whole history in one
task: see :func:`marker_phase`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.operators.keys import distinct_rows
from starloom.plans.common import Tables
from starloom.operators.topk import top_k

PLAY_PAGE = "NextSong"
HOME_PAGE = "Home"
DOWNGRADE_PAGE = "Submit Downgrade"
ANONYMOUS = ""
HOUR_MS = 3_600_000


def plays(events: DataFrame) -> DataFrame:
    return events.where(F.col("page") == PLAY_PAGE)


def page_flag(page: str) -> Column:
    """1 on the given page, else 0 (also for a null page)."""
    return F.when(F.col("page") == page, F.lit(1)).otherwise(F.lit(0))


def known_user() -> Column:
    return F.col("userId").isNotNull() & (F.col("userId") != ANONYMOUS)


def marker_phase(df: DataFrame, key: str, ts: str, flag: str, slot_ms: int = HOUR_MS) -> DataFrame:
    """Add ``phase``: the number of the key's marker rows (``flag`` = 1) at or after each row's time.

    Rows with equal time share a phase; phase 0 follows the key's last marker.
    The count is split in two so no task holds a whole key:

    * markers in later time slots come from a per-(key, slot) aggregate
      (at most one row per slot of the key's time span) with a running sum
      over the key's slots, joined back on (key, slot);
    * markers in the row's own slot come from a window over (key, slot).
    """
    slot = F.floor(F.col(ts) / F.lit(slot_ms)).alias("__slot")
    with_slot = df.withColumn("__slot", slot)
    per_slot = with_slot.groupBy(key, "__slot").agg(F.sum(flag).alias("__m"))
    later = per_slot.select(
        key, "__slot",
        F.coalesce(F.sum("__m").over(Window.partitionBy(key).orderBy(F.col("__slot").desc())
                                     .rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("__later"))
    same_slot = Window.partitionBy(key, "__slot").orderBy(F.col(ts).desc()).rangeBetween(
        Window.unboundedPreceding, 0)
    return (with_slot.withColumn("__here", F.sum(flag).over(same_slot))
            .join(later, [key, "__slot"])
            .withColumn("phase", (F.col("__here") + F.col("__later")).cast("bigint"))
            .drop("__slot", "__here", "__later"))


def distinct_pages(events: DataFrame) -> DataFrame:
    return events.where(F.col("page").isNotNull()).select("page").distinct().orderBy("page")


def user_activity(events: DataFrame, user_id: str = "26") -> DataFrame:
    return events.where(F.col("userId") == user_id).select(
        "ts", "firstName", "lastName", "page", "level", "song")


def plays_per_hour(events: DataFrame) -> DataFrame:
    hour = F.floor(F.pmod(F.col("ts"), F.lit(86_400_000)) / HOUR_MS).cast("int")
    return plays(events).groupBy(hour.alias("hour")).agg(F.count(F.lit(1)).alias("plays")).orderBy("hour")


def valid_events(events: DataFrame) -> DataFrame:
    """Events with a user (not empty) and a session."""
    return events.where(known_user() & F.col("sessionId").isNotNull())


def downgrade_events(events: DataFrame) -> DataFrame:
    return events.where(F.col("page") == DOWNGRADE_PAGE).select(
        "userId", "firstName", "lastName", "level", "ts", "sessionId")


def downgrade_phases(events: DataFrame) -> DataFrame:
    tagged = valid_events(events).select("userId", "ts", "page", page_flag(DOWNGRADE_PAGE).alias("downgraded"))
    return marker_phase(tagged, "userId", "ts", "downgraded").select(
        "userId", "ts", "page", "downgraded", "phase")


def anonymous_pages(events: DataFrame) -> DataFrame:
    """Pages seen by logged-out visitors and the number of distinct such events per page."""
    return (events.where(F.col("userId") == ANONYMOUS).distinct()
            .groupBy("page").agg(F.count(F.lit(1)).alias("events")))


def pages_not_visited(events: DataFrame, user_id: str = ANONYMOUS) -> DataFrame:
    seen = F.count_if(F.col("userId") == user_id)
    return (events.where(F.col("page").isNotNull()).groupBy("page").agg(seen.alias("seen"))
            .where("seen = 0").select("page").orderBy("page"))


def users_by_gender(events: DataFrame) -> DataFrame:
    return (events.where(F.col("gender").isNotNull())
            .groupBy("gender")
            .agg(F.count_distinct(F.when(known_user(), F.col("userId"))).alias("users")))


def artist_plays(events: DataFrame) -> DataFrame:
    return events.where(F.col("artist").isNotNull()).groupBy("artist").agg(F.count(F.lit(1)).alias("plays"))


def top_artist(events: DataFrame) -> DataFrame:
    return top_k(artist_plays(events), [F.col("plays").desc(), F.col("artist").asc()], 1)


def top_artist_song_summary(events: DataFrame) -> DataFrame:
    """Play count and least / greatest title of the most played artist."""
    artists = events.where(F.col("artist").isNotNull()).groupBy("artist").agg(
        F.count(F.lit(1)).alias("plays"), F.count("song").alias("songs"), F.min("song").alias("min_song"),
        F.max("song").alias("max_song"))
    return top_k(artists, [F.col("plays").desc(), F.col("artist").asc()], 1).drop("plays")


def songs_between_home_visits(events: DataFrame) -> DataFrame:
    """Mean plays per (user, home-visit phase), with the mean rounded half up."""
    tagged = events.where(known_user()).select(
        "userId", "ts", page_flag(HOME_PAGE).alias("home"), page_flag(PLAY_PAGE).alias("play"))
    phased = marker_phase(tagged, "userId", "ts", "home")
    counts = (phased.where(F.col("play") == 1).groupBy("userId", "phase")
              .agg(F.count(F.lit(1)).alias("songs")))
    return counts.agg(F.avg("songs").alias("avg_songs")).select(
        "avg_songs", F.round("avg_songs", 0).cast("bigint").alias("avg_songs_rounded"))


def describe_play_lengths(events: DataFrame) -> DataFrame:
    lengths = events.where(F.col("length").isNotNull())
    return lengths.agg(F.count("length").alias("n"), F.avg("length").alias("mean"),
                       F.stddev_samp("length").alias("stddev"), F.min("length").alias("min"),
                       F.max("length").alias("max"))


def dedupe_events(events: DataFrame) -> DataFrame:
    return distinct_rows(events)


def approx_listeners_per_song(events: DataFrame, lg_k: int = 14) -> DataFrame:
    """Approximate distinct listeners per (song, artist) with HyperLogLog sketches.

    A sketch with ``2**lg_k`` buckets (about 0.8% relative error at 14) is
    built per group in the partial aggregation and merged after the shuffle.
    Small groups keep a compact exact list until they grow, so memory follows
    the data, unlike fixed dense registers for every group.
    """
    return (plays(events).where(known_user()).groupBy("song", "artist")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("userId", lg_k)).alias("listeners")))


def approx_play_length_quantiles(events: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of play length per level."""
    q = F.percentile_approx("length", [0.5, 0.9], accuracy)
    return (plays(events).where(F.col("length").isNotNull()).groupBy("level").agg(q.alias("q"))
            .select("level", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")))


def session_funnel(events: DataFrame) -> DataFrame:
    """Per day, how many sessions went Home, then to a play, then to a thumbs-up.

    A session is a known user's (userId, sessionId); its day is the UTC date
    of its first event.  A step counts when it happens at or after the first
    time of the step before it.  Each step is one grouped aggregate per
    session joined to the next, so a long session never has to be collected.
    """
    keys = ["userId", "sessionId"]
    rows = events.where(known_user() & F.col("sessionId").isNotNull()).select(*keys, "ts", "page")
    first = rows.groupBy(*keys).agg(
        F.min("ts").alias("start"),
        F.min(F.when(F.col("page") == HOME_PAGE, F.col("ts"))).alias("home_ts"))
    played = (rows.where(F.col("page") == PLAY_PAGE).join(first.where(F.col("home_ts").isNotNull()), keys)
              .where(F.col("ts") >= F.col("home_ts")).groupBy(*keys).agg(F.min("ts").alias("play_ts")))
    liked = (rows.where(F.col("page") == "Thumbs Up").join(played, keys)
             .where(F.col("ts") >= F.col("play_ts")).select(*keys).distinct().withColumn("liked", F.lit(1)))
    sessions = (first.join(played, keys, "left").join(liked, keys, "left")
                .select(F.to_date(F.timestamp_add("MILLISECOND", F.col("start"),
                                                  F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))).alias("day"),
                        F.col("home_ts").isNotNull().cast("int").alias("home"),
                        F.col("play_ts").isNotNull().cast("int").alias("play"),
                        F.col("liked").isNotNull().cast("int").alias("liked")))
    return sessions.groupBy("day").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum("home").cast("bigint").alias("home"),
        F.sum("play").cast("bigint").alias("home_then_play"),
        F.sum("liked").cast("bigint").alias("home_then_play_then_thumbs_up"))


def play_streaks(events: DataFrame) -> DataFrame:
    """Per known user: the longest run of consecutive UTC days with at least one play.

    Plays are first reduced to distinct (user, day) pairs, so the per-user
    window that numbers a user's days holds at most one row per calendar day,
    whatever the user's volume.  Days minus their rank are constant within a
    run (gaps and islands).
    """
    day = F.to_date(F.timestamp_add("MILLISECOND", F.col("ts"), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")))
    days = plays(events).where(known_user()).select("userId", day.alias("day")).distinct()
    ranked = days.withColumn("__run", F.date_sub(F.col("day"), F.row_number().over(
        Window.partitionBy("userId").orderBy("day")).cast("int")))
    runs = ranked.groupBy("userId", "__run").agg(F.count(F.lit(1)).alias("days"), F.min("day").alias("first_day"))
    best = runs.groupBy("userId").agg(
        F.max(F.struct(F.col("days"), (-F.datediff(F.col("first_day"), F.lit("1970-01-01"))).alias("neg"),
                       F.col("first_day"))).alias("b"))
    return best.select("userId", F.col("b.days").alias("longest_streak_days"), F.col("b.first_day").alias("streak_start"))


def level_changes(events: DataFrame, slot_ms: int = HOUR_MS) -> DataFrame:
    """Each switch of a known user between subscription levels, with the time it was first seen.

    Events are ordered by (ts, sessionId with nulls last, itemInSession,
    level); a change is an event whose level differs from the user's previous
    event.  Like :func:`marker_phase`, the user's history is cut into time
    slots: changes inside a slot come from a window over (user, slot), and
    changes between slots from a window over the per-slot first and last
    levels, at most one row per slot of the user's time span.
    """
    rows = (events.where(known_user() & F.col("level").isNotNull())
            .select("userId", "ts", "sessionId", "itemInSession", "level").distinct()
            .withColumn("__slot", F.floor(F.col("ts") / F.lit(slot_ms))))
    order = [F.col("ts"), F.col("sessionId").asc_nulls_last(), F.col("itemInSession"), F.col("level")]
    prev = F.lag("level").over(Window.partitionBy("userId", "__slot").orderBy(*order))
    inside = (rows.withColumn("__prev", prev)
              .where(F.col("__prev").isNotNull() & (F.col("__prev") != F.col("level")))
              .select("userId", "ts", F.col("__prev").alias("from_level"), F.col("level").alias("to_level")))
    position = F.struct(F.col("ts"), F.col("sessionId").isNull().alias("s_null"), F.col("sessionId"),
                        F.col("itemInSession"), F.col("level"))
    slots = rows.groupBy("userId", "__slot").agg(
        F.min(position).alias("first"), F.max(position).alias("last"))
    before = F.lag(F.col("last.level")).over(Window.partitionBy("userId").orderBy("__slot"))
    between = (slots.withColumn("__prev", before)
               .where(F.col("__prev").isNotNull() & (F.col("__prev") != F.col("first.level")))
               .select("userId", F.col("first.ts").alias("ts"), F.col("__prev").alias("from_level"),
                       F.col("first.level").alias("to_level")))
    changes = inside.unionByName(between)
    return changes.select("userId", F.timestamp_add("MILLISECOND", F.col("ts"),
                                                    F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
                          .alias("changed_at"), "from_level", "to_level")


# --- entry points -----------------------------------------------------------

def _events(spark, tables_dir) -> DataFrame:
    return Tables(spark, tables_dir).listen_events


def run_distinct_pages(spark, tables_dir):
    return distinct_pages(_events(spark, tables_dir))


def run_user_activity(spark, tables_dir):
    return user_activity(_events(spark, tables_dir))


def run_plays_per_hour(spark, tables_dir):
    return plays_per_hour(_events(spark, tables_dir))


def run_valid_events(spark, tables_dir):
    return valid_events(_events(spark, tables_dir))


def run_downgrade_events(spark, tables_dir):
    return downgrade_events(_events(spark, tables_dir))


def run_downgrade_phases(spark, tables_dir):
    return downgrade_phases(_events(spark, tables_dir))


def run_anonymous_pages(spark, tables_dir):
    return anonymous_pages(_events(spark, tables_dir))


def run_pages_not_visited(spark, tables_dir):
    return pages_not_visited(_events(spark, tables_dir))


def run_users_by_gender(spark, tables_dir):
    return users_by_gender(_events(spark, tables_dir))


def run_top_artist(spark, tables_dir):
    return top_artist(_events(spark, tables_dir))


def run_top_artist_song_summary(spark, tables_dir):
    return top_artist_song_summary(_events(spark, tables_dir))


def run_songs_between_home_visits(spark, tables_dir):
    return songs_between_home_visits(_events(spark, tables_dir))


def run_describe_play_lengths(spark, tables_dir):
    return describe_play_lengths(_events(spark, tables_dir))


def run_dedupe_events(spark, tables_dir):
    return dedupe_events(_events(spark, tables_dir))


def run_approx_listeners_per_song(spark, tables_dir):
    return approx_listeners_per_song(_events(spark, tables_dir))


def run_approx_play_length_quantiles(spark, tables_dir):
    return approx_play_length_quantiles(_events(spark, tables_dir))


def run_session_funnel(spark, tables_dir):
    return session_funnel(_events(spark, tables_dir))


def run_play_streaks(spark, tables_dir):
    return play_streaks(_events(spark, tables_dir))


def run_level_changes(spark, tables_dir):
    return level_changes(_events(spark, tables_dir))
