"""Listening-log star schemas: songs, artists, users, time and song plays.

Three load profiles build the star from the same two inputs (a song
catalog and an app event log) and answer slightly different questions:

* ``lookup``: the first row per key wins; each play looks up at most one
  song by title, artist name and exact duration and is kept even without a
  match.  Times keep milliseconds.
* ``staged``: both inputs are staged as typed tables first; plays are
  matched on title and artist name, unmatched plays are dropped and every
  distinct match is kept.  Users keep one row per level.
* ``lake``: every event is matched on title alone and the tables are
  written as Parquet folders partitioned for the lake; times are whole
  seconds and the weekday is a name.

A song play is an event with ``page = 'NextSong'``.  Event time ``ts`` is
epoch milliseconds and is converted to a UTC wall-clock timestamp.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.time import (calendar_parts, from_epoch_millis,
                                     from_epoch_whole_seconds, weekday_monday0,
                                     weekday_name, weekday_sunday0)
from starloom.operators.keys import By, dealt, dense_key, distinct_rows, first_per_key, last_per_key, sparse_key
from starloom.operators.quality import (null_rows, orphan_rows,
                                        repeated_key_rows, write_violations)
from starloom.operators.topk import top_k
from starloom.plans.common import Tables, WriteLog
from starloom.sources.files import write_partitioned, write_small_partitions
from starloom.session import scratch_path

PLAY_PAGE = "NextSong"

EVENT_COLUMNS = ["ts", "userId", "sessionId", "itemInSession", "page", "auth", "method", "status",
                 "level", "firstName", "lastName", "gender", "location", "registration", "userAgent",
                 "artist", "song", "length", "log_file"]

FACT_COLUMNS = ["start_time", "user_id", "level", "song_id", "artist_id", "session_id",
                "location", "user_agent"]


def plays(events: DataFrame) -> DataFrame:
    return events.where(F.col("page") == PLAY_PAGE)


def numeric_user_id(c: str = "userId") -> Column:
    """The user id read as a whole number; null when empty or not a number."""
    return F.col(c).try_cast("bigint")


def event_order(first_tiebreak_nulls_first: bool) -> list[By]:
    """Total order of events: ts, sessionId, itemInSession, then every other column."""
    rest = [c for c in EVENT_COLUMNS if c not in ("ts", "sessionId", "itemInSession")]
    return ([By("ts"), By("sessionId", nulls_first=first_tiebreak_nulls_first), By("itemInSession")]
            + [By(c) for c in rest])


# --- lookup profile ---------------------------------------------------------

def dim_songs(catalog: DataFrame) -> DataFrame:
    """One row per song id; rows that disagree resolve to the least (title, artist, year, duration)."""
    rows = catalog.where(F.col("song_id").isNotNull()).select(
        "song_id", "title", "artist_id", "year", "duration")
    order = [By(c, nulls_first=False) for c in ("title", "artist_id", "year", "duration")]
    return first_per_key(rows, ["song_id"], order)


def dim_artists(catalog: DataFrame) -> DataFrame:
    """One row per artist id, taken from the artist's first catalog row."""
    rows = catalog.where(F.col("artist_id").isNotNull())
    # the last two keys only make the pick deterministic when the named order ties
    order = [By(c) for c in ("song_id", "title", "year", "duration", "artist_name", "artist_location",
                             "artist_latitude", "artist_longitude")]
    first = first_per_key(rows, ["artist_id"], order)
    return first.select(
        "artist_id",
        F.col("artist_name").alias("name"),
        F.col("artist_location").alias("location"),
        F.nanvl(F.col("artist_latitude"), F.lit(None).cast("double")).alias("latitude"),
        F.nanvl(F.col("artist_longitude"), F.lit(None).cast("double")).alias("longitude"),
    )


def dim_users(events: DataFrame) -> DataFrame:
    """One row per numeric user id with name, gender and level of the user's first play."""
    candidates = plays(events).withColumn("user_id", numeric_user_id()).where(F.col("user_id").isNotNull())
    first = first_per_key(candidates, ["user_id"], event_order(first_tiebreak_nulls_first=False))
    return first.select("user_id", F.col("firstName").alias("first_name"),
                        F.col("lastName").alias("last_name"), "gender", "level")


def time_rows(start_times: DataFrame, weekday) -> DataFrame:
    """Calendar parts of each distinct ``start_time``."""
    distinct = start_times.select("start_time").where(F.col("start_time").isNotNull()).distinct()
    return distinct.select("start_time", *calendar_parts(F.col("start_time"), weekday(F.col("start_time"))))


def play_times(events: DataFrame) -> DataFrame:
    return plays(events).select(from_epoch_millis("ts").alias("start_time"))


def dim_time(events: DataFrame) -> DataFrame:
    """One row per distinct play instant (milliseconds kept), weekday Monday = 0."""
    return time_rows(play_times(events), weekday_monday0)


def song_matches(songs: DataFrame, artists: DataFrame) -> DataFrame:
    """For each (title, duration, artist name): the least song id and its artist id."""
    joined = songs.join(artists.select("artist_id", F.col("name").alias("artist_name")), "artist_id")
    return (joined.groupBy("title", "duration", "artist_name")
            .agg(F.min(F.struct("song_id", "artist_id")).alias("m"))
            .select(F.col("title").alias("song"), F.col("duration").alias("length"),
                    F.col("artist_name").alias("artist"), "m.song_id", "m.artist_id"))


def lookup_plays(events: DataFrame, songs: DataFrame, artists: DataFrame) -> DataFrame:
    """One row per distinct play with its song and artist ids looked up, or null."""
    return lookup_plays_in(events, song_matches(songs, artists))


def lookup_plays_in(events: DataFrame, matches: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """As :func:`lookup_plays`, against a prepared :func:`song_matches` table; ``keep`` names event columns to add."""
    return look_up(distinct_rows(plays(events)), matches, keep)


def look_up(distinct_plays: DataFrame, matches: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The fact columns of plays that are distinct already."""
    matched = distinct_plays.join(matches, ["song", "length", "artist"], "left")
    return matched.select(
        from_epoch_millis("ts").alias("start_time"),
        numeric_user_id().alias("user_id"),
        "level", "song_id", "artist_id",
        F.col("sessionId").alias("session_id"),
        "location",
        F.col("userAgent").alias("user_agent"),
        *keep,
    )


def songplays_lookup(events: DataFrame, catalog: DataFrame) -> DataFrame:
    songs, artists = dim_songs(catalog), dim_artists(catalog)
    return dense_key(lookup_plays(events, songs, artists), "songplay_id")


def play_history(events: DataFrame, catalog: DataFrame, k: int = 1000) -> DataFrame:
    """The earliest plays with listener, song and artist names."""
    songs, artists = dim_songs(catalog), dim_artists(catalog)
    joined = (lookup_plays(events, songs, artists)
              .join(dim_users(events), "user_id")
              .join(songs.select("song_id", "title"), "song_id")
              .join(artists.select("artist_id", "name"), "artist_id"))
    order = [F.col(c).asc_nulls_last() for c in ("start_time", "first_name", "last_name", "title", "name")]
    return top_k(joined.select("start_time", "first_name", "last_name", "title", "name"), order, k)


def lookup_star(events: DataFrame, catalog: DataFrame, numbered: bool = True) -> dict[str, DataFrame]:
    """The five lookup-profile tables; ``numbered=False`` leaves out the play ids (for checks)."""
    songs, artists = dim_songs(catalog), dim_artists(catalog)
    plays_ = lookup_plays(events, songs, artists)
    return {
        "songs": songs,
        "artists": artists,
        "users": dim_users(events),
        "time": time_rows(dealt(play_times(events), "start_time"), weekday_monday0),
        "songplays": dense_key(plays_, "songplay_id") if numbered else plays_,
    }


def build_listening_star_lookup(events: DataFrame, catalog: DataFrame, out_dir: str) -> DataFrame:
    """Write the lookup-profile star under ``out_dir`` (replacing it) and return row counts.

    Songs and artists are written first, then users and time, then the plays,
    which are matched against the songs and artists read back from storage.
    """
    spark = events.sparkSession
    paths = {name: f"{out_dir}/{name}" for name in ("songs", "artists", "users", "time", "songplays")}
    log = WriteLog(spark)
    log.parquet("songs", dim_songs(catalog), paths["songs"])
    log.parquet("artists", dim_artists(catalog), paths["artists"])
    log.parquet("users", dim_users(events), paths["users"])
    log.parquet("time", dim_time(events), paths["time"])
    songs, artists = spark.read.parquet(paths["songs"]), spark.read.parquet(paths["artists"])
    log.parquet("songplays", dense_key(lookup_plays(events, songs, artists), "songplay_id"), paths["songplays"])
    return log.counts()


def star_violations(star: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Violating rows per rule: repeated keys, missing start times and orphan references."""
    fact = star["songplays"]
    return {
        "songs_key_repeats": repeated_key_rows(star["songs"], ["song_id"]),
        "artists_key_repeats": repeated_key_rows(star["artists"], ["artist_id"]),
        "users_key_repeats": repeated_key_rows(star["users"], ["user_id"]),
        "time_key_repeats": repeated_key_rows(star["time"], ["start_time"]),
        "songplays_null_start": null_rows(fact, ["start_time"]),
        "songplays_orphan_user": orphan_rows(fact, "user_id", star["users"]),
        "songplays_orphan_song": orphan_rows(fact, "song_id", star["songs"]),
        "songplays_orphan_artist": orphan_rows(fact, "artist_id", star["artists"]),
    }


def listening_star_checks(star: dict[str, DataFrame], out_path: str) -> DataFrame:
    """Violating rows counted per rule; the rows themselves are written to ``out_path``."""
    return write_violations(star_violations(star), out_path)


def apply_user_level_batch(users: DataFrame, batch_plays: DataFrame) -> DataFrame:
    """Merge a batch of plays into a user table that carries each row's play order.

    ``users`` has the dimension columns plus ``play_order``; the row from the
    latest play in event order wins, so applying a batch twice, or batches in
    any order, gives the same table.
    """
    candidates = _user_rows_with_order(batch_plays, nulls_first=True)
    return last_per_key(users.unionByName(candidates), ["user_id"], [By("play_order")])


def _user_rows_with_order(events: DataFrame, nulls_first: bool) -> DataFrame:
    p = plays(events).withColumn("user_id", numeric_user_id()).where(F.col("user_id").isNotNull())
    order_fields = [F.col(c) for c in EVENT_COLUMNS if c not in ("ts", "sessionId", "itemInSession")]
    # sessionId placement is encoded by a flag, so struct comparison follows the event order
    session_flag = F.col("sessionId").isNotNull() if nulls_first else F.col("sessionId").isNull()
    play_order = F.struct(F.col("ts"), session_flag.alias("s_flag"), F.col("sessionId"),
                          F.col("itemInSession"), *order_fields)
    return p.select("user_id", F.col("firstName").alias("first_name"), F.col("lastName").alias("last_name"),
                    "gender", "level", play_order.alias("play_order"))


def upsert_user_levels(events: DataFrame, out_path: str) -> DataFrame:
    """Keep each user's latest name, gender and level; write the result to ``out_path``.

    Merging the plays of every log file keeps, per user, the row of the latest
    play in event order, so all files are applied together in one keyed pass.
    """
    merged = last_per_key(_user_rows_with_order(events, nulls_first=True), ["user_id"], [By("play_order")])
    merged.drop("play_order").write.mode("overwrite").parquet(out_path)
    return events.sparkSession.read.parquet(out_path)


# --- staged profile ---------------------------------------------------------

def stage_listen_events(events: DataFrame) -> DataFrame:
    """The raw event log typed and renamed; rows missing required fields are flagged, not dropped."""
    staged = events.select(
        from_epoch_millis("ts").alias("start_time"),
        numeric_user_id().alias("user_id"),
        F.col("sessionId").alias("session_id"),
        F.col("itemInSession").alias("item_in_session"),
        "page", "auth", "level",
        F.col("firstName").alias("first_name"),
        F.col("lastName").alias("last_name"),
        "gender", "location", "registration",
        F.col("userAgent").alias("user_agent"),
        "artist", "song", "length", "log_file",
    )
    valid = F.col("start_time").isNotNull() & F.col("session_id").isNotNull() & F.col("page").isNotNull()
    return staged.withColumn("valid", valid)


CATALOG_COLUMNS = ["song_id", "num_songs", "artist_id", "artist_latitude", "artist_longitude",
                   "artist_location", "artist_name", "title", "duration", "year"]


def stage_song_catalog(catalog: DataFrame) -> DataFrame:
    return catalog.select(*CATALOG_COLUMNS)


def matched_plays(staged_events: DataFrame, staged_songs: DataFrame) -> DataFrame:
    """Plays matched on title and artist name; unmatched plays dropped, all distinct matches kept."""
    songs = staged_songs.select(F.col("title").alias("song"), F.col("artist_name").alias("artist"),
                                "song_id", "artist_id").distinct()
    matched = staged_events.where(F.col("page") == PLAY_PAGE).join(songs, ["song", "artist"])
    return matched.select(*FACT_COLUMNS).distinct()


def songplays_staged_from(staged_events: DataFrame, staged_songs: DataFrame) -> DataFrame:
    """The matched plays, numbered."""
    return dense_key(matched_plays(staged_events, staged_songs), "songplay_id")


def dim_users_staged_from(staged_events: DataFrame) -> DataFrame:
    return (staged_events.where((F.col("page") == PLAY_PAGE) & F.col("user_id").isNotNull())
            .select("user_id", "first_name", "last_name", "gender", "level").distinct())


def dim_time_staged_from(songplays: DataFrame) -> DataFrame:
    return time_rows(songplays, weekday_sunday0)


def staged_songs_table(staged_songs: DataFrame) -> DataFrame:
    return (staged_songs.where(F.col("song_id").isNotNull())
            .select("song_id", "title", "artist_id", "year", "duration").distinct())


def staged_artists_table(staged_songs: DataFrame) -> DataFrame:
    return (staged_songs.where(F.col("artist_id").isNotNull())
            .select("artist_id", "artist_name", "artist_location", "artist_latitude", "artist_longitude")
            .distinct())


def songplays_staged(events: DataFrame, catalog: DataFrame) -> DataFrame:
    return songplays_staged_from(stage_listen_events(events), stage_song_catalog(catalog))


def dim_users_staged(events: DataFrame) -> DataFrame:
    return dim_users_staged_from(stage_listen_events(events))


def dim_time_staged(events: DataFrame, catalog: DataFrame) -> DataFrame:
    return dim_time_staged_from(matched_plays(stage_listen_events(events), stage_song_catalog(catalog)))


def build_listening_star_staged(events: DataFrame, catalog: DataFrame, out_dir: str) -> DataFrame:
    """Stage both inputs once, then fill the staged-profile star from the staging tables.

    Every table is replaced.  ``time`` is filled from the written song plays.
    Returns one row per table with its row count.
    """
    spark = events.sparkSession
    names = ("staging_events", "staging_songs", "songplays", "users", "songs", "artists", "time")
    paths = {name: f"{out_dir}/{name}" for name in names}
    log = WriteLog(spark)
    log.parquet("staging_events", stage_listen_events(events), paths["staging_events"])
    log.parquet("staging_songs", stage_song_catalog(catalog), paths["staging_songs"])
    staged_events = spark.read.parquet(paths["staging_events"])
    staged_songs = spark.read.parquet(paths["staging_songs"])
    log.parquet("songplays", songplays_staged_from(staged_events, staged_songs), paths["songplays"])
    log.parquet("users", dim_users_staged_from(staged_events), paths["users"])
    log.parquet("songs", staged_songs_table(staged_songs), paths["songs"])
    log.parquet("artists", staged_artists_table(staged_songs), paths["artists"])
    log.parquet("time", dim_time_staged_from(spark.read.parquet(paths["songplays"])), paths["time"])
    return log.counts()


# --- lake profile -----------------------------------------------------------

def songplays_by_title(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every event matched to catalog songs on title alone, with the song's release year.

    Events are first reduced to the distinct projected rows and the catalog
    to distinct (title, song, artist, year), so the title join multiplies as
    few rows as possible; a title shared by many songs is a skewed join key
    that adaptive execution splits.
    """
    projected = events.select(
        from_epoch_whole_seconds("ts").alias("start_time"),
        F.col("userId").alias("user_id"), "level",
        F.col("sessionId").alias("session_id"), "location",
        F.col("userAgent").alias("user_agent"), "song").distinct()
    songs = catalog.select(F.col("title").alias("song"), "song_id", "artist_id", "year").distinct()
    matched = projected.join(songs, "song").select(
        "start_time", "user_id", "level", "song_id", "artist_id", "session_id", "location",
        "user_agent", "year", F.month("start_time").alias("month")).distinct()
    return sparse_key(matched, "songplay_id")


def dim_time_lake(events: DataFrame) -> DataFrame:
    return time_rows(events.select(from_epoch_whole_seconds("ts").alias("start_time")), weekday_name)


def dim_users_lake(events: DataFrame) -> DataFrame:
    return events.select(F.col("userId").alias("user_id"), F.col("firstName").alias("first_name"),
                         F.col("lastName").alias("last_name"), "gender", "level").distinct()


def lake_songs(catalog: DataFrame) -> DataFrame:
    return catalog.select("song_id", "title", "artist_id", "year", "duration").distinct()


def lake_artists(catalog: DataFrame) -> DataFrame:
    return catalog.select("artist_id", "artist_name", "artist_location", "artist_latitude",
                          "artist_longitude").distinct()


def build_listening_lake(events: DataFrame, catalog: DataFrame, out_dir: str) -> DataFrame:
    """Write songs, artists, users, time and song plays as Parquet folders (overwriting).

    Songs are partitioned by year and artist, time and song plays by year and
    month.
    """
    paths = {name: f"{out_dir}/{name}" for name in ("songs", "artists", "users", "time", "songplays")}
    log = WriteLog(events.sparkSession)
    log.counted("songs", write_small_partitions(lake_songs(catalog), paths["songs"], ["year", "artist_id"]))
    log.parquet("artists", lake_artists(catalog), paths["artists"])
    log.parquet("users", dim_users_lake(events), paths["users"])
    log.write("time", dim_time_lake(events), lambda d: write_partitioned(d, paths["time"], ["year", "month"]),
              paths["time"])
    log.write("songplays", songplays_by_title(events, catalog),
              lambda d: write_partitioned(d, paths["songplays"], ["year", "month"]), paths["songplays"])
    return log.counts()


# --- entry points -----------------------------------------------------------

def _inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    t = Tables(spark, tables_dir)
    return t.listen_events, t.song_catalog


def run_dim_songs(spark, tables_dir):
    return dim_songs(Tables(spark, tables_dir).song_catalog)


def run_dim_artists(spark, tables_dir):
    return dim_artists(Tables(spark, tables_dir).song_catalog)


def run_dim_users(spark, tables_dir):
    return dim_users(Tables(spark, tables_dir).listen_events)


def run_dim_time(spark, tables_dir):
    return dim_time(Tables(spark, tables_dir).listen_events)


def run_songplays_lookup(spark, tables_dir):
    return songplays_lookup(*_inputs(spark, tables_dir))


def run_play_history(spark, tables_dir):
    return play_history(*_inputs(spark, tables_dir))


def run_build_listening_star_lookup(spark, tables_dir, out_dir: str | None = None):
    events, catalog = _inputs(spark, tables_dir)
    return build_listening_star_lookup(events, catalog, out_dir or scratch_path(spark, "listening_star"))


def run_listening_star_checks(spark, tables_dir, out_path: str | None = None):
    star = lookup_star(*_inputs(spark, tables_dir), numbered=False)
    return listening_star_checks(star, out_path or scratch_path(spark, "star_violations"))


def run_upsert_user_levels(spark, tables_dir, out_path: str | None = None):
    events = Tables(spark, tables_dir).listen_events
    return upsert_user_levels(events, out_path or scratch_path(spark, "user_levels"))


def run_stage_listen_events(spark, tables_dir, out_path: str | None = None):
    out_path = out_path or scratch_path(spark, "staging_events")
    stage_listen_events(Tables(spark, tables_dir).listen_events).write.mode("overwrite").parquet(out_path)
    return spark.read.parquet(out_path)


def run_stage_song_catalog(spark, tables_dir, out_path: str | None = None):
    out_path = out_path or scratch_path(spark, "staging_songs")
    stage_song_catalog(Tables(spark, tables_dir).song_catalog).write.mode("overwrite").parquet(out_path)
    return spark.read.parquet(out_path)


def run_songplays_staged(spark, tables_dir):
    return songplays_staged(*_inputs(spark, tables_dir))


def run_dim_users_staged(spark, tables_dir):
    return dim_users_staged(Tables(spark, tables_dir).listen_events)


def run_dim_time_staged(spark, tables_dir):
    return dim_time_staged(*_inputs(spark, tables_dir))


def run_build_listening_star_staged(spark, tables_dir, out_dir: str | None = None):
    events, catalog = _inputs(spark, tables_dir)
    return build_listening_star_staged(events, catalog, out_dir or scratch_path(spark, "listening_staged"))


def run_songplays_by_title(spark, tables_dir):
    return songplays_by_title(*_inputs(spark, tables_dir))


def run_dim_time_lake(spark, tables_dir):
    return dim_time_lake(Tables(spark, tables_dir).listen_events)


def run_dim_users_lake(spark, tables_dir):
    return dim_users_lake(Tables(spark, tables_dir).listen_events)


def run_build_listening_lake(spark, tables_dir, out_dir: str | None = None):
    events, catalog = _inputs(spark, tables_dir)
    return build_listening_lake(events, catalog, out_dir or scratch_path(spark, "listening_lake"))
