"""Query-first tables: one keyed, sorted table per question asked of the event log.

Each table is designed for one lookup.  Its partition key decides which
stored group holds a row, its clustering columns order rows inside the
group, and a later row for a key replaces an earlier one.  Tables are
written with :func:`starloom.operators.clustered.write_clustered`, so a
lookup on a full partition key reads only that key's group.

"Input order" for replacing rows is the arrival order of the event log:
daily log file, then event time, then the remaining columns.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from starloom.operators.keys import By, last_per_key
from starloom.plans.common import Tables, WriteLog
from starloom.session import scratch_path
from starloom.sources.files import file_below
from starloom.sources.tables import LISTEN_EVENTS

EXTRACT_COLUMNS = ["artist", "firstName", "gender", "itemInSession", "lastName", "length", "level",
                   "location", "sessionId", "song", "userId"]

# Arrival-order columns kept beside the extract so keyed tables can tell which row is later.
ORDER_COLUMNS = ["log_file", "ts"]

EXTRACT_SCHEMA = (
    "artist string, firstName string, gender string, itemInSession int, lastName string, "
    "length double, level string, location string, sessionId bigint, song string, userId string, "
    "log_file string, ts bigint"
)

SESSION_SONGS = {"partition_key": ["sessionId"], "clustering": ["itemInSession"]}
USER_SONGS = {"partition_key": ["userId", "sessionId"], "clustering": ["itemInSession"]}
APP_HISTORY = {"partition_key": ["song"], "clustering": ["userId"]}


# Picks the last row of each key in an order.
Latest = Callable[[DataFrame, Sequence[str], Sequence[By]], DataFrame]


def event_extract(events: DataFrame) -> DataFrame:
    """Events that name an artist, with the eleven columns the keyed tables use."""
    return events.where(F.col("artist").isNotNull()).select(*EXTRACT_COLUMNS)


def extract_with_order(events: DataFrame) -> DataFrame:
    return events.where(F.col("artist").isNotNull()).select(*EXTRACT_COLUMNS, *ORDER_COLUMNS)


def _input_order(extract: DataFrame) -> list[By]:
    rest = [c for c in extract.columns if c not in ORDER_COLUMNS]
    return [By("log_file"), By("ts")] + [By(c) for c in rest]


def session_item_song(extract: DataFrame, latest: Latest = last_per_key) -> DataFrame:
    """Artist, song and length heard at each (session, item); the last row per key wins."""
    rows = extract.where(F.col("sessionId").isNotNull() & F.col("itemInSession").isNotNull())
    kept = latest(rows, ["sessionId", "itemInSession"], _input_order(extract))
    return kept.select("sessionId", "itemInSession", "artist", "song",
                       F.col("length").cast("float").alias("length"))


def user_session_playlist(extract: DataFrame, latest: Latest = last_per_key) -> DataFrame:
    """What each user played in each session, keyed by (user, session, item)."""
    rows = extract.where(F.col("userId").isNotNull() & F.col("sessionId").isNotNull()
                         & F.col("itemInSession").isNotNull())
    kept = latest(rows, ["userId", "sessionId", "itemInSession"], _input_order(extract))
    return kept.select("userId", "sessionId", "itemInSession", "artist", "song", "firstName", "lastName")


def song_listeners(extract: DataFrame, latest: Latest = last_per_key) -> DataFrame:
    """Who listened to each song title, one row per (song, user)."""
    rows = extract.where(F.col("song").isNotNull() & F.col("userId").isNotNull())
    kept = latest(rows, ["song", "userId"], _input_order(extract))
    return kept.select("song", "userId", "firstName", "lastName")


# Stands for null in the CSV extract, so that an empty text stays an empty text.
NULL_TEXT = "\\N"


def write_extract_csv(extract: DataFrame, path: str) -> None:
    """Gzipped CSV with a header; fields with commas, quotes or line breaks are quoted, quotes doubled."""
    (extract.write.mode("overwrite").option("compression", "gzip").option("header", True).option("quote", '"')
     .option("escape", '"').option("encoding", "UTF-8").option("nullValue", NULL_TEXT)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))


def read_extract_csv(spark: SparkSession, path: str) -> DataFrame:
    return (spark.read.schema(EXTRACT_SCHEMA).option("header", True).option("quote", '"')
            .option("escape", '"').option("multiLine", True).option("encoding", "UTF-8").option("nullValue", NULL_TEXT)
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))


# Stands for an empty text while CSV is read, which has no other way to tell it from null.
EMPTY_TEXT = "\0empty\0"


def read_daily_csv(spark: SparkSession, root: str) -> DataFrame:
    """The events of all CSV files below ``root``, gzipped or not, with ``log_file`` from the file's path and ``_record``.

    A file holds a header and all columns of the event log but ``log_file``; fields may be quoted, and
    an unquoted empty one is null.  ``_record`` is the text of a damaged record, which has fewer
    or more fields or one of another type, and null for the others.
    """
    fields = [field.split() for field in LISTEN_EVENTS.split(", ") if not field.startswith("log_file ")]
    raw = (spark.read.schema(", ".join(map(" ".join, fields)) + ", _record string").option("columnNameOfCorruptRecord", "_record")
           .option("header", True).option("quote", '"').option("escape", '"').option("multiLine", True).option("emptyValue", EMPTY_TEXT)
           .option("recursiveFileLookup", True).option("pathGlobFilter", "*.csv{,.gz}").csv(root))
    text = {name: F.when(F.col(name) == EMPTY_TEXT, "").otherwise(F.col(name)) for name, kind in fields if kind == "string"}
    return raw.withColumns(text).withColumn("log_file", F.regexp_replace(file_below(root), r"\.csv(\.gz)?$", ""))


# --- lookups ----------------------------------------------------------------

HOT_LISTENER = "26"


def first_play_of(events: DataFrame, user_id: str, in_session: bool = True):
    """The user's first play, with a session if ``in_session``, in (ts, sessionId, itemInSession, log_file) order."""
    plays = events.where((F.col("page") == "NextSong") & (F.col("userId") == user_id))
    rows = ((plays.where(F.col("sessionId").isNotNull()) if in_session else plays)
            .orderBy("ts", "sessionId", "itemInSession", "log_file").limit(1).collect())
    return rows[0] if rows else None


# --- entry points -----------------------------------------------------------

def run_event_extract(spark, tables_dir):
    return event_extract(Tables(spark, tables_dir).listen_events)


def run_session_item_song(spark, tables_dir):
    return session_item_song(extract_with_order(Tables(spark, tables_dir).listen_events))


def run_user_session_playlist(spark, tables_dir):
    return user_session_playlist(extract_with_order(Tables(spark, tables_dir).listen_events))


def run_song_listeners(spark, tables_dir):
    return song_listeners(extract_with_order(Tables(spark, tables_dir).listen_events))
