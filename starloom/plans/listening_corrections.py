"""Changes to listening data that is already stored: corrected event files, and listeners who ask to be erased."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.keys import dense_key
from starloom.plans.churn import CHURN_PAGE
from starloom.plans.common import Tables
from starloom.plans.listening import (FACT_COLUMNS, PLAY_PAGE, build_listening_star_lookup, dim_artists, dim_songs,
                                      lookup_plays_in, song_matches)
from starloom.session import scratch_path
from starloom.sources.files import write_parquet

DELIVERY_ID_SHIFT = 40


# --- corrected files ----------------------------------------------------------

def valid_rows(spark: SparkSession, out_dir: str, table: str, delivery: int) -> DataFrame:
    """The rows of a stored ``table`` after ``delivery``: of each file, those of the last delivery that brought it."""
    files = spark.read.parquet(f"{out_dir}/files").where(F.col("delivery") <= delivery)
    last = files.groupBy(F.col("log_file").alias("_file")).agg(F.max("delivery").alias("_last"))
    rows = spark.read.parquet(f"{out_dir}/{table}")
    return rows.join(last, F.col("log_file").eqNullSafe(F.col("_file")) & (F.col("delivery") == F.col("_last")), "left_semi")


def store_event_files(events: DataFrame, catalog: DataFrame, out_dir: str, delivery: int) -> DataFrame:
    """Store the plays of all files in ``events``, in place of those stored for the same files; return plays per hour.

    Deliveries are numbered from 1.  Each writes only its own plays, to a folder of its own, and
    counts from the moment when the list of its files is there; so a file whose corrected version
    holds no play loses those it had, and a stopped delivery changes nothing until it is run again.
    The hourly counts add up small counts per file and hour; no stored play is read for them.
    """
    spark, part = events.sparkSession, f"delivery={delivery}"
    found = lookup_plays_in(events, song_matches(dim_songs(catalog), dim_artists(catalog)), keep=["log_file"])
    plays = dense_key(found, "songplay_id", start=(delivery << DELIVERY_ID_SHIFT) + 1)
    write_parquet(plays.select("songplay_id", *FACT_COLUMNS, "log_file"), f"{out_dir}/songplays/{part}")
    hours = (spark.read.parquet(f"{out_dir}/songplays/{part}")
             .groupBy("log_file", F.date_trunc("hour", "start_time").cast("timestamp_ntz").alias("hour_start"))
             .agg(F.count(F.lit(1)).alias("plays")))
    write_parquet(hours, f"{out_dir}/file_hours/{part}")
    write_parquet(events.select("log_file").distinct(), f"{out_dir}/files/{part}")
    totals = valid_rows(spark, out_dir, "file_hours", delivery).groupBy("hour_start").agg(F.sum("plays").alias("plays"))
    write_parquet(totals, f"{out_dir}/plays_per_hour/{part}")
    return spark.read.parquet(f"{out_dir}/plays_per_hour/{part}")


def replace_corrected_files(corrected: DataFrame, catalog: DataFrame, out_dir: str, delivery: int) -> DataFrame:
    """Put the plays of ``corrected`` event files in place of the stored ones; return each hour's plays before and after.

    The same files may come again, under the same number or a later one: the plays stay the same.
    """
    before = corrected.sparkSession.read.parquet(f"{out_dir}/plays_per_hour/delivery={delivery - 1}")
    after = store_event_files(corrected, catalog, out_dir, delivery)
    none = F.lit(0).cast("bigint")
    both = (before.select("hour_start", F.col("plays").alias("plays_before"), none.alias("plays_after"))
            .unionByName(after.select("hour_start", none.alias("plays_before"), F.col("plays").alias("plays_after"))))
    return both.groupBy("hour_start").agg(*[F.sum(c).alias(c) for c in ("plays_before", "plays_after")])


# --- erased listeners ---------------------------------------------------------

def closed_accounts(events: DataFrame) -> DataFrame:
    """The user ids that confirmed a cancellation."""
    return events.where((F.col("page") == CHURN_PAGE) & (F.col("userId") != "")).select("userId").distinct()


def erase_listeners(events: DataFrame, catalog: DataFrame, requests: DataFrame, out_dir: str) -> DataFrame:
    """Write the event log and the listening star without the listeners in ``requests``; return what was removed.

    ``requests`` holds each ``userId`` once, compared as exact text.  The log goes to ``listen_events``,
    the five tables of the star, built from what is left of it, beside it.  The report has one row per
    erased listener with the log's rows (repeats counted) and distinct plays; ids that the log lacks have none.
    """
    spark = events.sparkSession
    write_parquet(requests, f"{out_dir}/erased_ids")
    requests = spark.read.parquet(f"{out_dir}/erased_ids")
    write_parquet(events.join(requests, "userId", "left_anti").select(*events.columns), f"{out_dir}/listen_events")
    build_listening_star_lookup(spark.read.parquet(f"{out_dir}/listen_events"), catalog, out_dir)
    # grouping equal rows first spreads a listener with very many events over all tasks
    removed = events.join(requests, "userId", "left_semi").groupBy(*events.columns).agg(F.count(F.lit(1)).alias("_times"))
    return removed.groupBy("userId").agg(F.sum("_times").alias("events"), F.count_if(F.col("page") == PLAY_PAGE).alias("plays"))


def run_erase_listeners(spark, tables_dir, out_dir: str | None = None):
    t = Tables(spark, tables_dir)
    return erase_listeners(t.listen_events, t.song_catalog, closed_accounts(t.listen_events),
                           out_dir or scratch_path(spark, "erased_listeners"))
