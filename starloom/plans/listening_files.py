"""The listening data as its sources deliver it: raw files in nested folders, and later deliveries.

Raw files are parsed once, into typed Parquet tables from which everything else is built.
An event belongs to the daily file that it came in, whose path below the log folder it
keeps as ``log_file``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.time import from_epoch_millis
from starloom.operators.keys import add_absent
from starloom.plans.listening import build_listening_star_lookup, dim_artists, dim_songs
from starloom.sources.files import file_below, read_json_tree, stage_json_by_paths, write_parquet
from starloom.sources.tables import LISTEN_EVENTS, SONG_CATALOG

EVENT_FIELDS = [field.split() for field in LISTEN_EVENTS.split(", ") if not field.startswith("log_file ")]
EVENT_PATHS = {name: (f"$.{name}", kind) for name, kind in EVENT_FIELDS}


def build_star_from_files(spark: SparkSession, log_root: str, song_root: str, out_dir: str) -> DataFrame:
    """Write the lookup-profile star of all JSON files below the two folders; return the rows of each table.

    Files may be gzipped.  A daily file may also be a folder of its name with files ``part-*``, as Spark writes it.
    The typed copies of the raw files stay beside the star, in ``raw_events`` and ``raw_catalog``.
    """
    schema = ", ".join(map(" ".join, EVENT_FIELDS))
    daily_file = F.regexp_replace(file_below(log_root), r"(\.gz|/part-[^/]*)$", "")
    events = read_json_tree(spark, log_root, schema).withColumn("log_file", daily_file)
    write_parquet(events, f"{out_dir}/raw_events")
    write_parquet(read_json_tree(spark, song_root, SONG_CATALOG), f"{out_dir}/raw_catalog")
    return build_listening_star_lookup(spark.read.parquet(f"{out_dir}/raw_events"),
                                       spark.read.parquet(f"{out_dir}/raw_catalog"), out_dir)


def store_catalog(catalog: DataFrame, out_dir: str) -> None:
    """Write the songs and artists tables to which later deliveries add."""
    for name, rows in (("songs", dim_songs(catalog)), ("artists", dim_artists(catalog))):
        write_parquet(rows, f"{out_dir}/{name}/delivery=first")


def add_catalog_delivery(delivery: DataFrame, out_dir: str, name: str) -> DataFrame:
    """Add the songs and artists of a catalog ``delivery`` whose ids aren't stored yet; return the artists table.

    Stored rows stay as they are, also where the delivery spells them otherwise; ``added`` is
    true for the artists that this delivery brought.
    """
    add_absent(dim_songs(delivery), f"{out_dir}/songs", ["song_id"], name)
    add_absent(dim_artists(delivery), f"{out_dir}/artists", ["artist_id"], name)
    artists = delivery.sparkSession.read.parquet(f"{out_dir}/artists")
    return artists.withColumn("added", F.col("delivery") == name).drop("delivery")


def stage_events_by_paths(spark: SparkSession, log_root: str, out_dir: str,
                          paths: dict[str, tuple[str, str]] = EVENT_PATHS) -> DataFrame:
    """Stage all event files below ``log_root`` through a list of JSON paths; return each file's counts.

    One pass writes both the good lines (``staged_events``) and the others, whole and with
    their file and ``failure``, to ``out_dir``.  See :func:`read_staged` and :func:`read_failed`.
    """
    lines = (spark.read.option("recursiveFileLookup", True).text(log_root).withColumn("log_file", file_below(log_root)))
    staged = stage_json_by_paths(lines, paths)
    times = staged.withColumn("start_time", from_epoch_millis("ts")).withColumn("value", F.when(F.col("failure").isNotNull(), F.col("value")))
    (times.drop("ts").withColumn("outcome", F.coalesce("failure", F.lit("loaded"))).drop("failure")
     .write.mode("overwrite").partitionBy("outcome").parquet(f"{out_dir}/staged_events"))
    counted = spark.read.parquet(f"{out_dir}/staged_events")
    count = lambda outcome: F.count_if(F.col("outcome") == outcome).alias(outcome if outcome != "misfit" else "misfits")
    return counted.groupBy("log_file").agg(F.count(F.lit(1)).alias("rows_read"), *map(count, ("loaded", "broken", "misfit")))


def read_staged(spark: SparkSession, out_dir: str) -> DataFrame:
    """The staged events: ``start_time``, the columns of the path list and ``log_file``."""
    return spark.read.parquet(f"{out_dir}/staged_events").where("outcome = 'loaded'").drop("outcome", "value")


def read_failed(spark: SparkSession, out_dir: str) -> DataFrame:
    """The lines that could not be staged, with their file and what went wrong."""
    return (spark.read.parquet(f"{out_dir}/staged_events").where("outcome <> 'loaded'")
            .select("log_file", "value", F.col("outcome").alias("failure")))
