"""Upkeep of the rental tables: bulk loads, new store ids, retired films and the history of customers.

Every job writes whole new tables and leaves those it reads alone, so it can be run again
after a stop, and on its own result.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starloom.operators.keys import cascade_key_update, delete_parents, sparse_key
from starloom.plans.common import Tables, WriteLog
from starloom.plans.rental_star import OPEN_END, dim_customer
from starloom.session import scratch_path
from starloom.sources.files import load_exports, write_parquet
from starloom.sources.tables import SCHEMAS


def load_exported_tables(spark: SparkSession, prefixes: Mapping[str, str], out_dir: str) -> DataFrame:
    """Load the gzip files that begin with each table's prefix into typed tables; return the rows of each."""
    log = WriteLog(spark)
    for name, prefix in prefixes.items():
        log.parquet(name, load_exports(spark, prefix, StructType.fromDDL(SCHEMAS[name])), f"{out_dir}/{name}")
    return log.counts()


def renumber_stores(t: Tables, out_dir: str) -> DataFrame:
    """Number the stores from 1 by country, city and old id, and write all tables that name them.

    Every reference is looked up by its old id, so none changes twice.  One to a store that
    doesn't exist is cleared, as its id may now be another store's.  Returns how many rows of
    each table refer to a store, read back from what was written.
    """
    # one row per store: ordering them all in one task reads no other table
    number = F.row_number().over(Window.partitionBy().orderBy("country", "city", "store_id")).cast("bigint")
    write_parquet(t.stores.select(F.col("store_id").alias("old"), number.alias("new")), f"{out_dir}/store_ids")
    ids = t.spark.read.parquet(f"{out_dir}/store_ids")
    write_parquet(cascade_key_update(t.stores, "store_id", ids), f"{out_dir}/stores")
    report = ids.select(F.col("old").alias("old_store_id"), F.col("new").alias("store_id"))
    for name in ("renters", "film_copies", "staff"):
        write_parquet(cascade_key_update(getattr(t, name), "store_id", ids, orphans="clear"), f"{out_dir}/{name}")
        rows = t.spark.read.parquet(f"{out_dir}/{name}").groupBy("store_id").agg(F.count(F.lit(1)).alias(name))
        report = report.join(rows, "store_id", "left")
    return report.fillna(0).select("old_store_id", "store_id", "renters", "film_copies", "staff")


def retire_unrented_films(films: DataFrame, film_copies: DataFrame, film_cast: DataFrame, rentals: DataFrame, out_dir: str) -> DataFrame:
    """Write the films that were rented at least once, with their copies and cast; return those that went.

    A film goes together with all rows that refer to it, so none is left without its film.
    """
    spark = films.sparkSession
    rented = film_copies.join(rentals.select("inventory_id"), "inventory_id", "left_semi").select("film_id")
    retired = films.join(rented, "film_id", "left_anti").select("film_id", "title")
    for name, child in (("copies", film_copies), ("cast_entries", film_cast)):
        retired = retired.join(child.groupBy("film_id").agg(F.count(F.lit(1)).alias(name)), "film_id", "left")
    write_parquet(retired.fillna(0, ["copies", "cast_entries"]), f"{out_dir}/retired_films")
    retired = spark.read.parquet(f"{out_dir}/retired_films")
    kept, copies = delete_parents(films, retired, film_copies, "film_id", "film_id", action="cascade")
    _, cast = delete_parents(films, retired, film_cast, "film_id", "film_id", action="cascade")
    for name, rows in (("films", kept), ("film_copies", copies), ("film_cast", cast)):
        write_parquet(rows, f"{out_dir}/{name}")
    return retired


def add_customer_versions(stored: DataFrame, renters: DataFrame, valid_from: dt.date) -> DataFrame:
    """The customer dimension ``stored`` with a new version of every renter whose data changed.

    A changed renter's valid version ends the day before ``valid_from``, and one with the delivered
    values begins, under a new key.  Renters that aren't stored get their first version; those
    that aren't delivered stay as they are.  A delivery applied before changes nothing.
    Deliveries come in the order of their dates.
    """
    own = ("customer_key", "start_date", "end_date")
    values = F.struct(*[c for c in stored.columns if c not in own])
    valid = stored.where(F.col("end_date") == F.lit(OPEN_END)).select("customer_id", values.alias("_stored"))
    delivered = dim_customer(renters, valid_from)
    changed = (delivered.join(valid, "customer_id", "left").where(~F.col("_stored").eqNullSafe(values))
               .select(*[F.col(c) for c in delivered.columns]))
    last_key = stored.agg(F.max("customer_key")).first()[0] or 0
    versions = sparse_key(changed.drop("customer_key"), "customer_key").withColumn("customer_key", F.col("customer_key") + last_key + 1)
    ended = (F.col("end_date") == F.lit(OPEN_END)) & F.col("_changed").isNotNull()
    marks = changed.select("customer_id", F.lit(True).alias("_changed"))
    kept = stored.join(marks, "customer_id", "left").withColumn(
        "end_date", F.when(ended, F.lit(valid_from - dt.timedelta(days=1))).otherwise(F.col("end_date")))
    return kept.select(*stored.columns).unionByName(versions)


def write_customer_history(stored: DataFrame, renters: DataFrame, valid_from: dt.date, out_path: str) -> DataFrame:
    """Write the dimension with its new versions to ``out_path`` and return it."""
    write_parquet(add_customer_versions(stored, renters, valid_from), out_path)
    return stored.sparkSession.read.parquet(out_path)


# --- entry points -----------------------------------------------------------

def run_renumber_stores(spark, tables_dir, out_dir: str | None = None):
    return renumber_stores(Tables(spark, tables_dir), out_dir or scratch_path(spark, "renumbered_stores"))


def run_retire_unrented_films(spark, tables_dir, out_dir: str | None = None):
    t = Tables(spark, tables_dir)
    return retire_unrented_films(t.films, t.film_copies, t.film_cast, t.rentals, out_dir or scratch_path(spark, "rented_films"))
