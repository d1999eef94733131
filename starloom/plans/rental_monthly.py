"""The sales star grown month by month: only what is new is added, nothing stored is rewritten."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.keys import add_absent
from starloom.plans.common import MONEY, Tables
from starloom.plans.rental_star import dim_customer, dim_date, dim_movie, dim_store, fact_sales
from starloom.session import scratch_path
from starloom.sources.files import write_parquet

KEYS = {"dim_date": "date_key", "dim_customer": "customer_key", "dim_movie": "movie_key", "dim_store": "store_key"}


def load_month(t: Tables, month: dt.date, out_dir: str) -> None:
    """Add one month's sales, and before them the dimension rows that they name and the star lacks; then record it."""
    part = f"delivery={month}"
    payments = t.payments.where((F.col("payment_date") >= F.lit(month)) & (F.col("payment_date") < F.add_months(F.lit(month), 1)))
    sales = fact_sales(payments, t.rentals, t.film_copies, t.films, t.renters, t.stores).persist()
    dimensions = {"dim_date": dim_date(payments), "dim_customer": dim_customer(t.renters), "dim_movie": dim_movie(t.films),
                  "dim_store": dim_store(t.stores, t.staff)}
    for name, rows in dimensions.items():
        add_absent(rows.join(sales, KEYS[name], "left_semi"), f"{out_dir}/{name}", [KEYS[name]], str(month))
    write_parquet(sales, f"{out_dir}/fact_sales/{part}")
    sales.unpersist()
    added = {name: t.spark.read.parquet(f"{out_dir}/{name}/{part}").count() for name in ("dim_customer", "dim_movie")}
    record = t.spark.read.parquet(f"{out_dir}/fact_sales/{part}").agg(
        F.count(F.lit(1)).alias("sales"), F.sum("sales_amount").cast(MONEY).alias("sales_amount"))
    write_parquet(record.select(F.lit(month).alias("month_start"), "sales", "sales_amount",
                                F.lit(added["dim_customer"]).cast("bigint").alias("new_customers"),
                                F.lit(added["dim_movie"]).cast("bigint").alias("new_films")), f"{out_dir}/months/{part}")


def load_sales_by_month(t: Tables, out_dir: str) -> DataFrame:
    """Load every month of payments that the star in ``out_dir`` doesn't hold yet, the earliest first; return the months' records.

    A month is loaded once, when its payments are complete.  One that was stopped on the way has no
    record yet: it is loaded again, over its own folders.  Stored rows and keys never change.  Payments
    without a date belong to no month.
    """
    # empty first parts, the same at every start, let each month be added in one way
    empty = {"dim_date": dim_date(t.payments), "dim_customer": dim_customer(t.renters), "dim_movie": dim_movie(t.films),
             "dim_store": dim_store(t.stores, t.staff),
             "months": t.spark.createDataFrame([], f"month_start date, sales bigint, sales_amount {MONEY}, new_customers bigint, new_films bigint")}
    for name, rows in empty.items():
        write_parquet(rows.limit(0), f"{out_dir}/{name}/delivery=none")
    month = F.trunc("payment_date", "month").alias("month_start")
    records = t.spark.read.parquet(f"{out_dir}/months")
    missing = t.payments.select(month).where("month_start is not null").distinct().join(records, "month_start", "left_anti")
    for row in sorted(missing.collect()):
        load_month(t, row["month_start"], out_dir)
    return t.spark.read.parquet(f"{out_dir}/months").where("sales > 0").drop("delivery")


def run_load_sales_by_month(spark, tables_dir, out_dir: str | None = None):
    return load_sales_by_month(Tables(spark, tables_dir), out_dir or scratch_path(spark, "monthly_sales"))
