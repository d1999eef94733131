"""The film-rental sales star and the OLAP questions asked of it.

The star has four dimensions (date, customer, movie, store) and one fact
row per payment.  Surrogate keys equal the natural ids, which are already
unique bigints; the date key is the integer ``yyyymmdd``.  Because of that
the fact needs no lookup join to find its keys: it only has to prove that
every referenced row exists, which semi joins do without widening rows.

Sizes that shape the plans: the date dimension is bounded by the calendar
(one row per day with a payment) and is broadcast; stores, customers, movies
and the fact are joined by shuffle unless adaptive execution finds them
small at runtime, as it does the stores.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.quality import key_violations
from starloom.operators.topk import top_k
from starloom.plans.common import MONEY, Tables, WriteLog
from starloom.session import scratch_path

AS_OF = dt.date(2020, 3, 1)
OPEN_END = dt.date(9999, 12, 31)


# --- dimensions -------------------------------------------------------------

def dim_date(payments: DataFrame) -> DataFrame:
    """One row per calendar date that has a payment."""
    dates = payments.where(F.col("payment_date").isNotNull()).select(
        F.to_date("payment_date").alias("date")).distinct()
    d = F.col("date")
    return dates.select(
        (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int").alias("date_key"),
        d,
        F.year(d).cast("smallint").alias("year"),
        F.quarter(d).cast("smallint").alias("quarter"),
        F.month(d).cast("smallint").alias("month"),
        F.dayofmonth(d).cast("smallint").alias("day"),
        F.weekofyear(d).cast("smallint").alias("week"),
        F.dayofweek(d).isin(1, 7).alias("is_weekend"),
    )


def dim_customer(renters: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Each renter with address, city and country, valid from ``as_of`` with no history."""
    return renters.select(
        F.col("customer_id").alias("customer_key"),
        "customer_id", "first_name", "last_name", "email", "address", "address2",
        "district", "city", "country", "postal_code", "phone",
        F.col("active").cast("smallint").alias("active"),
        F.col("create_date").cast("timestamp_ntz").alias("create_date"),
        F.lit(as_of).alias("start_date"),
        F.lit(OPEN_END).alias("end_date"),
    )


def dim_movie(films: DataFrame) -> DataFrame:
    """Each film with its language names and its special features as one text."""
    return films.select(
        F.col("film_id").alias("movie_key"),
        "film_id", "title", "description", "release_year", "language",
        "original_language", "rental_duration", "length", "rating",
        F.array_join("special_features", ",").alias("special_features"),
    )


def dim_store(stores: DataFrame, staff: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Each store with its address and its manager's name."""
    managers = staff.select(F.col("staff_id").alias("manager_staff_id"),
                            F.col("first_name").alias("manager_first_name"),
                            F.col("last_name").alias("manager_last_name"))
    return stores.join(managers, "manager_staff_id", "left").select(
        F.col("store_id").alias("store_key"),
        "store_id", "address", "address2", "district", "city", "country", "postal_code",
        "manager_first_name", "manager_last_name",
        F.lit(as_of).alias("start_date"),
        F.lit(OPEN_END).alias("end_date"),
    )


def date_key_of(ts: Column) -> Column:
    return (F.year(ts) * 10000 + F.month(ts) * 100 + F.dayofmonth(ts)).cast("int")


def fact_sales(payments: DataFrame, rentals: DataFrame, film_copies: DataFrame,
               films: DataFrame, renters: DataFrame, stores: DataFrame) -> DataFrame:
    """One row per payment whose rental, copy, film, renter and store all exist."""
    sales = (
        payments.select("payment_id", "customer_id", "rental_id", "amount", "payment_date")
        .join(rentals.select("rental_id", "inventory_id"), "rental_id")
        .join(film_copies.select("inventory_id", "film_id", "store_id"), "inventory_id")
        .join(films.select("film_id"), "film_id", "left_semi")
        .join(renters.select("customer_id"), "customer_id", "left_semi")
        .join(stores.select("store_id"), "store_id", "left_semi")
    )
    return sales.select(
        F.col("payment_id").alias("sales_key"),
        date_key_of(F.col("payment_date")).alias("date_key"),
        F.col("customer_id").alias("customer_key"),
        F.col("film_id").alias("movie_key"),
        F.col("store_id").alias("store_key"),
        F.col("amount").cast(MONEY).alias("sales_amount"),
    )


class RentalStar:
    """The five star tables, derived lazily from the normalised rental tables."""

    def __init__(self, t: Tables, as_of: dt.date = AS_OF):
        self.t = t
        self.as_of = as_of

    @property
    def dim_date(self) -> DataFrame:
        return dim_date(self.t.payments)

    @property
    def dim_customer(self) -> DataFrame:
        return dim_customer(self.t.renters, self.as_of)

    @property
    def dim_movie(self) -> DataFrame:
        return dim_movie(self.t.films)

    @property
    def dim_store(self) -> DataFrame:
        return dim_store(self.t.stores, self.t.staff, self.as_of)

    @property
    def fact_sales(self) -> DataFrame:
        t = self.t
        return fact_sales(t.payments, t.rentals, t.film_copies, t.films, t.renters, t.stores)


def build_rental_star(star: RentalStar, out_dir: str) -> DataFrame:
    """Write the four dimensions and the fact under ``out_dir``; return row counts.

    Dimension keys are checked to be unique before anything is written, so a
    fact row can never resolve to two dimension rows.
    """
    dims = {
        "dim_date": (star.dim_date, ["date_key"]),
        "dim_customer": (star.dim_customer, ["customer_key"]),
        "dim_movie": (star.dim_movie, ["movie_key"]),
        "dim_store": (star.dim_store, ["store_key"]),
    }
    for name, (df, keys) in dims.items():
        bad = key_violations(df, keys).limit(1).count()
        if bad:
            raise ValueError(f"{name}: key {keys} is null or repeated")
    log = WriteLog(star.t.spark)
    for name, (df, _) in dims.items():
        log.parquet(name, df, f"{out_dir}/{name}")
    log.parquet("fact_sales", star.fact_sales, f"{out_dir}/fact_sales")
    return log.counts()


# --- OLAP on the star -----------------------------------------------------

def _revenue() -> Column:
    return F.sum("sales_amount").cast(MONEY).alias("revenue")


def sales_cells(fact: DataFrame, dim_date_df: DataFrame, dim_movie_df: DataFrame,
                dim_customer_df: DataFrame, geo: str) -> DataFrame:
    """Fact rows with day of month, film rating and the customer's ``geo`` column."""
    return (
        fact.join(F.broadcast(dim_date_df.select("date_key", "day")), "date_key")
        .join(dim_movie_df.select("movie_key", "rating"), "movie_key")
        .join(dim_customer_df.select("customer_key", geo), "customer_key")
    )


def olap_revenue(star: RentalStar, geo: str = "city", ratings: list[str] | None = None,
                 days: list[int] | None = None, k: int = 10) -> DataFrame:
    """Revenue by (day, rating, geo), optionally sliced or diced; the top ``k`` cells."""
    cells = sales_cells(star.fact_sales, star.dim_date, star.dim_movie, star.dim_customer, geo)
    if ratings is not None:
        cells = cells.where(F.col("rating").isin(ratings))
    if days is not None:
        cells = cells.where(F.col("day").isin(days))
    grouped = cells.groupBy("day", "rating", geo).agg(_revenue())
    order = [F.col("revenue").desc(), F.col("day").asc_nulls_last(),
             F.col("rating").asc_nulls_last(), F.col(geo).asc_nulls_last()]
    return top_k(grouped, order, k)


def total_revenue(star: RentalStar) -> DataFrame:
    return star.fact_sales.agg(_revenue())


def revenue_by_customer_country(star: RentalStar) -> DataFrame:
    return (star.fact_sales.join(star.dim_customer.select("customer_key", "country"), "customer_key")
            .groupBy("country").agg(_revenue()).orderBy("country"))


def revenue_by_month(star: RentalStar) -> DataFrame:
    return (star.fact_sales.join(F.broadcast(star.dim_date.select("date_key", "month")), "date_key")
            .groupBy("month").agg(_revenue()).orderBy("month"))


def _month_store_country(star: RentalStar) -> DataFrame:
    stores = star.dim_store.select("store_key", "country")
    return (star.fact_sales
            .join(F.broadcast(star.dim_date.select("date_key", "month")), "date_key")
            .join(stores, "store_key"))


def revenue_by_month_store_country(star: RentalStar) -> DataFrame:
    return (_month_store_country(star).groupBy("month", "country").agg(_revenue())
            .orderBy("month", "country"))


def revenue_grouping_sets(star: RentalStar) -> DataFrame:
    """Month × store country with both subtotals and the grand total, in one aggregation."""
    df = _month_store_country(star)
    return (df.groupingSets([["month", "country"], ["month"], ["country"], []], "month", "country")
            .agg(_revenue())
            .orderBy(F.col("month").asc_nulls_last(), F.col("country").asc_nulls_last()))


def revenue_cube(star: RentalStar) -> DataFrame:
    """The same rows as ``revenue_grouping_sets`` through ``CUBE``."""
    return (_month_store_country(star).cube("month", "country").agg(_revenue())
            .orderBy(F.col("month").asc_nulls_last(), F.col("country").asc_nulls_last()))


def revenue_cube_by_union(star: RentalStar) -> DataFrame:
    """Cross-check of the cube from four separate aggregates, month written as text."""
    df = _month_store_country(star).withColumn("month", F.col("month").cast("string"))
    null_text = F.lit(None).cast("string")
    parts = [
        df.groupBy("month", "country").agg(_revenue()),
        df.groupBy("month").agg(_revenue()).select("month", null_text.alias("country"), "revenue"),
        df.groupBy("country").agg(_revenue()).select(null_text.alias("month"), "country", "revenue"),
        df.agg(_revenue()).select(null_text.alias("month"), null_text.alias("country"), "revenue"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def large_payments(star: RentalStar, above: int = 9) -> DataFrame:
    """Every payment of more than ``above`` with its renter, film and the store's city."""
    large = star.fact_sales.where(F.col("sales_amount") > above)
    return (large.join(star.dim_customer.select("customer_key", "first_name", "last_name"), "customer_key")
            .join(star.dim_movie.select("movie_key", "title"), "movie_key")
            .join(star.dim_store.select("store_key", F.col("city").alias("store_city")), "store_key")
            .select("sales_key", "first_name", "last_name", "title", "store_city", "sales_amount"))


def revenue_by_customer(star: RentalStar) -> DataFrame:
    """Number and sum of each renter's payments; renters without a payment are absent."""
    spent = star.fact_sales.groupBy("customer_key").agg(F.count(F.lit(1)).alias("payments"), _revenue())
    return (star.dim_customer.select("customer_key", "first_name", "last_name").join(spent, "customer_key")
            .select("customer_key", "first_name", "last_name", "payments", "revenue"))


def spend_per_renter(star: RentalStar) -> DataFrame:
    """What each renter with a sale has spent."""
    spent = star.fact_sales.groupBy("customer_key").agg(F.sum("sales_amount").cast(MONEY).alias("total"))
    return spent.join(star.dim_customer.select("customer_key", "customer_id"), "customer_key").select("customer_id", "total")


def big_spender_purchases(star: RentalStar, over: int = 30) -> DataFrame:
    """Every sale of the renters who spent more than ``over`` in total: who, which film, which store, and the total."""
    spenders = spend_per_renter(star).where(F.col("total") > over)
    customers = star.dim_customer.select("customer_key", "customer_id", "first_name", "last_name").join(spenders, "customer_id")
    stores = star.dim_store.select("store_key", "store_id", F.col("district").alias("store_district"))
    return (star.fact_sales.join(customers, "customer_key").join(star.dim_movie.select("movie_key", "title"), "movie_key")
            .join(stores, "store_key")
            .select("customer_id", "first_name", "last_name", "title", "store_id", "store_district", "sales_amount", "total"))


# --- entry points -----------------------------------------------------------

def _star(spark: SparkSession, tables_dir: str) -> RentalStar:
    return RentalStar(Tables(spark, tables_dir))


def run_dim_date(spark, tables_dir):
    return _star(spark, tables_dir).dim_date


def run_dim_customer(spark, tables_dir):
    return _star(spark, tables_dir).dim_customer


def run_dim_movie(spark, tables_dir):
    return _star(spark, tables_dir).dim_movie


def run_dim_store(spark, tables_dir):
    return _star(spark, tables_dir).dim_store


def run_fact_sales(spark, tables_dir):
    return _star(spark, tables_dir).fact_sales


def run_build_rental_star(spark, tables_dir, out_dir: str | None = None):
    return build_rental_star(_star(spark, tables_dir), out_dir or scratch_path(spark, "rental_star"))


def run_olap_base(spark, tables_dir):
    return olap_revenue(_star(spark, tables_dir), "city")


def run_olap_slice(spark, tables_dir):
    return olap_revenue(_star(spark, tables_dir), "city", ratings=["PG-13"])


def run_olap_dice(spark, tables_dir):
    return olap_revenue(_star(spark, tables_dir), "city", ratings=["PG", "PG-13"], days=[1, 15, 30])


def run_olap_roll_up(spark, tables_dir):
    return olap_revenue(_star(spark, tables_dir), "country")


def run_olap_drill_down(spark, tables_dir):
    return olap_revenue(_star(spark, tables_dir), "district")


def run_total_revenue(spark, tables_dir):
    return total_revenue(_star(spark, tables_dir))


def run_revenue_by_customer_country(spark, tables_dir):
    return revenue_by_customer_country(_star(spark, tables_dir))


def run_revenue_by_month(spark, tables_dir):
    return revenue_by_month(_star(spark, tables_dir))


def run_revenue_by_month_store_country(spark, tables_dir):
    return revenue_by_month_store_country(_star(spark, tables_dir))


def run_revenue_grouping_sets(spark, tables_dir):
    return revenue_grouping_sets(_star(spark, tables_dir))


def run_revenue_cube(spark, tables_dir):
    return revenue_cube(_star(spark, tables_dir))


def run_revenue_cube_by_union(spark, tables_dir):
    return revenue_cube_by_union(_star(spark, tables_dir))


def run_large_payments(spark, tables_dir):
    return large_payments(_star(spark, tables_dir))


def run_revenue_by_customer(spark, tables_dir):
    return revenue_by_customer(_star(spark, tables_dir))


def run_spend_per_renter(spark, tables_dir):
    return spend_per_renter(_star(spark, tables_dir))


def run_big_spender_purchases(spark, tables_dir):
    return big_spender_purchases(_star(spark, tables_dir))
