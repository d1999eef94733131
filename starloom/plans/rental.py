"""Film-rental analytics on the normalised tables.

Revenue reports, the shop's contact and catalogue views, stock status,
balances and rewards, text search over films, integrity checks and keyed
maintenance of the renter table.  Revenue is always ``sum(payments.amount)``.

Plans aggregate before they fan out or join labels: payments are summed
per film, store or customer first, and only those sums meet the (smaller)
label tables.  Stores and staff are broadcast after a size check; every
other table grows with the data and is left to the planner.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.calendar import interval_excess
from starloom.operators.keys import merge_by_key
from starloom.operators.quality import (domain_violations, key_violations,
                                        orphan_rows, write_violations)
from starloom.operators.topk import top_k
from starloom.plans.common import MONEY, Tables
from starloom.session import scratch_path
from starloom.sources.files import write_partitioned

# Film ratings allowed by the rental schema.
RATINGS = ["G", "PG", "PG-13", "R", "NC-17"]

# Words left out of film search terms.
SEARCH_STOP_WORDS = ["a", "an", "and", "in", "of", "the", "to", "who", "must"]

# A search word: a maximal run of Unicode letters or digits.
WORD_PATTERN = r"[\p{L}\p{Nd}]+"


def _revenue(name: str = "revenue") -> Column:
    return F.sum("amount").cast(MONEY).alias(name)


def _full_name(first: str, last: str, sep: str = " ") -> Column:
    return F.concat(F.col(first), F.lit(sep), F.col(last))


def payment_films(payments: DataFrame, rentals: DataFrame, film_copies: DataFrame) -> DataFrame:
    """Payments with the film and store of the copy they paid for (inner joins)."""
    return (payments.join(rentals.select("rental_id", "inventory_id"), "rental_id")
            .join(film_copies.select("inventory_id", "film_id", "store_id"), "inventory_id"))


# --- reports ----------------------------------------------------------------

def payment_period(payments: DataFrame) -> DataFrame:
    return payments.agg(F.min("payment_date").alias("first_payment"),
                        F.max("payment_date").alias("last_payment"))


def top_districts(renters: DataFrame, stores: DataFrame, staff: DataFrame, k: int = 10) -> DataFrame:
    """Districts holding the most distinct addresses of renters, stores and staff."""
    addresses = (renters.select("address_id", "district")
                 .unionByName(stores.select("address_id", "district"))
                 .unionByName(staff.select("address_id", "district"))
                 .distinct())
    counted = addresses.groupBy("district").agg(F.count(F.lit(1)).alias("addresses"))
    return top_k(counted, [F.col("addresses").desc(), F.col("district").asc_nulls_last()], k)


def top_films_by_revenue(payments, rentals, film_copies, films, k: int = 10) -> DataFrame:
    per_film = payment_films(payments, rentals, film_copies).groupBy("film_id").agg(_revenue())
    labelled = per_film.join(films.select("film_id", "title"), "film_id")
    return top_k(labelled.select("film_id", "title", "revenue"),
                 [F.col("revenue").desc(), F.col("film_id").asc()], k)


def first_payments_with_city(payments, renters, k: int = 10) -> DataFrame:
    joined = payments.join(renters.select("customer_id", "city"), "customer_id")
    return top_k(joined.select("payment_id", "payment_date", "customer_id", "rental_id", "amount", "city"),
                 [F.col("payment_date").asc_nulls_last(), F.col("payment_id").asc()], k)


def top_cities_by_revenue(payments, renters, k: int = 10) -> DataFrame:
    """Revenue per renter city name; payments are summed per renter before the join."""
    per_customer = payments.groupBy("customer_id").agg(F.sum("amount").alias("amount"))
    per_city = (per_customer.join(renters.select("customer_id", "city"), "customer_id")
                .groupBy("city").agg(_revenue()))
    return top_k(per_city, [F.col("revenue").desc(), F.col("city").asc_nulls_last()], k)


def top_months_by_revenue(payments, k: int = 10) -> DataFrame:
    per_month = (payments.where(F.col("payment_date").isNotNull())
                 .groupBy(F.month("payment_date").alias("month")).agg(_revenue()))
    return top_k(per_month, [F.col("revenue").desc(), F.col("month").asc()], k)


def payments_with_film_and_renter(payments, rentals, film_copies, films, renters) -> DataFrame:
    return (payment_films(payments, rentals, film_copies)
            .join(films.select("film_id", "title"), "film_id")
            .join(renters.select("customer_id", "city"), "customer_id"))


def first_payments_with_film(payments, rentals, film_copies, films, renters, k: int = 10) -> DataFrame:
    joined = payments_with_film_and_renter(payments, rentals, film_copies, films, renters)
    out = joined.select("payment_id", "title", "amount", "customer_id", "city",
                        F.month("payment_date").alias("month"), "payment_date")
    return top_k(out, [F.col("payment_date").asc_nulls_last(), F.col("payment_id").asc()], k).drop("payment_date")


def film_city_month_revenue(payments, rentals, film_copies, films, renters, k: int = 100) -> DataFrame:
    joined = payments_with_film_and_renter(payments, rentals, film_copies, films, renters)
    grouped = joined.groupBy("title", "city", F.month("payment_date").alias("month")).agg(_revenue())
    order = [F.col("month").asc_nulls_last(), F.col("revenue").desc(),
             F.col("title").asc_nulls_last(), F.col("city").asc_nulls_last()]
    return top_k(grouped, order, k)


# --- views ------------------------------------------------------------------

def actor_info(actors, film_cast, films) -> DataFrame:
    """Per actor: ``Category: title, title`` entries, distinct, sorted and joined by ', '."""
    cast_films = film_cast.select("actor_id", "film_id").join(
        films.select("film_id", "title", "categories"), "film_id")
    per_category = (cast_films
                    .select("actor_id", "title", F.explode(F.array_distinct("categories")).alias("category"))
                    .groupBy("actor_id", "category")
                    .agg(F.array_join(F.sort_array(F.collect_list("title")), ", ").alias("titles")))
    entries = per_category.select(
        "actor_id", F.concat(F.col("category"), F.lit(": "), F.col("titles")).alias("entry"))
    info = entries.groupBy("actor_id").agg(
        F.array_join(F.sort_array(F.collect_set("entry")), ", ").alias("film_info"))
    return actors.select("actor_id", "first_name", "last_name").join(info, "actor_id", "left")


def customer_list(renters) -> DataFrame:
    return renters.select(
        F.col("customer_id").alias("id"),
        _full_name("first_name", "last_name").alias("name"),
        "address",
        F.col("postal_code").alias("zip_code"),
        "phone", "city", "country",
        F.when(F.col("activebool"), F.lit("active")).otherwise(F.lit("")).alias("notes"),
        F.col("store_id").alias("sid"),
    )


def staff_list(staff) -> DataFrame:
    return staff.select(
        F.col("staff_id").alias("id"),
        _full_name("first_name", "last_name").alias("name"),
        "address",
        F.col("postal_code").alias("zip_code"),
        "phone", "city", "country",
        F.col("store_id").alias("sid"),
    )


def capitalized(c: Column) -> Column:
    """First character upper case, the rest lower case."""
    return F.concat(F.upper(F.substring(c, 1, 1)), F.lower(F.substring(c, 2, 1 << 30)))


def _film_list(films, film_cast, actors, cast_name: Column) -> DataFrame:
    names = actors.select("actor_id", cast_name.alias("cast_name"))
    cast_text = (film_cast.select("actor_id", "film_id").join(names, "actor_id")
                 .groupBy("film_id")
                 .agg(F.array_join(F.sort_array(F.collect_list("cast_name")), ", ").alias("actors")))
    return films.join(cast_text, "film_id").select(
        F.col("film_id").alias("fid"), "title", "description",
        F.explode(F.array_distinct("categories")).alias("category"),
        F.col("rental_rate").alias("price"), "length", "rating", "actors")


def film_list(films, film_cast, actors) -> DataFrame:
    return _film_list(films, film_cast, actors, _full_name("first_name", "last_name"))


def film_list_capitalized(films, film_cast, actors) -> DataFrame:
    name = F.concat(capitalized(F.col("first_name")), capitalized(F.col("last_name")))
    return _film_list(films, film_cast, actors, name)


def sales_by_film_category(payments, rentals, film_copies, films) -> DataFrame:
    """Revenue per category; payments are summed per film before fanning out to categories."""
    per_film = payment_films(payments, rentals, film_copies).groupBy("film_id").agg(
        F.sum("amount").alias("amount"))
    per_category = (per_film.join(films.select("film_id", "categories"), "film_id")
                    .select(F.explode(F.array_distinct("categories")).alias("category"), "amount")
                    .groupBy("category").agg(_revenue("total_sales")))
    return per_category.orderBy(F.col("total_sales").desc(), F.col("category"))


def sales_by_store(payments, rentals, film_copies, stores, staff) -> DataFrame:
    per_store = payment_films(payments, rentals, film_copies).groupBy("store_id").agg(_revenue("total_sales"))
    managers = staff.select(F.col("staff_id").alias("manager_staff_id"), "first_name", "last_name")
    labels = stores.join(managers, "manager_staff_id", "left").select(
        "store_id", "city", "country",
        F.concat(F.col("city"), F.lit(","), F.col("country")).alias("store"),
        _full_name("first_name", "last_name").alias("manager"))
    return (per_store.join(labels, "store_id")
            .orderBy(F.col("country").asc_nulls_last(), F.col("city").asc_nulls_last(), "store_id")
            .select("store_id", "store", "manager", "total_sales"))


def revenue_by_cashier(payments, staff) -> DataFrame:
    """What each staff member took in, 0 for those without a payment; the largest sum first."""
    taken = payments.groupBy("staff_id").agg(F.sum("amount").alias("taken"))
    return (staff.select("staff_id", _full_name("first_name", "last_name").alias("name"), "store_id")
            .join(taken, "staff_id", "left")
            .select("staff_id", "name", "store_id", F.coalesce("taken", F.lit(0)).cast(MONEY).alias("revenue"))
            .orderBy(F.col("revenue").desc(), "staff_id"))


def cashier_sales(payments, staff, out_path: str) -> DataFrame:
    """What was taken under each cashier's name; namesakes share a row.

    The payments are written to ``out_path`` with their cashier's name, which answers this without a join.
    """
    named = payments.join(staff.select("staff_id", _full_name("first_name", "last_name").alias("cashier_name")), "staff_id")
    named.select("payment_id", "staff_id", "cashier_name", "amount").write.mode("overwrite").parquet(out_path)
    return (payments.sparkSession.read.parquet(out_path).groupBy("cashier_name")
            .agg(F.sum("amount").cast(MONEY).alias("total")))


# --- stock, balance and rewards ---------------------------------------------

def open_rentals(rentals) -> DataFrame:
    return rentals.where(F.col("return_date").isNull())


def inventory_in_stock(film_copies, rentals) -> DataFrame:
    out = open_rentals(rentals).select("inventory_id").distinct().withColumn("__out", F.lit(True))
    return film_copies.select("inventory_id").join(out, "inventory_id", "left").select(
        "inventory_id", F.col("__out").isNull().alias("in_stock"))


def inventory_held_by_customer(film_copies, rentals) -> DataFrame:
    holders = open_rentals(rentals).groupBy("inventory_id").agg(F.min("customer_id").alias("customer_id"))
    return film_copies.select("inventory_id").join(holders, "inventory_id", "left")


def film_in_stock(film_copies, rentals) -> DataFrame:
    out = open_rentals(rentals).select("inventory_id")
    return film_copies.join(out, "inventory_id", "left_anti").select("film_id", "store_id", "inventory_id")


def film_not_in_stock(film_copies, rentals) -> DataFrame:
    out = open_rentals(rentals).select("inventory_id")
    return film_copies.join(out, "inventory_id", "left_semi").select("film_id", "store_id", "inventory_id")


def customer_balance(renters, rentals, film_copies, films, payments,
                     as_of: dt.datetime = dt.datetime(2020, 1, 1)) -> DataFrame:
    """Rental fees plus late fees minus payments, per renter, up to ``as_of``.

    A late fee is 1.00 per whole elapsed day between rental and return
    beyond the film's rental duration; unreturned rentals add none, and a
    return after ``as_of`` counts in full.
    """
    at = F.lit(as_of).cast("timestamp_ntz")
    fees = (rentals.where(F.col("rental_date") <= at)
            .select("customer_id", "inventory_id", "rental_date", "return_date")
            .join(film_copies.select("inventory_id", "film_id"), "inventory_id")
            .join(films.select("film_id", "rental_rate", "rental_duration"), "film_id")
            .select("customer_id",
                    (F.col("rental_rate")
                     + F.coalesce(interval_excess("rental_date", "return_date", "rental_duration"),
                                  F.lit(0))).alias("fee"))
            .groupBy("customer_id").agg(F.sum("fee").alias("fees")))
    paid = (payments.where(F.col("payment_date") <= at)
            .groupBy("customer_id").agg(F.sum("amount").alias("paid")))
    return (renters.select("customer_id")
            .join(fees, "customer_id", "left")
            .join(paid, "customer_id", "left")
            .select("customer_id",
                    (F.coalesce(F.col("fees"), F.lit(0)) - F.coalesce(F.col("paid"), F.lit(0)))
                    .cast(MONEY).alias("balance")))


def _months_back(as_of: dt.date, months: int) -> tuple[dt.datetime, dt.datetime]:
    """First instant of the calendar month ``months`` before ``as_of`` and of the next month."""
    index = as_of.year * 12 + (as_of.month - 1) - months
    start = dt.datetime(index // 12, index % 12 + 1, 1)
    nxt = index + 1
    return start, dt.datetime(nxt // 12, nxt % 12 + 1, 1)


def rewards_report(payments, renters, min_count: int = 3, min_amount=10,
                   as_of: dt.date = dt.date(2020, 1, 15)) -> DataFrame:
    """Renters above both thresholds in the calendar month three months before ``as_of``."""
    if min_count <= 0 or min_amount <= 0:
        raise ValueError("rewards thresholds must be greater than zero")
    start, end = _months_back(as_of, 3)
    in_month = payments.where((F.col("payment_date") >= F.lit(start).cast("timestamp_ntz"))
                              & (F.col("payment_date") < F.lit(end).cast("timestamp_ntz")))
    totals = (in_month.groupBy("customer_id")
              .agg(F.count(F.lit(1)).alias("payments"), F.sum("amount").cast(MONEY).alias("total"))
              .where((F.col("payments") > min_count) & (F.col("total") > F.lit(min_amount))))
    return renters.select("customer_id", "first_name", "last_name", "email").join(
        totals, "customer_id").select("customer_id", "first_name", "last_name", "email", "payments", "total")


def actor_film_counts(actors, film_cast, films) -> DataFrame:
    counted = (film_cast.select("actor_id", "film_id").join(films.select("film_id"), "film_id", "left_semi")
               .groupBy("actor_id").agg(F.count_distinct("film_id").alias("films")))
    return (actors.select("actor_id", "first_name", "last_name").join(counted, "actor_id", "left")
            .select("actor_id", "first_name", "last_name", F.coalesce("films", F.lit(0)).alias("films")))


def overdue_rentals(rentals, film_copies, films, renters,
                    as_of: dt.datetime = dt.datetime(2020, 3, 1)) -> DataFrame:
    """Open rentals whose allowed duration ended before ``as_of``, with renter contact."""
    at = F.lit(as_of).cast("timestamp_ntz")
    due = F.timestamp_add("DAY", F.col("rental_duration"), F.col("rental_date"))
    return (open_rentals(rentals).select("rental_id", "customer_id", "inventory_id", "rental_date")
            .join(film_copies.select("inventory_id", "film_id"), "inventory_id")
            .join(films.select("film_id", "title", "rental_duration"), "film_id")
            .where(due < at)
            .join(renters.select("customer_id", "first_name", "last_name", "phone"), "customer_id")
            .select("rental_id", "customer_id", _full_name("first_name", "last_name").alias("name"),
                    "phone", "title", F.timestamp_diff("DAY", due, at).cast("int").alias("days_overdue")))


# --- text search ------------------------------------------------------------

def search_words(text: Column) -> Column:
    """Distinct lower-cased words of ``text`` without stop words, sorted."""
    words = F.transform(F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0), lambda w: F.lower(w))
    stop = F.array(*[F.lit(w) for w in SEARCH_STOP_WORDS])
    return F.array_sort(F.array_except(words, stop))


def film_search_terms(films) -> DataFrame:
    return films.select("film_id", search_words(F.concat_ws(" ", "title", "description")).alias("terms"))


def film_search_all_terms(films, query: str = "Harbor TALE") -> DataFrame:
    wanted = search_words(F.lit(query))
    terms = search_words(F.concat_ws(" ", "title", "description"))
    return films.where(F.size(F.array_except(wanted, terms)) == 0).select("film_id", "title")


# --- integrity and keyed maintenance ----------------------------------------

PRIMARY_KEYS = {
    "films": ["film_id"],
    "actors": ["actor_id"],
    "film_cast": ["actor_id", "film_id"],
    "film_copies": ["inventory_id"],
    "renters": ["customer_id"],
    "rentals": ["rental_id"],
    "payments": ["payment_id"],
    "stores": ["store_id"],
    "staff": ["staff_id"],
}

# (child table, column, parent table, parent column)
REFERENCES = [
    ("film_cast", "actor_id", "actors", "actor_id"),
    ("film_cast", "film_id", "films", "film_id"),
    ("film_copies", "film_id", "films", "film_id"),
    ("film_copies", "store_id", "stores", "store_id"),
    ("renters", "store_id", "stores", "store_id"),
    ("rentals", "inventory_id", "film_copies", "inventory_id"),
    ("rentals", "customer_id", "renters", "customer_id"),
    ("rentals", "staff_id", "staff", "staff_id"),
    ("payments", "rental_id", "rentals", "rental_id"),
    ("payments", "customer_id", "renters", "customer_id"),
    ("payments", "staff_id", "staff", "staff_id"),
    ("staff", "store_id", "stores", "store_id"),
    ("stores", "manager_staff_id", "staff", "staff_id"),
]


def rental_integrity_violations(t: Tables) -> dict[str, DataFrame]:
    """Violating rows per rule: repeated or null keys, orphans, domains and time order."""
    rules: dict[str, DataFrame] = {}
    for table, keys in PRIMARY_KEYS.items():
        rules[f"{table}_key"] = key_violations(getattr(t, table), keys)
    for child, col, parent, parent_col in REFERENCES:
        rules[f"{child}_{col}_orphan"] = orphan_rows(getattr(t, child), col, getattr(t, parent), parent_col)
    rules["films_rating_domain"] = domain_violations(t.films, "rating", RATINGS)
    rules["rentals_return_before_rental"] = t.rentals.where(F.col("return_date") < F.col("rental_date"))
    return rules


def rental_integrity_checks(t: Tables, out_path: str) -> DataFrame:
    """Violating rows counted per rule; the rows themselves are written to ``out_path``."""
    return write_violations(rental_integrity_violations(t), out_path)


RENTER_COLUMNS = ["customer_id", "store_id", "first_name", "last_name", "email", "address_id",
                  "address", "address2", "district", "city_id", "city", "country", "postal_code",
                  "phone", "activebool", "create_date", "active", "last_update"]


def merge_renter_updates(renters: DataFrame, batch: DataFrame,
                         stamped_at: dt.datetime = dt.datetime(2020, 6, 1)) -> DataFrame:
    """Upsert renter rows by ``customer_id``, stamping ``last_update`` on every batch row."""
    stamped = batch.withColumn("last_update", F.lit(stamped_at).cast("timestamp_ntz")).select(*RENTER_COLUMNS)
    return merge_by_key(renters.select(*RENTER_COLUMNS), stamped, ["customer_id"])


def write_merged_renters(renters: DataFrame, batch: DataFrame, out_path: str,
                         stamped_at: dt.datetime = dt.datetime(2020, 6, 1)) -> DataFrame:
    """Merge and write the result to a new location; returns the written table."""
    merge_renter_updates(renters, batch, stamped_at).write.mode("overwrite").parquet(out_path)
    return renters.sparkSession.read.parquet(out_path)


def partition_payments_by_month(payments: DataFrame, out_path: str) -> DataFrame:
    """Write payments split into (year, month) partitions of ``payment_date``.

    Returns one row per partition with its payment count and amount, read
    back from the written table.
    """
    dated = payments.withColumn("year", F.year("payment_date")).withColumn("month", F.month("payment_date"))
    write_partitioned(dated, out_path, ["year", "month"])
    written = payments.sparkSession.read.parquet(out_path)
    return (written.groupBy("year", "month")
            .agg(F.count(F.lit(1)).alias("payments"), F.sum("amount").cast(MONEY).alias("amount")))


def read_payments_between(spark, path: str, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Payments with ``start <= payment_date < end`` from a month-partitioned table.

    The year and month bounds of the range become partition filters, so only
    the partitions of the months in range are listed and read.
    """
    df = spark.read.parquet(path)
    months = []
    y, m = start.year, start.month
    while (y, m) <= (end.year, end.month):
        months.append((y, m))
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    cond = F.lit(False)
    for y, m in months:
        cond = cond | ((F.col("year") == y) & (F.col("month") == m))
    return df.where(cond).where((F.col("payment_date") >= F.lit(start).cast("timestamp_ntz"))
                                & (F.col("payment_date") < F.lit(end).cast("timestamp_ntz")))


def copies_out_per_day(rentals: DataFrame, film_copies: DataFrame) -> DataFrame:
    """Per store and date: how many of its copies were out, beside all it holds.

    A rental covers its dates from first to last, an open one up to the last date known.
    Overlapping rentals of a copy are merged to one stay.  Stays count up on their first day and
    down after their last, so nothing is unfolded to days but the few totals per store.
    """
    day = lambda c: F.col(c).cast("date")
    last = rentals.agg(F.greatest(F.max(day("rental_date")), F.max(day("return_date")))).first()[0]
    out = (rentals.select("inventory_id", day("rental_date").alias("first"), F.coalesce(day("return_date"), F.lit(last).cast("date")).alias("last"))
           .where("first <= last").join(film_copies.select("inventory_id", "store_id"), "inventory_id"))
    of_copy = Window.partitionBy("inventory_id").orderBy("first", "last")
    until = F.max("last").over(of_copy.rowsBetween(Window.unboundedPreceding, -1))
    # only what reaches beyond the earlier stays of a copy counts
    added = (out.withColumn("first", F.greatest("first", F.date_add(until, 1))).where("first <= last")
             .select("store_id", F.inline(F.array(F.struct(F.col("first").alias("day"), F.lit(1).alias("n")),
                                                  F.struct(F.date_add("last", 1).alias("day"), F.lit(-1).alias("n"))))))
    of_store = Window.partitionBy("store_id").orderBy("day")
    totals = (added.groupBy("store_id", "day").agg(F.sum("n").alias("n"))
              .select("store_id", "day", F.sum("n").over(of_store).alias("copies_out"), F.lead("day").over(of_store).alias("next"))
              .where("copies_out > 0"))
    held = film_copies.groupBy("store_id").agg(F.count(F.lit(1)).alias("copies_held"))
    days = F.explode(F.sequence("day", F.date_sub("next", 1)))
    return totals.select("store_id", days.alias("day"), "copies_out").join(held, "store_id")


# --- entry points -----------------------------------------------------------

def run_payment_period(spark, tables_dir):
    return payment_period(Tables(spark, tables_dir).payments)


def run_top_districts(spark, tables_dir):
    t = Tables(spark, tables_dir)
    return top_districts(t.renters, t.stores, t.staff)


def run_top_films_by_revenue(spark, tables_dir):
    t = Tables(spark, tables_dir)
    return top_films_by_revenue(t.payments, t.rentals, t.film_copies, t.films)


def run_first_payments_with_city(spark, tables_dir):
    t = Tables(spark, tables_dir)
    return first_payments_with_city(t.payments, t.renters)


def run_top_cities_by_revenue(spark, tables_dir):
    t = Tables(spark, tables_dir)
    return top_cities_by_revenue(t.payments, t.renters)


def run_top_months_by_revenue(spark, tables_dir):
    return top_months_by_revenue(Tables(spark, tables_dir).payments)


def run_first_payments_with_film(spark, tables_dir):
    t = Tables(spark, tables_dir)
    return first_payments_with_film(t.payments, t.rentals, t.film_copies, t.films, t.renters)


def run_film_city_month_revenue(spark, tables_dir):
    t = Tables(spark, tables_dir)
    return film_city_month_revenue(t.payments, t.rentals, t.film_copies, t.films, t.renters)


def run_actor_info(spark, tables_dir):
    t = Tables(spark, tables_dir)
    return actor_info(t.actors, t.film_cast, t.films)


def run_customer_list(spark, tables_dir):
    return customer_list(Tables(spark, tables_dir).renters)


def run_staff_list(spark, tables_dir):
    return staff_list(Tables(spark, tables_dir).staff)


def run_film_list(spark, tables_dir):
    t = Tables(spark, tables_dir)
    return film_list(t.films, t.film_cast, t.actors)


def run_film_list_capitalized(spark, tables_dir):
    t = Tables(spark, tables_dir)
    return film_list_capitalized(t.films, t.film_cast, t.actors)


def run_sales_by_film_category(spark, tables_dir):
    t = Tables(spark, tables_dir)
    return sales_by_film_category(t.payments, t.rentals, t.film_copies, t.films)


def run_sales_by_store(spark, tables_dir):
    t = Tables(spark, tables_dir)
    return sales_by_store(t.payments, t.rentals, t.film_copies, t.stores, t.staff)


def run_revenue_by_cashier(spark, tables_dir):
    t = Tables(spark, tables_dir)
    return revenue_by_cashier(t.payments, t.staff)


def run_inventory_in_stock(spark, tables_dir):
    t = Tables(spark, tables_dir)
    return inventory_in_stock(t.film_copies, t.rentals)


def run_inventory_held_by_customer(spark, tables_dir):
    t = Tables(spark, tables_dir)
    return inventory_held_by_customer(t.film_copies, t.rentals)


def run_film_in_stock(spark, tables_dir):
    t = Tables(spark, tables_dir)
    return film_in_stock(t.film_copies, t.rentals)


def run_film_not_in_stock(spark, tables_dir):
    t = Tables(spark, tables_dir)
    return film_not_in_stock(t.film_copies, t.rentals)


def run_customer_balance(spark, tables_dir):
    t = Tables(spark, tables_dir)
    return customer_balance(t.renters, t.rentals, t.film_copies, t.films, t.payments)


def run_rewards_report(spark, tables_dir):
    t = Tables(spark, tables_dir)
    return rewards_report(t.payments, t.renters)


def run_actor_film_counts(spark, tables_dir):
    t = Tables(spark, tables_dir)
    return actor_film_counts(t.actors, t.film_cast, t.films)


def run_overdue_rentals(spark, tables_dir):
    t = Tables(spark, tables_dir)
    return overdue_rentals(t.rentals, t.film_copies, t.films, t.renters)


def run_film_search_terms(spark, tables_dir):
    return film_search_terms(Tables(spark, tables_dir).films)


def run_film_search_all_terms(spark, tables_dir):
    return film_search_all_terms(Tables(spark, tables_dir).films)


def run_rental_integrity_checks(spark, tables_dir, out_path: str | None = None):
    return rental_integrity_checks(Tables(spark, tables_dir), out_path or scratch_path(spark, "rental_violations"))


def run_partition_payments_by_month(spark, tables_dir, out_path: str | None = None):
    return partition_payments_by_month(Tables(spark, tables_dir).payments,
                                       out_path or scratch_path(spark, "payments_by_month"))


def run_cashier_sales(spark, tables_dir, out_path: str | None = None):
    t = Tables(spark, tables_dir)
    return cashier_sales(t.payments, t.staff, out_path or scratch_path(spark, "cashier_payments"))


def run_copies_out_per_day(spark, tables_dir):
    t = Tables(spark, tables_dir)
    return copies_out_per_day(t.rentals, t.film_copies)
