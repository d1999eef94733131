"""Relational modelling: normal forms and their lossless round trips.

List-valued columns become one row per element (first normal form);
attributes that depend on part of a key, or on another non-key column, move
into their own tables under an id (second and third normal form); joining
the tables back returns the original rows.  Applied here to the rental
shop's renters, whose address, city and country are stored inline, and to
the films' category lists.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.keys import dense_key
from starloom.operators.quality import repeated_key_rows
from starloom.plans.common import Tables, WriteLog
from starloom.session import scratch_path


def to_first_normal_form(df: DataFrame, keys: Sequence[str], array_col: str, value: str,
                         position: str = "position") -> DataFrame:
    """One row per element of ``array_col`` with its position (from 0); empty and null lists give none."""
    return df.select(*keys, F.posexplode(array_col).alias(position, value))


def split_out(df: DataFrame, attrs: Sequence[str], id_name: str) -> tuple[DataFrame, DataFrame]:
    """Move ``attrs`` into their own table under a new dense id.

    Returns (table of distinct ``attrs`` with ``id_name``, ``df`` with the
    attributes replaced by ``id_name``).  Null attribute values join back
    null-safely, so nothing is lost.
    """
    table = dense_key(df.select(*attrs).distinct(), id_name)
    cond = None
    for a in attrs:
        term = df[a].eqNullSafe(table[a])
        cond = term if cond is None else cond & term
    rest = df.join(table, cond).select(*[df[c] for c in df.columns if c not in attrs], table[id_name])
    return table, rest


def renter_tables(renters: DataFrame) -> dict[str, DataFrame]:
    """Renters in third normal form: country, city, address and customer tables."""
    countries, cities_rest = split_out(renters.select("city_id", "city", "country").distinct(),
                                       ["country"], "country_id")
    cities = cities_rest.select("city_id", "city", "country_id").distinct()
    addresses = renters.select("address_id", "address", "address2", "district", "city_id",
                               "postal_code", "phone").distinct()
    customers = renters.select("customer_id", "store_id", "first_name", "last_name", "email", "address_id",
                               "activebool", "create_date", "active", "last_update")
    return {"country": countries, "city": cities, "address": addresses, "customer": customers}


def renters_joined_back(tables: dict[str, DataFrame]) -> DataFrame:
    """The inline renter table rebuilt from its normal-form tables."""
    return (tables["customer"].join(tables["address"], "address_id")
            .join(tables["city"], "city_id").join(tables["country"], "country_id")
            .select("customer_id", "store_id", "first_name", "last_name", "email", "address_id", "address",
                    "address2", "district", "city_id", "city", "country", "postal_code", "phone", "activebool",
                    "create_date", "active", "last_update"))


TABLE_KEYS = {"country": ["country_id"], "city": ["city_id"], "address": ["address_id"],
              "customer": ["customer_id"]}


def normalize_renters(renters: DataFrame, out_dir: str) -> DataFrame:
    """Write the renters' normal-form tables; one row per table with rows and key violations.

    A key violation means the inline data breaks a dependency (e.g. one
    address id with two spellings), so that table would not join back
    one-to-one.
    """
    spark = renters.sparkSession
    paths = {}
    log = WriteLog(spark)
    for name, df in renter_tables(renters).items():
        paths[name] = f"{out_dir}/{name}"
        log.parquet(name, df, paths[name])
    counts = log.counts()
    violations = None
    for name, path in paths.items():
        v = repeated_key_rows(spark.read.parquet(path), TABLE_KEYS[name]).agg(
            F.count(F.lit(1)).alias("key_violations")).select(F.lit(name).alias("table_name"), "key_violations")
        violations = v if violations is None else violations.unionByName(v)
    return counts.join(violations, "table_name")


def film_categories(films: DataFrame) -> DataFrame:
    """The films' category lists in first normal form: (film_id, position, category)."""
    return to_first_normal_form(films, ["film_id"], "categories", "category")


def run_film_categories_1nf(spark, tables_dir):
    return film_categories(Tables(spark, tables_dir).films)


def run_renter_geography_3nf(spark, tables_dir, out_dir: str | None = None):
    return normalize_renters(Tables(spark, tables_dir).renters, out_dir or scratch_path(spark, "renters_3nf"))
