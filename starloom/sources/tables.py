"""Explicit schemas of the input tables and a typed reader.

Reading with a declared schema skips inference, pins every column type (a
user id that looks numeric stays text, epoch milliseconds stay ``bigint``)
and lets Spark prune columns and push filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SONG_CATALOG = (
    "song_id string, num_songs int, artist_id string, artist_latitude double, "
    "artist_longitude double, artist_location string, artist_name string, "
    "title string, duration double, year int"
)

LISTEN_EVENTS = (
    "ts bigint, userId string, sessionId bigint, itemInSession int, page string, "
    "auth string, method string, status int, level string, firstName string, "
    "lastName string, gender string, location string, registration double, "
    "userAgent string, artist string, song string, length double, log_file string"
)

ACCESS_LOG = "value string"

FILMS = (
    "film_id bigint, title string, description string, release_year int, "
    "language string, original_language string, rental_duration smallint, "
    "rental_rate decimal(4,2), length smallint, replacement_cost decimal(5,2), "
    "rating string, special_features array<string>, categories array<string>, "
    "last_update timestamp_ntz"
)

ACTORS = "actor_id bigint, first_name string, last_name string, last_update timestamp_ntz"

FILM_CAST = "actor_id bigint, film_id bigint, last_update timestamp_ntz"

FILM_COPIES = "inventory_id bigint, film_id bigint, store_id bigint, last_update timestamp_ntz"

_ADDRESS = (
    "address_id bigint, address string, address2 string, district string, "
    "city_id bigint, city string, country string, postal_code string, phone string"
)

RENTERS = (
    "customer_id bigint, store_id bigint, first_name string, last_name string, "
    f"email string, {_ADDRESS}, activebool boolean, create_date date, active int, "
    "last_update timestamp_ntz"
)

RENTALS = (
    "rental_id bigint, rental_date timestamp_ntz, inventory_id bigint, "
    "customer_id bigint, return_date timestamp_ntz, staff_id bigint, "
    "last_update timestamp_ntz"
)

PAYMENTS = (
    "payment_id bigint, customer_id bigint, staff_id bigint, rental_id bigint, "
    "amount decimal(5,2), payment_date timestamp_ntz"
)

STORES = f"store_id bigint, manager_staff_id bigint, {_ADDRESS}, last_update timestamp_ntz"

STAFF = (
    f"staff_id bigint, first_name string, last_name string, {_ADDRESS}, "
    "email string, store_id bigint, active boolean, username string, "
    "password string, picture binary, last_update timestamp_ntz"
)

SCHEMAS = {
    "song_catalog": SONG_CATALOG,
    "listen_events": LISTEN_EVENTS,
    "access_log": ACCESS_LOG,
    "films": FILMS,
    "actors": ACTORS,
    "film_cast": FILM_CAST,
    "film_copies": FILM_COPIES,
    "renters": RENTERS,
    "rentals": RENTALS,
    "payments": PAYMENTS,
    "stores": STORES,
    "staff": STAFF,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan one input table stored as Parquet under ``tables_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def read_tables(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, tables_dir, n) for n in names]
