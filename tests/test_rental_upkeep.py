import datetime as dt

import pytest
from pyspark.sql.types import StructType

from starloom.plans import rental, rental_upkeep as U
from starloom.plans.common import Tables
from starloom.plans.reference_sql import reference_sql
from starloom.plans.rental_star import dim_customer
from starloom.sources.files import load_exports, write_exports
from tests.compare import assert_matches_sql, rows_of_spark

QUERIES = {
    "renumber_stores": U.run_renumber_stores,
    "retire_unrented_films": U.run_retire_unrented_films,
    "cashier_sales": rental.run_cashier_sales,
    "copies_out_per_day": rental.run_copies_out_per_day,
}


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("where", ["sf0.01", "odd"])
def test_matches_sql(spark, tables01, odd_dir, duck01, duck_odd, name, where):
    d, con = (tables01, duck01) if where == "sf0.01" else (odd_dir, duck_odd)
    assert_matches_sql(QUERIES[name](spark, d), con, reference_sql(name))


def stored(t, out_dir, *names):
    """The tables of ``t``, those in ``names`` as written to ``out_dir``."""
    again = Tables(t.spark, t.tables_dir)
    again.__dict__.update({name: t.spark.read.parquet(f"{out_dir}/{name}") for name in names})
    return again


def test_new_store_ids_change_every_reference_once(spark, tables01, tmp_path):
    t, names = Tables(spark, tables01), ("stores", "renters", "film_copies", "staff")
    first = U.renumber_stores(t, str(tmp_path / "one")).collect()
    one = stored(t, tmp_path / "one", *names)
    ids = {r["old_store_id"]: r["store_id"] for r in first}
    assert sorted(ids.values()) == list(range(1, len(ids) + 1)) and any(old != new for old, new in ids.items())
    before, after = ({r[0]: r[1] for r in x.renters.select("customer_id", "store_id").collect()} for x in (t, one))
    assert after == {customer: ids[store] for customer, store in before.items()}
    again = U.renumber_stores(one, str(tmp_path / "two")).collect()
    assert all(r["old_store_id"] == r["store_id"] for r in again)
    assert sorted(tuple(r)[1:] for r in again) == sorted(tuple(r)[1:] for r in first)


def test_a_reference_to_no_store_does_not_turn_into_one(spark, tables01, tmp_path):
    t = Tables(spark, tables01)
    # made-up ids: the old ones are far from the new ones, and one renter names store 1, which isn't there
    t.stores = t.stores.withColumn("store_id", t.stores["store_id"] + 1000)
    t.renters = t.renters.limit(1).selectExpr("* except (store_id)", "1L as store_id")
    assert sum(r["renters"] for r in U.renumber_stores(t, str(tmp_path)).collect()) == 0


def test_retiring_films_leaves_no_orphans_and_nothing_for_a_second_run(spark, tables01, tmp_path):
    t = Tables(spark, tables01)
    retired = U.retire_unrented_films(t.films, t.film_copies, t.film_cast, t.rentals, str(tmp_path / "one"))
    left = stored(t, tmp_path / "one", "films", "film_copies", "film_cast")
    assert retired.count() + left.films.count() == t.films.count() and retired.count() > 0
    for child in (left.film_copies, left.film_cast):
        assert child.join(left.films, "film_id", "left_anti").isEmpty()
    assert t.rentals.join(t.film_copies, "inventory_id").join(left.film_copies, "inventory_id", "left_anti").isEmpty()
    assert U.retire_unrented_films(left.films, left.film_copies, left.film_cast, t.rentals, str(tmp_path / "two")).isEmpty()


def test_customer_versions(spark, tables01):
    renters = Tables(spark, tables01).renters.orderBy("customer_id").limit(4)
    first = dim_customer(renters)
    ids = [r["customer_id"] for r in renters.collect()]
    # made-up changes: one renter moves, one loses the e-mail address, one isn't delivered, one is new
    delivered = renters.where(f"customer_id <> {ids[2]}").selectExpr(
        "* except (city, email)", f"if(customer_id = {ids[0]}, 'Elsewhere', city) AS city", f"if(customer_id = {ids[1]}, null, email) AS email")
    delivered = delivered.unionByName(delivered.where(f"customer_id = {ids[3]}").selectExpr("* except (customer_id)", "-5L AS customer_id"))
    changed = U.add_customer_versions(first, delivered, dt.date(2020, 6, 1))
    rows = sorted((r["customer_id"], str(r["start_date"]), str(r["end_date"])) for r in changed.collect())
    old, new, whole = ("2020-03-01", "2020-05-31"), ("2020-06-01", "9999-12-31"), ("2020-03-01", "9999-12-31")
    email = [new, old] if first.where(f"customer_id = {ids[1]} and email is not null").count() else [whole]
    assert rows == sorted([(ids[0], *old), (ids[0], *new), *((ids[1], *x) for x in email), (ids[2], *whole), (ids[3], *whole), (-5, *new)])
    assert changed.select("customer_key").distinct().count() == len(rows)


def test_exports_keep_odd_values(spark, tmp_path):
    schema = "a string, b string, n decimal(9,3), t timestamp_ntz, d double"
    # made-up values with all that structures a file
    texts = ["", None, ";", "\\N", "\\s;\\", "a\r\nb\n", "\"'", "  é  ", "\\b\\\\s", "x" * 100_000]
    rows = [(x, y, None, dt.datetime(2020, 1, 1, 0, 0, 0, 123456), 0.1 + 0.2) for x in texts for y in texts]
    df = spark.createDataFrame(rows, schema)
    write_exports(df, str(tmp_path / "t"), parts=3)
    assert len(list((tmp_path / "t").glob("part-*.gz"))) == 3
    loaded = load_exports(spark, str(tmp_path / "t/part-"), StructType.fromDDL(schema))
    assert sorted(rows_of_spark(loaded), key=str) == sorted(rows_of_spark(df), key=str)
    write_exports(df.limit(0), str(tmp_path / "none"))
    assert load_exports(spark, str(tmp_path / "none/part-"), StructType.fromDDL(schema)).isEmpty()
