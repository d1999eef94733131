import datetime as dt

import pytest
from pyspark.sql import functions as F

from starloom.plans import rental as r
from starloom.plans.common import Tables
from starloom.plans.reference_sql import reference_sql
from tests.compare import assert_matches_sql

QUERIES = {
    "payment_period": r.run_payment_period,
    "top_districts": r.run_top_districts,
    "top_films_by_revenue": r.run_top_films_by_revenue,
    "first_payments_with_city": r.run_first_payments_with_city,
    "top_cities_by_revenue": r.run_top_cities_by_revenue,
    "top_months_by_revenue": r.run_top_months_by_revenue,
    "first_payments_with_film": r.run_first_payments_with_film,
    "film_city_month_revenue": r.run_film_city_month_revenue,
    "actor_info": r.run_actor_info,
    "customer_list": r.run_customer_list,
    "staff_list": r.run_staff_list,
    "film_list": r.run_film_list,
    "film_list_capitalized": r.run_film_list_capitalized,
    "sales_by_film_category": r.run_sales_by_film_category,
    "revenue_by_cashier": r.run_revenue_by_cashier,
    "sales_by_store": r.run_sales_by_store,
    "inventory_in_stock": r.run_inventory_in_stock,
    "inventory_held_by_customer": r.run_inventory_held_by_customer,
    "film_in_stock": r.run_film_in_stock,
    "film_not_in_stock": r.run_film_not_in_stock,
    "customer_balance": r.run_customer_balance,
    "rewards_report": r.run_rewards_report,
    "actor_film_counts": r.run_actor_film_counts,
    "overdue_rentals": r.run_overdue_rentals,
    "film_search_terms": r.run_film_search_terms,
    "film_search_all_terms": r.run_film_search_all_terms,
    "rental_integrity_checks": r.run_rental_integrity_checks,
}

ORDERED = {"top_districts", "top_films_by_revenue", "first_payments_with_city", "top_cities_by_revenue",
           "top_months_by_revenue", "first_payments_with_film", "film_city_month_revenue"}


def test_stock_partitions_every_copy(spark, tables01):
    t = Tables(spark, tables01)
    ins = r.film_in_stock(t.film_copies, t.rentals)
    out = r.film_not_in_stock(t.film_copies, t.rentals)
    assert ins.count() + out.count() == t.film_copies.count()
    assert ins.join(out, "inventory_id").count() == 0


def test_rewards_thresholds_must_be_positive(spark, tables01):
    t = Tables(spark, tables01)
    with pytest.raises(ValueError):
        r.rewards_report(t.payments, t.renters, min_count=0)


def test_capitalized(spark):
    df = spark.createDataFrame([("ÉLODIE",), ("o'NEIL",), (" ann",), ("",)], "s string")
    got = [x[0] for x in df.select(r.capitalized(F.col("s"))).collect()]
    assert got == ["Élodie", "O'neil", " ann", ""]


def test_search_words_small_rows(spark):
    # made-up film texts for the test
    df = spark.createDataFrame([(1, "The HARBOR of Tales", None), (2, "Harbor tale", "a TALE, in 3 parts"),
                                (3, "Ünïcode wörds", "x2 and Y")], "film_id bigint, title string, description string")
    got = {row[0]: row[1] for row in r.film_search_terms(df).collect()}
    assert got == {1: ["harbor", "tales"], 2: ["3", "harbor", "parts", "tale"], 3: ["wörds", "x2", "y", "ünïcode"]}
    hits = [row[0] for row in r.film_search_all_terms(df, "tale HARBOR").collect()]
    assert hits == [2]


def test_partition_payments_by_month(spark, tables01, duck01, tmp_path):
    out = str(tmp_path / "payments")
    got = r.run_partition_payments_by_month(spark, tables01, out)
    assert_matches_sql(got, duck01, reference_sql("partition_payments_by_month"))
    part = r.read_payments_between(spark, out, dt.datetime(2019, 10, 1), dt.datetime(2019, 11, 1))
    plan = part._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan
    files = [x[0] for x in part.select(F.input_file_name()).distinct().collect()]
    assert files and all("year=2019/month=10/" in f for f in files)
    expected = duck01.execute("SELECT count(*) FROM payments WHERE payment_date >= TIMESTAMP '2019-10-01' "
                              "AND payment_date < TIMESTAMP '2019-11-01'").fetchall()[0][0]
    assert part.count() == expected


def test_merge_renter_updates_small_rows(spark):
    base = spark.createDataFrame(
        [(1, 1, "A", "B", None, 1, "x", None, "d", 1, "c", "k", None, "p", True, dt.date(2019, 1, 1), 0,
          dt.datetime(2019, 1, 1)),
         (2, 1, "C", "D", None, 2, "y", None, "d", 1, "c", "k", None, "p", True, dt.date(2019, 1, 1), 1,
          dt.datetime(2019, 1, 1))],
        ", ".join(f"{c} {t}" for c, t in zip(r.RENTER_COLUMNS, [
            "bigint", "bigint", "string", "string", "string", "bigint", "string", "string", "string",
            "bigint", "string", "string", "string", "string", "boolean", "date", "int", "timestamp_ntz"])))
    batch = base.where("customer_id = 1").withColumn("active", F.lit(1))
    batch = batch.unionByName(batch.withColumn("customer_id", -F.col("customer_id")))
    merged = r.merge_renter_updates(base, batch)
    rows = {x.customer_id: x for x in merged.collect()}
    assert set(rows) == {1, 2, -1}
    assert rows[1].active == 1 and rows[1].last_update == dt.datetime(2020, 6, 1)
    assert rows[2].last_update == dt.datetime(2019, 1, 1)
    again = r.merge_renter_updates(merged, batch)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, merged.collect()))
