import pytest
from pyspark.sql import functions as F

from starloom.plans import rental_star as rs
from starloom.plans.reference_sql import reference_sql
from tests.compare import assert_matches_sql, rows_of_spark

QUERIES = {
    "spend_per_renter": rs.run_spend_per_renter,
    "big_spender_purchases": rs.run_big_spender_purchases,
    "dim_date": rs.run_dim_date,
    "dim_customer": rs.run_dim_customer,
    "dim_movie": rs.run_dim_movie,
    "dim_store": rs.run_dim_store,
    "total_revenue": rs.run_total_revenue,
    "revenue_by_customer_country": rs.run_revenue_by_customer_country,
    "revenue_by_month": rs.run_revenue_by_month,
    "revenue_by_month_store_country": rs.run_revenue_by_month_store_country,
    "revenue_grouping_sets": rs.run_revenue_grouping_sets,
    "revenue_cube": rs.run_revenue_cube,
    "revenue_cube_by_union": rs.run_revenue_cube_by_union,
    "large_payments": rs.run_large_payments,
    "revenue_by_customer": rs.run_revenue_by_customer,
    "olap_base": rs.run_olap_base,
    "olap_slice": rs.run_olap_slice,
    "olap_dice": rs.run_olap_dice,
    "olap_roll_up": rs.run_olap_roll_up,
    "olap_drill_down": rs.run_olap_drill_down,
}


def test_fact_sales(spark, tables01, duck01):
    assert_matches_sql(rs.run_fact_sales(spark, tables01), duck01, reference_sql("fact_sales"))


def test_cube_forms_agree(spark, tables01):
    cube = rows_of_spark(rs.run_revenue_cube(spark, tables01))
    union = rows_of_spark(rs.run_revenue_cube_by_union(spark, tables01))
    as_text = [(None if m is None else str(m), c, r) for m, c, r in cube]
    assert sorted(as_text, key=str) == sorted(union, key=str)


def test_subtotals_add_up(spark, tables01):
    rows = rows_of_spark(rs.run_revenue_grouping_sets(spark, tables01))
    total = [r[2] for r in rows if r[0] is None and r[1] is None][0]
    assert sum(r[2] for r in rows if r[0] is not None and r[1] is None) == total
    assert sum(r[2] for r in rows if r[0] is None and r[1] is not None) == total


def test_build_rental_star(spark, tables01, tmp_path):
    counts = dict(rows_of_spark(rs.run_build_rental_star(spark, tables01, str(tmp_path / "star"))))
    assert set(counts) == {"dim_date", "dim_customer", "dim_movie", "dim_store", "fact_sales"}
    fact = spark.read.parquet(str(tmp_path / "star" / "fact_sales"))
    for dim, key in [("dim_customer", "customer_key"), ("dim_movie", "movie_key"),
                     ("dim_store", "store_key"), ("dim_date", "date_key")]:
        d = spark.read.parquet(str(tmp_path / "star" / dim))
        assert fact.join(d, key, "left_anti").count() == 0
        assert d.groupBy(key).count().where(F.col("count") > 1).count() == 0
    assert counts["fact_sales"] == fact.count()
    # running again replaces the output rather than appending to it
    again = dict(rows_of_spark(rs.run_build_rental_star(spark, tables01, str(tmp_path / "star"))))
    assert again == counts
