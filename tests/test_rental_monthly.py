import pytest
from pyspark.sql import functions as F

from starloom.plans import rental_monthly as M
from starloom.plans.common import Tables
from starloom.plans.reference_sql import reference_sql
from starloom.plans.rental_star import RentalStar
from tests.compare import assert_matches_sql, rows_of_spark


def test_odd_tables_match_sql(spark, odd_dir, duck_odd):
    assert_matches_sql(M.run_load_sales_by_month(spark, odd_dir), duck_odd, reference_sql("load_sales_by_month"))


def test_a_stopped_load_goes_on_where_it_was(spark, tables01, duck01, tmp_path, monkeypatch):
    t, out, months = Tables(spark, tables01), str(tmp_path), []
    load, write = M.load_month, M.write_parquet

    def stop_in_third_month(df, path):
        if len(months) == 3 and "/fact_sales/" in path:
            raise InterruptedError  # the month's dimension rows are written, its sales aren't
        write(df, path)

    def noted(t, month, out_dir):
        months.append(month)
        load(t, month, out_dir)

    monkeypatch.setattr(M, "load_month", noted)
    monkeypatch.setattr(M, "write_parquet", stop_in_third_month)
    with pytest.raises(InterruptedError):
        M.load_sales_by_month(t, out)
    customers = spark.read.parquet(f"{out}/dim_customer")
    stored = rows_of_spark(customers.where(F.col("delivery") < str(months[2])))
    monkeypatch.setattr(M, "write_parquet", write)
    done = M.load_sales_by_month(t, out)
    assert months[3] == months[2] and months[3:] == sorted(set(months[3:])) and len(set(months)) == len(months) - 1
    assert_matches_sql(done, duck01, reference_sql("load_sales_by_month"))

    read = lambda name: spark.read.parquet(f"{out}/{name}").drop("delivery")
    assert set(stored) <= set(rows_of_spark(spark.read.parquet(f"{out}/dim_customer")))
    star = RentalStar(t)
    sales = read("fact_sales")
    assert sales.exceptAll(star.fact_sales).isEmpty() and star.fact_sales.exceptAll(sales).isEmpty()
    for name, key in M.KEYS.items():
        rows = read(name)
        assert rows.exceptAll(getattr(star, name)).isEmpty()
        assert sales.join(rows, key).count() == sales.count()
    before = len(months)
    M.load_sales_by_month(t, out)
    assert len(months) == before
