"""SQL functions for analysts who query the tables with Spark SQL."""

from __future__ import annotations

from pyspark.sql import SparkSession


def register_sql_functions(spark: SparkSession) -> None:
    """Register ``get_hour(ms)``: the UTC hour (0-23) of epoch milliseconds.

    The body is a SQL expression, so it runs inside generated code like any
    built-in function rather than in a Python worker.
    """
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION get_hour(ms BIGINT) RETURNS INT "
        "RETURN CAST(floor(pmod(ms, 86400000) / 3600000) AS INT)")
