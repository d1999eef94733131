"""Namespaces, table definitions and views in the session catalog."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def reset_namespace(spark: SparkSession, name: str, location: str | None = None) -> None:
    """Drop the database ``name`` with its tables, create it empty (at ``location``) and make it current."""
    spark.sql(f"DROP DATABASE IF EXISTS `{name}` CASCADE")
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE `{name}`{where}")
    spark.catalog.setCurrentDatabase(name)


def reset_tables(spark: SparkSession, specs: Mapping[str, str], fmt: str = "parquet") -> None:
    """Drop and recreate each table of ``specs`` (name -> column DDL), children before parents."""
    for name in reversed(list(specs)):
        spark.sql(f"DROP TABLE IF EXISTS `{name}`")
    for name, ddl in specs.items():
        spark.sql(f"CREATE TABLE `{name}` ({ddl}) USING {fmt}")


def insert_select(df: DataFrame, table: str) -> None:
    """Append a query result to ``table`` by position, cast to the table's column types."""
    target = df.sparkSession.table(table)
    casted = df.select(*[df[c].cast(t).alias(n) for c, (n, t) in zip(df.columns, target.dtypes)])
    casted.write.insertInto(table)


def query_view(df: DataFrame, name: str, sql: str, args: Mapping | None = None) -> DataFrame:
    """Register ``df`` as temporary view ``name`` and run ``sql`` on it with bound parameters."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.sql(sql, args=dict(args or {}))


def list_columns(spark: SparkSession, table: str) -> DataFrame:
    """Column names and types of ``table`` as rows."""
    return spark.sql(f"DESCRIBE TABLE `{table}`").where("col_name NOT LIKE '#%' AND col_name <> ''")
