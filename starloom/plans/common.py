"""Shared plumbing for the job entry points."""

from __future__ import annotations


from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.sources.tables import SCHEMAS, read_table
from starloom.session import apply_recommended_conf

MONEY = "decimal(18,2)"


class Tables:
    """Lazy, typed access to the input tables stored under one folder.

    ``Tables(spark, path).payments`` scans ``payments.parquet`` with its
    declared schema; each table is scanned at most once per instance.
    """

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir
        apply_recommended_conf(spark)

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            df = read_table(self.spark, self.tables_dir, name)
            self.__dict__[name] = df
            return df
        raise AttributeError(name)


class WriteLog:
    """Writes tables and reports how many rows each one holds.

    Counts are read back from the written tables after the writes, so they
    report what storage holds, unless the write itself counted its rows.  (Observed metrics would save the scan, but an
    observation left in a session can break later jobs that serialise it.)
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.readers: dict[str, Callable[[], DataFrame]] = {}
        self.known: list[tuple[str, int]] = []

    def write(self, name: str, df: DataFrame, write: Callable[[DataFrame], None], path: str) -> None:
        """Write a Parquet table with ``write`` (which may partition it)."""
        write(df)
        self.written(name, path)

    def parquet(self, name: str, df: DataFrame, path: str) -> None:
        self.write(name, df, lambda d: d.write.mode("overwrite").parquet(path), path)

    def written(self, name: str, path: str, reader: Callable[[], DataFrame] | None = None) -> None:
        """Record a table written by other means; ``reader`` reads it back (Parquet by default).

        Counting needs no partition columns, so Parquet files are listed
        without partition discovery.
        """
        self.readers[name] = reader or (
            lambda: self.spark.read.option("recursiveFileLookup", True).parquet(path))

    def counted(self, name: str, rows: int) -> None:
        """Record a table whose rows were counted as they were written."""
        self.known.append((name, rows))

    def counts(self) -> DataFrame:
        """One row per written table: ``table_name`` and ``row_count``, in one job."""
        parts = [read().agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
                 for name, read in self.readers.items()]
        if self.known:
            parts.append(self.spark.createDataFrame(self.known, "table_name string, row_count bigint"))
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out
