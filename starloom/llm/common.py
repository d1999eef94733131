"""Helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.session import checkpoint_root, scratch_path

# A word is a run of characters other than the six ASCII white-space characters.
WORD = r"[^\x20\x09-\x0D]+"


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def saved(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the cluster's shared checkpoint folder, its lineage cut."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame) -> DataFrame:
    """``df`` written to the cluster's shared folder and read back, after which Spark knows its size when it plans a join."""
    path = scratch_path(df.sparkSession, "stored")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), F.lit(0))


def slices(batch: pd.DataFrame, text: str, most_chars: int = 4_000_000) -> Iterator[pd.DataFrame]:
    """``batch`` cut into parts of about ``most_chars`` characters, to bound memory; a longer text gets a part of its own."""
    if len(batch):
        part = batch[text].str.len().fillna(0).cumsum() // most_chars
        for _, rows in batch.groupby(part, sort=False):
            yield rows


def hashed_sample(rows: DataFrame, column: str, most: int) -> DataFrame:
    """The ``most`` distinct values of ``column`` that come first by their hash: the same on every run.

    Only hashes are sorted, so no task or driver receives more than the sample itself.
    """
    key = F.xxhash64(column)
    last = rows.select(key.alias("h")).distinct().orderBy("h").limit(most).agg(F.max("h")).first()[0]
    return rows.where(key <= F.lit(last)).select(column).distinct()
