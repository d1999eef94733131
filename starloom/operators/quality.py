"""Data-quality rules as jobs: each rule returns its violating rows.

Keys, required columns and references are not enforced by Parquet tables,
so they are checked after a load.  Counting is done per rule in one pass
each; the violating rows are kept as side outputs for inspection.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def null_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows with a null in any of ``cols``."""
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNull()
    return df.where(cond)


def repeated_key_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows whose (non-null) key occurs more than once.

    Keys are counted with a partial (map-side) aggregation, so a hot key costs
    one row per partition in the shuffle; only repeated keys are joined back.
    """
    present = df
    for k in keys:
        present = present.where(F.col(k).isNotNull())
    repeated = present.groupBy(*keys).count().where(F.col("count") > 1).drop("count")
    return present.join(repeated, list(keys), "left_semi")


def key_violations(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows whose primary key is null or occurs more than once."""
    return null_rows(df, keys).unionByName(repeated_key_rows(df, keys))


def orphan_rows(child: DataFrame, column: str, parent: DataFrame, parent_column: str | None = None) -> DataFrame:
    """Child rows whose non-null reference is absent from the parent; a null reference passes."""
    parent_column = parent_column or column
    parent_keys = parent.select(F.col(parent_column).alias(column)).where(F.col(column).isNotNull())
    return child.where(F.col(column).isNotNull()).join(parent_keys, column, "left_anti")


def domain_violations(df: DataFrame, column: str, allowed: Sequence) -> DataFrame:
    """Rows whose non-null value lies outside ``allowed``."""
    return df.where(F.col(column).isNotNull() & ~F.col(column).isin(list(allowed)))


def write_violations(rules: Mapping[str, DataFrame], path: str) -> DataFrame:
    """Write the violating rows of all rules (``rule``, and the ``row`` as JSON) to ``path``.

    Returns the number of violating rows per rule, also of rules without any.
    """
    rows = reduce(DataFrame.unionAll, (
        df.select(F.lit(name).alias("rule"), F.to_json(F.struct("*"), {"ignoreNullFields": "false"}).alias("row"))
        for name, df in rules.items()))
    rows.write.mode("overwrite").parquet(path)
    spark = rows.sparkSession
    found = spark.read.parquet(path).groupBy("rule").agg(F.count(F.lit(1)).alias("violations"))
    return (spark.createDataFrame([(name,) for name in rules], "rule string").join(found, "rule", "left")
            .select("rule", F.coalesce("violations", F.lit(0)).alias("violations")))


def range_violations(df: DataFrame, column: str, low=None, high=None) -> DataFrame:
    """Rows whose non-null value lies outside ``[low, high]`` (either bound optional)."""
    cond = F.lit(False)
    if low is not None:
        cond = cond | (F.col(column) < F.lit(low))
    if high is not None:
        cond = cond | (F.col(column) > F.lit(high))
    return df.where(F.col(column).isNotNull() & cond)


def length_violations(df: DataFrame, column: str, max_length: int) -> DataFrame:
    """Rows whose text is longer than ``max_length`` characters (a varchar(n) rule)."""
    return df.where(F.length(F.col(column)) > max_length)


def has_duplicates(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row, ``duplicates``: true when some key occurs more than once."""
    return df.groupBy(*keys).count().agg(
        F.coalesce(F.max(F.col("count") > 1), F.lit(False)).alias("duplicates"))


def table_row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per table: ``table_name`` and ``row_count``."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("table_name"), "row_count")
             for n, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
