"""Reproducible shuffle of a table into equally large shards.

Every row gets a global number that depends on the table's content only, never
on how Spark happened to partition it.  A keyed Feistel network permutes the
numbers, so the place of row ``i`` can be computed without moving any data:
shard ``p % shards``, slot ``p // shards`` for the permuted number ``p``.
Shards differ by one row at most and their slots have no gaps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.llm.common import read

ROUNDS = 6


def number_rows(df: DataFrame, buckets: int = 4096) -> DataFrame:
    """Add ``row_number`` (0, 1, ... without gaps) and ``row_total`` to every row.

    Rows are dealt into ``buckets`` by a hash of their content and sorted there;
    only the sizes of the buckets pass through one task.  Equal rows are counted
    before the shuffle and numbered side by side, so a row repeated very often
    does not fill one bucket.  Columns may hold nulls; an empty table stays empty.
    """
    columns = [F.col(f"`{c}`") for c in df.columns]
    groups = (df.groupBy(*columns).agg(F.count(F.lit(1)).alias("_copies"))
              .withColumn("_bucket", F.pmod(F.xxhash64(*columns), F.lit(buckets))))
    inside = Window.partitionBy("_bucket").orderBy(*columns)
    before = F.sum("_copies").over(inside.rowsBetween(Window.unboundedPreceding, 0)) - F.col("_copies")
    sizes = groups.groupBy("_bucket").agg(F.sum("_copies").alias("_size"))
    every = Window.partitionBy()
    starts = sizes.select(
        "_bucket",
        (F.sum("_size").over(every.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, 0))
         - F.col("_size")).alias("_start"),
        F.sum("_size").over(every).alias("row_total"))
    # one row per bucket, so the broadcast is bounded by `buckets`
    placed = groups.withColumn("_before", before).join(F.broadcast(starts), "_bucket")
    first = F.col("_start") + F.col("_before")
    return placed.select(*columns, F.explode(F.sequence(first, first + F.col("_copies") - 1)).alias("row_number"),
                         "row_total")


def permuted(number: Column, total: Column, seed: int = 0) -> Column:
    """The place of ``number`` in a pseudo-random permutation of 0 .. ``total`` - 1.

    The Feistel network works on pairs (left, right) of a grid just large enough
    for ``total`` numbers.  A number that lands outside the range walks on along
    its cycle until it is back inside; at most one grid column lies outside, which
    bounds the walk.
    """
    width = F.ceil(F.sqrt(total.cast("double")))
    height = F.ceil(total / width)

    def one_pass(x: Column) -> Column:
        def turn(pair: Column, i: Column) -> Column:
            left, right = pair["left"], pair["right"]
            return F.when(i % 2 == 1, F.struct(
                F.pmod(left + F.pmod(F.xxhash64(right, i, F.lit(seed)), width), width).alias("left"),
                right.alias("right"))).otherwise(F.struct(
                    left.alias("left"),
                    F.pmod(right + F.pmod(F.xxhash64(left, i, F.lit(seed)), height), height).alias("right")))

        start = F.struct(F.pmod(x, width).alias("left"), F.floor(x / width).alias("right"))
        return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, turn,
                           lambda pair: pair["right"] * width + pair["left"])

    once = F.transform(F.array(one_pass(number)), lambda x: F.when(x < total, x).otherwise(
        F.aggregate(F.sequence(F.lit(1).cast("bigint"), width + height), x,
                    lambda at, _: F.when(at < total, at).otherwise(one_pass(at)))))
    return once[0]


def shard_rows(df: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Add ``shard`` (0 .. ``shards`` - 1) and ``slot`` (0, 1, ... in each shard) to every row.

    Input columns of those names are replaced.  The same rows, ``shards`` and
    ``seed`` give the same places on every run and cluster.
    """
    rows = df.drop("shard", "slot", "row_number", "row_total")
    place = permuted(F.col("row_number"), F.col("row_total"), seed)
    return (number_rows(rows).withColumn("_place", F.explode(F.array(place)))
            .withColumn("shard", F.pmod("_place", F.lit(shards)).cast("int"))
            .withColumn("slot", F.floor(F.col("_place") / shards))
            .drop("_place", "row_number", "row_total"))


def run_shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents dealt into eight shards whose row counts differ by one at most."""
    text = F.coalesce("text", F.lit(""))
    rows = read(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    return shard_rows(rows, 8).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
