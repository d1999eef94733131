"""Mixing text sources to target weights by repeating and thinning documents.

Each source has a size (its words) and a target.  Target over size is the
source's repetition rate: every document is emitted floor(rate) times, plus once
more with probability equal to the fraction, decided by a seeded hash of the
document, so reruns agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.llm.common import read, saved, stored, words

MOST_REPEATS = 3


def cyclic_weights(sources: DataFrame, weights: tuple[int, ...] = (5, 2, 1)) -> DataFrame:
    """Weigh sources ``weights`` in turn, in code point order of their names, the null source last.

    ``sources`` has one row per source, so the ordering reads no documents.
    """
    at = F.row_number().over(Window.partitionBy().orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.withColumn("weight", F.array(*map(F.lit, weights))[at % len(weights)].cast("double"))


def targets(sources: DataFrame, most: int = MOST_REPEATS) -> DataFrame:
    """Add each source's ``target`` and ``rate`` from its ``source_size`` and ``weight``.

    Targets share the total size by weight.  A target above ``most`` times its
    source stops there, and the excess goes to the others by weight until none is
    above.  That end state has one level: source i gets min(weight_i * level,
    most * size_i).  Sorted by size over weight, the capped sources come first, so
    running sums find the level without iterating.
    """
    every = Window.partitionBy()
    ratio = every.orderBy(F.col("_cap") / F.col("weight"), F.col("source").asc_nulls_first())
    before = ratio.rowsBetween(Window.unboundedPreceding, -1)
    leveled = (sources.withColumn("_cap", F.col("source_size") * F.lit(float(most)))
               .withColumn("_total", F.sum("source_size").over(every))
               .withColumn("_level", (F.col("_total") - F.coalesce(F.sum("_cap").over(before), F.lit(0.0)))
                           / (F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
               .withColumn("_level", F.max(F.when(F.col("_level") * F.col("weight") <= F.col("_cap"),
                                                  F.col("_level"))).over(every)))
    target = F.least(F.coalesce(F.col("weight") * F.col("_level"), F.col("_cap")), F.col("_cap"))
    return (leveled.withColumn("target", target)
            .withColumn("rate", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0))
            .drop("_cap", "_total", "_level"))


def copies(rate: Column, *key: Column, seed: int = 0) -> Column:
    """How often a document is emitted: floor(rate), plus one with probability rate - floor(rate)."""
    chance = F.pmod(F.xxhash64(*key, F.lit(seed)), F.lit(1 << 52)) / float(1 << 52)
    return (F.floor(rate) + (chance < rate - F.floor(rate)).cast("int")).cast("int")


def source_targets(sized: DataFrame) -> DataFrame:
    """One row per source of ``sized`` (source, size): its size, weight, target and rate."""
    return targets(cyclic_weights(sized.groupBy("source").agg(F.sum("size").alias("source_size"))))


def with_rates(docs: DataFrame, rates: DataFrame) -> DataFrame:
    """Add ``_mix``, the row of ``rates`` for a document's source (null sources meet the null source).

    ``rates`` has one row per source.  It is stored first: Spark then broadcasts it if it is small,
    so that no text is shuffled, and splits a source that holds many documents otherwise.
    """
    given = stored(rates).select(F.struct("source", "source_size", "target", "rate").alias("_mix"))
    return docs.join(given, docs["source"].eqNullSafe(F.col("_mix.source")))


def mix_documents(docs: DataFrame, seed: int = 0) -> DataFrame:
    """``docs`` with every document repeated as its source's rate asks; columns stay as they are.

    A null text counts as no words.  Documents without words take part with the
    rate of their source; a source without any words is left out.  Repeated rows
    share one decision.  An empty table gives an empty mix.
    """
    sized = docs.select("source", F.size(words(F.col("text"))).cast("bigint").alias("size"))
    repeats = copies(F.col("_mix.rate"), F.col("doc_id"), seed=seed)
    mixed = with_rates(docs, source_targets(sized)).withColumn("_copies", repeats).where("_copies > 0")
    return (mixed.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
            .select(*[docs[f"`{c}`"] for c in docs.columns]))


def run_mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its size, its source's size and target, and the words the mix takes from it."""
    sized = saved(read(spark, tables_dir, "documents").select(
        "doc_id", "source", F.size(words(F.col("text"))).cast("bigint").alias("size")))
    return with_rates(sized, source_targets(sized)).select(
        "doc_id", "size", F.col("_mix.source_size").alias("source_size"), F.col("_mix.target").alias("target"),
        (F.col("size") * copies(F.col("_mix.rate"), F.col("doc_id"))).alias("taken"))
