"""Approximate nearest neighbours by multiprobe hashing with p-stable projections.

Vectors are scaled to length one, so the nearest by distance are those of the largest
cosine.  A table hashes a vector by several random projections cut into intervals.  For a
query the tables are searched not only in its own bucket but also in perturbed ones,
in the order in which they are likely to hold a neighbour: by the squared distances from
the query's projections to the crossed interval borders.  The candidates of all tables are
merged and ranked by exact cosine.

Spark deals vectors and queries into blocks of bounded size.  Each pair of blocks is one
task's search, so no bucket, however full, gathers in one task.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.llm.common import read, saved


@dataclass(frozen=True)
class Hashing:
    """Parameters of the search: more tables or probes find more of the true neighbours and cost more."""

    tables: int = 24
    projections: int = 12
    width: float = 2.5
    probes: int = 80
    seed: int = 11


def unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)  # keeps the squares of very large or small parts finite
    return scaled / np.sqrt((scaled * scaled).sum(axis=1, keepdims=True))


def probe_order(into: np.ndarray, factors: np.ndarray, probes: int) -> np.ndarray:
    """Per query the key changes of its ``probes`` likeliest buckets, its own bucket (no change) first.

    ``into`` has each projection's place between the borders of its interval (0 to 1).
    Crossing a border costs the squared distance to it.  Taking up one projection after
    the other and keeping the cheapest sets so far gives the cheapest sets overall.
    """
    cost, change = np.zeros((len(into), 1)), np.zeros((len(into), 1), np.int64)
    for i, factor in enumerate(factors):
        down, up = into[:, i:i + 1] ** 2, (1 - into[:, i:i + 1]) ** 2
        cost = np.hstack([cost, cost + down, cost + up])
        change = np.hstack([change, change - factor, change + factor])
        order = np.argsort(cost, axis=1, kind="stable")[:, :probes]
        cost, change = np.take_along_axis(cost, order, 1), np.take_along_axis(change, order, 1)
    return change


def search(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int,
           how: Hashing) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(number of the query, id, cosine) of the ``k`` nearest candidates of each query other than its own id."""
    random = np.random.default_rng(how.seed)
    tables = []
    for _ in range(how.tables):
        lines = random.normal(size=(vectors.shape[1], how.projections))
        shift = random.uniform(0, how.width, how.projections)
        factors = random.integers(1, 1 << 40, how.projections) | 1
        keys = np.floor((vectors @ lines + shift) / how.width).astype(np.int64) @ factors
        order = np.argsort(keys, kind="stable")
        place = (queries @ lines + shift) / how.width
        own = np.floor(place)
        wanted = (own.astype(np.int64) @ factors)[:, None] + probe_order(place - own, factors, how.probes)
        ordered = keys[order]
        tables.append((order, np.searchsorted(ordered, wanted, "left"), np.searchsorted(ordered, wanted, "right")))
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    for q in range(len(queries)):
        hit = np.zeros(len(ids), bool)
        for order, first, last in tables:
            full = np.flatnonzero(first[q] < last[q])
            for a, b in zip(first[q, full], last[q, full]):
                hit[order[a:b]] = True
        other = ids != query_ids[q]
        at = np.flatnonzero(hit & other)
        if len(at) < k:  # the probed buckets of a small block may hold too few
            at = np.flatnonzero(other)
        cosines = (vectors[at] * queries[q]).sum(axis=1)
        if len(at) > k:
            near = cosines >= np.partition(cosines, -k)[-k]
            at, cosines = at[near], cosines[near]
        best = np.lexsort((ids[at], -cosines))[:k]
        found.append((np.full(len(best), q), ids[at[best]], cosines[best]))
    return tuple(np.concatenate(x) for x in zip(*found))


def usable(rows: DataFrame, vector: str) -> DataFrame:
    """Rows whose vector is neither null nor zero and has only finite components, as doubles."""
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (rows.where(F.col(vector).isNotNull() & F.col("vec_id").isNotNull())
            .where(fine & F.exists(vector, lambda x: x != 0))
            .select("vec_id", F.col(vector).cast("array<double>").alias("vector")))


def nearest(index: DataFrame, queries: DataFrame, k: int = 5, vector: str = "embedding", how: Hashing = Hashing(),
            vectors_per_block: int = 16_384, queries_per_block: int = 1024) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` (cosine) of each query's ``k`` nearest vectors.

    Both inputs have ``vec_id`` and ``vector``, all vectors of one length.  Ties go to the
    smaller id; a query never finds its own id.  Vectors that are null, zero or not finite
    take no part.  Repeated rows count once.
    """
    # beyond k + 1 equal vectors none can be among the k nearest of any query
    same = Window.partitionBy("vector").orderBy("vec_id")
    index = saved(usable(index, vector).distinct().withColumn("_n", F.row_number().over(same)).where(f"_n <= {k + 1}").drop("_n"))
    queries = saved(usable(queries, vector).distinct())
    n_index, n_queries = (max(1, math.ceil(d.count() / most)) for d, most in ((index, vectors_per_block), (queries, queries_per_block)))
    deal = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    index = index.withColumn("v", deal(n_index)).withColumn("q", every(n_queries))
    queries = queries.withColumn("q", deal(n_queries)).withColumn("v", every(n_index))

    def join(block: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if not len(block) or not len(asked):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        ids, query_ids = block["vec_id"].to_numpy(), asked["vec_id"].to_numpy()
        q, near, cosines = search(ids, unit(np.stack(block["vector"])), query_ids, unit(np.stack(asked["vector"])), k, how)
        return pd.DataFrame({"query_id": query_ids[q], "vec_id": near, "score": cosines})

    found = (index.groupBy("v", "q").cogroup(queries.groupBy("v", "q"))
             .applyInPandas(join, "query_id bigint, vec_id bigint, score double"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def run_nearest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding."""
    rows = read(spark, tables_dir, "embeddings").select("vec_id", "embedding")
    return nearest(rows, rows.where("vec_id % 50 = 0"))
