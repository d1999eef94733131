"""Keyed row selection, upserts and surrogate keys.

Parquet tables have no primary keys, ``ON CONFLICT`` or identity columns, so
these guarantees are jobs: pick one row per key by an explicit total order,
merge batches by key, and number rows densely without a single-task window.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RANK = "__rank"
GROUP_KEY_BITS = 44


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence["By | Column"]) -> DataFrame:
    """One row per key: the first row in ``order``.

    ``row_number() == 1`` is planned as a window group limit, which keeps at
    most one row per key in every input partition *before* the shuffle, so a
    key holding a large share of the rows does not flood one task.
    """
    w = Window.partitionBy(*keys).orderBy(*ordered(order))
    return df.withColumn(_RANK, F.row_number().over(w)).where(F.col(_RANK) == 1).drop(_RANK)


def distinct_rows(df: DataFrame) -> DataFrame:
    """The distinct rows of a table in which few rows repeat.

    ``distinct`` alone first compares the rows of every input partition, and so keeps nearly a
    whole one in memory.  Here equal rows meet first, in partitions of bounded size.
    """
    # fractions are left out, as equal ones may differ in their bits
    whole = [c for c, kind in df.dtypes if kind not in ("double", "float")]
    return df.repartition(*(whole or df.columns)).distinct()


def row_fingerprint(columns: Sequence[str]) -> dict[str, Column]:
    """Two columns of 64 bits that are equal for rows equal in ``columns``, nulls included, and else differ."""
    # a hash passes over nulls, so their places are hashed as well
    values = [F.col(c) for c in columns] + [F.col(c).isNull() for c in columns]
    return {f"__mark{seed}": F.xxhash64(F.lit(seed), *values) for seed in (1, 2)}


def dealt(df: DataFrame, *columns: str) -> DataFrame:
    """``df`` dealt by ``columns`` over all shuffle partitions.

    Adaptive execution merges partitions by their compressed size, so one of narrow rows may
    get millions of them.  Partitions dealt here stay apart.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")), *columns)


def insert_ignore(target: DataFrame, batch: DataFrame, keys: Sequence[str],
                  order: Sequence["By | Column"]) -> DataFrame:
    """Insert keyed rows, ignoring conflicts: stored rows win, then the batch's first row."""
    fresh = first_per_key(batch, keys, order).join(target.select(*keys), list(keys), "left_anti")
    return target.unionByName(fresh)


def add_absent(batch: DataFrame, path: str, keys: Sequence[str], delivery: str) -> None:
    """Add the rows of ``batch`` (unique by ``keys``) that the stored table at ``path`` doesn't hold yet.

    The table has a folder for each delivery, in which its new rows appear at once when
    the write is complete; nothing else is touched.  A delivery that comes again, or was
    interrupted, is compared with the others only and so gives the same rows.
    """
    others = batch.sparkSession.read.parquet(path).where(F.col("delivery") != delivery)
    fresh = batch.join(others.select(*keys), list(keys), "left_anti")
    fresh.write.mode("overwrite").parquet(f"{path}/delivery={delivery}")


def merge_by_key(target: DataFrame, batch: DataFrame, keys: Sequence[str],
                 order: Sequence["By"] | None = None) -> DataFrame:
    """Upsert: a batch row replaces the stored row with its key; new keys are added.

    When ``order`` is given and the batch repeats a key, the row that is last
    in ``order`` wins.  Merging the same batch twice gives the same table.
    """
    if order is not None:
        batch = last_per_key(batch, keys, order)
    kept = target.join(batch.select(*keys), list(keys), "left_anti")
    return kept.unionByName(batch)


def last_per_key(df: DataFrame, keys: Sequence[str], order: Sequence["By"]) -> DataFrame:
    """One row per key: the last row in ``order``."""
    return first_per_key(df, keys, [b.reverse() for b in order])


@dataclass(frozen=True)
class By:
    """A sort expression that knows its exact reverse (null placement included).

    Default null placement follows Spark: nulls first ascending, last descending.
    """

    col: str | Column
    descending: bool = False
    nulls_first: bool | None = None

    def _c(self) -> Column:
        return F.col(self.col) if isinstance(self.col, str) else self.col

    def _nulls_first(self) -> bool:
        return (not self.descending) if self.nulls_first is None else self.nulls_first

    def forward(self) -> Column:
        c, nf = self._c(), self._nulls_first()
        if self.descending:
            return c.desc_nulls_first() if nf else c.desc_nulls_last()
        return c.asc_nulls_first() if nf else c.asc_nulls_last()

    def reverse(self) -> Column:
        c, nf = self._c(), self._nulls_first()
        if self.descending:
            return c.asc_nulls_last() if nf else c.asc_nulls_first()
        return c.desc_nulls_last() if nf else c.desc_nulls_first()


def ordered(order: Sequence["By | Column"]) -> list[Column]:
    return [o.forward() if isinstance(o, By) else o for o in order]


def dense_key(df: DataFrame, name: str, start: int = 1, buckets: int | None = None) -> DataFrame:
    """Prepend column ``name`` holding consecutive integers start, start+1, ...

    Rows are spread over ``buckets`` by a hash of the whole row; each bucket
    is counted, the counts are turned into offsets (one small table of at most
    ``buckets`` rows, broadcast), and rows are numbered inside their bucket.
    The numbering depends only on row content, so a recomputed task after an
    executor loss reproduces the same ids, and no step gathers the table into
    one task.
    """
    cols = df.columns
    if buckets is None:
        shuffle = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
        buckets = max(1024, 4 * shuffle)
    hashed = df.withColumn("__b", F.pmod(F.xxhash64(*cols), F.lit(buckets)))
    ranked = hashed.withColumn(
        "__r", F.row_number().over(Window.partitionBy("__b").orderBy(*cols)))
    sizes = hashed.groupBy("__b").agg(F.count(F.lit(1)).alias("__n"))
    offsets = sizes.select(
        "__b",
        F.coalesce(
            F.sum("__n").over(Window.orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0)).alias("__off"))
    return ranked.join(F.broadcast(offsets), "__b").select(
        (F.col("__off") + F.col("__r") + F.lit(start - 1)).cast("bigint").alias(name), *cols)


def sparse_key(df: DataFrame, name: str) -> DataFrame:
    """Prepend a unique bigint ``name`` with gaps; no shuffle, values depend on partitioning."""
    return df.select(F.monotonically_increasing_id().alias(name), *df.columns)


def sparse_key_of_group(df: DataFrame, name: str, group: int) -> DataFrame:
    """As :func:`sparse_key`, with values that no other ``group`` (from 0 on) gets; for tables that grow part by part."""
    partitions = df.coalesce(1 << GROUP_KEY_BITS - 33)  # a partition numbers its rows in 33 bits
    return partitions.select((F.lit(group << GROUP_KEY_BITS) + F.monotonically_increasing_id()).alias(name), *df.columns)


def apply_defaults(df: DataFrame, defaults: dict) -> DataFrame:
    """Add each missing column of ``defaults`` with its default value; existing columns (nulls too) stay."""
    missing = {c: F.lit(v) for c, v in defaults.items() if c not in df.columns}
    return df.withColumns(missing) if missing else df


def cascade_key_update(child: DataFrame, column: str, key_map: DataFrame, orphans: str = "keep") -> DataFrame:
    """Rewrite ``column`` through ``key_map`` (columns ``old``, ``new``), as ON UPDATE CASCADE does.

    The map has one row per old key.  Values absent from it stay as they are, or turn null if
    ``orphans`` is "clear", for when an old value could be taken for a new key.
    """
    renamed = key_map.select(F.col("old").alias("__old"), F.col("new").alias("__new"))
    joined = child.join(renamed, child[column] == renamed["__old"], "left")
    new = F.coalesce("__new", column) if orphans == "keep" else F.col("__new")
    return joined.select(*[new.alias(c) if c == column else F.col(c) for c in child.columns])


def delete_parents(parent: DataFrame, doomed: DataFrame, child: DataFrame, key: str,
                   child_column: str, action: str = "restrict",
                   required: bool = False) -> tuple[DataFrame, DataFrame]:
    """Delete the parent rows whose ``key`` is in ``doomed``; return (parents, children).

    ``restrict`` keeps any parent still referenced by a child (as ON DELETE
    RESTRICT refuses it); ``cascade`` deletes them all with their children;
    ``set_null`` deletes them all and nulls the child references, which is
    refused for a required column.
    """
    gone = doomed.select(key).distinct()
    if action == "cascade":
        return (parent.join(gone, key, "left_anti"),
                child.join(gone.select(F.col(key).alias(child_column)), child_column, "left_anti").select(*child.columns))
    if action == "restrict":
        blocked = gone.join(child.select(F.col(child_column).alias(key)), key, "left_semi")
        gone = gone.join(blocked, key, "left_anti")
        return parent.join(gone, key, "left_anti"), child
    if action == "set_null":
        if required:
            raise ValueError(f"{child_column} is required and cannot be set to null")
        flagged = child.join(gone.select(F.col(key).alias(child_column), F.lit(True).alias("__gone")),
                             child_column, "left")
        nulled = flagged.select(*[F.when(F.col("__gone"), F.lit(None)).otherwise(F.col(c)).alias(c)
                                  if c == child_column else F.col(c) for c in child.columns])
        return parent.join(gone, key, "left_anti"), nulled
    raise ValueError(f"unknown action {action!r}")


def stamp_updates(target: DataFrame, updates: DataFrame, keys: Sequence[str], at, column: str = "last_update") -> DataFrame:
    """Merge ``updates`` by ``keys``, setting ``column`` to ``at`` on every updated or added row."""
    stamped = updates.withColumn(column, F.lit(at))
    return merge_by_key(target, stamped.select(*target.columns), keys)
