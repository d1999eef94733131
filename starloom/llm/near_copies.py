"""Groups of near copies: texts whose sets of word shingles have a high Jaccard similarity.

1. Each text becomes a set of shingle hashes and a MinHash signature.  Equal sets are
   one node from here on.
2. Bands of the signature make buckets.  Each node is paired with its bucket's hub, the
   node that meets most others, which gathers a large group of copies without all its pairs.
3. Sequential Bayesian verification compares the signatures of a pair batch by batch.  A
   pair is dropped as soon as the posterior probability that its similarity reaches the
   wanted one falls below ``MISS``.  What survives is verified on the full sets.
4. Buckets that still hold several components are searched for links between them, in
   blocks of bounded size on the full sets, so no link between two groups is lost.

A pair of similarity 0.8 shares no bucket with probability (1 - 0.8^5)^32, about 3 in a million.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.common import read, saved, slices
from starloom.llm.components import components
from starloom.llm.shingles import MinHash, shingle_set

BANDS, ROWS = 32, 5
BATCH = 20  # places of the signature compared at a time
MISS = 1e-6
BLOCK = 512  # most nodes on either side of a block that is searched for links


def least_matches(compared: int, similarity: float, miss: float = MISS) -> int:
    """The fewest equal places among ``compared`` with which a pair may still reach ``similarity``.

    With a uniform prior the posterior after m matches is Beta(m + 1, n - m + 1), and
    P(J >= s) equals P(Binomial(n + 1, s) <= m).
    """
    n, below = compared + 1, 0.0
    for m in range(n + 1):
        below += math.comb(n, m) * similarity ** m * (1 - similarity) ** (n - m)
        if below >= miss:
            return m
    return n


def text_key():
    """A 128-bit key of the text; a null text has the key of an empty one."""
    return F.unhex(F.md5(F.coalesce("text", F.lit(""))))


def signed(docs: DataFrame, n_words: int) -> DataFrame:
    """Per document: doc_id, text_key, n_shingles, set_key (equal for equal sets) and signature (null without words)."""
    hasher = MinHash(BANDS * ROWS)

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in slices(batch, "text"):
                sets = [shingle_set(t, n_words) for t in part["text"]]
                yield pd.DataFrame({
                    "doc_id": part["doc_id"], "text_key": part["text_key"], "n_shingles": [len(s) for s in sets],
                    "set_key": [hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets],
                    "signature": [hasher.sign(s).astype(np.uint16).tobytes() if len(s) else None for s in sets]})

    return docs.select("doc_id", "text", text_key().alias("text_key")).mapInPandas(
        sign, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, text_key binary, n_shingles bigint, "
              "set_key binary, signature binary")


def likely(pairs: DataFrame, nodes: DataFrame, similarity: float) -> DataFrame:
    """The pairs (a, b) that the sequential comparison of their signatures doesn't rule out, with their text keys."""
    steps = [(n, least_matches(n, similarity)) for n in range(BATCH, BANDS * ROWS + 1, BATCH)]

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if not len(batch):
                continue
            one, other = (np.frombuffer(b"".join(batch[c]), np.uint16).reshape(len(batch), -1)
                          for c in ("signature_a", "signature_b"))
            alive, equal = np.arange(len(batch)), np.zeros(len(batch), int)
            for n, least in steps:
                equal[alive] += (one[alive, n - BATCH:n] == other[alive, n - BATCH:n]).sum(axis=1)
                alive = alive[equal[alive] >= least]
            yield batch.iloc[alive][["a", "b", "text_a", "text_b"]]

    def side(k: str) -> DataFrame:
        return nodes.select(F.col("node").alias(k), F.col("text_key").alias(f"text_{k}"),
                            F.col("n_shingles").alias(f"n_{k}"), F.col("signature").alias(f"signature_{k}"))

    return (pairs.join(side("a"), "a").join(side("b"), "b")
            .where(F.least("n_a", "n_b") >= F.greatest("n_a", "n_b") * (similarity - 1e-9))
            .select("a", "b", "text_a", "text_b", "signature_a", "signature_b")
            .mapInPandas(compare, "a bigint, b bigint, text_a binary, text_b binary"))


def texts_of(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """One row (text_key, text) for each text key of ``wanted``, however often the text occurs."""
    return (docs.select(text_key().alias("text_key"), "text").join(wanted, "text_key", "left_semi")
            .groupBy("text_key").agg(F.first("text").alias("text")))


def verified(pairs: DataFrame, nodes: DataFrame, docs: DataFrame, n_words: int, similarity: float) -> DataFrame:
    """The pairs (a, b) whose full shingle sets have at least ``similarity``."""
    percent = round(100 * similarity)

    def confirm(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in slices(batch, "value_a"):
                sets = {t: shingle_set(t, n_words) for t in {*part["value_a"], *part["value_b"]}}
                sizes = [(len(np.intersect1d(x := sets[s], y := sets[t], assume_unique=True)), len(x) + len(y))
                         for s, t in zip(part["value_a"], part["value_b"])]
                yield part.loc[[100 * both >= percent * (total - both) for both, total in sizes], ["a", "b"]]

    hopeful = saved(likely(pairs, nodes, similarity))
    texts = texts_of(docs, hopeful.select(F.explode(F.array("text_a", "text_b")).alias("text_key")).distinct())
    for k in "ab":
        hopeful = hopeful.join(texts.select(F.col("text_key").alias(f"text_{k}"), F.col("text").alias(f"value_{k}")),
                               f"text_{k}")
    return saved(hopeful.select("a", "b", "value_a", "value_b").mapInPandas(confirm, "a bigint, b bigint"))


def in_components(members: DataFrame, found: DataFrame) -> DataFrame:
    """``members`` (with ``node``) with the component of each node; a node without links is its own."""
    return (members.join(found, "node", "left")
            .withColumn("component", F.coalesce("component", "node")))


def shared_shingles(sets: list[np.ndarray], most: int = 16_384) -> np.ndarray:
    """How many shingles each two of the ``sets`` have in common, counted ``most`` shingles at a time."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, shingle, owners = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    several = owners[shingle] > 1
    _, column = np.unique(shingle[several], return_inverse=True)
    owner, common = owner[several], np.zeros((len(sets), len(sets)), np.float32)
    for at in range(0, column.max(initial=-1) + 1, most):
        here = (column >= at) & (column < at + most)
        table = np.zeros((len(sets), min(most, column.max() + 1 - at)), np.float32)
        table[owner[here], column[here] - at] = 1
        common += table @ table.T
    return common


def links_across(members: DataFrame, nodes: DataFrame, docs: DataFrame, n_words: int, similarity: float) -> DataFrame:
    """A verified link (a, b) for each two components that meet in a bucket and are linked there.

    ``members`` has the node, bucket, component and the bucket's hub of every node that
    shares a bucket.  The hub has been compared with all others there already.
    """
    percent = round(100 * similarity)

    def to_sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in slices(batch, "text"):
                yield pd.DataFrame({"node": part["node"], "shingles": [shingle_set(t, n_words).tobytes() for t in part["text"]]})

    def search(block: pd.DataFrame) -> pd.DataFrame:
        sets = [np.frombuffer(s, np.uint64) for s in block["shingles"]]
        node, component = block["node"].to_numpy(), block["component"].to_numpy()
        sizes, both = np.array([len(s) for s in sets]), shared_shingles(sets)
        linked = 100 * both >= percent * (sizes[:, None] + sizes[None, :] - both)
        a, b = np.nonzero(linked & (component[:, None] < component[None, :]))
        found = pd.DataFrame({"a": node[a], "b": node[b], "one": component[a], "other": component[b]})
        return found.drop_duplicates(["one", "other"])[["a", "b"]]

    members = members.where("node <> hub").drop("hub")
    mixed = (members.groupBy("bucket").agg(F.min("component").alias("x"), F.max("component").alias("y"), F.count(F.lit(1)).alias("n"))
             .where("x < y").select("bucket", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks")))
    members = saved(members.join(mixed, "bucket"))
    wanted = nodes.join(members.select("node").distinct(), "node", "left_semi").select("node", "text_key")
    sets = saved(texts_of(docs, wanted).join(wanted, "text_key").select("node", "text").mapInPandas(to_sets, "node bigint, shingles binary"))
    # a node of block i takes part in the searches (i, j) and (j, i) for all j, written with the smaller one first
    own, other = F.pmod(F.xxhash64("node"), F.col("blocks")), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    dealt = (members.withColumn("i", own).withColumn("j", other)
             .select("node", "component", "bucket", F.least("i", "j").alias("i"), F.greatest("i", "j").alias("j")))
    return saved(dealt.join(sets, "node").groupBy("bucket", "i", "j").applyInPandas(search, "a bigint, b bigint"))


def near_copy_groups(docs: DataFrame, n_words: int = 5, similarity: float = 0.8) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, text_key, n_shingles and ``group``.

    ``group`` is equal for texts connected by links of at least ``similarity`` (a whole
    percentage).  Null and empty texts have no shingles and a null group.  Repeated rows
    and equal texts share a group; ids may be null or repeat.  An empty table gives an
    empty result.
    """
    rows = saved(signed(docs, n_words))
    nodes = saved(rows.where("n_shingles > 0").groupBy("set_key")
                  .agg(F.min(F.struct("text_key", "n_shingles", "signature")).alias("x"))
                  .select("set_key", "x.*", F.monotonically_increasing_id().alias("node")))
    width = 2 * ROWS  # bytes
    bands = [F.xxhash64(F.lit(i), F.substring("signature", i * width + 1, width)) for i in range(BANDS)]
    members = nodes.select("node", F.explode(F.array(*bands)).alias("bucket"))
    members = saved(members.join(members.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "bucket"))
    met = members.groupBy("node").agg(F.sum("n").alias("met"))
    busy = saved(nodes.join(met, "node").drop("set_key"))
    hubs = members.join(met, "node").groupBy("bucket").agg(F.max(F.struct("met", "node")).alias("hub"))
    members = saved(members.join(hubs, "bucket").select("bucket", "node", F.col("hub.node").alias("hub")))
    pairs = members.where("node <> hub").select(F.least("node", "hub").alias("a"), F.greatest("node", "hub").alias("b")).distinct()
    links = verified(pairs, busy, docs, n_words, similarity)
    members = in_components(members, components(links))
    found = components(links.unionAll(links_across(members, busy, docs, n_words, similarity)))
    groups = in_components(nodes.select("set_key", "node"), found).select("set_key", F.col("component").alias("group"))
    return rows.join(groups, "set_key", "left").select("doc_id", "text_key", "n_shingles", "group")


def drop_near_copies(docs: DataFrame, n_words: int = 5, similarity: float = 0.8) -> DataFrame:
    """``docs`` with one row of each group of near copies, the one with the smallest id; columns unchanged.

    Rows without words belong to no group and all stay.
    """
    groups = near_copy_groups(docs, n_words, similarity).where("group is not null")
    kept = groups.groupBy("group").agg(F.min(F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "text_key")).alias("k"))
    # one key without nulls for both steps, so that whole texts are shuffled once
    key = ["_text_key", "_id", "_no_id"]

    def keyed(rows: DataFrame, text: Column) -> DataFrame:
        return rows.withColumns({"_text_key": text, "_id": F.coalesce(F.col("doc_id").cast("string"), F.lit("")), "_no_id": F.col("doc_id").isNull()})

    kept = keyed(kept.select("k.*"), F.col("text_key")).select(key)
    one_each = keyed(docs, text_key()).join(kept, key, "left_semi").dropDuplicates(key).select(docs.columns)
    return one_each.unionAll(docs.where(~F.coalesce("text", F.lit("")).rlike(r"[^\x20\x09-\x0D]")))


def run_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's group of near copies by two-word shingles: the group's smallest id, and whether it is this one."""
    rows = saved(near_copy_groups(read(spark, tables_dir, "documents").select("doc_id", "text"), n_words=2))
    firsts = rows.where("group is not null").groupBy("group").agg(F.min("doc_id").alias("first"))
    component = F.coalesce("first", "doc_id")
    return rows.join(firsts, "group", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"))
