"""Collocations: phrases whose words stand together more often than their parts would by chance.

1. Words are counted per language.
2. Every place in a text begins a suffix, of which the first few words matter.  Equal
   suffixes of a slice of text are put together, with their number as weight, and sent to
   a group by their leading words, so that a group has all places of its phrases.
3. A group is sorted by multikey quicksort: a partition of suffix pointers splits
   into those whose next word is less than, equal to or greater than a pivot's, and
   the equal ones go on with the word after it, up to the greatest length.  The weight of
   an equal partition is the count of its phrase.  A partition that weighs too little holds
   no frequent phrase and is given up.
4. Scores come from joins of the frequent phrases with the counts of their parts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.llm.common import read, saved, slices

# A-Z in lower case, line breaks for what ends a piece, spaces between words.
FOLD = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ.,;:!?\x0b\x0c\r\t", b"abcdefghijklmnopqrstuvwxyz" + 9 * b"\n" + b" ")
GROUP = 1_000_000  # about how many places a group gets
COMMON = 1000  # a word that makes up more than one in so many is common


def split(texts: list[str], by: bytes = b" ") -> pa.DictionaryArray:
    """The parts of all ``texts``, numbered."""
    return pc.split_pattern(pa.array(texts, pa.large_binary()), by).flatten().dictionary_encode()


def words_of(texts: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """The words of ``texts`` in order as numbers from 1, with 0 at the end of every piece, and the words by number."""
    folded = "\n".join(texts.fillna("")).encode().translate(FOLD)
    found = split([folded.replace(b"\n", b" \n ") + b" \n"])
    words, at = found.dictionary.to_numpy(zero_copy_only=False), found.indices.to_numpy()
    number = np.cumsum((words != b"") & (words != b"\n"))
    keep = words != b""
    number[words == b"\n"] = 0
    return number[at][keep[at]], np.concatenate([[b""], words[keep & (words != b"\n")]])


def by_language(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[str, np.ndarray, np.ndarray]]:
    for batch in batches:
        for lang, rows in batch.groupby("lang"):
            for part in slices(rows, "text"):
                yield lang, *words_of(part["text"])


def count_words(texts: DataFrame) -> DataFrame:
    """How often (``a``) each ``phrase`` of one word occurs in each ``lang``."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for lang, places, words in by_language(batches):
            yield pd.DataFrame({"lang": lang, "phrase": words, "a": np.bincount(places, minlength=len(words))}).iloc[1:]

    return (texts.mapInPandas(count, "lang string, phrase binary, a bigint").groupBy("lang", F.col("phrase").cast("string").alias("phrase"))
            .agg(F.sum("a").alias("a")))


def merged(keys: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted suffixes with equal ones made one, which gets their weights."""
    first = np.flatnonzero(np.append(True, (keys[:, 1:] != keys[:, :-1]).any(axis=0)))
    return keys[:, first], np.add.reduceat(weights, first)


def suffixes(places: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct runs of 2 to ``length`` words from each word on, 0 after the end of a piece, and how often each occurs."""
    columns = [places]
    for _ in range(length - 1):
        columns.append(np.where(columns[-1] > 0, np.append(columns[-1][1:], 0), 0))
    keys = np.stack(columns)[:, columns[1] > 0]
    return merged(keys[:, np.lexsort(keys[::-1])], np.ones(keys.shape[1], np.int64)) if keys.shape[1] else (keys, keys[0])


def frequent_prefixes(keys: np.ndarray, weights: np.ndarray, least: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Pointers into the suffixes ``keys``, lengths and weights of all prefixes that weigh at least ``least``.

    Multikey quicksort in which all partitions of a round split at once.  ``keys`` has a
    row for each depth; a prefix ends before 0.
    """
    pointers = np.arange(keys.shape[1])
    sizes, depth = np.array([len(pointers)]), np.array([0])
    while len(pointers):
        part, first = np.repeat(np.arange(len(sizes)), sizes), np.cumsum(sizes) - sizes
        pivot = keys[depth, pointers[first + sizes // 2]]
        side = np.sign(keys[depth[part], pointers] - pivot[part]) + 1
        place = 3 * part + side
        split_sizes = np.bincount(place, minlength=3 * len(sizes))
        weight = np.bincount(place, weights[pointers], minlength=len(split_sizes)).astype(np.int64)
        begin, sorted_pointers = np.cumsum(split_sizes) - split_sizes, np.empty_like(pointers)
        for k in range(3):
            of_side, sizes_k = np.flatnonzero(side == k), split_sizes[k::3]
            shift = begin[k::3] - (np.cumsum(sizes_k) - sizes_k)
            sorted_pointers[np.arange(len(of_side)) + shift[part[of_side]]] = pointers[of_side]
        depth = np.repeat(depth, 3)
        depth[1::3] += 1
        equal = np.zeros(len(depth), bool)
        equal[1::3] = pivot > 0
        found = equal & (weight >= least)
        yield sorted_pointers[begin[found]], depth[found], weight[found]
        going_on = (weight >= least) & (depth < len(keys))
        going_on[1::3] &= pivot > 0
        pointers = sorted_pointers[np.repeat(going_on, split_sizes)]
        sizes, depth = split_sizes[going_on], depth[going_on]


def count_phrases(texts: DataFrame, words: DataFrame, most_words: int, least: int) -> DataFrame:
    """``lang``, ``phrase``, ``size`` (its words) and ``a`` of the phrases of 2 to ``most_words`` words that occur ``least`` times.

    A group gets the suffixes that begin with its pairs of words.  Pairs of two common words, a
    million at most, may have too many suffixes for one group.  Theirs are spread by all
    words, so that a group counts only those of full length, and once more for each
    smaller length, cut to it.
    """
    total = words.agg(F.sum("a")).first()[0] or 0
    often = words.groupBy("phrase").agg(F.sum("a").alias("a")).where(F.col("a") * COMMON > total)
    common = {r.phrase.encode() for r in often.collect()}  # fewer than COMMON
    groups, columns = max(1, math.ceil(total / GROUP)), [f"word{i}" for i in range(most_words)]

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for lang, places, known in by_language(batches):
            keys, weights = suffixes(places, most_words)
            digest, is_common = pd.util.hash_array(known, categorize=False), pd.Series(known).isin(common).to_numpy()
            spread = is_common[keys[0]] & is_common[keys[1]]
            parts = [(0, keys[:, ~spread], weights[~spread])]
            parts += [(n, *merged(keys[:n, spread], weights[spread])) for n in range(2, most_words + 1) if spread.any()]
            for only, keys, weights in parts:
                if not keys.shape[1]:
                    continue
                route = np.zeros(keys.shape[1], np.uint64)
                for row in keys[:only or 2]:
                    route = (route ^ digest[row]) * np.uint64(0x9E3779B97F4A7C15)
                    route ^= route >> np.uint64(32)
                group = (route % np.uint64(groups)).astype(np.int64)
                order = np.argsort(group, kind="stable")
                found, first = np.unique(group[order], return_index=True)
                cuts = list(zip(first, np.append(first[1:], len(order))))
                out = pd.DataFrame({"lang": lang, "group": found, "only": only, "n": [weights[order[a:b]] for a, b in cuts]})
                for i, column in enumerate(columns):
                    texts = known[keys[i, order]] if i < len(keys) else None
                    out[column] = [b" ".join(texts[a:b]) if i < len(keys) else None for a, b in cuts]
                yield out

    def count(group: pd.DataFrame) -> pd.DataFrame:
        only = group["only"].iat[0]
        parts = [split(list(group[c])) for c in columns[:only or None]]
        known = [p.dictionary.to_numpy(zero_copy_only=False) for p in parts]
        keys = np.stack([np.where(k == b"", 0, np.arange(1, len(k) + 1))[p.indices.to_numpy()] for k, p in zip(known, parts)])
        found = [(b" ".join(k[key - 1] for k, key in zip(known, keys[:size, pointer])).decode(), size, weight)
                 for some in frequent_prefixes(keys, np.concatenate(group["n"].to_list()), least)
                 for pointer, size, weight in zip(*some) if size == only or size > 1 and not only]
        return pd.DataFrame(found, columns=["phrase", "size", "a"]).assign(lang=group["lang"].iat[0])[["lang", "phrase", "size", "a"]]

    dealt = texts.mapInPandas(deal, "lang string, group bigint, only int, n array<bigint>, " + ", ".join(f"{c} binary" for c in columns))
    return dealt.groupBy("lang", "group", "only").applyInPandas(count, "lang string, phrase string, size int, a bigint")


def scored(phrases: DataFrame, counts: DataFrame) -> DataFrame:
    """Add ``l``, ``r`` and ``score`` of the cut of each phrase at which its parts are the least attached.

    The score is floor(1,000,000 a^2 / (l r)), where the phrase occurs a times, its first part l and the rest r times.
    """
    parts = F.split("phrase", " ")
    cut = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    cut = (cut.withColumn("first", F.array_join(F.slice(parts, 1, F.col("k")), " "))
           .withColumn("rest", F.array_join(F.slice(parts, F.col("k") + 1, F.col("size")), " ")))
    for part, name in (("first", "l"), ("rest", "r")):
        cut = cut.join(counts.select("lang", F.col("phrase").alias(part), F.col("a").alias(name)), ["lang", part])
    score = F.expr("(1000000 * cast(a as decimal(38, 0)) * a) div (cast(l as decimal(38, 0)) * r)")
    least = cut.groupBy("lang", "phrase", "size", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("x"))
    return least.select("lang", "phrase", "size", "a", "x.l", "x.r", "x.score")


def without_parts(phrases: DataFrame, share: int) -> DataFrame:
    """``phrases`` but for those inside a longer one that occurs at least ``share`` percent as often."""
    parts, size = F.split("phrase", " "), F.col("size")
    inner = F.flatten(F.transform(F.sequence(F.lit(2), size - 1), lambda n: F.transform(
        F.sequence(F.lit(1), size - n + 1), lambda i: F.array_join(F.slice(parts, i, n), " "))))
    longer = (phrases.where("size > 2").select("lang", F.explode(inner).alias("phrase"), F.col("a").alias("_longer"))
              .groupBy("lang", "phrase").agg(F.max("_longer").alias("_longer")))
    return phrases.join(longer, ["lang", "phrase"], "left").where(
        F.col("_longer").isNull() | (100 * F.col("_longer") < share * F.col("a"))).drop("_longer")


def collocations(docs: DataFrame, most_words: int = 3, least: int = 10, share: int = 50, k: int = 2000) -> DataFrame:
    """The ``k`` best phrases of every language: lang, rank, phrase, a, l, r, n and score.

    ``docs`` has ``lang`` (null: ``und``) and ``text`` (null: no words).  A phrase has 2 to ``most_words``
    words within a piece of text and occurs ``a`` times, ``least`` or more; ``n`` is the number of
    words in its language.  One that mostly occurs within a longer phrase (``share`` percent)
    gives way to that.  Whole texts count, repeated rows as often as they occur.  An
    empty table has no phrases.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    words = saved(count_words(texts))
    phrases = saved(count_phrases(texts, words, most_words, least))
    counts = words.where(F.col("a") >= least).unionByName(phrases.drop("size"))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = scored(without_parts(phrases, share), counts).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.join(words.groupBy("lang").agg(F.sum("a").alias("n")), "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def run_mine_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 best collocations of every language of the documents."""
    return collocations(read(spark, tables_dir, "documents"))
