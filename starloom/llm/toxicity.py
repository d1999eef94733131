"""Severity of toxic language by cumulative-link ordinal regression.

Grades are ordered: 0 clean, 1 mild, 2 severe.  One weight per feature serves all
grades; only the thresholds between grades differ:
P(grade <= k) = sigmoid(threshold_k - sum of the weights of the features present).
Features are words and beginnings of words, so inflected and invented forms of an
insult count too.  The score of a document is its expected grade.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StructField, StructType

from starloom.llm.common import read, saved, slices

WORDS = re.compile(r"\w+")
BEGINNINGS = (4, 5, 6)


def features(text: str | None) -> set[str]:
    """The distinct lower-case words of ``text`` and the beginnings of longer ones, marked by a hyphen."""
    words = set(WORDS.findall(text.lower())) if text else set()
    return words.union(*({w[:n] + "-" for w in words if len(w) > n} for n in BEGINNINGS))


@dataclass
class SeverityModel:
    weights: dict[str, float]
    thresholds: np.ndarray

    def at_least(self, present: list[set[str]]) -> np.ndarray:
        """P(grade >= 1), P(grade >= 2), ... for each set of features."""
        total = np.array([sum(self.weights[f] for f in p) for p in present], float)
        return 1 / (1 + np.exp(self.thresholds[None, :] - total[:, None]))


def fit_grades(present: list[list[int]], grades: np.ndarray, n_features: int, penalty: float = 3e-5,
               steps: int = 600) -> tuple[np.ndarray, np.ndarray]:
    """Weights and thresholds of greatest penalised likelihood, by gradient steps with momentum (Adam).

    Features are chosen for being typical of toxic texts, so no weight may be negative.
    """
    rows = np.repeat(np.arange(len(present)), [len(p) for p in present])
    cols = np.fromiter((f for p in present for f in p), int, len(rows))
    n, gaps = len(present), int(grades.max())
    # thresholds are the first one plus positive gaps, which keeps them in order
    x = np.concatenate([np.zeros(n_features), [1.0], np.zeros(gaps - 1)])
    m, v = np.zeros_like(x), np.zeros_like(x)
    at = np.arange(n)
    for step in range(1, steps + 1):
        weights, jumps = x[:n_features], np.exp(x[n_features + 1:])
        thresholds = x[n_features] + np.concatenate([[0.0], np.cumsum(jumps)])
        total = np.bincount(rows, weights[cols], n)
        below = np.pad(1 / (1 + np.exp(total[:, None] - thresholds)), ((0, 0), (1, 1)), constant_values=(0, 1))
        slope = below * (1 - below)
        p = np.maximum(below[at, grades + 1] - below[at, grades], 1e-12)
        upper, lower = slope[at, grades + 1] / p, slope[at, grades] / p
        by_threshold = np.bincount(grades, -upper, gaps + 1)[:gaps] + np.bincount(grades, lower, gaps + 1)[1:]
        later = np.cumsum(by_threshold[::-1])[::-1]
        g = np.concatenate([np.bincount(cols, (upper - lower)[rows], n_features), later[:1], later[1:] * jumps]) / n
        g[:n_features] += penalty * weights
        m, v = 0.9 * m + 0.1 * g, 0.999 * v + 0.001 * g * g
        x = x - 0.05 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
        x[:n_features] = np.maximum(x[:n_features], 0)
    return x[:n_features], x[n_features] + np.concatenate([[0.0], np.cumsum(np.exp(x[n_features + 1:]))])


def labelled_sample(docs: DataFrame, labels: DataFrame, most_labelled: int) -> DataFrame:
    """Text and label (1 toxic, 0 clean) of up to ``most_labelled`` documents, half of them toxic if there are as many.

    Rows are taken in the order of a hash of their id.  Equal texts count once.
    """
    known = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("_toxic"))
    half = [known.where(F.col("_toxic") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_labelled // 2)
            for k in (0, 1)]
    # at most `most_labelled` pairs of numbers
    return (docs.select("doc_id", "text").join(F.broadcast(half[0].union(half[1])), "doc_id")
            .groupBy("text").agg(F.max("_toxic").alias("toxic")))


def telling_features(sample: DataFrame, most: int) -> list[str]:
    """Up to ``most`` features that are far more frequent in toxic texts, the most telling first.

    Each stands in five toxic texts at least: of rarer ones many do so by chance, and a long text has some of those.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: dict[str, list[int]] = defaultdict(lambda: [0, 0])
        for batch in batches:
            for text, toxic in zip(batch["text"], batch["toxic"]):
                for f in features(text):
                    found[f][int(toxic)] += 1
            if len(found) > 1_000_000:
                yield pd.DataFrame([(f, *n) for f, n in found.items()], columns=["feature", "clean", "toxic"])
                found.clear()
        yield pd.DataFrame([(f, *n) for f, n in found.items()], columns=["feature", "clean", "toxic"])

    size = sample.agg(F.count_if(F.col("toxic") == 0).alias("_n0"), F.count_if(F.col("toxic") == 1).alias("_n1"))
    counts = (sample.mapInPandas(count, "feature string, clean bigint, toxic bigint").groupBy("feature")
              .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).where("toxic >= 5"))
    toxic, clean = (F.col("toxic") + 0.5) / (F.col("_n1") + 1), (F.col("clean") + 0.5) / (F.col("_n0") + 1)
    ranked = (counts.join(F.broadcast(size)).where((toxic > 4 * clean) & (toxic > 0.01))
              .orderBy((toxic * F.log(toxic / clean)).desc(), "feature").limit(most))
    return [r.feature for r in ranked.select("feature").collect()]


def fit_severity(docs: DataFrame, labels: DataFrame, most_labelled: int = 20_000, most_features: int = 500,
                 severe_insults: int = 3) -> SeverityModel | None:
    """Fit the model on a bounded sample of labelled documents; None without labels of both kinds.

    The labels tell toxic from clean only.  A toxic document is graded severe when at
    least ``severe_insults`` distinct words are among the telling toxic ones.  Like the
    model's sum this counts words whatever the length of the text; grades by their share
    would push the weights down until a single insult no longer makes a text toxic.
    """
    sample = saved(labelled_sample(docs, labels, most_labelled))
    chosen = telling_features(sample, most_features)
    number = {f: i for i, f in enumerate(chosen)}

    def locate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [features(t) for t in batch["text"]]
            yield pd.DataFrame({"toxic": batch["toxic"],
                                "present": [sorted(number[f] for f in x if f in number) for x in found]})

    rows = sample.mapInPandas(locate, "toxic int, present array<int>").toPandas()
    toxic = rows["toxic"].to_numpy(int)
    if not chosen or not 0 < toxic.sum() < len(toxic):
        return None
    present = rows["present"].tolist()
    hits = np.array([np.bincount(p, minlength=len(chosen)) for p in (
        np.concatenate([p for p, t in zip(present, toxic) if t == k]).astype(int) for k in (0, 1))])
    insults = {i for i, f in enumerate(chosen) if f[-1] != "-" and hits[1, i] > 20 * hits[0, i]}
    grades = toxic + (toxic & (np.array([sum(i in insults for i in p) for p in present]) >= severe_insults))
    weights, thresholds = fit_grades(present, grades, len(chosen))
    return SeverityModel({f: float(w) for f, w in zip(chosen, weights)}, thresholds)


def score_severity(docs: DataFrame, model: SeverityModel | None, threshold: float = 0.5) -> DataFrame:
    """Add ``toxicity`` (expected grade) and ``toxic`` (P(grade >= 1) reaches ``threshold``) to ``docs``.

    Null and empty texts have no features and score like harmless ones.  Without a
    model nothing is toxic.  Input columns of these names are replaced.
    """
    docs = docs.drop("toxicity", "toxic")
    if model is None:
        return docs.withColumns({"toxicity": F.lit(0.0), "toxic": F.lit(False)})
    known = set(model.weights)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in slices(batch, "text"):
                grades = model.at_least([features(t) & known for t in part["text"]])
                yield part.assign(toxicity=grades.sum(axis=1), toxic=grades[:, 0] >= threshold)

    return docs.mapInPandas(score, StructType([
        *docs.schema.fields, StructField("toxicity", DoubleType()), StructField("toxic", BooleanType())]))


def run_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected severity of every document and whether it counts as toxic."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    model = fit_severity(docs, read(spark, tables_dir, "labels"))
    return score_severity(docs, model).select("doc_id", "toxicity", "toxic")
