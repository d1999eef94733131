"""Preparing a text corpus for training: harmful and poor documents and near copies go, sources are mixed, texts encoded.

``run(spark, tables_dir)`` applies ``STAGES`` to the table ``documents``.  Every stage's
result is written as Parquet to the shared folder of the cluster, and the next one reads it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.common import read
from starloom.llm.mixing import mix_documents
from starloom.llm.near_copies import drop_near_copies
from starloom.llm.pieces import encode_documents
from starloom.llm.quality_rules import keep_good_documents
from starloom.llm.toxicity import fit_severity, score_severity
from starloom.session import scratch_path


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    model = fit_severity(docs, read(spark, tables_dir, "labels"))
    return score_severity(docs, model).where(~F.col("toxic")).select(docs.columns)


def drop_poor(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return keep_good_documents(docs, read(spark, tables_dir, "labels"), most_repeated=30)


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return drop_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return mix_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode_documents(docs, model_file).select("doc_id", "source", "ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", drop_poor),
    ("near copies", drop_copies),
    ("source mix", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The encoded training documents: doc_id, source and token ids, repeated as the mix asks."""
    docs = read(spark, tables_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, f"corpus-{name.replace(' ', '-')}")
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
