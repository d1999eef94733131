"""Licenses that texts name or quote.

Some licenses are recognised by a short phrase.  Others are found by their notices, which
get reworded and cut: a notice counts as quoted if a block of text holds at least a given
share of its distinct words.  An exact set-similarity join finds every such block without
comparing each with each notice:

* Words are ordered by their frequency in all texts, rarest first.
* Prefix filter: a notice of n words of which m are needed must share one of its n - m + 1
  rarest words with the block.
* Length filter: the block holds at least m words of notices.
* Positional filter: what comes after the shared word in both orders still suffices for m.
"""

from __future__ import annotations

import math
import re
from collections.abc import Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.common import let, read

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"  # in lower case: letters, digits and all that isn't ASCII

PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# Notices as their publishers word them.
NOTICES = {
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
    "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software": "mit",
    "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance "
    "with the License. You may obtain a copy of the License at": "apache-2",
    "This work is licensed under the GNU General Public License": "gnu-gpl",
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
    "License as published by the Free Software Foundation": "gnu-gpl",
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met": "bsd",
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
    "granted, provided that the above copyright notice and this permission notice appear in all copies": "isc",
    "This Source Code Form is subject to the terms of the Mozilla Public License": "mpl",
    "This work is licensed under a Creative Commons Attribution International License": "creative-commons",
    "This is free and unencumbered software released into the public domain": "unlicense",
}


def license_words(text: Column) -> Column:
    """The words of ``text`` with A-Z in lower case; a null text has none."""
    return F.regexp_extract_all(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), F.lit(WORD), F.lit(0))


def starts(words: Column, phrase: str) -> Column:
    """Where in ``words`` those of ``phrase`` stand one after the other, from 0."""
    wanted = phrase.split()
    present = reduce(and_, (F.array_contains(words, word) for word in wanted))
    every = F.sequence(F.lit(0), F.size(words) - len(wanted))
    found = F.filter(every, lambda i: reduce(and_, (F.get(words, i + k) == word for k, word in enumerate(wanted))))
    return F.when(present & (F.size(words) >= len(wanted)), found).otherwise(F.array().cast("array<int>"))


def phrase_places(text: Column, phrases: Mapping[str, str]) -> Column:
    """A struct: ``n_words``, all places (``starts``) of the ``phrases`` in ``text``, and their ``labels``."""
    def found(words: Column) -> Column:
        each = F.array(*[F.struct(F.lit(label).alias("label"), starts(words, phrase).alias("starts"))
                         for phrase, label in phrases.items()])
        return F.struct(F.size(words).cast("bigint").alias("n_words"),
                        let(each, lambda e: F.struct(
                            F.flatten(F.transform(e, lambda x: x["starts"])).alias("starts"),
                            F.transform(F.filter(e, lambda x: F.size(x["starts"]) > 0), lambda x: x["label"]).alias("labels"))).alias("p"))

    return let(license_words(text), found)


def frequencies(docs: DataFrame, vocabulary: list[str]) -> dict[str, int]:
    """In how many rows each word of ``vocabulary`` occurs."""
    present = F.array_distinct(F.filter(license_words(F.col("text")), lambda w: w.isin(vocabulary)))
    counts = docs.select(F.explode(present).alias("word")).groupBy("word").count()
    return {word: 0 for word in vocabulary} | {r["word"]: r["count"] for r in counts.collect()}


def quoted_notices(docs: DataFrame, notices: Mapping[str, str] = NOTICES, share: float = 0.8) -> DataFrame:
    """``label`` and ``containment`` of each notice found in a row of ``docs``, with the row's key columns.

    ``docs`` has ``text``; all other columns are the key.  Blocks are runs of words twice to four times
    as long as the notice that overlap by half, so any quoted passage lies whole in one.
    """
    split = [(label, re.findall("[a-z0-9]+", text.lower())) for text, label in notices.items()]
    vocabulary = sorted({word for _, words in split for word in words})
    seen = frequencies(docs, vocabulary)
    order = sorted(vocabulary, key=lambda word: (seen[word], word))
    rank = {word: i for i, word in enumerate(order, 1)}
    index = []
    for label, words in split:
        ranks = sorted({rank[word] for word in words})
        need, length = math.ceil(share * len(ranks)), 1 << math.ceil(math.log2(2 * len(words)))
        index += [(length, ranks[i], i, label, need, ranks) for i in range(len(ranks) - need + 1)]
    names = ("length", "word", "place", "label", "need", "notice")
    rows = [F.struct(*[(F.array(*map(F.lit, v)) if isinstance(v, list) else F.lit(v)).alias(n) for n, v in zip(names, row)])
            for row in index]
    prefixes = docs.sparkSession.range(1).select(F.inline(F.array(*rows)))  # as small as the given notices

    def blocks(words: Column) -> Column:
        ranks = F.transform(words, lambda w: F.array_position(F.array(*map(F.lit, order)), w).cast("int"))
        every = lambda ranks, n: F.transform(
            F.sequence(F.lit(0), F.greatest(F.size(ranks) - n // 2 - 1, F.lit(0)), F.lit(n // 2)),
            lambda i: F.struct(F.lit(n).alias("length"), F.sort_array(F.array_distinct(F.filter(F.slice(ranks, i + 1, n), lambda r: r > 0))).alias("block")))
        cut = let(ranks, lambda r: F.concat(*[every(r, n) for n in sorted({row[0] for row in index})]))
        rare = sorted({order[row[1] - 1] for row in index})
        return F.when(F.exists(words, lambda w: w.isin(rare)), cut)

    key = [c for c in docs.columns if c != "text"]
    cut = docs.select(*key, F.inline(let(license_words(F.col("text")), blocks)))
    shared = cut.select(*key, "length", "block", F.posexplode("block").alias("at", "word")).join(F.broadcast(prefixes), ["length", "word"])
    left = lambda words, at: F.size(words) - F.col(at)
    both = F.size(F.array_intersect("block", "notice"))
    return (shared.where((F.size("block") >= F.col("need")) & (F.least(left("notice", "place"), left("block", "at")) >= F.col("need")))
            .withColumn("both", both).where("both >= need")
            .select(*key, "label", (F.col("both") / F.size("notice")).alias("containment")))


def scan_licenses(docs: DataFrame, phrases: Mapping[str, str] = PHRASES, notices: Mapping[str, str] = NOTICES) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): the licenses that its text names or quotes.

    ``n_words`` counts its words, ``n_base`` the places of ``phrases``, ``first_word`` and ``last_word`` are the
    first and last of these (null without any).  ``base_labels`` come from phrases, ``labels`` from phrases and
    notices, sorted and joined by commas.  ``score`` is the largest share of a notice that a block
    holds, 1 with a phrase, 0 without either.  Null and empty texts have no words and no labels.
    Repeated rows each get their result; ids may be null or repeat.
    """
    keyed = docs.select("doc_id", F.xxhash64("text").alias("_text"), "text")
    quoted = (quoted_notices(keyed, notices).groupBy("doc_id", "_text")
              .agg(F.collect_set("label").alias("quoted"), F.max("containment").alias("containment"))
              .select(F.col("doc_id").alias("_id"), F.col("_text").alias("_same"), "quoted", "containment"))
    based = keyed.select("doc_id", "_text", F.inline(F.array(phrase_places(F.col("text"), phrases))))
    joined = based.join(quoted, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_text") == F.col("_same")), "left")
    base, places = F.col("p.labels"), F.col("p.starts")
    text_of = lambda labels: F.array_join(F.sort_array(F.array_distinct(labels)), ",")
    return joined.select(
        "doc_id", "n_words", F.size(places).cast("bigint").alias("n_base"),
        F.array_min(places).cast("bigint").alias("first_word"), F.array_max(places).cast("bigint").alias("last_word"),
        text_of(base).alias("base_labels"),
        text_of(F.concat(base, F.coalesce("quoted", F.array().cast("array<string>")))).alias("labels"),
        F.when(F.size(base) > 0, 1.0).otherwise(F.coalesce("containment", F.lit(0.0))).alias("score"))


def run_scan_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licenses that every document names or quotes."""
    return scan_licenses(read(spark, tables_dir, "documents").select("doc_id", "text"))
