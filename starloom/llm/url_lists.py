"""Filtering web captures by dated URL lists, as the lists stood when a page was fetched.

A list is a history of statements: at some time an entry was added to it or removed.
Statements become validity intervals, and every capture is judged by the entries that
were valid at its own time, so a later change of a list never rewrites the past.

An entry is a host (``example.org`` covers its subdomains too) or a host with the beginning
of a path (``example.org/shop`` covers ``/shop`` and ``/shop/cart``, not ``/shopping``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MOST_LABELS = 127  # a host name of 253 characters has no more parts


def host_of(url: Column) -> Column:
    """The lower-case host of a URL without user, port and final dot; empty if there is none."""
    return F.lower(F.regexp_extract(url, r"^(?i:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:@]+?)\.?(?::\d*)?(?:[/?#]|$)", 1))


def path_of(url: Column) -> Column:
    """The path of a URL without query, fragment and final slashes."""
    return F.regexp_extract(url, r"^(?i:[a-z][a-z0-9+.-]*:)?//[^/?#]*([^?#]*?)/*(?:[?#]|$)", 1)


def entry_keys(url: Column) -> Column:
    """All entries that would cover ``url``: its host and the domains above, and the host with each beginning of the path."""
    labels, steps = F.split(host_of(url), r"\."), F.split(path_of(url), "/")
    domains = F.transform(F.sequence(F.lit(1), F.least(F.size(labels), F.lit(MOST_LABELS))),
                          lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    folders = F.transform(F.sequence(F.lit(1), F.size(steps)),
                          lambda n: F.concat(host_of(url), F.array_join(F.slice(steps, 1, n), "/")))
    return F.when(host_of(url) != "", F.array_distinct(F.concat(domains, folders)))


def validity_intervals(statements: DataFrame) -> DataFrame:
    """``entry``, ``verdict``, ``valid_from`` and ``valid_to`` (null while still valid) from dated statements.

    ``statements`` has ``entry``, ``verdict`` ('block' or 'allow' when added, null when
    removed) and ``stated_at``.  Each statement holds until the next one on its entry.  Of
    several at one time 'block' counts before 'allow' and that before a removal.  Statements
    without entry or time are left out.
    """
    entry = F.rtrim(F.col("entry"), F.lit("/"))
    host = F.regexp_extract(entry, "^[^/]*", 0)  # in any case, unlike the path
    rank = F.when(F.col("verdict") == "block", 2).when(F.col("verdict") == "allow", 1).otherwise(0)
    one_each = (statements.where("entry is not null and stated_at is not null")
                .groupBy(F.concat(F.lower(host), F.regexp_extract(entry, "(?s)^[^/]*(.*)", 1)).alias("entry"), F.col("stated_at").alias("valid_from"))
                .agg(F.max_by("verdict", rank).alias("verdict")))
    later = F.lead("valid_from").over(Window.partitionBy("entry").orderBy("valid_from"))
    return one_each.withColumn("valid_to", later).where("verdict is not null")


def judge_captures(captures: DataFrame, statements: DataFrame) -> DataFrame:
    """Add ``blocked`` and ``entry``, the deciding entry, to ``captures`` (``url``, ``fetched_at``).

    Of the entries valid at the time of a capture the longest decides.  A capture without
    a valid entry, url or time isn't blocked and has a null entry.  Input columns of these
    names are replaced; repeated rows are judged alike and all stay.

    Each distinct (url, time) is judged once.  A host with very many captures meets its
    entries in an equi-join, whose large partitions adaptive execution splits.
    """
    rows = captures.drop("blocked", "entry")
    asked = (rows.select("url", "fetched_at").where("url is not null and fetched_at is not null").distinct()
             .select("url", "fetched_at", F.explode(entry_keys(F.col("url"))).alias("entry")))
    valid = (F.col("fetched_at") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("fetched_at") < F.col("valid_to")))
    decided = (asked.join(validity_intervals(statements), "entry").where(valid)
               .groupBy("url", "fetched_at")
               .agg(F.max(F.struct(F.char_length("entry").alias("length"), "entry", "verdict")).alias("_by"))
               .select(F.col("url").alias("_url"), F.col("fetched_at").alias("_at"), "_by"))
    return (rows.join(decided, (rows["url"] == F.col("_url")) & (rows["fetched_at"] == F.col("_at")), "left")
            .select(*[rows[f"`{c}`"] for c in rows.columns],
                    F.coalesce(F.col("_by.verdict") == "block", F.lit(False)).alias("blocked"),
                    F.col("_by.entry").alias("entry")))
