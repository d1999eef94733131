"""Quality rules whose cutoffs carry a guarantee against rejecting good documents.

A rule rejects a document when one signal of its text lies above a cutoff.
Cutoffs are not set by hand.  In an order fixed beforehand they grow stricter step by
step, one rule at a time, and each step rejects all that the steps before it do.  For every
stratum (language by default) the steps are tested on labelled holdout documents: one is
certified only if an exact binomial test shows that all rules together reject at most
the allowed share of the good documents.  The first step to fail ends the tests, which
is why their number costs no confidence; only that of the strata does.  Of the certified
steps a stratum takes the one that best tells labelled good from bad documents.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.llm.common import WORD, let, read, saved, stored, words

WINDOW = 8

# Candidate cutoffs of each rule, fixed before any label is seen.
CUTOFFS = {
    "symbols_per_word": (0.02, 0.05, 0.1, 0.2, 0.4, 0.8),
    "marks_per_word": (0.1, 0.2, 0.4, 0.8),
    "capitals_per_word": (0.1, 0.2, 0.4, 0.6, 0.8),
    "repeat_share": (0.05, 0.1, 0.2, 0.3, 0.5),
    "duplicate_line_share": (0.1, 0.2, 0.3, 0.5),
}

# The cutoffs in the order of the tests: the loosest of each rule, then the next stricter ones.
STEPS = [(rule, sorted(cutoffs, reverse=True)[i]) for i in range(max(map(len, CUTOFFS.values())))
         for rule, cutoffs in CUTOFFS.items() if i < len(cutoffs)]


def repeated_words(tokens: Column) -> Column:
    """Number of words inside ``WINDOW``-word windows that occur twice or more in ``tokens``.

    Windows are compared by 64-bit hashes.  Only texts that do repeat a window pay
    for sorting; there the covered words follow from the distances between the
    starts of repeated windows.
    """
    def covered(hashes: Column) -> Column:
        marked = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def repeats(rows: Column) -> Column:
            same = lambda x, at: F.coalesce(F.get(rows, at)["h"] == x["h"], F.lit(False))
            return F.filter(rows, lambda x, at: same(x, at - 1) | same(x, at + 1))

        starts = F.sort_array(F.transform(let(marked, repeats), lambda x: x["i"]))
        steps = let(starts, lambda s: F.transform(
            s, lambda p, at: F.least(F.lit(WINDOW), p - F.coalesce(F.get(s, at - 1), F.lit(-WINDOW)))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(
            F.aggregate(steps, F.lit(0), lambda total, x: total + x))

    def windows(hashed: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(hashed) - WINDOW),
                           lambda i: F.xxhash64(*[F.get(hashed, i + k) for k in range(WINDOW)]))

    hashed = F.transform(tokens, lambda w: F.xxhash64(w))
    return F.when(F.size(tokens) <= WINDOW, F.lit(0)).otherwise(let(let(hashed, windows), covered))


def text_signals(text: Column) -> Column:
    """A struct of counts over the whole ``text``; a null text counts as an empty one."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    return F.struct(
        let(words(text), lambda w: F.struct(
            F.size(w).cast("bigint").alias("n_words"),
            F.aggregate(w, F.lit(0).cast("bigint"), lambda n, x: n + F.char_length(x)).alias("word_chars"),
            repeated_words(w).cast("bigint").alias("n_repeat_words"))).alias("w"),
        let(lines, lambda x: F.struct(
            F.size(x).alias("n_lines"),
            (F.size(x) - F.size(F.array_distinct(x))).cast("bigint").alias("n_dup_lines"))).alias("l"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("bigint").alias("n_symbols"),
        F.regexp_count(text, F.lit(r"[!?=+~^_\\{}\[\]@]")).alias("n_marks"),
        F.regexp_count(text, F.lit(r"\p{Lu}{2,}")).alias("n_capitals"))


def measured(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with their signals in the struct column ``_signals``, each text read once."""
    return docs.withColumn("_signals", F.explode(F.array(text_signals(F.col(text)))))


def rule_values(signals: Column) -> dict[str, Column]:
    """The value that each rule compares with its cutoff."""
    n_words = F.greatest(signals["w"]["n_words"], F.lit(1))
    return {
        "symbols_per_word": signals["n_symbols"] / n_words,
        "marks_per_word": signals["n_marks"] / n_words,
        "capitals_per_word": signals["n_capitals"] / n_words,
        "repeat_share": signals["w"]["n_repeat_words"] / n_words,
        "duplicate_line_share": signals["l"]["n_dup_lines"] / F.greatest(signals["l"]["n_lines"], F.lit(1)),
    }


def log_binomial_cdf(k: Column, n: Column, p: float) -> Column:
    """ln P(X <= k) for X ~ Binomial(n, p), summed term by term on the log scale."""
    first = n * math.log1p(-p)

    def add(at: Column, i: Column) -> Column:
        term = at["term"] + F.log((n - i + 1) / i) + math.log(p / (1 - p))
        high, low = F.greatest(at["total"], term), F.least(at["total"], term)
        return F.struct(term.alias("term"), (high + F.log1p(F.exp(low - high))).alias("total"))

    steps = F.filter(F.sequence(F.lit(0).cast("bigint"), k), lambda i: i > 0)
    return F.aggregate(steps, F.struct(first.alias("term"), first.alias("total")), add, lambda at: at["total"])


def rejecting_steps(signals: Column) -> Column:
    """The numbers of the steps whose own cutoff a document exceeds, ascending."""
    values = rule_values(signals)
    return F.array_compact(F.array(*[F.when(values[rule] > cutoff, F.lit(i)) for i, (rule, cutoff) in enumerate(STEPS)]))


def certified_steps(labelled: DataFrame, most_rejected: float = 0.05, miss: float = 0.05) -> DataFrame:
    """The last certified ``step`` that each ``stratum`` uses.

    ``labelled`` has ``stratum``, ``good`` (boolean) and ``_signals``.  With probability 1 - ``miss`` the
    rules reject at most ``most_rejected`` of the good documents of every stratum.  A later step
    rejects no fewer good documents, so its test passes only if all before it do.  Strata
    with too few labels to certify anything get no row.
    """
    first = F.array_min(rejecting_steps(F.col("_signals"))).alias("step")
    counts = labelled.select("stratum", "good", first).groupBy("stratum", "step").agg(
        F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad"))
    every, so_far = Window.partitionBy("stratum"), Window.partitionBy("stratum").orderBy(F.col("step").asc_nulls_last())
    tested = counts.select("stratum", "step", *[F.sum(kind).over(w).alias(name) for kind, w, name in (
        ("good", every, "n_good"), ("bad", every, "n_bad"), ("good", so_far, "good_hit"), ("bad", so_far, "bad_hit"))])
    strata = labelled.select("stratum").distinct().agg(F.count(F.lit(1)).alias("n_strata"))
    gain = F.col("bad_hit") / F.col("n_bad") - F.col("good_hit") / F.col("n_good")
    # `strata` is a single row
    return (tested.join(F.broadcast(strata))
            .where("step IS NOT NULL AND n_bad > 0 AND n_good > 0").where(F.col("good_hit") < F.col("n_good") * most_rejected)
            .where(log_binomial_cdf(F.col("good_hit"), F.col("n_good"), most_rejected) <= math.log(miss) - F.log("n_strata"))
            .withColumn("gain", gain).where("gain > 0")
            .groupBy("stratum").agg(F.max_by("step", F.struct("gain", -F.col("step"))).alias("step")))


def with_failed_rules(docs: DataFrame, steps: DataFrame, stratum: Column) -> DataFrame:
    """Add ``_failed``, the names of the rules that reject a measured document (empty if none)."""
    # Certifying a step takes about a hundred labelled good documents, which bounds the strata that have one
    # to a small part of the labels.  Broadcast, they spare the documents a shuffle onto a few languages.
    given = steps.select(F.col("stratum").alias("_stratum"), F.col("step").alias("_step"))
    rules = F.array(*[F.lit(rule) for rule, _ in STEPS])
    used = F.filter(rejecting_steps(F.col("_signals")), lambda i: i <= F.col("_step"))
    failed = F.array_sort(F.array_distinct(F.transform(used, lambda i: rules[i])))
    return (docs.join(F.broadcast(given), stratum.eqNullSafe(F.col("_stratum")), "left")
            .withColumn("_failed", F.coalesce(failed, F.array().cast("array<string>"))).drop("_stratum", "_step"))


def labelled_rows(docs: DataFrame, labels: DataFrame, stratum: str) -> DataFrame:
    """The rows of all documents with a quality label (1 good, 0 bad), with ``stratum`` and ``good``.

    Rows without an id or a label and documents with contradictory labels are left out.
    """
    known = (labels.where("doc_id is not null and quality is not null").groupBy("doc_id")
             .agg(F.min("quality").alias("_low"), F.max("quality").alias("_high")).where("_low = _high")
             .select("doc_id", (F.col("_low") == 1).alias("good")))
    return docs.withColumn("stratum", F.col(stratum)).join(known, "doc_id")


def repetitive(signals: Column, most: int = 30) -> Column:
    """Whether more than ``most`` percent of the words stand in repeated runs of words."""
    return 100 * signals["w"]["n_repeat_words"] > most * signals["w"]["n_words"]


def keep_good_documents(docs: DataFrame, labels: DataFrame, stratum: str = "lang", most_repeated: int = 100) -> DataFrame:
    """The rows of ``docs`` that no certified rule rejects, columns unchanged.

    The certified rules come from labelled rows of ``docs``.  Texts with more than ``most_repeated`` percent
    of their words in repeated runs go in any case.  Null and empty texts have no
    signals and stay; a null stratum counts as a stratum of its own.  Whole texts count,
    however long.  Repeated rows are judged alike.  An empty table stays empty.
    """
    # stored with their texts, documents are measured once, and matching them with the labels moves no text
    rows = stored(measured(docs))
    steps = saved(certified_steps(labelled_rows(rows.select("doc_id", stratum, "_signals"), labels, stratum)))
    good = (F.size("_failed") == 0) & ~repetitive(F.col("_signals"), most_repeated)
    return with_failed_rules(rows, steps, F.col(stratum)).where(good).select(*[f"`{c}`" for c in docs.columns])


def run_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Base counts of every document, whether it fails the base rules, and whether it is kept."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "lang", "text")
    signals = saved(measured(docs).select("doc_id", "lang", "_signals"))
    steps = certified_steps(labelled_rows(signals, read(spark, tables_dir, "labels"), "lang"))
    w, s = F.col("_signals.w"), F.col("_signals")
    base_failed = (w["n_words"] < 20) | repetitive(s)
    return with_failed_rules(signals, steps, F.col("lang")).select(
        "doc_id", w["n_words"].alias("n_words"), w["word_chars"].alias("word_chars"), s["n_symbols"].alias("n_symbols"),
        s["l"]["n_dup_lines"].alias("n_dup_lines"), w["n_repeat_words"].alias("n_repeat_words"),
        base_failed.alias("base_failed"), (~base_failed & (F.size("_failed") == 0)).alias("kept"),
        F.col("_failed").alias("failed_rules"))
