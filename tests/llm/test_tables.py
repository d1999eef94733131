"""Sharding, mixing, quality rules, toxicity, encoding and URL lists on small made-up rows."""

import os
from datetime import datetime
from random import Random

import pytest
import sentencepiece
from pyspark.sql import functions as F

from starloom.llm.mixing import mix_documents, source_targets
from starloom.llm.pieces import encode_documents
from starloom.llm.quality_rules import certified_steps, keep_good_documents, labelled_rows, measured
from starloom.llm.sharding import shard_rows
from starloom.llm.toxicity import fit_severity, score_severity
from starloom.llm.url_lists import judge_captures

DOCS = "doc_id bigint, text string, source string, lang string, n_words int"
ODD = [(1, None, None, None, 1), (2, "", "a", "en", 1), (3, "x " * 50_000, "a", "en", 1), (3, "x " * 50_000, "a", "en", 1),
       (None, "one\ntwo\n", "b", None, 1)]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(ODD, DOCS)


def test_shards_are_even_and_reproducible(spark, odd):
    docs = spark.range(1000).selectExpr("id AS doc_id", "id % 3 AS slot").unionByName(
        spark.range(500).selectExpr("0L AS doc_id", "0L AS slot"))
    rows = sorted(map(tuple, shard_rows(docs, 8).select("shard", "slot").collect()))
    sizes = [sum(s == k for s, _ in rows) for k in range(8)]
    assert max(sizes) - min(sizes) <= 1 and rows == [(k, i) for k in range(8) for i in range(sizes[k])]
    place = lambda d: sorted(map(tuple, shard_rows(d, 8).select("doc_id", "shard", "slot").collect()))
    assert place(docs) == place(docs.repartition(5))
    assert shard_rows(odd, 3).count() == 5 and shard_rows(odd.limit(0), 3).count() == 0


def test_targets_stop_at_three_times_the_source(spark, odd):
    sized = spark.createDataFrame([("a", 10), ("b", 500), ("c", 500), (None, 90)], "source string, size bigint")
    rows = {r["source"]: r["target"] for r in source_targets(sized).collect()}
    # weights 5, 2, 1, 5: a stops at 30 and the null source at 270; b and c share the rest 2 to 1
    assert rows == pytest.approx({"a": 30, None: 270, "b": 800 * 2 / 3, "c": 800 / 3})
    mixed = mix_documents(odd)
    assert mixed.columns == odd.columns and mixed.where("doc_id = 3").count() in (2, 3, 4, 5, 6)
    assert mix_documents(odd.limit(0)).count() == 0


def test_quality_signals_and_certified_rules(spark, odd):
    window = " ".join(f"w{i}" for i in range(8))
    s = measured(spark.createDataFrame([(1, f"{window} # z\n{window}\n{window}", "s", "en", 1)], DOCS)).first()["_signals"]
    assert (s["w"]["n_words"], s["w"]["n_repeat_words"], s["l"]["n_dup_lines"], s["n_symbols"]) == (26, 24, 1, 1)
    good = spark.range(4000).selectExpr("id AS doc_id", "concat('plain words ', id, ' of text') AS text")
    bad = spark.range(4000, 4400).selectExpr("id AS doc_id", "concat('bad### words### ', id, '$$$') AS text")
    docs = good.unionAll(bad).withColumn("lang", F.lit("en"))
    labels = docs.selectExpr("doc_id", "int(doc_id < 4000) AS quality").where("doc_id % 2 = 0")
    kept = keep_good_documents(docs, labels)
    assert kept.count() == 4000 and kept.agg(F.max("doc_id")).first()[0] == 3999
    assert keep_good_documents(odd, labels.limit(0)).count() == 5


def test_certified_rules_keep_their_promise(spark):
    """Of 40 strata whose good texts would be rejected too often, by 6 to 8 percent, none gets a rule; others do, from few labels."""
    random = Random(9)
    rows = [(f"often {s}", i > 0, "a plain text" + " ###" * (i == 0 or random.random() < 0.06 + s / 2000)) for s in range(40) for i in range(600)]
    rows += [("seldom", i > 20, "a plain text" + " ###" * (i <= 20)) for i in range(170)]
    labelled = measured(spark.createDataFrame(rows, "stratum string, good boolean, text string"))
    assert [r["stratum"] for r in certified_steps(labelled).collect()] == ["seldom"]


def test_every_label_counts(spark):
    docs = spark.range(60_000).selectExpr("id AS doc_id", "'en' AS lang")
    labels = docs.selectExpr("doc_id", "int(doc_id % 2) AS quality")
    assert labelled_rows(docs, labels, "lang").count() == 60_000


def test_toxic_texts_score_higher(spark, odd):
    docs = spark.range(600).selectExpr("id AS doc_id", "concat('calm text number ', id, if(id % 3 = 0, ' you vile oaf', ' dear reader')) AS text")
    labels = docs.selectExpr("doc_id", "int(doc_id % 3 = 0) AS toxic").where("doc_id < 400")
    scored = score_severity(docs, fit_severity(docs, labels)).where("doc_id >= 400")
    assert scored.where("toxic <> (doc_id % 3 = 0)").count() == 0
    assert score_severity(odd, fit_severity(docs, labels)).where("toxic").count() == 0
    assert fit_severity(odd, labels.limit(0)) is None and score_severity(odd, None).count() == 5


def test_one_insult_is_enough_in_short_and_long_texts(spark):
    # made-up texts: every fourth has one or four insults, every other is long
    random = Random(4)
    insults = ["oaf", "twit", "dolt", "knave", "lout", "cad"]
    rows = [(i, " ".join(random.choices([f"{n}word" for n in range(3000)], k=(8, 400)[i // 4 % 2])
                         + random.sample(insults, (1, 4)[i // 8 % 2] if i % 4 == 0 else 0))) for i in range(2400)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    labels = docs.selectExpr("doc_id", "int(doc_id % 4 = 0) AS toxic").where("doc_id < 1200")
    scored = score_severity(docs, fit_severity(docs, labels)).where("doc_id >= 1200")
    assert scored.where("toxic and doc_id % 4 = 0").count() >= 297 and scored.where("toxic and doc_id % 4 > 0").count() <= 3


def test_ids_equal_the_library_s(spark, odd):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    texts = ["Hello  world ", " a\nb\t c", "naïve 漢字 🙂", "▁x ▁▁ y", "a ▁ ▁ b", "▁ ▁", "▁▂ ▁ ▃▁ ▁\n▁ ▁", "<s> </s>", "z" * 3000, " "]
    docs = odd.unionByName(spark.createDataFrame([(100 + i, t, "s", "en", 1) for i, t in enumerate(texts)], DOCS))
    for r in encode_documents(docs, path).collect():
        ids = library.encode(r["text"] or "", add_bos=True, add_eos=True)
        assert r["ids"] == ids and r["decoded"] == library.decode(ids)


def test_lists_apply_as_they_stood_at_fetch_time(spark):
    day = lambda d: datetime(2024, 1, d)
    statements = spark.createDataFrame([
        ("Example.org", "block", day(5)), ("example.org", None, day(10)), ("example.org/ok/", "allow", day(6)),
        ("bad.test", "block", day(1)), ("bad.test", "block", day(1)), (None, "block", day(1)), ("Mall.test/Shop/", "block", day(1))],
        "entry string, verdict string, stated_at timestamp")
    captures = [("https://www.example.org/a", 4, False, None), ("https://www.example.org/a", 5, True, "example.org"),
                ("https://www.example.org/a", 10, False, None), ("http://EXAMPLE.org:80/ok/x?q", 7, False, "example.org/ok"),
                ("http://example.org/okay", 7, True, "example.org"), ("http://notbad.test/", 7, False, None),
                ("http://bad.test", 7, True, "bad.test"), ("no url", 7, False, None), (None, 7, False, None),
                ("http://bad.test", 7, True, "bad.test"), ("http://mall.test/Shop/a", 7, True, "mall.test/Shop"),
                ("http://mall.test/shop", 7, False, None)]
    rows = spark.createDataFrame([(u, day(d), "x") for u, d, *_ in captures], "url string, fetched_at timestamp, entry string")
    found = judge_captures(rows, statements).select("url", F.dayofmonth("fetched_at"), "blocked", "entry").collect()
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, captures))
    assert judge_captures(rows, statements.limit(0)).where("blocked").count() == 0
    assert judge_captures(rows.limit(0), statements).count() == 0
