import datetime as dt

import pytest
from pyspark.sql import functions as F

from starloom.functions.sql import register_sql_functions
from starloom.functions.time import from_epoch_millis, from_epoch_whole_seconds, parse_access_log_time
from starloom.operators import keys as K
from starloom.operators import quality as Q


def test_first_and_last_per_key(spark):
    df = spark.createDataFrame([("a", 1, None), ("a", 1, "x"), ("a", 2, "y"), ("b", None, "z")],
                               "k string, o int, v string")
    first = {r.k: r.v for r in K.first_per_key(df, ["k"], [K.By("o"), K.By("v")]).collect()}
    last = {r.k: r.v for r in K.last_per_key(df, ["k"], [K.By("o"), K.By("v")]).collect()}
    assert first == {"a": None, "b": "z"} and last == {"a": "y", "b": "z"}


def test_insert_ignore_and_merge(spark):
    target = spark.createDataFrame([(1, "old")], "id int, v string")
    batch = spark.createDataFrame([(1, "new"), (2, "b1"), (2, "b2")], "id int, v string")
    ignored = dict(map(tuple, K.insert_ignore(target, batch, ["id"], [K.By("v")]).collect()))
    assert ignored == {1: "old", 2: "b1"}
    merged = dict(map(tuple, K.merge_by_key(target, batch, ["id"], [K.By("v")]).collect()))
    assert merged == {1: "new", 2: "b2"}


def test_dense_key_is_consecutive_and_stable(spark):
    df = spark.range(0, 5000).select((F.col("id") % 977).alias("a"), (F.col("id") * 7).alias("b"))
    one = K.dense_key(df, "k", buckets=64)
    two = K.dense_key(df.repartition(13), "k", buckets=64)
    ids = sorted(r.k for r in one.collect())
    assert ids == list(range(1, 5001))
    assert sorted(map(tuple, one.collect())) == sorted(map(tuple, two.collect()))


def test_cascade_and_delete_parents(spark):
    child = spark.createDataFrame([(1, 10), (2, 20), (3, None)], "id int, parent int")
    key_map = spark.createDataFrame([(10, 11)], "old int, new int")
    assert sorted(map(tuple, K.cascade_key_update(child, "parent", key_map).collect()), key=str) == \
        sorted([(1, 11), (2, 20), (3, None)], key=str)
    parent = spark.createDataFrame([(10,), (20,), (30,)], "parent int")
    doomed = spark.createDataFrame([(10,), (30,)], "parent int")
    kept, _ = K.delete_parents(parent, doomed, child, "parent", "parent", "restrict")
    assert sorted(r[0] for r in kept.collect()) == [10, 20]
    kept, nulled = K.delete_parents(parent, doomed, child, "parent", "parent", "set_null")
    assert sorted(r[0] for r in kept.collect()) == [20]
    assert sorted(map(tuple, nulled.collect()), key=str) == sorted([(1, None), (2, 20), (3, None)], key=str)
    with pytest.raises(ValueError):
        K.delete_parents(parent, doomed, child, "parent", "parent", "set_null", required=True)


def test_defaults_and_stamps(spark):
    df = spark.createDataFrame([(1, None)], "id int, note string")
    out = K.apply_defaults(df, {"note": "x", "active": 1}).collect()[0]
    assert out.note is None and out.active == 1
    target = spark.createDataFrame([(1, "a", dt.datetime(2019, 1, 1))], "id int, v string, last_update timestamp_ntz")
    upd = spark.createDataFrame([(1, "a", None), (2, "b", None)], "id int, v string, last_update timestamp_ntz")
    rows = K.stamp_updates(target, upd, ["id"], dt.datetime(2020, 6, 1)).collect()
    assert {r.id: r.last_update for r in rows} == {1: dt.datetime(2020, 6, 1), 2: dt.datetime(2020, 6, 1)}


def test_quality_rules(spark, tmp_path):
    df = spark.createDataFrame([(1, "G", 5, "abc"), (1, "X", 12, "abcdef"), (None, None, None, None)],
                               "id int, rating string, n int, s string")
    counts = dict(map(tuple, Q.write_violations({
        "key": Q.key_violations(df, ["id"]),
        "domain": Q.domain_violations(df, "rating", ["G", "PG"]),
        "range": Q.range_violations(df, "n", 1, 10),
        "length": Q.length_violations(df, "s", 5),
        "order": df.where("n < id"),
    }, str(tmp_path / "rows")).collect()))
    assert counts == {"key": 3, "domain": 1, "range": 1, "length": 1, "order": 0}
    written = spark.read.parquet(str(tmp_path / "rows")).where("rule = 'domain'").collect()
    assert [r["row"] for r in written] == ['{"id":1,"rating":"X","n":12,"s":"abcdef"}']
    assert Q.has_duplicates(df.where("id is not null"), ["id"]).collect()[0][0] is True
    assert dict(map(tuple, Q.table_row_counts({"t": df}).collect())) == {"t": 3}


def test_time_functions(spark):
    df = spark.createDataFrame([(1541037989035,), (-1,)], "ts bigint")
    got = df.select(from_epoch_millis("ts"), from_epoch_whole_seconds("ts")).collect()
    assert got[0][0] == dt.datetime(2018, 11, 1, 2, 6, 29, 35000)
    assert got[0][1] == dt.datetime(2018, 11, 1, 2, 6, 29)
    assert got[1][1] == dt.datetime(1969, 12, 31, 23, 59, 59)
    s = spark.createDataFrame([("01/Jul/2023:00:00:01 +0530",), ("01/Jlu/2023:00:00:01 +0000",)], "s string")
    assert [r[0] for r in s.select(parse_access_log_time("s")).collect()] == [dt.datetime(2023, 6, 30, 18, 30, 1), None]


def test_sql_get_hour(spark):
    register_sql_functions(spark)
    assert spark.sql("SELECT get_hour(1541037989035L)").collect()[0][0] == 2


def test_calendar_functions(spark):
    from starloom.functions.calendar import (as_date, clock_value, interval_excess, month_end,
                                             month_start_before)
    df = spark.createDataFrame([(dt.datetime(2020, 1, 15, 10, 0), dt.datetime(2020, 1, 22, 9, 0)),
                                (None, None)], "a timestamp_ntz, b timestamp_ntz")
    rows = df.select(as_date("a"), month_end("a"), month_start_before("a", 3), interval_excess("a", "b", 3),
                     clock_value(dt.datetime(2020, 3, 1))).collect()
    assert tuple(rows[0]) == (dt.date(2020, 1, 15), dt.date(2020, 1, 31), dt.date(2019, 10, 1), 3,
                              dt.datetime(2020, 3, 1))
    assert tuple(rows[1])[:4] == (None, None, None, None)


def test_keys_of_groups_never_meet(spark):
    from starloom.operators.keys import sparse_key_of_group
    groups = [sparse_key_of_group(spark.range(0, 3000, 1, 2500), "key", group) for group in (0, 1)]
    ids = [r[0] for g in groups for r in g.select("key").collect()]
    assert len(set(ids)) == 6000
