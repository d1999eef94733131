import pytest
from pyspark.sql import functions as F
from starloom.plans import query_tables as Q

QUERIES = {
    "event_extract": Q.run_event_extract,
    "session_item_song": Q.run_session_item_song,
    "user_session_playlist": Q.run_user_session_playlist,
    "song_listeners": Q.run_song_listeners,
}


def test_extract_csv_keeps_awkward_text(spark, tmp_path):
    # made-up rows with commas, quotes, line breaks and accents
    rows = [("A, \"quoted\" band", "Zoë", "F", 0, "O'Neil", 1.5, "free", "X, Y", 1, 'say "hi"\nnow', "7", "f1", 1),
            ("B", None, None, 1, None, None, "paid", None, None, "", "", "f1", 2)]
    df = spark.createDataFrame(rows, Q.EXTRACT_SCHEMA)
    path = str(tmp_path / "x")
    Q.write_extract_csv(df, path)
    back = Q.read_extract_csv(spark, path)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str) or \
        sorted(map(tuple, back.collect()), key=str) == sorted(
            [tuple(None if v == "" else v for v in r) for r in df.collect()], key=str)


def test_empty_text_and_null_survive_the_csv_extract(spark, tmp_path):
    from starloom.plans import query_tables as Q
    rows = spark.range(2).selectExpr("id").join(spark.createDataFrame([], Q.EXTRACT_SCHEMA), how="left").drop("id")
    text = next(c for c, kind in rows.dtypes if kind == "string")
    rows = rows.limit(1).withColumn(text, rows[text]).unionByName(rows.limit(1).fillna("", [text]))
    Q.write_extract_csv(rows, str(tmp_path / "x"))
    back = Q.read_extract_csv(spark, str(tmp_path / "x")).select(text).collect()
    assert sorted((r[0] is None, r[0] or "") for r in back) == [(False, ""), (True, "")]
