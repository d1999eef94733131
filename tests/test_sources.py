import gzip
from pathlib import Path

from starloom.sources import catalog, files
from starloom.sources.tables import LISTEN_EVENTS, SONG_CATALOG


def test_json_tree_round_trip(spark, tables01, tmp_path):
    songs = spark.read.schema(SONG_CATALOG).parquet(f"{tables01}/song_catalog.parquet")
    root = tmp_path / "song_data"
    songs.repartition(4).write.json(str(root / "A" / "B"))
    back = files.read_json_tree(spark, str(root), SONG_CATALOG)
    # part files are named part-*.json, so the tree reader finds them at any depth
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, songs.collect()), key=str)


def test_csv_tree_keeps_quotes_and_commas(spark, tmp_path):
    d = tmp_path / "event_data"
    d.mkdir()
    # made-up event lines for the test
    (d / "2018-11-01-events.csv").write_text(
        'artist,song,length\r\n"The Tin O\'Clocks","Left, Right, ""Wait""",101.5\r\n,,\r\n', encoding="utf-8")
    df = files.read_csv_tree(spark, str(tmp_path), "artist string, song string, length double")
    rows = sorted(map(tuple, df.collect()), key=str)
    assert rows == sorted([("The Tin O'Clocks", 'Left, Right, "Wait"', 101.5), (None, None, None)], key=str)


def test_delimited_gzip_parts_equal_single_file(spark, tmp_path):
    lines = [f"{i};{i % 3};Section {i};{i * 1.5:.2f}" for i in range(100)]
    single = tmp_path / "single.csv.gz"
    with gzip.open(single, "wt") as f:
        f.write("\n".join(lines) + "\n")
    parts = tmp_path / "parts"
    parts.mkdir()
    for p in range(4):
        with gzip.open(parts / f"ticket.{p}.csv.gz", "wt") as f:
            f.write("\n".join(lines[p::4]) + "\n")
    schema = "id double, level decimal(1,0), section string, price decimal(8,2)"
    a = files.read_delimited(spark, str(single), schema, partitions=4)
    b = files.read_delimited(spark, str(parts / "ticket.*"), schema)
    assert a.rdd.getNumPartitions() == 4
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_json_paths_staging(spark):
    # made-up raw event lines for the test
    lines = ['{"user": {"id": "7"}, "ts": 1541037989035, "len": 1.5, "x": [1]}', '{"ts": null}', '{"ts": 5, "len": "n/a"}',
             "not json", '{"ts": 5, "le', "", "[1]", "null", " {} "]
    df = files.stage_json_by_paths(spark.createDataFrame([(x,) for x in lines], "value string"),
                                   {"user_id": ("$.user.id", "bigint"), "ts": ("$.ts", "bigint"), "length": ("$.len", "double")})
    assert [tuple(r)[1:] for r in df.collect()] == [
        (7, 1541037989035, 1.5, None), (None, None, None, None), (None, 5, None, "misfit"),
        *5 * [(None, None, None, "broken")], (None, None, None, None)]


def test_catalog_helpers(spark, tmp_path):
    catalog.reset_namespace(spark, "starloom_test", str(tmp_path / "db"))
    catalog.reset_tables(spark, {"users": "user_id BIGINT, level STRING"})
    df = spark.createDataFrame([("3", "free")], "a string, b string")
    catalog.insert_select(df, "users")
    catalog.insert_select(df, "users")
    assert spark.table("users").count() == 2
    cols = [r[0] for r in catalog.list_columns(spark, "users").collect()]
    assert cols == ["user_id", "level"]
    got = catalog.query_view(spark.table("users"), "u", "SELECT count(*) FROM u WHERE level = :lvl", {"lvl": "free"})
    assert got.collect()[0][0] == 2
    spark.catalog.setCurrentDatabase("default")
    spark.sql("DROP DATABASE starloom_test CASCADE")


def test_text_lines(spark, tmp_path):
    p = tmp_path / "access.log.gz"
    with gzip.open(p, "wt") as f:
        f.write("a\n\nb\n")
    assert [r[0] for r in files.read_text_lines(spark, str(p)).collect()] == ["a", "", "b"]


def test_listen_events_schema_reads_table(spark, tables01):
    df = spark.read.schema(LISTEN_EVENTS).parquet(f"{tables01}/listen_events.parquet")
    assert df.where("userId = '26'").count() > 0


def test_a_dominant_partition_value_is_written_by_several_tasks(spark, tmp_path):
    from starloom.sources.files import write_partitioned
    rows = spark.range(200_000).selectExpr("id", "if(id % 100 = 0, 2, 1) AS month", "uuid() AS filler")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1m")
    try:
        write_partitioned(rows, str(tmp_path / "t"), ["month"])
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    assert len(list((tmp_path / "t" / "month=1").glob("*.parquet"))) > 1
    assert spark.read.parquet(str(tmp_path / "t")).count() == 200_000


def test_small_partitions_read_back_as_written(spark, tmp_path):
    rows = spark.createDataFrame([(f"S{i}", f"title {i}", a, y, float(i)) for i, (a, y) in enumerate(
        [("A1", 1990), ("A1", 1990), ("A1", 0), ("a/b=c %d:é [x]^{y}", 2001), ("A2", None), (None, 1990)])],
        "song_id string, title string, artist_id string, year int, duration double")
    path, columns = str(tmp_path / "songs table"), ["year", "artist_id"]
    by_spark = str(tmp_path / "by_spark")
    rows.write.partitionBy(*columns).parquet(by_spark)
    for part in (rows.limit(3), rows):  # the second write replaces the first
        assert files.write_small_partitions(part, path, columns) == part.count()
        back = spark.read.parquet(path)
        assert sorted(map(tuple, back.select(rows.columns).collect()), key=str) == sorted(map(tuple, part.collect()), key=str)
    folders = lambda root: {p.parent.relative_to(root) for p in Path(root).rglob("part-*.parquet")}
    assert folders(path) == folders(by_spark)
    assert files.write_small_partitions(rows.limit(0), path, columns) == 0


def test_write_parts_keeps_rows_and_setting(spark, tmp_path):
    from starloom.sources.files import write_parts
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting)
    rows = spark.range(0, 100, 1, 3).selectExpr("id", "id % 4 AS day")
    write_parts(rows, str(tmp_path / "t"), ["day"])
    assert sorted(map(tuple, spark.read.parquet(str(tmp_path / "t")).collect())) == [(i, i % 4) for i in range(100)]
    assert len(list((tmp_path / "t").glob("day=*/*.parquet"))) == 12 and spark.conf.get(setting) == before
