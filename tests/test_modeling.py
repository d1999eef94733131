from starloom.plans import modeling as M
from starloom.plans.common import Tables
from starloom.plans.reference_sql import reference_sql
from tests.compare import assert_matches_sql, rows_of_spark


def test_film_categories_matches_sql(spark, tables01, duck01, odd_dir, duck_odd):
    assert_matches_sql(M.run_film_categories_1nf(spark, tables01), duck01, reference_sql("film_categories_1nf"))
    assert_matches_sql(M.run_film_categories_1nf(spark, odd_dir), duck_odd, reference_sql("film_categories_1nf"))


def test_renters_round_trip(spark, tables01, tmp_path):
    renters = Tables(spark, tables01).renters
    tables = M.renter_tables(renters)
    back = M.renters_joined_back(tables)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, renters.collect()), key=str)
    counts = {r[0]: (r[1], r[2]) for r in rows_of_spark(M.normalize_renters(renters, str(tmp_path / "n")))}
    assert counts["customer"][0] == renters.count()
    assert all(v == 0 for _, v in counts.values())


def test_split_out_keeps_nulls(spark):
    # made-up album rows for the test
    df = spark.createDataFrame([(1, "Rubber Soul", "The Beatles"), (2, "Let It Be", "The Beatles"),
                                (3, "Untitled", None)], "album_id int, album string, artist string")
    artists, albums = M.split_out(df, ["artist"], "artist_id")
    assert artists.count() == 2
    back = albums.join(artists, "artist_id").select("album_id", "album", "artist")
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)


def test_first_normal_form_positions(spark):
    df = spark.createDataFrame([(1, ["a", "b"]), (2, []), (3, None)], "id int, xs array<string>")
    got = sorted(map(tuple, M.to_first_normal_form(df, ["id"], "xs", "x").collect()))
    assert got == [(1, 0, "a"), (1, 1, "b")]
