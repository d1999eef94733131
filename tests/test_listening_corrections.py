import pytest

from starloom.plans import listening_corrections as C
from starloom.plans.common import Tables
from starloom.plans.listening import lookup_star
from starloom.plans.reference_sql import reference_sql
from tests.compare import assert_matches_sql, rows_of_spark


def rows(df):
    return sorted(rows_of_spark(df), key=str)


@pytest.mark.parametrize("where", ["sf0.01", "odd"])
def test_erased_listeners_match_sql(spark, tables01, odd_dir, duck01, duck_odd, where):
    d, con = (tables01, duck01) if where == "sf0.01" else (odd_dir, duck_odd)
    assert_matches_sql(C.run_erase_listeners(spark, d), con, reference_sql("erase_listeners"))


def test_no_table_holds_an_erased_listener(spark, tables01, tmp_path):
    t, out = Tables(spark, tables01), str(tmp_path / "one")
    gone = {r["userId"] for r in C.erase_listeners(t.listen_events, t.song_catalog, C.closed_accounts(t.listen_events), out).collect()}
    left = spark.read.parquet(f"{out}/listen_events")
    kept = t.listen_events.where(~t.listen_events["userId"].isin(list(gone)))
    assert gone and left.exceptAll(kept).isEmpty() and kept.exceptAll(left).isEmpty()
    for name, table in lookup_star(kept, t.song_catalog, numbered=False).items():
        stored = spark.read.parquet(f"{out}/{name}").select(*table.columns)
        assert stored.exceptAll(table).isEmpty() and table.exceptAll(stored).isEmpty(), name
    assert C.erase_listeners(left, t.song_catalog, C.closed_accounts(left), str(tmp_path / "two")).isEmpty()


def test_corrected_files_replace_their_own_plays_only(spark, odd_dir, tmp_path):
    t, out = Tables(spark, odd_dir), str(tmp_path)
    events, catalog = t.listen_events, t.song_catalog
    files = sorted(r[0] for r in events.select("log_file").distinct().collect())[:4]
    C.store_event_files(events, catalog, out, delivery=1)
    # made-up correction: one file comes 90 minutes later, the other holds no play any more
    corrected = (events.where(events["log_file"] == files[1]).withColumn("ts", events["ts"] + 5_400_000)
                 .unionByName(events.where(events["log_file"] == files[2]).selectExpr("* except (page)", "'Home' as page")))
    before = C.valid_rows(spark, out, "songplays", 1)
    first = rows(C.replace_corrected_files(corrected, catalog, out, delivery=2))
    after = C.valid_rows(spark, out, "songplays", 2)
    others = f"log_file not in ('{files[1]}', '{files[2]}')"
    assert rows(before.where(others)) == rows(after.where(others))
    expected = lookup_star(corrected, catalog, numbered=False)["songplays"]
    assert rows(after.where(f"not ({others})").select(*expected.columns)) == rows(expected)
    assert after.select("songplay_id").distinct().count() == after.count()
    assert sum(r[1] for r in first) == before.count() and sum(r[2] for r in first) == after.count()

    stored = rows(after)
    assert rows(C.replace_corrected_files(corrected, catalog, out, delivery=2)) == first
    assert rows(C.valid_rows(spark, out, "songplays", 2)) == stored
    again = rows(C.replace_corrected_files(corrected, catalog, out, delivery=3))
    assert all(r[1] == r[2] for r in again)
