"""Physical-plan properties that keep the queries scalable."""

import inspect

import pytest
from pyspark.sql import functions as F
from starloom.operators.keys import By, distinct_rows, first_per_key
from starloom.operators.quality import repeated_key_rows
from starloom.plans import churn, clickstream, listening, modeling, rental, rental_star, weblog
from starloom.plans.audience import page_transitions, songs_in_sessions
from starloom.plans.common import Tables
from starloom.plans.recommendations import play_counts

WRITING = {"build_rental_star", "build_listening_star_lookup", "build_listening_star_staged",
           "build_listening_lake", "upsert_user_levels", "stage_listen_events", "stage_song_catalog",
           "partition_payments_by_month", "parse_access_log", "renter_geography_3nf", "churn_prediction"}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _read_only_queries():
    out = {}
    for mod in (rental_star, rental, listening, clickstream, weblog, modeling):
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if name.startswith("run_") and fn.__module__ == mod.__name__ and name[4:] not in WRITING:
                out[name[4:]] = fn
    return out


QUERIES = _read_only_queries()


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_no_cartesian_or_python_evaluation(spark, tables01, name):
    plan = _plan(QUERIES[name](spark, tables01))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan, f"{name} plans {bad}"


def test_first_row_per_key_limits_before_the_shuffle(spark, tables01):
    events = Tables(spark, tables01).listen_events
    df = first_per_key(events, ["userId"], [By("ts")])
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_phases_never_window_over_a_whole_user(spark, tables01):
    plan = _plan(clickstream.run_downgrade_phases(spark, tables01))
    windows = [line for line in plan.splitlines() if "Window [" in line and "sum(" in line]
    assert windows
    assert any("__slot" in w for w in windows)


def test_date_filters_reach_the_scan(spark, tables01):
    plan = _plan(rental.run_rewards_report(spark, tables01))
    assert "PushedFilters: [IsNotNull(payment_date), GreaterThanOrEqual(payment_date" in plan


def test_columns_are_pruned_at_the_scan(spark, tables01):
    plan = _plan(rental.run_top_months_by_revenue(spark, tables01))
    assert "ReadSchema: struct<amount:decimal(5,2),payment_date:timestamp_ntz>" in plan


def test_top_k_keeps_k_rows_per_partition(spark, tables01):
    assert "TakeOrderedAndProject" in _plan(weblog.run_top_hosts(spark, tables01))


def test_date_dimension_is_broadcast(spark, tables01):
    assert "BroadcastHashJoin" in _plan(rental_star.run_revenue_by_month(spark, tables01))


def test_songs_of_sessions_are_deduplicated_by_number(spark):
    heard = spark.createDataFrame([("7", 1, "a", "x")] * 2 + [(None, 1, "a", "x"), ("7", 1, "a", "y")],
                                  "userId string, sessionId bigint, artist string, song string")
    songs = spark.createDataFrame([("a", "x", 5)], "artist string, song string, id bigint")
    found = songs_in_sessions(heard, F.broadcast(songs))
    assert sorted(map(tuple, found.collect()), key=str) == [("7", 1, 5), (None, 1, 5)]
    shuffles = [line for line in _plan(found).splitlines() if "Exchange hashpartitioning" in line]
    assert shuffles and not any("song#" in line for line in shuffles)


def _before_first_shuffle(df) -> str:
    return _plan(df).split("Exchange")[-1]


def test_star_tables_are_compared_in_bounded_partitions(spark, tables01):
    t = Tables(spark, tables01)
    star = listening.lookup_star(t.listen_events, t.song_catalog, numbered=False)
    times = _plan(repeated_key_rows(star["time"], ["start_time"]))
    assert "REPARTITION_BY_NUM" in times and "ENSURE_REQUIREMENTS" not in times
    assert "HashAggregate" not in _before_first_shuffle(distinct_rows(listening.plays(t.listen_events)))


def test_page_transitions_deal_events_by_session_once(spark, tables01):
    plan = _plan(page_transitions(Tables(spark, tables01).listen_events))
    assert plan.count("hashpartitioning(userId") == 1 and "HashAggregate" not in plan.split("Exchange")[-1]


def test_repeated_events_meet_before_they_are_compared(spark, tables01):
    assert "HashAggregate" not in _before_first_shuffle(clickstream.dedupe_events(Tables(spark, tables01).listen_events))


def _shuffles(df) -> list[str]:
    planned = df.select("*")  # a table that has run shows its first plan as well
    return [line for line in _plan(planned).splitlines() if "Exchange " in line]


def test_plays_are_counted_without_shuffling_whole_rows(spark):
    rows = [("7", "a", "x", "there", None), ("7", "a", "x", "there", None), ("7", "a", "x", None, "there"), ("8", "a", "x", None, None)]
    counts = play_counts(spark.createDataFrame(rows, "userId string, artist string, song string, location string, userAgent string"))
    assert sorted(map(tuple, counts.collect())) == [("7", "a", "x", 2.0), ("8", "a", "x", 1.0)]
    assert len(_shuffles(counts)) == 1
