import datetime as dt

import pytest

from starloom.plans import weblog as W
from starloom.plans.reference_sql import reference_sql
from tests.compare import assert_matches_sql, rows_of_spark

QUERIES = {
    "broken_links": W.run_broken_links,
    "access_log_rejects": W.run_access_log_rejects,
    "top_hosts": W.run_top_hosts,
    "top_endpoints": W.run_top_endpoints,
    "largest_responses": W.run_largest_responses,
    "access_requests_per_hour": W.run_access_requests_per_hour,
}
ORDERED = {"top_hosts", "top_endpoints", "largest_responses"}


@pytest.mark.parametrize("name", sorted(QUERIES))
@pytest.mark.parametrize("where", ["sf0.01", "odd"])
def test_matches_sql(spark, tables01, odd_dir, duck01, duck_odd, name, where):
    d, con = (tables01, duck01) if where == "sf0.01" else (odd_dir, duck_odd)
    assert_matches_sql(QUERIES[name](spark, d), con, reference_sql(name), ordered=name in ORDERED)


def test_parse_access_log_job(spark, tables01, duck01, tmp_path):
    out = str(tmp_path / "log")
    requests = W.run_parse_access_log(spark, tables01, out)
    assert_matches_sql(requests, duck01, reference_sql("parse_access_log"))
    rejects = spark.read.parquet(f"{out}/rejects")
    total = duck01.execute("SELECT count(*) FROM access_log").fetchall()[0][0]
    assert requests.count() + rows_of_spark(rejects.groupBy().sum("lines"))[0][0] == total


def test_parse_small_lines(spark):
    # made-up log lines for the test
    lines = spark.createDataFrame([
        ('a.example.com - - [01/Jul/1995:00:00:01 -0400] "GET /index.html HTTP/1.0" 200 1200',),
        ('b.example.com - - [01/Jul/1995:00:00:02 -0400] "GET /logo.gif HTTP/1.0" 304 -',),
        ('a.example.com - - [01/Jul/1995:00:00:03 -0400] "GET /old" 200 99',),
        ('c.example.com - - [01/Jlu/1995:00:00:03 +0530] "GET /x?q=1 HTTP/1.1" 500 1.2k trailing text',),
        ('not a log line',), ('',), ('not a log line',),
    ], "value string")
    got = [tuple(r) for r in W.parse_access_log(lines).collect()]
    assert got[0] == ("a.example.com", "-", "-", "01/Jul/1995:00:00:01 -0400", "GET", "/index.html", "HTTP/1.0",
                      200, 1200, dt.datetime(1995, 7, 1, 4, 0, 1))
    assert got[1][7:9] == (304, 0)
    assert got[2][5:9] == ("/old", "", 200, 99)
    assert got[3][5:] == ("/x?q=1", "HTTP/1.1", 500, None, None)
    assert len(got) == 4
    rejects = {r[0]: r[1] for r in W.rejected_lines(lines).collect()}
    assert rejects == {"not a log line": 2, "": 1}


def test_approx_distinct_hosts_within_tolerance(spark, tables01, duck01):
    got = dict(rows_of_spark(W.run_approx_distinct_hosts_per_day(spark, tables01)))
    sql = reference_sql("parse_access_log").replace(
        "SELECT * FROM requests", "SELECT CAST(ts AS DATE), count(DISTINCT host) FROM requests "
        "WHERE ts IS NOT NULL GROUP BY 1")
    exact = dict(duck01.execute(sql).fetchall())
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert abs(got[day] - n) <= 0.05 * n


def test_pattern_is_evaluated_once_per_line(spark, tables01):
    plan = W.run_top_hosts(spark, tables01)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_replace(") == 1
