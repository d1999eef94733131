"""Web access-log analytics.

Raw lines in the common log format are parsed into typed request rows;
lines that do not parse are kept apart in a quarantine table, so accepted
and rejected rows always account for every input line.  Reports count
hosts and endpoints, find the largest responses and summarise traffic per
hour and per day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.time import parse_access_log_time
from starloom.operators.topk import top_k
from starloom.plans.common import Tables
from starloom.session import scratch_path

# One request line: host client user [dd/Mon/yyyy:HH:MM:SS +zzzz] "METHOD endpoint PROTOCOL" status size
# Host, client and user are non-space runs; the protocol may be missing; text after the size is ignored.
ACCESS_LOG_PATTERN = (
    r'^(\S+) (\S+) (\S+) \[([A-Za-z0-9:/]+ [+-][0-9]{4})\] '
    r'"(\S+) (\S+)\s*(\S*)" ([0-9]{3}) (\S+)'
)

# The nine captured fields, re-joined with single spaces.  None of them holds a
# space except the time, which holds exactly one, so splitting on spaces gives
# ten tokens in known positions.
_JOINED = "$1 $2 $3 $4 $5 $6 $7 $8 $9"

PARSED_COLUMNS = ["host", "client_id", "user_id", "date_time", "method", "endpoint", "protocol",
                  "response_code", "size", "ts"]


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Text files (plain or compressed) as one ``value`` row per line."""
    return spark.read.text(path)


def _with_tokens(lines: DataFrame) -> DataFrame:
    """Evaluate the pattern once per line: matched lines become space-joined fields."""
    joined = F.regexp_replace(F.col("value"), F.lit("(?s)" + ACCESS_LOG_PATTERN + ".*$"), F.lit(_JOINED))
    # A matched line always changes (its brackets and quotes are dropped), an
    # unmatched one comes back unchanged.  Through explode the filter and the
    # columns share one evaluation; a plain column would be copied into both.
    return lines.select("value", F.explode(F.array(joined)).alias("__joined")).select(
        "value", (F.col("__joined") != F.col("value")).alias("__accepted"),
        F.split(F.col("__joined"), " ").alias("__t"))


def _size(token: Column) -> Column:
    return (F.when(token == "-", F.lit(0).cast("bigint"))
            .when(token.rlike("^[0-9]+$"), token.try_cast("bigint")))


def _request_columns() -> list[Column]:
    t = F.col("__t")
    date_time = F.concat(t[3], F.lit(" "), t[4])
    return [t[0].alias("host"), t[1].alias("client_id"), t[2].alias("user_id"),
            date_time.alias("date_time"), t[5].alias("method"), t[6].alias("endpoint"),
            t[7].alias("protocol"), t[8].cast("int").alias("response_code"), _size(t[9]).alias("size"),
            parse_access_log_time(date_time).alias("ts")]


def parse_access_log(lines: DataFrame) -> DataFrame:
    """Accepted lines as typed request rows (repeats kept)."""
    return _with_tokens(lines).where("__accepted").select(*_request_columns())


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Lines that are not valid requests, one row per distinct text with its count."""
    return _count_lines(_with_tokens(lines).where(~F.col("__accepted")))


def _count_lines(lines: DataFrame) -> DataFrame:
    return lines.groupBy("value").agg(F.count(F.lit(1)).alias("lines"))


def parse_and_quarantine(lines: DataFrame, out_dir: str) -> DataFrame:
    """Write accepted rows and rejected lines to ``out_dir/lines``, counts of the rejects to ``out_dir/rejects``.

    One pass over the log sorts the lines into two partitions.  Returns the typed request
    table read back from storage.
    """
    spark = lines.sparkSession
    tokens = _with_tokens(lines)
    # a rejected line has no fields to convert
    fields = F.when(F.col("__accepted"), F.col("__t")).alias("__t")
    parsed = tokens.select("__accepted", F.when(~F.col("__accepted"), F.col("value")).alias("value"), fields)
    outcome = F.when(F.col("__accepted"), "accepted").otherwise("rejected").alias("outcome")
    (parsed.select(outcome, "value", *_request_columns())
     .write.mode("overwrite").partitionBy("outcome").parquet(f"{out_dir}/lines"))
    stored = spark.read.parquet(f"{out_dir}/lines")
    _count_lines(stored.where("outcome = 'rejected'")).write.mode("overwrite").parquet(f"{out_dir}/rejects")
    return stored.where("outcome = 'accepted'").select(*PARSED_COLUMNS)


def top_hosts(requests: DataFrame, k: int = 10) -> DataFrame:
    counted = requests.groupBy("host").agg(F.count(F.lit(1)).alias("requests"))
    return top_k(counted, [F.col("requests").desc(), F.col("host").asc()], k)


def top_endpoints(requests: DataFrame, k: int = 10) -> DataFrame:
    counted = requests.groupBy("endpoint").agg(F.count(F.lit(1)).alias("requests"))
    return top_k(counted, [F.col("requests").desc(), F.col("endpoint").asc()], k)


def largest_responses(requests: DataFrame, k: int = 10) -> DataFrame:
    sized = requests.where(F.col("size").isNotNull())
    order = [F.col("size").desc(), F.col("host").asc(), F.col("endpoint").asc(), F.col("date_time").asc()]
    return top_k(sized, order, k).select("host", "endpoint", "size")


def approx_distinct_hosts_per_day(requests: DataFrame, lg_k: int = 14) -> DataFrame:
    """Approximate distinct hosts per UTC day from mergeable HyperLogLog sketches (~0.8% error)."""
    return (requests.where(F.col("ts").isNotNull()).groupBy(F.to_date("ts").alias("day"))
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("host", lg_k)).alias("hosts")))


def requests_per_hour(requests: DataFrame) -> DataFrame:
    return (requests.where(F.col("ts").isNotNull())
            .groupBy(F.date_trunc("hour", "ts").cast("timestamp_ntz").alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.count(F.when(F.col("response_code") >= 500, F.lit(1))).alias("errors"),
                 F.sum("size").cast("bigint").alias("bytes")))


def broken_links(requests: DataFrame) -> DataFrame:
    """Endpoints that answered 404: all requests, the failed ones, their hosts, and when the endpoint last worked.

    Requests are first added up per endpoint and host, so that hosts are counted without keeping sets of them.
    """
    missing, works = F.col("response_code") == 404, F.col("response_code").between(200, 399)
    by_host = requests.groupBy("endpoint", "host").agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(missing).alias("not_found"), F.max(F.when(works, F.col("ts"))).alias("last_found"))
    return by_host.groupBy("endpoint").agg(
        F.sum("requests").alias("requests"), F.sum("not_found").alias("not_found"), F.count_if(F.col("not_found") > 0).alias("hosts"),
        F.max("last_found").alias("last_found")).where(F.col("not_found") > 0)


# --- entry points -----------------------------------------------------------

def _requests(spark, tables_dir) -> DataFrame:
    return parse_access_log(Tables(spark, tables_dir).access_log)


def run_parse_access_log(spark, tables_dir, out_dir: str | None = None):
    lines = Tables(spark, tables_dir).access_log
    return parse_and_quarantine(lines, out_dir or scratch_path(spark, "access_log"))


def run_access_log_rejects(spark, tables_dir):
    return rejected_lines(Tables(spark, tables_dir).access_log)


def run_top_hosts(spark, tables_dir):
    return top_hosts(_requests(spark, tables_dir))


def run_top_endpoints(spark, tables_dir):
    return top_endpoints(_requests(spark, tables_dir))


def run_largest_responses(spark, tables_dir):
    return largest_responses(_requests(spark, tables_dir))


def run_approx_distinct_hosts_per_day(spark, tables_dir):
    return approx_distinct_hosts_per_day(_requests(spark, tables_dir))


def run_access_requests_per_hour(spark, tables_dir):
    return requests_per_hour(_requests(spark, tables_dir))


def run_broken_links(spark, tables_dir):
    return broken_links(_requests(spark, tables_dir))
