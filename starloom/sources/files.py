"""File sources and sinks: raw JSON / CSV / text trees in, Parquet and CSV out.

Readers always take an explicit schema, so no job scans the input twice to
infer one and every column keeps the type the jobs expect.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import groupby
from operator import or_

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def read_json_tree(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """Every ``*.json`` or ``*.json.gz`` file below ``root`` (any depth) as JSON lines."""
    return (spark.read.schema(schema).option("recursiveFileLookup", True)
            .option("pathGlobFilter", "*.json{,.gz}").json(root))


def file_below(root: str) -> Column:
    """The path below ``root`` of the file that a row was read from."""
    folder = re.sub(r"^\w+:(//[^/]*)?", "", root.rstrip("/")) + "/"
    path = F.url_decode(F.replace(F.input_file_name(), F.lit("+"), F.lit("%2B")))
    return F.substring_index(path, folder, -1)


def read_csv_tree(spark: SparkSession, root: str, schema: str, sep: str = ",") -> DataFrame:
    """Every CSV file below ``root`` with a header row; quoted fields may hold separators and quotes."""
    return (spark.read.schema(schema).option("header", True).option("sep", sep).option("quote", '"')
            .option("escape", '"').option("multiLine", True).option("recursiveFileLookup", True)
            .option("pathGlobFilter", "*.csv").csv(root))


def read_delimited(spark: SparkSession, pattern: str, schema: str, sep: str = ";",
                   partitions: int | None = None) -> DataFrame:
    """Header-less delimited files matching ``pattern`` (compressed or not).

    A single gzip file cannot be split, so it is read by one task; pass
    ``partitions`` to spread the rows before heavier work.
    """
    df = spark.read.schema(schema).option("sep", sep).csv(pattern)
    return df.repartition(partitions) if partitions else df


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Text files (plain or compressed) as one ``value`` row per line."""
    return spark.read.text(path)


def write_parquet(df: DataFrame, path: str) -> None:
    """Replace the Parquet table at ``path``."""
    df.write.mode("overwrite").parquet(path)


def write_partitioned(df: DataFrame, path: str, columns: Sequence[str], options: dict[str, str] | None = None) -> None:
    """Replace ``path`` with a Parquet table partitioned by ``columns``.

    Rows of one partition value go to one task, unless they are so many that
    adaptive execution splits them over several.
    """
    (df.hint("rebalance", *columns).sortWithinPartitions(*columns)
     .write.mode("overwrite").options(**(options or {})).partitionBy(*columns).parquet(path))


def write_parts(df: DataFrame, path: str, columns: Sequence[str], options: dict[str, str] | None = None,
                open_files: int = 100) -> None:
    """As :func:`write_partitioned`, without moving or sorting rows; for ``columns`` with few values, each of many rows.

    Every task writes a file of its own for each value that it meets, up to ``open_files`` of them side by side.
    """
    conf, setting = df.sparkSession.conf, "spark.sql.maxConcurrentOutputFileWriters"
    before = conf.get(setting)
    conf.set(setting, open_files)
    try:
        df.write.mode("overwrite").options(**(options or {})).partitionBy(*columns).parquet(path)
    finally:
        conf.set(setting, before)


def folder_name(column: str, value: object) -> str:
    """The folder of a partition value, named as Spark names it."""
    text = "" if value is None else str(value)
    escaped = re.sub(r"""[\x01-\x1f\x7f"#%'*/:=?\\{\[\]^]""", lambda m: f"%{ord(m[0]):02X}", text)
    return f"{column}={escaped or '__HIVE_DEFAULT_PARTITION__'}"


def write_small_partitions(df: DataFrame, path: str, columns: Sequence[str]) -> int:
    """Replace ``path`` with a Parquet table partitioned by text or integer ``columns`` with a few rows for each value.

    Returns the number of rows written, which reading back so many files would take longer to tell.

    The time goes into creating folders and files.  On a local or mounted file system Spark's own
    writer starts several processes for each, to set permissions, so there the tasks write the
    files with Arrow.  A repeated task writes the same files again.  They are plain, as
    compression and dictionaries cost more than they save in files of a row or a few.
    """
    spark = df.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    dealt = df.repartition(n, *columns).sortWithinPartitions(*columns, *[c for c in df.columns if c not in columns])
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target = target.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(target).toUri()
    plain = {"compression": "none", "parquet.enable.dictionary": "false"}
    if target.getScheme() != "file":
        dealt.write.mode("overwrite").options(**plain).partitionBy(*columns).parquet(path)
        return spark.read.option("recursiveFileLookup", True).parquet(path).count()
    df.limit(0).write.mode("overwrite").partitionBy(*columns).parquet(path)
    root = target.getPath()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        for i, batch in enumerate(batches):
            name = f"part-{task.partitionId():05d}-{i:05d}.parquet"
            rows, start = pa.Table.from_batches([batch]).drop_columns(list(columns)), 0
            for key, same in groupby(zip(*[batch.column(c).to_pylist() for c in columns])):
                size = sum(1 for _ in same)
                folder = os.path.join(root, *map(folder_name, columns, key))
                os.makedirs(folder, exist_ok=True)
                unfinished = f"{folder}/.{name}-{task.taskAttemptId()}"
                pq.write_table(rows.slice(start, size), unfinished, compression="none", use_dictionary=False)
                os.replace(unfinished, f"{folder}/{name}")
                start += size
            yield pa.RecordBatch.from_pydict({"written": [start]})

    return dealt.mapInArrow(write, "written bigint").agg(F.coalesce(F.sum("written"), F.lit(0))).first()[0]


def write_csv(df: DataFrame, path: str) -> None:
    """CSV with a header, quoting fields that need it and keeping white space exactly."""
    (df.write.mode("overwrite").option("header", True).option("quote", '"').option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))


def append_rows(df: DataFrame, path: str) -> None:
    """Append rows to the Parquet table at ``path``; duplicates are kept."""
    df.write.mode("append").parquet(path)


def read_json(spark: SparkSession, pattern: str, schema: str | None = None) -> DataFrame:
    """JSON lines matching a path or glob (local or object store); schema inferred when not given."""
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.json(pattern)


def stage_json_by_paths(lines: DataFrame, paths: dict[str, tuple[str, str]]) -> DataFrame:
    """Typed columns from raw JSON lines (``value``) through a list of JSON paths, with what went wrong beside them.

    ``paths`` maps each output column to (JSON path, type).  ``failure`` is ``broken`` for a line
    that is no JSON object, ``misfit`` for one with a value that its column's type can't
    hold, else null.  A missing or null field gives null.  Other columns of ``lines`` stay.
    """
    parsed = lines.withColumn("_json", F.when(F.col("value").rlike(r"^\s*\{"), F.try_parse_json("value")))
    typed = {c: F.try_variant_get("_json", path, kind) for c, (path, kind) in paths.items()}

    def misfit(column: str) -> Column:
        given = F.try_variant_get("_json", paths[column][0], "variant")
        return given.isNotNull() & ~F.is_variant_null(given) & typed[column].isNull()

    failure = F.when(F.col("_json").isNull(), "broken").when(reduce(or_, map(misfit, paths)), "misfit")
    return parsed.select(*lines.columns, *[value.alias(c) for c, value in typed.items()], failure.alias("failure"))


# How the characters that structure a file of ;-separated values are written within a value, the backslash last.
ESCAPES = {";": "\\s", "\n": "\\n", "\r": "\\r", "\\": "\\b"}
NULL = "\\N"


def write_exports(df: DataFrame, folder: str, parts: int = 4) -> None:
    """``df`` as ``parts`` gzip files of ;-separated text in a new ``folder``, from which :func:`load_exports` restores every value."""
    def field(column: str) -> Column:
        text = F.replace(F.col(column).cast("string"), F.lit("\\"), F.lit(ESCAPES["\\"]))
        for plain, escaped in ESCAPES.items():
            if plain != "\\":
                text = F.replace(text, F.lit(plain), F.lit(escaped))
        return F.coalesce(text, F.lit(NULL))

    df.repartition(parts).select(F.concat_ws(";", *map(field, df.columns))).write.option("compression", "gzip").text(folder)


def load_exports(spark: SparkSession, prefix: str, schema: StructType) -> DataFrame:
    """All gzip files whose paths begin with ``prefix`` as one table; a value that doesn't fit its type stops the load."""
    fields = F.split("value", ";", -1)

    def value(at: int) -> Column:
        text = F.when(fields[at] != NULL, fields[at])
        for plain, escaped in ESCAPES.items():
            text = F.replace(text, F.lit(escaped), F.lit(plain))
        return text.cast(schema[at].dataType).alias(schema[at].name)

    return spark.read.text(f"{prefix}*").select(*map(value, range(len(schema))))
