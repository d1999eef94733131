"""Web archives (WARC) compressed with a Zstandard dictionary of their own.

A dictionary is built from a sample of the records.  Every archive starts with a skippable
frame that holds it, and each record follows as a frame of its own, so one record can be
read without the others.

Spark's text writer stores the frames: it commits files safely on any file system, and its
line separator is itself an empty skippable frame, which readers of Zstandard pass over.
"""

from __future__ import annotations

import base64
import hashlib
import io
import struct
from collections.abc import Iterator
from urllib.parse import quote

import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.common import hashed_sample, read, slices
from starloom.session import scratch_path

DICTIONARY_MAGIC = 0x184D2A5D
BETWEEN = struct.pack("<II", 0x184D2A50, 0).decode("ascii")  # an empty skippable frame
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = "page_id bigint, url string, record_type string, refers_to bigint, payload_bytes bigint, payload_digest string, payload binary"


def base32_sha1(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def number(name: str | None) -> int | None:
    """The page id in a record's name, None if it has none."""
    digits = (name or "").removeprefix("<urn:page:").removesuffix(">")
    return int(digits) if digits.lstrip("-").isdigit() else None


def warc_record(page_id: int | None, url: str | None, original: int | None, payload: bytes, date: str) -> bytes:
    """One record; with an ``original`` it is a revisit, which leaves out the payload."""
    kind = "response" if original is None else "revisit"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if original is not None else http + payload
    head = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
            f"WARC-Date: {date}", f"WARC-Payload-Digest: sha1:{base32_sha1(payload)}",
            "Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    if url is not None:
        head.append("WARC-Target-URI: " + quote(url, safe="".join(map(chr, range(33, 127)))))
    if original is not None:
        head += [f"WARC-Refers-To: <urn:page:{original}>", f"WARC-Profile: {SAME_PAYLOAD}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def read_records(archive: bytes) -> Iterator[tuple]:
    """The records of one archive, with the columns of ``RECORDS``; a revisit's payload is None."""
    magic, size = struct.unpack_from("<II", archive) if len(archive) >= 8 else (0, 0)
    words = zstandard.ZstdCompressionDict(archive[8:8 + size]) if magic == DICTIONARY_MAGIC and size else None
    frames = zstandard.ZstdDecompressor(dict_data=words).stream_reader(archive, read_across_frames=True)
    stream = io.BufferedReader(frames, 1 << 20)

    def fields() -> dict[str, str]:
        out = {}
        while (line := stream.readline().strip()):
            key, _, value = line.decode().partition(": ")
            out[key] = value
        return out

    while stream.readline():
        head = fields()
        block = stream.read(int(head["Content-Length"]))
        stream.read(4)
        http, _, payload = block.partition(b"\r\n\r\n")
        if head["WARC-Type"] == "revisit":  # only the headers know of the payload
            known = int(http.rpartition(b": ")[2]), head["WARC-Payload-Digest"].removeprefix("sha1:"), None
        else:
            known = len(payload), base32_sha1(payload), payload
        yield (number(head["WARC-Record-ID"]), head.get("WARC-Target-URI"), head["WARC-Type"],
               number(head.get("WARC-Refers-To")), *known)


def build_dictionary(payloads: DataFrame, size: int = 65_536, most_records: int = 1000, most_chars: int = 16_384) -> bytes:
    """A dictionary of ``size`` bytes from up to ``most_records`` records, empty if they are too few.

    The sample is the same on every run; the dictionary learns from the first
    ``most_chars`` characters of each.
    """
    rows = hashed_sample(payloads, "payload", most_records).select(F.left("payload", F.lit(most_chars))).collect()
    samples = [warc_record(i, "", None, start.encode(), "") for i, (start,) in enumerate(sorted(rows))]
    try:
        return zstandard.train_dictionary(size, samples, level=3).as_bytes()
    except zstandard.ZstdError:  # raised for samples too few or too small to learn from
        return b""


def with_originals(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Add ``payload`` (the html, empty if null) and ``original``.

    ``original`` is the largest page id with an equal payload, null for that page itself,
    for payloads without a copy and for those of fewer than ``least_bytes`` bytes.
    """
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("payload")).withColumn("_sha", F.unhex(F.sha1("payload")))
    copied = (rows.where(F.octet_length("payload") >= least_bytes).groupBy("_sha")
              .agg(F.max("page_id").alias("original"), F.count(F.lit(1)).alias("_n")).where("_n > 1").drop("_n"))
    own = F.col("page_id").eqNullSafe(F.col("original"))
    return (rows.join(copied, "_sha", "left").drop("_sha").withColumn("original", F.when(~own, F.col("original"))))


def write_archives(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write a record per row of ``pages`` (page_id, url, html) to archives below ``path``, one per Spark partition.

    Of pages with equal html the one with the largest id is stored as a response and the
    others as revisits of it.  A null html is an empty payload; a null id or url is left
    out of the record.  Repeated rows give repeated records.
    """
    rows = with_originals(pages)
    dictionary = build_dictionary(rows)

    def compress(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        packer = zstandard.ZstdCompressor(level=3, dict_data=words)
        yield pd.DataFrame({"value": [struct.pack("<II", DICTIONARY_MAGIC, len(dictionary)) + dictionary]})
        known = lambda x: None if pd.isna(x) else int(x)
        for batch in batches:
            for part in slices(batch, "payload"):
                yield pd.DataFrame({"value": [
                    packer.compress(warc_record(known(i), url, known(original), payload.encode(), date))
                    for i, url, original, payload in zip(part["page_id"], part["url"], part["original"], part["payload"])]})

    # ids as text: a column of numbers with nulls would pass through floating point
    text = rows.select(F.col("page_id").cast("string"), "url", F.col("original").cast("string"), "payload")
    frames = text.mapInPandas(compress, "value binary")
    frames.select(F.col("value").cast("string")).write.option("lineSep", BETWEEN).text(path)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """All records of the archives below ``path``, with the columns of ``RECORDS``."""
    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [c.split()[0] for c in RECORDS.split(", ")]
        for batch in batches:
            for archive in batch["content"]:
                part, held = [], 0
                for record in read_records(archive):
                    part.append(record)
                    held += record[4]
                    if held > 16_000_000 or len(part) == 10_000:
                        yield pd.DataFrame(part, columns=names).astype({"page_id": "Int64", "refers_to": "Int64"})
                        part, held = [], 0
                yield pd.DataFrame(part, columns=names).astype({"page_id": "Int64", "refers_to": "Int64"})

    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInPandas(parse, RECORDS)


def run_archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page, read the archives back and list their records."""
    path = scratch_path(spark, "archives")
    write_archives(read(spark, tables_dir, "pages"), path)
    return read_archives(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
