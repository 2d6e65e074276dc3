"""Web archives in which each payload is stored once.

Only headers (digest, page id) are shuffled to find equal payloads: the page with the largest
id keeps its payload as a response record, the others become revisit records that refer to
it. Records are written as gzipped WARC 1.1 files by Spark's text writer, whose line
separator is the two line breaks that end a record, and read back by their stated lengths.

A null payload is an empty one, a null URL leaves its header out. Page ids are what names a
record, so they must be there and unique. No pages give no records.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from screenspark.session import new_run_folder

MIN_REVISIT_BYTES = 0
#: Pages per archive file at most, so that a reader holds a bounded part in memory.
FILE_PAGES = 10_000
RECORD = "urn:x-page:"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HEADER = re.compile(r"^([^:\r\n]+):[ \t]*(.*?)\r?$", re.M)


def payload_digest(payload: Column) -> Column:
    """SHA-1 in base32: each five hexadecimal digits make four signs."""
    digits = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digits, 5 * i + 1, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def resolved(pages: DataFrame, min_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """Pages (page_id, url, html) with payload_bytes, payload_digest and refers_to (null: a response)."""
    pages = pages.withColumn("html", F.coalesce("html", F.lit(""))).withColumns({
        "payload_bytes": F.octet_length("html").cast("long"), "payload_digest": payload_digest(F.col("html").cast("binary"))})
    first = (pages.where(F.col("payload_bytes") >= min_bytes).groupBy("payload_digest")
             .agg(F.max("page_id").alias("response_id"), F.count("*").alias("n")).where("n > 1").drop("n"))
    return pages.join(first, "payload_digest", "left").withColumn("refers_to", F.when(
        (F.col("page_id") != F.col("response_id")) & (F.col("payload_bytes") >= min_bytes),
        F.col("response_id"))).drop("response_id")


def record(date: str) -> Column:
    """The text of a page's record, without the line breaks at its end."""
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    revisit = F.col("refers_to").isNotNull()
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"),
                    line("Content-Length", F.col("payload_bytes").cast("string")), F.lit("\r\n"))
    block = F.concat(http, F.when(revisit, F.lit("")).otherwise(F.col("html")))
    url = F.regexp_replace(F.trim("url"), r"[\x00-\x20\x7F]+", "%20")
    return F.concat(
        F.lit("WARC/1.1\r\n"), line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", F.concat(F.lit(f"<{RECORD}"), F.col("page_id").cast("string"), F.lit(">"))),
        line("WARC-Date", F.lit(date)), F.coalesce(line("WARC-Target-URI", url), F.lit("")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "payload_digest")),
        F.coalesce(F.concat(line("WARC-Refers-To", F.concat(F.lit(f"<{RECORD}"), F.col("refers_to").cast("string"), F.lit(">"))),
                            line("WARC-Profile", F.lit(PROFILE))), F.lit("")),
        F.lit("Content-Type: application/http; msgtype=response\r\n"),
        line("Content-Length", F.octet_length(block).cast("string")), F.lit("\r\n"), block)


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write pages as archives into a new folder. date: when they were fetched, for all records."""
    (resolved(pages).select(record(date).alias("value")).write.option("lineSep", "\r\n\r\n")
     .option("compression", "gzip").option("maxRecordsPerFile", FILE_PAGES).text(folder))


def records_of(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record. An archive that breaks off inside a record fails."""
    at = 0
    while at < len(archive):
        end = archive.index(b"\r\n\r\n", at) + 4
        headers = {k.lower(): v for k, v in _HEADER.findall(archive[at:end].decode())}
        size = int(headers["content-length"])
        if len(archive) < end + size:
            raise ValueError("the archive ends inside a record")
        yield headers, archive[end:end + size]
        at = end + size + 4


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Records as rows: page_id, url, record_type, payload_digest, payload_bytes, refers_to, payload (null in revisits)."""

    def page(uri: str | None) -> int | None:
        return int(uri.strip("<>").removeprefix(RECORD)) if uri else None

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = ["page_id", "url", "record_type", "payload_digest", "payload_bytes", "refers_to", "payload"]
        for files in batches:
            for content in files["content"]:
                found = []
                for head, block in records_of(zlib.decompress(content, 31)):
                    http, _, payload = block.partition(b"\r\n\r\n")
                    size = int(dict(_HEADER.findall(http.decode()))["Content-Length"])
                    revisit = head["warc-type"] == "revisit"
                    found.append((page(head["warc-record-id"]), head.get("warc-target-uri"), head["warc-type"],
                                  head["warc-payload-digest"].removeprefix("sha1:"), size,
                                  page(head.get("warc-refers-to")), None if revisit else payload))
                    if len(found) == 1000:
                        yield pd.DataFrame(found, columns=columns, dtype=object)
                        found = []
                yield pd.DataFrame(found, columns=columns, dtype=object)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(folder).select("content")
    return files.mapInPandas(rows, "page_id long, url string, record_type string, payload_digest string, "
                                   "payload_bytes long, refers_to long, payload binary")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as archives and list the records that are read back; responses are checked against their digest."""
    folder = new_run_folder(spark, "archives")
    write_archives(spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url", "html"), folder)
    records = read_archives(spark, folder)
    intact = F.col("payload").isNull() | (payload_digest(F.col("payload")) == F.col("payload_digest"))
    return records.select(
        "page_id", F.when(intact, F.col("payload_bytes")).otherwise(
            F.raise_error(F.lit("a payload differs from its digest")).cast("long")).alias("payload_bytes"),
        "payload_digest", "record_type", "refers_to")
