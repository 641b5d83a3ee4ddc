"""Write web pages as deduplicated WARC archives and read archives back.

A payload that an earlier page already has is not stored again: its record is
a revisit that names the original response. Every record is a gzip member of its
own, as readers that jump to a record expect.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from repolens.session import store

PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
BASE32_DIGITS = ("0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")

# Most bytes of records in a file, as a file is read as one value.
FILE_BYTES = 1 << 29

RECORDS = pa.schema({"record_id": pa.string(), "record_type": pa.string(), "url": pa.string(), "refers_to": pa.string(),
                     "payload_digest": pa.string(), "payload_bytes": pa.int64(), "payload": pa.binary()})


def payload_digest(payload: Column) -> Column:
    """SHA-1 of a string's UTF-8 bytes in upper-case base32."""
    parts = [F.lpad(F.conv(F.substring(F.sha1(payload), i, 10), 16, 32), 8, "0") for i in (1, 11, 21, 31)]
    return F.translate(F.concat(*parts), *BASE32_DIGITS)


def resolve_revisits(headers: DataFrame, least_bytes: int = 0) -> DataFrame:
    """``(digest, original)`` for every payload of at least ``least_bytes``
    that more than one record has; the original is the smallest ``id`` among
    records that hold the payload (``full``). Revisit records, which have no
    payload, count at any size.

    Only headers are shuffled, and counted before they are."""
    return (headers.filter((F.col("bytes") >= least_bytes) | ~F.col("full")).groupBy("digest")
            .agg(F.expr("min(id) FILTER (WHERE full)").alias("original"), F.count(F.lit(1)).alias("n"))
            .filter("n > 1 AND original IS NOT NULL").select("digest", "original"))


def _member(record: Column) -> Column:
    """Each record as a gzip member without its last byte, which is zero: the
    highest byte of a size. An empty member follows records whose own size
    has another one."""
    @F.arrow_udf("binary")
    def packed(records: pa.Array) -> pa.Array:
        members = (gzip.compress(r.as_buffer(), mtime=0) for r in records)
        return pa.array([(m if m[-1] == 0 else m + gzip.compress(b"", mtime=0))[:-1] for m in members], pa.binary())
    return packed(record)


def _write_records(rows: DataFrame, path: str, date: str, least_bytes: int, records_per_file: int) -> None:
    """Write ``rows (id, url, body, digest, bytes, full)`` with fresh headers."""
    shared = store(resolve_revisits(rows.select("id", "digest", "bytes", "full"), least_bytes), "warc_originals")
    head = F.lit(HTTP_HEAD)
    again = F.expr("NOT full OR (original IS NOT NULL AND id IS NOT NULL AND id != original)")
    content = F.when(again, head).otherwise(F.concat(head, "body"))
    urn = "<urn:record:{}>"
    lines = F.concat_ws(
        "\r\n", F.lit("WARC/1.1"), F.when(again, "WARC-Type: revisit").otherwise("WARC-Type: response"),
        F.format_string("WARC-Record-ID: " + urn.format("%s"), F.coalesce(F.col("id").cast("string"), F.lit(""))),
        F.concat(F.lit("WARC-Target-URI: "), "url"), F.lit(f"WARC-Date: {date}"),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), "digest"),
        F.when(again & F.col("original").isNotNull(), F.format_string("WARC-Refers-To: " + urn.format("%s"), F.col("original").cast("string"))),
        F.when(again, f"WARC-Profile: {PROFILE}"),
        F.lit("Content-Type: application/http;msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length(content).cast("string")))
    longest = rows.agg(F.max("bytes")).first()[0] or 0
    record = F.concat(lines, F.lit("\r\n\r\n"), content, F.lit("\r\n\r\n"))
    # The text writer puts the missing zero byte after every member.
    (rows.join(shared, "digest", "left").select(_member(record).cast("string"))
     .write.option("lineSep", "\0").option("maxRecordsPerFile", max(1, min(records_per_file, FILE_BYTES // (longest + 1_000)))).text(path))


def write_archives(pages: DataFrame, path: str, date: str, id_column: str = "page_id", url: str = "url",
                   payload: str = "html", least_bytes: int = 0, records_per_file: int = 5_000) -> None:
    """Write one gzipped WARC record per page to a new folder. Files hold at
    most ``records_per_file`` records, fewer if pages are long.

    Of equal payloads the smallest id becomes the response and the others
    revisits; payloads under ``least_bytes`` are all responses. A NULL payload
    is empty, a NULL url stays out of the header, and a page with a NULL id is
    always a response without an id. Rows that repeat id and payload of a
    response are responses too. An empty table gives an empty folder.
    """
    body = F.coalesce(F.col(payload), F.lit(""))
    rows = pages.select(F.col(id_column).alias("id"), F.regexp_replace(F.col(url), r"[\x00-\x20]", "%20").alias("url"),
                        body.alias("body"), payload_digest(body).alias("digest"), F.octet_length(body).alias("bytes"),
                        F.lit(True).alias("full"))
    _write_records(rows, path, date, least_bytes, records_per_file)


def merge_archives(spark: SparkSession, sources: list[str], path: str, date: str, least_bytes: int = 0,
                   records_per_file: int = 5_000) -> None:
    """Write the records of several archive folders to a new one, storing
    each payload once across all of them.

    Revisits are joined to the original response by payload digest, wherever
    it lies; one whose original is in none of the folders stays a revisit
    that names nothing. Record ids compare as text.
    """
    records = store(reduce(DataFrame.unionByName, [read_archives(spark, s, with_payload=True) for s in sources]), "warc_merged")
    _write_records(records.select(
        F.col("record_id").alias("id"), "url", F.col("payload").cast("string").alias("body"), F.col("payload_digest").alias("digest"),
        F.col("payload_bytes").alias("bytes"), (F.col("record_type") == "response").alias("full")), path, date, least_bytes, records_per_file)


def parse_archive(archive: bytes, with_payload: bool) -> Iterator[dict]:
    """Records of one gzipped archive, framed by their content lengths."""
    with gzip.open(io.BytesIO(archive)) as stream:
        while line := stream.readline():
            if not line.strip():
                continue
            head = {}
            while line := stream.readline().strip():
                name, _, value = line.decode().partition(":")
                head[name.lower()] = value.strip()
            payload = stream.read(int(head["content-length"])).partition(b"\r\n\r\n")[2]
            full = head["warc-type"] == "response"
            yield {"record_id": head["warc-record-id"][12:-1] or None, "record_type": head["warc-type"],
                   "url": head.get("warc-target-uri"), "refers_to": head.get("warc-refers-to", "")[12:-1] or None,
                   "payload_digest": base64.b32encode(hashlib.sha1(payload).digest()).decode() if full
                   else head["warc-payload-digest"].removeprefix("sha1:"),
                   "payload_bytes": len(payload) if full else None, "payload": payload if full and with_payload else None}


def read_archives(spark: SparkSession, path: str, with_payload: bool = False) -> DataFrame:
    """All records in the archives of a folder. Digest and length of a
    response are taken from the payload read, not from its header."""
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch["content"]:
                held, size = [], 0
                for record in parse_archive(archive.as_py(), with_payload):
                    held.append(record)
                    size += 100 + len(record["payload"] or b"")
                    if size > 8_000_000:
                        yield pa.RecordBatch.from_pylist(held, RECORDS)
                        held, size = [], 0
                if held:
                    yield pa.RecordBatch.from_pylist(held, RECORDS)

    return (spark.read.format("binaryFile").load(path).select("content")
            .mapInArrow(parse, "record_id string, record_type string, url string, refers_to string, "
                               "payload_digest string, payload_bytes bigint, payload binary"))
