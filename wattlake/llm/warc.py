"""Write page captures to WARC archives and assemble captures from archives.

A capture is three records: the response (or a revisit, if its payload is stored
elsewhere), the request and metadata. The latter two name the first in
``WARC-Concurrent-To``; reading joins them through it into one nested row.

Archives are written by Spark's text writer: a row holds a capture's records and
the line separator is the blank line that ends a WARC record. So tasks can be
repeated, and any file system that Spark writes to will do.
"""

from __future__ import annotations

import gzip
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlake.session import read_table, scratch_path

END = "\r\n"
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
RECORD = ("record_id string, type string, concurrent_to string, refers_to string, target_uri string, "
          "payload_digest string, full_length long, fields map<string, string>, payload binary")


def sha1_base32(content: Column) -> Column:
    """SHA-1 in upper-case base32, as WARC digests are written."""
    digits = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
    fifths = [F.lpad(F.upper(F.conv(F.substring(F.sha1(content), at, 10), 16, 32)), 8, "0")
              for at in (1, 11, 21, 31)]
    return F.translate(F.concat(*fifths), digits, BASE32)


def write_warc(pages: DataFrame, path: str, least_bytes: int = 0, date: str = "1970-01-01T00:00:00Z",
               captures_per_file: int = 5000) -> None:
    """Write ``page_id, url, html`` as gzipped WARC files in the folder ``path``.

    Of the pages with equal payloads of at least ``least_bytes`` bytes, that with
    the largest id is a response and the others are revisits that refer to it. A
    null html is an empty payload. Pages without an id are revisits of an equal
    page that has one, or else responses. Repeated rows are captures of their own.
    Other columns are ignored; line breaks in a url are dropped.
    """
    captures = pages.select(
        "page_id", F.regexp_replace("url", r"[\r\n]", "").alias("url"),
        F.coalesce("html", F.lit("")).alias("html")).withColumn("digest", sha1_base32(F.col("html")))
    # Grouped by one form of the digest and joined by another, so that both sides
    # are shuffled and a payload that very many pages share can be split.
    firsts = (captures.groupBy(F.sha1("html").alias("sha1")).agg(
        F.max("page_id").alias("first_id"), F.first("digest").alias("first_digest")).drop("sha1"))
    joined = captures.join(firsts, F.col("digest") == F.col("first_digest"))
    size = F.octet_length("html")
    revisit = (size >= least_bytes) & F.col("first_id").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first_id"))
    name = lambda page, kind: F.concat(F.lit("<urn:page:"), F.coalesce(page.cast("string"), F.lit("none")),
                                       F.lit(":"), F.col("digest"), F.lit(f":{kind}>"))
    kind = F.when(revisit, "revisit").otherwise("response")
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{END}Content-Type: text/html; charset=utf-8{END}Content-Length: "),
                    size, F.lit(END * 2))
    payload = F.when(revisit, "").otherwise(F.col("html"))
    main = _record(kind, name(F.col("page_id"), "response"), F.concat(http, payload), date, [
        ("Target-URI", F.col("url")), ("Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        ("Refers-To", F.when(revisit, name(F.col("first_id"), "response"))),
        ("Profile", F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))],
        "application/http; msgtype=response")
    concurrent = [("Target-URI", F.col("url")), ("Concurrent-To", name(F.col("page_id"), "response"))]
    request = _record(F.lit("request"), name(F.col("page_id"), "request"), F.lit(f"GET / HTTP/1.1{END * 2}"),
                      date, concurrent, "application/http; msgtype=request")
    about = F.concat_ws(END, F.concat(F.lit("page-id: "), "page_id"),
                        F.when(revisit, F.concat(F.lit("first-page-id: "), "first_id")), F.lit(""))
    metadata = _record(F.lit("metadata"), name(F.col("page_id"), "metadata"), about, date, concurrent,
                       "application/warc-fields")
    (joined.select(F.concat_ws(END * 2, main, request, metadata).alias("value"))
     .write.option("lineSep", END * 2).option("compression", "gzip")
     .option("maxRecordsPerFile", captures_per_file).text(path))


def _record(kind: Column, name: Column, block: Column, date: str, fields: list, content: str) -> Column:
    """One record without its closing blank line; fields that are null are left out."""
    lines = [F.lit("WARC/1.1"), F.concat(F.lit("WARC-Type: "), kind), F.concat(F.lit("WARC-Record-ID: "), name),
             F.lit(f"WARC-Date: {date}")]
    lines += [F.concat(F.lit(f"WARC-{field}: "), value) for field, value in fields]
    lines += [F.lit(f"Content-Type: {content}"), F.concat(F.lit("Content-Length: "), F.octet_length(block))]
    return F.concat(F.concat_ws(END, *lines), F.lit(END * 2), block)


def parse_warc(content: bytes) -> Iterator[dict]:
    """The records of one archive, gzipped as a whole, by record, or not at all."""
    stream = io.BytesIO(content)
    stream = io.BufferedReader(gzip.GzipFile(fileobj=stream)) if content[:2] == b"\x1f\x8b" else stream
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue  # the blank lines after a record
        head = _fields(iter(stream.readline, b""))
        block = stream.read(int(head.get("content-length", 0)))
        row = {"record_id": head.get("warc-record-id"), "type": head.get("warc-type"),
               "concurrent_to": head.get("warc-concurrent-to"), "refers_to": head.get("warc-refers-to"),
               "target_uri": head.get("warc-target-uri"),
               "payload_digest": (head.get("warc-payload-digest") or "").rpartition(":")[2] or None,
               "full_length": None, "fields": [], "payload": block}
        if head.get("content-type", "").startswith("application/http"):
            http, _, row["payload"] = block.partition(b"\r\n\r\n")
            fields = _fields(iter(http.split(b"\r\n")[1:]))
            row["fields"] = list(fields.items())
            length = fields.get("content-length", "")
            row["full_length"] = int(length) if length.isdecimal() else None
        elif head.get("content-type") == "application/warc-fields":
            row["fields"] = list(_fields(iter(block.split(b"\r\n"))).items())
        yield row


def _fields(lines: Iterator[bytes]) -> dict[str, str]:
    """``name: value`` lines up to a blank one, names in lower case."""
    found = {}
    for line in lines:
        if not line.strip():
            break
        name, _, value = line.decode("utf-8", "replace").partition(":")
        found[name.strip().lower()] = value.strip()
    return found


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the archives under ``path``, with the columns ``RECORD``.

    ``full_length`` is the payload's length as the HTTP header states it, which a
    revisit keeps although its payload is stored elsewhere.
    """
    fields = pa.schema([("record_id", pa.string()), ("type", pa.string()), ("concurrent_to", pa.string()),
                        ("refers_to", pa.string()), ("target_uri", pa.string()), ("payload_digest", pa.string()),
                        ("full_length", pa.int64()), ("fields", pa.map_(pa.string(), pa.string())),
                        ("payload", pa.binary())])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                held, size = [], 0
                for record in parse_warc(content.as_py()):
                    held.append(record)
                    size += len(record["payload"])
                    if size > 1 << 22:
                        yield pa.RecordBatch.from_pylist(held, fields)
                        held, size = [], 0
                yield pa.RecordBatch.from_pylist(held, fields)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path)
    return files.select("content").mapInArrow(rows, RECORD)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One row per capture: the columns of its response or revisit, and
    ``requests`` and ``metadata``, the arrays of records concurrent to it."""
    main = records.where("type IN ('response', 'revisit')").drop("concurrent_to")
    others = records.where("type IN ('request', 'metadata')").groupBy(
        F.col("concurrent_to").alias("capture_id")).agg(*[
            F.collect_list(F.when(F.col("type") == kind, F.struct("record_id", "fields"))).alias(name)
            for kind, name in (("request", "requests"), ("metadata", "metadata"))])
    return main.join(others, F.col("record_id") == F.col("capture_id"), "left").drop("capture_id")


def page_captures(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, read the archives back, and describe each page's capture."""
    path = scratch_path(spark, "warc")
    write_warc(read_table(spark, folder, "pages"), path)
    records = read_warc(spark, path)
    stored = F.col("type") == "response"
    described = records.withColumns({
        "payload_bytes": F.when(stored, F.octet_length("payload").cast("long")).otherwise(F.col("full_length")),
        "payload_digest": F.when(stored, sha1_base32(F.col("payload"))).otherwise(F.col("payload_digest")),
    }).drop("payload")
    about = lambda name: F.col("metadata")[0]["fields"][name].cast("long")
    return assemble_captures(described).select(
        about("page-id").alias("page_id"), "payload_bytes", "payload_digest", F.col("type").alias("record_type"),
        about("first-page-id").alias("refers_to"))
