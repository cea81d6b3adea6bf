"""Web archives: writing pages as WARC records, normalising the gzip files, and reading records by offset.

Spark writes each archive as one gzip stream. Such a file can only be read
from its start, so the normaliser inflates the stream once, writes every
record as a gzip member of its own and adds a sidecar index of offsets. A
record can then be read alone. Pages with equal payloads are stored once: the
others are revisit records that refer to it.
"""

from __future__ import annotations

import hashlib
import json
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from blotter.llm.files import TaskFile, open_input
from blotter.llm.sizes import broadcast_if_small
from blotter.session import fresh_dir

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX = "file string, offset long, length long, record_id string, record_type string"
RECORDS = "record_id string, record_type string, refers_to string, payload_digest string, payload_bytes long, payload binary"
READ_BYTES = 1 << 20
CRLF = "\r\n"


def mark_revisits(pages: DataFrame, least_bytes: int = 1000) -> DataFrame:
    """(page_id, url, html) with payload digest and size, and ``refers_to``: the page that holds the same payload.

    Of equal payloads of at least ``least_bytes`` bytes the largest page_id
    holds the payload. A null html is an empty payload.
    """
    spark = pages.sparkSession
    html = F.coalesce(F.col("html").cast("string"), F.lit(""))
    known = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), html.alias("html")) \
        .withColumn("payload_digest", F.sha1("html")).withColumn("payload_bytes", F.octet_length("html").cast("long"))
    path = fresh_dir(spark, "equal-payloads")
    known.filter(F.col("payload_bytes") >= least_bytes).groupBy("payload_digest").agg(
        F.max("page_id").alias("holder"), F.count("*").alias("pages")).filter("pages > 1").drop("pages").write.parquet(path)
    refers = F.when((F.col("payload_bytes") >= least_bytes) & (F.col("page_id") != F.col("holder")), F.col("holder"))
    return known.join(broadcast_if_small(spark.read.parquet(path)), "payload_digest", "left").withColumn("refers_to", refers).drop("holder")


def _urn(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(page_id.cast("string"), F.lit("none")), F.lit(">"))


def record_text(captured_at: str) -> Column:
    """One WARC record, without its last line break, from the columns of ``mark_revisits``."""
    revisit = F.col("refers_to").isNotNull()
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=utf-8{CRLF}Content-Length: "),
                    F.col("payload_bytes").cast("string"), F.lit(CRLF * 2))
    block = F.concat(http, F.when(revisit, "").otherwise(F.col("html")))
    size = F.octet_length(http) + F.when(revisit, 0).otherwise(F.col("payload_bytes"))
    uri = F.regexp_replace(F.coalesce(F.col("url"), _urn(F.col("page_id"))), r"\s", "%20")
    return F.concat(
        F.lit(f"WARC/1.1{CRLF}WARC-Type: "), F.when(revisit, "revisit").otherwise("response"),
        F.lit(f"{CRLF}WARC-Record-ID: "), _urn(F.col("page_id")), F.lit(f"{CRLF}WARC-Date: {captured_at}{CRLF}WARC-Target-URI: "), uri,
        F.lit(f"{CRLF}WARC-Payload-Digest: sha1:"), F.col("payload_digest"),
        F.when(revisit, F.concat(F.lit(f"{CRLF}WARC-Refers-To: "), _urn(F.col("refers_to")), F.lit(f"{CRLF}WARC-Profile: {REVISIT_PROFILE}"))).otherwise(""),
        F.lit(f"{CRLF}Content-Type: application/http; msgtype=response{CRLF}Content-Length: "), size.cast("string"), F.lit(CRLF * 2),
        block, F.lit(CRLF))


def write_archives(pages: DataFrame, folder: str, captured_at: str = "1970-01-01T00:00:00Z") -> None:
    """Write every page as a WARC record; each task writes one gzip stream."""
    mark_revisits(pages).select(record_text(captured_at).alias("record")).write.option("lineSep", CRLF).option("compression", "gzip").text(folder)


def inflated(path: str) -> Iterator[bytes]:
    """The content of a gzip file of one or many members, a piece at a time."""
    with open_input(path) as file:
        stream = zlib.decompressobj(wbits=31)
        while data := file.read(READ_BYTES):
            while data:
                yield stream.decompress(data)
                data = stream.unused_data if stream.eof else b""
                if stream.eof:
                    stream = zlib.decompressobj(wbits=31)


def split_records(pieces: Iterator[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and whole bytes of each record of an inflated archive."""
    held = bytearray()
    for piece in pieces:
        held += piece
        while (end := held.find(b"\r\n\r\n")) >= 0:
            headers = _headers(bytes(held[:end]))
            size = end + 4 + int(headers["content-length"]) + 4
            if len(held) < size:
                break
            yield headers, bytes(held[:size])
            del held[:size]
    if held:
        raise ValueError("the archive ends within a record")


def _headers(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split(CRLF)[1:]
    return {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def normalise_archives(spark: SparkSession, folder: str, out: str, level: int = 6) -> DataFrame:
    """Rewrite whole-stream gzip archives with one member per record and a sidecar index each.

    Returns the indexes' rows: file, offset and length of each record's member.
    """

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                name = path.rsplit("/", 1)[-1].removesuffix(".txt.gz")
                archive, index = TaskFile(f"{out}/archives/{name}.warc.gz"), TaskFile(f"{out}/index/{name}.jsonl")
                for headers, record in split_records(inflated(path)):
                    deflate = zlib.compressobj(level, wbits=31)
                    member = deflate.compress(record) + deflate.flush()
                    index.write(json.dumps({
                        "file": archive.path, "offset": archive.size, "length": len(member),
                        "record_id": headers["warc-record-id"], "record_type": headers["warc-type"]}).encode() + b"\n")
                    archive.write(member)
                archive.close()
                index.close()
                yield pa.RecordBatch.from_pydict({"file": [archive.path]})

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(folder).select("path")
    count = max(1, files.count())
    files.repartition(count).mapInArrow(rewrite, "file string").write.format("noop").mode("overwrite").save()
    return spark.read.schema(INDEX).json(f"{out}/index")


def read_records(index: DataFrame) -> DataFrame:
    """Read the indexed records alone, by offset; payloads are checked against their digests."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file, name = None, None
        for batch in batches:
            for first in range(0, batch.num_rows, 256):
                rows = []
                for row in batch.slice(first, 256).to_pylist():
                    if row["file"] != name:
                        if file:
                            file.close()
                        file, name = open_input(row["file"]), row["file"]
                    file.seek(row["offset"])
                    rows.append(_parsed(zlib.decompress(file.read(row["length"]), wbits=31)))
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), (
                        *[pa.string()] * 4, pa.int64(), pa.binary()))],
                        ["record_id", "record_type", "refers_to", "payload_digest", "payload_bytes", "payload"])
        if file:
            file.close()

    return index.select("file", "offset", "length").mapInArrow(read, RECORDS)


def _parsed(record: bytes) -> tuple:
    head, _, rest = record.partition(b"\r\n\r\n")
    headers = _headers(head)
    http, _, payload = rest[:-4].partition(b"\r\n\r\n")
    digest = headers["warc-payload-digest"].removeprefix("sha1:")
    if headers["warc-type"] == "revisit":
        payload = None
    elif hashlib.sha1(payload).hexdigest() != digest:
        raise ValueError(f"record {headers['warc-record-id']} is damaged: its payload digest differs")
    return (headers["warc-record-id"], headers["warc-type"], headers.get("warc-refers-to"), digest,
            int(_headers(http)["content-length"]), payload)
