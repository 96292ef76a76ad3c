"""Web archives: writing pages as WARC records and reading archives back record by record.

Every record is one gzip member, so archives can be read from any record on.
A page whose payload another page already stores becomes a ``revisit`` record
that names the other one.
"""

from __future__ import annotations

import gzip
import re
import zlib
from collections.abc import Iterator
from hashlib import sha1
from uuid import NAMESPACE_URL, uuid5

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.session import scratch_path
from logloom.sources.tables import load

#: Payloads from this size on are stored once.
REVISIT_BYTES = 1000
#: Bytes and records that an archive holds at most, unless a single record is larger.
FILE_BYTES, RECORDS_PER_FILE = 256_000_000, 5_000
_PIECE = 1 << 16
_EMPTY_MEMBER = gzip.compress(b"", mtime=0)
_RECORD_COLUMNS = ("page_id long, url string, record_type string, refers_to long, payload_bytes long, "
                   "payload_digest string, payload binary")


def _uri(page: int | None) -> str:
    return f"<urn:uuid:{uuid5(NAMESPACE_URL, f'page:{page}')}>"


def encode_record(page: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One WARC record as a gzip member; a revisit keeps the HTTP header but not the payload."""
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    head = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": _uri(page),
            "WARC-Page-ID": page, "WARC-Target-URI": url and re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url),
            "WARC-Payload-Digest": f"sha1:{digest}", "Content-Type": "application/http; msgtype=response"}
    if refers_to is None:
        block += payload
    else:
        head |= {"WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                 "WARC-Refers-To": _uri(refers_to), "WARC-Refers-To-Page-ID": refers_to}
    head |= {"WARC-Block-Digest": f"sha1:{sha1(block).hexdigest()}", "Content-Length": len(block)}
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items() if v is not None)
    record = b"WARC/1.1\r\n" + lines.encode("utf-8", "replace") + b"\r\n" + block + b"\r\n\r\n"
    member = gzip.compress(record, 6, mtime=0)
    # An empty member is legal and ends in a zero byte, as members below 16 MB do anyway.
    return member if member[-1] == 0 else member + _EMPTY_MEMBER


def members(archive: bytes) -> Iterator[bytes]:
    """Content of one gzip member after the other, inflated piece by piece; a cut or damaged one raises."""
    view, at = memoryview(archive), 0
    while at < len(view):
        inflater, parts = zlib.decompressobj(zlib.MAX_WBITS | 16), []
        while not inflater.eof:
            piece = view[at : at + _PIECE]
            if not piece:
                raise ValueError("the archive ends within a record")
            parts.append(inflater.decompress(piece))
            at += len(piece) - len(inflater.unused_data)
        if content := b"".join(parts):
            yield content


def _headers(lines: bytes) -> dict[str, str]:
    pairs = (x.split(":", 1) for x in lines.decode("utf-8", "replace").split("\r\n")[1:] if ":" in x)
    return {k.strip().lower(): v.strip() for k, v in pairs}


def decode_record(record: bytes) -> tuple:
    """Fields of a record, framed by its content length; a wrong length or digest raises."""
    head_end = record.index(b"\r\n\r\n") + 4
    head = _headers(record[:head_end])
    block = record[head_end : head_end + int(head["content-length"])]
    if record[head_end + len(block) :] != b"\r\n\r\n" or len(block) != int(head["content-length"]):
        raise ValueError(f"{head.get('warc-record-id')}: the content length does not frame the record")
    if head["warc-block-digest"] != f"sha1:{sha1(block).hexdigest()}":
        raise ValueError(f"{head.get('warc-record-id')}: the block does not match its digest")
    http_end = block.index(b"\r\n\r\n") + 4
    payload, digest = block[http_end:], head["warc-payload-digest"].removeprefix("sha1:")
    size = int(_headers(block[:http_end])["content-length"])
    revisit = head["warc-type"] == "revisit"
    if not revisit and (len(payload) != size or sha1(payload).hexdigest() != digest):
        raise ValueError(f"{head.get('warc-record-id')}: the payload does not match its digest")
    number = lambda key: int(head[key]) if key in head else None
    return (number("warc-page-id"), head.get("warc-target-uri"), head["warc-type"], number("warc-refers-to-page-id"),
            size, digest, None if revisit else payload)


def write_warc(pages: DataFrame, path: str) -> None:
    """Write ``pages`` (``page_id, url, html``) as gzipped WARC files into the new folder ``path``.

    The payload is the html in UTF-8, empty if null. Of equal payloads of at
    least ``REVISIT_BYTES`` bytes the one with the largest page id is stored;
    pages without an id are always stored.

    Spark's text writer puts the files down, on whatever store ``path`` is: a row
    is a gzip member without its last byte, which is always zero, and that
    zero is the writer's line separator.
    """
    pages = pages.select(F.col("page_id").cast("long"), "url",
                         F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload"))
    large = f"length(payload) >= {REVISIT_BYTES}"
    stored = (pages.where(large).select(F.sha1("payload").alias("digest"), "page_id")
              .groupBy("digest").agg(F.max("page_id").alias("stored"), F.count("*").alias("copies"))
              .where("copies > 1").drop("copies"))
    marked = (pages.withColumn("digest", F.sha1("payload")).join(stored, "digest", "left")
              .withColumn("refers_to", F.expr(f"if({large} AND page_id <> stored, stored, NULL)")))

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"value": [
                encode_record(None if pd.isna(page) else int(page), url, payload, digest, None if pd.isna(to) else int(to))[:-1]
                for page, url, payload, digest, to in batch.itertuples(index=False)]})

    largest = pages.agg(F.max(F.length("payload") + F.coalesce(F.octet_length("url"), F.lit(0)))).first()[0] or 0
    records = max(1, min(RECORDS_PER_FILE, FILE_BYTES // (largest + 2000)))
    (marked.select("page_id", "url", "payload", "digest", "refers_to").mapInPandas(encode, "value binary")
     .select(F.col("value").cast("string")).write.option("lineSep", "\0")
     .option("maxRecordsPerFile", records).text(path))


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Records of all archives in ``path``; the payload of a revisit is null. Damaged records fail the job."""
    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = [c.split()[0] for c in _RECORD_COLUMNS.split(", ")]
        for batch in batches:
            for archive in batch["content"]:
                held, size = [], 0
                for record in members(archive):
                    held.append(decode_record(record))
                    size += len(record)
                    if size > 16 * 1024 * 1024:
                        yield pd.DataFrame(held, columns=columns).astype({"page_id": "Int64", "refers_to": "Int64"})
                        held, size = [], 0
                yield pd.DataFrame(held, columns=columns).astype({"page_id": "Int64", "refers_to": "Int64"})

    return spark.read.format("binaryFile").load(path).select("content").mapInPandas(decode, _RECORD_COLUMNS)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages as web archives below the checkpoint folder, and list the records read back."""
    path = scratch_path(spark, "warc")
    write_warc(load(spark, tables_dir, "pages"), path)
    return read_warc(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")
