"""Write web pages as WARC archives that store each payload once, and read them back.

Pages with the payload of an earlier page become revisit records that refer to
it.  Which page refers to which is found from headers alone (id, digest and
length); payloads are never brought together by their digest, so a payload that
any number of pages share doesn't gather in one task.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fanline.llm.common import file_system, slices, staged

PAGE = "urn:page:"
RECORDS = ("page_id bigint, url string, record_type string, refers_to bigint, payload binary, "
           "payload_bytes bigint, payload_digest string")
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def resolve_revisits(pages: DataFrame, min_bytes: int = 100) -> DataFrame:
    """Pages (page_id, url, html) with payload, payload_bytes, payload_digest and refers_to.

    Of pages with equal payloads of at least ``min_bytes``, the one with the
    smallest page_id is the response (refers_to is null) and the others refer
    to it.  A null html is an empty payload.  Rows that repeat the response's
    page_id, and rows of a payload that no page_id names, are responses too.
    """
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    pages = (pages.select(F.col("page_id").cast("bigint"), F.col("url").cast("string"), payload.alias("payload"))
             .withColumns({"payload_bytes": F.octet_length("payload").cast("bigint"), "payload_digest": F.sha2("payload", 256)}))
    headers = staged(pages.filter(F.col("payload_bytes") >= min_bytes).select("page_id", "payload_digest"), "headers")
    originals = staged(headers.groupBy("payload_digest").agg(F.min("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n"))
                       .filter("n > 1 AND refers_to IS NOT NULL").drop("n"), "originals")
    revisits = staged(headers.join(originals, "payload_digest").filter(~F.col("page_id").eqNullSafe(F.col("refers_to"))).distinct(), "revisits")
    same = (pages["payload_digest"] == revisits["payload_digest"]) & pages["page_id"].eqNullSafe(revisits["page_id"])
    return pages.join(revisits, same, "left").select(pages["*"], "refers_to")


def header_text(value: str) -> str:
    return quote(value, safe="%/:=&?~#+!$,;'@()*[]")


def record(row: dict, date: str) -> bytes:
    """One WARC record, a gzip member of its own."""
    revisit = row["refers_to"] is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['payload_bytes']}\r\n\r\n".encode()
    block = http if revisit else http + row["payload"]
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<{PAGE}{'' if row['page_id'] is None else row['page_id']}>",
        "WARC-Date": date,
        "WARC-Target-URI": None if row["url"] is None else header_text(row["url"]),
        "WARC-Payload-Digest": f"sha256:{row['payload_digest']}",
        "WARC-Profile": REVISIT if revisit else None,
        "WARC-Refers-To": f"<{PAGE}{row['refers_to']}>" if revisit else None,
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None) + "\r\n"
    return gzip.compress(head.encode() + block + b"\r\n\r\n", 6, mtime=0)


def write_archives(pages: DataFrame, folder: str, min_bytes: int = 100, max_file_bytes: int = 1 << 30) -> DataFrame:
    """Write ``pages`` as archives in ``folder``; returns their list (file, n_records).

    A task that runs again writes files of new names, and the list has only
    those of the run that counted, so readers go by the list.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = file_system(folder)
        store.create_dir(root, recursive=True)
        out, name, n, size = None, "", 0, 0
        for batch in slices(batches, 64):
            for row in batch.to_pylist():
                if out is None:
                    name, n, size = f"pages-{uuid.uuid4().hex}.warc.gz", 0, 0
                    out = store.open_output_stream(f"{root}/{name}", compression=None)
                data = record(row, date)
                out.write(data)
                n, size = n + 1, size + len(data)
                if size >= max_file_bytes:
                    out.close()
                    out = None
                    yield pa.RecordBatch.from_pydict({"file": [name], "n_records": [n]})
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"file": [name], "n_records": [n]})

    return staged(resolve_revisits(pages, min_bytes).mapInArrow(write, "file string, n_records bigint"), "archives")


def headers(archive: gzip.GzipFile) -> dict[str, str]:
    found = {}
    while (line := archive.readline()) not in (b"\r\n", b""):
        name, _, value = line.decode().partition(":")
        found[name.strip().lower()] = value.strip()
    return found


def page_of(uri: str | None) -> int | None:
    number = (uri or "").strip("<>").removeprefix(PAGE)
    return int(number) if number else None


def records(archive: gzip.GzipFile) -> Iterator[tuple]:
    """Rows of RECORDS from an open archive, one in memory at a time."""
    while fields := headers(archive):
        kind, end = fields["warc-type"], archive.tell() + int(fields["content-length"])
        http = headers(archive)
        body = archive.read(end - archive.tell())
        archive.read(4)
        digest = fields["warc-payload-digest"].removeprefix("sha256:")
        if kind == "response" and hashlib.sha256(body).hexdigest() != digest:
            raise ValueError(f"damaged record {fields['warc-record-id']}")
        yield (page_of(fields["warc-record-id"]), fields.get("warc-target-uri"), kind, page_of(fields.get("warc-refers-to")),
               body if kind == "response" else None, int(http["content-length"]), digest)


def read_archives(spark: SparkSession, folder: str, archives: DataFrame) -> DataFrame:
    """One row per record of the listed archives; a revisit has its payload's size and digest but no payload."""
    names = RECORDS.replace(",", "").split()[::2]
    types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary(), pa.int64(), pa.string()]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = file_system(folder)
        for batch in batches:
            for name in batch["file"].to_pylist():
                with store.open_input_file(f"{root}/{name}") as raw, gzip.GzipFile(fileobj=raw) as archive:
                    rows = []
                    for row in records(archive):
                        rows.append(row)
                        if len(rows) == 256:
                            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
                            rows = []
                    if rows:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    return archives.select("file").repartition(max(1, archives.count())).mapInArrow(read, RECORDS)
