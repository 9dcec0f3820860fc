"""Web archives in the WARC 1.1 format, written and read by Spark tasks.

Writing gives an index with the place of every record. Reading takes any selection of that index,
sorts it by place, and fetches neighbouring records with one read.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from uuid import uuid4

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourfold.llm.tables import broadcast_if_small, read_table, written
from hourfold.session import new_workspace

MIN_REVISIT = 1_000  # bytes from which an equal payload is stored once
GAP = 64 * 1024  # unselected bytes that are read along rather than starting another read
READ = 8 * 1024 * 1024
SEGMENT = 64 * 1024 * 1024
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX = "file string, offset long, length long, page_id long, url string, payload_digest string"


def record(page_id: int, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One gzip member: a response, or a revisit that has the HTTP header only."""
    header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = header + (payload if refers_to is None else b"")
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": "".join(url.split()) if url else None,
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        "WARC-Profile": None if refers_to is None else PROFILE,
        "WARC-Refers-To": None if refers_to is None else f"<urn:page:{refers_to}>",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    lines = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return gzip.compress(f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n", 1, mtime=0)


def parsed(data: bytes) -> dict:
    """The fields of a record's member, with its HTTP header's payload length and the payload itself."""
    head, _, rest = zlib.decompress(data, 31).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    header, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    http = dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
    return fields | {"payload": payload, "payload_bytes": int(http["Content-Length"])}


def revisits(pages: DataFrame) -> DataFrame:
    """page_id, digest and refers_to of the pages whose payload is stored under a larger page_id."""
    digests = written(pages.where(F.length("payload") >= MIN_REVISIT).select("page_id", F.sha1("payload").alias("digest")), "warc-digests")
    stored = digests.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    return digests.join(stored, "digest").where("page_id < refers_to").select("page_id", "digest", "refers_to").distinct()


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write a record per page into archives under `folder`; returns their index.

    pages: page_id, url and payload (bytes; null counts as empty). Of equal payloads of at least
    MIN_REVISIT bytes the one with the largest page_id is stored, and the others are revisits of it.
    Every attempt of a task writes a file of its own, and the index names those of the attempts that
    succeeded. Pages without a page_id are left out; rows that repeat one have a record each. folder: a path or URI that pyarrow can write to.
    """
    pages = pages.where("page_id is not null").select("page_id", "url", F.coalesce("payload", F.lit(b"")).alias("payload"))
    repeated = written(revisits(pages), "warc-revisits")
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, root = fs.FileSystem.from_uri(folder)
        system.create_dir(root, recursive=True)
        name, offset = f"{uuid4().hex}.warc.gz", 0
        with system.open_output_stream(f"{root}/{name}", compression=None) as out:
            for batch in batches:
                places = []
                for page_id, url, payload, other in zip(batch["page_id"], batch["url"], batch["payload"], batch["refers_to"]):
                    data = record(page_id, url, payload, None if pd.isna(other) else int(other), date)
                    out.write(data)
                    places.append((name, offset, len(data), page_id, url, hashlib.sha1(payload).hexdigest()))
                    offset += len(data)
                yield pd.DataFrame(places, columns=[c.split()[0] for c in INDEX.split(", ")])
    keyed = pages.withColumn("digest", F.when(F.length("payload") >= MIN_REVISIT, F.sha1("payload")))
    return written(keyed.join(broadcast_if_small(repeated), ["page_id", "digest"], "left").mapInPandas(rows, INDEX), "warc-index")


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """The records of the index's rows: page_id, url, record_type, refers_to, payload_bytes, payload_digest, payload.

    A revisit's payload is null; its size and digest are those of the full payload. A stored payload
    that doesn't match its digest raises an error.
    """
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name, places in batch.groupby("file", sort=False):
                with system.open_input_file(f"{root}/{name}") as source:
                    for start, end, run in coalesced(list(zip(places["offset"], places["length"]))):
                        data = source.read_at(end - start, start)
                        yield pd.DataFrame([_row(parsed(data[offset - start:offset - start + length])) for offset, length in run])

    size = index.agg(F.sum("length")).first()[0] or 0
    tasks = max(int(index.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-size // SEGMENT))  # by the archives, as the index is small
    placed = index.repartition(tasks, "file", F.expr(f"offset div {SEGMENT}")).sortWithinPartitions("file", "offset")
    return placed.select("file", "offset", "length").mapInPandas(
        rows, "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary")


def coalesced(places: list[tuple[int, int]]) -> Iterator[tuple[int, int, list[tuple[int, int]]]]:
    """Sorted (offset, length) pairs as reads (start, end, places), over gaps of up to GAP bytes."""
    run: list[tuple[int, int]] = []
    for offset, length in places:
        if run and (offset - sum(run[-1]) > GAP or offset + length - run[0][0] > READ):
            yield run[0][0], sum(run[-1]), run
            run = []
        run.append((offset, length))
    if run:
        yield run[0][0], sum(run[-1]), run


def _row(fields: dict) -> dict:
    stored = fields["WARC-Type"] == "response"
    digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:"))
    if stored and hashlib.sha1(fields["payload"]).digest() != digest:
        raise ValueError(f"the payload of {fields['WARC-Record-ID']} is damaged")
    page = lambda name: int(fields[name][len("<urn:page:"):-1]) if name in fields else None
    return {"page_id": page("WARC-Record-ID"), "url": fields.get("WARC-Target-URI"), "record_type": fields["WARC-Type"], "refers_to": page("WARC-Refers-To"),
            "payload_bytes": fields["payload_bytes"], "payload_digest": digest.hex(), "payload": fields["payload"] if stored else None}


def archived_pages(spark, folder: str) -> DataFrame:
    """Archive every page, read the archives back, and tell how each page is stored."""
    target = new_workspace(spark, "warc")
    target = target if "://" in target or target.startswith("file:") else f"file://{target}"
    pages = read_table(spark, folder, "pages").select("page_id", "url", F.col("html").cast("binary").alias("payload"))
    records = read_records(write_archives(pages, target), target)
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
