"""WARC archives: writing, normalising monolithic gzip files, and reading by offset.

Some writers compress a whole archive as one gzip stream, so no record can be read
without inflating all before it.  The normaliser inflates such a file once, writes
every record as a gzip member of its own, and lists the members' offsets in a file
beside it.  Spark deals the archives out to tasks; each task streams one record at
a time, so memory depends on the largest record only.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
from collections.abc import Callable, Iterator
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexicast.sources.tables import fresh_dir, read_table, shared_dir

#: Smaller payloads are stored again rather than referred to.
MIN_REVISIT_BYTES = 1000
INDEX_SUFFIX = ".offsets"

Headers = dict[str, str]


def record_bytes(page_id: int | None, url: str | None, html: str | None, refers_to: int | None) -> bytes:
    """One WARC record: a response with its payload, or a revisit that names the page holding it."""
    payload = (html or "").encode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    headers = [("WARC-Type", "response" if refers_to is None else "revisit"),
               ("WARC-Record-ID", f"<urn:page:{'' if page_id is None else page_id}>"),
               ("WARC-Date", "1970-01-01T00:00:00Z"),
               ("WARC-Payload-Digest", f"sha1:{digest}"),
               ("Content-Type", "application/http; msgtype=response"), ("Content-Length", str(len(block)))]
    if url is not None:
        headers.append(("WARC-Target-URI", re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url)))
    if refers_to is not None:
        headers += [("WARC-Refers-To", f"<urn:page:{refers_to}>"),
                    ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")]
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers).encode() + b"\r\n" + block + b"\r\n\r\n"


def read_record(stream: BinaryIO) -> tuple[bytes, Headers, bytes] | None:
    """The next record as (header bytes, headers, block); None at the end."""
    line = stream.readline()
    while line in (b"\r\n", b"\n"):
        line = stream.readline()
    if not line:
        return None
    head, headers = [line], {}
    while (line := stream.readline()) not in (b"\r\n", b"\n", b""):
        head.append(line)
        name, _, value = line.decode().partition(":")
        headers[name.strip().lower()] = value.strip()
    size = int(headers["content-length"])
    block = stream.read(size)
    if len(block) != size:
        raise EOFError("the archive ends inside a record")
    return b"".join(head) + b"\r\n", headers, block


def normalise_archive(source: BinaryIO, target: BinaryIO, level: int = 6) -> Iterator[tuple[int, int, str]]:
    """Copy a gzip archive with one member per record; yields offset, length and record id of each."""
    offset = 0
    with gzip.GzipFile(fileobj=source) as inflated:
        while (record := read_record(inflated)) is not None:
            member = gzip.compress(record[0] + record[2] + b"\r\n\r\n", level, mtime=0)
            target.write(member)
            yield offset, len(member), record[1].get("warc-record-id", "")
            offset += len(member)


def _on_paths(paths: DataFrame, work: Callable[[str], Iterator[dict]], schema: str) -> DataFrame:
    """Run ``work`` on every path of the column ``path`` and collect the rows it yields, a thousand at a time."""
    kinds = paths.sparkSession.createDataFrame([], schema).limit(0).toArrow().schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for batch in batches:
            for path in batch.column("path").to_pylist():
                for row in work(path):
                    rows.append(row)
                    if len(rows) == 1000:
                        yield pa.RecordBatch.from_pylist(rows, kinds)
                        rows = []
        yield pa.RecordBatch.from_pylist(rows, kinds)

    return paths.select("path").mapInArrow(run, schema)


def with_originals(pages: DataFrame) -> DataFrame:
    """Add ``refers_to``: of pages with equal long payloads, the largest page_id; null for that page and all others.

    The digests are counted before they meet the pages, and the join is one that
    Spark can split, so a payload that fills much of the crawl overloads no task.
    """
    digest = F.when(F.octet_length(F.encode("html", "UTF-8")) >= MIN_REVISIT_BYTES, F.sha1(F.encode("html", "UTF-8")))
    told = pages.select("page_id", "url", "html", digest.alias("digest"))
    originals = (told.groupBy("digest").agg(F.max("page_id").alias("original"), F.count("*").alias("copies"))
                 .where("digest is not null and copies > 1").drop("copies"))
    return told.join(originals, "digest", "left").select(
        "page_id", "url", "html", F.when(F.col("page_id") < F.col("original"), F.col("original")).alias("refers_to"))


def write_monolithic(pages: DataFrame, folder: str) -> DataFrame:
    """Write one single-stream gzip archive per partition; returns their paths.

    A repeated task writes under a new name, and only the names of finished tasks
    are returned, so half-written files are never read.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch = next(batches, None)
        if batch is None:
            return
        system, root = fs.FileSystem.from_uri(folder)
        system.create_dir(root, recursive=True)
        name = f"pages-{uuid.uuid4().hex}.warc.gz"
        with system.open_output_stream(f"{root}/{name}", compression=None) as out, \
                gzip.GzipFile(fileobj=out, mode="wb", compresslevel=1, mtime=0) as stream:
            while batch is not None:
                for row in zip(*(batch.column(c) for c in ("page_id", "url", "html", "refers_to"))):
                    stream.write(record_bytes(*(v.as_py() for v in row)))
                batch = next(batches, None)
        yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"]})

    return pages.select("page_id", "url", "html", "refers_to").mapInArrow(write, "path string").checkpoint()


def normalise_archives(paths: DataFrame, folder: str) -> DataFrame:
    """Normalise the archives of the column ``path`` into ``folder``, with an offset index beside each; returns the new paths."""
    def work(path: str) -> Iterator[dict]:
        source_system, source = fs.FileSystem.from_uri(path)
        system, root = fs.FileSystem.from_uri(folder)
        system.create_dir(root, recursive=True)
        name = f"records-{uuid.uuid4().hex}.warc.gz"
        with source_system.open_input_stream(source, compression=None) as given, \
                system.open_output_stream(f"{root}/{name}", compression=None) as out, \
                system.open_output_stream(f"{root}/{name}{INDEX_SUFFIX}") as index:
            for offset, length, record_id in normalise_archive(given, out):
                index.write(f"{offset}\t{length}\t{record_id}\n".encode())
        yield {"path": f"{folder}/{name}"}

    return _on_paths(paths, work, "path string").checkpoint()


def _page(urn: str | None) -> int | None:
    digits = (urn or "").strip("<>").rpartition(":")[2]
    return int(digits) if digits else None


def read_archives(paths: DataFrame) -> DataFrame:
    """Read normalised archives record by record through their offset indexes.

    The digest and size of a response come from its payload, those of a revisit
    from its headers, where the full payload's are kept.
    """
    def work(path: str) -> Iterator[dict]:
        system, root = fs.FileSystem.from_uri(path)
        with system.open_input_stream(root + INDEX_SUFFIX) as index:
            places = [tuple(map(int, x.split(b"\t")[:2])) for x in index.read().splitlines()]
        with system.open_input_file(root) as archive:
            for offset, length in places:
                archive.seek(offset)
                with gzip.GzipFile(fileobj=pa.BufferReader(archive.read(length))) as member:
                    _, headers, block = read_record(member)
                http, _, payload = block.partition(b"\r\n\r\n")
                revisit = headers["warc-type"] == "revisit"
                size = int(re.search(rb"(?i)\r\ncontent-length: *(\d+)", http)[1]) if revisit else len(payload)
                stored = base64.b32decode(headers["warc-payload-digest"].partition(":")[2]).hex()
                yield {"page_id": _page(headers["warc-record-id"]), "payload_bytes": size,
                       "payload_digest": stored if revisit else hashlib.sha1(payload).hexdigest(),
                       "record_type": headers["warc-type"], "refers_to": _page(headers.get("warc-refers-to"))}

    return _on_paths(paths, work, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")


def archived_pages(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Archive every crawled page, normalise the archives, and list the records read back."""
    shared_dir(spark)
    folder = fresh_dir(spark, "warc")
    written = write_monolithic(with_originals(read_table(spark, dataset_dir, "pages")), f"{folder}/monolithic")
    return read_archives(normalise_archives(written, f"{folder}/records"))
