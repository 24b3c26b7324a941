"""WARC archives with one gzip member per record and an index of their offsets.

Archives compressed as a single gzip stream cannot be entered at a record. Each is inflated
once from front to back, its records are written anew as members of their own, and an index
table says where each lies. Records are found by that index from then on.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import posixpath
import re
import uuid
import zlib
from collections.abc import Callable, Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.tables import read_corpus_table, saved, text_slices, utf8_values
from ledgerflow.session import shared_output_dir
from ledgerflow.sources.export_files import arrow_file_system

INDEX = "path string, offset long, length long, record_id string, type string"


def warc_record(headers: dict[str, str], block: bytes) -> bytes:
    """One WARC 1.1 record; control characters in header values are dropped."""
    lines = [f"{name}: {re.sub(r'[\x00-\x1f\x7f]', '', value)}" for name, value in {**headers, "Content-Length": str(len(block))}.items()]
    return "\r\n".join(["WARC/1.1", *lines, "", ""]).encode() + block + b"\r\n\r\n"


def read_record(stream: BinaryIO) -> tuple[dict[str, str], bytes] | None:
    """The next record's headers (names in lower case) and block; None at the end."""
    line = stream.readline()
    while line in (b"\r\n", b"\n"):
        line = stream.readline()
    if not line:
        return None
    if not line.startswith(b"WARC/"):
        raise ValueError(f"no WARC record begins with {line[:40]!r}")
    headers = {}
    while (line := stream.readline()).strip():
        name, _, value = line.decode().partition(":")
        headers[name.strip().lower()] = value.strip()
    size = int(headers["content-length"])
    block = stream.read(size)
    if len(block) < size:
        raise EOFError("the archive ends within a record")
    return headers, block


def _per_file(folder: str, work: Callable[[dict, BinaryIO], Iterator[dict]], suffix: str):
    """Run ``work`` on each row, with a new file in ``folder`` to write to.

    A name belongs to one attempt of one task. What a lost or repeated attempt wrote is
    named in no table, so nobody reads it.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, base = arrow_file_system(folder)
        for batch in batches:
            for row in batch.to_pylist():
                files.create_dir(base, recursive=True)
                path = posixpath.join(base, uuid.uuid4().hex + suffix)
                with files.open_output_stream(path, compression=None) as out:
                    rows = [{"path": posixpath.join(folder, posixpath.basename(path)), **found} for found in work(row, out)]
                yield pa.RecordBatch.from_pylist(rows, pa.schema([("path", pa.string()), ("offset", pa.int64()), ("length", pa.int64()), ("record_id", pa.string()), ("type", pa.string())]))

    return run


def normalise_archives(archives: DataFrame, folder: str, level: int = 6) -> DataFrame:
    """Rewrite each gzipped WARC file named in column path with a gzip member per record.

    The new files lie in ``folder``, which all executors must reach. Returns their index:
    path, offset and length of each record's member, its id and type. A file may hold one
    stream or many; it is read once, one record at a time. An archive that ends within a
    record is an error.
    """

    def rewrite(row: dict, out: BinaryIO) -> Iterator[dict]:
        files, path = arrow_file_system(row["path"])
        at = 0
        with files.open_input_stream(path, compression=None) as raw, gzip.GzipFile(fileobj=raw) as stream:
            while record := read_record(stream):
                headers, block = record
                member = zlib.compressobj(level, zlib.DEFLATED, 31)
                names = {"-".join(part.capitalize() if part != "warc" else "WARC" for part in name.split("-")): value for name, value in headers.items() if name != "content-length"}
                data = member.compress(warc_record(names, block)) + member.flush()
                out.write(data)
                yield {"offset": at, "length": len(data), "record_id": headers.get("warc-record-id"), "type": headers.get("warc-type")}
                at += len(data)

    spread = archives.select("path").repartition(max(1, 2 * archives.count()), "path")
    return saved(spread.mapInArrow(_per_file(folder, rewrite, ".warc.gz"), INDEX), "archive-index")


def read_indexed_records(index: DataFrame) -> DataFrame:
    """``headers, block`` of each indexed record, read from its own gzip member."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, source = None, None
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                headers, blocks = [], []
                for row in batch.slice(start, 256).to_pylist():
                    if row["path"] != current:
                        current = row["path"]
                        files, path = arrow_file_system(current)
                        source = files.open_input_file(path)
                    source.seek(row["offset"])
                    with gzip.GzipFile(fileobj=pa.BufferReader(source.read(row["length"]))) as member:
                        found = read_record(member)
                    headers.append(list(found[0].items()))
                    blocks.append(found[1])
                yield pa.RecordBatch.from_arrays([pa.array(headers, pa.map_(pa.string(), pa.string())), pa.array(blocks, pa.binary())], ["headers", "block"])

    return index.mapInArrow(read, "headers map<string,string>, block binary")


def archive_pages(pages: DataFrame, folder: str, least_bytes: int = 0, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write ``page_id, url, html`` rows as WARC files of one gzip stream each; returns their paths.

    Of pages with equal payloads of ``least_bytes`` or more, the one with the largest
    page_id is stored, the others refer to it. A null html is an empty payload; rows that
    repeat the largest page_id are stored each; a null page_id counts as the smallest.
    """
    payload = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", "url", payload.alias("html"))
    digests = pages.select("page_id", F.sha1(F.encode("html", "UTF-8")).alias("digest"), F.octet_length("html").alias("bytes"))
    digests = saved(digests.where(F.col("bytes") >= least_bytes), "payload-digests")
    stored = digests.groupBy(F.col("digest").alias("of")).agg(F.max("page_id").alias("refers_to"), F.count("*").alias("pages")).where("pages > 1")
    revisits = digests.join(stored, F.col("digest") == F.col("of")).where(~F.col("page_id").eqNullSafe(F.col("refers_to")))
    revisits = saved(revisits.select(F.col("page_id").alias("revisit"), "refers_to", "digest").distinct(), "revisits")
    same = F.col("page_id").eqNullSafe(F.col("revisit")) & (F.sha1(F.encode("html", "UTF-8")) == F.col("digest"))
    linked = pages.join(revisits, same, "left").select("page_id", "url", "html", "refers_to")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, base = arrow_file_system(folder)
        files.create_dir(base, recursive=True)
        name = uuid.uuid4().hex + ".warc.gz"
        with files.open_output_stream(posixpath.join(base, name), compression=None) as raw, gzip.GzipFile(fileobj=raw, mode="wb", compresslevel=1, mtime=0) as out:
            for batch in text_slices(batches, "html"):
                ids, urls, stored_ids = (batch.column(column).to_pylist() for column in ("page_id", "url", "refers_to"))
                for page_id, url, body, stored_id in zip(ids, urls, utf8_values(batch.column("html")), stored_ids, strict=True):
                    digest = base64.b32encode(hashlib.sha1(body).digest()).decode()
                    headers = {"WARC-Type": "response" if stored_id is None else "revisit", "WARC-Record-ID": f"<urn:page:{page_id}>", "WARC-Date": date}
                    headers |= {"WARC-Target-URI": url or "", "WARC-Payload-Digest": f"sha1:{digest}", "Content-Type": "application/http;msgtype=response"}
                    if stored_id is not None:
                        headers |= {"WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", "WARC-Refers-To": f"<urn:page:{stored_id}>"}
                    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(body)}\r\n\r\n".encode()
                    out.write(warc_record(headers, http + (body if stored_id is None else b"")))
        yield pa.RecordBatch.from_pydict({"path": [posixpath.join(folder, name)]})

    return saved(linked.mapInArrow(write, "path string"), "archives")


def page_records(index: DataFrame) -> DataFrame:
    """What the archives say of each page: id, payload size and digest, record type, page referred to."""
    records = read_indexed_records(index)
    header = lambda name: F.col("headers")[name]
    page = lambda name: F.regexp_extract(header(name), r"^<urn:page:(-?\d+)>$", 1).try_cast("long")
    http = F.decode(F.substring("block", 1, 200), "ISO-8859-1")
    return records.select(
        page("warc-record-id").alias("page_id"),
        F.regexp_extract(http, r"\r\nContent-Length: (\d+)\r\n", 1).cast("long").alias("payload_bytes"),
        F.regexp_replace(header("warc-payload-digest"), "^sha1:", "").alias("payload_digest"),
        header("warc-type").alias("record_type"),
        page("warc-refers-to").alias("refers_to"),
    )


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages of a folder of tables, normalise the archives and read them back."""
    folder = shared_output_dir(spark, "warc")
    archives = archive_pages(read_corpus_table(spark, root, "pages"), f"{folder}/streams")
    return page_records(normalise_archives(archives, f"{folder}/records"))
