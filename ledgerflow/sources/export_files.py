"""Sink of the export: CP866 text files under branch directories, plus their registry rows.

Spark's text writer cannot name files or change the encoding (it writes UTF-8
whatever the option says), so documents are written by the executors themselves:
the documents are hash-partitioned by target path, so every file is written by
exactly one task, sorted by a hash of the path and by order id within the partition (in
the order of the paths, all tasks would be in the same folder at the same time and wait
for each other), encoded with CP866 ('?' for a character the code page lacks) and written to a temporary name that
is renamed into place. A retried task rewrites its own temporary file, so losing an
executor never leaves a half-written or doubled file. ``root`` is a path or URI
(``file:``, ``hdfs://``, ``s3://``, ...) that every executor can reach; it is opened
through Arrow's file systems, so no shared POSIX mount is needed on a cluster.
"""

from __future__ import annotations

import codecs
import posixpath
import uuid
from collections.abc import Iterator

import pandas as pd
from pyarrow import fs as pafs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ENCODING = "cp866"

#: The code page as a table, with which encoding is many times faster than with the codec of that name.
_CODE_PAGE = codecs.charmap_build(bytes(range(256)).decode(ENCODING))

MANIFEST_SCHEMA = "directory string, file_name string, path string, documents long, bytes long"


def encode_document(text: str) -> bytes:
    """Document text as CP866 bytes; every line, the last included, ends in LF."""
    return codecs.charmap_encode(text + "\n", "replace", _CODE_PAGE)[0]


def arrow_file_system(root: str) -> tuple[pafs.FileSystem, str]:
    """Arrow file system and path of ``root``; Hadoop's s3a:// and s3n:// name Arrow's s3://."""
    for alias in ("s3a://", "s3n://"):
        if root.startswith(alias):
            root = "s3://" + root[len(alias):]
    return pafs.FileSystem.from_uri(root)


def _writer(root: str):
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        filesystem, base = arrow_file_system(root)
        open_path = None
        handle = None
        tmp = None
        count = 0
        size = 0
        folders = set()
        complete: list[tuple] = []  # handed on once per batch of documents: a table per file costs more than the file

        def close() -> None:
            nonlocal handle
            if handle is not None:
                handle.close()
                filesystem.move(tmp, open_path)
                handle = None
                complete.append((cur_dir, cur_name, open_path, count, size))

        columns = ["directory", "file_name", "path", "documents", "bytes"]
        cur_dir = cur_name = None
        for pdf in batches:
            for directory, name, text in zip(pdf["directory"], pdf["file_name"], pdf["text"]):
                path = posixpath.join(base, directory, name)
                if path != open_path:
                    close()
                    if directory not in folders:
                        filesystem.create_dir(posixpath.join(base, directory), recursive=True)
                        folders.add(directory)
                    open_path, cur_dir, cur_name = path, directory, name
                    tmp = f"{path}.tmp-{uuid.uuid4().hex}"
                    handle = filesystem.open_output_stream(tmp)
                    count = size = 0
                data = encode_document(text)
                handle.write(data)
                count += 1
                size += len(data)
            yield pd.DataFrame(complete, columns=columns)
            complete.clear()
        close()
        yield pd.DataFrame(complete, columns=columns)

    return write


def write_export_files(docs: DataFrame, root: str, manifest_path: str, partitions: int | None = None) -> DataFrame:
    """Write (directory, file_name, seq, text) documents as files under ``root``; returns the manifest.

    Documents sharing a path are appended in ``seq`` order. The manifest is written
    once to ``manifest_path`` (which runs the write) and read back, so using the
    result never writes the files a second time.
    """
    spark = docs.sparkSession
    n = partitions or spark.conf.get("spark.sql.shuffle.partitions")
    ordered = docs.select("directory", "file_name", "seq", "text").repartition(int(n), "directory", "file_name")
    ordered = ordered.sortWithinPartitions(F.xxhash64("directory", "file_name"), "directory", "file_name", "seq")
    ordered.mapInPandas(_writer(root), MANIFEST_SCHEMA).write.mode("overwrite").parquet(manifest_path)
    return spark.read.parquet(manifest_path)


def write_branch_batches(docs: DataFrame, root: str, manifest_path: str) -> DataFrame:
    """Write (doc_id, directory, batch, text) documents as one file per branch and batch.

    Documents stand in a file by ascending id. Returns a row per complete file:
    directory, batch, file_name, documents, document_ids.
    """
    named = docs.select("doc_id", "directory", "batch", F.concat(F.lit("batch_"), F.url_encode("batch"), F.lit(".exp")).alias("file_name"), "text")
    written = write_export_files(named.withColumnRenamed("doc_id", "seq"), root, manifest_path)
    contents = named.groupBy("directory", "batch", "file_name").agg(F.sort_array(F.collect_list("doc_id")).alias("document_ids"))
    return contents.join(written.select("directory", "file_name", "documents"), ["directory", "file_name"]).select(
        "directory", "batch", "file_name", "documents", "document_ids"
    )


def export_registry(docs: DataFrame, max_chars: int = 4000) -> DataFrame:
    """Registry row per requested order: file name and the first 4,000 characters of its text."""
    return docs.select(
        F.col("order_id"),
        F.col("file_name"),
        F.substring(F.col("text"), 1, max_chars).alias("file_text"),
    )
