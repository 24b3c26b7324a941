"""Reading corpus tables and keeping intermediate tables on the cluster's shared storage."""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.session import shared_output_dir


def read_corpus_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """``<root>/<name>.parquet``, a file or a folder of part files."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once under the session's shared folder and read it back.

    Cuts the lineage so that a lost executor costs no recomputation, and gives the
    planner the table's true size for its choice of joins.
    """
    path = shared_output_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def release_memory() -> None:
    """Give what this process has freed back to the system.

    Worker processes live on after their tasks, so what each of them holds back adds up.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # the GNU C library's; others do it by themselves
    if trim:
        trim(0)


def text_slices(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that a slice holds about ``max_bytes`` of ``column``, one row at least."""
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = max(1, int(batch.num_rows * max_bytes / max(1, batch.column(column).nbytes)))
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)
            release_memory()


def utf8_values(column: pa.Array) -> list[bytes]:
    """The column's texts as UTF-8; a null counts as an empty text."""
    return [value or b"" for value in column.cast(pa.binary()).to_pylist()]


def drop_rows(documents: DataFrame, gone: DataFrame) -> DataFrame:
    """``documents`` without the rows that ``gone`` names by doc_id and text_key, the text's xxhash64.

    The columns of ``documents`` may have any names. The list of rows is written first,
    so the texts are not shuffled where the planner sees that the list is small.
    """
    gone = saved(gone.select("doc_id", "text_key").distinct(), "dropped-rows")
    keyed = documents.select(F.struct("*").alias("row"), F.col("doc_id").alias("_id"), F.xxhash64("text").alias("_key"))
    same = F.col("_id").eqNullSafe(F.col("doc_id")) & (F.col("_key") == F.col("text_key"))
    return keyed.join(gone, same, "left_anti").select("row.*")
