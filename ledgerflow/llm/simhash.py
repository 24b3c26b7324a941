"""Near-duplicate documents by 64-bit SimHash fingerprints.

Documents with equal fingerprints are grouped first, so that only distinct fingerprints
are compared. These are mapped to bit counts of short segments. The Manhattan distance of
two count vectors never exceeds the number of differing bits, and of the vector's two
halves one takes at most half of it, rounded down. So similar fingerprints meet in a grid
of half vectors: one side is looked up at its own cell, the other at the cells within that
distance. Each meeting is then checked on the exact bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.graph import connected_components
from ledgerflow.llm.tables import drop_rows, read_corpus_table, saved, text_slices, utf8_values

SEED = 42
SHINGLE_WORDS = 3
MAX_BITS = 3

_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a UTF-8 text, signed: a bit is 1 if more than half of the shingles' hashes have it.

    Words are what ASCII white space separates, A-Z in lower case; repeats count. A text
    with fewer words than a shingle is one shingle; one without words gives 0.
    """
    words = text.translate(_LOWER).split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size)), strict=False))
    hashes = np.fromiter((xxhash.xxh64_intdigest(shingle, SEED) for shingle in shingles), np.uint64)
    counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        part = hashes[start : start + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, text_key, fingerprint`` per row; text_key tells apart texts that share a doc_id."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            found = [fingerprint(text, shingle_words) for text in utf8_values(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text_key"), pa.array(found, pa.int64())], ["doc_id", "text_key", "fingerprint"])

    keyed = documents.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    return keyed.mapInArrow(compute, "doc_id long, text_key long, fingerprint long")


def _cells(radius: int) -> Column:
    """The cells at most ``radius`` above a half's counts, as a Manhattan distance; two bits hold a count of 0 to 2."""
    cells = F.array(F.col("cell"))
    for _ in range(radius):
        more = F.flatten(F.transform(cells, lambda cell: F.transform(
            F.filter(F.sequence(F.lit(0), F.lit(30), F.lit(2)), lambda i: F.call_function("shiftright", cell, i).bitwiseAND(F.lit(3)) < 2),
            lambda i: cell + F.call_function("shiftleft", F.lit(1).cast("long"), i),
        )))
        cells = F.array_distinct(F.concat(cells, more))
    return cells


def similar_fingerprints(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs ``a, b`` of different fingerprints that differ in at most ``max_bits`` bits.

    Rows of ``distinct`` are the different values of column fingerprint. A pair may come twice.
    """
    halves = distinct.select("fingerprint", F.posexplode(F.array(
        F.col("fingerprint").bitwiseAND(F.lit(0xFFFFFFFF)), F.shiftrightunsigned("fingerprint", 32)
    )).alias("half", "bits"))
    # The bit counts of a half's sixteen 2-bit segments, side by side.
    odd = F.lit(0x55555555)
    cell = F.col("bits").bitwiseAND(odd) + F.shiftright("bits", 1).bitwiseAND(odd)
    halves = halves.select("fingerprint", "half", cell.alias("cell"))
    radius = max_bits // 2
    # Two count vectors meet at their larger value in each segment. Going up to it takes both no further
    # than their distance together, so one of them goes half of it at most, and the other at most all.
    up = halves.select(F.col("fingerprint").alias("a"), F.col("half").alias("half_a"), F.explode(_cells(radius)).alias("cell_a"))
    met = halves.select(F.col("fingerprint").alias("b"), F.col("half").alias("half_b"), F.explode(_cells(radius // 2)).alias("cell_b"))
    close = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits
    near = up.join(met, (F.col("cell_a") == F.col("cell_b")) & (F.col("half_a") == F.col("half_b")) & close & (F.col("a") != F.col("b")))
    return near.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))


def group_near_duplicates(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """``fingerprint, root`` of every distinct fingerprint; equal roots are linked, directly or through others."""
    distinct = saved(prints.select("fingerprint").distinct(), "fingerprints")
    linked = connected_components(similar_fingerprints(distinct, max_bits))
    return distinct.join(linked, distinct.fingerprint == linked.node, "left").select(
        "fingerprint", F.coalesce("root", "fingerprint").alias("root")
    )


def near_duplicate_groups(documents: DataFrame) -> DataFrame:
    """Each row's doc_id, fingerprint in hex, and the smallest doc_id among the documents it is linked with.

    Null and empty texts have fingerprint 0 and are linked like any other. Repeated rows
    are copies. A null doc_id counts as larger than any other. Other columns are ignored.
    """
    prints = saved(fingerprints(documents), "document-fingerprints")
    groups = saved(group_near_duplicates(prints), "fingerprint-groups")
    least = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least")).join(groups, "fingerprint")
    components = least.groupBy("root").agg(F.min("least").alias("component_id"))
    by_print = groups.join(components, "root").select("fingerprint", "component_id")
    return prints.join(by_print, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(documents: DataFrame) -> DataFrame:
    """Keep one document of each group of near duplicates: that with the smallest doc_id.

    All columns stay as they are, whatever their names. Where rows share the smallest
    doc_id, one of them stays.
    """
    prints = saved(fingerprints(documents), "document-fingerprints")
    groups = group_near_duplicates(prints)
    place = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "text_key")
    rows = prints.groupBy("fingerprint", "doc_id", "text_key").agg(F.count("*").alias("copies"))
    rows = saved(rows.join(groups, "fingerprint").select("root", place.alias("place"), "copies"), "grouped-documents")
    first = rows.groupBy("root").agg(F.min("place").alias("first"))
    marked = rows.join(first, "root")
    kept = drop_rows(documents, marked.where("place <> first").select("place.doc_id", "place.text_key"))
    repeated = saved(marked.where("place = first and copies > 1").select("place.doc_id", "place.text_key"), "repeated-rows")
    once = kept.select(F.struct("*").alias("row"), F.col("doc_id").alias("_id"), F.xxhash64("text").alias("_key")).join(
        repeated, F.col("_id").eqNullSafe(repeated.doc_id) & (F.col("_key") == repeated.text_key), "left_semi"
    )
    return drop_rows(kept, repeated).union(once.dropDuplicates(["_id", "_key"]).select("row.*"))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all documents of a folder of tables."""
    return near_duplicate_groups(read_corpus_table(spark, root, "documents"))
