"""Mixing sources to target weights by Pareto order sampling.

A source's target is met by whole documents. As many copies of all its documents as the
target covers are certain. For the rest, documents are ranked by random odds over
inclusion odds, and the first of them are taken up to the words still missing. Where one is
too long for what is missing, it is left out and the ranking is followed further; one
document of fitting length closes the small gap that remains.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from ledgerflow.llm.tables import read_corpus_table, release_memory, saved

#: Documents of a source that one window orders, on average; it sets the number of windows, not their content.
ROWS_PER_WINDOW = 10_000

#: The ranking is followed until less than this share of a source's target is missing, or nothing fits.
SMALL_GAP = 0.001

#: Text whose words are counted at a time; counting needs several bytes for each.
COUNTED_BYTES = 2 << 20

_WORD = np.ones(256, bool)
_WORD[[0x20, *range(0x09, 0x0E)]] = False


def word_counts(texts: pa.Array) -> np.ndarray:
    """Words of each text, separated by ASCII white space; 0 for a null."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    inside = _WORD[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    filled = np.flatnonzero(np.diff(offsets))
    starts = offsets[filled] - offsets[0]
    begins[starts] = inside[starts]  # a text's first word begins anew, whatever the text before it ends with
    counts = np.zeros(len(texts), np.int64)
    if len(filled):
        counts[filled] = np.add.reduceat(begins, starts, dtype=np.int64)
    return counts


@F.arrow_udf(T.LongType())
def _words(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for part in texts:
        rows = max(1, len(part) * COUNTED_BYTES // max(1, part.nbytes))
        counts = [word_counts(part.slice(start, rows)) for start in range(0, len(part), rows)]
        yield pa.array(np.concatenate([np.empty(0, np.int64), *counts]), pa.int64())
        release_memory()


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most_copies: float) -> DataFrame:
    """``source, source_size, target`` from ``source, size`` rows.

    Sources in order of their names' code points, null last, take the weights in turn and
    share out ``share`` of all words. A target ends at ``most_copies`` times its source;
    what is over goes to the others by weight. With sources ordered by cap over weight,
    the first ones reach their caps and the rest share the remainder at one level.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("source_rows"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (place % len(weights) + 1).cast("int"))
    sources = totals.withColumn("weight", weight).withColumn("cap", F.col("source_size") * F.lit(float(most_copies)))
    by_level = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    earlier = by_level.rowsBetween(Window.unboundedPreceding, -1)
    everything = by_level.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) * F.lit(float(share)) - F.coalesce(F.sum("cap").over(earlier), F.lit(0.0))
    level = left / F.sum("weight").over(by_level.rowsBetween(0, Window.unboundedFollowing))
    # A source reaches its cap if the level at its turn is above it; the first that does not sets the level for all after it, whose own are lower.
    leveled = sources.withColumn("level", level).withColumn("full", F.col("level") * F.col("weight") >= F.col("cap"))
    final = F.max(F.when(~F.col("full"), F.col("level"))).over(everything)
    target = F.when(F.col("full"), F.col("cap")).otherwise(final * F.col("weight"))
    return leveled.select("source", "source_size", "source_rows", target.alias("target"))


#: What orders a source's documents; no two different documents agree in it.
PLACE = ("rank", "doc_id", "text_key")


def _ranked(rows: DataFrame, most_copies: int, seed: int) -> DataFrame:
    """``rows`` with the copies that are certain, a random draw, and the rank by odds that follows from it."""
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    certain = F.least(F.floor(ratio), F.lit(most_copies))
    odds = (ratio - certain) / (1 - (ratio - certain))
    draw = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text_key"), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    rank = F.when(odds > 0, draw / (1 - draw) / odds).otherwise(draw / (1 - draw))
    return rows.select("*", certain.alias("certain"), draw.alias("draw"), rank.alias("rank"))


def mix_sources(
    documents: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most_copies: int = 2, seed: int = 17
) -> DataFrame:
    """How many copies the mix takes of each ``doc_id, source, text`` row.

    Returns doc_id, source, text_key, size, source_size, target and copies. All documents
    of a source have the same inclusion odds, sources differ. A document without words, or
    with a null text, takes part with size 0; null doc_ids and repeated rows count like
    any other; other columns are ignored. The same rows always give the same mix.
    """
    return _mix(documents, weights, share, most_copies, seed)[0]


def _mix(documents: DataFrame, weights: Sequence[float], share: float, most_copies: int, seed: int) -> tuple[DataFrame, DataFrame]:
    """The copies of each document, and per source how they were decided.

    The second table has of, source_size, target, rounds (the gap and the last place drawn of
    each round) and last (the place of the document that closed the gap).
    """
    sized = documents.select("doc_id", "source", F.xxhash64("text").alias("text_key"), _words("text").alias("size"))
    sized = saved(sized, "document-sizes")
    sources = source_targets(sized, weights, share, most_copies)
    rows = sized.alias("d").join(sources.alias("s"), F.col("d.source").eqNullSafe(F.col("s.source"))).select("d.*", "source_size", "source_rows", "target")

    rows = _ranked(rows, most_copies, seed)
    missing = F.when(F.col("certain") < most_copies, F.col("target") - F.col("certain") * F.col("source_size")).otherwise(0.0)
    spread = F.ceil(F.col("source_rows") / ROWS_PER_WINDOW)
    left = rows.select("*", F.floor(F.col("draw") * spread).alias("slice"), missing.alias("gap"))
    columns = ["doc_id", "source", "text_key", "size", "source_size", "target"]
    settled, rounds = [], []
    while True:
        ranked = saved(_draw_in_order(left), "ranked-documents")
        gaps = ranked.groupBy(F.col("source").alias("of")).agg(
            (F.max("gap") - F.sum(F.when(F.col("drawn"), F.col("size")).otherwise(0))).alias("new_gap"),
            F.min(F.when(~F.col("drawn"), F.col("size"))).alias("shortest"),
            F.max("target").alias("of_target"),
            F.struct(F.max("gap").alias("gap"), F.max(F.when(F.col("drawn"), F.struct(*PLACE))).alias("until")).alias("round"),
        )
        gaps = saved(gaps, "source-gaps")
        rounds.append(gaps.select("of", "round"))
        rest = ranked.join(gaps, F.col("source").eqNullSafe(F.col("of")))
        # Beyond twice the gap, a document can neither fit nor close it.
        useful = ~F.col("drawn") & (F.col("size") < 2 * F.col("new_gap"))
        settled.append(rest.where(~useful).select(*columns, (F.col("certain") + F.col("drawn").cast("long")).alias("copies")))
        left = rest.where(useful).select(*(c for c in left.columns if c != "gap"), F.col("new_gap").alias("gap"))
        if gaps.where((F.col("new_gap") > SMALL_GAP * F.col("of_target")) & (F.col("shortest") <= F.col("new_gap"))).isEmpty():
            break

    # The words still missing go to the document left over that comes closest to them.
    place = F.struct(F.abs(F.col("size") - F.col("gap")).alias("distance"), "rank", "doc_id", "text_key")
    last = saved(left.where(F.col("size") > 0).groupBy(F.col("source").alias("of")).agg(F.min(place).alias("last")), "closing-documents")
    closing = F.coalesce(place.eqNullSafe(F.col("last")), F.lit(False))
    result = left.join(last, F.col("source").eqNullSafe(F.col("of")), "left").select(*columns, (F.col("certain") + closing.cast("long")).alias("copies"))
    for part in settled:
        result = result.unionByName(part)
    decided = reduce(DataFrame.union, rounds).groupBy("of").agg(F.collect_list("round").alias("rounds")).alias("r")
    decided = decided.join(last.alias("l"), F.col("r.of").eqNullSafe(F.col("l.of")), "left").select("r.of", "rounds", F.struct(*(f"last.{c}" for c in PLACE)).alias("last"))
    decided = decided.join(sources, F.col("of").eqNullSafe(F.col("source"))).drop("source", "source_rows")
    return result, decided


def _draw_in_order(rows: DataFrame) -> DataFrame:
    """``rows`` with the column drawn: within each source's gap, by rank, those that fit it up to the first that no longer does."""
    # Running words without bringing a source together: windows over slices of the rank, each
    # with about as many rows at any size, and the slices' totals before them.
    fitting = F.when(F.col("size") <= F.col("gap"), F.col("size")).otherwise(0)
    order = Window.partitionBy("source", "slice").orderBy("rank", "doc_id", "text_key").rowsBetween(Window.unboundedPreceding, 0)
    totals = rows.groupBy(F.col("source").alias("of"), F.col("slice").alias("at")).agg(F.sum(fitting).alias("words"))
    totals = totals.withColumn("before", F.sum("words").over(Window.partitionBy("of").orderBy("at")) - F.col("words"))
    within = rows.withColumn("within", F.sum(fitting).over(order))
    ranked = within.join(totals, F.col("source").eqNullSafe(F.col("of")) & (F.col("slice") == F.col("at")))
    drawn = (F.col("gap") > 0) & (F.col("size") <= F.col("gap")) & (F.col("before") + F.col("within") <= F.col("gap"))
    return ranked.select(*rows.columns, drawn.alias("drawn"))


def mixed_documents(
    documents: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most_copies: int = 2, seed: int = 17
) -> DataFrame:
    """The documents of the mix: each row as often as the mix takes it, all columns as they are.

    Every row's copies follow from its source's decisions, a row per source, so texts are not
    shuffled while the planner sees that the sources are few. Equal rows get equal copies.
    """
    decided = saved(_mix(documents, weights, share, most_copies, seed)[1], "mix")
    keyed = documents.select(F.struct("*").alias("row"), F.xxhash64("text").alias("text_key"), _words("text").alias("size"))
    keyed = keyed.select("*", F.col("row.doc_id").alias("doc_id"), F.col("row.source").alias("source"))
    rows = _ranked(keyed.join(decided, F.col("source").eqNullSafe(F.col("of"))), most_copies, seed)
    place = F.struct(*PLACE)
    drawn = F.exists("rounds", lambda r: (r["gap"] > 0) & (F.col("size") <= r["gap"]) & F.coalesce(place <= r["until"], F.lit(False)))
    copies = F.col("certain") + (drawn | (place == F.col("last"))).cast("long")
    return rows.select("row", copies.alias("copies")).where("copies > 0").select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """The words that the mix takes of each document of a folder of tables."""
    mix = mix_sources(read_corpus_table(spark, root, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
