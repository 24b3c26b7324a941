"""Places and running totals along an order, computed in ranges so that no key needs one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.session import ensure_checkpoint_dir

_ROW_BITS = 33  # monotonically_increasing_id keeps the partition above these


def _in_ranges(rows: DataFrame, order: list[str | Column]) -> DataFrame:
    """``rows`` sorted across tasks, with their range and their number in it.

    Checkpointed, so that a range never changes once it is read.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    placed = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_row", F.monotonically_increasing_id()).checkpoint()
    return placed.withColumn("_range", F.shiftright("_row", _ROW_BITS)).withColumn("_row", F.col("_row").bitwiseAND(F.lit((1 << _ROW_BITS) - 1)))


def in_order(rows: DataFrame, column: str) -> DataFrame:
    """``rows`` with their ``place`` from 1 on by a column; only the ranges' sizes meet in one task."""
    ranged = _in_ranges(rows, [column])
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = ranged.groupBy("_range").agg(F.count("*").alias("_n")).select("_range", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    return ranged.join(sizes, "_range").select(*rows.columns, (F.col("_before") + F.col("_row") + 1).alias("place"))


def running_total(rows: DataFrame, key: str, order: list[str], value: str) -> DataFrame:
    """``rows`` with ``total``: the sum of ``value`` over the key's rows up to and including this one.

    Rows that are equal in ``order`` count one after the other. A key with very many rows is
    summed range by range; one sum per range is added up in its own task.
    """
    ranged = _in_ranges(rows, [key, *order])
    earlier = Window.partitionBy(key).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    before = ranged.groupBy(key, "_range").agg(F.sum(value).alias("_sum")).select(key, "_range", F.sum("_sum").over(earlier).alias("_before"))
    so_far = Window.partitionBy(key, "_range").orderBy("_row").rowsBetween(Window.unboundedPreceding, 0)
    summed = ranged.withColumn("_within", F.sum(value).over(so_far)).join(before, [key, "_range"])
    zero = F.lit(0)
    return summed.select(*rows.columns, (F.coalesce("_within", zero) + F.coalesce("_before", zero)).alias("total"))
