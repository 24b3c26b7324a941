"""Recalls that may end a block only while money is still to be collected on it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.operators.blocks.lifecycle import apply_closes
from ledgerflow.operators.running import running_total

MONEY = "decimal(38,2)"


def gate_recalls(recalls: DataFrame, blocks: DataFrame, contracts: DataFrame, movements: DataFrame) -> DataFrame:
    """What was left to collect on each recall's block when the recall came, and whether it ends the block.

    Columns: request_id, doc_id, outstanding, accepted. The collected amount is the sum of
    the block's transfers posted by the time of the recall, however late they arrived. A
    block that has ended, or that an earlier recall ended, has nothing outstanding, so each
    block has one accepted recall at most. Without a block of a known contract, outstanding
    is NULL.

    Transfers and recalls of a block are put on one time line and summed along it, which
    takes one pass however many of either there are.
    """
    known = blocks.join(contracts.select(F.col("objid").alias("dog_id")).distinct(), "dog_id", "left_semi")
    known = known.select(F.col("objid").alias("doc_id"), "sum_limit", "state", "date_e")
    named = recalls.select("doc_id").distinct()
    transfers = movements.where("kind = 'TRANSFER'").select(F.col("block_id").alias("doc_id"), F.col("posted_at").alias("at"), "amount")
    transfers = transfers.join(named, "doc_id", "left_semi").groupBy("doc_id", "at").agg(F.sum("amount").cast(MONEY).alias("amount"))
    times = recalls.select("doc_id", F.col("event_time").alias("at"), "request_id")
    line = transfers.withColumn("request_id", F.lit(None).cast("long")).unionByName(times.withColumn("amount", F.lit(0).cast(MONEY)))
    line = line.withColumn("is_recall", F.col("request_id").isNotNull())  # a transfer of the same moment counts
    collected = running_total(line, "doc_id", ["at", "is_recall", "request_id"], "amount").where("is_recall")

    judged = collected.join(known, "doc_id", "left")
    ended = F.coalesce(F.col("date_e") <= F.col("at"), F.col("state").isin("T", "D"), F.lit(False))
    left = F.when(ended, F.lit(0)).otherwise(F.col("sum_limit") - F.col("total"))
    judged = judged.select("request_id", "doc_id", "at", F.when(F.col("sum_limit").isNotNull(), left).cast(MONEY).alias("left"))
    first = judged.where("left > 0").groupBy("doc_id").agg(F.min(F.struct("at", "request_id")).alias("first"))
    after = F.coalesce(F.struct("at", "request_id") > F.col("first"), F.lit(False))
    return judged.join(first, "doc_id", "left").select(
        "request_id", "doc_id", F.when(after, F.lit(0)).otherwise(F.col("left")).cast(MONEY).alias("outstanding"),
        F.coalesce(F.struct("at", "request_id") == F.col("first"), F.lit(False)).alias("accepted"),
    )


def apply_accepted(recalls: DataFrame, gated: DataFrame, blocks: DataFrame) -> DataFrame:
    """The next block table: accepted recalls end their blocks at the time they came."""
    closes = recalls.join(gated.where("accepted").select("request_id"), "request_id", "left_semi")
    return apply_closes(blocks, closes.select(F.col("doc_id").alias("block_id"), F.col("event_time").alias("close_time"), "request_id"), "T")


# Reference SQL (DuckDB): every recall looks its transfers up by itself.
GATE_RECALLS_SQL = """
WITH judged AS (
  SELECT r.request_id, r.doc_id, r.event_time,
    CASE WHEN b.objid IS NULL THEN NULL
         WHEN b.date_e <= r.event_time OR (b.date_e IS NULL AND b.state IN ('T', 'D')) THEN 0
         ELSE b.sum_limit - COALESCE((SELECT SUM(m.amount) FROM block_movements m
           WHERE m.block_id = r.doc_id AND m.kind = 'TRANSFER' AND m.posted_at <= r.event_time), 0) END AS amount_left
  FROM order_recalls r
  LEFT JOIN (SELECT * FROM fund_blocks WHERE dog_id IN (SELECT objid FROM contracts)) b ON b.objid = r.doc_id
), numbered AS (
  SELECT *, SUM(CASE WHEN amount_left > 0 THEN 1 ELSE 0 END) OVER (
    PARTITION BY doc_id ORDER BY event_time, request_id ROWS UNBOUNDED PRECEDING) AS positive
  FROM judged
)
SELECT request_id, doc_id,
  CAST(CASE WHEN positive > 1 OR (positive = 1 AND amount_left <= 0) THEN 0 ELSE amount_left END AS DECIMAL(38, 2)) AS outstanding,
  COALESCE(amount_left > 0 AND positive = 1, FALSE) AS accepted
FROM numbered
"""
