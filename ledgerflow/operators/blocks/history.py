"""Reports that follow blocks over time and into the payment export."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.operators.blocks.status import TRANSFER

SUM = "decimal(38,2)"


def daily_block_book(blocks: DataFrame, movements: DataFrame, days: DataFrame) -> DataFrame:
    """Open blocks, their limits and what had been collected from them, per day and currency.

    A block is open from the date of ``date_b`` to the day before ``date_e``. A transfer
    counts from the later of its own date and the block's first day until the block
    ends, so every block and transfer is one change at its start and one at its end.
    Changes are summed per currency and date, and a running total over those few rows
    gives each day's book; no block is repeated for the days it spans. ``days`` holds
    the operating days (column ``day``); days without an open block have no row.
    """
    days = days.select("day").where(F.col("day").isNotNull()).distinct()
    first, last = days.agg(F.min("day"), F.max("day")).first()
    spans = blocks.select(
        "objid", "cur", "sum_limit", F.to_date("date_b").alias("start"), F.to_date("date_e").alias("end")
    ).where(F.col("end").isNull() | (F.col("start") < F.col("end")))
    zero = F.lit(0).cast(SUM)
    opened = spans.select("cur", "start", "end", F.lit(1).alias("n"), F.col("sum_limit").cast(SUM).alias("limit"), zero.alias("paid"))
    # One row per block and date first: a block with a large share of the feed stays small.
    paid = movements.where(F.col("kind") == TRANSFER).groupBy("block_id", F.to_date("posted_at").alias("posted")).agg(F.sum("amount").cast(SUM).alias("paid"))
    collected = (
        paid.join(spans, F.col("block_id") == F.col("objid"))
        .select("cur", F.greatest("start", "posted").alias("start"), "end", F.lit(0).alias("n"), zero.alias("limit"), "paid")
        .where(F.col("end").isNull() | (F.col("start") < F.col("end")))
    )
    spells = opened.unionByName(collected)
    starts = spells.select("cur", F.col("start").alias("at"), "n", "limit", "paid")
    ends = spells.where(F.col("end").isNotNull()).select("cur", F.col("end").alias("at"), *[(-F.col(c)).alias(c) for c in ("n", "limit", "paid")])
    changes = (
        starts.unionByName(ends)
        .where(F.col("at") <= F.lit(last))
        .groupBy("cur", F.greatest(F.col("at"), F.lit(first)).alias("at"))
        .agg(*[F.sum(c).alias(c) for c in ("n", "limit", "paid")])
    )
    by_date = Window.partitionBy("cur").orderBy("at")
    so_far = by_date.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    book = changes.select(
        "cur",
        "at",
        F.coalesce(F.date_sub(F.lead("at").over(by_date), 1), F.lit(last)).alias("until"),
        F.sum("n").over(so_far).alias("open_blocks"),
        F.sum("limit").over(so_far).cast(SUM).alias("limit_total"),
        F.sum("paid").over(so_far).cast(SUM).alias("collected"),
    ).where(F.col("open_blocks") > 0)
    each_day = book.withColumn("day", F.explode(F.sequence("at", "until"))).join(days, "day", "left_semi")
    return each_day.select(
        "day", "cur", "open_blocks", "limit_total", "collected", (F.col("limit_total") - F.col("collected")).cast(SUM).alias("remaining")
    )


def trace_collected_payments(block_docs: DataFrame, order_ops: DataFrame, orders: DataFrame, blocks: DataFrame) -> DataFrame:
    """Money collected from each block by what became of it in the payment export.

    Per block and payer currency: its transfer documents, the amount of exported payment
    orders (status 2 or 3), the amount of the others, and whether the exported amount
    exceeds the block's limit. Documents without a payment order have no currency. An
    order that several documents of a block reach adds its amount once.
    """
    documents = block_docs.where(F.col("oper_type") == TRANSFER).select("block_id", "uno").distinct()
    owners = order_ops.select("uno", "order_id").distinct()
    paid = orders.select(F.col("id").alias("order_id"), F.col("pyr_cur").alias("cur"), "pyr_amount", F.coalesce(F.col("status").isin("2", "3"), F.lit(False)).alias("sent"))
    per_order = (
        documents.join(owners.join(paid, "order_id"), "uno", "left")
        .groupBy("block_id", "cur", "order_id", "sent")
        .agg(F.count(F.lit(1)).alias("documents"), F.max("pyr_amount").alias("amount"))
    )

    def total(rows: F.Column) -> F.Column:
        return F.coalesce(F.sum(F.when(rows, F.col("amount"))), F.lit(0)).cast(SUM)

    per_block = per_order.groupBy("block_id", "cur").agg(
        F.sum("documents").alias("documents"), total(F.col("sent")).alias("sent_amount"), total(~F.col("sent")).alias("waiting_amount")
    )
    limits = blocks.select(F.col("objid").alias("block_id"), F.col("cur").alias("block_cur"), "sum_limit")
    over = (F.col("cur") == F.col("block_cur")) & (F.col("sent_amount") > F.col("sum_limit"))
    return per_block.join(limits, "block_id", "left").select(
        "block_id", "cur", "documents", "sent_amount", "waiting_amount", F.coalesce(over, F.lit(False)).alias("over_limit")
    )


# Reference SQL (DuckDB) over the tables registered as views.
DAILY_BLOCK_BOOK_SQL = """
WITH days AS (SELECT DISTINCT CAST(key1 AS DATE) AS day FROM lookups WHERE list = 'calendar'),
open AS (
  SELECT d.day, b.cur, b.objid, b.sum_limit FROM days d JOIN fund_blocks b
    ON CAST(b.date_b AS DATE) <= d.day AND (b.date_e IS NULL OR CAST(b.date_e AS DATE) > d.day)
),
paid AS (
  SELECT o.day, o.cur, SUM(m.amount) AS collected FROM open o JOIN block_movements m
    ON m.block_id = o.objid AND m.kind = 'TRANSFER' AND CAST(m.posted_at AS DATE) <= o.day
  GROUP BY ALL
),
book AS (SELECT day, cur, COUNT(*) AS open_blocks, SUM(sum_limit) AS limit_total FROM open GROUP BY ALL)
SELECT b.day, b.cur, b.open_blocks, b.limit_total, COALESCE(p.collected, 0) AS collected,
  b.limit_total - COALESCE(p.collected, 0) AS remaining
FROM book b LEFT JOIN paid p ON p.day = b.day AND p.cur = b.cur
"""

TRACE_COLLECTED_PAYMENTS_SQL = """
WITH docs AS (SELECT DISTINCT block_id, uno FROM block_docs WHERE oper_type = 'TRANSFER'),
owned AS (
  SELECT d.block_id, d.uno, o.id, o.pyr_cur AS cur, o.pyr_amount, COALESCE(o.status IN ('2', '3'), false) AS sent
  FROM docs d
  LEFT JOIN (SELECT DISTINCT uno, order_id FROM order_ops WHERE order_id IN (SELECT id FROM payment_orders)) p ON p.uno = d.uno
  LEFT JOIN payment_orders o ON o.id = p.order_id
),
amounts AS (
  SELECT block_id, cur, SUM(CASE WHEN sent THEN pyr_amount END) AS s, SUM(CASE WHEN NOT sent THEN pyr_amount END) AS w
  FROM (SELECT DISTINCT block_id, cur, id, pyr_amount, sent FROM owned) GROUP BY ALL
),
counts AS (SELECT block_id, cur, COUNT(*) AS documents FROM owned GROUP BY ALL)
SELECT c.block_id, c.cur, c.documents, COALESCE(a.s, 0) AS sent_amount, COALESCE(a.w, 0) AS waiting_amount,
  COALESCE(c.cur = b.cur AND a.s > b.sum_limit, false) AS over_limit
FROM counts c JOIN amounts a ON a.block_id = c.block_id AND a.cur IS NOT DISTINCT FROM c.cur
LEFT JOIN fund_blocks b ON b.objid = c.block_id
"""
