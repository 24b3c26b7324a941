"""Single-row lookup checks: records whose lookup finds several rows (or none when one is required).

A record-at-a-time ``SELECT INTO`` fails on a duplicate, while a join would silently
duplicate the record. Each lookup is therefore counted per key first, and the
records whose count is wrong are reported instead of joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.operators.export.prepare import order_numbers


def lookup_violations(
    facts: DataFrame, lookup: DataFrame, fact_key: str, lookup_key: str, name: str, required: bool = False, id_col: str = "id"
) -> DataFrame:
    """(id, lookup, matches) for facts whose key matches several lookup rows, or none if required."""
    counts = lookup.groupBy(F.col(lookup_key).alias("_k")).agg(F.count(F.lit(1)).alias("matches"))
    j = facts.select(id_col, fact_key).join(counts, F.col(fact_key) == F.col("_k"), "left")
    n = F.coalesce(F.col("matches"), F.lit(0)).cast("long")
    bad = (n > 1) | (F.lit(required) & (n == 0))
    return j.where(bad).select(F.col(id_col).alias("id"), F.lit(name).alias("lookup"), n.alias("matches"))


def payment_lookup_violations(orders: DataFrame, order_ops: DataFrame, tax_details: DataFrame) -> DataFrame:
    """Payment orders with several operation rows, or an operation number with several tax rows."""
    ops = order_numbers(orders, order_ops)
    many_ops = ops.groupBy(F.col("order_id").alias("id")).agg(F.count(F.lit(1)).alias("matches")).where(
        F.col("matches") > 1
    )
    tax_counts = tax_details.groupBy("uno").agg(F.count(F.lit(1)).alias("n"))
    many_tax = (
        ops.select("order_id", "uno")
        .join(tax_counts, "uno")
        .groupBy(F.col("order_id").alias("id"))
        .agg(F.max("n").alias("matches"))
        .where(F.col("matches") > 1)
    )
    return many_ops.select("id", F.lit("order_ops").alias("lookup"), "matches").unionByName(
        many_tax.select("id", F.lit("tax_details").alias("lookup"), "matches")
    )


# Reference SQL (DuckDB).
LOOKUP_VIOLATIONS_SQL = """
WITH ops AS (SELECT order_id, uno FROM order_ops WHERE order_id IN (SELECT id FROM payment_orders)),
tc AS (SELECT uno, COUNT(*) AS n FROM tax_details GROUP BY uno)
SELECT order_id AS id, 'order_ops' AS lookup, COUNT(*) AS matches FROM ops GROUP BY order_id HAVING COUNT(*) > 1
UNION ALL
SELECT ops.order_id, 'tax_details', MAX(tc.n) FROM ops JOIN tc ON tc.uno = ops.uno
GROUP BY ops.order_id HAVING MAX(tc.n) > 1
"""
