"""Version chains of funds blocks and repeated collection messages.

A correction closes a block and opens a successor pointing back through
``parent_id``. Finding each block's first version is a walk up a forest; it is done
by pointer jumping: every round joins each block's current ancestor to *that*
ancestor's ancestor, doubling the distance covered, so a chain of depth d needs
about log2(d) rounds of distributed joins, never a per-chain loop. Each round's
result is checkpointed so the plan does not grow with the number of rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.session import ensure_checkpoint_dir


def block_version_chains(blocks: DataFrame) -> DataFrame:
    """objid, root_id, depth, root_uuid of every block; NULL root and depth on a cycle.

    A step goes from a block to the block whose id is its parent id, while the parent
    id is neither NULL nor 0 and that block exists.
    """
    spark = blocks.sparkSession
    ensure_checkpoint_dir(spark)
    b = blocks.select("objid", "parent_id", "uuid")
    ids = b.select(F.col("objid").alias("pid"))
    # One step: the existing parent, or none (then the block is its own root).
    step = (
        b.join(ids, (F.col("parent_id") == F.col("pid")) & (F.col("parent_id") != 0), "left")
        .select(
            "objid",
            F.coalesce("pid", "objid").alias("anc"),
            F.when(F.col("pid").isNotNull(), F.lit(1)).otherwise(F.lit(0)).cast("long").alias("dist"),
            F.col("pid").isNull().alias("done"),
        )
        .checkpoint()
    )
    left = step.where(~F.col("done")).count()
    while left:
        ahead = step.select(
            F.col("objid").alias("a_id"),
            F.col("anc").alias("a_anc"),
            F.col("dist").alias("a_dist"),
            F.col("done").alias("a_done"),
        )
        moved = (
            step.where(~F.col("done"))
            .join(ahead, F.col("anc") == F.col("a_id"), "left")
            .select("objid", F.col("a_anc").alias("anc"), (F.col("dist") + F.col("a_dist")).alias("dist"), F.col("a_done").alias("done"))
        )
        step = step.where("done").unionByName(moved).checkpoint()
        before, left = left, step.where(~F.col("done")).count()
        # Each round ends the chains of up to twice the length; when it ends none, only cycles are left.
        if left == before:
            break
    roots = b.select(F.col("objid").alias("r_id"), F.col("uuid").alias("root_uuid"))
    return step.join(roots, F.col("anc") == F.col("r_id"), "left").select(
        "objid",
        F.when(F.col("done"), F.col("anc")).alias("root_id"),
        F.when(F.col("done"), F.col("dist")).cast("int").alias("depth"),
        F.when(F.col("done"), F.col("root_uuid")).alias("root_uuid"),
    )


def repeated_collection_messages(orders: DataFrame) -> DataFrame:
    """Messages received more than once: copies, first and latest request and their times."""
    key = F.struct(F.col("event_time").alias("t"), F.col("request_id").alias("r"))
    g = orders.groupBy("message_id").agg(
        F.count(F.lit(1)).alias("copies"), F.min(key).alias("first"), F.max(key).alias("last")
    )
    return g.where(F.col("copies") >= 2).select(
        "message_id",
        "copies",
        F.col("first.r").alias("first_request_id"),
        F.col("last.r").alias("last_request_id"),
        F.col("first.t").alias("first_time"),
        F.col("last.t").alias("last_time"),
    )


# Reference SQL (DuckDB) of the repeated messages.
REPEATED_COLLECTION_MESSAGES_SQL = """
SELECT message_id, COUNT(*) AS copies,
       arg_min(request_id, (event_time, request_id)) AS first_request_id,
       arg_max(request_id, (event_time, request_id)) AS last_request_id,
       MIN(event_time) AS first_time, MAX(event_time) AS last_time
FROM collection_orders
GROUP BY message_id
HAVING COUNT(*) >= 2
"""

# Reference SQL (DuckDB) of the version chains, by recursion over parent links.
BLOCK_VERSION_CHAINS_SQL = """
WITH RECURSIVE walk(objid, cur, depth, path, stop) AS (
  SELECT objid, objid, 0, [objid], false FROM fund_blocks
  UNION ALL
  SELECT w.objid, p.objid, w.depth + 1, list_append(w.path, p.objid), list_contains(w.path, p.objid)
  FROM walk w
  JOIN fund_blocks c ON c.objid = w.cur
  JOIN fund_blocks p ON p.objid = c.parent_id AND c.parent_id <> 0
  WHERE NOT w.stop
), last AS (
  SELECT objid, arg_max(cur, depth) AS cur, MAX(depth) AS depth, bool_or(stop) AS cyc FROM walk GROUP BY objid
)
SELECT l.objid,
       CASE WHEN l.cyc THEN NULL ELSE l.cur END AS root_id,
       CASE WHEN l.cyc THEN NULL ELSE CAST(l.depth AS INTEGER) END AS depth,
       CASE WHEN l.cyc THEN NULL ELSE f.uuid END AS root_uuid
FROM last l JOIN fund_blocks f ON f.objid = l.cur
"""
