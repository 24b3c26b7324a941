"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.tables import saved


def _pull(edges: DataFrame, keep_larger: bool) -> DataFrame:
    """Link a node's neighbours to the smallest node among them and itself.

    With ``keep_larger`` a node moves its larger neighbours (large star), else its
    smaller ones and itself (small star). A node's minimum is aggregated before it meets
    the edges, so a node with very many neighbours is never gathered in one place.
    """
    if keep_larger:
        both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        both = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = both.groupBy(F.col("a").alias("hub")).agg(F.min("b").alias("low"))
    least = least.select("hub", F.least("hub", "low").alias("low"))
    moved = both.join(least, F.col("a") == F.col("hub"))
    if keep_larger:
        moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        moved = moved.select(F.col("b").alias("a"), F.col("low").alias("b")).union(least.select(F.col("hub").alias("a"), F.col("low").alias("b")))
    return moved.where("a <> b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``a, b`` edges; root is the component's smallest node.

    Alternates large and small stars until nothing changes, which takes a number of
    rounds logarithmic in the number of nodes. Self-loops, repeated edges and edges with
    a null are allowed; a node known only from such edges gets no row.
    """
    current = saved(edges.select("a", "b").where("a <> b").distinct(), "edges")
    state = None
    while True:
        now = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return current.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                current.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
            )
        state = now
        current = saved(_pull(_pull(current, keep_larger=True), keep_larger=False), "edges")
