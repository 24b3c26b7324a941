"""Near-duplicate embeddings by a pruned proximity graph.

Vectors of a label are dealt to the clusters of their nearest pivots, several each, so that
clusters overlap. Each cluster is a shard with a graph of its own: a vector keeps those of
its nearest neighbours that no other kept neighbour stands in for. The adjacency lists that
a vector has in different shards are united. A vector's search starts at itself and widens
over all neighbours within range; in a part of a large shard that doesn't hold the vector,
it starts at the medoid and goes greedily towards it first. Every link is
verified on the exact cosine; a part of the searches is audited against all vectors of the
shard, and a shard that falls short is compared in full. At last, the links of some vectors
are audited against all vectors of their label; if links are missing, because their ends
share no cluster, all is searched again with more clusters for each vector, and compared
in full where that does not help.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.llm.graph import connected_components
from ledgerflow.llm.tables import read_corpus_table, saved


@dataclass(frozen=True)
class GraphSettings:
    """How the index is built. Only the pivots come from a sample; every vector is indexed."""

    shard_rows: int = 1500  # vectors a shard has on average, and at most in one piece of it
    overlap: int = 4  # clusters of a vector
    most_pivots: int = 4096  # bounds what every task holds; larger shards are cut into pieces
    pivot_cosine: float = 0.8  # pivots are less alike, so that a dense group has one of its own and stays together
    degree: int = 24  # neighbours a vector keeps
    pool: int = 64  # nearest neighbours it chooses from, and the width of a search
    alpha: float = 1.2  # how much closer a kept neighbour must be to stand in for another
    least_recall: float = 0.98  # of the audited links of a shard, and of a label
    audit_every: int = 20  # a search in so many is audited
    audit_vectors: int = 1000  # so many are compared with all vectors of their label


def prune(allowed: np.ndarray, distance: np.ndarray, pool: int, degree: int, alpha: float) -> np.ndarray:
    """For each vector, up to ``degree`` of the ``pool`` nearest among those ``allowed``; -1 where there are fewer.

    A candidate goes once a kept one is ``alpha`` times closer to it than the vector is.
    """
    rows = np.arange(len(allowed))[:, None]
    far = np.where(allowed, distance, np.inf)
    near = np.argpartition(far, min(pool, len(far)) - 1, axis=1)[:, :pool]
    near = near[rows, np.argsort(far[rows, near], axis=1, kind="stable")]
    to_self = far[rows, near]
    open_ = np.isfinite(to_self)
    kept = np.full((len(near), degree), -1)
    for slot in range(degree):
        first = open_.argmax(axis=1)
        any_left = open_[rows[:, 0], first]
        if not any_left.any():
            break
        chosen = near[rows[:, 0], first]
        kept[any_left, slot] = chosen[any_left]
        open_ &= alpha * distance[chosen[:, None], near] > to_self
        open_[rows[:, 0], first] = False
    return kept


def search(
    vectors: np.ndarray, neighbours: np.ndarray, queries: np.ndarray, start: np.ndarray, width: int, least: float
) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query, vector) with a cosine of ``least`` or more that the graph leads to.

    All queries go side by side. Each keeps the ``width`` best vectors met and expands the
    best one not yet expanded, until none is left; then all neighbours of vectors within
    range are met, as far as that leads.
    """
    count, width = len(queries), max(width, len(start))
    rows = np.arange(count)[:, None]
    met = np.zeros((count, len(vectors) + 1), bool)
    met[:, -1] = True  # stands for no neighbour
    best = np.tile(start, (count, 1))
    met[rows, best] = True
    score = queries @ vectors[start].T
    expanded = np.zeros(best.shape, bool)
    links = [np.nonzero(score >= least)]
    found_q, found_v = [links[0][0]], [start[links[0][1]]]
    active = np.arange(count)
    while len(active):
        ahead = np.where(expanded[active], -np.inf, score[active])
        pick = ahead.argmax(axis=1)
        going = np.isfinite(ahead[np.arange(len(active)), pick])
        active, pick = active[going], pick[going]
        if not len(active):
            break
        expanded[active, pick] = True
        near = neighbours[best[active, pick]]
        new = ~met[active[:, None], near]
        met[active[:, None], near] = True
        near_score = np.where(new, np.einsum("qd,qnd->qn", queries[active], vectors[np.minimum(near, len(vectors) - 1)]), -np.inf)
        q, slot = np.nonzero(near_score >= least)
        found_q.append(active[q])
        found_v.append(near[q, slot])
        scores = np.concatenate([score[active], near_score], axis=1)
        keep = np.argpartition(-scores, min(width, scores.shape[1]) - 1, axis=1)[:, :width]
        at = np.arange(len(active))[:, None]
        grown = [np.concatenate([best[active], near], axis=1)[at, keep], scores[at, keep], np.concatenate([expanded[active], ~new], axis=1)[at, keep]]
        if keep.shape[1] > best.shape[1]:
            extra = keep.shape[1] - best.shape[1]
            best = np.pad(best, ((0, 0), (0, extra)), constant_values=len(vectors))
            score = np.pad(score, ((0, 0), (0, extra)), constant_values=-np.inf)
            expanded = np.pad(expanded, ((0, 0), (0, extra)), constant_values=True)
        best[active], score[active], expanded[active] = grown
    return widen(vectors, neighbours, queries, np.concatenate(found_q), np.concatenate(found_v), met, least, least)


def widen(
    vectors: np.ndarray, neighbours: np.ndarray, queries: np.ndarray, q: np.ndarray, v: np.ndarray, met: np.ndarray, least: float, reach: float
) -> tuple[np.ndarray, np.ndarray]:
    """The pairs (q, v) and those with a cosine of ``least`` or more that the graph leads to from them.

    The way there may pass vectors with a cosine of ``reach``. ``met`` marks the vectors each query has seen.
    """
    edge = (q, v)
    while len(edge[0]):
        near = neighbours[edge[1]]
        from_q = np.repeat(edge[0], near.shape[1])
        pairs = np.unique(from_q * (len(vectors) + 1) + near.ravel())
        from_q, near = pairs // (len(vectors) + 1), pairs % (len(vectors) + 1)
        new = ~met[from_q, near]
        from_q, near = from_q[new], near[new]
        met[from_q, near] = True
        cosine = np.concatenate([np.einsum("nd,nd->n", queries[from_q[i : i + 100_000]], vectors[near[i : i + 100_000]]) for i in range(0, len(near), 100_000)] or [np.empty(0)])
        edge = (from_q[cosine >= reach], near[cosine >= reach])
        q, v = np.append(q, from_q[cosine >= least]), np.append(v, near[cosine >= least])
    return q, v


def search_from(vectors: np.ndarray, neighbours: np.ndarray, own: np.ndarray, least: float, alpha: float) -> tuple[np.ndarray, np.ndarray]:
    """``search`` for vectors of the graph, given by their places in it.

    A vector's nearest ones are its neighbours, or neighbours of these, so no way to it has to
    be found. The ways between vectors in range may lead ``alpha`` times as far out.
    """
    rows = np.arange(len(own))
    met = np.zeros((len(own), len(vectors) + 1), bool)
    met[:, -1] = met[rows, own] = True  # the last stands for no neighbour
    return widen(vectors, neighbours, vectors[own], rows, own, met, least, min(least, 1 - alpha**2 * (1 - least)))


def _matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy()).astype(np.float64)


#: Fills up the list of a vector with fewer shards than it may have.
_NO_SHARD = -1


def _homes(shards: pd.Series, width: int) -> np.ndarray:
    return np.stack([np.append(row, np.full(width - len(row), _NO_SHARD)) for row in shards]).astype(np.int64)


def _merged(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Join the groups of each pair; ``root`` holds every member's smallest fellow."""
    root = root.copy()
    while len(a):
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        apart = low != high
        a, b = a[apart], b[apart]
        np.minimum.at(root, high[apart], low[apart])
        while (root[root] != root).any():
            root = root[root]
    return root


def _shard_graph(settings: GraphSettings):
    def build(shard: pd.DataFrame) -> pd.DataFrame:
        vectors, nodes = _matrix(shard["unit"]), shard["node"].to_numpy()
        distance = np.sqrt(np.maximum(0, 2 - 2 * vectors @ vectors.T))
        kept = prune(~np.eye(len(vectors), dtype=bool), distance, settings.pool, settings.degree, settings.alpha)
        # Links count both ways, so that a search can leave a dense group and enter it; then they are pruned anew.
        linked = np.zeros(distance.shape, bool)
        source, slot = np.nonzero(kept >= 0)
        linked[source, kept[source, slot]] = linked[kept[source, slot], source] = True
        kept = prune(linked, distance, settings.pool, settings.degree, settings.alpha)
        return pd.DataFrame({"node": nodes, "near": [nodes[row[row >= 0]] for row in kept]})

    return build


def _shard_links(settings: GraphSettings, least: float):
    """Searches of a block of vectors in one piece of a shard: counts and a spanning forest of its links."""

    def find(shard: pd.DataFrame) -> pd.DataFrame:
        index, asked = shard[~shard["query"]], shard[shard["query"]]
        if index.empty or asked.empty:
            return pd.DataFrame({"node": [], "links": [], "hub": []})
        vectors, queries, nodes = _matrix(index["unit"]), _matrix(asked["unit"]), index["node"].to_numpy()
        order = np.argsort(nodes)
        lists = [np.asarray(near if near is not None else [], np.int64) for near in index["near"]]
        flat = np.concatenate([*lists, np.empty(0, np.int64)])
        place = order[np.minimum(np.searchsorted(nodes[order], flat), len(nodes) - 1)]
        row = np.repeat(np.arange(len(lists)), [len(near) for near in lists])
        here = nodes[place] == flat  # lists united from other shards name vectors that are not in this one
        row, place = row[here], place[here]
        sizes = np.bincount(row, minlength=len(nodes))
        neighbours = np.full((len(nodes), max(1, sizes.max(initial=0))), len(nodes))
        neighbours[row, np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = place

        centre = vectors.mean(axis=0)
        spread = np.linspace(0, len(nodes) - 1, min(8, len(nodes))).astype(int)
        start = np.unique(np.append(spread, (vectors @ centre).argmax()))  # the medoid, and a few more to begin at
        ids = np.unique(np.append(nodes, asked["node"]))
        index_at, asked_at = np.searchsorted(ids, nodes), np.searchsorted(ids, asked["node"])
        homes_q, homes_v = _homes(asked["shards"], settings.overlap), _homes(index["shards"], settings.overlap)
        own = order[np.minimum(np.searchsorted(nodes[order], asked["node"]), len(nodes) - 1)]
        in_graph = (nodes[own] == asked["node"]).all()
        copies, links, root = index["copies"].to_numpy(np.float64), np.zeros(len(ids)), np.arange(len(ids))
        for first in range(0, len(queries), 256):
            some = queries[first : first + 256]
            if in_graph:
                q, v = search_from(vectors, neighbours, own[first : first + 256], least - 1e-9, settings.alpha)
            else:
                q, v = search(vectors, neighbours, some, start, settings.pool, least - 1e-9)
            audited = np.arange(0, len(some), settings.audit_every)
            if (q % settings.audit_every == 0).sum() < settings.least_recall * (some[audited] @ vectors.T >= least).sum():
                q, v = np.nonzero(some @ vectors.T >= least - 1e-9)
            exact = np.concatenate([np.einsum("nd,nd->n", some[q[i : i + 100_000]], vectors[v[i : i + 100_000]]) for i in range(0, max(1, len(q)), 100_000)]) >= least
            q, v = q[exact] + first, v[exact]
            # The same pair may meet in several shards; the smallest number that they share counts it.
            shared = np.full(len(q), np.iinfo(np.int64).max)
            for i in range(settings.overlap):
                for j in range(settings.overlap):
                    both = (homes_q[q, i] == homes_v[v, j]) & (homes_q[q, i] != _NO_SHARD)
                    shared[both] = np.minimum(shared[both], homes_q[q[both], i])
            keep = (asked_at[q] != index_at[v]) & (shared == shard["shard"].iloc[0])
            links += np.bincount(asked_at[q[keep]], copies[v[keep]], len(ids))
            root = _merged(root, asked_at[q[keep]], index_at[v[keep]])
        linked = np.flatnonzero((links > 0) | (root != np.arange(len(ids))))
        return pd.DataFrame({"node": ids[linked], "links": links[linked].astype(np.int64), "hub": ids[root[linked]]})

    return find


def link_vectors(vectors: DataFrame, least: float = 0.98, settings: GraphSettings = GraphSettings()) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for each ``vec_id, label, embedding`` row.

    Vectors of equal label link at a cosine of ``least`` or more. One with a null label, or
    that is null, empty or zero or has a null or non-finite component, links with nothing,
    as do vectors of different length. Equal vectors are indexed once and count as links of
    each other. component_id is the smallest vec_id reachable; rows without links have
    their own. Other columns are ignored.
    """
    values = F.transform("embedding", lambda x: x.cast("double"))
    norm = F.sqrt(F.aggregate(values, F.lit(0.0), lambda total, x: total + x * x))
    usable = F.coalesce(F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))
    rows = vectors.select("vec_id", "label", F.when(F.col("label").isNotNull() & usable, values).alias("vector"), norm.alias("norm"))
    rows = rows.withColumn("vector", F.when(F.col("norm") > 0, F.transform("vector", lambda x: x / F.col("norm"))))
    rows = saved(rows.select("vec_id", "label", F.col("vector").alias("unit"), F.xxhash64("label", "vector").alias("node")), "unit-vectors")

    nodes = rows.where("unit is not null").groupBy("node").agg(
        F.first("label").alias("label"), F.first("unit").alias("unit"), F.count("*").alias("copies"), F.min("vec_id").alias("least_id")
    )
    nodes = saved(nodes.withColumn("space", F.xxhash64("label", F.size("unit"))), "distinct-vectors")
    if nodes.isEmpty():
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))

    found = _find_links(nodes, settings, least)
    recall = _audited_recall(nodes, found, settings, least)
    while recall < settings.least_recall:
        settings = replace(settings, overlap=2 * settings.overlap)
        more = _find_links(nodes, settings, least)
        before, recall = recall, _audited_recall(nodes, more, settings, least)
        if recall <= before:  # more clusters do not help: compare each label's vectors with all others
            found = _find_links(nodes, replace(settings, most_pivots=0, overlap=1, audit_every=1, least_recall=1.0), least)
            break
        found = more

    components = connected_components(found.select(F.col("node").alias("a"), F.col("hub").alias("b")))
    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    grouped = nodes.select("node", "copies", "least_id").join(counts, "node", "left").join(components, "node", "left").withColumn("root", F.coalesce("root", "node"))
    lowest = grouped.groupBy("root").agg(F.min("least_id").alias("component_id"))
    grouped = grouped.join(lowest, "root").select("node", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id")
    usable_node = F.when(F.col("unit").isNotNull(), F.col("node"))
    result = rows.select("vec_id", usable_node.alias("own")).join(grouped, F.col("own") == F.col("node"), "left")
    component = F.coalesce("component_id", "vec_id")
    return result.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), F.col("vec_id").eqNullSafe(component).alias("kept"))


def _find_links(nodes: DataFrame, settings: GraphSettings, least: float) -> DataFrame:
    """``node, links, hub``: links counted in each piece of a shard, and a spanning forest of them."""
    homes = saved(_assign_shards(nodes, settings), "vector-shards")
    members = homes.select("*", F.explode("shards").alias("shard"))
    sizes = members.groupBy("shard").agg(F.ceil(F.count("*") / (2 * settings.shard_rows)).alias("pieces"))
    members = members.join(sizes, "shard").withColumn("piece", F.pmod(F.xxhash64("node", F.lit(1)), F.col("pieces")))
    graphs = members.select("shard", "piece", "node", "unit").groupBy("shard", "piece").applyInPandas(_shard_graph(settings), "node long, near array<long>")
    united = saved(graphs.groupBy("node").agg(F.array_distinct(F.flatten(F.collect_list("near"))).alias("near")), "adjacency")

    # A piece of a shard meets every block of the shard's vectors; both have a bounded number of rows.
    indexed = members.join(united, "node", "left").select("*", F.lit(False).alias("query"), F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)).alias("block"))
    asked = members.select("*", F.col("piece").alias("block"), F.lit(None).cast("array<long>").alias("near"), F.lit(True).alias("query")).withColumn(
        "piece", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1))
    )
    columns = ["shard", "piece", "block", "query", "node", "unit", "copies", "shards", "near"]
    meetings = indexed.select(columns).unionByName(asked.select(columns))
    found = meetings.groupBy("shard", "piece", "block").applyInPandas(_shard_links(settings, least), "node long, links long, hub long")
    return saved(found, "vector-links")


def _audited_recall(nodes: DataFrame, found: DataFrame, settings: GraphSettings, least: float) -> float:
    """The share of the links that some vectors have with all vectors of their label which was found."""
    drawn = nodes.select("node", "space", "unit", "copies").orderBy(F.xxhash64("node", F.lit(3))).limit(settings.audit_vectors).toPandas()
    by_space = {space: (group["node"].to_numpy(), _matrix(group["unit"])) for space, group in drawn.groupby("space")}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for space, group in batch.to_pandas().groupby("space"):
                if space in by_space:
                    audited, vectors = by_space[space]
                    linked = (vectors @ _matrix(group["unit"]).T >= least) & (audited[:, None] != group["node"].to_numpy())
                    yield pa.RecordBatch.from_pydict({"node": audited, "there": (linked @ group["copies"].to_numpy()).astype(np.int64)})

    there = nodes.select("node", "space", "unit", "copies").mapInArrow(count, "node long, there long").groupBy("node").agg(F.sum("there").alias("there"))
    both = there.join(found.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
    links, total = both.agg(F.sum(F.least("there", F.coalesce("links", F.lit(0)))), F.sum("there")).first()
    return links / total if total else 1.0


def _apart(pivots: np.ndarray, most: float) -> np.ndarray:
    """The pivots without those that are too similar to an earlier one."""
    alike = pivots @ pivots.T >= most
    kept = np.zeros(len(pivots), bool)
    for i in range(len(pivots)):
        kept[i] = not (alike[i] & kept).any()
    return pivots[kept]


def _assign_shards(nodes: DataFrame, settings: GraphSettings) -> DataFrame:
    """``nodes`` with the numbers of their shards: those of the nearest pivots within their space."""
    spaces = nodes.groupBy("space").agg(F.count("*").alias("size"))
    total = spaces.agg(F.sum("size"), F.count("*")).first()
    share = min(1.0, settings.most_pivots / max(1, total[0] or 0), settings.overlap / settings.shard_rows)
    # Pivots: the vectors with the smallest hashes, about ``share`` of them.
    drawn = F.xxhash64("node", F.lit(2)).cast("double") < F.lit(-(2.0**63) + share * 2.0**64)
    pivots = nodes.where(drawn).select("space", "unit").orderBy(F.xxhash64("node")).limit(settings.most_pivots).toPandas()
    by_space = {space: _apart(_matrix(group["unit"]), settings.pivot_cosine) for space, group in pivots.groupby("space")}

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            frame = batch.to_pandas()
            shards = np.full((len(frame), settings.overlap), _NO_SHARD)
            for space, group in frame.groupby("space"):
                at = frame.index.get_indexer(group.index)
                if space not in by_space:  # a space without pivots is one cluster
                    shards[at, 0] = abs(space // 4)
                    continue
                similarity = _matrix(group["unit"]) @ by_space[space].T
                nearest = np.argsort(-similarity, axis=1, kind="stable")[:, : settings.overlap]
                shards[at, : nearest.shape[1]] = np.abs(space // 4 + nearest * 1_000_003)
            columns = [*batch.columns, pa.array([row[row != _NO_SHARD] for row in shards], pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, "shards"])

    return nodes.mapInArrow(assign, T.StructType([*nodes.schema.fields, T.StructField("shards", T.ArrayType(T.LongType()))]))


def vector_links(spark: SparkSession, root: str) -> DataFrame:
    """Links and groups of all embeddings of a folder of tables."""
    return link_vectors(read_corpus_table(spark, root, "embeddings"))
