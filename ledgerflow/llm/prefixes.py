"""The tree of first turns that conversations share, found without writing rebuilt texts.

A conversation may take its first turns from another one (its base). Every turn sequence has
a fingerprint that composes: that of a joined sequence follows from those of its parts and
their lengths. So a rebuilt conversation's prefixes are fingerprinted from sums over the
original turns, and its texts never exist.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.llm.tables import read_corpus_table, saved

PRIMES = (2147483647, 2147483629, 2147483587)  # the largest below 2**31: products fit a long
SUMS = ["s0", "s1", "s2"]
BLOCK = 1 << 16  # depths of a conversation that are summed in one task
HASHES = "top long, depth long, ends_sha256 string"
LISTS = "top long, depth long, first long, ids string"


class FingerprintCollision(RuntimeError):
    """Two different turn sequences have one fingerprint."""


def _power(base: int, exponent: Column, prime: int) -> Column:
    """``base ** exponent`` modulo ``prime``; the exponent may be negative."""
    exponent = F.pmod(exponent, F.lit(prime - 1))
    result = None
    for shift in (0, 8, 16, 24):
        powers = F.expr("array({})".format(", ".join(f"{pow(base, digit << shift, prime)}L" for digit in range(256))))
        factor = powers[F.shiftright(exponent, shift).bitwiseAND(F.lit(255)).cast("int")]
        result = factor if result is None else result * factor % prime
    return result


def _scaled(value: Column, base: int, exponent: Column, prime: int) -> Column:
    return F.pmod(value, F.lit(prime)) * _power(base, exponent, prime) % prime


def _turn_value(number: int) -> Column:
    """What a turn counts in the fingerprint with this number, from its digest."""
    return F.pmod(F.col(("digest_a", "digest_b", "digest_a")[number]), F.lit(PRIMES[number]))


def ordered_turns(conversations: DataFrame, base: int) -> DataFrame:
    """Each turn's position in its conversation and the fingerprint of all turns up to it.

    Turns are put in order by ranges of (conversation, turn), so a very long conversation
    is spread over tasks; each range's sums are then moved to their place.
    """
    text = lambda name: F.coalesce(F.col(name).cast("string"), F.lit(""))
    rows = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long"), "turn", text("role").alias("role"), text("text").alias("text"))
    # Equal rows are told apart, so that even they can go to different ranges.
    rows = rows.withColumn("copy", F.monotonically_increasing_id())
    order = ["conv_id", F.col("turn").asc_nulls_first(), "role", "text", "copy"]
    digest = F.sha2(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text"), 256)
    half = lambda start: F.conv(F.substring(digest, start, 15), 16, 10).cast("long")
    place = F.monotonically_increasing_id()
    placed = rows.repartitionByRange(*order).sortWithinPartitions(*order).select(
        "conv_id", F.shiftright(place, 33).alias("range"), place.bitwiseAND(F.lit((1 << 33) - 1)).alias("row"),
        half(1).alias("digest_a"), half(16).alias("digest_b"), F.char_length("text").cast("long").alias("chars"),
    )
    placed = saved(placed, "turns")
    for k, name in enumerate(SUMS):
        placed = placed.withColumn(name, _scaled(_turn_value(k), base, F.col("row"), PRIMES[k]))

    ranges = placed.groupBy("conv_id", "range").agg(F.min("row").alias("first"), F.count("*").alias("n"), *(F.sum(s).alias(s) for s in SUMS))
    earlier = Window.partitionBy("conv_id").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.withColumn("shift", F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first") + 1)
    for k, name in enumerate(SUMS):
        ranges = ranges.withColumn(name, F.coalesce(F.sum(_scaled(F.col(name), base, F.col("shift"), PRIMES[k])).over(earlier), F.lit(0)))
    ranges = ranges.select("conv_id", "range", "shift", *(F.col(s).alias(f"before_{s}") for s in SUMS))

    so_far = Window.partitionBy("conv_id", "range").orderBy("row")
    turns = placed.select("*", *(F.sum(s).over(so_far).alias(f"sum_{s}") for s in SUMS)).join(ranges, ["conv_id", "range"])
    turns = turns.select(
        "conv_id", (F.col("row") + F.col("shift")).alias("position"), "digest_a", "digest_b", "chars",
        *(((F.col(f"before_{s}") + _scaled(F.col(f"sum_{s}"), base, F.col("shift"), PRIMES[k])) % PRIMES[k]).alias(s) for k, s in enumerate(SUMS)),
    )
    return saved(turns, "positions")


def rebuilt_prefixes(turns: DataFrame, plan: DataFrame, base: int) -> DataFrame:
    """A row per rebuilt conversation and depth, 0 included: fingerprint and last turn.

    ``plan`` has a row per conversation: conv_id, base_id, head. The first ``head`` turns of
    the base replace as many of its own.
    """
    heads = turns.withColumnRenamed("conv_id", "base_id").join(plan.where("head > 0"), "base_id").where("position <= head")
    heads = heads.select("conv_id", F.col("position").alias("depth"), "digest_a", "digest_b", "chars", *SUMS)
    whole = heads.groupBy("conv_id").agg(F.max(F.struct("depth", *SUMS)).alias("taken"))
    own = turns.join(plan.select("conv_id", "head"), "conv_id")
    lost = own.where("position = head").select("conv_id", F.struct(*SUMS).alias("lost"))
    length = turns.groupBy("conv_id").agg(F.max("position").alias("own_turns"))
    parts = plan.select("conv_id", "head").join(length, "conv_id").join(whole, "conv_id", "left").join(lost, "conv_id", "left")
    taken = F.coalesce("taken.depth", F.lit(0).cast("long"))
    parts = parts.withColumn("taken_turns", taken).withColumn("length", taken + F.greatest(F.col("own_turns") - F.col("head"), F.lit(0)))
    parts = saved(parts.drop("own_turns"), "rebuilt")

    shift = F.col("taken_turns") - F.col("head")
    joined = turns.join(parts, "conv_id").where("position > head")
    zero = lambda name: F.coalesce(F.col(name), F.lit(0))
    tails = joined.select(
        "conv_id", (F.col("position") + shift).alias("depth"), "digest_a", "digest_b", "chars",
        *(((zero(f"taken.{s}") + _scaled(F.col(s) - zero(f"lost.{s}"), base, shift, PRIMES[k])) % PRIMES[k]).alias(s) for k, s in enumerate(SUMS)),
        (F.col("position") + shift == F.col("length")).alias("last"),
    )
    heads = heads.join(parts.select("conv_id", "length"), "conv_id").withColumn("last", F.col("depth") == F.col("length")).drop("length")
    none = F.lit(0).cast("long")
    roots = parts.select("conv_id", none.alias("depth"), *(none.alias(c) for c in ["digest_a", "digest_b", "chars", *SUMS]), (F.col("length") == 0).alias("last"))
    return tails.unionByName(heads).unionByName(roots)


def _id_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join each node's sorted identifiers within a batch."""
    schema = pa.schema([("top", pa.int64()), ("depth", pa.int64()), ("first", pa.int64()), ("ids", pa.string())])
    for batch in batches:
        out = []
        for key, rows in groupby(zip(*(c.to_pylist() for c in batch.columns)), key=lambda row: row[:2]):
            ids = [row[2] for row in rows]
            out.append((*key, ids[0], ",".join(map(str, ids))))
        if out:
            yield pa.record_batch([pa.array(column, field.type) for column, field in zip(zip(*out), schema)], schema=schema)


def _list_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's lists, which arrive in order; only the running hash is kept."""
    schema = pa.schema([("top", pa.int64()), ("depth", pa.int64()), ("ends_sha256", pa.string())])
    key, state = None, None
    for batch in batches:
        done = []
        for top, depth, ids in zip(*(batch.column(name).to_pylist() for name in ("top", "depth", "ids"))):
            if (top, depth) == key:
                state.update(b",")
            else:
                if key:
                    done.append((*key, state.hexdigest()))
                key, state = (top, depth), hashlib.sha256()
            state.update(ids.encode())
        if done:
            yield pa.record_batch([pa.array(column, field.type) for column, field in zip(zip(*done), schema)], schema=schema)
    if key:
        yield pa.record_batch([[key[0]], [key[1]], [state.hexdigest()]], schema=schema)


def _end_hashes(members: DataFrame) -> DataFrame:
    """The hash of the conversations that end at each node; lists are built before they meet."""
    order = ["top", "depth", "conv_id"]
    lists = members.where("last").select(*order).repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_id_lists, LISTS)
    return lists.repartition("top", "depth").sortWithinPartitions("top", "depth", "first").mapInArrow(_list_hashes, HASHES)


def _from_here(members: DataFrame, names: list[str]) -> DataFrame:
    """Replace each named column by its sum over this and all deeper turns of the conversation."""
    members = members.withColumn("block", F.floor(F.col("depth") / BLOCK))
    later = Window.partitionBy("conv_id").orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    blocks = members.groupBy("conv_id", "block").agg(*(F.sum(n).alias(n) for n in names))
    blocks = blocks.select("conv_id", "block", *(F.sum(n).over(later).alias(f"later_{n}") for n in names)).where(F.col(f"later_{names[0]}").isNotNull())
    here = Window.partitionBy("conv_id", "block").orderBy(F.desc("depth"))
    summed = members.select(*(c for c in members.columns if c not in names), *(F.sum(n).over(here).alias(n) for n in names))
    summed = summed.join(blocks, ["conv_id", "block"], "left")
    return summed.select(*(c for c in members.columns if c not in names), *((F.col(n) + F.coalesce(f"later_{n}", F.lit(0))).alias(n) for n in names))


def prefix_tree(conversations: DataFrame, plan: DataFrame, base: int = 1_000_003) -> DataFrame:
    """The distinct first turns of rebuilt conversations as a tree, with a row per node.

    A node is a sequence of ``depth`` turns (role and text) that conversations start with, from
    the empty one on. Columns: conv_id (smallest member), depth, parent_conv_id, n_convs,
    n_children, n_leaves, saved_tokens (code points that need not be stored twice below and at
    the node), ends_sha256 (of the conversations that end there).

    Turns are ordered by turn (null first), then role and text; repeated rows are repeated
    turns. A null role or text is empty; rows without conv_id belong to no conversation. An
    empty table gives no node. Other columns are ignored.

    Members of a node agree in fingerprint; that they also agree in their last turn's SHA-256
    is checked at every node, hence for whole sequences. If two sequences ever share a
    fingerprint, FingerprintCollision is raised; another ``base`` then separates them.
    """
    members = saved(rebuilt_prefixes(ordered_turns(conversations, base), plan, base), "prefixes")
    key = ["depth", *SUMS]
    digests = ["digest_a", "digest_b"]
    nodes = members.groupBy(*key).agg(
        F.min("conv_id").alias("top"), F.max(~F.col("last")).alias("has_children"),
        *(F.min(d).alias(f"min_{d}") for d in digests), *(F.max(d).alias(f"max_{d}") for d in digests),
    )
    nodes = saved(nodes, "nodes")
    if not nodes.where(" or ".join(f"min_{d} <> max_{d}" for d in digests)).isEmpty():
        raise FingerprintCollision(f"different turn sequences agree in their fingerprints to base {base}")

    # A member that is not its node's smallest repeats a text that the smallest has stored.
    # So a subtree's sums are sums over the node's members, each from this depth on.
    first = F.col("top") == F.col("conv_id")
    members = members.join(nodes.select(*key, "top", "has_children"), key).select(
        "conv_id", "depth", "top", "last", F.when(first, 0).otherwise(F.col("chars")).alias("saved_tokens"),
        (first & ~F.col("has_children")).cast("long").alias("n_leaves"),
    )
    members = saved(members, "members")
    totals = _from_here(members, ["saved_tokens", "n_leaves"]).groupBy("top", "depth").agg(
        F.count("*").alias("n_convs"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))

    above = nodes.select((F.col("depth") + 1).alias("depth"), *(F.col(s).alias(f"above_{s}") for s in SUMS), F.col("top").alias("parent_conv_id"))
    digest = {f"min_{d}": d for d in digests}
    below = nodes.where("depth > 0").withColumnsRenamed(digest)
    below = below.select("depth", "top", *(
        F.pmod(F.col(s) - _scaled(_turn_value(k), base, F.col("depth"), PRIMES[k]), F.lit(PRIMES[k])).alias(f"above_{s}") for k, s in enumerate(SUMS)))
    parents = below.join(above, ["depth", *(f"above_{s}" for s in SUMS)]).select("top", "depth", "parent_conv_id")
    children = parents.groupBy(F.col("parent_conv_id").alias("top"), (F.col("depth") - 1).alias("depth")).agg(F.count("*").alias("n_children"))
    node = ["top", "depth"]
    tree = totals.join(parents, node, "left").join(children, node, "left").join(_end_hashes(members), node, "left")
    return tree.select(
        F.col("top").alias("conv_id"), "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"),
        "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"),
    )


def conversation_prefixes(spark: SparkSession, root: str) -> DataFrame:
    """The prefix tree of all conversations, each opened by up to five turns of its hundred's first."""
    conversations = read_corpus_table(spark, root, "conversations")
    ids = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).where("conv_id is not null").distinct()
    head = F.crc32(F.col("conv_id").cast("string").cast("binary")) % 6
    return prefix_tree(conversations, ids.select("conv_id", (F.col("conv_id") - F.col("conv_id") % 100).alias("base_id"), head.alias("head")))
