"""The tree of shared first turns against a tree built from rebuilt texts."""

import hashlib
import random
import zlib

import pytest

from ledgerflow.llm import prefixes

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def plain_tree(rows, plan):
    own = {}
    for conv, turn, role, text in rows:
        if conv is not None:
            own.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    own = {conv: [t[2:] for t in sorted(turns)] for conv, turns in own.items()}
    members = {}
    rebuilt = {conv: tuple(own.get(base, [])[:head] + own[conv][head:]) for conv, base, head in plan}
    for conv, turns in rebuilt.items():
        for depth in range(len(turns) + 1):
            members.setdefault(turns[:depth], []).append(conv)
    tree = set()
    for node, convs in members.items():
        below = [n for n in members if n[: len(node)] == node]
        leaves = [n for n in below if not any(len(m) == len(n) + 1 and m[:-1] == n for m in members)]
        ends = ",".join(str(c) for c in sorted(convs) if rebuilt[c] == node)
        tree.add((
            min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), sum(len(n) == len(node) + 1 for n in below), len(leaves),
            sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n), hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return tree


def conversations(seed):
    """Made-up turns: few different texts, so that conversations share many first turns."""
    pick = random.Random(seed)
    rows = []
    for conv in [*range(0, 30), *range(100, 130), 205, 7_000_000_001]:
        for turn in range(pick.choice([1, 2, 3, 7, 9])):
            rows.append((conv, pick.choice([turn, turn, None]), pick.choice(["user", "assistant", None]), pick.choice(["a", "Ünï", "", None, "a" * 40])))
    rows += [r for r in rows if r[0] in (3, 104)] + [(None, 0, "user", "no conversation")] + [(200, t, "user", "same") for t in range(150)]
    return rows


@pytest.mark.parametrize("block", [1 << 16, 4])
def test_tree_equals_one_of_rebuilt_texts(spark, monkeypatch, block):
    monkeypatch.setattr(prefixes, "BLOCK", block)
    rows = conversations(block)
    plan = [(c, c - c % 100, zlib.crc32(str(c).encode()) % 6) for c in sorted({r[0] for r in rows} - {None})]
    turns = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, depth string").repartition(5)
    tree = prefixes.prefix_tree(turns, spark.createDataFrame(plan, "conv_id long, base_id long, head long"))
    assert tree.columns == COLUMNS
    got = [tuple(r) for r in tree.collect()]
    assert len(got) == len(set(got)) and set(got) == plain_tree(rows, plan)


def test_shared_fingerprints_are_noticed(spark):
    turns = spark.createDataFrame([(1, 0, "user", "a"), (1, 1, "user", "b"), (2, 0, "user", "b"), (2, 1, "user", "a")], "conv_id long, turn long, role string, text string")
    plan = spark.createDataFrame([(1, 1, 0), (2, 2, 0)], "conv_id long, base_id long, head long")
    assert prefixes.prefix_tree(turns, plan).count() == 5
    with pytest.raises(prefixes.FingerprintCollision):
        prefixes.prefix_tree(turns, plan, base=1)  # sums without weights do not see the order


def test_no_conversations(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    plan = spark.createDataFrame([], "conv_id long, base_id long, head long")
    assert prefixes.prefix_tree(none, plan).isEmpty()
