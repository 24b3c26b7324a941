"""Version chains: depth, roots, missing parents and cycles."""

from __future__ import annotations

from helpers import table

from ledgerflow.operators.blocks import chains


def test_chains_roots_depths_and_cycles(spark):
    rows = [
        {"objid": 1, "uuid": "a", "parent_id": None},
        {"objid": 2, "uuid": "a", "parent_id": 1},
        {"objid": 3, "uuid": "a", "parent_id": 2},
        {"objid": 4, "uuid": "b", "parent_id": 77},
        {"objid": 5, "uuid": "c", "parent_id": 6},
        {"objid": 6, "uuid": "c", "parent_id": 5},
        {"objid": 7, "uuid": "d", "parent_id": 7},
        {"objid": 8, "uuid": "e", "parent_id": 5},
        {"objid": 9, "uuid": "f", "parent_id": 0},
    ]
    got = {r.objid: (r.root_id, r.depth, r.root_uuid) for r in chains.block_version_chains(table(spark, "fund_blocks", rows)).collect()}
    assert got[1] == (1, 0, "a") and got[2] == (1, 1, "a") and got[3] == (1, 2, "a")
    assert got[4] == (4, 0, "b") and got[9] == (9, 0, "f")
    for cyc in (5, 6, 7, 8):
        assert got[cyc] == (None, None, None)


def test_long_chain_beside_a_cycle(spark):
    rows = [{"objid": i, "uuid": "a", "parent_id": i - 1 or None} for i in range(1, 1001)]
    rows += [{"objid": 2001, "uuid": "b", "parent_id": 2002}, {"objid": 2002, "uuid": "b", "parent_id": 2001}]
    got = {r.objid: (r.root_id, r.depth) for r in chains.block_version_chains(table(spark, "fund_blocks", rows)).collect()}
    assert got == {**{i: (1, i - 1) for i in range(1, 1001)}, 2001: (None, None), 2002: (None, None)}
