"""Plan checks: no Cartesian or nested-loop joins and no row-at-a-time Python in the jobs."""

from __future__ import annotations

import contextlib
import io
import os
import re

import pytest

from ledgerflow.plans import block_jobs, export_jobs

JOBS = {
    name: fn
    for module in (block_jobs, export_jobs)
    for name, fn in vars(module).items()
    if getattr(fn, "__module__", "") == module.__name__ and not name.startswith("_") and fn.__annotations__.get("return") == "DataFrame"
}
# Jobs that write side outputs or run a stream are exercised elsewhere.
SKIP = {"process_collection_orders", "stream_collection_orders", "correct_blocks", "recall_collection_orders", "ingest_collection_orders", "resolve_audit", "block_version_chains", "register_budget_codes", "gate_recalls", "maintain_audit_log", "maintain_fund_blocks"}
BANNED = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", sorted(set(JOBS) - SKIP))
def test_plan_has_no_banned_operators(spark, data_root, name):
    df = JOBS[name](spark, os.path.join(data_root, "sf0.001"))
    plan = plan_text(df)
    for op in BANNED:
        assert op not in plan, f"{name} plans a {op}"


def test_status_scan_prunes_columns_and_pushes_filters(spark, data_root):
    df = block_jobs.block_status(spark, os.path.join(data_root, "sf0.001"))
    plan = plan_text(df)
    assert "PushedFilters: [IsNotNull(kind), EqualTo(kind,TRANSFER)" in plan
    assert "ReadSchema: struct<objid:bigint,state:string,sum_limit:decimal(18,2)>" in plan


def test_audit_resolution_uses_no_window(spark, data_root):
    """A hot (uid, contract, step) key must not gather into one window partition."""
    df = block_jobs.resolve_audit(spark, os.path.join(data_root, "sf0.001"))
    plan = plan_text(df)
    assert "Window" not in plan
    assert "partial_max" in plan
